"""Toxicity of texts, with disguised words restored first.

People disguise insults by digits and symbols ("1d10t"), by spaces ("i d i o t")
and by repeated letters ("idiooot"). Each disguised word is a noisy reading of a
plain one: its signs form a lattice of the letters they may stand for, and the
Viterbi algorithm finds the likeliest path through it under a character language
model, whose counts come from the plain words of all documents.

Plain and restored words are then scored by a lexicon learned from labelled
documents, and the document by its worst words.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlink.operators.lookup import checked_broadcast
from deedlink.sinks.intermediate import stored
from deedlink.sources.tables import read_table

# What digits and symbols may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
SIGN = r"[\w@$!|+€]"
TOKEN = re.compile(f"{SIGN}+")
# At least three single signs, each parted from the next by one other character.
SPACED = re.compile(rf"(?<!{SIGN}){SIGN}(?:[ .,*~-]{SIGN}){{2,}}(?!{SIGN})")
# Two neighbours among such signs, which is quicker to look for.
SINGLES = re.compile(f"[ .,*~-]{SIGN}[ .,*~-]{SIGN}(?!{SIGN})")
DECORATION = re.compile(r"([@$!|+€])\1\1+")
LETTERS = re.compile(r"[^\W\d_]+")
TRIPLE = re.compile(r"(.)\1\1")
# Longer disguised runs are restored in pieces that overlap by half.
PIECE = 48
# Letters that the language model looks back, and the weight of what fewer letters say.
CONTEXT = 3
BACKOFF = 5.0
# Costs, in natural logarithms, of readings that a plain word would not need.
SUBSTITUTED, DROPPED, BROKEN = 1.0, 0.5, 3.0
TOKENS_AT_ONCE = 2_000

# Labelled documents that the lexicon and the final score are fitted on, if there are more.
TRAINING_DOCUMENTS = 100_000
# Beginnings of a word, in letters, that are weighed besides the whole word.
STEMS = (3, 4, 5, 6)
# A lexicon entry occurs in this many toxic documents, and is this much likelier there (logarithm).
MIN_TOXIC, MIN_WEIGHT = 3, 0.5
WORST = 3


def words_and_disguises(text: str | None) -> tuple[set[str], set[str]]:
    """The distinct plain words of a text, in lower case, and its distinct runs that may disguise one."""
    text = (text or "").lower().replace("_", " ")
    words, disguised = set(), set()
    for run in set(text.split()):
        plain = run.strip(".,;:?\"()")
        if plain.isalpha():
            words.add(plain)
            continue
        for token in TOKEN.findall(run):
            # Three equal symbols or more are decoration.
            for part in DECORATION.sub(" ", token).split():
                found = LETTERS.findall(part)
                words.update(found)
                if found and not part.strip("!|+").isalpha():
                    disguised.add(part.strip("!|+"))
    if TRIPLE.search(" ".join(words)):
        disguised.update(w for w in words if TRIPLE.search(w))
    if SINGLES.search(text):
        disguised.update(m.group() for m in SPACED.finditer(text) if LETTERS.search(m.group()))
    return words, {d[i:i + PIECE] for d in disguised for i in range(0, max(len(d) - PIECE // 2, 1), PIECE // 2)}


def lattice(disguised: str) -> list[list[tuple[str, float]]]:
    """For each run of equal signs, the letters it may stand for and what each reading costs."""
    out = []
    for sign, run in itertools.groupby(disguised):
        n = len(list(run))
        if sign.isalpha():
            out.append([(sign, 0.0 if n == 1 else DROPPED)] + ([(sign * 2, 0.0 if n == 2 else DROPPED)] if n > 1 else []))
        elif sign in LOOKALIKES:
            readings = [(c * k, SUBSTITUTED) for c in LOOKALIKES[sign] for k in range(1, min(n, 2) + 1)]
            out.append(readings + [(" ", BROKEN)])
        elif sign.isalnum():
            out.append([(" ", BROKEN)])
        else:
            out.append([("", 0.0), (" ", BROKEN)])
    return out + [[(" ", 0.0)]]


def restored(disguised: str, log_chance: Callable[[str, str], float]) -> str:
    """The likeliest plain reading: ``log_chance`` gives a letter's log probability after the letters before it."""
    paths = {" " * CONTEXT: (0.0, "")}
    for readings in lattice(disguised):
        further: dict[str, tuple[float, str]] = {}
        for context, (score, text) in paths.items():
            for letters, cost in readings:
                total, seen = score - cost, context
                for letter in letters:
                    total += log_chance(seen, letter)
                    seen = seen[1:] + letter if letter != " " else " " * CONTEXT
                if seen not in further or total > further[seen][0]:
                    further[seen] = (total, text + letters)
        paths = further
    return max(paths.values())[1].strip()


def letter_runs(words: Counter) -> Counter:
    """How often each letter follows each ``CONTEXT`` letters; words begin and end with a space."""
    runs: Counter = Counter()
    for word, n in words.items():
        padded = " " * CONTEXT + word + " "
        for i in range(len(word) + 1):
            runs[padded[i:i + CONTEXT + 1]] += n
    return runs


def letter_counts(runs: DataFrame) -> DataFrame:
    """(run, n) for runs of every length up to the longest, and for each context, marked by a final '#'.

    A context's count is how often any letter follows it.
    """
    ends = F.explode(F.transform(F.sequence(F.lit(1), F.lit(CONTEXT + 1)), lambda k: F.substring("run", -k, CONTEXT + 1)))
    counts = stored(runs.select(ends.alias("run"), "n").groupBy("run").agg(F.sum("n").alias("n")), "letter-counts")
    before = F.concat(F.left("run", F.char_length("run") - 1), F.lit("#"))
    return stored(counts.unionByName(counts.groupBy(before.alias("run")).agg(F.sum("n").alias("n"))), "letter-model")


def restored_words(disguises: DataFrame, counts: DataFrame) -> DataFrame:
    """(disguised, plain) for the distinct ``disguised`` words.

    Words are restored in groups. Each group is joined with just the counts that
    its readings need, so no task holds the whole language model.
    """
    groups = disguises.count() // TOKENS_AT_ONCE + 1
    grouped = disguises.withColumn("part", F.pmod(F.xxhash64("disguised"), F.lit(groups)).cast("int"))

    def needs(table: pa.Table) -> pa.Table:
        keys: set[str] = set()

        def note(context: str, letter: str) -> float:
            for k in range(CONTEXT + 1):
                end = context[CONTEXT - k:]
                keys.update((end + letter, end + "#"))
            return 0.0

        for disguised in table["disguised"].to_pylist():
            restored(disguised, note)
        return pa.table({"part": pa.array([table["part"][0].as_py()] * len(keys), pa.int32()), "run": list(keys)})

    def decode(words: pa.Table, found: pa.Table) -> pa.Table:
        n = dict(zip(found["run"].to_pylist(), found["n"].to_pylist()))

        def log_chance(context: str, letter: str) -> float:
            chance = 1e-3
            for k in range(CONTEXT + 1):
                end = context[CONTEXT - k:]
                chance = (n.get(end + letter, 0) + BACKOFF * chance) / (n.get(end + "#", 0) + BACKOFF)
            return math.log(chance)

        disguised = words["disguised"].to_pylist()
        return pa.table({"disguised": disguised, "plain": [restored(d, log_chance) for d in disguised]})

    needed = grouped.groupBy("part").applyInArrow(needs, "part int, run string")
    found = needed.join(counts, "run").groupBy("part")
    return grouped.groupBy("part").cogroup(found).applyInArrow(decode, "disguised string, plain string")


def entries(word: str) -> list[str]:
    """The lexicon entries of a word: the word itself, marked by a final space, and its beginnings."""
    return [word + " ", *[word[:k] for k in STEMS if len(word) >= k]]


def worst_words(words: set[str], lexicon: dict[str, float], heads: set[str]) -> list[tuple[float, str]]:
    """The words that weigh most, each with the largest weight that the lexicon gives it or its beginnings.

    ``heads`` holds the first letters of all entries, to pass over most words quickly.
    """
    known = [w for w in words if w[:STEMS[0]] in heads]
    weighed = [(max([lexicon.get(e, 0.0) for e in entries(w)]), w) for w in known]
    return sorted([x for x in weighed if x[0]], reverse=True)[:WORST]


def count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each half of the labelled documents: in how many toxic and other ones each lexicon entry occurs."""
    for batch in batches:
        groups: dict[tuple[bool, int], Counter] = defaultdict(Counter)
        for text, toxic, half in zip(*[batch.column(i) for i in range(3)]):
            found = {e for word in words_and_disguises(text.as_py())[0] for e in entries(word)}
            groups[toxic.as_py(), half.as_py()].update(found)
        for (toxic, half), counts in groups.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(counts, pa.string()), pa.array([toxic] * len(counts), pa.bool_()),
                 pa.array([half] * len(counts), pa.int32()), pa.array(counts.values(), pa.int64())],
                names=["entry", "toxic", "half", "n"])


def weights(counts: pd.DataFrame, toxic: int, other: int) -> dict[str, float]:
    """Entries that are surely likelier in toxic documents, with the lower end of their log likelihood ratio."""
    bad, good = counts["toxic"].to_numpy(float), counts["other"].to_numpy(float)
    weight = (np.log((bad + 0.5) / (toxic + 1)) - np.log((good + 0.5) / (other + 1))
              - np.sqrt(1 / (bad + 0.5) + 1 / (good + 0.5)))
    kept = (bad >= MIN_TOXIC) & (weight >= MIN_WEIGHT)
    return dict(zip(counts["entry"][kept], weight[kept].tolist()))


def signs(worst: list[float], n_words: int) -> list[float]:
    """What a document is judged by: the weights of its worst words, and how many distinct words it has."""
    return [*(sorted(worst, reverse=True) + [0.0] * WORST)[:WORST], math.log1p(n_words)]


def fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Coefficients of a logistic regression, the constant last (Newton's method, with a small penalty)."""
    x = np.c_[x, np.ones(len(x))]
    out = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ out, -30, 30)))
        slope = x.T @ (p - y) + 0.05 * out
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(x.shape[1]), slope)
        out -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return out


def reader(lexicon: dict[str, float], count_letters: bool = False):
    """A UDF that gives a text's worst plain words with their weights, its number of words, and its disguised words.

    With ``count_letters``, how often letters follow each other in the plain words
    of a whole batch of texts comes along with its last text, as ``runs``.
    """
    heads = {entry.strip()[:STEMS[0]] for entry in lexicon}

    @F.pandas_udf("worst array<struct<weight: double, word: string>>, n_words long, disguised array<string>, "
                  "runs array<struct<run: string, n: long>>")
    def read(texts: pd.Series) -> pd.DataFrame:
        out, counts = [], Counter()
        for text in texts:
            words, disguised = words_and_disguises(text)
            if count_letters:
                counts.update(words)
            worst = [{"weight": weight, "word": word} for weight, word in worst_words(words, lexicon, heads)]
            out.append([worst, len(words), list(disguised), None])
        if out:
            out[-1][-1] = [{"run": run, "n": n} for run, n in letter_runs(counts).items()]
        return pd.DataFrame(out, columns=["worst", "n_words", "disguised", "runs"])
    return read


def learned(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], np.ndarray]:
    """The lexicon, and the coefficients that turn a document's signs into a score.

    Both are fitted on about ``TRAINING_DOCUMENTS`` labelled documents, chosen by
    a hash of their ids, or on all if there are fewer. The coefficients come from documents judged by the
    lexicon of the other half.
    """
    usable = labels.filter("id IS NOT NULL AND toxic IS NOT NULL")
    share = TRAINING_DOCUMENTS / max(usable.count(), TRAINING_DOCUMENTS)
    chosen = usable.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    chosen = checked_broadcast(stored(chosen, "chosen-labels"), 2 * TRAINING_DOCUMENTS)
    half = F.pmod(F.xxhash64("id", F.lit("half")), F.lit(2)).cast("int").alias("half")
    known = stored(docs.join(chosen, "id").select("text", "toxic", half), "labelled-texts")
    sizes = {(r["toxic"], r["half"]): r["count"] for r in known.groupBy("toxic", "half").count().collect()}
    found = known.mapInArrow(count_entries, "entry string, toxic boolean, half int, n long")
    columns = [F.sum(F.when((F.col("toxic") == t) & (F.col("half") == h), F.col("n")).otherwise(0)).alias(f"{name}_{h}")
               for t, name in ((True, "toxic"), (False, "other")) for h in (0, 1)]
    counts = found.groupBy("entry").agg(*columns).filter(f"toxic_0 + toxic_1 >= {MIN_TOXIC}").toPandas()

    def lexicon(halves: list[int]) -> dict[str, float]:
        table = pd.DataFrame({"entry": counts["entry"], **{
            name: sum(counts[f"{name}_{h}"] for h in halves) for name in ("toxic", "other")}})
        return weights(table, *[sum(sizes.get((t, h), 0) for h in halves) for t in (True, False)])

    x, y = [[0.0] * (WORST + 1)], [0.0]
    for h in (0, 1):
        judged = known.filter(F.col("half") == h).select("toxic", reader(lexicon([1 - h]))("text").alias("r"))
        for row in judged.select("toxic", "r.worst.weight", "r.n_words").collect():
            x.append(signs(row["weight"], row["n_words"]))
            y.append(float(row["toxic"]))
    return lexicon([0, 1]), fit(np.array(x), np.array(y))


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             toxic_col: str = "toxic") -> DataFrame:
    """Each row's id, its ``score`` (0 to 1, higher is likelier toxic) and the ``worst_words`` that led to it.

    ``labels`` tells by id which documents are toxic (1) or not (0); rows with a
    null count as unlabelled. Only texts are judged. Null and empty texts are
    scored like texts without a known word. Rows that repeat an id and its text get equal
    scores. Without labels every score is 0.5 or near it. No rows in, no rows out.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("id"), (F.col(toxic_col) == 1).alias("toxic"))
    lexicon, coefficients = learned(texts, known)

    read = stored(texts.select("id", F.xxhash64("id", "text").alias("key"), reader(lexicon, True)("text").alias("r"))
                  .select("id", "key", "r.*"), "text-signs")
    runs = read.select(F.explode("runs").alias("r")).groupBy("r.run").agg(F.sum("r.n").alias("n"))
    disguises = stored(read.select(F.explode("disguised").alias("disguised")).distinct(), "disguised-words")
    plain = restored_words(disguises, letter_counts(runs))
    judged = plain.select("disguised", reader(lexicon)("plain").alias("r")).select("disguised", "r.worst")
    bad = stored(judged.filter(F.size("worst") > 0), "disguised-insults")

    more = (read.select("key", F.explode("disguised").alias("disguised")).distinct().join(bad, "disguised")
            .select("key", F.explode("worst").alias("w")).groupBy("key")
            .agg(F.slice(F.sort_array(F.collect_set("w"), asc=False), 1, WORST).alias("more")))
    worst = F.slice(F.sort_array(F.array_distinct(F.concat("worst", F.coalesce("more", F.array()))), asc=False), 1, WORST)
    return read.join(more, "key", "left").select("id", "n_words", worst.alias("worst")).select(
        F.col("id").alias(id_col), judgement(coefficients).alias("score"), F.col("worst.word").alias("worst_words"))


def judgement(coefficients: np.ndarray) -> Column:
    """The score of a document from its columns ``worst`` and ``n_words``."""
    *by_word, by_length, constant = map(float, coefficients)
    total = F.lit(constant) + by_length * F.log1p("n_words")
    for i, c in enumerate(by_word):
        total += c * F.coalesce(F.get("worst", F.lit(i))["weight"], F.lit(0.0))
    return 1 / (1 + F.exp(-total))


def document_toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labelled documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scores = toxicity(read_table(spark, data_dir, "documents"),
                      read_table(spark, data_dir, "labels").filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), "worst_words")
