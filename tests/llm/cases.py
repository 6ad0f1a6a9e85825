"""Small invented documents for the corpus operators, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# Besides the documents' own columns, names that the operators use themselves.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "id string, key string, row string, kept string, shard string, _cell string, digest string")
WORDS = ("river", "stone", "walks", "quiet", "The", "of", "and", "morning", "Light", "under", "seven", "bridges",
         "été", "straße", "count", "apples", "near", "old", "mill", "by")


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


def texts(seed: int = 1, groups: int = 12) -> list[str | None]:
    """Texts with exact copies, near copies, shared lines, and odd ones: null, empty, blank, one word, very long."""
    rng = random.Random(seed)
    out: list[str | None] = [None, None, "", "", " ", "\n\n", "word", "Word", "two words", "a b c", "x" * 5_000]
    for _ in range(groups):
        lines = [sentence(rng, 12) for _ in range(6)]
        out += ["\n".join(lines)] * rng.choice([1, 2, 3])
        for _ in range(rng.choice([0, 2, 4])):
            words = " ".join(lines).split(" ")
            for _ in range(rng.choice([1, 1, 2, 4])):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            out.append(" ".join(words))
        out.append(lines[0] + "\n" + sentence(rng, 30))
    out.append("\n".join(sentence(rng, 15) for _ in range(800)))
    return out


def documents(spark: SparkSession, rows: list[str | None]) -> DataFrame:
    """One document per text, numbered from 0 in a shuffled order of rows."""
    made = [(i, t, ["en", "de", None][i % 3], ["hot", "hot", "a", "b", None][i % 5], None if t is None else len(t),
             "x", None, "y", "z", "s", "c", "d") for i, t in enumerate(rows)]
    random.Random(5).shuffle(made)
    return spark.createDataFrame(made, SCHEMA)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
