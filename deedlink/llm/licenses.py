"""Licence notices in documents, found by how well known wordings compress them.

A block of text that repeats a notice needs few bytes when the notice's
wording is given to the compressor as a dictionary. The wordings that save
most are compared with the block word by word, and a notice counts only if
nothing that names the licence differs.
"""

from __future__ import annotations

import difflib
import functools
import re
from collections import Counter
from collections.abc import Iterator, Mapping

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlink.llm.license_texts import WORDINGS
from deedlink.sources.tables import read_table

# Every wording has one of these; no notice starts far from one.
CUE = (r"(?i)licen[cs]e|permission|permitted|free software|mozilla public|\bcc0\b|waived all copyright|unencumbered"
       r"|redistribution")
# Wordings compared word by word, and the share of words that may differ.
BEST = 6
MAY_DIFFER = 0.15
LEVEL = 19
# A word, with the marks inside names and versions.
WORD = re.compile(r"\w+(?:[-./:]+\w+)*")
CLAUSE_END = re.compile(r"[.!?:;]|\n\s*\n")
# Before a notice in the same clause, these deny it: "not licensed under ...".
DENIAL = re.compile(r"(?i)\b(?:not|never|no|neither|nor|cannot)\b|n['’]t\b")


def words_of(text: str) -> list[str]:
    """Words in lower case."""
    return WORD.findall(text.lower())


class Wording:
    """One wording of a notice, ready to compress and compare with."""

    def __init__(self, license_id: str, text: str):
        self.license_id, self.text, self.words = license_id, text, words_of(text)
        dictionary = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(
            level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False)


@functools.cache
def prepared(wordings: tuple[tuple[str, str], ...]) -> tuple[list[Wording], frozenset[str]]:
    """The wordings, and the words that tell licences apart: those that not all of a kind share."""
    ready = [Wording(license_id, text) for license_id, text in wordings]
    naming = {w for x in ready for w in words_of(x.license_id.replace("-", " "))}
    naming |= {"lesser", "general", "affero", "library", "apache", "mozilla", "eclipse", "boost", "attribution"}
    return ready, frozenset(naming)


def differences(wording: list[str], block: list[str]) -> list[tuple[str, str]]:
    """What the wording has and what the block has instead, in order; text after the wording's end is none."""
    match = difflib.SequenceMatcher(None, wording, block, autojunk=False)
    out = [(" ".join(wording[a:b]), " ".join(block[c:d])) for kind, a, b, c, d in match.get_opcodes() if kind != "equal"]
    if out and not out[-1][0] and block and out[-1][1].split()[-1:] == block[-1:]:
        out.pop()
    return out


def best_notice(block: str, wordings: tuple[tuple[str, str], ...]) -> tuple[str, float, list[str], int] | None:
    """(licence, share of bytes saved, differences, words) of the notice that ``block`` starts with, if any."""
    ready, naming = prepared(wordings)
    present = Counter(words_of(block))
    if all((Counter(x.words) - present).total() > MAY_DIFFER * len(x.words) for x in ready):
        return None  # too many words of every wording are missing
    plain = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
    ranked = []
    for wording in ready:
        part = block[:len(wording.text) + len(wording.text) // 8 + 8].encode("utf-8", "replace")
        saved = 1 - len(wording.compressor.compress(part)) / len(plain.compress(part))
        ranked.append((saved, wording))
    ranked.sort(key=lambda x: -x[0])
    found = []
    for saved, wording in ranked[:BEST]:
        n = len(wording.words)
        words = words_of(block[:2 * len(wording.text) + 40])[:n + n // 8]
        changes = differences(wording.words, words)
        if changes and not changes[0][0] and words[0] != wording.words[0]:
            continue  # the notice starts further on
        changed = [w for pair in changes for w in " ".join(pair).split()]
        named = any(w in naming or any(c.isdigit() for c in w) or "-" in w for w in changed)
        if len(changed) <= MAY_DIFFER * n and not named:
            length = n + sum(len(b.split()) - len(a.split()) for a, b in changes)
            found.append((n - len(changed), saved, wording.license_id, [f"{a} -> {b}" for a, b in changes], length))
    if not found:
        return None
    _, saved, license_id, changes, length = max(found)  # the wording of which the block has most
    return license_id, saved, changes, length


def notices(text: str, wordings: tuple[tuple[str, str], ...]) -> Iterator[tuple[int, str, float, list[str]]]:
    """(place, licence, share of bytes saved, differences) of every notice in ``text``, in order.

    A notice may start at the start of a line or clause, and anywhere at a word
    that some wording starts with. Wherever it starts, a cue follows at most as
    far on as in the wordings, with room for line breaks and comment marks.
    """
    ready, _ = prepared(wordings)
    openings = {x.words[0] for x in ready}
    reach = 2 * max((m.start() for x in ready if (m := re.search(CUE, x.text))), default=0) + 40
    longest = 2 * max((len(x.text) for x in ready), default=0) + 40
    cues = (m.start() for m in re.finditer(CUE, text))
    cue = next(cues, None)
    end = clause = covered = 0
    for number, word in enumerate(WORD.finditer(text)):
        at, gap, end = word.start(), text[end:word.start()], word.end()
        while cue is not None and cue < at:
            cue = next(cues, None)
        if cue is None:
            return
        starts_line = number == 0 or "\n" in gap
        starts_clause = CLAUSE_END.search(gap) or starts_line and word[0][0].isupper()
        if starts_clause:
            clause = at
        if number < covered or cue > at + reach:
            continue
        if not (starts_line or starts_clause or word[0].lower() in openings) or DENIAL.search(text, clause, at):
            continue
        if notice := best_notice(text[at:at + longest], wordings):
            *found, length = notice
            yield at, *found
            covered = number + length


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    wordings: Mapping[str, tuple[str, ...]] = WORDINGS) -> DataFrame:
    """One row per notice: the document's id, ``line`` (from 0), ``license``, ``saved`` and ``differences``.

    A notice may start within a line and run on over the next ones. ``saved`` is
    the share of its compressed bytes that the wording saves; ``differences``
    lists changed words as "wording -> document". Null and empty texts have no
    notices, repeated rows have theirs each; other columns are ignored, whatever
    their names. No rows in, no rows out.
    """
    pairs = tuple((license_id, text) for license_id, texts in wordings.items() for text in texts)

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for i, text in zip(frame["id"], frame["text"]):
                rows += [(i, text.count("\n", 0, at), *found) for at, *found in notices(text, pairs)]
            yield pd.DataFrame(rows, columns=["id", "line", "license", "saved", "differences"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter(F.col("text").rlike(CUE))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(
        scan, f"id {id_type}, line int, license string, saved double, differences array<string>"
    ).withColumnRenamed("id", id_col)


def document_licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the documents table."""
    return license_notices(read_table(spark, data_dir, "documents"))
