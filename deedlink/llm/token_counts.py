"""Token counts of the sections of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens than encoding the document
that a model will read. So each document is encoded once, the byte span of
every token is laid over the spans of the sections, and a token that crosses a
boundary is given to one section by a stated rule. The counts of a document's
sections therefore add up to its token count.
"""

from __future__ import annotations

import base64
import dataclasses
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlink.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary's byte-pair encoding divides text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "most")
# The pattern cannot take in longer runs of white space, so these are cut out where it would cut them.
LONG_GAP = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@dataclasses.dataclass(frozen=True)
class Encoder:
    """Encodes texts of any kind: ``words`` divides a text by the pattern, ``piece`` takes it as one piece."""
    words: tiktoken.Encoding
    piece: tiktoken.Encoding

    def encode(self, text: str) -> list[int]:
        """The tokens of ``text``. Of a run of white space, the last character belongs to the word that follows."""
        ids, at = [], 0
        for gap in LONG_GAP.finditer(text):
            end = gap.end() - (gap.end() < len(text))
            ids += self.words.encode_ordinary(text[at:gap.start()]) + self.piece.encode_ordinary(text[gap.start():end])
            at = end
        return ids + self.words.encode_ordinary(text[at:])


@functools.lru_cache(maxsize=2)
def encoder(ranks: bytes) -> tuple[Encoder, np.ndarray]:
    """The encoder for a vocabulary file's content, and the byte length of every token."""
    pairs = [line.split() for line in ranks.splitlines() if line.strip()]
    tokens = {base64.b64decode(token): int(rank) for token, rank in pairs}
    lengths = np.zeros(max(tokens.values()) + 1, np.int64)
    for token, rank in tokens.items():
        lengths[rank] = len(token)
    words, piece = (tiktoken.Encoding("vocabulary", pat_str=p, mergeable_ranks=tokens, special_tokens={})
                    for p in (PATTERN, r"[\s\S]+"))
    return Encoder(words, piece), lengths


def section_ends(text: bytes, separator: bytes) -> np.ndarray:
    """Where each section ends, in bytes; a separator belongs to the section before it."""
    ends, at = [], text.find(separator)
    while at >= 0:
        ends.append(at + len(separator))
        at = text.find(separator, ends[-1])
    if not ends or ends[-1] < len(text):
        ends.append(len(text))
    return np.array(ends, np.int64)


def tokens_by_section(token_lengths: np.ndarray, ends: np.ndarray, rule: str) -> np.ndarray:
    """How many tokens each section gets.

    Tokens and sections both cover the text without gaps. By the rule "first" a
    token belongs to the section of its first byte; by "most", to the section
    that holds most of its bytes, the earlier one if two hold as many.
    """
    stops = np.cumsum(token_lengths)
    starts = stops - token_lengths
    owner = np.searchsorted(ends, starts, side="right")
    if rule == "most":
        last = np.searchsorted(ends, stops, side="left")
        for t in np.flatnonzero(last > owner):
            edges = np.clip(np.concatenate(([starts[t]], ends[owner[t]:last[t] + 1])), starts[t], stops[t])
            owner[t] += int(np.argmax(np.diff(edges)))
    return np.bincount(owner, minlength=len(ends))


def section_token_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         vocabulary: str | None = None, separator: str = "\n", rule: str = "first") -> DataFrame:
    """One row per section: the document's id, ``section`` (from 0), ``n_bytes`` and ``n_tokens``.

    Sections are what ``separator`` ends; ``rule`` is one of ``RULES``. A null or
    empty text has one section without tokens, so every row of ``docs`` is
    counted; repeated rows are counted each. ``vocabulary`` is a rank file,
    by default the 50,000-token one in the folder TOKENIZER_DIR names. Other
    columns are ignored, whatever their names; no rows in, no rows out.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        ranks = f.read()  # sent to the tasks, which need not have the file
    separator_bytes = separator.encode()

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, lengths = encoder(ranks)
        for frame in frames:
            parts = []
            for text in frame["text"]:
                ends = section_ends(text.encode(), separator_bytes)
                ids = np.array(encoding.encode(text), np.int64)
                parts.append((np.diff(ends, prepend=0), tokens_by_section(lengths[ids], ends, rule)))
            sections = np.array([len(p[0]) for p in parts])
            if len(parts):
                yield pd.DataFrame({
                    "id": frame["id"].repeat(sections).to_numpy(),
                    "section": np.concatenate([np.arange(n) for n in sections]),
                    "n_bytes": np.concatenate([p[0] for p in parts]),
                    "n_tokens": np.concatenate([p[1] for p in parts])})

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(count, f"id {id_type}, section int, n_bytes long, n_tokens long").withColumnRenamed(
        "id", id_col)


def line_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of the documents table."""
    return section_token_counts(read_table(spark, data_dir, "documents"))
