"""Section token counts against encoding each document."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import numpy as np
import pytest
from llm.cases import documents, no_documents, texts

from deedlink.llm import token_counts
from deedlink.llm.token_counts import section_ends, section_token_counts, tokens_by_section


@pytest.fixture(scope="module")
def encoding():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY), "rb") as f:
        return token_counts.encoder(f.read())[0]


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_sections_add_up_to_the_document(spark, encoding, rule):
    rows = texts(groups=3) + ["a\n\n\n  b\r\n\n", "é\n\U0001f600́\n", "<|endoftext|>\nplain"]
    found = defaultdict(list)
    for r in section_token_counts(documents(spark, rows), rule=rule).collect():
        found[r.doc_id].append((r.section, r.n_bytes, r.n_tokens))
    assert len(found) == len(rows)
    for i, text in enumerate(rows):
        sections = sorted(found[i])
        assert [s[0] for s in sections] == list(range(len(sections)))
        assert sum(s[1] for s in sections) == len((text or "").encode())
        assert sum(s[2] for s in sections) == len(encoding.words.encode_ordinary(text or ""))


def test_long_white_space(spark, encoding, monkeypatch):
    long = ["a" + c * 1_000_000 + end for c in " \n\t" for end in ("b", "")]
    found = section_token_counts(documents(spark, long), separator="b").groupBy("doc_id").sum("n_tokens", "n_bytes").collect()
    assert sorted(r["sum(n_bytes)"] for r in found) == sorted(map(len, long)) and min(r["sum(n_tokens)"] for r in found) > 1_000
    # Cut runs give the tokens of the whole text.
    monkeypatch.setattr(token_counts, "LONG_GAP", re.compile(token_counts.LONG_GAP.pattern.replace("10000", "3")))
    for gap in ("   ", " " * 33, "\n\n\n", " \n \t\t  ", "\r\n\r\n", "\u3000\xa0 \u2003", "\x1c   \x1c"):
        for text in (f"a{gap}b", f"{gap}1", f"x.{gap}", gap, f"'s{gap}'s{gap}\n.{gap}é"):
            assert encoding.encode(text) == encoding.words.encode_ordinary(text)


def test_boundary_rules():
    # Tokens of 3, 4 and 2 bytes over sections that end at 4, 5 and 9.
    lengths, ends = np.array([3, 4, 2]), np.array([4, 5, 9])
    assert tokens_by_section(lengths, ends, "first").tolist() == [2, 0, 1]
    assert tokens_by_section(lengths, ends, "most").tolist() == [1, 0, 2]
    assert tokens_by_section(np.array([2]), np.array([1, 2]), "most").tolist() == [1, 0]
    assert tokens_by_section(np.array([], np.int64), np.array([0]), "most").tolist() == [0]


def test_section_ends():
    assert section_ends(b"a\nb", b"\n").tolist() == [2, 3]
    assert section_ends(b"a\n", b"\n").tolist() == [2]
    assert section_ends(b"", b"\n").tolist() == [0]


def test_no_rows_and_unknown_rule(spark):
    assert section_token_counts(no_documents(spark)).count() == 0
    with pytest.raises(ValueError):
        section_token_counts(no_documents(spark), rule="last")
