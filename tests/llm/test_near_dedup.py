"""Near duplicates against comparing all pairs of shingle sets."""

from __future__ import annotations

import random

import numpy as np
from llm.cases import WORDS, documents, no_documents, sentence, texts

from deedlink.llm import near_dedup
from deedlink.llm.near_dedup import near_duplicates


def shingles(text: str | None, size: int) -> set:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(rows: list[str | None], size: int, percent: int) -> list[int]:
    """The smallest index reachable from each text, by comparing every pair."""
    sets = [shingles(t, size) for t in rows]
    root = list(range(len(rows)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [find(i) for i in range(len(rows))]


def near_copies(count: int, seed: int = 3) -> list[str]:
    """Copies of one text with a few words changed each: many pairs are close to the threshold."""
    rng = random.Random(seed)
    base = sentence(rng, 150).split(" ")
    out = []
    for _ in range(count):
        words = list(base)
        for _ in range(rng.randrange(1, 7)):
            words[rng.randrange(len(words))] = rng.choice(WORDS) + str(rng.randrange(99))
        out.append(" ".join(words))
    return out


def test_matches_all_pairs(spark):
    rows = texts() + near_copies(60)
    expected = components(rows, 4, 80)
    found = {r.doc_id: r for r in near_duplicates(documents(spark, rows), words=4).collect()}
    assert len(found) == len(rows)
    assert [found[i].component_id for i in range(len(rows))] == expected
    assert [found[i].n_shingles for i in range(len(rows))] == [len(shingles(t, 4)) for t in rows]
    assert all(found[i].kept == (expected[i] == i) for i in found)


def test_groups_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SKETCHES", 7)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 900)
    rows = near_copies(40, seed=8)
    found = {r.doc_id: r.component_id for r in near_duplicates(documents(spark, rows), words=4).collect()}
    assert [found[i] for i in range(len(rows))] == components(rows, 4, 80)


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    shared, own = rng.integers(0, 2 ** 64, (2, 4_000), np.uint64)
    one = near_dedup.registers(shared)
    near = near_dedup.registers(np.concatenate((shared[:3_800], own[:200])))
    far = near_dedup.registers(np.concatenate((shared[:1_000], own[:3_000])))
    assert near_dedup.may_reach(0.8, one, np.stack((one, near, far))).tolist() == [True, True, False]


def test_no_rows(spark):
    assert near_duplicates(no_documents(spark)).count() == 0
