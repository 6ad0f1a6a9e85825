"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from llm.cases import documents, no_documents, texts
from llm.test_line_dedup import edited, within_one_edit

from deedlink.llm.spelling import document_words, spelling_variants


def expected(words: Counter) -> dict[str, tuple]:
    n = {w: k for w, k in words.items() if len(w) >= 5 and k >= 3}
    near = {w: [o for o in n if o != w and within_one_edit(w, o)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-n[o], o), default=None)
        if best is not None and n[best] >= 2 * n[w]:
            form[w] = best

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def test_matches_all_pairs(spark):
    rng = random.Random(3)
    words: Counter = Counter({"aaaaa": 4, "aaaaaa": 9, "aaaaaaa": 30, "word": 50, "words": 50, "sword": 2, "äpfel": 6, "apfel": 3})
    for _ in range(30):
        word = "".join(rng.choice("abñ") for _ in range(rng.choice([4, 5, 6, 7, 12])))
        for edits in (0, 1, 1, 2):
            words[edited(rng, word, edits)] += rng.choice([1, 3, 4, 8, 20])
    rows = [(w, 1) for w, n in words.items() for _ in range(n)] + [(None, 1)] * 5
    found = spelling_variants(spark.createDataFrame(rows, "word string, n int")).collect()
    assert {r.word: tuple(r)[1:] for r in found} == expected(words)


def test_words_of_odd_documents(spark):
    docs = documents(spark, ["Grün grün, GRÜN\n1st×2", None, "", "—"])
    assert sorted(r.word for r in document_words(docs).collect()) == ["grÜn", "grün", "grün", "st×"]
    rows = texts(groups=2)
    found = spelling_variants(document_words(documents(spark, rows))).collect()
    assert len(found) == len({r.word for r in found}) > 5
    assert spelling_variants(document_words(no_documents(spark))).count() == 0
