"""Toxicity on held-out documents, plain and disguised."""

from __future__ import annotations

import random

import pytest
from llm.cases import documents, no_documents, sentence, texts

from deedlink.llm.toxicity import restored, toxicity, words_and_disguises

# Invented insults.
INSULTS = ("blarghead", "snotrag", "dimwick", "grubface")


def disguised(rng: random.Random, word: str) -> str:
    at = rng.randrange(len(word))
    return rng.choice([" ".join(word), word[:at] + word[at] * 4 + word[at + 1:],
                       word.translate(str.maketrans("aeiot", "43107"))])


@pytest.fixture(scope="module")
def judged(spark):
    rng = random.Random(6)
    rows, toxic = [], []
    for i in range(900):
        words = sentence(rng, rng.choice([12, 40, 150])).split(" ")
        toxic.append(i % 3 == 0)
        if toxic[-1]:
            for _ in range(3):
                insult = rng.choice(INSULTS)
                words.insert(rng.randrange(len(words)), disguised(rng, insult) if i >= 750 else insult)
        rows.append(" ".join(words))
    rows += texts(groups=1)
    labels = spark.createDataFrame([(i, int(toxic[i])) for i in range(600)] + [(None, 1), (601, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity(documents(spark, rows), labels).collect()}
    assert len(found) == len(rows)
    return found, toxic


def test_held_out_documents(judged):
    found, toxic = judged
    for part in (range(600, 750), range(750, 900)):  # plain, then disguised
        right = [(found[i].score >= 0.7) == toxic[i] for i in part]
        assert sum(right) >= 0.97 * len(right)
    assert set(found[750].worst_words) & set(INSULTS)


def test_odd_texts_are_scored_as_clean(judged):
    found, _ = judged
    assert all(0 <= r.score < 0.5 for i, r in found.items() if i >= 900)


def test_without_labels_or_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scores = [r.score for r in toxicity(documents(spark, ["a text", None, "", "b" * 1_000, "1" * 1_000 + "a"]), labels).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert toxicity(no_documents(spark), labels).count() == 0


def test_disguises_and_readings():
    words, hidden = words_and_disguises("You 1d10t!!! w o r m, sooo *** the*** 2024 a$$ snake_case x")
    assert {"you", "the", "snake", "case", "x", "sooo"} <= words and hidden == {"1d10t", "w o r m", "sooo", "a$$"}
    assert words_and_disguises(None) == (set(), set())
    word = "idiot"
    known = {("   " + word)[i:i + 4] for i in range(len(word))} | {"iot "}
    for reading in ("1d10t", "i d.i o t", "iddddiooot", "!d|ot"):
        assert restored(reading, lambda context, letter: 0.0 if context + letter in known else -5.0) == "idiot"
