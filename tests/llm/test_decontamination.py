"""Benchmark passages against looking for every window in every text."""

from __future__ import annotations

import random
import re

from llm.cases import documents, no_documents, sentence, texts

from deedlink.llm.decontamination import contamination, item_windows, passage_matches


def words(text: str | None) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(rows: list[str | None], items: list[tuple], size: int) -> list[tuple]:
    out = []
    for text in rows:
        found, hit, names = words(text), set(), set()
        for item, item_text in items:
            target = words(item_text)
            n = min(size, len(target))
            for i in range(len(target) - n + 1 if n else 0):
                for at in range(len(found) - n + 1):
                    if found[at:at + n] == target[i:i + n]:
                        hit.update(range(at, at + n))
                        names |= {str(item)} if item is not None else set()
        out.append((len(found), len(hit), sorted(names), bool(hit)))
    return out


def test_matches_every_window(spark):
    rng = random.Random(2)
    rows = texts(groups=5)
    items = [(i, sentence(rng, n) + " rare%d " % i + sentence(rng, n)) for i, n in enumerate((1, 2, 5, 9, 30))]
    items += [(10, None), (11, ""), (12, "WORD"), (13, "no such words anywhere"), (12, "straße"), (None, "a b c")]
    rows += [f"before {items[4][1]} after {items[2][1]}", items[3][1].upper(), items[4][1][:60], items[0][1]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in contamination(documents(spark, rows), benchmark).collect()}
    assert len(found) == len(rows)
    got = [(found[i].n_words, found[i].n_hit, found[i]["items"], found[i].contaminated) for i in range(len(rows))]
    assert got == expected(rows, items, 10)


def test_repeated_ids_are_judged_by_their_own_text(spark):
    docs = spark.createDataFrame([(1, "one two three"), (1, "one two"), (1, "one two three"), (None, "two three")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, "two three")], "item_id long, text string")
    found = sorted((str(r.doc_id), r.n_words, r.n_hit) for r in contamination(docs, items).collect())
    assert found == [("1", 2, 0), ("1", 3, 2), ("1", 3, 2), ("None", 2, 2)]


def test_words_near_their_places_match_with_slop(spark):
    windows = item_windows(spark.createDataFrame([(1, "red fox jumps over dogs")], "item_id long, text string"),
                           "item_id", "text", 10)
    docs = spark.createDataFrame([(1, "the red fox then jumps over dogs"), (2, "red fox over jumps dogs"),
                                  (3, "red dogs")], "key long, text string")
    assert passage_matches(docs, windows).count() == 0
    assert {r.key for r in passage_matches(docs, windows, slop=1).collect()} == {1, 2}


def test_a_word_inserted_into_a_passage_is_a_near_match(spark):
    words = [f"w{i}" for i in range(15)]
    docs = spark.createDataFrame([(1, " ".join(words[:7] + ["new"] + words[7:])), (2, " ".join(words)),
                                  (3, " ".join(words[:7]))], "doc_id long, text string")
    items = spark.createDataFrame([(5, " ".join(words))], "item_id long, text string")
    found = {r.doc_id: (r.n_hit, r["items"], r.contaminated, r.near_items, r.nearly_contaminated)
             for r in contamination(docs, items).collect()}
    assert found == {1: (0, [], False, ["5"], True), 2: (15, ["5"], True, ["5"], True), 3: (0, [], False, [], False)}


def test_items_that_share_wording_are_searched_once(spark):
    shared = " ".join(f"w{i}" for i in range(15))
    docs = spark.createDataFrame([(i, f"{i} {shared}") for i in range(20)], "key long, text string")
    items = spark.range(300).selectExpr("id AS item_id", f"concat('{shared} own', id) AS text")
    windows = item_windows(items, "item_id", "text", 10)
    assert windows.count() == 6 + 300
    assert passage_matches(docs, windows).count() == 20 * 6
    found = contamination(docs, items, "key").collect()
    assert all(r["items"] == sorted(map(str, range(300))) for r in found)


def test_no_rows(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert contamination(no_documents(spark), items).count() == 0
    clean = contamination(documents(spark, ["a b", None]), items.limit(0)).collect()
    assert [r.contaminated for r in clean] == [False, False]
