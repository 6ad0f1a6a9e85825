"""Repeated lines against comparing all pairs of lines."""

from __future__ import annotations

import random

from llm.cases import WORDS, documents, no_documents, sentence, texts

from deedlink.llm.line_dedup import without_repeated_lines


def within_one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    same = next((i for i, c in enumerate(a) if c != b[i]), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def expected(rows: list[str | None], min_chars: int) -> list[str | None]:
    seen: list[str] = []
    out = []
    for text in rows:
        if text is None:
            out.append(None)
            continue
        kept = []
        for line in text.split("\n"):
            if not line.strip():
                kept.append(line)
                continue
            if line not in seen and not any(
                    within_one_edit(line, other) for other in seen if min(len(line), len(other)) >= min_chars):
                kept.append(line)
            seen.append(line)
        out.append("\n".join(kept))
    return out


def edited(rng: random.Random, line: str, edits: int) -> str:
    for _ in range(edits):
        at = rng.randrange(len(line) + 1)
        line = rng.choice((line[:at] + line[at + 1:], line[:at] + "é" + line[at:], line[:at] + "q" + line[at + 1:]))
    return line


def test_matches_all_pairs(spark):
    rng = random.Random(4)
    rows = [t for t in texts(groups=3) if len(t or "") < 20_000]
    for length in (3, 4, 9, 40, 300):
        line = sentence(rng, length)
        rows += ["\n".join(edited(rng, line, n) for n in (0, 1)) for _ in range(4)]
        rows += [edited(rng, line, n) for n in (2, 1, 0, 1)] + [line[1:], line[:-1], line + "!", rng.choice(WORDS) + line]
    found = {r.doc_id: r for r in without_repeated_lines(documents(spark, rows), min_chars=12).collect()}
    want = expected(rows, 12)
    assert [found[i].text for i in range(len(rows))] == want
    assert [found[i].n_lines - found[i].n_lines_dropped for i, t in enumerate(rows) if want[i]] == [
        len(t.split("\n")) for t in want if t]


def test_short_lines_repeat_exactly(spark):
    rows = ["Read more\n\n \n今日は晴れです。\nHome", "Read more\n\n \n今日は晴れです。\nHomes", "\u3000\nHome", "\u3000"]
    found = {r.doc_id: r.text for r in without_repeated_lines(documents(spark, rows)).collect()}
    assert [found[i] for i in range(4)] == ["Read more\n\n \n今日は晴れです。\nHome", "\n \nHomes", "\u3000", "\u3000"]


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(2, "a line to keep", 1), (2, "a line to keep", 1), (None, "a line to keep", 2), (3, None, 3), (4, "", 4)],
        "doc_id long, text string, n_lines int")
    rows = without_repeated_lines(docs, min_chars=5).collect()
    assert sorted((str(r.doc_id), r.text, r.n_lines, r.n_lines_dropped) for r in rows if r.text is not None) == [
        ("2", "", 1, 1), ("2", "", 1, 1), ("4", "", 1, 0), ("None", "a line to keep", 1, 0)]
    assert [(r.n_lines, r.n_lines_dropped) for r in rows if r.text is None] == [(0, 0)]
    empty = without_repeated_lines(no_documents(spark))
    assert empty.count() == 0 and set(no_documents(spark).columns) <= set(empty.columns)
