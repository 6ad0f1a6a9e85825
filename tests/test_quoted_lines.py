"""Strict parsing of quoted update lines; the lines are made up for the test."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from deedlink.domain import SALE_COLUMNS
from deedlink.sources.updates import parse_update_lines, quarantine_update_lines


def line(fields):
    return ",".join('"' + f.replace('"', '""') + '"' for f in fields)


GOOD = ["{ID-1}", "100", "2020-01-01 00:00", "ZZ1 1AB", "F", "N", "L", "ROSE COURT, EAST WING", 'FLAT "A"',
        "MILL ROAD", "", "LONDON", "D", "GREATER LONDON", "A", "A"]


def lines_frame(spark, lines):
    import datetime as dt
    rows = [(i + 1, dt.date(2026, 1, 1), text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, release_month date, line string")


def test_well_formed_line_parses_with_commas_and_quotes(spark):
    parsed = parse_update_lines(lines_frame(spark, [line(GOOD)])).collect()
    assert len(parsed) == 1
    row = parsed[0].asDict()
    assert [row[c] for c in SALE_COLUMNS] == [v if v != "" else None for v in GOOD]


def test_malformed_lines_get_reasons(spark):
    texts = [
        line(GOOD),                       # well-formed
        "",                               # blank
        "   \t",                          # blank
        line(GOOD[:15]),                  # 15 fields
        line(GOOD + ["X"]),               # 17 fields
        line(GOOD)[:-5],                  # truncated: unterminated quote
        "<html><body>Service unavailable</body></html>",
        line(GOOD).replace('"100"', "100"),   # unquoted field
        line(GOOD) + "\n",                # trailing newline is not part of a record
        line(GOOD).replace('FLAT ""A""', 'FLAT "A"'),  # lone inner quote
    ]
    frame = lines_frame(spark, texts)
    reasons = {r["line_id"]: r["reason"] for r in quarantine_update_lines(frame).collect()}
    assert reasons == {2: "blank", 3: "blank", 4: "field_count", 5: "field_count", 6: "unparseable",
                       7: "unparseable", 8: "unparseable", 9: "unparseable", 10: "unparseable"}
    parsed = {r["line_id"] for r in parse_update_lines(frame).collect()}
    assert parsed == {1}
    assert parsed.isdisjoint(reasons) and parsed | set(reasons) == set(range(1, len(texts) + 1))


def test_repeated_lines_are_kept(spark):
    frame = lines_frame(spark, [line(GOOD), line(GOOD)])
    assert parse_update_lines(frame).count() == 2



@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.text(alphabet=st.sampled_from(list('ab ,"\'x1')), max_size=8),
                         min_size=16, max_size=16), min_size=1, max_size=20))
def test_encoded_records_parse_back(spark, records):
    parsed = {r["line_id"]: r.asDict() for r in parse_update_lines(lines_frame(spark, [line(f) for f in records])).collect()}
    assert len(parsed) == len(records)
    for i, fields in enumerate(records, start=1):
        assert [parsed[i][c] for c in SALE_COLUMNS] == [v if v != "" else None for v in fields]
