"""HTML table extraction on invented pages with awkward markup."""

from __future__ import annotations

from deedlink.plans.catalog import build_allowlist, dropped_names
from deedlink.sources.html import html_table_rows

PAGES = [
    (1, "<html><p>intro</p><table><tr><th>Name</th><th>Kind</th></tr>"
        "<tr><td><b><a href='x'>Ashmere</a></b></td><td>Outer &amp; inner</td></tr>"
        "<tr><td>Brackwood[note 2]</td><td></td></tr>"
        "<tr><td>Coldharbour [note 1]</td><td>x</td></tr>"
        "<tr><td>Elder\nwick</td><td>y</td></tr>"
        "<tr><th>Term</th><td>Definition <i>here</i></td></tr>"
        "<tr><th>Only heading</th></tr>"
        "</table><table><tr><th>Second</th></tr><tr><td>ignored</td></tr></table></html>"),
    (2, "<html><body>no table</body></html>"),
    (3, "<table><tr><th>Only header</th></tr></table>"),
    (4, "<table><tr><th>H</th></tr><tr><td>Unclosed cell"),
]


def test_first_table_rows(spark):
    pages = spark.createDataFrame(PAGES, "page_id bigint, html string")
    rows = {(r["page_id"], r["row_no"]): r for r in html_table_rows(pages).collect()}
    assert set(rows) == {(1, 1), (1, 2), (1, 3), (1, 4), (1, 5), (1, 6), (4, 1)}
    assert rows[(1, 1)]["headers"] == ["Name", "Kind"]
    assert rows[(1, 1)]["cells"] == ["Ashmere", "Outer & inner"]
    assert rows[(1, 2)]["cells"] == ["Brackwood[note 2]", ""]
    assert rows[(1, 4)]["cells"] == ["Elder\nwick", "y"]
    assert rows[(1, 5)]["row_headers"] == ["Term"] and rows[(1, 5)]["cells"] == ["Definition here"]
    assert rows[(1, 6)]["cells"] == []
    assert rows[(4, 1)]["cells"] == ["Unclosed cell"]


def test_allowlist_and_dropped_names(spark):
    pages = spark.createDataFrame(PAGES[:1], "page_id bigint, html string")
    table = html_table_rows(pages)
    codes = spark.createDataFrame([("X1", "Ashmere", "London"), ("X2", "Brackwood", "London"),
                                   ("X3", "Coldharbour", "London"), ("X4", "Elderwick", "Shires")],
                                  "Code string, Description string, region string")
    assert sorted(tuple(r) for r in build_allowlist(table, codes).collect()) == [
        ("X1", "Ashmere"), ("X2", "Brackwood"), ("X4", "Elderwick")]
    dropped = sorted((r["row_no"], r["cleaned_name"]) for r in dropped_names(table, codes).collect())
    assert dropped == [(3, "Coldharbour "), (5, "Definition here")]
