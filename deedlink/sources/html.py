"""HTML tables in stored pages, as rows of cell texts.

Pages are parsed on the executors with the standard library's HTML parser,
one Arrow batch of pages at a time (``mapInPandas``); only the first table of
each page is read. Cell text is everything inside the cell, nested elements
included, with entities decoded and nothing trimmed.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

import deedlink.sources.html as _this

# Worker functions travel by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(_this)

TABLE_ROWS_SCHEMA = ("page_id bigint, row_no int, headers array<string>, "
                     "cells array<string>, row_headers array<string>")


class _FirstTableParser(HTMLParser):
    """Collects the cells of the first table element of a document."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.state = "before"
        self.rows: list[list[tuple[str, str]]] = []
        self._cell: tuple[str, list[str]] | None = None

    def _close_cell(self) -> None:
        if self._cell is not None:
            tag, parts = self._cell
            self.rows[-1].append((tag, "".join(parts)))
            self._cell = None

    def handle_starttag(self, tag, attrs):
        if self.state == "before" and tag == "table":
            self.state = "in"
            return
        if self.state != "in":
            return
        if tag == "tr":
            self._close_cell()
            self.rows.append([])
        elif tag in ("td", "th"):
            self._close_cell()
            if not self.rows:
                self.rows.append([])
            self._cell = (tag, [])

    def handle_endtag(self, tag):
        if self.state != "in":
            return
        if tag in ("td", "th", "tr"):
            self._close_cell()
        elif tag == "table":
            self._close_cell()
            self.state = "done"

    def handle_data(self, data):
        if self.state == "in" and self._cell is not None:
            self._cell[1].append(data)

    def finish(self) -> list[list[tuple[str, str]]]:
        self.close()
        self._close_cell()
        return self.rows


def first_table(html: str) -> list[list[tuple[str, str]]]:
    """Rows of the first table as lists of (tag, text) cells; an unclosed table
    ends at the end of the page."""
    parser = _FirstTableParser()
    parser.feed(html or "")
    return parser.finish()


def _table_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in batches:
        out = {"page_id": [], "row_no": [], "headers": [], "cells": [], "row_headers": []}
        for page_id, html in zip(pages["page_id"], pages["html"]):
            rows = first_table(html)
            if len(rows) < 2:
                continue
            headers = [text for tag, text in rows[0] if tag == "th"]
            for row_no, row in enumerate(rows[1:], start=1):
                out["page_id"].append(int(page_id))
                out["row_no"].append(row_no)
                out["headers"].append(headers)
                out["cells"].append([text for tag, text in row if tag == "td"])
                out["row_headers"].append([text for tag, text in row if tag == "th"])
        if out["page_id"]:
            yield pd.DataFrame(out)


def html_table_rows(pages: DataFrame) -> DataFrame:
    """(page_id, row_no, headers, cells, row_headers) for every row after the
    first of each page's first table; ``row_no`` 1 is the table's second row."""
    return pages.select("page_id", "html").mapInPandas(_table_rows, TABLE_ROWS_SCHEMA)
