"""HTML tables with merged cells as full grids: a cell's text stands wherever the cell reaches."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd

from commodex.functions.html import TableCollector

WIDEST_CELL = 1000  # columns
SECTIONS = ("thead", "tbody", "tfoot")


def span(attrs: list[tuple[str, str | None]], name: str) -> int:
    """The whole number above 0 that an attribute gives, else 1."""
    digits = (dict(attrs).get(name) or "").strip()
    return max(1, int(digits.lstrip("0")[:9] or 0)) if digits.isascii() and digits.isdecimal() else 1


class GridCollector(TableCollector):
    """Collects ``<th>`` cells too, and what cells span and where the rows belong."""

    def __init__(self) -> None:
        super().__init__()
        self.spans: dict[int, tuple[int, int]] = {}
        self.places: list[tuple[int, int]] = []  # table and section of each row
        self._tables, self._count, self._section = [0], 0, 0

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._count += 1
            self._tables.append(self._count)
        if tag == "table" or tag in SECTIONS:
            self._section += 1
        super().handle_starttag("td" if tag == "th" else tag, attrs)
        if tag == "tr":
            self.places.append((self._tables[-1], self._section))
        elif tag in ("td", "th"):
            self.spans[id(self._open[-1][1])] = min(WIDEST_CELL, span(attrs, "colspan")), span(attrs, "rowspan")

    def handle_endtag(self, tag):
        if tag == "table" and len(self._tables) > 1:
            self._tables.pop()
        if tag == "table" or tag in SECTIONS:
            self._section += 1
        super().handle_endtag("td" if tag == "th" else tag)


def table_grid(markup: str | None) -> list[list[str | None]]:
    """The cells of every ``<tr>``; rows of one table are equally long, null where no cell reaches.

    A cell starts at the first free place of its row. Where cells overlap, the first one's text
    stays. A cell that spans rows ends with its table or its part of the table.
    """
    if not markup:
        return []
    collector = GridCollector()
    collector.feed(markup)
    collector.close()
    rows, widths, section = [], defaultdict(int), None
    for number, ((_, cells), place) in enumerate(zip(collector.rows, collector.places)):
        if place != section:
            reaching, section = defaultdict(list), place  # column: texts and the row at which each ends
        for column in list(reaching):
            reaching[column] = [(text, end) for text, end in reaching[column] if end > number]
            if not reaching[column]:
                del reaching[column]
        column = 0
        for pieces in cells:
            while column in reaching:
                column += 1
            wide, high = collector.spans[id(pieces)]
            for covered in range(column, column + wide):
                reaching[covered].append(("".join(pieces), number + high))
        rows.append({column: texts[0][0] for column, texts in reaching.items()})
        widths[place[0]] = max(widths[place[0]], max(reaching, default=-1) + 1)
    return [[row.get(i) for i in range(widths[table])] for row, (table, _) in zip(rows, collector.places)]


def grids_of_documents(batches):
    """``mapInPandas`` body: one output row per ``<tr>`` of each ``(doc_id, text)`` row."""
    for pdf in batches:
        for doc_id, markup in zip(pdf["doc_id"], pdf["text"]):
            grid = table_grid(markup)
            if grid:
                yield pd.DataFrame({"doc_id": doc_id, "row_idx": pd.Series(range(len(grid)), dtype="int32"), "cells": grid})
