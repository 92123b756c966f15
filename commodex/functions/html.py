"""HTML table text extraction, run on executors over Arrow batches.

The static-table service returns an HTML table whose markup is entity-escaped
inside JSON. Decoding happens in two levels: ``html.unescape`` once, then the
HTML parser decodes character references inside text a second time. Spark has
no HTML parser, so these small helpers run in ``pandas_udf`` / ``mapInPandas``
stages, one document at a time, parallel across documents.
"""

from __future__ import annotations

import html as _html
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def unescape_once(text: str | None) -> str | None:
    """Replace named and numeric character references by their characters, one level."""
    if text is None:
        return None
    return _html.unescape(text)


@F.pandas_udf(StringType())
def html_unescape(texts: pd.Series) -> pd.Series:
    """Vectorised :func:`unescape_once`."""
    return texts.map(unescape_once)


class TableCollector(HTMLParser):
    """Collects every ``<tr>`` with its class tokens and the text of its ``<td>`` cells.

    A cell's text is each text piece inside it (nested tags included) stripped
    of leading and trailing Unicode white space, joined with no separator. A
    ``<td>`` belongs to every ``<tr>`` it is nested in; ``<th>`` cells are not
    collected. An end tag closes the innermost open element of that name.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.rows: list[tuple[list[str], list[list[str]]]] = []
        self._open: list[tuple[str, object]] = []

    def handle_starttag(self, tag, attrs):
        if tag == "tr":
            classes = []
            for name, value in attrs:
                if name == "class" and value:
                    classes = value.split()
            row = (classes, [])
            self.rows.append(row)
            self._open.append(("tr", row))
        elif tag == "td":
            cell: list[str] = []
            for kind, item in self._open:
                if kind == "tr":
                    item[1].append(cell)
            self._open.append(("td", cell))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in ("tr", "td"):
            return
        for pos in range(len(self._open) - 1, -1, -1):
            if self._open[pos][0] == tag:
                del self._open[pos:]
                return

    def handle_data(self, data):
        piece = data.strip()
        if not piece:
            return
        for kind, item in self._open:
            if kind == "td":
                item.append(piece)


def table_rows(markup: str | None) -> list[tuple[list[str], list[str]]]:
    """``(classes, cell texts)`` of every ``<tr>`` in ``markup``, in document order."""
    if not markup:
        return []
    collector = TableCollector()
    collector.feed(markup)
    collector.close()
    return [(classes, ["".join(pieces) for pieces in cells]) for classes, cells in collector.rows]


def cells_of_documents(batches):
    """``mapInPandas`` body: one output row per ``<td>`` of each ``(doc_id, text)`` row.

    The input text is already unescaped once; the parser decodes the second level.
    """
    for pdf in batches:
        doc_ids, row_idx, cell_idx, texts = [], [], [], []
        for doc_id, markup in zip(pdf["doc_id"], pdf["text"]):
            for r, (_, cells) in enumerate(table_rows(markup)):
                for c, text in enumerate(cells):
                    doc_ids.append(doc_id)
                    row_idx.append(r)
                    cell_idx.append(c)
                    texts.append(text)
        yield pd.DataFrame({"doc_id": pd.Series(doc_ids, dtype="int64"),
                            "row_idx": pd.Series(row_idx, dtype="int32"),
                            "cell_idx": pd.Series(cell_idx, dtype="int32"),
                            "text": pd.Series(texts, dtype="object")})
