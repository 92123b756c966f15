"""From landed static-table documents to a monthly inflation series.

Each document is parsed once, on an executor, into two parallel arrays (class
tokens and cell texts of every ``<tr>``). Header choice, row skipping, width
filtering and the unpivot are then array expressions inside the document's own
row: the whole path is row-local, parallel by document, and never shuffles
rows of one document across the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from commodex import schemas
from commodex.functions import html as H
from commodex.functions.html import table_rows, unescape_once
from commodex.functions.html_grid import grids_of_documents
from commodex.functions import months as M
from commodex.functions.numbers import blank_fill, numeric_cast
from commodex.sources.payloads import embedded_table, is_json_object, static_table_scan

# Class of the header row of the statistics office's inflation tables.
HEADER_CLASS = "xl6311696"
# Leading table rows (titles and header) that are never data.
LEADING_ROWS = 3

_ROW_ARRAYS = [
    StructField("row_classes", ArrayType(ArrayType(StringType()))),
    StructField("row_cells", ArrayType(ArrayType(StringType()))),
]


def _parse_batches(batches):
    for pdf in batches:
        classes, cells = [], []
        for markup in pdf["html"]:
            rows = table_rows(unescape_once(markup))
            classes.append([c for c, _ in rows])
            cells.append([t for _, t in rows])
        out = pdf.drop(columns=["html"])
        out["row_classes"] = classes
        out["row_cells"] = cells
        yield out


def parse_documents(docs: DataFrame) -> DataFrame:
    """Replace ``html`` by ``rows``: ``array<struct<row_idx, classes, cells>>`` per document.

    Entities are decoded once, then the HTML parser decodes a second level.
    Parsing runs in the partitions of ``docs``; a landing read through
    :class:`commodex.sources.landed.Landing` is already spread over the cores.
    """
    keep = [f for f in docs.schema.fields if f.name != "html"]
    parsed = docs.mapInPandas(_parse_batches, StructType(keep + _ROW_ARRAYS))
    zipped = F.arrays_zip("row_classes", "row_cells")
    rows = F.transform(zipped, lambda r, i: F.struct(
        i.alias("row_idx"), r["row_classes"].alias("classes"), r["row_cells"].alias("cells")))
    return parsed.select(*[f.name for f in keep], rows.alias("rows"))


def header_of(rows: Column, css_class: str = HEADER_CLASS) -> Column:
    """Cells of the first row carrying ``css_class``; null when there is none."""
    classed = F.filter(rows, lambda r: F.array_contains(r["classes"], css_class))
    return F.try_element_at(classed, F.lit(1))["cells"]


def kept_rows(rows: Column, header: Column, n: int = LEADING_ROWS) -> Column:
    """Rows after the first ``n`` that are exactly as wide as the header."""
    return F.filter(rows, lambda r: (r["row_idx"] >= n) & (F.size(r["cells"]) == F.size(header)))


def html_table_rows(scanned: DataFrame) -> DataFrame:
    """Every ``<tr>`` of every document: ``doc_id, row_idx, classes, cells``."""
    parsed = parse_documents(scanned.where(F.col("html") != ""))
    rows = parsed.select("doc_id", F.explode("rows").alias("r"))
    return rows.select("doc_id", F.col("r.row_idx").cast("int").alias("row_idx"),
                       F.col("r.classes").alias("classes"), F.col("r.cells").alias("cells"))


def header_row_select(rows: DataFrame, css_class: str = HEADER_CLASS) -> DataFrame:
    """Per document, the cells of its first row whose classes contain ``css_class``."""
    classed = rows.where(F.array_contains("classes", css_class))
    return classed.groupBy("doc_id").agg(F.min_by("cells", "row_idx").alias("header"))


def skip_leading_rows(rows: DataFrame, n: int = LEADING_ROWS) -> DataFrame:
    """Rows from position ``n`` on: ``doc_id, row_idx, cells``."""
    return rows.where(F.col("row_idx") >= n).select("doc_id", "row_idx", "cells")


def row_arity_filter(skipped: DataFrame, headers: DataFrame) -> DataFrame:
    """Rows exactly as wide as their document's header."""
    joined = skipped.join(headers, "doc_id")
    return joined.where(F.size("cells") == F.size("header")).select("doc_id", "row_idx", "cells")


def document_grid(scanned: DataFrame, css_class: str = HEADER_CLASS, n: int = LEADING_ROWS) -> DataFrame:
    """Per document with a header: ``header`` and the kept data rows ``grid``."""
    parsed = parse_documents(scanned.where(F.col("html") != ""))
    with_header = parsed.withColumn("header", header_of(F.col("rows"), css_class))
    return (with_header.where(F.col("header").isNotNull())
            .withColumn("grid", kept_rows(F.col("rows"), F.col("header"), n))
            .drop("rows"))


def unpivot_grid(grid: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per kept row and header position after the first.

    ``bulan`` is the row's first cell, ``year`` the header text, ``value`` the
    cell text unchanged; blanks stay ``''``.
    """
    keep = list(keep or [])
    rows = grid.select("doc_id", *keep, "header", F.explode("grid").alias("r"))
    cells = rows.select(
        "doc_id", *keep, F.col("r.row_idx").cast("int").alias("row_idx"),
        F.col("r.cells")[0].alias("bulan"),
        F.posexplode(F.arrays_zip(F.col("header").alias("year"), F.col("r.cells").alias("value"))).alias("pos", "c"),
    )
    return cells.where(F.col("pos") >= 1).select(
        "doc_id", *keep, "row_idx", "bulan", F.col("c.year").alias("year"), F.col("c.value").alias("value"))


def rows_to_wide(grid: DataFrame) -> DataFrame:
    """Kept rows as ``bulan`` and a map from each later header text to its cell.

    A repeated header text keeps its later position.
    """
    rows = grid.select("doc_id", "header", F.explode("grid").alias("r"))
    pairs = F.slice(F.arrays_zip(F.col("header").alias("key"), F.col("r.cells").alias("value")),
                    2, F.greatest(F.size("header"), F.lit(1)))
    last = F.filter(pairs, lambda e, i: ~F.exists(
        F.slice(pairs, i + 2, F.greatest(F.size(pairs), F.lit(1))), lambda later: later["key"] == e["key"]))
    return rows.select("doc_id", F.col("r.row_idx").cast("int").alias("row_idx"),
                       F.col("r.cells")[0].alias("bulan"), F.map_from_entries(last).alias("fields"))


def table_precheck_reason(status: Column, body: Column) -> Column:
    """The rejection reasons that need no HTML parsing."""
    return (F.when(status != 200, "status")
            .when(~is_json_object(body), "not_json")
            .when(embedded_table(body) == "", "no_content"))


def gated_table_docs(docs: DataFrame, css_class: str = HEADER_CLASS) -> DataFrame:
    """Every landed document with ``reason`` and, when parsed, ``header`` and ``grid``.

    Reasons that need no parsing are found first; only documents that pass
    them are handed to the HTML parser, and the raw body is dropped before.
    """
    pre = F.col("_pre")
    checked = docs.withColumn("_pre", table_precheck_reason(F.col("status"), F.col("body")))
    with_html = (checked.withColumn("html", F.when(pre.isNull(), embedded_table(F.col("body"))).otherwise(""))
                 .drop("body"))
    parsed = parse_documents(with_html)
    header = header_of(F.col("rows"), css_class)
    return (parsed
            .withColumn("header", header)
            .withColumn("grid", kept_rows(F.col("rows"), header))
            .withColumn("reason", F.coalesce(pre, F.when(header.isNull(), F.lit("no_header"))))
            .drop("rows", "_pre"))


def newest_accepted_tables(docs: DataFrame, table_id: int | None = None, series: list[str] | None = None) -> DataFrame:
    """Newest accepted document per ``series`` (default: table_id): latest requested_at, then greatest doc_id."""
    if table_id is not None:
        docs = docs.where(F.col("table_id") == table_id)
    gated = gated_table_docs(docs).where(F.col("reason").isNull())
    # The parsed document rides along in max_by: each partition keeps only its
    # newest document per table before the shuffle, and nothing is parsed twice.
    newest = gated.groupBy(*(series or ["table_id"])).agg(
        F.max_by(F.struct(*gated.columns), F.struct("requested_at", "doc_id")).alias("d"))
    return newest.select("d.*")


def inflation_cells(grid: DataFrame, blank: str = "zero", keep: list[str] | None = None) -> DataFrame:
    """Unpivoted cells with month keys and numeric values (the published inflation shape)."""
    cells = unpivot_grid(grid, keep)
    month = M.month_start_parse(M.year_month_concat(F.col("year"), M.month_name_translate(F.col("bulan"))))
    return cells.select(
        *(keep or []), "doc_id", "row_idx", "bulan", "year", month.alias("month"),
        M.year_month_format(month).alias("year_month"),
        numeric_cast(blank_fill(F.col("value"), blank)).alias("value"),
    )


def inflation_series(docs: DataFrame, table_id: int = 1, blank: str = "zero") -> DataFrame:
    """Monthly inflation from the newest accepted table document of ``table_id``.

    Blank cells become 0.0 by default (as the published table has always had
    them) or null with ``blank='null'``; unparsable text is null.
    """
    cells = inflation_cells(newest_accepted_tables(docs, table_id), blank)
    return cells.select("bulan", "year", "month", "year_month", "value")


def inflation_warehouse(docs: DataFrame) -> DataFrame:
    """Newest accepted inflation table of every region as one long monthly table.

    Only month-name rows and four-digit-year columns are kept; blank and
    unparsable cells are null; of two rows naming the same month the later wins.
    """
    grid = newest_accepted_tables(docs)
    cells = unpivot_grid(grid, keep=["table_id", "region"])
    month = M.indonesian_period_month(F.col("year"), F.col("bulan"))
    valued = cells.select("table_id", "region", month.alias("month"), "row_idx",
                          numeric_cast(blank_fill(F.col("value"), "null")).alias("value"))
    return (valued.where(F.col("month").isNotNull())
            .groupBy("table_id", "month")
            .agg(F.max_by("region", "row_idx").alias("region"), F.max_by("value", "row_idx").alias("value"))
            .select("table_id", "region", "month", "value"))


def html_unescape(scanned: DataFrame) -> DataFrame:
    """``doc_id, text``: each scanned HTML string with its entities decoded once."""
    return scanned.select("doc_id", H.html_unescape(F.col("html")).alias("text"))


def cell_text(unescaped: DataFrame) -> DataFrame:
    """One row per ``<td>`` inside a ``<tr>``: ``doc_id, row_idx, cell_idx, text``."""
    return unescaped.where(F.col("text") != "").mapInPandas(H.cells_of_documents, schemas.HTML_CELL)


def merged_cell_tables(unescaped: DataFrame) -> DataFrame:
    """One row per ``<tr>`` with merged cells repeated wherever they reach: ``doc_id, row_idx, cells``."""
    return unescaped.where(F.col("text") != "").mapInPandas(grids_of_documents, "doc_id long, row_idx int, cells array<string>")


__all__ = [
    "HEADER_CLASS", "LEADING_ROWS", "parse_documents", "header_of", "kept_rows", "html_table_rows",
    "header_row_select", "skip_leading_rows", "row_arity_filter", "document_grid", "unpivot_grid",
    "rows_to_wide", "table_precheck_reason", "gated_table_docs", "newest_accepted_tables",
    "inflation_cells", "inflation_series", "inflation_warehouse", "html_unescape", "cell_text",
    "merged_cell_tables",
    "static_table_scan",
]
