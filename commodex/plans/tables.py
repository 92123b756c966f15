"""Static-table jobs: the published inflation table, its parts, and the inflation warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commodex.functions import months as M
from commodex.functions.numbers import blank_fill, numeric_cast
from commodex.operators import html_tables as T
from commodex.sources.landed import Landing
from commodex.sources.payloads import indicator_json_scan, static_table_scan


def _scan(spark: SparkSession, root: str) -> DataFrame:
    return static_table_scan(Landing(spark, root).table_docs())


def _grid(spark: SparkSession, root: str) -> DataFrame:
    return T.document_grid(_scan(spark, root))


def inflation_ytd(warehouse: DataFrame) -> DataFrame:
    """Year-to-date compounded inflation per table and month.

    Each frame holds at most the twelve months of one year of one table.
    """
    year = Window.partitionBy("table_id", F.year("month")).orderBy("month") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    factors = F.collect_list(F.when(F.col("value").isNotNull(), 1 + F.col("value") / 100)).over(year)
    product = F.aggregate(factors, F.lit(1.0), lambda acc, x: acc * x)
    complete = F.size(factors) == F.month("month")
    return warehouse.select("table_id", "month",
                            F.when(complete, (product - 1) * 100).alias("inflation_ytd"))


def run_inflation_series(spark: SparkSession, root: str) -> DataFrame:
    """The inflation table from the newest accepted national table document."""
    return T.inflation_series(Landing(spark, root).table_docs())


def run_inflation_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Newest accepted inflation table of every region as one long monthly table."""
    return T.inflation_warehouse(Landing(spark, root).table_docs())


def run_inflation_ytd(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-date compounded inflation per table and month."""
    return inflation_ytd(run_inflation_warehouse(spark, root))


def run_static_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The still-escaped HTML table string of every well-formed status-200 document."""
    return _scan(spark, root)


def run_html_unescape(spark: SparkSession, root: str) -> DataFrame:
    """Every scanned HTML string with its character entities decoded once."""
    return T.html_unescape(_scan(spark, root))


def run_html_table_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every table row of every document: position, classes and cell texts."""
    return T.html_table_rows(_scan(spark, root))


def run_cell_text(spark: SparkSession, root: str) -> DataFrame:
    """Every table cell of every document with its visible text."""
    return T.cell_text(T.html_unescape(_scan(spark, root)))


def run_header_row_select(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the cells of the first row carrying the header class."""
    return T.header_row_select(T.html_table_rows(_scan(spark, root)))


def run_skip_leading_rows(spark: SparkSession, root: str) -> DataFrame:
    """Table rows after each document's first three."""
    return T.skip_leading_rows(T.html_table_rows(_scan(spark, root)))


def run_row_arity_filter(spark: SparkSession, root: str) -> DataFrame:
    """Data rows exactly as wide as their document's header."""
    grid = _grid(spark, root)
    rows = grid.select("doc_id", F.explode("grid").alias("r"))
    return rows.select("doc_id", F.col("r.row_idx").cast("int").alias("row_idx"), F.col("r.cells").alias("cells"))


def run_rows_to_wide(spark: SparkSession, root: str) -> DataFrame:
    """Kept data rows as a month name and a header-keyed map of cells."""
    return T.rows_to_wide(_grid(spark, root))


def run_unpivot_years(spark: SparkSession, root: str) -> DataFrame:
    """One row per kept data row and year column, blanks kept."""
    return T.unpivot_grid(_grid(spark, root))


def run_month_name_translate(spark: SparkSession, root: str) -> DataFrame:
    """English month names of the kept data rows."""
    wide = T.rows_to_wide(_grid(spark, root))
    return wide.select("doc_id", "row_idx", "bulan", M.month_name_translate(F.col("bulan")).alias("month_en"))


def _concat(spark: SparkSession, root: str) -> DataFrame:
    cells = T.unpivot_grid(_grid(spark, root))
    text = M.year_month_concat(F.col("year"), M.month_name_translate(F.col("bulan")))
    return cells.select("doc_id", "row_idx", "year", "value", text.alias("year_month_text"))


def run_year_month_concat(spark: SparkSession, root: str) -> DataFrame:
    """'<year>-<English month>' texts of the unpivoted cells."""
    return _concat(spark, root).select("doc_id", "row_idx", "year", "year_month_text")


def run_month_start_parse(spark: SparkSession, root: str) -> DataFrame:
    """Month dates parsed from the year-and-month texts."""
    return _concat(spark, root).select("doc_id", "row_idx", "year",
                                       M.month_start_parse(F.col("year_month_text")).alias("month"))


def run_year_month_format(spark: SparkSession, root: str) -> DataFrame:
    """'yyyy-MM' texts of the parsed month dates."""
    month = M.month_start_parse(F.col("year_month_text"))
    return _concat(spark, root).select("doc_id", "row_idx", "year", M.year_month_format(month).alias("year_month"))


def run_blank_fill(spark: SparkSession, root: str) -> DataFrame:
    """Unpivoted cells with blanks replaced by '0', as the published table has them."""
    cells = T.unpivot_grid(_grid(spark, root))
    return cells.select("doc_id", "row_idx", "year", blank_fill(F.col("value")).alias("filled"))


def run_numeric_cast(spark: SparkSession, root: str) -> DataFrame:
    """Numbers of both services' measure texts: filled table cells and indicator values."""
    land = Landing(spark, root)
    cells = T.unpivot_grid(T.document_grid(static_table_scan(land.table_docs())))
    table = cells.select(F.lit("table").alias("source"), "doc_id", "row_idx", F.col("year").alias("item"),
                         numeric_cast(blank_fill(F.col("value"))).alias("number"))
    obs = indicator_json_scan(land.indicator_docs()).select(
        "doc_id", F.explode("datacontent").alias("time_period", "value"))
    indicator = obs.select(F.lit("indicator").alias("source"), "doc_id", F.lit(0).alias("row_idx"),
                           F.col("time_period").alias("item"), numeric_cast(F.col("value")).alias("number"))
    return table.unionByName(indicator)


def run_merged_cell_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every landed HTML table as a full grid, so that rows with merged cells keep their width."""
    return T.merged_cell_tables(T.html_unescape(_scan(spark, root)))
