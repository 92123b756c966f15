"""Scans of landed statistics-service responses.

Both services answer with JSON. The coded-statistics service carries a value
map and two code lists; the static-table service wraps an entity-escaped HTML
table in ``data.table``. Parsing is native (``from_json``,
``get_json_object``), row-local and shuffle-free.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commodex import schemas


def empty_values() -> Column:
    """An empty value map."""
    return F.create_map().cast("map<string,string>")


def empty_codes() -> Column:
    """An empty code list."""
    return F.array().cast("array<struct<val:string,label:string>>")


def is_json_object(body: Column) -> Column:
    """True when ``body`` is exactly one JSON object (not an array, scalar or HTML, nothing after it)."""
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(body).isNotNull() & alone, F.lit(False))


# A number, after whatever strings and other characters stand between it and the number before.
NEXT_NUMBER = r'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'


def parsed_indicator_body(body: Column) -> Column:
    """The value map and code lists of a coded-statistics body.

    Numbers are quoted first, so that a value keeps its digits as written (``8.50``, ``1e3``).
    """
    return F.from_json(F.regexp_replace(body, NEXT_NUMBER, '$1"$2"'), schemas.INDICATOR_BODY)


def with_parsed_body(docs: DataFrame) -> DataFrame:
    """Add ``_doc`` (the parsed body) and ``_is_object`` once, for every later step to share."""
    if "_doc" in docs.columns:
        return docs
    return docs.withColumn("_doc", parsed_indicator_body(F.col("body"))) \
        .withColumn("_is_object", is_json_object(F.col("body")))


def indicator_json_scan(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Value map and code lists of every status-200 JSON-object response.

    Values are kept as text (a JSON number's literal, or a string's content);
    a missing member becomes an empty map or list. ``keep`` names document
    columns to carry along. A body already parsed by :func:`with_parsed_body`
    is not parsed again.
    """
    keep = list(keep or [])
    parsed = with_parsed_body(docs)
    ok = parsed.where((F.col("status") == 200) & F.col("_is_object"))
    return ok.select(
        "doc_id", *keep,
        F.coalesce(F.col("_doc.datacontent"), empty_values()).alias("datacontent"),
        F.coalesce(F.col("_doc.tahun"), empty_codes()).alias("tahun"),
        F.coalesce(F.col("_doc.turtahun"), empty_codes()).alias("turtahun"),
    )


def embedded_table(body: Column) -> Column:
    """The string at ``data.table``, still entity-escaped; ``''`` when missing."""
    return F.coalesce(F.get_json_object(body, "$.data.table"), F.lit(""))


def static_table_scan(docs: DataFrame) -> DataFrame:
    """``doc_id, html`` of every status-200 JSON-object response."""
    ok = docs.where((F.col("status") == 200) & is_json_object(F.col("body")))
    return ok.select("doc_id", embedded_table(F.col("body")).alias("html"))


def parsed_reject_reason() -> Column:
    """First rejection reason of a document with :func:`with_parsed_body`, null when accepted."""
    content = F.coalesce(F.col("_doc.datacontent"), empty_values())
    return (F.when(F.col("status") != 200, "status")
            .when(~F.col("_is_object"), "not_json")
            .when(F.size(content) == 0, "no_content"))
