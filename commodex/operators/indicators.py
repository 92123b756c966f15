"""Decoding coded-statistics documents into monthly observations.

A document carries ``datacontent`` (key -> value) and two code lists, ``tahun``
(year codes) and ``turtahun`` (month codes). Every step here is row-local: the
map is exploded in place and codes are resolved against the same row's lists,
so decoding never shuffles. Only choosing the newest document of a series
shuffles, and that aggregate carries four small columns, not the bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from commodex.functions import months as M
from commodex.functions import periods as P
from commodex.functions.numbers import numeric_cast
from commodex.sources.payloads import indicator_json_scan, parsed_reject_reason, with_parsed_body


def observations_explode(scanned: DataFrame) -> DataFrame:
    """One row per value-map entry: ``doc_id, time_period, value`` (value as text)."""
    return scanned.select("doc_id", F.explode("datacontent").alias("time_period", "value"))


def code_list_table(scanned: DataFrame) -> DataFrame:
    """``doc_id, member, code, label`` per distinct code of each list; the last repeat wins.

    Resolved inside each document's row, so building the table never shuffles.
    """
    members = []
    for member in ("tahun", "turtahun"):
        entries = scanned.select("doc_id", F.lit(member).alias("member"),
                                 F.explode(P.last_repeats(F.col(member))).alias("e"))
        members.append(entries.select("doc_id", "member", F.col("e.val").alias("code"),
                                      F.col("e.label").alias("label")))
    return members[0].unionByName(members[1])


def period_key_split(observations: DataFrame) -> DataFrame:
    """Year code (characters 6-8) and month code (from the ninth) of every key."""
    key = F.col("time_period")
    return observations.select("doc_id", "time_period",
                               P.year_code(key).alias("year_code"), P.month_code(key).alias("month_code"))


def annual_row_filter(observations: DataFrame, legacy_suffix: bool = False) -> DataFrame:
    """Drop annual-figure entries (month code 13), or every key ending in 13 in legacy mode."""
    return observations.where(~P.is_annual(F.col("time_period"), legacy_suffix))


def labelled_observations(scanned: DataFrame) -> DataFrame:
    """Observations with year and month labels from their own document's code lists.

    Each observation looks its codes up in its own row's lists, so labelling
    never joins or shuffles.
    """
    key = F.col("time_period")
    exploded = scanned.select("doc_id", "tahun", "turtahun",
                              F.explode("datacontent").alias("time_period", "value"))
    return exploded.select(
        "doc_id", "time_period", "value",
        P.code_label(F.col("tahun"), P.year_code(key)).alias("year_label"),
        P.code_label(F.col("turtahun"), P.month_code(key)).alias("month_label"),
    )


def period_code_lookup(scanned: DataFrame) -> DataFrame:
    """Year and month labels of every observation from its own document's lists."""
    return labelled_observations(scanned).select("doc_id", "time_period", "year_label", "month_label")


def period_label(scanned: DataFrame) -> DataFrame:
    """``'<year> <month>'`` label of every observation, null when a code is unknown."""
    lab = labelled_observations(scanned)
    return lab.select("doc_id", "time_period",
                      P.period_label(F.col("year_label"), F.col("month_label")).alias("label"))


def gated_indicator_docs(docs: DataFrame) -> DataFrame:
    """Landed documents with their rejection ``reason`` (null when accepted).

    The parsed body rides along (``_doc``), so decoding the accepted documents
    afterwards does not parse them again.
    """
    return with_parsed_body(docs).withColumn("reason", parsed_reject_reason())


def newest_accepted(docs: DataFrame, series: list[str]) -> DataFrame:
    """Per series, the accepted document with the latest ``requested_at`` (ties: greatest doc_id).

    One aggregate with partial aggregation: only one document per series and
    input partition crosses the shuffle.
    """
    accepted = gated_indicator_docs(docs).where(F.col("reason").isNull()).select(*docs.columns)
    # The document rides along in max_by: each partition keeps only its newest
    # document per series before the shuffle, so a series with many fetches
    # never gathers its bodies in one task, and no join back is needed.
    newest = accepted.groupBy(*series).agg(
        F.max_by(F.struct(*docs.columns), F.struct("requested_at", "doc_id")).alias("d"))
    return newest.select("d.*")


def policy_rate_rows(scanned: DataFrame, legacy_suffix: bool = False) -> DataFrame:
    """The published policy-rate rows of the scanned document(s)."""
    lab = annual_row_filter(labelled_observations(scanned), legacy_suffix)
    label = P.period_label(F.col("year_label"), F.col("month_label"))
    return lab.select(
        "time_period",
        numeric_cast(F.col("value")).alias("bi_rate"),
        label.alias("period_label"),
        M.month_key(label).alias("month"),
    )


def decode_observations(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Monthly observations of accepted documents: ``var_id, domain, month, value, doc_id``, and ``keep``.

    Annual figures are dropped, and so are entries whose year label is not a
    four-digit year or whose month label is not an Indonesian month name.
    """
    keep = keep or []
    scanned = indicator_json_scan(docs, keep=["var_id", "domain", *keep])
    key = F.col("time_period")
    exploded = scanned.select("doc_id", "var_id", "domain", *keep, "tahun", "turtahun",
                              F.explode("datacontent").alias("time_period", "value"))
    labelled = exploded.where(~P.is_annual(key)).select(
        "var_id", "domain", "doc_id", *keep, "value",
        P.code_label(F.col("tahun"), P.year_code(key)).alias("year_label"),
        P.code_label(F.col("turtahun"), P.month_code(key)).alias("month_label"),
    )
    month = M.indonesian_period_month(F.col("year_label"), F.col("month_label"))
    return (labelled.select("var_id", "domain", month.alias("month"),
                            numeric_cast(F.col("value")).alias("value"), "doc_id", *keep)
            .where(F.col("month").isNotNull()))


def indicator_warehouse(docs: DataFrame) -> DataFrame:
    """Observations of the newest accepted document of every ``(var_id, domain)``."""
    return decode_observations(newest_accepted(docs, ["var_id", "domain"]))


def indicator_revisions(docs: DataFrame) -> DataFrame:
    """Observations whose value differs between accepted fetches of the same series."""
    accepted = gated_indicator_docs(docs).where(F.col("reason").isNull()).drop("reason")
    obs = decode_observations(accepted).where(F.col("value").isNotNull())
    agg = obs.groupBy("var_id", "domain", "month").agg(
        F.count(F.lit(1)).alias("docs"),
        F.count_distinct("value").alias("versions"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return agg.where(F.col("versions") >= 2)


def month_gap_fill(series: DataFrame, keys: list[str]) -> DataFrame:
    """Every calendar month from each series' first to last month, gaps carried forward.

    A present month keeps its value (even null) with ``is_filled`` false; a
    missing month takes the latest earlier non-null value with ``is_filled``
    true. Each window holds one series, bounded by its months.
    """
    order = Window.partitionBy(*keys).orderBy("month")
    carried = F.last("value", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    # Each row stands for its own month and the missing ones up to the next row.
    until = F.greatest("month", F.add_months(F.lead("month").over(order), -1))
    months = F.explode(F.sequence("month", "until", F.expr("interval 1 month")))
    spans = (series.select(*keys, "month", "value", carried.alias("carried"), until.alias("until"))
             .withColumn("each", months).withColumn("is_filled", F.col("each") != F.col("month")))
    return spans.select(*keys, F.col("each").alias("month"),
                        F.when(F.col("is_filled"), F.col("carried")).otherwise(F.col("value")).alias("value"), "is_filled")


def indicator_coverage(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """How completely each variable and region is published, against the catalog.

    Per ``(var_id, domain)`` of ``observations`` (the indicator warehouse):
    first and last month with a value, the months with a value, the months
    missing inside that span, the catalog title, and whether the series starts
    after the catalog's first year. Series of variables missing from the
    catalog keep null catalog fields.
    """
    valued = observations.where(F.col("value").isNotNull())
    series = valued.groupBy("var_id", "domain").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.count_distinct("month").alias("months"))
    span = F.months_between("last_month", "first_month").cast("bigint") + 1
    titles = (catalog.select("var_id", "title", "first_year"))
    joined = series.join(titles, "var_id", "left")
    return joined.select(
        "var_id", "domain", "title", "first_month", "last_month", "months",
        (span - F.col("months")).alias("missing_months"),
        (F.year("first_month") > F.col("first_year")).alias("starts_after_catalog"),
    )
