"""Coded-statistics jobs: the published policy-rate table and the indicator warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commodex.functions import months as M
from commodex.operators import indicators as I
from commodex.operators.html_tables import gated_table_docs, inflation_series
from commodex.sources.landed import Landing
from commodex.sources.payloads import indicator_json_scan

# Series of the central bank's policy rate: variable 1, national domain.
POLICY_RATE_VAR_ID = 1
NATIONAL_DOMAIN = "0000"


def policy_rate_docs(docs: DataFrame) -> DataFrame:
    """Documents of the national policy-rate series."""
    return docs.where((F.col("var_id") == POLICY_RATE_VAR_ID) & (F.col("domain") == NATIONAL_DOMAIN))


def policy_rate_series(docs: DataFrame, legacy_suffix: bool = False) -> DataFrame:
    """The policy-rate table from the newest accepted national policy-rate document.

    One row per value-map entry that is not an annual figure, with the rate as
    a double, the untranslated ``'<year> <month>'`` label and a month date.
    """
    newest = I.newest_accepted(policy_rate_docs(docs), ["var_id", "domain"])
    return I.policy_rate_rows(indicator_json_scan(newest), legacy_suffix)


def policy_rate_changes(rates: DataFrame) -> DataFrame:
    """Months in which the policy rate changed, with the size of the change.

    The series has one row per month, so the window over it is bounded by the
    number of months published.
    """
    known = rates.where(F.col("month").isNotNull() & F.col("bi_rate").isNotNull())
    order = Window.orderBy("month", "time_period")
    prev = F.lag("bi_rate").over(order)
    with_prev = known.select("month", "bi_rate", prev.alias("previous_rate"))
    return (with_prev.where(F.col("previous_rate").isNotNull() & (F.col("bi_rate") != F.col("previous_rate")))
            .select("month", "bi_rate", "previous_rate",
                    (F.col("bi_rate") - F.col("previous_rate")).alias("change")))


def payload_error_rows(indicator_docs: DataFrame, table_docs: DataFrame) -> DataFrame:
    """``source, doc_id, accepted, reason`` for every landed document of both services."""
    ind = I.gated_indicator_docs(indicator_docs).select(F.lit("indicator").alias("source"), "doc_id", "reason")
    tab = gated_table_docs(table_docs).select(F.lit("table").alias("source"), "doc_id", "reason")
    both = ind.unionByName(tab)
    return both.select("source", "doc_id", F.col("reason").isNull().alias("accepted"), "reason")


class RejectedDocument(Exception):
    """Raised by a gate in fail mode when a landed document is rejected."""


def payload_gate(indicator_docs: DataFrame, table_docs: DataFrame, on_error: str = "report") -> DataFrame:
    """Accept or reject each landed document with a reason.

    ``on_error='report'`` returns every document's outcome; ``'fail'`` raises
    :class:`RejectedDocument` on the first rejected document instead.
    """
    gated = payload_error_rows(indicator_docs, table_docs)
    if on_error == "fail":
        bad = gated.where(~F.col("accepted")).orderBy("source", "doc_id").first()
        if bad is not None:
            raise RejectedDocument(f"{bad['source']} document {bad['doc_id']} rejected: {bad['reason']}")
    elif on_error != "report":
        raise ValueError("on_error must be 'report' or 'fail'")
    return gated


def payload_error_summary(indicator_docs: DataFrame, table_docs: DataFrame) -> DataFrame:
    """Rejected documents counted by service and reason."""
    gated = payload_error_rows(indicator_docs, table_docs)
    return (gated.where(~F.col("accepted")).groupBy("source", "reason")
            .agg(F.count(F.lit(1)).alias("docs")))


def run_policy_rate_series(spark: SparkSession, root: str) -> DataFrame:
    """The policy-rate table from the newest accepted national document."""
    return policy_rate_series(Landing(spark, root).indicator_docs())


def run_indicator_json_scan(spark: SparkSession, root: str) -> DataFrame:
    """Value map and code lists of every well-formed status-200 document."""
    return indicator_json_scan(Landing(spark, root).indicator_docs())


def run_observations_explode(spark: SparkSession, root: str) -> DataFrame:
    """One row per value-map entry of every scanned document."""
    return I.observations_explode(indicator_json_scan(Landing(spark, root).indicator_docs()))


def run_code_list_table(spark: SparkSession, root: str) -> DataFrame:
    """Year and month code lookups of every scanned document (last repeat wins)."""
    return I.code_list_table(indicator_json_scan(Landing(spark, root).indicator_docs()))


def run_period_key_split(spark: SparkSession, root: str) -> DataFrame:
    """Year and month codes of every decoded key."""
    return I.period_key_split(run_observations_explode(spark, root))


def run_annual_row_filter(spark: SparkSession, root: str) -> DataFrame:
    """Decoded entries without the annual figures (month code 13)."""
    return I.annual_row_filter(run_observations_explode(spark, root))


def run_period_code_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Year and month labels of every decoded key from its own document's lists."""
    return I.period_code_lookup(indicator_json_scan(Landing(spark, root).indicator_docs()))


def run_period_label(spark: SparkSession, root: str) -> DataFrame:
    """'<year> <month>' labels of every decoded key, untranslated."""
    return I.period_label(indicator_json_scan(Landing(spark, root).indicator_docs()))


def run_indicator_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Observations of the newest accepted document of every variable and region."""
    return I.indicator_warehouse(Landing(spark, root).indicator_docs())


def run_indicator_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Observations whose value differs between accepted fetches of a series."""
    return I.indicator_revisions(Landing(spark, root).indicator_docs())


def run_month_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Indicator series made gap-free month by month, carried values flagged."""
    return I.month_gap_fill(run_indicator_warehouse(spark, root), ["var_id", "domain"])


def run_indicator_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Published span and missing months of every variable and region, with catalog details."""
    land = Landing(spark, root)
    return I.indicator_coverage(I.indicator_warehouse(land.indicator_docs()), land.catalog())


def run_policy_rate_changes(spark: SparkSession, root: str) -> DataFrame:
    """Months in which the published policy rate changed, with the change."""
    return policy_rate_changes(run_policy_rate_series(spark, root))


def run_payload_gate(spark: SparkSession, root: str) -> DataFrame:
    """Accept or reject every landed document of both services, with a reason."""
    land = Landing(spark, root)
    return payload_gate(land.indicator_docs(), land.table_docs())


def run_payload_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected landed documents counted by service and reason."""
    land = Landing(spark, root)
    return payload_error_summary(land.indicator_docs(), land.table_docs())


def run_month_key(spark: SparkSession, root: str) -> DataFrame:
    """Month keys of every label in the published policy-rate and inflation tables."""
    land = Landing(spark, root)
    labels = (policy_rate_series(land.indicator_docs()).select(F.col("period_label").alias("text"))
              .unionByName(inflation_series(land.table_docs()).select(F.col("year_month").alias("text"))))
    texts = labels.where(F.col("text").isNotNull()).distinct()
    return texts.select("text", M.month_key(F.col("text")).alias("month"))


# Expected-result SQL (DuckDB, landed tables as views under their names) for the
# published policy-rate table; the tests compare the Spark job with it.
POLICY_RATE_TABLE_SQL = r"""
WITH docs AS (
    SELECT doc_id, requested_at, body FROM indicator_payloads
    WHERE var_id = 1 AND domain = '0000' AND status = 200 AND json_valid(body)
      AND json_type(body) = 'OBJECT' AND json_type(body, '$.datacontent') = 'OBJECT'
      AND len(json_keys(body, '$.datacontent')) > 0),
doc AS (SELECT * FROM docs ORDER BY requested_at DESC, doc_id DESC LIMIT 1),
entries AS (SELECT t.k, doc.body FROM doc, unnest(json_keys(doc.body, '$.datacontent')) AS t(k)),
vals AS (SELECT k, json_extract_string(body, '$.datacontent."' || k || '"') AS v FROM entries),
years AS (SELECT json_extract_string(doc.body, '$.tahun[' || r.i || '].val') AS code,
                 json_extract_string(doc.body, '$.tahun[' || r.i || '].label') AS label, r.i
          FROM doc, range(CAST(coalesce(json_array_length(doc.body, '$.tahun'), 0) AS BIGINT)) AS r(i)),
months AS (SELECT json_extract_string(doc.body, '$.turtahun[' || r.i || '].val') AS code,
                  json_extract_string(doc.body, '$.turtahun[' || r.i || '].label') AS label, r.i
           FROM doc, range(CAST(coalesce(json_array_length(doc.body, '$.turtahun'), 0) AS BIGINT)) AS r(i)),
ylast AS (SELECT code, arg_max(label, i) AS label FROM years GROUP BY code),
mlast AS (SELECT code, arg_max(label, i) AS label FROM months GROUP BY code),
labelled AS (
    SELECT vals.k AS time_period, vals.v, y.label AS year_label, m.label AS month_label
    FROM vals LEFT JOIN ylast y ON y.code = substr(vals.k, 6, 3)
              LEFT JOIN mlast m ON m.code = substr(vals.k, 9)
    WHERE substr(vals.k, 9) <> '13'),
names AS (SELECT * FROM (VALUES ('Januari', 1), ('Februari', 2), ('Maret', 3), ('April', 4), ('Mei', 5),
                                ('Juni', 6), ('Juli', 7), ('Agustus', 8), ('September', 9), ('Oktober', 10),
                                ('November', 11), ('Desember', 12)) AS t(name, num))
SELECT time_period,
       CASE WHEN regexp_full_match(v, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*')
            THEN CAST(trim(v) AS DOUBLE) END AS bi_rate,
       year_label || ' ' || month_label AS period_label,
       CASE WHEN regexp_full_match(year_label, '[0-9]{4}') AND names.num IS NOT NULL
            THEN make_date(CAST(year_label AS INTEGER), names.num, 1) END AS month
FROM labelled LEFT JOIN names ON names.name = labelled.month_label
"""


def _observations_sql(documents: str) -> str:
    """Decoded monthly observations of the documents selected by ``documents`` (a CTE body)."""
    return rf"""
WITH accepted AS (
    SELECT doc_id, var_id, domain, requested_at, body FROM indicator_payloads
    WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.datacontent') = 'OBJECT' AND len(json_keys(body, '$.datacontent')) > 0),
chosen AS ({documents}),
entries AS (SELECT c.doc_id, c.var_id, c.domain, c.body, t.k
            FROM chosen c, unnest(json_keys(c.body, '$.datacontent')) AS t(k)),
codes AS (
    SELECT c.doc_id, m.member,
           json_extract_string(c.body, '$.' || m.member || '[' || r.i || '].val') AS code,
           json_extract_string(c.body, '$.' || m.member || '[' || r.i || '].label') AS label, r.i
    FROM chosen c, (VALUES ('tahun'), ('turtahun')) AS m(member),
         range(CAST(coalesce(json_array_length(c.body, '$.' || m.member), 0) AS BIGINT)) AS r(i)),
last_codes AS (SELECT doc_id, member, code, arg_max(label, i) AS label FROM codes GROUP BY ALL),
names AS (SELECT * FROM (VALUES ('Januari', 1), ('Februari', 2), ('Maret', 3), ('April', 4), ('Mei', 5),
                                ('Juni', 6), ('Juli', 7), ('Agustus', 8), ('September', 9), ('Oktober', 10),
                                ('November', 11), ('Desember', 12)) AS t(name, num)),
labelled AS (
    SELECT e.var_id, e.domain, e.doc_id, y.label AS year_label, names.num,
           json_extract_string(e.body, '$.datacontent."' || e.k || '"') AS v
    FROM entries e
    LEFT JOIN last_codes y ON y.doc_id = e.doc_id AND y.member = 'tahun' AND y.code = substr(e.k, 6, 3)
    LEFT JOIN last_codes m ON m.doc_id = e.doc_id AND m.member = 'turtahun' AND m.code = substr(e.k, 9)
    LEFT JOIN names ON names.name = m.label
    WHERE substr(e.k, 9) <> '13')
SELECT var_id, domain, make_date(CAST(year_label AS INTEGER), num, 1) AS month,
       CASE WHEN regexp_full_match(v, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*')
            THEN CAST(trim(v) AS DOUBLE) END AS value,
       doc_id
FROM labelled
WHERE regexp_full_match(year_label, '[0-9]{{4}}') AND num IS NOT NULL
"""


# Expected-result SQL (DuckDB) for the indicator warehouse: the newest accepted
# document of every variable and region, decoded.
INDICATOR_WAREHOUSE_SQL = _observations_sql(
    "SELECT * FROM accepted QUALIFY row_number() OVER "
    "(PARTITION BY var_id, domain ORDER BY requested_at DESC, doc_id DESC) = 1")

# Expected-result SQL (DuckDB) for indicator revisions over every accepted document.
INDICATOR_REVISIONS_SQL = f"""
WITH obs AS ({_observations_sql("SELECT * FROM accepted")})
SELECT var_id, domain, month, count(*) AS docs, count(DISTINCT value) AS versions,
       min(value) AS min_value, max(value) AS max_value
FROM obs WHERE value IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT value) >= 2
"""

# Expected-result SQL (DuckDB) for the months in which the policy rate changed.
POLICY_RATE_CHANGES_SQL = f"""
WITH rates AS ({POLICY_RATE_TABLE_SQL}),
known AS (SELECT month, time_period, bi_rate, lag(bi_rate) OVER (ORDER BY month, time_period) AS previous_rate
          FROM rates WHERE month IS NOT NULL AND bi_rate IS NOT NULL)
SELECT month, bi_rate, previous_rate, bi_rate - previous_rate AS change
FROM known WHERE previous_rate IS NOT NULL AND bi_rate <> previous_rate
"""

# Expected-result SQL (DuckDB) for the gap-free monthly indicator series.
MONTH_GAP_FILL_SQL = f"""
WITH obs AS ({INDICATOR_WAREHOUSE_SQL}),
bounds AS (SELECT var_id, domain, min(month) AS lo, max(month) AS hi FROM obs GROUP BY ALL),
calendar AS (SELECT var_id, domain, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month
             FROM bounds),
joined AS (SELECT c.var_id, c.domain, c.month, o.value, o.month IS NOT NULL AS present
           FROM calendar c LEFT JOIN obs o USING (var_id, domain, month))
SELECT var_id, domain, month,
       CASE WHEN present THEN value
            ELSE last_value(value IGNORE NULLS) OVER (PARTITION BY var_id, domain ORDER BY month
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS value,
       NOT present AS is_filled
FROM joined
"""
