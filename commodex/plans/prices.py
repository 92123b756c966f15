"""Daily price jobs: the published price table and the long-lived merged table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commodex import schemas
from commodex.operators import bars as B
from commodex.operators.backfill import backfill_plan
from commodex.plans.periods import latest_day, period_months, trailing_window
from commodex.session import empty_like
from commodex.sources.landed import Landing


def _listed(bars: DataFrame, dim: DataFrame, tickers: list[str] | None) -> DataFrame:
    if tickers is None:
        return B.known_ticker_semi_join(bars, dim)
    return bars.where(F.col("ticker").isin(list(tickers)))


def price_history_scan(bars: DataFrame, dim: DataFrame, tickers: list[str] | None = None,
                       period: str | int | None = "1y", as_of=None) -> DataFrame:
    """Landed bars of the listed tickers within a trailing period, as landed.

    ``tickers`` defaults to every dimension ticker (exact match). ``as_of``
    defaults to the latest trading day among landed rows of those tickers.
    Ticker and day bounds are plain predicates, so they prune the scan.
    """
    listed = _listed(bars, dim, tickers)
    if as_of is None:
        as_of = latest_day(listed)
        if as_of is None:
            return listed.limit(0)
    return listed.where(trailing_window(F.col("Date"), as_of, period_months(period)))


def union_histories(*frames: DataFrame) -> DataFrame:
    """Concatenate ticker histories by column name, keeping every duplicate."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def union_ticker_histories(bars: DataFrame, dim: DataFrame, tickers: list[str] | None = None) -> DataFrame:
    """Every landed row of the listed tickers; nothing merged or removed."""
    return _listed(bars, dim, tickers)


def commodity_prices(bars: DataFrame, dim: DataFrame, runs: DataFrame,
                     period: str | int | None = "1y", as_of=None) -> DataFrame:
    """The published daily price table: one bar per commodity and trading day.

    Known tickers only (exact match). Within the trailing period ending at
    ``as_of`` the landed row of the latest-started run wins, then the latest
    landing, then the greater close and volume; a row without a run sorts
    first. No matching rows give a typed empty table.
    """
    spark = bars.sparkSession
    known = B.known_ticker_semi_join(bars, dim)
    if as_of is None:
        as_of = latest_day(known)
        if as_of is None:
            return empty_like(spark, schemas.PRICE_TABLE)
    window = bars.where(trailing_window(F.col("Date"), as_of, period_months(period)))
    prepared = B.known_bars_with_runs(window, dim, runs, "left")
    return B.latest_versions(prepared, ["commodity_id", "date"]).select(*B.PUBLISHED_COLUMNS)


def run_commodity_prices(spark: SparkSession, root: str) -> DataFrame:
    """The price table computed from the landing folder ``root`` (not published)."""
    land = Landing(spark, root)
    return commodity_prices(land.bars(), land.dim(), land.runs())


def run_ohlcv_project(spark: SparkSession, root: str) -> DataFrame:
    """Landed bars as ticker, trading day and the five lower-case measures; every row kept."""
    return B.ohlcv_project(Landing(spark, root).bars())


def run_known_ticker_semi_join(spark: SparkSession, root: str) -> DataFrame:
    """Landed bars whose ticker is in the instrument dimension (exact match)."""
    land = Landing(spark, root)
    return B.known_ticker_semi_join(land.bars(), land.dim())


def run_commodity_id_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Projected bars of known tickers with their commodity id."""
    land = Landing(spark, root)
    return B.commodity_id_lookup(B.ohlcv_project(land.bars()), land.dim())


def run_bar_output_columns(spark: SparkSession, root: str) -> DataFrame:
    """Looked-up bars in the published column order (open, close, high, low)."""
    land = Landing(spark, root)
    return B.bar_output_columns(B.commodity_id_lookup(B.ohlcv_project(land.bars()), land.dim()))


def run_price_history_scan(spark: SparkSession, root: str) -> DataFrame:
    """Landed bars of every dimension ticker within the trailing year, as landed."""
    land = Landing(spark, root)
    return price_history_scan(land.bars(), land.dim())


def run_union_ticker_histories(spark: SparkSession, root: str) -> DataFrame:
    """All landed bars of the dimension's tickers, duplicates kept."""
    land = Landing(spark, root)
    return union_ticker_histories(land.bars(), land.dim())


def run_bar_dedup_latest(spark: SparkSession, root: str) -> DataFrame:
    """Newest landed version of every ticker-day, with its landing count."""
    land = Landing(spark, root)
    return B.bar_dedup_latest(land.bars(), land.runs())


def run_bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Ticker-days whose landed versions disagree, with the range of revised closes."""
    return B.bar_revisions(Landing(spark, root).bars())


def run_late_bar_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Bars that landed more than a day after their fetch run started."""
    land = Landing(spark, root)
    return B.late_bar_arrivals(land.bars(), land.runs())


def run_fetch_run_audit(spark: SparkSession, root: str) -> DataFrame:
    """Requested against landed tickers and landed rows for every fetch run."""
    land = Landing(spark, root)
    return B.fetch_run_audit(land.runs(), land.bars())


def run_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """The merged daily table of every landed run, computed in one pass."""
    land = Landing(spark, root)
    return B.daily_bars(land.bars(), land.dim(), land.runs())


def run_prices_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Every state of the merged daily table with the time in which it held."""
    land = Landing(spark, root)
    return B.prices_as_known(land.bars(), land.dim(), land.runs())


def run_fetch_backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    """Day ranges to fetch again per commodity, with the reason why they are missing."""
    land = Landing(spark, root)
    return backfill_plan(land.dim(), land.bars(), land.read("fetch_windows"))


# Expected-result SQL (DuckDB, landed tables as views under their names) stating what
# the price queries return; the tests compare the Spark jobs with it.

PRICES_AS_KNOWN_SQL = """
WITH landed AS (SELECT d.commodity_id, CAST(b."Date" AS DATE) AS date, b."Open" AS open, b."Close" AS close,
                       b."High" AS high, b."Low" AS low, b."Volume" AS volume, b.fetched_at, r.started_at
                FROM futures_bars b JOIN commodity_dim d USING (ticker) JOIN fetch_runs r ON r.run_id = b.fetch_id),
times AS (SELECT DISTINCT commodity_id, date, fetched_at AS t FROM landed),
states AS (SELECT t.t, l.* FROM times t JOIN landed l
           ON l.commodity_id = t.commodity_id AND l.date = t.date AND l.fetched_at <= t.t
           QUALIFY row_number() OVER (PARTITION BY t.commodity_id, t.date, t.t
                       ORDER BY l.started_at DESC, l.fetched_at DESC, l.close DESC NULLS LAST, l.volume DESC NULLS LAST,
                                l.open DESC NULLS LAST, l.high DESC NULLS LAST, l.low DESC NULLS LAST) = 1),
changes AS (SELECT * FROM states WINDOW w AS (PARTITION BY commodity_id, date ORDER BY t)
            QUALIFY lag(t) OVER w IS NULL OR lag(open) OVER w IS DISTINCT FROM open
                 OR lag(close) OVER w IS DISTINCT FROM close OR lag(high) OVER w IS DISTINCT FROM high
                 OR lag(low) OVER w IS DISTINCT FROM low OR lag(volume) OVER w IS DISTINCT FROM volume)
SELECT commodity_id, date, t AS valid_from, lead(t) OVER (PARTITION BY commodity_id, date ORDER BY t) AS valid_to,
       open, close, high, low, volume
FROM changes
"""

FETCH_BACKFILL_SQL = """
WITH days AS (SELECT commodity_id, ticker, CAST(unnest(generate_series(listed_on, coalesce(delisted_on,
                     (SELECT max(to_day) FROM fetch_windows)), INTERVAL 1 DAY)) AS DATE) AS day FROM commodity_dim),
missing AS (SELECT *, EXISTS (SELECT 1 FROM fetch_windows w WHERE w.ticker = days.ticker AND w.to_day >= days.day
                              AND (w.from_day IS NULL OR w.from_day <= days.day)) AS asked
            FROM days WHERE isodow(day) <= 5 AND NOT EXISTS (
                SELECT 1 FROM futures_bars b WHERE b.ticker = days.ticker AND CAST(b."Date" AS DATE) = days.day)),
flagged AS (SELECT *, CASE WHEN lag(day) OVER w = day - CASE WHEN isodow(day) = 1 THEN 3 ELSE 1 END
                            AND lag(asked) OVER w = asked THEN 0 ELSE 1 END AS starts
            FROM missing WINDOW w AS (PARTITION BY commodity_id ORDER BY day)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY commodity_id ORDER BY day) AS series FROM flagged)
SELECT commodity_id, ticker, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
       CASE WHEN asked THEN 'not_returned' ELSE 'not_requested' END AS cause
FROM numbered GROUP BY commodity_id, ticker, asked, series
"""

KNOWN_TICKER_ROWS_SQL = """
SELECT b.* FROM futures_bars b WHERE b.ticker IN (SELECT ticker FROM commodity_dim)
"""

OHLCV_PROJECT_SQL = """
SELECT ticker, CAST("Date" AS DATE) AS date, "Open" AS open, "High" AS high, "Low" AS low,
       "Close" AS close, "Volume" AS volume
FROM futures_bars
"""

COMMODITY_ID_LOOKUP_SQL = """
SELECT b.ticker, d.commodity_id, CAST(b."Date" AS DATE) AS date, b."Open" AS open, b."High" AS high,
       b."Low" AS low, b."Close" AS close, b."Volume" AS volume
FROM futures_bars b JOIN commodity_dim d ON b.ticker = d.ticker
"""

BAR_OUTPUT_COLUMNS_SQL = """
SELECT d.commodity_id, CAST(b."Date" AS DATE) AS date, b."Open" AS open, b."Close" AS close,
       b."High" AS high, b."Low" AS low, b."Volume" AS volume
FROM futures_bars b JOIN commodity_dim d ON b.ticker = d.ticker
"""

TRAILING_YEAR_HISTORY_SQL = """
WITH listed AS (SELECT * FROM futures_bars WHERE ticker IN (SELECT ticker FROM commodity_dim)),
     bound AS (SELECT max(CAST("Date" AS DATE)) AS d FROM listed)
SELECT listed.* FROM listed, bound
WHERE CAST(listed."Date" AS DATE) > bound.d - INTERVAL 12 MONTH AND CAST(listed."Date" AS DATE) <= bound.d
"""

# The order in which landed versions of one bar replace each other.
VERSION_ORDER_SQL = """started_at DESC NULLS LAST, fetched_at DESC NULLS LAST, "Close" DESC NULLS LAST,
    "Volume" DESC NULLS LAST, "Open" DESC NULLS LAST, "High" DESC NULLS LAST, "Low" DESC NULLS LAST,
    fetch_id DESC NULLS LAST"""

TRAILING_YEAR_PRICES_SQL = f"""
WITH known AS (
    SELECT b.*, d.commodity_id, CAST(b."Date" AS DATE) AS day
    FROM futures_bars b JOIN commodity_dim d ON b.ticker = d.ticker),
bound AS (SELECT max(day) AS d FROM known),
win AS (
    SELECT k.*, r.started_at FROM known k LEFT JOIN fetch_runs r ON k.fetch_id = r.run_id, bound
    WHERE k.day > bound.d - INTERVAL 12 MONTH AND k.day <= bound.d),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY commodity_id, day ORDER BY {VERSION_ORDER_SQL}) AS rn FROM win)
SELECT commodity_id, day AS date, "Open" AS open, "Close" AS close, "High" AS high, "Low" AS low, "Volume" AS volume
FROM ranked WHERE rn = 1
"""

MERGED_DAILY_SQL = f"""
WITH known AS (
    SELECT b.*, d.commodity_id, CAST(b."Date" AS DATE) AS day, r.started_at
    FROM futures_bars b JOIN commodity_dim d ON b.ticker = d.ticker
    JOIN fetch_runs r ON b.fetch_id = r.run_id),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY commodity_id, day ORDER BY {VERSION_ORDER_SQL}) AS rn FROM known)
SELECT commodity_id, day AS date, "Open" AS open, "Close" AS close, "High" AS high, "Low" AS low,
       "Volume" AS volume, fetch_id, fetched_at
FROM ranked WHERE rn = 1
"""

LATEST_LANDED_BARS_SQL = f"""
WITH b AS (
    SELECT b.*, CAST(b."Date" AS DATE) AS day, r.started_at
    FROM futures_bars b LEFT JOIN fetch_runs r ON b.fetch_id = r.run_id),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, day ORDER BY {VERSION_ORDER_SQL}) AS rn,
           count(*) OVER (PARTITION BY ticker, day) AS landings
    FROM b)
SELECT ticker, day AS date, "Open" AS open, "High" AS high, "Low" AS low, "Close" AS close, "Volume" AS volume,
       fetch_id, landings
FROM ranked WHERE rn = 1
"""

REVISED_BARS_SQL = """
WITH versions AS (
    SELECT ticker, CAST("Date" AS DATE) AS date, "Open", "High", "Low", "Close", "Volume", count(*) AS n
    FROM futures_bars GROUP BY ALL)
SELECT ticker, date, sum(n)::BIGINT AS landings, count(*) AS versions,
       min(CASE WHEN NOT isnan("Close") THEN "Close" END) AS min_close,
       max(CASE WHEN NOT isnan("Close") THEN "Close" END) AS max_close
FROM versions GROUP BY ticker, date HAVING count(*) >= 2
"""

LATE_BARS_SQL = """
SELECT b.ticker, CAST(b."Date" AS DATE) AS day, b.fetch_id, b.fetched_at,
       (epoch_us(b.fetched_at) - epoch_us(r.started_at)) / 3600000000.0 AS delay_hours
FROM futures_bars b JOIN fetch_runs r ON b.fetch_id = r.run_id
WHERE b.fetched_at > r.started_at + INTERVAL 24 HOUR
"""

FETCH_RUN_AUDIT_SQL = """
WITH landed AS (SELECT fetch_id, ticker, count(*) AS n FROM futures_bars GROUP BY ALL),
req AS (SELECT run_id, unnest(list_distinct(tickers)) AS ticker FROM fetch_runs)
SELECT r.run_id, r.state,
       len(list_distinct(r.tickers))::BIGINT AS requested,
       (SELECT count(*) FROM landed l WHERE l.fetch_id = r.run_id) AS returned,
       (SELECT count(*) FROM req q WHERE q.run_id = r.run_id AND NOT EXISTS (
            SELECT 1 FROM landed l WHERE l.fetch_id = r.run_id AND l.ticker = q.ticker)) AS missing,
       (SELECT count(*) FROM landed l WHERE l.fetch_id = r.run_id
            AND NOT list_contains(r.tickers, l.ticker)) AS unrequested,
       coalesce((SELECT sum(n) FROM landed l WHERE l.fetch_id = r.run_id), 0)::BIGINT AS rows
FROM fetch_runs r
"""

QUARANTINED_BARS_SQL = """
WITH checked AS (
    SELECT b.*, CASE
        WHEN b.ticker NOT IN (SELECT ticker FROM commodity_dim) THEN 'unknown_ticker'
        WHEN "Open" IS NULL OR "High" IS NULL OR "Low" IS NULL OR "Close" IS NULL
          OR isnan("Open") OR isnan("High") OR isnan("Low") OR isnan("Close") THEN 'missing_price'
        WHEN "Open" <= 0 OR "High" <= 0 OR "Low" <= 0 OR "Close" <= 0 THEN 'non_positive_price'
        WHEN "High" < "Low" THEN 'high_below_low'
        WHEN "Open" > "High" OR "Open" < "Low" OR "Close" > "High" OR "Close" < "Low" THEN 'outside_range'
        WHEN "Volume" IS NULL OR "Volume" < 0 THEN 'missing_volume'
    END AS reason
    FROM futures_bars b)
SELECT * FROM checked WHERE reason IS NOT NULL
"""
