"""Operators over landed daily price bars.

Landed bars repeat: every fetch run re-fetches an overlapping window, so one
``(ticker, day)`` lands several times, sometimes revised. Choosing the version
to keep is a ``groupBy`` with ``max`` over an ordered struct, which Spark
aggregates partially before the shuffle; a hot ticker holding a large share of
all rows therefore never funnels its raw rows into one task the way a
``row_number`` window would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commodex.functions.numbers import nan_to_null

LANDED_COLUMNS = ["ticker", "Date", "Open", "High", "Low", "Close", "Volume", "fetch_id", "fetched_at"]
PUBLISHED_COLUMNS = ["commodity_id", "date", "open", "close", "high", "low", "volume"]
MERGED_COLUMNS = PUBLISHED_COLUMNS + ["fetch_id", "fetched_at"]


def trading_day(ts: Column) -> Column:
    """The trading day of a landed bar: the calendar date of its UTC timestamp."""
    return F.to_date(ts)


def ohlcv_project(bars: DataFrame) -> DataFrame:
    """Ticker, trading day and the five measures with lower-case names; every row kept."""
    return bars.select(
        "ticker",
        trading_day(F.col("Date")).alias("date"),
        F.col("Open").alias("open"),
        F.col("High").alias("high"),
        F.col("Low").alias("low"),
        F.col("Close").alias("close"),
        F.col("Volume").alias("volume"),
    )


def dimension_tickers(dim: DataFrame) -> DataFrame:
    """``ticker, commodity_id`` of the dimension, marked for broadcast when proven small.

    Should a ticker appear twice, its smallest id is used, so the lookup stays
    deterministic.
    """
    return (dim.groupBy("ticker").agg(F.min("commodity_id").alias("commodity_id")))


def known_ticker_semi_join(bars: DataFrame, dim: DataFrame) -> DataFrame:
    """Landed rows whose ticker equals a dimension ticker exactly (case and spaces count)."""
    return bars.join(dimension_tickers(dim).select("ticker"), "ticker", "left_semi")


def commodity_id_lookup(projected: DataFrame, dim: DataFrame) -> DataFrame:
    """Attach ``commodity_id`` to projected bars of known tickers; unknown tickers drop out."""
    joined = projected.join(dimension_tickers(dim), "ticker", "inner")
    return joined.select("ticker", "commodity_id", "date", "open", "high", "low", "close", "volume")


def bar_output_columns(bars: DataFrame) -> DataFrame:
    """The published column set and order: open and close before high and low."""
    return bars.select(*PUBLISHED_COLUMNS)


def with_run_start(bars: DataFrame, runs: DataFrame, how: str = "left") -> DataFrame:
    """Add ``started_at`` of each landed row's fetch run.

    ``how='left'`` keeps rows whose run is unknown (``started_at`` null);
    ``how='inner'`` drops them. Run ids are unique in the run table.
    """
    starts = (runs.select(F.col("run_id").alias("fetch_id"), "started_at"))
    return bars.join(starts, "fetch_id", how)


def version_order(prefix: str = "") -> Column:
    """The order in which landed versions of one bar replace each other.

    Later run start first decides, then later landing time, then the greater
    close, then the greater volume; nulls sort lowest (a row without a run
    sorts first) and NaN highest. The remaining fields only make the choice
    deterministic among otherwise equal rows.
    """
    p = prefix
    return F.struct(
        F.col(f"{p}started_at").alias("started_at"),
        F.col(f"{p}fetched_at").alias("fetched_at"),
        F.col(f"{p}close").alias("close"),
        F.col(f"{p}volume").alias("volume"),
        F.col(f"{p}open").alias("open"),
        F.col(f"{p}high").alias("high"),
        F.col(f"{p}low").alias("low"),
        F.col(f"{p}fetch_id").alias("fetch_id"),
    )


def lower_case_measures(bars: DataFrame) -> DataFrame:
    """Rename the landed measures to lower case."""
    return bars.withColumnsRenamed(
        {"Open": "open", "High": "high", "Low": "low", "Close": "close", "Volume": "volume"})


def latest_versions(bars: DataFrame, keys: list[str], extra: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the newest version by :func:`version_order`.

    ``bars`` has lower-case measures, ``started_at``, ``fetch_id`` and
    ``fetched_at``. The result keeps ``keys``, the measures, ``fetch_id``,
    ``fetched_at``, ``started_at`` and any ``extra`` aggregates.
    """
    aggs = [F.max(version_order()).alias("v")] + list(extra or [])
    picked = bars.groupBy(*keys).agg(*aggs)
    extra_names = [c for c in picked.columns if c not in keys and c != "v"]
    return picked.select(
        *keys,
        F.col("v.open").alias("open"), F.col("v.close").alias("close"),
        F.col("v.high").alias("high"), F.col("v.low").alias("low"),
        F.col("v.volume").alias("volume"), F.col("v.fetch_id").alias("fetch_id"),
        F.col("v.fetched_at").alias("fetched_at"), F.col("v.started_at").alias("started_at"),
        *extra_names,
    )


def known_bars_with_runs(bars: DataFrame, dim: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """Landed rows of known tickers with commodity id, trading day and run start."""
    known = bars.join(dimension_tickers(dim), "ticker", "inner")
    with_day = lower_case_measures(known).withColumn("date", trading_day(F.col("Date")))
    return with_run_start(with_day, runs, how)


def daily_bars(bars: DataFrame, dim: DataFrame, runs: DataFrame) -> DataFrame:
    """The merged daily table: one row per commodity and trading day.

    Every landed row of a known ticker whose run is recorded competes; the
    newest version by :func:`version_order` wins. This is the final state of
    merging all runs into a keyed table, whatever order the runs arrive in.
    """
    merged = latest_versions(known_bars_with_runs(bars, dim, runs, "inner"), ["commodity_id", "date"])
    return merged.select(*MERGED_COLUMNS)


def prices_as_known(bars: DataFrame, dim: DataFrame, runs: DataFrame) -> DataFrame:
    """Every state that :func:`daily_bars` ever had per commodity and day, and when it held.

    A state begins with the landing that changed one of the five values (``valid_from``) and
    ends with the next change (``valid_to``, null for the present one), so a backtest can read
    prices as they were known at any time. Rows without a landing time never count.
    """
    known = known_bars_with_runs(bars, dim, runs, "inner").where(F.col("fetched_at").isNotNull())
    landings = known.groupBy("commodity_id", "date", "fetched_at").agg(F.max(version_order()).alias("v"))
    order = Window.partitionBy("commodity_id", "date").orderBy("fetched_at")
    best = F.max("v").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    states = landings.withColumn("v", best).select(
        "commodity_id", "date", F.col("fetched_at").alias("valid_from"),
        F.struct("v.open", "v.close", "v.high", "v.low", "v.volume").alias("values"))
    order = Window.partitionBy("commodity_id", "date").orderBy("valid_from")
    changes = (states.withColumn("before", F.lag("values").over(order))
               .where(~F.col("values").eqNullSafe(F.col("before"))))
    return changes.select("commodity_id", "date", "valid_from", F.lead("valid_from").over(order).alias("valid_to"), "values.*")


def clean_daily(daily: DataFrame) -> DataFrame:
    """The daily table with NaN prices treated as missing."""
    return daily.select(
        "commodity_id", "date",
        nan_to_null(F.col("open")).alias("open"), nan_to_null(F.col("close")).alias("close"),
        nan_to_null(F.col("high")).alias("high"), nan_to_null(F.col("low")).alias("low"),
        "volume",
    )


def bar_dedup_latest(bars: DataFrame, runs: DataFrame) -> DataFrame:
    """Newest version of every landed ``(ticker, day)``, tickers exactly as landed."""
    prepared = with_run_start(lower_case_measures(bars).withColumn("date", trading_day(F.col("Date"))),
                              runs, "left")
    picked = latest_versions(prepared, ["ticker", "date"], [F.count(F.lit(1)).alias("landings")])
    return picked.select("ticker", "date", "open", "high", "low", "close", "volume", "fetch_id", "landings")


def bar_revisions(bars: DataFrame) -> DataFrame:
    """Ticker-days whose landed versions disagree, with the close revision range.

    A version is ``(Open, High, Low, Close, Volume)``; grouping treats two nulls
    and two NaN as equal. The rows are shuffled once, by ticker and day: both
    aggregation levels run inside that partitioning.
    """
    day = trading_day(F.col("Date")).alias("date")
    close_ok = F.when(~F.isnan("Close"), F.col("Close"))
    per_version = (bars.select("ticker", day, "Open", "High", "Low", "Close", "Volume")
                   .repartition("ticker", "date")
                   .groupBy("ticker", "date", "Open", "High", "Low", "Close", "Volume")
                   .agg(F.count(F.lit(1)).alias("n")))
    per_day = per_version.groupBy("ticker", "date").agg(
        F.sum("n").alias("landings"),
        F.count(F.lit(1)).alias("versions"),
        F.min(close_ok).alias("min_close"),
        F.max(close_ok).alias("max_close"),
    )
    return per_day.where(F.col("versions") >= 2)


def late_bar_arrivals(bars: DataFrame, runs: DataFrame) -> DataFrame:
    """Landed rows that arrived more than 24 hours after their run started."""
    joined = with_run_start(bars, runs, "inner")
    delay_us = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("fetched_at"))
    return (joined.where(delay_us > 24 * 3600 * 1_000_000)
            .select("ticker", trading_day(F.col("Date")).alias("date"), "fetch_id", "fetched_at",
                    (delay_us / F.lit(3600 * 1_000_000.0)).alias("delay_hours")))


# Quality rules in the order they are checked; a failing row gets the first.
QUALITY_RULES = [
    "unknown_ticker",
    "missing_price",
    "non_positive_price",
    "high_below_low",
    "outside_range",
    "missing_volume",
]


def quality_reason(known: Column) -> Column:
    """The first quality rule a landed row breaks, or null when it passes them all."""
    prices = [F.col(c) for c in ("Open", "High", "Low", "Close")]
    missing = None
    for p in prices:
        cond = p.isNull() | F.isnan(p)
        missing = cond if missing is None else missing | cond
    non_positive = None
    for p in prices:
        cond = p <= 0
        non_positive = cond if non_positive is None else non_positive | cond
    high, low = F.col("High"), F.col("Low")
    outside = ((F.col("Open") > high) | (F.col("Open") < low)
               | (F.col("Close") > high) | (F.col("Close") < low))
    missing_volume = F.col("Volume").isNull() | (F.col("Volume") < 0)
    return (F.when(~known, "unknown_ticker")
            .when(missing, "missing_price")
            .when(non_positive, "non_positive_price")
            .when(high < low, "high_below_low")
            .when(outside, "outside_range")
            .when(missing_volume, "missing_volume"))


def with_quality_reason(bars: DataFrame, dim: DataFrame) -> DataFrame:
    """Every landed row with its quality ``reason`` (null when clean)."""
    flags = dimension_tickers(dim).select("ticker", F.lit(True).alias("_known"))
    joined = bars.join(flags, "ticker", "left")
    return joined.select(*LANDED_COLUMNS, quality_reason(F.coalesce(F.col("_known"), F.lit(False))).alias("reason"))


def fetch_run_audit(runs: DataFrame, bars: DataFrame) -> DataFrame:
    """Per fetch run: tickers requested, returned, missing, unrequested, and landed rows.

    Requested and landed tickers become ``(run, ticker)`` rows on both sides
    (landed rows reduced with partial aggregation first) and meet in one full
    outer join, so no run's ticker list is ever gathered into a single value.
    """
    requested = (runs.select(F.col("run_id"), F.explode(F.array_distinct("tickers")).alias("ticker"))
                 .select("run_id", "ticker", F.lit(True).alias("_req")))
    landed = (bars.groupBy(F.col("fetch_id").alias("run_id"), "ticker").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("_got", F.lit(True)))
    pairs = requested.join(landed, ["run_id", "ticker"], "full")
    req, got = F.coalesce(F.col("_req"), F.lit(False)), F.coalesce(F.col("_got"), F.lit(False))
    per_run = pairs.groupBy("run_id").agg(
        F.count(F.when(req, 1)).alias("requested"),
        F.count(F.when(got, 1)).alias("returned"),
        F.count(F.when(req & ~got, 1)).alias("missing"),
        F.count(F.when(got & ~req, 1)).alias("unrequested"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
    )
    joined = runs.select("run_id", "state").join(per_run, "run_id", "left")
    return joined.select("run_id", "state", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                                             ("requested", "returned", "missing", "unrequested", "rows")])


def lifecycle_violations(bars: DataFrame, dim: DataFrame) -> DataFrame:
    """Landed bars of known tickers dated outside their instrument's listing span.

    A bar before ``listed_on`` or after ``delisted_on`` (when set) is counted
    per commodity and fetch run, with the first and last such trading day.
    """
    spans = (dim.select("ticker", "commodity_id", "listed_on", "delisted_on"))
    joined = bars.select("ticker", "fetch_id", trading_day(F.col("Date")).alias("date")).join(spans, "ticker")
    outside = (F.col("date") < F.col("listed_on")) | (F.col("delisted_on").isNotNull()
                                                       & (F.col("date") > F.col("delisted_on")))
    return joined.where(outside).groupBy("commodity_id", "fetch_id").agg(
        F.count(F.lit(1)).alias("bars"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
