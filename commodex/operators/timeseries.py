"""Analytics over the merged daily price table and its monthly roll-up.

Inputs here have one row per commodity and trading day (or month), so every
window partitioned by commodity is bounded by the calendar span of the data,
not by how many times bars were landed. NaN prices count as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commodex.operators.bars import clean_daily

CID = "commodity_id"


def _by_commodity(order: str = "date") -> Window:
    return Window.partitionBy(CID).orderBy(order)


def monthly_bars(daily: DataFrame) -> DataFrame:
    """First open, last close, highest high, lowest low and total volume per month."""
    clean = clean_daily(daily)

    def day_if(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.col("date"))

    return clean.groupBy(CID, F.trunc("date", "month").alias("month")).agg(
        F.min_by("open", day_if("open")).alias("open"),
        F.max_by("close", day_if("close")).alias("close"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("days"),
    )


def demand_price_ytd(daily: DataFrame) -> DataFrame:
    """Year-to-date volume and mean daily close per commodity at each month.

    Months are reduced first (partial aggregation), then a running sum over at
    most twelve months per commodity and year.
    """
    clean = clean_daily(daily)
    per_month = clean.groupBy(CID, F.trunc("date", "month").alias("month")).agg(
        F.sum("volume").alias("vol"), F.sum("close").alias("close_sum"), F.count("close").alias("close_n"))
    ytd = Window.partitionBy(CID, F.year("month")).orderBy("month") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.select(
        CID, "month",
        F.coalesce(F.sum("vol").over(ytd), F.lit(0)).cast("bigint").alias("ytd_volume"),
        F.try_divide(F.sum("close_sum").over(ytd), F.sum("close_n").over(ytd)).alias("ytd_avg_close"),
    )


def daily_returns(daily: DataFrame) -> DataFrame:
    """Daily bars with ``ret`` (close over the previous bar's close, minus one)."""
    clean = clean_daily(daily)
    prev = F.lag("close").over(_by_commodity())
    return clean.withColumn("ret", F.when(prev != 0, F.col("close") / prev - 1))


def price_fluctuation(daily: DataFrame, n: int = 20) -> DataFrame:
    """Return, intraday range, and trailing n-bar moving average and volatility."""
    rets = daily_returns(daily)
    trailing = _by_commodity().rowsBetween(1 - n, Window.currentRow)
    return rets.select(
        CID, "date", "ret",
        F.when(F.col("close") != 0, (F.col("high") - F.col("low")) / F.col("close")).alias("range_pct"),
        F.avg("close").over(trailing).alias("moving_avg"),
        F.stddev_samp("ret").over(trailing).alias("volatility"),
    )


def risk_features(fluctuation: DataFrame) -> DataFrame:
    """Return count, volatility and mean absolute return per commodity."""
    rets = fluctuation.where(F.col("ret").isNotNull())
    return rets.groupBy(CID).agg(
        F.count("ret").alias("returns"),
        F.stddev_samp("ret").alias("volatility"),
        F.avg(F.abs("ret")).alias("mean_abs_return"),
    )


def monthly_returns(monthly: DataFrame) -> DataFrame:
    """``commodity_id, month, ret`` where month and the month before both have closes."""
    order = _by_commodity("month")
    prev_close = F.lag("close").over(order)
    prev_month = F.lag("month").over(order)
    ret = F.when((prev_month == F.add_months("month", -1)) & (prev_close != 0),
                 F.col("close") / prev_close - 1)
    return monthly.select(CID, "month", ret.alias("ret")).where(F.col("ret").isNotNull())


def _correlation(x: str, y: str) -> Column:
    ok = (F.var_samp(x) > 0) & (F.var_samp(y) > 0)
    return F.when(ok, F.corr(x, y))


def benchmark_correlation(returns: DataFrame, benchmark: int = 1, min_months: int = 12) -> DataFrame:
    """Correlation and beta of monthly returns against the benchmark commodity's."""
    bench = returns.where(F.col(CID) == benchmark).select("month", F.col("ret").alias("bench"))
    pairs = returns.where(F.col(CID) != benchmark).join(bench, "month")
    agg = pairs.groupBy(CID).agg(
        F.count(F.lit(1)).alias("months"),
        _correlation("ret", "bench").alias("correlation"),
        F.try_divide(F.covar_samp("ret", "bench"), F.when(F.var_samp("bench") > 0, F.var_samp("bench")))
        .alias("beta"),
    )
    return agg.where(F.col("months") >= min_months)


def inflation_correlation(returns: DataFrame, panel: DataFrame, min_months: int = 12) -> DataFrame:
    """Correlation of each commodity's monthly return with month-on-month inflation."""
    infl = panel.where(F.col("inflation").isNotNull()).select("month", "inflation")
    pairs = returns.join(infl, "month")
    agg = pairs.groupBy(CID).agg(F.count(F.lit(1)).alias("months"),
                                 _correlation("ret", "inflation").alias("correlation"))
    return agg.where(F.col("months") >= min_months)


def seasonal_profile(returns: DataFrame) -> DataFrame:
    """Mean monthly return per commodity and calendar month."""
    return returns.groupBy(CID, F.month("month").alias("calendar_month")).agg(
        F.count(F.lit(1)).alias("years"), F.avg("ret").alias("mean_return"))


def trading_day_gaps(daily: DataFrame) -> DataFrame:
    """Weekdays strictly between a commodity's first and last bar that have no bar."""
    following = daily.select(CID, "date", F.lead("date").over(_by_commodity()).alias("next"))
    between = F.explode(F.sequence(F.date_add("date", 1), F.date_sub("next", 1)))
    days = following.where(F.datediff("next", "date") >= 2).select(CID, between.alias("date"))
    return days.where(~F.dayofweek("date").isin(1, 7))


def max_drawdown(daily: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of the close, with its peak and trough days."""
    clean = clean_daily(daily).where(F.col("close") > 0).select(CID, "date", "close")
    running = _by_commodity().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(CID)
    step1 = clean.withColumn("peak", F.max("close").over(running)) \
        .withColumn("dd", 1 - F.col("close") / F.col("peak"))
    step2 = step1.withColumn("mdd", F.max("dd").over(whole))
    step3 = step2.withColumn("trough_date", F.min(F.when(F.col("dd") == F.col("mdd"), F.col("date"))).over(whole))
    step4 = step3.withColumn("trough_peak",
                             F.max(F.when(F.col("date") == F.col("trough_date"), F.col("peak"))).over(whole))
    at_peak = (F.col("date") <= F.col("trough_date")) & (F.col("close") == F.col("trough_peak"))
    return step4.groupBy(CID).agg(
        F.max("mdd").alias("max_drawdown"),
        F.min(F.when(at_peak, F.col("date"))).alias("peak_date"),
        F.max("trough_date").alias("trough_date"),
    )


def value_at_risk(fluctuation: DataFrame, level: float = 0.95, min_returns: int = 20,
                  accuracy: int = 10_000) -> DataFrame:
    """One-day historical value at risk from an approximate return quantile.

    ``percentile_approx`` keeps a mergeable sketch per commodity, so the quantile
    is computed with partial aggregation and bounded memory however long the
    history is; its rank error is at most ``1 / accuracy`` of the count.
    """
    rets = fluctuation.where(F.col("ret").isNotNull())
    agg = rets.groupBy(CID).agg(F.count("ret").alias("returns"),
                                F.percentile_approx("ret", 1 - level, accuracy).alias("q"))
    return agg.where(F.col("returns") >= min_returns).select(CID, "returns", (-F.col("q")).alias("var_95"))


def volume_quantiles(daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile daily volume per commodity."""
    vols = daily.where(F.col("volume").isNotNull())
    agg = vols.groupBy(CID).agg(F.count("volume").alias("days"),
                                F.percentile_approx("volume", [0.5, 0.9], accuracy).alias("q"))
    return agg.select(CID, "days", F.col("q")[0].cast("bigint").alias("median_volume"),
                      F.col("q")[1].cast("bigint").alias("p90_volume"))


def top_movers(fluctuation: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest absolute daily returns of each trading day.

    Each window partition is one trading day, bounded by the instrument count.
    """
    rets = fluctuation.where(F.col("ret").isNotNull())
    order = Window.partitionBy("date").orderBy(F.abs("ret").desc(), F.col(CID).asc())
    ranked = rets.select("date", CID, "ret", F.row_number().over(order).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("date", F.col("rank").cast("int").alias("rank"), CID, "ret")


def running_product(factor: Column, window: Window) -> Column:
    """Product of ``factor`` over ``window`` from sums of logs, exact in sign and zeros."""
    zeros = F.sum(F.when(factor == 0, 1).otherwise(0)).over(window)
    negatives = F.sum(F.when(factor < 0, 1).otherwise(0)).over(window)
    log_abs = F.coalesce(F.sum(F.when(factor != 0, F.log(F.abs(factor)))).over(window), F.lit(0.0))
    sign = F.when(negatives % 2 == 1, F.lit(-1.0)).otherwise(F.lit(1.0))
    return F.when(zeros > 0, F.lit(0.0)).otherwise(sign * F.exp(log_abs))


def sector_index(fluctuation: DataFrame, dim: DataFrame) -> DataFrame:
    """Equal-weight daily sector return and its cumulative index level (base 100)."""
    sectors = (dim.select(CID, "sector").dropDuplicates([CID]))
    rets = fluctuation.where(F.col("ret").isNotNull()).join(sectors, CID)
    daily = rets.groupBy("sector", "date").agg(F.count(F.lit(1)).alias("members"),
                                               F.avg("ret").alias("mean_return"))
    running = Window.partitionBy("sector").orderBy("date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = 100 * running_product(1 + F.col("mean_return"), running)
    return daily.select("sector", "date", "members", "mean_return", level.alias("index_level"))


def price_spike_flags(fluctuation: DataFrame, lookback: int = 20, min_returns: int = 10,
                      threshold: float = 4.0) -> DataFrame:
    """Daily moves larger than ``threshold`` times the trailing volatility of earlier bars."""
    prior = _by_commodity().rowsBetween(-lookback, -1)
    s = F.stddev_samp("ret").over(prior)
    n = F.count("ret").over(prior)
    scored = fluctuation.select(CID, "date", "ret", s.alias("s"), n.alias("n"))
    flagged = scored.where(F.col("ret").isNotNull() & (F.col("n") >= min_returns) & (F.col("s") > 0)
                           & (F.abs("ret") > threshold * F.col("s")))
    return flagged.select(CID, "date", "ret", (F.col("ret") / F.col("s")).alias("zscore"))


def history_coverage(daily: DataFrame) -> DataFrame:
    """How complete each commodity's daily history is.

    ``weekdays`` counts Monday-to-Friday dates from the first to the last bar,
    both included; ``coverage`` is ``bars / weekdays``. A thin series (low
    coverage, few bars) is a poor input to the forecast and risk jobs.
    """
    per = daily.groupBy(CID).agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                                 F.count(F.lit(1)).alias("bars"))
    span = F.datediff("last_date", "first_date") + 1
    full_weeks = F.floor(span / 7)
    rest = span - full_weeks * 7
    # Weekdays among the ``rest`` days that start right after the full weeks.
    start_dow = F.pmod(F.dayofweek("first_date") - 2, 7)
    extra = F.aggregate(F.sequence(F.lit(0), F.greatest(rest - 1, F.lit(0))), F.lit(0),
                        lambda acc, k: acc + F.when((rest > 0) & (F.pmod(start_dow + k, 7) < 5), 1).otherwise(0))
    weekdays = (full_weeks * 5 + extra).cast("bigint")
    return per.select(CID, "first_date", "last_date", "bars", weekdays.alias("weekdays"),
                      F.try_divide(F.col("bars"), weekdays).alias("coverage"))
