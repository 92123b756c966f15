"""The monthly macro panel and the as-of lookups that read it.

Macro series are monthly, so the panel and every calendar built from it are
bounded by the months in the data span. As-of joins are expressed as an
equi-join against such a calendar, forward-filled once, instead of a range
join against the (much larger) price side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commodex.functions.months import month_index
from commodex.operators.bars import clean_daily

PANEL_COLUMNS = ["bi_rate", "inflation", "idr_per_usd"]


def macro_panel(rates: DataFrame, inflation: DataFrame, fx_usd: DataFrame) -> DataFrame:
    """One row per month any source has; no gap is filled.

    The three inputs are stacked and reduced by month in one aggregate, so the
    panel takes one shuffle instead of two full outer joins.
    """
    null = F.lit(None).cast("double")
    stacked = (
        rates.where(F.col("month").isNotNull())
        .select("month", F.col("bi_rate"), null.alias("inflation"), null.alias("idr_per_usd"))
        .unionByName(inflation.where(F.col("month").isNotNull())
                     .select("month", null.alias("bi_rate"), F.col("value").alias("inflation"),
                             null.alias("idr_per_usd")))
        .unionByName(fx_usd.select("month", null.alias("bi_rate"), null.alias("inflation"),
                                   F.col("mean_mid").alias("idr_per_usd")))
    )
    return stacked.groupBy("month").agg(*[F.max(c).alias(c) for c in PANEL_COLUMNS])


def panel_calendar(panel: DataFrame) -> DataFrame:
    """Every month from the panel's first to last, each column carried forward.

    The window runs over one row per calendar month of the panel's span.
    """
    bounds = panel.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
    joined = months.join(panel, "month", "left")
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select("month", *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in PANEL_COLUMNS])


def price_macro_align(monthly: DataFrame, panel: DataFrame, lag: int = 1) -> DataFrame:
    """Each commodity month with the latest macro values at least ``lag`` months old.

    A target month after the panel's last month takes the panel's last carried
    values; one before its first month gets nulls. No value comes from a month
    later than ``month - lag``.
    """
    # The panel (one row per month) is materialised once: its last month is
    # needed as a constant and the calendar is built from it.
    panel = panel.checkpoint()
    calendar = panel_calendar(panel)
    last = panel.agg(F.max("month").alias("m")).first()["m"]
    bars = monthly.select("commodity_id", "month", "close")
    if last is None:
        nulls = [F.lit(None).cast("double").alias(c) for c in PANEL_COLUMNS]
        return bars.select("commodity_id", "month", "close", *nulls)
    target = F.least(F.add_months("month", -lag), F.lit(last))
    keyed = bars.withColumn("_target", target)
    joined = keyed.join(calendar.withColumnRenamed("month", "_target"), "_target", "left")
    return joined.select("commodity_id", "month", "close", *PANEL_COLUMNS)


def real_policy_rate(panel: DataFrame) -> DataFrame:
    """Policy rate minus the trailing twelve-month compounded inflation.

    The frame covers the twelve calendar months ending with each month; the
    product is taken only when all twelve have inflation.
    """
    idx = month_index(F.col("month"))
    trailing = Window.orderBy(idx).rangeBetween(-11, 0)
    factors = F.collect_list(F.when(F.col("inflation").isNotNull(), 1 + F.col("inflation") / 100)).over(trailing)
    with_list = panel.select("month", "bi_rate", factors.alias("f"))
    product = F.aggregate(F.col("f"), F.lit(1.0), lambda acc, x: acc * x)
    infl = F.when(F.size("f") == 12, (product - 1) * 100)
    rated = with_list.where(F.col("bi_rate").isNotNull()).select("month", "bi_rate", infl.alias("inflation_12m"))
    return rated.withColumn("real_rate", F.col("bi_rate") - F.col("inflation_12m"))


def fx_asof_calendar(fx_daily: DataFrame) -> DataFrame:
    """``date, fx_date, idr_per_usd``: the latest quote day on or before every calendar day.

    Covers the days from the first to the last quote day, one row each.
    """
    bounds = fx_daily.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    joined = days.join(fx_daily.select("date", F.struct(F.col("date").alias("d"), "mid").alias("q")), "date", "left")
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = F.last("q", ignorenulls=True).over(upto)
    return joined.select("date", carried["d"].alias("fx_date"), carried["mid"].alias("idr_per_usd"))


def prices_in_idr(daily: DataFrame, dim: DataFrame, fx_daily_usd_idr: DataFrame) -> DataFrame:
    """Dollar closes converted with the latest USD/IDR daily mid on or before the day."""
    usd = (dim.where(F.col("currency") == "USD").select("commodity_id").distinct())
    bars = clean_daily(daily).where(F.col("close").isNotNull()).join(usd, "commodity_id", "left_semi")
    # The daily mids (one row per day) are materialised once: the last quote
    # day is needed as a constant and the calendar is built from them.
    fx_daily_usd_idr = fx_daily_usd_idr.checkpoint()
    last = fx_daily_usd_idr.agg(F.max("date").alias("d")).first()["d"]
    if last is None:
        return bars.select("commodity_id", "date", F.col("close").alias("close_usd"),
                           F.lit(None).cast("date").alias("fx_date"),
                           F.lit(None).cast("double").alias("idr_per_usd"),
                           F.lit(None).cast("double").alias("close_idr"))
    calendar = fx_asof_calendar(fx_daily_usd_idr).withColumnRenamed("date", "_day")
    keyed = bars.withColumn("_day", F.least(F.col("date"), F.lit(last)))
    joined = keyed.join(calendar, "_day", "left")
    return joined.select("commodity_id", "date", F.col("close").alias("close_usd"), "fx_date", "idr_per_usd",
                         (F.col("close") * F.col("idr_per_usd")).alias("close_idr"))
