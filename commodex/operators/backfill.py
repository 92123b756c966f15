"""Which trading days to fetch again, and whether they were ever asked for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commodex.operators.bars import trading_day

MONDAY = "1970-01-05"
TICKERS = 200  # whose days share a task


def backfill_plan(dim: DataFrame, bars: DataFrame, windows: DataFrame) -> DataFrame:
    """Ranges of weekdays without a landed bar, from listing to delisting (or the last day asked for).

    ``cause`` tells days that a request covered (``not_returned``) from those that none did
    (``not_requested``). A range ends where a bar landed or the cause changes; weekends do not
    end it. Tickers count as written. Every input is reduced to one row per commodity and day
    before the windows, so repeated bars and requests add nothing. The days of some tickers
    share a task, so that more tickers make more tasks, not larger ones.
    """
    last_day = windows.agg(F.max("to_day")).first()[0]
    spans = dim.select("commodity_id", "ticker", "listed_on",
                       F.coalesce("delisted_on", F.lit(last_day).cast("date")).alias("ends_on")).distinct()
    tasks = max(dim.sparkSession.sparkContext.defaultParallelism, dim.count() // TICKERS)
    days = F.explode(F.sequence("listed_on", "ends_on"))
    span_days = (spans.where("listed_on <= ends_on").repartition(tasks, "commodity_id", "ticker").select("commodity_id", "ticker", days.alias("day"))
                 .where(F.weekday("day") < 5))
    tickers, no, no_day = spans.select("commodity_id", "ticker").distinct(), F.lit(False), F.lit(None).cast("date")
    landed = bars.select("ticker", trading_day(F.col("Date")).alias("day")).distinct().join(tickers, "ticker")
    asked = (windows.groupBy("ticker", F.coalesce("from_day", F.lit("0001-01-01").cast("date")).alias("day"))
             .agg(F.max("to_day").alias("asked_to")).join(tickers, "ticker"))
    keys = ["commodity_id", "ticker", "day"]
    events = (span_days.select(*keys, F.lit(True).alias("due"), no.alias("landed"), no_day.alias("asked_to"))
              .union(landed.select(*keys, no, F.lit(True), no_day)).union(asked.select(*keys, no, no, "asked_to")))
    # Grouping by day and both windows keep this distribution.
    events = events.repartition(tasks, "commodity_id", "ticker")
    daily = events.groupBy(*keys).agg(F.max("due").alias("due"), F.max("landed").alias("landed"), F.max("asked_to").alias("asked_to"))
    # A day was asked for if a request that starts on or before it reaches it.
    order = Window.partitionBy("commodity_id", "ticker").orderBy("day")
    reached = F.max("asked_to").over(order.rowsBetween(Window.unboundedPreceding, 0))
    missing = (daily.withColumn("cause", F.when(reached >= F.col("day"), "not_returned").otherwise("not_requested"))
               .where("due AND NOT landed"))
    since = F.datediff("day", F.lit(MONDAY).cast("date"))
    weekdays = F.floor(since / 7) * 5 + F.pmod(since, F.lit(7))
    place = F.row_number().over(Window.partitionBy("commodity_id", "ticker", "cause").orderBy("day"))
    return (missing.withColumn("series", weekdays - place).groupBy("commodity_id", "ticker", "cause", "series")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("days"))
            .select("commodity_id", "ticker", "first_day", "last_day", "days", "cause"))
