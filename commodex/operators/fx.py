"""Exchange-rate series from venue quotes.

Quotes are validated, de-duplicated (a quote re-sent under a new id counts
once) and averaged. Repeats are removed before the first shuffle, whose keys hold
the whole quote, so a pair with most of the quotes spreads over all tasks; every
later level sums up before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUOTE_IDENTITY = ["venue", "quoted_at", "bid", "ask"]


def valid_quote() -> Column:
    """Both sides present and 0 < bid <= ask."""
    bid, ask = F.col("bid"), F.col("ask")
    return bid.isNotNull() & ask.isNotNull() & (bid > 0) & (bid <= ask)


def _distinct_quotes(quotes: DataFrame, period: Column, name: str) -> DataFrame:
    valid = quotes.where(valid_quote()).select("pair", period.alias(name), *QUOTE_IDENTITY)
    return (valid.groupBy("pair", name, *QUOTE_IDENTITY).agg(F.lit(1).alias("_one"))
            .withColumn("mid", (F.col("bid") + F.col("ask")) / 2))


def fx_daily_mid(quotes: DataFrame) -> DataFrame:
    """Daily mean mid per pair over distinct valid quotes, with quote and venue counts."""
    distinct = _distinct_quotes(quotes, F.to_date("quoted_at"), "date")
    per_venue = distinct.groupBy("pair", "date", "venue").agg(
        F.sum("mid").alias("s"), F.count(F.lit(1)).alias("n"))
    return per_venue.groupBy("pair", "date").agg(
        (F.sum("s") / F.sum("n")).alias("mid"),
        F.sum("n").cast("bigint").alias("quotes"),
        F.count(F.lit(1)).alias("venues"),
    )


def fx_cross_rates(daily: DataFrame, hub: str = "IDR") -> DataFrame:
    """Daily rates between all currencies that :func:`fx_daily_mid` has against ``hub``.

    Each pair has a row on every day on which either currency was quoted and both had been
    quoted before or on it; ``base_date`` and ``quote_date`` tell how old the two mids are.
    The rates of a day meet in one row per currency, never in one per quote.
    """
    base = F.expr(f"substr(pair, 1, length(pair) - {len(hub) + 1})")
    mids = (daily.where(F.col("pair").endswith(f"/{hub}")).select(base.alias("currency"), "date", "mid")
            .where((F.col("currency") != "") & ~F.col("currency").contains("/"))).checkpoint()
    last = F.lit(mids.agg(F.max("date")).first()[0]).cast("date")
    following = F.lead("date").over(Window.partitionBy("currency").orderBy("date"))
    held = (mids.withColumn("until", F.coalesce(F.date_sub(following, 1), last))
            .withColumn("day", F.explode(F.sequence("date", "until"))))
    known = held.groupBy("day").agg(F.collect_list(F.struct("currency", "date", "mid")).alias("rates"))
    pairs = (known.select("day", "rates", F.explode("rates").alias("x")).select("day", "x", F.explode("rates").alias("y"))
             .where("x.currency != y.currency AND (x.date = day OR y.date = day)"))
    return pairs.select(F.concat_ws("/", "x.currency", "y.currency").alias("pair"), F.col("day").alias("date"),
                        (F.col("x.mid") / F.col("y.mid")).alias("rate"), F.col("x.date").alias("base_date"),
                        F.col("y.date").alias("quote_date"))


def fx_monthly(quotes: DataFrame) -> DataFrame:
    """Monthly mean mid, month-end mid and change of the mean per pair.

    The month-end mid is that of the latest-quoted quote, averaged over quotes
    sharing that instant. The change compares with the previous calendar
    month's mean, null when that month has no quotes.
    """
    distinct = _distinct_quotes(quotes, F.trunc(F.col("quoted_at").cast("date"), "month"), "month")
    per_instant = distinct.groupBy("pair", "month", "quoted_at").agg(
        F.sum("mid").alias("s"), F.count(F.lit(1)).alias("n"))
    monthly = per_instant.groupBy("pair", "month").agg(
        (F.sum("s") / F.sum("n")).alias("mean_mid"),
        F.max_by(F.col("s") / F.col("n"), "quoted_at").alias("month_end"),
    )
    order = Window.partitionBy("pair").orderBy("month")
    prev_mean = F.lag("mean_mid").over(order)
    prev_month = F.lag("month").over(order)
    change = F.when(prev_month == F.add_months("month", -1), F.col("mean_mid") / prev_mean - 1)
    return monthly.select("pair", "month", "mean_mid", "month_end", change.alias("change"))


def monthly_mean_as_known(quotes: DataFrame) -> DataFrame:
    """month, known_from, mean_mid: one pair's monthly mean of the quotes known so far.

    ``quotes`` has a ``known_from`` (a month start) for each quote; a quote sent again counts
    from its first. Each month has a row whenever further quotes of it became known.
    """
    distinct = (quotes.where(valid_quote()).groupBy(F.trunc("quoted_at", "month").alias("month"), *QUOTE_IDENTITY)
                .agg(F.min("known_from").alias("known_from")))
    added = distinct.groupBy("month", "known_from").agg(
        F.sum((F.col("bid") + F.col("ask")) / 2).alias("s"), F.count(F.lit(1)).alias("n"))
    so_far = Window.partitionBy("month").orderBy("known_from").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return added.select("month", "known_from", (F.sum("s").over(so_far) / F.sum("n").over(so_far)).alias("mean_mid"))
