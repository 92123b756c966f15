"""Prices, macro values and forecasts as they were known when past months ended.

A backtest that reads today's tables sees revisions that nobody had at the time. Here every
value carries the month starts between which it held: ``known_from``, the first month start
after it had landed, and ``until``, the one at which another value had replaced it (null for
the present value). Changes within a month collapse into its last one, so all further steps
work on a few rows per month of the data span, however many rows landed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commodex.functions.numbers import nan_to_null
from commodex.operators.bars import known_bars_with_runs, version_order
from commodex.operators.forecast import HORIZON, sarima_forecast
from commodex.operators.macro import PANEL_COLUMNS

TRACK_SCHEMA = ("commodity_id long, published_on date, step int, month date, forecast double, method string, "
                "actual double, error double")


def next_month_start(instant: str) -> Column:
    """The first month start after a date or timestamp."""
    return F.add_months(F.trunc(F.to_date(instant), "month"), 1)


def until_next(*keys: str) -> Column:
    """The ``known_from`` of the next state of the same ``keys``."""
    return F.lead("known_from").over(Window.partitionBy(*keys).orderBy("known_from"))


def closes_as_known(bars: DataFrame, dim: DataFrame, runs: DataFrame) -> DataFrame:
    """Every state of each commodity's monthly close: commodity_id, month, close, known_from, until.

    The states with a null ``until`` are the closes of the monthly bars over all landed rows.
    A month whose bars have no close has a null one. Rows without a landing time never count.
    """
    known = known_bars_with_runs(bars, dim, runs, "inner").where(F.col("fetched_at").isNotNull())
    usable_from = F.greatest(next_month_start("fetched_at"), next_month_start("date"))
    landings = (known.groupBy("commodity_id", "date", usable_from.alias("known_from"))
                .agg(F.max(version_order()).alias("v")))
    by_day = Window.partitionBy("commodity_id", "date").orderBy("known_from")
    newest = F.max("v").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    days = landings.withColumn("v", newest).select(
        "commodity_id", F.trunc("date", "month").alias("month"), "date", "known_from",
        F.struct(nan_to_null(F.col("v.close")).alias("close")).alias("state"))
    days = (changes_only(days, "commodity_id", "date")
            .withColumn("until", until_next("commodity_id", "date")))
    # The close of a month can change whenever that of one of its days does.
    days = days.withColumn("instants", F.collect_set("known_from").over(Window.partitionBy("commodity_id", "month")))
    holds = F.filter("instants", lambda t: (t >= F.col("known_from")) & (F.col("until").isNull() | (t < F.col("until"))))
    last_close = F.max_by("state.close", F.when(F.col("state.close").isNotNull(), F.col("date")))
    months = (days.withColumn("known_from", F.explode(holds)).groupBy("commodity_id", "month", "known_from")
              .agg(F.struct(last_close.alias("close")).alias("state")))
    return changes_only(months, "commodity_id", "month").select(
        "commodity_id", "month", "state.close", "known_from", until_next("commodity_id", "month").alias("until"))


def changes_only(states: DataFrame, *keys: str) -> DataFrame:
    """Drops each row whose ``state`` equals the one before it under the same ``keys``."""
    before = F.lag("state").over(Window.partitionBy(*keys).orderBy("known_from"))
    return states.withColumn("before", before).where(~F.col("state").eqNullSafe(F.col("before"))).drop("before")


def latest_known(states: DataFrame, key: str, value: str, age: int, last: Column) -> DataFrame:
    """The newest month with a value, at every month start up to ``last``: key, at, known (month, value).

    ``states`` has the key, month, value, known_from and until. A month counts from ``age``
    months after its start. Once a later month has its final value, earlier ones are no
    longer looked at, so a long history does not meet every month start after it.
    """
    usable = F.greatest("known_from", F.add_months("month", age))
    later = Window.partitionBy(key).orderBy("month", "known_from").rowsBetween(1, Window.unboundedFollowing)
    final = F.when(F.col("until").isNull() & F.col(value).isNotNull(), F.col("known_from"))
    end = F.least("until", "replaced", F.add_months(last, 1))
    held = (states.withColumn("known_from", usable).withColumn("replaced", F.min(final).over(later))
            .where(F.col(value).isNotNull()).withColumn("end", F.add_months(end, -1)).where("known_from <= end"))
    at = F.explode(F.sequence("known_from", "end", F.expr("interval 1 month")))
    return (held.select(key, "month", value, at.alias("at")).groupBy(key, "at")
            .agg(F.max(F.struct("month", value)).alias("known")))


def features_as_known(closes: DataFrame, macro: DataFrame) -> DataFrame:
    """Each commodity month with the latest close and macro values known when it ended.

    ``closes`` comes from :func:`closes_as_known`; ``macro`` has the states of the macro panel's
    columns: series (the column), month, value, known_from, until. ``close`` is the present
    value, for comparison; macro values are of an earlier month than the row's.
    """
    closes = closes.checkpoint()  # a few rows per commodity and month, read three times
    monthly = closes.where(F.col("until").isNull()).select(
        "commodity_id", "month", "close", F.add_months("month", 1).alias("at"))
    last = F.lit(monthly.agg(F.max("at")).first()[0]).cast("date")
    prices = latest_known(closes, "commodity_id", "close", 1, last)
    values = latest_known(macro, "series", "value", 2, last).groupBy("at").agg(
        *[F.max(F.when(F.col("series") == c, F.col("known.value"))).alias(c) for c in PANEL_COLUMNS])
    return monthly.join(prices, ["commodity_id", "at"], "left").join(values, "at", "left").select(
        "commodity_id", "month", "close", F.col("known.month").alias("known_month"),
        F.col("known.close").alias("known_close"), *PANEL_COLUMNS)


def month_numbers(dates: pd.Series) -> np.ndarray:
    return np.array(dates.to_list(), "datetime64[M]").astype(int)


def carried_forward(closes: np.ndarray) -> np.ndarray:
    """From the first close on, each month without one (NaN) has the latest before it."""
    places = np.maximum.accumulate(np.where(np.isnan(closes), -1, np.arange(len(closes))))
    return closes[places[places >= 0]]


def forecast_track_record(closes: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """The forecast that each past month start would have published, beside the later close.

    ``closes`` comes from :func:`closes_as_known`. Steps whose month has no close yet are left
    out; ``error`` is relative to the close, null where that is 0. A commodity is one group of
    a few rows per month.
    """
    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        months, known_from = month_numbers(pdf["month"]), month_numbers(pdf["known_from"])
        first, values = months.min(), pdf["close"].to_numpy(dtype="float64")
        actual, known = np.full((2, months.max() - first + 1), np.nan)
        present = pdf["until"].isna().to_numpy()
        actual[months[present] - first] = values[present]
        rows, end, made = [], 0, None
        for now in range(known_from.min(), known_from.max()):
            landed = known_from == now
            if landed.any():
                known[months[landed] - first] = values[landed]
                end = max(end, months[landed].max() - first + 1)
                made = sarima_forecast(carried_forward(known[:end]), horizon)
            if made is not None:
                rows += [(now, step, end + step - 1 + first, forecast, made[1], actual[end + step - 1])
                         for step, forecast in enumerate(made[0], 1)
                         if end + step <= len(actual) and not np.isnan(actual[end + step - 1])]
        found = pd.DataFrame(rows, columns=["published_on", "step", "month", "forecast", "method", "actual"])
        for column in ("published_on", "month"):
            found[column] = found[column].to_numpy(dtype=int).astype("datetime64[M]").astype("datetime64[D]").astype(object)
        found["error"] = found["forecast"] / found["actual"].where(found["actual"] != 0) - 1
        found.insert(0, "commodity_id", pdf["commodity_id"].iloc[0])
        return found

    return closes.groupBy("commodity_id").applyInPandas(replay, TRACK_SCHEMA)
