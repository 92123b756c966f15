"""One continuous price series per commodity from its delivery contracts.

Contracts expire, so a long price history has to move from one contract to the next. Each
day takes the price of the front contract, and earlier prices are scaled so that the move
itself causes no jump.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commodex.operators.timeseries import running_product


def contract_prices(bars: DataFrame) -> DataFrame:
    """One price per contract and day: of the valid settles, the one landed last.

    Ties go to the greater settle, then the greater volume.
    """
    valid = bars.where((F.col("settle") > 0) & (F.col("settle") < float("inf")))
    newest = F.max(F.struct("landed_at", "settle", "volume")).alias("v")
    return valid.groupBy("contract_id", "date").agg(newest).select("contract_id", "date", "v.settle", "v.volume")


def continuous_prices(calendar: DataFrame, bars: DataFrame) -> DataFrame:
    """The front contract's price per commodity and day, plain and adjusted for all later rolls.

    The front contract is the first, by roll day and id, that rolls on that day or later. Its
    roll factor compares the next contract's price with its own on the last day before the roll
    that has both, and is 1 without such a day. Contracts without a valid price, or missing from
    the calendar, are left out.
    """
    prices = contract_prices(bars).checkpoint()  # read for the order, the factors and the result
    known = (calendar.where(F.col("rolls_on").isNotNull()).groupBy("contract_id")
             .agg(F.min(F.struct("rolls_on", "commodity_id")).alias("c")).select("contract_id", "c.*"))
    priced = known.join(prices.select("contract_id").distinct(), "contract_id", "left_semi")
    order = Window.partitionBy("commodity_id").orderBy("rolls_on", "contract_id")
    contracts = priced.select("contract_id", "commodity_id", "rolls_on",
                              F.lag("contract_id").over(order).alias("previous_id"),
                              F.lag("rolls_on").over(order).alias("front_after"))
    # A price counts for its own contract, and as the next one's price for the contract before.
    dated = prices.join(contracts, "contract_id")
    roles = F.explode(F.array(
        F.struct(F.col("contract_id").alias("id"), F.col("settle").alias("own"), F.lit(None).cast("double").alias("next"),
                 F.col("rolls_on")),
        F.struct(F.col("previous_id").alias("id"), F.lit(None).cast("double").alias("own"), F.col("settle").alias("next"),
                 F.col("front_after").alias("rolls_on"))))
    both = (dated.select("date", roles.alias("r")).where("date <= r.rolls_on").groupBy("r.id", "date")
            .agg(F.max("r.own").alias("own"), F.max("r.next").alias("next")).where("own IS NOT NULL AND next IS NOT NULL"))
    factors = both.groupBy(F.col("id").alias("contract_id")).agg(F.max_by(F.col("next") / F.col("own"), "date").alias("factor"))
    later = order.rowsBetween(0, Window.unboundedFollowing)
    scales = (contracts.join(factors, "contract_id", "left").withColumn("factor", F.coalesce("factor", F.lit(1.0)))
              .select("contract_id", running_product(F.col("factor"), later).alias("scale")))
    front = dated.where("date <= rolls_on AND (front_after IS NULL OR date > front_after)")
    return front.join(scales, "contract_id").select(
        "commodity_id", "date", "contract_id", "settle", "volume", (F.col("settle") * F.col("scale")).alias("adjusted"))
