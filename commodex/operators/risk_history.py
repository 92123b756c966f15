"""Risk and demand over any span of months, from monthly summaries that merge.

A summary holds counts, means and squared deviations of a commodity's daily returns in one
month, and quantile sketches of its returns and volumes. A new trading day changes the
summary of its own month only, and every span is answered without reading daily bars again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commodex.operators.timeseries import CID, daily_returns

# A sketch of this size is exact up to so many values and ranks to 0.4 % beyond.
SKETCH = 1_000


def monthly_summaries(daily: DataFrame) -> DataFrame:
    """One row per commodity and month of the merged daily table."""
    return daily_returns(daily).groupBy(CID, F.trunc("date", "month").alias("month")).agg(
        F.count("ret").alias("returns"),
        F.coalesce(F.avg("ret"), F.lit(0.0)).alias("mean"),
        F.coalesce(F.var_pop("ret") * F.count("ret"), F.lit(0.0)).alias("deviations"),
        F.coalesce(F.sum(F.abs("ret")), F.lit(0.0)).alias("absolute"),
        F.count("volume").alias("days"),
        F.kll_sketch_agg_double("ret", F.lit(SKETCH)).alias("ret_sketch"),
        F.kll_sketch_agg_bigint("volume", F.lit(SKETCH)).alias("volume_sketch"))


def risk_history(summaries: DataFrame, months: int = 12, level: float = 0.95, min_returns: int = 20) -> DataFrame:
    """Volatility, value at risk and volume quantiles over the ``months`` up to each month.

    There is a row for every month that has a summary. Volatility needs two returns and the
    value at risk ``min_returns``; figures without any value are null.
    """
    ends = summaries.select(CID, F.col("month").alias("end"))
    reached = summaries.withColumn("end", F.explode(F.expr(f"sequence(month, add_months(month, {months - 1}), interval 1 month)")))
    n, mean = F.sum("returns"), F.sum(F.col("returns") * F.col("mean")) / F.sum("returns")
    apart = F.sum("deviations") + F.sum(F.col("returns") * F.col("mean") * F.col("mean")) - n * mean * mean
    merged = reached.join(ends, [CID, "end"], "left_semi").groupBy(CID, F.col("end").alias("month")).agg(
        n.alias("returns"), F.when(n > 1, F.sqrt(F.greatest(F.lit(0.0), apart) / (n - 1))).alias("volatility"),
        F.when(n > 0, F.sum("absolute") / n).alias("mean_abs_return"), F.sum("days").alias("days"),
        F.kll_merge_agg_double("ret_sketch", F.lit(SKETCH)).alias("rets"),
        F.kll_merge_agg_bigint("volume_sketch", F.lit(SKETCH)).alias("volumes"))

    def volume_at(share: float):
        return F.when(F.col("days") > 0, F.kll_sketch_get_quantile_bigint("volumes", F.lit(share)))

    return merged.select(
        CID, "month", "returns", "volatility", "mean_abs_return",
        F.when(F.col("returns") >= min_returns, -F.kll_sketch_get_quantile_double("rets", F.lit(1 - level))).alias("var_95"),
        "days", volume_at(0.5).alias("median_volume"), volume_at(0.9).alias("p90_volume"))
