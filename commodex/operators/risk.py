"""Two-means risk classes from standardised risk features.

Lloyd's algorithm run as Spark aggregates: each iteration assigns every
commodity to the nearer of two centres (a projection) and recomputes the
centres (one two-row aggregate). Only the two centres travel to the Spark
driver. The start is fixed by the feature values alone, the commodities with the
lowest and the highest standardised volatility, so the result never depends
on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["volatility", "mean_abs_return"]
MAX_ITERATIONS = 10_000


class NotSettled(Exception):
    """The clustering kept moving commodities between its groups."""


def standardise(features: DataFrame) -> DataFrame:
    """Adds ``z_<feature>``: minus the mean, over the sample deviation (0 when it is 0)."""
    stats = features.agg(*[F.avg(c).alias(f"m_{c}") for c in FEATURES],
                         *[F.stddev_samp(c).alias(f"s_{c}") for c in FEATURES]).first()
    out = features
    for c in FEATURES:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        z = (F.col(c) - F.lit(mean)) / F.lit(sd) if sd else F.lit(0.0)
        out = out.withColumn(f"z_{c}", z.cast("double"))
    return out


def _sq_distance(center: tuple[float, float]) -> Column:
    return sum((F.col(f"z_{c}") - F.lit(v)) ** 2 for c, v in zip(FEATURES, center))


def _assign(points: DataFrame, low: tuple, high: tuple) -> Column:
    return F.when(_sq_distance(high) < _sq_distance(low), F.lit(1)).otherwise(F.lit(0))


def two_means(points: DataFrame) -> DataFrame:
    """Adds ``cluster`` (0 or 1) once no commodity changes its group any more."""
    zcols = [f"z_{c}" for c in FEATURES]
    ends = points.agg(
        F.min(F.struct(*zcols)).alias("lo"),
        F.max(F.struct(*zcols)).alias("hi"),
    ).first()
    centers = (tuple(ends["lo"]), tuple(ends["hi"]))
    members = F.sum(F.xxhash64("commodity_id").cast("decimal(38,0)")).alias("members")
    before = None
    for _ in range(MAX_ITERATIONS):
        assigned = points.withColumn("cluster", _assign(points, *centers))
        rows = assigned.groupBy("cluster").agg(members, F.count("*").alias("n"), *[F.avg(c).alias(c) for c in zcols]).collect()
        groups = {r["cluster"]: (r["members"], r["n"]) for r in rows}
        if len(groups) < 2 or groups == before:
            return assigned
        means = {r["cluster"]: tuple(r[c] for c in zcols) for r in rows}
        centers, before = (means[0], means[1]), groups
    raise NotSettled(f"no fixed point after {MAX_ITERATIONS} rounds")


def risk_clusters(features: DataFrame) -> DataFrame:
    """``commodity_id, risk``: 'high' for the group with the higher mean volatility.

    Where both means are equal, the group with the higher mean absolute return is 'high'.

    Fewer than two commodities give every row 'low'. The features are written
    to the checkpoint folder first, so each iteration reads a small table
    instead of recomputing the price history.
    """
    usable = features.where(F.col("volatility").isNotNull()).select("commodity_id", *FEATURES)
    usable = usable.checkpoint()
    if usable.limit(2).count() < 2:
        return usable.select("commodity_id", F.lit("low").alias("risk"))
    clustered = two_means(standardise(usable))
    means = {r["cluster"]: tuple(r)[1:] for r in clustered.groupBy("cluster").agg(*[F.avg(c) for c in FEATURES]).collect()}
    high = max(means, key=lambda k: means[k]) if len(means) == 2 else None
    risk = F.when(F.col("cluster") == F.lit(high), "high").otherwise("low") if high is not None else F.lit("low")
    return clustered.select("commodity_id", risk.alias("risk"))
