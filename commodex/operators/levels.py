"""Finds when a commodity's price moved to a new level.

The logarithms of a commodity's closes are split into segments with constant means so that
the squared deviations plus a price per segment are smallest. The best split of the first t
closes follows from the best splits of fewer ones; starts of a last segment that can no
longer win are dropped for good, which keeps the search short and exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PENALTY = 0.01
LEVELS_SCHEMA = "commodity_id long, first_day date, last_day date, days long, level double, change double"


def segment_starts(x: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """The first places of the segments; a segment costs ``penalty`` times the total squared deviation."""
    if x.min() == x.max():
        return [0]
    x = x - x.mean()
    price, sums, squares = penalty * float(x @ x), np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    best, last = np.zeros(len(x) + 1), np.zeros(len(x) + 1, np.int64)
    starts = np.zeros(1, np.int64)
    for t in range(1, len(x) + 1):
        costs = best[starts] + squares[t] - squares[starts] - (sums[t] - sums[starts]) ** 2 / (t - starts)
        chosen = int(costs.argmin())
        best[t], last[t] = costs[chosen] + price, starts[chosen]
        starts = np.append(starts[costs <= best[t] + 1e-12 * squares[-1]], t)
    found, t = [], len(x)
    while t:
        t = int(last[t])
        found.append(t)
    return found[::-1]


def price_levels(daily: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """One row per segment of each commodity: its days, level and change against the one before.

    Closes that are missing, not finite or not above 0 are left out. ``level`` is the
    geometric mean of the segment's closes. A commodity's group has one row per trading day.
    """
    def split(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        x, days = np.log(pdf["close"].to_numpy(float)), pdf["date"].to_numpy()
        starts = np.array(segment_starts(x, penalty))
        ends = np.append(starts[1:], len(x))
        level = np.exp([x[low:high].mean() for low, high in zip(starts, ends)])
        return pd.DataFrame({"commodity_id": pdf["commodity_id"].iloc[0], "first_day": days[starts], "last_day": days[ends - 1],
                             "days": ends - starts, "level": level, "change": [None, *(level[1:] / level[:-1] - 1)]})

    usable = daily.where((F.col("close") > 0) & (F.col("close") < float("inf"))).select("commodity_id", "date", "close")
    return usable.groupBy("commodity_id").applyInPandas(split, LEVELS_SCHEMA)
