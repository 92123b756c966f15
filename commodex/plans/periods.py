"""Trailing periods such as ``1y`` or ``6mo`` ending at an as-of day."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def period_months(period: str | int | None) -> int | None:
    """Months in a trailing period: ``12``, ``'1y'``, ``'6mo'``; ``'max'`` or None is unbounded."""
    if period is None or period == "max":
        return None
    if isinstance(period, int):
        return period
    match = re.fullmatch(r"(\d+)(y|mo)", period)
    if not match:
        raise ValueError(f"unsupported period {period!r}; use e.g. '1y', '6mo' or 'max'")
    n = int(match.group(1))
    return n * 12 if match.group(2) == "y" else n


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def trailing_window(ts: Column, as_of, months: int | None) -> Column:
    """Rows whose trading day d satisfies ``as_of - months < d <= as_of``.

    Written as a range on the raw timestamp so the bounds reach the Parquet
    scan as pushed filters.
    """
    end = _as_date(as_of)
    cond = ts < F.lit((end + dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    if months is not None:
        start = F.date_add(F.add_months(F.lit(end), -months), 1)
        cond = cond & (ts >= start.cast("timestamp_ntz"))
    return cond


def latest_day(df: DataFrame, ts: str = "Date"):
    """The latest trading day in ``df`` (one scalar aggregate), or None when empty."""
    row = df.agg(F.max(F.to_date(F.col(ts))).alias("d")).first()
    return row["d"] if row else None
