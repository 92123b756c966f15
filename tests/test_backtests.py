"""Point-in-time jobs against the ordinary jobs run on only the rows landed by then."""

import datetime as dt
import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from commodex.operators import as_known as K
from commodex.operators.bars import daily_bars
from commodex.operators.html_tables import inflation_series
from commodex.operators.timeseries import monthly_bars
from commodex.plans.analytics import run_monthly_bars
from commodex.plans.indicators import policy_rate_series


def monthly_at(land, instant, whole_days=False):
    bars = land.bars().where(F.col("fetched_at") < instant)
    if whole_days:
        bars = bars.where(F.to_date("Date") < instant.date())
    return monthly_bars(daily_bars(bars, land.dim(), land.runs()))


def month_starts(rows, share):
    """A few of the month starts, drawn evenly."""
    found = sorted(rows)
    return [found[int(len(found) * s)] for s in share]


def test_states_of_a_revised_month(spark):
    """A close that lands late, is revised, and is withdrawn again."""
    dim = spark.createDataFrame([(1, "A")], "commodity_id long, ticker string")
    runs = spark.createDataFrame([(i, dt.datetime(2020, i, 5)) for i in range(1, 7)], "run_id long, started_at timestamp_ntz")
    landed = [(2, 10, 5.0), (2, 20, 6.0), (4, 20, 7.0), (4, 20, 7.0), (6, 20, None), (5, 10, 5.0)]
    bars = spark.createDataFrame(
        [("A", dt.datetime(2020, 1, day), close, close, close, close, 1, run, dt.datetime(2020, run, 5)) for run, day, close in landed],
        "ticker string, Date timestamp_ntz, Open double, High double, Low double, Close double, Volume long, fetch_id long, fetched_at timestamp_ntz")
    states = K.closes_as_known(bars, dim, runs).orderBy("known_from").collect()
    first = lambda month: dt.date(2020, month, 1)
    assert [tuple(r)[1:] for r in states] == [(first(1), 6.0, first(3), first(5)), (first(1), 7.0, first(5), first(7)),
                                              (first(1), 5.0, first(7), None)]
    assert K.closes_as_known(bars.limit(0), dim, runs).count() == 0
    assert K.forecast_track_record(K.closes_as_known(bars, dim, runs)).count() == 0
