"""Price levels against every possible split, and merged monthly summaries against daily bars."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from commodex.operators.levels import price_levels, segment_starts
from commodex.operators.risk_history import monthly_summaries, risk_history
from commodex.operators.timeseries import daily_returns
from commodex.plans import analytics
from conftest import spark_rows


def cost(x, starts, penalty):
    parts = np.split(x, starts[1:])
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * len(parts) * ((x - x.mean()) ** 2).sum()


@pytest.mark.parametrize("penalty", [0.001, 0.05, 0.4])
def test_segments_equal_the_best_of_all_splits(penalty):
    draw = random.Random(1)
    for _ in range(15):
        x = np.array([draw.choice([0, 0, 3]) + draw.gauss(0, 0.5) for _ in range(11)])
        splits = ([0, *cuts] for k in range(11) for cuts in itertools.combinations(range(1, 11), k))
        assert cost(x, segment_starts(x, penalty), penalty) == pytest.approx(min(cost(x, s, penalty) for s in splits))
    assert segment_starts(np.full(9, 0.1)) == [0]


def test_planted_levels(spark):
    closes = [10.0, 10.1, 9.9] * 30 + [None, float("nan"), -4.0, float("inf"), 0.0] + [20.0, 20.2, 19.8] * 30
    rows = [(c, dt.date(2020, 1, 1) + dt.timedelta(i), close and close * c) for c in (1, 7) for i, close in enumerate(closes)]
    found = sorted(price_levels(spark.createDataFrame(rows, "commodity_id long, date date, close double")).collect())
    assert [(r.commodity_id, r.first_day, r.days) for r in found] == [
        (c, day, 90) for c in (1, 7) for day in (dt.date(2020, 1, 1), dt.date(2020, 4, 5))]
    assert found[0].change is None and found[3].change == pytest.approx(1, abs=0.001)


@pytest.mark.parametrize("months", [1, 12, 400])
def test_risk_history_equals_daily_bars(spark, odd, months):
    daily = analytics.daily(spark, odd)
    bars = [r for r in daily_returns(daily).select("commodity_id", "date", "ret", "volume").collect()]
    found = risk_history(monthly_summaries(daily), months).collect()
    ends = {(r.commodity_id, r.date.replace(day=1)) for r in bars}
    assert {(r.commodity_id, r.month) for r in found} == ends and len(found) == len(ends)
    number = lambda day: day.year * 12 + day.month

    def within(value, values, share):  # a value of the window, ranked to one percentage point
        below, upto = sum(v < value for v in values), sum(v <= value for v in values)
        assert value in values and below <= (share + 0.01) * len(values) and upto >= (share - 0.01) * len(values)

    for row in random.Random(2).sample(found, min(60, len(found))):
        window = [b for b in bars if b.commodity_id == row.commodity_id and 0 <= number(row.month) - number(b.date) < months]
        rets, volumes = [b.ret for b in window if b.ret is not None], [b.volume for b in window if b.volume is not None]
        assert (row.returns, row.days) == (len(rets), len(volumes))
        assert row.volatility == (pytest.approx(np.std(rets, ddof=1)) if len(rets) > 1 else None)
        assert row.mean_abs_return == (pytest.approx(np.mean(np.abs(rets))) if rets else None)
        assert (row.var_95 is None) == (len(rets) < 20) and (row.median_volume is None) == (not volumes)
        if len(rets) >= 20:
            within(-row.var_95, rets, 0.05)
        if volumes:
            within(row.median_volume, volumes, 0.5)
            within(row.p90_volume, volumes, 0.9)


def test_the_whole_span_gives_the_risk_features(spark, odd):
    whole = {}
    for row in sorted(analytics.run_risk_history(spark, odd, months=2_000).collect()):
        whole[row.commodity_id] = (row.returns, row.volatility, row.mean_abs_return)
    for commodity_id, *features in spark_rows(analytics.run_risk_features(spark, odd)):
        assert whole[commodity_id] == pytest.approx(tuple(features), rel=1e-9)
