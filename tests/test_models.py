"""Risk classes, forecasts and approximate quantiles: laws, planted answers and brute force."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from commodex.operators import forecast as FC
from commodex.operators import risk as R
from commodex.plans import analytics as A
from conftest import duck, spark_rows, sql_rows


def features(spark, rows):
    return spark.createDataFrame(rows, "commodity_id long, returns long, volatility double, mean_abs_return double")


def test_risk_clusters_recover_planted_classes(spark):
    # Made-up features: four quiet and three volatile instruments.
    rows = [(i, 100, 0.01 + 0.001 * i, 0.008 + 0.0005 * i) for i in range(1, 5)]
    rows += [(i, 100, 0.30 + 0.01 * i, 0.20 + 0.005 * i) for i in range(5, 8)]
    got = dict(spark_rows(R.risk_clusters(features(spark, rows))))
    assert got == {1: "low", 2: "low", 3: "low", 4: "low", 5: "high", 6: "high", 7: "high"}


def test_risk_clusters_of_equal_volatility(spark):
    # Made-up features: both groups are equally volatile, one has larger daily moves.
    rows = [(i, 100, 0.2, 0.1 if i < 4 else 0.4) for i in range(1, 7)]
    got = dict(spark_rows(R.risk_clusters(features(spark, rows))))
    assert got == {1: "low", 2: "low", 3: "low", 4: "high", 5: "high", 6: "high"}


def test_risk_clusters_single_commodity_is_low(spark):
    got = spark_rows(R.risk_clusters(features(spark, [(1, 50, 0.2, 0.1), (2, 1, None, 0.1)])))
    assert got == [(1, "low")]


def test_risk_clusters_fixed_point_and_order_free(spark, sf01):
    feats = A.run_risk_features(spark, sf01)
    first = dict(spark_rows(R.risk_clusters(feats)))
    again = dict(spark_rows(R.risk_clusters(feats.orderBy("commodity_id", ascending=False).repartition(3))))
    assert first == again
    rows = [r for r in spark_rows(feats) if r[2] is not None]
    z = np.array([[r[2], r[3]] for r in rows])
    sd = z.std(axis=0, ddof=1)
    z = (z - z.mean(axis=0)) / np.where(sd == 0, 1, sd)
    labels = np.array([first[r[0]] == "high" for r in rows])
    assert labels.any() and (~labels).any()
    hi, lo = z[labels].mean(axis=0), z[~labels].mean(axis=0)
    for point, is_high in zip(z, labels):
        own, other = (hi, lo) if is_high else (lo, hi)
        assert np.sum((point - own) ** 2) <= np.sum((point - other) ** 2) + 1e-12
    assert z[labels, 0].mean() > z[~labels, 0].mean()


def monthly_frame(spark, values, start=dt.date(2015, 1, 1), cid=7):
    rows = []
    for i, v in enumerate(values):
        m = start.year * 12 + start.month - 1 + i
        rows.append((cid, dt.date(m // 12, m % 12 + 1, 1), float(v)))
    return spark.createDataFrame(rows, "commodity_id long, month date, close double")


def test_forecast_continues_trend_plus_season_exactly(spark):
    season = [3, -1, 4, 1, -5, 9, 2, -6, 5, 3, -5, 8]
    y = [100 + 2 * t + season[t % 12] for t in range(40)]
    out = sorted(spark_rows(FC.price_forecast(FC.filled_monthly_series(monthly_frame(spark, y)))), key=lambda r: r[2])
    assert [r[4] for r in out] == ["sarima"] * 12
    for t, row in zip(range(40, 52), out):
        assert math.isclose(row[3], 100 + 2 * t + season[t % 12], rel_tol=1e-12)
    assert out[0][1] == dt.date(2018, 5, 1) and out[-1][1] == dt.date(2019, 4, 1)


def test_forecast_short_series(spark):
    y13 = list(range(1, 14))
    rows = spark_rows(FC.price_forecast(FC.filled_monthly_series(monthly_frame(spark, y13))))
    assert sorted((r[2], r[3], r[4]) for r in rows) == [(h, float(h + 1), "seasonal_naive") for h in range(1, 13)]
    assert spark_rows(FC.price_forecast(FC.filled_monthly_series(monthly_frame(spark, range(12))))) == []


def test_forecast_fills_gaps_and_drops_leading_nulls(spark):
    rows = [(1, dt.date(2015, 1, 1), None), (1, dt.date(2015, 2, 1), 5.0), (1, dt.date(2015, 4, 1), 7.0)]
    monthly = spark.createDataFrame(rows, "commodity_id long, month date, close double")
    got = sorted(spark_rows(FC.filled_monthly_series(monthly)))
    assert got == [(1, dt.date(2015, 2, 1), 5.0), (1, dt.date(2015, 3, 1), 5.0), (1, dt.date(2015, 4, 1), 7.0)]


def direct_forecast(y):
    n = len(y)
    y = list(y)
    if n < 15:
        return [y[n + h - 12] if n + h - 12 < n else None for h in range(12)]
    w = {t: y[t - 1] - y[t - 2] - y[t - 13] + y[t - 14] for t in range(14, n + 1)}
    den = sum(w[t - 1] ** 2 for t in range(15, n + 1))
    phi = sum(w[t] * w[t - 1] for t in range(15, n + 1)) / den if den else 0.0
    ext, last = y[:], w[n]
    for h in range(1, 13):
        last = phi * last
        ext.append(ext[n + h - 2] + ext[n + h - 13] - ext[n + h - 14] + last)
    return ext[n:]


def test_forecast_backtest_matches_direct_computation(spark, sf01):
    series = FC.filled_monthly_series(A.run_monthly_bars(spark, sf01))
    per = {}
    for cid, month, y in spark_rows(series):
        per.setdefault(cid, []).append((month, y))
    got = {(r[0], r[1]): r[2:] for r in spark_rows(FC.forecast_backtest(series))}
    expected = 0
    for cid, pts in per.items():
        y = np.array([v for _, v in sorted(pts)])
        if len(y) < 27:
            continue
        actual = y[-12:]
        for model, fc in (("sarima", np.array(direct_forecast(y[:-12]))), ("seasonal_naive", y[-24:-12])):
            e = fc - actual
            mae, rmse = np.mean(np.abs(e)), math.sqrt(np.mean(e ** 2))
            assert math.isclose(got[(cid, model)][0], mae, rel_tol=1e-9)
            assert math.isclose(got[(cid, model)][1], rmse, rel_tol=1e-9)
            expected += 1
    assert expected == len(got)


@pytest.mark.parametrize("landing", ["sf01", "odd"])
def test_value_at_risk_rank_window(spark, request, landing):
    root = request.getfixturevalue(landing)
    rets = {}
    for cid, _, ret, *_ in sql_rows(duck(root), A.PRICE_FLUCTUATION_SQL):
        if ret is not None:
            rets.setdefault(cid, []).append(ret)
    got = {r[0]: r for r in spark_rows(A.run_value_at_risk(spark, root))}
    assert set(got) == {c for c, v in rets.items() if len(v) >= 20}
    for cid, (_, n, var) in got.items():
        values = rets[cid]
        q = -var
        assert q in values and n == len(values)
        assert sum(v < q for v in values) <= 0.06 * n
        assert sum(v <= q for v in values) >= 0.04 * n


@pytest.mark.parametrize("landing", ["sf01", "odd"])
def test_volume_quantiles_rank_window(spark, request, landing):
    root = request.getfixturevalue(landing)
    from commodex.plans.prices import MERGED_DAILY_SQL

    vols = {}
    for row in sql_rows(duck(root), MERGED_DAILY_SQL):
        if row[6] is not None:
            vols.setdefault(row[0], []).append(row[6])
    got = spark_rows(A.run_volume_quantiles_approx(spark, root))
    assert {r[0] for r in got} == set(vols)
    for cid, days, median, p90 in got:
        values = vols[cid]
        assert days == len(values)
        for p, q in ((0.5, median), (0.9, p90)):
            assert sum(v < q for v in values) <= (p + 0.01) * days
            assert sum(v <= q for v in values) >= (p - 0.01) * days


def test_regression_with_seasonal_errors_recovers_planted_coefficients():
    rng = np.random.default_rng(42)
    n = 120
    x = np.cumsum(rng.normal(size=(n, 2)), axis=0)
    season = np.tile(rng.normal(size=12), n // 12 + 1)[:n]
    e = rng.normal(scale=0.01, size=n)
    u = np.zeros(n)
    for t in range(1, n):
        u[t] = 0.5 * u[t - 1] + e[t]
    # Planted: y = 3*x1 - 2*x2 + trend + season + an AR(1) error with phi 0.5 (made-up series).
    y = 3 * x[:, 0] - 2 * x[:, 1] + 0.7 * np.arange(n) + 5 * season + np.cumsum(u)
    beta, phi, _, _ = FC.fit_regression_with_seasonal_errors(y, x)
    assert np.allclose(beta, [3, -2], atol=0.02)


def test_sarimax_without_usable_regressors_is_the_default_model():
    y = np.array([100 + 2 * t + [3, -1, 4, 1, -5, 9, 2, -6, 5, 3, -5, 8][t % 12] + 0.3 * (t % 5) for t in range(40)])
    constant = np.ones((40, 1))
    plain, _ = FC.sarima_forecast(y)
    with_x, method = FC.sarimax_forecast(y, constant)
    assert method == "sarimax"
    assert np.allclose(plain, with_x, rtol=1e-9)


def test_forecast_with_macro_regressors_runs_per_commodity(spark, sf01):
    from commodex.operators import macro as MA

    aligned = MA.price_macro_align(A.run_monthly_bars(spark, sf01), A.panel(spark, sf01))
    series = FC.regressor_series(aligned, ["bi_rate", "idr_per_usd"])
    rows = spark_rows(FC.price_forecast_with_regressors(series, ["bi_rate", "idr_per_usd"]))
    per = {}
    for cid, _, step, value, method in rows:
        per.setdefault(cid, []).append(step)
        assert math.isfinite(value) and method in ("sarimax", "sarima", "seasonal_naive")
    assert per and all(sorted(v) == list(range(1, 13)) for v in per.values())


def test_longer_horizon_and_shorter_holdout(spark):
    season = [3, -1, 4, 1, -5, 9, 2, -6, 5, 3, -5, 8]
    y = [100 + 2 * t + season[t % 12] for t in range(40)]
    series = FC.filled_monthly_series(monthly_frame(spark, y))
    out = sorted(spark_rows(FC.price_forecast(series, horizon=24)), key=lambda r: r[2])
    assert len(out) == 24
    for t, row in zip(range(40, 64), out):
        assert math.isclose(row[3], 100 + 2 * t + season[t % 12], rel_tol=1e-12)
    scores = {r[1]: r for r in spark_rows(FC.forecast_backtest(series, holdout=6))}
    assert set(scores) == {"sarima", "seasonal_naive"}
    assert scores["sarima"][2] < 1e-9
