"""The seasonal ARIMA search against plain recursions, on made-up series."""

import random

import numpy as np
import pytest

from commodex.operators import forecast as FC
from commodex.operators import model_search as M
from commodex.plans import analytics
from conftest import spark_rows


def plain_shocks(w, phi, theta, seasonal_phi, seasonal_theta):
    e = []
    for t in range(len(w)):
        at = lambda values, lag: values[t - lag] if t >= lag else 0.0
        e.append(w[t] - phi * at(w, 1) - seasonal_phi * at(w, 12) + phi * seasonal_phi * at(w, 13)
                 - theta * at(e, 1) - seasonal_theta * at(e, 12) - theta * seasonal_theta * at(e, 13))
    return e


def made_up_series(n, theta, seasonal_theta, seed=1):
    draw, w, e = random.Random(seed), [], []
    for t in range(n):
        e.append(draw.gauss(0, 1))
        w.append(e[t] + theta * (e[t - 1] if t else 0) + seasonal_theta * (e[t - 12] if t > 11 else 0)
                 + theta * seasonal_theta * (e[t - 13] if t > 12 else 0))
    y = [50.0 + t for t in range(13)]
    for value in w:
        y.append(value + y[-1] + y[-12] - y[-13])
    return np.array(y)


def test_fit_finds_the_smallest_sum_of_squares():
    y = made_up_series(400, -0.5, -0.4)
    w = y[13:] - y[12:-1] - y[1:-12] + y[:-13]
    found = M.fit_order(w, 0, 1, 0, 1)
    assert found[0] == found[2] == 0 and abs(found[1] + 0.5) < 0.12 and abs(found[3] + 0.4) < 0.12
    squares = lambda *c: sum(e * e for e in plain_shocks(w, *c))
    assert np.allclose(plain_shocks(w, 0.3, -0.5, 0.2, 0.4), M.shocks(w, 0.3, -0.5, 0.2, 0.4))
    best = squares(*found)
    for theta in np.arange(-0.9, 0.91, 0.3):
        for seasonal in np.arange(-0.9, 0.91, 0.3):
            assert best <= squares(0, theta, 0, seasonal) * (1 + 1e-9)


@pytest.mark.parametrize("order", M.ORDERS)
def test_forecast_follows_the_model_equation(order):
    y = made_up_series(80, -0.5, -0.4, seed=3)
    p, d, q, seasonal_p, seasonal_d, seasonal_q = order
    future = np.concatenate([y, M.order_forecast(y, order)])
    w = future
    if d:
        w = w[1:] - w[:-1]
    if seasonal_d:
        w = w[12:] - w[:-12]
    known = len(w) - 12
    shocks = plain_shocks(w, *M.fit_order(w[:known], p, q, seasonal_p, seasonal_q))
    assert np.allclose(shocks[known:], 0, atol=1e-6)  # the forecast expects no shocks


def test_search_never_does_worse_than_the_baseline():
    for seed in range(4):
        y = made_up_series(90, -0.8, -0.7, seed)
        forecast, model, mae, baseline = M.search_model(y)
        naive = np.mean([abs(y[t] - y[t - 12]) for t in range(len(y) - 36, len(y))])
        fixed = np.mean([np.abs(FC.sarima_forecast(y[:o])[0] - y[o:o + 12]) for o in range(len(y) - 36, len(y), 12)])
        assert mae <= baseline == pytest.approx(min(naive, fixed))
        assert forecast.tolist() == M.candidates(M.ORDERS)[model](y, 12).tolist()
    assert M.search_model(np.full(60, 3.0))[2:] == (0.0, 0.0)
    assert M.search_model(np.arange(12.0)) is None and M.search_model(np.arange(50.0))[1:] == ("sarima", None, None)


def test_every_commodity_has_a_forecast(spark, odd):
    rows = spark_rows(analytics.run_forecast_model_search(spark, odd))
    plain = spark_rows(analytics.run_price_forecast(spark, odd))
    assert sorted((r[0], r[1], r[2]) for r in rows) == sorted((r[0], r[2], r[1]) for r in plain)
    assert all(r[5] is None or r[5] <= r[6] for r in rows)


def test_a_fit_that_creeps_comes_to_an_end():
    """Made-up months in which hundreds of steps each lower the sum of squares a little."""
    w = np.random.default_rng(2054).standard_normal(23)
    found = M.fit_order(w, 0, 1, 1, 0)
    assert np.all(np.abs(found) < 1)


def test_series_fitted_side_by_side_do_not_change_each_other():
    series = [made_up_series(n, -0.6, -0.5, seed=n) for n in (20, 55, 38, 77, 96)]
    for together, y in zip(M.search_models(series), series):
        alone = M.search_model(y)
        assert together[0].tolist() == alone[0].tolist() and together[1:] == alone[1:]
