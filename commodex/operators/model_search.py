"""Chooses a seasonal ARIMA order for each commodity by its forecasts of past years.

An order (p,d,q)(P,D,Q)12 is fitted by conditional least squares: the differenced series w
and the shocks e before its first month count as zero, and

    (1 - phi B)(1 - PHI B^12) w = (1 + theta B)(1 + THETA B^12) e.

With moving-average terms this has no closed form; the fit is a damped Gauss-Newton search.
Each commodity is one row of its monthly values; a task fits many of them side by side.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commodex.operators.forecast import HORIZON, SEASON, forecast_months, sarima_forecast

# p, d, q, P, D, Q; every p, q, P and Q is 0 or 1.
ORDERS = [(0, 1, 0, 0, 0, 0), (1, 1, 0, 0, 0, 0), (0, 1, 1, 0, 1, 1), (1, 1, 0, 0, 1, 1), (1, 1, 1, 0, 1, 1),
          (0, 1, 1, 1, 0, 0), (1, 0, 0, 0, 1, 1)]
ORIGINS = 3  # years held out one after another
MIN_SEARCH = 15 + ORIGINS * SEASON
TOGETHER = 1_024  # commodities that a task fits side by side

SEARCH_SCHEMA = "commodity_id long, step int, month date, forecast double, model string, mae double, baseline_mae double"


def lagged(values: np.ndarray, first, seasonal) -> np.ndarray:
    """(1 + first B)(1 + seasonal B^12) applied to ``values`` along their first axis."""
    out = values.copy()
    out[1:] += first * values[:-1]
    out[SEASON:] += seasonal * values[:-SEASON]
    out[SEASON + 1:] += first * seasonal * values[:-SEASON - 1]
    return out


def shocks(w: np.ndarray, phi, theta, seasonal_phi, seasonal_theta) -> np.ndarray:
    """The e of each month; the months are the first axis of ``w``, and further axes hold other series."""
    e = lagged(w, -phi, -seasonal_phi)
    if np.any(theta):
        for t in range(1, len(e)):
            e[t] -= theta * e[t - 1]
    if np.any(seasonal_theta):
        for t in range(SEASON, len(e), SEASON):
            e[t:t + SEASON] -= seasonal_theta * e[t - SEASON:t][:len(e) - t]
    return e


def total(values: np.ndarray) -> np.ndarray:
    """Sums over the months, one after another, so that no series depends on those beside it."""
    return np.cumsum(values, axis=0)[-1]


def fit_orders(w: np.ndarray, months: np.ndarray, p: int, q: int, seasonal_p: int, seasonal_q: int) -> np.ndarray:
    """phi, theta, PHI and THETA (rows) of each column of ``w``, which counts for its first ``months``.

    They have the smallest sum of squared shocks, each between -1 and 1. All columns are
    searched side by side; one is done when no step lowers its sum noticeably.
    """
    used = np.flatnonzero([p, q, seasonal_p, seasonal_q])
    k, step, inside = len(used), 1e-6, np.arange(len(w))[:, None] < months
    found = np.zeros((4, w.shape[1]))
    if not k:
        return found

    def errors(x: np.ndarray, at: np.ndarray) -> np.ndarray:
        full = np.zeros((4, len(at)))
        full[used] = np.tanh(x)
        return np.where(inside[:, at], shocks(w[:, at], *full), 0)

    at = np.arange(w.shape[1])
    x, damping, e = np.zeros((k, len(at))), np.full(len(at), 1e-3), errors(np.zeros((k, len(at))), at)
    squares = total(e ** 2)
    least = squares * 1e-12  # a sum that falls by less is as good as reached
    while True:
        going = (damping < 1e8) & (squares > least) & np.isfinite(squares)
        found[np.ix_(used, at[~going])] = np.tanh(x[:, ~going])
        at, x, damping, e, squares, least = at[going], x[:, going], damping[going], e[:, going], squares[going], least[going]
        if not len(at):
            return found
        beside = np.tile(x, k) + step * np.repeat(np.eye(k), len(at), axis=1)
        slopes = [(part - e) / step for part in np.split(errors(beside, np.tile(at, k)), k, axis=1)]
        square = np.empty((len(at), k, k))
        for i in range(k):
            for j in range(i + 1):
                square[:, i, j] = square[:, j, i] = total(slopes[i] * slopes[j])
        slope = np.stack([total(s * e) for s in slopes], axis=1)
        diagonal = np.einsum("nii->ni", square)
        diagonal += damping[:, None] * (diagonal + 1e-12)
        inverse = np.linalg.pinv(square, rcond=k * np.finfo(float).eps, hermitian=True)
        moved = x - (inverse * slope[:, None, :]).sum(axis=2).T
        tried = errors(moved, at)
        now = total(tried ** 2)
        better = now < squares * (1 - 1e-9) - least
        x, e, squares = np.where(better, moved, x), np.where(better, tried, e), np.where(better, now, squares)
        damping = np.where(better, np.maximum(damping / 10, 1e-12), damping * 10)  # from zero it could not grow again


def fit_order(w: np.ndarray, p: int, q: int, seasonal_p: int, seasonal_q: int) -> np.ndarray:
    """:func:`fit_orders` of a single series."""
    return fit_orders(w[:, None], np.array([len(w)]), p, q, seasonal_p, seasonal_q)[:, 0]


def order_forecasts(series: list[np.ndarray], order: tuple[int, ...], horizon: int = HORIZON) -> np.ndarray:
    """The next ``horizon`` values of each series (a row each) under an order of ``ORDERS``' form."""
    p, d, q, seasonal_p, seasonal_d, seasonal_q = order
    start, sizes = d + SEASON * seasonal_d, np.array([len(y) for y in series])
    y = np.zeros((sizes.max(), len(series)))
    for column, values in enumerate(series):
        y[:len(values), column] = values
    w = lagged(y, -float(d), -float(seasonal_d))[start:]
    phi, theta, seasonal_phi, seasonal_theta = fit_orders(w, sizes - start, p, q, seasonal_p, seasonal_q)
    e = shocks(w, phi, theta, seasonal_phi, seasonal_theta)
    reach = SEASON + 1

    def latest(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The last 13 months of each column before its end, and room for those to come."""
        padded = np.concatenate([np.zeros((reach, len(ends))), values])
        known = np.take_along_axis(padded, ends + np.arange(reach)[:, None], axis=0)
        return np.concatenate([known, np.zeros((horizon, len(ends)))])

    y, w, e = latest(y, sizes), latest(w, sizes - start), latest(e, sizes - start)
    for t in range(reach, reach + horizon):  # what comes is zero until it is set, so each sum holds the past only
        window = slice(t - reach, t + 1)
        w[t] = lagged(e[window], theta, seasonal_theta)[-1] - lagged(w[window], -phi, -seasonal_phi)[-1]
        y[t] = w[t] - lagged(y[window], -float(d), -float(seasonal_d))[-1]
    return y[reach:].T


def order_forecast(y: np.ndarray, order: tuple[int, ...], horizon: int = HORIZON) -> np.ndarray:
    """:func:`order_forecasts` of a single series."""
    return order_forecasts([y], order, horizon)[0]


def seasonal_naive(y: np.ndarray, horizon: int) -> np.ndarray:
    """The same month of the last known year."""
    return np.resize(y[-SEASON:], horizon)


def order_name(order: tuple[int, ...]) -> str:
    return "sarima ({},{},{})({},{},{})12".format(*order)


def candidates(orders: list[tuple[int, ...]]) -> dict[str, Callable]:
    """Forecast functions by name; the first two are the baseline."""
    found = {order_name((1, 1, 0, 0, 1, 0)): lambda y, horizon: sarima_forecast(y, horizon)[0],
             "seasonal_naive": seasonal_naive}
    for order in orders:
        found[order_name(order)] = lambda y, horizon, order=order: order_forecast(y, order, horizon)
    return found


def forecasts_by(name: str, series: list[np.ndarray], horizon: int, orders: list[tuple[int, ...]]) -> np.ndarray:
    """The forecasts of one candidate for many series, a row each."""
    for order in orders:
        if order_name(order) == name:
            return order_forecasts(series, order, horizon)
    return np.stack([candidates([])[name](y, horizon) for y in series])


def search_models(series: list[np.ndarray], horizon: int = HORIZON, orders: list[tuple[int, ...]] = ORDERS) -> list:
    """Per series ``(forecast, model, mae, baseline_mae)``; None for one too short for any forecast.

    Series of fewer than 51 months are not searched: they have the forecast of
    :func:`sarima_forecast` and no errors. A candidate's error is the mean absolute one over
    the held-out years, each forecast from the months before it.
    """
    found = [None] * len(series)
    for i, y in enumerate(series):
        if len(y) < MIN_SEARCH:
            plain = sarima_forecast(y, horizon)
            found[i] = plain and (*plain, None, None)
    long = [i for i, y in enumerate(series) if len(y) >= MIN_SEARCH]
    if not long:
        return found
    known = [series[i][:len(series[i]) - SEASON * year] for i in long for year in range(ORIGINS, 0, -1)]
    actual = np.stack([series[i][-SEASON * ORIGINS:] for i in long])
    names = list(candidates(orders))
    with np.errstate(all="ignore"):  # an order that runs away has an infinite error
        errors = np.stack([np.abs(forecasts_by(name, known, SEASON, orders).reshape(actual.shape) - actual).mean(axis=1)
                           for name in names])
        errors[~np.isfinite(errors)] = np.inf
        best = errors.argmin(axis=0)
        for model in np.unique(best):
            chosen = np.flatnonzero(best == model)
            values = forecasts_by(names[model], [series[long[c]] for c in chosen], horizon, orders)
            for c, forecast in zip(chosen, values):
                found[long[c]] = forecast, names[model], float(errors[model, c]), float(errors[:2, c].min())
    return found


def search_model(y: np.ndarray, horizon: int = HORIZON, orders: list[tuple[int, ...]] = ORDERS):
    """:func:`search_models` of a single series."""
    return search_models([y], horizon, orders)[0]


def forecast_model_search(series: DataFrame, horizon: int = HORIZON, orders: list[tuple[int, ...]] = ORDERS) -> DataFrame:
    """``horizon`` steps per commodity by the candidate that forecast its past years best.

    ``series`` comes from :func:`commodex.operators.forecast.filled_monthly_series`. ``mae`` is the
    chosen candidate's error over three past years, ``baseline_mae`` the smaller one of the
    fixed seasonal order and of repeating the last year.
    """
    def search(batches):
        for pdf in batches:
            for start in range(0, len(pdf), TOGETHER):
                part = pdf.iloc[start:start + TOGETHER]
                found = search_models([np.array(y, dtype="float64") for y in part["y"]], horizon, orders)
                rows = [(commodity_id, step + 1, month, values[step], model, mae, baseline)
                        for commodity_id, last, result in zip(part["commodity_id"], part["last"], found) if result
                        for values, model, mae, baseline in [result]
                        for step, month in enumerate(forecast_months(last, horizon))]
                yield pd.DataFrame(rows, columns=[part.split()[0] for part in SEARCH_SCHEMA.split(", ")])

    # One row per commodity, of a value per month; the search is long for so little data, so every core gets a share.
    whole = (series.groupBy("commodity_id").agg(F.sort_array(F.collect_list(F.struct("month", "y"))).alias("s"))
             .select("commodity_id", F.col("s.y").alias("y"), F.element_at("s", -1)["month"].alias("last")))
    cores = series.sparkSession.sparkContext.defaultParallelism
    return whole.repartition(2 * cores, "commodity_id").mapInPandas(search, SEARCH_SCHEMA)
