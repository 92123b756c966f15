"""Twelve-month seasonal forecasts of each commodity's month-end close.

The model is ARIMA(1,1,0)(0,1,0) with period 12, fitted by conditional least
squares, which for this order has a closed form. Each commodity's series is
one ``applyInPandas`` group of at most one row per month of the data span, so
the Python stage is parallel across commodities and each group is small.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEASON = 12
HORIZON = 12
MIN_SEASONAL_NAIVE = 13
MIN_SARIMA = 15

FORECAST_SCHEMA = "commodity_id long, month date, step int, forecast double, method string"
BACKTEST_SCHEMA = "commodity_id long, model string, mae double, rmse double, mape double"


def filled_monthly_series(monthly: DataFrame) -> DataFrame:
    """``commodity_id, month, y``: every month from first to last, gaps carried forward.

    Leading months without any close are dropped.
    """
    return _each_month(_closes_so_far(monthly), ["y"])


def _carried(column: str):
    """The latest value of ``column`` up to each month of a commodity."""
    upto = Window.partitionBy("commodity_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return F.last(column, ignorenulls=True).over(upto)


def _closes_so_far(monthly: DataFrame) -> DataFrame:
    """``monthly`` with ``y``, the latest close; months before the first close are dropped."""
    return monthly.withColumn("y", _carried("close")).where(F.col("y").isNotNull())


def _each_month(rows: DataFrame, values: list[str]) -> DataFrame:
    """Repeats each month's values up to the month before the commodity's next row."""
    order = Window.partitionBy("commodity_id").orderBy("month")
    until = F.greatest("month", F.add_months(F.lead("month").over(order), -1))  # the last month has no next one
    months = F.explode(F.sequence("month", "until", F.expr("interval 1 month")))
    return rows.withColumn("until", until).select("commodity_id", months.alias("month"), *values)


def sarima_forecast(y: np.ndarray, horizon: int = HORIZON) -> tuple[np.ndarray, str] | None:
    """Forecast ``horizon`` steps of ``y``; None when the series is too short.

    With w_t = y_t - y_(t-1) - y_(t-12) + y_(t-13), phi is the least-squares
    AR(1) coefficient of w, and the forecast runs the recursion forward.
    Series of 13 or 14 values fall back to the seasonal-naive forecast.
    """
    n = len(y)
    if n < MIN_SEASONAL_NAIVE:
        return None
    ext = list(map(float, y))
    if n < MIN_SARIMA:
        for h in range(horizon):
            ext.append(ext[n + h - SEASON])
        return np.array(ext[n:]), "seasonal_naive"
    arr = np.asarray(ext)
    w = arr[SEASON + 1:] - arr[SEASON:-1] - arr[1:-SEASON] + arr[:-SEASON - 1]
    den = float(np.dot(w[:-1], w[:-1]))
    phi = float(np.dot(w[1:], w[:-1])) / den if den != 0 else 0.0
    last_w = float(w[-1])
    for h in range(horizon):
        last_w = phi * last_w
        t = n + h
        ext.append(ext[t - 1] + ext[t - SEASON] - ext[t - SEASON - 1] + last_w)
    return np.array(ext[n:]), "sarima"


def forecast_months(last, horizon: int) -> list:
    """The ``horizon`` months after ``last``."""
    return [(pd.Timestamp(last) + pd.DateOffset(months=step)).date() for step in range(1, horizon + 1)]


def _forecast_rows(pdf: pd.DataFrame, out) -> pd.DataFrame:
    if out is None:
        return pd.DataFrame(columns=["commodity_id", "month", "step", "forecast", "method"])
    values, method = out
    return pd.DataFrame({"commodity_id": pdf["commodity_id"].iloc[0],
                         "month": forecast_months(pdf["month"].iloc[-1], len(values)),
                         "step": np.arange(1, len(values) + 1, dtype="int32"), "forecast": values, "method": method})


def price_forecast(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """``horizon`` forecast steps per commodity from :func:`filled_monthly_series`."""

    def forecast_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month")
        return _forecast_rows(pdf, sarima_forecast(pdf["y"].to_numpy(dtype="float64"), horizon))

    return series.groupBy("commodity_id").applyInPandas(forecast_group, FORECAST_SCHEMA)


def _scores(errors: np.ndarray, actual: np.ndarray) -> tuple[float, float, float | None]:
    mae = float(np.mean(np.abs(errors)))
    rmse = float(np.sqrt(np.mean(errors ** 2)))
    nz = actual != 0
    mape = float(100 * np.mean(np.abs(errors[nz]) / np.abs(actual[nz]))) if nz.any() else None
    return mae, rmse, mape


def forecast_backtest(series: DataFrame, holdout: int = HORIZON) -> DataFrame:
    """Scores of the seasonal model and seasonal naive on the last ``holdout`` months held out.

    Only series with at least ``2 * holdout + 3`` months, and a training part
    long enough for the seasonal model, are scored.
    """

    def backtest_group(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values("month")["y"].to_numpy(dtype="float64")
        n = len(y)
        if n < 2 * holdout + 3 or n - holdout < MIN_SARIMA:
            return pd.DataFrame(columns=["commodity_id", "model", "mae", "rmse", "mape"])
        train, actual = y[:n - holdout], y[n - holdout:]
        sarima, _ = sarima_forecast(train, holdout)
        naive = y[n - SEASON - holdout:n - SEASON] if holdout <= SEASON else None
        rows = []
        models = [("sarima", sarima)] + ([("seasonal_naive", naive)] if naive is not None else [])
        for model, fc in models:
            mae, rmse, mape = _scores(fc - actual, actual)
            rows.append({"commodity_id": pdf["commodity_id"].iloc[0], "model": model,
                         "mae": mae, "rmse": rmse, "mape": mape})
        return pd.DataFrame(rows)

    return series.groupBy("commodity_id").applyInPandas(backtest_group, BACKTEST_SCHEMA)


def _seasonal_difference(a: np.ndarray) -> np.ndarray:
    """w_t = a_t - a_(t-1) - a_(t-12) + a_(t-13), for t from 14 on (rows of ``a``)."""
    return a[SEASON + 1:] - a[SEASON:-1] - a[1:-SEASON] + a[:-SEASON - 1]


def fit_regression_with_seasonal_errors(y: np.ndarray, x: np.ndarray):
    """``(beta, phi, w, z)`` for w = z @ beta + u, u_t = phi * u_(t-1) + e_t.

    ``w`` and ``z`` are the regular-and-seasonal differences of ``y`` and ``x``.
    The conditional sum of squares is minimised by alternating least squares:
    beta by regression on the phi-filtered differences, phi from the residuals. Each round
    lowers it; the fit ends once a round no longer does.
    """
    w, z = _seasonal_difference(y), _seasonal_difference(x)
    phi, squares = 0.0, np.inf
    while True:
        beta = np.linalg.lstsq(z[1:] - phi * z[:-1], w[1:] - phi * w[:-1], rcond=None)[0]
        u = w - z @ beta
        den = float(u[:-1] @ u[:-1])
        phi = float(u[1:] @ u[:-1]) / den if den != 0 else 0.0
        left = float(((u[1:] - phi * u[:-1]) ** 2).sum())
        if not left < squares * (1 - 1e-13):
            return beta, phi, w, z
        squares = left


def sarimax_forecast(y: np.ndarray, x: np.ndarray, x_future: np.ndarray | None = None,
                     horizon: int = HORIZON) -> tuple[np.ndarray, str] | None:
    """The seasonal forecast with regressors ``x`` (one column per regressor).

    Future regressors come from ``x_future``; without them the last known row is
    held. Series too short for the model fall back to :func:`sarima_forecast`.
    """
    n = len(y)
    if x.size == 0 or n < MIN_SARIMA + x.shape[1]:
        return sarima_forecast(y, horizon)
    beta, phi, w, z = fit_regression_with_seasonal_errors(y, x)
    future = x_future if x_future is not None else np.repeat(x[-1:], horizon, axis=0)
    z_all = _seasonal_difference(np.vstack([x, future]))
    u = float(w[-1] - z[-1] @ beta)
    ext = list(map(float, y))
    for h in range(horizon):
        u = phi * u
        t = n + h
        step = float(z_all[t - SEASON - 1] @ beta) + u
        ext.append(ext[t - 1] + ext[t - SEASON] - ext[t - SEASON - 1] + step)
    return np.array(ext[n:]), "sarimax"


def regressor_series(aligned: DataFrame, regressors: list[str]) -> DataFrame:
    """``commodity_id, month, y`` and the regressors, gaps carried forward.

    ``aligned`` is :func:`commodex.operators.macro.price_macro_align` output;
    leading months without a close or without every regressor are dropped.
    """
    known = _closes_so_far(aligned).select("commodity_id", "month", "y", *[_carried(c).alias(c) for c in regressors])
    return _each_month(known.dropna(subset=regressors) if regressors else known, ["y", *regressors])


def price_forecast_with_regressors(series: DataFrame, regressors: list[str], horizon: int = HORIZON) -> DataFrame:
    """``horizon`` forecast steps per commodity with macro regressors (last values held)."""

    def forecast_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month")
        y = pdf["y"].to_numpy(dtype="float64")
        x = pdf[regressors].to_numpy(dtype="float64")
        return _forecast_rows(pdf, sarimax_forecast(y, x, horizon=horizon))

    return series.groupBy("commodity_id").applyInPandas(forecast_group, FORECAST_SCHEMA)
