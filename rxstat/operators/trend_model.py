"""Piecewise-linear trend with yearly Fourier seasonality, fitted per series in NumPy.

The model is ``y = m + k*t + d*max(t - s, 0) + sum_n (a_n sin(2 pi n D / P) + b_n cos(...))``
with ``t`` the time scaled to [0, 1] over the history, ``s`` the changepoint,
``D`` days since 1970 and ``P`` = 365.25.  ``y`` is scaled by its largest
absolute value.  Gaussian priors on ``m, k`` (sd 5) and the Fourier terms
(sd 10) become ridge penalties; the Laplace prior on the slope change ``d``
(scale = prior scale) is handled by iteratively reweighted least squares;
the noise scale is re-estimated between solves and floored.  Intervals are
closed-form: ``yhat +/- z * sqrt(sigma^2 + x' Cov x)``, with the parameter
term only beyond the history.

This module runs inside Python workers (one call per series), so it is
shipped by value and imports only NumPy and pandas.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

YEAR_DAYS = 365.25
Z_80 = 1.2815515655446004
MIN_POINTS = 6


def _design(days: np.ndarray, t: np.ndarray, s: float | None, order: int) -> np.ndarray:
    cols = [np.ones_like(t), t, np.maximum(t - s, 0.0) if s is not None else np.zeros_like(t)]
    for n in range(1, order + 1):
        angle = 2.0 * np.pi * n * days / YEAR_DAYS
        cols += [np.sin(angle), np.cos(angle)]
    return np.column_stack(cols)


def fit_predict(ds: pd.Series, y: pd.Series, future: pd.Series, changepoint: str | None,
                prior_scale: float, order: int = 10, iterations: int = 30) -> tuple[pd.DataFrame, str]:
    """Fit one series and predict its history plus ``future`` dates.

    Returns (frame of ds, yhat, yhat_lower, yhat_upper; status).  Fewer than
    ``MIN_POINTS`` usable points show neither trend nor season: such series
    are predicted to stay at their level, with status ``short``.  Series
    without any usable point return NULL predictions and status ``empty``; a
    numerical failure gives status ``failed``, so one series can never fail
    the whole job.
    """
    try:
        return _fit_predict(ds, y, future, changepoint, prior_scale, order, iterations)
    except (np.linalg.LinAlgError, ValueError, FloatingPointError):
        all_ds = pd.to_datetime(pd.concat([pd.Series(pd.to_datetime(ds)), pd.Series(pd.to_datetime(future))])
                                ).drop_duplicates().sort_values().reset_index(drop=True)
        out = pd.DataFrame({"ds": all_ds})
        out["yhat"] = out["yhat_lower"] = out["yhat_upper"] = np.nan
        return out, "failed"


def _fit_predict(ds: pd.Series, y: pd.Series, future: pd.Series, changepoint: str | None,
                 prior_scale: float, order: int, iterations: int) -> tuple[pd.DataFrame, str]:
    hist = pd.DataFrame({"ds": pd.to_datetime(ds), "y": pd.to_numeric(y, errors="coerce")})
    hist = hist.dropna().sort_values("ds")
    all_ds = pd.to_datetime(pd.concat([pd.Series(pd.to_datetime(ds)), pd.Series(pd.to_datetime(future))])
                            ).drop_duplicates().sort_values().reset_index(drop=True)
    out = pd.DataFrame({"ds": all_ds})
    if hist.empty:
        out["yhat"] = out["yhat_lower"] = out["yhat_upper"] = np.nan
        return out, "empty"
    short = len(hist) < MIN_POINTS
    if short:
        changepoint, order = None, 0
    epoch = np.datetime64("1970-01-01")
    d_hist = ((hist["ds"].values - epoch) / np.timedelta64(1, "D")).astype(float)
    d_all = ((out["ds"].values - epoch) / np.timedelta64(1, "D")).astype(float)
    start, span = d_hist.min(), max(d_hist.max() - d_hist.min(), 1.0)
    t_hist, t_all = (d_hist - start) / span, (d_all - start) / span
    s = None
    if changepoint is not None:
        cp = (float((np.datetime64(changepoint) - epoch) / np.timedelta64(1, "D")) - start) / span
        if 0.0 < cp < 1.0:
            s = cp
    scale = float(np.max(np.abs(hist["y"].values))) or 1.0
    yv = hist["y"].values / scale
    X = _design(d_hist, t_hist, s, order)
    base_prec = np.array([1 / 25.0, 1e9 if short else 1 / 25.0, 0.0] + [1 / 100.0] * (2 * order))
    sigma2 = max(float(np.var(yv)), 1e-6)
    delta = 0.0
    beta = np.zeros(X.shape[1])
    for _ in range(iterations):
        prec = base_prec.copy()
        prec[2] = 1.0 if s is None else 1.0 / (prior_scale * (abs(delta) + 1e-4))
        A = X.T @ X / sigma2 + np.diag(prec) + 1e-9 * np.eye(len(prec))
        beta = np.linalg.solve(A, X.T @ yv / sigma2)
        delta = beta[2]
        resid = yv - X @ beta
        sigma2 = max(float(np.mean(resid ** 2)), 1e-6)
    cov = np.linalg.inv(X.T @ X / sigma2 + np.diag(prec) + 1e-9 * np.eye(len(prec)))
    Xa = _design(d_all, t_all, s, order)
    yhat = Xa @ beta
    param_var = np.einsum("ij,jk,ik->i", Xa, cov, Xa)
    beyond = d_all > d_hist.max()
    half = Z_80 * np.sqrt(sigma2 + np.where(beyond, param_var, 0.0))
    out["yhat"] = yhat * scale
    out["yhat_lower"] = (yhat - half) * scale
    out["yhat_upper"] = (yhat + half) * scale
    return out, "short" if short else "ok"


def month_starts_after(last: pd.Timestamp, periods: int) -> pd.Series:
    return pd.Series(pd.date_range(pd.Timestamp(last) + pd.offsets.MonthBegin(1), periods=periods, freq="MS"))


def forecast_group(pdf: pd.DataFrame, key_cols: list[str], periods: int, changepoint: str | None,
                   prior_scales: dict[str, float], order: int) -> pd.DataFrame:
    """Grouped-map body: one series (keys + measure) in, history and future predictions out."""
    pdf = pdf.sort_values("ds")
    measure = pdf["measure"].iloc[0]
    future = month_starts_after(pd.to_datetime(pdf["ds"]).max(), periods)
    pred, status = fit_predict(pdf["ds"], pdf["y"], future, changepoint, prior_scales.get(measure, 0.05), order)
    merged = pred.merge(pdf.assign(ds=pd.to_datetime(pdf["ds"]))[["ds", "y"]], on="ds", how="left")
    for k in key_cols + ["measure"]:
        merged[k] = pdf[k].iloc[0]
    merged["status"] = status
    merged["ds"] = merged["ds"].dt.date
    return merged[key_cols + ["measure", "ds", "y", "yhat", "yhat_lower", "yhat_upper", "status"]]


def backtest_group(pdf: pd.DataFrame, key_cols: list[str], changepoint: str | None,
                   prior_scales: dict[str, float], order: int) -> pd.DataFrame:
    """Grouped-map body for one fold: train on ``role == 'train'``, predict the test months."""
    measure = pdf["measure"].iloc[0]
    train = pdf[pdf["role"] == "train"].sort_values("ds")
    test = pdf[pdf["role"] == "test"].sort_values("ds")
    pred, status = fit_predict(train["ds"], train["y"], test["ds"], changepoint,
                               prior_scales.get(measure, 0.05), order)
    test = test.assign(ds=pd.to_datetime(test["ds"]))
    merged = test[["ds", "y"]].merge(pred[["ds", "yhat"]], on="ds", how="left")
    for k in key_cols + ["measure", "cutoff"]:
        merged[k] = pdf[k].iloc[0]
    merged["status"] = status
    merged["ds"] = merged["ds"].dt.date
    return merged[key_cols + ["measure", "cutoff", "ds", "y", "yhat", "status"]]
