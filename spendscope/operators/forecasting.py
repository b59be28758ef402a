"""Additive trend-plus-seasonality forecasts, one model per spend series.

Each series is fitted inside its own pandas group: a piecewise-linear trend
with up to 25 changepoints in the first 80% of history, and weekly
(period 7, order 3), monthly (30.5, 5) and yearly (365.25, 10) Fourier
terms. Priors follow the usual additive forecasting model: Laplace(0,
0.15) on slope changes, Normal(0, 5) on base slope and offset, Normal(0,
10) on seasonal coefficients. The maximum a posteriori estimate is found
by iteratively reweighted ridge regression (the Laplace prior becomes a
ridge penalty re-weighted by the last estimate), re-estimating the noise
each round.

The interval of a future day adds up what may be off: the coefficients, as far
as history leaves them open, slope changes still to come, and daily noise. On a
short history the yearly term is hardly known, and the interval says so. A
second fit without the latest days checks the width: where the interval missed
too many of them, it is widened. Over past days the interval spans the middle
90% of the fit's residuals.

A series is bounded by its days of history, so groups stay small whatever
the size of the billing feed.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions import half_even
from spendscope.operators.spend import shape_forecasts

# Fitting runs in Python workers; ship this module with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HORIZON_DAYS = 90
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR = 0.15
SEASONALITY_PRIOR = 10.0
TREND_PRIOR = 5.0
SEASONALITIES = [(7.0, 3), (30.5, 5), (365.25, 10)]
INTERVAL_WIDTH = 0.90
# Deviations of a normal distribution that hold the middle 90%.
NORMAL_WIDTH = 1.645
# Latest days that the width is checked on, at most a quarter of the series.
CHECKED_DAYS = 30
IRLS_ROUNDS = 40

SERIES_KEYS = ["level", "company", "service"]

# One row per series date (kind 'row') plus one status row per series
# (kind 'status', date NULL), so a single grouped pass yields both.
FIT_SCHEMA = (
    "level string, company string, service string, key string, kind string, date date, "
    "is_forecast boolean, yhat double, yhat_lower double, yhat_upper double, trend double, "
    "weekly double, yearly double, points long, status string, reason string, "
    "sigma double, changepoints int"
)


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for i in range(order):
        x = 2.0 * (i + 1) * np.pi * days / period
        cols += [np.sin(x), np.cos(x)]
    return np.column_stack(cols)


class AdditiveModel:
    """MAP fit of the additive model on one series (dates as day numbers)."""

    def __init__(self, days: np.ndarray, y: np.ndarray):
        self.start = days.min()
        self.span = max(days.max() - self.start, 1.0)
        self.scale = float(np.abs(y).max()) or 1.0
        t = (days - self.start) / self.span
        n = len(days)
        hist = int(np.floor(n * CHANGEPOINT_RANGE))
        n_cp = min(N_CHANGEPOINTS, max(hist - 1, 0))
        if n_cp > 0:
            idx = np.linspace(0, hist - 1, n_cp + 1).round().astype(int)[1:]
            self.cps = t[idx]
        else:
            self.cps = np.zeros(0)
        self.n_cp = len(self.cps)
        x = self._design(days)
        ys = y / self.scale
        self.theta, self.covariance, self.sigma_pred = self._fit(x, ys)
        self.resid = ys - x @ self.theta

    def _trend_design(self, t: np.ndarray) -> np.ndarray:
        cols = [np.ones_like(t), t] + [np.clip(t - c, 0.0, None) for c in self.cps]
        return np.column_stack(cols)

    def _design(self, days: np.ndarray) -> np.ndarray:
        t = (days - self.start) / self.span
        return np.column_stack([self._trend_design(t)] + [_fourier(days, p, k) for p, k in SEASONALITIES])

    def _fit(self, x: np.ndarray, y: np.ndarray):
        n, p = x.shape
        n_trend = 2 + self.n_cp
        base = np.zeros(p)
        base[:2] = 1.0 / TREND_PRIOR**2
        base[n_trend:] = 1.0 / SEASONALITY_PRIOR**2
        cp = slice(2, n_trend)
        delta = np.full(self.n_cp, CHANGEPOINT_PRIOR)
        sigma = max(float(np.std(y)), 1e-3)
        xtx, xty = x.T @ x, x.T @ y
        theta = np.zeros(p)
        for _ in range(IRLS_ROUNDS):
            prec = base.copy()
            prec[cp] = 1.0 / (CHANGEPOINT_PRIOR * np.maximum(np.abs(delta), 1e-6))
            a = xtx / sigma**2 + np.diag(prec)
            new = np.linalg.solve(a, xty / sigma**2)
            resid = y - x @ new
            rss = float(resid @ resid)
            # noise: MAP under a half-normal(0, 0.5) prior on sigma
            s2 = (-n + np.sqrt(n * n + 4.0 * rss / 0.25)) / (2.0 / 0.25)
            sigma = max(float(np.sqrt(max(s2, 0.0))), 1e-4)
            delta = new[cp]
            if np.allclose(new, theta, rtol=1e-7, atol=1e-9):
                theta = new
                break
            theta = new
        # Predictive noise: residual variance over the residual degrees of
        # freedom of the penalised fit, so many coefficients on a short
        # series do not shrink the interval.
        a = xtx / sigma**2 + np.diag(prec)
        edf = float(np.trace(np.linalg.solve(a, xtx / sigma**2)))
        resid = y - x @ theta
        dof = max(n - edf, 1.0)
        sigma_pred = max(float(np.sqrt(resid @ resid / dof)), sigma, 1e-4)
        return theta, np.linalg.inv(a), sigma_pred

    def components(self, days: np.ndarray) -> dict:
        x = self._design(days)
        n_trend = 2 + self.n_cp
        parts = {"trend": x[:, :n_trend] @ self.theta[:n_trend]}
        start = n_trend
        for name, (period, order) in zip(["weekly", "monthly", "yearly"], SEASONALITIES):
            width = 2 * order
            parts[name] = x[:, start : start + width] @ self.theta[start : start + width]
            start += width
        return {k: v * self.scale for k, v in parts.items()}

    def predict(self, days: np.ndarray) -> np.ndarray:
        return self._design(days) @ self.theta * self.scale

    def deviation(self, days: np.ndarray) -> np.ndarray:
        """Standard deviation of the value of each day: from the coefficients,
        from slope changes after the history at its rate and size, and noise."""
        x = self._design(days)
        variance = np.einsum("ij,jk,ik->i", x, self.covariance, x) + self.sigma_pred**2
        if self.n_cp:
            ahead = np.clip((days - self.start) / self.span - 1.0, 0.0, None)
            size = float(np.mean(np.abs(self.theta[2 : 2 + self.n_cp])))
            # Changes come n_cp times per span; one made u ago has moved the trend by size * u.
            variance += self.n_cp * 2.0 * size**2 * ahead**3 / 3.0
        return np.sqrt(variance) * self.scale


def interval_width(days: np.ndarray, y: np.ndarray) -> float:
    """Deviations that a 90% interval spans to each side: those of a normal
    distribution, or more if a fit without the latest days needed more there."""
    checked = min(CHECKED_DAYS, len(days) // 4)
    if checked < 5:
        return NORMAL_WIDTH
    earlier = AdditiveModel(days[:-checked], y[:-checked])
    off = np.abs(y[-checked:] - earlier.predict(days[-checked:])) / earlier.deviation(days[-checked:])
    return max(NORMAL_WIDTH, float(np.quantile(off, INTERVAL_WIDTH)))


def _status_row(tags: dict, points: int, status: str, reason, sigma=None, n_cp=None) -> dict:
    return {**tags, "kind": "status", "date": None, "is_forecast": None, "yhat": None, "yhat_lower": None,
            "yhat_upper": None, "trend": None, "weekly": None, "yearly": None, "points": points,
            "status": status, "reason": reason, "sigma": sigma, "changepoints": n_cp}


def forecast_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """Fit and forecast one series over the standard horizon."""
    return forecast_series(pdf, HORIZON_DAYS)


def forecast_series(pdf: pd.DataFrame, horizon: int) -> pd.DataFrame:
    """Fit and forecast one series; never raises: errors become a status."""
    first = pdf.iloc[0]
    tags = {"level": first["level"], "company": first["company"], "service": first["service"], "key": first["key"]}
    pdf = pdf.sort_values("ds", kind="mergesort")
    points = int(pdf["ds"].nunique())
    if points < 2:
        return pd.DataFrame([_status_row(tags, points, "skipped", "too few points")])
    try:
        ds = pd.to_datetime(pdf["ds"]).to_numpy()
        epoch = np.datetime64("1970-01-01")
        days = ((ds - epoch) / np.timedelta64(1, "D")).astype(float)
        y = pdf["y"].to_numpy(dtype=float)
        model = AdditiveModel(days, y)
        future = days.max() + np.arange(1, horizon + 1, dtype=float)
        all_days = np.concatenate([days, future])
        comps = model.components(all_days)
        yhat = comps["trend"] + comps["weekly"] + comps["monthly"] + comps["yearly"]
        tail = (1.0 - INTERVAL_WIDTH) / 2.0
        past_low, past_high = np.quantile(model.resid * model.scale, [tail, 1.0 - tail])
        aside = interval_width(days, y) * model.deviation(future)
        past = np.zeros(len(days))
        lower = np.minimum(yhat + np.r_[past + past_low, -aside], yhat)
        upper = np.maximum(yhat + np.r_[past + past_high, aside], yhat)
        dates = (epoch + all_days.astype("int64").astype("timedelta64[D]")).astype("datetime64[D]")
        m = len(all_days)
        nan = np.array([np.nan])
        out = pd.DataFrame({
            **{k: [v] * (m + 1) for k, v in tags.items()},
            "kind": ["row"] * m + ["status"],
            "date": list(pd.to_datetime(dates).date) + [None],
            "is_forecast": list(np.r_[np.zeros(len(days), bool), np.ones(horizon, bool)]) + [None],
            "yhat": np.r_[yhat, nan], "yhat_lower": np.r_[lower, nan], "yhat_upper": np.r_[upper, nan],
            "trend": np.r_[comps["trend"], nan], "weekly": np.r_[comps["weekly"], nan],
            "yearly": np.r_[comps["yearly"], nan],
            "points": [points] * (m + 1),
            "status": [None] * m + ["fitted"],
            "reason": [None] * (m + 1),
            "sigma": [None] * m + [model.sigma_pred * model.scale],
            "changepoints": [None] * m + [model.n_cp],
        })
        return out
    except Exception as exc:  # one bad series must not fail the batch
        return pd.DataFrame([_status_row(tags, points, "failed", f"{type(exc).__name__}: {exc}")])


def fit_series(series: DataFrame, partitions: int | None = None, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Fit every series of a spend_series table in parallel.

    Returns forecast rows (kind 'row') and one status row per series (kind
    'status'); split them with :func:`forecast_rows` and
    :func:`fit_status`. Series are spread over ``partitions`` tasks
    (default: the session's parallelism).
    """
    spark = series.sparkSession
    parts = partitions or spark.sparkContext.defaultParallelism
    fit = forecast_group if horizon == HORIZON_DAYS else (lambda pdf: forecast_series(pdf, horizon))
    return (
        series.select(*SERIES_KEYS, "key", "ds", "y")
        .repartition(parts, *SERIES_KEYS)
        .groupBy(*SERIES_KEYS)
        .applyInPandas(fit, FIT_SCHEMA)
    )


def backtest(series: DataFrame, holdout_days: int = 30, partitions: int | None = None) -> DataFrame:
    """Held-out accuracy per series: fit on all but the last ``holdout_days``
    calendar days of the series, forecast those days and compare with the
    actual spend.

    One row per series: held_out_days (actual dates in the window),
    predicted_days (of those, dates the model forecast), mae, mape (over
    dates with positive spend) and coverage (share of actual values inside
    the 90% interval), each rounded half to even to 4 places. A series too
    short to fit has predicted_days 0 and NULL metrics.
    """
    last = series.groupBy(*SERIES_KEYS).agg(F.max("ds").alias("_last"))
    cut = F.date_sub(F.col("_last"), holdout_days)
    dated = series.join(last, SERIES_KEYS)
    train = dated.where(F.col("ds") <= cut).drop("_last")
    actual = dated.where(F.col("ds") > cut).select(*SERIES_KEYS, "ds", "y")
    fitted = fit_series(train, partitions, horizon=holdout_days)
    pred = fitted.where((F.col("kind") == "row") & F.col("is_forecast")).select(
        *SERIES_KEYS, F.col("date").alias("ds"), "yhat", "yhat_lower", "yhat_upper"
    )
    joined = actual.join(pred, [*SERIES_KEYS, "ds"], "left")
    err = F.abs(F.col("yhat") - F.col("y"))
    inside = (F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))
    agg = joined.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("held_out_days"),
        F.count("yhat").alias("predicted_days"),
        F.avg(err).alias("_mae"),
        F.avg(F.when(F.col("y") > 0, err / F.col("y"))).alias("_mape"),
        F.avg(F.when(F.col("yhat").isNotNull(), inside.cast("double"))).alias("_cov"),
    )
    return agg.select(
        *SERIES_KEYS,
        "held_out_days",
        "predicted_days",
        half_even(F.col("_mae"), 4).alias("mae"),
        half_even(F.col("_mape"), 4).alias("mape"),
        half_even(F.col("_cov"), 4).alias("coverage"),
    )


def forecast_rows(fitted: DataFrame) -> DataFrame:
    """The forecasts table from fitted output."""
    pred = fitted.where(F.col("kind") == "row")
    return shape_forecasts(pred)


def fit_status(fitted: DataFrame) -> DataFrame:
    """One row per series: points, status ('fitted', 'skipped', 'failed'),
    and the reason when not fitted."""
    return fitted.where(F.col("kind") == "status").select(
        *SERIES_KEYS, F.col("points").cast("long"), "status", "reason"
    )


def fit_summary(fitted: DataFrame) -> DataFrame:
    """Per series fit diagnostics: status, points, noise level and the
    number of trend changepoints."""
    return fitted.where(F.col("kind") == "status").select(
        *SERIES_KEYS, "key", F.col("points").cast("long"), "status", "reason", "sigma", "changepoints"
    )
