"""The per-vendor forecast model, fitted inside a grouped map (one vendor per group).

The model is the decomposable one of Taylor and Letham, "Forecasting at Scale" (The American
Statistician 72(1), 2018):

    additive:        y(t) = g(t) + s(t) + h(t) + noise
    multiplicative:  y(t) = g(t) * (1 + s(t) + h(t)) + noise

with g a piecewise-linear trend whose slope may change at up to 25 points spread over the first
80% of the history, s yearly (order 10) and weekly (order 3) Fourier terms, and h one indicator
per holiday.  Values are scaled by their largest magnitude and time to [0, 1] over the history.
Priors: normal with scale 10 on seasonal and holiday coefficients, Laplace with scale 0.05 on
slope changes, normal with scale 5 on the base slope and offset, half-normal 0.5 on the noise.

The maximum a posteriori fit alternates ridge solves: for the coefficients given the trend,
for the trend given the coefficients (the Laplace prior by iteratively reweighted ridge), and
for the noise scale in closed form.  Intervals come from 1,000 simulated paths with new slope
changes in the horizon and normal noise, seeded by vendor so retries agree.

Input of one group: rows (ds, y, holidays) where y is null on dates to predict.  Output: one row
per input date with yhat, bounds and the four components.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd

from caskbook.functions.shipping import ship_by_value

YEARLY_ORDER = 10
WEEKLY_ORDER = 3
YEAR_DAYS = 365.25
WEEK_DAYS = 7.0
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR = 0.05
SEASONALITY_PRIOR = 10.0
HOLIDAY_PRIOR = 10.0
TREND_PRIOR = 5.0
SIGMA_PRIOR = 0.5
INTERVAL_WIDTH = 0.95
N_SAMPLES = 1000
SAMPLE_BLOCK = 100
ITERATIONS = 40
MIN_SIGMA = 1e-4

OUTPUT_COLUMNS = ["ds", "yhat", "yhat_lower", "yhat_upper", "trend", "weekly", "yearly", "holidays"]


def fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    k = np.arange(1, order + 1)
    angle = days[:, None] * (2 * np.pi * k[None, :] / period)
    out = np.empty((len(days), 2 * order))
    out[:, 0::2] = np.sin(angle)
    out[:, 1::2] = np.cos(angle)
    return out


def changepoint_times(t_hist: np.ndarray) -> np.ndarray:
    hist_size = int(np.floor(len(t_hist) * CHANGEPOINT_RANGE))
    n = min(N_CHANGEPOINTS, hist_size - 1)
    if n <= 0:
        return np.empty(0)
    idx = np.linspace(0, hist_size - 1, n + 1).round().astype(int)
    return t_hist[idx[1:]]


def _trend_design(t: np.ndarray, cps: np.ndarray) -> np.ndarray:
    hinge = np.maximum(t[:, None] - cps[None, :], 0.0)
    return np.column_stack([t, np.ones_like(t), hinge])


def _ridge(a: np.ndarray, b: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    lhs = a.T @ a + np.diag(penalty)
    return np.linalg.solve(lhs + 1e-10 * np.eye(len(penalty)), a.T @ b)


class Fit:
    """A fitted model for one series."""

    def __init__(self, ds: np.ndarray, y: np.ndarray, holidays: list[list[str]], mode: str):
        self.mode = mode
        days = ds.astype("datetime64[D]").astype(np.int64).astype(float)
        order = np.argsort(days)
        days, y = days[order], y[order]
        holidays = [holidays[i] for i in order]
        self.t0 = days[0]
        self.span = max(days[-1] - days[0], 1.0)
        self.y_scale = float(np.max(np.abs(y))) or 1.0
        t = (days - self.t0) / self.span
        self.cps = changepoint_times(t)
        self.names = sorted({h for hs in holidays for h in hs})
        x_week, x_year, x_hol = self._features(days, holidays)
        x = np.column_stack([x_year, x_week, x_hol])
        prior = np.concatenate(
            [np.full(x_year.shape[1] + x_week.shape[1], SEASONALITY_PRIOR), np.full(x_hol.shape[1], HOLIDAY_PRIOR)]
        )
        ys = y / self.y_scale
        a_trend = _trend_design(t, self.cps)
        n_cp = len(self.cps)
        theta = np.zeros(2 + n_cp)
        theta[0] = ys[-1] - ys[0]
        theta[1] = ys[0]
        beta = np.zeros(x.shape[1])
        sigma = max(float(np.std(ys)), 0.1)
        for _ in range(ITERATIONS):
            base = np.full(2 + n_cp, sigma**2 / TREND_PRIOR**2)
            delta = theta[2:]
            base[2:] = sigma**2 / (CHANGEPOINT_PRIOR * (np.abs(delta) + 1e-4))
            seas = x @ beta
            if mode == "additive":
                design = np.column_stack([a_trend, x])
                pen = np.concatenate([base, sigma**2 / prior**2])
                sol = _ridge(design, ys, pen)
                theta, beta = sol[: 2 + n_cp], sol[2 + n_cp :]
                fitted = design @ sol
            else:
                theta = _ridge(a_trend * (1 + seas)[:, None], ys, base)
                g = a_trend @ theta
                beta = _ridge(x * g[:, None], ys - g, sigma**2 / prior**2)
                fitted = g * (1 + x @ beta)
            ss = float(np.sum((ys - fitted) ** 2))
            n = len(ys)
            # Minimiser of ss / (2 s^2) + n log s + s^2 / (2 p^2), p the half-normal prior scale.
            p2 = SIGMA_PRIOR**2
            sigma2 = p2 * (-n + np.sqrt(n * n + 4.0 * ss / p2)) / 2.0
            sigma = max(float(np.sqrt(max(sigma2, 0.0))), MIN_SIGMA)
        self.theta, self.beta, self.sigma = theta, beta, sigma
        self.n_year, self.n_week = x_year.shape[1], x_week.shape[1]

    def _features(self, days: np.ndarray, holidays: list[list[str]]):
        x_week = fourier(days, WEEK_DAYS, WEEKLY_ORDER)
        x_year = fourier(days, YEAR_DAYS, YEARLY_ORDER)
        x_hol = np.zeros((len(days), len(self.names)))
        index = {h: i for i, h in enumerate(self.names)}
        for r, hs in enumerate(holidays):
            for h in hs:
                if h in index:
                    x_hol[r, index[h]] = 1.0
        return x_week, x_year, x_hol

    def predict(self, ds: np.ndarray, holidays: list[list[str]], seed: int) -> pd.DataFrame:
        days = ds.astype("datetime64[D]").astype(np.int64).astype(float)
        t = (days - self.t0) / self.span
        g = _trend_design(t, self.cps) @ self.theta
        x_week, x_year, x_hol = self._features(days, holidays)
        b_year = self.beta[: self.n_year]
        b_week = self.beta[self.n_year : self.n_year + self.n_week]
        b_hol = self.beta[self.n_year + self.n_week :]
        yearly, weekly, hol = x_year @ b_year, x_week @ b_week, x_hol @ b_hol
        trend = g * self.y_scale
        if self.mode == "additive":
            weekly, yearly, hol = weekly * self.y_scale, yearly * self.y_scale, hol * self.y_scale
            yhat = trend + weekly + yearly + hol
        else:
            yhat = trend * (1 + weekly + yearly + hol)
        lower, upper = self._intervals(t, weekly, yearly, hol, seed)
        out = pd.DataFrame(
            {
                "ds": ds,
                "yhat": np.maximum(yhat, 0.0),
                "yhat_lower": np.maximum(np.minimum(lower, upper), 0.0),
                "yhat_upper": np.maximum(np.maximum(lower, upper), 0.0),
                "trend": trend,
                "weekly": weekly,
                "yearly": yearly,
                "holidays": hol,
            }
        )
        return out

    def _intervals(self, t, weekly, yearly, hol, seed):
        rng = np.random.default_rng(seed)
        base = _trend_design(t, self.cps) @ self.theta
        extra = np.zeros((N_SAMPLES, len(t)))
        horizon = float(t.max())
        if horizon > 1 and len(self.cps):
            scale = float(np.mean(np.abs(self.theta[2:]))) + 1e-8
            counts = rng.poisson(len(self.cps) * (horizon - 1), N_SAMPLES)
            width = int(counts.max()) if counts.size else 0
            if width:
                starts = rng.uniform(1, horizon, (N_SAMPLES, width))
                sizes = rng.laplace(0, scale, (N_SAMPLES, width))
                sizes[np.arange(width)[None, :] >= counts[:, None]] = 0.0
                ahead = np.flatnonzero(t > 1)
                # New slope changes start after the history, so only later dates move; blocks of
                # samples keep the (samples x changes x dates) product small.
                for lo in range(0, N_SAMPLES, SAMPLE_BLOCK):
                    hi = lo + SAMPLE_BLOCK
                    hinge = np.maximum(t[None, None, ahead] - starts[lo:hi, :, None], 0.0)
                    extra[lo:hi, ahead] = np.einsum("sk,skt->st", sizes[lo:hi], hinge)
        trend = (base[None, :] + extra) * self.y_scale
        noise = rng.standard_normal((N_SAMPLES, len(t))) * self.sigma * self.y_scale
        if self.mode == "additive":
            paths = trend + (weekly + yearly + hol)[None, :] + noise
        else:
            paths = trend * (1 + weekly + yearly + hol)[None, :] + noise
        tail = (1 - INTERVAL_WIDTH) / 2 * 100
        return np.percentile(paths, tail, axis=0), np.percentile(paths, 100 - tail, axis=0)


def vendor_seed(vendor_no: int, salt: str = "") -> int:
    return zlib.crc32(f"{vendor_no}:{salt}".encode())


def _holiday_lists(col: pd.Series) -> list[list[str]]:
    return [list(v) if v is not None and not (isinstance(v, float) and np.isnan(v)) else [] for v in col]


def fit_and_predict(group: pd.DataFrame, mode: str) -> pd.DataFrame:
    """Fit on rows with a value, predict every row of the group (one vendor)."""
    group = group.sort_values("ds")
    known = group[group["y"].notna()]
    vendor = int(group["VendorNo"].iloc[0])
    ds_all = pd.to_datetime(group["ds"]).to_numpy()
    fit = Fit(
        pd.to_datetime(known["ds"]).to_numpy(),
        known["y"].to_numpy(dtype=float),
        _holiday_lists(known["holidays"]),
        mode,
    )
    out = fit.predict(ds_all, _holiday_lists(group["holidays"]), vendor_seed(vendor, mode))
    out["ds"] = group["ds"].to_numpy()
    out.insert(0, "VendorNo", vendor)
    return out


ship_by_value(__name__)
