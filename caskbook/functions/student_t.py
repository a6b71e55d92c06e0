"""Student's t distribution: two-sided tail probabilities and quantiles, vectorised with NumPy.

Spark SQL has no t distribution, so these run in pandas UDFs over already aggregated rows (one
row per sample or test), never over raw data.

The tail probability uses the regularised incomplete beta function,
``P(|T| > t) = I_x(df/2, 1/2)`` with ``x = df / (df + t^2)``, evaluated by its continued
fraction (modified Lentz method).  Quantiles invert it by bisection.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from caskbook.functions.shipping import ship_by_value

_TINY = 1e-300
_EPS = 1e-15


def _log_beta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    lg = np.vectorize(math.lgamma, otypes=[float])
    return lg(a) + lg(b) - lg(a + b)


def _beta_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray, iterations: int = 300) -> np.ndarray:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < _TINY, _TINY, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, iterations + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        delta = d * c
        h *= delta
        if np.all(np.abs(delta - 1.0) < _EPS):
            break
    return h


def regularized_beta(x, a, b) -> np.ndarray:
    """I_x(a, b) for arrays of x in [0, 1] and positive a, b."""
    x, a, b = (np.asarray(v, dtype=float) for v in np.broadcast_arrays(x, a, b))
    out = np.full(x.shape, np.nan)
    out[x <= 0] = 0.0
    out[x >= 1] = 1.0
    mid = (x > 0) & (x < 1) & (a > 0) & (b > 0)
    if not mid.any():
        return out
    xm, am, bm = x[mid], a[mid], b[mid]
    swap = xm >= (am + 1.0) / (am + bm + 2.0)
    xs = np.where(swap, 1.0 - xm, xm)
    aS = np.where(swap, bm, am)
    bS = np.where(swap, am, bm)
    front = np.exp(aS * np.log(xs) + bS * np.log1p(-xs) - _log_beta(aS, bS)) / aS
    val = front * _beta_fraction(aS, bS, xs)
    out[mid] = np.where(swap, 1.0 - val, val)
    return out


def two_sided_p(t, df) -> np.ndarray:
    """P(|T| >= |t|) for Student's t with ``df`` (possibly non-integer) degrees of freedom."""
    t = np.asarray(t, dtype=float)
    df = np.asarray(df, dtype=float)
    with np.errstate(invalid="ignore", divide="ignore"):
        x = df / (df + t * t)
        p = regularized_beta(x, df / 2.0, 0.5)
    bad = ~np.isfinite(df) | (df <= 0) | np.isnan(t)
    p = np.where(np.isinf(t) & ~bad, 0.0, p)
    return np.where(bad, np.nan, p)


def quantile(q, df) -> np.ndarray:
    """The q-quantile (0.5 < q < 1) of Student's t with ``df`` degrees of freedom."""
    q = np.asarray(q, dtype=float)
    df = np.asarray(df, dtype=float)
    q, df = np.broadcast_arrays(q, df)
    target = 2.0 * (1.0 - q)
    lo = np.zeros(q.shape)
    hi = np.full(q.shape, 1.0)
    while True:
        tail = two_sided_p(hi, df)
        grow = (tail > target) & np.isfinite(df) & (df > 0)
        if not grow.any() or hi.max() > 1e12:
            break
        hi = np.where(grow, hi * 2.0, hi)
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        above = two_sided_p(mid, df) > target
        lo = np.where(above, mid, lo)
        hi = np.where(above, hi, mid)
    out = 0.5 * (lo + hi)
    return np.where(np.isfinite(df) & (df > 0), out, np.nan)


def _to_series(values: np.ndarray) -> pd.Series:
    return pd.Series(values, dtype="float64")


@pandas_udf(DoubleType())
def _t_quantile_udf(q: pd.Series, df: pd.Series) -> pd.Series:
    return _to_series(quantile(q.to_numpy(dtype=float, na_value=np.nan), df.to_numpy(dtype=float, na_value=np.nan)))


@pandas_udf(DoubleType())
def _t_two_sided_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _to_series(two_sided_p(t.to_numpy(dtype=float, na_value=np.nan), df.to_numpy(dtype=float, na_value=np.nan)))


def t_quantile(q: Column, df: Column) -> Column:
    """Column expression: the q-quantile of Student's t with df degrees of freedom."""
    return _t_quantile_udf(q.cast("double"), df.cast("double"))


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Column expression: two-sided tail probability of t with df degrees of freedom."""
    return _t_two_sided_p_udf(t.cast("double"), df.cast("double"))


ship_by_value(__name__)
