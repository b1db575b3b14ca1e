"""Distribution tails for test statistics computed on aggregated rows.

Spark SQL has no Student t, chi-square or Kolmogorov distribution
functions.  Statistics are reduced on Spark; these vectorised pandas UDFs
then turn the few aggregated rows (one per experiment arm or test) into
p-values and quantiles.  The numerics are the standard ones: the regularised
incomplete beta function by its continued fraction, the regularised
incomplete gamma function by series and continued fraction, and the
asymptotic Kolmogorov series.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def _fraction(numerator: Callable[[int], float]) -> float:
    """Value of 1 / (1 + n1 / (1 + n2 / (1 + ...))), from the inside out, ever deeper until it stays the same."""
    before, depth = math.inf, 16
    while depth <= 1 << 20:
        value = 1.0
        for k in range(depth, 0, -1):
            value = 1.0 + numerator(k) / value
        if abs(value - before) <= 1e-14 * abs(value):
            break
        before, depth = value, 2 * depth
    return 1.0 / value


def _beta_fraction(a: float, b: float, x: float) -> float:
    def numerator(k: int) -> float:
        m = k // 2
        top = -(a + m) * (a + b + m) if k % 2 else m * (b - m)
        return top * x / ((a + k - 1) * (a + k))

    return _fraction(numerator)


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(lbt) * _beta_fraction(a, b, x) / a
    return 1.0 - math.exp(lbt) * _beta_fraction(b, a, 1.0 - x) / b


def t_sf_two_sided(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or math.isnan(t) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def t_cdf(t: float, df: float) -> float:
    p = 0.5 * t_sf_two_sided(t, df)
    return 1.0 - p if t > 0 else p


def t_ppf(q: float, df: float) -> float:
    """Quantile of Student's t by bisection on the distribution function."""
    if df is None or df <= 0 or math.isnan(df):
        return float("nan")
    lo, hi = -1e3, 1e3
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < q:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def _gamma_lower(a: float, x: float) -> float:
    """Regularised lower incomplete gamma: the Poisson-like terms x^(a+n) e^-x / gamma(a+n+1), summed."""
    term, total, n = math.exp(a * math.log(x) - x - math.lgamma(a + 1)), 0.0, 0
    while term > 1e-17 * total:
        total += term
        n += 1
        term *= x / (a + n)
    return total


def _gamma_upper(a: float, x: float) -> float:
    """Regularised upper incomplete gamma, by its continued fraction in 1/x."""
    scale = math.exp((a - 1) * math.log(x) - x - math.lgamma(a))
    return scale * _fraction(lambda k: ((k + 1) // 2 - a if k % 2 else k // 2) / x)


def chi2_sf(x: float, df: float) -> float:
    """Upper tail of the chi-square distribution."""
    if x is None or df is None or math.isnan(x) or df <= 0:
        return float("nan")
    if x <= 0:
        return 1.0
    a, xx = df / 2.0, x / 2.0
    if xx < a + 1.0:
        return 1.0 - _gamma_lower(a, xx)
    return _gamma_upper(a, xx)


def kolmogorov_sf(z: float) -> float:
    """Asymptotic Kolmogorov tail ``2 sum (-1)^(k-1) exp(-2 k^2 z^2)``."""
    if z is None or math.isnan(z):
        return float("nan")
    if z < 0.04:
        return 1.0
    s = 0.0
    for k in range(1, 101):
        term = 2.0 * (-1) ** (k - 1) * math.exp(-2.0 * k * k * z * z)
        s += term
        if abs(term) < 1e-16:
            break
    return min(max(s, 0.0), 1.0)


def _vec(fn, *cols: pd.Series) -> pd.Series:
    out = []
    for vals in zip(*cols):
        if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals):
            out.append(None)
        else:
            out.append(fn(*[float(v) for v in vals]))
    return pd.Series(out, dtype="float64")


@F.pandas_udf(DoubleType())
def t_two_sided_p(t: pd.Series, df: pd.Series) -> pd.Series:
    return _vec(t_sf_two_sided, t, df)


@F.pandas_udf(DoubleType())
def t_quantile(q: pd.Series, df: pd.Series) -> pd.Series:
    return _vec(t_ppf, q, df)


@F.pandas_udf(DoubleType())
def chi2_p(x: pd.Series, df: pd.Series) -> pd.Series:
    return _vec(chi2_sf, x, df)


@F.pandas_udf(DoubleType())
def kolmogorov_p(z: pd.Series) -> pd.Series:
    return _vec(kolmogorov_sf, z)
