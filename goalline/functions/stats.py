"""Distribution tails evaluated on small aggregated tables.

These run as Arrow-batched pandas UDFs over one row per group (a bin, a
feature, a model), never over fact rows.  No scipy is needed: the binomial
quantile sums log-pmf terms around the mean, and the t tail uses the
regularised incomplete beta function by its continued fraction.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# The UDFs below are shipped with their helpers by value, so executors need no
# copy of this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _binom_quantile(n: int, p: float, q: float) -> float:
    """Smallest k with P(X <= k) >= q for X ~ Binomial(n, p)."""
    if n is None or p is None or q is None or math.isnan(p):
        return float("nan")
    n = int(n)
    if n <= 0:
        return float("nan")
    if p <= 0.0:
        return 0.0
    if p >= 1.0:
        return float(n)
    sd = math.sqrt(n * p * (1 - p))
    lo = max(0, int(math.floor(n * p - 12 * sd - 10)))
    hi = min(n, int(math.ceil(n * p + 12 * sd + 10)))
    k = np.arange(lo, hi + 1, dtype=float)
    lg = np.vectorize(math.lgamma)
    logpmf = lg(n + 1.0) - lg(k + 1.0) - lg(n - k + 1.0) + k * math.log(p) + (n - k) * math.log1p(-p)
    cdf = np.cumsum(np.exp(logpmf))
    idx = np.searchsorted(cdf, q - 1e-12, side="left")
    return float(lo + min(idx, len(k) - 1))


@pandas_udf(DoubleType())
def binomial_quantile(n: pd.Series, p: pd.Series, q: pd.Series) -> pd.Series:
    return pd.Series([_binom_quantile(a, b, c) for a, b, c in zip(n, p, q)])


def _betacf(a: float, b: float, x: float) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 3e-16:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(lbeta)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or math.isnan(t) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return regularized_beta(df / 2.0, 0.5, df / (df + t * t))


@pandas_udf(DoubleType())
def t_test_p_value(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([t_two_sided(a, b) for a, b in zip(t, df)])


def normal_two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


@pandas_udf(DoubleType())
def normal_p_value(z: pd.Series) -> pd.Series:
    return pd.Series([normal_two_sided(a) if a is not None and not math.isnan(a) else float("nan") for a in z])


def nan_to_null(c):
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
