"""Tail probabilities of the t and chi-square distributions.

Spark has no built-in for these, so they are vectorised pandas UDFs over small
numeric helpers. They are applied to already aggregated rows (one per
experiment or per test), never to raw data.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# The functions below run inside tasks; shipping them by value means the
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EPS = 1e-15
_TINY = 1e-300


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularized incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    )
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def student_t_two_sided(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` (possibly fractional) degrees of freedom."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return regularized_beta(df / 2.0, 0.5, df / (df + t * t))


def regularized_gamma_upper(a: float, x: float) -> float:
    """Q(a, x) = Gamma(a, x) / Gamma(a), the upper regularized incomplete gamma."""
    if x <= 0.0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1.0:
        ap, total, delta = a, 1.0 / a, 1.0 / a
        for _ in range(100_000):
            ap += 1.0
            delta *= x / ap
            total += delta
            if abs(delta) < abs(total) * _EPS:
                break
        return 1.0 - total * math.exp(-x + a * math.log(x) - gln)
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, 100_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = d if abs(d) > _TINY else _TINY
        c = b + an / c
        c = c if abs(c) > _TINY else _TINY
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(-x + a * math.log(x) - gln) * h


def chi_square_upper(x: float, dof: float) -> float:
    """P(X >= x) for a chi-square variable with ``dof`` degrees of freedom."""
    if x is None or dof is None or math.isnan(x) or math.isnan(dof) or dof <= 0:
        return float("nan")
    return regularized_gamma_upper(dof / 2.0, x / 2.0)


def _nan_to_none(values: list[float]) -> pd.Series:
    return pd.Series([None if v is None or math.isnan(v) else v for v in values], dtype="float64")


def _t_tail(t: pd.Series, df: pd.Series) -> pd.Series:
    out = []
    for tv, dv in zip(t, df):
        if pd.isna(tv) or pd.isna(dv):
            out.append(float("nan"))
        else:
            out.append(student_t_two_sided(float(tv), float(dv)))
    return _nan_to_none(out)


def _chi_tail(x: pd.Series, dof: pd.Series) -> pd.Series:
    out = []
    for xv, kv in zip(x, dof):
        if pd.isna(xv) or pd.isna(kv):
            out.append(float("nan"))
        else:
            out.append(chi_square_upper(float(xv), float(kv)))
    return _nan_to_none(out)


def student_t_p_value(t: Column, df: Column) -> Column:
    """Two-sided Student's t tail probability, vectorised over rows."""
    return pandas_udf(_t_tail, DoubleType())(t, df)


def chi_square_p_value(x: Column, dof: Column) -> Column:
    """Upper chi-square tail probability, vectorised over rows."""
    return pandas_udf(_chi_tail, DoubleType())(x, dof)
