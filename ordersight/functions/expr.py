"""Column expressions shared by the metrics and readouts.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors next to the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round a floating-point value half to even at ``places`` decimals.

    The value is scaled, rounded to the nearest integer with ties to even
    (``rint``) and scaled back, so 15.125 becomes 15.12 and 15.135 becomes 15.14.
    """
    scale = float(10**places)
    return F.rint(col_(c).cast("double") * F.lit(scale)) / F.lit(scale)


def money_double(c: Column | str) -> Column:
    """An exact decimal amount rounded half to even to cents, as a double."""
    return F.bround(col_(c), 2).cast("double")


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den in floating point; NULL when den is 0 or either side is NULL."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def pct(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """num / den * 100, rounded half to even; NULL when den is 0."""
    return round_half_even(ratio(num, den) * F.lit(100.0), places)


def month_key(ts: Column | str) -> Column:
    """year * 100 + month of a timestamp or date, e.g. 202605; NULL stays NULL."""
    t = col_(ts)
    return (F.year(t) * 100 + F.month(t)).cast("int")


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference of two timestamps in hours, as a double (microsecond exact)."""
    return micros_between(later, earlier) / F.lit(3_600_000_000.0)


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference of two timestamps in days, as a double (microsecond exact)."""
    return micros_between(later, earlier) / F.lit(86_400_000_000.0)


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    return micros_between(later, earlier) / F.lit(60_000_000.0)


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", col_(earlier), col_(later)).cast("double")


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a naive timestamp, independent of time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col_(ts))


def hash_bucket(experiment: Column | str, user_id: Column | str) -> Column:
    """Uniform [0, 1) bucket of a user in an experiment.

    The first eight hex digits of MD5(experiment ':' user_id) read as an
    unsigned 32-bit integer, divided by 2^32. Repeatable across runs and
    independent of every other user.
    """
    text = F.concat(col_(experiment), F.lit(":"), col_(user_id).cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint").cast("double") / F.lit(float(2**32))


# Abramowitz & Stegun 7.1.26 coefficients for erfc(x), x >= 0 (abs. error < 1.5e-7).
_AS_P = 0.3275911
_AS_A = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def erfc_nonneg(x: Column) -> Column:
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(_AS_P) * x)
    poly = F.lit(0.0)
    for a in reversed(_AS_A):
        poly = (poly + F.lit(a)) * t
    return poly * F.exp(-(x * x))


def normal_two_sided_p(z: Column | str) -> Column:
    """Two-sided standard normal tail probability P(|Z| >= |z|)."""
    return erfc_nonneg(F.abs(col_(z)) / F.lit(math.sqrt(2.0)))
