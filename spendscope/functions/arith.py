"""Rounding, clamping and exact fixed-point arithmetic.

Billing amounts carry at most four decimals and utilisation two, so sums
and means are computed exactly on scaled 64-bit integers and rounded once
at the end. This makes results independent of summation order, and so of
partitioning, which floating-point sums are not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_even(c, places: int) -> Column:
    """Round half to even at ``places`` decimals: ``rint(x * 10^n) / 10^n``.

    This is NumPy's rounding rule. Spark's ``round`` rounds half up and
    ``bround`` rounds the decimal expansion, and both differ on many values.
    """
    factor = float(10**places)
    return F.rint(_col(c) * F.lit(factor)) / F.lit(factor)


def clip(c, lo=None, hi=None) -> Column:
    """Clamp to ``[lo, hi]``; NULL stays NULL (unlike least/greatest)."""
    x = _col(c)
    out = x
    if lo is not None and hi is not None:
        out = F.when(x < F.lit(lo), F.lit(lo)).when(x > F.lit(hi), F.lit(hi)).otherwise(x)
    elif lo is not None:
        out = F.when(x < F.lit(lo), F.lit(lo)).otherwise(x)
    elif hi is not None:
        out = F.when(x > F.lit(hi), F.lit(hi)).otherwise(x)
    return out


def flag(predicate: Column) -> Column:
    """1 when the predicate holds, else 0; a NULL predicate gives 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def scaled(c, scale: int) -> Column:
    """The value as an exact 64-bit integer of units of ``10^-scale``."""
    return F.rint(_col(c) * F.lit(float(10**scale))).cast("long")


def half_even_quotient(num: Column, den: Column) -> Column:
    """``num / den`` for integers, rounded half to even, as an integer.

    Uses floor division with a non-negative remainder, so it is exact for
    any sign of ``num``; ``den`` must be positive.
    """
    r = F.pmod(num, den)
    q = F.call_function("div", num - r, den)
    # One short expression: Java leaves very long generated code uncompiled.
    return q + flag(r * F.lit(2) + F.pmod(q, F.lit(2)) > den)


def exact_sum(scaled_sum: Column, scale: int) -> Column:
    """A sum of scaled integers back as a double (0 stays 0, NULL stays NULL)."""
    return scaled_sum / F.lit(float(10**scale))


def exact_mean(scaled_sum: Column, count: Column, scale: int, places: int | None = None) -> Column:
    """Mean of values given as a scaled integer sum and a count.

    With ``places`` the exact mean is rounded half to even at that many
    decimals; without, it is returned as the nearest double to the exact
    quotient. A zero count gives NULL.
    """
    if places is None:
        value = scaled_sum / (count * F.lit(float(10**scale)))
    elif places >= scale:
        num = scaled_sum * F.lit(10 ** (places - scale))
        value = half_even_quotient(num, count) / F.lit(float(10**places))
    else:
        den = count * F.lit(10 ** (scale - places))
        value = half_even_quotient(scaled_sum, den) / F.lit(float(10**places))
    return F.when(count > F.lit(0), value)
