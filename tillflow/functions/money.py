"""Money arithmetic on whole kopecks.

Amounts are summed as exact integers and turned into roubles only at the end, so no
result depends on floating-point order of summation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUB = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rub(kop: Column | str) -> Column:
    """Kopecks as exact roubles, ``decimal(18,2)``; null stays null."""
    return (_col(kop).cast("decimal(20,0)") / F.lit(100)).cast(RUB)


def rub_double(kop: Column | str) -> Column:
    """Kopecks as roubles in double precision, for model features and targets."""
    return _col(kop).cast("double") / F.lit(100.0)


def round_ratio_rub(num_kop: Column | str, den: Column | str) -> Column:
    """``num_kop / den`` kopecks rounded half away from zero to whole kopecks, in roubles.

    The quotient is taken as a decimal with 19 fractional digits, which is exact enough
    that no ratio of 64-bit integers can be pushed across a half-kopeck boundary before
    the final rounding. A zero or null denominator gives null.
    """
    d = _col(den)
    q = _col(num_kop).cast("decimal(19,0)") / F.when(d != 0, d).cast("decimal(19,0)")
    return (F.round(q, 0) / F.lit(100)).cast(RUB)


def round_rub(value: Column | str) -> Column:
    """A rouble amount rounded half away from zero to two places, ``decimal(18,2)``."""
    return F.round(_col(value).cast("decimal(38,10)"), 2).cast(RUB)
