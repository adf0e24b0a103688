"""Exact decimal rounding of ratios, done in integers so no binary error can move a tie."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(38,0)"
MICROS_PER_MINUTE = 60_000_000
# Delays are summed as two long halves so no sum can overflow: delay = high * 2**20 + low.
SPLIT_BITS = 20


def round_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double.

    ``num`` and ``den`` are integral columns; the result is NULL when ``den`` is 0 or NULL.
    The rounding works on the exact fraction: round(23 * 100 / 160, 2) is 14.38. Values
    small enough for exact long arithmetic take that path; larger ones use decimal(38,0).
    """
    scale = 10 ** places
    safe = (1 << 60) // (2 * scale)
    n_long = num.try_cast("long")
    d_long = den.try_cast("long")
    fits = (F.abs(n_long) < safe) & (d_long < safe)
    q_long = F.call_function("div", F.abs(n_long) * (2 * scale) + d_long, d_long * 2)
    scaled = num.cast(_DEC) * F.lit(scale).cast(_DEC)
    d = den.cast(_DEC)
    q_dec = F.call_function("div", F.abs(scaled) * 2 + d, d * 2)
    q = F.when(fits, q_long).otherwise(q_dec)
    signed = F.when(scaled < 0, -q).otherwise(q)
    return F.when(d > 0, signed.cast("double") / float(scale))


def split_high(micros: Column) -> Column:
    """High part of a microsecond count, for overflow-free sums."""
    return F.shiftright(micros, SPLIT_BITS)


def split_low(micros: Column) -> Column:
    """Low part of a microsecond count, always in [0, 2**20)."""
    return micros.bitwiseAND((1 << SPLIT_BITS) - 1)


def join_split(high_sum: Column, low_sum: Column) -> Column:
    """Exact sum of microseconds from the sums of both halves, as decimal(38,0)."""
    return high_sum.cast(_DEC) * F.lit(1 << SPLIT_BITS).cast(_DEC) + low_sum.cast(_DEC)


def mean_minutes_rounded(micro_sum: Column, n: Column, places: int) -> Column:
    """Mean of ``n`` delays summing to ``micro_sum`` microseconds, in minutes, rounded."""
    return round_ratio(micro_sum, n.cast(_DEC) * F.lit(MICROS_PER_MINUTE).cast(_DEC), places)


def mean_minutes(micro_sum: Column, n: Column) -> Column:
    """Unrounded mean in minutes of ``n`` delays summing to ``micro_sum`` microseconds."""
    return F.when(n > 0, micro_sum.cast("double") / (n.cast("double") * float(MICROS_PER_MINUTE)))


def round_double(x: Column, places: int) -> Column:
    """Round a double half away from zero, snapping binary noise at 9 decimals first."""
    return F.round(x.cast("decimal(38,9)"), places).cast("double")
