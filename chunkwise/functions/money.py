"""Money values: exact rounding to cents and narrowing to 32-bit float.

``bround(x, 2)`` rounds the shortest decimal text of a double, so ``2.675``
(stored as 2.67499999...) becomes 2.68. These helpers round the double's exact
binary value instead: ``x * 100`` is split into its rounded product and the
exact rounding error (Dekker's product), and the error decides the rare case
where the rounded product lands exactly on a half.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves
_EXACT_INT = 2.0**52  # above this every double is a whole number


def cents_half_even(x: Column) -> Column:
    """Nearest whole number of cents to the exact value of ``x``; ties to even.

    Returns a DOUBLE holding a whole number (null stays null).
    """
    x = x.cast("double")
    p = x * F.lit(100.0)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(100.0) - p) + lo * F.lit(100.0)
    down = F.floor(p).cast("double")
    tie = (p - down) == F.lit(0.5)
    return (
        F.when(F.abs(p) >= F.lit(_EXACT_INT), p)
        .when(tie & (err > 0), down + F.lit(1.0))
        .when(tie & (err < 0), down)
        .otherwise(F.rint(p))
    )


def cents_to_float(cents: Column) -> Column:
    """A whole number of cents as the nearest 32-bit float of its value in units.

    Dividing in double first cannot round twice wrongly here: ``c / 100`` is
    never closer than half a double ulp to a float midpoint unless it is one.
    """
    return (cents.cast("double") / F.lit(100.0)).cast("float")


def round_to_cents(x: Column) -> Column:
    """``x`` rounded to the nearest hundredth (exactly, half to even), as FLOAT."""
    return cents_to_float(cents_half_even(x))


def exact_cents(x: Column) -> Column:
    """``x * 100`` rounded half to even, as BIGINT; exact for float and double input."""
    return cents_half_even(x).cast("long")
