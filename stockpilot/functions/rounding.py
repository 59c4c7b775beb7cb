"""The three rounding rules planners rely on.

* :func:`round_scaled` - nearest integer of ``x * 10^n``, ties to even, scaled back.
  This is how the fact-table metrics are rounded.
* :func:`round_exact` - half to even on the exact binary value of ``x`` (2.675 is
  stored as 2.67499..., so it gives 2.67). Used for plan values.
* :func:`round_sql` - half away from zero on the exact decimal value, as a SQL
  ``numeric`` round does. Used by the reporting views.

``rint`` can yield ``-0.0``; adding ``0.0`` normalises it so equal values hash equally.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision used when a double is carried as an exact decimal.
DECIMAL_TYPE = "decimal(38,10)"


def round_scaled(c: Column, n: int) -> Column:
    """Nearest integer of ``c * 10^n`` (ties to even) divided by ``10^n``."""
    scale = float(10**n)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def round_half_even_int(c: Column) -> Column:
    """Nearest integer, ties to even, as a long."""
    return F.rint(c).cast("long")


def round_exact(c: Column, n: int) -> Column:
    """Half to even on the exact binary value (``DecimalFormat``), as a double."""
    pattern = "0" if n == 0 else "0." + "0" * n
    return F.call_function("format_number", c, F.lit(pattern)).cast("double") + F.lit(0.0)


def as_decimal(c: Column) -> Column:
    """A double carried as an exact decimal, for sums and averages that SQL rounds."""
    return c.cast(DECIMAL_TYPE)


def round_sql(c: Column, n: int) -> Column:
    """Half away from zero on the decimal value of ``c`` (a decimal column), as a double."""
    return F.round(c, n).cast("double") + F.lit(0.0)
