"""Small numeric helpers that keep nulls where SQL functions would not."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip_lower(c: Column, lo: float) -> Column:
    """Floor at ``lo`` keeping nulls (``greatest`` would turn null into ``lo``)."""
    return F.when(c < F.lit(lo), F.lit(lo)).otherwise(c)


def ceil_to_multiple(c: Column, m: Column) -> Column:
    """Smallest multiple of ``m`` that is at least ``c``."""
    return (F.ceil(c / m) * m).cast("long")
