"""Calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(c: Column) -> Column:
    return F.trunc(c, "MM")


def month_index(c: Column) -> Column:
    """Months since year 0: ``year * 12 + month``, a straight time axis for monthly data."""
    return F.year(c) * 12 + F.month(c)


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from the month of ``earlier`` to the month of ``later``."""
    return (month_index(later) - month_index(earlier)).cast("int")


def calendar_columns(c: Column) -> list[Column]:
    """``year``, ``month`` and the English three-letter ``month_name`` of a date."""
    return [
        F.year(c).alias("year"),
        F.month(c).alias("month"),
        F.date_format(c, "MMM").alias("month_name"),
    ]


def format_date_or(c: Column, default: str) -> Column:
    """``yyyy-MM-dd`` text, or ``default`` when the date is null."""
    return F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit(default))


def week_start(c: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", c).cast("date")
