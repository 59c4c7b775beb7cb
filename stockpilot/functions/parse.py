"""Parsing of workbook text cells into dates and numbers; bad text becomes null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_text

# A decimal numeral: optional sign, digits, optional point and digits, optional exponent.
NUMERAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# ISO date, optionally followed by a midnight time as spreadsheets export it.
ISO_DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})( 00:00:00)?$"
# Day-first date with one or two digit day and month and a four digit year.
DAY_FIRST_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def parse_number(c: Column, stripped: bool = False) -> Column:
    """Trimmed text read as a decimal numeral, as double; anything else is null.

    A plain cast would accept ``NaN``, ``Infinity`` or ``12d``, so the text is
    checked against :data:`NUMERAL_PATTERN` first. ``1,204`` and ``61,95`` are null.
    ``stripped`` says the text is already trimmed.
    """
    t = c if stripped else strip_text(c)
    return F.when(t.rlike(NUMERAL_PATTERN), t.try_cast("double"))


def parse_iso_date(c: Column, stripped: bool = False) -> Column:
    """``yyyy-MM-dd`` (optionally `` 00:00:00``) as a date; impossible dates are null."""
    t = c if stripped else strip_text(c)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.left(t, F.lit(10)).try_cast("date"))


def parse_day_first_date(c: Column, stripped: bool = False) -> Column:
    """``d/M/yyyy`` as a date (``1/4/2023`` and ``01/04/2023`` are 1 April); else null."""
    t = c if stripped else strip_text(c)
    day, month, year = (F.split_part(t, F.lit("/"), F.lit(i)) for i in (1, 2, 3))
    return F.when(t.rlike(DAY_FIRST_PATTERN), F.concat_ws("-", year, month, day).try_cast("date"))


def parse_date(c: Column, style: str, stripped: bool = False) -> Column:
    if style == "iso":
        return parse_iso_date(c, stripped)
    if style == "day_first":
        return parse_day_first_date(c, stripped)
    raise ValueError(f"unknown date style {style!r}")
