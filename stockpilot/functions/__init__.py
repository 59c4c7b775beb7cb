"""Scalar column expressions shared by the planning operators."""

from .dates import (calendar_columns, format_date_or, month_index, month_start,
                    months_between_starts, week_start)
from .numeric import ceil_to_multiple, clip_lower
from .parse import parse_date, parse_day_first_date, parse_iso_date, parse_number
from .rounding import as_decimal, round_exact, round_half_even_int, round_scaled, round_sql
from .text import strip_text, title_case

__all__ = [
    "as_decimal", "calendar_columns", "ceil_to_multiple", "clip_lower", "format_date_or",
    "month_index", "month_start", "months_between_starts", "parse_date", "parse_day_first_date",
    "parse_iso_date", "parse_number", "round_exact", "round_half_even_int", "round_scaled",
    "round_sql", "strip_text", "title_case", "week_start",
]
