"""Workbook cells that cleaning can't read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import FEEDS, FeedSpec
from ..functions import parse_date, parse_number, strip_text

CHECKED = ("date", "units_sold", "local_price", "local_revenue", "current_inventory")
_ROW = ("region", "source_file", "source_row")


def _of_feed(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    def checked(field: str) -> F.Column:
        header = spec.columns[field]
        text = strip_text(F.col(header))
        value = parse_date(text, spec.date_style, stripped=True) if field == "date" else parse_number(text, stripped=True)
        return F.when((text != "") & value.isNull(), F.struct(
            F.lit(field).alias("field"), F.lit(header).alias("header"), F.col(header).alias("cell")))

    unread = F.array_compact(F.array(*[checked(field) for field in CHECKED]))
    return feed.select(
        F.lit(spec.region).alias("region"), "source_file", F.col("source_row").cast("long").alias("source_row"),
        strip_text(F.col(spec.columns["sku"])).alias("sku"), F.inline(unread),
    ).distinct()


def unreadable_cells(feeds: dict[str, DataFrame]) -> DataFrame:
    """Date and number cells of the raw feeds (by region) that hold text but no date or number.

    Blank cells are missing, not unreadable. A row loaded twice is listed once.
    """
    return reduce(DataFrame.unionByName, [_of_feed(feeds[spec.region], spec) for spec in FEEDS])


def with_fills(unread: DataFrame, filled: DataFrame) -> DataFrame:
    """``unread`` with ``filled_with``: the units or inventory that stand in for the cell.

    ``filled`` holds the deduplicated rows after filling. Cells of rows that were not kept,
    and of fields that are never filled, have null.
    """
    fills = filled.where(F.col("units_missing_before") | F.col("inventory_filled")).select(
        *_ROW, F.col("units_sold").cast("double").alias("_units"), F.col("current_inventory").alias("_stock"))
    value = F.when(F.col("field") == "units_sold", F.col("_units")).when(F.col("field") == "current_inventory", F.col("_stock"))
    return unread.join(fills, list(_ROW), "left").select(*_ROW, "field", "header", "cell", "sku", value.alias("filled_with"))
