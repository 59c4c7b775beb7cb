"""Repairs on deduplicated rows: category vote, unit and inventory filling,
currency conversion.

All windows here are partitioned by ``sku`` or by a superset of it, so a frame
hash-partitioned on ``sku`` (see :func:`partition_by_sku`) runs every step
without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import BAD_CATEGORY_VALUES
from ..functions import round_half_even_int, round_scaled, title_case

SERIES = ("sku", "region")
_ROWS_A_PART = 250_000


def partition_by_sku(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Hash-partition on ``sku`` once; every later window is keyed by a superset.

    ``rows`` is about how many there are. It keeps each part small enough to be sorted in
    memory: left to itself, Spark merges parts by their compressed size, which is a small
    share of what the windows hold.
    """
    parts = -(-(rows or 0) // _ROWS_A_PART)
    if parts > df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(parts, "sku")
    return df.repartition("sku")


def is_bad_category(c: Column | None = None) -> Column:
    """Null, or exactly one of the placeholders (case-sensitive: ``tbc`` is valid)."""
    c = F.col("category") if c is None else c
    return c.isNull() | c.isin(*BAD_CATEGORY_VALUES)


def category_mode(dedup: DataFrame) -> DataFrame:
    """Most frequent valid category per SKU over all regions and dates.

    Ties go to the smallest text. ``votes`` counts rows carrying the winner and
    ``valid_rows`` rows with any valid category. Two aggregations with partial
    (map-side) combining, so a SKU with a huge number of rows is pre-counted.
    """
    counts = (
        dedup.where(~is_bad_category())
        .groupBy("sku", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("category").alias("category")))
    return counts.groupBy("sku").agg(best.alias("b"), F.sum("n").alias("valid_rows")).select(
        "sku",
        F.col("b.category").alias("category_mode"),
        (-F.col("b.neg")).cast("long").alias("votes"),
        F.col("valid_rows").cast("long").alias("valid_rows"),
    )


def repair_category(df: DataFrame) -> DataFrame:
    """Replace bad categories with the SKU's mode, then title-case every category.

    Adds ``category_was_bad``. The mode is a window over ``sku`` so that the frame
    keeps its partitioning; ``mode(..., deterministic=True)`` breaks ties by the
    smallest value.
    """
    bad = is_bad_category()
    mode = F.mode(F.when(~bad, F.col("category")), deterministic=True).over(Window.partitionBy("sku"))
    # A column of its own, so that the vote is taken once however often it is used.
    return df.withColumn("category_was_bad", bad).withColumn("_mode", mode).withColumn(
        "category", title_case(F.when(bad, F.col("_mode")).otherwise(F.col("category")))
    ).drop("_mode")


def bad_category_rows(dedup: DataFrame) -> DataFrame:
    """Deduplicated rows with a bad category, counted by region and raw value."""
    return (
        dedup.where(is_bad_category())
        .groupBy("region", F.col("category").alias("raw_category"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def impute_units(df: DataFrame) -> DataFrame:
    """Fill null ``units_sold`` and round every value half to even into a long.

    Step 1 takes the exact median of the same series and calendar month across
    years; step 2 the exact median of the whole series over step 1's output
    (filled values included). A series with no units stays null. ``units_fill``
    says which step supplied the value.
    """
    same_month = Window.partitionBy(*SERIES, F.month("date"))
    series = Window.partitionBy(*SERIES)
    step1 = F.coalesce(F.col("units_sold"), F.median("units_sold").over(same_month))
    out = df.withColumn("_u1", step1).withColumn(
        "_u2", F.coalesce(F.col("_u1"), F.median("_u1").over(series)))
    fill = (
        F.when(F.col("units_sold").isNotNull(), F.lit("observed"))
        .when(F.col("_u1").isNotNull(), F.lit("same_month"))
        .when(F.col("_u2").isNotNull(), F.lit("series"))
        .otherwise(F.lit("none"))
    )
    return (
        out.withColumn("units_fill", fill)
        .withColumn("units_missing_before", F.col("units_sold").isNull())
        .withColumn("units_sold", round_half_even_int(F.col("_u2")))
        .drop("_u1", "_u2")
    )


def impute_inventory(df: DataFrame) -> DataFrame:
    """Fill null ``current_inventory`` with the exact series median (unrounded)."""
    med = F.median("current_inventory").over(Window.partitionBy(*SERIES))
    return df.withColumn("inventory_filled", F.col("current_inventory").isNull()).withColumn(
        "current_inventory", F.coalesce(F.col("current_inventory"), med)
    )


def normalise_currency(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``fx_rate_to_usd``, ``price_usd`` and ``revenue_usd`` (2 decimals, half even
    on the scaled value). A currency missing from ``rates`` gives nulls.

    Spark broadcasts the rate table by its size, so the fact frame keeps its
    partitioning.
    """
    r = rates.select("currency", F.col("fx_rate_to_usd").cast("double"))
    out = df.join(r, "currency", "left")
    return out.withColumn("price_usd", round_scaled(F.col("local_price") * F.col("fx_rate_to_usd"), 2)) \
        .withColumn("revenue_usd", round_scaled(F.col("local_revenue") * F.col("fx_rate_to_usd"), 2))


def currency_coverage(dedup: DataFrame, rates: DataFrame) -> DataFrame:
    """Rows per currency and whether the rate table lists it."""
    counts = dedup.groupBy("currency").agg(F.count(F.lit(1)).alias("rows"))
    r = rates.select("currency", F.col("fx_rate_to_usd").cast("double"))
    return counts.join(r, "currency", "left").select(
        "currency", "rows", F.col("fx_rate_to_usd").isNotNull().alias("has_rate"), "fx_rate_to_usd"
    )
