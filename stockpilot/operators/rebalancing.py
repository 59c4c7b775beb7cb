"""Stock that can move between regions before more is bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_POLICY, Policy
from ..functions import round_exact, round_scaled


def _in_line(positions: DataFrame, units: F.Column, side: str) -> DataFrame:
    """Each region's stretch of its SKU's line of units, largest first."""
    line = Window.partitionBy("sku").orderBy(F.desc("_units"), "region").rowsBetween(Window.unboundedPreceding, 0)
    counted = positions.withColumn("_units", units.cast("long")).where("_units > 0")
    end = F.sum("_units").over(line)
    return counted.select("sku", F.col("region").alias(f"{side}_region"), F.col("price_usd").alias(f"_{side}_price"),
                          (end - F.col("_units")).alias(f"_{side}_start"), end.alias(f"_{side}_end"))


def stock_transfers(positions: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Units to send from regions above the target cover to regions below it, per SKU.

    ``positions`` has one row per (sku, region). Spare and needed units of a SKU stand in two
    lines, and those at the same place are matched; so as much as possible moves, and no region
    both gives and receives. ``value_usd`` is the purchase cost saved, at the receiving region's price.
    """
    balance = round_scaled(F.col("current_inventory") - F.col("forecast_monthly_avg") * F.lit(policy.target_cover_months), 6)
    held = positions.select("sku", "region", "price_usd", balance.alias("balance"))
    spare = _in_line(held, F.floor("balance"), "from")
    needed = _in_line(held, F.ceil(-F.col("balance")), "to")
    units = F.least("_from_end", "_to_end") - F.greatest("_from_start", "_to_start")
    value = round_exact(F.col("units") * F.col("_to_price") * F.lit(policy.cost_ratio), 2)
    return spare.join(needed, "sku").withColumn("units", units).where("units > 0").select(
        "sku", "from_region", "to_region", "units", value.alias("value_usd"))
