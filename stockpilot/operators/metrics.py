"""Per-series demand metrics and the stock-cover risk band."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import (RISK_CRITICAL, RISK_HEALTHY, RISK_HIGH, RISK_MEDIUM, RISK_PREFIXES,
                      RISK_UNKNOWN, RiskBands)
from ..functions import round_scaled

SERIES = ("sku", "region")


def _ordered_series() -> Window:
    return Window.partitionBy(*SERIES).orderBy("date")


def rolling_average(df: DataFrame, rows: int = 3) -> DataFrame:
    """``rolling_3m_avg``: mean of the non-null units of this row and up to
    ``rows - 1`` rows before it (rows, not months), 1 decimal half even."""
    w = _ordered_series().rowsBetween(-(rows - 1), 0)
    return df.withColumn("rolling_3m_avg", round_scaled(F.avg("units_sold").over(w), 1))


def yoy_growth(df: DataFrame, lag: int = 12) -> DataFrame:
    """``yoy_growth_pct`` against the row ``lag`` rows earlier; null for a zero or
    missing base or fewer than ``lag`` earlier rows."""
    base = F.col("_base")
    pct = (F.col("units_sold") / base - F.lit(1.0)) * F.lit(100.0)
    return df.withColumn("_base", F.lag("units_sold", lag).over(_ordered_series())).withColumn(
        "yoy_growth_pct", F.when(base != 0, round_scaled(pct, 1))).drop("_base")


def cover_months(stock: Column, demand: Column) -> Column:
    """Stock divided by monthly demand, 1 decimal half even; null when demand is 0 or null."""
    return F.when(demand != 0, round_scaled(stock / demand, 1))


def risk_flag(cover: Column, bands: RiskBands = RiskBands()) -> Column:
    """Band a rounded cover: Unknown, Critical, High, Medium or Healthy."""
    return (
        F.when(cover.isNull(), F.lit(RISK_UNKNOWN))
        .when(cover < F.lit(bands.critical), F.lit(RISK_CRITICAL))
        .when(cover < F.lit(bands.high), F.lit(RISK_HIGH))
        .when(cover < F.lit(bands.medium), F.lit(RISK_MEDIUM))
        .otherwise(F.lit(RISK_HEALTHY))
    )


def prefixed_risk(label: Column) -> Column:
    """Colour-circle prefixed label of the alternative variant (Unknown has none)."""
    out = label
    expr = None
    for plain, prefix in RISK_PREFIXES.items():
        expr = (F.when(label == F.lit(plain), F.lit(prefix + plain)) if expr is None
                else expr.when(label == F.lit(plain), F.lit(prefix + plain)))
    return expr.otherwise(out)


def coverage_and_risk(df: DataFrame, bands: RiskBands = RiskBands()) -> DataFrame:
    cov = cover_months(F.col("current_inventory"), F.col("rolling_3m_avg"))
    return df.withColumn("inventory_coverage_months", cov).withColumn(
        "inventory_risk", risk_flag(F.col("inventory_coverage_months"), bands))
