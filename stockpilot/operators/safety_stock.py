"""Safety stock from the uncertainty of each series' forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_POLICY, INTERVAL_Z80, Policy
from .replenishment import (SERIES, decide_orders, kept_positions, positions_with_forecast, stock_projection,
                            supplier_terms)

SERVICE_95 = 1.6449


def safety_stock(terms: DataFrame, forecasts: DataFrame, z: float = SERVICE_95, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``terms`` with ``safety_units`` and ``safety_months`` for a service level of ``z`` deviations.

    The 80% interval of a forecast month gives its deviation; the mean variance is taken over
    the supplier's lead time. Series without forecasts drop out, those without demand need no
    months of cover.
    """
    deviation = (F.col("forecast_high") - F.col("forecast_low")) / F.lit(2 * INTERVAL_Z80)
    variance = forecasts.groupBy(*SERIES).agg(F.avg(deviation * deviation).alias("_variance"))
    months = F.col("lead_time_weeks") / F.lit(float(policy.weeks_per_month))
    average = F.col("forecast_monthly_avg")
    return (
        terms.join(variance, list(SERIES))
        .withColumn("safety_units", F.lit(z) * F.sqrt(F.col("_variance") * months))
        .withColumn("safety_months", F.when(average > 0, F.col("safety_units") / average).otherwise(F.lit(0.0)))
        .drop("_variance")
    )


def plan_with_safety(stocked: DataFrame, projection: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Orders of positions that each have their own ``safety_months``, beside the urgency under the policy's one cover."""
    def first_month(below: F.Column) -> F.Column:
        return F.min(F.when(F.col("cover_after") < below, F.col("date")))

    breaches = projection.join(stocked.select(*SERIES, "safety_months"), list(SERIES)).groupBy(*SERIES).agg(
        first_month(F.col("safety_months")).alias("_own"), first_month(F.lit(policy.safety_stock_months)).alias("_fixed"))
    inputs = stocked.join(breaches, list(SERIES))
    fixed = decide_orders(inputs.withColumn("below_safety_date", F.col("_fixed")), policy).withColumn("fixed_urgency", F.col("urgency"))
    decided = decide_orders(fixed.withColumn("below_safety_date", F.col("_own")), policy, safety=F.col("safety_months"))
    return decided.select(*SERIES, "safety_units", "safety_months", "order_needed", "urgency", "fixed_urgency",
                          "order_date", "order_qty", "order_value_usd")


def service_level_plan(positions: DataFrame, forecasts: DataFrame, lead_times: DataFrame, moqs: DataFrame,
                       z: float = SERVICE_95, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The order plan with safety stock by service level instead of one cover for all."""
    kept = kept_positions(positions)
    stocked = safety_stock(supplier_terms(kept, lead_times, moqs, policy), forecasts, z, policy)
    return plan_with_safety(stocked, stock_projection(positions_with_forecast(kept, forecasts), policy), policy)
