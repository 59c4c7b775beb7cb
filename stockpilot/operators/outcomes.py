"""What a plan leads to: stock with its orders arriving, and figures for the planning meeting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_POLICY, Policy
from ..functions import as_decimal, month_start
from .replenishment import SERIES

PACK_MEASURES = ("actual_units", "actual_revenue_usd", "closing_stock", "forecast_units", "forecast_revenue_usd",
                 "order_units", "order_value_usd")


def _with_stock(months: DataFrame, receipts: F.Column, stock: str, lost: str) -> DataFrame:
    """Month-end stock that never falls below zero, and the demand lost because of that."""
    by_date = Window.partitionBy(*SERIES).orderBy("date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, 0)
    months = months.withColumn("_u", F.col("_stock0") + F.sum(receipts - F.col("demand")).over(so_far))
    months = months.withColumn(stock, F.col("_u") - F.least(F.lit(0.0), F.min("_u").over(so_far)) + F.lit(0.0))
    before = F.coalesce(F.lag(stock).over(by_date), F.col("_stock0"))
    return months.withColumn(lost, F.greatest(F.lit(0.0), F.col("demand") - before - receipts) + F.lit(0.0)).drop("_u")


def plan_outcomes(paired: DataFrame, plan: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each position's months with the plan's order arriving: stock, and demand lost with and without it.

    ``paired`` holds positions with their forecast months. An order is placed on its date,
    or on the planning date if that has passed, and counts from the first forecast month on
    or after its arrival. Demand that stock can't meet is lost, not carried over.
    """
    placed = F.greatest(F.col("order_date"), F.lit(policy.as_of))
    orders = plan.where("order_needed").select(
        *SERIES, F.col("order_qty").alias("_qty"), F.date_add(placed, (F.col("lead_time_weeks") * 7).cast("int")).alias("_arrival"))
    months = paired.groupBy(*SERIES, "date").agg(
        F.sum("forecast_units").cast("long").alias("demand"), F.first("current_inventory").alias("_stock0"))
    months = months.join(orders, list(SERIES), "left")
    first = F.min(F.when(F.col("date") >= F.col("_arrival"), F.col("date"))).over(Window.partitionBy(*SERIES))
    months = months.withColumn("_first", first)
    months = months.withColumn("receipts", F.when(F.col("date") == F.col("_first"), F.col("_qty")).otherwise(0).cast("long"))
    months = _with_stock(months, F.lit(0), "_without", "lost_without_order")
    months = _with_stock(months, F.col("receipts"), "stock_end", "lost_units")
    return months.select(*SERIES, "date", "demand", "receipts", "stock_end", "lost_units", "lost_without_order")


def meeting_pack(fact: DataFrame, forecasts: DataFrame, positions: DataFrame, plan: DataFrame) -> DataFrame:
    """Sales, stock, forecast and needed orders side by side per region, category and month.

    Every input adds the groups that it has, under its own category; no category is one
    group. A figure without any value in a group is null. Overdue orders stay in the month
    in which they were due.
    """
    group = ("region", "category", "month")

    def money(column: str) -> F.Column:
        return F.sum(as_decimal(F.col(column))).cast("double").alias(column)

    sales = fact.withColumn("month", month_start(F.col("date")))
    sold = sales.withColumn("actual_revenue_usd", F.col("revenue_usd")).groupBy(*group).agg(
        F.sum("units_sold").alias("actual_units"), money("actual_revenue_usd"))
    last = sales.groupBy(*group, "sku").agg(F.max_by("current_inventory", "date").alias("closing_stock"))
    stock = last.groupBy(*group).agg(money("closing_stock"))

    priced = forecasts.join(positions.select(*SERIES, "price_usd"), list(SERIES), "left")
    priced = priced.withColumn("forecast_revenue_usd", F.col("forecast_units") * F.col("price_usd"))
    expected = priced.withColumn("month", month_start(F.col("date"))).groupBy(*group).agg(
        F.sum("forecast_units").alias("forecast_units"), money("forecast_revenue_usd"))

    orders = plan.where("order_needed").withColumn("month", month_start(F.col("order_date")))
    ordered = orders.groupBy(*group).agg(F.sum("order_qty").alias("order_units"), money("order_value_usd"))

    parts = [sold, stock, expected, ordered]
    aligned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    # At most one part has a value for each figure of a group.
    return aligned.groupBy(*group).agg(*[F.max(m).alias(m) for m in PACK_MEASURES])
