"""Forecasting jobs over the fact table built from the feeds in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import forecast as fc
from ..operators import new_products as short_series
from ..operators.reconciliation import reconcile_with_categories
from .sales_planning import load_run, shared_fact


def _fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_run(spark, base_dir).fact


def series_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return fc.series_history(_fact(spark, base_dir))


def forecastable_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return fc.forecastable_series(_fact(spark, base_dir))


def forecast_actuals(spark: SparkSession, base_dir: str) -> DataFrame:
    return fc.forecast_actuals(_fact(spark, base_dir))


def future_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return fc.future_calendar(fc.forecastable_series(_fact(spark, base_dir)))


def demand_forecast_seasonal_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return fc.demand_forecast_seasonal_index(_fact(spark, base_dir))


def new_product_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecasts for series too short or sparse for the regular model, from their category's season."""
    return short_series.new_product_forecast(shared_fact(spark, base_dir))


def category_forecast_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series forecasts adjusted to add up to the forecast of their region's category."""
    return reconcile_with_categories(shared_fact(spark, base_dir, fc.HISTORY_COLUMNS))


def forecast_run_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return fc.forecast_run_status(_fact(spark, base_dir))


def forecast_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return fc.forecast_average(fc.demand_forecast_seasonal_index(_fact(spark, base_dir)))


def forecast_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    fact = shared_fact(spark, base_dir, fc.HISTORY_COLUMNS)
    return fc.forecast_run_summary(fc.demand_forecast_seasonal_index(fact), fc.forecast_actuals(fact))


def forecast_dashboard_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    fact = shared_fact(spark, base_dir, fc.HISTORY_COLUMNS)
    return fc.dashboard_feed(fc.forecast_actuals(fact), fc.demand_forecast_seasonal_index(fact))


def forecast_backtest_seasonal_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return fc.backtest_seasonal_index(_fact(spark, base_dir))


def forecast_rolling_origin_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    return fc.rolling_origin_backtest(_fact(spark, base_dir))


def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trend × yearly-season forecasts with 80% intervals, one model per series."""
    from ..operators.trend_season import demand_forecast as forecast

    return forecast(_fact(spark, base_dir))


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out accuracy and interval hits of the trend × season model."""
    from ..operators.trend_season import backtest

    return backtest(_fact(spark, base_dir))


def demand_forecast_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-series outcome of the trend × season forecast run."""
    from ..operators.trend_season import forecast_status

    return forecast_status(_fact(spark, base_dir))


def forecast_accuracy_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out accuracy of both forecast models per region and category.

    Both backtests score each series' last six rows; their per-series sums are
    rolled up by the series' latest category, so a planner can see which model
    serves which segment better (lower WAPE, coverage nearer 80%).
    """
    from pyspark.sql import functions as F

    from ..operators.trend_season import backtest

    fact = shared_fact(spark, base_dir, fc.HISTORY_COLUMNS)
    labels = fc.series_summary(fact).select("sku", "region", "category")
    parts = [backtest(fact).withColumn("model", F.lit("trend_season")),
             fc.backtest_seasonal_index(fact).withColumn("model", F.lit("seasonal_index"))]
    scored = parts[0].unionByName(parts[1]).join(labels, ["sku", "region"])
    g = scored.groupBy("region", "category", "model").agg(
        F.count(F.lit(1)).alias("series"),
        F.sum("holdout_rows").alias("holdout_rows"),
        F.sum("abs_error_sum").alias("abs_error_sum"),
        F.sum("actual_sum").alias("actual_sum"),
        F.sum("inside").alias("inside"),
    )
    return g.select(
        "region", "category", "model", "series", "holdout_rows",
        F.when(F.col("actual_sum") != 0, F.col("abs_error_sum") / F.col("actual_sum")).alias("wape"),
        F.when(F.col("holdout_rows") > 0, F.col("inside") / F.col("holdout_rows")).alias("coverage"),
    )
