"""Reporting jobs over the fact table built from the feeds in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import FEEDS
from ..operators import reports, segmentation
from ..sources import read_table
from .sales_planning import load_run, sales_planning_alt, shared_fact


def _fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_run(spark, base_dir).fact


def _latest(spark: SparkSession, base_dir: str) -> tuple[DataFrame, F.Column]:
    """The fact table and its latest date. Every placeable row's date is kept by
    some fact row, so a scan of the feeds' sku and date columns tells it."""
    run = load_run(spark, base_dir)
    return run.fact, reports.latest_date(run.placeable)


def monthly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly totals and averages per region, category, SKU and product."""
    return reports.monthly_summary(_fact(spark, base_dir))


def monthly_summary_unrounded(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly summary over the alternative variant: unrounded, prefixed labels."""
    return reports.monthly_summary(sales_planning_alt(load_run(spark, base_dir).enriched), rounded=False)


def regional_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.regional_performance(_fact(spark, base_dir))


def latest_period_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    fact, latest = _latest(spark, base_dir)
    return reports.latest_period(fact, latest=latest)


def inventory_risk_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    fact, latest = _latest(spark, base_dir)
    return reports.inventory_risk_snapshot(fact, latest=latest)


def most_at_risk(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    fact, latest = _latest(spark, base_dir)
    return reports.most_at_risk(fact, k, latest=latest)


def top_skus_by_revenue(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    return reports.top_skus_by_revenue(_fact(spark, base_dir), k)


def risk_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    fact, latest = _latest(spark, base_dir)
    return reports.risk_distribution(fact, latest=latest)


def risk_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    fact, latest = _latest(spark, base_dir)
    return reports.risk_counts(fact, latest=latest)


def rows_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rows_by_region(_fact(spark, base_dir))


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.table_profile(_fact(spark, base_dir))


def audit_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.audit_totals(_fact(spark, base_dir))


def audit_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    run = load_run(spark, base_dir)
    return reports.audit_quality(run.set_aside, run.enriched)


def quality_audit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    run = load_run(spark, base_dir).materialized()
    return reports.quality_audit_report(
        reports.audit_totals(run.fact),
        reports.audit_quality(run.set_aside, run.enriched),
        reports.risk_distribution(run.fact),
    )


def feed_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.feed_profile({s.table: read_table(spark, base_dir, s.table) for s in FEEDS})


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.late_arrivals(load_run(spark, base_dir).placeable)


def series_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.series_catalog(_fact(spark, base_dir))


def series_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.series_name_conflicts(_fact(spark, base_dir))


def series_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.series_gap_report(_fact(spark, base_dir))


def stale_series(spark: SparkSession, base_dir: str) -> DataFrame:
    fact, latest = _latest(spark, base_dir)
    return reports.stale_series(fact, latest=latest)


def approx_distinct_series_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_distinct_series_by_region(_fact(spark, base_dir))


def approx_units_quantiles_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_units_quantiles_by_category(_fact(spark, base_dir))


def approx_top_skus_by_units(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return reports.top_skus_by_units(_fact(spark, base_dir), k)


def seasonality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.seasonality_profile(_fact(spark, base_dir))


def sku_segmentation(spark: SparkSession, base_dir: str) -> DataFrame:
    """ABC class by revenue share and XYZ class by demand variation of every SKU."""
    return segmentation.sku_segmentation(shared_fact(spark, base_dir, ("sku", "date", "units_sold", "revenue_usd")))


def region_slice(spark: SparkSession, base_dir: str, region: str = "Europe") -> DataFrame:
    """Every fact row of one region in master order (sku, date)."""
    return _fact(spark, base_dir).where(F.col("region") == F.lit(region)).orderBy("sku", "date")
