"""Reports over the fact table: summaries, latest-period snapshots, audits and
series diagnostics. Every function takes the 20-column fact frame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import as_decimal, month_index, month_start, round_sql
from ..schemas import SNAPSHOT_COLUMNS

SERIES = ("sku", "region")


def latest_date(fact: DataFrame) -> F.Column:
    """The table-wide largest date as a scalar subquery."""
    return fact.select(F.max("date")).scalar()


def one_row(df: DataFrame, *aggs: F.Column) -> F.Column:
    """Several aggregates of ``df`` as one struct-valued scalar subquery."""
    return df.agg(F.struct(*aggs).alias("_r")).scalar()


def latest_period(fact: DataFrame, latest: F.Column | None = None) -> DataFrame:
    """Rows whose date equals the largest date of the whole table.

    The maximum is an uncorrelated scalar subquery evaluated once; a series
    without a row on that exact date drops out. Where the facts are still to be
    computed, ``latest`` gives that date from their input, so that only the facts
    that are reported are built from more than one scan.
    """
    return fact.where(F.col("date") == (latest_date(fact) if latest is None else latest))


def monthly_summary(fact: DataFrame, rounded: bool = True) -> DataFrame:
    """Totals and averages per region, category, SKU, product and calendar month.

    ``inventory_risk`` is the greatest label in binary order, which is alphabetical
    and not the worst risk (Critical and Healthy together give Healthy). With
    ``rounded`` the money and averages are rounded half away from zero on their
    exact decimal values, as a SQL ``numeric`` round does.
    """
    keys = ("region", "category", "sku", "product_name", "year", "month", "month_name")
    if rounded:
        aggs = [
            round_sql(F.sum(as_decimal(F.col("revenue_usd"))), 2).alias("total_revenue_usd"),
            round_sql(F.avg(as_decimal(F.col("rolling_3m_avg"))), 1).alias("avg_3m_demand"),
            round_sql(F.avg(as_decimal(F.col("inventory_coverage_months"))), 1).alias("avg_coverage_months"),
        ]
    else:
        aggs = [
            F.sum("revenue_usd").alias("total_revenue_usd"),
            F.avg("rolling_3m_avg").alias("avg_3m_demand"),
            F.avg("inventory_coverage_months").alias("avg_coverage_months"),
        ]
    out = fact.groupBy(*keys).agg(
        F.sum("units_sold").cast("long").alias("total_units"),
        *aggs,
        F.max("inventory_risk").alias("inventory_risk"),
        F.max("current_inventory").alias("current_inventory"),
    )
    return out.select(*keys, "total_units", "total_revenue_usd", "avg_3m_demand", "avg_coverage_months",
                      "inventory_risk", "current_inventory")


def regional_performance(fact: DataFrame) -> DataFrame:
    """Units, whole-dollar revenue and distinct SKUs per region, category and year."""
    return (
        fact.groupBy("region", "category", "year")
        .agg(
            F.sum("units_sold").cast("long").alias("total_units"),
            round_sql(F.sum(as_decimal(F.col("revenue_usd"))), 0).alias("total_revenue_usd"),
            F.countDistinct("sku").alias("active_skus"),
        )
        .orderBy(F.asc_nulls_first("region"), F.asc_nulls_first("category"), "year")
    )


def inventory_risk_snapshot(fact: DataFrame, order: bool = True, latest: F.Column | None = None) -> DataFrame:
    """Latest rows with stock, rounded demand and cover, and risk; lowest cover first."""
    out = latest_period(fact, latest).select(
        "region", "category", "sku", "product_name", "current_inventory",
        round_sql(as_decimal(F.col("rolling_3m_avg")), 1).alias("avg_monthly_demand"),
        round_sql(as_decimal(F.col("inventory_coverage_months")), 1).alias("coverage_months"),
        "inventory_risk",
    )
    return out.orderBy(F.asc_nulls_last("coverage_months"), "sku", "region") if order else out


def most_at_risk(fact: DataFrame, k: int = 10, latest: F.Column | None = None) -> DataFrame:
    """The ``k`` latest rows with the lowest cover (ties by sku, region): a top-k."""
    snap = inventory_risk_snapshot(fact, order=False, latest=latest)
    return snap.orderBy(F.asc_nulls_last("coverage_months"), "sku", "region").limit(k).select(
        *SNAPSHOT_COLUMNS)


def top_skus_by_revenue(fact: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` (sku, product_name) by whole-dollar revenue, rounded before ranking."""
    totals = fact.groupBy("sku", "product_name").agg(
        round_sql(F.sum(as_decimal(F.col("revenue_usd"))), 0).alias("revenue_usd"))
    return totals.orderBy(F.desc_nulls_last("revenue_usd"), F.asc_nulls_first("sku"),
                          F.asc_nulls_first("product_name")).limit(k)


def risk_counts(fact: DataFrame, latest: F.Column | None = None) -> DataFrame:
    """SKU-regions per risk label at the latest date, by label."""
    return (
        latest_period(fact, latest).groupBy("inventory_risk").agg(F.count(F.lit(1)).alias("sku_regions"))
        .orderBy("inventory_risk")
    )


def risk_distribution(fact: DataFrame, latest: F.Column | None = None) -> DataFrame:
    """Count and percentage per risk label at the latest date, most frequent first.

    The share is computed over the handful of grouped rows, never the facts.
    """
    counts = latest_period(fact, latest).groupBy("inventory_risk").agg(F.count(F.lit(1)).alias("sku_regions"))
    total = F.sum("sku_regions").over(Window.partitionBy())
    return counts.select(
        "inventory_risk", "sku_regions",
        (F.lit(100.0) * F.col("sku_regions") / total).alias("share_pct"),
    ).orderBy(F.desc("sku_regions"), "inventory_risk")


def rows_by_region(fact: DataFrame) -> DataFrame:
    return fact.groupBy("region").agg(F.count(F.lit(1)).alias("rows"))


def table_profile(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("sku").alias("skus"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def _joined_distinct(c: str) -> F.Column:
    return F.array_join(F.sort_array(F.collect_set(c)), "|")


def audit_totals(fact: DataFrame) -> DataFrame:
    """Dates, regions, SKUs, categories, rows, units and exact revenue in one row.

    Regions and categories are small domains; they are de-duplicated per task
    before the one-row merge.
    """
    return fact.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        _joined_distinct("region").alias("regions"),
        F.countDistinct("sku").alias("skus"),
        _joined_distinct("category").alias("categories"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("units_sold").cast("long").alias("total_units"),
        F.round(F.sum(as_decimal(F.col("revenue_usd"))), 2).cast("double").alias("total_revenue_usd"),
    )


def audit_quality(set_aside: DataFrame, enriched: DataFrame) -> DataFrame:
    """Quality counts of a cleaning run in one row.

    ``set_aside`` holds the standard rows without sku or date; ``enriched`` is the
    deduplicated, repaired frame with its audit flags and the ``deliveries`` of each key,
    so that the rows received need not be read again to count them.
    """
    aside = one_row(set_aside, F.count(F.lit(1)).alias("rows_set_aside"))
    kept = one_row(
        enriched,
        F.coalesce(F.sum("deliveries"), F.lit(0)).alias("_placeable"),
        F.count(F.lit(1)).alias("_dedup_rows"),
        F.count_if(F.col("units_missing_before")).alias("missing_units_before"),
        F.count_if(F.col("units_sold").isNull()).alias("missing_units_after"),
        F.count_if(F.col("category_was_bad")).alias("categories_fixed"),
        F.count_if(F.col("category").isNull()).alias("bad_categories_after"),
        F.count_if(F.col("inventory_filled")).alias("missing_inventory_before"),
        F.countDistinct("currency").alias("currencies"),
    )
    spark = enriched.sparkSession
    return spark.range(1).select(aside.alias("a"), kept.alias("k")).select("a.*", "k.*").select(
        (F.col("_placeable") + F.col("rows_set_aside")).alias("rows_in"), "rows_set_aside",
        (F.col("_placeable") - F.col("_dedup_rows")).alias("duplicates_removed"),
        "missing_units_before", "missing_units_after", "categories_fixed", "bad_categories_after",
        "missing_inventory_before", "currencies",
    )


def quality_audit_report(totals: DataFrame, quality: DataFrame, risk: DataFrame) -> DataFrame:
    """The end-of-run audit as labelled figures: totals, quality counts and risk shares."""

    def long(df: DataFrame, section: str, formats: dict) -> DataFrame:
        pairs = ", ".join(f"'{c}', {formats.get(c, f'cast({c} as string)')}" for c in df.columns)
        return df.selectExpr(f"stack({len(df.columns)}, {pairs}) as (metric, value)").select(
            F.lit(section).alias("section"), "metric", "value")

    t = long(totals, "totals", {
        "first_date": "date_format(first_date, 'yyyy-MM-dd')",
        "last_date": "date_format(last_date, 'yyyy-MM-dd')",
        "total_revenue_usd": "format_string('%.2f', total_revenue_usd)",
    })
    q = long(quality, "quality", {})
    r = risk.select(
        F.lit("risk").alias("section"),
        F.col("inventory_risk").alias("metric"),
        F.format_string("%d (%d%%)", F.col("sku_regions"), F.rint("share_pct").cast("long")).alias("value"),
    )
    return reduce(DataFrame.unionByName, [t, q, r])


def series_catalog(fact: DataFrame) -> DataFrame:
    return fact.select("sku", "region", "product_name", "category").distinct()


def series_name_conflicts(fact: DataFrame) -> DataFrame:
    """Series listed under more than one product name or category."""
    return (
        fact.groupBy(*SERIES)
        .agg(
            F.countDistinct("product_name").alias("n_names"),
            F.countDistinct("category").alias("n_categories"),
            _joined_distinct("product_name").alias("names"),
        )
        .where((F.col("n_names") > 1) | (F.col("n_categories") > 1))
    )


def series_gap_report(fact: DataFrame) -> DataFrame:
    """Series with missing months, or with more than one row in a month."""
    g = fact.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_rows"),
        month_start(F.min("date")).alias("first_month"),
        month_start(F.max("date")).alias("last_month"),
        F.countDistinct(month_start(F.col("date"))).alias("_months"),
    )
    span = month_index(F.col("last_month")) - month_index(F.col("first_month")) + 1
    return g.select(
        *SERIES, "n_rows", "first_month", "last_month",
        (span - F.col("_months")).cast("long").alias("missing_months"),
        (F.col("n_rows") - F.col("_months")).alias("extra_rows"),
    ).where((F.col("missing_months") > 0) | (F.col("extra_rows") > 0))


def stale_series(fact: DataFrame, latest: F.Column | None = None) -> DataFrame:
    """Series whose last row is before the table's latest date, and by how many months."""
    last = fact.groupBy(*SERIES).agg(F.max("date").alias("last_date"))
    latest = latest_date(fact) if latest is None else latest
    return last.where(F.col("last_date") < latest).select(
        *SERIES, "last_date", (month_index(latest) - month_index(F.col("last_date"))).cast("int").alias("months_behind"))


def approx_distinct_series_by_region(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct SKUs per region (relative error ``rsd``)."""
    return fact.groupBy("region").agg(
        F.approx_count_distinct("sku", rsd).alias("approx_skus"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def approx_units_quantiles_by_category(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of units per category (rank error ~1/accuracy)."""
    q = F.percentile_approx("units_sold", [0.5, 0.9, 0.99], accuracy)
    return (
        fact.where(F.col("units_sold").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("category", "n", F.col("_q")[0].cast("long").alias("p50"),
                F.col("_q")[1].cast("long").alias("p90"), F.col("_q")[2].cast("long").alias("p99"))
    )


def top_skus_by_units(fact: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` SKUs by total units.

    The per-SKU sums are exact: a hash aggregate with map-side combining costs one
    shuffle of partial sums, the same as a sketch would, and a top-k
    (``TakeOrderedAndProject``) keeps only ``k`` rows per task.
    """
    totals = fact.groupBy("sku").agg(F.sum("units_sold").cast("long").alias("est_units"))
    return totals.orderBy(F.desc_nulls_last("est_units"), "sku").limit(k)


def seasonality_profile(fact: DataFrame) -> DataFrame:
    """Mean units per calendar month relative to the mean over the months present,
    per region and category (the window runs over the small grouped frame)."""
    g = (
        fact.where(F.col("units_sold").isNotNull())
        .groupBy("region", "category", "month")
        .agg(F.avg("units_sold").alias("mean_units"))
    )
    yearly = F.avg("mean_units").over(Window.partitionBy("region", "category"))
    return g.select("region", "category", "month", "mean_units",
                    F.when(yearly != 0, F.col("mean_units") / yearly).alias("season_index"))


def feed_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """Row count and column list of each raw feed table, keyed by table name."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("feed"), "row_count", F.lit(",".join(df.columns)).alias("columns"))
        for name, df in feeds.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _utc_month_index(ts: F.Column) -> F.Column:
    """Month index of a timestamp's UTC calendar date, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
    return month_index(day)


def late_arrivals(placeable: DataFrame) -> DataFrame:
    """Rows that arrived after the workbook of the month following their period,
    by region and months late; repeats counted, and distinct (sku, date) keys."""
    late = (_utc_month_index(F.col("received_at")) - month_index(F.col("date")) - 1).cast("int")
    return (
        placeable.withColumn("months_late", late)
        .where(F.col("months_late") > 0)
        .groupBy("region", "months_late")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("sku", "date").alias("distinct_keys"))
    )
