"""From raw regional feeds to the audited ``sales_planning`` fact table.

Order of steps: standardise, union, set aside rows without sku or date, keep the
first delivered row per key, repair categories, fill units and inventory,
convert currency, add calendar columns, rolling average, year-on-year growth,
cover and risk. Physically this is one scan per feed, one aggregation shuffle
for deduplication and one hash partitioning on ``sku`` that every later window
reuses; the rate table is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import FEEDS, RiskBands
from ..functions import calendar_columns
from ..operators import cells, cleaning, metrics, reports
from ..operators.standardise import (dedup_first, dropped_duplicates, placeable_rows,
                                     rows_set_aside, standard_rows, standardise)
from ..operators.standardise import workbook_row_accounting as account_rows
from ..schemas import FACT_COLUMNS, FACT_COLUMNS_ALT
from ..session import output_root, stored_once
from ..sources import publish, read_feeds, read_table


@dataclass(frozen=True)
class CleaningRun:
    """The lazily defined frames of one cleaning run."""

    set_aside: DataFrame
    placeable: DataFrame
    enriched: DataFrame

    @property
    def fact(self) -> DataFrame:
        return fact_columns(self.enriched)

    def materialized(self) -> "CleaningRun":
        """The same run with the enriched rows stored in the shared folder.

        Jobs that read the fact table from several branches (a latest-date
        subquery, forecasts plus positions, several audits) then compute the
        cleaning once instead of once per branch.
        """
        return CleaningRun(self.set_aside, self.placeable, stored_once(self.enriched, "enriched"))


def enrich(dedup: DataFrame, rates: DataFrame, bands: RiskBands = RiskBands(), rows: int | None = None) -> DataFrame:
    """Every derived column of the fact table plus the audit flags.

    ``rows``, about how many there are, sizes the parts that tasks work on.
    """
    # Window order matters for sorting: the month median sorts by (sku, region,
    # month), which already serves the per-series and per-SKU windows after it;
    # only the date-ordered metrics need one more sort.
    df = cleaning.partition_by_sku(dedup, rows)
    df = cleaning.impute_units(df)
    df = cleaning.impute_inventory(df)
    df = cleaning.repair_category(df)
    df = cleaning.normalise_currency(df, rates)
    df = df.select("*", *calendar_columns(F.col("date")))
    df = metrics.rolling_average(df)
    df = metrics.yoy_growth(df)
    return metrics.coverage_and_risk(df, bands)


def fact_columns(enriched: DataFrame, with_fx: bool = True) -> DataFrame:
    """The published 20 columns (19 without the rate) in order."""
    return enriched.select(*(FACT_COLUMNS if with_fx else FACT_COLUMNS_ALT))


def clean(feeds: dict[str, DataFrame], rates: DataFrame, bands: RiskBands = RiskBands(), rows: int | None = None) -> CleaningRun:
    std = standard_rows(feeds)
    placeable = placeable_rows(std)
    dedup = dedup_first(placeable, "deliveries")
    return CleaningRun(rows_set_aside(std), placeable, enrich(dedup, rates, bands, rows))


def load_run(spark: SparkSession, base_dir: str) -> CleaningRun:
    """A cleaning run over the feeds and rate table stored in ``base_dir``."""
    return clean_stored(read_feeds(spark, base_dir), read_table(spark, base_dir, "fx_rates"))


def clean_stored(feeds: dict[str, DataFrame], rates: DataFrame) -> CleaningRun:
    """A cleaning run over stored feeds, whose rows are cheap to count."""
    return clean(feeds, rates, rows=sum(feed.count() for feed in feeds.values()))


def shared_fact(spark: SparkSession, base_dir: str, columns: Iterable[str] = FACT_COLUMNS) -> DataFrame:
    """The fact table computed once and stored, for jobs with several branches.

    A job that names its ``columns`` saves the work and the disk for the others.
    """
    return stored_fact(load_run(spark, base_dir).fact.select(*columns))


def stored_fact(fact: DataFrame) -> DataFrame:
    """``fact`` computed once and stored, dealt by ``sku`` to the tasks that read it."""
    stored = stored_once(fact, "fact")
    return cleaning.partition_by_sku(stored, stored.count())


def sales_planning_alt(enriched: DataFrame) -> DataFrame:
    """Second published variant: no rate column, colour-prefixed risk labels.

    Units that no fill can supply stay null in both variants here.
    """
    return fact_columns(enriched, with_fx=False).withColumn(
        "inventory_risk", metrics.prefixed_risk(F.col("inventory_risk")))


# ---------------------------------------------------------------- jobs (spark, base_dir)

def _feed(spark: SparkSession, base_dir: str, region: str) -> DataFrame:
    spec = next(s for s in FEEDS if s.region == region)
    return standardise(read_table(spark, base_dir, spec.table), spec)


def standardise_australia(spark: SparkSession, base_dir: str) -> DataFrame:
    """Australia feed rows in the standard schema (AUD, ISO dates)."""
    return _feed(spark, base_dir, "Australia")


def standardise_europe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Europe feed rows in the standard schema (EUR, day-first dates)."""
    return _feed(spark, base_dir, "Europe")


def standardise_usa(spark: SparkSession, base_dir: str) -> DataFrame:
    """USA feed rows in the standard schema (USD, net revenue, list price)."""
    return _feed(spark, base_dir, "USA")


def standard_feed_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """All standard rows of the three feeds, nothing dropped."""
    return standard_rows(read_feeds(spark, base_dir))


def rows_set_aside_job(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Standard rows that lack a sku or a date, with the reason; replaces the stored
    quarantine ``rows_set_aside`` under ``out``."""
    rows = rows_set_aside(standard_rows(read_feeds(spark, base_dir)))
    return publish(rows, out or output_root(spark, base_dir), "rows_set_aside")


def feed_dedup_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first delivered row of every (sku, region, date)."""
    return dedup_first(placeable_rows(standard_rows(read_feeds(spark, base_dir))))


def dropped_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows removed by deduplication, classified as reload, exact copy or restatement."""
    placeable = placeable_rows(standard_rows(read_feeds(spark, base_dir)))
    return dropped_duplicates(placeable)


def workbook_row_accounting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every received row of every workbook accounted for: kept, set aside or dropped, and why."""
    return account_rows(standard_rows(read_feeds(spark, base_dir)))


def sku_category_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """The category vote of each SKU."""
    return cleaning.category_mode(feed_dedup_first(spark, base_dir))


def category_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repaired, title-cased category per deduplicated row."""
    d = cleaning.partition_by_sku(feed_dedup_first(spark, base_dir))
    return cleaning.repair_category(d).select("sku", "region", "date", "category", "category_was_bad")


def bad_category_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of bad raw categories by region."""
    return cleaning.bad_category_rows(feed_dedup_first(spark, base_dir))


def units_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filled, rounded units per deduplicated row and where the value came from."""
    d = cleaning.partition_by_sku(feed_dedup_first(spark, base_dir))
    return cleaning.impute_units(d).select(
        "sku", "region", "date", "units_sold", F.col("units_fill").alias("fill"))


def inventory_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filled inventory per deduplicated row."""
    d = cleaning.partition_by_sku(feed_dedup_first(spark, base_dir))
    return cleaning.impute_inventory(d).select(
        "sku", "region", "date", "current_inventory", "inventory_filled")


def currency_normalisation(spark: SparkSession, base_dir: str) -> DataFrame:
    """US-dollar price and revenue per deduplicated row."""
    d = cleaning.normalise_currency(feed_dedup_first(spark, base_dir),
                                    read_table(spark, base_dir, "fx_rates"))
    return d.select("sku", "region", "date", "currency", "fx_rate_to_usd", "price_usd", "revenue_usd")


def currency_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every currency in the cleaned rows has a rate."""
    return cleaning.currency_coverage(feed_dedup_first(spark, base_dir),
                                      read_table(spark, base_dir, "fx_rates"))


def rolling_demand_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_run(spark, base_dir).enriched.select("sku", "region", "date", "rolling_3m_avg")


def yoy_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_run(spark, base_dir).enriched.select("sku", "region", "date", "yoy_growth_pct")


def coverage_and_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_run(spark, base_dir).enriched.select(
        "sku", "region", "date", "inventory_coverage_months", "inventory_risk")


def store_run(run: CleaningRun, out: str) -> DataFrame:
    """Replace ``sales_planning``, ``rows_set_aside`` and ``audit_quality`` under ``out``;
    the stored fact table.

    The feeds are read twice, for the fact rows and for the rows set aside; the audit
    counts what the two have stored.
    """
    run = run.materialized()
    set_aside = publish(run.set_aside, out, "rows_set_aside")
    publish(reports.audit_quality(set_aside, run.enriched), out, "audit_quality")
    return publish(run.fact, out, "sales_planning")


def sales_planning_build(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """The 20-column fact table, one row per SKU, region and period, stored with its
    quarantine and audit under ``out``."""
    return store_run(load_run(spark, base_dir), out or output_root(spark, base_dir))


def unreadable_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workbook cells whose content can't be read, with what replaced it, for the regional teams to correct."""
    feeds = read_feeds(spark, base_dir)
    kept = cleaning.partition_by_sku(dedup_first(placeable_rows(standard_rows(feeds))))
    return cells.with_fills(cells.unreadable_cells(feeds), cleaning.impute_inventory(cleaning.impute_units(kept)))


def sales_planning_alt_variant(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 19-column variant with colour-prefixed risk labels."""
    return sales_planning_alt(load_run(spark, base_dir).enriched)
