"""Physical plan checks and a hot key: Python only where it is needed, every
fact window keyed, and a key repeated a great many times handled exactly."""

import datetime as dt

from pyspark.sql import functions as F

from stockpilot.operators import cleaning
from stockpilot.operators.cleaning import partition_by_sku
from stockpilot.operators.standardise import dedup_first, dropped_duplicates
from stockpilot.plans import forecasting, replenishment, reporting, sales_planning


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _fact(spark, folder):
    """The fact table as computed, before it is stored."""
    return sales_planning.load_run(spark, folder).fact


def _replenishment(spark, folder):
    """The plan as computed, before it is stored."""
    return replenishment.plan_from(replenishment.supplied_inputs(spark, folder))


def test_no_python_in_sql_jobs(spark, sf001):
    for job in (_fact, reporting.monthly_summary,
                forecasting.demand_forecast_seasonal_index, _replenishment):
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan and "InPandas" not in plan, job.__name__


def test_fact_build_shuffles_twice_and_windows_are_keyed(spark, sf001):
    plan = _plan(_fact(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "SinglePartition" not in plan
    assert "windowspecdefinition(specifiedwindowframe" not in plan


def test_forecast_adds_no_shuffle_to_the_fact_build(spark, sf001):
    plan = _plan(forecasting.demand_forecast_seasonal_index(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 2


def test_hot_key_is_deduplicated_exactly(spark):
    # One key delivered 200,000 times (made-up rows), plus an ordinary key.
    t0 = dt.datetime(2024, 1, 5)
    hot = spark.range(200_000).select(
        F.lit("HOT").alias("sku"), F.lit("Item").alias("product_name"), F.lit("Packs").alias("category"),
        F.lit(dt.date(2024, 1, 1)).alias("date"), F.lit(3.0).alias("units_sold"), F.lit(1.0).alias("local_price"),
        F.lit(3.0).alias("local_revenue"), F.lit(7.0).alias("current_inventory"), F.lit("USD").alias("currency"),
        F.lit("USA").alias("region"), F.lit("big.xlsx").alias("source_file"),
        (F.col("id") % 1000 + 2).alias("source_row"), F.lit(t0).cast("timestamp").alias("received_at"))
    cold = hot.limit(1).withColumn("sku", F.lit("COLD"))
    rows = hot.unionByName(cold).repartition(16)
    kept = dedup_first(rows)
    got = sorted((r.sku, r.source_row) for r in kept.collect())
    assert got == [("COLD", 2), ("HOT", 2)]
    dropped = dropped_duplicates(rows, kept)
    assert dropped.count() == 200_000 - 1
    kinds = {r.kind: r["count"] for r in dropped.groupBy("kind").count().collect()}
    assert kinds == {"reloaded": 199, "exact_copy": 200_000 - 200}


def test_duplicates_and_row_accounts_read_each_feed_once(spark, sf001):
    for job in (sales_planning.dropped_duplicates_job, sales_planning.workbook_row_accounting):
        assert _plan(job(spark, sf001)).count("FileScan parquet") == 3, job.__name__


def test_fact_build_takes_each_vote_and_earlier_month_once(spark, sf001):
    plan = _plan(_fact(spark, sf001))
    assert plan.count("mode(") == 1
    assert plan.count("lag(") == 1


def test_shared_fact_is_stored_as_columns(spark, sf001):
    assert "FileScan parquet" in _plan(sales_planning.shared_fact(spark, sf001))


def test_shared_fact_stores_only_the_columns_a_job_reads(spark, sf001):
    columns = ("sku", "date", "units_sold")
    fact = sales_planning.shared_fact(spark, sf001, columns)
    assert fact.columns == list(columns) and spark.read.parquet(*fact.inputFiles()).columns == list(columns)


def test_rolling_backtest_adds_no_shuffle_to_the_fact_build(spark, sf001):
    plan = _plan(forecasting.forecast_rolling_origin_backtest(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 2


def test_many_rows_are_dealt_to_parts_of_limited_size(spark):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("sku"))
    assert partition_by_sku(rows, rows=10_000_000).rdd.getNumPartitions() == 40
    assert "REPARTITION_BY_COL" in _plan(partition_by_sku(rows, rows=1000))


def test_readers_of_the_stored_fact_table_get_parts_of_limited_size(spark, sf001, monkeypatch):
    monkeypatch.setattr(cleaning, "_ROWS_A_PART", 100)
    plan = _plan(forecasting.forecast_dashboard_feed(spark, sf001))
    assert "REPARTITION_BY_NUM" in plan
    assert "ENSURE_REQUIREMENTS" not in plan
