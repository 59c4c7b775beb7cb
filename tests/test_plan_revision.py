"""Orders compared between two plans, and plans made from what was known at their time."""

import datetime as dt

from pyspark.sql import functions as F

from stockpilot.config import DEFAULT_POLICY, FEEDS
from stockpilot.operators import safety_stock
from stockpilot.operators import replenishment as rp
from stockpilot.plans import replenishment
from stockpilot.session import run_dir
from stockpilot.sources import read_table

PLAN = "sku string, region string, order_needed boolean, order_date date, order_qty long, order_value_usd double"


def test_rows_received_later_never_alter_the_earlier_plan(spark, odd):
    """The earlier plan equals one made when the later rows did not exist yet."""
    cut = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
    then = run_dir(spark, "tables-then")
    for spec in FEEDS:
        read_table(spark, odd, spec.table).where(F.col("received_at") < F.lit(cut)).write.parquet(f"{then}/{spec.table}.parquet")
    for name in ("fx_rates", "lead_times", "moqs"):
        read_table(spark, odd, name).write.parquet(f"{then}/{name}.parquet")
    as_of = dt.date(2024, 11, 1)
    plan = replenishment.plan_known_at(spark, odd, as_of, cut).where("order_needed")
    want = replenishment.plan_known_at(spark, then, as_of).where("order_needed")
    assert sorted(map(tuple, plan.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)

    changes = replenishment.plan_revision(spark, odd)
    before = changes.where("previous_order_date is not null")
    assert before.count() == plan.count() > 0
    assert before.agg(F.sum("previous_order_qty")).first()[0] == plan.agg(F.sum("order_qty")).first()[0]
    now = replenishment.replenishment_end_to_end(spark, odd).where("order_needed")
    assert changes.agg(F.sum("order_qty")).first()[0] == now.agg(F.sum("order_qty")).first()[0]


def test_the_usual_cover_gives_the_usual_orders(spark, odd):
    i = replenishment.supplied_inputs(spark, odd)
    kept = rp.kept_positions(i.positions)
    projection = rp.stock_projection(rp.positions_with_forecast(kept, i.forecasts))
    usual = rp.supplier_terms(kept, i.lead_times, i.moqs).withColumn("safety_units", F.lit(0.0)).withColumn(
        "safety_months", F.lit(DEFAULT_POLICY.safety_stock_months))
    columns = ["sku", "region", "order_needed", "urgency", "order_date", "order_qty", "order_value_usd"]
    got = safety_stock.plan_with_safety(usual, projection)
    assert got.where("urgency <> fixed_urgency").count() == 0
    want = replenishment.plan_from(i, ordered=False).select(columns)
    assert sorted(map(tuple, got.select(columns).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
