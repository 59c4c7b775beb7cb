"""Replenishment jobs: supplied positions and forecasts (or ones built from the
feeds) turned into an order plan and its summaries."""

from __future__ import annotations

import datetime as dt
import posixpath
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_POLICY, Policy
from ..operators import forecast as fc
from ..operators import outcomes, rebalancing, revision, safety_stock
from ..operators import replenishment as rp
from ..operators.cleaning import partition_by_sku
from ..session import output_root, run_dir, stored_once
from ..sources import new_version, publish, read_feeds, read_table, write_csv
from .sales_planning import clean_stored, load_run, shared_fact, stored_fact

# The fact columns that forecasts and positions are made from.
PLANNING_COLUMNS = (*fc.HISTORY_COLUMNS, "price_usd", "current_inventory")


@dataclass(frozen=True)
class PlannerInputs:
    positions: DataFrame
    forecasts: DataFrame
    lead_times: DataFrame
    moqs: DataFrame


def supplied_inputs(spark: SparkSession, base_dir: str) -> PlannerInputs:
    """The positions and forecasts handed to the planner, and the supplier tables."""
    return PlannerInputs(
        read_table(spark, base_dir, "inventory_positions"),
        read_table(spark, base_dir, "demand_forecasts"),
        read_table(spark, base_dir, "lead_times"),
        read_table(spark, base_dir, "moqs"),
    )


def plan_from(inputs: PlannerInputs, policy: Policy = DEFAULT_POLICY, ordered: bool = True) -> DataFrame:
    return rp.replenishment_plan(inputs.positions, inputs.forecasts, inputs.lead_times, inputs.moqs,
                                 policy, ordered)


def supplier_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    i = supplied_inputs(spark, base_dir)
    return rp.supplier_terms(rp.kept_positions(i.positions), i.lead_times, i.moqs).select(
        "sku", "region", "lead_time_weeks", "lead_days", "moq")


def positions_with_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    i = supplied_inputs(spark, base_dir)
    return rp.positions_with_forecast(rp.kept_positions(i.positions), i.forecasts)


def stock_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    i = supplied_inputs(spark, base_dir)
    return rp.stock_projection(rp.positions_with_forecast(rp.kept_positions(i.positions), i.forecasts))


def breach_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    i = supplied_inputs(spark, base_dir)
    return rp.breach_dates(rp.stock_projection(rp.positions_with_forecast(rp.kept_positions(i.positions),
                                                                          i.forecasts)))


def _decided(spark: SparkSession, base_dir: str) -> DataFrame:
    i = supplied_inputs(spark, base_dir)
    return rp.decide_orders(rp.plan_inputs(i.positions, i.forecasts, i.lead_times, i.moqs))


def order_timing(spark: SparkSession, base_dir: str) -> DataFrame:
    return _decided(spark, base_dir).select("sku", "region", "order_needed", "order_date", "arrival_date",
                                            "urgency")


def order_sizing(spark: SparkSession, base_dir: str) -> DataFrame:
    return _decided(spark, base_dir).select("sku", "region", "order_qty", "order_value_usd")


def replenishment_plan(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """The plan, most urgent first; replaces the header CSV ``replenishment_plan`` and the
    quarantined positions under ``out``."""
    out = out or output_root(spark, base_dir)
    inputs = supplied_inputs(spark, base_dir)
    publish(rp.set_aside_positions(inputs.positions), out, "positions_set_aside")
    plan = plan_from(inputs, ordered=False).checkpoint()
    write_csv(rp.priority_order(plan), new_version(out, "replenishment_plan"))
    return rp.priority_order(plan)


def plan_priority_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.ranked_plan(plan_from(supplied_inputs(spark, base_dir), ordered=False))


def plan_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.plan_export(plan_from(supplied_inputs(spark, base_dir), ordered=False))


def urgency_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.urgency_summary(plan_from(supplied_inputs(spark, base_dir), ordered=False))


def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.order_totals(plan_from(supplied_inputs(spark, base_dir), ordered=False))


def order_value_by_region_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.order_value_by_region_category(plan_from(supplied_inputs(spark, base_dir), ordered=False))


def reorder_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.reorder_calendar(plan_from(supplied_inputs(spark, base_dir), ordered=False))


def policy_what_if(spark: SparkSession, base_dir: str) -> DataFrame:
    i = supplied_inputs(spark, base_dir)
    return rp.policy_what_if(i.positions, i.forecasts, i.lead_times, i.moqs)


def planner_input_validation(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Count each kind of problem; replaces the stored ``positions_set_aside`` under ``out``."""
    i = supplied_inputs(spark, base_dir)
    publish(rp.set_aside_positions(i.positions), out or output_root(spark, base_dir), "positions_set_aside")
    return rp.input_validation(i.positions, i.forecasts)


def inventory_position_build(spark: SparkSession, base_dir: str) -> DataFrame:
    fact = shared_fact(spark, base_dir, PLANNING_COLUMNS)
    return rp.inventory_position_build(fact, fc.forecast_average(fc.demand_forecast_seasonal_index(fact)))


def run_end_to_end(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Raw feeds to plan, storing each product under ``out_dir``: the fact table,
    the forecasts and actuals, the positions built from them, and the plan (as
    Parquet and header CSV). Each stored table is read back by the next step, so
    it also cuts the lineage. Returns the stored plan in priority order."""
    def store(df: DataFrame, name: str) -> DataFrame:
        path = posixpath.join(out_dir, name)
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    fact = store(load_run(spark, base_dir).fact, "sales_planning")
    fact = partition_by_sku(fact, fact.count())
    forecasts = store(fc.demand_forecast_seasonal_index(fact), "forecasts")
    store(fc.forecast_actuals(fact), "actuals")
    positions = store(rp.inventory_position_build(fact, fc.forecast_average(forecasts)), "positions")
    inputs = PlannerInputs(positions, forecasts, read_table(spark, base_dir, "lead_times"),
                           read_table(spark, base_dir, "moqs"))
    plan = store(plan_from(inputs, ordered=False), "replenishment_plan")
    write_csv(rp.priority_order(plan), posixpath.join(out_dir, "replenishment_plan_csv"))
    return rp.priority_order(plan)


def replenishment_end_to_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw feeds to plan in one run: clean, forecast, build positions, plan; every
    product is stored in a fresh folder under the session's shared folder."""
    return run_end_to_end(spark, base_dir, run_dir(spark, "end_to_end"))


def plan_outcome_simulation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projected stock with the plan's orders arriving: stockouts prevented, and demand lost all the same."""
    i = supplied_inputs(spark, base_dir)
    paired = rp.positions_with_forecast(rp.kept_positions(i.positions), i.forecasts)
    return outcomes.plan_outcomes(paired, plan_from(i, ordered=False))


def sop_meeting_pack(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """The monthly sales and operations pack from raw feeds; replaces the header CSV
    ``sop_meeting_pack`` under ``out``."""
    products = run_dir(spark, "meeting_pack")
    plan = run_end_to_end(spark, base_dir, products)
    fact, forecasts, positions = (spark.read.parquet(posixpath.join(products, name))
                                  for name in ("sales_planning", "forecasts", "positions"))
    pack = outcomes.meeting_pack(fact, forecasts, positions, plan).checkpoint()
    write_csv(pack.orderBy("region", "category", "month"), new_version(out or output_root(spark, base_dir), "sop_meeting_pack"))
    return pack


def supplier_order_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Needed orders per supplier lead time and order week, to batch purchase orders."""
    return rp.supplier_order_schedule(plan_from(supplied_inputs(spark, base_dir), ordered=False))


def service_level_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with safety stock from forecast uncertainty and lead time, and where that changes urgency."""
    i = supplied_inputs(spark, base_dir)
    return safety_stock.service_level_plan(i.positions, i.forecasts, i.lead_times, i.moqs)


def stock_rebalancing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock to move between regions before buying more."""
    return rebalancing.stock_transfers(rp.kept_positions(read_table(spark, base_dir, "inventory_positions")))


def plan_known_at(spark: SparkSession, base_dir: str, as_of: dt.date, received_before: dt.datetime | None = None) -> DataFrame:
    """The plan made on ``as_of`` from the feed rows received before a moment (null: all of them)."""
    policy = replace(DEFAULT_POLICY, as_of=as_of)
    feeds = read_feeds(spark, base_dir)
    if received_before is not None:
        feeds = {region: feed.where(F.col("received_at") < F.lit(received_before)) for region, feed in feeds.items()}
    fact = stored_fact(clean_stored(feeds, read_table(spark, base_dir, "fx_rates")).fact.select(*PLANNING_COLUMNS))
    forecasts = stored_once(fc.demand_forecast_seasonal_index(fact), "forecasts")
    positions = rp.inventory_position_build(fact, fc.forecast_average(forecasts), policy)
    return plan_from(PlannerInputs(positions, forecasts, read_table(spark, base_dir, "lead_times"),
                                   read_table(spark, base_dir, "moqs")), policy, ordered=False)


def plan_revision(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_POLICY.as_of) -> DataFrame:
    """This month's orders against last month's, each plan from the rows received by the end of the month it starts."""
    month = as_of.replace(day=1)
    previous = (month - dt.timedelta(days=1)).replace(day=1)
    cut = dt.datetime(month.year, month.month, 1, tzinfo=dt.timezone.utc)
    return revision.plan_changes(plan_known_at(spark, base_dir, previous, cut), plan_known_at(spark, base_dir, as_of))
