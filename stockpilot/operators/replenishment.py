"""From planning positions and monthly forecasts to a replenishment plan.

Everything is keyed by the series (sku, region): positions are cleaned with one
aggregation, forecasts are joined to them, and the month-by-month stock
projection is a running window. The projection's floor at zero (no backorders)
has a closed form: with ``u`` = stock minus the running sum of demand, the
floored stock is ``u − min(0, running min of u)``, so no per-row loop is needed.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_POLICY, URGENCY_ORDER, Policy
from ..functions import ceil_to_multiple, format_date_or, round_exact
from ..schemas import PLAN_COLUMNS, PLAN_EXPORT_COLUMNS, POSITION_COLUMNS

SERIES = ("sku", "region")
_VALUE_COLUMNS = tuple(c for c in POSITION_COLUMNS if c not in SERIES)


def position_checks(positions: DataFrame) -> DataFrame:
    """One row per (sku, region) with its row count, whether its rows differ,
    whether inventory is missing, and its (single) row when it does not differ."""
    row = F.struct(*[F.col(c) for c in _VALUE_COLUMNS])
    g = positions.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
        F.max(F.col("current_inventory").isNull()).alias("null_inventory"),
    )
    return g.select(*SERIES, "n_rows", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"),
                    "null_inventory", "_lo")


def kept_positions(positions: DataFrame) -> DataFrame:
    """Positions that can be planned: identical repeats collapse to one row; a
    series with differing rows or with missing inventory is set aside."""
    c = position_checks(positions)
    return c.where(~F.col("conflicting") & ~F.col("null_inventory")).select(
        *SERIES, *[F.col("_lo")[k].alias(k) for k in _VALUE_COLUMNS])


def set_aside_positions(positions: DataFrame) -> DataFrame:
    """Position rows kept out of planning, with the reason."""
    c = position_checks(positions).where(F.col("conflicting") | F.col("null_inventory")).select(
        *SERIES, F.when(F.col("conflicting"), F.lit("conflicting_rows"))
        .otherwise(F.lit("null_inventory")).alias("reason"))
    return positions.join(c, list(SERIES), "inner")


def supplier_terms(positions: DataFrame, lead_times: DataFrame, moqs: DataFrame,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Lead time by category (exact match) and MOQ by SKU, with policy defaults.

    Lead times are a small per-category table, MOQs grow with the catalogue; Spark
    broadcasts or shuffles either by its size.
    """
    lt = lead_times.select("category", F.col("lead_time_weeks").cast("int").alias("_lt"))
    mq = moqs.select("sku", F.col("moq").cast("int").alias("_moq"))
    weeks = F.coalesce(F.col("_lt"), F.lit(policy.default_lead_time_weeks)).cast("int")
    out = positions.join(lt, "category", "left").join(mq, "sku", "left")
    return out.select(
        *[c for c in positions.columns],
        weeks.alias("lead_time_weeks"),
        (weeks * 7).cast("int").alias("lead_days"),
        F.coalesce(F.col("_moq"), F.lit(policy.default_moq)).cast("int").alias("moq"),
    )


def positions_with_forecast(positions: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Each kept position paired with its forecast rows; no forecast, no row."""
    f = forecasts.select(*SERIES, "date", "forecast_units")
    return positions.select(*SERIES, "current_inventory", "forecast_monthly_avg").join(
        f, list(SERIES), "inner").select(
        *SERIES, "date", "forecast_units", "current_inventory", "forecast_monthly_avg")


def stock_projection(paired: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Stock at the end of each forecast month (floored at 0) and cover after it."""
    monthly = paired.groupBy(*SERIES, "date").agg(
        F.sum("forecast_units").cast("long").alias("demand"),
        F.first("current_inventory").alias("_stock0"),
        F.first("forecast_monthly_avg").alias("_avg"),
    )
    w = Window.partitionBy(*SERIES).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    u = F.col("_stock0") - F.sum("demand").over(w)
    out = monthly.withColumn("_u", u).withColumn(
        "stock_end", F.col("_u") - F.least(F.lit(0.0), F.min("_u").over(w)) + F.lit(0.0))
    cover = F.when(F.col("_avg") > 0, F.col("stock_end") / F.col("_avg")).otherwise(
        F.lit(policy.no_demand_cover))
    return out.select(*SERIES, "date", "demand", "stock_end", cover.alias("cover_after"))


def breach_dates(projection: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """First month with no stock left and first month with cover below safety."""
    return projection.groupBy(*SERIES).agg(
        F.min(F.when(F.col("stock_end") <= 0, F.col("date"))).alias("projected_stockout"),
        F.min(F.when(F.col("cover_after") < F.lit(policy.safety_stock_months), F.col("date")))
        .alias("below_safety_date"),
    )


def _decide(df: DataFrame, policy: Policy, target: F.Column | None = None,
            safety: F.Column | None = None) -> DataFrame:
    """Order flag, dates, urgency, quantity and value for positions joined with
    their terms and breach dates. ``target`` and ``safety`` default to the
    policy's cover months; columns let one pass evaluate several policies."""
    target = F.lit(policy.target_cover_months) if target is None else target
    safety = F.lit(policy.safety_stock_months) if safety is None else safety
    as_of = F.lit(policy.as_of)
    cover = F.coalesce(F.col("coverage_months"), F.lit(0.0))
    needed = (cover < target) | F.col("below_safety_date").isNotNull()
    planned_days = ((cover - safety) * F.lit(policy.days_per_month)).cast("int")
    trigger = F.when(needed, F.coalesce(F.col("below_safety_date"), as_of)).otherwise(
        F.date_add(as_of, planned_days))
    order_date = F.date_sub(F.col("_trigger"), F.col("lead_days"))
    days = F.datediff(F.col("order_date"), as_of)
    urgency = (
        F.when(~F.col("order_needed"), F.lit("Planned"))
        .when(days < 0, F.lit("OVERDUE"))
        .when(days <= 7, F.lit("This Week"))
        .when(days <= 30, F.lit("This Month"))
        .otherwise(F.lit("Upcoming"))
    )
    avg = F.col("forecast_monthly_avg")
    at_arrival = F.greatest(
        F.lit(0.0),
        F.col("current_inventory") - avg * (F.col("lead_time_weeks") / F.lit(float(policy.weeks_per_month))))
    raw = F.greatest(F.lit(0.0), avg * target - at_arrival)
    qty = F.when(raw > 0, ceil_to_multiple(raw, F.col("moq"))).when(
        F.col("order_needed"), F.col("moq").cast("long")).otherwise(F.lit(0).cast("long"))
    value = round_exact(F.col("order_qty") * F.col("price_usd") * F.lit(policy.cost_ratio), 2)
    return (
        df.withColumn("order_needed", needed)
        .withColumn("_trigger", trigger)
        .withColumn("order_date", order_date)
        .withColumn("arrival_date", F.date_add(F.col("order_date"), F.col("lead_days")))
        .withColumn("urgency", urgency)
        .withColumn("order_qty", qty)
        .withColumn("order_value_usd", value)
        .drop("_trigger")
    )


def plan_inputs(positions: DataFrame, forecasts: DataFrame, lead_times: DataFrame, moqs: DataFrame,
                policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Kept positions with a forecast, their supplier terms and breach dates."""
    kept = kept_positions(positions)
    breaches = breach_dates(stock_projection(positions_with_forecast(kept, forecasts), policy), policy)
    return supplier_terms(kept, lead_times, moqs, policy).join(breaches, list(SERIES), "inner")


def decide_orders(inputs: DataFrame, policy: Policy = DEFAULT_POLICY, safety: F.Column | None = None) -> DataFrame:
    """Whether, when and how much to order; ``safety`` replaces the policy's months of safety cover."""
    return _decide(inputs, policy, safety=safety)


def plan_columns(decided: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The published plan columns."""
    return decided.select(
        "sku", "product_name", "region", "category",
        F.col("current_inventory").cast("long").alias("current_stock"),
        round_exact(F.col("forecast_monthly_avg"), 1).alias("monthly_demand"),
        round_exact(F.coalesce(F.col("coverage_months"), F.lit(0.0)), 1).alias("coverage_months"),
        "risk_level", "lead_time_weeks", "moq",
        F.lit(policy.safety_stock_months).alias("safety_stock_months"),
        F.lit(policy.target_cover_months).alias("target_cover_months"),
        "order_needed", "urgency", "order_date", "arrival_date", "order_qty", "order_value_usd",
        format_date_or(F.col("projected_stockout"), "No stockout").alias("projected_stockout"),
        format_date_or(F.col("below_safety_date"), "Never").alias("below_safety_date"),
    )


def urgency_rank() -> F.Column:
    return F.array_position(F.array(*[F.lit(u) for u in URGENCY_ORDER]), F.col("urgency"))


def priority_order(plan: DataFrame) -> DataFrame:
    """Sort for action: urgency class, lowest cover, then sku and region."""
    return plan.orderBy(urgency_rank(), "coverage_months", "sku", "region")


def replenishment_plan(positions: DataFrame, forecasts: DataFrame, lead_times: DataFrame, moqs: DataFrame,
                       policy: Policy = DEFAULT_POLICY, ordered: bool = True) -> DataFrame:
    """The 20-column plan, most urgent first."""
    plan = plan_columns(decide_orders(plan_inputs(positions, forecasts, lead_times, moqs, policy), policy),
                        policy)
    return priority_order(plan) if ordered else plan


def ranked_plan(plan: DataFrame) -> DataFrame:
    """The plan with its 1-based ``rank`` in priority order.

    The sorted plan is checkpointed so its range partitions are fixed; a row's
    rank is the number of rows in earlier partitions plus its index inside its
    own partition. No task ever holds the whole plan.
    """
    ordered = priority_order(plan).checkpoint(eager=True)
    indexed = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id())
    offsets = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = offsets.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    out = indexed.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
    rank = F.col("_offset") + (F.col("_mono") - F.col("_first")) + 1
    return out.select(*PLAN_COLUMNS, rank.cast("long").alias("rank")).orderBy("rank")


def plan_export(plan: DataFrame) -> DataFrame:
    """The 17-column planner extract in priority order."""
    return priority_order(plan).select(*PLAN_EXPORT_COLUMNS)


def urgency_summary(plan: DataFrame) -> DataFrame:
    """Positions, units and value per urgency class present, in urgency order."""
    return (
        plan.groupBy("urgency")
        .agg(F.count(F.lit(1)).alias("skus"), F.sum("order_qty").cast("long").alias("total_units"),
             F.sum("order_value_usd").alias("total_value"))
        .orderBy(urgency_rank())
    )


def order_totals(plan: DataFrame) -> DataFrame:
    """Count, units and value over positions that need an order (zeros if none)."""
    n = plan.where(F.col("order_needed"))
    return n.agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("order_qty"), F.lit(0)).cast("long").alias("total_units"),
        F.coalesce(F.sum("order_value_usd"), F.lit(0.0)).alias("total_value"),
    )


def order_value_by_region_category(plan: DataFrame) -> DataFrame:
    n = plan.where(F.col("order_needed"))
    return n.groupBy("region", "category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_qty").cast("long").alias("total_units"),
        F.coalesce(F.sum("order_value_usd"), F.lit(0.0)).alias("total_value"),
        F.coalesce(F.sum(F.when(F.col("urgency") == "OVERDUE", F.col("order_value_usd"))), F.lit(0.0))
        .alias("overdue_value"),
    )


def reorder_calendar(plan: DataFrame) -> DataFrame:
    """Needed orders per week (Monday on or before the order date)."""
    from ..functions import week_start

    n = plan.where(F.col("order_needed"))
    return n.groupBy(week_start(F.col("order_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_qty").cast("long").alias("total_units"),
        F.coalesce(F.sum("order_value_usd"), F.lit(0.0)).alias("total_value"),
    )


def supplier_order_schedule(plan: DataFrame) -> DataFrame:
    """Needed orders per lead time and week (Monday on or before the order date)."""
    from ..functions import week_start

    needed = plan.where(F.col("order_needed"))
    return needed.groupBy("lead_time_weeks", week_start(F.col("order_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("sku").alias("skus"),
        F.sum("order_qty").cast("long").alias("total_units"),
        F.coalesce(F.sum("order_value_usd"), F.lit(0.0)).alias("total_value"),
        F.min("order_date").alias("order_by"),
    )


def policy_what_if(positions: DataFrame, forecasts: DataFrame, lead_times: DataFrame, moqs: DataFrame,
                   targets=(2.0, 3.0, 4.0), safeties=(1.0, 1.5, 2.0),
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Plan outcomes for every (target, safety) pair, from one projection.

    The stock projection does not depend on the policy, so it runs once; the
    first month below each safety value is one extra aggregate column. Each
    position row is expanded into the fixed handful of scenarios in place.
    """
    kept = kept_positions(positions)
    proj = stock_projection(positions_with_forecast(kept, forecasts), policy)
    safeties = tuple(float(x) for x in safeties)
    firsts = [F.min(F.when(F.col("cover_after") < F.lit(sv), F.col("date"))).alias(f"_below_{i}")
              for i, sv in enumerate(safeties)]
    breaches = proj.groupBy(*SERIES).agg(
        F.min(F.when(F.col("stock_end") <= 0, F.col("date"))).alias("projected_stockout"), *firsts)
    inputs = supplier_terms(kept, lead_times, moqs, policy).join(breaches, list(SERIES), "inner")
    grid = F.array(*[F.struct(F.lit(float(t)).alias("target_cover_months"),
                              F.lit(sv).alias("safety_stock_months"))
                     for t in targets for sv in safeties])
    below = None
    for i, sv in enumerate(safeties):
        cond = F.col("safety_stock_months") == F.lit(sv)
        below = F.when(cond, F.col(f"_below_{i}")) if below is None else below.when(cond, F.col(f"_below_{i}"))
    scen = inputs.withColumn("_s", F.explode(grid)).select("*", "_s.*").drop("_s").withColumn(
        "below_safety_date", below)
    decided = _decide(scen, policy, F.col("target_cover_months"), F.col("safety_stock_months"))
    needed = F.col("order_needed")
    return decided.groupBy("target_cover_months", "safety_stock_months").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_if(needed).alias("orders"),
        F.coalesce(F.sum(F.when(needed, F.col("order_qty"))), F.lit(0)).cast("long").alias("total_units"),
        F.coalesce(F.sum(F.when(needed, F.col("order_value_usd"))), F.lit(0.0)).alias("total_value"),
        F.count_if(F.col("urgency") == "OVERDUE").alias("overdue"),
    )


def input_validation(positions: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Counts of each kind of problem in the supplied positions and forecasts."""
    from .reports import one_row

    checks = position_checks(positions)
    full_row = F.struct(*[F.col(c) for c in POSITION_COLUMNS])
    pos = one_row(positions, F.count(F.lit(1)).alias("_n"), F.countDistinct(full_row).alias("_d"))
    by_series = one_row(
        checks,
        F.count_if(F.col("conflicting")).alias("conflicting_positions"),
        F.count_if(F.col("null_inventory")).alias("null_inventory"),
    )
    pos_keys = positions.select(*SERIES).distinct()
    fc_keys = forecasts.select(*SERIES).distinct()
    no_fc = one_row(pos_keys.join(fc_keys, list(SERIES), "left_anti"),
                    F.count(F.lit(1)).alias("position_without_forecast"))
    no_pos = one_row(fc_keys.join(pos_keys, list(SERIES), "left_anti"),
                     F.count(F.lit(1)).alias("forecast_without_position"))
    per_month = forecasts.groupBy(*SERIES, "date").agg(F.count(F.lit(1)).alias("_k"))
    repeated = one_row(per_month, F.coalesce(F.sum(F.when(F.col("_k") > 1, F.col("_k"))), F.lit(0))
                       .cast("long").alias("repeated_forecast_month"))
    months = per_month.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("_m"))
    short = one_row(months, F.count_if(F.col("_m") < 6).alias("short_forecast"))
    ok_bounds = ((F.col("forecast_low") >= 0) & (F.col("forecast_low") <= F.col("forecast_units"))
                 & (F.col("forecast_units") <= F.col("forecast_high")))
    bounds = one_row(forecasts, F.count_if(~F.coalesce(ok_bounds, F.lit(False))).alias("bounds_violation"))
    parts = [pos, by_series, no_fc, no_pos, repeated, short, bounds]
    one = positions.sparkSession.range(1).select(*[p.alias(f"p{i}") for i, p in enumerate(parts)]).select(
        *[f"p{i}.*" for i in range(len(parts))])
    one = one.withColumn("repeated_position_rows", F.col("_n") - F.col("_d"))
    names = ["repeated_position_rows", "conflicting_positions", "null_inventory", "position_without_forecast",
             "forecast_without_position", "repeated_forecast_month", "short_forecast", "bounds_violation"]
    pairs = ", ".join(f"'{n}', cast({n} as bigint)" for n in names)
    return one.selectExpr(f"stack({len(names)}, {pairs}) as (check, offending)")


def inventory_position_build(fact: DataFrame, averages: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each forecast series' position: its latest fact row's labels, price and
    stock, its forecast monthly average, cover (1 decimal) and risk band."""
    from .metrics import cover_months, risk_flag

    latest = fact.groupBy(*SERIES).agg(
        F.max_by(F.struct("product_name", "category", "price_usd", "current_inventory"), "date").alias("_r"))
    j = averages.join(latest, list(SERIES), "inner")
    cov = F.when(F.col("current_inventory").isNotNull(),
                 cover_months(F.col("current_inventory"), F.col("forecast_monthly_avg")))
    return j.select(
        *SERIES, F.col("_r.product_name").alias("product_name"), F.col("_r.category").alias("category"),
        F.col("_r.price_usd").alias("price_usd"), F.col("_r.current_inventory").alias("current_inventory"),
        "forecast_monthly_avg",
    ).withColumn("coverage_months", cov).withColumn(
        "risk_level", risk_flag(F.col("coverage_months"), policy.bands)).select(*POSITION_COLUMNS)
