"""Jobs whose result SQL cannot state: round trips, brute-force twins, planted
signals and error bounds."""

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from stockpilot.config import DEFAULT_POLICY
from stockpilot.operators import replenishment as rp
from stockpilot.operators import reports
from stockpilot.plans import replenishment, reporting
from stockpilot.plans.sales_planning import load_run


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_policy_grid_matches_separate_plans(spark, sf001):
    grid = {(r.target_cover_months, r.safety_stock_months): r
            for r in replenishment.policy_what_if(spark, sf001).collect()}
    assert len(grid) == 9
    i = replenishment.supplied_inputs(spark, sf001)
    for target, safety in [(2.0, 1.0), (3.0, 1.5), (4.0, 2.0)]:
        pol = DEFAULT_POLICY.with_cover(target, safety)
        plan = rp.replenishment_plan(i.positions, i.forecasts, i.lead_times, i.moqs, pol, ordered=False)
        need = plan.where("order_needed")
        g = grid[(target, safety)]
        assert g.positions == plan.count() and g.orders == need.count()
        assert g.total_units == (need.agg(F.sum("order_qty")).first()[0] or 0)
        assert math.isclose(g.total_value, need.agg(F.sum("order_value_usd")).first()[0] or 0.0, abs_tol=1e-6)
        assert g.overdue == plan.where("urgency = 'OVERDUE'").count()


def test_input_validation_matches_pandas(spark, odd):
    got = {r.check: r.offending for r in replenishment.planner_input_validation(spark, odd).collect()}
    pos = pd.read_parquet(f"{odd}/inventory_positions.parquet")
    fc = pd.read_parquet(f"{odd}/demand_forecasts.parquet")
    distinct = pos.drop_duplicates()
    per_series = distinct.groupby(["sku", "region"]).size()
    keys_p = set(map(tuple, pos[["sku", "region"]].drop_duplicates().to_numpy()))
    keys_f = set(map(tuple, fc[["sku", "region"]].drop_duplicates().to_numpy()))
    months = fc.groupby(["sku", "region", "date"]).size()
    ok = (fc.forecast_low >= 0) & (fc.forecast_low <= fc.forecast_units) & (fc.forecast_units <= fc.forecast_high)
    want = {
        "repeated_position_rows": len(pos) - len(distinct),
        "conflicting_positions": int((per_series > 1).sum()),
        "null_inventory": pos[pos.current_inventory.isna()][["sku", "region"]].drop_duplicates().shape[0],
        "position_without_forecast": len(keys_p - keys_f),
        "forecast_without_position": len(keys_f - keys_p),
        "repeated_forecast_month": int(months[months > 1].sum()),
        "short_forecast": int((fc.groupby(["sku", "region"]).date.nunique() < 6).sum()),
        "bounds_violation": int((~ok).sum()),
    }
    assert got == want


def test_approximate_reports_within_bounds(spark, sf01):
    fact = load_run(spark, sf01).fact.checkpoint()
    exact = {r.region: r.n for r in fact.groupBy("region").agg(F.countDistinct("sku").alias("n")).collect()}
    for r in reporting.reports.approx_distinct_series_by_region(fact).collect():
        assert abs(r.approx_skus - exact[r.region]) <= 0.05 * exact[r.region]
    units = fact.where("units_sold is not null").select("category", "units_sold").toPandas()
    for r in reports.approx_units_quantiles_by_category(fact).collect():
        vals = np.sort(units[units.category.isna() if r.category is None else units.category == r.category]
                       .units_sold.to_numpy())
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            target = q * len(vals)
            assert lo - 0.01 * len(vals) <= target <= hi + 0.01 * len(vals)


def test_quality_report_lists_every_figure(spark, sf001):
    out = reporting.quality_audit_report(spark, sf001).collect()
    sections = {}
    for r in out:
        sections.setdefault(r.section, {})[r.metric] = r.value
    assert set(sections["totals"]) == {"first_date", "last_date", "regions", "skus", "categories", "rows",
                                       "total_units", "total_revenue_usd"}
    assert len(sections["quality"]) == 9
    assert all(v.endswith("%)") for v in sections["risk"].values())
    assert sections["totals"]["first_date"].count("-") == 2


def _planted(n_series=40, months=36, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for s in range(n_series):
        level, slope, amp = rng.uniform(20, 80), rng.uniform(-0.2, 0.6), rng.uniform(0.1, 0.4)
        for m in range(months):
            d = dt.date(2021 + m // 12, m % 12 + 1, 1)
            mean = (level + slope * m) * (1 + amp * math.sin(2 * math.pi * (m % 12) / 12))
            rows.append((f"S{s}", "USA", "n", "c", d, int(max(0, round(rng.normal(mean, 0.08 * mean))))))
    return rows


def test_end_to_end_plan_uses_built_positions(spark, sf001):
    plan = replenishment.replenishment_end_to_end(spark, sf001)
    built = replenishment.inventory_position_build(spark, sf001)
    kept = built.where("current_inventory is not null")
    assert plan.count() == kept.count()
    assert plan.where("order_qty % moq != 0 and order_qty != 0").count() == 0


def test_accuracy_by_category_adds_up_the_backtests(spark, sf001):
    from stockpilot.operators import forecast as fc
    from stockpilot.plans import forecasting

    acc = forecasting.forecast_accuracy_by_category(spark, sf001)
    rows = acc.where("model = 'seasonal_index'").agg(F.sum("holdout_rows"), F.sum("series")).first()
    bt = fc.backtest_seasonal_index(load_run(spark, sf001).fact)
    assert rows[0] == bt.agg(F.sum("holdout_rows")).first()[0]
    assert rows[1] == bt.count()
    assert acc.where("coverage < 0 or coverage > 1 or wape < 0").count() == 0
