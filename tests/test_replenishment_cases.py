"""Hand-worked replenishment cases with the default policy (as of 2024-12-01,
price 10.0, the same demand in each month from December to May)."""

import datetime as dt

from stockpilot.operators import replenishment as rp

D = dt.date
MONTHS = [D(2024, 12, 1), D(2025, 1, 1), D(2025, 2, 1), D(2025, 3, 1), D(2025, 4, 1), D(2025, 5, 1)]
CATEGORIES = {16: "Sixteen", 8: "Eight", 10: "Ten", 12: "Twelve"}

# stock, monthly demand, avg, cover, lead weeks, moq -> below safety, stockout, urgency, order date, qty, value
CASES = [
    (120, 100, 100, 1.2, 16, 50, "2024-12-01", "2025-01-01", "OVERDUE", D(2024, 8, 11), 300, 1200.0),
    (400, 100, 100, 4.0, 8, 100, "2025-02-01", "2025-03-01", "This Week", D(2024, 12, 7), 100, 400.0),
    (500, 100, 100, 5.0, 10, 150, "2025-03-01", "2025-04-01", "This Month", D(2024, 12, 21), 150, 600.0),
    (550, 100, 100, 5.5, 8, 72, "2025-04-01", "2025-05-01", "Upcoming", D(2025, 2, 4), 72, 288.0),
    (1000, 100, 100, 10.0, 8, 50, "Never", "No stockout", "Planned", D(2025, 6, 18), 0, 0.0),
    (80, 0, 0, None, 12, 50, "Never", "No stockout", "OVERDUE", D(2024, 9, 8), 50, 200.0),
    (300, 10, 100, 3.0, 16, 50, "Never", "No stockout", "Planned", D(2024, 9, 25), 300, 1200.0),
]


def _inputs(spark):
    pos, fc, lt, mq = [], [], [], []
    for i, (stock, demand, avg, cover, lead, moq, *_rest) in enumerate(CASES):
        sku = f"S{i}"
        pos.append((sku, "USA", "Item", CATEGORIES[lead], 10.0, float(stock), float(avg),
                    None if cover is None else float(cover), "Healthy"))
        fc += [(sku, "USA", m, demand) for m in MONTHS]
        mq.append((sku, moq))
    lt = [(c, w) for w, c in CATEGORIES.items()]
    return (
        spark.createDataFrame(pos, "sku string, region string, product_name string, category string, "
                                   "price_usd double, current_inventory double, forecast_monthly_avg double, "
                                   "coverage_months double, risk_level string"),
        spark.createDataFrame(fc, "sku string, region string, date date, forecast_units long"),
        spark.createDataFrame(lt, "category string, lead_time_weeks int"),
        spark.createDataFrame(mq, "sku string, moq int"),
    )


def test_worked_plan(spark):
    plan = {r.sku: r for r in rp.replenishment_plan(*_inputs(spark)).collect()}
    for i, (*_in, below, stockout, urgency, order_date, qty, value) in enumerate(CASES):
        r = plan[f"S{i}"]
        assert (r.below_safety_date, r.projected_stockout, r.urgency, r.order_date, r.order_qty,
                r.order_value_usd) == (below, stockout, urgency, order_date, qty, value), i
        assert r.order_qty % r.moq == 0


def test_projection_floors_at_zero_each_month(spark):
    pos = spark.createDataFrame([("A", "USA", 10.0, 10.0)],
                                "sku string, region string, current_inventory double, forecast_monthly_avg double")
    fc = spark.createDataFrame([("A", "USA", D(2025, 1, 1), 30), ("A", "USA", D(2025, 2, 1), -5)],
                               "sku string, region string, date date, forecast_units long")
    out = rp.stock_projection(rp.positions_with_forecast(pos, fc)).orderBy("date").collect()
    assert [r.stock_end for r in out] == [0.0, 5.0]


def test_projection_matches_a_loop(spark):
    import random

    rnd = random.Random(7)
    pos, fc, expect = [], [], {}
    for i in range(200):
        stock = float(rnd.randint(0, 300))
        demands = [rnd.randint(-20, 120) for _ in range(6)]
        pos.append((f"S{i}", "USA", stock, 50.0))
        s = stock
        for m, d in zip(MONTHS, demands):
            fc.append((f"S{i}", "USA", m, d))
            s = max(0.0, s - d)
            expect[(f"S{i}", m)] = s
    p = spark.createDataFrame(pos, "sku string, region string, current_inventory double, forecast_monthly_avg double")
    f = spark.createDataFrame(fc, "sku string, region string, date date, forecast_units long")
    got = {(r.sku, r.date): r.stock_end for r in rp.stock_projection(rp.positions_with_forecast(p, f)).collect()}
    assert got == expect


def test_conflicting_and_null_inventory_positions_are_set_aside(spark):
    rows = [("A", "USA", "n", "c", 1.0, 5.0, 1.0, 5.0, "Healthy"), ("A", "USA", "n", "c", 1.0, 5.0, 1.0, 5.0, "Healthy"),
            ("B", "USA", "n", "c", 1.0, 5.0, 1.0, 5.0, "Healthy"), ("B", "USA", "n2", "c", 1.0, 5.0, 1.0, 5.0, "Healthy"),
            ("C", "USA", "n", "c", 1.0, None, 1.0, None, "Unknown")]
    pos = spark.createDataFrame(rows, "sku string, region string, product_name string, category string, "
                                      "price_usd double, current_inventory double, forecast_monthly_avg double, "
                                      "coverage_months double, risk_level string")
    assert [r.sku for r in rp.kept_positions(pos).collect()] == ["A"]
    reasons = sorted((r.sku, r.reason) for r in rp.set_aside_positions(pos).collect())
    assert reasons == [("B", "conflicting_rows"), ("B", "conflicting_rows"), ("C", "null_inventory")]


def test_ranked_plan_is_dense_and_ordered(spark, sf01):
    from stockpilot.plans.replenishment import plan_priority_order

    rows = plan_priority_order(spark, sf01).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    order = ["OVERDUE", "This Week", "This Month", "Upcoming", "Planned"]
    keys = [(order.index(r.urgency), r.coverage_months, r.sku, r.region) for r in rows]
    assert keys == sorted(keys)
