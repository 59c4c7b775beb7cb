"""Plans played out month by month, and the meeting pack's figures against its inputs."""

import datetime as dt
import math
from collections import defaultdict

from stockpilot.config import DEFAULT_POLICY
from stockpilot.operators import outcomes
from stockpilot.plans import replenishment


def _played_out(stock, months, arrival, qty):
    """Stock, receipts and lost demand of each month, one step at a time."""
    out = []
    for date, demand in months:
        got = qty if arrival is not None and date >= arrival else 0
        arrival = None if got else arrival
        available = stock + got
        stock = max(0.0, available - demand)
        out.append((got, stock, max(0.0, demand - available)))
    return out


def test_outcomes_equal_a_month_by_month_loop(spark, odd, sf001):
    for folder in (odd, sf001):
        got = defaultdict(list)
        for r in replenishment.plan_outcome_simulation(spark, folder).orderBy("date").collect():
            got[r.sku, r.region].append(r)
        stocks = {(r.sku, r.region): r.current_inventory for r in replenishment.positions_with_forecast(spark, folder).collect()}
        orders = {(r.sku, r.region): r for r in replenishment.replenishment_plan(spark, folder).where("order_needed").collect()}
        assert set(got) == set(stocks) and orders
        for key, rows in got.items():
            months, order = [(r.date, r.demand) for r in rows], orders.get(key)
            arrival = max(order.order_date, DEFAULT_POLICY.as_of) + dt.timedelta(weeks=order.lead_time_weeks) if order else None
            want = _played_out(stocks[key], months, arrival, order.order_qty if order else 0)
            without = _played_out(stocks[key], months, None, 0)
            for r, (receipts, stock, lost), (_, _, lost_without) in zip(rows, want, without, strict=True):
                assert r.receipts == receipts and r.lost_units <= r.lost_without_order
                assert all(math.isclose(a, b, abs_tol=1e-6) for a, b in ((r.stock_end, stock), (r.lost_units, lost), (r.lost_without_order, lost_without)))


def test_a_meeting_pack_keeps_every_figure(spark):
    day = dt.date
    fact = spark.createDataFrame(
        [("a", "EU", "Tents", day(2024, 1, 1), 5, 10.0, 7.0), ("a", "EU", "Tents", day(2024, 1, 31), 3, None, 4.0),
         ("b", "EU", "Tents", day(2024, 1, 9), None, 2.5, None), ("b", "EU", None, day(2024, 2, 1), 1, 1.0, 8.0)],
        "sku string, region string, category string, date date, units_sold long, revenue_usd double, current_inventory double")
    forecasts = spark.createDataFrame(
        [("a", "EU", "Tents", day(2024, 2, 1), 6), ("b", "EU", None, day(2024, 2, 1), 2), ("c", "EU", None, day(2024, 2, 1), 4)],
        "sku string, region string, category string, date date, forecast_units long")
    positions = spark.createDataFrame([("a", "EU", 2.0), ("b", "EU", None)], "sku string, region string, price_usd double")
    plan = spark.createDataFrame(
        [("a", "EU", "Tents", True, day(2023, 12, 5), 50, 40.0), ("b", "EU", None, True, day(2024, 2, 9), 100, None), ("c", "EU", None, False, day(2024, 2, 9), 9, 9.0)],
        "sku string, region string, category string, order_needed boolean, order_date date, order_qty long, order_value_usd double")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in outcomes.meeting_pack(fact, forecasts, positions, plan).collect()}
    assert got == {
        ("EU", "Tents", day(2023, 12, 1)): (None, None, None, None, None, 50, 40.0),
        ("EU", "Tents", day(2024, 1, 1)): (8, 12.5, 4.0, None, None, None, None),
        ("EU", "Tents", day(2024, 2, 1)): (None, None, None, 6, 12.0, None, None),
        ("EU", None, day(2024, 2, 1)): (1, 1.0, 8.0, 6, None, 100, None),
    }
