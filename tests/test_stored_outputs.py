"""What jobs leave behind: stored tables, the fact store and resumed runs."""

import datetime as dt
import os
import posixpath
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from stockpilot.plans import replenishment
from stockpilot.plans.sales_planning_sql import SALES_PLANNING_BUILD_SQL


def test_supplier_orders_add_up_to_the_calendar(spark, odd):
    by_supplier = replenishment.supplier_order_schedule(spark, odd)
    weeks = by_supplier.groupBy("week_start").agg(F.sum("orders"), F.sum("total_units"), F.round(F.sum("total_value"), 2))
    calendar = replenishment.reorder_calendar(spark, odd).select("week_start", "orders", "total_units", F.round("total_value", 2))
    assert sorted(map(tuple, weeks.collect())) == sorted(map(tuple, calendar.collect()))
