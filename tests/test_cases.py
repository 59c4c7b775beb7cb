"""Hand-worked cases for the cleaning, metric and forecast rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockpilot.functions import (parse_day_first_date, parse_iso_date, parse_number, round_exact,
                                  round_scaled, round_sql, strip_text, title_case)
from stockpilot.operators import cleaning, forecast, metrics
from stockpilot.operators.standardise import dedup_first, dropped_duplicates, repeat_rows
from stockpilot.plans.sales_planning import enrich
from stockpilot.schemas import STANDARD_COLUMNS

D = dt.date
T0 = dt.datetime(2024, 1, 5, 8, 0)
T1 = dt.datetime(2024, 2, 5, 8, 0)
STD_SCHEMA = ("sku string, product_name string, category string, date date, units_sold double, "
              "local_price double, local_revenue double, current_inventory double, currency string, "
              "region string, source_file string, source_row bigint, received_at timestamp")


def std_rows(spark, rows):
    """Standard rows from (sku, category, date, units, inventory, file, row, received) tuples."""
    full = [(s, "Item " + s, c, d, u, 10.0, 100.0, inv, "USD", "USA", f, r, t) for s, c, d, u, inv, f, r, t in rows]
    return spark.createDataFrame(full, STD_SCHEMA)


def test_text_cells(spark):
    # Made-up cells with white space of several kinds around them.
    df = spark.createDataFrame([("  ab c\t",), ("dry-bag 8l",), ("SHELTERS",), ("tbc",), (None,), ("",)], "s string")
    got = df.select(strip_text(F.col("s")).alias("t"), title_case(strip_text(F.col("s"))).alias("c")).collect()
    assert [r.t for r in got] == ["ab c", "dry-bag 8l", "SHELTERS", "tbc", None, ""]
    assert [r.c for r in got] == ["Ab C", "Dry-Bag 8L", "Shelters", "Tbc", None, ""]


def test_numbers_and_dates(spark):
    df = spark.createDataFrame(
        [("12", "2023-02-28", "1/4/2023"), ("12.0", "2023-02-30 00:00:00", "31/02/2023"),
         ("1,204", "2023-02-01 00:00:00", "01/04/2023"), ("n/a", "TBD", "4/1/23"), ("-3", None, " 2/3/2024 "),
         ("NaN", "2023-2-1", "2023-01-01"), (" 1e3 ", "", "")],
        "n string, iso string, dmy string")
    got = df.select(parse_number(F.col("n")).alias("n"), parse_iso_date(F.col("iso")).alias("i"),
                    parse_day_first_date(F.col("dmy")).alias("d")).collect()
    assert [r.n for r in got] == [12.0, 12.0, None, None, -3.0, None, 1000.0]
    assert [r.i for r in got] == [D(2023, 2, 28), None, D(2023, 2, 1), None, None, None, None]
    assert [r.d for r in got] == [D(2023, 4, 1), None, D(2023, 4, 1), None, D(2024, 3, 2), None, None]


def test_three_rounding_rules(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (0.96,), (-0.04,)], "x double")
    got = df.select(round_scaled(F.col("x"), 2).alias("s"), round_exact(F.col("x"), 2).alias("e"),
                    round_sql(F.col("x").cast("decimal(38,10)"), 2).alias("q")).collect()
    assert [r.s for r in got] == [2.68, 0.12, 0.96, -0.04]
    assert [r.e for r in got] == [2.67, 0.12, 0.96, -0.04]
    assert [r.q for r in got] == [2.68, 0.13, 0.96, -0.04]


def test_first_delivered_row_wins_even_with_null_units(spark):
    rows = [("A", "Packs", D(2024, 1, 1), None, 5.0, "b.xlsx", 2, T0),
            ("A", "Packs", D(2024, 1, 1), 9.0, 5.0, "c.xlsx", 2, T1),
            ("A", "Packs", D(2024, 1, 1), 9.0, 5.0, "b.xlsx", 7, T0),
            ("A", "Packs", D(2024, 1, 1), None, 5.0, "b.xlsx", 2, T0)]  # the first row loaded twice
    placeable = std_rows(spark, rows)
    kept = dedup_first(placeable)
    assert [(r.source_file, r.source_row, r.units_sold) for r in kept.collect()] == [("b.xlsx", 2, None)]
    dropped = sorted((r.source_file, r.source_row, r.kind) for r in dropped_duplicates(placeable, kept).collect())
    assert dropped == [("b.xlsx", 2, "reloaded"), ("b.xlsx", 7, "restatement"), ("c.xlsx", 2, "restatement")]


def test_repeat_rows_spreads_large_counts(spark):
    df = spark.createDataFrame([("a", 5), ("b", 0), ("c", 12)], "k string, n long")
    out = repeat_rows(df, "n", chunk=4).groupBy("k").count().orderBy("k").collect()
    assert [(r.k, r["count"]) for r in out] == [("a", 5), ("c", 12)]


def test_category_vote_is_case_sensitive_and_ties_go_to_smallest(spark):
    rows = [("S", c, D(2024, m, 1), 1.0, 1.0, "f", m, T0)
            for m, c in enumerate(["Packs", "Camp", "TBC", "tbc", None, "UNKNOWN", ""], start=1)]
    df = cleaning.repair_category(cleaning.partition_by_sku(std_rows(spark, rows)))
    got = [r.category for r in df.orderBy("date").collect()]
    assert got == ["Packs", "Camp", "Camp", "Tbc", "Camp", "Camp", "Camp"]
    mode = cleaning.category_mode(std_rows(spark, rows)).collect()[0]
    assert (mode.category_mode, mode.votes, mode.valid_rows) == ("Camp", 1, 3)


def test_units_fill_half_even_and_two_tiers(spark):
    jan = [("A", "Packs", D(y, 1, 1), u, 1.0, "f", y, T0) for y, u in [(2021, 10.0), (2022, 11.0), (2023, None)]]
    b = [("B", "Packs", D(2023, 1, 1), 10.0, 1.0, "f", 1, T0), ("B", "Packs", D(2024, 1, 1), None, 1.0, "f", 2, T0),
         ("B", "Packs", D(2023, 2, 1), 30.0, 1.0, "f", 3, T0), ("B", "Packs", D(2023, 3, 1), None, 1.0, "f", 4, T0)]
    c = [("C", "Packs", D(2023, 1, 1), None, None, "f", 5, T0)]
    df = cleaning.impute_units(std_rows(spark, jan + b + c))
    got = {(r.sku, r.date): (r.units_sold, r.units_fill) for r in df.collect()}
    assert got[("A", D(2023, 1, 1))] == (10, "same_month")  # median 10.5, half to even
    assert got[("B", D(2024, 1, 1))] == (10, "same_month")
    assert got[("B", D(2023, 3, 1))] == (10, "series")  # median of 10, 10, 30 (filled value included)
    assert got[("C", D(2023, 1, 1))] == (None, "none")


def test_rolling_growth_cover_and_risk(spark):
    rows = [("A", "Packs", D(2023, m, 1), u, 96.0, "f", m, T0) for m, u in [(1, 10.0), (2, 20.0), (3, 40.0), (4, 80.0)]]
    rates = spark.createDataFrame([("USD", 1.0)], "currency string, fx_rate_to_usd double")
    df = enrich(std_rows(spark, rows), rates).orderBy("date").collect()
    assert [r.rolling_3m_avg for r in df] == [10.0, 15.0, 23.3, 46.7]
    assert all(r.yoy_growth_pct is None for r in df)
    one = spark.createDataFrame([(96.0, 100.0), (5.0, 0.0), (None, 3.0), (1.0, None)], "inv double, avg double")
    got = one.select(metrics.cover_months(F.col("inv"), F.col("avg")).alias("c")).select(
        "c", metrics.risk_flag(F.col("c")).alias("r")).collect()
    assert [(r.c, r.r) for r in got] == [(1.0, "High - Low Stock"), (None, "Unknown"), (None, "Unknown"),
                                        (None, "Unknown")]


def test_growth_from_zero_base_is_null(spark):
    rows = [("A", "Packs", D(2022, 1, 1) + dt.timedelta(days=31 * i), 0.0 if i == 0 else 5.0, 1.0, "f", i, T0)
            for i in range(13)]
    out = metrics.yoy_growth(cleaning.impute_units(std_rows(spark, rows))).orderBy("date").collect()
    assert out[12].yoy_growth_pct is None


def test_forecastable_series_and_calendar(spark):
    fact = spark.createDataFrame(
        [("A", "USA", "n", "c", D(2024, m, 1), 5) for m in range(1, 6)]
        + [("B", "USA", "n", "c", D(2024, m, 21), m) for m in range(6, 12)],
        "sku string, region string, product_name string, category string, date date, units_sold long")
    fs = forecast.forecastable_series(fact).collect()
    assert [r.sku for r in fs] == ["B"]
    cal = forecast.future_calendar(forecast.forecastable_series(fact)).orderBy("step").collect()
    assert [r.date for r in cal] == [D(2024, 12, 1), D(2025, 1, 1), D(2025, 2, 1), D(2025, 3, 1), D(2025, 4, 1),
                                     D(2025, 5, 1)]


def test_seasonal_index_constant_series_forecasts_constant(spark):
    fact = spark.createDataFrame(
        [("A", "USA", "n", "c", D(2023, m, 1), 7) for m in range(1, 13)],
        "sku string, region string, product_name string, category string, date date, units_sold long")
    out = forecast.demand_forecast_seasonal_index(fact).collect()
    assert len(out) == 6
    assert {(r.forecast_low, r.forecast_units, r.forecast_high) for r in out} == {(7, 7, 7)}


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_fact_does_not_depend_on_partitioning(spark, sf001, parts):
    from stockpilot.plans.sales_planning import clean
    from stockpilot.sources import read_feeds, read_table

    feeds = {k: v.repartition(parts) for k, v in read_feeds(spark, sf001).items()}
    a = clean(feeds, read_table(spark, sf001, "fx_rates")).fact
    b = clean(read_feeds(spark, sf001), read_table(spark, sf001, "fx_rates")).fact
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_standard_columns_are_published_order(spark, sf001):
    from stockpilot.plans.sales_planning import standard_feed_union

    assert tuple(standard_feed_union(spark, sf001).columns) == STANDARD_COLUMNS
