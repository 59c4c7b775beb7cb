"""Cells are trimmed of every kind of white space and read as dates strictly."""

import datetime as dt

from pyspark.sql import functions as F

from stockpilot.functions import parse_date, strip_text


def test_text_is_trimmed_at_both_ends(spark):
    cells = {"Bag": "Bag", " Bag": "Bag", "Bag\n": "Bag", " Bag 8L　": "Bag 8L", "a\nb\n": "a\nb", "é ": "é", "": "", "x": "x", "\t": ""}
    rows = spark.createDataFrame([(c,) for c in cells], "c string")
    assert {r.c: r.t for r in rows.select("c", strip_text("c").alias("t")).collect()} == cells


def test_only_possible_dates_are_read(spark):
    iso = {"2024-02-29": dt.date(2024, 2, 29), "2023-02-29": None, "2023-04-01 00:00:00": dt.date(2023, 4, 1), "2023-04-01 01:00:00": None, "2023-4-1": None}
    day_first = {"1/4/2023": dt.date(2023, 4, 1), "01/04/2023": dt.date(2023, 4, 1), "31/4/2023": None, "4/13/2023": None, "1/4/23": None}
    for style, cells in (("iso", iso), ("day_first", day_first)):
        rows = spark.createDataFrame([(c,) for c in cells], "c string")
        assert {r.c: r.d for r in rows.select("c", parse_date(F.col("c"), style).alias("d")).collect()} == cells
