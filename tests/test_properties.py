"""Property tests: the column expressions agree with plain Python statements of
the same rules on generated text, and filling never changes an observed value."""

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockpilot.functions import parse_day_first_date, parse_number, strip_text, title_case
from stockpilot.functions.text import WHITE_SPACE
from stockpilot.operators import cleaning

NUMERAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
cells = st.text(alphabet=st.sampled_from(list("0123456789+-.,eE xna/\t") + [" ", "　"]), max_size=12)
words = st.text(alphabet=st.sampled_from(list("abcXYZ éÅ-8/ ") + ["\t", " "]), max_size=14)


def _number(text):
    t = text.strip(WHITE_SPACE)
    if not NUMERAL.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def _title(text):
    out, prev_letter = [], False
    for ch in text:
        out.append(ch.upper() if ch.isalpha() and not prev_letter else (ch.lower() if ch.isalpha() else ch))
        prev_letter = ch.isalpha()
    return "".join(out)


def _day_first(text):
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text.strip(WHITE_SPACE))
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(cells, min_size=1, max_size=60))
def test_numbers_follow_the_numeral_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.n for r in df.select(parse_number(F.col("s")).alias("n")).collect()]
    assert got == [_number(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(words, min_size=1, max_size=60))
def test_strip_and_title_case_follow_the_text_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(strip_text(F.col("s")).alias("t"), title_case(F.col("s")).alias("c")).collect()
    assert [r.t for r in got] == [v.strip(WHITE_SPACE) for v in values]
    assert [r.c for r in got] == [_title(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 35), st.integers(0, 15), st.integers(1990, 2030)), min_size=1,
                max_size=40))
def test_day_first_dates_follow_the_calendar(spark, parts):
    values = [f"{d}/{m}/{y}" for d, m, y in parts]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.d for r in df.select(parse_day_first_date(F.col("s")).alias("d")).collect()]
    assert got == [_day_first(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 500)), min_size=1, max_size=30))
def test_filling_keeps_observed_units(spark, units):
    rows = [("A", "USA", dt.date(2020 + i // 12, i % 12 + 1, 1), None if u is None else float(u))
            for i, u in enumerate(units)]
    df = spark.createDataFrame(rows, "sku string, region string, date date, units_sold double")
    got = {r.date: r for r in cleaning.impute_units(df).collect()}
    for _, _, d, u in rows:
        if u is not None:
            assert got[d].units_sold == round(u) and got[d].units_fill == "observed"
        elif any(x is not None for x in units):
            assert got[d].units_sold is not None
