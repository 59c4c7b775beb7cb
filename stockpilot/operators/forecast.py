"""Per-series demand history, forecastability and the seasonal-index forecast.

The seasonal-index model is fitted for every series at once with window
aggregates keyed by the series: a straight least-squares trend over a monthly
time axis, a multiplicative index per calendar month, and the residual spread
for an 80% interval. When the input is hash-partitioned on ``sku`` (as the fact
build leaves it), none of the windows or the final per-series aggregate
shuffles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import FORECAST_HORIZON, INTERVAL_Z80, MIN_HISTORY_ROWS
from ..functions import clip_lower, month_index, round_half_even_int, round_scaled

SERIES = ("sku", "region")
# The fact columns that forecasts, their backtests and actuals read.
HISTORY_COLUMNS = (*SERIES, "date", "product_name", "category", "units_sold")


def series_history(fact: DataFrame) -> DataFrame:
    """``(sku, region, ds, y)``: units as double, negatives clipped to 0, nulls kept."""
    return fact.select(
        "sku", "region", F.col("date").alias("ds"),
        clip_lower(F.col("units_sold").cast("double"), 0.0).alias("y"),
    )


def series_summary(fact: DataFrame) -> DataFrame:
    """Per series: row count, observed count, first and last date, latest labels."""
    labels = F.max_by(F.struct("product_name", "category"), "date")
    return fact.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("units_sold").alias("n_observed"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        labels.alias("_labels"),
    ).select(*SERIES, "n_rows", "n_observed", "first_date", "last_date",
             F.col("_labels.product_name").alias("product_name"),
             F.col("_labels.category").alias("category"))


def forecastable_series(fact: DataFrame, n: int = MIN_HISTORY_ROWS) -> DataFrame:
    """Series with at least ``n`` fact rows (rows with null units count)."""
    return series_summary(fact).where(F.col("n_rows") >= n).select(
        *SERIES, "n_rows", "first_date", "last_date")


def forecast_run_status(fact: DataFrame, n: int = MIN_HISTORY_ROWS) -> DataFrame:
    """``too_short`` under ``n`` rows, ``failed`` under two observed values, else ``ok``."""
    s = series_summary(fact)
    status = (F.when(F.col("n_rows") < n, F.lit("too_short"))
              .when(F.col("n_observed") < 2, F.lit("failed")).otherwise(F.lit("ok")))
    return s.select(*SERIES, "n_rows", "n_observed", status.alias("status"))


def forecast_actuals(fact: DataFrame, n: int = MIN_HISTORY_ROWS) -> DataFrame:
    """History of forecastable series as integer actuals (0 where missing), labelled
    from each series' latest row."""
    w = Window.partitionBy(*SERIES)
    labels = F.max_by(F.struct("product_name", "category"), "date").over(w)
    out = fact.select(
        "sku", "region", "date", "units_sold",
        F.count(F.lit(1)).over(w).alias("_n"), labels.alias("_labels"),
    ).where(F.col("_n") >= n)
    y = clip_lower(F.col("units_sold").cast("double"), 0.0)
    return out.select(
        "sku", "region", F.col("_labels.product_name").alias("product_name"),
        F.col("_labels.category").alias("category"), "date",
        F.coalesce(y, F.lit(0.0)).cast("long").alias("actual_units"),
    )


def future_calendar(series: DataFrame, horizon: int = FORECAST_HORIZON) -> DataFrame:
    """The ``horizon`` month starts after each series' own ``last_date``."""
    return series.select(
        *SERIES, F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"), "last_date",
    ).select(*SERIES, F.col("step").cast("int").alias("step"),
             F.add_months(F.trunc("last_date", "MM"), F.col("step")).alias("date"))


def fit_seasonal_index(rows: DataFrame, keys: tuple[str, ...], carry: tuple[str, ...] = ()) -> DataFrame:
    """Fit trend × monthly index for every group of ``keys``.

    ``rows`` has the keys, ``date`` and ``y`` (nulls ignored). Returns one row per
    group with at least two observed values: ``a``, ``b`` (trend ``a + b·t`` over
    ``t = year·12 + month``), ``s`` (sample deviation of ``y − trend·index``; 0
    under two rows) and ``idx`` (calendar month → index). Sums of ``t``, ``y``,
    ``t²`` and ``t·y`` are integers for whole-unit demand, so the closed form is
    exact in double precision. Columns named in ``carry`` are constant per group
    and are passed through.
    """
    obs = rows.where(F.col("y").isNotNull()).select(
        *keys, *carry, "y", month_index(F.col("date")).cast("double").alias("t"),
        F.month("date").alias("m"))
    w = Window.partitionBy(*keys)
    wm = Window.partitionBy(*keys, "m")
    n = F.count(F.lit(1)).over(w).cast("double")
    st = F.sum("t").over(w)
    sy = F.sum("y").over(w)
    stt = F.sum(F.col("t") * F.col("t")).over(w)
    sty = F.sum(F.col("t") * F.col("y")).over(w)
    fit = obs.select("*", n.alias("n"), st.alias("st"), sy.alias("sy"), stt.alias("stt"), sty.alias("sty"))
    den = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    b = F.when(den != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / den).otherwise(F.lit(0.0))
    fit = fit.withColumn("b", b).withColumn("a", (F.col("sy") - F.col("b") * F.col("st")) / F.col("n"))
    trend = F.col("a") + F.col("b") * F.col("t")
    fit = fit.withColumn("trend", trend)
    idx = F.coalesce(F.avg(F.when(F.col("trend") > 0, F.col("y") / F.col("trend"))).over(wm), F.lit(1.0))
    fit = fit.withColumn("idx", idx).withColumn("resid", F.col("y") - F.col("trend") * F.col("idx"))
    return (
        fit.groupBy(*keys)
        .agg(
            F.first("a").alias("a"), F.first("b").alias("b"),
            F.coalesce(F.stddev_samp("resid"), F.lit(0.0)).alias("s"),
            F.count(F.lit(1)).alias("n_fit"),
            F.map_from_entries(F.collect_set(F.struct("m", "idx"))).alias("idx"),
            *[F.first(c).alias(c) for c in carry],
        )
        .where(F.col("n_fit") >= 2)
    )


def _bounds(p: Column, s: Column, z: float) -> list[Column]:
    spread = F.lit(z) * s
    return [
        round_half_even_int(F.greatest(F.lit(0.0), p)).alias("forecast_units"),
        round_half_even_int(F.greatest(F.lit(0.0), p - spread)).alias("forecast_low"),
        round_half_even_int(F.greatest(F.lit(0.0), p + spread)).alias("forecast_high"),
    ]


def _point(date: Column) -> Column:
    """``round6(trend(t) × index(month))`` for a fitted model row and a date."""
    t = month_index(date).cast("double")
    index = F.coalesce(F.try_element_at(F.col("idx"), F.month(date)), F.lit(1.0))
    return round_scaled((F.col("a") + F.col("b") * t) * index, 6)


def predict_seasonal_index(targets: DataFrame, model: DataFrame, keys: tuple[str, ...],
                           z: float = INTERVAL_Z80) -> DataFrame:
    """Rounded forecast and interval for each target ``date`` of a fitted group.

    Units, low and high are ``max(0, p)``, ``max(0, p − z·s)`` and
    ``max(0, p + z·s)`` rounded half to even.
    """
    j = targets.join(model, list(keys), "inner")
    return j.select("*", *_bounds(_point(F.col("date")), F.col("s"), z)).drop("a", "b", "s", "idx", "n_fit")


def demand_forecast_seasonal_index(fact: DataFrame, horizon: int = FORECAST_HORIZON,
                                   n: int = MIN_HISTORY_ROWS, z: float = INTERVAL_Z80) -> DataFrame:
    """Six-month forecast per forecastable series from trend × monthly index.

    One pass keyed by series: row counts, last date and the latest row's labels
    are window aggregates over the history, the model is one grouped fit, and
    the future months are generated from each model row. One forecast per
    (sku, region) even when the series carries two labels.
    """
    w = Window.partitionBy(*SERIES)
    labelled = fact.select(
        "sku", "region", "date",
        clip_lower(F.col("units_sold").cast("double"), 0.0).alias("y"),
        F.count(F.lit(1)).over(w).alias("_n_rows"),
        F.max("date").over(w).alias("_last"),
        F.max_by(F.struct("product_name", "category"), "date").over(w).alias("_labels"),
    ).where(F.col("_n_rows") >= n)
    model = fit_seasonal_index(labelled, SERIES, carry=("_last", "_labels"))
    future = model.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_step")).withColumn(
        "date", F.add_months(F.trunc("_last", "MM"), F.col("_step")))
    return future.select(
        "sku", "region", F.col("_labels.product_name").alias("product_name"),
        F.col("_labels.category").alias("category"), "date", *_bounds(_point(F.col("date")), F.col("s"), z))


def forecast_average(forecasts: DataFrame) -> DataFrame:
    """Mean forecast units per month for each series, unrounded."""
    return forecasts.groupBy(*SERIES).agg(F.avg("forecast_units").alias("forecast_monthly_avg"))


def forecast_run_summary(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Forecast rows, forecast SKUs and actual rows in one row (zeros when empty)."""
    from .reports import one_row

    f = one_row(forecasts, F.count(F.lit(1)).alias("forecast_rows"), F.countDistinct("sku").alias("forecast_skus"))
    a = one_row(actuals, F.count(F.lit(1)).alias("actual_rows"))
    return forecasts.sparkSession.range(1).select(f.alias("f"), a.alias("a")).select("f.*", "a.*")


def dashboard_feed(actuals: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Actuals and forecasts in one long table (``kind`` actual or forecast)."""
    a = actuals.select("sku", "region", "product_name", "category", "date", F.lit("actual").alias("kind"),
                       F.col("actual_units").alias("units"), F.lit(None).cast("long").alias("low"),
                       F.lit(None).cast("long").alias("high"))
    f = forecasts.select("sku", "region", "product_name", "category", "date", F.lit("forecast").alias("kind"),
                         F.col("forecast_units").alias("units"), F.col("forecast_low").alias("low"),
                         F.col("forecast_high").alias("high"))
    return a.unionByName(f)


def _position_from_end(history: DataFrame) -> Column:
    return F.row_number().over(Window.partitionBy(*SERIES).orderBy(F.desc("ds")))


def _score(pred: DataFrame) -> DataFrame:
    err = F.abs(F.col("forecast_units") - F.col("y"))
    inside = (F.col("y") >= F.col("forecast_low")) & (F.col("y") <= F.col("forecast_high"))
    g = pred.groupBy(*SERIES).agg(
        F.count("y").alias("holdout_rows"),
        F.sum(F.when(F.col("y").isNotNull(), err)).alias("abs_error_sum"),
        F.sum("y").alias("actual_sum"),
        F.count_if(F.col("y").isNotNull() & inside).alias("inside"),
    )
    return g.select(
        *SERIES, "holdout_rows",
        F.coalesce(F.col("abs_error_sum"), F.lit(0.0)).alias("abs_error_sum"),
        F.coalesce(F.col("actual_sum"), F.lit(0.0)).alias("actual_sum"),
        F.when(F.col("actual_sum") != 0, F.col("abs_error_sum") / F.col("actual_sum")).alias("wape"),
        "inside",
    )


def holdout_split(fact: DataFrame, holdout: int = 6, min_rows: int = 12) -> DataFrame:
    """Series history of series with at least ``min_rows`` rows, with ``_pos`` (1 =
    last row) and ``_held`` marking the last ``holdout`` rows."""
    h = series_history(fact)
    w = Window.partitionBy(*SERIES)
    h = h.select("*", F.count(F.lit(1)).over(w).alias("_n"), _position_from_end(h).alias("_pos"))
    return h.where(F.col("_n") >= min_rows).withColumn("_held", F.col("_pos") <= holdout)


def backtest_seasonal_index(fact: DataFrame, holdout: int = 6, min_rows: int = 12) -> DataFrame:
    """Fit on all but each series' last ``holdout`` rows, score those rows."""
    h = holdout_split(fact, holdout, min_rows)
    model = fit_seasonal_index(h.where(~F.col("_held")).select(*SERIES, F.col("ds").alias("date"), "y"), SERIES)
    targets = h.where(F.col("_held")).select(*SERIES, F.col("ds").alias("date"), "y")
    return _score(predict_seasonal_index(targets, model, SERIES))


def rolling_origin_backtest(fact: DataFrame, origins: int = 6, n: int = MIN_HISTORY_ROWS) -> DataFrame:
    """One-step-ahead forecasts refitted at each of the last ``origins`` rows.

    Each history row is replicated into the training sets of the origins after
    it (at most ``origins`` copies), so all refits run as one grouped fit keyed
    by (sku, region, origin). Each copy carries the row to be predicted, which saves a join.
    """
    h = series_history(fact)
    w = Window.partitionBy(*SERIES)
    h = h.select("*", F.count(F.lit(1)).over(w).alias("_n"), _position_from_end(h).alias("_pos")).where(
        F.col("_n") >= n)
    last = F.when(F.col("_pos") <= origins, F.struct(
        F.col("_pos").cast("int").alias("origin"), F.col("ds").alias("_date"), F.col("y").alias("_y")))
    train = h.select("*", F.collect_list(last).over(w).alias("_last")).where(F.col("y").isNotNull()).select(
        *SERIES, F.col("ds").alias("date"), "y", F.inline(F.filter("_last", lambda target: target["origin"] < F.col("_pos"))))
    model = fit_seasonal_index(train, (*SERIES, "origin"), carry=("_date", "_y"))
    p = model.select(*SERIES, "origin", F.col("_date").alias("date"), F.col("_y").alias("y"),
                     *_bounds(_point(F.col("_date")), F.col("s"), INTERVAL_Z80))
    return p.withColumn("abs_error", F.abs(F.col("forecast_units") - F.col("y")))
