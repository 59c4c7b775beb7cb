"""Forecasts for series that the regular model can't fit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import month_start, round_half_even_int
from .forecast import FORECAST_HORIZON, SERIES, forecast_run_status, series_history, series_summary
from .reports import seasonality_profile


def new_product_forecast(fact: DataFrame, horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Monthly forecasts of the series whose regular forecast is too short or failed.

    A series borrows the season of its region and category: its level is its units over
    the season's index in the months it sold, and a later month gets that level times its
    own index. Months without a usable index count as average ones. A series without any
    known units gives no rows.
    """
    left_out = forecast_run_status(fact).where("status <> 'ok'").select(*SERIES)
    series = series_summary(fact).join(left_out, list(SERIES)).select(*SERIES, "product_name", "category", "last_date")
    season = seasonality_profile(fact).where("season_index > 0").select(
        F.col("region").alias("_region"), F.col("category").alias("_category"), "month", "season_index")

    def with_index(rows: DataFrame) -> DataFrame:
        same = (F.col("region") == F.col("_region")) & F.col("category").eqNullSafe(F.col("_category")) & (
            F.month("date") == F.col("month"))
        return rows.join(season, same, "left").withColumn("index", F.coalesce("season_index", F.lit(1.0)))

    sold = series_history(fact).where(F.col("y").isNotNull()).withColumnRenamed("ds", "date").join(series, list(SERIES))
    level = with_index(sold).groupBy(*SERIES).agg((F.sum("y") / F.sum("index")).alias("level"))
    months = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_ahead")
    ahead = series.join(level, list(SERIES)).select("*", months)
    ahead = ahead.withColumn("date", F.add_months(month_start(F.col("last_date")), F.col("_ahead")))
    return with_index(ahead).select(
        *SERIES, "product_name", "category", "date",
        round_half_even_int(F.round(F.col("level") * F.col("index"), 6)).alias("forecast_units"))
