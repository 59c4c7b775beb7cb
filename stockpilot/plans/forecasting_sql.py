"""DuckDB SQL stating what the seasonal-index forecasting jobs return."""

from .sales_planning_sql import FACT_CTES

_SERIES = """
hist AS (SELECT sku, region, date AS ds, CASE WHEN units_sold < 0 THEN 0.0 ELSE CAST(units_sold AS DOUBLE) END AS y
         FROM fact),
summary AS (
  SELECT sku, region, count(*) AS n_rows, count(units_sold) AS n_observed, min(date) AS first_date,
    max(date) AS last_date, arg_max({'p': product_name, 'c': category}, date) AS lab
  FROM fact GROUP BY sku, region),
fc_series AS (SELECT * EXCLUDE (lab), lab.p AS product_name, lab.c AS category FROM summary WHERE n_rows >= 6),
cal AS (
  SELECT s.sku, s.region, CAST(step AS INTEGER) AS step,
    CAST(date_trunc('month', s.last_date) + to_months(step) AS DATE) AS date
  FROM fc_series s, range(1, 7) r(step))
"""


def _fit(name: str, rows: str, keys: str) -> str:
    """CTEs fitting the trend × monthly index model per ``keys`` over ``rows``
    (which has the keys, ``date`` and ``y``); the model CTE is ``{name}``."""
    return f"""
{name}_obs AS (SELECT {keys}, y, CAST(year(date) * 12 + month(date) AS DOUBLE) AS t, month(date) AS m
               FROM {rows} WHERE y IS NOT NULL),
{name}_sums AS (SELECT {keys}, CAST(count(*) AS DOUBLE) AS n, sum(t) AS st, sum(y) AS sy, sum(t * t) AS stt,
                  sum(t * y) AS sty FROM {name}_obs GROUP BY {keys} HAVING count(*) >= 2),
{name}_line AS (SELECT *, CASE WHEN n * stt - st * st <> 0 THEN (n * sty - st * sy) / (n * stt - st * st)
                  ELSE 0.0 END AS b FROM {name}_sums),
{name}_ab AS (SELECT {keys}, b, (sy - b * st) / n AS a FROM {name}_line),
{name}_tr AS (SELECT o.*, ab.a, ab.b, ab.a + ab.b * o.t AS trend FROM {name}_obs o JOIN {name}_ab ab USING ({keys})),
{name}_idx AS (SELECT {keys}, m, coalesce(avg(CASE WHEN trend > 0 THEN y / trend END), 1.0) AS idx
               FROM {name}_tr GROUP BY {keys}, m),
{name}_sd AS (SELECT {keys}, coalesce(stddev_samp(y - trend * idx), 0.0) AS s
              FROM {name}_tr JOIN {name}_idx USING ({keys}, m) GROUP BY {keys}),
{name} AS (SELECT ab.*, sd.s FROM {name}_ab ab JOIN {name}_sd sd USING ({keys}))
"""


def _predict(model: str, targets: str, keys: str) -> str:
    p = f"round_even(({model}.a + {model}.b * CAST(year(tg.date) * 12 + month(tg.date) AS DOUBLE)) " \
        f"* coalesce(ix.idx, 1.0) * 1000000, 0) / 1000000"
    return f"""(SELECT tg.*, CAST(round_even(greatest(0.0, {p}), 0) AS BIGINT) AS forecast_units,
      CAST(round_even(greatest(0.0, {p} - 1.2816 * {model}.s), 0) AS BIGINT) AS forecast_low,
      CAST(round_even(greatest(0.0, {p} + 1.2816 * {model}.s), 0) AS BIGINT) AS forecast_high
    FROM {targets} tg JOIN {model} USING ({keys})
    LEFT JOIN {model}_idx ix ON {" AND ".join(f"ix.{k.strip()} = tg.{k.strip()}" for k in keys.split(","))}
      AND ix.m = month(tg.date))"""


_K = "sku, region"
_BASE = f"WITH {FACT_CTES}, {_SERIES}, {_fit('mdl', '(SELECT sku, region, ds AS date, y FROM hist)', _K)}"
_FORECAST = f"""(SELECT p.sku, p.region, s.product_name, s.category, p.date, p.forecast_units, p.forecast_low,
      p.forecast_high FROM {_predict('mdl', 'cal', _K)} p JOIN fc_series s USING (sku, region))"""

SERIES_HISTORY_SQL = f"{_BASE} SELECT * FROM hist"
FORECASTABLE_SERIES_SQL = f"{_BASE} SELECT sku, region, n_rows, first_date, last_date FROM fc_series"
FUTURE_CALENDAR_SQL = f"{_BASE} SELECT * FROM cal"
FORECAST_RUN_STATUS_SQL = f"""{_BASE} SELECT sku, region, n_rows, n_observed,
  CASE WHEN n_rows < 6 THEN 'too_short' WHEN n_observed < 2 THEN 'failed' ELSE 'ok' END AS status FROM summary"""
FORECAST_ACTUALS_SQL = f"""{_BASE} SELECT h.sku, h.region, s.product_name, s.category, h.ds AS date,
  CAST(coalesce(h.y, 0) AS BIGINT) AS actual_units FROM hist h JOIN fc_series s USING (sku, region)"""
DEMAND_FORECAST_SEASONAL_INDEX_SQL = f"{_BASE} SELECT * FROM {_FORECAST}"
FORECAST_AVERAGE_SQL = f"""{_BASE} SELECT sku, region, avg(forecast_units) AS forecast_monthly_avg
  FROM {_FORECAST} GROUP BY sku, region"""
FORECAST_RUN_SUMMARY_SQL = f"""{_BASE} SELECT (SELECT count(*) FROM {_FORECAST}) AS forecast_rows,
  (SELECT count(DISTINCT sku) FROM {_FORECAST}) AS forecast_skus,
  (SELECT count(*) FROM hist JOIN fc_series USING (sku, region)) AS actual_rows"""
FORECAST_DASHBOARD_FEED_SQL = f"""{_BASE}
SELECT h.sku, h.region, s.product_name, s.category, h.ds AS date, 'actual' AS kind,
  CAST(coalesce(h.y, 0) AS BIGINT) AS units, CAST(NULL AS BIGINT) AS low, CAST(NULL AS BIGINT) AS high
FROM hist h JOIN fc_series s USING (sku, region)
UNION ALL
SELECT sku, region, product_name, category, date, 'forecast', forecast_units, forecast_low, forecast_high
FROM {_FORECAST}"""

_HOLD = """held AS (
  SELECT *, row_number() OVER (PARTITION BY sku, region ORDER BY ds DESC) AS pos,
    count(*) OVER (PARTITION BY sku, region) AS n FROM hist)"""

FORECAST_BACKTEST_SEASONAL_INDEX_SQL = f"""WITH {FACT_CTES}, {_SERIES}, {_HOLD},
{_fit('bt', '(SELECT sku, region, ds AS date, y FROM held WHERE n >= 12 AND pos > 6)', _K)}
SELECT sku, region, count(y) AS holdout_rows,
  coalesce(sum(CASE WHEN y IS NOT NULL THEN abs(forecast_units - y) END), 0.0) AS abs_error_sum,
  coalesce(sum(y), 0.0) AS actual_sum,
  CASE WHEN sum(y) <> 0 THEN sum(CASE WHEN y IS NOT NULL THEN abs(forecast_units - y) END) / sum(y) END AS wape,
  count(*) FILTER (WHERE y IS NOT NULL AND y >= forecast_low AND y <= forecast_high) AS inside
FROM {_predict('bt', '(SELECT sku, region, ds AS date, y FROM held WHERE n >= 12 AND pos <= 6)', _K)}
GROUP BY sku, region"""

FORECAST_ROLLING_ORIGIN_BACKTEST_SQL = f"""WITH {FACT_CTES}, {_SERIES}, {_HOLD},
origins AS (SELECT CAST(o AS INTEGER) AS origin FROM range(1, 7) r(o)),
train AS (SELECT h.sku, h.region, o.origin, h.ds AS date, h.y FROM held h JOIN origins o ON h.pos > o.origin
          WHERE h.n >= 6),
{_fit('ro', 'train', 'sku, region, origin')}
SELECT sku, region, origin, date, y, forecast_units, forecast_low, forecast_high,
  abs(forecast_units - y) AS abs_error
FROM {_predict('ro', '(SELECT sku, region, CAST(pos AS INTEGER) AS origin, ds AS date, y FROM held WHERE n >= 6 AND pos <= 6)', 'sku, region, origin')}"""

_SEASON = """(SELECT region, category, month, mean_units / nullif(avg(mean_units) OVER (PARTITION BY region, category), 0) AS season_index
  FROM (SELECT region, category, month, avg(units_sold) AS mean_units FROM fact WHERE units_sold IS NOT NULL GROUP BY ALL))"""
_INDEX = f"""coalesce((SELECT max(season_index) FROM {_SEASON} s WHERE s.season_index > 0 AND s.region = t.region
  AND s.category IS NOT DISTINCT FROM t.category AND s.month = month(t.date)), 1)"""

NEW_PRODUCT_FORECAST_SQL = f"""WITH {FACT_CTES},
short AS (SELECT sku, region, arg_max(struct_pack(p := product_name, c := category), date) AS label, max(date) AS last_date
  FROM fact GROUP BY sku, region HAVING count(*) < 6 OR count(units_sold) < 2),
sold AS (SELECT f.sku, f.region, label.c AS category, f.date, greatest(f.units_sold, 0) AS y
  FROM fact f JOIN short USING (sku, region) WHERE f.units_sold IS NOT NULL),
level AS (SELECT sku, region, sum(y) / sum(i) AS level FROM (SELECT *, {_INDEX} AS i FROM sold t) GROUP BY sku, region),
ahead AS (SELECT sku, region, label.p AS product_name, label.c AS category, level,
  CAST(date_trunc('month', last_date) + to_months(CAST(m AS INTEGER)) AS DATE) AS date
  FROM short JOIN level USING (sku, region), range(1, 7) r(m))
SELECT sku, region, product_name, category, date,
  CAST(round_even(round(level * i, 6), 0) AS BIGINT) AS forecast_units FROM (SELECT *, {_INDEX} AS i FROM ahead t)"""

_CATEGORY_TOTALS = "(SELECT label, date, sum(forecast_units) AS total, count(*) AS members FROM fc GROUP BY ALL)"
CATEGORY_FORECAST_RECONCILIATION_SQL = f"""{_BASE},
fc AS MATERIALIZED (SELECT f.*, concat_ws('/', region, f.category) AS label FROM {_FORECAST} f JOIN fc_series s USING (sku, region)
  WHERE date_trunc('month', s.last_date) = (SELECT date_trunc('month', max(date)) FROM fact)),
months AS (SELECT label, date_trunc('month', ds) AS date, sum(y) AS y
  FROM hist JOIN (SELECT DISTINCT sku, region, label FROM fc) USING (sku, region) GROUP BY ALL),
{_fit('cat', 'months', 'label')},
planned AS (SELECT g.*, CAST(coalesce(p.forecast_units, g.total) AS BIGINT) AS group_units
  FROM {_CATEGORY_TOTALS} g LEFT JOIN {_predict('cat', _CATEGORY_TOTALS, 'label')} p USING (label, date)),
weighed AS (SELECT fc.*, group_units, CAST(group_units AS HUGEINT) * CASE WHEN total > 0 THEN forecast_units ELSE 1 END AS product,
  CASE WHEN total > 0 THEN total ELSE members END AS weights FROM fc JOIN planned USING (label, date))
SELECT sku, region, category, date, forecast_units, group_units, CAST(product // weights + CASE WHEN
  row_number() OVER (PARTITION BY label, date ORDER BY product % weights DESC, sku)
  <= group_units - sum(product // weights) OVER (PARTITION BY label, date) THEN 1 ELSE 0 END AS BIGINT) AS reconciled_units
FROM weighed"""
