"""DuckDB SQL stating what the replenishment jobs return, over the supplied
``inventory_positions``, ``demand_forecasts``, ``lead_times`` and ``moqs``.

The stock projection is written as a recursive month-by-month loop, which
checks the closed form the Spark job uses.
"""

PLAN_CTES = """
pos_d AS (SELECT DISTINCT * FROM inventory_positions),
pos_k AS (
  SELECT * FROM pos_d
  WHERE (sku, region) IN (SELECT sku, region FROM pos_d GROUP BY sku, region HAVING count(*) = 1)
    AND current_inventory IS NOT NULL),
terms AS (
  SELECT p.*, CAST(coalesce(l.lead_time_weeks, 12) AS INTEGER) AS lead_time_weeks,
    CAST(coalesce(l.lead_time_weeks, 12) * 7 AS INTEGER) AS lead_days,
    CAST(coalesce(m.moq, 50) AS INTEGER) AS moq
  FROM pos_k p LEFT JOIN lead_times l ON p.category = l.category LEFT JOIN moqs m ON p.sku = m.sku),
pwf AS (
  SELECT p.sku, p.region, f.date, f.forecast_units, p.current_inventory, p.forecast_monthly_avg
  FROM pos_k p JOIN demand_forecasts f ON p.sku = f.sku AND p.region = f.region),
monthly AS (
  SELECT sku, region, date, CAST(sum(forecast_units) AS BIGINT) AS demand,
    any_value(current_inventory) AS inv, any_value(forecast_monthly_avg) AS avg_fc,
    row_number() OVER (PARTITION BY sku, region ORDER BY date) AS k
  FROM pwf GROUP BY sku, region, date),
proj_rec AS (
  SELECT sku, region, k, date, demand, avg_fc, greatest(0.0, inv - demand) AS stock_end FROM monthly WHERE k = 1
  UNION ALL
  SELECT m.sku, m.region, m.k, m.date, m.demand, m.avg_fc, greatest(0.0, r.stock_end - m.demand)
  FROM proj_rec r JOIN monthly m ON m.sku = r.sku AND m.region = r.region AND m.k = r.k + 1),
proj AS (
  SELECT sku, region, date, demand, stock_end + 0.0 AS stock_end,
    CASE WHEN avg_fc > 0 THEN stock_end / avg_fc ELSE 99.0 END AS cover_after FROM proj_rec),
breach AS (
  SELECT sku, region, min(date) FILTER (WHERE stock_end <= 0) AS projected_stockout,
    min(date) FILTER (WHERE cover_after < 1.5) AS below_safety_date
  FROM proj GROUP BY sku, region),
dec1 AS (
  SELECT t.*, b.projected_stockout, b.below_safety_date,
    coalesce(t.coverage_months, 0.0) AS cover,
    (coalesce(t.coverage_months, 0.0) < 3.0 OR b.below_safety_date IS NOT NULL) AS order_needed
  FROM terms t JOIN breach b ON t.sku = b.sku AND t.region = b.region),
dec2 AS (
  SELECT *,
    CASE WHEN order_needed THEN coalesce(below_safety_date, DATE '2024-12-01')
         ELSE DATE '2024-12-01' + CAST(trunc((cover - 1.5) * 30) AS INTEGER) END AS trig,
    greatest(0.0, forecast_monthly_avg * 3.0
      - greatest(0.0, current_inventory - forecast_monthly_avg * (lead_time_weeks / 4.0))) AS raw_qty
  FROM dec1),
dec3 AS (
  SELECT *, CAST(trig - lead_days AS DATE) AS order_date, trig AS arrival_date,
    CASE WHEN raw_qty > 0 THEN CAST(ceil(raw_qty / moq) * moq AS BIGINT)
         WHEN order_needed THEN CAST(moq AS BIGINT) ELSE CAST(0 AS BIGINT) END AS order_qty
  FROM dec2),
decided AS (
  SELECT *,
    CASE WHEN NOT order_needed THEN 'Planned'
         WHEN order_date - DATE '2024-12-01' < 0 THEN 'OVERDUE'
         WHEN order_date - DATE '2024-12-01' <= 7 THEN 'This Week'
         WHEN order_date - DATE '2024-12-01' <= 30 THEN 'This Month' ELSE 'Upcoming' END AS urgency,
    CAST(printf('%.2f', order_qty * price_usd * CAST(0.4 AS DOUBLE)) AS DOUBLE) + 0.0 AS order_value_usd
  FROM dec3),
plan AS (
  SELECT sku, product_name, region, category, CAST(trunc(current_inventory) AS BIGINT) AS current_stock,
    CAST(printf('%.1f', forecast_monthly_avg) AS DOUBLE) + 0.0 AS monthly_demand,
    CAST(printf('%.1f', cover) AS DOUBLE) + 0.0 AS coverage_months, risk_level, lead_time_weeks, moq,
    1.5 :: DOUBLE AS safety_stock_months, 3.0 :: DOUBLE AS target_cover_months, order_needed, urgency,
    order_date, arrival_date, order_qty, order_value_usd,
    coalesce(strftime(projected_stockout, '%Y-%m-%d'), 'No stockout') AS projected_stockout,
    coalesce(strftime(below_safety_date, '%Y-%m-%d'), 'Never') AS below_safety_date,
    list_position(['OVERDUE', 'This Week', 'This Month', 'Upcoming', 'Planned'], urgency) AS urank
  FROM decided)
"""

_ORDER = "ORDER BY urank, coverage_months, sku, region"
_PLAN = ("sku, product_name, region, category, current_stock, monthly_demand, coverage_months, risk_level, "
         "lead_time_weeks, moq, safety_stock_months, target_cover_months, order_needed, urgency, order_date, "
         "arrival_date, order_qty, order_value_usd, projected_stockout, below_safety_date")


def with_plan(select: str) -> str:
    return f"WITH RECURSIVE {PLAN_CTES} {select}"


SUPPLIER_TERMS_SQL = with_plan("SELECT sku, region, lead_time_weeks, lead_days, moq FROM terms")
POSITIONS_WITH_FORECAST_SQL = with_plan("SELECT * FROM pwf")
STOCK_PROJECTION_SQL = with_plan("SELECT * FROM proj")
BREACH_DATES_SQL = with_plan("SELECT * FROM breach")
ORDER_TIMING_SQL = with_plan(
    "SELECT sku, region, order_needed, order_date, arrival_date, urgency FROM decided")
ORDER_SIZING_SQL = with_plan("SELECT sku, region, order_qty, order_value_usd FROM decided")
REPLENISHMENT_PLAN_SQL = with_plan(f"SELECT {_PLAN} FROM plan {_ORDER}")
PLAN_PRIORITY_ORDER_SQL = with_plan(
    f"SELECT {_PLAN}, row_number() OVER ({_ORDER}) AS rank FROM plan {_ORDER}")
PLAN_EXPORT_SQL = with_plan(
    "SELECT sku, product_name, region, category, current_stock, monthly_demand, coverage_months, risk_level, "
    "lead_time_weeks, moq, urgency, order_date, arrival_date, order_qty, order_value_usd, projected_stockout, "
    f"below_safety_date FROM plan {_ORDER}")
URGENCY_SUMMARY_SQL = with_plan(
    "SELECT urgency, count(*) AS skus, CAST(sum(order_qty) AS BIGINT) AS total_units, "
    "sum(order_value_usd) AS total_value FROM plan GROUP BY urgency, urank ORDER BY urank")
ORDER_TOTALS_SQL = with_plan(
    "SELECT count(*) AS orders, CAST(coalesce(sum(order_qty), 0) AS BIGINT) AS total_units, "
    "coalesce(sum(order_value_usd), 0.0) AS total_value FROM plan WHERE order_needed")
ORDER_VALUE_BY_REGION_CATEGORY_SQL = with_plan(
    "SELECT region, category, count(*) AS orders, CAST(sum(order_qty) AS BIGINT) AS total_units, "
    "coalesce(sum(order_value_usd), 0.0) AS total_value, "
    "coalesce(sum(order_value_usd) FILTER (WHERE urgency = 'OVERDUE'), 0.0) AS overdue_value "
    "FROM plan WHERE order_needed GROUP BY region, category")
REORDER_CALENDAR_SQL = with_plan(
    "SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start, count(*) AS orders, "
    "CAST(sum(order_qty) AS BIGINT) AS total_units, coalesce(sum(order_value_usd), 0.0) AS total_value "
    "FROM plan WHERE order_needed GROUP BY 1")

# Moves one unit at a time: the n-th spare unit of a SKU goes to the n-th needed one.
STOCK_REBALANCING_SQL = with_plan("""
, balance AS (SELECT *, round(current_inventory - forecast_monthly_avg * 3.0, 6) AS b FROM pos_k),
spare AS (
  SELECT sku, region, row_number() OVER (PARTITION BY sku ORDER BY floor(b) DESC, region, i) AS n
  FROM balance, unnest(range(CAST(greatest(0, floor(b)) AS BIGINT))) AS t(i)),
needed AS (
  SELECT sku, region, price_usd, row_number() OVER (PARTITION BY sku ORDER BY ceil(-b) DESC, region, i) AS n
  FROM balance, unnest(range(CAST(greatest(0, ceil(-b)) AS BIGINT))) AS t(i))
SELECT s.sku, s.region AS from_region, d.region AS to_region, count(*) AS units,
  CAST(printf('%.2f', count(*) * any_value(d.price_usd) * CAST(0.4 AS DOUBLE)) AS DOUBLE) AS value_usd
FROM spare s JOIN needed d ON s.sku = d.sku AND s.n = d.n GROUP BY s.sku, s.region, d.region""")

SERVICE_LEVEL_PLAN_SQL = with_plan("""
, uncertain AS (
  SELECT sku, region, avg(((forecast_high - forecast_low) / 2.5632) ** 2) AS variance
  FROM demand_forecasts GROUP BY sku, region),
units AS (
  SELECT d.*, 1.6449 * sqrt(variance * lead_time_weeks / 4) AS safety_units
  FROM decided d JOIN uncertain u ON d.sku = u.sku AND d.region = u.region),
months AS (
  SELECT *, CASE WHEN forecast_monthly_avg > 0 THEN safety_units / forecast_monthly_avg ELSE 0 END AS safety_months FROM units),
below AS (
  SELECT m.sku, m.region, min(p.date) FILTER (p.cover_after < m.safety_months) AS below_own
  FROM months m JOIN proj p ON m.sku = p.sku AND m.region = p.region GROUP BY m.sku, m.region),
timed AS (
  SELECT m.*, cover < 3.0 OR below_own IS NOT NULL AS own_needed,
    CAST(CASE WHEN cover < 3.0 OR below_own IS NOT NULL THEN coalesce(below_own, DATE '2024-12-01')
         ELSE DATE '2024-12-01' + CAST(trunc((cover - safety_months) * 30) AS INTEGER) END - lead_days AS DATE) AS own_date,
    CASE WHEN raw_qty > 0 THEN CAST(ceil(raw_qty / moq) * moq AS BIGINT)
         WHEN cover < 3.0 OR below_own IS NOT NULL THEN CAST(moq AS BIGINT) ELSE 0 END AS own_qty
  FROM months m JOIN below b ON m.sku = b.sku AND m.region = b.region)
SELECT sku, region, safety_units, safety_months, own_needed AS order_needed,
  CASE WHEN NOT own_needed THEN 'Planned' WHEN own_date < DATE '2024-12-01' THEN 'OVERDUE'
       WHEN own_date <= DATE '2024-12-08' THEN 'This Week' WHEN own_date <= DATE '2024-12-31' THEN 'This Month'
       ELSE 'Upcoming' END AS urgency,
  urgency AS fixed_urgency, own_date AS order_date, own_qty AS order_qty,
  CAST(printf('%.2f', own_qty * price_usd * CAST(0.4 AS DOUBLE)) AS DOUBLE) AS order_value_usd
FROM timed""")
