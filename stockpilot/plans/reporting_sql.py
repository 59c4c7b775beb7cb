"""DuckDB SQL stating what the reporting jobs return, over the raw tables."""

from .sales_planning_sql import FACT_CTES, with_fact

_LATEST = "(SELECT * FROM fact WHERE date = (SELECT max(date) FROM fact))"

MONTHLY_SUMMARY_SQL = with_fact("""
SELECT region, category, sku, product_name, year, month, month_name,
  CAST(sum(units_sold) AS BIGINT) AS total_units,
  CAST(round(sum(CAST(revenue_usd AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_revenue_usd,
  CAST(round(sum(CAST(rolling_3m_avg AS DECIMAL(38,10))) / count(rolling_3m_avg), 1) AS DOUBLE) AS avg_3m_demand,
  CAST(round(sum(CAST(inventory_coverage_months AS DECIMAL(38,10))) / count(inventory_coverage_months), 1) AS DOUBLE)
    AS avg_coverage_months,
  max(inventory_risk) AS inventory_risk, max(current_inventory) AS current_inventory
FROM fact GROUP BY ALL""")

MONTHLY_SUMMARY_UNROUNDED_SQL = f"""WITH {FACT_CTES},
alt AS (
  SELECT * REPLACE (CASE inventory_risk WHEN 'Critical - Stockout Risk' THEN '\U0001F534 Critical - Stockout Risk'
    WHEN 'High - Low Stock' THEN '\U0001F7E0 High - Low Stock' WHEN 'Medium - Monitor' THEN '\U0001F7E1 Medium - Monitor'
    WHEN 'Healthy' THEN '\U0001F7E2 Healthy' ELSE inventory_risk END AS inventory_risk) FROM fact)
SELECT region, category, sku, product_name, year, month, month_name,
  CAST(sum(units_sold) AS BIGINT) AS total_units, sum(revenue_usd) AS total_revenue_usd,
  avg(rolling_3m_avg) AS avg_3m_demand, avg(inventory_coverage_months) AS avg_coverage_months,
  max(inventory_risk) AS inventory_risk, max(current_inventory) AS current_inventory
FROM alt GROUP BY ALL"""

REGIONAL_PERFORMANCE_SQL = with_fact("""
SELECT region, category, year, CAST(sum(units_sold) AS BIGINT) AS total_units,
  CAST(round(sum(CAST(revenue_usd AS DECIMAL(38,10))), 0) AS DOUBLE) AS total_revenue_usd,
  count(DISTINCT sku) AS active_skus
FROM fact GROUP BY region, category, year ORDER BY region NULLS FIRST, category NULLS FIRST, year""")

LATEST_PERIOD_ROWS_SQL = with_fact(f"SELECT * FROM {_LATEST}")

_SNAPSHOT = f"""SELECT region, category, sku, product_name, current_inventory,
  CAST(round(CAST(rolling_3m_avg AS DECIMAL(38,10)), 1) AS DOUBLE) AS avg_monthly_demand,
  CAST(round(CAST(inventory_coverage_months AS DECIMAL(38,10)), 1) AS DOUBLE) AS coverage_months,
  inventory_risk FROM {_LATEST}"""

INVENTORY_RISK_SNAPSHOT_SQL = with_fact(_SNAPSHOT + " ORDER BY coverage_months NULLS LAST, sku, region")
MOST_AT_RISK_SQL = with_fact(_SNAPSHOT + " ORDER BY coverage_months NULLS LAST, sku, region LIMIT 10")

TOP_SKUS_BY_REVENUE_SQL = with_fact("""
SELECT sku, product_name, CAST(round(sum(CAST(revenue_usd AS DECIMAL(38,10))), 0) AS DOUBLE) AS revenue_usd
FROM fact GROUP BY sku, product_name ORDER BY revenue_usd DESC NULLS LAST, sku, product_name LIMIT 5""")

RISK_COUNTS_SQL = with_fact(
    f"SELECT inventory_risk, count(*) AS sku_regions FROM {_LATEST} GROUP BY 1 ORDER BY 1")

RISK_DISTRIBUTION_SQL = with_fact(f"""
SELECT inventory_risk, count(*) AS sku_regions,
  100.0 * count(*) / (SELECT count(*) FROM {_LATEST}) AS share_pct
FROM {_LATEST} GROUP BY 1 ORDER BY 2 DESC, 1""")

ROWS_BY_REGION_SQL = with_fact("SELECT region, count(*) AS rows FROM fact GROUP BY region")

TABLE_PROFILE_SQL = with_fact(
    "SELECT count(*) AS rows, count(DISTINCT sku) AS skus, min(date) AS first_date, max(date) AS last_date "
    "FROM fact")

AUDIT_TOTALS_SQL = with_fact("""
SELECT min(date) AS first_date, max(date) AS last_date,
  array_to_string(list_sort(list_distinct(list(region))), '|') AS regions,
  count(DISTINCT sku) AS skus,
  array_to_string(list_sort(list_distinct(list(category))), '|') AS categories,
  count(*) AS rows, CAST(sum(units_sold) AS BIGINT) AS total_units,
  CAST(round(sum(CAST(revenue_usd AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_revenue_usd
FROM fact""")

AUDIT_QUALITY_SQL = with_fact("""
SELECT (SELECT count(*) FROM std) AS rows_in,
  (SELECT count(*) FROM aside) AS rows_set_aside,
  (SELECT count(*) FROM placeable) - (SELECT count(*) FROM dedup) AS duplicates_removed,
  (SELECT count(*) FROM dedup WHERE units_sold IS NULL) AS missing_units_before,
  (SELECT count(*) FROM fact WHERE units_sold IS NULL) AS missing_units_after,
  (SELECT count(*) FROM repaired WHERE category_was_bad) AS categories_fixed,
  (SELECT count(*) FROM fact WHERE category IS NULL) AS bad_categories_after,
  (SELECT count(*) FROM dedup WHERE current_inventory IS NULL) AS missing_inventory_before,
  (SELECT count(DISTINCT currency) FROM fact) AS currencies""")

FEED_PROFILE_SQL = """
SELECT 'feed_australia' AS feed, count(*) AS row_count,
  'source_file,source_row,received_at,SKU_Code,Product,Category,RRP,Month,Units_Sold,Revenue_AUD,Stock_on_Hand,Region'
  AS columns FROM feed_australia
UNION ALL
SELECT 'feed_europe', count(*),
  'source_file,source_row,received_at,Item_Number,Item_Description,Product_Group,Price_EUR,Reporting_Period,'
  || 'Qty_Sold,Net_Sales_EUR,Inventory_Units,Market' FROM feed_europe
UNION ALL
SELECT 'feed_usa', count(*),
  'source_file,source_row,received_at,product_id,product_description,product_category,list_price_usd,period,'
  || 'quantity,gross_revenue_usd,discount_pct,net_revenue_usd,on_hand_units,territory' FROM feed_usa"""

LATE_ARRIVALS_SQL = with_fact("""
SELECT region, months_late, count(*) AS rows, count(DISTINCT (sku, date)) AS distinct_keys FROM (
  SELECT region, sku, date,
    CAST((year(CAST(timezone('UTC', received_at) AS DATE)) * 12 + month(CAST(timezone('UTC', received_at) AS DATE)))
      - (year(date) * 12 + month(date)) - 1 AS INTEGER) AS months_late
  FROM placeable) WHERE months_late > 0 GROUP BY region, months_late""")

SERIES_CATALOG_SQL = with_fact("SELECT DISTINCT sku, region, product_name, category FROM fact")

SERIES_NAME_CONFLICTS_SQL = with_fact("""
SELECT sku, region, count(DISTINCT product_name) AS n_names, count(DISTINCT category) AS n_categories,
  array_to_string(list_sort(list_distinct(list(product_name))), '|') AS names
FROM fact GROUP BY sku, region
HAVING count(DISTINCT product_name) > 1 OR count(DISTINCT category) > 1""")

SERIES_GAP_REPORT_SQL = with_fact("""
SELECT * FROM (
  SELECT sku, region, count(*) AS n_rows,
    CAST(date_trunc('month', min(date)) AS DATE) AS first_month,
    CAST(date_trunc('month', max(date)) AS DATE) AS last_month,
    CAST(date_diff('month', date_trunc('month', min(date)), date_trunc('month', max(date))) + 1
      - count(DISTINCT date_trunc('month', date)) AS BIGINT) AS missing_months,
    count(*) - count(DISTINCT date_trunc('month', date)) AS extra_rows
  FROM fact GROUP BY sku, region) WHERE missing_months > 0 OR extra_rows > 0""")

STALE_SERIES_SQL = with_fact("""
SELECT sku, region, last_date,
  CAST((year(l) * 12 + month(l)) - (year(last_date) * 12 + month(last_date)) AS INTEGER) AS months_behind
FROM (SELECT sku, region, max(date) AS last_date, (SELECT max(date) FROM fact) AS l FROM fact GROUP BY sku, region)
WHERE last_date < l""")

SEASONALITY_PROFILE_SQL = with_fact("""
SELECT region, category, month, mean_units,
  CASE WHEN avg(mean_units) OVER (PARTITION BY region, category) <> 0
       THEN mean_units / avg(mean_units) OVER (PARTITION BY region, category) END AS season_index
FROM (SELECT region, category, month, avg(units_sold) AS mean_units FROM fact
      WHERE units_sold IS NOT NULL GROUP BY region, category, month)""")

REGION_SLICE_SQL = with_fact("SELECT * FROM fact WHERE region = 'Europe' ORDER BY sku, date")

APPROX_TOP_SKUS_BY_UNITS_SQL = with_fact(
    "SELECT sku, CAST(sum(units_sold) AS BIGINT) AS est_units FROM fact GROUP BY sku "
    "ORDER BY est_units DESC NULLS LAST, sku LIMIT 20")

SKU_SEGMENTATION_SQL = with_fact("""
SELECT sku, CAST(revenue AS DOUBLE) AS revenue_usd, share_before,
  CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS abc,
  variation, CASE WHEN variation <= 0.5 THEN 'X' WHEN variation <= 1 THEN 'Y' ELSE 'Z' END AS xyz
FROM (SELECT sku, revenue, CASE WHEN sum(revenue) OVER () > 0 THEN CAST(coalesce(sum(revenue) OVER (
        ORDER BY revenue DESC, sku ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DOUBLE)
        / CAST(sum(revenue) OVER () AS DOUBLE) END AS share_before
      FROM (SELECT sku, greatest(coalesce(sum(CAST(revenue_usd AS DECIMAL(28,2))), 0), 0) AS revenue FROM fact GROUP BY sku))
JOIN (SELECT sku, CASE WHEN count(*) > 1 AND avg(units) > 0 THEN round(stddev_samp(units) / avg(units), 6) END AS variation
      FROM (SELECT sku, coalesce(sum(units_sold), 0) AS units FROM fact GROUP BY sku, year, month) GROUP BY sku) USING (sku)""")
