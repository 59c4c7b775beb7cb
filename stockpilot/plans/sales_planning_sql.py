"""DuckDB SQL stating what the cleaning jobs return, written from their definitions.

Each constant is one query over the raw tables registered as views under their
own names (``feed_australia``, ``feed_europe``, ``feed_usa``, ``fx_rates``). The
tests run these with DuckDB and compare the rows with the Spark jobs.
"""

# Unicode white space stripped from both ends of every text cell.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"
_NUMERAL = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_ISO = r"([0-9]{4})-([0-9]{2})-([0-9]{2})( 00:00:00)?"
_DMY = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _num(c: str) -> str:
    t = _strip(c)
    return f"(CASE WHEN regexp_full_match({t}, '{_NUMERAL}') THEN CAST({t} AS DOUBLE) END)"


def _iso(c: str) -> str:
    t = _strip(c)
    return f"(CASE WHEN regexp_full_match({t}, '{_ISO}') THEN TRY_CAST(substr({t}, 1, 10) AS DATE) END)"


def _dmy(c: str) -> str:
    t = _strip(c)
    parts = (f"regexp_extract({t}, '^{_DMY}$', 3) || '-' || lpad(regexp_extract({t}, '^{_DMY}$', 2), 2, '0')"
             f" || '-' || lpad(regexp_extract({t}, '^{_DMY}$', 1), 2, '0')")
    return f"(CASE WHEN regexp_full_match({t}, '{_DMY}') THEN TRY_CAST({parts} AS DATE) END)"


def _std(table, sku, name, cat, date, units, price, revenue, inv, currency, region) -> str:
    return f"""SELECT {_strip(sku)} AS sku, {_strip(name)} AS product_name, {_strip(cat)} AS category,
      {date} AS date, {_num(units)} AS units_sold, {_num(price)} AS local_price,
      {_num(revenue)} AS local_revenue, {_num(inv)} AS current_inventory,
      '{currency}' AS currency, '{region}' AS region, source_file, CAST(source_row AS BIGINT) AS source_row,
      received_at
    FROM {table}"""


STD_AUSTRALIA = _std("feed_australia", "SKU_Code", "Product", "Category", _iso("Month"), "Units_Sold",
                     "RRP", "Revenue_AUD", "Stock_on_Hand", "AUD", "Australia")
STD_EUROPE = _std("feed_europe", "Item_Number", "Item_Description", "Product_Group",
                  _dmy("Reporting_Period"), "Qty_Sold", "Price_EUR", "Net_Sales_EUR",
                  "Inventory_Units", "EUR", "Europe")
STD_USA = _std("feed_usa", "product_id", "product_description", "product_category", _iso("period"),
               "quantity", "list_price_usd", "net_revenue_usd", "on_hand_units", "USD", "USA")

_TITLE = ("array_to_string(list_transform(regexp_extract_all({c}, '(\\p{{L}}+|\\P{{L}}+)'), "
          "lambda x: upper(substr(x, 1, 1)) || lower(substr(x, 2))), '')")

# The fact table and its intermediate steps as common table expressions.
FACT_CTES = f"""
std AS (
  {STD_AUSTRALIA}
  UNION ALL
  {STD_EUROPE}
  UNION ALL
  {STD_USA}
),
aside AS (
  SELECT *, CASE WHEN sku IS NULL OR sku = '' THEN 'missing_sku' ELSE 'missing_date' END AS reason
  FROM std WHERE sku IS NULL OR sku = '' OR date IS NULL
),
placeable AS (SELECT * FROM std WHERE NOT (sku IS NULL OR sku = '' OR date IS NULL)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sku, region, date ORDER BY received_at, source_row) AS rn
  FROM placeable
),
dedup AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
votes AS (
  SELECT sku, category, count(*) AS n FROM dedup
  WHERE category IS NOT NULL AND category NOT IN ('TBC', 'UNKNOWN', '')
  GROUP BY sku, category
),
catmode AS (
  SELECT sku, category AS category_mode, n AS votes, valid_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY n DESC, category) AS r,
           sum(n) OVER (PARTITION BY sku) AS valid_rows
    FROM votes) WHERE r = 1
),
repaired AS (
  SELECT d.*,
    (d.category IS NULL OR d.category IN ('TBC', 'UNKNOWN', '')) AS category_was_bad,
    {_TITLE.format(c="CASE WHEN d.category IS NULL OR d.category IN ('TBC', 'UNKNOWN', '') THEN m.category_mode ELSE d.category END")} AS category_fixed
  FROM dedup d LEFT JOIN catmode m ON d.sku = m.sku
),
u1 AS (
  SELECT *, coalesce(units_sold, median(units_sold) OVER (PARTITION BY sku, region, month(date))) AS u_step1
  FROM repaired
),
u2 AS (
  SELECT *, coalesce(u_step1, median(u_step1) OVER (PARTITION BY sku, region)) AS u_step2,
    coalesce(current_inventory, median(current_inventory) OVER (PARTITION BY sku, region)) AS inv_filled
  FROM u1
),
filled AS (
  SELECT *, CAST(round_even(u_step2, 0) AS BIGINT) AS units_int,
    CASE WHEN units_sold IS NOT NULL THEN 'observed' WHEN u_step1 IS NOT NULL THEN 'same_month'
         WHEN u_step2 IS NOT NULL THEN 'series' ELSE 'none' END AS fill
  FROM u2
),
fx AS (
  SELECT f.*, r.fx_rate_to_usd,
    round_even(f.local_price * r.fx_rate_to_usd * 100, 0) / 100 + 0.0 AS price_usd,
    round_even(f.local_revenue * r.fx_rate_to_usd * 100, 0) / 100 + 0.0 AS revenue_usd
  FROM filled f LEFT JOIN fx_rates r ON f.currency = r.currency
),
metrics AS (
  SELECT *,
    round_even(avg(units_int) OVER (PARTITION BY sku, region ORDER BY date
               ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * 10, 0) / 10 + 0.0 AS rolling_3m_avg,
    lag(units_int, 12) OVER (PARTITION BY sku, region ORDER BY date) AS base12
  FROM fx
),
covered AS (
  SELECT *,
    CASE WHEN base12 <> 0 THEN round_even((CAST(units_int AS DOUBLE) / base12 - 1) * 100 * 10, 0) / 10 + 0.0 END
      AS yoy_growth_pct,
    CASE WHEN rolling_3m_avg <> 0 THEN round_even(inv_filled / rolling_3m_avg * 10, 0) / 10 + 0.0 END
      AS inventory_coverage_months
  FROM metrics
),
enriched AS (
  SELECT *,
    CASE WHEN inventory_coverage_months IS NULL THEN 'Unknown'
         WHEN inventory_coverage_months < 1 THEN 'Critical - Stockout Risk'
         WHEN inventory_coverage_months < 2 THEN 'High - Low Stock'
         WHEN inventory_coverage_months < 3 THEN 'Medium - Monitor'
         ELSE 'Healthy' END AS inventory_risk
  FROM covered
),
fact AS (
  SELECT region, category_fixed AS category, sku, product_name, date,
    CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
    strftime(date, '%b') AS month_name, units_int AS units_sold, rolling_3m_avg, yoy_growth_pct,
    local_price, currency, fx_rate_to_usd, price_usd, local_revenue, revenue_usd,
    inv_filled AS current_inventory, inventory_coverage_months, inventory_risk
  FROM enriched
)
"""


def with_fact(select: str) -> str:
    """A full query: the fact CTEs followed by ``select``."""
    return f"WITH {FACT_CTES} {select}"


_STD_COLS = ("sku, product_name, category, date, units_sold, local_price, local_revenue, "
             "current_inventory, currency, region, source_file, source_row, received_at")

STANDARDISE_AUSTRALIA_SQL = STD_AUSTRALIA
STANDARDISE_EUROPE_SQL = STD_EUROPE
STANDARDISE_USA_SQL = STD_USA
STANDARD_FEED_UNION_SQL = with_fact(f"SELECT {_STD_COLS} FROM std")
ROWS_SET_ASIDE_SQL = with_fact(f"SELECT {_STD_COLS}, reason FROM aside")
FEED_DEDUP_FIRST_SQL = with_fact(f"SELECT {_STD_COLS} FROM dedup")
SKU_CATEGORY_MODE_SQL = with_fact("SELECT sku, category_mode, votes, valid_rows FROM catmode")
CATEGORY_REPAIR_SQL = with_fact(
    "SELECT sku, region, date, category_fixed AS category, category_was_bad FROM repaired")
BAD_CATEGORY_ROWS_SQL = with_fact(
    "SELECT region, category AS raw_category, count(*) AS rows FROM dedup "
    "WHERE category IS NULL OR category IN ('TBC', 'UNKNOWN', '') GROUP BY region, category")
UNITS_IMPUTATION_SQL = with_fact("SELECT sku, region, date, units_int AS units_sold, fill FROM filled")
INVENTORY_IMPUTATION_SQL = with_fact(
    "SELECT sku, region, date, inv_filled AS current_inventory, current_inventory IS NULL AS inventory_filled "
    "FROM u2")
CURRENCY_NORMALISATION_SQL = with_fact(
    "SELECT sku, region, date, currency, fx_rate_to_usd, price_usd, revenue_usd FROM fx")
CURRENCY_COVERAGE_SQL = with_fact(
    "SELECT d.currency, count(*) AS rows, any_value(r.currency) IS NOT NULL AS has_rate, "
    "any_value(r.fx_rate_to_usd) AS fx_rate_to_usd FROM dedup d LEFT JOIN fx_rates r "
    "ON d.currency = r.currency GROUP BY d.currency")
ROLLING_DEMAND_AVERAGE_SQL = with_fact("SELECT sku, region, date, rolling_3m_avg FROM enriched")
YOY_GROWTH_SQL = with_fact("SELECT sku, region, date, yoy_growth_pct FROM enriched")
COVERAGE_AND_RISK_SQL = with_fact(
    "SELECT sku, region, date, inventory_coverage_months, inventory_risk FROM enriched")
SALES_PLANNING_BUILD_SQL = with_fact("SELECT * FROM fact")
SALES_PLANNING_ALT_VARIANT_SQL = with_fact(
    "SELECT * EXCLUDE (fx_rate_to_usd) REPLACE ("
    "CASE inventory_risk WHEN 'Critical - Stockout Risk' THEN '\U0001F534 Critical - Stockout Risk' "
    "WHEN 'High - Low Stock' THEN '\U0001F7E0 High - Low Stock' "
    "WHEN 'Medium - Monitor' THEN '\U0001F7E1 Medium - Monitor' "
    "WHEN 'Healthy' THEN '\U0001F7E2 Healthy' ELSE inventory_risk END AS inventory_risk) FROM fact")
DROPPED_DUPLICATES_SQL = with_fact("""
SELECT p.sku, p.region, p.date, p.source_file, p.source_row, k.source_file AS kept_source_file,
  k.source_row AS kept_source_row,
  CASE WHEN p.source_file = k.source_file AND p.source_row = k.source_row THEN 'reloaded'
       WHEN p.product_name IS NOT DISTINCT FROM k.product_name AND p.category IS NOT DISTINCT FROM k.category
        AND p.units_sold IS NOT DISTINCT FROM k.units_sold AND p.local_price IS NOT DISTINCT FROM k.local_price
        AND p.local_revenue IS NOT DISTINCT FROM k.local_revenue
        AND p.current_inventory IS NOT DISTINCT FROM k.current_inventory THEN 'exact_copy'
       ELSE 'restatement' END AS kind
FROM ranked p JOIN dedup k ON p.sku = k.sku AND p.region = k.region AND p.date = k.date
WHERE p.rn > 1""")

WORKBOOK_ROW_ACCOUNTING_SQL = f"""
SELECT region, source_file, count(*) FILTER (fate = 'received') AS received, count(*) FILTER (fate = 'kept') AS kept,
  count(*) FILTER (fate = 'aside') AS set_aside, count(*) FILTER (fate = 'reloaded') AS reloaded,
  count(*) FILTER (fate = 'exact_copy') AS exact_copies, count(*) FILTER (fate = 'restatement') AS restatements
FROM (SELECT region, source_file, 'received' AS fate FROM ({STANDARD_FEED_UNION_SQL})
  UNION ALL SELECT region, source_file, 'kept' FROM ({FEED_DEDUP_FIRST_SQL})
  UNION ALL SELECT region, source_file, 'aside' FROM ({ROWS_SET_ASIDE_SQL})
  UNION ALL SELECT region, source_file, kind FROM ({DROPPED_DUPLICATES_SQL}))
GROUP BY region, source_file"""


def _unread(table: str, region: str, sku: str, date: str, headers: dict[str, str]) -> str:
    """Cells of one feed that hold text which is no date or number."""
    readers = {"date": date} | {field: _num(header) for field, header in headers.items() if field != "date"}
    return " UNION ".join(
        f"SELECT '{region}' AS region, source_file, source_row, '{field}' AS field, '{header}' AS header, {header} AS cell, "
        f"{_strip(sku)} AS sku FROM {table} WHERE {_strip(header)} <> '' AND {readers[field]} IS NULL"
        for field, header in headers.items())


_UNREAD = " UNION ALL ".join([
    _unread("feed_australia", "Australia", "SKU_Code", _iso("Month"), {
        "date": "Month", "units_sold": "Units_Sold", "local_price": "RRP", "local_revenue": "Revenue_AUD",
        "current_inventory": "Stock_on_Hand"}),
    _unread("feed_europe", "Europe", "Item_Number", _dmy("Reporting_Period"), {
        "date": "Reporting_Period", "units_sold": "Qty_Sold", "local_price": "Price_EUR",
        "local_revenue": "Net_Sales_EUR", "current_inventory": "Inventory_Units"}),
    _unread("feed_usa", "USA", "product_id", _iso("period"), {
        "date": "period", "units_sold": "quantity", "local_price": "list_price_usd",
        "local_revenue": "net_revenue_usd", "current_inventory": "on_hand_units"}),
])
UNREADABLE_CELLS_SQL = with_fact(f"""
, unread AS (SELECT * FROM ({_UNREAD}))
SELECT u.region, u.source_file, u.source_row, u.field, u.header, u.cell, u.sku,
  CASE u.field WHEN 'units_sold' THEN CAST(f.units_int AS DOUBLE) WHEN 'current_inventory' THEN f.inv_filled END AS filled_with
FROM unread u LEFT JOIN filled f ON u.region = f.region AND u.source_file = f.source_file AND u.source_row = f.source_row""")
