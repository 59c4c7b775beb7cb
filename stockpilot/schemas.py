"""Column lists of the standard frames, in published order."""

STANDARD_COLUMNS = (
    "sku", "product_name", "category", "date", "units_sold", "local_price", "local_revenue",
    "current_inventory", "currency", "region", "source_file", "source_row", "received_at",
)

FACT_COLUMNS = (
    "region", "category", "sku", "product_name", "date", "year", "month", "month_name",
    "units_sold", "rolling_3m_avg", "yoy_growth_pct", "local_price", "currency",
    "fx_rate_to_usd", "price_usd", "local_revenue", "revenue_usd", "current_inventory",
    "inventory_coverage_months", "inventory_risk",
)

# The second published variant drops the rate column.
FACT_COLUMNS_ALT = tuple(c for c in FACT_COLUMNS if c != "fx_rate_to_usd")

POSITION_COLUMNS = (
    "sku", "region", "product_name", "category", "price_usd", "current_inventory",
    "forecast_monthly_avg", "coverage_months", "risk_level",
)

FORECAST_COLUMNS = (
    "sku", "region", "product_name", "category", "date", "forecast_units", "forecast_low",
    "forecast_high",
)

ACTUAL_COLUMNS = ("sku", "region", "product_name", "category", "date", "actual_units")

PLAN_COLUMNS = (
    "sku", "product_name", "region", "category", "current_stock", "monthly_demand",
    "coverage_months", "risk_level", "lead_time_weeks", "moq", "safety_stock_months",
    "target_cover_months", "order_needed", "urgency", "order_date", "arrival_date", "order_qty",
    "order_value_usd", "projected_stockout", "below_safety_date",
)

PLAN_EXPORT_COLUMNS = tuple(
    c for c in PLAN_COLUMNS if c not in ("safety_stock_months", "target_cover_months", "order_needed")
)

SNAPSHOT_COLUMNS = (
    "region", "category", "sku", "product_name", "current_inventory", "avg_monthly_demand",
    "coverage_months", "inventory_risk",
)
