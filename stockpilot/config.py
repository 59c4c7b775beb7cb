"""Policies, feed layouts and default parameters of the planning jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Regions in the order the feeds are merged.
REGIONS = ("Australia", "Europe", "USA")

# Category placeholders that count as "no category" (compared case-sensitively).
BAD_CATEGORY_VALUES = ("TBC", "UNKNOWN", "")

# Inventory risk labels, from most to least urgent, and the unknown label.
RISK_CRITICAL = "Critical - Stockout Risk"
RISK_HIGH = "High - Low Stock"
RISK_MEDIUM = "Medium - Monitor"
RISK_HEALTHY = "Healthy"
RISK_UNKNOWN = "Unknown"

# Colour-circle prefixes used by the alternative fact-table variant.
RISK_PREFIXES = {
    RISK_CRITICAL: "🔴 ",
    RISK_HIGH: "🟠 ",
    RISK_MEDIUM: "🟡 ",
    RISK_HEALTHY: "🟢 ",
}

# Urgency classes of the replenishment plan, in action order.
URGENCY_ORDER = ("OVERDUE", "This Week", "This Month", "Upcoming", "Planned")


@dataclass(frozen=True)
class RiskBands:
    """Upper bounds (exclusive) of the critical, high and medium cover bands, in months."""

    critical: float = 1.0
    high: float = 2.0
    medium: float = 3.0


@dataclass(frozen=True)
class FeedSpec:
    """How one regional workbook maps onto the standard sales schema.

    ``columns`` maps a standard column to the workbook column that feeds it.
    ``date_style`` is ``"iso"`` (yyyy-MM-dd, optionally with a midnight time) or
    ``"day_first"`` (d/M/yyyy).
    """

    table: str
    region: str
    currency: str
    date_style: str
    columns: dict = field(default_factory=dict)
    workbook_columns: tuple = ()


AUSTRALIA = FeedSpec(
    table="feed_australia",
    region="Australia",
    currency="AUD",
    date_style="iso",
    columns={
        "sku": "SKU_Code",
        "product_name": "Product",
        "category": "Category",
        "date": "Month",
        "units_sold": "Units_Sold",
        "local_price": "RRP",
        "local_revenue": "Revenue_AUD",
        "current_inventory": "Stock_on_Hand",
    },
    workbook_columns=("SKU_Code", "Product", "Category", "RRP", "Month", "Units_Sold",
                      "Revenue_AUD", "Stock_on_Hand", "Region"),
)

EUROPE = FeedSpec(
    table="feed_europe",
    region="Europe",
    currency="EUR",
    date_style="day_first",
    columns={
        "sku": "Item_Number",
        "product_name": "Item_Description",
        "category": "Product_Group",
        "date": "Reporting_Period",
        "units_sold": "Qty_Sold",
        "local_price": "Price_EUR",
        "local_revenue": "Net_Sales_EUR",
        "current_inventory": "Inventory_Units",
    },
    workbook_columns=("Item_Number", "Item_Description", "Product_Group", "Price_EUR",
                      "Reporting_Period", "Qty_Sold", "Net_Sales_EUR", "Inventory_Units", "Market"),
)

USA = FeedSpec(
    table="feed_usa",
    region="USA",
    currency="USD",
    date_style="iso",
    columns={
        "sku": "product_id",
        "product_name": "product_description",
        "category": "product_category",
        "date": "period",
        "units_sold": "quantity",
        "local_price": "list_price_usd",
        # The plan uses revenue after discount, never the gross figure.
        "local_revenue": "net_revenue_usd",
        "current_inventory": "on_hand_units",
    },
    workbook_columns=("product_id", "product_description", "product_category", "list_price_usd",
                      "period", "quantity", "gross_revenue_usd", "discount_pct",
                      "net_revenue_usd", "on_hand_units", "territory"),
)

FEEDS = (AUSTRALIA, EUROPE, USA)


@dataclass(frozen=True)
class Policy:
    """Replenishment policy: planning date, cover targets and purchase cost ratio."""

    as_of: dt.date = dt.date(2024, 12, 1)
    target_cover_months: float = 3.0
    safety_stock_months: float = 1.5
    cost_ratio: float = 0.40
    default_lead_time_weeks: int = 12
    default_moq: int = 50
    # Days per month when turning months of cover into a date.
    days_per_month: int = 30
    # Weeks per month when turning a lead time into months of demand.
    weeks_per_month: int = 4
    # Cover reported when there is no positive monthly demand.
    no_demand_cover: float = 99.0
    bands: RiskBands = RiskBands()

    def with_cover(self, target: float, safety: float) -> "Policy":
        return replace(self, target_cover_months=target, safety_stock_months=safety)


DEFAULT_POLICY = Policy()

# Forecast defaults: months ahead, minimum history and the 80% normal quantile.
FORECAST_HORIZON = 6
MIN_HISTORY_ROWS = 6
INTERVAL_Z80 = 1.2816
