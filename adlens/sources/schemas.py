"""Declared schemas of the raw marketing feeds and their warehouse limits.

The feeds are read with these schemas rather than inferred ones, so a changed file
type fails at the scan instead of silently changing results downstream.
"""

from __future__ import annotations

FEEDS: dict[str, str] = {
    "dim_campaigns": (
        "campaign_id string, campaign_name string, channel string, objective string, "
        "campaign_type string, start_date date, status string, updated_at timestamp_ntz"
    ),
    "fact_ad_performance": (
        "perf_id bigint, date date, campaign_id string, channel string, impressions int, "
        "clicks int, spend decimal(10,2), reach int, frequency decimal(4,2), "
        "platform_conversions int, platform_revenue decimal(12,2), loaded_at timestamp_ntz"
    ),
    "fact_orders": (
        "order_id string, order_date date, customer_id string, revenue decimal(10,2), "
        "attributed_channel string, attributed_campaign string, is_new_customer boolean, "
        "product_category string, attribution_window int, loaded_at timestamp_ntz"
    ),
    "dim_customers": (
        "customer_id string, first_order_date date, acquisition_channel string, "
        "city string, customer_segment string"
    ),
    "fact_sessions": (
        "session_date date, channel string, campaign_id string, sessions int, "
        "product_views int, add_to_cart int, checkout_started int, conversions int, "
        "session_revenue decimal(12,2)"
    ),
    "exposures": (
        "exposure_id bigint, experiment_id string, unit_id bigint, arm string, "
        "exposed_at timestamp_ntz, converted boolean, revenue decimal(10,2)"
    ),
    "geo_holdout": (
        "test_id string, channel string, geo_id string, is_holdout boolean, users bigint, "
        "revenue decimal(14,2), spend decimal(12,2), start_date date, end_date date"
    ),
    "portfolio_channels": (
        "portfolio_id string, channel string, iroas double, scale double, "
        "min_spend double, max_spend double, current_spend double"
    ),
    "portfolio_budgets": "portfolio_id string, budget double",
    "touchpoints": "touch_id bigint, journey_id bigint, touched_at timestamp_ntz, channel string, order_id string",
    "geo_daily_revenue": "geo_id string, date date, users bigint, revenue decimal(14,2)",
    "conversions": "conversion_id bigint, unit_id bigint, converted_at timestamp_ntz, revenue decimal(10,2)",
}

# Warehouse keys of the five core tables.
KEYS: dict[str, list[str]] = {
    "dim_campaigns": ["campaign_id"],
    "fact_ad_performance": ["perf_id"],
    "fact_orders": ["order_id"],
    "dim_customers": ["customer_id"],
    "fact_sessions": ["session_date", "channel", "campaign_id"],
}

# Columns the warehouse declares NOT NULL.
REQUIRED: dict[str, list[str]] = {
    "dim_campaigns": [
        "campaign_id", "campaign_name", "channel", "objective", "campaign_type", "start_date", "status",
    ],
    "fact_ad_performance": ["date", "campaign_id", "channel", "impressions", "clicks", "spend"],
    "fact_orders": ["order_id", "order_date", "customer_id", "revenue", "is_new_customer"],
    "dim_customers": ["customer_id"],
    "fact_sessions": ["session_date", "channel", "campaign_id", "sessions"],
}

# Declared VARCHAR lengths, in characters.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "dim_campaigns": {
        "campaign_id": 20, "campaign_name": 100, "channel": 20,
        "objective": 30, "campaign_type": 30, "status": 10,
    },
    "fact_ad_performance": {"campaign_id": 20, "channel": 20},
    "fact_orders": {
        "order_id": 20, "customer_id": 20, "attributed_channel": 20,
        "attributed_campaign": 20, "product_category": 30,
    },
    "dim_customers": {"customer_id": 20, "acquisition_channel": 20, "customer_segment": 20, "city": 30},
    "fact_sessions": {"channel": 20, "campaign_id": 20},
}

# Attribution click windows the order feed may carry, in days.
ATTRIBUTION_WINDOWS = (1, 7, 28)

# Experiment arm labels after normalisation.
ARMS = ("control", "variant")
