"""Reference SQL stating what some queries return, written independently of the DataFrame code.

Each statement is DuckDB SQL over the raw feeds registered as views under their
feed names.  It re-derives the loaded tables from the declared rules and rounds
exactly with integer arithmetic (DuckDB turns decimal division into doubles), so
the test suite can compare it with the Spark result value for value.
"""

from __future__ import annotations


def rnd(num: str, den: str, places: int) -> str:
    """Exact half-away-from-zero ``round(num / den, places)`` for integer expressions, den > 0."""
    scale = 10**places
    return (
        f"(CASE WHEN ({den}) = 0 OR ({den}) IS NULL OR ({num}) IS NULL THEN NULL ELSE "
        f"CAST(sign({num}) * ((2 * {scale} * abs({num}) + ({den})) // (2 * ({den}))) AS DECIMAL(38,0)) "
        f"* CAST(1.0 / {scale} AS DECIMAL(18,{places})) END)"
    )


def cents(col: str) -> str:
    return f"CAST(round({col} * 100) AS HUGEINT)"


LOADED_ORDERS = """
valid_orders AS (
  SELECT * FROM fact_orders
  WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND customer_id IS NOT NULL
    AND revenue IS NOT NULL AND is_new_customer IS NOT NULL
    AND length(order_id) <= 20 AND length(customer_id) <= 20
    AND coalesce(length(attributed_channel), 0) <= 20 AND coalesce(length(attributed_campaign), 0) <= 20
    AND coalesce(length(product_category), 0) <= 30
    AND (attribution_window IS NULL OR attribution_window IN (1, 7, 28))
),
orders AS (
  SELECT order_id, order_date, customer_id, revenue, lower(trim(attributed_channel)) AS attributed_channel,
         attributed_campaign, is_new_customer, product_category, attribution_window, loaded_at
  FROM valid_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
)"""

LOADED_ADS = """
ads AS (
  SELECT perf_id, date, campaign_id, lower(trim(channel)) AS channel, impressions, clicks, spend, reach,
         frequency, platform_conversions, platform_revenue, loaded_at
  FROM fact_ad_performance
  WHERE date IS NOT NULL AND campaign_id IS NOT NULL AND channel IS NOT NULL AND impressions IS NOT NULL
    AND clicks IS NOT NULL AND spend IS NOT NULL AND length(campaign_id) <= 20 AND length(channel) <= 20
  QUALIFY row_number() OVER (PARTITION BY perf_id) = 1
)"""

LOADED_CAMPAIGNS = """
campaigns AS (
  SELECT campaign_id, campaign_name, lower(trim(channel)) AS channel, objective, campaign_type, start_date,
         lower(trim(status)) AS status, updated_at
  FROM dim_campaigns
  WHERE campaign_id IS NOT NULL AND campaign_name IS NOT NULL AND channel IS NOT NULL AND objective IS NOT NULL
    AND campaign_type IS NOT NULL AND start_date IS NOT NULL AND status IS NOT NULL AND updated_at IS NOT NULL
    AND length(campaign_id) <= 20 AND length(campaign_name) <= 100 AND length(channel) <= 20
    AND length(objective) <= 30 AND length(campaign_type) <= 30 AND length(status) <= 10
  QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY updated_at DESC) = 1
)"""

LOADED_EXPOSURES = """
exposures_loaded AS (
  SELECT exposure_id, experiment_id, unit_id, lower(trim(arm)) AS arm, exposed_at, converted, revenue
  FROM exposures
  WHERE lower(trim(arm)) IN ('control', 'variant')
  QUALIFY row_number() OVER (PARTITION BY exposure_id) = 1
)"""

MONTHS = "(DATE '2024-09-01', DATE '2024-10-01')"

load_orders = f"WITH {LOADED_ORDERS} SELECT * FROM orders"

load_ad_performance = f"WITH {LOADED_ADS} SELECT * FROM ads"

load_campaigns = f"WITH {LOADED_CAMPAIGNS} SELECT * FROM campaigns"

CHANNEL_KPIS_BODY = f"""
spend AS (
  SELECT channel, date_trunc('month', date) AS month, sum(spend) AS total_spend FROM ads GROUP BY 1, 2
),
sales AS (
  SELECT attributed_channel AS channel, date_trunc('month', order_date) AS month,
         sum(revenue) AS total_revenue, count(*) AS total_orders
  FROM orders WHERE attributed_channel IS NOT NULL GROUP BY 1, 2
),
kpis AS (
  SELECT s.channel, CAST(s.month AS DATE) AS month, s.total_spend, o.total_revenue, o.total_orders,
         {rnd(cents('o.total_revenue'), cents('s.total_spend'), 2)} AS roas,
         {rnd(cents('s.total_spend'), '100 * o.total_orders', 2)} AS cpa,
         CAST(rank() OVER (PARTITION BY s.month ORDER BY o.total_revenue DESC) AS INTEGER) AS revenue_rank
  FROM spend s JOIN sales o ON s.channel = o.channel AND s.month = o.month
)"""

channel_monthly_kpis = f"""
WITH {LOADED_ORDERS}, {LOADED_ADS}, {CHANNEL_KPIS_BODY}
SELECT * FROM kpis WHERE month IN {MONTHS}"""

channel_period_comparison = f"""
WITH {LOADED_ORDERS}, {LOADED_ADS}, {CHANNEL_KPIS_BODY}
SELECT channel,
  max(total_spend) FILTER (WHERE month = DATE '2024-09-01') AS base_spend,
  max(total_spend) FILTER (WHERE month = DATE '2024-10-01') AS current_spend,
  max(total_revenue) FILTER (WHERE month = DATE '2024-09-01') AS base_revenue,
  max(total_revenue) FILTER (WHERE month = DATE '2024-10-01') AS current_revenue,
  max(roas) FILTER (WHERE month = DATE '2024-09-01') AS base_roas,
  max(roas) FILTER (WHERE month = DATE '2024-10-01') AS current_roas,
  max(cpa) FILTER (WHERE month = DATE '2024-09-01') AS base_cpa,
  max(cpa) FILTER (WHERE month = DATE '2024-10-01') AS current_cpa,
  max(total_revenue) FILTER (WHERE month = DATE '2024-10-01')
    - max(total_revenue) FILTER (WHERE month = DATE '2024-09-01') AS revenue_delta
FROM kpis WHERE month IN {MONTHS} GROUP BY channel"""

cohort_monthly_mix = f"""
WITH {LOADED_ORDERS}, {LOADED_ADS},
spend AS (SELECT channel, date_trunc('month', date) AS month, sum(spend) AS spend FROM ads GROUP BY 1, 2),
mix AS (
  SELECT attributed_channel AS channel, date_trunc('month', order_date) AS month, count(*) AS total_orders,
         count(*) FILTER (WHERE is_new_customer) AS new_orders,
         count(*) FILTER (WHERE NOT is_new_customer) AS returning_orders,
         sum(revenue) AS total_revenue, coalesce(sum(revenue) FILTER (WHERE is_new_customer), 0) AS new_revenue
  FROM orders WHERE attributed_channel IS NOT NULL GROUP BY 1, 2
)
SELECT m.channel, CAST(m.month AS DATE) AS month, s.spend, m.total_orders, m.new_orders, m.returning_orders,
       m.total_revenue, m.new_revenue,
       {rnd('100 * m.new_orders', 'm.total_orders', 1)} AS new_customer_pct,
       {rnd(cents('s.spend'), '100 * m.total_orders', 2)} AS blended_cpa,
       {rnd(cents('s.spend'), '100 * m.new_orders', 2)} AS new_customer_cpa
FROM mix m JOIN spend s ON m.channel = s.channel AND m.month = s.month
WHERE CAST(m.month AS DATE) IN {MONTHS}"""

daily_channel_revenue = f"""
WITH {LOADED_ORDERS}, {LOADED_ADS},
spend AS (SELECT date, channel, sum(spend) AS spend FROM ads GROUP BY 1, 2)
SELECT o.order_date AS date, o.attributed_channel AS channel, sum(o.revenue) AS revenue, count(*) AS orders,
       any_value(s.spend) AS spend
FROM orders o LEFT JOIN spend s ON s.date = o.order_date AND s.channel = o.attributed_channel
GROUP BY 1, 2"""

PANEL_BODY = f"""
panel AS (
  SELECT date, channel, sum(spend) AS spend, sum(impressions) AS impressions, sum(clicks) AS clicks,
         sum(platform_conversions) AS conversions, sum(platform_revenue) AS revenue,
         {rnd('sum(CAST(round(frequency * 100) AS HUGEINT))', '100 * count(frequency)', 2)} AS frequency
  FROM ads GROUP BY 1, 2
)"""

channel_day_metrics = f"""
WITH {LOADED_ADS}, {PANEL_BODY}
SELECT date, channel, spend, impressions, clicks,
       {rnd('clicks', 'impressions', 4)} AS ctr,
       {rnd('conversions', 'clicks', 4)} AS cvr,
       conversions, revenue,
       {rnd(cents('spend'), '100 * conversions', 2)} AS cpa,
       frequency
FROM panel"""

daily_totals = f"""
WITH {LOADED_ADS}, {PANEL_BODY}
SELECT date, sum(revenue) AS total_revenue, sum(spend) AS total_spend FROM panel GROUP BY date"""

experiment_arms = f"""
WITH {LOADED_EXPOSURES},
units AS (
  SELECT experiment_id, arm, unit_id, bool_or(coalesce(converted, false)) AS converted, sum(revenue) AS revenue,
         min(CAST(exposed_at AS DATE)) AS first_day, max(CAST(exposed_at AS DATE)) AS last_day
  FROM exposures_loaded GROUP BY 1, 2, 3
)
SELECT experiment_id,
  count(*) FILTER (WHERE arm = 'control') AS control_n,
  count(*) FILTER (WHERE arm = 'control' AND converted) AS control_conv,
  count(*) FILTER (WHERE arm = 'variant') AS variant_n,
  count(*) FILTER (WHERE arm = 'variant' AND converted) AS variant_conv,
  CAST(sum(revenue) FILTER (WHERE arm = 'control' AND converted) AS DOUBLE)
    / nullif(count(*) FILTER (WHERE arm = 'control' AND converted), 0) AS control_aov,
  CAST(sum(revenue) FILTER (WHERE arm = 'variant' AND converted) AS DOUBLE)
    / nullif(count(*) FILTER (WHERE arm = 'variant' AND converted), 0) AS variant_aov,
  CAST(max(last_day) - min(first_day) + 1 AS INTEGER) AS duration_days
FROM units GROUP BY experiment_id"""

experiment_contamination = f"""
WITH {LOADED_EXPOSURES},
per_unit AS (
  SELECT experiment_id, unit_id, count(DISTINCT arm) > 1 AS crossed FROM exposures_loaded GROUP BY 1, 2
)
SELECT experiment_id, count(*) AS units, count(*) FILTER (WHERE crossed) AS crossed_units,
       CAST({rnd('100 * count(*) FILTER (WHERE crossed)', 'count(*)', 2)} AS DOUBLE) AS crossed_pct
FROM per_unit GROUP BY experiment_id"""

last_click_share = f"""
WITH {LOADED_ORDERS},
per AS (
  SELECT attributed_channel AS channel, sum(revenue) AS revenue, count(*) AS orders
  FROM orders
  WHERE attributed_channel IS NOT NULL AND order_date >= DATE '2024-10-01' AND order_date < DATE '2024-11-01'
  GROUP BY 1
)
SELECT channel, revenue, orders,
       {rnd(cents('revenue') + ' * 100', 'sum(' + cents('revenue') + ') OVER ()', 1)} AS share_pct
FROM per"""

late_arrival_profile = """
WITH ad_rows AS (
  SELECT date, loaded_at FROM fact_ad_performance QUALIFY row_number() OVER (PARTITION BY perf_id) = 1
),
order_rows AS (
  SELECT order_date, loaded_at FROM fact_orders
  QUALIFY row_number() OVER (PARTITION BY order_id, loaded_at) = 1
)
SELECT 'ad_performance' AS source, CAST(CAST(loaded_at AS DATE) - date AS INTEGER) AS lag_days, count(*) AS rows
FROM ad_rows GROUP BY 1, 2
UNION ALL
SELECT 'orders', CAST(CAST(loaded_at AS DATE) - order_date AS INTEGER), count(*) FROM order_rows GROUP BY 1, 2"""

attribution_window_mix = f"""
WITH {LOADED_ORDERS},
per AS (
  SELECT attributed_channel AS channel, attribution_window, count(*) AS orders, sum(revenue) AS revenue
  FROM orders
  WHERE attributed_channel IS NOT NULL AND order_date >= DATE '2024-10-01' AND order_date < DATE '2024-11-01'
  GROUP BY 1, 2
)
SELECT channel, attribution_window, orders, revenue,
       {rnd('100 * orders', 'sum(orders) OVER (PARTITION BY channel)', 1)} AS share_pct
FROM per"""

customer_acquisition_mix = """
SELECT CAST(date_trunc('month', first_order_date) AS DATE) AS month,
       lower(trim(acquisition_channel)) AS acquisition_channel, lower(trim(customer_segment)) AS customer_segment,
       count(DISTINCT customer_id) AS customers
FROM dim_customers GROUP BY 1, 2, 3"""


def statements() -> dict[str, str]:
    """Map each query name to its reference SQL text."""
    names = [
        "load_orders", "load_ad_performance", "load_campaigns", "channel_monthly_kpis", "channel_period_comparison",
        "cohort_monthly_mix", "daily_channel_revenue", "channel_day_metrics", "daily_totals", "experiment_arms",
        "experiment_contamination", "last_click_share", "late_arrival_profile", "attribution_window_mix",
        "customer_acquisition_mix",
    ]
    return {name: globals()[name].strip() for name in names}
