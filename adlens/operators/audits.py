"""Data-quality audits and operational profiles of the marketing feeds.

Every audit aggregates before it joins: per-key summaries (one row per campaign or
customer) meet the detail rows, so the only large shuffles are the first partial
aggregations, and a hot key is combined map-side before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions import as_count_decimal, conform, dec_ratio, in_periods, month_start, norm, to_date
from adlens.sources.loaders import one_per_key
from adlens.sources.schemas import KEYS, MAX_LENGTH, REQUIRED

VIOLATIONS = "table string, column string, rule string, violations bigint"
CONSISTENCY = "source string, campaign_id string, campaign_channel string, row_channel string, rows bigint"
FLAG_AUDIT = (
    "month date, orders bigint, flagged_new bigint, first_orders bigint, "
    "flagged_not_first bigint, first_not_flagged bigint"
)
FUNNEL = (
    "channel string, month date, sessions bigint, product_views bigint, add_to_cart bigint, "
    "checkout_started bigint, conversions bigint, session_revenue decimal(22,2), "
    "view_rate decimal(38,4), cart_rate decimal(38,4), checkout_rate decimal(38,4), "
    "conversion_rate decimal(38,4)"
)
SESSION_RECON = (
    "date date, channel string, session_conversions bigint, session_revenue decimal(22,2), "
    "orders bigint, order_revenue decimal(20,2), conversion_gap bigint, revenue_gap decimal(23,2)"
)
ACQUISITION = "month date, acquisition_channel string, customer_segment string, customers bigint"
WINDOW_MIX = "channel string, attribution_window int, orders bigint, revenue decimal(20,2), share_pct decimal(38,1)"
LATENESS = "source string, lag_days int, rows bigint"


def table_violations(raw: DataFrame, table: str) -> DataFrame:
    """Rule counts of one raw table in a single aggregation pass, unpivoted to rows."""
    key = KEYS[table]
    key_name = ",".join(key)
    counts = [("duplicate_key", key_name, F.count(F.lit(1)) - F.count_distinct(*[F.col(k) for k in key]))]
    counts += [("not_null", c, F.count_if(F.col(c).isNull())) for c in REQUIRED[table]]
    counts += [("max_length", c, F.count_if(F.char_length(c) > n)) for c, n in MAX_LENGTH[table].items()]
    agg = raw.agg(*[expr.alias(f"v{i}") for i, (_, _, expr) in enumerate(counts)])
    rows = F.array(*[
        F.struct(F.lit(table).alias("table"), F.lit(col).alias("column"), F.lit(rule).alias("rule"),
                 F.col(f"v{i}").cast("bigint").alias("violations"))
        for i, (rule, col, _) in enumerate(counts)
    ])
    return agg.select(F.inline(rows))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Raw rows breaking declared keys, required columns and lengths, per table, column and rule."""
    parts = [table_violations(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return conform(out, VIOLATIONS)


def channel_consistency_audit(ads: DataFrame, campaigns: DataFrame, orders: DataFrame) -> DataFrame:
    """Delivery rows and orders whose channel disagrees with their campaign's, or whose campaign is unknown."""
    dim = campaigns.select("campaign_id", F.col("channel").alias("campaign_channel"))

    def audit(rows: DataFrame, source: str) -> DataFrame:
        per_pair = rows.groupBy("campaign_id", "row_channel").agg(F.count(F.lit(1)).alias("rows"))
        checked = per_pair.join(dim, "campaign_id", "left").filter(
            F.col("campaign_channel").isNull() | (F.col("campaign_channel") != F.col("row_channel"))
        )
        return checked.withColumn("source", F.lit(source))

    ad_rows = ads.select("campaign_id", F.col("channel").alias("row_channel"))
    order_rows = orders.filter(
        F.col("attributed_campaign").isNotNull() & F.col("attributed_channel").isNotNull()
    ).select(F.col("attributed_campaign").alias("campaign_id"), F.col("attributed_channel").alias("row_channel"))
    out = audit(ad_rows, "ad_performance").unionByName(audit(order_rows, "orders"))
    return conform(out, CONSISTENCY)


def new_customer_flag_audit(orders: DataFrame, customers_raw: DataFrame) -> DataFrame:
    """Per month, the input new-customer flag against each customer's real first order.

    A first order is the customer's earliest (order_date, order_id), provided the
    customer dimension does not record an earlier first order.  Guest checkouts
    share one id and are left out.

    Every customer has at most one first order, so the first-order counts come from
    one row per customer and the flag counts from a monthly aggregate; no order is
    joined to its customer, so a customer with a large share of the orders is
    combined map-side instead of landing in one task.
    """
    known = orders.filter(F.col("customer_id") != "GUEST")
    monthly = known.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("is_new_customer").alias("flagged_new"),
    )
    first = known.groupBy("customer_id").agg(
        F.min(F.struct("order_date", "order_id", "is_new_customer")).alias("first")
    )
    recorded = customers_raw.dropDuplicates().groupBy("customer_id").agg(
        F.min("first_order_date").alias("recorded_first")
    )
    firsts = (
        first.join(recorded, "customer_id", "left")
        .filter(F.col("recorded_first").isNull() | (F.col("recorded_first") >= F.col("first.order_date")))
        .groupBy(month_start("first.order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("first_orders"),
            F.count_if("first.is_new_customer").alias("first_flagged"),
        )
    )
    j = monthly.join(firsts, "month", "left").withColumns(
        {
            "first_orders": F.coalesce("first_orders", F.lit(0)),
            "first_flagged": F.coalesce("first_flagged", F.lit(0)),
        }
    )
    out = j.withColumns(
        {
            "flagged_not_first": F.col("flagged_new") - F.col("first_flagged"),
            "first_not_flagged": F.col("first_orders") - F.col("first_flagged"),
        }
    )
    return conform(out, FLAG_AUDIT)


def session_funnel_rates(sessions: DataFrame) -> DataFrame:
    """Funnel totals and step rates per channel-month; out-of-order steps may exceed 1."""
    sums = sessions.groupBy("channel", month_start("session_date").alias("month")).agg(
        *[F.sum(c).alias(c) for c in
          ("sessions", "product_views", "add_to_cart", "checkout_started", "conversions", "session_revenue")]
    )

    def rate(n: str, d: str):
        return dec_ratio(as_count_decimal(n), as_count_decimal(d), 4)

    out = sums.withColumns(
        {
            "view_rate": rate("product_views", "sessions"),
            "cart_rate": rate("add_to_cart", "product_views"),
            "checkout_rate": rate("checkout_started", "add_to_cart"),
            "conversion_rate": rate("conversions", "sessions"),
        }
    )
    return conform(out, FUNNEL)


def session_order_reconciliation(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Site-tracked conversions and revenue against attributed orders per channel-day."""
    site = sessions.groupBy(F.col("session_date").alias("date"), "channel").agg(
        F.sum("conversions").alias("session_conversions"), F.sum("session_revenue").alias("session_revenue"),
        F.lit(True).alias("has_site"),
    )
    shop = (
        orders.filter(F.col("attributed_channel").isNotNull())
        .groupBy(F.col("order_date").alias("date"), F.col("attributed_channel").alias("channel"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("order_revenue"), F.lit(True).alias("has_shop"))
    )

    def side(flag: str, col: str, kind: str):
        return F.when(F.col(flag).isNull(), F.lit(0).cast(kind)).otherwise(F.col(col))

    j = site.join(shop, ["date", "channel"], "full").withColumns(
        {
            "session_conversions": side("has_site", "session_conversions", "bigint"),
            "session_revenue": side("has_site", "session_revenue", "decimal(22,2)"),
            "orders": side("has_shop", "orders", "bigint"),
            "order_revenue": side("has_shop", "order_revenue", "decimal(20,2)"),
        }
    )
    out = j.withColumns(
        {
            "conversion_gap": F.col("session_conversions") - F.col("orders"),
            "revenue_gap": F.col("session_revenue") - F.col("order_revenue"),
        }
    )
    return conform(out, SESSION_RECON)


def customer_acquisition_mix(customers_raw: DataFrame) -> DataFrame:
    """Distinct customers acquired per month, acquisition channel and value segment."""
    out = customers_raw.groupBy(
        month_start("first_order_date").alias("month"),
        norm("acquisition_channel").alias("acquisition_channel"),
        norm("customer_segment").alias("customer_segment"),
    ).agg(F.count_distinct("customer_id").alias("customers"))
    return conform(out, ACQUISITION)


def attribution_window_mix(orders: DataFrame, period="2024-10-01") -> DataFrame:
    """Orders and revenue per channel and click window for one month, with the window's share."""
    month = to_date(period).replace(day=1)
    per = (
        orders.filter(in_periods("order_date", [month]) & F.col("attributed_channel").isNotNull())
        .groupBy(F.col("attributed_channel").alias("channel"), "attribution_window")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    )
    channel_orders = F.sum("orders").over(Window.partitionBy("channel"))
    out = per.withColumn(
        "share_pct", dec_ratio(as_count_decimal("orders"), as_count_decimal(channel_orders), 1, times=100)
    )
    return conform(out, WINDOW_MIX)


def late_arrival_profile(ads_raw: DataFrame, orders_raw: DataFrame) -> DataFrame:
    """Rows per day of arrival lag (arrival date minus business date), per source."""
    ads = one_per_key(ads_raw, ["perf_id"], ["perf_id", "date", "loaded_at"])
    orders = one_per_key(orders_raw, ["order_id", "loaded_at"], ["order_id", "order_date", "loaded_at"])

    def profile(df: DataFrame, day: str, source: str) -> DataFrame:
        lag = F.datediff(F.to_date("loaded_at"), F.col(day))
        return df.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("rows")).withColumn(
            "source", F.lit(source)
        )

    out = profile(ads, "date", "ad_performance").unionByName(profile(orders, "order_date", "orders"))
    return conform(out, LATENESS)


def core_raw_tables(read) -> dict[str, DataFrame]:
    """The five warehouse tables as delivered, for :func:`constraint_violations`."""
    return {name: read(name) for name in KEYS}

