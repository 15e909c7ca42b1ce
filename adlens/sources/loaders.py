"""Validating loaders: raw feed in, clean warehouse table and quarantine out.

Each loader returns a :class:`Loaded` pair of lazy DataFrames.  ``table`` holds one
row per key; ``quarantine`` holds the raw rows that broke a declared rule, with the
first broken ``rule`` and the ``column`` it concerns.

De-duplication is always one aggregation keyed on the business key, so Spark combines
repeats map-side before the shuffle and a hot key never lands whole in one task.
Latest-version selection uses ``max_by`` per column, which lets column pruning drop
every column a downstream report does not read.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions import column_names, norm
from adlens.sources.schemas import ARMS, ATTRIBUTION_WINDOWS, FEEDS, MAX_LENGTH


class Loaded(NamedTuple):
    table: DataFrame
    quarantine: DataFrame


Check = tuple[str, str, Column]


def not_null_checks(*cols: str) -> list[Check]:
    return [("not_null", c, F.col(c).isNull()) for c in cols]


def max_length_checks(limits: dict[str, int], cols: list[str] | None = None) -> list[Check]:
    return [
        ("max_length", c, F.char_length(F.col(c)) > n)
        for c, n in limits.items()
        if cols is None or c in cols
    ]


def split_invalid(df: DataFrame, checks: list[Check]) -> tuple[DataFrame, DataFrame]:
    """Tag each row with its first failed check; return (valid rows, quarantined rows)."""
    rule = F.coalesce(*[F.when(bad, F.lit(r)) for r, _, bad in checks], F.lit(None).cast("string"))
    column = F.coalesce(*[F.when(bad, F.lit(c)) for _, c, bad in checks], F.lit(None).cast("string"))
    tagged = df.withColumns({"rule": rule, "column": column})
    valid = tagged.filter(F.col("rule").isNull()).drop("rule", "column")
    bad = tagged.filter(F.col("rule").isNotNull())
    return valid, bad


def latest_per_key(df: DataFrame, key: list[str], order: str, columns: list[str], whole: bool = False) -> DataFrame:
    """One row per key: every other column taken from the row with the largest ``order``.

    One keyed aggregate per column lets Spark drop the columns a report does not
    read before the shuffle, which matters more at scale than the sort it plans.
    Each of them carries ``order`` along, though.  With ``whole``, for results whose columns
    are all read, one aggregate takes the whole row and ``order`` is not repeated.
    """
    rest = [c for c in columns if c not in key and c != order]
    if whole:
        latest = df.groupBy(*key).agg(F.max_by(F.struct(*rest), order).alias("latest"), F.max(order).alias(order))
        return latest.select(*[F.col(f"latest.{c}") if c in rest else c for c in columns])
    aggs = [F.max_by(c, order).alias(c) for c in rest]
    return df.groupBy(*key).agg(*aggs, F.max(order).alias(order)).select(*columns)


def one_per_key(df: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Collapse rows the feed promises are copies when their key is equal.

    A keyed aggregate, not a whole-row ``distinct``, so only the columns later read
    are carried through the shuffle.
    """
    aggs = [F.any_value(c).alias(c) for c in columns if c not in key]
    return df.groupBy(*key).agg(*aggs).select(*columns)


def load_campaigns(raw: DataFrame) -> Loaded:
    """Current campaign dimension: the latest valid version of every campaign."""
    cols = column_names(FEEDS["dim_campaigns"])
    checks = not_null_checks(*cols) + max_length_checks(MAX_LENGTH["dim_campaigns"])
    valid, bad = split_invalid(raw, checks)
    table = latest_per_key(valid, ["campaign_id"], "updated_at", cols).withColumns(
        {"channel": norm("channel"), "status": norm("status")}
    )
    return Loaded(table, bad)


def load_ad_performance(raw: DataFrame) -> Loaded:
    """Delivery fact: one row per perf_id, all placements of a campaign-day kept.

    The date is part of the de-duplication key (repeats of a perf_id are exact
    copies), so a date filter on the result is pushed through to the scan.
    """
    cols = column_names(FEEDS["fact_ad_performance"])
    valid, bad = split_invalid(raw, ad_checks())
    table = one_per_key(valid, ["perf_id", "date"], cols).withColumn("channel", norm("channel"))
    return Loaded(table, bad)


def ad_checks() -> list[Check]:
    return not_null_checks("date", "campaign_id", "channel", "impressions", "clicks", "spend") + max_length_checks(
        MAX_LENGTH["fact_ad_performance"]
    )


def order_checks() -> list[Check]:
    window_ok = F.col("attribution_window").isin(*ATTRIBUTION_WINDOWS)
    return (
        not_null_checks("order_id", "order_date", "customer_id", "revenue", "is_new_customer")
        + max_length_checks(MAX_LENGTH["fact_orders"])
        + [("allowed_values", "attribution_window", F.col("attribution_window").isNotNull() & ~window_ok)]
    )


def latest_orders(valid: DataFrame, whole: bool = False) -> DataFrame:
    """Latest valid version of every order, channel normalised; ``whole`` if all columns will be read."""
    cols = column_names(FEEDS["fact_orders"])
    return latest_per_key(valid, ["order_id"], "loaded_at", cols, whole).withColumn(
        "attributed_channel", norm("attributed_channel")
    )


def load_orders(raw: DataFrame) -> Loaded:
    """Order fact: per order_id the valid row with the latest loaded_at."""
    valid, bad = split_invalid(raw, order_checks())
    return Loaded(latest_orders(valid), bad)


def load_customers(raw: DataFrame) -> Loaded:
    """Customer dimension; customers whose rows still conflict after normalising are quarantined."""
    cols = column_names(FEEDS["dim_customers"])
    normalised = raw.withColumns(
        {"acquisition_channel": norm("acquisition_channel"), "customer_segment": norm("customer_segment")}
    )
    valid, bad = split_invalid(normalised, max_length_checks(MAX_LENGTH["dim_customers"]))
    rest = [c for c in cols if c != "customer_id"]
    per_key = valid.groupBy("customer_id").agg(
        F.min(F.struct(*rest)).alias("lo"), F.max(F.struct(*rest)).alias("hi")
    )
    agreed = per_key.filter(F.col("lo").eqNullSafe(F.col("hi")))
    table = agreed.select("customer_id", *[F.col(f"lo.{c}").alias(c) for c in rest])
    conflicting = per_key.filter(~F.col("lo").eqNullSafe(F.col("hi"))).select("customer_id")
    duplicates = (
        valid.join(conflicting, "customer_id", "left_semi")
        .select(*cols)
        .withColumns({"rule": F.lit("duplicate_key"), "column": F.lit("customer_id")})
    )
    return Loaded(table, bad.unionByName(duplicates))


SESSION_KEY = ["session_date", "channel", "campaign_id"]
SESSION_MEASURES = ["sessions", "product_views", "add_to_cart", "checkout_started", "conversions", "session_revenue"]


def load_sessions(raw: DataFrame) -> Loaded:
    """Session fact: distinct source rows of one day, channel and campaign are summed."""
    normalised = raw.withColumn("channel", norm("channel"))
    valid, bad = split_invalid(normalised, max_length_checks(MAX_LENGTH["fact_sessions"]))
    table = (
        valid.dropDuplicates()
        .groupBy(*SESSION_KEY)
        .agg(*[F.sum(c).alias(c) for c in SESSION_MEASURES])
    )
    return Loaded(table, bad)


def load_exposures(raw: DataFrame) -> Loaded:
    """Exposure log with arms normalised to control / variant; one row per exposure_id."""
    cols = column_names(FEEDS["exposures"])
    normalised = raw.withColumn("arm", norm("arm"))
    checks = [
        ("not_null", "arm", F.col("arm").isNull()),
        ("allowed_values", "arm", ~F.col("arm").isin(*ARMS)),
    ]
    valid, bad = split_invalid(normalised, checks)
    return Loaded(one_per_key(valid, ["exposure_id", "experiment_id"], cols), bad)


def load_geo_holdout(raw: DataFrame) -> Loaded:
    """Holdout results, one row per (test_id, geo_id)."""
    cols = column_names(FEEDS["geo_holdout"])
    normalised = raw.withColumn("channel", norm("channel"))
    checks = [
        ("non_negative", "users", F.col("users") < 0),
        ("date_order", "end_date", F.col("end_date") < F.col("start_date")),
    ]
    valid, bad = split_invalid(normalised, checks)
    return Loaded(one_per_key(valid, ["test_id", "geo_id"], cols), bad)


def portfolio_channels(raw: DataFrame) -> DataFrame:
    """Channel curves, one row per portfolio and channel; invalid ones are kept, as the allocator reports them with a status."""
    return one_per_key(raw, ["portfolio_id", "channel"], column_names(FEEDS["portfolio_channels"]))


def agreed_budgets(raw: DataFrame) -> Loaded:
    """The budget of each portfolio, null if it has several; these are quarantined."""
    budgets = raw.dropDuplicates()
    per_portfolio = budgets.groupBy("portfolio_id").agg(F.min("budget").alias("lo"), F.max("budget").alias("hi"))
    agreed = per_portfolio.select("portfolio_id", F.when(F.col("lo") == F.col("hi"), F.col("lo")).alias("budget"))
    conflicting = per_portfolio.filter(F.col("lo") != F.col("hi")).select("portfolio_id")
    rule = {"rule": F.lit("duplicate_key"), "column": F.lit("portfolio_id")}
    return Loaded(agreed, budgets.join(conflicting, "portfolio_id", "left_semi").withColumns(rule))


def load_portfolios(channels_raw: DataFrame, budgets_raw: DataFrame) -> Loaded:
    """Allocation inputs: channel curves joined to the portfolio's single agreed budget."""
    channels, budgets = portfolio_channels(channels_raw), agreed_budgets(budgets_raw)
    return Loaded(channels.join(budgets.table, "portfolio_id", "left").select(*channels.columns, "budget"), budgets.quarantine)


def load_touchpoints(raw: DataFrame) -> DataFrame:
    """Ad contacts, one row per touch_id, with the channel normalised."""
    return one_per_key(raw, ["touch_id"], column_names(FEEDS["touchpoints"])).withColumn("channel", norm("channel"))


def load_geo_days(raw: DataFrame) -> DataFrame:
    """Visitors and revenue, one row per geo and day."""
    return one_per_key(raw, ["geo_id", "date"], column_names(FEEDS["geo_daily_revenue"]))


def load_conversions(raw: DataFrame) -> DataFrame:
    """Purchases of site visitors, one row per conversion_id."""
    return one_per_key(raw, ["conversion_id"], column_names(FEEDS["conversions"]))
