"""Last-click against holdout-based incrementality attribution.

Shares need a grand total; it is taken with an empty-partition window over rows
that are already aggregated to channel grain, so the single task it runs in holds
one row per channel, never raw orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions import conform, dec_ratio, in_periods, pct_change, to_date

LAST_CLICK = "channel string, revenue decimal(20,2), orders bigint, share_pct decimal(38,1)"
INCREMENTALITY = (
    "test_id string, channel string, exposed_users bigint, holdout_users bigint, "
    "exposed_rpu double, holdout_rpu double, lift_per_user double, incremental_revenue double, "
    "spend double, iroas double"
)
BALANCE = (
    "test_id string, channel string, exposed_geos bigint, holdout_geos bigint, exposed_users bigint, "
    "holdout_users bigint, exposed_rpu double, holdout_rpu double, gap_pct double, standardised_gap double"
)
COMPARISON = (
    "channel string, last_click_share_pct double, incremental_share_pct double, gap_pp double, "
    "iroas double, under_credited boolean"
)


def last_click_share(orders: DataFrame, period="2024-10-01") -> DataFrame:
    """Each attributed channel's share of the month's attributed revenue."""
    month = to_date(period).replace(day=1)
    per_channel = (
        orders.filter(in_periods("order_date", [month]) & F.col("attributed_channel").isNotNull())
        .groupBy(F.col("attributed_channel").alias("channel"))
        .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    )
    total = F.sum("revenue").over(Window.partitionBy())
    out = per_channel.withColumn("share_pct", dec_ratio("revenue", total, 1, times=100))
    return conform(out, LAST_CLICK)


def holdout_incrementality(holdout: DataFrame) -> DataFrame:
    """Incremental revenue and iROAS of each geo test: exposed against held-out revenue per user."""
    geos = holdout.filter(F.col("revenue").isNotNull())
    exposed, held = ~F.col("is_holdout"), F.col("is_holdout")
    per_test = geos.groupBy("test_id").agg(
        F.min("channel").alias("channel"),
        F.sum(F.when(exposed, F.col("users")).otherwise(0)).alias("exposed_users"),
        F.sum(F.when(held, F.col("users")).otherwise(0)).alias("holdout_users"),
        F.sum(F.when(exposed, F.col("revenue"))).cast("double").alias("exposed_revenue"),
        F.sum(F.when(held, F.col("revenue"))).cast("double").alias("holdout_revenue"),
        F.sum(F.when(exposed, F.col("spend"))).cast("double").alias("spend"),
    )
    return conform(with_returns(per_test), INCREMENTALITY)


def with_returns(sums: DataFrame) -> DataFrame:
    """Add lift, incremental revenue and iROAS to rows that hold the users and revenue of both sides, and the spend."""
    out = sums.withColumns(
        {
            "exposed_rpu": F.try_divide("exposed_revenue", F.col("exposed_users").cast("double")),
            "holdout_rpu": F.try_divide("holdout_revenue", F.col("holdout_users").cast("double")),
        }
    ).withColumn("lift_per_user", F.col("exposed_rpu") - F.col("holdout_rpu"))
    return out.withColumn("incremental_revenue", F.col("lift_per_user") * F.col("exposed_users")).withColumn(
        "iroas", F.try_divide("incremental_revenue", "spend")
    )


def pre_period_geos(holdout: DataFrame, geo_days: DataFrame) -> DataFrame:
    """Users and revenue of every geo of every test over the days before the test; null for a geo without such days.

    Days without revenue or with a negative number of users are left out.  ``test_users`` and ``test_revenue``
    are the geo's figures in the test itself.
    """
    days = geo_days.filter(F.col("revenue").isNotNull() & (F.col("users") >= 0)).select("geo_id", "date", F.col("users").alias("day_users"), F.col("revenue").alias("day_revenue"))
    before = (holdout["geo_id"] == days["geo_id"]) & (days["date"] < holdout["start_date"])
    return (
        holdout.join(days, before, "left")
        .groupBy("test_id", "channel", holdout["geo_id"], "is_holdout")
        .agg(
            F.sum("day_users").alias("users"), F.sum("day_revenue").cast("double").alias("revenue"),
            F.any_value(holdout["users"]).alias("test_users"), F.any_value(holdout["revenue"]).cast("double").alias("test_revenue"),
        )
    )


def holdout_pre_period_balance(holdout: DataFrame, geo_days: DataFrame) -> DataFrame:
    """Revenue per user of exposed against held-out geos before each test began.

    A gap from before the test would later pass for the channel's effect.  ``standardised_gap`` sets the gap
    between the geos' means against how much geos differ anyway.
    """
    geos = pre_period_geos(holdout, geo_days).withColumn("rpu", F.when(F.col("users") > 0, F.col("revenue") / F.col("users")))
    sides = []
    for side, inside in (("exposed", ~F.col("is_holdout")), ("holdout", F.col("is_holdout"))):
        of = lambda c: F.when(inside & F.col("rpu").isNotNull(), F.col(c))
        sides += [
            F.count(of("rpu")).alias(f"{side}_geos"), F.coalesce(F.sum(of("users")), F.lit(0)).alias(f"{side}_users"),
            F.sum(of("revenue")).alias(f"{side}_revenue"), F.avg(of("rpu")).alias(f"{side}_mean"), F.var_samp(of("rpu")).alias(f"{side}_var"),
        ]
    per = geos.groupBy("test_id", "channel").agg(*sides)
    per = per.withColumns({f"{s}_rpu": F.try_divide(f"{s}_revenue", F.col(f"{s}_users").cast("double")) for s in ("exposed", "holdout")})
    spread = F.when((F.col("exposed_geos") > 1) & (F.col("holdout_geos") > 1), F.sqrt((F.col("exposed_var") + F.col("holdout_var")) / 2))
    out = per.withColumns({"gap_pct": pct_change("exposed_rpu", "holdout_rpu"), "standardised_gap": F.try_divide(F.col("exposed_mean") - F.col("holdout_mean"), spread)})
    return conform(out, BALANCE)


def channel_incrementality(incrementality: DataFrame) -> DataFrame:
    """Incremental revenue, exposed spend and iROAS summed over each channel's tests."""
    return incrementality.groupBy("channel").agg(
        F.sum("incremental_revenue").alias("incremental"), F.sum("spend").alias("spend")
    ).withColumn("iroas", F.try_divide("incremental", "spend"))


def attribution_comparison(shares: DataFrame, incrementality: DataFrame) -> DataFrame:
    """Last-click share against incremental share per channel; positive gap = under-credited."""
    inc = channel_incrementality(incrementality)
    total = F.sum("incremental").over(Window.partitionBy())
    inc = inc.withColumn(
        "incremental_share_pct", F.round(F.try_divide(F.col("incremental") * 100.0, total), 1)
    ).select("channel", "incremental_share_pct", "iroas")
    lc = shares.select("channel", F.col("share_pct").cast("double").alias("last_click_share_pct"))
    out = lc.join(inc, "channel", "full").withColumn(
        "gap_pp", F.round(F.col("incremental_share_pct") - F.col("last_click_share_pct"), 1)
    ).withColumn("under_credited", F.col("gap_pp") > 0)
    return conform(out, COMPARISON)
