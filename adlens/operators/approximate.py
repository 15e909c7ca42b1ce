"""Approximate aggregates for dashboards, where exact distinct counts cost a shuffle per key.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (Greenwald-Khanna
summaries) merge partial sketches map-side, so each group costs a fixed-size
buffer however many rows or distinct values it holds, and a hot group is never
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions import conform, month_start

REACH = "channel string, month date, orders bigint, approx_customers bigint"
QUANTILES = "channel string, month date, n bigint, p50 decimal(10,2), p90 decimal(10,2), p99 decimal(10,2)"
UNITS = "experiment_id string, arm string, date date, exposures bigint, approx_units bigint"

# Relative standard deviation of the distinct-count sketch; 1% keeps every estimate
# well inside a 5% error budget.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_channel_reach(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact orders and approximate distinct customers per attributed channel and month."""
    out = (
        orders.filter(F.col("attributed_channel").isNotNull())
        .groupBy(F.col("attributed_channel").alias("channel"), month_start("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))
    )
    return conform(out, REACH)


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per channel and month."""
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    out = (
        orders.groupBy(F.col("attributed_channel").alias("channel"), month_start("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("channel", "month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )
    return conform(out, QUANTILES)


def approx_experiment_units(exposures: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exposure rows and approximate distinct visitors per experiment, arm and day."""
    out = exposures.groupBy("experiment_id", "arm", F.to_date("exposed_at").alias("date")).agg(
        F.count(F.lit(1)).alias("exposures"), F.approx_count_distinct("unit_id", rsd).alias("approx_units")
    )
    return conform(out, UNITS)
