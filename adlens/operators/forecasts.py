"""What each customer will spend in the coming weeks, learned from how earlier customers went on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions import conform, to_date
from adlens.operators.cohorts import GUEST

HISTORIES = (
    "customer_id string, orders_so_far bigint, revenue_so_far decimal(20,2), first_order date, last_order date, recent_orders bigint, "
    "earlier_orders bigint, earlier_last_order date, orders_since bigint"
)
FORECAST = "customer_id string, orders_so_far bigint, revenue_so_far decimal(20,2), expected_revenue double"
#: Length of the period before the cutoff whose orders are the example for what follows it.
LEARN_DAYS = 45


def order_histories(orders: DataFrame, cutoff="2024-11-01", learn_days: int = LEARN_DAYS) -> DataFrame:
    """One row per customer: orders before ``cutoff``, and the same customer as seen ``learn_days`` earlier.

    ``recent_orders`` covers as many days as there are orders before the earlier date, so both counts compare.
    """
    end = to_date(cutoff)
    then = end - dt.timedelta(days=learn_days)
    known = orders.filter((F.col("customer_id") != GUEST) & (F.col("order_date") < F.lit(end)))
    day = F.col("order_date")
    recent = day >= F.date_add(known.select(F.min("order_date")).scalar(), learn_days)
    out = known.withColumn("recent", recent).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders_so_far"), F.sum("revenue").alias("revenue_so_far"), F.min(day).alias("first_order"), F.max(day).alias("last_order"),
        F.count_if("recent").alias("recent_orders"), F.count_if(day < F.lit(then)).alias("earlier_orders"),
        F.max(F.when(day < F.lit(then), day)).alias("earlier_last_order"), F.count_if(day >= F.lit(then)).alias("orders_since"),
    )
    return conform(out, HISTORIES)


def customer_value_forecast(histories: DataFrame, cutoff="2024-11-01", days: int = 60, learn_days: int = LEARN_DAYS) -> DataFrame:
    """Expected revenue of every customer over the ``days`` that begin with ``cutoff``.

    Customers are classed by how many orders they placed lately and how long ago the last one was.  A class is
    expected to order as often as customers did that were in it ``learn_days`` earlier.  An order counts with the
    average value of all orders, since one customer's few orders say little about the next one's value.
    """
    end = to_date(cutoff)
    then = end - dt.timedelta(days=learn_days)
    first = histories.select(F.min("first_order")).scalar()
    sixth = F.greatest(F.datediff(F.lit(then), first), F.lit(6)) / 6

    def of_class(count: str, last: str, today: dt.date) -> Column:
        return F.struct(F.least(count, F.lit(20)).alias("orders"), F.least(F.floor(F.datediff(F.lit(today), last) / sixth), F.lit(6)).alias("idle"))

    earlier = histories.filter("earlier_orders > 0")
    # Without any earlier customers, all are expected to go on as they did on average.
    pace = F.sum("orders_so_far") * learn_days / F.count(F.lit(1)) / F.greatest(F.datediff(F.lit(end), F.min("first_order")), F.lit(1))
    usual = F.coalesce(earlier.select(F.avg("orders_since")).scalar(), histories.select(pace).scalar())
    rates = earlier.groupBy(of_class("earlier_orders", "earlier_last_order", then).alias("class")).agg(
        F.sum("orders_since").alias("since"), F.count(F.lit(1)).alias("customers")
    )
    value = F.greatest(histories.select(F.sum("revenue_so_far").cast("double") / F.sum("orders_so_far")).scalar(), F.lit(0.0))
    out = histories.withColumn("class", of_class("recent_orders", "last_order", end)).join(rates, "class", "left")
    rate = (F.coalesce("since", F.lit(0)) + usual) / (F.coalesce("customers", F.lit(0)) + 1)
    return conform(out.withColumn("expected_revenue", rate * value * days / learn_days), FORECAST)
