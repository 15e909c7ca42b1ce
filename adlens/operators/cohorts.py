"""What customers bring in after their first order, and when that repays what they cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions import conform, dec_ratio, month_start

GUEST = "GUEST"
PAYBACK = (
    "cohort_month date, channel string, months_since int, customers bigint, active_customers bigint, revenue decimal(20,2), "
    "cumulative_revenue decimal(20,2), acquisition_spend decimal(20,2), payback_ratio decimal(38,2)"
)


def customer_payback(orders: DataFrame, customers: DataFrame, ads: DataFrame) -> DataFrame:
    """New customers by month and acquisition channel: who returns, what they spend, and whether it covers the ads.

    Orders shrink to one row per customer and month before anything is joined.  Guests are left out, as they are
    not one customer, and so are cohorts from before the first month of orders.
    """
    known = orders.filter(F.col("customer_id") != GUEST)
    months = known.groupBy("customer_id", month_start("order_date").alias("month")).agg(F.sum("revenue").alias("revenue"), F.min("order_date").alias("first"))
    customer = Window.partitionBy("customer_id")
    months = months.withColumn("first", F.min("first").over(customer)).withColumn("is_first", F.col("month") == month_start("first"))
    months = months.join(customers.select("customer_id", "first_order_date", F.col("acquisition_channel").alias("channel")), "customer_id", "left")
    months = months.withColumn("cohort_month", month_start(F.least("first", "first_order_date")))
    months = months.filter(F.col("cohort_month") >= F.trunc(known.select(F.min("order_date")).scalar(), "month"))
    since = F.months_between("month", "cohort_month").cast("int")
    per = months.groupBy("cohort_month", "channel", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.count_if("is_first").alias("joined"), F.sum("revenue").alias("revenue")
    )
    cohort = Window.partitionBy("cohort_month", "channel")
    so_far = cohort.orderBy("months_since").rowsBetween(Window.unboundedPreceding, 0)
    per = per.withColumns({"customers": F.sum("joined").over(cohort), "cumulative_revenue": F.sum("revenue").over(so_far)})
    spend = ads.groupBy("channel", month_start("date").alias("cohort_month")).agg(F.sum("spend").cast("decimal(20,2)").alias("acquisition_spend"))
    out = per.join(spend, ["channel", "cohort_month"], "left")
    return conform(out.withColumn("payback_ratio", dec_ratio(F.col("cumulative_revenue").cast("decimal(20,2)"), "acquisition_spend", 2)), PAYBACK)
