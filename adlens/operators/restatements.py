"""How published channel figures changed afterwards, as orders and delivery rows came late or were sent again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions import conform, dec_ratio, month_start, norm

RESTATEMENTS = (
    "month date, channel string, as_of date, revenue decimal(20,2), orders bigint, spend decimal(20,2), "
    "roas decimal(38,2), revenue_change decimal(21,2)"
)


def reporting_date(arrival: Column) -> Column:
    """The first day of a month at whose start a row that arrived then was known."""
    month = F.trunc(arrival, "month")
    return F.when(month.cast("timestamp_ntz") == arrival, month).otherwise(F.add_months(month, 1))


def order_changes(versions: DataFrame) -> DataFrame:
    """What each version of an order adds on the date it is first reported, and takes back when a later one replaces it."""
    rows = versions.select(
        "order_id", "loaded_at", reporting_date(F.col("loaded_at")).alias("known"),
        F.struct("order_date", norm("attributed_channel").alias("channel"), "revenue").alias("row"),
    )
    known = rows.groupBy("order_id", "known").agg(F.max_by("row", "loaded_at").alias("row"))
    replaced = F.lead("known").over(Window.partitionBy("order_id").orderBy("known"))
    change = lambda on, sign: F.struct(F.col(on).alias("as_of"), (F.col("row.revenue") * sign).cast("decimal(10,2)").alias("revenue"), F.lit(sign).alias("orders"))
    both = known.withColumn("replaced", replaced).select("row.order_date", "row.channel", F.inline(F.array(change("known", 1), change("replaced", -1))))
    none = {"spend": F.lit(0).cast("decimal(10,2)"), "deliveries": F.lit(0)}
    return both.filter("as_of is not null").withColumn("month", month_start("order_date")).drop("order_date").withColumns(none)


def kpi_restatements(versions: DataFrame, ads: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Revenue, orders and spend per month and channel as known at the start of each later month.

    ``versions`` holds every valid version of every order, ``ads`` the loaded delivery rows, and ``arrivals`` the
    ``loaded_at`` of all rows that were sent.  Reporting ends with the first date by which all had arrived.  The
    feeds are read once for all dates: rows become changes on the date they are first reported, and running sums over
    the few changes of a month and channel give its figures.
    """
    spent = ads.select(
        "channel", reporting_date(F.col("loaded_at")).alias("as_of"), F.lit(0).cast("decimal(10,2)").alias("revenue"), F.lit(0).alias("orders"),
        month_start("date").alias("month"), "spend", F.lit(1).alias("deliveries"),
    )
    sums = ["revenue", "orders", "spend", "deliveries"]
    changes = order_changes(versions).unionByName(spent).filter(F.col("channel").isNotNull())
    following = F.add_months("month", 1)
    changes = changes.withColumn("as_of", F.greatest("as_of", following)).groupBy("month", "channel", "as_of").agg(*[F.sum(c).alias(c) for c in sums])
    last = reporting_date(arrivals.select(F.max("loaded_at")).scalar())
    dates = F.expr("sequence(first, last, interval 1 month)")
    grid = changes.select("month", "channel").distinct().withColumns({"first": following, "last": F.greatest(following, last)}).select("month", "channel", F.explode(dates).alias("as_of"))
    series = Window.partitionBy("month", "channel")
    so_far = series.orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    types = {"revenue": "decimal(20,2)", "orders": "bigint", "spend": "decimal(20,2)", "deliveries": "bigint"}
    known = grid.join(changes, ["month", "channel", "as_of"], "left").withColumns({c: F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(types[c]) for c in sums})
    known = known.withColumns(
        {
            "ever": F.max(F.col("orders") + F.col("deliveries")).over(series),
            "revenue_change": F.col("revenue") - F.lag("revenue").over(series.orderBy("as_of")),
            "roas": dec_ratio("revenue", "spend", 2),
        }
    )
    return conform(known.filter("ever > 0"), RESTATEMENTS)
