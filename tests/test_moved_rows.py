"""Rows that change their partition, feeds that are folders, and results at their edges.  All rows are made up."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from adlens.operators import anomalies
from adlens.plans import batch, jobs
from adlens.sources.schemas import FEEDS
from adlens.streaming import streams


def order(order_id, day, revenue, loaded, channel="meta"):
    return (order_id, dt.date(2024, 10, day), "c1", Decimal(revenue), channel, None, True, "shoes", 7, dt.datetime(2024, 10, loaded))


def put(spark, folder, name, rows, mode="append"):
    """Write a feed as a folder of part files."""
    spark.createDataFrame(rows, FEEDS[name]).coalesce(1).write.mode(mode).parquet(os.path.join(folder, f"{name}.parquet"))


def ids(df):
    return sorted((r.order_id, r.order_date.day) for r in df.collect())


def test_order_that_moves_to_another_day_counts_once(spark, scratch):
    landing, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    put(spark, landing, "fact_orders", [order("a", 1, "10.00", 2), order("b", 5, "7.00", 5)])
    put(spark, landing, "fact_ad_performance", [(1, dt.date(2024, 10, 1), "C1", "meta", 10, 1, Decimal("5.00"), 9, Decimal("1.10"), 1, Decimal("9.00"), dt.datetime(2024, 10, 2))])
    assert ids(streams.stream_load_orders(spark, landing, f"{out}/s")) == [("a", 1), ("b", 5)]
    assert ids(batch.load_orders(spark, landing, f"{out}/b")) == [("a", 1), ("b", 5)]
    streams.stream_daily_channel_revenue(spark, landing, f"{out}/d")
    jobs.monthly_channel_report(spark, landing, f"{out}/m")

    put(spark, landing, "fact_orders", [order("a", 3, "10.00", 4)])
    assert ids(streams.stream_load_orders(spark, landing, f"{out}/s")) == [("a", 3), ("b", 5)]
    assert ids(batch.load_orders(spark, landing, f"{out}/b")) == [("a", 3), ("b", 5)]
    daily = streams.stream_daily_channel_revenue(spark, landing, f"{out}/d").collect()
    assert sorted((r.date.day, r.revenue, r.orders) for r in daily) == [(3, Decimal("10.00"), 1), (5, Decimal("7.00"), 1)]
    report = jobs.monthly_channel_report(spark, landing, f"{out}/m").collect()
    assert [r.current_revenue for r in report] == [Decimal("17.00")]


def test_loading_writes_refused_rows_with_their_rule(spark, scratch):
    bad = list(order("x", 1, "1.00", 2))
    bad[0] = None
    put(spark, scratch, "fact_orders", [order("a", 1, "10.00", 2), tuple(bad)])
    assert batch.load_orders(spark, scratch, f"{scratch}/out").count() == 1
    assert spark.read.parquet(f"{scratch}/out/orders_quarantine").count() == 1


def test_scores_are_rounded_once(spark):
    days = [(dt.date(2024, 10, d), "meta", Decimal(r), 1) for d, r in ((1, "0.00"), (2, "282.86"), (3, "342.44"))]
    rows = anomalies.trailing_revenue_scores(spark.createDataFrame(days, "date date, channel string, revenue decimal(20,2), orders bigint")).collect()
    last = next(r for r in rows if r.date.day == 3)
    assert (last.trailing_mean, last.trailing_sd) == (Decimal("141.43"), Decimal("200.01"))
    assert last.z_score == Decimal("1.00")  # 201.01 / 200.01 is 1.00499..


def delivery(perf_id, day, spend):
    return (perf_id, dt.date(2024, 10, day), "C1", "meta", 10, 1, Decimal(spend), 9, Decimal("1.10"), 1, Decimal("9.00"), dt.datetime(2024, 10, day))


def plain(spark, path):
    """A table's rows as any Parquet reader sees them."""
    return sorted(map(str, spark.read.parquet(path).collect()))


def test_feeds_with_only_new_rows_keep_the_earlier_ones(spark, scratch):
    first, second, out = (os.path.join(scratch, x) for x in ("first", "second", "out"))
    campaign = lambda key, status, day: (key, "name", "meta", "conversion", "brand", dt.date(2024, 1, 1), status, dt.datetime(2024, 10, day))
    shown = lambda key: (key, "007", key, "control", dt.datetime(2024, 10, 1), True, Decimal("1.00"))
    for folder, orders, ads, campaigns, exposures in (
        (first, [order("a", 1, "10.00", 2), order("b", 5, "7.00", 5)], [delivery(1, 1, "5.00")], [campaign("C1", "active", 1), campaign("C2", "active", 1)], [shown(1)]),
        (second, [order("a", 3, "9.00", 4), order("c", 5, "1.00", 6)], [delivery(1, 1, "5.00"), delivery(2, 2, "6.00")], [campaign("C1", "paused", 2)], [shown(1), shown(2)]),
    ):
        for name, rows in (("fact_orders", orders), ("fact_ad_performance", ads), ("dim_campaigns", campaigns), ("exposures", exposures)):
            put(spark, folder, name, rows)
    load = lambda folder: [f(spark, folder, out) for f in (batch.load_orders, batch.load_ad_performance, batch.load_campaigns, batch.load_exposures)]
    load(first)
    orders, ads, campaigns, exposures = load(second)
    assert ids(orders) == [("a", 3), ("b", 5), ("c", 5)]
    assert sorted(r.perf_id for r in ads.collect()) == [1, 2]
    assert sorted((r.campaign_id, r.status) for r in campaigns.collect()) == [("C1", "paused"), ("C2", "active")]
    assert sorted((r.exposure_id, r.experiment_id) for r in exposures.collect()) == [(1, "007"), (2, "007")]
    before = [plain(spark, f"{out}/{t}") for t in ("orders", "ad_performance", "campaigns", "exposures")]
    assert [len(rows) for rows in before] == [3, 2, 2, 2]  # no row stands for an emptied day
    for folder in (second, first):  # neither a rerun nor an older feed changes anything
        load(folder)
        assert [plain(spark, f"{out}/{t}") for t in ("orders", "ad_performance", "campaigns", "exposures")] == before


def test_a_month_that_all_orders_leave_is_empty_in_every_report(spark, scratch):
    feeds, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    moved = lambda month, loaded: ("a", dt.date(2024, month, 20), "c1", Decimal("10.00"), "meta", "C1", True, "shoes", 7, dt.datetime(2024, 11, loaded))
    put(spark, feeds, "fact_orders", [moved(9, 1)])
    put(spark, feeds, "fact_ad_performance", [delivery(1, 1, "5.00")])
    put(spark, feeds, "dim_campaigns", [("C1", "name", "meta", "conversion", "brand", dt.date(2024, 1, 1), "active", dt.datetime(2024, 10, 1))])
    reports = (jobs.monthly_channel_report, jobs.cohort_report, jobs.campaign_health_report, jobs.daily_revenue_monitor)
    for report in reports:
        report(spark, feeds, out)
    put(spark, feeds, "fact_orders", [moved(10, 2)])
    for report in reports:
        report(spark, feeds, out)
    revenue = {(str(r.month), r.channel): r.total_revenue for r in spark.read.parquet(f"{out}/channel_kpis").collect()}
    assert revenue == {("2024-10-01", "meta"): Decimal("10.00")}
    assert [str(r.month) for r in spark.read.parquet(f"{out}/cohort_mix").collect()] == ["2024-10-01"]
    assert [str(r.date) for r in spark.read.parquet(f"{out}/daily_channel_revenue").collect()] == ["2024-10-20"]


def test_a_job_that_stopped_before_its_refresh_catches_up(spark, scratch):
    feeds, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    put(spark, feeds, "fact_orders", [order("a", 1, "10.00", 2)])
    put(spark, feeds, "fact_ad_performance", [delivery(1, 1, "5.00")])
    jobs.daily_revenue_monitor(spark, feeds, out)
    put(spark, feeds, "fact_orders", [order("a", 3, "10.00", 4)])
    jobs.load_facts(spark, feeds, out)  # stops here
    jobs.daily_revenue_monitor(spark, feeds, out)
    assert [str(r.date) for r in spark.read.parquet(f"{out}/daily_channel_revenue").collect()] == ["2024-10-03"]
