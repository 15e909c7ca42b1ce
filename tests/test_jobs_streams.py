import datetime as dt
import os
import shutil
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adlens.functions import conform
from adlens.operators import anomalies as A
from adlens.operators import experiments as E
from adlens.plans import jobs
from adlens.plans.tables import merge_orders, read_orders
from adlens.sources import loaders as L
from adlens.sources.schemas import FEEDS
from adlens.sources.warehouse import Warehouse
from adlens.streaming import streams


def same_rows(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(params=["sf0.001", "odd"])
def feeds(request, data_dir):
    return str(data_dir / request.param)


def split_feed(source, landing, feed, order_col, parts):
    """Write a feed as several files in arrival order, as a landing folder would receive them."""
    table = pq.read_table(os.path.join(source, f"{feed}.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[(order_col, "ascending")]))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(landing, f"{feed}_{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("cutoff", [dt.datetime(2024, 8, 1), dt.datetime(2024, 11, 1), dt.datetime(2025, 6, 1)])
def test_merge_late_orders_equals_full_load(spark, feeds, scratch, cutoff):
    merged = jobs.merge_late_orders(spark, feeds, scratch, cutoff)
    full = conform(Warehouse(spark, feeds).orders, FEEDS["fact_orders"])
    same_rows(merged, full)


def test_merge_is_idempotent(spark, data_dir, scratch):
    feeds = str(data_dir / "sf0.001")
    raw = Warehouse(spark, feeds).raw("fact_orders")
    table = os.path.join(scratch, "orders")
    late = raw.filter(F.col("loaded_at") > F.lit(dt.datetime(2024, 10, 1)))
    merge_orders(spark, table, raw.filter(F.col("loaded_at") <= F.lit(dt.datetime(2024, 10, 1))))
    merge_orders(spark, table, late)
    first = read_orders(spark, table).collect()
    merge_orders(spark, table, late)
    assert sorted(first) == sorted(read_orders(spark, table).collect())


def test_stream_load_orders_survives_restart(spark, data_dir, scratch):
    feeds = str(data_dir / "sf0.001")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    staging = os.path.join(scratch, "staging")
    os.makedirs(staging)
    parts = split_feed(feeds, staging, "fact_orders", "loaded_at", 4)
    warehouse = os.path.join(scratch, "wh")
    for p in parts[:2]:
        shutil.copy(p, landing)
    streams.stream_load_orders(spark, landing, warehouse, files_per_batch=1)
    for p in parts[2:]:
        shutil.copy(p, landing)
    result = streams.stream_load_orders(spark, landing, warehouse, files_per_batch=1)
    same_rows(result, conform(Warehouse(spark, feeds).orders, FEEDS["fact_orders"]))


def test_stream_daily_revenue_and_alerts_match_batch(spark, data_dir, scratch):
    feeds = str(data_dir / "sf0.001")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    split_feed(feeds, landing, "fact_orders", "loaded_at", 3)
    raw = Warehouse(spark, feeds).raw("fact_orders")
    timely = raw.filter(F.col("loaded_at") <= F.date_add("order_date", 35).cast("timestamp_ntz"))
    orders = L.load_orders(timely).table
    expected = orders.groupBy(F.col("order_date").alias("date"), F.col("attributed_channel").alias("channel")).agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    daily = streams.stream_daily_channel_revenue(spark, landing, os.path.join(scratch, "a"), files_per_batch=1)
    same_rows(daily, conform(expected, streams.DAILY_ORDERS))
    alerts = streams.stream_revenue_alerts(spark, landing, os.path.join(scratch, "b"), files_per_batch=1)
    batch_daily = conform(expected.withColumn("spend", F.lit(None)), A.DAILY_REVENUE)
    same_rows(alerts, A.revenue_alerts(A.trailing_revenue_scores(batch_daily)))


def test_stream_experiment_arms_and_panel_match_batch(spark, data_dir, scratch):
    feeds = str(data_dir / "sf0.001")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    split_feed(feeds, landing, "exposures", "exposed_at", 3)
    split_feed(feeds, landing, "fact_ad_performance", "loaded_at", 3)
    w = Warehouse(spark, feeds)
    arms = streams.stream_experiment_arms(spark, landing, os.path.join(scratch, "a"), files_per_batch=1)
    same_rows(arms, E.experiment_arms(w.exposures))
    panel = streams.stream_channel_day_metrics(spark, landing, os.path.join(scratch, "b"), files_per_batch=1)
    same_rows(panel, A.channel_day_metrics(w.ads))
    bad = spark.read.parquet(os.path.join(scratch, "b", "ad_performance_quarantine")).select("perf_id").distinct()
    same_rows(bad, L.split_invalid(w.raw("fact_ad_performance"), L.ad_checks())[1].select("perf_id").distinct())


def files_below(folder):
    found = (os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet"))
    return {path: os.stat(path).st_mtime_ns for path in found}


def test_exposure_batches_add_changes_and_leave_earlier_rows(spark, feed, scratch):
    landing, warehouse = os.path.join(scratch, "landing"), os.path.join(scratch, "wh")
    at = lambda day: dt.datetime(2024, 5, day, 12)
    first = [
        (1, "E1", 10, "control", at(1), False, None), (2, "E1", 11, "Variant ", at(1), True, Decimal("20.00")),
        (3, "E1", 12, "control", at(2), True, Decimal("5.00")), (4, "E2", 10, "control", at(2), None, Decimal("1.00")),
    ]
    second = [
        first[1], first[3],  # sent again
        (5, "E1", 10, "control", at(4), True, Decimal("7.50")),  # known units that convert or buy again
        (6, "E1", 11, "variant", at(4), False, Decimal("2.00")), (7, "E2", 10, "control", at(5), True, Decimal("3.00")),
        (8, "E3", 10, "variant", at(5), False, None), (9, "E3", 13, "other", at(5), True, Decimal("9.00")),
    ]
    feed("exposures", first).coalesce(1).write.parquet(os.path.join(landing, "exposures_1.parquet"))
    streams.stream_experiment_arms(spark, landing, warehouse)
    tables = [os.path.join(warehouse, name) for name in ("exposures", "experiment_units", "experiment_changes")]
    before = {path: time for table in tables for path, time in files_below(table).items()}
    assert before

    feed("exposures", second).coalesce(1).write.parquet(os.path.join(landing, "exposures_2.parquet"))
    expected = E.experiment_arms(L.load_exposures(feed("exposures", first + second)).table)
    same_rows(streams.stream_experiment_arms(spark, landing, warehouse), expected)
    after = {path: time for table in tables for path, time in files_below(table).items()}
    assert before.items() < after.items()

    commits = os.path.join(warehouse, "_checkpoints", "stream_experiment_arms_changes", "commits")
    for name in ("1", ".1.crc"):  # as if the job had stopped before it noted the second batch
        os.remove(os.path.join(commits, name))
    same_rows(streams.stream_experiment_arms(spark, landing, warehouse), expected)


def test_jobs_rerun_replaces_rows(spark, data_dir, scratch):
    feeds = str(data_dir / "sf0.001")
    first = jobs.monthly_channel_report(spark, feeds, scratch).collect()
    second = jobs.monthly_channel_report(spark, feeds, scratch).collect()
    assert first == second
    kpis = spark.read.parquet(os.path.join(scratch, "channel_kpis"))
    assert kpis.count() == kpis.select("channel", "month").distinct().count()
    alerts_once = jobs.daily_revenue_monitor(spark, feeds, scratch).collect()
    alerts_twice = jobs.daily_revenue_monitor(spark, feeds, scratch, changed_since=dt.datetime(2024, 12, 1)).collect()
    assert sorted(map(str, alerts_once)) == sorted(map(str, alerts_twice))
