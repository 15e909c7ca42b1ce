"""Structured Streaming versions of the loaders and daily aggregates.

Feeds arrive as files in a landing folder; each stream reads them with the declared
schema and keeps its progress in a checkpoint folder, so a restart resumes after
the last committed micro-batch.  Every sink write is idempotent (keyed upserts
and partition overwrites), so a batch replayed after a failure changes nothing.

Three patterns are used:

- Where a result is a plain aggregation with few keys (delivery panel), Spark
  keeps the state: ``dropDuplicates`` removes repeated rows, a streaming
  ``groupBy`` in update mode emits the full current state of every changed key,
  and ``foreachBatch`` upserts those keys into the published table.
- Where there are too many keys for executors to hold (experiment units), tables
  keep the state: each batch adds rows under its own batch id, and what it changes
  in the totals.
- Where a re-sent row must replace its predecessor (orders), the batch is merged
  into the order table by key and the affected days are recomputed from it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import as_count_decimal, conform, dec_ratio, norm
from adlens.operators import anomalies as A
from adlens.operators import experiments as E
from adlens.plans.tables import merge_orders, noted_days, publish, read_orders, read_typed, replace_partitions, strike_days
from adlens.sources import loaders as L
from adlens.sources.schemas import ARMS, FEEDS
from adlens.sources.storage import default_warehouse, read_table, table_exists, write_table

DAILY_ORDERS = "date date, channel string, revenue decimal(20,2), orders bigint"
UNITS = (
    "experiment_id string, arm string, unit_id bigint, converted boolean, revenue decimal(20,2), "
    "first_day date, last_day date"
)
UNIT = ["experiment_id", "arm", "unit_id"]
EXPOSURES = FEEDS["exposures"]
#: The totals of an experiment that add up over batches.
ADDED = [f"{arm}_{total}" for arm in ARMS for total in ("n", "conv", "rev")]


def read_landing(spark: SparkSession, feed: str, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream one feed from a landing folder: ``<feed>*.parquet``, each a file or a folder of part files."""
    reader = spark.readStream.schema(FEEDS[feed])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(os.path.join(folder, f"{feed}*.parquet"))


def run(stream: DataFrame, handler, checkpoint: str, mode: str = "append", continuous: bool = False):
    """Start ``stream`` with a ``foreachBatch`` handler.

    By default it processes everything available and stops (a scheduled catch-up
    run); with ``continuous=True`` it keeps running and the query is returned.
    """
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if continuous:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def upsert_partitions(
    spark: SparkSession, path: str, changes: DataFrame, key: list[str], partition_col: str, ddl: str
) -> None:
    """Replace the rows of ``changes`` by key, rewriting only the partitions they touch."""
    changes = conform(changes, ddl).checkpoint()
    if not table_exists(spark, path):
        publish(changes, path, partition_col)
        return
    existing = conform(read_table(spark, path, ddl), ddl)
    parts = changes.select(partition_col).distinct()
    kept = existing.join(parts, partition_col, "left_semi").join(changes.select(*key), key, "left_anti")
    replace_partitions(kept.unionByName(changes).checkpoint(), path, partition_col, parts)


def _paths(spark: SparkSession, warehouse: str | None, job: str) -> tuple[str, str]:
    out = warehouse or default_warehouse(spark, job)
    return out, os.path.join(out, "_checkpoints", job)


def stream_load_orders(
    spark: SparkSession, landing: str, warehouse: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Continuously merge arriving orders into the order table, latest loaded_at winning.

    Quarantined rows are written under their batch id, so a replayed batch replaces
    its own quarantine instead of adding to it.
    """
    out, checkpoint = _paths(spark, warehouse, "stream_load_orders")
    table = os.path.join(out, "orders")

    def handle(batch: DataFrame, batch_id: int) -> None:
        bad, _ = merge_orders(spark, table, batch)
        write_table(bad.withColumn("batch_id", F.lit(batch_id)), os.path.join(out, "orders_quarantine"), ["batch_id"])

    run(read_landing(spark, "fact_orders", landing, files_per_batch), handle, checkpoint)
    return read_orders(spark, table)


def _timely(batch: DataFrame, lateness_days: int) -> DataFrame:
    limit = F.date_add("order_date", lateness_days).cast("timestamp_ntz")
    return batch.filter(F.col("order_date").isNull() | (F.col("loaded_at") <= limit))


def _merge_and_refresh(spark: SparkSession, batch: DataFrame, out: str) -> str:
    """Merge orders into the order table and recompute the days that changed; return the channel-day table's path.

    Days noted by a batch that stopped before it refreshed them are caught up with.
    """
    orders_table, daily_table, journal = (os.path.join(out, name) for name in ("orders", "daily_channel_revenue", "_days_to_refresh"))
    merge_orders(spark, orders_table, batch, journal)
    noted = noted_days(spark, journal)
    days = [row.day for row in noted.collect()]  # at most one for each day of the table
    orders = read_orders(spark, orders_table).filter(F.col("order_date").isin(days))
    daily = orders.groupBy(F.col("order_date").alias("date"), F.col("attributed_channel").alias("channel")).agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    daily = conform(daily, DAILY_ORDERS).checkpoint()
    if table_exists(spark, daily_table):
        replace_partitions(daily, daily_table, "date", noted.toDF("date"))
    else:
        publish(daily, daily_table, "date")
    strike_days(spark, journal)
    return daily_table


def stream_daily_channel_revenue(
    spark: SparkSession, landing: str, warehouse: str | None = None, lateness_days: int = 35,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Order revenue and count per channel-day from the order stream.

    Rows arriving more than ``lateness_days`` after their order date are ignored.
    Each batch is merged into the order table first, so a re-sent order replaces its
    predecessor's contribution, and only the days it touches are recomputed.
    """
    out, checkpoint = _paths(spark, warehouse, "stream_daily_channel_revenue")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _merge_and_refresh(spark, _timely(batch, lateness_days), out)

    run(read_landing(spark, "fact_orders", landing, files_per_batch), handle, checkpoint)
    return read_typed(spark, os.path.join(out, "daily_channel_revenue"), DAILY_ORDERS)


def stream_revenue_alerts(
    spark: SparkSession, landing: str, warehouse: str | None = None, lateness_days: int = 35,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Live revenue-drop alerts on the order stream.

    After each batch refreshes the touched channel-days, the alert table is rebuilt
    from the channel-day table (one row per channel and day, small at any data
    size), so an alert that a late order invalidates disappears and none repeats.
    """
    out, checkpoint = _paths(spark, warehouse, "stream_revenue_alerts")
    alerts_table = os.path.join(out, "revenue_alerts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        daily = read_typed(spark, _merge_and_refresh(spark, _timely(batch, lateness_days), out), DAILY_ORDERS)
        alerts = A.revenue_alerts(A.trailing_revenue_scores(daily)).checkpoint()
        publish(alerts, alerts_table)

    run(read_landing(spark, "fact_orders", landing, files_per_batch), handle, checkpoint)
    return conform(read_table(spark, alerts_table, A.ALERTS), A.ALERTS)


def _summed(changes: DataFrame) -> DataFrame:
    """One row of totals per experiment from rows of changes."""
    sums = [F.sum(c).alias(c) for c in ADDED]
    days = [F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")]
    return conform(changes.groupBy("experiment_id").agg(*sums, *days), E.ARM_TOTALS)


def stream_experiment_arms(
    spark: SparkSession, landing: str, warehouse: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Running per-arm visitor and conversion counts from the exposure stream.

    Every batch keeps its exposures, the state of their units and what these change in each arm's totals, all under
    its own batch id and worked out from earlier batches alone.  So a replayed batch replaces its own rows, no batch
    rewrites those of others, and the totals are the sums of all changes.  In ``experiment_units``, the row with the
    highest ``batch_id`` is a unit's current state.
    """
    out, checkpoint = _paths(spark, warehouse, "stream_experiment_arms")
    log, units_table, changes_table, arms_table = (
        os.path.join(out, name) for name in ("exposures", "experiment_units", "experiment_changes", "experiment_arms")
    )

    def keep(rows: DataFrame, path: str, batch_id: int) -> None:
        write_table(rows.withColumn("batch_id", F.lit(batch_id)), path, ["batch_id"], whole=batch_id == 0)

    def kept(path: str, ddl: str) -> DataFrame:
        return read_table(spark, path, ddl + ", batch_id bigint")

    def units(exposures: DataFrame) -> DataFrame:
        """A repeated exposure belongs to the same unit, so one shuffle by unit serves both steps."""
        once = exposures.repartition(*UNIT).dropDuplicates([*UNIT, "exposure_id"])
        return conform(E.experiment_units(once), UNITS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        keep(conform(batch, EXPOSURES), log, batch_id)
        exposures, own = kept(log, EXPOSURES), F.col("batch_id") == batch_id
        if batch_id:  # the first batch has no units to look up
            exposures = exposures.join(exposures.filter(own).select(*UNIT).distinct(), UNIT, "left_semi")
        keep(units(exposures), units_table, batch_id)
        changes = E.arm_totals(kept(units_table, UNITS).filter(own))
        if batch_id:
            before = E.arm_totals(units(exposures.filter(F.col("batch_id") < batch_id)))
            changes = changes.unionByName(before.withColumns({c: -F.col(c) for c in ADDED}))
        keep(_summed(changes), changes_table, batch_id)
        publish(E.arms_from_totals(_summed(kept(changes_table, E.ARM_TOTALS))), arms_table)

    exposures = read_landing(spark, "exposures", landing, files_per_batch).withColumn("arm", norm("arm"))
    run(exposures.filter(F.col("arm").isin(*ARMS)), handle, checkpoint + "_changes")  # progress of these tables alone
    return conform(read_table(spark, arms_table, E.ARMS), E.ARMS)


PANEL_SUMS = (
    "date date, channel string, spend decimal(20,2), impressions bigint, clicks bigint, "
    "conversions bigint, revenue decimal(22,2), frequency_mean decimal(8,6)"
)


def stream_channel_day_metrics(
    spark: SparkSession, landing: str, warehouse: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The channel-day delivery panel maintained from the delivery stream, late rows included.

    Rows that break a rule are written to ``ad_performance_quarantine`` under their batch id.
    """
    out, checkpoint = _paths(spark, warehouse, "stream_channel_day_metrics")
    panel_table = os.path.join(out, "channel_day_panel")
    raw = read_landing(spark, "fact_ad_performance", landing, files_per_batch)
    valid, invalid = L.split_invalid(raw, L.ad_checks())
    sums = (
        valid.dropDuplicates(["perf_id"])
        .withColumn("channel", norm("channel"))
        .groupBy("date", "channel")
        .agg(
            F.sum("spend").alias("spend"), F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"), F.sum("platform_conversions").alias("conversions"),
            F.sum("platform_revenue").alias("revenue"), F.avg("frequency").alias("frequency_mean"),
        )
    )

    def handle(changed: DataFrame, batch_id: int) -> None:
        panel = changed.withColumns(
            {
                "ctr": dec_ratio(as_count_decimal("clicks"), as_count_decimal("impressions"), 4),
                "cvr": dec_ratio(as_count_decimal("conversions"), as_count_decimal("clicks"), 4),
                "cpa": dec_ratio("spend", as_count_decimal("conversions"), 2),
                "frequency": F.round("frequency_mean", 2),
            }
        )
        upsert_partitions(spark, panel_table, panel, ["date", "channel"], "date", A.PANEL)

    def keep_invalid(bad: DataFrame, batch_id: int) -> None:
        write_table(bad.withColumn("batch_id", F.lit(batch_id)), os.path.join(out, "ad_performance_quarantine"), ["batch_id"])

    run(invalid, keep_invalid, checkpoint + "_quarantine")
    run(sums, handle, checkpoint, mode="update")
    return conform(read_table(spark, panel_table, A.PANEL), A.PANEL)
