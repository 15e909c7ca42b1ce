"""Publishing loaded feeds as partitioned tables, and merging what arrives later into them.

A feed may hold everything or only what is new.  Orders are merged by key, delivery rows and exposures are
added if their id is new, and only partitions that change are written, so a rerun changes nothing.
Before partitions are overwritten that the same plan reads, the new content is checkpointed, which cuts the
lineage to the files about to be replaced.

Results that depend on days are refreshed after a merge.  The days are noted in a journal before the merge and
struck out after the refresh, so a job that stops in between catches up in its next run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import conform
from adlens.sources.loaders import Loaded, latest_orders, latest_per_key, order_checks, split_invalid
from adlens.sources.schemas import FEEDS
from adlens.sources.storage import read_table, table_exists, write_table

ORDERS = FEEDS["fact_orders"]
DAYS = "day date"


def spread(df: DataFrame, partition_col: str) -> DataFrame:
    """Cluster rows by partition value before a partitioned write.

    The ``rebalance`` hint lets adaptive execution size the write tasks from the
    data: small partitions are coalesced into few tasks (few files), and a busy
    day is split over several tasks of the advisory size instead of one huge task.
    """
    return df.hint("rebalance", partition_col)


def publish(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` as the whole table; partitions that it has no rows for are gone afterwards."""
    if partition_by:
        write_table(spread(df, partition_by), path, [partition_by], whole=True)
    else:
        write_table(df, path)


def replace_partitions(df: DataFrame, path: str, partition_by: str, affected: DataFrame) -> None:
    """Replace the partitions of the values in ``affected`` by the rows of ``df``, which lie in these partitions alone.

    A partition without rows is overwritten by an empty file.  ``df`` is read twice and holds no lineage to the table.
    """
    write_table(spread(df, partition_by), path, [partition_by])
    values = affected.select(partition_by).distinct()
    emptied = values.join(df.select(partition_by).distinct(), partition_by, "left_anti").collect()  # some of the table's partitions
    for row in emptied:
        write_table(df.drop(partition_by).limit(0), os.path.join(path, f"{partition_by}={row[0]}"))


def read_typed(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A published table with its declared columns in their order."""
    return conform(read_table(spark, path, ddl), ddl)


def quarantine(rows: DataFrame, folder: str, name: str) -> None:
    write_table(rows, os.path.join(folder, f"{name}_quarantine"))


def publish_loaded(loaded: Loaded, folder: str, name: str, partition_by: str | None = None) -> str:
    """Write a loader's table and quarantine under ``folder``, in place of earlier ones; return the table path."""
    table_path = os.path.join(folder, name)
    publish(loaded.table, table_path, partition_by)
    quarantine(loaded.quarantine, folder, name)
    return table_path


def note_days(days: DataFrame, journal: str) -> None:
    days.toDF("day").write.mode("append").parquet(journal)


def noted_days(spark: SparkSession, journal: str) -> DataFrame:
    """The days whose results have yet to be refreshed."""
    if not table_exists(spark, journal):
        return spark.createDataFrame([], DAYS)
    return read_table(spark, journal, DAYS).distinct().checkpoint()


def strike_days(spark: SparkSession, journal: str) -> None:
    write_table(spark.createDataFrame([], DAYS), journal)


def add_new(loaded: Loaded, folder: str, name: str, key: str, partition_by: str, journal: str | None = None) -> str:
    """Add the loaded rows whose ``key`` the table doesn't hold yet; return the table path.

    For feeds whose rows never change once sent.  ``journal`` notes the days of new rows, if they are partitioned by day.
    """
    path, table = os.path.join(folder, name), loaded.table
    spark = table.sparkSession
    there = table_exists(spark, path)
    if there:
        table = table.join(read_table(spark, path, table.schema).select(key), key, "left_anti").select(table.columns).checkpoint()
    if journal:
        note_days(table.select(partition_by).distinct(), journal)
    spread(table, partition_by).write.mode("append").partitionBy(partition_by).parquet(path)
    quarantine(loaded.quarantine, folder, name)
    return path


def upsert_campaigns(loaded: Loaded, folder: str, name: str) -> str:
    """Keep the latest version of every campaign, whether it is in the table or was just loaded; return the table path."""
    path, table = os.path.join(folder, name), loaded.table
    if table_exists(table.sparkSession, path):
        both = read_table(table.sparkSession, path, table.schema).select(table.columns).union(table)
        table = latest_per_key(both, ["campaign_id"], "updated_at", table.columns).checkpoint()
    publish(table, path)
    quarantine(loaded.quarantine, folder, name)
    return path


def read_orders(spark: SparkSession, path: str) -> DataFrame:
    return read_typed(spark, path, ORDERS)


def merge_orders(spark: SparkSession, table_path: str, batch_raw: DataFrame, journal: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Upsert a batch of raw orders into the order table at ``table_path``.

    The batch is validated like the full load; per order_id the version with the
    latest loaded_at wins whether it is already in the table or in the batch, so an
    older version never overwrites a newer one and replaying a batch changes
    nothing.  The table is searched by its key and dates alone; then only the order-date partitions that
    gain, lose or change a row are read and rewritten.  Returns the batch's quarantined rows and the affected
    dates, which ``journal`` notes before the table changes.
    """
    valid, bad = split_invalid(batch_raw, order_checks())
    incoming = conform(latest_orders(valid, whole=True), ORDERS).checkpoint()
    if not table_exists(spark, table_path):
        dates = incoming.select("order_date").distinct()
        if journal:
            note_days(dates, journal)
        publish(incoming, table_path, "order_date")
        return bad, dates
    existing = read_orders(spark, table_path)
    known = existing.select("order_id", F.col("loaded_at").alias("known_at"), F.col("order_date").alias("known_date"))
    changed = incoming.join(known.join(incoming.select("order_id"), "order_id", "left_semi"), "order_id", "left")
    changed = changed.filter(F.col("known_at").isNull() | (F.col("loaded_at") > F.col("known_at"))).checkpoint()
    dates = changed.select("order_date").union(changed.filter("known_date is not null").select("known_date")).distinct().checkpoint()
    if journal:
        note_days(dates, journal)
    days = [row.order_date for row in dates.collect()]  # at most one for each day of the table, and they prune the scan
    if days:
        kept = existing.filter(F.col("order_date").isin(days)).join(changed.select("order_id"), "order_id", "left_anti")
        replace_partitions(conform(kept, ORDERS).unionByName(conform(changed, ORDERS)).checkpoint(), table_path, "order_date", dates)
    return bad, dates
