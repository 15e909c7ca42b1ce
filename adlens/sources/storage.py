"""Reading feeds and writing result tables.

Tables are Parquet folders.  Partitioned writes use dynamic partition overwrite, so a
rerun replaces exactly the partitions it produces and never appends a row twice.
Jobs that need somewhere to publish default to a folder under the cluster's shared
checkpoint directory (``spark.checkpoint.dir``), never a machine-local path.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from adlens.sources.schemas import FEEDS


def read_feed(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw feed with its declared schema (``parquet``, ``orc``, ``json``, ``csv``)."""
    reader = spark.read.schema(FEEDS[name]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)


def feed_path(folder: str, name: str) -> str:
    """Conventional location of a feed inside a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_feeds(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_feed(spark, n, feed_path(folder, n)) for n in names]


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return configured


def default_warehouse(spark: SparkSession, job: str) -> str:
    """A fresh folder for one job's tables under the shared checkpoint directory."""
    return os.path.join(shared_dir(spark), "adlens-tables", f"{job}-{uuid.uuid4().hex[:12]}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, whole: bool = False) -> None:
    """Overwrite a table; with ``partition_by`` only the produced partitions are replaced, unless ``df`` is the ``whole`` table."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "static" if whole else "dynamic")
    writer.save(path)


def read_table(spark: SparkSession, path: str, ddl: str | None = None) -> DataFrame:
    """Read a table; with its declared columns, partition values such as ``007`` keep their type."""
    return (spark.read.schema(ddl) if ddl else spark.read).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
