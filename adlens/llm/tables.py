"""Helpers for steps that build on tables whose size is only known once they are there."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.sources.storage import shared_dir

#: Rows up to which a narrow table is sent to every executor; of some tens of bytes each.
SENT_ROWS = 200_000


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new folder for one run's files, which all executors reach."""
    return os.path.join(shared_dir(spark), "llm", f"{name}-{uuid.uuid4().hex[:12]}")


def written(table: DataFrame) -> DataFrame:
    """The table read back from files in the shared folder.

    Unlike a checkpoint, it comes with its real size.  A checkpoint keeps the size that was estimated for its plan, which
    multiplies with every join, so a loop that joins what it checkpointed ends up with numbers that fill the driver's memory.
    """
    path = fresh_path(table.sparkSession, "step")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def sent_if_small(table: DataFrame, rows: int = SENT_ROWS) -> DataFrame:
    """A checkpointed or written narrow table, marked for a broadcast join only if it has few rows.

    A larger one is joined by a shuffle, as Spark plans it.
    """
    return F.broadcast(table) if table.count() <= rows else table
