"""A training corpus from raw documents: filtered, without copies, redacted and encoded.

Each stage takes the session, the documents that the stage before it kept and the folder of
tables, and returns the documents that go on, in the same columns.  The last returns
token ids.  Every stage's result is written as Parquet and read again, so a run that loses
executors repeats one stage at most.

    corpus_pipeline.run(spark, "/data/corpus").write.parquet("/data/encoded")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import contamination, near_duplicates, personal_data, sentencepiece_codec, toxicity
from adlens.llm.queries import fresh_path, table, tokenizer_path


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that score as toxic, as learned from all labels: none are needed to measure by."""
    model = toxicity.fit(docs, table(spark, folder, "labels"))
    return toxicity.reject(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that repeat benchmark passages."""
    return contamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    redacted = personal_data.redact(docs, personal_data.fit(docs))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, packed as little-endian 32-bit integers."""
    found = sentencepiece_codec.encode(docs, tokenizer_path("piece_bpe_32k.model"))
    return found.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("SentencePiece ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
