"""The operators applied to a folder of tables, each over every row.

``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels`` are Parquet tables in the
folder.  Tokenizer files lie in the folder that ``TOKENIZER_DIR`` names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import (
    contamination, cross_entropy, html_text, language, near_duplicates, periodic_runs, personal_data, phrases, sentencepiece_codec, token_counts, toxicity, vector_search, web_archive,
)
from adlens.llm.tables import fresh_path
from adlens.sources.storage import feed_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(feed_path(folder, name))


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str = "doc_id"):
    """A third of all ids, whose labels the models here don't learn from, so that their scores can be measured by them."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(3)) == 1


def sentencepiece_digests(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them."""
    found = sentencepiece_codec.encode_and_decode(table(spark, folder, "documents"), model_file or tokenizer_path("piece_bpe_32k.model"))
    return found.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "utf-8"), 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_duplicates.near_duplicate_classes(table(spark, folder, "documents"))


def fitted_toxicity(spark: SparkSession, folder: str) -> toxicity.Model:
    return toxicity.fit(table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out()))


def toxic_documents(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """A toxicity score for each document, and whether it reaches the threshold."""
    scored = toxicity.score(table(spark, folder, "documents"), fitted_toxicity(spark, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, folder: str, tokenizer_file: str | None = None, cache_path: str | None = None, limit: int = 2048) -> DataFrame:
    """Tokens of each document and whether they exceed a context window.

    Without ``cache_path`` the counts of this run start a cache of their own.
    """
    counts = token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file or tokenizer_path("word_bpe_49k.json"), cache_path or fresh_path(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def archived_pages(spark: SparkSession, folder: str, archive_path: str | None = None) -> DataFrame:
    """Write every page to WARC files and list the records read back from them."""
    path = archive_path or fresh_path(spark, "archive")
    web_archive.write_archives(table(spark, folder, "pages"), path)
    return web_archive.read_archives(spark, path)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return vector_search.top_products(table(spark, folder, "embeddings"), F.pmod(F.col("id"), F.lit(100)) == 0)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark passages."""
    found = contamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        contamination.contaminated().alias("contaminated"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    found = html_text.extract_text(table(spark, folder, "pages"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    docs = table(spark, folder, "documents")
    found = personal_data.find_spans(docs, personal_data.fit(docs))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    base = F.filter("spans", lambda s: s["base"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How close each document is to those labelled as good, against the whole collection."""
    docs = table(spark, folder, "documents")
    good = table(spark, folder, "labels").where((F.col("quality") == 1) & ~held_out())
    return cross_entropy.score(docs, good)


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """The strongest periodic run of each document, and digests of all its runs and of the text without their repeats."""
    found = periodic_runs.periodic_runs(docs)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("strongest")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"), best["period"].alias("period"),
        F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(F.encode(F.concat_ws("", lines), "utf-8"), 256).alias("runs_sha256"), F.sha2(F.encode("collapsed", "utf-8"), 256).alias("collapsed_sha256"),
    )


def common_phrases(spark: SparkSession, folder: str, most: int = 2000) -> DataFrame:
    """The phrases of each language whose words keep together most."""
    return phrases.top_phrases(table(spark, folder, "documents"), most)


def document_languages(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    quarter = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language.fit(docs.where(~quarter), model_file or tokenizer_path("piece_bpe_32k.model"))
    return language.identify(docs, model).select("doc_id", quarter.alias("held_out"), F.col("language").alias("lang_pred"), "score")
