"""Token counts that are stored by a digest of content and tokenizer.

The digest covers the tokenizer file and the text with each run of white space made one
space, which the supported tokenizers do themselves.  Counts of digests that the cache
holds are joined; every other distinct text is encoded once and its count appended.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache

import pyarrow as pa
import tokenizers
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.text_slices import WordTable, slices, strings
from adlens.sources.storage import table_exists

CACHE = "digest binary, n_tokens bigint"
STOP_AFTER_LETTER = re.compile(r"([a-zß-ÿ])([.,])(?= |$)")


class Counter:
    """Counts tokens as the library does, asking it once for each distinct word.

    For tokenizers that drop case and white space and split there and at punctuation: the tokens of a text are
    those of its words, and fewer distinct words are left when case and closing stops are taken off first.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        self.tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self._ask(["a b.  C\n", "a", "b", ".", "c", " \t\r\n\f"]) != [4, 1, 1, 1, 1, 0]:
            raise ValueError("this tokenizer keeps white space, or joins stops to words, so words cannot be counted alone")
        self.count_of = WordTable(self._ask, most=1_000_000)

    def _ask(self, words: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    @staticmethod
    def words(text: str) -> list[str]:
        if "Σ" not in text:  # the one letter whose lower case depends on its neighbours in Python alone
            # the library looks for its special strings, such as <|endoftext|>, before it lowers case
            text = " ".join(w if "<|" in w else w.lower() for w in text.split(" ")) if "<|" in text else text.lower()
        return STOP_AFTER_LETTER.sub(r"\1 \2", text).split(" ")

    def count(self, texts: list[str]) -> list[int]:
        words = [self.words(t) for t in texts]
        self.count_of.learn(words)
        return [sum(map(self.count_of.__getitem__, w)) for w in words]


@lru_cache(maxsize=1)
def counter(file_name: str) -> Counter:
    return Counter(SparkFiles.get(file_name))


def encode_misses(texts: DataFrame, tokenizer_file: str) -> DataFrame:
    """``digest`` and ``n_tokens`` of a table of ``digest`` and ``text``."""
    texts.sparkSession.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rpartition("/")[2]

    def run(batches):
        for batch in batches:
            counts = [n for some in slices(strings(batch.column(1))) for n in counter(name).count(some)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(run, CACHE)


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every whole text, without special tokens added by the tokenizer.

    Returns ``id_col``, ``n_bytes`` (of the text in UTF-8) and ``n_tokens``, one row for each row of
    ``docs``; null and empty texts have 0 of both.  ``cache_path`` is a folder that all executors
    reach; it is made at the first call and grows by the distinct texts that it lacked.
    A repeated or interrupted run may append a digest again with the same count, which
    reading allows for.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as f:
        version = hashlib.sha256(f.read()).hexdigest()
    text = F.coalesce(F.col(text_col), F.lit(""))
    content = F.trim(F.regexp_replace(text, "[ \\t\\n\\r\\f]+", " "))
    digest = F.unhex(F.sha2(F.concat_ws(":", F.lit(version), content), 256))
    stored = lambda: spark.read.schema(CACHE).parquet(cache_path).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    misses = docs.select(digest.alias("digest"), content.alias("text")).groupBy("digest").agg(F.first("text").alias("text"))
    if table_exists(spark, cache_path):
        misses = misses.join(stored().select("digest"), "digest", "left_anti")
    encode_misses(misses, tokenizer_file).write.mode("append").parquet(cache_path)
    keyed = docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("digest"))
    return keyed.join(stored(), "digest").select(id_col, "n_bytes", "n_tokens")
