"""Documents that hold passages of a benchmark, found by winnowing.

Every run of eight words has a hash, and of each six neighbouring runs, which is a window of thirteen
words, the least hash is kept.  Equal windows keep equal hashes, so joining these fingerprints misses no
shared window.  Texts with a shared fingerprint are then looked at again: each of their windows whose
fingerprint is shared is compared with the benchmark's by a second hash, over all its words.
Everything is built from SQL functions and takes time in proportion to the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.tables import sent_if_small, written

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW, GRAM = 13, 8
#: Fingerprints, of eight bytes each, up to which they are sent to every executor; more are joined by a shuffle.
SENT_FINGERPRINTS = 1_000_000


def words(text: Column) -> Column:
    """Runs of digits, letters and signs beyond ASCII, with A-Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def neighbours(values: str, step: int, join, others: str | None = None) -> Column:
    """Each value of an array joined with the one ``step`` places on, in the same array or in ``others``."""
    others = others or values
    n = F.greatest(F.size(others) - step, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(1), n), F.slice(others, F.lit(1 + step), n), lambda a, b: join(a, b))


def with_runs(texts: DataFrame, name: str, n: int, seed: int) -> DataFrame:
    """Add the hash of each run of ``n`` words of ``words``, made from those of half as many."""
    one = f"word{seed}"
    if one not in texts.columns:
        texts = texts.withColumn(one, F.transform("words", lambda w: F.xxhash64(F.lit(seed), w)))
    texts, length = texts.withColumn(name, F.col(one)), 1
    for bit in f"{n:b}"[1:]:
        texts, length = texts.withColumn(name, neighbours(name, length, F.xxhash64)), 2 * length
        if bit == "1":
            texts, length = texts.withColumn(name, neighbours(name, length, F.xxhash64, one)), length + 1
    return texts


def with_marks(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Add ``marks<n>``, the fingerprint of each window of ``n`` words; one shorter than thirteen is its own."""
    for n in lengths:
        texts = with_runs(texts, f"marks{n}", GRAM if n == WINDOW else n, seed=0)
        for step in (1, 2, 2) if n == WINDOW else ():  # the least of two, four and six neighbours
            texts = texts.withColumn(f"marks{n}", neighbours(f"marks{n}", step, F.least))
    return texts


def windows(texts: DataFrame, lengths: list[int], *keep: str) -> DataFrame:
    """A row for each window: the columns ``keep``, its length ``n``, ``start``, fingerprint ``mark`` and hash ``whole``."""
    texts = with_marks(texts, lengths)
    for n in lengths:
        texts = with_runs(texts, f"whole{n}", n, seed=1)

    def placed(n: int) -> Column:
        wholes = F.transform(f"whole{n}", lambda w, i: F.struct(i.alias("start"), w.alias("whole")))
        return F.zip_with(f"marks{n}", wholes, lambda m, w: F.struct(F.lit(n).alias("n"), w["start"].alias("start"), m.alias("mark"), w["whole"].alias("whole")))

    return texts.select(*keep, F.inline(F.concat(*map(placed, lengths))))


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """How much of each document lies within windows of thirteen words of benchmark items.

    An item of fewer words is one window.  Returns ``id_col``, ``text_key`` (the text's MD5), ``n_words``, ``n_hit``
    (words inside a shared window) and ``items`` (the items found, sorted as strings).  Rows
    equal in id and text count once.  Null and empty texts have no words, and an empty benchmark hits nothing.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words(F.col(item_text_col)).alias("words")).where("size(words) > 0").distinct()
    items = items.withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    lengths = sorted(r.length for r in items.select("length").distinct().collect()) or [WINDOW]  # thirteen at most
    there = written(windows(items, lengths, "item", "length").where("n = length").select("n", "mark", "whole", "item").distinct())
    marks = there.select("mark", F.lit(True).alias("shared")).distinct().checkpoint()

    docs = docs.select(F.col(id_col).alias("id"), F.md5(F.coalesce(F.col(text_col), F.lit(""))).alias("text_key"), words(F.col(text_col)).alias("words"))
    # one row for the document itself, whose mark only spreads it, and one for each fingerprint
    own = F.array(F.struct(F.xxhash64("text_key", "id").alias("mark"), F.size("words").alias("n_words")))
    others = F.transform(F.array_distinct(F.concat(*(f"marks{n}" for n in lengths))), lambda m: F.struct(m.alias("mark"), F.lit(None).cast("int").alias("n_words")))
    found = with_marks(docs, lengths).select("id", "text_key", F.inline(F.concat(own, others)))
    found = found.join(sent_if_small(marks, SENT_FINGERPRINTS), "mark", "left").where("n_words is not null or shared").drop("mark", "shared").checkpoint()

    keys = found.where("n_words is null").select("text_key").distinct().checkpoint()
    again = windows(docs.join(sent_if_small(keys), "text_key", "left_semi"), lengths, "text_key")
    spans = again.join(there, ["n", "mark", "whole"]).groupBy("text_key").agg(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("n")).alias("end")))).alias("spans"), F.array_sort(F.collect_set("item")).alias("items")
    )
    state = lambda end, n: F.struct(end.alias("end"), n.alias("n"))
    reach = lambda s, x: state(F.greatest(s["end"], x["end"]), s["n"] + F.greatest(x["end"] - F.greatest(s["end"], x["start"]), F.lit(0)))
    hits = spans.select("text_key", "items", F.aggregate("spans", state(F.lit(0), F.lit(0)), reach, lambda s: s["n"]).alias("n_hit"))

    found = found.where("n_words is not null").distinct().join(hits, "text_key", "left")
    none = F.array().cast("array<string>")
    return found.select(F.col("id").alias(id_col), "text_key", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items"))


def contaminated() -> Column:
    """Whether a result of ``contamination`` has at least a twentieth of its words in shared windows."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text isn't contaminated by ``benchmark``."""
    found = contamination(docs, benchmark, id_col, text_col).where(contaminated()).select("text_key").distinct().checkpoint()
    return docs.join(sent_if_small(found), F.md5(F.col(text_col)) == found.text_key, "left_anti")
