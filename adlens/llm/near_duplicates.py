"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A document is a weighted set of word shingles.  Each shingle is a Poisson process whose rate
is its weight; each arrival falls on a random register, and a register keeps the shingle that
came first.  A shingle stops as soon as its next arrival is later than all registers, so most
stop after one.  Two documents agree in a register with their probability Jaccard similarity.

Documents that agree in a whole band of registers share a bucket and are candidates.  Every pair of a bucket is
either compared by its exact shingle sets or already joined by links between other texts, which makes large
groups of near copies cheap without losing a link.  Buckets are dealt over parts of limited size.  What
different parts of a large bucket hold is compared once links within the parts have shown which
texts are together: those outside the bucket's largest class meet all the others, part by part.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.tables import sent_if_small, written
from adlens.llm.text_slices import WordTable, strings

WORD = re.compile(r"\w+")
WORDS, SIMILARITY = 5, 0.8
BANDS, ROWS = 20, 5
#: Texts of one bucket that are compared at a time.
PART = 1_000
_PRIME, _STEP = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_table() -> WordTable:
    return WordTable(lambda words: [xxhash.xxh3_64_intdigest(w) for w in words])


def shingles(text: str, table: WordTable, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a text and how often each occurs; a text of fewer words is one shingle."""
    own = WORD.findall(text.lower())
    table.learn([own])
    codes = np.fromiter(map(table.__getitem__, own), np.uint64, len(own))
    n = min(words, len(codes))
    if not n:
        return codes, codes
    rolled = codes[: len(codes) - n + 1].copy()
    for i in range(1, n):
        rolled = rolled * _PRIME + codes[i : len(codes) - n + 1 + i]
    return np.unique(mix(rolled), return_counts=True)


def signature(codes: np.ndarray, weights: np.ndarray, registers: int) -> np.ndarray:
    """The shingle that first reached each register."""
    first = np.full(registers, np.inf)
    winner = np.zeros(registers, np.uint64)
    at, state = np.zeros(len(codes)), codes
    while len(codes):
        state = state + _STEP
        draw = mix(state)
        at = at - np.log(((draw >> np.uint64(11)) + 1.0) / 2.0**53) / weights
        register = (mix(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, register, at)
        won = at == first[register]
        winner[register[won]] = codes[won]
        live = at < first.max()
        codes, weights, at, state = codes[live], weights[live], at[live], state[live]
    return winner


def bands_of(text: str, table: WordTable, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """Bucket numbers of a text, one for each band; none for a text without words."""
    codes, counts = shingles(text, table)
    if not len(codes):
        return codes.view(np.int64)
    grid = signature(codes, 1 + np.log(counts), bands * rows).reshape(bands, rows)
    key = np.arange(bands, dtype=np.uint64)
    for column in grid.T:
        key = mix(key * _PRIME + column)
    return key.view(np.int64)


def _per_text(texts: DataFrame, column: str, of) -> DataFrame:
    """``key`` and an array of numbers that ``of`` makes from each text and a word table."""

    def run(batches):
        table = word_table()
        for some in (b.slice(at, 1_000) for b in batches for at in range(0, len(b), 1_000)):  # the arrays are as large as the texts
            found = [of(t or "", table) for t in strings(some.column(1))]
            yield pa.RecordBatch.from_arrays([some.column(0), pa.array(found, pa.list_(pa.int64()))], ["key", column])

    return texts.select("key", "text").mapInArrow(run, f"key binary, {column} array<bigint>")


def components(links: DataFrame) -> DataFrame:
    """``key`` and ``root``, the smallest key that links lead to, of every key in ``links`` (``a``, ``b``)."""
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct())
    roots = written(both.groupBy(F.col("a").alias("key")).agg(F.min("b").alias("root")).select("key", F.least("key", "root").alias("root")))
    while True:
        seen = both.join(roots, both.b == roots.key).groupBy("a").agg(F.min("root").alias("seen"))
        lower = roots.join(seen, roots.key == seen.a).select("key", F.least("root", "seen").alias("root"), (F.col("seen") < F.col("root")).alias("moved"))
        above = lower.select(F.col("key").alias("root"), F.col("root").alias("top"))
        now = written(lower.join(above, "root").select("key", F.col("top").alias("root"), "moved"))  # each also jumps to the root of its root
        roots = now.select("key", "root")
        if now.where("moved").isEmpty():
            return roots


def links_within(codes: np.ndarray, sizes: np.ndarray, classes: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links that join texts of different classes, so that every pair is then compared or in one class.

    ``codes`` holds the shingles of all texts one after the other, ``sizes`` their numbers.  A text that is compared
    meets all others at once.  The rest need no comparison as soon as they are all in one class.
    """
    shingle = np.unique(codes, return_inverse=True)[1]
    first = np.cumsum(sizes) - sizes
    classes, found = np.unique(classes, return_inverse=True)[1], []
    left, chosen = np.arange(len(sizes)), np.zeros(shingle.max(initial=0) + 1, bool)
    while len(left) > 1:
        n = np.bincount(classes[left])
        if n.max() == len(left):
            break
        at = int(left[n[classes[left]].argmin()])  # of the smallest class, so that large ones need few comparisons
        own = shingle[first[at] : first[at] + sizes[at]]
        chosen[own] = True
        shared = np.add.reduceat(chosen[shingle], first, dtype=np.int64)
        chosen[own] = False
        for other in np.flatnonzero((shared >= similarity * (sizes + sizes[at] - shared)) & (classes != classes[at])).tolist():
            if classes[other] != classes[at]:
                found.append((at, other))
                classes[classes == classes[other]] = classes[at]
        left = left[left != at]
    return found


def links_in_groups(groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (``a``, ``b``) within each group of ``groups`` (``group``, ``key``, ``root``: the class so far); groups are of limited size."""

    def run(batches):
        rest = None
        for batch in batches:
            if rest is not None:
                batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
            group = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist()]
            rest = batch.slice(cuts[-1])  # the next batch may go on with it
            yield linked(batch, cuts)
        if rest is not None:
            yield linked(rest, [0, len(rest)])

    def linked(batch, cuts):
        pairs = []
        for start, end in zip(cuts, cuts[1:]):
            codes = batch.column(3).slice(start, end - start)
            sizes = np.diff(codes.offsets.to_numpy())
            classes = np.array(batch.column(2).slice(start, end - start).to_pylist(), object)
            pairs += [(start + a, start + b) for a, b in links_within(codes.flatten().to_numpy(), sizes, classes, similarity)]
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.RecordBatch.from_arrays([batch.column(1).take(pa.array(a)), batch.column(1).take(pa.array(b))], ["a", "b"])

    rows = groups.join(sets, "key").select("group", "key", "root", "codes")
    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(run, "a binary, b binary")


def across_parts(large: DataFrame, roots: DataFrame, part: int) -> DataFrame:
    """Groups in which the texts of large buckets meet those of other parts.

    ``large`` has ``bucket``, ``key`` and ``n``, the bucket's texts.  Those outside its largest class, in parts, meet
    all of its texts, in parts.
    """
    named = large.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    classes = named.groupBy("bucket", "root").agg(F.count("*").alias("size"))
    main = classes.groupBy("bucket").agg(F.max_by("root", F.struct("size", "root")).alias("main"), F.max("size").alias("most"))
    rows = named.join(main, "bucket")
    few, many = F.ceil((F.col("n") - F.col("most")) / part), F.ceil(F.col("n") / part)
    each = lambda parts: F.when(parts > 0, F.sequence(F.lit(0).cast("bigint"), parts - 1)).otherwise(F.array().cast("array<bigint>"))
    own = lambda parts: F.pmod(F.xxhash64("key"), F.greatest(parts, F.lit(1)))
    as_one_of_all = F.transform(each(few), lambda i: F.struct(i.alias("i"), own(many).alias("j")))
    as_outsider = F.transform(each(F.when(F.col("root") != F.col("main"), many).otherwise(0)), lambda j: F.struct(own(few).alias("i"), j.alias("j")))
    return rows.select("bucket", "key", "root", F.inline(F.concat(as_one_of_all, as_outsider))).select(F.xxhash64("bucket", "i", "j").alias("group"), "key", "root")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY, part: int = PART) -> DataFrame:
    """Return ``id_col``, ``class_id`` and ``class_size``, one row for each row of ``docs``.

    Rows are in one class if links of at least ``similarity`` (Jaccard, of five-word shingles) join
    their texts; the class is named by its smallest id.  Exact copies are always together.
    Null and empty texts are copies of nothing and stay alone.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("key", F.when(F.length("text") > 0, F.unhex(F.md5("text"))))
    texts = rows.where("key is not null")
    banded = _per_text(texts, "bands", bands_of).groupBy("key").agg(F.first("bands").alias("bands"))
    buckets = written(banded.select("key", F.explode("bands").alias("bucket")))
    held = buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("key")).alias("x"), F.bit_xor(F.hash("key")).alias("y")).where("n > 1")
    telling = held.groupBy("n", "x", "y").agg(F.min("bucket").alias("bucket")).select("bucket", "n")  # of buckets with the same texts, one is enough
    members = written(buckets.join(telling, "bucket"))

    wanted = written(members.select("key").distinct())
    of_set = lambda text, table: shingles(text, table)[0].view(np.int64)
    sets = written(_per_text(texts.join(sent_if_small(wanted), "key", "left_semi").dropDuplicates(["key"]), "codes", of_set))

    groups = members.select(F.xxhash64("bucket", F.pmod(F.xxhash64("key"), F.ceil(F.col("n") / part))).alias("group"), "key", F.col("key").alias("root"))
    links = written(links_in_groups(groups, sets, similarity))
    large = members.where(F.col("n") > part)
    if not large.isEmpty():
        links = links.union(written(links_in_groups(across_parts(large, components(links), part), sets, similarity)))
    roots = None if links.isEmpty() else components(links)

    keyed = rows.select("id", "key")
    if roots is not None:
        keyed = keyed.join(roots, "key", "left")
    named = keyed.select("id", F.coalesce("root", "key").alias("root") if roots is not None else F.col("key").alias("root"))
    classes = named.where("root is not null").groupBy("root").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size"))
    found = named.join(classes, "root", "left")
    return found.select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without all but the smallest id of each class.

    Rows that repeat an id are one document and stay or go together; rows without an id stay.
    """
    classes = near_duplicate_classes(docs, id_col, text_col, similarity)
    extra = written(classes.where(F.col(id_col) != F.col("class_id")).select(F.col(id_col)).distinct())
    return docs.join(sent_if_small(extra), id_col, "left_anti").select(docs.columns)
