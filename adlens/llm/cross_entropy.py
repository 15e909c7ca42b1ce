"""How much better a target language model predicts a document than a background model does.

Two bigram models are counted in one pass, one over all documents and one over those
of the target domain.  They are matched: the same words, the same smoothing and one shared
vocabulary.  Every distinct word and word pair has counts of its own, so the models grow with the corpus.

Documents are handled in blocks.  A block sends its distinct words and pairs, with their counts,
to the ranges of a table of all codes, and gets back what all blocks counted together.  A frequent pair is
one entry for each block, however often it occurs, and no task holds more than a block or a range.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.near_duplicates import WORD, mix, word_table
from adlens.llm.tables import sent_if_small
from adlens.llm.text_slices import strings

#: Words after which a block is closed, and words of the corpus for each range of codes.
BLOCK_WORDS, RANGE_WORDS = 2_000_000, 1_000_000
SMOOTHING = 20.0


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed numbers, first all their lowest bytes, then the next; the higher ones are mostly zero."""
    data = np.frombuffer(numbers.tobytes(), np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def _packed_codes(codes: np.ndarray) -> bytes:
    """Codes in rising order, as the steps between them."""
    return _packed(np.diff(codes, prepend=np.uint64(0)))


def _unpacked_codes(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


def _blocks(batches):
    """Word codes of consecutive documents; even numbers, as pairs have the odd ones."""
    table, made = word_table(), 0
    for batch in batches:
        start, found, n = 0, [], 0
        for i, text in enumerate(strings(batch.column(1)), 1):
            own = WORD.findall((text or "").lower())
            table.learn([own])
            found.append(np.fromiter(map(table.__getitem__, own), np.uint64, len(own)) & ~np.uint64(1))
            n += len(own)
            if n >= BLOCK_WORDS or i == len(batch):
                part = batch.slice(start, i - start)
                whole = lambda column: pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)
                block = (TaskContext.get().partitionId() << 32) + made
                distinct, at = np.unique(np.concatenate(found), return_inverse=True)
                packed = [pa.array([x], pa.binary()) for x in (_packed_codes(distinct), _packed(at.astype(np.uint32)))]
                columns = [pa.array([block]), whole(part.column(0)), whole(part.column(2)), whole(pa.array(list(map(len, found)), pa.int64())), *packed, pa.array([n])]
                yield pa.RecordBatch.from_arrays(columns, ["block", "ids", "levels", "lengths", "distinct", "words", "n"])
                start, found, n, made = i, [], 0, made + 1


def _codes(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct codes of a block in order, the place of each word and then each pair among them, and which words start a text."""
    first = np.zeros(len(words) + 1, bool)
    first[np.cumsum(lengths) - lengths] = True
    first = first[:-1]
    before = np.where(first, np.uint64(0), np.roll(words, 1))
    codes, at = np.unique(np.concatenate([words, mix(before * np.uint64(31) + words) | np.uint64(1)]), return_inverse=True)
    return codes, at, first


def _in_ranges(ranges: int):
    """Each block's codes and their counts in all and in target documents, cut into ranges."""
    bounds = np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64)

    def run(batches):
        for batch in batches:
            for block, levels, lengths, distinct, words in zip(*(c.to_pylist() for c in batch.columns)):
                codes, at, _ = _codes(_unpacked_codes(distinct)[_unpacked(words, np.uint32)], np.array(lengths, np.int64))
                level = np.tile(np.repeat(levels, lengths), 2)
                counts = np.stack([np.bincount(at[level >= k], minlength=len(codes)) for k in (1, 2)]).astype(np.uint32)
                cuts = [0, *np.searchsorted(codes, bounds), len(codes)]
                cells = [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                columns = [pa.array([k for k, _, _ in cells], pa.int64()), pa.array([block] * len(cells), pa.int64())]
                columns += [pa.array([pack(x[..., a:b]) for _, a, b in cells], pa.binary()) for pack, x in ((_packed_codes, codes), (_packed, counts))]
                yield pa.RecordBatch.from_arrays(columns, ["range", "block", "codes", "counts"])

    return run


def _together(cells: pa.Table) -> pa.Table:
    """For each block of one range, what all blocks counted of its codes; the first row also has the range's distinct words."""
    own = [_unpacked_codes(c) for c in cells["codes"].to_pylist()]
    counts = np.concatenate([_unpacked(c, np.uint32).reshape(2, -1) for c in cells["counts"].to_pylist()], axis=1)
    codes, at = np.unique(np.concatenate(own), return_inverse=True)
    total = np.stack([np.bincount(at, c, len(codes)) for c in counts]).astype(np.int64)
    vocabulary = int(((codes % np.uint64(2) == 0) & (total[0] > 0)).sum())
    answers = np.split(total[:, at], np.cumsum([len(c) for c in own])[:-1], axis=1)
    columns = [cells["block"], cells["range"], pa.array(map(_packed, answers), pa.binary()), pa.array([vocabulary] + [0] * (len(own) - 1), pa.int64())]
    return pa.table(columns, ["block", "range", "counts", "vocabulary"])


def losses(own: np.ndarray, pairs: np.ndarray, first: np.ndarray, total: int, vocabulary: int) -> np.ndarray:
    """Nats that one model of ``total`` words needs for each word, from the counts of the words and of their pairs."""
    alone = (own + 0.5) / (total + 0.5 * vocabulary)
    before = np.where(first, 0, np.roll(own, 1))
    return -np.log((pairs + SMOOTHING * alone) / (np.maximum(before, pairs) + SMOOTHING))


def score(docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text", others: DataFrame | None = None) -> DataFrame:
    """Return ``id_col``, ``n_words``, ``target_loss``, ``background_loss`` (a word) and ``score``, their difference.

    The lower the score, the closer a document is to the target domain.  Texts without words
    have null losses and a null score.  ``target_ids`` holds the ids of the target domain's documents
    in ``id_col``; null ids match nothing.  ``others`` are scored as well, but not counted in the models.
    """
    marked = target_ids.select(F.col(id_col).alias("id"), F.lit(2).alias("level")).where("id is not null").distinct().checkpoint()
    named = lambda rows: rows.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = named(docs).join(sent_if_small(marked), "id", "left").select("id", "text", F.coalesce("level", F.lit(1)).alias("level"))
    if others is not None:
        texts = texts.union(named(others).withColumn("level", F.lit(0)))
    kind = texts.schema["id"].dataType.simpleString()
    blocks = texts.mapInArrow(_blocks, f"block bigint, ids array<{kind}>, levels array<int>, lengths array<bigint>, distinct binary, words binary, n bigint").checkpoint()

    counted = lambda k: F.coalesce(F.sum(F.aggregate(F.arrays_zip("levels", "lengths"), F.lit(0).cast("bigint"), lambda s, x: s + F.when(x["levels"] >= k, x["lengths"]).otherwise(0))), F.lit(0))
    n, background, target = blocks.agg(F.coalesce(F.sum("n"), F.lit(0)), counted(1), counted(2)).first()
    ranges = max(n // RANGE_WORDS, 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cells = blocks.select("block", "levels", "lengths", "distinct", "words").mapInArrow(_in_ranges(ranges), "range bigint, block bigint, codes binary, counts binary")
    answers = cells.groupBy("range").applyInArrow(_together, "block bigint, range bigint, counts binary, vocabulary bigint").checkpoint()
    vocabulary = answers.agg(F.coalesce(F.sum("vocabulary"), F.lit(0))).first()[0]

    def run(batches):
        for batch in batches:
            for i, (lengths, distinct, words, parts) in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]))):
                lengths = np.array(lengths, np.int64)
                _, at, first = _codes(_unpacked_codes(distinct)[_unpacked(words, np.uint32)], lengths)
                counts = np.concatenate([np.zeros((2, 0), np.int64), *(_unpacked(p["counts"], np.int64).reshape(2, -1) for p in parts or [])], axis=1)
                text = np.repeat(np.arange(len(lengths)), lengths)
                of_target, of_background = (
                    np.bincount(text, losses(*np.split(c[at], 2), first, total, vocabulary), len(lengths)) / np.maximum(lengths, 1) for c, total in ((counts[1], target), (counts[0], background))
                )
                values = [pa.array(v, mask=lengths == 0) for v in (of_target, of_background, of_target - of_background)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[i].values, pa.array(lengths), *values], ["id", "n_words", "target_loss", "background_loss", "score"])

    gathered = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("range", "counts"))).alias("parts"))
    found = blocks.join(gathered, "block", "left").select("ids", "lengths", "distinct", "words", "parts")
    return found.mapInArrow(run, f"id {kind}, n_words bigint, target_loss double, background_loss double, score double").withColumnRenamed("id", id_col)
