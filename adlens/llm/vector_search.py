"""Exact nearest vectors by inner product, with a table of distances to pivots.

For a pivot p, the distance of q and v is at least |d(q, p) - d(v, p)|, and the greatest of
these over many pivots bounds the inner product of q and v from above.  The candidates with the
highest bounds are evaluated first.  Of the others, only those whose bound reaches the k-th best product found
so far can enter the result and are evaluated.

Queries and candidates meet in blocks of bounded size, so neither side is ever whole in a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS, QUERY_BLOCK, BLOCK, STEP = 64, 1024, 2048, 128


def _matrix(column, dims: int, kind=np.int64) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(flat.flatten(), kind).reshape(len(column), dims)


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    if not len(pivots):
        return np.zeros((len(vectors), 0))
    return np.stack([np.linalg.norm(vectors - p, axis=1) for p in pivots.astype(float)], axis=1)


def best(query: np.ndarray, own_id, to_pivots: np.ndarray, ids: np.ndarray, vectors: np.ndarray, table: np.ndarray, norms: np.ndarray, k: int):
    """Ids and products of the k best candidates; the smaller id wins a tie.  ``table`` has a row for each pivot."""
    length = np.sqrt(float(query @ query))
    bound = length * norms
    if len(table):
        apart = np.abs(table - to_pivots[:, None]).max(axis=0)
        bound = np.minimum(bound, (length**2 + norms**2 - apart**2) / 2)
    bound = bound + 1 + 1e-9 * (length**2 + norms**2)  # more than rounding can take off
    left, first = np.flatnonzero(ids != own_id), max(STEP, k)
    if len(left) > first:
        promising = left[np.argpartition(bound[left], -first)[-first:]]
        left = left[bound[left] >= np.partition(vectors[promising] @ query, -k)[-k]]
    products = vectors[left] @ query
    if len(left) > k:
        high = products >= np.partition(products, -k)[-k]
        left, products = left[high], products[high]
    kept = np.lexsort((ids[left], -products))[:k]
    return ids[left[kept]], products[kept].astype(np.int64)


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024) -> DataFrame:
    """The k highest inner products of each query row with all other rows.

    ``is_query`` is a condition on ``id``, the row's id.  Components are turned into floor(scale * x) first.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; fewer rows if there are fewer candidates.  Vectors that are null or hold
    null or non-finite components take no part, and vectors only meet those of their own length.
    Rows with the query's id are not its candidates.
    """
    x = F.col(vector_col)
    sound = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long"))
    rows = vectors.where(sound).select(F.col(id_col).cast("long").alias("id"), whole.alias("v")).where("id is not null").withColumn("dims", F.size("v"))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()  # the pivots
    pivots = {d: np.array([r.v for r in sample if r.dims == d], np.int64).reshape(-1, d) for d in {r.dims for r in sample}}

    n, queries = rows.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, query_blocks = -(-n // BLOCK) or 1, -(-queries // QUERY_BLOCK) or 1
    in_all = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    candidates = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("query_block", in_all(query_blocks))
    asked = rows.where(is_query).withColumn("query_block", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int")).withColumn("block", in_all(blocks))

    def search(asked: pa.Table, there: pa.Table) -> pa.Table:
        found = ([], [], [])
        if len(asked) and len(there):
            dims = asked.column("dims")[0].as_py()
            ids, own = there.column("id").to_numpy(), asked.column("id").to_numpy()
            v, q = _matrix(there.column("v"), dims), _matrix(asked.column("v"), dims)
            own_pivots = pivots.get(dims, np.zeros((0, dims)))
            far, to_pivots = np.ascontiguousarray(distances(v, own_pivots).T), distances(q, own_pivots)
            norms = np.linalg.norm(v.astype(float), axis=1)
            if norms.max() * np.linalg.norm(q.astype(float), axis=1).max() < 2**53:  # then floats hold all products exactly and are faster
                v, q = v.astype(float), q.astype(float)
            for i in range(len(q)):
                top_ids, top = best(q[i], own[i], to_pivots[i], ids, v, far, norms, k)
                found[0].append(np.full(len(top), own[i])), found[1].append(top_ids), found[2].append(top)
        return pa.table({c: pa.array(np.concatenate(f) if f else [], pa.int64()) for c, f in zip(("query_id", "vec_id", "score"), found)})

    keys = ["dims", "block", "query_block"]
    found = asked.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
