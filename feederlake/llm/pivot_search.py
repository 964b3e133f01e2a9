"""Exact search for the vectors of largest inner product, with pivot-table elimination.

A table holds every vector's distances to a few pivot vectors.  By the triangle
inequality, the difference of two vectors' distances to a pivot is a lower bound of
their own distance, and the largest over all pivots is the best one.  Together with
the vectors' lengths it bounds their inner product from above.  A query takes
candidates in the order of that bound and stops at the first bound that its found
scores exceed.

Queries go to the tasks in blocks of bounded size.  A task reads its part of the
table once per block and keeps each query's best so far, so vectors are never
shuffled; only the best of each task are, to be merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

NEIGHBOURS = 5
QUERY_STEP = 50
SCALE = 256
PIVOTS = 16
NUMBERS_PER_BLOCK = 1 << 21
_EVALUATED_AT_ONCE = 512


def nearest_vectors(embeddings: DataFrame, neighbours: int = NEIGHBOURS, query_step: int = QUERY_STEP) -> DataFrame:
    """The best ``neighbours`` of every query: query_id, rank (from 1), vec_id and score.

    Queries are the rows whose vec_id is divisible by ``query_step``; a query's
    candidates are all other rows.  A component x counts as floor(256 * x).  The
    score is the integer inner product, and ties go to the smaller vec_id.  A query
    row that occurs several times is searched once, and its copies aren't its
    candidates; rows that share a vec_id but not the vector are queries of their own,
    each with its own ranks, and candidates of each other.  Null vectors and vectors
    with null or non-finite components take no part, and vectors of different
    dimensions aren't compared.  Other columns play no role.
    """
    sound = F.expr("embedding is not null and not exists(embedding, x -> x is null or isnan(x) "
                   "or abs(double(x)) = double('infinity'))")
    vectors = embeddings.where(sound & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.size("embedding").alias("dimension"),
        F.expr(f"transform(embedding, x -> floor({SCALE} * double(x)))").alias("vector"))
    pivots: dict[int, list] = {}
    for row in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect():
        pivots.setdefault(row.dimension, []).append(row.vector)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dimension, batch in _by_dimension(batches):
            apart = _distances(_matrix(batch, "vector"), np.array(pivots.get(dimension, []), dtype=np.int64))
            yield pa.record_batch([*batch.columns, pa.array(list(apart), pa.list_(pa.float64()))],
                                  names=[*batch.schema.names, "distances"])

    table = stored(vectors.mapInArrow(measure, "vec_id long, dimension int, vector array<long>, distances array<double>"),
                   "pivot-table")
    queries = table.where(F.col("vec_id") % query_step == 0).distinct()
    numbers = queries.agg(F.sum(F.col("dimension") + PIVOTS)).first()[0] or 0
    blocks = max(1, math.ceil(numbers / NUMBERS_PER_BLOCK))
    block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks))
    return reduce(DataFrame.unionByName, [_search(table, queries.where(block == n), neighbours) for n in range(blocks)])


def _search(table: DataFrame, queries: DataFrame, neighbours: int) -> DataFrame:
    """The result for one block of queries, stored, so that the block can be let go."""
    asked = queries.toArrow().combine_chunks().to_batches()
    sent = table.sparkSession.sparkContext.broadcast(
        {dimension: (batch.column("vec_id").to_numpy(), _matrix(batch, "vector"), _matrix(batch, "distances"))
         for dimension, batch in _by_dimension(asked)})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, dtype=np.int64)
        best = {dimension: [(none, none)] * len(ids) for dimension, (ids, _, _) in sent.value.items()}
        for dimension, batch in _by_dimension(batches):
            if dimension in best:
                better_products(best[dimension], *sent.value[dimension], batch.column("vec_id").to_numpy(),
                                _matrix(batch, "vector"), _matrix(batch, "distances"), neighbours)
        for dimension, found in best.items():
            counts = [len(ids) for ids, _ in found]
            yield pa.record_batch({
                "dimension": np.full(sum(counts), dimension, dtype=np.int32),
                "query": np.repeat(np.arange(len(found)), counts), "query_id": np.repeat(sent.value[dimension][0], counts),
                "vec_id": np.concatenate([ids for ids, _ in found]), "score": np.concatenate([s for _, s in found])})

    found = table.mapInArrow(search, "dimension int, query long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("dimension", "query").orderBy(F.desc("score"), "vec_id"))
    result = stored(found.withColumn("rank", rank).where(F.col("rank") <= neighbours)
                    .select("query_id", "rank", "vec_id", "score"), "nearest-vectors")
    sent.destroy()
    return result


def _by_dimension(batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        dimensions = batch.column("dimension").to_numpy()
        for dimension in np.unique(dimensions):
            yield int(dimension), batch.filter(pa.array(dimensions == dimension))


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """A column of arrays of one length, one per line."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distances of every vector to every pivot."""
    return np.stack([np.sqrt(((vectors - pivot).astype(float) ** 2).sum(axis=1)) for pivot in pivots], axis=1) \
        if len(pivots) else np.zeros((len(vectors), 1))


def better_products(found, query_ids, queries, own, ids, vectors, table, neighbours) -> None:
    """Bring ``found``, each query's best vec_ids and scores, up to date with more vectors.

    ``own`` and ``table`` hold the distances of the queries and of the vectors to the pivots."""
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(vectors.shape[1], 1)
    kind = np.float64 if largest < 2 ** 53 else np.int64  # both are exact; floating point is faster
    norms = (vectors.astype(float) ** 2).sum(axis=1)
    vectors, queries = vectors.astype(kind), queries.astype(kind)
    slack = 1.0 + 1e-9 * (largest + float(norms.max(initial=0)))
    for row, query in enumerate(queries):
        best, scores = found[row]
        apart = np.abs(table - own[row]).max(axis=1)
        bound = (norms + float((query.astype(float) ** 2).sum()) - apart ** 2) / 2 + slack
        left = np.flatnonzero(bound >= scores[-1]) if len(scores) == neighbours else np.arange(len(ids))
        left = left[np.argsort(-bound[left])]
        for at in range(0, len(left), _EVALUATED_AT_ONCE):
            if len(scores) == neighbours and scores[-1] > bound[left[at]]:
                break
            more = left[at:at + _EVALUATED_AT_ONCE]
            itself = ids[more] == query_ids[row]
            if itself.any():
                more = more[~(itself & (vectors[more] == query).all(axis=1))]
            best = np.concatenate([best, ids[more]])
            scores = np.concatenate([scores, (vectors[more] @ query).astype(np.int64)])
            first = np.lexsort((best, -scores))[:neighbours]
            best, scores = best[first], scores[first]
        found[row] = best, scores
