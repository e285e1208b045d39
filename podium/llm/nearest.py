"""Approximate nearest neighbours by inner product: adaptive scan of vector dimensions.

Vectors are dealt to inverted lists by their nearest centre, and a query reads the lists of
its nearest centres. Within a list most candidates are far away, and a part of their
dimensions is enough to see it: all vectors are turned by one random rotation, which spreads
a distance evenly over the dimensions, and the scan goes through the rotated dimensions in
blocks of columns. After each block, a hypothesis test compares the distance so far, scaled
to all dimensions, with the distance of the k-th best candidate; candidates that are
farther beyond doubt are abandoned. A block is a matrix product of all queries that read a list with its
vectors. Scores of the rest are exact, in double precision.

For inner products, vectors get one more dimension that makes their lengths equal, so the
largest product is the smallest distance.

Centres are fitted on at most ``FIT_ROWS`` vectors; every vector is indexed. A task reads a
bundle of lists for a block of queries. A bundle with many vectors is cut into parts, so a
list with a large share of all vectors is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.joins import materialize

FIT_ROWS = 20_000
FIT_ROUNDS = 8
COLUMNS = 16
CERTAINTY = 2.1
LIST_BLOCK = 4096
QUERY_BLOCK = 1024
ROUNDING = 1e-12


@dataclass(frozen=True)
class VectorLists:
    """Rotation, list centres (rotated) and the largest squared length of all vectors."""

    rotation: np.ndarray
    centres: np.ndarray
    longest: float

    def rotated(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Vectors with the dimension that evens out lengths (0 for queries), rotated."""
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.longest - (vectors**2).sum(1), 0))
        return np.column_stack([vectors, rest]) @ self.rotation

    def nearest_lists(self, rotated: np.ndarray, n: int) -> np.ndarray:
        far = (self.centres**2).sum(1) - 2 * rotated @ self.centres.T
        return np.argsort(far, 1, kind="stable")[:, :n]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(-1, width)


def fit_lists(vectors: DataFrame, width: int, longest: float, n_lists: int) -> VectorLists:
    """k-means centres over a sample drawn by a hash of the id."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS).select("vector").toArrow().combine_chunks()
    random = np.random.default_rng(5)
    rotation = np.linalg.qr(random.standard_normal((width + 1, width + 1)))[0]
    lists = VectorLists(rotation, np.zeros((1, width + 1)), longest)
    points = lists.rotated(_matrix(sample.column("vector").combine_chunks(), width))
    centres = points[random.choice(len(points), min(n_lists, len(points)), replace=False)]
    for _ in range(FIT_ROUNDS):
        near = VectorLists(rotation, centres, longest).nearest_lists(points, 1)[:, 0]
        held = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        centres = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centres)
    return VectorLists(rotation, centres, longest)


def scan_list(
    lists: VectorLists, turned: np.ndarray, asked: np.ndarray, limits: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Places (query, vector) of the pairs of one list that may be among a query's best ``k``.

    ``limits`` has the largest distance of interest per query, and is lowered to that of the k-th best found here.
    """
    width, queries, rows = turned.shape[1], np.arange(len(asked)), np.arange(len(turned))
    far, near = np.zeros((len(queries), len(rows))), np.ones((len(queries), len(rows)), bool)
    for column in range(0, width, COLUMNS):
        seen = min(column + COLUMNS, width)
        one, two = asked[queries, column:seen], turned[rows, column:seen]
        far += (one**2).sum(1)[:, None] + (two**2).sum(1) - 2 * one @ two.T
        doubt = 1 + CERTAINTY / math.sqrt(seen) if seen < width else 1.0
        near &= far * (width / seen) <= (doubt**2 * limits[queries])[:, None]
        open_queries, open_rows = near.any(1), near.any(0)
        if open_queries.sum() * open_rows.sum() < near.size / 2:  # abandoned ones leave the matrix
            queries, rows = queries[open_queries], rows[open_rows]
            far, near = (m[np.ix_(open_queries, open_rows)] for m in (far, near))
    far[~near] = np.inf
    if len(rows) >= k:
        best = np.partition(far, k - 1, axis=1)[:, k - 1]
        limits[queries] = np.minimum(limits[queries], best + ROUNDING * (1 + np.abs(best) + lists.longest))
    query, row = np.nonzero(far <= np.minimum(limits[queries], np.finfo(float).max)[:, None])
    return queries[query], rows[row]


def scan_lists(
    lists: VectorLists,
    query_ids: np.ndarray,
    queries: np.ndarray,
    probed: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    held: np.ndarray,
    k: int,
    copies: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query ids, ids, scores) of each query's best ``k`` in its ``probed`` lists (a row each), itself left
    out, which may be among ``ids`` up to ``copies`` times. ``held`` has the list of each vector, ascending."""
    turned, asked = lists.rotated(vectors), lists.rotated(queries, query=True)
    limits, found = np.full(len(queries), np.inf), []
    for own in np.unique(held):
        first, last = np.searchsorted(held, own), np.searchsorted(held, own, "right")
        asking = np.flatnonzero((probed == own).any(1))
        if len(asking):
            lowered = limits[asking]
            query, row = scan_list(lists, turned[first:last], asked[asking], lowered, k + copies)
            limits[asking] = lowered
            found.append((asking[query], first + row))
    query, row = (np.concatenate([f[i] for f in found] or [np.zeros(0, int)]) for i in (0, 1))
    others = ids[row] != query_ids[query]
    query, row = query[others], row[others]
    scores = (vectors[row] * queries[query]).sum(1)
    order = np.lexsort((ids[row], -scores, query))
    query, row, scores = query[order], row[order], scores[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query_ids[query[best]], ids[row[best]], scores[best]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    probed_share: float = 0.75,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """(query_id, rank, ``id_col``, score): the best ``k`` of ``vectors`` for each query.

    Both tables hold (``id_col``, ``vector_col``); a query never finds its own id. Ties go to
    the smaller id. A repeated row of ``vectors`` is found as often as it occurs; rows that repeat
    an id of ``queries`` are one query, with the smallest of their vectors. Every query reads enough lists
    to find ``k`` others, whichever they are, or all if there are fewer. Vectors that are null, zero, of another length than most, or that hold null or
    non-finite values take no part, nor do rows without id. The number of lists grows with
    the square root of the number of vectors.
    """

    def usable(df: DataFrame) -> DataFrame:
        vector = df[vector_col].cast("array<double>")
        rows = df.select(df[id_col].cast("long").alias("id"), vector.alias("vector"))
        fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
        return rows.where(F.col("id").isNotNull() & fine & F.exists("vector", lambda x: x != 0))

    found = materialize(usable(vectors))
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    widths = found.groupBy(F.size("vector").alias("width")).agg(
        F.count(F.lit(1)).alias("n"), F.max(length).alias("longest")
    )
    common = widths.orderBy(F.col("n").desc(), "width").first()
    result = f"query_id long, `{id_col}` long, score double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, `{id_col}` long, score double")
    width, longest = common.width, common.longest
    found = found.where(F.size("vector") == width)
    n_lists = max(1, round(math.sqrt(common.n) / 2))
    lists = fit_lists(found, width, longest, n_lists)
    probes = math.ceil(probed_share * n_lists)

    def deal(query: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = lists.rotated(_matrix(batch.column("vector"), width), query)
                near = lists.nearest_lists(points, probes if query else 1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(near.tolist(), pa.list_(pa.int64()))], names=["id", "vector", "lists"]
                )

        return run

    dealt = "id long, vector array<double>, lists array<long>"
    bundles = math.ceil(common.n / LIST_BLOCK)
    held = found.mapInArrow(deal(False), dealt)
    held = materialize(held.withColumn("bundle", F.col("lists")[0] % bundles))
    filled = sorted(r["count"] for r in held.groupBy(F.col("lists")[0]).count().collect())
    copies = found.groupBy("id").count().agg(F.max("count")).first()[0]  # of a query itself, which don't count
    smallest = np.cumsum([0] * (n_lists - len(filled)) + filled)
    probes = min(n_lists, max(probes, int(np.searchsorted(smallest, k + copies)) + 1))
    asked = usable(queries).where(F.size("vector") == width).groupBy("id").agg(F.min("vector").alias("vector"))
    asked = asked.mapInArrow(deal(True), dealt)
    reads = F.array_distinct(F.transform("lists", lambda i: i % bundles))
    asked = materialize(asked.withColumn("bundle", F.explode(reads)))
    blocks = (
        held.groupBy("bundle").agg(F.ceil(F.count(F.lit(1)) / (2 * LIST_BLOCK)).alias("parts"))
        .join(asked.groupBy("bundle").agg(F.ceil(F.count(F.lit(1)) / QUERY_BLOCK).alias("turns")), "bundle")
    )

    def blocked(df: DataFrame, own: str, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        mine = F.pmod(F.xxhash64("id"), F.col(own))
        return df.join(blocks, "bundle").select(*df.columns, mine.alias(own[:-1]), every.alias(other[:-1]))

    def scan(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        if not candidates.num_rows or not wanted.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], ["query_id", id_col, "score"])
        own = np.asarray(candidates.column("lists").combine_chunks().flatten())
        order = np.argsort(own, kind="stable")
        ids = np.asarray(candidates.column("id"))[order]
        rows = _matrix(candidates.column("vector").combine_chunks(), width)[order]
        targets = _matrix(wanted.column("vector").combine_chunks(), width)
        near = np.asarray(wanted.column("lists").combine_chunks().flatten()).reshape(len(targets), -1)
        hits = scan_lists(lists, np.asarray(wanted.column("id")), targets, near, ids, rows, own[order], k, copies)
        return pa.table(dict(zip(["query_id", id_col, "score"], hits, strict=True)))

    key = ["bundle", "part", "turn"]
    hits = (
        blocked(held, "parts", "turns").groupBy(*key)
        .cogroup(blocked(asked, "turns", "parts").groupBy(*key))
        .applyInArrow(scan, result)
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), id_col)
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", id_col, "score")
