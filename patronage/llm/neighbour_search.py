"""Nearest neighbours of chosen vectors by cross-polytope hashing, with exact reranking.

Fast Hadamard transforms with random signs between them act as a random rotation; a
vector's hash is the signed axis nearest to its rotated direction. A table joins two such
hashes. Each query also probes the buckets that its rotated direction comes close to.

The queries and their probes are sent to all tasks, in blocks of bounded size. A task
hashes its own rows, looks up which queries probe their buckets, measures those pairs in
double precision and keeps each query's nearest, so no table of pairs is ever made.

Queries that find fewer rows than wanted in their buckets are then compared with all rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.batches import saved

TABLES = 24
PROBES = 192
SEED = 11
#: Queries that are sent to the tasks at once, and rows that a task compares at once.
QUERY_BLOCK = 10_000
ROW_BLOCK = 1_000
#: Queries whose distances to a block of rows are estimated at once.
ESTIMATE_BLOCK = 500
PAIRS = "query_id long, vec_id long, score double"


def _rotated(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rows of ``x`` (a power of two wide) after a sign flip and a Hadamard transform, three times."""
    for flip in signs:
        x = x * flip
        step = 1
        while step < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, step)
            x = np.concatenate((pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]), axis=2).reshape(len(x), -1)
            step *= 2
        x /= math.sqrt(x.shape[1])
    return x


def _axes(x: np.ndarray, table: int) -> list[np.ndarray]:
    """For both hashes of a table: how far each direction goes along every signed axis."""
    width = 1 << max(1, (x.shape[1] - 1).bit_length())
    wide = np.zeros((len(x), width))
    wide[:, : x.shape[1]] = x / np.linalg.norm(x, axis=1, keepdims=True)
    out = []
    for k in range(2):
        signs = np.random.default_rng([SEED, table, k]).choice([-1.0, 1.0], (3, width))
        y = _rotated(wide, signs)
        out.append(np.concatenate((y, -y), axis=1))
    return out


def buckets(x: np.ndarray, table: int) -> np.ndarray:
    first, second = _axes(x, table)
    return first.argmax(axis=1) * first.shape[1] + second.argmax(axis=1)


def probes(x: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` likeliest buckets of near neighbours, by how little the rotated direction must turn."""
    first, second = ((a.max(axis=1, keepdims=True) - a) ** 2 for a in _axes(x, table))
    count = min(count, first.shape[1] ** 2)
    keep = min(first.shape[1], count)
    near = [np.argpartition(a, keep - 1, axis=1)[:, :keep] for a in (first, second)]
    cost = [np.take_along_axis(a, n, 1) for a, n in zip((first, second), near)]
    total = (cost[0][:, :, None] + cost[1][:, None, :]).reshape(len(x), -1)
    best = np.argpartition(total, count - 1, axis=1)[:, :count]
    return np.take_along_axis(near[0], best // keep, 1) * first.shape[1] + np.take_along_axis(near[1], best % keep, 1)


@dataclass
class QueryBlock:
    """Queries of one dimension, with the queries of each probed bucket for every table."""

    ids: np.ndarray
    vectors: np.ndarray
    probed: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, tables: int, count: int) -> QueryBlock:
        probed = []
        for t in range(tables):
            parts = [probes(vectors[i : i + 256], t, count) for i in range(0, len(vectors), 256)]
            found = np.concatenate(parts)
            order = np.argsort(found, axis=None, kind="stable")
            probed.append((found.ravel()[order].astype(np.int32), (order // found.shape[1]).astype(np.int32)))
        return cls(ids, vectors, probed)

    def candidates(self, x: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """(queries x rows) whether a row of another id lies in a bucket that the query probes."""
        met = np.zeros((len(self.ids), len(x)), bool)
        for table, (keys, queries) in enumerate(self.probed):
            own = buckets(x, table)
            low, high = np.searchsorted(keys, own, "left"), np.searchsorted(keys, own, "right")
            counts = high - low
            at = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            met[queries[at], np.repeat(np.arange(len(x)), counts)] = True
        return met & (self.ids[:, None] != ids)


@dataclass
class ExactBlock:
    """Queries of one dimension that are compared with every row."""

    ids: np.ndarray
    vectors: np.ndarray
    k: int

    def candidates(self, x: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """(queries x rows) whether a row can be among the query's ``k`` nearest of these rows.

        Squared distances come from one matrix product; a row is left out only if ``k`` others
        are nearer by more than the rounding error of that product and of the final distances.
        """
        met = self.ids[:, None] != ids
        if len(x) <= self.k:
            return met
        own = (x**2).sum(axis=1)
        for i in range(0, len(self.ids), ESTIMATE_BLOCK):
            part = slice(i, i + ESTIMATE_BLOCK)
            lengths = (self.vectors[part] ** 2).sum(axis=1)[:, None] + own
            far = lengths - 2 * self.vectors[part] @ x.T
            error = 8 * (x.shape[1] + 8) * np.finfo(float).eps * lengths
            most = np.partition(np.where(met[part], far + error, np.inf), self.k - 1, axis=1)[:, self.k - 1 : self.k]
            met[part] &= ~(far - error > most)
        return met


def _nearest(query: np.ndarray, row: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest rows of each query; ties go to the smaller id."""
    order = np.lexsort((row, score, query))
    query, row, score = query[order], row[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query, "left")
    return query[place < k], row[place < k], score[place < k]


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, v) of the rows whose vector has a direction: no null or non-finite component, and not all zero."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    chosen = vectors.select(F.col(id_col).cast("long").alias("id"), F.when(finite & F.exists(v, lambda c: c != 0), v).alias("v"))
    return chosen.where("id IS NOT NULL AND v IS NOT NULL")


def _search(rows: DataFrame, asked: DataFrame, k: int, build: Callable[[np.ndarray, np.ndarray], QueryBlock | ExactBlock]) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest candidates of each query, which ``build`` makes ready from ids and vectors."""
    spark = rows.sparkSession
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    parts = []
    for b in range(blocks):
        held = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).collect()
        by_size: dict[int, list] = {}
        for r in sorted(held):
            by_size.setdefault(len(r["v"]), []).append(r)
        made = {
            size: build(np.array([r["id"] for r in own], np.int64), np.array([r["v"] for r in own]))
            for size, own in by_size.items()
        }
        sent = spark.sparkContext.broadcast(made)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            best = {size: (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)) for size in sent.value}
            for batch in batches:
                sizes = np.diff(batch.column(1).offsets.to_numpy())
                for size, block in sent.value.items():
                    which = np.flatnonzero(sizes == size)
                    for start in range(0, len(which), ROW_BLOCK):
                        part = batch.take(pa.array(which[start : start + ROW_BLOCK]))
                        ids = part.column(0).to_numpy()
                        x = part.column(1).flatten().to_numpy().reshape(-1, size)
                        query, row = np.nonzero(block.candidates(x, ids))
                        score = np.concatenate(
                            [np.sqrt(((block.vectors[query[i : i + 50_000]] - x[row[i : i + 50_000]]) ** 2).sum(axis=1)) for i in range(0, len(query), 50_000)]
                            or [np.zeros(0)]
                        )
                        joined = zip(best[size], (block.ids[query], ids[row], score))
                        best[size] = _nearest(*(np.concatenate(pair) for pair in joined), k)
            for query, row, score in best.values():
                yield pa.RecordBatch.from_pydict({"query_id": pa.array(query), "vec_id": pa.array(row), "score": pa.array(score)})

        parts.append(rows.mapInArrow(search, PAIRS))
    found = reduce(DataFrame.unionByName, parts)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tables: int = TABLES,
    probe_count: int = PROBES,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows of ``vectors`` found for each row of ``queries``.

    ``score`` is the Euclidean distance of the vectors as given. A query's own id is never
    among its neighbours; ties go to the smaller id. Only vectors of equal length are
    compared. Null, zero and non-finite vectors take no part. A query gets fewer than ``k``
    rows only if there are no more to compare it with.
    """
    rows, asked = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)
    found = saved(_search(rows, asked, k, lambda ids, x: QueryBlock.build(ids, x, tables, probe_count)), "neighbours")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = saved(asked.join(full, "id", "left_anti"), "neighbours-short")
    if short.isEmpty():
        return found
    exact = _search(rows, short, k, lambda ids, x: ExactBlock(ids, x, k))
    return found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").select(found.columns).unionByName(exact)
