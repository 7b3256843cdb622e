"""Nearest neighbours by inner product: a block matrix join on 8-bit codes, settled in double precision."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import corpus_table, workers_ready

NEIGHBOURS = 20
# Query vectors held by one tile, and candidate vectors multiplied with them at once.
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 2048
# Candidates that one task holds against its queries. Each such strip adds up to k rows a query to the merge.
STRIP_VECTORS = 1 << 16


class _Codes:
    """Vectors as 8-bit codes: ``scale * code`` differs from the vector by a known length."""

    def __init__(self, vectors: np.ndarray):
        self.scale = np.abs(vectors).max(axis=1) / 127
        # Whole numbers up to 127 in float32, whose matrix products are exact up to about a thousand dimensions.
        self.code = np.rint(vectors / self.scale[:, None]).astype(np.float32)
        near = self.code * self.scale[:, None]
        self.length = np.linalg.norm(near, axis=1)
        self.error = np.linalg.norm(vectors - near, axis=1)


class _Tile:
    """A block of queries and the best candidates found for each so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.codes = _Codes(vectors)
        self.best: list[list[tuple[float, int]]] = [[] for _ in ids]
        self.least = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        other, own = _Codes(vectors), self.codes
        product = (own.code @ other.code.T) * own.scale[:, None] * other.scale[None, :]
        # |q.c - q'.c'| <= |q'| |c - c'| + |q - q'| |c|, with room for rounding of the product itself.
        slack = own.length[:, None] * other.error[None, :] + own.error[:, None] * (other.length + other.error)[None, :]
        slack += 1e-5 * own.length[:, None] * other.length[None, :]
        low = np.where(self.ids[:, None] == ids[None, :], -np.inf, product - slack)
        bar = self.least
        if len(ids) > self.k:
            bar = np.maximum(bar, np.partition(low, -self.k, axis=1)[:, -self.k])
        q, c = np.nonzero((product + slack >= bar[:, None]) & np.isfinite(low))
        score = np.concatenate(
            [(self.vectors[q[i : i + 65536]] * vectors[c[i : i + 65536]]).sum(axis=1) for i in range(0, max(1, len(q)), 65536)]
        )
        bounds = np.searchsorted(q, np.arange(len(self.ids) + 1))
        found = list(zip((-score).tolist(), ids[c].tolist(), strict=True))
        for i in np.flatnonzero(np.diff(bounds)):
            self.best[i] = heapq.nsmallest(self.k, self.best[i] + found[bounds[i] : bounds[i + 1]])
            if len(self.best[i]) == self.k:
                self.least[i] = -self.best[i][-1][0]

    def rows(self) -> pa.RecordBatch:
        flat = [(int(q), v, -s) for q, best in zip(self.ids, self.best, strict=True) for s, v in best]
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.record_batch(
            [pa.array([r[k] for r in flat], t) for k, t in enumerate(types)], names=["query_id", "vec_id", "score"]
        )


def _multiply(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, cell, ids, vectors = None, None, [], []
        for batch in batches:
            keys = batch.column("cell").to_numpy(zero_copy_only=False)
            asks = batch.column("candidate").to_numpy(zero_copy_only=False)
            names = batch.column("vec_id").to_numpy()
            # The rows come sorted: for each cell its queries, then its candidates.
            change = np.flatnonzero((keys[1:] != keys[:-1]) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *change], [*change, len(keys)], strict=True):
                if keys[a] != cell:
                    if tile:
                        yield tile.rows()
                    tile, cell, ids, vectors = None, keys[a], [], []
                part = batch.column("embedding").slice(a, b - a).flatten()
                part = part.to_numpy(zero_copy_only=False).astype(np.float64).reshape(b - a, -1)
                if not asks[a]:
                    ids.append(names[a:b])
                    vectors.append(part)
                    continue
                if tile is None and ids:
                    tile = _Tile(np.concatenate(ids), np.concatenate(vectors), k)
                for low in range(0, b - a if tile else 0, CANDIDATE_BLOCK):
                    tile.add(names[a:b][low : low + CANDIDATE_BLOCK], part[low : low + CANDIDATE_BLOCK])
        if tile:
            yield tile.rows()

    return run


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors of largest inner product for each query: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``embedding``. Nearest first, equal scores
    by smaller ``vec_id``; a query never finds its own id, and has fewer rows
    where there are fewer candidates. Null or empty vectors, all-zero ones and
    those with null or non-finite components take no part, nor do rows without
    an id; an id that repeats counts once, with its smallest vector. Vectors of
    different lengths are never compared.

    Queries and candidates are dealt to the cells of a grid, each a task's work
    at most. A cell multiplies 8-bit codes; the error bound of the codes rules
    out most pairs, the rest are computed again from the original vectors. The
    result is exact.
    """
    workers_ready(embeddings)

    def usable(rows: DataFrame) -> DataFrame:
        fine = F.expr(
            """vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0)
            and forall(embedding, x -> x is not null and not isnan(x) and abs(x) <> double('infinity'))"""
        )
        return rows.select(F.col("vec_id").cast("long"), "embedding").where(fine).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    asked = usable(queries)
    groups = max(1, -(-asked.count() // QUERY_BLOCK))
    strips = max(1, -(-embeddings.count() // STRIP_VECTORS))

    def dealt(rows: DataFrame, candidate: bool) -> DataFrame:
        across = F.explode(F.sequence(F.lit(0), F.lit((groups if candidate else strips) - 1)))
        own = F.pmod(F.xxhash64("vec_id"), F.lit(strips if candidate else groups))
        spread = rows.withColumns({"own": own, "across": across})
        group, strip = ("across", "own") if candidate else ("own", "across")
        cell = (F.size("embedding").cast("long") * groups + F.col(group)) * strips + F.col(strip)
        return spread.select(cell.alias("cell"), F.lit(candidate).alias("candidate"), "vec_id", "embedding")

    best = (
        dealt(asked, False)
        .unionByName(dealt(usable(embeddings), True))
        .repartition("cell")
        .sortWithinPartitions("cell", "candidate", "vec_id")
        .mapInArrow(_multiply(k), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding among all others."""
    embeddings = corpus_table(spark, root, "embeddings")
    return nearest(embeddings, embeddings.where("vec_id % 20 = 0"))
