"""Nearest vectors by inner product with an inverted multi-index.

Each vector is quantised in two halves by a codebook of its own, and the pair of centroids is its
cell. For a query, a heap walks through pairs of centroids in the order of their summed distance to
the query's halves, until the cells passed hold enough vectors; these are ranked by their exact inner
product in double precision. How many are enough is measured when the index is built: the smallest
share of the vectors with which sampled queries reach ``recall`` of their nearest neighbours.

Codebooks and that share come from at most ``sample_rows`` vectors, chosen by a seeded hash. All
vectors are indexed. Vectors that are null, zero or hold null or non-finite components take no part,
nor do those whose length differs from the most frequent one. Rows that share the query's id are not its
candidates. Equal scores go to the smaller id. An empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.llm.sampling import hashed_sample
from ticketflow.llm.vectors import matrix, usable
from ticketflow.plans.storage import new_folder, write_parquet

#: Vectors that a block of cells holds at most, and queries that meet it in one task, on average.
BLOCK, QUERIES = 8192, 2048


def _squared(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] - 2 * x @ centroids.T + (centroids * centroids).sum(1)


def _codebook(x: np.ndarray, size: int, seed: int, rounds: int = 10) -> np.ndarray:
    """Centroids by k-means."""
    centroids = x[np.random.default_rng(seed).choice(len(x), min(size, len(x)), replace=False)].copy()
    for _ in range(rounds):
        near = _squared(x, centroids).argmin(1)
        for k in np.unique(near):
            centroids[k] = x[near == k].mean(0)
    return centroids


class MultiIndex:
    """Two codebooks, the number of vectors in each cell, and how many a query passes."""

    def __init__(self, sample: np.ndarray, size: int, seed: int = 3):
        self.half = sample.shape[1] // 2
        self.books = [_codebook(part, size, seed) for part in (sample[:, : self.half], sample[:, self.half :])]
        self.counts, self.enough = None, 0

    def distances(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _squared(x[:, : self.half], self.books[0]), _squared(x[:, self.half :], self.books[1])

    def cells(self, x: np.ndarray) -> np.ndarray:
        one, two = self.distances(x)
        return one.argmin(1) * len(self.books[1]) + two.argmin(1)

    def walk(self, one: np.ndarray, two: np.ndarray) -> Iterator[int]:
        """All cells, nearest first, for the distances of a query's halves to the centroids."""
        by_one, by_two, width = one.argsort(), two.argsort(), len(two)
        heap = [(one[by_one[0]] + two[by_two[0]], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield int(by_one[i]) * width + int(by_two[j])
            if j + 1 < width:
                heapq.heappush(heap, (one[by_one[i]] + two[by_two[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(one):
                heapq.heappush(heap, (one[by_one[i + 1]] + two[by_two[0]], i + 1, 0))

    def probed(self, x: np.ndarray) -> Iterator[list[int]]:
        """The cells that each query passes until they hold enough vectors."""
        for one, two in zip(*self.distances(x), strict=True):
            cells, held = [], 0
            for cell in self.walk(one, two):
                if self.counts[cell]:
                    cells.append(cell)
                    held += self.counts[cell]
                if held >= self.enough:
                    break
            yield cells

    def needed_share(self, sample: np.ndarray, nearest: int, recall: float, queries: int = 300) -> float:
        """The share of the sample that holds ``recall`` of the sampled queries' nearest neighbours."""
        cells, queries = self.cells(sample), min(queries, len(sample))
        counts = np.bincount(cells, minlength=len(self.books[0]) * len(self.books[1]))
        scores = sample[:queries] @ sample.T
        scores[np.arange(queries), np.arange(queries)] = -np.inf
        top = np.argsort(-scores, axis=1)[:, : min(nearest, len(sample) - 1)]
        passed = np.empty(top.shape)
        for q, (one, two) in enumerate(zip(*self.distances(sample[:queries]), strict=True)):
            order = np.fromiter(self.walk(one, two), np.int64)
            until = np.empty(len(order))
            until[order] = np.cumsum(counts[order])
            passed[q] = until[cells[top[q]]]
        return float(np.quantile(passed, recall)) / len(sample) if top.size else 1.0


def _blocks_of_cells(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first block of each cell, and the number of blocks that a large cell is split into."""
    first, parts, block, held = np.zeros(len(counts), np.int64), np.ones(len(counts), np.int64), 0, 0
    for cell, n in enumerate(counts):
        if held and held + n > BLOCK:
            block, held = block + 1, 0
        first[cell], held = block, held + n
        if n > BLOCK:
            parts[cell] = -(-n // BLOCK)
            block, held = block + parts[cell], 0
    return first, parts


def _entries(index: MultiIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = index.cells(matrix(batch.column("embedding"))) if len(batch) else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], names=["vec_id", "embedding", "cell"])

    return run


def _probes(index: MultiIndex, first: np.ndarray, parts: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, block, cells = [], [], []
            for q, probed in enumerate(index.probed(matrix(batch.column("embedding"))) if len(batch) else ()):
                by_block = {}
                for cell in probed:
                    for part in range(parts[cell]):
                        by_block.setdefault(int(first[cell]) + part, []).append(cell)
                row += [q] * len(by_block)
                block += by_block
                cells += by_block.values()
            taken = batch.take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(block, pa.int64()), pa.array(cells, pa.list_(pa.int64()))], names=["vec_id", "embedding", "block", "cells"])

    return run


def _best(nearest: int, cells: int):
    def run(entries: pa.Table, queries: pa.Table) -> pa.Table:
        ids, query_ids = entries.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
        out = []
        if len(ids) and len(query_ids):
            x, q, cell = matrix(entries.column("embedding")), matrix(queries.column("embedding")), entries.column("cell").to_numpy()
            for at in range(0, len(q), 256):
                scores = q[at : at + 256] @ x.T
                for k, row in enumerate(scores, at):
                    open_ = np.zeros(cells, bool)
                    open_[queries.column("cells")[k].values.to_numpy()] = True
                    found = np.flatnonzero(open_[cell] & (ids != query_ids[k]))
                    if len(found) > nearest:
                        least = np.partition(row[found], -nearest)[-nearest]
                        found = found[row[found] >= least - 1e-9 * max(1.0, abs(least))]
                    exact = (x[found] * q[k]).sum(1)  # equal vectors get equal scores
                    order = np.lexsort((ids[found], -exact))[:nearest]
                    out.append((np.full(len(order), query_ids[k]), ids[found][order], exact[order]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = 20, recall: float = 0.97, sample_rows: int = 16_384, seed: int = 3) -> DataFrame:
    """The ``nearest`` rows of ``vectors`` for each row of ``queries`` (both ``vec_id, embedding``).

    Returns ``query_id, rank`` (from 1), ``vec_id, score``.
    """
    spark = vectors.sparkSession
    both = [t.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()) for t in (vectors, queries)]
    sizes = both[0].groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    entries, asked = (t.where(F.size("embedding") == sizes["n"]) for t in both)
    sample = hashed_sample(entries, F.xxhash64("vec_id", F.lit(seed)), sample_rows, sizes["count"]).select("embedding").toArrow()
    sample = matrix(sample.column("embedding"))
    # Cells hold about as many vectors as there are cells.
    index = MultiIndex(sample, int(np.clip(round(sizes["count"] ** 0.25), 2, 256)), seed)
    entries = write_parquet(entries.mapInArrow(_entries(index), f"vec_id long, embedding {entries.schema['embedding'].dataType.simpleString()}, cell long"), new_folder(spark, "vector-cells"))
    cells = len(index.books[0]) * len(index.books[1])
    index.counts = np.zeros(cells, np.int64)
    for row in entries.groupBy("cell").count().collect():
        index.counts[row["cell"]] = row["count"]
    index.enough = index.needed_share(sample, nearest, recall) * sizes["count"]

    first, parts = _blocks_of_cells(index.counts)
    place = spark.createDataFrame([(c, int(first[c]), int(parts[c])) for c in np.flatnonzero(index.counts).tolist()], "cell long, first long, parts long")
    groups = 1 + asked.count() // QUERIES
    entries = entries.join(F.broadcast(place), "cell").withColumn("block", F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts")))
    entries = entries.select("vec_id", "embedding", "cell", "block", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    kinds = f"vec_id long, embedding {asked.schema['embedding'].dataType.simpleString()}, block long, cells array<long>"
    asked = asked.mapInArrow(_probes(index, first, parts), kinds).withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
    found = entries.groupBy("block", "group").cogroup(asked.groupBy("block", "group")).applyInArrow(_best(nearest, cells), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
