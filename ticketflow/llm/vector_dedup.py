"""Near-duplicate vectors within labels, by random-hyperplane sign hashing in several tables.

In each table a vector's code holds the signs of its products with random planes. Vectors of a label
that share a code in any table are compared by exact cosine, in double precision and in blocks, so
that a code shared by many vectors is split over many tasks. A pair found in several tables counts in
the first one only. Each block passes on link counts and one edge per vector, never its pairs.

With 10 planes in 18 tables, a pair with a cosine of just 0.93 is found with a probability of 0.997,
one of 0.97 with more than 0.99999. Equal vectors are one from the start, whatever their number.

Vectors that are null, zero, or hold null or non-finite components, and those without a label, link
with nothing; each is its own component. Vectors of different lengths are never compared. Repeated
rows count as vectors of their own. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.components import connected_components
from ticketflow.llm.vectors import matrix, usable
from ticketflow.plans.joins import join_small
from ticketflow.plans.storage import new_folder, write_parquet

TABLES, PLANES = 18, 10
#: Vectors of one code in a block, and rows that a task compares at a time, on average.
BLOCK, TASK_ROWS = 1024, 20_000


def _codes(seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = {}
        for batch in batches:
            codes = np.zeros((len(batch), TABLES), np.int32)
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                if size not in planes:
                    planes[size] = np.random.default_rng([seed, size]).standard_normal((size, TABLES * PLANES))
                rows = np.flatnonzero(sizes == size)
                signs = matrix(batch.column("embedding").take(pa.array(rows))) @ planes[size] > 0
                codes[rows] = signs.reshape(len(rows), TABLES, PLANES) @ (1 << np.arange(PLANES))
            offsets = pa.array(np.arange(len(batch) + 1) * TABLES, pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(codes.ravel()))], names=[*batch.schema.names, "codes"])

    return run


def _local_roots(linked: np.ndarray) -> np.ndarray:
    """The smallest member that each member of a small graph reaches."""
    root = np.arange(len(linked))
    while True:
        least = np.minimum(root, np.where(linked, root, len(root)).min(axis=1))
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _linked(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("unit")
        unit, node, copies = (table.column(c).to_numpy() for c in ("unit", "node", "copies"))
        side, at = table.column("side").to_numpy(), table.column("table").to_numpy()
        codes = table.column("codes").combine_chunks().flatten().to_numpy().reshape(-1, TABLES)
        size = table.column("size").to_numpy()
        bounds = np.flatnonzero(np.concatenate(([True], unit[1:] != unit[:-1], [True])))
        vectors = table.column("embedding").combine_chunks()
        nodes, links, roots = [], [], []
        for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
            if hi - lo < 2 or size[lo] != size[hi - 1]:
                continue
            x = matrix(vectors.slice(lo, hi - lo))
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            close = x @ x.T >= threshold
            np.fill_diagonal(close, False)
            if not close.any():
                continue
            a, b = np.nonzero(close)
            first = (codes[lo + a] == codes[lo + b]).argmax(axis=1) == at[lo]
            counted = first & ((side[lo + a] != side[lo + b]) | (side[lo:hi].max() == 0))
            found = np.bincount(a[counted], copies[lo + b[counted]], hi - lo).astype(np.int64)
            some = close.any(axis=1)
            nodes.append(node[lo:hi][some])
            links.append(found[some])
            roots.append(node[lo:hi][_local_roots(close)][some])
        join = lambda parts: np.concatenate(parts) if parts else np.empty(0, np.int64)
        return pa.table({"node": join(nodes), "links": join(links), "root": join(roots)})

    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, seed: int = 5) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (``vec_id, embedding, label``)."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    node = F.when(usable(F.col("embedding")) & F.col("label").isNotNull(), F.xxhash64("label", "embedding"))
    rows = rows.withColumn("node", node)
    distinct = rows.where("node is not null").groupBy("node", "label", "embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    distinct = distinct.withColumn("size", F.size("embedding"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in distinct.schema) + ", codes array<int>"
    coded = write_parquet(distinct.mapInArrow(_codes(seed), kinds), new_folder(spark, "vector-codes"))

    key = ["label", "size", "table", "code"]
    sizes = coded.select("label", "size", F.posexplode("codes").alias("table", "code")).groupBy(*key).count()
    large = write_parquet(sizes.where(F.col("count") > BLOCK).withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int")).drop("count"), new_folder(spark, "large-codes"))
    spread = join_small(coded.select("*", F.posexplode("codes").alias("table", "code")), large, key, "left")
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod("node", blocks).cast("int")
    spread = spread.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    pair = [F.least("own", "other"), F.greatest("own", "other")]
    # In a unit of two blocks, side tells them apart: 1 and 2. Within one block, it is 0.
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    units = spread.withColumn("side", side).withColumn("unit", F.xxhash64(*key, *pair))
    tasks = 1 + coded.count() * TABLES // TASK_ROWS
    units = units.select(F.pmod("unit", F.lit(tasks)).alias("task"), "unit", "node", "copies", "side", "table", "codes", "size", "embedding")
    found = units.groupBy("task").applyInArrow(_linked(threshold), "node long, links long, root long")
    found = write_parquet(found, new_folder(spark, "vector-links"))

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected_components(found, "node", "root").withColumnRenamed("id", "node")
    known = coded.select("node", "copies", "first_id").join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = known.join(smallest, "component").join(links, "node", "left")
    known = known.select("node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    out = rows.select("vec_id", "node").join(known, "node", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
