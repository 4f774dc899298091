"""Hard negatives: rows of another label that score close to, but below, an anchor's true neighbours.

A score is the inner product with the anchor. Most rows are ruled out without computing it: each
vector is cut into segments, and the mean and deviation of every segment are stored. For two vectors,
the product of the means plus or minus the product of the deviations bounds a segment's share of the
inner product. Rows that these bounds leave open are looked at in half as long segments, and so on;
only what is left is scored exactly. So results equal those of scoring all rows.

Anchors meet the rows in blocks. A task holds one block of each side, whatever the number of rows of
a label, and passes on only the best few rows of each anchor.

Rows with a null id or label, a null vector or null or non-finite components take no part, nor do
vectors whose length differs from the most frequent one. Zero vectors take part. An anchor's own id is
never its positive or negative. Rows that repeat an id count once: the one with the smallest label, then
the smallest vector. Equal scores go to the smaller id. An empty table gives an empty result. Scores of
whole-number vectors are exact up to 2^53.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.llm.vectors import finite, matrix
from ticketflow.plans.storage import new_folder, write_parquet

#: Rows of a block at most, and rows below which a block isn't split further to use all cores.
BLOCK, LEAST = 65_536, 4096
#: Numbers of segments, from coarse to fine.
SEGMENTS = (4, 8, 16, 32)


class Summaries:
    """Means and deviations of the segments of each row of ``x``, for every number of segments."""

    def __init__(self, x: np.ndarray):
        self.levels = []
        for count in SEGMENTS:
            if count >= x.shape[1]:
                break
            starts = np.arange(count) * x.shape[1] // count
            sizes = np.diff(starts, append=x.shape[1])
            mean = np.add.reduceat(x, starts, axis=1) / sizes
            spread = np.sqrt(np.add.reduceat((x - np.repeat(mean, sizes, axis=1)) ** 2, starts, axis=1))
            self.levels.append((mean * np.sqrt(sizes), spread))
        self.norms = np.sqrt((x * x).sum(axis=1))

    def bounds(self, level: int, rows: np.ndarray, other: Summaries, at: int) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest inner product that ``rows`` can have with row ``at`` of ``other``."""
        (mean, spread), (mean_of, spread_of) = self.levels[level], other.levels[level]
        middle, reach = mean[rows] @ mean_of[at], spread[rows] @ spread_of[at]
        reach += 1e-9 * (1 + self.norms[rows] * other.norms[at])  # rounding errors
        return middle - reach, middle + reach


def _best(scores: np.ndarray, ids: np.ndarray, wanted: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:wanted]


def _positives(wanted: int):
    """For one anchor: ids and scores of the best rows with its label."""

    def find(rows, summaries, anchors, anchor_summaries, at):
        open_ = np.flatnonzero((rows.label == anchors.label[at]) & (rows.ids != anchors.ids[at]))
        for level in range(len(summaries.levels)):
            if len(open_) <= wanted:
                break
            least, most = summaries.bounds(level, open_, anchor_summaries, at)
            open_ = open_[most >= np.partition(least, -wanted)[-wanted]]
        scores = (rows.x[open_] * anchors.x[at]).sum(axis=1)
        best = _best(scores, rows.ids[open_], wanted)
        return [(rows.ids[open_][best], scores[best])]

    return find


def _negatives(wanted: int, least_percent: float, most_percent: float):
    """For each positive of one anchor: ids and scores of the best rows of other labels in the wanted range."""

    def find(rows, summaries, anchors, anchor_summaries, at):
        goals = anchors.table.column("goals")[at].values.to_numpy(zero_copy_only=False)
        low, high = least_percent * goals / 100, most_percent * goals / 100
        open_ = np.flatnonzero((rows.label != anchors.label[at]) & (rows.ids != anchors.ids[at]))
        for level in range(len(summaries.levels)):
            least, most = summaries.bounds(level, open_, anchor_summaries, at)
            useful = np.zeros(len(open_), bool)
            for lo, hi in zip(low, high, strict=True):
                inside = least[(least >= lo) & (most <= hi)]
                if len(inside) >= wanted:
                    lo = np.partition(inside, -wanted)[-wanted]
                useful |= (most >= lo) & (least <= hi)
            open_ = open_[useful]
        scores, ids, found = (rows.x[open_] * anchors.x[at]).sum(axis=1), rows.ids[open_], []
        for goal in goals:
            fits = np.flatnonzero((least_percent * goal <= 100 * scores) & (100 * scores <= most_percent * goal))
            fits = fits[_best(scores[fits], ids[fits], wanted)]
            found.append((ids[fits], scores[fits]))
        return found

    return find


class _Block:
    """Rows of a task as arrays, each id once."""

    def __init__(self, table: pa.Table):
        ids, x, label = table.column("vec_id").to_numpy(), matrix(table.column("embedding")), table.column("label").to_numpy()
        if len(np.unique(ids)) < len(ids):
            order = np.lexsort((*x.T[::-1], label, ids))
            order = order[np.concatenate(([True], ids[order][1:] != ids[order][:-1]))]
            table, ids, x, label = table.take(pa.array(order)), ids[order], x[order], label[order]
        self.table, self.ids, self.x, self.label = table, ids, x, label


def _search(find: Callable):
    """Run ``find`` for every anchor of a block against the rows of another block."""

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        if len(rows) and len(anchors):
            rows, anchors = _Block(rows), _Block(anchors)
            summaries, anchor_summaries = Summaries(rows.x), Summaries(anchors.x)
            for at, anchor in enumerate(anchors.ids):
                for goal, (ids, scores) in enumerate(find(rows, summaries, anchors, anchor_summaries, at)):
                    out.append((np.full(len(ids), anchor), np.full(len(ids), goal), ids, scores))
        kinds = (np.int64, np.int64, np.int64, np.float64)
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.empty(0, k) for k in kinds]
        return pa.table(dict(zip(("anchor_id", "goal", "vec_id", "score"), columns, strict=True)))

    return run


def _best_rows(rows: DataFrame, anchors: DataFrame, groups: int, blocks: int, find: Callable, wanted: int) -> DataFrame:
    """The ``wanted`` best rows over all blocks for every anchor and goal, with their ``rank``."""
    spread = rows.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    asked = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    spread = spread.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    asked = asked.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
    found = spread.groupBy("block", "group").cogroup(asked.groupBy("block", "group")).applyInArrow(
        _search(find), "anchor_id long, goal long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "goal").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= wanted)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least_percent: float = 50, most_percent: float = 95
) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (``vec_id, embedding, label``) that ``is_anchor`` selects.

    An anchor's positives are the best other rows of its label. For each of them, the best rows of other
    labels that score from ``least_percent`` to ``most_percent`` of the positive's score are returned:
    ``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score, negative_score``.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite(F.col("embedding")))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.col("label").cast("long").alias("label"), is_anchor.alias("is_anchor"))
    rows = write_parquet(rows, new_folder(spark, "labelled-vectors"))
    sizes = rows.groupBy(F.size("embedding").alias("n")).agg(F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors"))
    most = sizes.orderBy(F.desc("rows"), "n").first()
    if most is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double")
    rows = rows.where(F.size("embedding") == most["n"])
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    groups = 1 + most["anchors"] // BLOCK
    blocks = max(1 + most["rows"] // BLOCK, min(spark.sparkContext.defaultParallelism, most["rows"] // LEAST))

    near = _best_rows(rows, anchors, groups, blocks, _positives(positives), positives)
    near = write_parquet(near.select("anchor_id", "vec_id", "score", "rank"), new_folder(spark, "positives"))
    goals = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("goals"))
    goals = goals.select(F.col("anchor_id").alias("vec_id"), F.col("goals.score").alias("goals"))
    asked = write_parquet(anchors.join(goals, "vec_id"), new_folder(spark, "anchors"))
    far = _best_rows(rows, asked, groups, blocks, _negatives(negatives, least_percent, most_percent), negatives)
    far = far.select("anchor_id", (F.col("goal") + 1).cast("int").alias("goal"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    near = near.select("anchor_id", F.col("rank").alias("goal"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return near.join(far, ["anchor_id", "goal"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
