"""How a set of filters share the work of removing documents, for every order of applying them.

A document is removed by the first filter in an order that it fails. So the removal steps of all
documents follow from the filters that each one fails: the matrix of failed filters (0 where a set of
filters includes the column's filter, infinity elsewhere) times the matrix of each filter's position in
each order, with minimum for addition and addition for multiplication.

Spark counts documents per part and set of failed filters. The steps are worked out on these counts,
some parts at a time, so the work after counting depends on the number of parts only. All orders are
listed, which suits up to about seven filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.plans.storage import new_folder, write_parquet

#: Characters that separate words.
WORD_SPACE = r"[\x20\x09-\x0D]+"
#: Parts whose results are built at a time.
PARTS_AT_ONCE = 64


def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's position in each order, and the step at which each set of failed filters removes.

    Steps count from 0 and equal ``filters`` for documents that fail no filter.
    """
    orders = np.array(list(permutations(range(filters))))
    position = np.argsort(orders, axis=1).T
    fails = np.arange(2**filters)[:, None] >> np.arange(filters) & 1 == 1
    reached = np.where(fails[:, :, None], position[None], filters)
    return position, reached.min(axis=1)


def _report(names: tuple[str, ...], counts: np.ndarray) -> dict[str, np.ndarray]:
    """Figures per part, order and step from ``counts`` (part, set of failed filters, documents and losses)."""
    position, removal = removal_steps(len(names))
    parts, sets, kinds = counts.shape
    every = np.arange(position.shape[1])
    removed = np.zeros((parts, len(every), len(names) + 1, kinds), np.int64)
    redundant = np.zeros((parts, len(every), len(names)), np.int64)
    for failed in range(sets):
        removed[:, every, removal[failed]] += counts[:, failed, None]
        for one in range(len(names)):
            if failed >> one & 1:
                late = every[position[one] > removal[failed]]
                redundant[:, late, position[one][late]] += counts[:, failed, None, 0]
    filter_at = np.argsort(position, axis=0).T
    here = removed[:, :, :-1]
    by_filter = np.stack([here[:, every, position[one], 0].sum(axis=1) for one in range(len(names))], axis=1)
    only = np.stack([counts[:, 1 << one, 0] for one in range(len(names))], axis=1)
    left = counts[:, :, 0].sum(axis=1)[:, None, None] - np.cumsum(here[..., 0], axis=2)
    return {"kept": left, "removed": here[..., 0], "redundant": redundant, "unique_fails": only[:, filter_at],
            "shapley": by_filter[:, filter_at], "lost": here[..., 1:]}


def _reports(names: tuple[str, ...], lost: tuple[str, ...]):
    orders = ["".join(order) for order in permutations(names)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), PARTS_AT_ONCE):
                rows = batch.slice(at, PARTS_AT_ONCE)
                counts = np.zeros((len(rows), 2 ** len(names), 1 + len(lost)), np.int64)
                for i, sets in enumerate(rows.column("sets").to_pylist()):
                    for one in sets:
                        counts[i, one["failed"]] = [one["documents"], *(one[name] for name in lost)]
                found = _report(names, counts)
                each = len(orders) * len(names)
                columns = {
                    "part": rows.column("part").take(pa.array(np.repeat(np.arange(len(rows)), each))),
                    "filter_order": pa.array(orders).take(pa.array(np.tile(np.repeat(np.arange(len(orders)), len(names)), len(rows)))),
                    "step": pa.array(np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(rows) * len(orders))),
                    **{name: pa.array(found[name].ravel()) for name in ("kept", "removed", "redundant", "unique_fails")},
                    **{f"{name}_lost": pa.array(found["lost"][..., i].ravel()) for i, name in enumerate(lost)},
                    "shapley": pa.array(found["shapley"].ravel()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return run


def audit_filters(rows: DataFrame, fails: dict[str, Column], part: Column, losses: dict[str, Column]) -> DataFrame:
    """Account for every step of every order of the filters ``fails`` (one-letter name -> condition to fail).

    Returns per ``part`` (null counts as an empty text), ``filter_order`` and ``step`` (from 1) how many
    rows are ``kept`` after it, ``removed`` by it, ``redundant`` (they fail its filter but went before) and
    fail its filter only (``unique_fails``). ``<name>_lost`` counts the removed rows for which the condition
    ``losses[name]`` holds. ``shapley`` is what the step's filter removes, summed over all orders. Conditions
    that are null don't hold. Parts without rows don't appear, so an empty table gives an empty result.
    """
    names, lost = tuple(fails), tuple(losses)
    holds = lambda condition: F.coalesce(condition, F.lit(False)).cast("int")
    failed = sum((holds(fails[name]) * (1 << i) for i, name in enumerate(names)), F.lit(0))
    marked = rows.select(F.coalesce(part, F.lit("")).alias("part"), failed.alias("failed"), *[holds(c).alias(name) for name, c in losses.items()])
    counted = marked.groupBy("part", "failed").agg(F.count("*").alias("documents"), *[F.sum(name).alias(name) for name in lost])
    sets = counted.groupBy("part").agg(F.collect_list(F.struct("failed", "documents", *lost)).alias("sets"))
    figures = ["kept", "removed", "redundant", "unique_fails", *[f"{name}_lost" for name in lost], "shapley"]
    return sets.mapInArrow(_reports(names, lost), "part string, filter_order string, step int, " + ", ".join(f"{f} long" for f in figures))


def text_figures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and figures of each text of ``docs``: its words, letters and signs, and whether it is a copy.

    ``copy`` is true if a row with a smaller ``doc_id`` has the same text. Rows without an id are no copies.
    A null text counts as empty. Copies are found by two 64-bit hashes; texts themselves are never shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, WORD_SPACE), lambda w: w != "")
    rows = docs.select("doc_id", "source", text.alias("text"), words.alias("words")).select(
        "doc_id", "source", F.size("words").alias("words"), F.size(F.array_distinct("words")).alias("distinct_words"),
        F.length("text").alias("characters"), (F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))).alias("capitals"),
        F.col("text").rlike("[#$%&*|]").alias("has_signs"), F.xxhash64("text").alias("key"), F.xxhash64(F.lit(1), "text").alias("other_key"))
    rows = write_parquet(rows, new_folder(docs.sparkSession, "text-figures"))
    first = rows.groupBy("key", "other_key").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    # Joined by id as well, so that many copies of one text don't meet in one task.
    placed = rows.join(first, ["doc_id", "key", "other_key"], "left")
    return placed.withColumn("copy", F.col("first").isNull() & F.col("doc_id").isNotNull()).drop("key", "other_key", "first")
