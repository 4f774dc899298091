"""Best-fit packing of documents into training sequences, by exact complements of their lengths.

Documents are encoded, ended with an end id and cut into pieces only where they are longer than a
sequence. Packing needs the number of pieces of each length only, a table of at most ``capacity``
rows. For each length, longest first, the plan looks for one, two or three other lengths that fill
the rest of a sequence exactly, and uses a combination as often as the counts allow. What is left
gets the combination that leaves the least room. Pieces of one length are interchangeable, so each
takes its place by its number among them, which is counted in shards without gathering a length
in one task.

A null or empty text is one piece that holds the end id. Repeated rows are packed like others. An
empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ticketflow.llm.encoding import ChunkEncoder
from ticketflow.plans.joins import join_small
from ticketflow.plans.storage import new_folder, small_batches, write_parquet


def _pieces(tokenizer: str, end_id: int, capacity: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = ChunkEncoder(tokenizer), np.array([end_id], "<u2").tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist()), strict=True):
                wide = np.frombuffer(ids + end, "<u2").astype("<u4")
                for piece, start in enumerate(range(0, len(wide), capacity)):
                    part = wide[start : start + capacity].tobytes()
                    rows.append((doc_id, piece, start, len(part) // 4, zlib.crc32(part), part if keep_ids else None))
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            kinds = [pa.int64()] * 5 + [pa.binary()]
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return run


class _Lengths:
    """Piece counts by length, and the sums that one, two or three available pieces can have.

    Sums are kept as bits of a number: bit ``s`` is set if the sum ``s`` can be made.
    """

    def __init__(self, counts: dict[int, int]):
        self.left = Counter({k: v for k, v in counts.items() if v})

    def sums(self) -> tuple[int, int, int]:
        one = sum(1 << a for a in self.left)
        two = three = 0
        for a in self.left:
            two |= one << a
        for a in self.left:
            three |= two << a
        return one, two, three

    def available(self, parts: tuple[int, ...]) -> int:
        """How often ``parts`` can be taken."""
        return min(self.left.get(a, 0) // n for a, n in Counter(parts).items())

    def combination(self, total: int, sums: tuple[int, int, int]) -> tuple[int, ...] | None:
        """The fewest available pieces, three at most, that sum up to ``total``; large ones first."""
        one, two, three = sums
        if one >> total & 1:
            return (total,)
        lengths = sorted(self.left, reverse=True)
        if two >> total & 1:
            for a in lengths:
                if 2 * a >= total > a and self.available((a, total - a)):
                    return a, total - a
        if three >> total & 1:
            for a in lengths:
                if 3 * a >= total > a and two >> (total - a) & 1:
                    for b in lengths:
                        if b <= a and total - a - b > 0 and 2 * b >= total - a and self.available((a, b, total - a - b)):
                            return a, b, total - a - b
        return None

    def take(self, parts: tuple[int, ...], times: int) -> None:
        for a in parts:
            self.left[a] -= times
            if not self.left[a]:
                del self.left[a]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths with the number of sequences that each one fills."""
    lengths, plan = _Lengths(counts), []
    for exact in (True, False):
        for longest in sorted(lengths.left, reverse=True):
            while lengths.left.get(longest, 0):
                parts = (longest,)
                while gap := capacity - sum(parts):
                    held = Counter(parts)
                    for a, n in held.items():
                        lengths.left[a] -= n
                    lengths.left = +lengths.left
                    sums, goal, found = lengths.sums(), gap, None
                    reachable = sums[0] | sums[1] | sums[2]
                    while not found and goal > 0 and (goal == gap or not exact):
                        goal = min(goal, (reachable & ((1 << goal + 1) - 1)).bit_length() - 1) if not exact else goal
                        found = lengths.combination(goal, sums) if goal > 0 else None
                        goal -= 1
                    lengths.left.update(held)
                    if not found:
                        break
                    parts += found
                if exact and sum(parts) < capacity:
                    break
                times = lengths.available(parts)
                lengths.take(parts, times)
                plan.append((parts, times))
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows ``length, first number, first sequence, offset``, sorted: where the pieces of a length go, by number."""
    used, rows, sequence = Counter(), [], 0
    for parts, times in plan:
        offset = 0
        for length in parts:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _placer(plan: list[tuple[tuple[int, ...], int]]):
    places = _places(plan)

    @pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        keys = places[:, 0] << 44 | places[:, 1]
        at = np.searchsorted(keys, length.to_numpy(np.int64) << 44 | number.to_numpy(np.int64), side="right") - 1
        return pd.DataFrame({"sequence_id": places[at, 2] + number.to_numpy(np.int64) - places[at, 1], "offset": places[at, 3]})

    return place


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Place the pieces of ``docs`` (``doc_id, text``) in sequences of at most ``capacity`` ids.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` and, if asked for, the
    ids as little-endian unsigned 32-bit numbers. ``tokenizer`` is the path of a vocabulary file.
    """
    spark = docs.sparkSession
    kinds = "doc_id long, piece long, start long, length long, ids_crc32 long, ids binary"
    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_pieces(tokenizer, end_id, capacity, keep_ids), kinds)
    with small_batches(spark):
        pieces = write_parquet(pieces if keep_ids else pieces.drop("ids"), new_folder(spark, "pieces"))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    place = _placer(plan_sequences(counts, capacity))

    shards = 64 + sum(counts.values()) // 100_000
    pieces = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
    sizes = write_parquet(pieces.groupBy("length", "shard").count(), new_folder(spark, "piece-counts"))
    before = F.sum("count").over(Window.partitionBy("length").orderBy("shard")) - F.col("count")
    first = sizes.select("length", "shard", before.alias("first"))
    number = F.row_number().over(Window.partitionBy("length", "shard").orderBy("doc_id", "piece", "ids_crc32")) - 1
    numbered = join_small(pieces.withColumn("number", number), first, ["length", "shard"])
    placed = numbered.withColumn("place", place("length", F.col("first") + F.col("number")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset", *["ids"] * keep_ids)
