"""Token ids in raw shard files with a minimal perfect hash index.

A shard file starts with the ids of its documents, as little-endian unsigned 16-bit numbers in
ascending order of doc_id; a trainer can map it into memory and read it from byte 0. Behind the ids
comes the index. It maps each document key to one of as many slots as there are keys, with a few
bits per key, and each slot stores a fingerprint of its key, so that unknown keys are refused. A
look-up takes constant time.

A null or empty text has the end id only. A null doc_id comes first and has the smallest 64-bit
number as its key. Rows that repeat a doc_id all stay, side by side, under one key; where they fall
on two shards, each shard answers for its own rows. An empty table gives no ids.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketflow.llm.blobs import read_blobs, write_blobs
from ticketflow.llm.encoding import ChunkEncoder
from ticketflow.llm.shingles import mix
from ticketflow.plans.joins import join_small
from ticketflow.plans.storage import new_folder, small_batches, write_parquet

NULL_KEY = -(2**63)
#: The file's last bytes.
MAGIC = b"TOKENS1\0"
#: Ids, about, that are handed to Spark's writer at a time.
PART_IDS = 1 << 19
#: Bits per key that a level of the hash starts with.
SPARSE = 2


def _level_hash(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) % np.uint64(size)).astype(np.int64)


def build_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Bit maps of a minimal perfect hash of distinct keys.

    Each level marks the places that exactly one of its keys falls on; keys that share a place go
    to the next level. A key's slot is the number of marks before its own.
    """
    levels = []
    while len(keys):
        size = -(-SPARSE * len(keys) // 64) * 64
        at = _level_hash(keys, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        keys = keys[~alone[at]]
    return levels


def slots_of_marks(levels: list[np.ndarray]) -> list[np.ndarray]:
    """For each place of each level, the slot of its mark, or -1 where there is none."""
    slots, before = [], 0
    for marks in levels:
        slots.append(np.where(marks, before + np.cumsum(marks) - 1, -1))
        before += int(marks.sum())
    return slots


def find_slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot of each key by ``slots_of_marks``, or -1 where no level has a mark for it."""
    slots, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
    for level, slot_at in enumerate(levels):
        slots[open_] = slot_at[_level_hash(keys[open_], level, len(slot_at))]
        open_ = open_[slots[open_] < 0]
    return slots


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.view(np.uint64)) >> np.uint64(32)).astype("<u4")


def index_bytes(keys: np.ndarray, sizes: np.ndarray) -> bytes:
    """The index of documents with ``keys`` in ascending order and so many ids each."""
    distinct, first, copies = np.unique(keys, return_index=True, return_counts=True)
    levels = build_hash(distinct)
    slot = find_slots(slots_of_marks(levels), distinct)
    stored = np.empty((3, len(distinct)), "<u4")
    stored[:, slot] = _fingerprint(distinct), first, copies
    parts = [np.array([len(m) for m in levels], "<u8"), np.packbits(np.concatenate(levels)), stored, sizes.astype("<u4"), distinct.astype("<i8")]
    return b"".join(p.tobytes() for p in parts) + struct.pack("<4Q", len(levels), len(distinct), len(sizes), int(sizes.sum())) + MAGIC


class Shard:
    """Keyed access to the documents of one shard file."""

    def __init__(self, content: bytes):
        if content[-len(MAGIC) :] != MAGIC:
            raise ValueError("not a token shard")
        levels, keys, docs, total = struct.unpack("<4Q", content[-len(MAGIC) - 32 : -len(MAGIC)])
        self.ids = np.frombuffer(content, "<u2", total)
        at = 2 * total
        sizes = np.frombuffer(content, "<u8", levels, at)
        at += 8 * levels
        bits = int(sizes.sum())
        marks = np.unpackbits(np.frombuffer(content, np.uint8, bits // 8, at)).astype(bool)
        self.levels = slots_of_marks(np.split(marks, np.cumsum(sizes[:-1]).astype(int))) if levels else []
        at += bits // 8
        self.stored = np.frombuffer(content, "<u4", 3 * keys, at).reshape(3, keys)
        at += 12 * keys
        self.bounds = np.concatenate(([0], np.cumsum(np.frombuffer(content, "<u4", docs, at), dtype=np.int64)))
        self.keys = np.frombuffer(content, "<i8", keys, at + 4 * docs)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first document of each key and how many follow under it (0: the key isn't here)."""
        keys = np.asarray(keys, np.int64)
        slot = find_slots(self.levels, keys)
        known = slot >= 0
        known[known] = self.stored[0, slot[known]] == _fingerprint(keys[known])
        first, copies = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        first[known], copies[known] = self.stored[1, slot[known]], self.stored[2, slot[known]]
        return first, copies

    def documents(self, key: int | None) -> list[np.ndarray]:
        """The ids of every document stored under ``key``."""
        first, copies = self.find(np.array([NULL_KEY if key is None else key]))
        return [self.ids[self.bounds[d] : self.bounds[d + 1]] for d in range(first[0], first[0] + copies[0])]


def _encoded(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = ChunkEncoder(tokenizer), end_id.to_bytes(2, "little")
        for batch in batches:
            ids = [ids + end for ids in encoder.encode(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return run


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of a partition's documents, followed by their index."""
    keys, sizes = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for batch in batches:
        ids = batch.column("ids")
        keys.append(batch.column("doc_id").fill_null(NULL_KEY).to_numpy(zero_copy_only=False))
        sizes.append(np.array([len(i.as_buffer()) // 2 for i in ids], np.int64))
        parts = np.split(np.arange(len(ids)), np.flatnonzero(np.diff(np.cumsum(sizes[-1]) // PART_IDS)) + 1)
        for part in parts if len(ids) else ():
            data = b"".join(i.as_buffer() for i in ids[part[0] : part[-1] + 1])
            yield pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["data"])
    if sum(map(len, keys)):
        yield pa.RecordBatch.from_arrays([pa.array([index_bytes(np.concatenate(keys), np.concatenate(sizes))], pa.binary())], names=["data"])


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, shard_bytes: int = 16 << 20) -> None:
    """Encode ``docs`` (``doc_id, text``) and write shard files, in ascending order of doc_id over all files.

    ``end_id`` closes each document and must be under 256 (its high byte ends every row written). Documents
    are encoded where they lie; only their ids are sorted. A shard holds about ``shard_bytes`` of them.
    """
    if not 0 <= end_id < 256:
        raise ValueError("the end id must be under 256")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with small_batches(docs.sparkSession):
        ids = write_parquet(docs.mapInArrow(_encoded(tokenizer, end_id), "doc_id long, ids binary"), new_folder(docs.sparkSession, "token-ids"))
    size = ids.agg(F.sum(F.octet_length("ids"))).first()[0] or 0
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("ids")]
    ranged = ids.repartitionByRange(1 + size // shard_bytes, *order).sortWithinPartitions(*order)
    with small_batches(docs.sparkSession):
        write_blobs(ranged.mapInArrow(_shard, "data binary"), path, "\0")


def _listing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, content in zip(batch.column("file").to_pylist(), batch.column("content"), strict=True):
            shard = Shard(content.as_buffer().to_pybytes())
            first, copies = shard.find(shard.keys)
            doc = np.repeat(first - np.concatenate(([0], np.cumsum(copies)[:-1])), copies) + np.arange(copies.sum())
            key = np.repeat(shard.keys, copies)
            crc = [zlib.crc32(shard.ids[a:b].astype("<u4").tobytes()) for a, b in zip(shard.bounds[doc], shard.bounds[doc + 1], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(doc), file)), pa.array(key, mask=key == NULL_KEY), pa.array(shard.bounds[doc]),
                 pa.array(shard.bounds[doc + 1] - shard.bounds[doc]), pa.array(crc, pa.int64())],
                names=["file", "doc_id", "start", "n_tokens", "ids_crc32"])


def list_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document, found through its shard's index.

    Returns ``doc_id, start, n_tokens, ids_crc32``; ``start`` counts the ids of all documents before
    it, ``ids_crc32`` is the checksum of its ids as little-endian unsigned 32-bit numbers.
    """
    found = read_blobs(spark, path).mapInArrow(_listing, "file long, doc_id long, start long, n_tokens long, ids_crc32 long")
    with small_batches(spark, 1):  # a row is a whole shard
        found = write_parquet(found, new_folder(spark, "token-listing"))
    totals = found.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("file", (F.sum("total").over(Window.orderBy("file")) - F.col("total")).alias("before"))
    return join_small(found, before, "file").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
