"""Exact Jaccard self-join of documents on word shingles, answered as classes of similar texts.

Two documents are linked when their shingle sets have a Jaccard similarity of at least
``percent`` / 100. The join keeps an index list per shingle, but only over each set's prefix: in
an order that puts common shingles last, two similar sets must share one of the first quarter of
their shingles. It then skips by relations between sets:

* equal sets are one node from the start;
* within an index list, sets are first compared with a few leading sets of the list only. A set
  similar to a leading set takes over that set's class as its answer, and pairs within a class need
  no look any more. This repeats with other leading sets while it joins classes and much is open;
* then all pairs of sets in different classes are compared that meet in a list. Lists are cut into
  blocks by set size for that. What follows an entry's position limits the sizes of sets that can
  still reach the needed overlap with it, so the entry skips all other blocks;
* pairs that met are first compared by small bit maps of their sets. Each shingle flips one bit, so
  two maps differ in no more bits than the sets do in shingles. Texts are fetched for the rest only.

Only pairs that are already connected, or can't be similar, go without a comparison, so the classes
are exact. Every compared pair is verified on the full sets.

A null or empty text has an empty set and is linked with nothing. Repeated rows are kept, each
with its class. A row without doc_id belongs to a class like any other but never names it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.components import connected_components
from ticketflow.llm.shingles import mix, shingle_sets
from ticketflow.plans.joins import join_small
from ticketflow.plans.storage import new_folder, write_parquet

#: Index entries that one task of the list building holds, on average.
ENTRIES_PER_BUCKET = 400_000
#: So many of the most frequent shingles, at most, get a place of their own at the end of the order.
RANKED_SHINGLES = 1 << 20
#: Places of the table that tells most other shingles from these.
MAYBE = 1 << 24
#: 64-bit words of the bit map of a set.
MAP_WORDS = 8
#: Blocks of an index list between a set size and the largest one that can be similar to it.
SIZE_BLOCKS = 2
#: Sets of an index list that its other sets are first compared with.
LEADERS = 4


def _set_keys(hashes: np.ndarray) -> tuple[int, int]:
    """Two 64-bit checksums of a set; equal sets have equal ones."""
    return int(mix(hashes).sum(dtype=np.uint64).view(np.int64)), int((hashes * np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64).view(np.int64))


def _bit_map(hashes: np.ndarray) -> np.ndarray:
    """Whether an odd number of a set's shingles fall on each bit."""
    bits = 64 * MAP_WORDS
    return np.packbits(np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).view(np.int64)


SUMMARY = "doc_id long, text_hash long, n_shingles long, key long, check long, bits array<long>, shingle long, sets long"


def _summaries(n: int):
    """Per document its set's size, keys and bit map; per batch the shingles that several of its sets hold."""
    names = [field.split()[0] for field in SUMMARY.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), n))
            keys = [_set_keys(s) for s in sets]
            none = pa.nulls(len(sets), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("text_hash"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.int64()),
                 pa.array([_bit_map(s) for s in sets], pa.list_(pa.int64())), none, none], names=names)
            if len(sets) > 1:
                shingle, count = np.unique(np.concatenate(sets), return_counts=True)
                often = count >= 3
                shingle, count = shingle[often].view(np.int64), count[often]
                none = pa.nulls(len(shingle), pa.int64())
                no_map = pa.nulls(len(shingle), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([none] * 5 + [no_map, pa.array(shingle), pa.array(count)], names=names)

    return run


class _Order:
    """The common shingle order: unranked ones by hash, then the frequent ones, rarest first."""

    def __init__(self, ranked: np.ndarray):
        self.rank = np.argsort(ranked)  # place in ``ranked`` (rarest first) of each sorted shingle
        self.ranked = ranked[self.rank]
        self.maybe = np.zeros(MAYBE, bool)
        self.maybe[ranked & np.uint64(MAYBE - 1)] = True

    def prefix(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, int]:
        """The first ``length`` shingles of a set, and how many of them are unranked."""
        if not len(self.ranked):
            return hashes[:length], length
        hit = np.flatnonzero(self.maybe[hashes & np.uint64(MAYBE - 1)])
        at = np.minimum(np.searchsorted(self.ranked, hashes[hit]), len(self.ranked) - 1)
        real = self.ranked[at] == hashes[hit]
        hit, at = hit[real], at[real]
        rare = np.delete(hashes, hit)
        if len(rare) >= length:
            return rare[:length], length
        return np.concatenate((rare, hashes[hit][np.argsort(self.rank[at])]))[:length], len(rare)


def _prefix_entries(n: int, percent: int, buckets: int, ranked: Broadcast):
    """Index entries of every set's prefix, packed by bucket of shingles.

    Frequent shingles are known to be shared; they go to a bucket of their own per batch, so that
    no bucket holds a long list.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = _Order(ranked.value)
        for batch in batches:
            seen, parts = set(), []
            for hashes in shingle_sets(batch.column("text"), n):
                size = len(hashes)
                if not size:
                    continue
                key = _set_keys(hashes)[0]
                if key in seen:
                    continue
                seen.add(key)
                first, rare = order.prefix(hashes, size - -(-percent * size // 100) + 1)
                entry = np.empty((4, len(first)), np.int64)
                entry[0], entry[1], entry[2] = first.view(np.int64), key, (size << 32) + np.arange(len(first))
                entry[3] = (first >> np.uint64(32)).astype(np.int64) * buckets >> 32
                entry[3, rare:] = -1
                parts.append(entry)
            if not parts:
                continue
            entry = np.concatenate(parts, axis=1)
            entry[3, entry[3] < 0] = -1 - (entry[1, 0] & 0x7FFFFFFF)
            entry = entry[:, np.argsort(entry[3], kind="stable")]
            bucket, start = np.unique(entry[3], return_index=True)
            packed = [np.ascontiguousarray(x).tobytes() for x in np.split(entry[:3], start[1:], axis=1)]
            yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(packed, pa.binary())], names=["bucket", "entries"])

    return run


def _shared_entries(key: tuple, table: pa.Table) -> pa.Table:
    """The entries of a bucket whose shingle more than one set has."""
    entry = np.concatenate([np.frombuffer(x.as_buffer(), np.int64).reshape(3, -1) for x in table.column("entries")], axis=1)
    if key[0].as_py() >= 0:
        entry = entry[:, np.lexsort((entry[1], entry[0]))]
        same = (entry[0, 1:] == entry[0, :-1])
        again = np.concatenate(([False], same & (entry[1, 1:] == entry[1, :-1])))
        entry = entry[:, ~again]
        same = entry[0, 1:] == entry[0, :-1]
        entry = entry[:, np.concatenate(([False], same)) | np.concatenate((same, [False]))]
    return pa.table({"shingle": entry[0], "key": entry[1], "size": entry[2] >> 32, "place": entry[2] & 0xFFFFFFFF})


def _similarity(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = []
            for x, y in zip(shingle_sets(batch.column("text_a"), n), shingle_sets(batch.column("text_b"), n), strict=True):
                shared = len(x) + len(y) - len(np.union1d(x, y))
                both.append((shared, len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array([s for s, _ in both], pa.int64()), pa.array([u for _, u in both], pa.int64())],
                names=["a", "b", "shared", "united"])

    return run


def _with_near_maps(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b, near`` for pairs of set keys, written to the shared folder; pairs that aren't near can't be similar."""
    one, two = (sets.select(F.col("key").alias(x), F.struct("size", "bits").alias(f"map_{x}")) for x in "ab")
    joined = join_small(join_small(pairs, one, "a"), two, "b")
    apart = sum(F.bit_count(F.get("map_a.bits", F.lit(i)).bitwiseXOR(F.get("map_b.bits", F.lit(i)))) for i in range(MAP_WORDS))
    near = (100 + percent) * apart <= (100 - percent) * (F.col("map_a.size") + F.col("map_b.size"))
    return write_parquet(joined.select("a", "b", near.alias("near")), new_folder(pairs.sparkSession, "met-sets"))


def _compare(pairs: DataFrame, docs: DataFrame, sets: DataFrame, n: int) -> DataFrame:
    """``a, b, shared, united`` for the pairs of set keys in a written table, written to the shared folder."""
    spark = pairs.sparkSession
    # Each set is compared by one text that has it, and only texts of these pairs are moved.
    keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    wanted = write_parquet(sets.join(keys, "key", "left_semi").select("key", "row"), new_folder(spark, "wanted-texts"))
    same = F.col("doc_id").eqNullSafe(F.col("row.id")) & (F.col("text_hash") == F.col("row.hash"))
    texts = write_parquet(join_small(docs, wanted, same).dropDuplicates(["key"]).select("key", "text"), new_folder(spark, "paired-texts"))
    one, two = (texts.select(F.col("key").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    joined = pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b")
    found = joined.mapInArrow(_similarity(n), "a long, b long, shared long, united long")
    return write_parquet(found, new_folder(spark, "compared-sets"))


def _pairs_across(lists: DataFrame, percent: int, reach: str) -> DataFrame:
    """Pairs of entries of a list in different classes, the smaller set's as ``x``, without the blocks that it can skip."""

    def block(size: Column) -> Column:
        return F.floor(F.log(size) * (SIZE_BLOCKS / math.log(100 / percent))) if percent < 100 else size

    size, after = F.col("size"), F.col("size") - F.col("place")
    largest = F.floor(F.least(100 * size, (100 + percent) * after - percent * size) / percent)
    smaller = lists.where(largest >= size).withColumn("block", F.explode(F.sequence(block(size), block(largest))))
    larger = lists.withColumn("block", block(size))
    pairs = smaller.alias("x").join(larger.alias("y"), ["shingle", "block"])
    return pairs.where("x.component != y.component and (x.size < y.size or x.size = y.size and x.key < y.key)").where(reach)


def _linked_sets(entries: DataFrame, docs: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` of similar sets that connect all sets connected by any similar pair.

    ``sets`` gives the size, the bit map and a row of ``docs`` for the key of each set with index entries.
    """
    spark = entries.sparkSession
    # Whether two entries of a list can belong to similar sets, by what follows both positions.
    reach = f"{100 + percent} * least(x.size - x.place, y.size - y.place) >= {percent} * (x.size + y.size)"
    similar = f"100 * shared >= {percent} * united"
    size = entries.count()
    named, met, compared, turn = entries.withColumn("component", F.col("key")), None, None, 0
    while True:
        # Lists in which several classes meet, and the pairs of entries across classes.
        of_class = named.groupBy("shingle", "component").agg(F.count("*").alias("n"))
        mixed = of_class.groupBy("shingle").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within")).where("n * n > within")
        mixed = write_parquet(mixed, new_folder(spark, "mixed-lists"))
        across = mixed.agg(F.sum((F.col("n") * F.col("n") - F.col("within")) / 2)).first()[0] or 0
        open_lists = named.join(mixed.select("shingle"), "shingle")
        last = turn > 0 and (20 * news <= tried or across <= size)
        if last:
            pairs = _pairs_across(open_lists, percent, reach)
        else:
            leaders = [F.min(F.struct(F.xxhash64("key", F.lit(LEADERS * turn + i)).alias("h"), "key", "size", "place", "component")) for i in range(LEADERS)]
            leaders = open_lists.groupBy("shingle").agg(F.array_distinct(F.array(*leaders)).alias("y"))
            leaders = leaders.select("shingle", F.explode("y").alias("y")).select("shingle", "y.*")
            pairs = open_lists.alias("x").join(leaders.alias("y"), "shingle").where("x.component != y.component").where(reach)
        pairs = pairs.select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct()
        if met is not None:
            pairs = pairs.join(met.select("a", "b"), ["a", "b"], "anti")
        pairs = _with_near_maps(pairs, sets, percent)
        met = pairs if met is None else met.unionByName(pairs)
        found = _compare(pairs.where("near").select("a", "b"), docs, sets, n)
        compared = found if compared is None else compared.unionByName(found)
        links = compared.where(similar)
        if last:
            return links
        tried, news = pairs.count(), found.where(similar).count()
        classes = write_parquet(connected_components(links), new_folder(spark, "classes"))
        named = entries.join(classes.withColumnRenamed("id", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
        turn += 1


def similar_classes(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest doc_id reachable by links, the document's own included.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    found = write_parquet(docs.mapInArrow(_summaries(n), SUMMARY), new_folder(spark, "shingle-sets"))
    rows = found.where("key is not null").drop("bits", "shingle", "sets")
    total = rows.agg(F.sum("n_shingles")).first()[0] or 0
    often = found.where("shingle is not null").groupBy("shingle").agg(F.sum("sets").alias("sets"))
    often = often.orderBy(F.desc("sets"), "shingle").limit(RANKED_SHINGLES).select("shingle").toArrow()
    ranked = spark.sparkContext.broadcast(often.column("shingle").to_numpy()[::-1].copy().view(np.uint64))

    nodes = rows.where("n_shingles > 0").groupBy("key", "check").agg(F.min("doc_id").alias("first_id"))
    buckets = 1 + total * (100 - percent) // 100 // ENTRIES_PER_BUCKET
    packed = docs.mapInArrow(_prefix_entries(n, percent, buckets, ranked), "bucket long, entries binary")
    entries = packed.groupBy("bucket").applyInArrow(_shared_entries, "shingle long, key long, size long, place long")
    entries = write_parquet(entries, new_folder(spark, "index-lists"))

    # The sets that share an indexed shingle with another one, each with one row that has it.
    row = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")))
    sets = found.where("n_shingles > 0").groupBy("key").agg(row.alias("row"), F.first("n_shingles").alias("size"), F.first("bits").alias("bits"))
    sets = write_parquet(sets.join(entries.select("key").distinct(), "key", "left_semi"), new_folder(spark, "indexed-sets"))
    links = _linked_sets(entries, docs, sets, n, percent)

    classes = connected_components(links)
    of_node = nodes.join(classes.withColumnRenamed("id", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    smallest = of_node.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_node = of_node.join(smallest, "component").select("key", "check", "component_id")
    out = rows.join(of_node, ["key", "check"], "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_per_class(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with only the smallest doc_id of each class of similar documents.

    Rows without doc_id stay, and rows that repeat one stay or go together.
    """
    classes = similar_classes(docs, n, percent)
    copies = classes.where("doc_id != component_id").select("doc_id").distinct()
    return join_small(docs, write_parquet(copies, new_folder(docs.sparkSession, "copies")), "doc_id", "left_anti").select(*docs.columns)
