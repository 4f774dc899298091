"""Mix sources to target weights: equal blocks of words, apportioned by highest quotients.

Every source gets a target number of words by its weight, but at most ``most_repeats`` times what it
has; what that leaves over goes to the others by weight. Targets are paid in blocks of equal size.
Sources, and then the shards of each source, get whole numbers of blocks by Sainte-Laguë: the next
block always goes to the largest quotient of target and 2 x blocks + 1. Within a shard, documents are
put in a seeded order and cut into blocks. Every full round takes each document once, and the rest
are consecutive blocks from a seeded one on. Nothing depends on how rows are partitioned.

A null text has size 0 and is never taken. A missing source is a source of its own, last in order.
Repeated rows count each. An empty table gives an empty result. A column named ``mix`` is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.plans.joins import join_small
from ticketflow.plans.storage import new_folder, write_parquet

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Words in the smallest shard, and the most shards (besides one per source) that a corpus is cut into.
SHARD_WORDS, MOST_SHARDS = 1 << 16, 1 << 20


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space, tab and line breaks."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = 3) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    With sources sorted by how soon they reach their limit, the words left by the limited ones and
    shared by the others' weights are a level that is highest where the limits end.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limit = F.col("source_size") * most_repeats
    rows = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everything) - (F.sum(limit).over(by_limit) - limit)
    sharing = F.sum("weight").over(everything) - (F.sum("weight").over(by_limit) - F.col("weight"))
    rows = rows.withColumn("level", left / sharing)
    return rows.withColumn("target", F.least(limit.cast("double"), F.max("level").over(everything) * F.col("weight"))).drop("level", "weight")


def apportion(parties: DataFrame, group: list[str], key: list[str], value: str, seats: str, name: str) -> DataFrame:
    """Add ``name``: each party's whole share of its group's ``seats`` by Sainte-Laguë.

    A party's seats differ from its exact share by at most its part of half the parties, and one for
    rounding. Seats below that range are certain; only those within it are ranked by quotient.
    """
    whole = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(1))
    part = F.coalesce(F.col(value) / F.nullif(F.sum(value).over(whole), F.lit(0)), F.lit(0.0))
    rows = parties.withColumn("_part", part).withColumn("_spread", F.col("_part") * F.count("*").over(whole) / 2 + 1)
    exact = F.col("_part") * F.col(seats)
    rows = rows.withColumn("_sure", F.greatest(F.lit(0), F.floor(exact - F.col("_spread"))).cast("long"))
    rows = rows.withColumn("_open", F.col(seats) - F.sum("_sure").over(whole))
    quotients = rows.withColumn("_seat", F.explode(F.sequence("_sure", F.ceil(exact + F.col("_spread")).cast("long"))))
    rank = F.row_number().over((Window.partitionBy(*group) if group else Window.partitionBy(F.lit(1))).orderBy(
        F.desc(F.col(value) / (2 * F.col("_seat") + 1)), *[F.col(k).asc_nulls_last() for k in key], "_seat"))
    won = F.count_if((F.col("_rank") <= F.col("_open")) & (F.col(value) > 0))
    columns = [c for c in parties.columns]
    return quotients.withColumn("_rank", rank).groupBy(*columns, "_sure").agg(won.alias("_won")).select(*columns, (F.col("_sure") + F.col("_won")).alias(name))


def mix_sources(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = 3, block_words: int = 64, seed: int = 11) -> DataFrame:
    """Add a struct ``mix`` with ``source_size, target, taken`` to documents with a ``mix_size`` in words.

    ``taken`` counts the words that the mix takes from a document, repeats included.
    """
    spark = sized.sparkSession
    # A document's own columns stay together, so that none of them meets the columns used here.
    kept = [c for c in sized.columns if c != "mix"]
    sized = sized.select("doc_id", "source", "mix_size", F.struct(*[F.col(f"`{c}`") for c in kept]).alias("document"))
    sources = sized.groupBy("source").agg(F.sum("mix_size").alias("source_size"))
    sources = source_targets(sources, weights, most_repeats)
    everything = Window.partitionBy(F.lit(1))
    sources = sources.withColumn("_blocks", F.round(F.sum("target").over(everything) / block_words).cast("long"))
    sources = apportion(sources, [], ["source"], "target", "_blocks", "blocks").drop("_blocks")
    words = F.greatest(F.lit(SHARD_WORDS), F.sum("source_size").over(everything) / MOST_SHARDS)
    sources = write_parquet(sources.withColumn("shards", (1 + F.floor(F.col("source_size") / words)).cast("long")), new_folder(spark, "mix-sources"))

    # Rows meet their source by a key without nulls.
    key = F.struct(F.col("source").isNull().alias("missing"), F.coalesce("source", F.lit("")).alias("name"))
    known = sources.select(key.alias("_source"), "source_size", "target", "blocks", "shards")
    rows = join_small(sized.withColumn("_source", key), known, "_source")
    order = F.xxhash64("doc_id", F.lit(seed))
    rows = rows.withColumn("_shard", F.pmod(F.shiftright(order, 20), F.col("shards")))

    shards = rows.groupBy("_source", "_shard").agg(F.sum("mix_size").alias("_length"), F.first("blocks").alias("blocks"))
    shards = apportion(shards, ["_source"], ["_shard"], "_length", "blocks", "_quota")
    words = F.least(F.col("_quota") * block_words, most_repeats * F.col("_length"))
    length = F.greatest("_length", F.lit(1))
    first = F.pmod(F.xxhash64("_source", "_shard", F.lit(seed)), F.ceil(length / block_words)) * block_words
    shards = shards.select("_source", "_shard", "_length", F.floor(words / length).alias("_rounds"), (words % length).alias("_rest"), first.alias("_first"))
    shards = write_parquet(shards, new_folder(spark, "mix-shards"))

    running = Window.partitionBy("_source", "_shard").orderBy(order, "doc_id", "mix_size").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_end", F.sum("mix_size").over(running))
    rows = join_small(rows, shards, ["_source", "_shard"])
    begin, until = F.col("_end") - F.col("mix_size"), F.col("_first") + F.col("_rest")
    partly = F.greatest(F.lit(0), F.least(F.col("_end"), until) - F.greatest(begin, F.col("_first")))
    partly += F.greatest(F.lit(0), F.least(F.col("_end"), until - F.col("_length")) - begin)
    taken = (F.col("_rounds") * F.col("mix_size") + partly).cast("long")
    return rows.select(*[F.col("document").getField(c).alias(c) for c in kept], F.struct("source_size", "target", taken.alias("taken")).alias("mix"))


def mixed_documents(docs: DataFrame, seed: int = 11, **options) -> DataFrame:
    """The mix as whole documents, with the columns they came with.

    Each document comes as often as its taken words fill it. The remainders are carried along the
    documents of a source, in order of size, and give one more copy whenever they add up to one. As
    sizes only grow along the way, a source's words miss those taken by about its longest document at most.
    """
    spark = docs.sparkSession
    sized = docs.select(F.struct("*").alias("document"), "doc_id", "source", word_count(F.col("text")).alias("mix_size"), F.monotonically_increasing_id().alias("_row"))
    sized = write_parquet(sized, new_folder(spark, "sized-documents"))
    size, one = F.greatest("mix_size", F.lit(1)), 1 << 32
    rows = mix_sources(sized.select("_row", "doc_id", "source", "mix_size"), seed=seed, **options)
    rows = rows.withColumn("_rest", F.floor(F.col("mix.taken") % size * F.lit(one) / size)).withColumn("_order", F.xxhash64("doc_id", F.lit(seed)))

    # A running sum over all rows: within ranges of the order, after the totals of the ranges before.
    order = ["source", "mix_size", "_order", "_row"]
    rows = write_parquet(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), new_folder(spark, "mix-remainders"))
    totals = rows.groupBy("_range").agg(F.sum("_rest").alias("_total"))
    before = totals.select("_range", (F.sum("_total").over(Window.orderBy("_range")) - F.col("_total")).alias("_before"))
    until = F.col("_before") + F.sum("_rest").over(Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    rows = join_small(rows, before, "_range").withColumn("_until", until + one // 2)
    more = F.floor(F.col("_until") / one) - F.floor((F.col("_until") - F.col("_rest")) / one)
    times = rows.select("_row", (F.floor(F.col("mix.taken") / size) + more).cast("int").alias("_times")).where("_times > 0")
    times = write_parquet(times, new_folder(spark, "mix-copies"))
    copies = join_small(sized.select("document", "_row"), times, "_row").select("document", F.explode(F.array_repeat(F.lit(1), F.col("_times"))))
    return copies.select(*[F.col("document").getField(c).alias(c) for c in docs.columns])
