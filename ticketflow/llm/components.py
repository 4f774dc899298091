"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.plans.storage import new_folder, write_parquet


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``id, component``: every id of ``edges`` and the smallest id that its links reach.

    Alternates two joins that hang each id's larger and smaller neighbours under its smallest
    one, until every component is a star. The number of passes grows with the logarithm of the
    largest component. Each pass writes its edges to the shared work folder, so a lost executor
    costs one pass at most. Edges with a null end and loops are ignored.
    """
    spark = edges.sparkSession
    pairs = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    pairs = pairs.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    pairs = write_parquet(pairs, new_folder(spark, "edges"))
    before = _state(pairs)
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        pairs = small.select(F.col("e.u").alias("u"), F.col("e.m").alias("v")).where("u != v").distinct()
        pairs = write_parquet(pairs, new_folder(spark, "edges"))
        after = _state(pairs)
        if after == before:
            break
        before = after
    roots = pairs.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
