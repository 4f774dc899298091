"""Join helpers that broadcast a side only after measuring it.

A broadcast copies a table to every executor, so it is only safe for a side whose size
has been checked. ``join_small`` measures the candidate side with one cheap aggregate
(its values' bytes) and broadcasts it only under the limit; otherwise it
leaves a shuffle join, which adaptive execution can still re-plan or split for skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StringType, StructType

# Default upper bound for a broadcast side, in bytes of row payload.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def _bytes(value: Column, kind: DataType) -> Column:
    """Payload of one value: its own bytes for texts and binaries, 8 for numbers and the like, and the sum of nested values."""
    if isinstance(kind, StructType):
        return sum((_bytes(value.getField(f.name), f.dataType) for f in kind.fields), F.lit(0).cast("long"))
    if isinstance(kind, MapType):
        return _bytes(F.map_keys(value), ArrayType(kind.keyType)) + _bytes(F.map_values(value), ArrayType(kind.valueType))
    if isinstance(kind, (StringType, BinaryType)):
        size = F.octet_length(value)
    elif not isinstance(kind, ArrayType):
        return F.lit(8).cast("long")
    elif isinstance(kind.elementType, (ArrayType, BinaryType, MapType, StringType, StructType)):
        size = F.aggregate(value, F.lit(0).cast("long"), lambda total, x: total + _bytes(x, kind.elementType))
    else:
        size = F.greatest(F.size(value), F.lit(0)) * 8
    return F.coalesce(size, F.lit(0)).cast("long")


def estimated_bytes(df: DataFrame) -> int:
    """Row payload of ``df``, nested values included."""
    per_row = sum((_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields), F.lit(0).cast("long"))
    got = df.agg(F.coalesce(F.sum(per_row), F.lit(0)).alias("b")).first()
    return int(got["b"]) if got is not None else 0


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only if it measures under ``max_bytes``.

    ``small`` should be cheap to evaluate twice (a base-table scan, or a table already
    written or checkpointed), since measuring it runs one aggregate over it.
    """
    if estimated_bytes(small) <= max_bytes:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def dealt_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` shuffled by ``keys``, for a grouping by them that would hardly shrink its rows beforehand.

    Otherwise each task that reads a file first sorts or hashes all of its rows, which takes memory in
    proportion to the file's parts and spills. Shuffled first, rows are grouped once, in parts of bounded size.
    """
    return df.repartition(*[F.col(f"`{k}`") for k in keys]) if keys else df
