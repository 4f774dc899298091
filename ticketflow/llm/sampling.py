"""Bounded samples that reach Spark's driver without more rows than they keep from a large table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hashed_sample(rows: DataFrame, order: Column, wanted: int, total: int) -> DataFrame:
    """About the ``wanted`` rows of ``total`` with the smallest low 31 bits of the hash ``order``.

    A limit alone would send that many rows from every task. Here tasks only keep rows below a hash
    value under which twice as many rows are expected.
    """
    low = order.bitwiseAND(F.lit(2**31 - 1))
    return rows.where(low <= int(2**31 * min(1.0, 2 * wanted / max(1, total)))).orderBy(low).limit(wanted)
