"""Read sale files delivered as headed CSV files, and choose what to load.

``read_sales_csv`` reads one or more CSV files with Spark's CSV reader: every column
as text, quoted fields with doubled quotes, nothing trimmed, and the common
missing-value tokens (plus the empty field) read as NULL. Known headers are renamed to
library column names; unknown columns pass through with their own names.

Quoted fields that hold line breaks need ``multiline=True``; each file is then read by one
task, so many moderate files parallelise better than one huge file.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.plans.storage import path_exists
from ticketflow.schema import HEADER_TO_COLUMN, NULL_TOKENS


def _literal(path: str) -> str:
    """A path that Spark takes as it is, without reading brackets and the like as a pattern."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def _files_by_header(spark: SparkSession, paths: list[str]) -> list[list[str]]:
    """The files, grouped by their first line."""
    lines = spark.read.text(paths).select("value", "_metadata.file_path", F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("at"))
    headers = lines.groupBy("file_path").agg(F.min_by("value", "at").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file_path")).alias("files")).orderBy("header").collect()
    return [[_literal(unquote(f)) for f in g["files"]] for g in groups]


def read_sales_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    tokens: Sequence[str] = NULL_TOKENS,
    multiline: bool = False,
) -> DataFrame:
    """Sale rows of headed CSV file(s), all columns as text, tokens read as NULL.

    Files may differ in the order and number of their columns: each is read by its own
    header, and a column that a file lacks is NULL for its rows. A path may be a pattern,
    unless a file of just that name exists.
    """
    paths = [_literal(p) if path_exists(spark, p) else p for p in ([path] if isinstance(path, str) else path)]
    groups = _files_by_header(spark, paths) or [paths]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [_read_alike(spark, g, tokens, multiline) for g in groups])


def _read_alike(spark: SparkSession, paths: list[str], tokens: Sequence[str], multiline: bool) -> DataFrame:
    """Sale rows of files that share a header."""
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(paths)
    )
    token_list = list(tokens)
    renamed = []
    for name in df.columns:
        clean = name.lstrip("\ufeff")
        target = HEADER_TO_COLUMN.get(clean, clean)
        c = F.col(f"`{name}`")
        renamed.append(F.when(c.isin(token_list) | (c == F.lit("")), F.lit(None)).otherwise(c).alias(target))
    return df.select(*renamed)
