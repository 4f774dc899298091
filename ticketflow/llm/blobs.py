"""Binary files written and read by Spark, on any file system that the session reaches.

Spark's text writer copies the bytes of a column and ends each row with a separator. If every
row's bytes end with that separator, it can be left off the row, and the file holds exactly the
rows' bytes. Files are committed as in any Spark write, so lost executors leave no broken ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_blobs(rows: DataFrame, path: str, last: str) -> None:
    """Write the binary column ``data``, one file per partition; each value must end with the byte ``last``."""
    body = F.expr("substring(data, 1, octet_length(data) - 1)").cast("string").alias("value")
    rows.select(body).write.option("lineSep", last).text(path)


def read_blobs(spark: SparkSession, path: str) -> DataFrame:
    """``file`` (the number that the writer gave it) and ``content`` of each file that isn't empty."""
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    return files.select(F.regexp_extract("path", r"part-(\d+)", 1).cast("long").alias("file"), "content")
