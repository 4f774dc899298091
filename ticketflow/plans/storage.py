"""Where jobs write their tables, and how they cut lineage.

Jobs that must write a table (the cleaned journeys, a raw sales table, a stream's
checkpoint) write under the session's shared checkpoint folder
(``spark.checkpoint.dir``), so that on a cluster every executor sees the same files and
a lost executor can be replaced without losing work. When the session names no such
folder and runs in local mode, a fresh scratch folder is created and registered;
on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _configured_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    value = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if value:
        sc.setCheckpointDir(value)
        return sc.getCheckpointDir() or value
    return None


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables of this session."""
    found = _configured_dir(spark)
    if found:
        return found
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_CONF} to a folder every executor can reach "
            "(for example on the cluster's distributed file system)."
        )
    local = tempfile.mkdtemp(prefix="ticketflow-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, under the shared work folder."""
    base = work_dir(spark)
    return _join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def _join(base: str, name: str) -> str:
    if "://" in base:
        return base.rstrip("/") + "/" + name
    return os.path.join(base, name)


def child(path: str, name: str) -> str:
    return _join(path, name)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when ``path`` does not exist)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system the session can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def cluster_for_partitioned_write(df: DataFrame, partition_by: list[str], order_by: list | None = None) -> DataFrame:
    """Range-partition rows on the partition columns (then ``order_by``, default a row hash).

    Without this every task writes one file per partition value it holds, so the file
    count is tasks x values. Range boundaries come from a sample of the data, so a
    partition value with a large share of the rows is split over several tasks, while
    each task writes only a few partition folders.
    """
    tail = order_by if order_by else [F.xxhash64(*[F.col(c) for c in df.columns])]
    return df.repartitionByRange(*[F.col(c) for c in partition_by], *tail)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove each query's shuffle files when it ends, not when the driver happens to collect garbage.

    This suits steps that write their results and go on from the written tables.
    """
    with _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        yield


@contextmanager
def small_batches(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Let Python functions of the queries that run meanwhile get at most ``rows`` rows at a time.

    Spark and Python both hold whole batches, outside the heap. Of long texts or files, Spark's usual 10,000
    rows take hundreds of megabytes in each task.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = int(spark.conf.get(name))
    with _setting(spark, name, str(min(rows, usual) if usual > 0 else rows)):
        yield


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet at a new ``path`` and return the table read back.

    The path must not exist yet: writers in this library never replace or delete
    existing files.

    Reading back cuts the lineage: later steps start from the written files, not from a
    recomputation of everything before them. The schema is kept, also for an empty table and
    for partition columns. With ``partition_by`` the rows are first
    range-partitioned on those columns so that few files are written per folder.
    """
    writer = (cluster_for_partitioned_write(df, partition_by) if partition_by else df).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)
