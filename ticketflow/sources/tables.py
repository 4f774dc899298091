"""Readers for the stored sale tables.

A data folder holds one parquet table per name: ``ticket_sales`` (sale rows of files
that arrived split into fields), ``upload_lines`` (raw lines of files that arrived as
CSV text) and ``upload_files`` (one row per received file).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TICKET_SALES = "ticket_sales"
UPLOAD_LINES = "upload_lines"
UPLOAD_FILES = "upload_files"


def table_path(data_dir: str, name: str) -> str:
    if "://" in data_dir:
        return data_dir.rstrip("/") + f"/{name}.parquet"
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_ticket_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TICKET_SALES)


def read_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, UPLOAD_LINES)


def read_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, UPLOAD_FILES)
