"""Queries without reference SQL: checked against brute-force versions and round trips."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from helpers import spark_rows
from ticketflow.operators import cleaning
from ticketflow.plans import jobs, suite
from ticketflow.sources import csv_files, export, generate
from ticketflow.sources.tables import read_ticket_sales, read_upload_files


def test_fallback_prefers_uploads_then_default_then_generated(spark, sf01):
    got = jobs.load_with_fallback(spark, sf01)
    assert {r.loaded_from for r in got.select("loaded_from").distinct().collect()} == {"web_upload"}
    files = read_upload_files(spark, sf01).where(F.col("source") == "web_upload")
    expected = cleaning.clean_journeys(suite.sales_of_files(spark, sf01, files))
    assert spark_rows(got.drop("loaded_from")) == spark_rows(expected)

    # A data folder whose file list has no uploads and no default-path files.
    folder = tempfile.mkdtemp(prefix="no-files-")
    read_upload_files(spark, sf01).where(F.lit(False)).write.parquet(os.path.join(folder, "upload_files.parquet"))
    read_ticket_sales(spark, sf01).where(F.lit(False)).write.parquet(os.path.join(folder, "ticket_sales.parquet"))
    spark.read.parquet(os.path.join(sf01, "upload_lines.parquet")).where(F.lit(False)).write.parquet(
        os.path.join(folder, "upload_lines.parquet")
    )
    stand_in = jobs.load_with_fallback(spark, folder)
    assert stand_in.count() == 400
    assert {r.loaded_from for r in stand_in.select("loaded_from").distinct().collect()} == {"generated"}


def test_csv_file_round_trip(spark, sf001):
    """Raw sales written as a headed CSV file read back to the same rows."""
    raw = read_ticket_sales(spark, sf001).drop("upload_id", "line_no")
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "sales")
    headed = raw.select(*[F.col(c).alias(h) for c, h in zip(raw.columns, _headers(raw.columns))])
    export.write_journeys_csv(headed, folder)
    back = csv_files.read_sales_csv(spark, folder)
    # The reader turns the missing-value tokens (the text None among them) into NULL.
    tokens = ["None", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "<NA>", "#NA", "#N/A",
              "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN", ""]
    expected = raw.select(*[F.when(F.col(c).isin(tokens), None).otherwise(F.col(c)).alias(c) for c in raw.columns])
    assert back.columns == raw.columns
    assert spark_rows(back) == spark_rows(expected)


def _headers(columns):
    from ticketflow.schema import COLUMN_TO_HEADER

    return [COLUMN_TO_HEADER.get(c, c) for c in columns]


def test_generated_journeys_clean_to_themselves(spark):
    gen = generate.generate_journeys(spark, n=300, seed=3)
    clean = cleaning.clean_journeys(generate.as_raw_text(gen))
    assert clean.where(F.col("departure_hour") == -1).count() == 0
    keys = ["departure_station", "arrival_destination", "departure_hour"]
    assert spark_rows(gen.select(*keys).distinct()) == spark_rows(clean.select(*keys).distinct())


def test_csv_ingest_job_writes_records_and_rejects(spark, sf01):
    from ticketflow.sources.csv_text import parse_upload_lines

    out = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "parsed")
    got = jobs.ingest_csv_uploads(spark, sf01, out)
    records, rejects = parse_upload_lines(spark.read.parquet(os.path.join(sf01, "upload_lines.parquet")))
    assert spark_rows(got) == spark_rows(records)
    assert spark_rows(jobs.csv_upload_rejects(spark, out)) == spark_rows(rejects)


def test_quarantine_job_splits_every_position(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="quarantine-"), "flagged")
    bad = jobs.quarantine_invalid_rows(spark, sf001, out)
    good = jobs.valid_sales(spark, out)
    positions = read_ticket_sales(spark, sf001).select("upload_id", "line_no").distinct().count()
    assert bad.count() + good.count() == positions
    assert bad.where(F.size("bad_fields") == 0).count() == 0


def test_file_fallback_order(spark):
    folder = tempfile.mkdtemp(prefix="fallback-")
    supplied = os.path.join(folder, "uploaded.csv")
    default = os.path.join(folder, "default.csv")
    # Made-up one-row sale files for the test.
    with open(supplied, "w", encoding="utf-8") as f:
        f.write("Transaction ID,Price,Departure Station\nu1,12.50,York\n")
    with open(default, "w", encoding="utf-8") as f:
        f.write("Transaction ID,Price,Departure Station\nd1,3.00,Leeds\nd2,4.00,Leeds\n")
    got = suite.load_sales_files(spark, uploaded=supplied, default_path=default)
    assert [tuple(r) for r in got.collect()] == [("u1", "12.50", "York")]
    got = suite.load_sales_files(spark, default_path=default)
    assert sorted(r.transaction_id for r in got.collect()) == ["d1", "d2"]
    got = suite.load_sales_files(spark, default_path=os.path.join(folder, "missing.csv"))
    assert got.count() == 400 and "departure_time" in got.columns
