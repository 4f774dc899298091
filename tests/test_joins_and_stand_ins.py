"""Measured broadcast sizes, odd file names, stand-in data and rows stored in two forms."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from ticketflow.plans import jobs, suite
from ticketflow.plans.joins import estimated_bytes, join_small
from ticketflow.schema import RAW_SALE_COLUMNS
from ticketflow.sources.csv_files import read_sales_csv


@pytest.mark.parametrize("nested", [
    "transform(sequence(1, 1000), x -> id + x)",
    "named_struct('a.b', 1, 'c', repeat('x', 8000))",
    "to_binary(repeat('ab', 8000), 'hex')",
    "map('k', transform(sequence(1, 100), x -> repeat('y', 80)))",
])
def test_nested_values_count_with_their_real_size(spark, nested):
    wide = spark.range(100).selectExpr("id", f"{nested} as nested", "cast(null as array<int>) as gone")
    assert 100 * 8000 <= estimated_bytes(wide) <= 100 * 8100
    plan = lambda limit: join_small(spark.range(9), wide, "id", max_bytes=limit)._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in plan(500_000) and "broadcast" in plan(1_000_000)


@pytest.mark.parametrize("name", ["sales[1].csv", "a{b,c}.csv", "what?*.csv", "50% off.csv"])
def test_files_with_signs_of_patterns_in_their_names(spark, name):
    folder = tempfile.mkdtemp(prefix="csv-")
    for file, price in ((name, 5), ("other.csv", 6)):
        with open(os.path.join(folder, file), "w") as out:
            out.write(f"Ticket Type,Price\nAdvance,{price}\n")
    assert sorted(r.price for r in read_sales_csv(spark, folder).collect()) == ["5", "6"]
    assert [r.price for r in read_sales_csv(spark, os.path.join(folder, name)).collect()] == ["5"]
    assert read_sales_csv(spark, os.path.join(folder, "*.csv")).count() == 2


def test_stand_in_journeys_without_a_sales_table(spark):
    assert jobs.generate_journeys(spark, tempfile.mkdtemp(prefix="empty-")).count() == 400


def test_a_row_stored_in_both_forms_counts_as_split(spark):
    folder = tempfile.mkdtemp(prefix="both-")
    schema = ", ".join(f"{c} {'bigint' if c in ('upload_id', 'line_no') else 'string'}" for c in RAW_SALE_COLUMNS)
    rows = [tuple({"transaction_id": f"t{i}", "upload_id": 1, "line_no": i, "price": "1"}.get(c) for c in RAW_SALE_COLUMNS) for i in range(2, 42)]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/ticket_sales.parquet")
    lines = [(1, 1, "Transaction ID,Price")] + [(1, i, f"t{i},2") for i in range(2, 42)]
    spark.createDataFrame(lines, "upload_id bigint, line_no bigint, line string").write.parquet(f"{folder}/upload_lines.parquet")
    files = [(1, "f.csv", dt.datetime(2024, 1, 1), "web_upload", "fields")]
    spark.createDataFrame(files, "upload_id bigint, file_name string, received_at timestamp_ntz, source string, format string").write.parquet(f"{folder}/upload_files.parquet")
    assert [r.price for r in suite.latest_sales_of_all_files(spark, folder).collect()] == ["1"] * 40
