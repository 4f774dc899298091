"""Hand-worked cases: a few made-up sale rows and the result written out for them."""

from __future__ import annotations

from datetime import date, datetime

from ticketflow.operators import cleaning, harmonise, quality, service
from ticketflow.plans import jobs
from ticketflow.plans.suite import latest_sales_of_all_files
from ticketflow.schema import LINE_NO, RAW_SALE_COLUMNS, UPLOAD_ID
from ticketflow.sources import csv_text

SCHEMA = ", ".join(f"{c} {'bigint' if c in (UPLOAD_ID, LINE_NO) else 'string'}" for c in RAW_SALE_COLUMNS)


def sales(spark, *rows):
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_SALE_COLUMNS) for r in rows], SCHEMA)


def files(spark, *days):
    """Received files 1, 2, ... that arrived on these days of March 2024."""
    rows = [(i, f"f{i}.csv", datetime(2024, 3, d, 12), "sftp_drop", "fields") for i, d in enumerate(days, 1)]
    return spark.createDataFrame(rows, "upload_id bigint, file_name string, received_at timestamp_ntz, source string, format string")


def sale(file, line, ticket="t1", **fields):
    return {"upload_id": file, "line_no": line, "transaction_id": ticket, **fields}


def cleaned(spark, *rows):
    """Cleaned journeys of sales at different times, so that none of them merge."""
    return cleaning.clean_journeys(sales(spark, *[sale(1, i, f"t{i}", time_of_purchase=f"10:0{i}", **r) for i, r in enumerate(rows)]))


def values(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_variants_take_the_most_frequent_spelling(spark):
    rows = [sale(1, i, f"t{i}", departure_station=s) for i, s in enumerate(["Leeds", "leeds ", "Leeds", "Léeds", "-", None])]
    got = harmonise.changed_spellings(sales(spark, *rows))
    assert values(got) == [("station", "leeds ", "Leeds")]


def test_duplicate_report_counts_copies_ids_and_positions(spark):
    raw = sales(spark, sale(1, 1, price="1"), sale(1, 1, price="1"), sale(1, 2, "t2", price="1"), sale(1, 3, "t3", price="2"))
    report = quality.duplicate_sales_report(raw)
    assert [(r.price, r.copies, r.distinct_ids, r.positions) for r in report.collect()] == [("1", 3, 2, 2)]
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 2


def test_validation_report_counts_by_hand(spark):
    raw = sales(
        spark, sale(1, 1, price="1"), sale(1, 1, price="1"), sale(2, 1, price="free", departure_station="A", arrival_destination="B"),
        sale(2, 2, "t2", date_of_journey="2024-02-30", departure_time="noon"))
    got = quality.upload_validation_report(raw, files(spark, 1, 2, 3)).drop("file_name", "received_at")
    assert values(got) == [(1, 2, 1, 1, 0, 0, 0, 2, 0), (2, 2, 2, 0, 1, 1, 1, 1, 1), (3, 0, 0, 0, 0, 0, 0, 0, 0)]


def test_a_quote_that_never_closes_rejects_its_lines_one_by_one(spark):
    text = ["Transaction ID,Price", 'a,"1', '2"', "b,2", 'c,"3', "d,4", "e,5"]
    lines = spark.createDataFrame([(1, i, t) for i, t in enumerate(text, 1)], "upload_id bigint, line_no bigint, line string")
    for block in (2, 4096):
        records, rejects = csv_text.parse_upload_lines(lines, block_lines=block)
        assert values(records.select("line_no", "transaction_id", "price")) == [(2, "a", "1\n2"), (4, "b", "2")]
        assert values(rejects.select("line_no", "text")) == [(5, 'c,"3'), (6, "d,4"), (7, "e,5")]


def test_latest_sales_come_from_both_kinds_of_files(spark, tmp_path):
    received = files(spark, 1, 2, 3)
    received.write.parquet(str(tmp_path / "upload_files.parquet"))
    sales(spark, sale(1, 1, price="1"), sale(3, 1, "t2", price="3"), sale(3, 2, None, price="4"), sale(3, 2, None, price="4"),
          sale(7, 1, "t9", price="9")).write.parquet(str(tmp_path / "ticket_sales.parquet"))
    lines = [(2, 1, "Price,Transaction ID"), (2, 2, "2,t1"), (2, 3, "2,t2")]
    spark.createDataFrame(lines, "upload_id bigint, line_no bigint, line string").write.parquet(str(tmp_path / "upload_lines.parquet"))
    got = latest_sales_of_all_files(spark, str(tmp_path)).select("transaction_id", "price")
    assert values(got) == sorted([("t1", "2"), ("t2", "3"), (None, "4")], key=repr)
    journeys = jobs.journeys_from_all_files(spark, str(tmp_path), str(tmp_path / "journeys"))
    assert sorted(float(r.price) for r in journeys.collect()) == [2.0, 3.0, 4.0]


def test_ontime_reports_keep_missing_stations_and_count_unknown_status_as_late(spark):
    trips = [("A", "B", " On Time\t"), ("A", "B", "Delayed"), ("A", "B", None), ("A", None, "on time"), ("B", "A", "ON TIME")]
    clean = cleaned(spark, *[{"departure_station": a, "arrival_destination": b, "journey_status": s} for a, b, s in trips])
    rows = {by: [tuple(r) for r in service.ontime_by(clean, by).collect()] for by in ("route", "departure_station", "arrival_destination")}
    assert rows["route"] == [("A", None, 1, 1, 100.0, "A to nan"), ("B", "A", 1, 1, 100.0, "B to A"), ("A", "B", 3, 1, 33.33, "A to B")]
    assert rows["departure_station"] == [("B", 1, 1, 100.0), ("A", 4, 2, 50.0)]
    assert rows["arrival_destination"] == [("A", 1, 1, 100.0), (None, 1, 1, 100.0), ("B", 3, 1, 33.33)]


def test_delay_reason_totals_include_rows_without_status(spark):
    rows = [("Weather", "Delayed"), ("Weather", None), (None, "On Time"), ("Signal", "Delayed")]
    clean = cleaned(spark, *[{"reason_for_delay": r, "journey_status": s} for r, s in rows])
    assert values(service.delay_reason_by_status(clean)) == [("Signal", "Delayed", 1, 1), ("Weather", "Delayed", 1, 3), ("Weather", "On Time", 1, 3)]


def test_lag_counts_positions_of_received_files(spark):
    days = [(1, 1, "2024-03-01"), (1, 1, "2024-03-01"), (2, 1, "2024-03-05"), (2, 2, "2024-03-03"), (2, 3, "2024-02-30"), (9, 1, "2024-03-01")]
    raw = sales(spark, *[sale(f, n, date_of_journey=d) for f, n, d in days])
    assert values(quality.late_sales_by_lag(raw, files(spark, 2, 4))) == [(-1, 1), (1, 2)]


def test_each_file_is_filled_and_merged_on_its_own(spark, tmp_path):
    adult = {"railcard": "Adult", "price": "1"}
    raw = sales(spark, sale(1, 1, "t1", **adult), sale(1, 2, "t2", **adult), sale(1, 3, "t3", price="1"),
                sale(2, 1, "t1", **adult), sale(2, 2, "t4", price="2"), sale(3, 1, "t5", price="-3"))
    raw.write.parquet(str(tmp_path / "ticket_sales.parquet"))
    got = jobs.clean_each_upload(spark, str(tmp_path)).selectExpr("upload_id", "railcard", "reason_for_delay", "double(price)")
    assert values(got) == [(1, "Adult", "Unknown", 1.0), (2, "Adult", "Unknown", 1.0), (2, "Adult", "Unknown", 2.0), (3, "None", "Unknown", -3.0)]


def test_audit_counts_what_cleaning_changes(spark):
    trip = {"railcard": "Adult", "arrival_time": "10:00", "price": "1", "date_of_purchase": "2024-01-01", "date_of_journey": "2024-01-02", "departure_time": "7:00"}
    raw = sales(spark, sale(1, 1, "t1", **trip), sale(1, 2, "t2", **trip), sale(1, 3, "t3", price="free"))
    assert values(cleaning.cleaning_audit(raw)) == [(3, 2, 1, 1, 3, 2, 1, 1, 1, "Adult", "Unknown")]


def test_figures_of_each_file(spark):
    raw = sales(spark, sale(1, 1, price="1.25", journey_status="On Time"), sale(1, 2, price="2", journey_status="Delayed"),
                sale(1, 3, price="3"), sale(2, 1, price="x", journey_status="on time"))
    assert values(service.upload_kpis(cleaning.clean_each_upload(raw))) == [(1, 3, 6.25, 1, 33.33), (2, 1, 0.0, 1, 100.0)]
