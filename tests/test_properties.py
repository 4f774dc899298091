"""Properties that hold for any data, and the shape of the physical plans."""

from __future__ import annotations
from ticketflow.sources import generate


def test_scan_reads_only_needed_columns(spark, sf001):
    from ticketflow.operators import quality
    from ticketflow.sources.tables import read_ticket_sales, read_upload_files

    df = quality.late_sales_by_lag(read_ticket_sales(spark, sf001), read_upload_files(spark, sf001))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "price" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_generated_rows_ignore_partitioning(spark):
    a = generate.generate_journeys(spark, n=500, seed=7, partitions=1).collect()
    b = generate.generate_journeys(spark, n=500, seed=7, partitions=9).collect()
    assert a == b and len(a) == 500
    assert all(r.price >= 5 and 0 <= r.departure_hour <= 22 for r in a)
    statuses = [r.journey_status for r in a]
    assert 0.7 < statuses.count("On Time") / 500 < 0.9
