"""Hand-built sale rows (made up for the test) with the awkward cases cleaning must get right."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ticketflow.operators import cleaning, service
from ticketflow.schema import RAW_SALE_COLUMNS

SCHEMA = ", ".join(f"{c} {'bigint' if c in ('upload_id', 'line_no') else 'string'}" for c in RAW_SALE_COLUMNS)


def sale(tid, line, **fields):
    base = {c: None for c in RAW_SALE_COLUMNS}
    base.update(transaction_id=tid, upload_id=1, line_no=line)
    base.update(fields)
    return tuple(base[c] for c in RAW_SALE_COLUMNS)


def rows(spark):
    common = dict(
        date_of_purchase="2023-12-30",
        date_of_journey="2024-01-01",
        departure_time="6:00",
        arrival_time="07:00",
        departure_station="A",
        arrival_destination="B",
        ticket_type="Advance",
        price="10",
        refund_request="No",
        journey_status="On Time",
    )
    data = [
        sale("t1", 1, **{**common, "railcard": "Senior", "actual_arrival_time": "07:00"}),
        # Same sale as t1 once the actual arrival is filled from the scheduled one.
        sale("t2", 2, **{**common, "railcard": "Senior"}),
        sale("t3", 3, **{**common, "departure_time": "8:59", "railcard": None, "price": "30.0",
                          "journey_status": "Delayed", "reason_for_delay": "Weather", "delayed_minutes": "5"}),
        sale("t4", 4, **{**common, "date_of_purchase": "bad", "departure_time": "24:00:00", "railcard": "Youth",
                          "price": "free", "arrival_destination": "C", "reason_for_delay": "Staffing"}),
        sale("t5", 5, **{**common, "departure_time": "18:30", "departure_station": None, "railcard": "Youth",
                          "price": "20.5", "arrival_destination": "C", "journey_status": " ON TIME\t"}),
        sale("t6", 6, **{**common, "date_of_journey": "2024-02-30", "railcard": "None", "price": "-5.25"}),
    ]
    return spark.createDataFrame(data, SCHEMA)


def test_fill_dedup_and_parse(spark):
    clean = cleaning.clean_journeys(rows(spark))
    got = {(r.departure_time, r.railcard): r for r in clean.collect()}
    assert len(got) == 5, "t1 and t2 merge after the arrival fill"
    # Modes: Senior 2, Youth 2, None 1 -> tie broken on the smallest text.
    assert got[("8:59", "Senior")].reason_for_delay == "Weather"
    # Delay reasons: Weather 1, Staffing 1 -> missing reasons (on-time rows too) get Staffing.
    assert got[("6:00", "Senior")].reason_for_delay == "Staffing"
    t4 = got[("24:00:00", "Youth")]
    assert t4.departure_hour == -1 and t4.departure_datetime is None
    assert t4.date_of_purchase is None and t4.price == Decimal("0")
    t5 = got[("18:30", "Youth")]
    assert t5.full_journey == "nan to C" and t5.departure_hour == 18
    t6 = got[("6:00", "None")]
    assert t6.price == Decimal("-5.2500") and t6.departure_hour == -1
    t1 = got[("6:00", "Senior")]
    assert t1.departure_datetime == dt.datetime(2024, 1, 1, 6, 0)
    assert t1.date_of_purchase == dt.datetime(2023, 12, 30)


def test_rounding_is_half_even(spark):
    from pyspark.sql import functions as F

    from ticketflow.functions.expressions import round_half_even

    df = spark.createDataFrame([(3.125,), (1.015,), (2.675,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"))).collect()]
    # Scaled first, then halves to even: 3.125 -> 312.5 -> 312; 2.675 * 100 is exactly 267.5 -> 268.
    assert got == [3.12, 1.01, 2.68]


def test_ontime_groupings(spark):
    clean = cleaning.clean_journeys(rows(spark))
    assert service.ontime_by(clean, "overall").collect() == service.ontime_overall(clean).collect()
    unknown = service.ontime_by(clean, "weekday")
    assert unknown.count() == 0 and unknown.columns == ["total", "on_time", "on_time_pct"]


def test_unknown_columns_pass_through_and_take_part_in_merging(spark):
    from pyspark.sql import functions as F

    raw = rows(spark)
    extra = raw.withColumn("Booking Ref.", F.when(F.col("transaction_id") == "t2", "B").otherwise("A"))
    clean = cleaning.clean_journeys(extra)
    assert "Booking Ref." in clean.columns
    assert clean.count() == 6, "t1 and t2 now differ in the extra column, so both stay"
