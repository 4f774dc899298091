"""A seven-row CSV file read with the CSV file reader, then cleaned and reported on.

The rows are made up for the test. They cover a NULL station, junk prices and dates,
the text None (a missing-value token in CSV files), untidy status text, early arrivals
and an empty delay band. Payment Method is left out on purpose.
"""

from __future__ import annotations

import csv
import os
import tempfile

import pytest

from ticketflow.operators import cleaning
from ticketflow.sources.csv_files import read_sales_csv

SALES_CSV = """Transaction ID,Date of Purchase,Date of Journey,Departure Time,Arrival Time,Actual Arrival Time,Departure Station,Arrival Destination,Ticket Type,Price,Railcard,Refund Request,Journey Status,Reason for Delay,Delayed Minutes
t1,2023-12-30,2024-01-01,6:00,07:00,07:00,A,B,Advance,10,Senior,No,On Time,,0
t2,2023-12-30,2024-01-01,6:00,07:00,,A,B,Advance,10,Senior,No,On Time,,0
t3,2023-12-30,2024-01-01,8:59,10:00,10:05,A,B,Anytime,30,None,Yes,Delayed,Weather,5
t4,bad,2024-01-02,9:00,10:00,,A,C,Advance,free,Youth,yes,Cancelled,Staffing,
t5,2023-12-31,2024-01-02,18:30,19:30,20:30,,C,Off-Peak,20.5,Youth,Yes,Delayed,,60
t6,2023-12-31,2024-01-03,19:00,20:00,19:58,B,A,,5,,No," ON TIME ",,-2
t7,2023-12-31,bad,7:00,08:00,08:00,B,A,Advance,,,,On Time,,0
"""


def write_csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="sales-csv-")
    with open(os.path.join(folder, "sales.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    return folder


@pytest.fixture(scope="module")
def clean(spark):
    return cleaning.clean_journeys(read_sales_csv(spark, write_csv(SALES_CSV), multiline=True)).cache()


def test_fill_merge_and_derive(clean):
    rows = clean.collect()
    assert len(rows) == 6, "t1 and t2 merge once the actual arrival is filled"
    assert len(clean.columns) == 18 and clean.columns[-1] == "payment_method"
    assert {r.payment_method for r in rows} == {"Unknown"}
    # Railcards: Senior 2, Youth 2 -> tie to the smallest text; the token None is missing.
    assert sorted(r.railcard for r in rows) == ["Senior"] * 4 + ["Youth"] * 2
    # Delay reasons: Weather 1, Staffing 1 -> Staffing fills, on-time rows included.
    assert sorted(r.reason_for_delay for r in rows) == ["Staffing"] * 5 + ["Weather"]
    assert sorted(r.departure_hour for r in rows) == [-1, 6, 8, 9, 18, 19]
    assert sorted(float(r.price) for r in rows) == [0.0, 0.0, 5.0, 10.0, 20.5, 30.0]
