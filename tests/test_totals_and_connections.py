"""Journey totals kept up to date file by file, and trips with changes, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from ticketflow.functions.expressions import day_of_week, money
from ticketflow.functions.parsing import parse_date
from ticketflow.operators import connections, journey_totals
from ticketflow.operators.cleaning import clean_journeys
from ticketflow.schema import RAW_SALE_COLUMNS

SCHEMA = ", ".join(f"{c} {'bigint' if c in ('upload_id', 'line_no') else 'string'}" for c in RAW_SALE_COLUMNS)


def sale(upload, line, **fields):
    row = dict.fromkeys(RAW_SALE_COLUMNS, "x") | {
        "upload_id": upload, "line_no": line, "price": "2.50", "date_of_journey": "2024-03-01", "departure_time": "08:00",
        "departure_station": "A", "arrival_destination": "B"}
    return tuple((row | fields)[c] for c in RAW_SALE_COLUMNS)


# File 1 lacks a railcard that 'Adult' fills at first and 'Senior' after file 3; file 2 repeats its sales.
FILES = {
    1: [sale(1, 1, railcard="Adult"), sale(1, 2, railcard=None), sale(1, 3, railcard="Adult", departure_station=None)],
    2: [sale(2, 1, railcard="Adult"), sale(2, 2, railcard=None, reason_for_delay=None), sale(2, 3, date_of_journey="soon", railcard=None)],
    3: [sale(3, n, railcard="Senior", date_of_journey=f"2024-04-0{1 + n % 3}") for n in range(9)] + [sale(3, 9, railcard="Senior")],
    4: [sale(4, 1, railcard=None), sale(4, 1, railcard=None), sale(4, 2, price=None, departure_time="99:00")],
}


def full_run(rows):
    clean = clean_journeys(rows).withColumn("day_of_week", day_of_week(parse_date("date_of_journey")))
    return clean.groupBy(*journey_totals.GROUP).agg(F.count("*").alias("journeys"), money(F.sum("price")).alias("revenue"))


@pytest.mark.parametrize("order", [(1, 2, 3, 4), (4, 3, 1, 2)])
def test_totals_equal_a_full_run_after_every_file(spark, tmp_path, order):
    path, rows = str(tmp_path / "totals"), []
    for upload in order:
        rows += FILES[upload]
        raw = spark.createDataFrame(rows, SCHEMA)
        assert journey_totals.add_new_files(raw, path) == 1
        assert spark_rows(journey_totals.read_totals(spark, path)) == spark_rows(full_run(raw))
    assert journey_totals.add_new_files(raw, path) == 0


def test_earlier_files_are_not_needed_again(spark, tmp_path):
    path = str(tmp_path / "totals")
    for upload in (1, 2, 3):
        journey_totals.add_new_files(spark.createDataFrame(FILES[upload], SCHEMA), path)
    everything = spark.createDataFrame(FILES[1] + FILES[2] + FILES[3], SCHEMA)
    assert spark_rows(journey_totals.read_totals(spark, path)) == spark_rows(full_run(everything))


def test_a_stopped_run_has_no_effect(spark, tmp_path, monkeypatch):
    path, raw = str(tmp_path / "totals"), spark.createDataFrame(FILES[1] + FILES[2], SCHEMA)
    journey_totals.add_new_files(raw, path, max_files=1)
    before = spark_rows(journey_totals.read_totals(spark, path))
    write = journey_totals.write_parquet

    def stop_at_totals(df, target, partition_by=None):
        if "/totals/run=" in target:
            raise OSError("stopped")
        return write(df, target, partition_by)

    monkeypatch.setattr(journey_totals, "write_parquet", stop_at_totals)
    with pytest.raises(OSError, match="stopped"):
        journey_totals.add_new_files(raw, path)
    monkeypatch.undo()
    assert spark_rows(journey_totals.read_totals(spark, path)) == before
    assert journey_totals.add_new_files(raw, path) == 1
    assert spark_rows(journey_totals.read_totals(spark, path)) == spark_rows(full_run(raw))


def test_totals_without_any_file(spark, tmp_path):
    assert journey_totals.add_new_files(spark.createDataFrame([], SCHEMA), str(tmp_path / "totals")) == 0
    assert journey_totals.read_totals(spark, str(tmp_path / "totals")).count() == 0


RIDES = "departure_station string, arrival_destination string, departure_datetime timestamp_ntz, arrival_time string"


def at(day, hour, minute=0):
    return dt.datetime(2024, 3, day, hour, minute)


def trips(spark, rides):
    rows = connections.connecting_trips(spark.createDataFrame(rides, RIDES)).collect()
    return {tuple(r)[:3]: tuple(r)[3:] for r in rows}


def test_trips_of_a_small_timetable(spark):
    rides = [
        ("A", "B", at(1, 8), "09:00"), ("A", "B", at(1, 8), "09:00"),
        ("B", "C", at(1, 9), "10:00"), ("B", "C", at(1, 8, 59), "09:30"),
        ("A", "C", at(1, 7), "11:00"),
        ("C", "D", at(1, 23), "00:10"), ("D", "E", at(2, 1), "02:00"),
        ("A", "A", at(1, 8), "09:00"), ("A", "F", at(1, 8), "08:00"), ("A", "G", at(1, 8), "late"), (None, "B", at(1, 8), "09:00"), ("A", "H", None, "09:00"),
    ]
    first = dt.date(2024, 3, 1)
    assert trips(spark, rides) == {
        (first, "A", "B"): (at(1, 9), 0, at(1, 9)),
        (first, "B", "C"): (at(1, 9, 30), 0, at(1, 9, 30)),
        (first, "A", "C"): (at(1, 10), 1, at(1, 11)),
        (first, "C", "D"): (at(2, 0, 10), 0, at(2, 0, 10)),
        (first, "A", "D"): (at(2, 0, 10), 1, None),
        (first, "B", "D"): (at(2, 0, 10), 1, None),
        (dt.date(2024, 3, 2), "D", "E"): (at(2, 2), 0, at(2, 2)),
    }


def all_trips(rides):
    """Every chain of rides, one by one: the earliest arrival and then the fewest changes per pair."""
    best, direct = {}, {}

    def follow(start, ride, changes):
        _, to, leaves, arrives = ride
        key = (leaves.date(), start, to)
        if start != to:
            best[key] = min(best.get(key, (arrives, changes)), (arrives, changes))
        for onward in rides:
            if onward[0] == to and onward[2] >= arrives and onward[2].date() == leaves.date():
                follow(start, onward, changes + 1)

    for ride in rides:
        key = (ride[2].date(), *ride[:2])
        direct[key] = min(direct.get(key, ride[3]), ride[3])
        follow(ride[0], ride, 0)
    return {k: (*v, direct.get(k)) for k, v in best.items()}


@pytest.mark.parametrize("seed", range(3))
def test_trips_match_trying_every_chain_of_rides(spark, seed):
    pick, rides = random.Random(seed), []
    for _ in range(60):
        one, two = pick.sample("ABCDEFG", 2)
        leaves = at(pick.randint(1, 2), pick.randint(5, 23), pick.choice((0, 30)))
        rides.append((one, two, leaves, leaves + dt.timedelta(minutes=30 * pick.randint(1, 8))))
    assert trips(spark, [(a, b, d, f"{x:%H:%M}") for a, b, d, x in rides]) == all_trips(rides)
