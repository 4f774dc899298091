"""Inherited delays, punctuality periods, misspelt stations and demand forecasts on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from ticketflow.operators import delays, forecast, misspellings, punctuality, service
from ticketflow.operators.punctuality import steady_periods
from ticketflow.plans import jobs

RUNS = "departure_station string, arrival_destination string, departure_datetime timestamp_ntz, outcome string, max_delay double"


def at(day, hour, minute=0, second=0):
    return dt.datetime(2024, 3, day, hour, minute, second)


def test_a_late_train_follows_the_last_one_that_left_earlier(spark):
    runs = [
        ("A", "X", at(1, 23, 50), "on time", None),
        ("A", "Y", at(1, 23, 50), "cancelled", 4.0),
        ("A", "Z", at(1, 23, 50), "delayed", 4.0),
        ("A", "X", at(9, 8), "delayed", 30.0),
        ("A", "Y", at(9, 8), "delayed", 5.0),
        ("A", "X", at(9, 8, 20, 59), "delayed", 12.0),
        ("B", "X", at(9, 8, 10), "delayed", 1.0),
    ]
    got = {tuple(r)[:3]: tuple(r)[4:] for r in delays.inherited_delays(spark.createDataFrame(runs, RUNS)).collect()}
    days_before = ("Y", at(1, 23, 50), "cancelled", 4.0, 7 * 1440 + 490)
    assert got == {
        ("A", "Z", at(1, 23, 50)): (None,) * 5,
        ("A", "X", at(9, 8)): days_before,
        ("A", "Y", at(9, 8)): days_before,
        ("A", "X", at(9, 8, 20, 59)): ("X", at(9, 8), "delayed", 30.0, 20),
        ("B", "X", at(9, 8, 10)): (None,) * 5,
    }


def gain(total, on_time):
    n, k = sum(total), sum(on_time)
    return 2 * sum(x * np.log(x / n) for x in (k, n - k) if x)


@pytest.mark.parametrize("seed", range(6))
def test_periods_are_the_best_of_all_possible_ones(seed):
    pick = np.random.default_rng(seed)
    total = pick.integers(1, 9, 9)
    on_time = np.minimum(total, pick.integers(0, 9, 9)) if seed else total * 0
    ways = []
    for cuts in range(9):
        for starts in combinations(range(1, 9), cuts):
            edges = [0, *starts, 9]
            value = sum(gain(total[a:b], on_time[a:b]) for a, b in zip(edges, edges[1:], strict=False)) - 3 * cuts
            ways.append((-round(value, 7), cuts, starts))
    assert steady_periods(total, on_time, 3) == [0, *min(ways)[2]]


def test_planted_changes_are_found_and_steady_routes_stay_whole(spark):
    rows = []
    for day in range(60):
        date = str(dt.date(2024, 1, 1) + dt.timedelta(days=day))
        late = 8 if 20 <= day < 35 else 1
        rows += [("A", "B", date, " On Time " if i >= late else "Delayed") for i in range(10)]
        rows += [("A", None, date, "ON TIME" if i >= 3 else None) for i in range(10)]
    rows += [("C", "D", "2024-02-30", "On Time"), ("C", "D", None, "On Time"), ("C", "E", "2024-02-29", "Cancelled")]
    clean = spark.createDataFrame(rows, "departure_station string, arrival_destination string, date_of_journey string, journey_status string")
    got = sorted((tuple(r) for r in punctuality.punctuality_changes(clean).collect()), key=str)
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    assert got == [
        ("A", "B", 1, day(0), day(19), 200, 180, 90.0),
        ("A", "B", 2, day(20), day(34), 150, 30, 20.0),
        ("A", "B", 3, day(35), day(59), 250, 225, 90.0),
        ("A", None, 1, day(0), day(59), 600, 420, 70.0),
        ("C", "E", 1, day(59), day(59), 1, 0, 0.0),
    ]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_misspellings_match_comparing_all_names(spark, max_edits):
    pick = random.Random(max_edits)
    names = {"".join(pick.choices("abÄ ", k=pick.randint(0, 9))) for _ in range(150)} | {"x" * 3000, "x" * 2999 + "Y", "North Quay", "NORTH QAY"}
    uses = {name: pick.randint(1, 20) for name in sorted(names)}
    expected = set()
    for name, n in uses.items():
        near = [(-m, edit_distance(name.lower(), other.lower()), other) for other, m in uses.items() if m > n and abs(len(name) - len(other)) <= max_edits]
        near = [x for x in near if x[1] <= max_edits]
        if near:
            more, edits, other = min(near)
            expected.add((name, n, other, -more, edits))
    table = spark.createDataFrame(list(uses.items()), "name string, uses long")
    got = [tuple(r) for r in misspellings.station_typos(table, max_edits).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_forecast_follows_weekdays_and_station_size(spark):
    monday = dt.date(2024, 1, 1)
    pattern = [100, 100, 100, 100, 160, 40, 20]
    rows = [("Big", monday + dt.timedelta(days=i), pattern[i % 7] + i % 3) for i in range(84)]
    rows += [("Small", monday + dt.timedelta(days=i), 7) for i in range(0, 84, 7)]
    rows += [("Big", dt.date(2091, 1, 1), 1)]  # a mistyped year
    daily = spark.createDataFrame(rows, "departure_station string, journey_date date, journeys long")
    got = forecast.forecast_station_demand(daily, days=14).collect()
    big = {r.journey_date: r for r in got if r.departure_station == "Big"}
    assert len(got) == 28 and sorted(big) == [monday + dt.timedelta(days=84 + i) for i in range(14)]
    assert all(abs(r.journeys - pattern[d.weekday()]) < 0.1 * pattern[d.weekday()] + 3 and 0 < r.low <= r.journeys <= r.high for d, r in big.items())
    small = [r.journeys for r in got if r.departure_station == "Small"]
    assert abs(sum(small) - 14) < 3
    assert forecast.forecast_station_demand(daily.limit(0)).count() == 0


def test_forecast_beats_repeating_the_last_week(spark):
    # 20 made-up stations with busy Fridays, days that are busy everywhere, and counting noise.
    pick = np.random.default_rng(8)
    rows = []
    for i in range(196):
        level = [1, 1, 1, 1, 1.5, 0.7, 0.5][i % 7] * np.exp(pick.normal(0, 0.3))
        rows += [(f"S{s}", dt.date(2024, 1, 1) + dt.timedelta(days=i), int(pick.poisson(level * 60 / (1 + s)))) for s in range(20)]
    actual = {(s, day): n for s, day, n in rows}
    until = rows[-1][1] - dt.timedelta(days=28)
    daily = spark.createDataFrame([r for r in rows if r[2]], "departure_station string, journey_date date, journeys long")
    ours = repeated = inside = 0
    for r in forecast.forecast_station_demand(daily, until=until).collect():
        real = actual[r.departure_station, r.journey_date]
        week_before = until - dt.timedelta(days=(until - r.journey_date).days % 7)
        ours += abs(real - r.journeys)
        repeated += abs(real - actual[r.departure_station, week_before])
        inside += r.low <= real <= r.high
    assert ours < 0.85 * repeated and 0.7 < inside / 560 < 0.97


def test_forecast_learns_nothing_from_days_after_until(spark):
    rows = [("A", dt.date(2024, 1, 1) + dt.timedelta(days=i), 10 if i < 50 else 500) for i in range(60)]
    daily = spark.createDataFrame(rows, "departure_station string, journey_date date, journeys long")
    got = forecast.forecast_station_demand(daily, days=3, until=dt.date(2024, 2, 19)).select(F.round("journeys", 6)).collect()
    assert [r[0] for r in got] == [10, 10, 10]


def test_forecast_of_a_station_served_on_one_weekday(spark):
    rows = [("A", dt.date(2024, 1, 5) + dt.timedelta(days=7 * i), 12) for i in range(9)]
    got = forecast.forecast_station_demand(spark.createDataFrame(rows, "departure_station string, journey_date date, journeys long"), days=7).collect()
    assert {r.journey_date.weekday(): round(r.journeys) for r in got} == {k: 12 if k == 4 else 0 for k in range(7)}


def test_one_pass_over_all_grains_equals_the_separate_reports(spark, sf001):
    clean = jobs.cleaned(spark, sf001)
    rows = service.ontime_all_grains(clean)
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("Relation [") <= 3  # the sales and both fill values
    for grain in ("overall", *service.ON_TIME_GROUPINGS):
        separate = service.ontime_by(clean, grain, 10_000).drop("full_journey")
        assert spark_rows(rows.where(F.col("grain") == grain).select(*separate.columns)) == spark_rows(separate)
    assert service.ontime_all_grains(clean.limit(0)).count() == 0
