"""Periods of steady punctuality: the days on which a route's share of on-time journeys changed.

A route's days are cut where the on-time shares on both sides differ more than chance explains. Every cut
costs a penalty, and the best of all possible sets of cuts is found exactly. Journeys are first summed up per
route and day, so a route's history is one short list, however many journeys it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.functions.expressions import on_time_flag, rounded_percent
from ticketflow.functions.parsing import parse_date

ROUTE = ("departure_station", "arrival_destination")


def _fit(total: np.ndarray, on_time: np.ndarray) -> np.ndarray:
    """Twice the log-likelihood of periods with these journeys, each with its own on-time share."""
    late = total - on_time
    share = lambda k: np.where(k > 0, k * np.log(np.maximum(k, 1) / total), 0.0)
    return 2 * (share(on_time) + share(late))


def steady_periods(total: np.ndarray, on_time: np.ndarray, penalty: float) -> list[int]:
    """Where the best periods of consecutive days start; equally good sets of cuts go to the fewest, then earliest ones."""
    days = len(total)
    sums, hits = (np.concatenate(([0], np.cumsum(c))) for c in (total, on_time))
    # For the days from i on: the best value, its number of cuts, and where its second period starts.
    value, cuts, then = np.zeros(days + 1), np.zeros(days + 1, int), np.full(days + 1, days)
    value[days], cuts[days] = penalty, -1
    for i in range(days - 1, -1, -1):
        values = _fit(sums[i + 1 :] - sums[i], hits[i + 1 :] - hits[i]) + value[i + 1 :] - penalty
        # Sums that differ by rounding only are equal.
        best = np.flatnonzero(values >= values.max() - 1e-9 * max(1.0, abs(values.max())))
        first = best[cuts[i + 1 :][best].argmin()]
        value[i], cuts[i], then[i] = values[first], cuts[i + 1 + first] + 1, i + 1 + first
    starts = [0]
    while then[starts[-1]] < days:
        starts.append(int(then[starts[-1]]))
    return starts


def _periods(penalty: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            history = batch.column("history")
            route, number, first, last, total, on_time = [], [], [], [], [], []
            for i, days in enumerate(history):
                day, journeys, hits = (days.values.field(k) for k in range(3))
                journeys, hits = journeys.to_numpy(), hits.to_numpy()
                starts = steady_periods(journeys, hits, penalty)
                route += [i] * len(starts)
                number += range(1, len(starts) + 1)
                first.append(day.take(pa.array(starts)))
                last.append(day.take(pa.array([*(s - 1 for s in starts[1:]), len(journeys) - 1])))
                total.append(np.add.reduceat(journeys, starts))
                on_time.append(np.add.reduceat(hits, starts))
            if route:
                routes = [batch.column(c).take(pa.array(route)) for c in ROUTE]
                columns = [pa.array(number, pa.int32()), pa.concat_arrays(first), pa.concat_arrays(last), pa.array(np.concatenate(total)), pa.array(np.concatenate(on_time))]
                yield pa.RecordBatch.from_arrays([*routes, *columns], names=[*ROUTE, "period", "first_day", "last_day", "total", "on_time"])

    return run


def punctuality_changes(clean: DataFrame, penalty: float = 25) -> DataFrame:
    """Each route's periods of steady punctuality; a route without changes has one.

    Journeys without a valid day are left out; a missing station forms its own group. A larger ``penalty``
    gives fewer periods.
    """
    days = clean.select(*ROUTE, parse_date("date_of_journey").alias("day"), on_time_flag().alias("flag")).where("day is not null")
    daily = days.groupBy(*ROUTE, "day").agg(F.count("*").alias("total"), F.sum("flag").alias("on_time"))
    history = daily.groupBy(*ROUTE).agg(F.sort_array(F.collect_list(F.struct("day", "total", "on_time"))).alias("history"))
    kinds = "departure_station string, arrival_destination string, period int, first_day date, last_day date, total long, on_time long"
    found = history.mapInArrow(_periods(penalty), kinds)
    return found.withColumn("on_time_pct", rounded_percent("on_time", "total"))
