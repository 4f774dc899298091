"""Delays passed on from train to train: each late train with the one that left its station before it.

This is an as-of join. The trains of a station are split by day. Within a day the train before is one row
back; across days it is the last train of the latest day before, found among one row per station and day.
So no task holds all trains of a busy station, and trains are never joined with one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.operators.tickets import TRAIN_RUNS_SQL


def inherited_delays(runs: DataFrame) -> DataFrame:
    """Each late train of ``runs`` (see ``tickets.train_runs``) with the last train before it from the same station.

    Trains that leave at the same moment don't precede each other. Of several at the latest earlier moment,
    the one with the largest delay counts (ties: smallest destination). The columns of the train before are
    NULL for a station's first train.
    """
    delay, destination = F.col("max_delay"), F.col("arrival_destination")
    latest = F.min(F.struct(delay.isNull(), -delay, destination, "outcome", delay.alias("delay")))
    late = F.collect_list(F.when(F.col("outcome") == "delayed", F.struct(destination, delay)))
    moments = runs.groupBy("departure_station", "departure_datetime").agg(latest.alias("train"), late.alias("late"))
    moments = moments.withColumn("day", F.to_date("departure_datetime"))

    moment = F.struct(F.col("departure_datetime").alias("at"), "train")
    day = Window.partitionBy("departure_station", "day").orderBy("departure_datetime")
    within = moments.withColumn("same_day", F.lag(moment).over(day))
    last = moments.groupBy("departure_station", "day").agg(F.max_by(moment, "departure_datetime").alias("last"))
    days = Window.partitionBy("departure_station").orderBy("day")
    carried = last.select("departure_station", "day", F.lag("last").over(days).alias("day_before"))

    joined = within.where(F.size("late") > 0).join(carried, ["departure_station", "day"])
    before = F.coalesce("same_day", "day_before")
    found = joined.select("departure_station", "departure_datetime", F.explode("late").alias("own"), before.alias("before"))
    gap = (F.col("departure_datetime") - F.col("before.at")).cast("interval minute").cast("long")
    return found.select(
        "departure_station", "own.arrival_destination", "departure_datetime", "own.max_delay",
        F.col("before.train.arrival_destination").alias("previous_destination"), F.col("before.at").alias("previous_departure"),
        F.col("before.train.outcome").alias("previous_outcome"), F.col("before.train.delay").alias("previous_delay"),
        gap.alias("gap_minutes"))


# Reference SQL (DuckDB dialect) over views named ``ticket_sales`` and ``upload_files``.
INHERITED_DELAYS_SQL = f"""
WITH t AS ({TRAIN_RUNS_SQL}), moments AS (
  SELECT * FROM t QUALIFY row_number() OVER (
    PARTITION BY departure_station, departure_datetime ORDER BY max_delay DESC NULLS LAST, arrival_destination) = 1
)
SELECT t.departure_station, t.arrival_destination, t.departure_datetime, t.max_delay,
       m.arrival_destination AS previous_destination, m.departure_datetime AS previous_departure,
       m.outcome AS previous_outcome, m.max_delay AS previous_delay,
       CAST(floor(epoch(t.departure_datetime - m.departure_datetime) / 60) AS BIGINT) AS gap_minutes
FROM t ASOF LEFT JOIN moments m
  ON t.departure_station = m.departure_station AND t.departure_datetime > m.departure_datetime
WHERE t.outcome = 'delayed'
"""
