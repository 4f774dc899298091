"""Earliest arrivals over the timetable, changes of train allowed.

Trips grow by one ride per pass. A pass takes the stations that the last one reached earlier than before,
continues with the rides that leave them in time, and keeps the earliest arrival of each pair of stations
by a partial minimum. It ends when nothing is reached earlier, so the number of passes is that of the
rides of the longest trip that pays.

Tickets are reduced to their different rides first, and all departures of a pair of stations on one day
are one row (at most one entry per second of the day). So a busy route is no hot key: a pass joins one row
per pair of stations, however many tickets were sold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.functions.parsing import is_valid_time
from ticketflow.plans.storage import new_folder, write_parquet

PAIR = ("journey_date", "departure_station", "arrival_destination")


def timetable(journeys: DataFrame) -> DataFrame:
    """The rides of each day and pair of stations as ``rides``, an array of (departure, arrival).

    A train that arrives at an earlier clock time than it departs arrives on the next day. Of rides that
    depart together, the first to arrive counts.
    """
    rides = journeys.where("departure_station != arrival_destination and departure_datetime is not null").where(is_valid_time("arrival_time"))
    day = F.to_date("departure_datetime")
    clock = F.concat(day.cast("string"), F.lit(" "), F.col("arrival_time")).try_cast("timestamp_ntz")
    rides = rides.select(day.alias("journey_date"), *PAIR[1:], F.col("departure_datetime").alias("departure"), clock.alias("clock"))
    late = F.col("clock") < F.col("departure")
    rides = rides.where("clock != departure").withColumn("arrival", F.when(late, F.col("clock") + F.expr("interval 1 day")).otherwise(F.col("clock")))
    rides = rides.groupBy(*PAIR, "departure").agg(F.min("arrival").alias("arrival"))
    return rides.groupBy(*PAIR).agg(F.collect_list(F.struct("departure", "arrival")).alias("rides"))


def connecting_trips(journeys: DataFrame) -> DataFrame:
    """Per day and pair of stations the earliest arrival of any trip, its fewest changes, and the earliest direct arrival.

    ``journeys`` are cleaned journeys. A trip is a chain of rides that depart on the same day, each from
    where the last one arrived, at that moment or later. ``direct_arrival`` is NULL without a direct ride.
    """
    spark = journeys.sparkSession
    rides = write_parquet(timetable(journeys), new_folder(spark, "timetable"))
    direct = rides.select(*PAIR, F.array_min(F.transform("rides", lambda r: r["arrival"])).alias("direct_arrival"))
    best = direct.select(*PAIR, F.struct(F.col("direct_arrival").alias("arrival"), F.lit(0).alias("changes")).alias("trip"))
    best = write_parquet(best, new_folder(spark, "trips"))
    onward = rides.select("journey_date", F.col("departure_station").alias("change"), F.col("arrival_destination").alias("to"), "rides")
    changes = 0
    while not best.where(F.col("trip.changes") == changes).isEmpty():
        reached = best.where(F.col("trip.changes") == changes).withColumnRenamed("arrival_destination", "change")
        changes += 1
        in_time = F.filter("rides", lambda r: r["departure"] >= F.col("trip.arrival"))
        arrival = F.array_min(F.transform(in_time, lambda r: r["arrival"]))
        longer = reached.join(onward, ["journey_date", "change"]).where("`to` != departure_station").select(
            "journey_date", "departure_station", F.col("to").alias("arrival_destination"), arrival.alias("arrival")).where("arrival is not null")
        longer = longer.select(*PAIR, F.struct("arrival", F.lit(changes).alias("changes")).alias("trip"))
        best = best.unionByName(longer).groupBy(*PAIR).agg(F.min("trip").alias("trip"))
        best = write_parquet(best, new_folder(spark, "trips"))
    return best.join(direct, list(PAIR), "left").select(
        *PAIR, F.col("trip.arrival").alias("arrival_datetime"), F.col("trip.changes").alias("changes"), "direct_arrival")
