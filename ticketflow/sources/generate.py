"""Seeded synthetic journeys of any size, for development and demonstrations.

Rows are independent: every value is drawn from a 64-bit hash of (row id, seed,
column), so the same ``n`` and ``seed`` give the same rows whatever the partitioning
and however tasks are retried. ``spark.range`` spreads the rows over the cluster; no
data passes through the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.functions.expressions import route_label
from ticketflow.functions.parsing import parse_departure
from ticketflow.schema import UNKNOWN_HOUR

# Category values of the stand-in journeys.
STATIONS = ["Kingsmere Central", "Ashcombe Parkway", "Brackenford", "Castlegate Junction", "Dunmarrow"]
TICKET_TYPES = ["Advance", "Anytime", "Off-Peak"]
RAILCARDS = ["None", "16-25 Railcard", "Senior Railcard"]
PAYMENT_METHODS = ["Card", "Cash", "Mobile"]
DELAY_REASONS = ["Signal failure", "Weather", "Rolling stock", "Staffing"]
FIRST_DAY = "2024-01-01"
DAYS = 30


def uniform(seed: int, column: str) -> Column:
    """Uniform in [0, 1) from the row id, the seed and the column name."""
    h = F.xxhash64(F.col("id"), F.lit(seed), F.lit(column))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2**53))


def pick(values: list[str], u: Column) -> Column:
    idx = F.least(F.floor(u * len(values)).cast("int"), F.lit(len(values) - 1)) + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def normal(seed: int, column: str) -> Column:
    """Standard normal draw by the Box-Muller transform."""
    u1 = F.greatest(uniform(seed, column + ":1"), F.lit(1e-300))
    u2 = uniform(seed, column + ":2")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def generate_journeys(spark: SparkSession, n: int = 400, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``n`` stand-in journeys with the sample schema and distributions."""
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)

    def day(col: str) -> Column:
        return F.date_add(F.lit(FIRST_DAY).cast("date"), F.floor(uniform(seed, col) * DAYS).cast("int"))

    status_u = uniform(seed, "journey_status")
    df = ids.select(
        day("date_of_purchase").cast("timestamp_ntz").alias("date_of_purchase"),
        day("date_of_journey").alias("date_of_journey"),
        F.concat(F.floor(uniform(seed, "departure_time") * 23).cast("int").cast("string"), F.lit(":00")).alias(
            "departure_time"
        ),
        pick(STATIONS, uniform(seed, "departure_station")).alias("departure_station"),
        pick(STATIONS, uniform(seed, "arrival_destination")).alias("arrival_destination"),
        pick(TICKET_TYPES, uniform(seed, "ticket_type")).alias("ticket_type"),
        F.greatest(F.bround(F.lit(50.0) + F.lit(15.0) * normal(seed, "price"), 2), F.lit(5.0)).alias("price"),
        pick(RAILCARDS, uniform(seed, "railcard")).alias("railcard"),
        F.when(uniform(seed, "refund_request") < 0.15, F.lit("Yes")).otherwise(F.lit("No")).alias("refund_request"),
        F.when(status_u < 0.80, F.lit("On Time"))
        .when(status_u < 0.95, F.lit("Delayed"))
        .otherwise(F.lit("Cancelled"))
        .alias("journey_status"),
        pick(PAYMENT_METHODS, uniform(seed, "payment_method")).alias("payment_method"),
        pick(DELAY_REASONS, uniform(seed, "reason_for_delay")).alias("reason_for_delay"),
    )
    departure = parse_departure(F.col("date_of_journey").cast("string"), F.col("departure_time"))
    return df.withColumns(
        {
            "departure_datetime": departure,
            "departure_hour": F.coalesce(F.hour(departure), F.lit(UNKNOWN_HOUR)).cast("int"),
            "full_journey": route_label(),
        }
    )


def as_raw_text(generated: DataFrame) -> DataFrame:
    """Generated journeys in the raw-text form of stored sales, ready for cleaning."""
    return generated.select(
        F.date_format("date_of_purchase", "yyyy-MM-dd").alias("date_of_purchase"),
        F.date_format("date_of_journey", "yyyy-MM-dd").alias("date_of_journey"),
        "departure_time",
        "departure_station",
        "arrival_destination",
        "ticket_type",
        F.col("price").cast("decimal(18,2)").cast("string").alias("price"),
        "railcard",
        "refund_request",
        "journey_status",
        "payment_method",
        "reason_for_delay",
    )
