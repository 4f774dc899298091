"""Forecast of daily journeys per station, fitted for all stations at once.

A station's forecast for a day is what the whole network carries on a typical such weekday, times the
station's share of it. Typical means the middle of past days on a logarithmic scale, so that a few very busy
days don't count for all others. Newer days weigh more: a day's weight halves every ``half_life`` days. Two
estimates are drawn towards a safer one as far as the data leave them uncertain: the network's weekdays
towards the typical day, by how much they differ beyond the day-to-day variation; and a station's weekday
shares towards its overall share, by its number of journeys.

Shares follow from sums per station and weekday, so the model needs no pass per station, and a station with
many journeys is summed up before the shuffle. Only the network's total of each day reaches Spark's driver.

``low`` and ``high`` bound the middle 80 % of the expected days: the day-to-day variation of the network with
the counting noise of the station added to it.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketflow.functions.parsing import parse_date
from ticketflow.plans.storage import new_folder, write_parquet

STATION = "departure_station"
#: Standard deviations from the median to either end of the middle 80 % of a normal curve.
_MIDDLE = 1.2816
_FORECAST = f"{STATION} string, journey_date date, journeys double, low long, high long"


def daily_journeys(clean: DataFrame) -> DataFrame:
    """Journeys per station and day; rows without a station or a valid day are left out."""
    days = clean.select(STATION, parse_date("date_of_journey").alias("journey_date")).dropna()
    return days.groupBy(STATION, "journey_date").agg(F.count("*").alias("journeys"))


def last_busy_day(daily: DataFrame) -> dt.date | None:
    """The latest day with at least a tenth of the mean day's journeys, so that mistyped dates far ahead don't count."""
    days = daily.groupBy("journey_date").agg(F.sum("journeys").alias("n"))
    mean = days.agg(F.avg("n")).first()[0] or 0
    return days.where(F.col("n") >= mean / 10).agg(F.max("journey_date")).first()[0]


def weekday_levels(days: list[tuple[dt.date, int, float]]) -> tuple[dict[int, float], float]:
    """Typical journeys of the network per weekday (0 is Monday), and the variance of the days around them.

    ``days`` holds past days with their journeys and weight. Levels and variance are on a logarithmic scale.
    """
    def mean(rows):
        return sum(x * w for _, x, w in rows) / sum(w for *_, w in rows)

    days = [(day.weekday(), math.log1p(n), w) for day, n, w in days]
    overall = mean(days)
    by_weekday = {k: [d for d in days if d[0] == k] for k in range(7)}
    means = {k: mean(rows) for k, rows in by_weekday.items() if rows}
    noise = [sum(w * w * (x - means[k]) ** 2 for _, x, w in rows) / sum(w for *_, w in rows) ** 2 for k, rows in by_weekday.items() if len(rows) > 1]
    differ = sum((m - overall) ** 2 for m in means.values()) / max(1, len(means) - 1)
    trust = max(0.0, 1 - sum(noise) / len(noise) / differ) if noise and differ else 0.0
    levels = {k: overall + trust * (means.get(k, overall) - overall) for k in range(7)}
    return levels, mean([(k, (x - levels[k]) ** 2, w) for k, x, w in days])


def forecast_station_demand(
    daily: DataFrame, days: int = 28, until: dt.date | None = None, history_days: int = 364, half_life: float = 56, prior_journeys: float = 50
) -> DataFrame:
    """Typical journeys per station for the ``days`` days after ``until``, with the ends of the middle 80 %.

    ``daily`` is a written table of ``daily_journeys``. ``until`` is the last day to learn from (default: the
    last busy one); an earlier day leaves out recent days for which sale files are still to come. Only the
    ``history_days`` up to it count, and days on which a station has no journeys count as 0.
    ``prior_journeys`` is the number of journeys at which a station's own weekday shares get half the weight.
    Without any journeys the result is empty.
    """
    spark = daily.sparkSession
    until = until or last_busy_day(daily)
    if until is None:
        return spark.createDataFrame([], _FORECAST)
    known = daily.where(F.col("journey_date").between(F.lit(until - dt.timedelta(days=history_days - 1)), F.lit(until)))
    totals = {row["journey_date"]: row["n"] for row in known.groupBy("journey_date").agg(F.sum("journeys").alias("n")).collect()}
    if not totals:
        return spark.createDataFrame([], _FORECAST)
    past = [min(totals) + dt.timedelta(days=i) for i in range((until - min(totals)).days + 1)]
    levels, variance = weekday_levels([(day, totals.get(day, 0), 0.5 ** ((until - day).days / half_life)) for day in past])
    typical = F.create_map(*[F.lit(x) for k in range(7) for x in (k, math.expm1(levels[k]))])

    weight = F.pow(F.lit(0.5), F.datediff(F.lit(until), "journey_date") / half_life)
    sums = known.groupBy(STATION, F.weekday("journey_date").alias("weekday")).agg(F.sum(weight * F.col("journeys")).alias("recent"))
    sums = write_parquet(sums, new_folder(spark, "station-weekdays"))
    network = F.broadcast(sums.groupBy("weekday").agg(F.sum("recent").alias("network")))
    everywhere = sums.agg(F.sum("recent")).first()[0]
    shares = sums.groupBy(STATION).agg((F.sum("recent") / everywhere).alias("share"))

    ahead = F.sequence(F.lit(until + dt.timedelta(days=1)), F.lit(until + dt.timedelta(days=days)))
    fitted = shares.withColumn("journey_date", F.explode(ahead)).withColumn("weekday", F.weekday("journey_date"))
    fitted = fitted.join(network, "weekday", "left").join(sums, [STATION, "weekday"], "left").fillna(0)
    own = (F.col("recent") + prior_journeys) / (F.col("share") * F.col("network") + prior_journeys)
    fitted = fitted.withColumn("journeys", typical[F.col("weekday")] * F.col("share") * own)
    # Without expected journeys there is nothing to spread.
    spread = F.coalesce(F.exp(_MIDDLE * F.sqrt(F.log1p(F.try_divide(F.lit(1.0), "journeys")) + variance)), F.lit(1.0))
    return fitted.select(STATION, "journey_date", "journeys", F.floor(F.col("journeys") / spread).alias("low"), F.ceil(F.col("journeys") * spread).alias("high"))
