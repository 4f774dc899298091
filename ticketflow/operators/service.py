"""How the service performs: on-time rates, refunds, delay bands and delay reasons.

Only the on-time flag normalises status text (stripped of all edge white space and
lower-cased); every other report groups by the exact text, so ``'yes'`` and ``'Yes'``
are separate refund answers. Percentages that rank or label rows are rounded to two
places, halves to even, before ranking.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.functions.expressions import (
    delay_band,
    money,
    null_safe_key_order,
    on_time_flag,
    percent,
    period_label,
    period_predicate,
    round_half_even,
    rounded_percent,
    route_label,
)
from ticketflow.functions.parsing import parse_date, parse_minutes
from ticketflow.operators.cleaning import CLEAN_EACH_UPLOAD_SQL, over_clean, sql_date, sql_money, sql_on_time, sql_round2
from ticketflow.operators.revenue import mean_price_by, mean_price_sql
from ticketflow.schema import (
    DEFAULT_DELAY_EDGES,
    PEAK_HOURS,
    PERIOD_ALL,
    PERIOD_OFF_PEAK,
    PERIOD_PEAK,
    PRICE_TYPE,
)

ON_TIME_GROUPINGS = {
    "route": ("departure_station", "arrival_destination"),
    "departure_station": ("departure_station",),
    "arrival_destination": ("arrival_destination",),
}


def ontime_overall(clean: DataFrame) -> DataFrame:
    """One row: journeys, on-time journeys and the rounded on-time percentage (0 if empty)."""
    agg = clean.agg(
        F.count(F.lit(1)).alias("total"),
        F.coalesce(F.sum(on_time_flag()), F.lit(0)).cast("long").alias("on_time"),
    )
    return agg.select(
        "total", "on_time", F.coalesce(rounded_percent("on_time", "total"), F.lit(0.0)).alias("on_time_pct")
    )


def ontime_by(clean: DataFrame, by: str = "route", top_n: int = 10) -> DataFrame:
    """The ``top_n`` groups with the highest rounded on-time percentage.

    ``by`` is 'route', 'departure_station' or 'arrival_destination'; a missing key forms
    its own group and there is no minimum volume. Ties: keys ascending, NULLs last.
    ``by='overall'`` gives the one-row overall figures; any other value gives an empty
    result with the overall columns.
    """
    if by == "overall":
        return ontime_overall(clean)
    if by not in ON_TIME_GROUPINGS:
        return ontime_overall(clean).where(F.lit(False))
    keys = ON_TIME_GROUPINGS[by]
    agg = clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"), F.sum(on_time_flag()).cast("long").alias("on_time")
    )
    ranked = agg.withColumn("on_time_pct", rounded_percent("on_time", "total"))
    ranked = ranked.orderBy(F.col("on_time_pct").desc(), *null_safe_key_order(*keys)).limit(top_n)
    cols = [*keys, "total", "on_time", "on_time_pct"]
    if by == "route":
        cols.append(route_label().alias("full_journey"))
    return ranked.select(*cols)


def ontime_all_grains(clean: DataFrame) -> DataFrame:
    """Journeys and on-time rate overall and for every route, departure station and destination, in one pass.

    ``grain`` says what a row counts: 'overall', 'route', 'departure_station' or 'arrival_destination'.
    Stations outside a row's grain are NULL, as is a missing station, which forms its own group. Journeys are
    counted per route first, and only those counts are added up for the other grains. An empty table gives an
    empty result.
    """
    keys = ON_TIME_GROUPINGS["route"]
    routes = clean.groupBy(*keys).agg(F.count("*").alias("total"), F.sum(on_time_flag()).alias("on_time"))
    sets = [[F.col(k) for k in grouping] for grouping in (*ON_TIME_GROUPINGS.values(), ())]
    summed = routes.groupingSets(sets, *keys).agg(F.grouping_id().alias("left_out"), F.sum("total").alias("total"), F.sum("on_time").alias("on_time"))
    names = F.array(F.lit("route"), F.lit("departure_station"), F.lit("arrival_destination"), F.lit("overall"))
    return summed.select(F.get(names, F.col("left_out").cast("int")).alias("grain"), *keys, "total", "on_time", rounded_percent("on_time", "total").alias("on_time_pct"))


def refund_counts(clean: DataFrame, period: str = PERIOD_ALL, peak_hours: Sequence[int] = PEAK_HOURS) -> DataFrame:
    return (
        clean.where(period_predicate(period, peak_hours=peak_hours) & F.col("refund_request").isNotNull())
        .groupBy("refund_request")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def refund_share(
    clean: DataFrame,
    period: str = PERIOD_ALL,
    decimals: int | None = None,
    peak_hours: Sequence[int] = PEAK_HOURS,
) -> DataFrame:
    """Percentage of each non-NULL refund answer within a period; NULL answers left out.

    The total is a window over the grouped counts (one row per distinct answer), so the
    table is read once.
    """
    counts = refund_counts(clean, period, peak_hours)
    share = percent("n", F.sum("n").over(Window.partitionBy()))
    if decimals is not None:
        share = round_half_even(share, decimals)
    return counts.select("refund_request", share.alias("share_pct")).orderBy(
        F.col("share_pct").desc(), F.col("refund_request").asc()
    )


def refund_share_by_period(
    clean: DataFrame, decimals: int = 2, peak_hours: Sequence[int] = PEAK_HOURS
) -> DataFrame:
    """Refund answer percentages for 'all', 'peak' and 'off-peak' in one table.

    One aggregate by (period label, answer) reads the table once; each of its few rows
    is then counted towards its own period and towards 'all' by an explode, so the
    journey table is not read a second time.
    """
    by_label = (
        clean.where(F.col("refund_request").isNotNull())
        .groupBy(period_label(peak_hours=peak_hours).alias("label"), "refund_request")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    periods = by_label.select(
        F.explode(F.array(F.col("label"), F.lit(PERIOD_ALL))).alias("period"), "refund_request", "n"
    ).where(F.col("period").isin(PERIOD_ALL, PERIOD_PEAK, PERIOD_OFF_PEAK))
    both = periods.groupBy("period", "refund_request").agg(F.sum("n").alias("n"))
    share = round_half_even(percent("n", F.sum("n").over(Window.partitionBy("period"))), decimals)
    return both.select("period", "refund_request", share.alias("share_pct")).orderBy(
        "period", F.col("share_pct").desc(), "refund_request"
    )


def delay_band_labels(edges: Sequence[float]) -> list[str]:
    """Interval labels such as '[0.0, 1.0)' and '[60.0, inf)'."""
    def show(x: float) -> str:
        return "inf" if math.isinf(x) and x > 0 else ("-inf" if math.isinf(x) else repr(float(x)))

    return [f"[{show(lo)}, {show(hi)})" for lo, hi in zip(edges[:-1], edges[1:])]


def refunds_by_delay_group(clean: DataFrame, edges: Sequence[float] | None = None) -> DataFrame:
    """Journeys, revenue, refunds and refund rate per left-closed band of delay minutes.

    Minutes that are missing, not a number, below the first edge or at/after the last
    edge are in no band. Every band appears, empty ones with zero counts and a NULL rate.
    """
    spark = clean.sparkSession
    edges = list(edges) if edges else list(DEFAULT_DELAY_EDGES)
    if any(b <= a for a, b in zip(edges[:-1], edges[1:])):
        raise ValueError("delay band edges must increase")
    labels = delay_band_labels(edges)
    minutes = parse_minutes("delayed_minutes") if "delayed_minutes" in clean.columns else F.lit(None).cast("double")
    band = delay_band(minutes, edges)
    counted = (
        clean.select(band.alias("bin_index"), "price", "refund_request")
        .where(F.col("bin_index").isNotNull())
        .groupBy("bin_index")
        .agg(
            F.count(F.lit(1)).alias("journeys"),
            F.sum("price").alias("revenue_exact"),
            F.count_if(F.col("refund_request") == F.lit("Yes")).alias("refunds"),
        )
    )
    bands = spark.range(1).select(
        F.posexplode(F.array(*[F.lit(x) for x in labels])).alias("bin_index", "delay_group")
    )
    zero = bands.select(
        F.col("bin_index").cast("int").alias("bin_index"),
        F.lit(0).cast("long").alias("journeys"),
        F.lit(0).cast(PRICE_TYPE).alias("revenue_exact"),
        F.lit(0).cast("long").alias("refunds"),
    )
    merged = counted.unionByName(zero).groupBy("bin_index").agg(
        F.sum("journeys").cast("long").alias("journeys"),
        F.sum("revenue_exact").alias("revenue_exact"),
        F.sum("refunds").cast("long").alias("refunds"),
    )
    label = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("bin_index") + 1)
    return merged.select(
        F.col("bin_index").cast("int").alias("bin_index"),
        label.alias("delay_group"),
        "journeys",
        money("revenue_exact").alias("revenue"),
        "refunds",
        rounded_percent("refunds", "journeys").alias("refund_pct"),
    ).orderBy("bin_index")


def delay_reason_by_status(clean: DataFrame) -> DataFrame:
    """Journeys per (delay reason, raw status), with each reason's total over all statuses.

    The reason total counts rows with a missing status too, although those rows get no
    pair row of their own.
    """
    pairs = clean.groupBy("reason_for_delay", "journey_status").agg(F.count(F.lit(1)).alias("journeys"))
    total = F.sum("journeys").over(Window.partitionBy("reason_for_delay"))
    return (
        pairs.withColumn("reason_total", total)
        .where(F.col("reason_for_delay").isNotNull() & F.col("journey_status").isNotNull())
        .select("reason_for_delay", "journey_status", "journeys", F.col("reason_total").cast("long"))
        .orderBy(F.col("reason_total").desc(), "reason_for_delay", "journey_status")
    )


def price_by_refund_status(
    clean: DataFrame, period: str = PERIOD_ALL, peak_hours: Sequence[int] = PEAK_HOURS
) -> DataFrame:
    """Mean price per refund answer and raw journey status within a period."""
    rows = clean.where(period_predicate(period, peak_hours=peak_hours))
    return mean_price_by(rows, ("refund_request", "journey_status"))



def refund_rate_by_delay_reason(clean: DataFrame) -> DataFrame:
    """Refund rate per delay reason among journeys that were not on time.

    On-time rows are left out because cleaning fills their missing reason with the most
    common one, which says nothing about why a refund was asked for. One row per exact
    reason text: journeys, refunds (answer exactly 'Yes') and the rounded refund rate.
    """
    rows = clean.where((on_time_flag() == 0) & F.col("reason_for_delay").isNotNull())
    agg = rows.groupBy("reason_for_delay").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.count_if(F.col("refund_request") == F.lit("Yes")).alias("refunds"),
    )
    return agg.select(
        "reason_for_delay", "journeys", "refunds", rounded_percent("refunds", "journeys").alias("refund_pct")
    ).orderBy(F.col("refund_pct").desc(), "reason_for_delay")


def route_ontime_trend(clean: DataFrame) -> DataFrame:
    """On-time journeys and rate per route and calendar month of travel.

    A missing station forms its own group; rows whose journey date does not parse form
    a NULL month.
    """
    month = F.trunc(parse_date("date_of_journey"), "month").alias("month")
    agg = clean.groupBy("departure_station", "arrival_destination", month).agg(
        F.count(F.lit(1)).alias("total"), F.sum(on_time_flag()).cast("long").alias("on_time")
    )
    return agg.select(
        "departure_station",
        "arrival_destination",
        "month",
        "total",
        "on_time",
        rounded_percent("on_time", "total").alias("on_time_pct"),
    )


def station_delay_minutes(clean: DataFrame, share: float = 0.9) -> DataFrame:
    """Late journeys per departure station: how many, mean delay and a delay percentile.

    A journey is late when its delayed minutes read as a number above 0. ``p90_delay``
    is the smallest delay such that at least ``share`` of the station's late journeys
    are delayed by at most that much. It is exact: journeys are first counted per
    (station, minutes), and the running share runs over that histogram, whose size is
    bounded by the distinct minute values, so a busy station is never gathered in one
    task. Stations with no late journeys do not appear; a missing station is its own row.
    """
    minutes = parse_minutes("delayed_minutes")
    late = clean.select("departure_station", minutes.alias("m")).where(F.col("m") > 0)
    hist = late.groupBy("departure_station", "m").agg(F.count(F.lit(1)).alias("n"))
    by_station = Window.partitionBy("departure_station")
    running = by_station.orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.select(
        "departure_station",
        "m",
        "n",
        F.sum("n").over(running).alias("cum"),
        F.sum("n").over(by_station).alias("total"),
        F.sum(F.col("m") * F.col("n")).over(by_station).alias("minutes_total"),
    )
    reached = F.col("cum").cast("double") >= F.lit(share) * F.col("total").cast("double")
    return (
        ranked.groupBy("departure_station")
        .agg(
            F.max("total").cast("long").alias("late_journeys"),
            (F.max("minutes_total") / F.max("total").cast("double")).alias("mean_delay"),
            F.min(F.when(reached, F.col("m"))).alias("p90_delay"),
        )
        .orderBy(F.col("mean_delay").desc(), F.col("departure_station").asc_nulls_last())
    )


def upload_kpis(clean_per_upload: DataFrame) -> DataFrame:
    """Headline figures per received file, from files cleaned one by one.

    One row per ``upload_id``: journeys, revenue, on-time journeys and the rounded
    on-time percentage.
    """
    agg = clean_per_upload.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.sum("price").alias("revenue_exact"),
        F.sum(on_time_flag()).cast("long").alias("on_time"),
    )
    return agg.select(
        "upload_id",
        "journeys",
        money("revenue_exact").alias("revenue"),
        "on_time",
        rounded_percent("on_time", "journeys").alias("on_time_pct"),
    ).orderBy("upload_id")


# Reference SQL (DuckDB dialect) stating what each report returns; ``c`` is the
# cleaned journey table (see ``cleaning.over_clean``).
_PEAK_FILTER_SQL = "departure_hour IN (6, 7, 8, 16, 17, 18)"

ONTIME_OVERALL_SQL = over_clean(
    f"""SELECT CAST(count(*) AS BIGINT) AS total, CAST(coalesce(sum(f), 0) AS BIGINT) AS on_time,
       coalesce({sql_round2('CAST(sum(f) AS DOUBLE) / CAST(nullif(count(*), 0) AS DOUBLE) * 100.0')}, 0.0) AS on_time_pct
FROM (SELECT {sql_on_time()} AS f FROM c) t"""
)


def _ontime_by_sql(keys: tuple[str, ...], label: bool) -> str:
    k = ", ".join(keys)
    order = ", ".join(f"{x} ASC NULLS LAST" for x in keys)
    extra = ", coalesce(departure_station, 'nan') || ' to ' || coalesce(arrival_destination, 'nan') AS full_journey" if label else ""
    return over_clean(
        f"""SELECT {k}, total, on_time, on_time_pct{extra} FROM (
  SELECT {k}, CAST(count(*) AS BIGINT) AS total, CAST(sum(f) AS BIGINT) AS on_time,
         {sql_round2('CAST(sum(f) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100.0')} AS on_time_pct
  FROM (SELECT *, {sql_on_time()} AS f FROM c) t GROUP BY {k}
) g ORDER BY on_time_pct DESC, {order} LIMIT 10"""
    )


ONTIME_BY_ROUTE_SQL = _ontime_by_sql(("departure_station", "arrival_destination"), True)
ONTIME_BY_DEPARTURE_SQL = _ontime_by_sql(("departure_station",), False)
ONTIME_BY_ARRIVAL_SQL = _ontime_by_sql(("arrival_destination",), False)


ONTIME_ALL_GRAINS_SQL = over_clean(
    f"""SELECT CASE grouping(departure_station, arrival_destination)
         WHEN 0 THEN 'route' WHEN 1 THEN 'departure_station' WHEN 2 THEN 'arrival_destination' ELSE 'overall' END AS grain,
       departure_station, arrival_destination, CAST(count(*) AS BIGINT) AS total, CAST(sum({sql_on_time()}) AS BIGINT) AS on_time,
       {sql_round2(f'CAST(sum({sql_on_time()}) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100.0')} AS on_time_pct
FROM c GROUP BY GROUPING SETS ((departure_station, arrival_destination), (departure_station), (arrival_destination), ())"""
)


def _refund_share_sql(where: str, rounded: bool) -> str:
    share = "CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) * 100.0"
    return over_clean(
        f"""SELECT refund_request, {sql_round2(share) if rounded else share} AS share_pct
FROM c WHERE refund_request IS NOT NULL AND {where} GROUP BY refund_request"""
    )


REFUND_SHARE_SQL = _refund_share_sql("true", False)
REFUND_SHARE_PEAK_SQL = _refund_share_sql(_PEAK_FILTER_SQL, True)
REFUND_SHARE_BY_PERIOD_SQL = over_clean(
    f""",
p AS (
  SELECT 'all' AS period, refund_request FROM c WHERE refund_request IS NOT NULL
  UNION ALL
  SELECT CASE WHEN {_PEAK_FILTER_SQL} THEN 'peak' ELSE 'off-peak' END, refund_request
  FROM c WHERE refund_request IS NOT NULL AND departure_hour BETWEEN 0 AND 23
)
SELECT period, refund_request,
       {sql_round2('CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER (PARTITION BY period) AS DOUBLE) * 100.0')} AS share_pct
FROM p GROUP BY period, refund_request"""
)
REFUNDS_BY_DELAY_GROUP_SQL = over_clean(
    f""",
m AS (
  SELECT CASE WHEN regexp_full_match(delayed_minutes, '-?[0-9]+(\\.[0-9]+)?')
              THEN try_cast(delayed_minutes AS DOUBLE) END AS mins, price, refund_request
  FROM c
),
b AS (
  SELECT CASE WHEN mins >= 0 AND mins < 1 THEN 0 WHEN mins >= 1 AND mins < 5 THEN 1
              WHEN mins >= 5 AND mins < 15 THEN 2 WHEN mins >= 15 AND mins < 30 THEN 3
              WHEN mins >= 30 AND mins < 60 THEN 4 WHEN mins >= 60 AND mins < CAST('inf' AS DOUBLE) THEN 5
         END AS bin_index, price, refund_request
  FROM m
),
bands AS (
  SELECT * FROM (VALUES (0, '[0.0, 1.0)'), (1, '[1.0, 5.0)'), (2, '[5.0, 15.0)'), (3, '[15.0, 30.0)'),
                        (4, '[30.0, 60.0)'), (5, '[60.0, inf)')) t(bin_index, delay_group)
)
SELECT CAST(bands.bin_index AS INTEGER) AS bin_index, bands.delay_group,
       CAST(count(b.bin_index) AS BIGINT) AS journeys,
       coalesce({sql_money('sum(b.price)')}, 0.0) AS revenue,
       CAST(count_if(b.refund_request = 'Yes') AS BIGINT) AS refunds,
       {sql_round2("CAST(count_if(b.refund_request = 'Yes') AS DOUBLE) / CAST(nullif(count(b.bin_index), 0) AS DOUBLE) * 100.0")} AS refund_pct
FROM bands LEFT JOIN b ON b.bin_index = bands.bin_index
GROUP BY bands.bin_index, bands.delay_group"""
)
DELAY_REASON_BY_STATUS_SQL = over_clean(
    """SELECT reason_for_delay, journey_status, journeys, reason_total FROM (
  SELECT reason_for_delay, journey_status, CAST(count(*) AS BIGINT) AS journeys,
         CAST(sum(count(*)) OVER (PARTITION BY reason_for_delay) AS BIGINT) AS reason_total
  FROM c GROUP BY reason_for_delay, journey_status
) t WHERE reason_for_delay IS NOT NULL AND journey_status IS NOT NULL"""
)
PRICE_BY_REFUND_STATUS_SQL = mean_price_sql("refund_request", "journey_status")
PRICE_BY_REFUND_STATUS_PEAK_SQL = mean_price_sql("refund_request", "journey_status", _PEAK_FILTER_SQL)
UPLOAD_KPIS_SQL = f"""
WITH u AS ({CLEAN_EACH_UPLOAD_SQL})
SELECT upload_id, CAST(count(*) AS BIGINT) AS journeys, {sql_money('sum(price)')} AS revenue,
       CAST(sum({sql_on_time()}) AS BIGINT) AS on_time,
       {sql_round2(f'CAST(sum({sql_on_time()}) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100.0')} AS on_time_pct
FROM u GROUP BY upload_id
"""
REFUND_RATE_BY_DELAY_REASON_SQL = over_clean(
    f"""SELECT reason_for_delay, CAST(count(*) AS BIGINT) AS journeys,
       CAST(count_if(refund_request = 'Yes') AS BIGINT) AS refunds,
       {sql_round2("CAST(count_if(refund_request = 'Yes') AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100.0")} AS refund_pct
FROM c WHERE {sql_on_time()} = 0 AND reason_for_delay IS NOT NULL GROUP BY reason_for_delay"""
)
ROUTE_ONTIME_TREND_SQL = over_clean(
    f"""SELECT departure_station, arrival_destination, CAST(date_trunc('month', {sql_date('date_of_journey')}) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS total, CAST(sum({sql_on_time()}) AS BIGINT) AS on_time,
       {sql_round2(f'CAST(sum({sql_on_time()}) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100.0')} AS on_time_pct
FROM c GROUP BY 1, 2, 3"""
)
STATION_DELAY_MINUTES_SQL = over_clean(
    """, late AS (
  SELECT departure_station, m FROM (
    SELECT departure_station,
           CASE WHEN regexp_full_match(delayed_minutes, '-?[0-9]+(\\.[0-9]+)?')
                THEN try_cast(delayed_minutes AS DOUBLE) END AS m
    FROM c
  ) t WHERE m > 0
),
hist AS (SELECT departure_station, m, count(*) AS n FROM late GROUP BY departure_station, m),
ranked AS (
  SELECT departure_station, m, n,
         sum(n) OVER (PARTITION BY departure_station ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(n) OVER (PARTITION BY departure_station) AS total,
         sum(m * n) OVER (PARTITION BY departure_station) AS minutes_total
  FROM hist
)
SELECT departure_station, CAST(max(total) AS BIGINT) AS late_journeys,
       max(minutes_total) / CAST(max(total) AS DOUBLE) AS mean_delay,
       min(CASE WHEN CAST(cum AS DOUBLE) >= 0.9 * CAST(total AS DOUBLE) THEN m END) AS p90_delay
FROM ranked GROUP BY departure_station"""
)
