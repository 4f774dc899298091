"""Stored journey totals that newly received files bring up to date, without reading earlier files again.

The totals count cleaned journeys, and cleaning looks at all files at once: equal sales merge across
files, and a missing railcard or delay reason takes the most frequent value of all rows. So besides the
totals two things are kept:

* ``values``: how often each railcard and delay reason occurs, which gives the fill values;
* ``sales``: every different sale seen, as a digest of its fields with railcard and delay reason apart.
  They are stored by month of travel, and a run reads only the months that its files touch.

While the fill values stay, a run adds the journeys that only its own files hold. When a file changes a
fill value, other sales become equal, and the totals are counted again from the stored sales.

Each run writes to folders of its own and then adds its files to a log of commits, which makes them
visible. A run that stopped before has no effect, and the next one takes its files again. One run at a
time may write to a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketflow.functions.expressions import day_of_week, money
from ticketflow.functions.parsing import parse_date, parse_departure, parse_price_or_zero
from ticketflow.operators.cleaning import REASON, RAILCARD, drop_identifiers, fill_missing, over_clean, sql_date, sql_money
from ticketflow.plans.joins import join_small
from ticketflow.plans.storage import child, path_exists, write_parquet
from ticketflow.schema import RAILCARD_FALLBACK, REASON_FALLBACK, UNKNOWN_HOUR, UPLOAD_ID

GROUP = ("departure_station", "arrival_destination", "day_of_week", "departure_hour")
GROUP_TYPES = "departure_station string, arrival_destination string, day_of_week string, departure_hour int"
TABLES = {
    "commits": f"{UPLOAD_ID} bigint",
    "values": "field string, value string, uses bigint",
    "totals": f"{GROUP_TYPES}, journeys bigint, revenue decimal(38,4)",
    "sales": f"sale binary, {RAILCARD} string, {REASON} string, {GROUP_TYPES}, price decimal(18,4), adds boolean, month int",
}


def _read(spark: SparkSession, table_path: str, name: str) -> DataFrame:
    """All runs of a stored table, committed or not, with their name as ``run``."""
    path, schema = child(table_path, name), f"{TABLES[name]}, run string"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _last_run(spark: SparkSession, table_path: str) -> str | None:
    return _read(spark, table_path, "commits").agg(F.max("run")).first()[0]


def _of_run(spark: SparkSession, table_path: str, name: str, run: str | None) -> DataFrame:
    return _read(spark, table_path, name).where(F.col("run") == F.lit(run)).drop("run")


def _sales(raw: DataFrame) -> DataFrame:
    """The sales of raw rows: a digest of all fields but railcard and delay reason, and what the totals need.

    Copies stay; they merge where new sales meet the known ones, which deals all rows out anyway.
    """
    rows = fill_missing(drop_identifiers(raw), {})
    rest = [F.col(f"`{c}`") for c in rows.columns if c not in (RAILCARD, REASON)]
    day = parse_date("date_of_journey")
    hour = F.hour(parse_departure("date_of_journey", "departure_time"))
    return rows.select(
        F.unhex(F.sha2(F.to_json(F.struct(*rest)), 256)).alias("sale"), RAILCARD, REASON, "departure_station", "arrival_destination",
        day_of_week(day).alias("day_of_week"), F.coalesce(hour, F.lit(UNKNOWN_HOUR)).alias("departure_hour"),
        parse_price_or_zero("price").alias("price"), F.coalesce(F.year(day) * 12 + F.month(day), F.lit(0)).alias("month"),
    )


def _fills(values: DataFrame) -> tuple[str, str]:
    """The most frequent railcard and delay reason (ties: the smallest text)."""
    best = F.min(F.struct((-F.col("uses")).alias("n"), "value"))["value"]
    found = {r["field"]: r["best"] for r in values.groupBy("field").agg(best.alias("best")).collect()}
    return found.get(RAILCARD, RAILCARD_FALLBACK), found.get(REASON, REASON_FALLBACK)


def _filled(fills: tuple[str, str]) -> list:
    return [F.coalesce(RAILCARD, F.lit(fills[0])).alias("filled_railcard"), F.coalesce(REASON, F.lit(fills[1])).alias("filled_reason")]


def _with_new_sales(known: DataFrame, new: DataFrame, fills: tuple[str, str]) -> DataFrame:
    """Sales of ``new`` that are not in ``known``; ``adds`` marks those that are a further journey once filled.

    Rows are dealt out once, by digest; all later steps work within that partitioning.
    """
    columns = [c for c in new.columns]
    rows = known.select(*columns, F.lit(True).alias("known")).unionByName(new.withColumn("known", F.lit(False))).repartition("sale")
    sales = rows.groupBy(*columns).agg(F.max("known").alias("known")).select("*", *_filled(fills))
    order = F.struct(~F.col("known"), F.coalesce(RAILCARD, F.lit("")), F.col(RAILCARD).isNull(), F.coalesce(REASON, F.lit("")), F.col(REASON).isNull())
    first = F.min("order").over(Window.partitionBy("sale", "filled_railcard", "filled_reason"))
    marked = sales.withColumn("order", order).withColumn("first", first)
    return marked.where("not known").withColumn("adds", F.col("order") == F.col("first")).select(*[c for c in columns if c != "month"], "adds", "month")


def add_new_files(raw: DataFrame, table_path: str, max_files: int | None = None) -> int:
    """Bring the totals at ``table_path`` up to date with files of ``raw`` that they don't hold yet; returns their number.

    A file is all rows of one ``upload_id``. ``max_files`` limits the run to the smallest new ids.
    Rows without ``upload_id`` belong to no file and are not counted.
    """
    spark = raw.sparkSession
    commits = _read(spark, table_path, "commits")
    files = raw.select(F.col(UPLOAD_ID).cast("long")).where(f"{UPLOAD_ID} is not null").distinct().join(commits, UPLOAD_ID, "left_anti")
    if max_files is not None:
        files = files.orderBy(UPLOAD_ID).limit(max_files)
    files = write_parquet(files, child(table_path, f"pending/{uuid.uuid4().hex}"))
    count, first, last = files.agg(F.count("*"), F.min(UPLOAD_ID), F.max(UPLOAD_ID)).first()
    if not count:
        return 0
    before = _last_run(spark, table_path)
    run = f"{int(before.split('-')[0]) + 1 if before else 1:09d}-{uuid.uuid4().hex}"

    def write(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        return write_parquet(df, child(table_path, f"{name}/run={run}"), partition_by)

    # The range of ids reaches the scan, so that parts of the table with earlier files only are skipped.
    rows = join_small(raw.where(F.col(UPLOAD_ID).between(first, last)), files, UPLOAD_ID, "left_semi")
    pairs = rows.select(F.expr(f"stack(2, '{RAILCARD}', {RAILCARD}, '{REASON}', {REASON}) as (field, value)")).where("value is not null")
    earlier = _of_run(spark, table_path, "values", before)
    uses = pairs.withColumn("uses", F.lit(1).cast("long")).unionByName(earlier).groupBy("field", "value").agg(F.sum("uses").alias("uses"))
    fills = _fills(write(uses, "values"))

    new = write_parquet(_sales(rows), child(table_path, f"pending/{uuid.uuid4().hex}"))
    runs = commits.select("run").distinct()
    stored = join_small(_read(spark, table_path, "sales"), runs, "run", "left_semi").drop("run", "adds")
    # Equal sales travel in the same month. There are at most twelve months a year, so their list is small.
    touched = stored.join(F.broadcast(new.select("month").distinct()), "month", "left_semi")
    added = write(_with_new_sales(touched, new, fills), "sales", ["month"])

    totals = [F.count("*").alias("journeys"), F.sum("price").cast("decimal(38,4)").alias("revenue")]
    if before and fills == _fills(earlier):
        more = added.where("adds").groupBy(*GROUP).agg(*totals).unionByName(_of_run(spark, table_path, "totals", before))
        now = more.groupBy(*GROUP).agg(F.sum("journeys").alias("journeys"), F.sum("revenue").cast("decimal(38,4)").alias("revenue"))
    else:
        sales = stored.unionByName(added.drop("adds")).select("sale", *_filled(fills), *GROUP, "price").distinct()
        now = sales.groupBy(*GROUP).agg(*totals)
    write(now, "totals")
    files.select(UPLOAD_ID, F.lit(run).alias("run")).coalesce(1).write.mode("append").parquet(child(table_path, "commits"))
    return count


def read_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """Journeys and revenue per route, weekday and departure hour over all files counted so far."""
    totals = _of_run(spark, table_path, "totals", _last_run(spark, table_path))
    return totals.select(*GROUP, "journeys", money("revenue").alias("revenue"))


# Reference SQL (DuckDB dialect) over a view named ``ticket_sales``.
REPORTS_FROM_NEW_FILES_SQL = over_clean(f"""
SELECT departure_station, arrival_destination, coalesce(dayname({sql_date('date_of_journey')}), 'Unknown') AS day_of_week,
       departure_hour, count(*) AS journeys, {sql_money('sum(price)')} AS revenue
FROM c GROUP BY ALL
""")
