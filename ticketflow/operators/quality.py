"""Data quality of received sale files: unparseable fields, repeats and late arrivals.

These operators read the raw sale rows as given (before any filling) together with
the list of received files. A row position (``upload_id``, ``line_no``) identifies a
row; rows sharing a position are copies from a reloaded file, so de-duplicating on the
position is exact.

Scale notes. Position de-duplication and every per-file counter are grouped
aggregates with map-side partial aggregation, so a very large file costs no extra
network. The received-file list has one row per file; it is broadcast only after its
size is measured (``join_small``). Reuse of a transaction id across files is found
with a window over (transaction id, file) pairs, whose partitions are bounded by the
number of files, never by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.functions.parsing import (
    is_valid_date,
    is_valid_integer,
    is_valid_number,
    is_valid_time,
    parse_date,
)
from ticketflow.plans.joins import join_small
from ticketflow.schema import LINE_NO, SALE_FIELDS, TRANSACTION_ID, UPLOAD_ID

# Fields checked for parseability, in the order failures are listed.
CHECKED_FIELDS = ("date_of_purchase", "date_of_journey", "departure_time", "price", "delayed_minutes")
_VALIDATORS = {
    "date_of_purchase": is_valid_date,
    "date_of_journey": is_valid_date,
    "departure_time": is_valid_time,
    "price": is_valid_number,
    "delayed_minutes": is_valid_integer,
}
POSITION = (UPLOAD_ID, LINE_NO)


def field_fails(field: str) -> Column:
    """True when the field holds a value that does not parse; NULL never fails."""
    c = F.col(field)
    return c.isNotNull() & ~_VALIDATORS[field](c)


def bad_fields() -> Column:
    """Names of the failing checked fields, in check order (empty when all parse)."""
    names = F.array(*[F.when(field_fails(f), F.lit(f)) for f in CHECKED_FIELDS])
    return F.filter(names, lambda x: x.isNotNull())


def distinct_positions(raw: DataFrame) -> DataFrame:
    """One row per (upload_id, line_no); copies of a position collapse map-side.

    The other fields travel as one value, which takes less memory than one first value per column.
    """
    rest = [F.col(f"`{c}`") for c in raw.columns if c not in POSITION]
    if not rest:
        return raw.dropDuplicates(list(POSITION))
    rows = raw.groupBy(*POSITION).agg(F.first(F.struct(*rest)).alias("_row")).select(*POSITION, "_row.*")
    return rows.select(*[F.col(f"`{c}`") for c in raw.columns])


def flag_invalid_rows(raw: DataFrame) -> DataFrame:
    """Every distinct position with its list of failing fields (empty when valid)."""
    return distinct_positions(raw).withColumn("bad_fields", bad_fields())


def quarantine_rows(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.size("bad_fields") > 0).select(UPLOAD_ID, LINE_NO, TRANSACTION_ID, "bad_fields")


def valid_rows(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.size("bad_fields") == 0).drop("bad_fields")


def fields_files(files: DataFrame) -> DataFrame:
    """Received files that arrived split into fields (their rows are in ``ticket_sales``)."""
    return files.where(F.col("format") == F.lit("fields"))


def upload_validation_report(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Per received file of format 'fields': row, repeat, parse-failure and reuse counters.

    Counters are over the file's rows, repeats included, each row counted once per
    counter. ``reused_ids`` counts this file's distinct transaction ids that also occur
    in a file received strictly earlier. Files with no rows show zeros.

    One scan: rows are first counted per (file, transaction id). A line number always
    carries one transaction id, so every counter (distinct line numbers included) adds
    up over a file's ids. The earliest arrival of each id is a window over those pairs,
    whose partitions hold at most one row per file.
    """
    date_bad = field_fails("date_of_purchase") | field_fails("date_of_journey")
    per_id = raw.groupBy(UPLOAD_ID, TRANSACTION_ID).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(LINE_NO).alias("positions"),
        F.count_if(date_bad).alias("bad_dates"),
        F.count_if(field_fails("departure_time")).alias("bad_times"),
        F.count_if(field_fails("price")).alias("bad_prices"),
        F.count_if(F.col("departure_station").isNull() | F.col("arrival_destination").isNull()).alias(
            "missing_stations"
        ),
    )
    received = files.select(UPLOAD_ID, F.col("received_at").alias("file_received_at"))
    dated = join_small(per_id, received, UPLOAD_ID, "left")
    first_seen = F.min("file_received_at").over(Window.partitionBy(TRANSACTION_ID))
    counters = ["rows", "positions", "bad_dates", "bad_times", "bad_prices", "missing_stations"]
    per_file = (
        dated.withColumn("first_seen", first_seen)
        .groupBy(UPLOAD_ID)
        .agg(
            *[F.sum(c).alias(c) for c in counters],
            F.count_if(F.col("first_seen") < F.col("file_received_at")).alias("reused_ids"),
        )
    )
    listed = fields_files(files).select(UPLOAD_ID, "file_name", "received_at")
    report = listed.join(per_file, UPLOAD_ID, "left")
    filled = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in [*counters, "reused_ids"]}
    report = report.withColumns(filled)
    return report.select(
        UPLOAD_ID,
        "file_name",
        "received_at",
        "rows",
        "positions",
        (F.col("rows") - F.col("positions")).alias("repeated_rows"),
        "bad_dates",
        "bad_times",
        "bad_prices",
        "missing_stations",
        "reused_ids",
    ).orderBy(UPLOAD_ID)


def duplicate_sales_report(raw: DataFrame) -> DataFrame:
    """Sale records appearing more than once when identifiers are ignored.

    Groups are the 18 sale fields (NULL equal to NULL, exact text). ``copies`` counts
    rows, ``distinct_ids`` distinct transaction ids and ``positions`` distinct
    (upload_id, line_no) pairs. A position always carries one transaction id, so the
    counts are built in three additive steps instead of several distinct aggregates. The
    first two share one shuffle on the fields and the transaction id.
    """
    fields = list(SALE_FIELDS)
    per_position = raw.repartition(*fields, TRANSACTION_ID).groupBy(*fields, TRANSACTION_ID, *POSITION).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_position.groupBy(*fields, TRANSACTION_ID).agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("positions")
    )
    per_record = per_id.groupBy(*fields).agg(
        F.sum("copies").cast("long").alias("copies"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.sum("positions").cast("long").alias("positions"),
    )
    return per_record.where(F.col("copies") >= 2)


def late_sales_by_lag(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Journeys by days between the journey date and the arrival of the file that held them.

    Distinct positions of files listed in ``files``; rows whose journey date does not
    parse are left out; negative lags (sales filed before travel) are kept.
    """
    positions = distinct_positions(raw.select(UPLOAD_ID, LINE_NO, "date_of_journey"))
    received = files.select(UPLOAD_ID, "received_at")
    dated = join_small(positions, received, UPLOAD_ID)
    lag = F.datediff(F.to_date("received_at"), parse_date("date_of_journey"))
    return (
        dated.select(lag.cast("int").alias("lag_days"))
        .where(F.col("lag_days").isNotNull())
        .groupBy("lag_days")
        .agg(F.count(F.lit(1)).alias("journeys"))
        .orderBy("lag_days")
    )


# Reference SQL (DuckDB dialect) over views named ``ticket_sales`` and ``upload_files``.
_DATE_OK = "coalesce(regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({0}, '%Y-%m-%d') IS NOT NULL, false)"
_TIME_OK = (
    "coalesce(regexp_full_match({0}, '[0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}})?') "
    "AND TRY_CAST(split_part({0}, ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part({0}, ':', 2) AS INTEGER) <= 59 "
    "AND TRY_CAST(coalesce(nullif(split_part({0}, ':', 3), ''), '0') AS INTEGER) <= 59, false)"
)
_NUMBER_OK = "coalesce(regexp_full_match({0}, '-?[0-9]+(\\.[0-9]+)?'), false)"
_INTEGER_OK = "coalesce(regexp_full_match({0}, '-?[0-9]+'), false)"
_SQL_CHECKS = {
    "date_of_purchase": _DATE_OK,
    "date_of_journey": _DATE_OK,
    "departure_time": _TIME_OK,
    "price": _NUMBER_OK,
    "delayed_minutes": _INTEGER_OK,
}


def sql_fails(field: str) -> str:
    return f"({field} IS NOT NULL AND NOT {_SQL_CHECKS[field].format(field)})"


QUARANTINE_INVALID_ROWS_SQL = f"""
SELECT upload_id, line_no, transaction_id, bad_fields FROM (
  SELECT upload_id, line_no, transaction_id,
         list_filter([{', '.join(f"CASE WHEN {sql_fails(f)} THEN '{f}' END" for f in CHECKED_FIELDS)}],
                     lambda x: x IS NOT NULL) AS bad_fields
  FROM (SELECT DISTINCT ON (upload_id, line_no) * FROM ticket_sales)
) t WHERE len(bad_fields) > 0
"""

UPLOAD_VALIDATION_REPORT_SQL = f"""
WITH stats AS (
  SELECT upload_id, count(*) AS n_rows, count(DISTINCT line_no) AS n_positions,
         count_if({sql_fails('date_of_purchase')} OR {sql_fails('date_of_journey')}) AS bad_dates,
         count_if({sql_fails('departure_time')}) AS bad_times,
         count_if({sql_fails('price')}) AS bad_prices,
         count_if(departure_station IS NULL OR arrival_destination IS NULL) AS missing_stations
  FROM ticket_sales GROUP BY upload_id
),
pairs AS (
  SELECT DISTINCT s.upload_id, s.transaction_id, f.received_at
  FROM ticket_sales s JOIN upload_files f ON f.upload_id = s.upload_id
),
reuse AS (
  SELECT upload_id, count_if(first_seen < received_at) AS reused_ids FROM (
    SELECT *, min(received_at) OVER (PARTITION BY transaction_id) AS first_seen FROM pairs
  ) p GROUP BY upload_id
)
SELECT f.upload_id, f.file_name, f.received_at,
       CAST(coalesce(s.n_rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(s.n_positions, 0) AS BIGINT) AS positions,
       CAST(coalesce(s.n_rows, 0) - coalesce(s.n_positions, 0) AS BIGINT) AS repeated_rows,
       CAST(coalesce(s.bad_dates, 0) AS BIGINT) AS bad_dates,
       CAST(coalesce(s.bad_times, 0) AS BIGINT) AS bad_times,
       CAST(coalesce(s.bad_prices, 0) AS BIGINT) AS bad_prices,
       CAST(coalesce(s.missing_stations, 0) AS BIGINT) AS missing_stations,
       CAST(coalesce(r.reused_ids, 0) AS BIGINT) AS reused_ids
FROM upload_files f LEFT JOIN stats s ON s.upload_id = f.upload_id LEFT JOIN reuse r ON r.upload_id = f.upload_id
WHERE f.format = 'fields'
"""

_FIELDS_SQL = ", ".join(SALE_FIELDS)
DUPLICATE_SALES_REPORT_SQL = f"""
SELECT {_FIELDS_SQL}, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT transaction_id) AS BIGINT) AS distinct_ids,
       CAST(count(DISTINCT (upload_id, line_no)) AS BIGINT) AS positions
FROM ticket_sales GROUP BY ALL HAVING count(*) >= 2
"""

LATE_SALES_BY_LAG_SQL = f"""
SELECT lag_days, CAST(count(*) AS BIGINT) AS journeys FROM (
  SELECT CAST(date_diff('day', CASE WHEN {_DATE_OK.format('p.date_of_journey')}
                                    THEN CAST(try_strptime(p.date_of_journey, '%Y-%m-%d') AS DATE) END,
                        CAST(f.received_at AS DATE)) AS INTEGER) AS lag_days
  FROM (SELECT DISTINCT ON (upload_id, line_no) upload_id, line_no, date_of_journey FROM ticket_sales) p
  JOIN upload_files f ON f.upload_id = p.upload_id
) t WHERE lag_days IS NOT NULL GROUP BY lag_days
"""

__all__ = [
    "CHECKED_FIELDS",
    "bad_fields",
    "distinct_positions",
    "duplicate_sales_report",
    "field_fails",
    "flag_invalid_rows",
    "late_sales_by_lag",
    "quarantine_rows",
    "upload_validation_report",
    "valid_rows",
]
