"""Cleaning: turn raw sale rows into the journey table every report reads.

Steps, in this order (the order changes results):

1. drop the identifiers (``transaction_id``, ``upload_id``, ``line_no``);
2. fill a missing railcard with the most frequent railcard of all rows (ties: the
   smallest text), else ``'None'``; fill a missing delay reason the same way, else
   ``'Unknown'``. Modes are taken with duplicates still present, and on-time rows are
   filled too;
3. fill a missing actual arrival time with the scheduled one;
4. keep one row of each set equal in every remaining column (NULL equals NULL);
5. parse the purchase date, derive the departure timestamp, hour (-1 when unknown)
   and route label, and read the price as an exact decimal (0 when not a number).

The schema is open: columns the steps do not know pass through unchanged, and a
column the reports need that is absent from the input is added as a constant.

Scale notes. Both modes come from one grouped count (partial aggregation, then a
partial min over the distinct values) read as one scalar subquery, so their values
reach every task as literals without a join. De-duplication is the one full-width shuffle. Rows are
grouped only after it: most have no copy in the same part of a file, so grouping them there as well would
shrink little and take memory for every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from ticketflow.functions.expressions import route_label
from ticketflow.functions.parsing import (
    is_valid_number,
    parse_date_timestamp,
    parse_departure,
    parse_price,
    parse_price_or_zero,
)
from ticketflow.plans.joins import dealt_by, join_small
from ticketflow.plans.storage import work_dir
from ticketflow.schema import (
    ABSENT_COLUMN_DEFAULTS,
    CLEAN_COLUMNS,
    ID_COLUMNS,
    PRICE_TYPE,
    RAILCARD_FALLBACK,
    REASON_FALLBACK,
    UNKNOWN_HOUR,
    UNKNOWN_ROUTE,
    UPLOAD_ID,
)

RAILCARD = "railcard"
REASON = "reason_for_delay"


def fill_values(raw: DataFrame) -> dict[str, Column]:
    """The railcard and delay-reason fill values of a whole table, as scalar columns.

    Both modes come from one pass: the two columns are stacked into (field, value)
    pairs, counted with partial aggregation, and the top value per field is the
    minimum of (-count, value), so ties go to the smallest text. The result is a
    one-row struct read through a single scalar subquery.
    """
    present = [c for c in (RAILCARD, REASON) if c in raw.columns]
    if not present:
        return {}
    pairs = raw.select(
        F.expr(
            "stack(2, 'r', "
            + (RAILCARD if RAILCARD in present else "CAST(NULL AS STRING)")
            + ", 'd', "
            + (REASON if REASON in present else "CAST(NULL AS STRING)")
            + ") as (field, value)"
        )
    ).where(F.col("value").isNotNull())
    counts = pairs.groupBy("field", "value").count()
    ranked = F.struct((-F.col("count")).alias("n"), F.col("value").alias("v"))
    best = counts.agg(
        F.min(F.when(F.col("field") == "r", ranked)).alias("r"),
        F.min(F.when(F.col("field") == "d", ranked)).alias("d"),
    )
    modes = best.select(F.struct(F.col("r.v").alias("r"), F.col("d.v").alias("d")).alias("m")).scalar()
    fills: dict[str, Column] = {}
    if RAILCARD in present:
        fills[RAILCARD] = F.coalesce(modes.getField("r"), F.lit(RAILCARD_FALLBACK))
    if REASON in present:
        fills[REASON] = F.coalesce(modes.getField("d"), F.lit(REASON_FALLBACK))
    return fills


def drop_identifiers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in ID_COLUMNS if c in df.columns])


def fill_missing(df: DataFrame, fills: dict[str, Column]) -> DataFrame:
    """Apply the railcard/reason fills and the actual-arrival fill; other columns untouched."""
    replace: dict[str, Column] = {}
    for column, value in fills.items():
        replace[column] = F.coalesce(F.col(column), value)
    if "actual_arrival_time" in df.columns and "arrival_time" in df.columns:
        replace["actual_arrival_time"] = F.coalesce(F.col("actual_arrival_time"), F.col("arrival_time"))
    return df.withColumns(replace) if replace else df


def deduplicate(df: DataFrame, by_digest: bool = False) -> DataFrame:
    """Keep one row of each set equal in every column; NULL equals NULL, text exact.

    With ``by_digest``, rows of text columns are told apart by a SHA-256 digest of all fields, so only
    the digest and the columns that are used afterwards are shuffled and held in memory. That suits
    reports on a few columns; for whole rows, the fields themselves take less.
    """
    if not by_digest or any(f.dataType not in (StringType(), LongType()) for f in df.schema.fields):
        return dealt_by(df, df.columns).dropDuplicates()
    # Each field starts with its length, so that different rows never give the same text.
    texts = [F.col(f"`{c}`").cast("string") for c in df.columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    digests = df.withColumn("_digest", F.unhex(F.sha2(F.concat(*fields), 256)))
    return dealt_by(digests, ["_digest"]).dropDuplicates(["_digest"]).drop("_digest")


def derive_columns(df: DataFrame) -> DataFrame:
    """Parse and derive: purchase date, departure timestamp and hour, route label, price."""
    cols = list(df.columns)
    out: dict[str, Column] = {}
    if "date_of_purchase" in cols:
        out["date_of_purchase"] = parse_date_timestamp("date_of_purchase")
    has_departure = "date_of_journey" in cols and "departure_time" in cols
    if has_departure:
        out["departure_datetime"] = parse_departure("date_of_journey", "departure_time")
        out["departure_hour"] = F.coalesce(F.hour(out["departure_datetime"]), F.lit(UNKNOWN_HOUR))
    else:
        out["departure_hour"] = F.lit(UNKNOWN_HOUR)
    if "departure_station" in cols and "arrival_destination" in cols:
        out["full_journey"] = route_label()
    else:
        out["full_journey"] = F.lit(UNKNOWN_ROUTE)
    for column, default in ABSENT_COLUMN_DEFAULTS.items():
        if column not in cols:
            out[column] = F.lit(default)
    out["price"] = parse_price_or_zero("price") if "price" in cols else F.lit(0).cast(PRICE_TYPE)
    df = df.withColumns(out)
    # Quoted references keep unknown column names with dots or spaces intact.
    return df.select(*[F.col(f"`{c}`") for c in _output_order(cols, list(out))])


def _output_order(input_cols: list[str], new_cols: list[str]) -> list[str]:
    derived = [c for c in ("departure_datetime", "departure_hour", "full_journey") if c in new_cols]
    defaults = [c for c in ABSENT_COLUMN_DEFAULTS if c in new_cols and c not in input_cols]
    return input_cols + derived + defaults


def clean_journeys(raw: DataFrame, by_digest: bool = False) -> DataFrame:
    """Clean a whole sales table as one data set (see the module notes for the steps, ``deduplicate`` for ``by_digest``)."""
    fills = fill_values(raw)
    df = drop_identifiers(raw)
    df = fill_missing(df, fills)
    df = deduplicate(df, by_digest)
    return derive_columns(df)


def upload_fill_values(raw: DataFrame) -> DataFrame:
    """Per upload: the railcard and delay-reason fill values (modes within that upload).

    One pass: both columns are stacked into (field, value) pairs, counted per upload with
    map-side partial aggregation, and the top value per (upload, field) is the minimum
    of (-count, value). Uploads whose column is all NULL get the fallback text.
    """
    pairs = raw.select(
        F.col(UPLOAD_ID),
        F.expr(f"stack(2, 'r', {RAILCARD}, 'd', {REASON}) as (field, value)"),
    ).where(F.col("value").isNotNull())
    counts = pairs.groupBy(UPLOAD_ID, "field", "value").count()
    ranked = F.struct((-F.col("count")).alias("n"), F.col("value").alias("v"))
    best = counts.groupBy(UPLOAD_ID).agg(
        F.min(F.when(F.col("field") == "r", ranked)).alias("r"),
        F.min(F.when(F.col("field") == "d", ranked)).alias("d"),
    )
    return best.select(
        UPLOAD_ID,
        F.col("r.v").alias("railcard_fill"),
        F.col("d.v").alias("reason_fill"),
    )


def clean_each_upload(raw: DataFrame, by_digest: bool = False) -> DataFrame:
    """Clean every upload as its own data set, keeping ``upload_id`` as the first column.

    Fill values are the modes within each upload, and only rows of the same upload
    merge. The per-upload fill table has one row per upload; it is checkpointed (so it
    is computed once) and broadcast only after its size is measured.
    """
    spark = raw.sparkSession
    work_dir(spark)
    fills = upload_fill_values(raw).checkpoint(eager=True)
    rows = join_small(raw, fills, on=UPLOAD_ID, how="left")
    df = rows.withColumns(
        {
            RAILCARD: F.coalesce(F.col(RAILCARD), F.col("railcard_fill"), F.lit(RAILCARD_FALLBACK)),
            REASON: F.coalesce(F.col(REASON), F.col("reason_fill"), F.lit(REASON_FALLBACK)),
        }
    ).drop("railcard_fill", "reason_fill")
    df = df.drop(*[c for c in ID_COLUMNS if c != UPLOAD_ID and c in df.columns])
    df = fill_missing(df, {})
    df = deduplicate(df, by_digest)
    df = derive_columns(df)
    rest = [c for c in df.columns if c != UPLOAD_ID]
    return df.select(UPLOAD_ID, *rest)


def dataset_shape(clean: DataFrame) -> DataFrame:
    """One row: the number of rows and columns of a cleaned table."""
    return clean.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(clean.columns)).cast("int").alias("column_count")
    )


def preview(clean: DataFrame, n: int = 200) -> DataFrame:
    """The first ``n`` rows ordered by every column ascending, NULLs last (a top-k)."""
    order = [F.col(c).asc_nulls_last() for c in clean.columns]
    return clean.orderBy(*order).limit(n)


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row accounting for what cleaning did to ``raw``.

    Input-side counters are taken before de-duplication; output-side counters on the
    cleaned rows. Each side is a single aggregate returned as a struct through a scalar
    subquery, so the two sides meet without a join.
    """
    spark = raw.sparkSession
    fills = fill_values(raw)
    railcard_fill = fills.get(RAILCARD, F.lit(None).cast("string"))
    reason_fill = fills.get(REASON, F.lit(None).cast("string"))

    def has(c: str) -> bool:
        return c in raw.columns

    input_side = raw.agg(
        F.struct(
            F.count(F.lit(1)).alias("rows_in"),
            (F.count_if(F.col(RAILCARD).isNull()) if has(RAILCARD) else F.lit(0)).cast("long").alias("railcards_filled"),
            (F.count_if(F.col(REASON).isNull()) if has(REASON) else F.lit(0)).cast("long").alias("reasons_filled"),
            (
                F.count_if(F.col("actual_arrival_time").isNull() & F.col("arrival_time").isNotNull())
                if has("actual_arrival_time") and has("arrival_time")
                else F.lit(0)
            )
            .cast("long")
            .alias("arrivals_filled"),
        ).alias("s")
    )

    deduped = deduplicate(fill_missing(drop_identifiers(raw), fills))
    derived = derive_columns(deduped.withColumn("_price_text", F.col("price") if has("price") else F.lit(None).cast("string")))
    output_side = derived.agg(
        F.struct(
            F.count(F.lit(1)).alias("rows_out"),
            F.count_if(F.col("date_of_purchase").isNull()).cast("long").alias("purchase_dates_null")
            if "date_of_purchase" in derived.columns
            else F.lit(0).cast("long").alias("purchase_dates_null"),
            F.count_if(F.col("departure_hour") == UNKNOWN_HOUR).cast("long").alias("unknown_hour"),
            F.count_if(~is_valid_number("_price_text") | parse_price("_price_text").isNull())
            .cast("long")
            .alias("price_zeroed"),
        ).alias("s")
    )
    one = spark.range(1).select(
        input_side.scalar().alias("i"),
        output_side.scalar().alias("o"),
        railcard_fill.alias("railcard_fill"),
        reason_fill.alias("reason_fill"),
    )
    return one.select(
        F.col("i.rows_in").alias("rows_in"),
        F.col("o.rows_out").alias("rows_out"),
        (F.col("i.rows_in") - F.col("o.rows_out")).alias("duplicates_removed"),
        F.col("i.railcards_filled").alias("railcards_filled"),
        F.col("i.reasons_filled").alias("reasons_filled"),
        F.col("i.arrivals_filled").alias("arrivals_filled"),
        F.col("o.purchase_dates_null").alias("purchase_dates_null"),
        F.col("o.unknown_hour").alias("unknown_hour"),
        F.col("o.price_zeroed").alias("price_zeroed"),
        "railcard_fill",
        "reason_fill",
    )


# Reference SQL (DuckDB dialect) stating what cleaning returns, over a view named
# ``ticket_sales``. Reports state their own results on top of it as ``c``.
RAW_DATE_SQL = "regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
EDGE_SPACE_SQL = r"'^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$'"


def sql_date(column: str) -> str:
    """SQL: ``yyyy-MM-dd`` naming a real day, as a DATE, else NULL."""
    return f"CASE WHEN {RAW_DATE_SQL.format(column)} THEN CAST(try_strptime({column}, '%Y-%m-%d') AS DATE) END"


def sql_money(total: str) -> str:
    """SQL: an exact decimal total as the nearest double."""
    return f"CAST(CAST({total} AS VARCHAR) AS DOUBLE)"


def sql_round2(value: str) -> str:
    return f"(round_even(({value}) * 100.0, 0) / 100.0)"


def sql_on_time(status: str = "journey_status") -> str:
    return f"CASE WHEN lower(regexp_replace({status}, {EDGE_SPACE_SQL}, '', 'g')) = 'on time' THEN 1 ELSE 0 END"


CLEAN_JOURNEYS_SQL = f"""
SELECT
  CAST(CASE WHEN {RAW_DATE_SQL.format('date_of_purchase')}
       THEN try_strptime(date_of_purchase, '%Y-%m-%d') END AS TIMESTAMP) AS date_of_purchase,
  time_of_purchase, purchase_type, payment_method, railcard, ticket_class, ticket_type,
  coalesce(CASE WHEN regexp_full_match(price, '-?[0-9]+(\\.[0-9]+)?')
                THEN try_cast(price AS DECIMAL(18,4)) END, CAST(0 AS DECIMAL(18,4))) AS price,
  departure_station, arrival_destination, date_of_journey, departure_time, arrival_time,
  actual_arrival_time, journey_status, reason_for_delay, refund_request, delayed_minutes,
  departure_datetime,
  CAST(coalesce(hour(departure_datetime), -1) AS INTEGER) AS departure_hour,
  coalesce(departure_station, 'nan') || ' to ' || coalesce(arrival_destination, 'nan') AS full_journey
FROM (
  SELECT *,
    CASE WHEN regexp_full_match(dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}})?')
         THEN try_strptime(CASE WHEN length(dt) - length(replace(dt, ':', '')) = 1 THEN dt || ':00' ELSE dt END,
                           '%Y-%m-%d %H:%M:%S') END AS departure_datetime
  FROM (
    SELECT *, date_of_journey || ' ' || departure_time AS dt
    FROM (
      SELECT DISTINCT
        s.date_of_purchase, s.time_of_purchase, s.purchase_type, s.payment_method,
        coalesce(s.railcard, f.railcard_fill) AS railcard,
        s.ticket_class, s.ticket_type, s.price, s.departure_station, s.arrival_destination,
        s.date_of_journey, s.departure_time, s.arrival_time,
        coalesce(s.actual_arrival_time, s.arrival_time) AS actual_arrival_time,
        s.journey_status,
        coalesce(s.reason_for_delay, f.reason_fill) AS reason_for_delay,
        s.refund_request, s.delayed_minutes
      FROM ticket_sales s, (
        SELECT
          coalesce((SELECT railcard FROM ticket_sales WHERE railcard IS NOT NULL
                    GROUP BY railcard ORDER BY count(*) DESC, railcard LIMIT 1), 'None') AS railcard_fill,
          coalesce((SELECT reason_for_delay FROM ticket_sales WHERE reason_for_delay IS NOT NULL
                    GROUP BY reason_for_delay ORDER BY count(*) DESC, reason_for_delay LIMIT 1), 'Unknown') AS reason_fill
      ) f
    ) d
  ) x
) y
"""


def over_clean(body: str) -> str:
    """Reference SQL: ``body`` evaluated with the cleaned journeys available as ``c``."""
    return f"WITH c AS ({CLEAN_JOURNEYS_SQL})\n{body}"


DATASET_SHAPE_SQL = over_clean("SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(21 AS INTEGER) AS column_count FROM c")

PREVIEW_ROWS_SQL = over_clean(
    "SELECT * FROM c ORDER BY "
    + ", ".join(f"{col} ASC NULLS LAST" for col in CLEAN_COLUMNS)
    + " LIMIT 200"
)

CLEANING_AUDIT_SQL = f"""
WITH c AS ({CLEAN_JOURNEYS_SQL}),
fills AS (
  SELECT
    coalesce((SELECT railcard FROM ticket_sales WHERE railcard IS NOT NULL
              GROUP BY railcard ORDER BY count(*) DESC, railcard LIMIT 1), 'None') AS railcard_fill,
    coalesce((SELECT reason_for_delay FROM ticket_sales WHERE reason_for_delay IS NOT NULL
              GROUP BY reason_for_delay ORDER BY count(*) DESC, reason_for_delay LIMIT 1), 'Unknown') AS reason_fill
),
i AS (
  SELECT CAST(count(*) AS BIGINT) AS rows_in,
         CAST(count_if(railcard IS NULL) AS BIGINT) AS railcards_filled,
         CAST(count_if(reason_for_delay IS NULL) AS BIGINT) AS reasons_filled,
         CAST(count_if(actual_arrival_time IS NULL AND arrival_time IS NOT NULL) AS BIGINT) AS arrivals_filled
  FROM ticket_sales
),
d AS (
  SELECT DISTINCT date_of_purchase, time_of_purchase, purchase_type, payment_method,
    coalesce(railcard, (SELECT railcard_fill FROM fills)) AS railcard, ticket_class, ticket_type, price,
    departure_station, arrival_destination, date_of_journey, departure_time, arrival_time,
    coalesce(actual_arrival_time, arrival_time) AS actual_arrival_time, journey_status,
    coalesce(reason_for_delay, (SELECT reason_fill FROM fills)) AS reason_for_delay, refund_request, delayed_minutes
  FROM ticket_sales
),
o AS (
  SELECT CAST(count(*) AS BIGINT) AS rows_out,
         CAST(count_if(date_of_purchase IS NULL) AS BIGINT) AS purchase_dates_null,
         CAST(count_if(departure_hour = -1) AS BIGINT) AS unknown_hour
  FROM c
),
z AS (
  SELECT CAST(count_if(NOT coalesce(regexp_full_match(price, '-?[0-9]+(\\.[0-9]+)?'), false)
                       OR try_cast(price AS DECIMAL(18,4)) IS NULL) AS BIGINT) AS price_zeroed
  FROM d
)
SELECT i.rows_in, o.rows_out, i.rows_in - o.rows_out AS duplicates_removed, i.railcards_filled,
       i.reasons_filled, i.arrivals_filled, o.purchase_dates_null, o.unknown_hour, z.price_zeroed,
       fills.railcard_fill, fills.reason_fill
FROM i, o, z, fills
"""

CLEAN_EACH_UPLOAD_SQL = """
WITH m AS (
  SELECT upload_id, field, value,
         row_number() OVER (PARTITION BY upload_id, field ORDER BY n DESC, value) AS rk
  FROM (
    SELECT upload_id, 'r' AS field, railcard AS value, count(*) AS n FROM ticket_sales
    WHERE railcard IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT upload_id, 'd', reason_for_delay, count(*) FROM ticket_sales
    WHERE reason_for_delay IS NOT NULL GROUP BY ALL
  ) t
),
f AS (
  SELECT u.upload_id,
    coalesce(max(value) FILTER (WHERE field = 'r' AND rk = 1), 'None') AS railcard_fill,
    coalesce(max(value) FILTER (WHERE field = 'd' AND rk = 1), 'Unknown') AS reason_fill
  FROM (SELECT DISTINCT upload_id FROM ticket_sales) u LEFT JOIN m ON m.upload_id = u.upload_id
  GROUP BY u.upload_id
),
d AS (
  SELECT DISTINCT s.upload_id,
    s.date_of_purchase, s.time_of_purchase, s.purchase_type, s.payment_method,
    coalesce(s.railcard, f.railcard_fill) AS railcard,
    s.ticket_class, s.ticket_type, s.price, s.departure_station, s.arrival_destination,
    s.date_of_journey, s.departure_time, s.arrival_time,
    coalesce(s.actual_arrival_time, s.arrival_time) AS actual_arrival_time,
    s.journey_status, coalesce(s.reason_for_delay, f.reason_fill) AS reason_for_delay,
    s.refund_request, s.delayed_minutes
  FROM ticket_sales s JOIN f ON f.upload_id = s.upload_id
),
x AS (SELECT *, date_of_journey || ' ' || departure_time AS dt FROM d),
y AS (
  SELECT *,
    CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
         THEN try_strptime(CASE WHEN length(dt) - length(replace(dt, ':', '')) = 1 THEN dt || ':00' ELSE dt END,
                           '%Y-%m-%d %H:%M:%S') END AS departure_datetime
  FROM x
)
SELECT upload_id,
  CAST(CASE WHEN regexp_full_match(date_of_purchase, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime(date_of_purchase, '%Y-%m-%d') END AS TIMESTAMP) AS date_of_purchase,
  time_of_purchase, purchase_type, payment_method, railcard, ticket_class, ticket_type,
  coalesce(CASE WHEN regexp_full_match(price, '-?[0-9]+(\\.[0-9]+)?')
                THEN try_cast(price AS DECIMAL(18,4)) END, CAST(0 AS DECIMAL(18,4))) AS price,
  departure_station, arrival_destination, date_of_journey, departure_time, arrival_time,
  actual_arrival_time, journey_status, reason_for_delay, refund_request, delayed_minutes,
  departure_datetime,
  CAST(coalesce(hour(departure_datetime), -1) AS INTEGER) AS departure_hour,
  coalesce(departure_station, 'nan') || ' to ' || coalesce(arrival_destination, 'nan') AS full_journey
FROM y
"""
