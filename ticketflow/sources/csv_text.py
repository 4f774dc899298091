"""Parse sale files that arrived as raw CSV text, one stored row per line.

Each file (``upload_id``) is a header line followed by records. Files differ in column
order and in which columns they carry; each file is read with its own header. Fields
are comma-separated and double-quoted when needed (``""`` is a quote inside quotes),
and a quoted field may hold line breaks, so one record can span several stored lines.

How it runs on Spark, without gathering a file in one task:

1. Clean each line (drop a leading byte-order mark and a trailing carriage return)
   and count its quote characters.
2. Whether a line starts inside a quoted field is the parity of all quotes before it
   in its file: a prefix sum. It is computed in two levels, within blocks of
   ``block_lines`` lines and then across the per-block totals, so the work for one
   huge file is spread over many tasks.
3. Lines that do not belong to a multi-line record are records on their own. Only the
   rare lines of multi-line records are grouped (by the line where their record
   starts, found with the same two-level scan) and joined with line feeds.
4. Fields are split with a regular expression, unquoted, and missing-value tokens
   become NULL. Each file's header (one small row per file) is joined back, and
   fields are matched to column names by header position.

Records whose field count differs from their header go to a rejects table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.plans.joins import join_small
from ticketflow.plans.storage import work_dir
from ticketflow.schema import HEADER_TO_COLUMN, LINE_NO, NULL_TOKENS, RAW_SALE_COLUMNS, UPLOAD_ID

DEFAULT_BLOCK_LINES = 4096
ACCEPTED = "accepted"
REJECTED = "rejected"

# One field after a leading comma: a quoted field (quotes doubled inside) followed by a
# comma or the end, or else any run of non-comma text. Possessive quantifiers keep the
# match iterative on very long fields.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r\\z", "")


def _quote_count(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))


def quote_state(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Add ``text``, ``quotes``, ``starts_inside`` (line begins inside a quoted field) and
    ``ends_inside`` (the file's last quote never closes)."""
    base = lines.select(
        UPLOAD_ID,
        LINE_NO,
        clean_line(F.col("line")).alias("text"),
    ).withColumn("block", F.floor(F.col(LINE_NO) / F.lit(block_lines)).cast("long"))
    base = base.withColumn("quotes", _quote_count(F.col("text")) % 2)
    within = Window.partitionBy(UPLOAD_ID, "block").orderBy(LINE_NO).rowsBetween(Window.unboundedPreceding, -1)
    base = base.withColumn("before_in_block", F.coalesce(F.sum("quotes").over(within), F.lit(0)))
    blocks = base.groupBy(UPLOAD_ID, "block").agg(F.sum("quotes").alias("block_quotes"))
    earlier = Window.partitionBy(UPLOAD_ID).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        UPLOAD_ID,
        "block",
        F.coalesce(F.sum("block_quotes").over(earlier), F.lit(0)).alias("before_block"),
        (F.sum("block_quotes").over(Window.partitionBy(UPLOAD_ID)) % 2 == 1).alias("ends_inside"),
    )
    state = base.join(blocks, [UPLOAD_ID, "block"])
    inside = ((F.col("before_block") + F.col("before_in_block")) % 2) == 1
    return state.select(UPLOAD_ID, LINE_NO, "block", "text", "quotes", inside.alias("starts_inside"), "ends_inside")


def assemble_records(state: DataFrame) -> DataFrame:
    """One row per record: upload_id, line_no of its first line, text, and whether it is ``unclosed``.

    Lines after a quote that never closes are records on their own, marked as unclosed, so that
    a stray quote can't gather the rest of a file in one row.
    """
    multi = F.col("starts_inside") | (F.col("quotes") == 1)
    single = state.where(~multi).select(UPLOAD_ID, LINE_NO, "text", F.lit(False).alias("unclosed"))
    parts = state.where(multi)
    start_here = F.when(~F.col("starts_inside"), F.col(LINE_NO))
    running = Window.partitionBy(UPLOAD_ID, "block").orderBy(LINE_NO).rowsBetween(Window.unboundedPreceding, 0)
    parts = parts.withColumn("start_in_block", F.max(start_here).over(running))
    block_starts = parts.groupBy(UPLOAD_ID, "block").agg(F.max(start_here).alias("last_start"))
    earlier = Window.partitionBy(UPLOAD_ID).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_starts.select(
        UPLOAD_ID,
        "block",
        F.max("last_start").over(earlier).alias("carry_start"),
        F.max("last_start").over(Window.partitionBy(UPLOAD_ID)).alias("final_start"),
    )
    parts = parts.join(carry, [UPLOAD_ID, "block"]).withColumn(
        "record_start", F.coalesce("start_in_block", "carry_start")
    )
    unclosed = F.col("ends_inside") & (F.col("record_start") == F.col("final_start"))
    loose = parts.where(unclosed).select(UPLOAD_ID, LINE_NO, "text", F.lit(True).alias("unclosed"))
    joined = parts.where(~unclosed).groupBy(UPLOAD_ID, "record_start").agg(
        F.array_sort(F.collect_list(F.struct(LINE_NO, "text"))).alias("pieces")
    )
    multi_records = joined.select(
        UPLOAD_ID,
        F.col("record_start").alias(LINE_NO),
        F.array_join(F.transform("pieces", lambda p: p["text"]), "\n").alias("text"),
        F.lit(False).alias("unclosed"),
    )
    return single.unionByName(multi_records).unionByName(loose)


def split_fields(text: Column) -> Column:
    """The record's fields, unquoted (quotes doubled inside become one)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = f.substr(F.lit(2), F.length(f) - F.lit(2))
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(raw, unquote)


def null_tokens_to_null(fields: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    token_array = F.array(*[F.lit(t) for t in tokens])
    return F.transform(
        fields, lambda f: F.when((f == F.lit("")) | F.array_contains(token_array, f), F.lit(None)).otherwise(f)
    )


def parse_upload_records(
    lines: DataFrame,
    header_map: dict[str, str] | None = None,
    tokens: Sequence[str] = NULL_TOKENS,
    block_lines: int = DEFAULT_BLOCK_LINES,
) -> DataFrame:
    """Every record of every file with its raw sale columns and an ``outcome``.

    ``outcome`` is 'rejected' when the record's field count differs from its file's
    header, or when it follows a quote that never closes, else 'accepted';
    ``field_count``, ``header_count`` and the record ``text`` are kept for those. The
    per-line quote state is checkpointed (one job) because both single-line and
    multi-line records are built from it.
    """
    header_map = header_map or HEADER_TO_COLUMN
    state = quote_state(lines, block_lines)
    work_dir(state.sparkSession)
    state = state.checkpoint(eager=True)
    records = assemble_records(state).where(F.col("text") != F.lit(""))
    # The header is line 1 of each file; reading it straight from the stored lines keeps
    # the header table cheap to measure before it is broadcast.
    headers = lines.where(F.col(LINE_NO) == 1).select(
        UPLOAD_ID, split_fields(clean_line(F.col("line"))).alias("header")
    )
    mapping = F.create_map(*[x for k, v in header_map.items() for x in (F.lit(k), F.lit(v))])
    headers = headers.select(
        UPLOAD_ID,
        F.transform("header", lambda h: F.coalesce(F.element_at(mapping, h), h)).alias("names"),
    )
    body = records.where(F.col(LINE_NO) > 1).withColumn("fields", split_fields(F.col("text")))
    body = join_small(body, headers, UPLOAD_ID)
    fits = (F.size("fields") == F.size("names")) & ~F.col("unclosed")
    values = null_tokens_to_null(F.col("fields"), tokens)
    cols = []
    for name in RAW_SALE_COLUMNS:
        if name in (UPLOAD_ID, LINE_NO):
            cols.append(F.col(name))
            continue
        pos = F.array_position("names", name).cast("int")
        cols.append(F.when(fits & (pos > 0), F.get(values, pos - 1)).cast("string").alias(name))
    return body.select(
        *cols,
        F.when(fits, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("outcome"),
        F.size("fields").alias("field_count"),
        F.size("names").alias("header_count"),
        F.when(~fits, F.col("text")).alias("text"),
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Records whose field count matches their header, as raw sale rows."""
    return parsed.where(F.col("outcome") == F.lit(ACCEPTED)).select(*RAW_SALE_COLUMNS)


def rejected(parsed: DataFrame) -> DataFrame:
    """Records whose field count differs from their header."""
    return parsed.where(F.col("outcome") == F.lit(REJECTED)).select(
        UPLOAD_ID, LINE_NO, "field_count", "header_count", "text"
    )


def parse_upload_lines(
    lines: DataFrame,
    header_map: dict[str, str] | None = None,
    tokens: Sequence[str] = NULL_TOKENS,
    block_lines: int = DEFAULT_BLOCK_LINES,
) -> tuple[DataFrame, DataFrame]:
    """Parse stored CSV lines into (records, rejects).

    ``records`` has the raw sale columns (all text, ``upload_id`` and ``line_no`` of the
    record's first line); columns absent from a file are NULL. ``rejects`` lists records
    whose field count differs from their file's header.
    """
    parsed = parse_upload_records(lines, header_map, tokens, block_lines)
    return accepted(parsed), rejected(parsed)
