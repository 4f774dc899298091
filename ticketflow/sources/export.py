"""Write cleaned journeys as a folder of CSV files with a header, and read them back.

The files are UTF-8 with a header line in the table's column order. A field is quoted
only when it holds a comma, quote or line break, with quotes doubled; nothing is
trimmed; NULL is an empty field. Timestamps are written as ``yyyy-MM-dd HH:mm:ss``,
prices as plain decimal text and hours as integers. Each task writes its own part
file, so the export runs in parallel at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketflow.operators.cleaning import over_clean
from ticketflow.schema import CLEAN_COLUMNS

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def write_journeys_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder at ``path``, which must not exist yet."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_journeys_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back with every column as text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


# Reference SQL (DuckDB dialect): the exported rows read back as text; ``c`` is the
# cleaned journey table (see ``cleaning.over_clean``). Empty text reads back as NULL.
def _exported_sql() -> str:
    cols = []
    for c in CLEAN_COLUMNS:
        if c in ("date_of_purchase", "departure_datetime"):
            cols.append(f"strftime({c}, '%Y-%m-%d %H:%M:%S') AS {c}")
        else:
            cols.append(f"nullif(CAST({c} AS VARCHAR), '') AS {c}")
    return over_clean("SELECT " + ", ".join(cols) + " FROM c")


EXPORT_CLEANED_CSV_SQL = _exported_sql()
