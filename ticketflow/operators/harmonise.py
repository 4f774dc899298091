"""Give categories one spelling each, so that reports stop splitting them.

Texts are variants of each other when only letter case, spaces and punctuation differ. All
variants take the most frequent spelling among them (ties: the smallest text).

Spellings are counted with partial aggregation, and only those that change are joined back,
so common spellings never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.functions.expressions import route_label
from ticketflow.operators.cleaning import over_clean
from ticketflow.plans.joins import join_small
from ticketflow.schema import CLEAN_COLUMNS

# Each vocabulary and the columns that share it.
VOCABULARIES = {
    "station": ("departure_station", "arrival_destination"),
    **{c: (c,) for c in ("purchase_type", "payment_method", "railcard", "ticket_class", "ticket_type",
                         "journey_status", "reason_for_delay", "refund_request")},
}


def variant_key(text: Column) -> Column:
    """Equal for variants: the lower-cased letters, marks and digits of a text."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{Nd}]+", "")


def changed_spellings(clean: DataFrame) -> DataFrame:
    """``vocabulary, text, spelling`` for every text that another spelling replaces."""
    entries = [F.struct(F.lit(v).alias("vocabulary"), F.col(c).alias("text")) for v, columns in VOCABULARIES.items() for c in columns]
    texts = clean.select(F.explode(F.array(*entries)).alias("e")).select("e.*").where("text is not null")
    counted = texts.groupBy("vocabulary", "text").count().withColumn("key", variant_key(F.col("text"))).where("key != ''")
    best = F.min(F.struct((-F.col("count")).alias("n"), "text"))["text"]
    chosen = counted.groupBy("vocabulary", "key").agg(best.alias("spelling"), F.collect_set("text").alias("texts"))
    return chosen.select("vocabulary", F.explode("texts").alias("text"), "spelling").where("text != spelling")


def harmonise_journeys(clean: DataFrame, spellings: DataFrame) -> DataFrame:
    """``clean`` with the spellings of ``changed_spellings`` (a written table) and new route labels."""
    out = clean
    for vocabulary, columns in VOCABULARIES.items():
        for column in columns:
            new = spellings.where(F.col("vocabulary") == vocabulary).select(F.col("text").alias(column), F.col("spelling").alias("_new"))
            out = join_small(out, new, column, "left").withColumn(column, F.coalesce("_new", column)).drop("_new")
    return out.withColumn("full_journey", route_label()).select(*clean.columns)


def _sql_vocabulary(name: str, columns: tuple[str, ...]) -> str:
    texts = " UNION ALL ".join(f"SELECT {c} AS t FROM c" for c in columns)
    key = r"regexp_replace(lower(t), '[^\p{L}\p{M}\p{Nd}]+', '', 'g')"
    return (f"v_{name} AS (SELECT t, first_value(t) OVER (PARTITION BY {key} ORDER BY n DESC, t) AS s "
            f"FROM (SELECT t, count(*) AS n FROM ({texts}) GROUP BY t) WHERE {key} != '')")


# Reference SQL (DuckDB dialect) over a view named ``ticket_sales``.
_SPELLED = {c: f"coalesce((SELECT s FROM v_{v} WHERE t = c.{c}), c.{c})" for v, columns in VOCABULARIES.items() for c in columns}
_SPELLED["full_journey"] = f"coalesce({_SPELLED['departure_station']}, 'nan') || ' to ' || coalesce({_SPELLED['arrival_destination']}, 'nan')"
HARMONISE_JOURNEYS_SQL = over_clean(
    ", " + ", ".join(_sql_vocabulary(v, columns) for v, columns in VOCABULARIES.items())
    + " SELECT " + ", ".join(f"{_SPELLED.get(c, 'c.' + c)} AS {c}" for c in CLEAN_COLUMNS) + " FROM c"
)
