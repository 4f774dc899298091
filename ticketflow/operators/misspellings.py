"""Station names that look like misspellings of a more common name.

Names within a few edits of each other are found without comparing all names. A name is cut into one more
piece than edits are allowed, so at least one piece is untouched in every similar name, moved by at most
that many characters. Names meet on such pieces, and only those that do are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def name_uses(clean: DataFrame) -> DataFrame:
    """``name, uses`` of every station name, departures and arrivals together."""
    names = clean.select(F.explode(F.array("departure_station", "arrival_destination")).alias("name"))
    return names.where("name is not null").groupBy("name").agg(F.count("*").alias("uses"))


def _pieces(names: DataFrame, max_edits: int, lengths: range, moves: range) -> DataFrame:
    """Pieces of each name, cut as a name that is longer by one of ``lengths``, moved by one of ``moves``."""
    cuts = [F.struct(F.lit(i).alias("piece"), F.lit(n).alias("longer"), F.lit(m).alias("moved")) for i in range(max_edits + 1) for n in lengths for m in moves]
    spread = names.select("*", F.explode(F.array(*cuts)).alias("cut"))
    length = F.length("folded") + F.col("cut.longer")
    begin = F.floor(F.col("cut.piece") * length / (max_edits + 1)).cast("int")
    size = F.floor((F.col("cut.piece") + 1) * length / (max_edits + 1)).cast("int") - begin
    at = begin + F.col("cut.moved")
    spread = spread.where((length >= 0) & (at >= 0) & (at + size <= F.length("folded")))
    return spread.select(*names.columns, F.col("cut.piece").alias("piece"), length.alias("length"), F.substring("folded", at + 1, size).alias("text"))


def station_typos(uses: DataFrame, max_edits: int = 2) -> DataFrame:
    """The most used name within ``max_edits`` edits of each name that is used less.

    ``uses`` is a written table of ``name_uses``. Edits are insertions, deletions and replacements of single
    characters; upper and lower case count as equal. Ties go to fewer edits, then to the smallest text.
    """
    names = uses.withColumn("folded", F.lower("name"))
    near = range(-max_edits, max_edits + 1)
    common = _pieces(names, max_edits, range(1), range(1)).withColumnsRenamed({"name": "suggestion", "uses": "suggestion_uses", "folded": "other"})
    met = _pieces(names, max_edits, near, near).join(common, ["piece", "length", "text"]).where("suggestion_uses > uses")
    pairs = met.select("name", "uses", "suggestion", "suggestion_uses", F.levenshtein("folded", "other", max_edits).alias("edits")).where("edits >= 0")
    best = F.min(F.struct(-F.col("suggestion_uses"), "edits", "suggestion", "suggestion_uses")).alias("best")
    return pairs.groupBy("name", "uses").agg(best).select("name", "uses", "best.suggestion", "best.suggestion_uses", "best.edits")

