"""Remove lines that repeat an earlier line of the corpus exactly or nearly.

Lines are compared by their character shingles. A line's signature holds, for each of 16 orders of
all shingles, the first one that the line has; two lines agree in each with a probability equal to
their Jaccard similarity. Lines that agree in all four places of one of 20 bands are compared by exact
similarity of all their shingles, unless they are already connected or bit maps show that too many
shingles differ. Similar lines form components, of which the line in the document with the smallest
doc_id, and there the first, stays.

Everything runs on DataFrame functions. Equal lines are one line from the start, whatever their
number. Lines shorter than ``min_chars`` (closing brackets, list marks) stay, as do the texts of
rows without doc_id. Rows that repeat a doc_id count as one document. A document goes only if all
its lines that are not blank repeat earlier ones. A null text stays null. An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.llm.components import connected_components
from ticketflow.plans.joins import join_small
from ticketflow.plans.storage import new_folder, shuffles_freed, write_parquet

SHINGLE = 5
#: Products in the field of four elements, whose sums are bitwise xor.
_TIMES = ((0, 0, 0, 0), (0, 1, 2, 3), (0, 2, 3, 1), (0, 3, 1, 2))
#: Places of the signature that make up a band: the lines of a 4 x 4 plane, any two of which share one
#: place at most. Of pairs with a similarity of 0.75, 98.3 % agree in a band; with 0.8, 99.5 %.
BANDS = [[4 * x + (_TIMES[slope][x] ^ start) for x in range(4)] for slope in range(4) for start in range(4)]
BANDS += [[4 * x + y for y in range(4)] for x in range(4)]
#: Each order sorts shingles by their hash xor one of these numbers, which differ in their first four bits.
ORDERS = [((i << 60 | 0x9E3779B97F4A7C15 * (i + 1) % (1 << 60)) ^ 1 << 63) - (1 << 63) for i in range(16)]
#: 64-bit words of the bit map of a line.
MAP_WORDS = 16
#: Lines of a band that its other lines are first compared with.
LEADERS = 4
#: Bands with more lines are first compared with leading lines.
LARGE = 32
#: Lines of a band, on average, that are compared with as many others in one go.
BLOCK = 1024


def shingles(line: Column) -> Column:
    """All character shingles of a line."""
    return F.regexp_extract_all(line, F.lit(f"(?s)(?=(.{{{SHINGLE}}}))"), F.lit(1))


def shingle_hashes(lines: DataFrame) -> DataFrame:
    """``hash, piece``: a 64-bit hash of each shingle of ``lines`` (``hash, line``).

    Characters are cut out as bytes, since places in a text of bytes are found at once. Where some
    characters take several bytes, all are widened to four first.
    """
    wide = F.octet_length("line") > F.length("line")
    lines = lines.where(F.length("line") >= SHINGLE).select(
        "hash", F.length("line").alias("length"), wide.alias("wide"),
        F.when(wide, F.encode("line", "UTF-32")).otherwise(F.col("line").cast("binary")).alias("bytes"))
    lines = lines.select("*", F.explode(F.sequence(F.lit(0), F.col("length") - SHINGLE)).alias("at"))
    four = F.decode(F.substring(F.col("bytes"), 4 * F.col("at") + 1, F.lit(4 * SHINGLE)), "UTF-32")
    one = F.substring(F.col("bytes"), F.col("at") + 1, F.lit(SHINGLE))
    return lines.select("hash", F.when(F.col("wide"), F.xxhash64(four)).otherwise(F.xxhash64(one)).alias("piece"))


def line_bands(lines: DataFrame) -> DataFrame:
    """``hash, band`` for each distinct line of ``lines`` (``hash, line``) and each of its bands."""
    least = [F.min(F.col("piece").bitwiseXOR(F.lit(order))).alias(f"s{i}") for i, order in enumerate(ORDERS)]
    signatures = shingle_hashes(lines).groupBy("hash").agg(*least)
    bands = [F.xxhash64(F.lit(i), *[f"s{place}" for place in places]) for i, places in enumerate(BANDS)]
    return signatures.select("hash", F.explode(F.array(*bands)).alias("band"))


def line_maps(lines: DataFrame) -> DataFrame:
    """``hash, map`` for each distinct line: the most shingles it can have, and a bit map with a bit set for each of them."""
    # Maps only meet other maps, so the widened bytes are hashed as they are.
    lines = lines.where(F.length("line") >= SHINGLE).select("hash", F.length("line").alias("length"), F.encode("line", "UTF-32").alias("bytes"))
    lines = lines.select("*", F.explode(F.sequence(F.lit(0), F.col("length") - SHINGLE)).alias("at"))
    pieces = lines.select("hash", "length", F.xxhash64(F.substring(F.col("bytes"), 4 * F.col("at") + 1, F.lit(4 * SHINGLE))).alias("piece"))
    words = [F.expr(f"bit_or(if((piece >> 6 & {MAP_WORDS - 1}) = {i}, 1L << cast(piece & 63 as int), 0L))").alias(f"w{i}") for i in range(MAP_WORDS)]
    maps = pieces.groupBy("hash").agg((F.max("length") - SHINGLE + 1).alias("most"), *words)
    return maps.select("hash", F.struct("most", *[f"w{i}" for i in range(MAP_WORDS)]).alias("map"))


def _can_be_similar(percent: int) -> Column:
    """False only for lines ``x`` and ``y`` that differ in too many shingles: their maps differ in no more bits than that."""
    apart = sum(F.bit_count(F.col(f"x.map.w{i}").bitwiseXOR(F.col(f"y.map.w{i}"))) for i in range(MAP_WORDS))
    return (100 + percent) * apart <= (100 - percent) * (F.col("x.map.most") + F.col("y.map.most"))


def _lines(docs: DataFrame, min_chars: int) -> DataFrame:
    rows = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return rows.where(F.length("line") >= min_chars).withColumn("hash", F.xxhash64("line"))


def _compare(pairs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """``a, b, similar`` for the pairs of lines in a written table, written to the shared folder."""
    spark = pairs.sparkSession
    # Only texts of these pairs are moved.
    wanted = write_parquet(pairs.select(F.explode(F.array("a", "b")).alias("hash")).distinct(), new_folder(spark, "paired-lines"))
    texts = join_small(lines.select("hash", "line"), wanted, "hash").dropDuplicates(["hash"])
    texts = write_parquet(texts.withColumn("size", F.size(F.array_distinct(shingles(F.col("line"))))), new_folder(spark, "paired-texts"))
    one, two = (texts.select(F.col("hash").alias(x), F.col("line").alias(f"line_{x}"), F.col("size").alias(f"size_{x}")) for x in "ab")
    both = pairs.join(one, "a").join(two, "b")
    # Sets of very different sizes can't be similar, and need no look at their shingles.
    near = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    shared = F.when(near, F.size(F.array_intersect(shingles(F.col("line_a")), shingles(F.col("line_b"))))).otherwise(0)
    similar = near & ((100 + percent) * shared >= percent * (F.col("size_a") + F.col("size_b")))
    return write_parquet(both.select("a", "b", similar.alias("similar")), new_folder(spark, "compared-lines"))


def _pairs_with_leaders(lines: DataFrame, turn: int) -> DataFrame:
    """Pairs ``x, y`` of each line with a few lines of its band, others in every turn."""
    leaders = [F.min(F.struct(F.xxhash64("hash", F.lit(LEADERS * turn + i)).alias("order"), "hash", "component", "map")) for i in range(LEADERS)]
    leaders = lines.groupBy("band").agg(F.array(*leaders).alias("y")).select("band", F.explode("y").alias("y"))
    return lines.select("band", F.struct("hash", "component", "map").alias("x")).join(leaders, "band").where("x.component != y.component")


def _pairs_across(lines: DataFrame) -> DataFrame:
    """All pairs ``x, y`` of a band's lines in different components, block by block, so that no task gets a whole large band."""
    lines = lines.withColumn("block", F.pmod(F.xxhash64("hash"), F.col("blocks")))
    lines = lines.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    blocks = lines.groupBy("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    met = blocks.agg(F.collect_list(F.struct("block", "hash", "component", "map")).alias("met"))
    met = met.select("low", "high", "met", F.explode("met").alias("x")).select("low", "high", "x", F.explode("met").alias("y"))
    return met.where("x.hash < y.hash and x.component != y.component and (low = high or x.block != y.block)")


def _classes(bands: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """``id, component`` of lines connected by similar pairs that share a band.

    Lines of large bands are first compared with a few leading lines, which joins most copies.
    This repeats with other leading lines while it helps. Then all pairs still in different
    components are compared, so no similar pair of a band is left apart. Bit maps rule out most
    pairs where they meet; texts are fetched for the rest only.
    """
    spark = bands.sparkSession
    wanted = write_parquet(bands.select("hash").distinct(), new_folder(spark, "banded-lines"))
    maps = write_parquet(line_maps(join_small(lines.select("hash", "line"), wanted, "hash")), new_folder(spark, "line-maps"))
    entries, named, compared, turn, before = bands.count(), bands.withColumn("component", F.col("hash")), None, 0, 0
    while True:
        of_class = named.groupBy("band", "component").agg(F.count("*").alias("n"))
        mixed = of_class.groupBy("band").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within")).where("n * n > within")
        mixed = write_parquet(mixed.withColumn("blocks", F.ceil(F.col("n") / BLOCK)), new_folder(spark, "mixed-bands"))
        large = mixed.where(F.col("n") > LARGE)
        across = large.agg(F.sum((F.col("n") * F.col("n") - F.col("within")) / 2)).first()[0] or 0
        last = across <= 2 * entries or turn > 0 and 5 * across > 4 * before
        met = named.join((mixed if last else large).select("band", "blocks"), "band").join(maps, "hash")
        pairs = (_pairs_across(met) if last else _pairs_with_leaders(met, turn)).where(_can_be_similar(percent))
        pairs = pairs.select(F.least("x.hash", "y.hash").alias("a"), F.greatest("x.hash", "y.hash").alias("b")).distinct()
        if compared is not None:
            pairs = pairs.join(compared.select("a", "b"), ["a", "b"], "anti")
        found = _compare(write_parquet(pairs, new_folder(spark, "met-lines")), lines, percent)
        compared = found if compared is None else compared.unionByName(found)
        classes = connected_components(compared.where("similar"))
        if last:
            return classes
        classes = write_parquet(classes, new_folder(spark, "line-components"))
        named = bands.join(classes.withColumnRenamed("id", "hash"), "hash", "left").withColumn("component", F.coalesce("component", "hash"))
        turn, before = turn + 1, across


def repeated_lines(docs: DataFrame, percent: int = 75, min_chars: int = 20) -> DataFrame:
    """``doc_id`` and the numbers (from 0) and hashes of its lines that repeat an earlier one, as ``repeated``."""
    spark = docs.sparkSession
    texts = _lines(docs, min_chars)
    lines = write_parquet(texts.select("doc_id", "line_no", "hash"), new_folder(spark, "line-hashes"))
    distinct = lines.groupBy("hash").agg(F.min(F.struct("doc_id", "line_no", "hash")).alias("first"), F.count("*").alias("copies"))

    # Most bands hold one line only; they are dealt out once and dropped there.
    shared = line_bands(texts).withColumn("lines", F.count("*").over(Window.partitionBy("band"))).where("lines > 1")
    bands = write_parquet(shared.select("hash", "band"), new_folder(spark, "shared-bands"))
    classes = _classes(bands, texts, percent).withColumnRenamed("id", "hash")

    named = distinct.join(classes, "hash", "left").withColumn("component", F.coalesce("component", "hash"))
    named = write_parquet(named.select("hash", "component", "first", "copies"), new_folder(spark, "line-classes"))
    kept = named.groupBy("component").agg(F.min("first").alias("kept"), F.sum("copies").alias("copies")).where("copies > 1")
    kept = write_parquet(named.select("hash", "component").join(kept, "component").select("hash", "kept"), new_folder(spark, "kept-lines"))
    again = join_small(lines.select("doc_id", "line_no", "hash"), kept, "hash").where(F.struct("doc_id", "line_no", "hash") != F.col("kept"))
    return again.groupBy("doc_id").agg(F.collect_set(F.struct("line_no", "hash")).alias("repeated"))


def deduplicate_lines(docs: DataFrame, percent: int = 75, min_chars: int = 20) -> DataFrame:
    """``docs`` without the lines that repeat earlier ones, with the columns it came with."""
    with shuffles_freed(docs.sparkSession):
        repeated = write_parquet(repeated_lines(docs, percent, min_chars), new_folder(docs.sparkSession, "repeated-lines"))
    # A document's own columns stay together, so that none of them meets the columns used here.
    rows = join_small(docs.select(F.struct("*").alias("document"), "doc_id"), repeated, "doc_id", "left")
    text = F.col("document.text")
    rows = rows.withColumn("lines", F.when(F.col("repeated").isNotNull(), F.split(text, "\n")))
    # Where rows share a doc_id, each loses only lines that it has itself.
    own = F.filter("repeated", lambda r: F.xxhash64(F.get("lines", r["line_no"])) == r["hash"])
    rows = rows.withColumn("gone", F.coalesce(F.transform(own, lambda r: r["line_no"]), F.array().cast("array<int>")))
    places = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone")))
    rest = F.array_join(F.transform(places, lambda i: F.get("lines", i)), "\n")
    rows = rows.withColumn("rest", F.when(F.size("gone") > 0, rest))
    rows = rows.where((F.size("gone") == 0) | (F.length(F.trim("rest")) > 0))
    text = F.when(F.size("gone") == 0, text).otherwise(F.col("rest"))
    return rows.select(*[text.alias(c) if c == "text" else F.col("document").getField(c).alias(c) for c in docs.columns])
