"""Toxicity scores from a weighted lexicon, matched by Aho-Corasick on folded text.

The lexicon is learned from labelled documents. A term is a whole word or a word beginning
(``lowe*``), its weight the log ratio of its rates in toxic and clean documents. Support is
counted in different neighbouring words, not in documents, so that a group of copies of one
toxic text does not turn that text's ordinary words into terms.

Before matching, letters that look like Latin ones, accents and digits that stand for letters
are folded (``m0r0n``, ``ѕtupid``). Hits inside an exception phrase do not count. The summed
weight, normalised by the text's length, goes through a fitted logistic curve.

A null or empty text has no hits and gets the curve's lowest score. Documents whose label is
null are not learned from; without any toxic label the lexicon is empty and every score is 0.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ticketflow.plans.joins import join_small
from ticketflow.plans.storage import new_folder, small_batches, write_parquet

# Letters of other scripts that look like Latin letters, and digits and signs written for letters.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o",
    "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "ԁ": "d", "ո": "n", "α": "a", "ε": "e", "ι": "i",
    "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
# Harmless phrases that contain words often used as insults.
EXCEPTIONS = ("trash can", "trash bin", "take out the trash", "clown fish", "circus clown")
PREFIXES = (4, 5, 6)
#: Terms that learning hands to Spark at a time.
TERMS_AT_ONCE = 20_000


def _fold_table() -> dict[int, str]:
    """Case, accent and width folding of the Latin, Greek, Cyrillic and full-width letters."""
    table = {}
    for block in (range(0x30, 0x250), range(0x370, 0x530), range(0x1E00, 0x1F00), range(0xFF01, 0xFF5F)):
        for code in block:
            plain = "".join(c for c in unicodedata.normalize("NFKD", chr(code).lower()) if not unicodedata.combining(c))
            table[code] = "".join(LOOKALIKES.get(c, c) for c in plain)
    table.update({ord(c): v for c, v in LOOKALIKES.items()})
    return table


FOLD = _fold_table()


def fold(text: str) -> str:
    return text.translate(FOLD)


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights (a trailing ``*`` marks a word beginning) and the score curve."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 0.0
    offset: float = -math.inf

    def score(self, weight):
        """The score from 0 to 1 of a normalised weight, or of an array of them."""
        return 1 / (1 + np.exp(-np.clip(self.slope * weight + self.offset, -500, 500)))

    def automaton(self) -> ahocorasick.Automaton | None:
        if not self.weights:
            return None
        found = ahocorasick.Automaton()
        entries: dict[str, tuple[float, float, bool]] = {}
        for term, weight in self.weights.items():
            word, whole, start = term.rstrip("*"), 0.0, 0.0
            whole, start, _ = entries.get(word, (0.0, 0.0, False))
            entries[word] = (whole, weight, False) if term.endswith("*") else (weight, start, False)
        for phrase in self.exceptions:
            entries.setdefault(fold(phrase), (0.0, 0.0, True))
        for word, (whole, start, exempt) in entries.items():
            found.add_word(word, (len(word), whole, start, exempt))
        found.make_automaton()
        return found


def length_normalised_weight(text: str | None, automaton: ahocorasick.Automaton | None) -> float:
    """Summed weight of the terms in ``text``, divided by the logarithm of its length in words."""
    if not text or automaton is None:
        return 0.0
    folded = fold(text)
    last, hits, exempt = len(folded), {}, []
    for end, (size, whole, start, is_exempt) in automaton.iter(folded):
        begin = end - size + 1
        if begin and folded[begin - 1].isalnum():
            continue
        closed = end + 1 == last or not folded[end + 1].isalnum()
        if is_exempt:
            exempt += [(begin, end)] if closed else []
            continue
        weight = max(start, whole if closed else 0.0)
        hits[begin] = max(hits.get(begin, 0.0), weight)
    total = sum(w for at, w in hits.items() if not any(a <= at <= b for a, b in exempt))
    return total / math.log(math.e + text.count(" ")) if total else 0.0


def scorer(model: ToxicityModel, curve: bool = True):
    """A column function: text -> score from 0 to 1 (or, without the curve, the normalised weight)."""

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = model.automaton()
        for texts in batches:
            x = np.array([length_normalised_weight(t, automaton) for t in texts], dtype=float)
            if curve:
                x = model.score(x)
            yield pd.Series(x)

    return score


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct terms of each text with its label, each with its preceding word as a small number."""
    for batch in batches:
        rows = []
        for text, label in zip(batch.column("text"), batch.column("label").to_pylist(), strict=True):
            words = "".join(c if c.isalnum() else " " for c in fold(text.as_py() or "")).split()
            seen = {}
            for before, word in zip(["", *words], words, strict=False):
                if len(word) < 3 or len(word) > 40:
                    continue
                context = hash_of(before)
                seen.setdefault(word, context)
                for n in PREFIXES:
                    if len(word) > n:
                        seen.setdefault(word[:n] + "*", context)
            rows += [(term, context, label) for term, context in seen.items()]
            if len(rows) >= TERMS_AT_ONCE:
                yield _term_batch(rows)
                rows = []
        if rows:
            yield _term_batch(rows)


def _term_batch(rows: list[tuple[str, int, int]]) -> pa.RecordBatch:
    terms, contexts, labels = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(contexts, pa.int32()), pa.array(labels, pa.int32())], names=["term", "context", "label"])


def hash_of(word: str) -> int:
    """A small number that is the same for equal words in every process."""
    value = 0
    for byte in word.encode("utf-8", "surrogatepass"):
        value = (value * 31 + byte) % 1_000_003
    return value


def learn(labelled: DataFrame, label: str = "toxic", text: str = "text", **options) -> ToxicityModel:
    """Fit a model on ``labelled`` (one text and a 0/1 label per row; null labels are skipped)."""
    texts = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    return _fit(texts, texts.select(_text_key(), "label"), **options)


def _text_key() -> Column:
    return F.when(F.length("text") > 0, F.xxhash64("text", F.lit(7))).alias("key")


def _fit(texts: DataFrame, labels: DataFrame, sample_rows: int = 6000, max_terms: int = 5000) -> ToxicityModel:
    """Fit on ``texts`` by the ``label`` that ``labels`` gives their ``key``.

    At most ``sample_rows`` texts of each class are learned from, those with the smallest hashes,
    with copies collapsed; at most ``max_terms`` terms with the largest weights stay. The sample is
    chosen by keys alone, so that no other text is shuffled.
    """
    spark = texts.sparkSession
    keys = labels.where(F.col("label").isin(0, 1) & F.col("key").isNotNull()).groupBy("key").agg(F.max("label").alias("label"))
    keys = write_parquet(keys, new_folder(spark, "labelled-keys"))
    of_class = [keys.where(F.col("label") == value).orderBy("key").limit(sample_rows) for value in (0, 1)]
    chosen = write_parquet(of_class[0].unionByName(of_class[1]), new_folder(spark, "sample-keys"))
    clean, toxic = chosen.select(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    if not toxic:
        return ToxicityModel({})
    # At most two times sample_rows keys are broadcast.
    sample = texts.select("text", _text_key()).join(F.broadcast(chosen), "key").dropDuplicates(["key"])
    sample = write_parquet(sample.select("text", "label"), new_folder(spark, "labelled-sample"))

    terms = sample.select("text", "label").mapInArrow(_terms, "term string, context int, label int").groupBy("term").agg(
        F.approx_count_distinct(F.when(F.col("label") == 1, F.col("context"))).alias("contexts"),
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    ratio = F.log((F.least("contexts", "toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    least = max(3, toxic // 400)
    chosen = (terms.where(F.least("contexts", "toxic") >= least).withColumn("weight", ratio).where("weight > 2")
              .orderBy(F.desc("weight"), "term").limit(max_terms))
    with small_batches(spark):
        chosen = chosen.collect()
    weights = {r["term"]: r["weight"] for r in chosen}
    model = ToxicityModel(weights)
    if not weights:
        return model

    with small_batches(spark):
        found = sample.select(scorer(model, curve=False)("text").alias("x"), "label").collect()
    x, y = (np.array([r[i] for r in found], dtype=float) for i in (0, 1))
    slope, offset = _logistic(x, y)
    return ToxicityModel(weights, slope=slope, offset=offset)


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve by Newton's method; both classes weigh the same."""
    share = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    design, w = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (share * (p - y)) + penalty * 0.01 * w
        curve = (design * (share * p * (1 - p))[:, None]).T @ design + penalty * 0.01 * np.eye(2)
        w = w - np.linalg.solve(curve, slope)
    return float(max(0.0, w[0])), float(w[1])


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of learning: a quarter of all ids, by their checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the labelled documents that are not held out; several labels of a document count by their largest."""
    one = labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    return _fit(docs, docs.select("doc_id", _text_key()).join(one, "doc_id").select("key", "label"))


def reject_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The documents that score below ``threshold``, with the columns they came with.

    ``docs`` is read twice, so it should be a written table: texts are scored first, of which only the 128-bit
    hashes of toxic ones are kept, and the documents then never pass through Python.
    """
    spark = docs.sparkSession

    def toxic(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            scores = [model.score(length_normalised_weight(t.as_py(), automaton)) for t in batch.column("text")]
            yield batch.select(["_low", "_high"]).filter(pa.array(~(np.array(scores, dtype=float) < threshold)))

    low, high = F.xxhash64("text"), F.xxhash64(F.lit(7), "text")
    found = docs.select("text", low.alias("_low"), high.alias("_high")).mapInArrow(toxic, "_low long, _high long")
    with small_batches(spark):
        found = write_parquet(found.distinct(), new_folder(spark, "toxic-texts"))
    return join_small(docs, found, (low == F.col("_low")) & (high == F.col("_high")), "left_anti")
