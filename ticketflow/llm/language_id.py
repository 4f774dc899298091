"""Language of texts by rank-order profiles of letter n-grams.

A profile lists a language's most frequent n-grams of 1 to 4 characters, most frequent first. A text
gets a profile of its own and the language whose profile is least out of place: for each n-gram of the
text, the distance is the difference of its two ranks, or the profile's length if the language lacks
it. Only letters count; each run of other characters is one space, and no n-gram spans a space. N-grams
that a text holds equally often share the mean of their ranks, so that short texts have no arbitrary order.

The score is 1 for a text whose profile equals the language's, and 0 for one without any common n-gram.
Texts that are null or have no letter get the language ``und`` and the score 0, as do all texts when
there was nothing to learn from. Equal distances go to the smallest language name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

UNKNOWN = "und"
SIZES = (1, 2, 3, 4)
#: N-grams in a language's profile and in that of a text.
PROFILE, TEXT_PROFILE = 2000, 400
#: Characters of a text that are counted at a time.
PIECE = 1 << 20
_SPACE = 32


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _merged(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    unique, at = np.unique(np.concatenate(grams), return_inverse=True)
    return unique, np.bincount(at, np.concatenate(counts), len(unique)).astype(np.int64)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct n-grams of a text, ascending, and how often each occurs."""
    grams, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    tail = np.array([_SPACE], np.int64)
    for begin in range(0, len(text), PIECE):
        piece = text[begin : begin + PIECE].lower() + " " * (begin + PIECE >= len(text))
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[codes]
        first = letter | np.concatenate(([tail[-1] != _SPACE], letter[:-1]))
        codes = np.concatenate((tail, np.where(letter, codes, _SPACE)[first]))
        hashed, solid, found = np.zeros(len(codes), np.int64), np.ones(len(codes), bool), []
        for n in SIZES:
            # hashed[i] stands for the n characters from position i, solid[i] for no space within them.
            hashed = hashed[: len(codes) - n + 1] * 1_000_003 + codes[n - 1 :]
            solid = solid[: len(hashed)]
            if n > 2:
                solid = solid & (codes[n - 2 : -1] != _SPACE)
            new = slice(max(0, len(tail) - n + 1), None)
            found.append(hashed[new][solid[new] if n > 1 else codes[new] != _SPACE] * 8 + n)
        for parts, part in zip((grams, counts), np.unique(np.concatenate(found), return_counts=True), strict=True):
            parts.append(part)
        tail = codes[1 - max(SIZES) :]
    return _merged(grams, counts) if len(grams) > 2 else (grams[-1], counts[-1])


@dataclass(frozen=True)
class LanguageProfiles:
    """Ranks (from 0) of the n-grams of each language."""

    languages: tuple[str, ...] = ()
    grams: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    #: One row per n-gram, one column per language; ``PROFILE`` where a language lacks the n-gram.
    ranks: np.ndarray = field(default_factory=lambda: np.empty((0, 0)))

    @staticmethod
    def of(ranked: dict[str, np.ndarray]) -> LanguageProfiles:
        """From each language's n-gram hashes, most frequent first."""
        languages = tuple(sorted(ranked))
        grams = np.unique(np.concatenate([ranked[name] for name in languages])) if languages else np.empty(0, np.int64)
        ranks = np.full((len(grams), len(languages)), float(PROFILE))
        for column, name in enumerate(languages):
            ranks[np.searchsorted(grams, ranked[name]), column] = np.arange(len(ranked[name]))
        return LanguageProfiles(languages, grams, ranks)

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language of a text and its score."""
        grams, counts = count_ngrams(text or "")
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        _, inverse, ties = np.unique(-counts, return_inverse=True, return_counts=True)
        last = np.cumsum(ties)
        place = (last - (ties + 1) / 2)[inverse]
        # N-grams that tie with the last one that fits take part together.
        top = counts >= np.partition(counts, -TEXT_PROFILE)[-TEXT_PROFILE] if len(counts) > TEXT_PROFILE else slice(None)
        grams, place = grams[top], place[top]
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        known = self.grams[at] == grams
        ranks = self.ranks[at]
        out_of_place = np.where(known[:, None] & (ranks < PROFILE), np.minimum(np.abs(ranks - place[:, None]), PROFILE), PROFILE)
        distance = out_of_place.mean(axis=0)
        best = int(distance.argmin())
        return self.languages[best], float(1 - distance[best] / PROFILE)


def detector(profiles: LanguageProfiles):
    """A column function: text -> struct of ``lang`` and ``score``."""

    @pandas_udf("lang string, score double")
    def detect(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([profiles.classify(t) for t in texts], columns=["lang", "score"])

    return detect


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts per language, summed over the texts of each batch."""
    for batch in batches:
        found: dict[str, tuple[list, list]] = {}
        for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist(), strict=True):
            grams, counts = count_ngrams(text.as_py() or "")
            for parts, new in zip(found.setdefault(lang, ([], [])), (grams, counts), strict=True):
                parts.append(new)
        for lang, (grams, counts) in found.items():
            grams, counts = _merged(grams, counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], names=["lang", "gram", "n"])


def learn(labelled: DataFrame, sample_rows: int = 4000) -> LanguageProfiles:
    """Profiles from ``labelled`` (``doc_id, text, lang``; rows with a null id or language are skipped).

    About ``sample_rows`` texts of each language are read, chosen by a hash of their ids; equal ones count
    once. Spark's driver gets the profiles only.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageProfiles()
    share = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, sample_rows / n))])
    chosen = F.xxhash64("doc_id").bitwiseAND(F.lit(2**31 - 1)) < share[F.col("lang")] * 2**31
    texts = known.where(chosen).groupBy("lang", F.xxhash64("text").alias("key")).agg(F.first("text").alias("text"))
    counted = texts.select("text", "lang").mapInArrow(_counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counted.withColumn("rank", rank).where(F.col("rank") <= PROFILE).select("lang", "gram", "rank").toPandas()
    return LanguageProfiles.of({lang: rows.sort_values("rank")["gram"].to_numpy() for lang, rows in top.groupby("lang")})


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of learning: a third of all ids, by their checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
