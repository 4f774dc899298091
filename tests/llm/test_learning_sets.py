"""Hard negatives, language of texts and filter interactions, compared with plain versions on small made-up rows."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketflow.llm import filter_audit, hard_negatives, language_id

VECTORS = "vec_id long, embedding array<double>, label int, score string, block string"


def expected_negatives(rows, anchors, positives, negatives, low, high):
    found = set()
    ids, label, x = (np.array(c) for c in zip(*[(r[0], r[2], r[1]) for r in rows], strict=True))
    for a in anchors:
        at = int(np.flatnonzero(ids == a)[0])
        scores = x @ x[at]
        order = [i for i in np.lexsort((ids, -scores)) if i != at]
        for p in [i for i in order if label[i] == label[at]][:positives]:
            fits = [i for i in order if label[i] != label[at] and low * scores[p] <= 100 * scores[i] <= high * scores[p]]
            found |= {(int(a), int(ids[p]), rank, int(ids[n]), scores[p], scores[n]) for rank, n in enumerate(fits[:negatives], 1)}
    return found


@pytest.mark.parametrize("size", [1, 6, 40])
def test_hard_negatives_match_scoring_all_rows(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "LEAST", 50)
    # Small whole numbers give many equal scores and repeated vectors.
    x = np.random.default_rng(size).integers(-2, 6, (200, size)).astype(float)
    x[5] = 0
    rows = [(i, v.tolist(), i % 3, "s", "b") for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [None] * size, 1), (902, [float("nan")] * size, 1), (903, [float("inf")] * size, 1),
           (904, [9.0] * size, None), (None, [9.0] * size, 1), (905, [9.0] * (size + 1), 1)]
    table = spark.createDataFrame(rows + [(*r, None, None) for r in odd] + rows[:20], VECTORS)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, 4, 3, 50, 95)
    got = [tuple(r) for r in found.collect()]
    expected = expected_negatives(rows, range(0, 200, 10), 4, 3, 50, 95)
    assert expected and len(got) == len(expected) and set(got) == expected


def test_hard_negatives_of_an_empty_table_or_without_anchors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 1, "", ""), (2, [1.0, 2.0], 2, "", "")], VECTORS)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") == 1).count() == 0
    assert hard_negatives.mine_hard_negatives(table, F.lit(False)).count() == 0


def plain_ngrams(text):
    padded = " " + " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split()) + " "
    found = Counter()
    for n in language_id.SIZES:
        for i in range(len(padded) - n + 1):
            gram = padded[i : i + n]
            if gram.strip() and " " not in gram[1:-1]:
                found[gram] += 1
    return found


@pytest.mark.parametrize("piece", [1, 3, 4, 1000])
def test_ngrams_of_pieces_add_up_to_those_of_the_whole_text(monkeypatch, piece):
    monkeypatch.setattr(language_id, "PIECE", piece)
    for text in ("", "12 !", "a", "--Öl, ßtraße  7x", "the cat and the hat " * 9):
        assert sorted(language_id.count_ngrams(text)[1].tolist()) == sorted(plain_ngrams(text).values())


def test_languages_of_texts_that_were_not_learned_from(spark):
    # Invented words from the syllables of two made-up languages.
    random = np.random.default_rng(4)
    syllables = {"aa": ["ka", "to", "mi", "ren", "sul"], "bb": ["sch", "oe", "tra", "vik", "lün"]}
    rows = []
    for i in range(400):
        lang = "aa" if i % 2 else "bb"
        words = ["".join(random.choice(syllables[lang], 3)) for _ in range(30)]
        rows.append((i, " ".join(words), lang, "en"))
    docs = spark.createDataFrame(rows + [(None, "x", "aa", ""), (401, "zzz", None, ""), (402, None, "aa", "")], "doc_id long, text string, lang string, found string")
    held_out = language_id.held_out(F.col("doc_id"))
    profiles = language_id.learn(docs.where(~held_out))
    assert profiles.languages == ("aa", "bb")
    found = docs.where(held_out & F.col("lang").isNotNull()).select("lang", language_id.detector(profiles)("text").alias("got")).collect()
    assert len(found) > 80 and all(r.got.lang == r.lang and 0 < r.got.score <= 1 for r in found if r.got.lang != "und")
    assert profiles.classify(None) == profiles.classify("") == profiles.classify("12 ½ !") == ("und", 0.0)
    assert language_id.learn(docs.limit(0)).classify("kato") == ("und", 0.0)


def test_filter_figures_match_applying_the_filters_one_by_one(spark):
    texts = ["a b c", "a a a a", "a a a a", "", None, "A B", "cost $5", "a b c", "x y z", "A$ A$ A$"] * 3
    rows = [(i, t, ["s", None, "", "t"][i % 4], i % 2, "made up") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, good int, words string")
    figures = filter_audit.text_figures(docs).join(docs.select("doc_id", "good"), "doc_id")
    fails = {"S": F.col("words") < 3, "R": 100 * F.col("distinct_words") < 65 * F.col("words"), "D": F.col("has_signs"), "C": F.col("copy")}
    got = filter_audit.audit_filters(figures, fails, F.col("source"), {"good": F.col("good") == 1})
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "shapley"]
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got.collect()}

    failed, seen = {}, set()
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        failed[i] = set("S" * (len(words) < 3) + "R" * (100 * len(set(words)) < 65 * len(words)) + "D" * ("$" in (text or "")) + "C" * ((text or "") in seen))
        seen.add(text or "")
    expected, shapley = {}, Counter()
    for part in {"s", "", "t"}:
        for order in map("".join, permutations(fails)):
            left = [r for r in rows if (r[2] or "") == part]
            everyone = left
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in failed[r[0]]]
                late = sum(name in failed[r[0]] for r in everyone) - len(gone)
                left = [r for r in left if name not in failed[r[0]]]
                shapley[part, name] += len(gone)
                expected[part, order, step] = (len(left), len(gone), late, sum(failed[r[0]] == {name} for r in everyone), sum(r[3] for r in gone))
    assert got == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
    assert filter_audit.audit_filters(figures.limit(0), fails, F.col("source"), {}).count() == 0


def test_rows_without_an_id_or_with_a_shared_one_are_no_copies(spark):
    rows = [(None, "same"), (3, "same"), (3, "same"), (4, "same"), (5, "other")]
    found = filter_audit.text_figures(spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("s")))
    assert sorted(((r.doc_id or 0), r.copy) for r in found.collect()) == [(0, False), (3, False), (3, False), (4, True), (5, False)]
