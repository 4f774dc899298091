"""Operators on vectors and pages: small made-up rows, compared with brute force and round trips."""

from __future__ import annotations

import hashlib

import numpy as np

from ticketflow.llm import vector_dedup, vector_search, warc

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def vectors():
    x = np.random.default_rng(2).standard_normal((300, 16)).astype("f4")
    x[100:140] = x[100] + 0.05 * x[100:140]
    x[7] = x[8] = x[9]
    rows = [(i, v.tolist(), i % 2 if i < 100 else 1, "x") for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    return rows + [(1000 + i, v, 1, None) for i, v in enumerate(odd)] + [(2000, x[0].tolist(), None, None)]


def test_near_duplicates_match_comparing_all_pairs(spark):
    rows = vectors()
    x = np.array([r[1] for r in rows[:300]], float)
    label = np.array([r[2] for r in rows[:300]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.93) & (label[:, None] == label)
    root = np.arange(300)
    for _ in range(300):
        root = np.where(linked, root, 300).min(axis=1)
    found = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    assert all(found[i].n_links == linked[i].sum() - 1 and found[i].component_id == root[i] and found[i].kept == (i == root[i]) for i in range(300))
    assert all(found[r[0]].n_links == 0 and found[r[0]].kept for r in rows[300:])
    assert vector_dedup.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_search_finds_most_of_the_true_nearest(spark):
    rows = vectors()
    table = spark.createDataFrame(rows, SCHEMA)
    found = {}
    for r in vector_search.nearest_vectors(table, table.where("vec_id % 20 = 0"), nearest=10).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    good = [r for r in rows if r[0] < 300 or r[0] == 2000]
    ids, x = np.array([r[0] for r in good]), np.array([r[1] for r in good], float)
    hits = 0
    for query, ranked in found.items():
        scores = x @ x[ids == query][0]
        true = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:10]
        hits += len({v for v, _ in ranked.values()} & set(ids[true].tolist()))
        order = [ranked[k] for k in sorted(ranked)]
        assert sorted(ranked) == list(range(1, 11)) and order == sorted(order, key=lambda r: (-r[1], r[0]))
    assert len(found) == 16 and hits >= 0.9 * 160
    assert vector_search.nearest_vectors(table.limit(0), table).count() == 0


def test_archives_round_trip_with_revisits(spark, tmp_path):
    page = "<p>" + "words " * 40
    rows = [(5, "http://a.example/x y", page, "e"), (3, None, page, "e"), (9, "http://a.example", "short", None), (4, "u", "short", None), (6, "u", None, None), (None, "u", page, None)]
    rows += [(100 + i, f"http://b.example/{i}", f"<html>{'é' * i} page {i}</html>" * 9, None) for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    warc.write_archives(pages, str(tmp_path / "archives"))
    found = {r.page_id: tuple(r)[1:] for r in warc.list_archives(spark, str(tmp_path / "archives")).collect()}
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        first = 3 if html == page and page_id != 3 else None
        assert found[page_id] == (len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if first else "response", first)
    warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.list_archives(spark, str(tmp_path / "none")).count() == 0
