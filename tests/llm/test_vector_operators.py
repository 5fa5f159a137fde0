"""Vector operators against brute force on made-up vectors, odd ones included."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sightline.llm.vector_duplicates import needed_collisions, vector_duplicates
from sightline.llm.vector_search import _SubstringIndex, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, block int, component string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    rows = rng.standard_normal((300, 32))
    rows[100:140] = rows[3] + 0.15 * rng.standard_normal((40, 32))
    rows[140:145] = rows[7]
    return rows.astype(np.float32)


def _table(spark, vectors):
    odd = [None, [0.0] * 32, [float("nan")] * 32, [1.0, None] * 16, [float("inf")] * 32, [1.0, 2.0]]
    rows = [(i, v, 0, "c") for i, v in enumerate([*vectors.tolist(), *odd])]
    return spark.createDataFrame(rows, SCHEMA)


def test_links_and_groups_match_brute_force(spark, vectors):
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    group = np.arange(len(units))
    for _ in range(len(units)):
        group = np.where(near, group, len(units)).min(1)
    found = {r.vec_id: r for r in vector_duplicates(_table(spark, vectors)).collect()}
    assert [found[i].n_links for i in range(300)] == (near.sum(1) - 1).tolist()
    assert [found[i].component_id for i in range(300)] == group.tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(300, 306))
    assert vector_duplicates(_table(spark, vectors).limit(0)).count() == 0
    assert needed_collisions(2) < needed_collisions(3) <= 24


def test_search_finds_the_nearest(spark, vectors):
    found = nearest_vectors(_table(spark, vectors), F.col("vec_id") % 10 == 0).collect()
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 300, 10):
        scores = units @ units[query]
        scores[query] = -2
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [rank for rank, _, _ in own] == [1, 2, 3, 4, 5]
        assert all(abs(scores[i] - score) < 1e-12 for _, i, score in own)
        hits += len({i for _, i, _ in own} & set(np.argsort(-scores, kind="stable")[:5].tolist()))
    assert hits >= 0.9 * 150
    few = nearest_vectors(_table(spark, vectors[:3]), F.lit(True)).collect()
    assert sorted((r.query_id, r.rank) for r in few) == [(q, r) for q in range(3) for r in (1, 2)]
    assert nearest_vectors(_table(spark, vectors).limit(0), F.lit(True)).count() == 0


def test_vectors_of_every_size_are_compared_with_their_own(spark, vectors):
    short = vectors[:20, :16]
    rows = [*enumerate(vectors.tolist()), *((300 + i, v) for i, v in enumerate([*short.tolist(), *short.tolist()]))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    links = {r.vec_id: r for r in vector_duplicates(table).collect()}
    assert all(links[300 + i].n_links == 1 and links[320 + i].component_id == 300 + i for i in range(20))
    first = {r.query_id: r for r in nearest_vectors(table, F.col("vec_id") >= 320).where("rank = 1").collect()}
    assert {q: r.vec_id for q, r in first.items()} == {320 + i: 300 + i for i in range(20)}


def test_the_index_finds_every_code_in_the_radius_and_visits_few_rows_for_a_small_one():
    codes = np.random.default_rng(4).integers(0, 1 << 16, (5000, 4)).astype(np.uint16)
    codes[40:60, 1:] = codes[3, 1:]
    index = _SubstringIndex(codes)
    for radius in (0, 3, 9, 20, 64):
        apart = np.bitwise_count(codes ^ codes[3]).sum(1)
        assert index.within(codes[3], radius).tolist() == np.flatnonzero(apart <= radius).tolist()
    assert len(set(index.probe(codes[3], 3).tolist())) < 30


def test_equal_scores_go_by_smaller_id_and_repeated_rows_answer_each(spark, vectors):
    rows = [(i, vectors[0].tolist()) for i in (9, 4, 7, 1, 1)] + [(2, vectors[1].tolist())]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 9).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 1, 4, 7, 2]
