"""Nearest neighbours against a comparison with all vectors, on vectors made up for the test."""

import numpy as np

from scour.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, label int"


def rows_of(spark, vectors, first=0):
    return spark.createDataFrame([(first + i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA)


def test_most_true_neighbours_are_found_across_shards(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD", 1000)
    monkeypatch.setattr(nearest, "BLOCK", 20)
    vectors = np.random.default_rng(6).normal(size=(3000, 48)).astype(np.float32)
    given = rows_of(spark, vectors)
    found = nearest.find_nearest(given, given.where("vec_id % 50 = 0")).cache()
    asked = {}
    for r in found.collect():
        asked.setdefault(r.query_id, []).append((r.rank, r.score, r.vec_id))
    exact, recalled = vectors.astype(float), 0
    assert sorted(asked) == list(range(0, 3000, 50))
    for query, ranked in asked.items():
        away = np.sqrt(np.square(exact - exact[query]).sum(axis=1))
        away[query] = np.inf
        assert [rank for rank, _, _ in sorted(ranked)] == list(range(1, 11))
        assert [(s, v) for _, s, v in sorted(ranked)] == sorted((s, v) for _, s, v in ranked)
        assert all(np.isclose(score, away[v], rtol=1e-12) for _, score, v in ranked)
        recalled += len({v for _, _, v in ranked} & set(np.argsort(away)[:10]))
    assert recalled / 600 >= 0.95
    few = given.where("vec_id in (0, 50, 100)")
    assert nearest.recall(given, found, few) >= 0.9


def test_copies_ties_and_few_vectors(spark):
    line = [(i, [float(i), 1.0], 0) for i in range(1, 5)]
    copies = [(i, [0.0, 3.0, 4.0], 0) for i in range(100, 140)]
    odd = [(200, None, 0), (201, [0.0, 0.0], 0), (202, [None, 1.0], 0), (203, [float("nan"), 1.0], 0), (204, [], 0), (None, [1.0, 1.0], 0)]
    given = spark.createDataFrame(line + copies + odd + [line[0]], SCHEMA)
    found = {}
    for r in nearest.find_nearest(given, given).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found[2] == [(1, 1.0), (3, 1.0), (4, 2.0)] and found[1] == [(2, 1.0), (3, 2.0), (4, 3.0)]
    assert found[105] == [(i, 0.0) for i in (*range(100, 105), *range(106, 111))]
    assert set(found) == {1, 2, 3, 4, *range(100, 140)}
    assert nearest.find_nearest(given.where("false"), given).isEmpty()
    assert nearest.find_nearest(given, given.where("false")).isEmpty()


def test_very_large_and_small_numbers(spark):
    vectors = np.random.default_rng(7).normal(size=(200, 8)).astype(np.float32) * 1e30
    given = rows_of(spark, np.vstack([vectors, vectors[:5] * 1e-60 + 1e-30]))
    found = nearest.find_nearest(given, given.where("vec_id < 20"))
    assert found.count() == 200 and nearest.recall(given, found, given.where("vec_id < 20")) >= 0.95
