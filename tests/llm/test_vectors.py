"""Near-duplicate embeddings against a comparison of all pairs, on vectors made up for the test."""

import numpy as np
import pandas as pd
import pytest

from scour.llm import vectors


def test_links_match_a_comparison_of_all_pairs(spark):
    draw = np.random.default_rng(3)
    rows = []
    for _ in range(200):
        base = draw.normal(size=32)
        rows += [(base + draw.normal(size=32) * 0.15).tolist() for _ in range(5)]
    rows += [rows[0], rows[0], (np.array(rows[1]) * 1e30).tolist()]
    table = [(i, v, i % 10 // 5) for i, v in enumerate(rows)]
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, []]
    table += [(5000 + i, v, 0) for i, v in enumerate(odd)] + [(6000, rows[0], None)]
    given = spark.createDataFrame(table, "vec_id long, embedding array<float>, label int")
    result = vectors.find_near_vectors(given).cache()
    found = {r.vec_id: r for r in result.collect()}
    assert len(found) == len(table)
    unit = np.array(rows, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([i % 10 // 5 for i in range(len(rows))])
    linked = (unit @ unit.T >= vectors.COSINE) & (labels[:, None] == labels)
    recall = sum(found[i].n_links for i in range(len(rows))) / (linked.sum() - len(rows))
    assert 0.98 <= recall <= 1 and vectors.audit(given, result) >= 0.98
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in [*range(5000, 5005), 6000])
    assert vectors.find_near_vectors(given.where("false")).isEmpty()


def test_chains_stay_whole_whatever_the_order_of_their_ids(spark):
    # Twenty degrees from one vector to the next: only direct neighbours are in range.
    chains = [[1, 5, 6, 2], [17, 11, 19, 12, 18, 10, 16], [23, 21, 24, 20, 22]]
    rows = []
    for label, chain in enumerate(chains):
        rows += [(v, [float(np.cos(i * np.pi / 9)), float(np.sin(i * np.pi / 9))], label) for i, v in enumerate(chain)]
    given = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.find_near_vectors(given).collect()}
    for chain in chains:
        for i, v in enumerate(chain):
            assert found[v] == (1 if i in (0, len(chain) - 1) else 2, min(chain), v == min(chain))


@pytest.mark.parametrize("count", [600, 5000])
def test_vectors_of_one_direction_are_all_linked(spark, monkeypatch, count):
    monkeypatch.setattr(vectors, "SHARD", 500)
    rows = [(i, [float(i), 0.0], 0) for i in range(1, count + 1)] + [(count + i, [float(i), float(i * i)], 0) for i in range(50, 60)]
    found = vectors.find_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {(r.n_links, r.component_id) for r in found if r.vec_id <= count} == {(count - 1, 1)}
    assert {(r.n_links, r.component_id) for r in found if r.vec_id > count} == {(9, count + 50)}


def test_pairs_at_the_limit_survive_several_levels_of_cuts(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD", 500)
    draw = np.random.default_rng(5)
    one = draw.normal(size=(4000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    away = draw.normal(size=one.shape)
    away -= (away * one).sum(axis=1, keepdims=True) * one
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    cosine = draw.uniform(0.931, 0.95, size=(4000, 1))
    other = cosine * one + np.sqrt(1 - cosine**2) * away
    rows = pd.DataFrame({"vec_id": range(8000), "embedding": [*one.tolist(), *other.tolist()], "label": 0})
    given = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    result = vectors.find_near_vectors(given).cache()
    assert result.where("n_links = 1").count() >= 7996
    assert vectors.audit(given, result, sample=200) >= 0.99
