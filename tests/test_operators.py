"""Operators without SQL counterparts, checked against brute force on small made-up tables."""

import math
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

import pytest

from scour.operators import components
from scour.operators.components import connected_components, star_edges
from scour.operators.sampling import sample_per_group
from scour.operators.sequence import number_within_groups, prior_running_max
from scour.operators.stats import exact_medians, exact_quantiles
from scour.operators.versions import latest_per_key, upsert_latest


def test_exact_quantiles_match_sorting_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.randint(0, 5000))) for _ in range(6000)]
    rows += [(f"g{i % 7}", float(rng.randint(-50, 50))) for i in range(700)]
    rows += [("hot", None), ("solo", 4.0), ("nan", float("nan")), ("nan", 1.0), (None, 7.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = [0.25, 0.5, 0.9, 0.99]
    got = {r["g"]: [r[f"q{i}"] for i in range(len(qs))] for r in exact_quantiles(df, "v", qs, groups=["g"], accuracy=200).collect()}
    by = defaultdict(list)
    for g, v in rows:
        if v is not None and not math.isnan(v):
            by[g].append(v)
    for g, vals in by.items():
        vals.sort()
        want = [vals[math.ceil(q * len(vals)) - 1] for q in qs]
        assert got[g] == want, g


def test_global_exact_median(spark):
    df = spark.createDataFrame([(10,), (20,), (30,), (40,)], "v int")
    r = exact_quantiles(df, "v", [0.5]).collect()[0]
    assert (r["n"], r["q0"]) == (4, 20)


def test_sequence_numbers_and_next_values_across_slices(spark):
    rng = random.Random(5)
    rows = [(1 if rng.random() < 0.5 else rng.randint(2, 40), rng.randint(0, 10_000), i) for i in range(3000)]
    rows += [(None, rng.randint(0, 10_000), 3000 + i) for i in range(20)]
    df = spark.createDataFrame(rows, "k long, t long, id long").repartition(7)
    out = number_within_groups(df, "k", ["t", "id"], "t").collect()
    by = defaultdict(list)
    for k, t, i in rows:
        by[k].append((t, i))
    want = {}
    for k, vals in by.items():
        vals.sort()
        for n, (t, i) in enumerate(vals):
            nxt = vals[n + 1][0] if n + 1 < len(vals) else None
            want[i] = (n + 1, nxt)
    assert {r["id"]: (r["seq"], r["next_t"]) for r in out} == want


def test_prior_running_max_is_strictly_earlier(spark):
    rng = random.Random(9)
    rows = [(rng.randint(0, 300), rng.randint(0, 10_000)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "o long, v long")
    got = {r["o"]: r["prior_max"] for r in prior_running_max(df, "o", "v").collect()}
    for o in set(o for o, _ in rows):
        earlier = [v for oo, v in rows if oo < o]
        assert got[o] == (max(earlier) if earlier else None)


@pytest.mark.parametrize("edges_at_once", [500_000, 40])
def test_connected_components_match_union_find(spark, monkeypatch, edges_at_once):
    monkeypatch.setattr(components, "EDGES", edges_at_once)
    rng = random.Random(11)
    members = [(n, f"k{rng.randint(0, 120)}") for n in range(400)] + [(n, f"j{rng.randint(0, 300)}") for n in range(400)]
    members += [(n, "hot") for n in range(400, 460)]
    mdf = spark.createDataFrame(members, "node long, key string")
    nodes = spark.createDataFrame([(n,) for n in range(470)], "node long")
    comp = {r["node"]: r["component"] for r in connected_components(nodes, star_edges(mdf, "node", "key")).collect()}
    parent = list(range(470))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for n, k in members:
        by_key[k].append(n)
    for ns in by_key.values():
        for n in ns[1:]:
            a, b = find(ns[0]), find(n)
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for n in range(470):
        groups[find(n)].append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    assert comp == want


def test_sample_per_group_sizes_and_membership(spark):
    rows = [("big", i) for i in range(5000)] + [("small", i) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, v long")
    out = sample_per_group(df, "g", 50, seed=1).collect()
    counts = defaultdict(int)
    for r in out:
        counts[r["g"]] += 1
        assert (r["g"], r["v"]) in set(rows)
    assert counts == {"big": 50, "small": 7}
    assert len({(r["g"], r["v"]) for r in out}) == 57
    other = {(r["g"], r["v"]) for r in sample_per_group(df, "g", 50, seed=2).collect()}
    assert other != {(r["g"], r["v"]) for r in out}


def test_latest_per_key_nulls_rank_lowest(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, 5, "b"), (2, None, "c"), (None, 9, "z")], "k int, t int, v string")
    got = {r["k"]: r["v"] for r in latest_per_key(df, "k", [F.col("t")]).collect()}
    assert got == {1: "b", 2: "c"}


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep")], "k int, v string")
    incoming = spark.createDataFrame([(1, "new1", 1), (1, "new2", 2), (3, "ins", 1)], "k int, v string, seq int")
    once = upsert_latest(target, incoming, "k", ["seq"])
    twice = upsert_latest(once, incoming, "k", ["seq"])
    assert sorted(map(tuple, once.collect())) == [(1, "new2"), (2, "keep"), (3, "ins")]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


@pytest.mark.parametrize("accuracy", [5, 10000])
def test_medians_of_all_columns_match_sorting(spark, accuracy):
    rng = random.Random(3)
    columns = {
        "whole": [rng.randrange(10**17, 10**18) for _ in range(2001)],
        "few.values": [rng.choice([1, 1, 1, 2, 7]) for _ in range(2001)],
        "skewed": [rng.choice([float("nan"), float("inf"), -0.5, None, rng.paretovariate(0.3)]) for _ in range(2001)],
        "exact": [Decimal(rng.randrange(10**6)) / 100 for _ in range(2001)],
        "one": [None] * 2000 + [5],
        "none": [None] * 2001,
    }
    schema = "whole long, `few.values` int, skewed double, exact decimal(30,2), one short, none float"
    table = spark.createDataFrame(list(zip(*columns.values())), schema)
    expected = {}
    for name, values in columns.items():
        known = sorted(v for v in values if v is not None and v == v)
        expected[name] = known[(len(known) + 1) // 2 - 1] if known else None
    assert exact_medians(table, list(columns), accuracy) == expected
    assert exact_medians(table.where("false"), list(columns)) == dict.fromkeys(columns)
    assert exact_medians(table, []) == {}
