"""Approximate jobs checked against exact answers within their stated error bounds."""

import math
import os
from collections import Counter, defaultdict

import pytest

from scour.jobs import feed, permits as jobs
from tests.conftest import DATA_DIR
from tests.oracle_util import duck


def _rank_ok(values, got, q, tol=0.01):
    """``got`` is an observed value whose ascending rank is within tol*n of ceil(q*n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo = values.index(got) + 1
    hi = n - values[::-1].index(got)
    return got in values and (hi >= target - tol * n) and (lo <= target + tol * n)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_feed_delay_quantiles_within_rank_error(spark, scale):
    data_dir = os.path.join(DATA_DIR, scale)
    rows = duck(data_dir).sql(
        "SELECT source, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS d FROM status_updates "
        "QUALIFY row_number() OVER (PARTITION BY update_id) = 1"
    ).fetchall()
    by = defaultdict(list)
    for s, d in rows:
        by[s].append(d)
    for r in feed.feed_delay_quantiles(spark, data_dir).collect():
        vals = by[r["source"]]
        assert r["updates"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, r[col], q), (r["source"], col)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_distinct_within_five_percent(spark, scale):
    data_dir = os.path.join(DATA_DIR, scale)
    con = duck(data_dir)
    for r in jobs.approx_distinct_profile(spark, data_dir).collect():
        exact = con.sql(f"SELECT count(DISTINCT {r['column_name']}) FROM permits").fetchall()[0][0]
        assert abs(r["approx_distinct"] - exact) <= 0.05 * exact, (r["column_name"], r["approx_distinct"], exact)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_frequent_values_respect_thresholds(spark, scale):
    data_dir = os.path.join(DATA_DIR, scale)
    con = duck(data_dir)
    n = con.sql("SELECT count(*) FROM permits").fetchall()[0][0]
    got = {(r["column_name"], r["value"]): r["approx_occurrences"] for r in jobs.approx_top_values(spark, data_dir).collect()}
    for col in jobs.KEY_COLUMNS:
        counts = Counter({str(v): c for v, c in con.sql(f"SELECT {col}, count(*) FROM permits WHERE {col} IS NOT NULL GROUP BY 1").fetchall()})
        for value, c in counts.items():
            if c > 0.011 * n:
                assert (col, value) in got, (col, value)
            if c < 0.009 * n:
                assert (col, value) not in got, (col, value)
            if (col, value) in got:
                assert abs(got[(col, value)] - c) <= 0.001 * n


def test_cost_quartiles_within_rank_error(spark):
    data_dir = os.path.join(DATA_DIR, "sf0.001")
    latest = jobs.latest_versions(spark, data_dir, ["permit_type", "estimated_cost"]).where("estimated_cost is not null")
    by = defaultdict(list)
    for r in latest.collect():
        by[r["permit_type"]].append(r["estimated_cost"])
    for r in jobs.approx_cost_quantiles_by_type(spark, data_dir).collect():
        vals = by[r["permit_type"]]
        assert r["records"] == len(vals)
        got = [r["p25"], r["p50"], r["p75"], r["p95"]]
        assert got == sorted(got)
        for q, v in zip((0.25, 0.5, 0.75, 0.95), got):
            assert _rank_ok(vals, v, q)
