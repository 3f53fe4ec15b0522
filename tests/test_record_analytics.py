"""Jobs over one version per record, checked by brute force on a small made-up permit table."""

import datetime as dt
import math
import os
import tempfile
from collections import Counter
import pytest

from scour.jobs import feed, permits as jobs
from scour.jobs.sql import PERMIT_COLUMNS

STATUS_DATES = {"2023-01-05": dt.date(2023, 1, 5), "01/10/2023": dt.date(2023, 1, 10), "junk": None, None: None}


def _row(**kw):
    row = {c: None for c, _ in PERMIT_COLUMNS}
    row.update(kw)
    return tuple(row[c] for c, _ in PERMIT_COLUMNS)


# Made-up permit rows: record 1 has three versions, record 2 a repeated row, record 3 only unreadable dates.
ROWS = [
    _row(record_id=1, permit_number="P1", permit_type=1, block="10", lot="001", current_status="Filed ",
         current_status_date="2023-01-05", filed_date="2023-01-01", issued_date="2023-01-11",
         existing_units=1, proposed_units=3, supervisor_district=4, estimated_cost=100.0,
         neighborhoods_analysis_boundaries=" North"),
    _row(record_id=1, permit_number="P1", permit_type=1, block="10", lot="001", current_status="issued",
         current_status_date="01/10/2023", filed_date="2023-01-01", issued_date="2023-01-21",
         existing_units=1, proposed_units=2, supervisor_district=4, estimated_cost=200.0,
         neighborhoods_analysis_boundaries="North"),
    _row(record_id=1, permit_number="P1", permit_type=1, block="10", lot="001", current_status="filed",
         current_status_date="junk", filed_date="2023-01-01", issued_date=None),
    _row(record_id=2, permit_number=" P2", permit_type=2, block="10", lot="001", current_status="ISSUED",
         current_status_date="2023-01-05", filed_date="2023-01-01", issued_date="2022-12-01",
         existing_units=2, proposed_units=1, supervisor_district=None, revised_cost=50.0,
         neighborhoods_analysis_boundaries=""),
    _row(record_id=2, permit_number=" P2", permit_type=2, block="10", lot="001", current_status="ISSUED",
         current_status_date="2023-01-05", filed_date="2023-01-01", issued_date="2022-12-01",
         existing_units=2, proposed_units=1, supervisor_district=None, revised_cost=50.0,
         neighborhoods_analysis_boundaries=""),
    _row(record_id=3, permit_number="P1", permit_type=2, block="20", lot="002", current_status="Filed",
         current_status_date="junk", filed_date="02/03/2023", issued_date="02/13/2023", estimated_cost=30.0),
    _row(record_id=None, permit_number="P9", permit_type=1, block="30", lot="003", current_status="filed",
         current_status_date="2023-01-05", filed_date="2023-01-01"),
    _row(record_id=4, permit_number="P4", permit_type=1, block="20", lot="002", current_status="complete",
         current_status_date="2023-01-05", filed_date="03/02/2023", issued_date=None),
]

# Made-up feed rows for the merge: a newer event for record 1, an older one for 2, one for an unknown record.
UPDATES = [
    (1, 1, "P1", " Complete ", None, dt.datetime(2023, 2, 1, 10), dt.datetime(2023, 2, 1, 11), "portal", None),
    (2, 2, "P2", "cancelled", None, dt.datetime(2022, 12, 1, 10), dt.datetime(2022, 12, 1, 11), "portal", None),
    (3, 99, "P99", "issued", None, dt.datetime(2023, 2, 1, 10), dt.datetime(2023, 2, 1, 11), "portal", None),
    (2, 2, "P2", "cancelled", None, dt.datetime(2022, 12, 1, 10), dt.datetime(2022, 12, 1, 11), "portal", None),
]


@pytest.fixture(scope="module")
def made_up_dir(spark):
    base = tempfile.mkdtemp(prefix="scour-analytics-")
    schema = ", ".join(f"{c} {t}" for c, t in PERMIT_COLUMNS)
    spark.createDataFrame(ROWS, schema).write.parquet(os.path.join(base, "permits.parquet"))
    spark.createDataFrame(
        UPDATES,
        "update_id bigint, record_id bigint, permit_number string, status string, status_date string, "
        "event_time timestamp, received_at timestamp, source string, note string",
    ).write.parquet(os.path.join(base, "status_updates.parquet"))
    return base


def test_latest_versions_pick_latest_readable_date(spark, made_up_dir):
    got = {r["record_id"]: r["current_status"] for r in jobs.latest_versions(spark, made_up_dir).collect()}
    assert got == {1: "issued", 2: "ISSUED", 3: "Filed", 4: "complete"}


def test_status_distribution(spark, made_up_dir):
    got = {r["status"]: (r["records"], round(r["share"], 6)) for r in jobs.status_distribution(spark, made_up_dir).collect()}
    assert got == {"issued": (2, 0.5), "filed": (1, 0.25), "complete": (1, 0.25)}


def test_units_added_by_district(spark, made_up_dir):
    got = {r["supervisor_district"]: tuple(r)[1:] for r in jobs.units_added_by_district(spark, made_up_dir).collect()}
    assert got == {4: (1, 1, 1, 0), None: (1, -1, 0, 1)}


def test_cost_by_neighborhood(spark, made_up_dir):
    got = {r["neighborhood"]: tuple(r)[1:] for r in jobs.cost_by_neighborhood(spark, made_up_dir).collect()}
    # Unknown: record 2 (empty text), 3 and 4 (NULL); only record 3 has an estimated cost.
    assert got == {"North": (1, 1, 200.0, 0.0), "Unknown": (3, 1, 30.0, 50.0)}


def test_permits_by_month_type(spark, made_up_dir):
    got = sorted(tuple(r) for r in jobs.permits_by_month_type(spark, made_up_dir).collect())
    assert got == [(dt.date(2023, 1, 1), 1, 1), (dt.date(2023, 1, 1), 2, 1), (dt.date(2023, 2, 1), 2, 1), (dt.date(2023, 3, 1), 1, 1)]


def test_processing_days_by_type(spark, made_up_dir):
    got = {r["permit_type"]: tuple(r)[1:] for r in jobs.processing_days_by_type(spark, made_up_dir).collect()}
    # record 1: 20 days; record 3: 10 days (Feb 3 -> Feb 13); record 2 issued before filing: left out.
    assert got == {1: (1, 20, 20, 20.0), 2: (1, 10, 10, 10.0)}


def test_merge_status_newer_events_win(spark, made_up_dir):
    got = {r["record_id"]: tuple(r)[1:] for r in feed.merge_status_into_permits(spark, made_up_dir).collect()}
    assert got == {
        1: ("complete", dt.date(2023, 2, 1), "updates"),
        2: ("issued", dt.date(2023, 1, 5), "permits"),
        3: ("filed", None, "permits"),
        4: ("complete", dt.date(2023, 1, 5), "permits"),
    }


def test_project_groups_link_permits_and_same_day_parcels(spark, made_up_dir):
    got = {r["record_id"]: (r["group_id"], r["group_size"]) for r in jobs.permit_project_groups(spark, made_up_dir).collect()}
    # 1 and 3 share permit P1; 1 and 2 share parcel 10/001 filed the same day; 4 files alone on 20/002.
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}


def test_top_parcels_keep_ties(spark, made_up_dir):
    got = sorted(tuple(r) for r in jobs.top_parcels_by_permits(spark, made_up_dir, k=1).collect())
    # Both parcels with two permits share rank 1; the parcel with one permit is cut.
    assert got == [("10", "001", 2, 2, 1), ("20", "002", 2, 2, 1)]


def test_review_sample_sizes_on_real_permits(spark, sf001):
    distinct = jobs.dedupe_permits(spark, sf001).collect()
    per_type = Counter(r["permit_type"] for r in distinct)
    sample = jobs.review_sample_by_type(spark, sf001, k=50, seed=3).collect()
    got = Counter(r["permit_type"] for r in sample)
    assert got == {t: min(50, m) for t, m in per_type.items()}
    assert set(map(tuple, sample)) <= set(map(tuple, distinct))
    assert len(set(map(tuple, sample))) == len(sample)


def test_cost_outliers_match_brute_force(spark, sf001):
    base = jobs.latest_versions(spark, sf001, ["permit_type", "estimated_cost"]).where("estimated_cost is not null").collect()
    by = {}
    for r in base:
        by.setdefault(r["permit_type"], []).append((r["record_id"], r["estimated_cost"]))

    def at_half(vals):
        vals = sorted(vals)
        return vals[math.ceil(len(vals) / 2) - 1]

    want = set()
    for t, recs in by.items():
        med = at_half([c for _, c in recs])
        mad = at_half([abs(c - med) for _, c in recs])
        for rid, c in recs:
            if mad > 0 and abs(c - med) > 10 * mad:
                want.add((rid, t, c, med, mad))
    got = {tuple(r) for r in jobs.cost_outliers_by_type(spark, sf001).collect()}
    assert got == want
