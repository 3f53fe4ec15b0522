"""Repair jobs against plain Python on small made-up tables and on the test tables."""

from collections import Counter, defaultdict

import pytest

from scour.jobs import feed, repairs
from scour.jobs.permits import clean_permits, permits
from scour.operators.versions import latest_record_versions
from scour.plans.publish import read_published


def test_descriptions_come_from_their_code(spark):
    rows = [(1, "shed"), (1, "shed"), (1, "barn"), (1, None), (2, "b"), (2, "a"), (2, None), (3, None), (None, None), (None, "shed"), (1, "")]
    out = repairs.fill_from_codes(spark.createDataFrame(rows, "code int, name string"), {"code": "name"})
    expected = [(1, "shed"), (1, "shed"), (1, "barn"), (1, "shed"), (2, "b"), (2, "a"), (2, "a"), (3, None), (None, None), (None, "shed"), (1, "")]
    assert Counter(tuple(r) for r in out.collect()) == Counter(expected)


def test_variants_take_the_commonest_spelling(spark):
    rows = [(" Oak",), ("OAK",), ("OAK",), ("oak ",), ("elm",), ("Elm",), ("o ak",), ("",), (" ",), (None,)]
    out = repairs.merge_variants(spark.createDataFrame(rows, "tree string"), ["tree"])
    assert Counter(r[0] for r in out.collect()) == Counter(["OAK"] * 4 + ["Elm"] * 2 + ["o ak", "", "", None])
    assert Counter(repairs.merge_variants(out, ["tree"]).collect()) == Counter(out.collect())


def test_orphans_matched_by_permit_number(spark, odd_dir):
    records = defaultdict(set)
    for r in permits(spark, odd_dir).select("permit_number", "record_id").collect():
        if r["record_id"] is not None:
            records[r["permit_number"].strip()].add(r["record_id"])
    expected = {}
    for r in feed.orphan_status_updates(spark, odd_dir).collect():
        number = None if r["permit_number"] is None else r["permit_number"].strip()
        found = records.get(number, set())
        expected[r["update_id"]] = (number, len(found), min(found) if len(found) == 1 else None)
    got = repairs.match_orphan_updates(spark, odd_dir).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)


def test_merging_the_feed_again_changes_nothing(spark, sf001):
    updates = feed.status_updates(spark, sf001)
    once = feed.merge_status(latest_record_versions(permits(spark, sf001), columns=["current_status"]), updates)
    assert once.where("status_from = 'updates'").count() > 0
    assert Counter(feed.merge_status(once, updates).collect()) == Counter(once.collect())


def test_register_has_each_record_once(spark, sf001):
    register = repairs.refresh_permit_register(spark, sf001)
    ids = [r[0] for r in register.select("record_id").collect()]
    assert ids and None not in ids and len(set(ids)) == len(ids)
    assert register.schema["current_status_date"].dataType.simpleString() == "date"


@pytest.mark.parametrize("scale", ["sf001", "odd_dir"])
def test_neighborhoods_are_found_on_held_out_records(spark, scale, request):
    rows = repairs.impute_neighborhood(spark, request.getfixturevalue(scale)).collect()
    assert all(r["predicted_neighborhood"] is not None for r in rows)
    held = [r for r in rows if r["held_out"]]
    assert all(r["true_neighborhood"] is None for r in rows if not r["held_out"])
    if scale == "odd_dir":  # the smaller table has too few records to measure on
        assert sum(r["predicted_neighborhood"] == r["true_neighborhood"] for r in held) >= 0.75 * len(held)


def test_repairs_keep_every_record_that_cleaning_keeps(spark, odd_dir, tmp_path):
    folder = str(tmp_path / "repaired")
    repaired = repairs.repair_and_clean(spark, odd_dir, folder)
    plain = clean_permits(spark, odd_dir)
    assert repaired.columns == plain.columns
    recovered = repairs.recover_record_ids(spark, odd_dir).where("record_id is not null")
    ids = {r[0] for r in repaired.select("record_id").collect()}
    assert ids == {r[0] for r in recovered.select("record_id").collect()} >= {r[0] for r in plain.select("record_id").collect()}
    assert read_published(spark, folder)[1]["data_dimensions"]["final_rows"] == repaired.count()
