"""Ambiguous dates read in context; all permits are made up for the test."""

import datetime as dt
import os

from pyspark.sql import functions as F

from scour.jobs import resolve
from tests.conftest import DATA_DIR

COLUMNS = ["filed_date", "approved_date"]
SCHEMA = "record_id long, filed_date string, approved_date string, note string"


def choose(table, hidden=()):
    names = F.array(*map(F.lit, hidden)) if hidden else F.array().cast("array<string>")
    return resolve.choose_dates(table, COLUMNS, names)


def test_dates_follow_the_other_step(spark):
    # Approval comes two days after filing, and months mostly come first.
    rows = [(i, f"2021-05-{i:02}", f"05/{i + 2:02}/2021", None) for i in range(11, 27)]
    rows += [(100, "2021-04-01", "04/03/2021", "fits"), (101, "2021-03-02", "04/03/2021", "day first"), (101, "2021-03-02", "04/03/2021", "repeated")]
    rows += [(102, None, "04/03/2021", "nothing to compare"), (None, "2021-03-02", "04/03/2021", "no record"), (103, "soon", "", "unreadable")]
    table = spark.createDataFrame(rows, SCHEMA)
    april, march = dt.date(2021, 4, 3), dt.date(2021, 3, 4)
    chosen = choose(table)
    assert sorted(tuple(r) for r in chosen.collect()) == [
        (100, "approved_date", "04/03/2021", april, april),
        (101, "approved_date", "04/03/2021", april, march),
        (102, "approved_date", "04/03/2021", april, april),
    ]
    dated = resolve.read_as_chosen(table, COLUMNS, chosen)
    assert dated.columns == table.columns and dated.count() == table.count()
    found = {r["note"]: r["approved_date"] for r in dated.where("note is not null").collect()}
    assert found == {
        "fits": april, "day first": march, "repeated": march, "nothing to compare": april, "no record": april, "unreadable": None,
    }
    unseen = {r["record_id"]: r["chosen_date"] for r in choose(table, ["filed_date"]).collect()}
    assert unseen == {100: april, 101: april, 102: april}


def test_no_rows(spark):
    assert choose(spark.createDataFrame([], SCHEMA)).count() == 0


def test_held_out_dates_are_close_to_the_creation_date(spark):
    rows = resolve.resolve_ambiguous_dates(spark, os.path.join(DATA_DIR, "sf0.01")).where("check_date is not null").collect()
    assert rows and all(r["held_out"] for r in rows)
    right = sum(0 <= (r["check_date"] - r["chosen_date"]).days <= 3 for r in rows)
    assert right >= 0.93 * len(rows)


def test_texts_are_not_read_for_a_filter_too(spark):
    table = spark.range(3).selectExpr("id record_id", "string(id) filed_date", "string(id) approved_date")
    plan = resolve.dated_texts(table, COLUMNS)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.split("\n") if "Filter" in line and "transform" in line]
