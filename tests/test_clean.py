import datetime as dt
import json

import pytest

from scour import RuleSet, clean_table
from scour.operators.columns import MissingColumnsError
from scour.rules import RuleError

# Made-up harbour log: a repeated row, an unreadable arrival, a row without a berth, and gaps to fill.
BOATS = [
    ("Heron", "A1", "14-05-2019", 12, "sail", None, "x"),
    ("Heron", "A1", "14-05-2019", 12, "sail", None, "x"),
    ("Teal", "A2", "2019/05/16", None, None, "Quay", "x"),
    ("Smew", "B1", "next week", 31, "motor", "Quay", "y"),
    ("Grebe", None, "2019-05-17", 90, "motor", None, "y"),
    ("Scaup", "B2", None, 8, "motor", "Pier", "z"),
]
BOAT_SCHEMA = "`Boat (name)` string, BERTH string, Arrived string, `Length` int, Rig string, Mooring string, `Log#` string"
BOAT_RULES = {
    "cols_to_drop": ["Log#"],
    "date_cols": ["Arrived"],
    "null_handling_config": {
        "drop_rows_if_null": ["BERTH"],
        "impute_with_category": {"Mooring": "Buoy"},
        "impute_with_median": ["Length"],
        "impute_with_mode": ["Rig"],
    },
}


def rules(**changes):
    return RuleSet.from_config(BOAT_RULES | changes)


@pytest.fixture()
def boats(spark):
    return spark.createDataFrame(BOATS, BOAT_SCHEMA)


def test_cleaned_rows(boats):
    result = clean_table(boats, rules(), exact_median=True)
    assert result.table.columns == ["arrived", "berth", "boat_name", "length", "mooring", "rig"]
    assert {tuple(r) for r in result.table.collect()} == {
        (dt.date(2019, 5, 14), "A1", "Heron", 12, "Buoy", "sail"),
        (dt.date(2019, 5, 16), "A2", "Teal", 12, "Quay", "motor"),
        (None, "B1", "Smew", 31, "Quay", "motor"),
        (None, "B2", "Scaup", 8, "Pier", "motor"),
    }
    rejected = result.quarantine.select("boat_name", "rejected_reason").collect()
    assert rejected == [("Grebe", "berth")]
    result.release()


def test_audit_says_what_changed(boats):
    result = clean_table(boats, rules(), exact_median=True)
    audit = result.audit
    assert audit.balanced
    assert (audit.initial_rows, audit.unique_rows_kept, audit.final_rows) == (6, 5, 4)
    assert (audit.initial_columns, audit.final_columns) == (7, 6)
    assert audit.date_details == {"arrived": (3, 1)}
    assert {i.column: (i.method, str(i.value), i.nulls_found) for i in audit.imputations} == {
        "mooring": ("category", "Buoy", 1),
        "length": ("median", "12", 1),
        "rig": ("mode", "motor", 1),
    }
    values = {(section, item, metric): value for section, item, metric, value in audit.summary_rows()}
    assert values[("null_handling", "length", "imputation_value")] == "12"
    assert len(json.loads(audit.to_json())) == 5
    result.release()


def test_every_missing_column_is_named(boats):
    with pytest.raises(MissingColumnsError) as error:
        clean_table(boats.drop("Rig"), rules(cols_to_drop=["Flag", "Log#"]))
    assert error.value.missing == ["Flag", "Rig"]


def test_rules_may_name_standardized_columns(boats):
    result = clean_table(boats, rules(cols_to_drop=["boat_name", "log"]))
    assert "boat_name" not in result.table.columns and result.table.count() == 4
    result.release()


def test_unknown_fill_is_rejected():
    with pytest.raises(RuleError, match="impute_with_zero"):
        rules(null_handling_config={"impute_with_zero": ["Length"]})


def test_table_without_rows(boats):
    result = clean_table(boats.limit(0), rules())
    assert result.table.count() == 0
    assert (result.audit.retention_rate, result.audit.duplicates_removed) == (0.0, 0)
    result.release()


def test_rows_that_become_equal_stay(boats):
    only_rig = {"cols_to_drop": [c for c in boats.columns if c != "Rig"], "date_cols": [], "null_handling_config": {}}
    result = clean_table(boats, RuleSet.from_config(only_rig))
    assert sorted(str(r["rig"]) for r in result.table.collect()) == ["None", "motor", "motor", "motor", "sail"]
    result.release()


def test_shipped_rules_on_odd_permits(spark, odd_dir):
    from scour.jobs import permits as jobs

    result = jobs.cleaned(spark, odd_dir)
    a = result.audit
    assert a.balanced
    assert result.table.count() == a.final_rows
    nulls = result.table.where("record_id is null").count()
    assert nulls == 0
    total_q = result.quarantine.count()
    assert total_q == a.total_rows_dropped_by_null
    assert total_q + a.final_rows == a.unique_rows_kept
    result.release()


def test_minimal_rules_first_fill_wins(spark, sf001):
    from scour.jobs import permits as jobs

    result = jobs.cleaned(spark, sf001, "minimal")
    methods = {i.column: i.method for i in result.audit.imputations}
    assert methods.get("estimated_cost") == "median"
    assert methods.get("street_suffix") == "category"
    assert result.table.where("estimated_cost is null or street_suffix is null").count() == 0
    result.release()
