import os
import tempfile

import pytest

from scour.jobs import permits as jobs
from scour.rules import RuleError, RuleSet


@pytest.fixture()
def fake_dir(spark):
    """A made-up permit table and rules table with odd entries, written to a fresh folder."""
    base = tempfile.mkdtemp(prefix="scour-rules-")
    spark.createDataFrame(
        [("P1", 1, "a", 10.0, 5, 123)], "permit_number string, permit_type int, street_name string, estimated_cost double, zipcode int, record_id bigint"
    ).write.parquet(os.path.join(base, "permits.parquet"))
    rules = [
        (1, "ok", 1, "require", "record_id", None),
        (2, "ok", 2, "fill_constant", "street_name", "Unknown"),
        (3, "ok", 3, "fill_constant", "zipcode", "+94105"),
        (4, "ok", 4, "fill_constant", "estimated_cost", "1e3"),
        (5, "bad", 1, "parse_date", "no_such_column", None),
        (6, "bad", 2, "fill_constant", "estimated_cost", "Unknown"),
        (7, "bad", 3, "fill_median", "street_name", None),
        (8, "bad", 4, "merge_columns", "permit_number", None),
        (9, "bad", 5, "fill_constant", "zipcode", "99999999999"),
        (10, "bad", 6, "fill_constant", "street_name", None),
        (11, "bad", 7, "fill_constant", "ghost", "x"),
        (12, "bad", 8, "fill_constant", "record_id", "12 units"),
    ]
    spark.createDataFrame(
        rules, "rule_id int, rule_set string, position int, action string, column_name string, fill_value string"
    ).write.parquet(os.path.join(base, "cleaning_rules.parquet"))
    return base


def test_validate_rules_lists_every_problem(spark, fake_dir):
    got = sorted((r["rule_set"], r["rule_id"], r["column_name"], r["problem"]) for r in jobs.validate_rules(spark, fake_dir).collect())
    assert got == [
        ("bad", 5, "no_such_column", "missing_column"),
        ("bad", 6, "estimated_cost", "bad_fill_value"),
        ("bad", 7, "street_name", "median_not_numeric"),
        ("bad", 8, "permit_number", "unknown_action"),
        ("bad", 9, "zipcode", "bad_fill_value"),
        ("bad", 10, "street_name", "missing_fill_value"),
        ("bad", 11, "ghost", "missing_column"),
        ("bad", 12, "record_id", "bad_fill_value"),
    ]


def test_require_columns_per_rule_set(spark, fake_dir):
    got = sorted(tuple(r) for r in jobs.require_columns(spark, fake_dir).collect())
    assert got == [("bad", "ghost"), ("bad", "no_such_column")]


def test_cleaning_with_broken_rules_fails_naming_all_missing(spark, fake_dir):
    with pytest.raises(ValueError) as err:
        jobs.cleaned(spark, fake_dir, "bad")
    assert "no_such_column" in str(err.value) and "ghost" in str(err.value) and "merge_columns" in str(err.value)


def test_unknown_rule_set_is_an_error(spark, fake_dir):
    with pytest.raises(RuleError):
        jobs.rule_set(spark, fake_dir, "nope")


def test_yaml_rule_file(tmp_path):
    # A made-up job configuration file.
    path = tmp_path / "config.yml"
    path.write_text(
        "data_path: in.csv\nprocessed_data_path: out.csv\ncleaning_config:\n  cols_to_drop: [a]\n  date_cols: [d]\n"
        "  null_handling_config:\n    drop_rows_if_null: [id]\n    impute_with_category: {c: Unknown}\n",
        encoding="utf-8",
    )
    rules = RuleSet.from_yaml(str(path))
    assert rules.columns("drop_column") == ["a"] and rules.constants() == {"c": "Unknown"}
    bad = tmp_path / "bad.yml"
    bad.write_text("cleaning_config: [unclosed", encoding="utf-8")
    with pytest.raises(RuleError):
        RuleSet.from_yaml(str(bad))
    with pytest.raises(RuleError):
        RuleSet.from_yaml(str(tmp_path / "missing.yml"))
