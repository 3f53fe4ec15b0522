"""CSV columns are bound by their header, not by their position."""

import pytest

from scour import RuleSet
from scour.operators.columns import MissingColumnsError
from scour.plans.etl import run_etl
from scour.sources.csv import read_csv


def test_reordered_columns_keep_their_values(spark, tmp_path):
    (tmp_path / "in.csv").write_text("floor,id,extra\n2.5,7,x\n")
    read = read_csv(spark, str(tmp_path / "in.csv"), "id int, floor double")
    assert read.columns == ["id", "floor", "extra"] and read.collect() == [(7, 2.5, "x")]


def test_missing_rule_columns_stop_the_job(spark, tmp_path):
    (tmp_path / "in.csv").write_text("id\n7\n")
    rules = RuleSet.from_config({"cols_to_drop": ["floor", "wing"], "date_cols": [], "null_handling_config": {}})
    with pytest.raises(MissingColumnsError) as error:
        run_etl(spark, str(tmp_path / "in.csv"), str(tmp_path / "out"), str(tmp_path / "report"), rules, "id int, floor int, wing int")
    assert error.value.missing == ["floor", "wing"]
