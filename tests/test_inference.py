"""Types inferred from text, and cleaning a CSV as a configuration document says."""

import json

import pytest

from scour.operators.columns import MissingColumnsError
from scour.plans.etl import run_configured
from scour.rules import RuleError
from scour.sources.inference import infer_types

# Columns of texts, each with the type it should get.
CASES = [
    (["1", "-20", None], "int"),
    (["1", "3000000000"], "bigint"),
    (["1", "2.50", "1e3", "NaN"], "double"),
    (["0.1", "12345678901234567890"], "string"),
    (["9007199254740993", "0.5"], "string"),
    (["1e400", "1"], "string"),
    (["0127", "12"], "string"),
    (["+5"], "string"),
    ([" 5"], "string"),
    (["5\n"], "string"),
    (["True", "false"], "boolean"),
    (["2024-02-29"], "date"),
    (["2023-02-29"], "string"),
    (["2024-02-29", "2024-03-01T23:59:59", "2024-03-01 00:00:00"], "timestamp"),
    (["2024-02-29 24:00:00"], "string"),
    ([None, None], "string"),
    (["1", ""], "string"),
]


@pytest.mark.parametrize("texts, expected", CASES)
def test_first_type_that_fits_every_value(spark, texts, expected):
    row = infer_types(spark.createDataFrame([(t,) for t in texts], "c string")).first()
    assert tuple(row) == ("c", sum(t is not None for t in texts), expected)


def test_empty_table(spark):
    assert infer_types(spark.createDataFrame([], "c string")).collect() == [("c", 0, "string")]


def config(tmp_path, **changes):
    nulls = {"drop_rows_if_null": ["Boat"], "impute_with_median": ["Length m", "Draught"], "impute_with_category": {"berth": "none"}}
    cleaning = {"cols_to_drop": [], "date_cols": ["Launched"], "null_handling_config": nulls}
    return {"data_path": str(tmp_path / "in.csv"), "processed_data_path": str(tmp_path / "out"), "cleaning_config": cleaning} | changes


def test_configured_job_infers_types_and_keeps_codes(spark, tmp_path):
    (tmp_path / "in.csv").write_text("Boat,Length m,berth,Launched,Draught\nHeron,7.5,007,03/04/1999,\nTeal,,,,\n,9,1,,\n")
    run_configured(spark, config(tmp_path)).release()
    out = spark.read.parquet(str(tmp_path / "out"))
    assert sorted((r["boat"], r["length_m"], r["berth"], str(r["launched"])) for r in out.collect()) == [
        ("Heron", 7.5, "007", "1999-03-04"),
        ("Teal", 7.5, "none", "None"),
    ]
    audit = json.loads(spark.read.text(str(tmp_path / "out-audit")).first()[0])
    assert "data_dimensions" in audit
    run_configured(spark, config(tmp_path), "csv").release()
    assert spark.read.csv(str(tmp_path / "out"), header=True).count() == 2


def test_all_faults_in_one_error(spark, tmp_path):
    bad = config(tmp_path, data_path=" ", colour="red")
    bad["cleaning_config"]["null_handling_config"]["drop_rows_if_null"] = "Boat"
    with pytest.raises(RuleError) as error:
        run_configured(spark, bad, "xml")
    assert all(part in str(error.value) for part in ("data_path", "colour", "drop_rows_if_null", "xml"))


def test_header_without_rule_columns(spark, tmp_path):
    (tmp_path / "in.csv").write_text("Boat\nHeron\n")
    with pytest.raises(MissingColumnsError) as error:
        run_configured(spark, config(tmp_path))
    assert set(error.value.missing) == {"Length m", "Draught", "berth", "Launched"}
