from scour.functions.names import resolve_names, standardize_name
from scour.operators.columns import standardize_names


def test_punctuation_and_edges():
    raw = ["Lot / Parcel (2024)", "\tFiled On ", "Zip#", "Fee: Total", "fee total"]
    assert resolve_names(raw) == ["lot_parcel_2024", "filed_on", "zip", "fee_total_0", "fee_total_1"]


def test_collisions_numbered_in_code_point_order():
    raw = ["unit no", "UNIT-NO", "Unit No"]
    assert dict(zip(raw, resolve_names(raw))) == {"UNIT-NO": "unit_no_0", "Unit No": "unit_no_1", "unit no": "unit_no_2"}


def test_letters_and_digits_of_any_script_stay():
    assert standardize_name("2ndFloorArea") == "2ndfloorarea"
    assert standardize_name("Straße 7 Höhe") == "straße_7_höhe"
    assert standardize_name("面積 合計") == "面積_合計"


def test_empty_names_become_invalid():
    assert resolve_names(["", "\t\n", "   "]) == ["invalid_col_name_0", "invalid_col_name_1", "invalid_col_name_2"]


def test_suffix_taken_by_another_name_skips_to_next_free():
    out = resolve_names(["a b", "a-b", "a_b_0"])
    assert len(set(out)) == 3
    assert out[2] == "a_b_0"
    assert sorted(out[:2]) == ["a_b_1", "a_b_2"]


def test_suffixes_pass_nine():
    raw = [f"{'Bldg' if n % 2 else 'bldg'}{'-' * (n // 2 + 1)}Height" for n in range(12)]
    assert sorted(resolve_names(raw)) == sorted(f"bldg_height_{n}" for n in range(12))


def test_idempotent():
    raw = ["Lot / Parcel", "Filed On", "Höhe", "q"]
    once = resolve_names(raw)
    assert resolve_names(once) == once


def test_dataframe_rename_by_position_keeps_case_variants_apart(spark):
    df = spark.createDataFrame([(7.5, "R-2", None)], "`Zoning` double, `zoning` string, `Lot Sq. Ft.` date")
    out, mapping = standardize_names(df)
    assert out.dtypes == [("zoning_0", "double"), ("zoning_1", "string"), ("lot_sq_ft", "date")]
    assert tuple(out.first()) == (7.5, "R-2", None)


def test_rename_empty_table(spark):
    df = spark.createDataFrame([], "`Plan #` string, `Inspector/Crew` int")
    out, _ = standardize_names(df)
    assert out.columns == ["plan", "inspector_crew"] and out.isEmpty()
