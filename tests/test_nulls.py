"""Filling NULLs, on a made-up table of weather readings."""

import pytest

from scour.operators.columns import drop_null_rows
from scour.operators.nulls import handle_nulls, impute_constant, impute_median, impute_mode, mode_values
from scour.rules import RuleError

NAN = float("nan")
READINGS = [
    ("north", 4, 0.5, "fog"),
    ("north", 9, NAN, None),
    ("ridge", None, None, "hail"),
    (None, 7, 2.25, "fog"),
    ("", 5, NAN, None),
    ("ridge", 6, 1.75, "hail"),
    ("dale", None, 8.0, "fog"),
]


@pytest.fixture()
def readings(spark):
    return spark.createDataFrame(READINGS, "station string, wind int, rain double, sky string")


def column(df, name):
    return [r[name] for r in df.collect()]


def test_rows_need_every_listed_column(readings):
    assert column(drop_null_rows(readings, ["station", "wind"]), "wind") == [4, 9, 5, 6]


def test_nan_and_empty_text_count_as_values(readings):
    assert column(drop_null_rows(readings, ["station", "rain"]), "station") == ["north", "north", "", "ridge", "dale"]


def test_constants_replace_nulls_only(readings):
    out = impute_constant(readings, {"station": "adrift", "wind": "0"})
    assert column(out, "station") == ["north", "north", "ridge", "adrift", "", "ridge", "dale"]
    assert column(out, "wind") == [4, 9, 0, 7, 5, 6, 0]


def test_constant_must_fit_its_column(readings):
    with pytest.raises(RuleError, match="wind"):
        impute_constant(readings, {"wind": "calm"})


@pytest.mark.parametrize("exact", [True, False])
def test_median_is_an_observed_value_of_the_same_type(readings, exact):
    out = impute_median(readings, ["wind", "rain"], exact=exact)
    assert out.dtypes == readings.dtypes
    assert column(out, "wind") == [4, 9, 6, 7, 5, 6, 6]
    # Four numbers: the lower of the middle two fills; NaN neither counts nor changes.
    assert [str(v) for v in column(out, "rain")] == ["0.5", "nan", "1.75", "2.25", "nan", "1.75", "8.0"]


def test_median_needs_numbers(readings):
    with pytest.raises(RuleError, match="sky"):
        impute_median(readings, ["sky"])


def test_mode(readings):
    assert column(impute_mode(readings, ["sky"]), "sky") == ["fog", "fog", "hail", "fog", "fog", "hail", "fog"]


def test_mode_against_null_and_among_ties(readings):
    by_sky = {"fog": 3, "hail": 2, None: 2}
    assert mode_values(readings, ["sky"]) == {"sky": max(by_sky, key=by_sky.get)}
    # Without fog, hail ties with NULL and wins; with one hail less, NULL alone leads and nothing fills.
    assert mode_values(readings.where("sky is null or sky = 'hail'"), ["sky"]) == {"sky": "hail"}
    assert mode_values(readings.where("sky is null or wind = 6"), ["sky"]) == {"sky": None}
    # North and ridge tie, in any order of the rows.
    assert mode_values(readings.repartition(4), ["station"]) == {"station": "north"}


def test_statistics_come_from_the_rows_that_stay(readings):
    out, fills = handle_nulls(readings, ["station"], {"sky": "clear"}, ["wind"], [], exact_median=True)
    # Wind 7 goes with its row, so the median is that of 4, 5, 6 and 9.
    assert column(out, "wind") == [4, 9, 5, 5, 6, 5]
    assert {f.column: (f.method, f.value, f.nulls_found) for f in fills} == {"sky": ("category", "clear", 2), "wind": ("median", 5, 2)}


def test_no_rows(readings):
    out, fills = handle_nulls(readings.limit(0), ["sky"], {}, ["wind"], ["station"])
    assert out.count() == 0 and fills == []
