"""Review jobs on small made-up tables written for the test."""

import datetime as dt

from pyspark.sql import functions as F

from scour.functions.dates import date_readings, parse_date
from scour.session import scratch_path

PERMIT_DATES = ["filed_date", "approved_date", "issued_date", "completed_date"]


def write(spark, **tables):
    folder = scratch_path(spark, "test-tables")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_first_reading_is_the_date_that_cleaning_picks(spark, odd_dir):
    texts = spark.read.parquet(f"{odd_dir}/permits.parquet").select(F.explode(F.array(*PERMIT_DATES)).alias("t")).distinct()
    differing = texts.where(~F.try_element_at(date_readings("t"), F.lit(1)).eqNullSafe(parse_date("t")))
    assert differing.count() == 0


def test_space_of_any_kind_inside_a_layout(spark):
    texts = spark.createDataFrame([("2021.03.04 5:06:07",), ("2021.03.04  5:06:07",), ("2021.03.045:06:07",)], "t string")
    assert [r[0] for r in texts.select(parse_date("t")).collect()] == [dt.date(2021, 3, 4), dt.date(2021, 3, 4), None]
