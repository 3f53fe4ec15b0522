"""CSV files read in many small blocks, against Python's csv module; all file contents are made up for the tests."""

import csv
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scour.sources import records
from scour.sources.csv import read_csv, write_csv
from scour.sources.extracts import split_fields


@pytest.fixture
def small_blocks(spark):
    keys = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1000"}
    before = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def field(draw):
    plain = "".join(draw.choices(["a", "é", " ", 'x"', "7"], k=draw.randrange(6)))
    quoted = "".join(draw.choices(["b", ",", "\n", '""', "\r\n", " ", "\n\n"], k=draw.randrange(12)))
    return plain.lstrip('"') if draw.random() < 0.7 else f'"{quoted}"' + "z" * (draw.random() < 0.1)


def test_a_file_in_many_blocks_has_the_records_of_the_csv_module(spark, small_blocks, tmp_path):
    draw, expected = random.Random(8), {}
    for name, end in (("one.csv", "\n"), ("two.csv", "\r\n")):
        lines = ['"first ""name""",b,"c\nd"'] + [",".join(field(draw) for _ in range(draw.choice([3, 3, 3, 2, 5]))) for _ in range(400)]
        lines[7] = lines[8] = ""
        lines[50] = f'1,"{"long, with breaks" + chr(10)}{"and more" * 200}{chr(10) * 30}",2'
        text = ("﻿" if end == "\n" else "") + end.join(lines)
        (tmp_path / name).write_text(text, encoding="utf-8", newline="")
        expected[name] = [[f or None for f in r] for r in csv.reader(io.StringIO(text.lstrip("﻿"), newline="")) if r]
    found = records.read_records(spark, str(tmp_path)).withColumn("fields", split_fields("raw_text")).cache()
    assert found.select("file", "block").distinct().count() > 40
    for name, rows in expected.items():
        got = sorted((r.record_no, [f or None for f in r.fields]) for r in found.where(found.file.endswith(name)).collect())
        assert got == list(enumerate(rows))
    headers = records.file_headers(found)
    assert {tuple(r.header) for r in headers.collect()} == {('first "name"', "b", "c\nd")}
    parsed = records.parse_records(found, headers.withColumn("extra", F.lit(1)))
    assert parsed.where("extra = 1 and header[1] = 'b'").count() == sum(map(len, expected.values())) - 2


def test_large_files_hold_the_same_table_as_small_ones(spark, sf001, tmp_path, request):
    permits = spark.read.parquet(f"{sf001}/permits.parquet").limit(200).coalesce(1)
    write_csv(permits, str(tmp_path / "permits"))
    whole = sorted(map(str, read_csv(spark, str(tmp_path / "permits"), permits.schema).collect()))
    request.getfixturevalue("small_blocks")
    assert sorted(map(str, read_csv(spark, str(tmp_path / "permits"), permits.schema).collect())) == whole


def ends_inside(line, inside):
    """Whether a plain reader of single characters is inside quotes after a line."""
    state = "quoted" if inside else "start"
    for char in line:
        if state == "quoted":
            state = "closing" if char == '"' else "quoted"
        elif state == "closing" and char == '"':
            state = "quoted"
        else:
            state = "start" if char == "," else "quoted" if (state, char) == ("start", '"') else "plain"
    return state == "quoted"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text('",a', max_size=12), min_size=200, max_size=300))
def test_what_lines_do_to_quotes(spark, lines):
    table = spark.createDataFrame([(line,) for line in lines], "line string")
    found = table.selectExpr("line", f"line rlike r'{records.OPENS}' opens", f"line rlike r'{records.STAYS_OPEN}' stays")
    for line, opens, stays in found.collect():
        assert (opens, stays) == (ends_inside(line, False), ends_inside(line, True)), line


def test_a_missing_path_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="absent"):
        records.read_records(spark, str(tmp_path / "absent"))


def test_blocks_of_a_long_file_are_short(spark, tmp_path):
    lines = [f'{i},"two\nlines"' if i % 1000 == 0 else f"{i},one" for i in range(20_000)]
    (tmp_path / "long.csv").write_text("\n".join(lines), encoding="utf-8")
    found = records.read_records(spark, str(tmp_path)).cache()
    assert found.groupBy("file", "block").count().agg(F.max("count")).collect()[0][0] <= 5000
    assert [r.raw_text for r in found.orderBy("record_no").collect()] == lines


def test_a_larger_file_is_read_by_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(records, "BLOCK_LINES", 100)
    monkeypatch.setattr(records, "TASK_BYTES", 2**13)
    lines = [f"{i},one" for i in range(40_000)]
    (tmp_path / "long.csv").write_text("\n".join(lines), encoding="utf-8")
    found = records.read_records(spark, str(tmp_path))
    tasks = found.groupBy(F.spark_partition_id()).count().agg(F.sum("count"), F.max("count")).first()
    assert tasks[0] == len(lines)
    assert tasks[1] <= len(lines) / 16
