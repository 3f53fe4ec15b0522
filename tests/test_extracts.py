import csv
import io
import time

import duckdb
import pytest

from scour.jobs.extracts import csv_records
from scour.sources import extracts as ex

# Made-up extract text for the test: quoted commas, doubled quotes, a quoted line
# break, CR LF line ends, a byte-order mark, blank lines and malformed records.
SAMPLE = (
    "﻿Record ID,Desc,Cost\r\n"
    '1,"a, b",10\r\n'
    "\r\n"
    '2,"say ""hi""",\r\n'
    '3,"two\nlines", 5 \r\n'
    "4,too,many,fields\r\n"
    "5,short\r\n"
    "\r\n"
    "6,,\r\n"
)


def python_records(text):
    rows = list(csv.reader(io.StringIO(text.lstrip("﻿"), newline="")))
    header, body = rows[0], [r for r in rows[1:] if r]
    return header, [[None if f == "" else f for f in r] for r in body]


def test_parse_matches_python_csv(spark):
    files = spark.createDataFrame([(1, SAMPLE)], "file_id long, content string")
    recs = ex.parse_extracts(files).orderBy("record_no").collect()
    header, body = python_records(SAMPLE)
    assert recs[0]["header"] == header
    assert [r["fields"] for r in recs] == body
    assert [r["record_no"] for r in recs] == list(range(1, len(body) + 1))
    assert [r["well_formed"] for r in recs] == [len(b) == len(header) for b in body]
    assert recs[3]["raw_text"] == "4,too,many,fields"
    assert recs[2]["fields"][1] == "two\nlines" and recs[2]["fields"][2] == " 5 "
    summary = ex.file_summaries(files).collect()[0]
    assert (summary["records"], summary["blank_lines"]) == (6, 2)


def test_unify_by_standardized_names(spark):
    a = "Record ID,Cost\n1,10\n"
    b = "cost,RECORD_ID,Extra\n20,2,x\n"
    files = spark.createDataFrame([(1, a), (2, b)], "file_id long, content string")
    unified, bad = ex.unify_extracts(files, ["record_id", "cost", "extra"])
    rows = sorted(tuple(r) for r in unified.collect())
    assert rows == [(1, 1, "1", "10", None), (2, 1, "2", "20", "x")]
    assert bad.count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_real_extracts_match_python_csv(spark, scale):
    import os

    from tests.conftest import DATA_DIR

    path = os.path.join(DATA_DIR, scale, "source_files.parquet")
    files = spark.read.parquet(path)
    got = {(r["file_id"], r["record_no"]): (r["fields"], r["well_formed"]) for r in ex.parse_extracts(files).collect()}
    con = duckdb.connect()
    for fid, content in con.sql(f"select file_id, content from '{path}'").fetchall():
        header, body = python_records(content)
        for i, rec in enumerate(body, start=1):
            assert got[(fid, i)] == (rec, len(rec) == len(header)), (fid, i)
        assert sum(1 for k in got if k[0] == fid) == len(body)


def test_file_summary_and_padded_records_match_python_csv(spark):
    import os

    from scour.jobs import extracts as jobs
    from tests.conftest import DATA_DIR

    data_dir = os.path.join(DATA_DIR, "sf0.001")
    path = os.path.join(data_dir, "source_files.parquet")
    summary = {r["file_id"]: r for r in jobs.source_file_summary(spark, data_dir).collect()}
    padded = {(r["file_id"], r["record_no"]): r["fields"] for r in jobs.csv_records(ex.parse_extracts(spark.read.parquet(path))).collect()}
    for fid, content in duckdb.connect().sql(f"select file_id, content from '{path}'").fetchall():
        rows = list(csv.reader(io.StringIO(content.lstrip("﻿"), newline="")))
        header, body = rows[0], [r for r in rows[1:] if r]
        blanks = sum(1 for r in rows[1:] if not r)
        s = summary[fid]
        assert (s["records"], s["blank_lines"]) == (len(body), blanks)
        assert s["malformed"] == sum(1 for r in body if len(r) != len(header))
        for i, rec in enumerate(body, start=1):
            want = [None if f == "" else f for f in rec][: len(header)]
            want += [None] * (len(header) - len(want))
            assert padded[(fid, i)] == want


def _wide_file(spark, columns=1500, records=60):
    lines = [",".join(f"c{i}" for i in range(columns)), *[",".join(str(r + i) for i in range(columns)) for r in range(records)]]
    return spark.createDataFrame([(1, "\n".join(lines) + "\n")], "file_id long, content string")


def test_wide_records_are_split_once_when_scanned(spark):
    began = time.monotonic()
    rows = csv_records(ex.parse_extracts(_wide_file(spark))).collect()
    assert len(rows) == 60 and all(r["fields"] == [str(r["record_no"] - 1 + i) for i in range(1500)] for r in rows)
    assert time.monotonic() - began < 15  # splitting a record for each of its columns takes minutes


def test_short_and_long_records_get_the_width_of_the_header(spark):
    files = spark.createDataFrame([(1, "a,b,c\n1\n1,2,3,4\n")], "file_id long, content string")
    assert [r["fields"] for r in csv_records(ex.parse_extracts(files)).orderBy("record_no").collect()] == [["1", None, None], ["1", "2", "3"]]


def test_files_are_not_split_for_a_filter_too(spark):
    files = spark.range(3).selectExpr("id file_id", "concat('a,b\n', id) content")
    plan = ex.parse_extracts(files)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.split("\n") if "Filter" in line and "regexp_extract_all" in line]
