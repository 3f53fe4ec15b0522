"""Publishing a cleaned table and its audit together.

Every run writes both to a new version folder.  A small manifest, written last
and under its final name at once, makes the version the current one.  Readers
follow the newest manifest, so a run that stops at any point leaves them the
table and audit of the run before, which belong together.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..sources.csv import read_report, write_report
from .clean import CleanResult

_VERSION = re.compile(r"^v=(\d+)$")
_MANIFEST = re.compile(r"^manifest-(\d+)\.json$")


def _numbers(spark: SparkSession, folder: str, names: re.Pattern) -> list[int]:
    """The numbers in the names of a folder's entries, through Hadoop's file system API."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    entries = [e.getPath().getName() for e in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(found[1]) for found in map(names.match, entries) if found)


def publish_run(result: CleanResult, folder: str) -> int:
    """Write the table (Parquet) and audit of a cleaning run to ``folder`` and make them current; the new version.

    The rows are counted while they are written.  If they are not as many as
    the audit says, because the source changed during the run, nothing is
    published and an error says so.
    """
    spark, folder = result.table.sparkSession, folder.rstrip("/")
    # Versions that were never finished are left alone, so their numbers are not used again.
    version = max(_numbers(spark, folder, _VERSION), default=0) + 1
    target, written = f"{folder}/v={version}", Observation()
    result.table.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(f"{target}/data")
    rows = written.get["rows"]
    if rows != result.audit.final_rows:
        raise RuntimeError(f"{rows} rows were written, but the audit counts {result.audit.final_rows}; not published")
    write_report(spark, result.audit, f"{target}/audit")
    _write_manifest(spark, folder, version, {"data": f"v={version}/data", "audit": f"v={version}/audit", "rows": rows})
    return version


def _write_manifest(spark: SparkSession, folder: str, version: int, content: dict) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path
    final, draft = path(f"{folder}/manifest-{version}.json"), path(f"{folder}/.manifest-{version}.json")
    fs = final.getFileSystem(spark._jsc.hadoopConfiguration())
    out = fs.create(draft, True)
    try:
        out.write(bytearray(json.dumps(content).encode()))
    finally:
        out.close()
    if not fs.rename(draft, final):
        raise RuntimeError(f"version {version} was published by another run")


def read_published(spark: SparkSession, folder: str) -> tuple[DataFrame, dict]:
    """The current table of ``folder`` and the summary of its audit."""
    folder = folder.rstrip("/")
    versions = _numbers(spark, folder, _MANIFEST)
    if not versions:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    text = spark.read.text(f"{folder}/manifest-{versions[-1]}.json", wholetext=True).first()["value"]
    manifest = json.loads(text)
    return spark.read.parquet(f"{folder}/{manifest['data']}"), read_report(spark, f"{folder}/{manifest['audit']}")
