"""CSV and JSON reading and writing with the options that keep values intact.

Writes are distributed (one part file per task) and replace the target
folder; nothing is collected to the driver.  Spark's CSV writer trims
white space and escapes quotes with a backslash by default, so both are
overridden here.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.audit import CleaningAudit, flatten_summary
from .records import read_records

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _has_large_files(spark: SparkSession, path: str) -> bool:
    """Whether a file is larger than what Spark gives to one task where it can split files."""
    block = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return not spark.read.format("binaryFile").load(path).select("length").where(F.col("length") > block).isEmpty()


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """A CSV folder or file with a header; quoted fields may hold commas, line breaks and ``""``.

    With ``schema`` the columns get those types and no inference pass is made;
    they are matched with the header by name, so a file may order them
    differently.  Columns that the file lacks are left out, and those that
    the schema lacks are text.  Without a schema every value is text.  All
    files have the same header.  A file larger than a block is read by many
    tasks.  A missing path raises an error naming it.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine="true")
    header = reader.csv(path).columns
    declared = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema or T.StructType()
    if not header:
        return spark.createDataFrame([], declared)
    types = {f.name: f.dataType for f in declared.fields}
    fields = ", ".join(f"`{c.replace('`', '``')}` {types.get(c, T.StringType()).simpleString()}" for c in header)
    if _has_large_files(spark, path):
        records = read_records(spark, path).where("record_no > 0")
        found = records.select(F.from_csv("raw_text", fields, {**_CSV_OPTIONS, "multiLine": "true"}).alias("record")).select("record.*")
    else:
        found = reader.schema(fields).csv(path)
    ordered = [c for c in types if c in header] + [c for c in header if c not in types]
    return found.select(*[f"`{c}`" for c in ordered])


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as a CSV folder (header, ``""`` escapes, no trimming, NULL as an empty field),
    replacing whatever the folder held.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_CSV_OPTIONS).option("emptyValue", "").csv(path)


def write_report(spark: SparkSession, audit: CleaningAudit, path: str) -> None:
    """Save the audit summary as one JSON record (UTF-8, non-ASCII text unescaped), replacing ``path``."""
    spark.createDataFrame([(audit.to_json(),)], "value string").coalesce(1).write.mode("overwrite").text(path)


def write_report_file(spark: SparkSession, audit: CleaningAudit, path: str) -> None:
    """Save the audit summary as one plain file of indented JSON, replacing an earlier report."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target, True)
    try:
        out.write(bytearray(audit.to_readable_json().encode()))
    finally:
        out.close()


def read_report(spark: SparkSession, path: str) -> dict:
    """The summary saved by :func:`write_report` (one small record)."""
    rows = spark.read.text(path).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one report record in {path}, found {len(rows)}")
    return json.loads(rows[0]["value"])


def report_rows(spark: SparkSession, path: str) -> DataFrame:
    """A saved report flattened to (section, item, metric, value) rows."""
    from ..plans.audit import SUMMARY_SCHEMA

    return spark.createDataFrame(flatten_summary(read_report(spark, path)), SUMMARY_SCHEMA)
