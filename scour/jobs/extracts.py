"""Jobs over raw CSV extracts (``source_files``: one row per file with its whole text).

Headers are standardized per file, records are checked against their
header's width, and well-formed records are unified into one table whose
columns are the standardized names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import resolve_names
from ..operators.versions import latest_record_versions, upsert_latest
from ..plans.clean import clean_table
from ..plans.publish import publish_run, read_published
from ..session import scratch_path, stored
from ..sources import extracts as ex
from ..sources.inference import infer_types
from ..sources.records import file_headers, parse_records, read_records
from ..sources.tables import read_table
from .permits import permits, rule_set


#: Columns that only extracts carry, and not all of them.
EXTRACT_COLUMNS = ["data_as_of"]


def source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_files")


def header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw header spelling, its standardized name and the number of files using it."""
    h = ex.headers(source_files(spark, data_dir))
    counts = h.groupBy("raw_name").agg(F.count_distinct("file_id").alias("files"))
    return counts.select("raw_name", ex.standardized_name_column(F.col("raw_name")).alias("standardized_name"), "files")


def standardize_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and header position: raw name and standardized name."""
    return ex.header_name_maps(ex.headers(source_files(spark, data_dir))).select(
        "file_id", "position", "raw_name", "standardized_name"
    )


def name_map_table(spark: SparkSession, table: DataFrame) -> DataFrame:
    """(raw_name, standardized_name) for the columns of ``table``, all output names distinct."""
    rows = list(zip(table.columns, resolve_names(table.columns)))
    return spark.createDataFrame(rows, "raw_name string, standardized_name string")


def schema_drift_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file_id, column_name) for standardized columns other extracts have and this one lacks."""
    maps = ex.header_name_maps(ex.headers(source_files(spark, data_dir)))
    per_file = maps.groupBy("file_id").agg(F.collect_set("standardized_name").alias("names"))
    # The union of header names is schema vocabulary: small, whatever the data volume.
    union = sorted(r[0] for r in maps.select("standardized_name").distinct().collect())
    return per_file.select(
        "file_id", F.explode(F.array_except(F.array(*[F.lit(n) for n in union]), F.col("names"))).alias("column_name")
    )


def source_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract: records, malformed records, blank lines and distinct record ids of good records."""
    files = source_files(spark, data_dir)
    summary = ex.file_summaries(files)
    names = ex.column_names(ex.header_name_maps(ex.headers(files)))
    recs = ex.parse_extracts(files.join(names, on="file_id"), carried=("names",))
    record_id = F.try_element_at(F.map_from_arrays("names", "fields"), F.lit("record_id"))
    malformed = recs.where(~F.col("well_formed")).groupBy("file_id").agg(F.count(F.lit(1)).alias("malformed"))
    ids = (
        recs.where("well_formed").groupBy("file_id").agg(F.count_distinct(record_id).alias("distinct_record_ids"))
    )
    return (
        files.select("file_id", "file_name")
        .join(summary, on="file_id", how="left")
        .join(malformed, on="file_id", how="left")
        .join(ids, on="file_id", how="left")
        .select(
            "file_id",
            "file_name",
            F.coalesce("records", F.lit(0)).cast("long").alias("records"),
            F.coalesce("malformed", F.lit(0)).cast("long").alias("malformed"),
            F.coalesce("blank_lines", F.lit(0)).cast("long").alias("blank_lines"),
            F.coalesce("distinct_record_ids", F.lit(0)).cast("long").alias("distinct_record_ids"),
        )
    )


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose field count differs from their header's, kept aside with their raw text."""
    _, quarantine = ex.unify_extracts(source_files(spark, data_dir), [])
    return quarantine


def csv_records(recs: DataFrame) -> DataFrame:
    """(file_id, record_no, header, fields) with fields padded with NULL or cut to the header's width."""
    # "fields" stands here once: Spark would split a record anew wherever it is named.
    padded = F.concat("fields", F.array_repeat(F.lit(None).cast("string"), F.size("header")))
    fields = F.slice(padded, 1, F.size("header"))
    return recs.select("file_id", "record_no", "header", fields.alias("fields"))


def read_extract_files(spark: SparkSession, folder: str, id_of: Callable[[Column], Column]) -> tuple[DataFrame, DataFrame]:
    """The records of all CSV files in a folder, large files by many tasks, and the name map of each file.

    ``id_of`` turns a file's path into its identifier.
    """
    records = stored(read_records(spark, folder), "csv-records")
    headers = file_headers(records).withColumn("file_id", id_of(F.col("file")))
    raw = headers.select("file_id", F.posexplode("header").alias("position", "raw_name"))
    maps = ex.header_name_maps(raw.withColumn("position", F.col("position") + 1))
    return parse_records(records, headers.join(ex.column_names(maps), on="file_id")), maps


def unified_columns(spark: SparkSession, data_dir: str, maps: DataFrame) -> list[str]:
    """Output columns of a unified table: the permit table's columns, then other header names found."""
    base = [*permits(spark, data_dir).columns, *EXTRACT_COLUMNS]
    found = [r[0] for r in maps.select("standardized_name").distinct().collect()]
    return base + sorted(n for n in found if n not in set(base))


def unify_source_files(
    spark: SparkSession, data_dir: str, folder: str | None = None, id_of: Callable[[Column], Column] | None = None
) -> DataFrame:
    """All well-formed records of all extracts in one table of standardized text columns.

    The extracts are the CSV files of ``folder``, or else the texts in the
    table ``source_files``.  Records with a wrong number of fields are written
    to a quarantine table.
    """
    if folder is None:
        files = source_files(spark, data_dir)
        unified, malformed = ex.unify_extracts(files, unified_columns(spark, data_dir, ex.header_name_maps(ex.headers(files))))
    else:
        records, maps = read_extract_files(spark, folder, id_of)
        unified, malformed = ex.unify_records(records, unified_columns(spark, data_dir, maps))
    malformed.write.parquet(scratch_path(spark, "malformed-records"))
    return unified


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type of every column found in the extracts' headers, from all values of all files."""
    files = source_files(spark, data_dir)
    names = ex.header_name_maps(ex.headers(files)).select("standardized_name").distinct()
    records, _ = ex.unify_extracts(files, sorted(r[0] for r in names.collect()))
    return infer_types(records.drop("file_id", "record_no"))


def typed_extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified extract records with text converted to the permit table's types (bad text: NULL)."""
    files = source_files(spark, data_dir)
    table = permits(spark, data_dir)
    unified, _ = ex.unify_extracts(files, table.columns)
    typed = ex.convert_types(unified, table.schema)
    meta = files.select("file_id", "extracted_at")
    return typed.join(meta, on="file_id", how="left")


def source_to_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unify, type and clean the extracts with the shipped rules; publish the table together with its audit."""
    records = typed_extract_records(spark, data_dir).drop("file_id", "record_no", "extracted_at")
    result = clean_table(records, rule_set(spark, data_dir), materialize="checkpoint")
    folder = scratch_path(spark, "processed")
    publish_run(result, folder)
    return read_published(spark, folder)[0]


def upsert_extracts_into_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record: the last extract record for ids found in extracts, else the table's row."""
    target = latest_record_versions(permits(spark, data_dir))
    incoming = typed_extract_records(spark, data_dir).where(F.col("record_id").isNotNull())
    return upsert_latest(target, incoming, "record_id", ["extracted_at", "file_id", "record_no"])
