"""Streaming ingestion of raw CSV extracts dropped into a folder.

Each new file is read whole (one row per file), parsed in the JVM, and its
well-formed records are appended to the unified table while malformed ones
go to a quarantine table.  The file source records in its checkpoint which
files were processed, and the sinks overwrite a per-batch partition, so a
stop and restart neither skips nor repeats a file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.deliveries import clean_delivery
from ..rules import RuleSet
from ..sources.extracts import convert_types, unify_extracts
from .sinks import append_batch


def read_extract_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of ``folder`` as they land: (file_name, content)."""
    reader = spark.readStream.format("text").option("wholetext", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content"))


def ingest_extracts(
    spark: SparkSession,
    folder: str,
    columns: list[str],
    id_of: Callable[[Column], Column],
    checkpoint: str,
    output: str,
    quarantine: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every well-formed record of every new file to ``output``; malformed ones to ``quarantine``.

    ``id_of`` turns a file name into the file's identifier.
    """
    files = read_extract_stream(spark, folder, max_files_per_trigger).select(
        id_of(F.col("file_name")).alias("file_id"), "content"
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            unified, bad = unify_extracts(batch, columns)
            append_batch(unified, output, batch_id)
            append_batch(bad, quarantine, batch_id)
        finally:
            batch.unpersist()

    return (
        files.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def clean_extracts(
    spark: SparkSession,
    folder: str,
    schema,
    rules: RuleSet,
    id_of: Callable[[Column], Column],
    checkpoint: str,
    output: str,
    quarantine: str,
    state: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Clean each arriving batch of extracts with ``rules`` and append the cleaned rows.

    Records are unified, typed like ``schema`` and cleaned batch by batch.
    Medians and modes are those of all rows that have arrived so far; their
    statistics are kept in ``state``.  A row that arrives again is left out.  What is not
    kept goes to ``quarantine``: records with a wrong number of fields to its
    folder ``malformed``, rows without a required value to ``rejected``.
    """
    files = read_extract_stream(spark, folder, max_files_per_trigger).select(
        id_of(F.col("file_name")).alias("file_id"), "content"
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        unified, bad = unify_extracts(batch, schema.fieldNames())
        # One file may hold most records, so they are dealt out anew; several steps then read them.
        dealt = unified.repartition("file_id", "record_no")
        typed = convert_types(dealt, schema).drop("file_id", "record_no").persist()
        try:
            result = clean_delivery(typed, rules, state, batch_id, materialize="checkpoint")
            append_batch(result.table, output, batch_id)
            append_batch(result.quarantine, f"{quarantine}/rejected", batch_id)
            append_batch(bad, f"{quarantine}/malformed", batch_id)
        finally:
            typed.unpersist()
            batch.unpersist()

    return (
        files.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
