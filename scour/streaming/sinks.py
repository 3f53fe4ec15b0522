"""Idempotent sinks for ``foreachBatch``.

A micro-batch can be replayed after a failure with the same batch id, so
every sink here writes to a location derived from the batch id and
overwrites it: a replay rewrites the same files instead of adding copies.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v=(\d+)$")


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch as the partition ``batch=<id>`` of a Parquet table (replays overwrite it)."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")


def _versions(spark: SparkSession, path: str) -> list[int]:
    """The complete versions of a table, oldest first.

    Folders are listed through Hadoop's file system API, so a path means the
    same here as it does to Spark's readers and writers.
    """
    context = spark.sparkContext
    new_path = context._jvm.org.apache.hadoop.fs.Path
    folder = new_path(path)
    fs = folder.getFileSystem(context._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    found = []
    for entry in fs.listStatus(folder):
        version = _VERSION.match(entry.getPath().getName())
        if version and fs.exists(new_path(entry.getPath(), "_SUCCESS")):
            found.append(int(version.group(1)))
    return sorted(found)


def read_latest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest complete version of a table kept by :func:`upsert_batch`."""
    versions = _versions(spark, path)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/v={versions[-1]}")


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version of a table and read it back; readers see it only once it is complete."""
    version = max(_versions(df.sparkSession, path), default=-1) + 1
    target = f"{path.rstrip('/')}/v={version}"
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def upsert_batch(df: DataFrame, path: str, batch_id: int, keys: list[str], schema: str) -> None:
    """Merge a micro-batch of changed rows into a keyed table: changed keys are replaced, new keys added.

    Version ``batch_id`` is built from the newest version older than it, so
    a replayed batch produces the same version again.  A table format with a
    MERGE statement would rewrite only touched files; plain Parquet needs a
    full rewrite per batch.
    """
    spark = df.sparkSession
    older = [v for v in _versions(spark, path) if v < batch_id]
    target = f"{path.rstrip('/')}/v={batch_id}"
    if not older:
        df.write.mode("overwrite").parquet(target)
        return
    base = spark.read.schema(schema).parquet(f"{path.rstrip('/')}/v={older[-1]}")
    # One join that reads the batch once; NULL is a key value of its own here, so keys compare NULL-safely.
    new = df.select(*[F.col(c).alias(f"__new_{c}") for c in df.columns], F.lit(True).alias("__changed"))
    cond = [base[k].eqNullSafe(new[f"__new_{k}"]) for k in keys]
    merged = base.join(new, on=cond, how="full_outer").select(
        *[F.when(F.col("__changed"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) for c in df.columns]
    )
    merged.write.mode("overwrite").parquet(target)
