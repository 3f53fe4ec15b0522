"""Streaming jobs over the status feed.

The feed is read as a stream of Parquet files in arrival order.  Copies of
an update are dropped with streaming deduplication on ``update_id``; the
seen ids live in the checkpointed state store, so a restart does not
forget them.  Aggregates run in update mode and are merged into keyed
tables by idempotent ``foreachBatch`` sinks, so the tables hold the final
state once the stream has consumed every file.  No watermark drops rows:
every update counts however late it arrives (state is kept per key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import normalize_label
from .sinks import append_batch, upsert_batch

DAY_SECONDS = 24 * 3600
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

LATEST_STATUS_SCHEMA = "record_id bigint, update_id bigint, event_time timestamp, status string, updates_seen bigint"
LATE_UPDATES_SCHEMA = "event_day date, updates bigint, late_updates bigint, max_delay_seconds bigint"
DAILY_COUNTS_SCHEMA = "window_start timestamp, status string, updates bigint"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on disk) rather than on the heap, unless a provider is configured."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def read_feed(spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def distinct_updates(stream: DataFrame) -> DataFrame:
    """Each update once, however often or late it is redelivered (state: the ids seen)."""
    return stream.dropDuplicates(["update_id"])


def _start(df: DataFrame, checkpoint: str, sink, mode: str, trigger: dict) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    return writer.trigger(**trigger).start()


def dedupe_updates(
    spark: SparkSession, source_dir: str, schema, checkpoint: str, output: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each distinct update once to ``output`` (a Parquet table of batch partitions)."""
    use_disk_state(spark)
    stream = distinct_updates(read_feed(spark, source_dir, schema))
    return _start(stream, checkpoint, lambda df, bid: append_batch(df, output, bid), "append", trigger or {"availableNow": True})


def latest_status(
    spark: SparkSession, source_dir: str, schema, checkpoint: str, output: str, trigger: dict | None = None
) -> StreamingQuery:
    """Upsert, per record, the latest update (event_time, then update_id) and the distinct updates seen."""
    use_disk_state(spark)
    stream = distinct_updates(read_feed(spark, source_dir, schema)).where(F.col("record_id").isNotNull())
    agg = stream.groupBy("record_id").agg(
        F.max(F.struct("event_time", "update_id", normalize_label(F.col("status")).alias("status"))).alias("w"),
        F.count(F.lit(1)).alias("updates_seen"),
    )
    out = agg.select("record_id", "w.update_id", "w.event_time", "w.status", F.col("updates_seen").cast("long"))
    return _start(
        out,
        checkpoint,
        lambda df, bid: upsert_batch(df, output, bid, ["record_id"], LATEST_STATUS_SCHEMA),
        "update",
        trigger or {"availableNow": True},
    )


def late_updates(
    spark: SparkSession, source_dir: str, schema, checkpoint: str, output: str, trigger: dict | None = None
) -> StreamingQuery:
    """Per UTC event day: updates, updates received more than a day late, and the largest delay."""
    use_disk_state(spark)
    stream = distinct_updates(read_feed(spark, source_dir, schema))
    delay_us = F.unix_micros("received_at") - F.unix_micros("event_time")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / F.lit(DAY_SECONDS)).cast("int"))
    agg = stream.groupBy(day.alias("event_day")).agg(
        F.count(F.lit(1)).alias("updates"),
        F.count_if(delay_us > F.lit(DAY_SECONDS * 1_000_000)).alias("late_updates"),
        F.max(F.floor(delay_us / F.lit(1_000_000))).alias("max_delay_seconds"),
    )
    out = agg.select("event_day", F.col("updates").cast("long"), F.col("late_updates").cast("long"), F.col("max_delay_seconds").cast("long"))
    return _start(
        out,
        checkpoint,
        lambda df, bid: upsert_batch(df, output, bid, ["event_day"], LATE_UPDATES_SCHEMA),
        "update",
        trigger or {"availableNow": True},
    )


def status_counts_daily(
    spark: SparkSession, source_dir: str, schema, checkpoint: str, output: str, trigger: dict | None = None
) -> StreamingQuery:
    """Updates per one-day tumbling event-time window (UTC midnight to midnight) and status."""
    use_disk_state(spark)
    stream = distinct_updates(read_feed(spark, source_dir, schema))
    agg = stream.groupBy(F.window("event_time", "1 day").alias("w"), normalize_label(F.col("status")).alias("status")).agg(
        F.count(F.lit(1)).alias("updates")
    )
    out = agg.select(F.col("w.start").alias("window_start"), "status", F.col("updates").cast("long"))
    return _start(
        out,
        checkpoint,
        lambda df, bid: upsert_batch(df, output, bid, ["window_start", "status"], DAILY_COUNTS_SCHEMA),
        "update",
        trigger or {"availableNow": True},
    )
