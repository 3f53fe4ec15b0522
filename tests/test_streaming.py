"""Streaming jobs on a small made-up status feed delivered in three files with a restart in between."""

import datetime as dt

from scour.session import scratch_path
from scour.streaming import feed
from scour.streaming.sinks import publish, read_latest, upsert_batch

SCHEMA = (
    "update_id bigint, record_id bigint, permit_number string, status string, status_date string, "
    "event_time timestamp, received_at timestamp, source string, note string"
)


def _t(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


# Made-up feed rows: update 2 is redelivered in a later file, update 4 arrives days late.
BATCHES = [
    [(1, 10, "P1", " Filed", None, _t(1), _t(1, 1), "portal", None), (2, 10, "P1", "ISSUED ", None, _t(2), _t(2, 1), "portal", None)],
    [(2, 10, "P1", "ISSUED ", None, _t(2), _t(2, 1), "portal", None), (3, 11, "P2", "filed", None, _t(3), _t(3, 1), "counter", None)],
    [(4, 11, "P2", "complete", None, _t(2), _t(9), "backfill", None), (5, None, None, None, None, _t(9), _t(9), "portal", None)],
]


def _deliver(spark, start, output_schema=None):
    base = scratch_path(spark, "test-feed")
    src, ckpt, out = f"{base}/in", f"{base}/ckpt", f"{base}/out"
    for i, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(src)
        if i in (0, 2):
            start(spark, src, spark.createDataFrame([], SCHEMA).schema, ckpt, out).awaitTermination()
    return out


def test_dedupe_remembers_ids_across_restart(spark):
    out = _deliver(spark, feed.dedupe_updates)
    ids = sorted(r["update_id"] for r in spark.read.parquet(out).collect())
    assert ids == [1, 2, 3, 4, 5]


def test_latest_status_upserts_by_record(spark):
    out = _deliver(spark, feed.latest_status)
    rows = {r["record_id"]: r for r in read_latest(spark, out, feed.LATEST_STATUS_SCHEMA).collect()}
    assert set(rows) == {10, 11}
    assert (rows[10]["update_id"], rows[10]["status"], rows[10]["updates_seen"]) == (2, "issued", 2)
    assert (rows[11]["update_id"], rows[11]["status"], rows[11]["updates_seen"]) == (3, "filed", 2)


def test_late_updates_counted_per_event_day(spark):
    out = _deliver(spark, feed.late_updates)
    rows = {r["event_day"]: (r["updates"], r["late_updates"]) for r in read_latest(spark, out, feed.LATE_UPDATES_SCHEMA).collect()}
    assert rows == {dt.date(2024, 1, 1): (1, 0), dt.date(2024, 1, 2): (2, 1), dt.date(2024, 1, 3): (1, 0), dt.date(2024, 1, 9): (1, 0)}


def test_replayed_and_half_written_versions(spark):
    path, schema = scratch_path(spark, "test-upserts"), "k int, v string"

    def upsert(batch_id, *rows):
        upsert_batch(spark.createDataFrame(list(rows), schema), path, batch_id, ["k"], schema)

    assert read_latest(spark, path, schema).count() == 0
    upsert(0, (1, "a"), (None, "b"))
    for _ in range(2):
        upsert(1, (None, "c"), (2, "d"))
        assert set(read_latest(spark, path, schema).collect()) == {(1, "a"), (None, "c"), (2, "d")}
    # A version that a crash left unfinished has files but no success marker.
    half = spark.createDataFrame([(9, "x")], schema).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    half.parquet(f"{path}/v=2")
    assert read_latest(spark, path, schema).count() == 3
    assert publish(spark.createDataFrame([(5, "e")], schema), path).collect() == [(5, "e")]
    assert read_latest(spark, path, schema).collect() == [(5, "e")]
