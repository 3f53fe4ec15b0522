"""Jobs over the status feed (``status_updates``): delivered at least once, stored in arrival order.

Redelivered copies share an ``update_id`` and are identical, so every job
first keeps one row per ``update_id`` (an aggregation that combines copies
on the map side).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import to_date_column
from ..functions.text import normalize_label
from ..operators.sequence import number_within_groups, prior_running_max
from ..operators.stats import approx_quantiles
from ..operators.versions import latest_per_key, latest_record_versions
from ..session import checkpoint
from ..sources.tables import read_table
from .permits import permits

DAY_SECONDS = 24 * 3600


def utc_day(ts):
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(DAY_SECONDS)).cast("int"))


def distinct_updates(updates: DataFrame) -> DataFrame:
    """One row per update_id (copies are identical, so any copy will do)."""
    return updates.dropDuplicates(["update_id"])


def status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_updates(read_table(spark, data_dir, "status_updates"))


def orphan_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates with no record id, or one that no permit row carries (one pass over the feed)."""
    u = status_updates(spark, data_dir)
    known = (
        permits(spark, data_dir)
        .where(F.col("record_id").isNotNull())
        .select("record_id")
        .distinct()
        .withColumn("__known", F.lit(True))
    )
    reason = (
        F.when(F.col("record_id").isNull(), F.lit("no_record_id"))
        .when(F.col("__known").isNull(), F.lit("unknown_record"))
    )
    return (
        u.join(known, on="record_id", how="left")
        .select("update_id", "record_id", "permit_number", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's status history in event order, with hours spent in each status."""
    u = status_updates(spark, data_dir).where(F.col("record_id").isNotNull())
    base = u.select("record_id", "event_time", "update_id", normalize_label(F.col("status")).alias("status"))
    seq = number_within_groups(base, "record_id", ["event_time", "update_id"], "event_time")
    hours = (F.unix_micros(F.col("next_event_time")) - F.unix_micros(F.col("event_time"))) / F.lit(3_600_000_000.0)
    return seq.select("record_id", "seq", "update_id", "status", "event_time", hours.alias("hours_in_status"))


def late_arrivals_past_watermark(spark: SparkSession, data_dir: str, delay_seconds: int = DAY_SECONDS) -> DataFrame:
    """Updates whose event time is more than ``delay_seconds`` behind the largest event time
    received strictly before them: what an event-time watermark with that delay would drop."""
    u = status_updates(spark, data_dir)
    prior = prior_running_max(u, "received_at", "event_time")
    behind = F.unix_micros(F.col("prior_max")) - F.unix_micros(F.col("event_time"))
    return (
        u.join(prior, on="received_at")
        .where(F.col("prior_max").isNotNull() & (behind > F.lit(delay_seconds * 1_000_000)))
        .select(
            "update_id",
            "record_id",
            "event_time",
            "received_at",
            F.floor(behind / F.lit(1_000_000)).cast("long").alias("behind_seconds"),
        )
    )


def feed_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: updates and delivery-delay percentiles (rank error at most 1/10,000 of n)."""
    u = status_updates(spark, data_dir)
    delay = (F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    d = u.select("source", delay.alias("delay"))
    q = approx_quantiles(d, "delay", [0.5, 0.9, 0.99], groups=["source"])
    counts = d.groupBy("source").agg(F.count(F.lit(1)).alias("updates"))
    return counts.join(q.drop("n"), on="source", how="left").select(
        "source", F.col("updates").cast("long"), F.col("q0").alias("p50"), F.col("q1").alias("p90"), F.col("q2").alias("p99")
    )


def latest_status_per_record(updates: DataFrame) -> DataFrame:
    """The winning update per record: latest event_time, then larger update_id (non-NULL status only)."""
    cand = updates.where(F.col("record_id").isNotNull() & F.col("status").isNotNull()).select(
        "record_id", "event_time", "update_id", "status"
    )
    return latest_per_key(cand, "record_id", [F.col("event_time"), F.col("update_id")])


def merge_status(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the winning feed status into a one-row-per-record table; newer events win.

    ``target`` has record_id, current_status and current_status_date (a date,
    or text in mixed layouts); its other columns stay.  ``status_from`` says
    where a record's status came from; a target that already has it, as the
    result of an earlier merge does, keeps it where nothing newer arrives.
    Unknown records are not inserted.  Merging the same feed again therefore
    gives the same table.
    """
    win = latest_status_per_record(updates).select("record_id", "event_time", "update_id", F.col("status").alias("new_status"))
    own = to_date_column("current_status_date", target.schema["current_status_date"].dataType)
    source = F.col("status_from") if "status_from" in target.columns else F.lit("permits")
    replaced = {"current_status", "current_status_date", "status_from"}
    others = [c for c in target.columns if c not in replaced]
    t = target.select(*others, "current_status", own.alias("own_date"), source.alias("own_source"))
    day = utc_day(F.col("event_time"))
    j = t.join(win, on="record_id", how="left")
    take = F.col("update_id").isNotNull() & (F.col("own_date").isNull() | (day > F.col("own_date")))
    return j.select(
        *others,
        normalize_label(F.when(take, F.col("new_status")).otherwise(F.col("current_status"))).alias("current_status"),
        F.when(take, day).otherwise(F.col("own_date")).alias("current_status_date"),
        F.when(take, F.lit("updates")).otherwise(F.col("own_source")).alias("status_from"),
    )


def merge_status_into_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    target = latest_record_versions(permits(spark, data_dir), columns=["current_status"])
    return merge_status(target, status_updates(spark, data_dir))


def status_counts_at_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records stood in each status at the end of every month.

    A record is reduced to its last status of each month with an update, then
    to the months in which its status changes.  Sums of these changes carry
    the counts through months without updates, so no record is repeated for
    every month that it lasts.
    """
    updates = read_table(spark, data_dir, "status_updates").where(F.col("record_id").isNotNull() & F.col("status").isNotNull())
    # Redelivered copies are identical, so they do not alter a maximum.
    last = F.max(F.struct("event_time", "update_id", normalize_label("status").alias("status")))
    months = updates.groupBy("record_id", F.trunc(utc_day(F.col("event_time")), "month").alias("month")).agg(last["status"].alias("status"))
    before = F.lag("status").over(Window.partitionBy("record_id").orderBy("month"))
    moves = F.array(F.struct("status", F.lit(1).alias("change")), F.struct(F.col("before").alias("status"), F.lit(-1).alias("change")))
    changes = checkpoint(
        months.withColumn("before", before)
        .select("month", F.inline(moves))
        .where(F.col("status").isNotNull())
        .groupBy("month", "status")
        .agg(F.sum("change").alias("change"))
    )
    end = F.add_months(F.lit(changes.agg(F.max("month")).first()[0]).cast("date"), 1)
    by_month = Window.partitionBy("status").orderBy("month")
    counts = changes.select(
        "month",
        F.coalesce(F.lead("month").over(by_month), end).alias("until"),
        "status",
        F.sum("change").over(by_month).alias("records"),
    )
    covered = F.sequence("month", F.add_months("until", -1), F.expr("INTERVAL 1 MONTH"))
    return (
        counts.where(F.col("records") > 0)
        .select(F.explode(covered).alias("month"), "status", "records")
        .select(F.last_day("month").alias("month_end"), "status", "records")
    )
