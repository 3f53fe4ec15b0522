"""Ordered numbering and running values that survive hot keys.

A plain ``row_number() over (partition by key order by t)`` sends every row
of a key to one task; if one key holds a third of the table, that task holds
a third of the table.  Here the rows are range-partitioned on the full sort
key instead, so a hot key is cut into consecutive slices on different
tasks.  Each slice is numbered locally, and a small table with one row per
(key, slice) carries the offsets and the first value of the following slice
across slice boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint
from .stats import join_keys


def _slices(df: DataFrame, sort_cols: list[str]) -> DataFrame:
    """Range-partition on ``sort_cols``, sort each slice, and tag rows with (slice, position)."""
    ordered = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    tagged = ordered.withColumn("__slice", F.spark_partition_id()).withColumn("__pos", F.monotonically_increasing_id())
    # Positions depend on the physical layout; fix them before anything else reads them.
    return checkpoint(tagged)


def number_within_groups(df: DataFrame, group: str, order: list[str], carry: str) -> DataFrame:
    """Add ``seq`` (1, 2, ... per ``group`` in ``order``) and ``next_<carry>`` (``carry`` of the next row
    of the same group, NULL for the last).  ``group`` + ``order`` must identify rows uniquely.
    """
    t = _slices(df, [group, *order])
    local = Window.partitionBy(group, "__slice").orderBy("__pos")
    t = t.withColumn("__rn", F.row_number().over(local)).withColumn("__lead", F.lead(carry).over(local))
    segs = t.groupBy(group, "__slice").agg(
        F.count(F.lit(1)).alias("__cnt"), F.min_by(carry, "__pos").alias("__first")
    )
    across = Window.partitionBy(group).orderBy("__slice")
    segs = segs.withColumn(
        "__offset", F.coalesce(F.sum("__cnt").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("__next_first", F.lead("__first").over(across))
    out = join_keys(t, segs, [group, "__slice"])
    return out.select(
        *df.columns,
        (F.col("__offset") + F.col("__rn")).cast("int").alias("seq"),
        F.when(F.col("__rn") == F.col("__cnt"), F.col("__next_first")).otherwise(F.col("__lead")).alias(f"next_{carry}"),
    )


def prior_running_max(df: DataFrame, order: str, value: str) -> DataFrame:
    """For each distinct ``order`` value: the largest ``value`` among rows with a strictly smaller ``order``.

    Output (order, prior_max); NULL where no earlier row exists.  Equal order
    values always fall into the same range slice, so "strictly earlier" is
    exact across slices.
    """
    per_key = df.groupBy(order).agg(F.max(value).alias("__vmax"))
    t = _slices(per_key, [order])
    local = Window.partitionBy("__slice").orderBy("__pos").rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("__local_prior", F.max("__vmax").over(local))
    slice_max = t.groupBy("__slice").agg(F.max("__vmax").alias("__smax"))
    # One row per slice: the number of slices is the partition count, a small bound.
    before = slice_max.withColumn(
        "__before", F.max("__smax").over(Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1))
    ).select("__slice", "__before")
    out = t.join(F.broadcast(before), on="__slice")
    return out.select(order, F.greatest("__before", "__local_prior").alias("prior_max"))
