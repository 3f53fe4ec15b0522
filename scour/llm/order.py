"""Running totals over one global order, without sending the table to one task.

The rows are range-partitioned on the order, each partition is summed, and a
small table with one row per partition carries what all earlier partitions
hold.  A partition then only adds up its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint


def running_totals(rows: DataFrame, order: list[str], total: str | None = None) -> DataFrame:
    """``rows`` with what comes before each of them in ``order``.

    New columns: ``position``, the number of earlier rows, and, where
    ``total`` names a column without NULLs, ``before`` and ``overall``, its
    sum over the earlier and over all rows.  Rows equal in ``order`` are
    numbered arbitrarily, but fixed once and for all by a checkpoint.
    """
    sums = {"position": F.lit(1)} | ({"before": F.col(total)} if total else {})
    # Range partitioning reads its input twice, first for a sample.
    ordered = checkpoint(rows).repartitionByRange(*order).sortWithinPartitions(*order)
    fixed = checkpoint(
        ordered.withColumn("__part", F.spark_partition_id()).withColumn("__at", F.monotonically_increasing_id())
    )
    parts = fixed.groupBy("__part").agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    # One row per partition: this window and the broadcast stay as small as the number of partitions.
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "__part",
        *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"__start_{n}") for n in sums],
        *([F.sum("before").over(Window.partitionBy()).alias("overall")] if total else []),
    )
    inside = Window.partitionBy("__part").orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
    # Dealt by range, each part has a task of its own; hashing would put several into one.
    local = fixed.repartitionByRange("__part").withColumns(
        {f"__local_{n}": F.coalesce(F.sum(c).over(inside), F.lit(0)) for n, c in sums.items()}
    )
    return local.join(F.broadcast(starts), on="__part").select(
        *rows.columns,
        *[(F.col(f"__start_{n}") + F.col(f"__local_{n}")).alias(n) for n in sums],
        *(["overall"] if total else []),
    )
