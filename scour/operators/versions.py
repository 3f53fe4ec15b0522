"""Keeping one version per record, and merging newer versions in.

Picking the latest row per key is an aggregation of ``max(struct(order,
row))``: it is computed partially on every map task, so a key that holds a
third of the table is reduced in parallel before the shuffle, and ties are
broken by the row's own content, so the result does not depend on
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_date, read_dates


def latest_per_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per non-NULL ``key``: the row with the largest ``order`` (NULLs rank lowest).

    Columns and values are unchanged.  Rows tied on ``order`` are told apart
    by their content, deterministically.
    """
    cols = df.columns
    ranked = F.struct(
        *[F.struct(o.isNotNull().alias("set"), o.alias("v")).alias(f"o{i}") for i, o in enumerate(order)],
        F.struct(*[F.col(f"`{c}`") for c in cols]).alias("row"),
    )
    best = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(ranked).alias("__best"))
    return best.select(*[F.col("__best.row").getField(c).alias(c) for c in cols])


def latest_record_versions(
    permits: DataFrame,
    key: str = "record_id",
    status_date: str = "current_status_date",
    columns: list[str] | None = None,
    read_as_dates: list[str] | None = None,
) -> DataFrame:
    """One row per record: the version whose status date (read as a date) is latest.

    ``columns`` limits the output (and everything read and shuffled) to the
    key, the status date and those columns; ties are then broken on them,
    which still returns one whole version of the narrower row.
    ``read_as_dates`` names text columns to return already read as dates; they
    are read before the shuffle, so dates rather than text travel.
    """
    if columns is not None:
        keep = [key, status_date, *[c for c in columns if c not in (key, status_date)]]
        permits = permits.select(*keep)
    order = [parse_date(F.col(status_date))]
    if read_as_dates:
        permits = read_dates(permits.withColumn("__order", order[0]), list(read_as_dates))
        return latest_per_key(permits, key, [F.col("__order")]).drop("__order")
    return latest_per_key(permits, key, order)


def upsert_latest(target: DataFrame, incoming: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Merge ``incoming`` rows into ``target`` by ``key``: the last incoming row per key replaces
    the target row or is inserted; target rows without incoming rows stay.

    ``order`` names the incoming columns that give the arrival order.  Both
    sides must have ``target``'s columns (incoming may carry the order
    columns as extras).  Applying the same incoming rows twice gives the same
    table.
    """
    cols = target.columns
    last = latest_per_key(
        incoming.select(*cols, *[c for c in order if c not in cols]), key, [F.col(c) for c in order]
    ).select(*cols)
    untouched = target.join(last.select(key), on=key, how="left_anti").select(*cols)
    return untouched.unionByName(last)
