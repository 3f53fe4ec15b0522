"""Exact and normalized duplicate detection.

Everything here groups by whole rows.  Spark's hash aggregation combines
identical rows on the map side before the shuffle, so a row repeated a
billion times costs one record per map task on the wire, not a billion on
one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import normalize_label

COPIES = "copies"


def _cols(df: DataFrame) -> list:
    return [F.col(f"`{c}`") for c in df.columns]


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One copy of each set of rows equal in every column (NULL equal to NULL)."""
    return df.distinct()


def row_multiplicity(df: DataFrame, name: str = COPIES) -> DataFrame:
    """Each distinct row once, with the number of times it occurs."""
    return df.groupBy(*_cols(df)).agg(F.count(F.lit(1)).alias(name))


def duplicate_row_groups(df: DataFrame) -> DataFrame:
    """Distinct rows that occur at least twice, with their number of copies."""
    return row_multiplicity(df).where(F.col(COPIES) >= 2)


def duplicate_counts(df: DataFrame) -> DataFrame:
    """One row: duplicates_removed (surplus copies) and unique_rows_kept."""
    m = row_multiplicity(df, "__n")
    return m.agg(
        F.coalesce(F.sum("__n") - F.count(F.lit(1)), F.lit(0)).cast("long").alias("duplicates_removed"),
        F.count(F.lit(1)).cast("long").alias("unique_rows_kept"),
    )


def normalized_duplicates(df: DataFrame, report: list[str]) -> DataFrame:
    """Rows that become equal once text is trimmed and lower-cased, from at least two raw rows.

    ``report`` names columns of the normalized row to return.  Output:
    those columns, ``raw_variants`` (distinct raw rows) and ``rows`` (all raw
    rows, repeats included).
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    raw = row_multiplicity(df, "__n")
    norm = raw.select(
        *[
            (normalize_label(F.col(f"`{c}`")) if isinstance(types[c], T.StringType) else F.col(f"`{c}`")).alias(c)
            for c in df.columns
        ],
        "__n",
    )
    grouped = norm.groupBy(*_cols(df)).agg(
        F.count(F.lit(1)).alias("raw_variants"), F.sum("__n").cast("long").alias("rows")
    )
    return grouped.where(F.col("raw_variants") >= 2).select(*report, "raw_variants", "rows")


def conflicting_versions(df: DataFrame, key: str, label: str) -> DataFrame:
    """Keys (non-NULL) with at least two distinct rows: versions, total rows, sorted distinct labels."""
    rows = row_multiplicity(df.where(F.col(key).isNotNull()), "__n")
    return (
        rows.groupBy(key)
        .agg(
            F.count(F.lit(1)).cast("long").alias("distinct_versions"),
            F.sum("__n").cast("long").alias("total_rows"),
            F.array_sort(F.collect_set(label)).alias("statuses"),
        )
        .where(F.col("distinct_versions") >= 2)
    )
