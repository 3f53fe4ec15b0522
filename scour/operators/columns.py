"""Column-level operators: renaming, checking, dropping, ordering, NULL-row removal.

All of them are projections or one filter, so Catalyst folds them into the
surrounding stage; none of them shuffles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import resolve_names


class MissingColumnsError(ValueError):
    """Columns named by rules are absent from the table."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("columns not found in the table: " + ", ".join(missing))


def standardize_names(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Rename every column to standardized snake case; return the table and the name map.

    Renaming is positional (one ``toDF``), so names that differ only in case,
    or that contain dots or backticks, are handled exactly.
    """
    raw = df.columns
    new = resolve_names(raw)
    return df.toDF(*new), dict(zip(raw, new))


def require_columns(df: DataFrame, columns: list[str]) -> None:
    """Fail, naming all of them, when any of ``columns`` is not exactly a column of ``df``."""
    present = set(df.columns)
    missing = [c for c in dict.fromkeys(columns) if c not in present]
    if missing:
        raise MissingColumnsError(missing)


def missing_columns(df: DataFrame, columns: list[str]) -> list[str]:
    present = set(df.columns)
    return [c for c in dict.fromkeys(columns) if c not in present]


def drop_columns(df: DataFrame, columns: list[str]) -> tuple[DataFrame, list[str]]:
    """Drop the listed columns that exist; return the table and what was dropped."""
    present = set(df.columns)
    dropped = [c for c in dict.fromkeys(columns) if c in present]
    keep = [c for c in df.columns if c not in set(dropped)]
    return df.select(*[F.col(f"`{c}`") for c in keep]), dropped


def sort_columns(df: DataFrame) -> DataFrame:
    """Columns ordered by name in code-point order (Python's string order)."""
    return df.select(*[F.col(f"`{c}`") for c in sorted(df.columns)])


def not_null_all(columns: list[str]):
    """A predicate true when every listed column is non-NULL (NaN and empty text count as values)."""
    return reduce(lambda a, b: a & b, [F.col(f"`{c}`").isNotNull() for c in columns], F.lit(True))


def drop_null_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that are non-NULL in every listed column; one filter that reaches the scan."""
    cols = [c for c in dict.fromkeys(columns) if c in set(df.columns)]
    if not cols:
        return df
    return df.filter(not_null_all(cols))


def first_null_column(columns: list[str]):
    """The first of ``columns`` (in list order) that is NULL in the row, else NULL."""
    expr = F.lit(None).cast("string")
    for c in reversed(columns):
        expr = F.when(F.col(f"`{c}`").isNull(), F.lit(c)).otherwise(expr)
    return expr
