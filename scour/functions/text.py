"""Text helpers shared by the jobs: edge white space, normalized labels, numbers as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode white space (plus the ASCII separators \x1c-\x1f) at either end of a text.
_EDGE_WS = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space of any kind from both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def normalize_label(c: Column | str) -> Column:
    """Edge white space removed and lower-cased: merges case and spacing variants."""
    return F.lower(strip_ws(c))


def _strip_fraction_zeros(s: Column) -> Column:
    # "12.3400" -> "12.34", "12.000" -> "12.0"
    return F.regexp_replace(F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1"), r"\.$", ".0")


def double_text(c: Column | str) -> Column:
    """A double as plain decimal text: no exponent, at least one decimal (``2.0``)."""
    x = _col(c)
    plain_range = (F.abs(x) >= F.lit(1e-3)) & (F.abs(x) < F.lit(1e7))
    big = _strip_fraction_zeros(x.try_cast(T.DecimalType(38, 10)).cast("string"))
    huge = F.concat(x.try_cast(T.DecimalType(38, 0)).cast("string"), F.lit(".0"))
    tiny = _strip_fraction_zeros(x.try_cast(T.DecimalType(38, 37)).cast("string"))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), x.cast("string"))
        .when((x == 0) | plain_range, x.cast("string"))
        .when(F.abs(x) >= F.lit(1e7), F.coalesce(big, huge, x.cast("string")))
        .otherwise(F.coalesce(tiny, x.cast("string")))
    )


def value_text(c: Column | str, dtype: T.DataType) -> Column:
    """Any value as text; numbers as plain decimal text (integers without a point)."""
    x = _col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return double_text(x.cast("double"))
    if isinstance(dtype, T.DecimalType):
        return x.cast("string")
    if isinstance(dtype, T.StringType):
        return x
    return x.cast("string")
