"""Filling NULLs: a constant, the median or the mode of each column.

Statistics for all columns come from at most two jobs (one global aggregate
for NULL counts and medians, one unpivoted count for modes); the fill itself
is one projection of ``coalesce`` expressions with typed literals, so it
never changes a non-NULL cell and never replaces NaN.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Callable
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..rules import RuleError
from .columns import drop_null_rows
from .stats import DEFAULT_ACCURACY, exact_medians, modes

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_INT_RANGES = {
    T.ByteType: (-(2**7), 2**7 - 1),
    T.ShortType: (-(2**15), 2**15 - 1),
    T.IntegerType: (-(2**31), 2**31 - 1),
    T.LongType: (-(2**63), 2**63 - 1),
}


#: Finds fill values: the rows, the columns that get a median and those that get a mode -> column to value or None.
FillValues = Callable[[DataFrame, list[str], list[str]], dict[str, object]]


@dataclass
class Imputation:
    column: str
    method: str  # 'category', 'median' or 'mode'
    value: object
    nulls_found: int


@dataclass
class NullReport:
    rows_dropped_by_null: dict[str, int] = field(default_factory=dict)
    imputations: list[Imputation] = field(default_factory=list)


def format_value(v: object) -> str | None:
    """A fill value as text: numbers in plain decimal notation, doubles with a decimal."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return repr(v)
        text = format(Decimal(repr(v)), "f")
        return text if "." in text else text + ".0"
    if isinstance(v, (_dt.date, _dt.datetime)):
        return v.isoformat()
    return str(v)


def check_constant(column: str, value: str | None, dtype: T.DataType) -> None:
    """Fail before any job runs when a constant cannot be stored in its column."""
    if value is None:
        raise RuleError(f"fill_constant for {column!r} has no value")
    if isinstance(dtype, T.StringType):
        return
    text = value.strip()
    for kind, (lo, hi) in _INT_RANGES.items():
        if isinstance(dtype, kind):
            ok = text.lstrip("+-").isdigit() and text[:1] in "+-0123456789" and lo <= int(text) <= hi
            if not ok:
                raise RuleError(f"constant {value!r} does not fit {column!r} ({dtype.simpleString()})")
            return
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        try:
            float(text)
        except ValueError:
            raise RuleError(f"constant {value!r} does not fit {column!r} ({dtype.simpleString()})") from None
        return
    if isinstance(dtype, T.DateType):
        try:
            _dt.date.fromisoformat(text)
        except ValueError:
            raise RuleError(f"constant {value!r} does not fit {column!r} (date)") from None
        return
    if isinstance(dtype, T.BooleanType):
        if text.lower() not in ("true", "false"):
            raise RuleError(f"constant {value!r} does not fit {column!r} (boolean)")
        return


def _typed(value: object, dtype: T.DataType):
    return F.lit(value).cast(dtype)


def apply_fills(df: DataFrame, fills: dict[str, object]) -> DataFrame:
    """One projection replacing NULLs of each column with its typed fill value."""
    if not fills:
        return df
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for c in df.columns:
        ref = F.col(f"`{c}`")
        if c in fills and fills[c] is not None:
            cols.append(F.coalesce(ref, _typed(fills[c], types[c])).alias(c))
        else:
            cols.append(ref)
    return df.select(*cols)


def impute_constant(df: DataFrame, constants: dict[str, str]) -> DataFrame:
    """NULLs of each column replaced by its constant (checked against the column type first)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    present = {c: v for c, v in constants.items() if c in types}
    for c, v in present.items():
        check_constant(c, v, types[c])
    return apply_fills(df, present)


def _check_numeric(df: DataFrame, columns: list[str]) -> None:
    types = {f.name: f.dataType for f in df.schema.fields}
    bad = [c for c in columns if c in types and not isinstance(types[c], NUMERIC)]
    if bad:
        raise RuleError("median needs numeric columns: " + ", ".join(bad))


def median_values(df: DataFrame, columns: list[str], exact: bool = False, accuracy: int = DEFAULT_ACCURACY) -> dict:
    """Median of each column as an observed value (NULL and NaN ignored); None for no values.

    ``exact`` gives the value at rank ceil(n/2), from a few jobs however many
    columns there are; otherwise the rank is within n / accuracy of it, from
    one mergeable sketch per column in one job.
    """
    _check_numeric(df, columns)
    if not columns:
        return {}
    types = {f.name: f.dataType for f in df.schema.fields}
    if exact:
        return {c: _as_type(v, types[c]) for c, v in exact_medians(df, columns, accuracy).items()}
    aggs = []
    for i, c in enumerate(columns):
        ref = F.col(f"`{c}`")
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            ref = F.nanvl(ref, F.lit(None).cast(types[c]))
        aggs.append(F.percentile_approx(ref, 0.5, accuracy).alias(f"m{i}"))
    row = df.agg(*aggs).collect()[0]
    return {c: _as_type(row[f"m{i}"], types[c]) for i, c in enumerate(columns)}


def _as_type(v, dtype):
    if v is None:
        return None
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return int(v)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return float(v)
    return v


def impute_median(df: DataFrame, columns: list[str], exact: bool = False) -> DataFrame:
    present = [c for c in dict.fromkeys(columns) if c in df.columns]
    return apply_fills(df, median_values(df, present, exact=exact))


def mode_values(df: DataFrame, columns: list[str]) -> dict[str, object]:
    """Most frequent value per column, NULL counted; None where NULL alone is most frequent."""
    types = {f.name: f.dataType for f in df.schema.fields}
    found = modes(df, columns)
    return {c: (None if found[c][0] is None else _from_text(found[c][0], types[c])) for c in columns}


def typed_value(value: float | str | None, dtype: T.DataType) -> object:
    """A statistic, found as a number or a text, as a value of its column's type."""
    return None if value is None else _from_text(value, dtype) if isinstance(value, str) else _as_type(value, dtype)


def _from_text(text: str, dtype: T.DataType):
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return int(text)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return float(text)
    if isinstance(dtype, T.DateType):
        return _dt.date.fromisoformat(text)
    if isinstance(dtype, T.BooleanType):
        return text == "true"
    return text


def impute_mode(df: DataFrame, columns: list[str]) -> DataFrame:
    present = [c for c in dict.fromkeys(columns) if c in df.columns]
    return apply_fills(df, mode_values(df, present))


def plan_fills(
    df: DataFrame,
    constants: dict[str, str],
    medians: list[str],
    mode_cols: list[str],
    exact_median: bool = False,
    accuracy: int = DEFAULT_ACCURACY,
    fill_values: FillValues | None = None,
) -> tuple[dict[str, object], list[Imputation]]:
    """Decide every fill value from one snapshot of ``df``.

    A column under several strategies gets the first that applies, in the
    order constant, median, mode; later ones would find no NULLs.  Returns the
    fill values and one :class:`Imputation` per column that had NULLs and was
    filled.  ``fill_values`` finds medians and modes elsewhere than in ``df``.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    constants = {c: v for c, v in constants.items() if c in types}
    for c, v in constants.items():
        check_constant(c, v, types[c])
    medians = [c for c in dict.fromkeys(medians) if c in types and c not in constants]
    _check_numeric(df, medians)
    mode_cols = [c for c in dict.fromkeys(mode_cols) if c in types and c not in constants]

    null_cols = list(dict.fromkeys([*constants, *medians, *mode_cols]))
    aggs = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(null_cols)]
    elsewhere = fill_values(df, medians, [c for c in mode_cols if c not in medians]) if fill_values else None
    if not exact_median and elsewhere is None:
        for i, c in enumerate(medians):
            ref = F.col(f"`{c}`")
            if isinstance(types[c], (T.DoubleType, T.FloatType)):
                ref = F.nanvl(ref, F.lit(None).cast(types[c]))
            aggs.append(F.percentile_approx(ref, 0.5, accuracy).alias(f"m{i}"))
    row = df.agg(*aggs).collect()[0] if aggs else None
    nulls = {c: row[f"n{i}"] for i, c in enumerate(null_cols)} if row else {}
    if elsewhere is not None:
        median_of = elsewhere
    elif exact_median:
        median_of = median_values(df, [c for c in medians if nulls[c] > 0], exact=True)
    else:
        median_of = {c: _as_type(row[f"m{i}"], types[c]) for i, c in enumerate(medians)}

    fills: dict[str, object] = {}
    report: list[Imputation] = []
    for c, v in constants.items():
        if nulls[c] > 0:
            fills[c] = v
            report.append(Imputation(c, "category", v, nulls[c]))
    for c in medians:
        m = median_of.get(c)
        if nulls[c] > 0 and m is not None:
            fills[c] = m
            report.append(Imputation(c, "median", m, nulls[c]))
    pending = [c for c in mode_cols if c not in fills and nulls[c] > 0]
    mode_of = mode_values(df, pending) if elsewhere is None else {c: elsewhere.get(c) for c in pending}
    for c, m in mode_of.items():
        if m is not None:
            fills[c] = m
            report.append(Imputation(c, "mode", m, nulls[c]))
    return fills, report


def handle_nulls(
    df: DataFrame,
    required: list[str] = (),
    constants: dict[str, str] | None = None,
    medians: list[str] = (),
    mode_cols: list[str] = (),
    exact_median: bool = False,
) -> tuple[DataFrame, list[Imputation]]:
    """Drop rows NULL in a required column, then fill by constant, median and mode.

    Statistics are taken over the rows that remain.  ``df`` is read by the
    statistics jobs and again by the result, so persist it first when it is
    expensive to compute.
    """
    kept = drop_null_rows(df, list(required))
    fills, report = plan_fills(kept, constants or {}, list(medians), list(mode_cols), exact_median)
    return apply_fills(kept, fills), report
