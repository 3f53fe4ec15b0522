"""Column types inferred from text, without changing any value.

A column has the first type that fits all of its values, so one misfit
anywhere decides.  Texts that a type would alter, such as ``0127`` as a
number, do not fit it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.stats import value_pairs

_INTEGER = r"\A-?(?:0|[1-9][0-9]*)\z"
_DECIMAL = r"\A-?(0|[1-9][0-9]*)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z"
_DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"

NUMERIC = ("int", "bigint", "double")


def _significant(text: Column) -> Column:
    """A decimal number as its digits without outer zeros and the power of ten of the last one."""
    fraction, power = F.regexp_extract(text, _DECIMAL, 2), F.regexp_extract(text, _DECIMAL, 3)
    digits = F.regexp_replace(F.concat(F.regexp_extract(text, _DECIMAL, 1), fraction), r"\A0+", "")
    kept = F.regexp_replace(digits, r"0+\z", "")
    exponent = F.when(power == "", F.lit(0)).otherwise(power.try_cast("int"))
    last = exponent - F.length(fraction) + F.length(digits) - F.length(kept)
    return F.struct(kept.alias("digits"), F.when(kept == "", F.lit(0)).otherwise(last).alias("power"))


def _fits(value: Column) -> dict[str, Column]:
    """Whether a text is a value of each type, in the order in which types are tried."""
    number = value.try_cast("double")
    read = _significant(value)
    # Up to 15 digits always survive as a double; for more, see what the double is written as.
    short = (F.length(read["digits"]) <= 15) & F.abs(number).between(1e-300, 1e300)
    exact = short | (read == _significant(number.cast("string")))
    day = value.rlike(_DAY) & F.substring(value, 1, 10).try_cast("date").isNotNull()
    return {
        "int": value.rlike(_INTEGER) & value.try_cast("int").isNotNull(),
        "bigint": value.rlike(_INTEGER) & value.try_cast("bigint").isNotNull(),
        "double": (value == "NaN") | (value.rlike(_DECIMAL) & F.coalesce(exact, F.lit(False))),
        "boolean": F.lower(value).isin("true", "false"),
        "date": day & (F.length(value) == 10),
        "timestamp": day & value.rlike(_DAY + _TIME),
    }


def infer_types(table: DataFrame) -> DataFrame:
    """(column_name, filled, data_type) per text column: its non-NULL values and the first type that fits them all.

    A column without values is text.
    """
    pairs = value_pairs(table, table.columns, text_of=lambda c, _: F.col(f"`{c}`"))
    fits = _fits(F.col("value"))
    found = pairs.where(F.col("value").isNotNull()).groupBy("column_name").agg(
        F.count("value").alias("filled"), *[F.bool_and(fit).alias(name) for name, fit in fits.items()]
    )
    names = table.sparkSession.createDataFrame([(c,) for c in table.columns], "column_name string")
    first = F.coalesce(*[F.when(F.col(name), F.lit(name)) for name in fits], F.lit("string"))
    return names.join(found, on="column_name", how="left").select(
        "column_name", F.coalesce("filled", F.lit(0)).cast("long").alias("filled"), first.alias("data_type")
    )


def as_numbers(table: DataFrame, types: DataFrame, numeric_if_empty: list[str] = ()) -> DataFrame:
    """``table`` with the columns that ``types`` finds numeric as numbers; everything else stays text.

    Columns in ``numeric_if_empty`` become doubles if they have no values.
    """
    found = {r["column_name"]: r for r in types.collect()}  # one row per column

    def typed(name: str) -> Column:
        kind = found[name]["data_type"]
        if not found[name]["filled"] and name in numeric_if_empty:
            kind = "double"
        column = F.col(f"`{name}`")
        return column.cast(kind).alias(name) if kind in NUMERIC else column

    return table.select(*[typed(c) for c in table.columns])
