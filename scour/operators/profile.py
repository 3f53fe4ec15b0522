"""Column profiles: missing values, distinct counts, ranges, value frequencies and previews.

Profiles of many columns are computed in one pass: either one global
aggregate (fixed-size buffers per column) or one unpivot into
(column, value) pairs that partial aggregation collapses before the
shuffle.  Results have one row per column or per frequent value, never one
row per input row on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import value_text
from .stats import value_counts_long

FLOATS = (T.DoubleType, T.FloatType)


def _ref(c: str):
    return F.col(f"`{c}`")


def type_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


def null_profile(df: DataFrame, nan_is_missing: bool = True) -> DataFrame:
    """(position, column_name, missing) per column: NULL cells, plus NaN in float columns."""
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        miss = _ref(f.name).isNull()
        if nan_is_missing and isinstance(f.dataType, FLOATS):
            miss = miss | F.isnan(_ref(f.name))
        aggs.append(F.count_if(miss).alias(f"m{i}"))
    if not fields:
        return df.sparkSession.createDataFrame([], "position int, column_name string, missing bigint")
    row = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("missing"))
                for i, f in enumerate(fields)
            ]
        )
    )
    return row.select(stacked.alias("s")).select("s.position", "s.column_name", F.col("s.missing").cast("long").alias("missing"))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: position, name, type, NULL cells, exact distinct non-NULL values, min and max as text.

    Min and max use the column's own order (numbers numerically, text by code
    point).  Distinct values come from one unpivoted count over all columns.
    """
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        c = _ref(f.name)
        aggs += [
            F.count_if(c.isNull()).alias(f"n{i}"),
            value_text(F.min(c), f.dataType).alias(f"lo{i}"),
            value_text(F.max(c), f.dataType).alias(f"hi{i}"),
        ]
    basics = df.agg(*aggs).select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("position"),
                        F.lit(f.name).alias("column_name"),
                        F.lit(type_name(f.dataType)).alias("data_type"),
                        F.col(f"n{i}").cast("long").alias("nulls"),
                        F.col(f"lo{i}").alias("min_value"),
                        F.col(f"hi{i}").alias("max_value"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        ).alias("s")
    ).select("s.*")

    def key_of(c, t):
        # -0.0 and 0.0 are one value; any other value keeps its exact text.
        if isinstance(t, FLOATS):
            return F.when(_ref(c) == 0, F.lit("0.0")).otherwise(_ref(c).cast("string"))
        return _ref(c).cast("string")

    distinct = (
        value_counts_long(df, [f.name for f in fields], text_of=key_of)
        .where(F.col("value").isNotNull())
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).cast("long").alias("distinct_values"))
    )
    return (
        basics.join(distinct, on="column_name", how="left")
        .select(
            "position",
            "column_name",
            "data_type",
            "nulls",
            F.coalesce("distinct_values", F.lit(0).cast("long")).alias("distinct_values"),
            "min_value",
            "max_value",
        )
    )


def value_frequencies(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value as text, occurrences) for every value of each column, NULL included."""
    return value_counts_long(df, columns).select(
        "column_name", "value", F.col("occurrences").cast("long").alias("occurrences")
    )


def top_values(df: DataFrame, columns: list[str], k: int = 3) -> DataFrame:
    """Per column, the non-NULL values whose count is among the ``k`` highest distinct counts (ties kept).

    Ranking runs over the distinct counts of a column, not its values: a
    column has at most about sqrt(2N) distinct counts, so the window is small.
    """
    counts = value_frequencies(df, columns).where(F.col("value").isNotNull())
    levels = counts.select("column_name", "occurrences").distinct()
    w = Window.partitionBy("column_name").orderBy(F.col("occurrences").desc())
    ranked = levels.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)
    return counts.join(ranked, on=["column_name", "occurrences"]).select(
        "column_name", "value", "occurrences", F.col("rank").cast("int")
    )


def approx_distinct_profile(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """(column_name, approx_distinct) per column from mergeable HLL sketches in one aggregate.

    With ``lg_config_k`` = 14 the relative standard error is about 0.8%.  The
    sketches are compact objects merged across tasks, so the cost is one scan
    and a tiny final merge whatever the number of rows.
    """
    fields = df.schema.fields

    def sketchable(f):
        c = _ref(f.name)
        if isinstance(f.dataType, T.StringType):
            # The sketch skips empty text, which is a value like any other.
            return F.concat(F.lit("="), c)
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.BinaryType)):
            return c
        if isinstance(f.dataType, (T.ByteType, T.ShortType)):
            return c.cast("int")
        if isinstance(f.dataType, FLOATS):
            # 0.0 and -0.0 are one value
            return F.when(c == 0, F.lit("0.0")).otherwise(c.cast("string"))
        return c.cast("string")

    aggs = [F.hll_sketch_agg(sketchable(f), lg_config_k).alias(f"d{i}") for i, f in enumerate(fields)]
    return df.agg(*aggs).select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.hll_sketch_estimate(F.col(f"d{i}")).cast("long").alias("approx_distinct"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        ).alias("s")
    ).select("s.*")


def frequent_values(df: DataFrame, columns: list[str], support: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Values of each column occurring in more than ``support`` of all rows, with approximate counts.

    Every row feeds one mergeable sketch per column, whatever the size of the
    table.  A sketch tracks ``tracked`` values, which puts its counts within
    about ``3.5 / tracked`` of the number of rows.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    texts = df.select(*[value_text(_ref(c), types[c]).alias(f"v{i}") for i, c in enumerate(columns)])
    # No more than 1 / support values can lie above the support; twice as many leave room for the error.
    most = int(2 / support)
    tops = [F.expr(f"approx_top_k(v{i}, {most}, {tracked})").alias(f"t{i}") for i in range(len(columns))]
    found = texts.agg(F.count("*").alias("n"), *tops)
    named = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"t{i}").alias("top")) for i, c in enumerate(columns)])
    return (
        found.select("n", F.explode(named).alias("c"))
        .select("n", "c.column_name", F.explode("c.top").alias("top"))
        .where(F.col("top.item").isNotNull() & (F.col("top.count") > F.lit(support) * F.col("n")))
        .select("column_name", F.col("top.item").alias("value"), F.col("top.count").alias("approx_occurrences"))
    )


def preview_rows(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``order_by`` (NULL last): a repeatable head."""
    return df.orderBy(F.col(order_by).asc_nulls_last()).limit(n)
