"""Quantiles and modes, computed without sending a whole column or group to one task.

Exact quantiles use a two-pass narrowing: a mergeable ``percentile_approx``
sketch (partial aggregation, so a hot group is summarised on many tasks)
brackets each target rank, and only the few values inside the bracket are
ranked exactly with a window.  The bracket holds about ``4 / accuracy`` of
a group's values, so the windowed step stays small however large a group
gets.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint, stored

DEFAULT_ACCURACY = 10000


def _numeric_value(df: DataFrame, value: str) -> Column:
    dtype = df.schema[value].dataType
    c = F.col(value)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.nanvl(c, F.lit(None).cast(dtype))
    return c


def approx_quantiles(
    df: DataFrame, value: str, qs: list[float], groups: list[str] | None = None, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Per group: ``n`` (non-NULL, non-NaN values) and one observed value per quantile.

    Each value's rank is within ``n / accuracy`` of the target rank.
    """
    groups = groups or []
    v = _numeric_value(df, value)
    base = df.select(*groups, v.alias("__v")).where(F.col("__v").isNotNull())
    agg = base.groupBy(*groups).agg(
        F.count("*").alias("n"), F.percentile_approx("__v", qs, accuracy).alias("__q")
    )
    return agg.select(*groups, "n", *[F.col("__q")[i].alias(f"q{i}") for i in range(len(qs))])


def join_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL (a NULL group is a group of its own)."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    return left.join(renamed, on=cond, how=how).drop(*[f"__r_{k}" for k in keys])


def exact_quantiles(
    df: DataFrame, value: str, qs: list[float], groups: list[str] | None = None, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Per group: ``n`` and, for each q, the value at ascending rank ``ceil(q * n)`` (an observed value).

    NULL and NaN are ignored.  Output columns: groups, ``n``, ``q0``, ``q1``, ...
    """
    if not groups:
        # The whole table is one group: give it a constant key and drop it afterwards.
        keyed = df.select(F.col(value), F.lit(0).alias("__all"))
        return exact_quantiles(keyed, value, qs, ["__all"], accuracy).drop("__all")
    v = _numeric_value(df, value)
    # The input is read by the sketch and by the bracketing join; materialize the
    # narrow projection once so an expensive input is not computed twice.
    base = checkpoint(df.select(*groups, v.alias("__v")).where(F.col("__v").isNotNull()))
    delta = 3.0 / accuracy
    probes = []
    for q in qs:
        probes += [max(0.0, q - delta), min(1.0, q + delta)]
    sketch = base.groupBy(*groups).agg(F.count("*").alias("n"), F.percentile_approx("__v", probes, accuracy).alias("__p"))
    brackets = sketch.select(
        *groups,
        "n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("qi"),
                        F.col("__p")[2 * i].alias("lo"),
                        F.col("__p")[2 * i + 1].alias("hi"),
                        F.ceil(F.lit(q) * F.col("n")).cast("long").alias("k"),
                    )
                    for i, q in enumerate(qs)
                ]
            )
        ).alias("b"),
    ).select(*groups, "n", "b.*")
    # One row per group and quantile: read back with a known size, it is broadcast unless there are very many
    # groups, so the rows of a large group stay spread over all tasks.
    brackets = stored(brackets, "brackets")
    if groups == ["__all"]:
        brackets = F.broadcast(brackets)
    joined = join_keys(base, brackets, groups)
    below = joined.groupBy(*groups, "qi").agg(F.count_if(F.col("__v") < F.col("lo")).alias("below"))
    inside = (
        joined.where((F.col("__v") >= F.col("lo")) & (F.col("__v") <= F.col("hi")))
        .groupBy(*groups, "qi", "__v")
        .agg(F.count("*").alias("cnt"))
    )
    w = Window.partitionBy(*groups, "qi").orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (
        join_keys(join_keys(inside, below, [*groups, "qi"]), brackets.select(*groups, "qi", "k"), [*groups, "qi"])
        .withColumn("cum", F.col("below") + F.sum("cnt").over(w))
        .where(F.col("cum") >= F.col("k"))
        .groupBy(*groups, "qi")
        .agg(F.min("__v").alias("qv"))
    )
    result = brackets.where("qi = 0").select(*groups, "n")
    pivot = ranked.groupBy(*groups).agg(
        *[F.max(F.when(F.col("qi") == i, F.col("qv"))).alias(f"q{i}") for i in range(len(qs))]
    )
    return join_keys(result, pivot, groups, how="left")


@dataclass
class _Search:
    """A median lies strictly between ``low`` and ``high`` (None: no bound yet)."""

    low: object = None
    high: object = None
    upto_low: int = 0
    below_high: int | None = None
    share: float = 0.5
    nearest: object = None

    def probes(self, column: str, accuracy: int) -> Column:
        """Values between the bounds near the ``share`` at which the median lies, from a sketch."""
        value = F.col(column)
        if self.low is not None:
            value = F.when(F.col(column) > self.low, value)
        if self.high is not None:
            value = F.when(F.col(column) < self.high, value)
        margin = 3.0 / accuracy
        shares = [max(0.0, self.share - margin), self.share, min(1.0, self.share + margin)]
        if not isinstance(self.nearest, Decimal):
            return F.percentile_approx(value, shares, accuracy)
        # Sketches hold doubles, which round long numbers but not their small distances from a value nearby.
        return F.transform(F.percentile_approx(value - self.nearest, shares, accuracy), lambda distance: distance + self.nearest)

    def narrow(self, n: int, counted: list[tuple[object, int, int]]) -> tuple[bool, object]:
        """Whether one of the ascending (value, values below it, values up to it) is the median of ``n``, and which."""
        rank = (n + 1) // 2
        for value, below, upto in counted:
            self.nearest = value
            if upto < rank:
                self.low, self.upto_low = value, upto
            elif below < rank:
                return True, value
            else:
                self.high, self.below_high = value, below
                break
        end = n if self.below_high is None else self.below_high
        self.share = (rank - self.upto_low) / (end - self.upto_low)
        return False, None


def exact_medians(df: DataFrame, columns: list[str], accuracy: int = DEFAULT_ACCURACY) -> dict[str, object]:
    """The value at rank ``ceil(n / 2)`` of each column, NULL and NaN ignored; None for a column without values.

    All columns are searched together.  A round takes three values near each
    median from a sketch and counts exactly what lies below them; the next one
    looks only between the two that enclose the median.  Rounds are plain
    aggregates, so nothing is stored, sorted or sent whole to one task, and a
    round leaves less than a thousandth of the values to look at.
    """
    names = {f"m{i}": c for i, c in enumerate(columns)}
    renamed = df.select(*[F.col(f"`{c}`").alias(m) for m, c in names.items()])
    long = [m for m in names if isinstance(renamed.schema[m].dataType, T.LongType)]
    renamed = renamed.withColumns({m: F.col(m).cast("decimal(20,0)") for m in long})
    values = renamed.select(*[_numeric_value(renamed, m).alias(m) for m in names])
    medians: dict[str, object] = dict.fromkeys(columns)
    searches = {m: _Search() for m in names}
    while searches:
        near = values.agg(*[search.probes(m, accuracy).alias(m) for m, search in searches.items()]).first()
        probes = {m: sorted(set(near[m])) for m in searches if near[m]}
        below = [F.count_if(F.col(m) < p).alias(f"{m}_below{i}") for m, found in probes.items() for i, p in enumerate(found)]
        upto = [F.count_if(F.col(m) <= p).alias(f"{m}_upto{i}") for m, found in probes.items() for i, p in enumerate(found)]
        counts = values.agg(F.count("*"), *[F.count(m).alias(m) for m in probes], *below, *upto).first()
        left = {}
        for m, found in probes.items():
            counted = [(p, counts[f"{m}_below{i}"], counts[f"{m}_upto{i}"]) for i, p in enumerate(found)]
            done, median = searches[m].narrow(counts[m], counted)
            if done:
                medians[names[m]] = median
            else:
                left[m] = searches[m]
        searches = left
    return medians


def value_pairs(df: DataFrame, columns: list[str], text_of=None) -> DataFrame:
    """Unpivot: one (column_name, value-as-text) row per listed column per input row."""
    from ..functions.text import value_text

    text_of = text_of or (lambda c, t: value_text(F.col(f"`{c}`"), t))
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), text_of(c, types[c]).alias("value")) for c in columns])
    )
    return df.select(pairs.alias("p")).select("p.column_name", "p.value")


def value_counts_long(df: DataFrame, columns: list[str], text_of=None) -> DataFrame:
    """(column_name, value, occurrences) for each listed column, NULL counted as a value.

    All columns are counted in one pass and one shuffle: each row is unpivoted
    into (column, value-as-text) pairs that a partial aggregation collapses on
    the map side before anything is exchanged.
    """
    return value_pairs(df, columns, text_of).groupBy("column_name", "value").agg(F.count("*").alias("occurrences"))


def modes(df: DataFrame, columns: list[str]) -> dict[str, tuple[object, int, int]]:
    """Most frequent value per column with NULL counted as a value.

    Returns column -> (winner as text or None, winner count, NULL count).  The
    winner is None when NULL alone is most frequent; among tied values the
    smallest text wins, so the choice does not depend on partitioning.
    """
    if not columns:
        return {}
    out = most_frequent(value_counts_long(df, columns, text_of=lambda c, t: F.col(f"`{c}`").cast("string")))
    for c in columns:
        out.setdefault(c, (None, 0, 0))
    return out


def most_frequent(counts: DataFrame) -> dict[str, tuple[object, int, int]]:
    """:func:`modes` from the counts of all values (column_name, value, occurrences)."""
    best = counts.groupBy("column_name").agg(
        F.min(
            F.struct(
                (-F.col("occurrences")).alias("neg"),
                F.col("value").isNull().alias("is_null"),
                F.col("value").alias("value"),
            )
        ).alias("best"),
        F.sum(F.when(F.col("value").isNull(), F.col("occurrences")).otherwise(0)).alias("nulls"),
    )
    out = {}
    for r in best.collect():
        b = r["best"]
        winner = None if b["is_null"] else b["value"]
        out[r["column_name"]] = (winner, -b["neg"], r["nulls"])
    return out
