"""Cleaning a table that arrives in deliveries, without rereading earlier ones.

Fill values should be those of all rows so far, not of the rows that happen to
come together.  Each delivery therefore leaves its statistics behind: a quantile
sketch for each column filled with its median, and the counts of all values for
each column filled with its mode.  Both can be merged, so the next delivery reads
those instead of the rows.  A digest of every row tells rows that were delivered
before.

Statistics are kept by delivery number.  A delivery that is cleaned again, after
a failure, replaces its own and sees only those before it, so it gives the same
rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.columns import standardize_names
from ..operators.nulls import typed_value
from ..operators.stats import most_frequent, value_counts_long
from ..rules import RuleSet
from .clean import CleanResult, clean_table

#: Size of a quantile sketch; the largest there is, for a rank within 1/20,000 of the rows.
SKETCH = 65535


class Statistics:
    """The statistics of one delivery and all before it, kept under ``path``."""

    def __init__(self, path: str, delivery: int):
        self.path, self.delivery = path.rstrip("/"), delivery

    def _merged(self, kind: str, own: DataFrame) -> DataFrame:
        """``own`` stored as this delivery's, together with what earlier deliveries have stored."""
        own.write.mode("overwrite").parquet(f"{self.path}/{kind}/delivery={self.delivery}")
        known = own.sparkSession.read.schema(T.StructType([*own.schema.fields, T.StructField("delivery", T.LongType())]))
        return known.parquet(f"{self.path}/{kind}").where(F.col("delivery") <= self.delivery).drop("delivery")

    def fill_values(self, kept: DataFrame, medians: list[str], modes: list[str]) -> dict[str, object]:
        """The median or mode of each column over all deliveries; None where there is none."""
        types, found = {f.name: f.dataType for f in kept.schema.fields}, {}
        if medians:
            number = lambda c: F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double"))
            sketches = kept.agg(*[F.kll_sketch_agg_double(number(c), F.lit(SKETCH)).alias(f"s{i}") for i, c in enumerate(medians)])
            named = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"s{i}").alias("sketch")) for i, c in enumerate(medians)])
            own = sketches.select(F.inline(named)).where(F.kll_sketch_get_n_double("sketch") > 0)
            merged = self._merged("medians", own).groupBy("column_name").agg(F.kll_merge_agg_double("sketch").alias("sketch"))
            rows = merged.select("column_name", F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("value")).collect()
            found |= {r["column_name"]: typed_value(r["value"], types[r["column_name"]]) for r in rows if r["column_name"] in medians}
        if modes:
            own = value_counts_long(kept, modes, text_of=lambda c, t: F.col(f"`{c}`").cast("string"))
            counts = self._merged("modes", own).groupBy("column_name", "value").agg(F.sum("occurrences").alias("occurrences"))
            winners = most_frequent(counts.where(F.col("column_name").isin(modes)))
            found |= {c: typed_value(value, types[c]) for c, (value, _, _) in winners.items()}
        return found

    def new_rows(self, df: DataFrame) -> DataFrame:
        """The rows of ``df`` that no earlier delivery had."""
        digest = F.md5(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"}))
        marked = df.withColumn("__digest", digest)
        seen = self._merged("rows", marked.select(F.col("__digest").alias("digest"), F.lit(self.delivery).alias("first")).distinct())
        earlier = seen.where(F.col("first") < self.delivery)
        return marked.join(earlier, on=marked["__digest"] == earlier["digest"], how="left_anti").drop("__digest")


def clean_delivery(df: DataFrame, rules: RuleSet, state: str, delivery: int, **options) -> CleanResult:
    """Clean one delivery; fills are those of all rows up to it, and rows delivered before are left out.

    ``state`` is the folder that holds the statistics of this table's
    deliveries, which are numbered upwards.  ``options`` are those of
    :func:`~scour.plans.clean.clean_table`.
    """
    statistics = Statistics(state, delivery)
    table, _ = standardize_names(df)
    return clean_table(statistics.new_rows(table), rules, fill_values=statistics.fill_values, **options)
