"""Mixing sources to target weights by repeating documents.

Words are summed per source, each source gets a target share of all words,
and every document of a source is repeated at the rate that reaches the
target: its whole part for certain, and once more with a probability equal to
its fraction.  These draws start from a hash and are spaced evenly over the
source's documents in order of size.  Each of them is as likely as if drawn on
its own, but together they miss the target by no more than one document, where
independent draws would miss that of a small source by a third.  A rerun draws
the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.stats import join_keys
from ..sources.tables import read_table
from .order import running_totals

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: No source is repeated more often than this.
MAX_REPEATS = 3


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    marked = F.regexp_replace(text, r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", "x")
    # White space before the first word is part of no match.
    return F.coalesce(F.length(F.ltrim(marked, F.lit(" \t\n\x0b\x0c\r"))), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    The targets add up to the size of all sources and follow the weights,
    dealt to the sources in code-point order with NULL last.  A target stops
    at ``max_repeats`` times its source's size; what is left over goes to the
    other sources by weight.  There is one row per source, so the windows
    over all of them stay small.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    dealt = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    capped = totals.withColumn("weight", dealt).withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    # In this order the sources stopped by the limit come first.  If all before a source are stopped, `level` is
    # what one unit of weight gets from there on; it rises up to the first source that is not stopped, then falls.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    used = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = F.sum("source_size").over(Window.partitionBy())
    leveled = capped.withColumn("level", (everything - used) / open_weight)
    top = F.max("level").over(Window.partitionBy())
    return leveled.select("source", "source_size", F.least("most", F.col("weight") * top).alias("target"))


def repeat_counts(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
    text: str = "text",
) -> DataFrame:
    """One row per document: doc_id, source, size (words), source_size, target (its source's), copies.

    ``copies`` is 0 for documents the mix leaves out.  Documents without
    words have size 0; a source that has none at all gets no copies.  A NULL
    source is a source of its own.
    """
    sizes = docs.select("doc_id", "source", count_words(F.col(text)).alias("size"))
    placed = running_totals(sizes, ["source", "size", "doc_id"])
    joined = join_keys(placed, source_targets(placed, weights, max_repeats), ["source"])
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    fraction = rate - F.floor(rate)
    start = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(2**32)) / F.lit(float(2**32))
    draw = F.pmod(start + F.col("position") * fraction, F.lit(1.0))
    copies = F.floor(rate) + F.when(draw < fraction, 1).otherwise(0)
    return joined.select("doc_id", "source", "size", "source_size", "target", copies.cast("int").alias("copies"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is repeated.

    Rows that share an id are repeated alike, as often as the one repeated most.
    """
    counts = repeat_counts(docs, **options).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    copied = join_keys(docs, counts.withColumn("__copy", F.explode(F.sequence(F.lit(1), "copies"))), ["doc_id"])
    return copied.select(*[docs[c] for c in docs.columns])


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document of a folder, repeats counted."""
    counts = repeat_counts(read_table(spark, data_dir, "documents"))
    return counts.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken")
    )
