"""Exact deduplication by content hash, with the bytes compared inside every group.

Documents are grouped on 128 bits of a hash of their normalized text.  Each
group keeps its smallest and its largest text: if the two are the same, all
texts of the group are.  Both are found by partial aggregation, so a text
copied a billion times costs each task one row, and no group is collected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint
from ..sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space."""
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def half_digest(sha256: Column) -> Column:
    """The first 128 bits of a SHA-256 in hexadecimal."""
    return F.left(sha256, F.lit(32))


def find_copies(
    docs: DataFrame,
    text: str = "text",
    normalize: Callable[[Column], Column] = without_white_space,
    short_hash: Callable[[Column], Column] = half_digest,
) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256 (of the normalized text).

    Of documents with equal normalized texts, the one with the most code
    points in its original text stays, then the smallest id; ``keep_id``
    names it.  A NULL text counts as empty, and all empty texts are equal.
    Rows that share an id stay or go together; rows without an id all stay.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    plain = docs.select("doc_id", F.length(content).alias("length"), normalize(content).alias("plain"))
    hashed = plain.withColumn("text_sha256", F.sha2("plain", 256)).withColumn("hash", short_hash(F.col("text_sha256")))
    order = F.struct((-F.col("length")).alias("l"), F.isnull("doc_id").alias("unnamed"), "doc_id")
    best = F.min(order)["doc_id"].alias("keep_id")
    size = F.count("*").alias("group_size")
    groups = checkpoint(
        hashed.groupBy("hash").agg(size, best, (F.min("plain") == F.max("plain")).alias("alike"))
    )
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.isnull("doc_id")).alias("kept")
    columns = ["doc_id", "keep_id", "group_size", kept, "text_sha256"]
    narrow = hashed.select("doc_id", "text_sha256", "hash")
    found = narrow.join(groups.where("alike"), on="hash").select(*columns)
    clashes = groups.where("not alike").select("hash")
    if clashes.isEmpty():
        return found
    # Different texts with one hash: these few are grouped by the text itself.
    texts = hashed.join(clashes, on="hash", how="left_semi")
    return found.unionByName(texts.join(texts.groupBy("plain").agg(size, best), on="plain").select(*columns))


def drop_copies(docs: DataFrame, **options) -> DataFrame:
    """The documents that stay, with all their columns."""
    dropped = find_copies(docs, **options).where("not kept").select("doc_id")
    return docs.join(dropped, on="doc_id", how="left_anti").select(*docs.columns)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The groups of equal texts among the documents of a folder."""
    return find_copies(read_table(spark, data_dir, "documents"))
