"""Contiguous shards of nearly equal size in bytes.

The documents keep their order.  A running total of their sizes is cut at
equal distances, so a shard differs from the others by less than the size of
two documents, however unevenly long documents are spread.  Only ids, sizes and
checksums are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .order import running_totals

#: What storing a document takes besides its text, in bytes.
ROW_BYTES = 16


def shard_by_bytes(docs: DataFrame, shards: int, order: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``order``, ``size``, ``text_crc32``, ``shard`` (0 to ``shards`` - 1), ``slot``.

    A document lies in the shard that holds the middle of its bytes; ``slot``
    is its place there, without gaps from 0.  A NULL text has no bytes but
    still takes ``ROW_BYTES``; its checksum is that of the empty text.  Rows
    with equal ids stay neighbours.  An empty table gives an empty result,
    and fewer documents than shards leave some shards empty.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    sizes = docs.select(
        order,
        (F.octet_length(content) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    placed = running_totals(sizes, [order, "size", "text_crc32"], total="size")
    middle = (F.col("before") + F.col("size") / 2) / F.col("overall")
    placed = placed.withColumn("shard", F.least(F.floor(middle * shards), F.lit(shards - 1)).cast("int"))
    # One row per shard, so the broadcast is bounded by the number of shards.
    first = placed.groupBy("shard").agg(F.min("position").alias("first"))
    return placed.join(F.broadcast(first), on="shard").select(
        order, "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a folder in 40 shards of equal size.

    ``law`` names what the shards have in common; ``grown_shard`` is the
    shard after adding one more, which no document can tell on its own here.
    """
    out = shard_by_bytes(read_table(spark, data_dir, "documents"), shards=40)
    return out.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
