"""Records of CSV files, each file read by many tasks.

A quoted field may hold line breaks, so whether a line begins a record depends
on all quotes before it.  But a line can do only two things: leave a quoted
field open or not, once if it begins outside of quotes and once if it begins
inside.  What the lines of a block do together is found in each block alone,
and one row per block then tells every block how it begins.  Records of one line
are complete at once; only the lines of longer ones are brought together.

Blocks are short and dealt to tasks of about :data:`TASK_BYTES` each, so the
memory of a task does not grow with the files.

Records end with LF or CR LF.  A field that begins with a quote runs to the
closing quote, with two quotes standing for one; other quotes are plain text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored
from .extracts import split_fields

_CLOSED_FIELD = '(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+)'
_OPEN_FIELD = f'(?:{_CLOSED_FIELD},)*+"(?:[^"]++|"")*+'
#: Lines that leave a quoted field open, if they begin outside of quotes and if they begin inside.
OPENS = f"\\A{_OPEN_FIELD}\\z"
STAYS_OPEN = f'\\A(?:[^"]++|"")*+(?:"[^,]*+,{_OPEN_FIELD})?\\z'

#: Most lines in a block.
BLOCK_LINES = 4096
#: How much text a task gets on average.
TASK_BYTES = 16 * 2**20


def _begins_inside(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """``rows`` with whether each begins inside quotes, if its group begins outside (``b0``) and if inside (``b1``).

    ``opens`` and ``stays`` say how a row ends if it begins outside or inside.
    """
    before = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    turns = F.coalesce(F.sum(F.when(F.col("opens") & ~F.col("stays"), 1).otherwise(0)).over(before), F.lit(0))
    # A row that ends the same way however it begins settles what follows, up to later turns.
    settled = F.when(F.col("opens") == F.col("stays"), F.struct("opens", "turns"))
    last = rows.withColumn("turns", turns).withColumn("last", F.last(settled, ignorenulls=True).over(before))
    odd = lambda count: count % 2 == 1
    after_last = F.col("last.opens") != odd(F.col("turns") - F.col("last.turns"))
    return last.select(
        *rows.columns,
        F.coalesce(after_last, odd(F.col("turns"))).alias("b0"),
        F.coalesce(after_last, ~odd(F.col("turns"))).alias("b1"),
    )


def _ends_inside(begins: str) -> Column:
    return F.when(F.col(begins), F.col("stays")).otherwise(F.col("opens"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the files under ``path``: file (its full path), block (its place in the file), record_no, raw_text.

    ``record_no`` counts the records of a file from 0, which is its header;
    blank lines are not records.  ``raw_text`` is without the line end.  A
    missing path is an error.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
    )
    part = F.floor(F.col("at") / BLOCK_LINES).alias("part")
    lines = lines.select("file", F.struct("start", part).alias("block"), "at", "line")
    quoted = F.contains("line", F.lit('"'))
    marked = lines.withColumns(
        {
            "opens": F.when(quoted, F.rlike("line", F.lit(OPENS))).otherwise(False),
            "stays": F.when(quoted, F.rlike("line", F.lit(STAYS_OPEN))).otherwise(True),
            "filled": ~F.col("line").isin("", "\r"),
        }
    )
    size = spark.read.format("binaryFile").load(path).agg(F.sum("length")).collect()[0][0] or 0
    placed = _begins_inside(marked.repartition(size // TASK_BYTES + 1, "file", "block"), ["file", "block"], "at")
    # One row per block: how it ends and how many records begin in it, for both ways in which it can begin.
    ends = {name: F.max_by(_ends_inside(b), "at").alias(name) for name, b in (("opens", "b0"), ("stays", "b1"))}
    counts = [F.count_if(~F.col(b) & F.col("filled")).alias(f"records{b}") for b in ("b0", "b1")]
    blocks = stored(placed.groupBy("file", "block").agg(*ends.values(), *counts), "csv-blocks")
    started = _begins_inside(blocks, ["file"], "block")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begun = F.when(F.col("b0"), F.col("recordsb1")).otherwise(F.col("recordsb0"))
    starts = started.select("file", "block", F.col("b0").alias("open"), F.coalesce(F.sum(begun).over(earlier), F.lit(0)).alias("records"))

    known = placed.join(stored(starts, "csv-starts"), on=["file", "block"])
    inside = F.when(F.col("open"), F.col("b1")).otherwise(F.col("b0"))
    so_far = Window.partitionBy("file", "block").orderBy("at")
    numbered = known.withColumn("inside", inside).withColumn(
        "record_no", F.col("records") - 1 + F.sum(F.when(~F.col("inside") & F.col("filled"), 1).otherwise(0)).over(so_far)
    )
    part_of_record = numbered.where(F.col("inside") | F.col("filled")).withColumn("whole", ~F.col("inside") & ~_ends_inside("inside"))
    pieces = F.sort_array(F.collect_list(F.struct("block", "at", "line")))["line"]
    long = part_of_record.where(~F.col("whole")).groupBy("file", "record_no")
    long = long.agg(F.min("block").alias("block"), F.array_join(pieces, "\n").alias("line"))
    columns = ["file", "block", "record_no", F.regexp_replace("line", r"\r\z", "").alias("raw_text")]
    return part_of_record.where("whole").select(*columns).unionByName(long.select(*columns))


def file_headers(records: DataFrame) -> DataFrame:
    """(file, header): the names in the first record of each file, as written."""
    names = F.transform(split_fields(F.col("raw_text")), lambda name: F.coalesce(name, F.lit("")))
    return records.where("record_no = 0").select("file", names.alias("header"))


def parse_records(records: DataFrame, per_file: DataFrame) -> DataFrame:
    """The records after the headers, with their fields and what ``per_file`` (file, header, ...) holds for their file.

    Columns as in :func:`~scour.sources.extracts.parse_extracts`, with the
    further columns of ``per_file``.  Joined by block, so the records of one
    large file stay spread over many tasks.
    """
    blocks = records.select("file", "block").distinct().join(per_file, on="file")
    found = records.where("record_no > 0").join(blocks, on=["file", "block"]).withColumn("fields", split_fields("raw_text"))
    return found.select(
        *[c for c in per_file.columns if c not in ("file", "header")],
        F.col("record_no").cast("int").alias("record_no"),
        "header",
        "fields",
        "raw_text",
        (F.size("fields") == F.size("header")).alias("well_formed"),
    )
