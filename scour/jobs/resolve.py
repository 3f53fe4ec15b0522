"""Reading ambiguous dates the way that fits the other dates of the same permit.

``03/04/2021`` is 4 March or 3 April.  Which one is likelier follows from how
many days usually lie between two steps of a permit, such as filing and
approval, and from how often the texts of a column put the month first.  Both
are counted over all dates of the table that can be read in only one way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import date_readings, parse_date, read_dates
from ..session import checkpoint, scratch_path, stored
from .permits import permits, rule_set

#: Dates of a permit that say something about its other dates.
STEPS = [
    "permit_creation_date", "filed_date", "approved_date", "issued_date", "first_construction_document_date",
    "completed_date", "current_status_date", "permit_expiration_date",
]

KEYS = ["record_id", "column_name", "raw_value"]


def dated_texts(table: DataFrame, columns: list[str]) -> DataFrame:
    """The distinct texts of each record and column, with all dates that each can mean (none if it is no date)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])
    texts = table.where(F.col("record_id").isNotNull()).select("record_id", F.inline(pairs)).where(F.col("raw_value").isNotNull())
    return texts.distinct().withColumn("dates", F.array_distinct(date_readings("raw_value")))


def _traits(columns: list[str], hidden: Column) -> Column:
    """What speaks for or against reading a text as ``date``: (trait, value) structs, NULL where a trait is unknown.

    A trait is the distance to another dated step, in ranges that double in
    width, or whether the month comes first.  ``hidden`` names steps not to use.
    """
    found = []
    for c in columns:
        days = F.datediff(c, "date")
        size = F.floor(F.log2(F.abs(days) + 1))
        usable = F.col(c).isNotNull() & (F.col("column_name") != c) & ~F.array_contains(hidden, c)
        found.append(F.when(usable, F.struct(F.lit(c).alias("trait"), (F.signum(days) * size).cast("int").alias("value"))))
    first = F.regexp_extract("raw_value", r"\A([0-9]{1,2})/", 1)
    month_first = (first.try_cast("int") == F.month("date")).cast("int")
    found.append(F.when(first != "", F.struct(F.lit("month_first").alias("trait"), month_first.alias("value"))))
    return F.array(*found)


def choose_dates(table: DataFrame, columns: list[str], hidden: Column) -> DataFrame:
    """The likeliest date of every ambiguous text in ``columns``, per record: KEYS, read_date and chosen_date.

    ``hidden`` is an array of the steps that may not be used for a text; it
    can depend on KEYS.  Where nothing tells two dates apart, the one that
    cleaning reads is kept.
    """
    steps = [c for c in dict.fromkeys([*columns, *STEPS]) if c in table.columns]
    # Filtered only once stored: Spark would otherwise read every text a second time for the filter.
    texts = checkpoint(dated_texts(table, steps)).where(F.size("dates") > 0)
    certain = F.when(F.size("dates") == 1, F.col("dates")[0])
    known = texts.groupBy("record_id").agg(*[F.min(F.when(F.col("column_name") == c, certain)).alias(c) for c in steps])

    def traits(found: DataFrame) -> DataFrame:
        """One row per trait of each date that the texts ``found`` can mean."""
        dated = found.where(F.col("column_name").isin(columns)).join(known, on="record_id")
        return dated.select("*", F.posexplode("dates").alias("place", "date")).select(*KEYS, "place", "date", F.inline(_traits(steps, hidden)))

    kinds = ["column_name", "trait"]
    seen = traits(texts.where(F.size("dates") == 1)).where(F.col("trait").isNotNull())
    counts = seen.groupBy(*kinds, "value").agg(F.count("*").alias("n"))
    totals = counts.groupBy(*kinds).agg(F.sum("n").alias("total"))
    odds = stored(counts.join(totals, on=kinds), "date-odds")
    # A value never seen before counts as half an occurrence; a trait never seen at all says nothing.
    width = F.when(F.col("trait") == "month_first", 1.0).otherwise(F.pow(F.lit(2.0), F.abs("value")))
    weight = F.log(F.coalesce("n", F.lit(0.5)) / width)
    scored = (
        traits(texts.where(F.size("dates") > 1))
        .join(odds.drop("total"), on=[*kinds, "value"], how="left")
        .groupBy(*KEYS, "place", "date")
        .agg(F.coalesce(F.sum(F.when(F.col("trait").isNotNull(), weight)), F.lit(0.0)).alias("score"))
    )
    best = F.max(F.struct("score", (-F.col("place")).alias("rank"), "date"))
    read = F.min(F.struct("place", "date"))
    return scored.groupBy(*KEYS).agg(read["date"].alias("read_date"), best["date"].alias("chosen_date"))


def read_as_chosen(table: DataFrame, columns: list[str], chosen: DataFrame) -> DataFrame:
    """``table`` with ``columns`` as dates: ambiguous texts as ``chosen`` for their record, all others as cleaning reads them."""
    entry = F.struct(F.struct("column_name", "raw_value"), "chosen_date")
    changed = chosen.where(F.col("chosen_date") != F.col("read_date"))
    changes = stored(changed.groupBy("record_id").agg(F.map_from_entries(F.collect_list(entry)).alias("__changes")), "date-changes")
    own = [F.try_element_at("__changes", F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))).alias(f"__own_{c}") for c in columns]
    dated = read_dates(table.join(changes, on="record_id", how="left").select(*table.columns, *own), columns)
    return dated.select(*[F.coalesce(f"__own_{c}", c).alias(c) if c in columns else F.col(c) for c in table.columns])


def resolve_ambiguous_dates(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Choose a date for every ambiguous text, write the permit table with these dates to ``path``, return the choices.

    For a fifth of the records the filing date is chosen without looking at
    the creation date, which follows it within days.  Where that date is
    beyond doubt it is returned as ``check_date``, to measure the choices.
    """
    table, columns = permits(spark, data_dir), rule_set(spark, data_dir).columns("parse_date")
    held_out = (F.col("column_name") == "filed_date") & (F.col("record_id") % 5 == 0)
    hidden = F.when(held_out, F.array(F.lit("permit_creation_date"))).otherwise(F.array().cast("array<string>"))
    chosen = checkpoint(choose_dates(table, columns, hidden))
    read_as_chosen(table, columns, chosen).write.parquet(path or scratch_path(spark, "dated-permits"))
    checks = (
        table.where((F.col("record_id") % 5 == 0) & F.col("permit_creation_date").rlike(r"\A[0-9]{4}"))
        .groupBy("record_id", F.lit("filed_date").alias("column_name"), F.col("filed_date").alias("raw_value"))
        .agg(F.min(parse_date("permit_creation_date")).alias("check_date"))
    )
    return chosen.join(checks, on=KEYS, how="left").select(*KEYS, "chosen_date", held_out.alias("held_out"), "check_date")
