"""Jobs that repair permit data from what the data itself says, and the refresh of the permit register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import normalize_label, strip_ws
from ..operators.stats import value_counts_long
from ..plans.clean import clean_table
from ..plans.publish import publish_run, read_published
from ..rules import RuleSet
from ..session import checkpoint, scratch_path, stored
from ..sources.csv import write_report
from ..sources.tables import read_table
from ..streaming.sinks import publish
from .extracts import upsert_extracts_into_permits
from .feed import merge_status, orphan_status_updates, status_updates
from .permits import permits, rule_set

#: Codes and the columns that describe them.
DESCRIBED = {
    "permit_type": "permit_type_definition",
    "existing_construction_type": "existing_construction_type_description",
    "proposed_construction_type": "proposed_construction_type_description",
}


def commonest(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per ``keys``, the ``value`` with the most ``occurrences``; of tied ones the smallest."""
    best = F.min(F.struct((-F.col("occurrences")).alias("rank"), F.col(value).alias("value")))
    return counts.groupBy(*keys).agg(best["value"].alias("commonest"))


def fill_from_codes(table: DataFrame, described: dict[str, str]) -> DataFrame:
    """NULL descriptions replaced by the commonest description of the code beside them."""
    out = table
    for code, description in described.items():
        known = table.where(F.col(code).isNotNull() & F.col(description).isNotNull())
        counts = known.groupBy(code, description).agg(F.count("*").alias("occurrences"))
        names = stored(commonest(counts, [code], description), "descriptions").withColumnRenamed(code, "__code")
        out = out.join(names, on=F.col(code) == F.col("__code"), how="left")
        out = out.withColumn(description, F.coalesce(description, "commonest")).select(*table.columns)
    return out


def fill_descriptions_from_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_from_codes(permits(spark, data_dir), DESCRIBED)


def merge_variants(table: DataFrame, columns: list[str]) -> DataFrame:
    """Values that differ only in case and edge white space replaced by the commonest of them."""
    counts = value_counts_long(table, columns).where(F.col("value").isNotNull())
    labelled = counts.withColumn("label", normalize_label("value"))
    best = commonest(labelled, ["column_name", "label"], "value")
    # Only values that change are looked up, so columns in good order cost nearly nothing.
    changed = stored(
        labelled.join(best, on=["column_name", "label"]).where(F.col("value") != F.col("commonest")).select("column_name", "value", "commonest"),
        "spellings",
    )
    out = table
    for column in columns:
        spellings = changed.where(F.col("column_name") == column).select(F.col("value").alias("__value"), "commonest")
        out = out.join(spellings, on=F.col(column) == F.col("__value"), how="left")
        out = out.withColumn(column, F.coalesce("commonest", column)).select(*table.columns)
    return out


def categorical_texts(table: DataFrame, rules: RuleSet) -> list[str]:
    """The status and the text columns that ``rules`` fill by mode."""
    filled = [c for c in rules.columns("fill_mode") if c != "current_status"]
    return ["current_status", *[c for c in filled if isinstance(table.schema[c].dataType, T.StringType)]]


def merge_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """One spelling per value in the status and in the text columns that the shipped rules fill by mode."""
    table = permits(spark, data_dir)
    return merge_variants(table, categorical_texts(table, rule_set(spark, data_dir)))


def recover_ids(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Missing record ids taken from the feed, where it knows one free record for the permit number.

    A record is free if no row of ``table`` has its id.  Only rows without an
    id are joined; all others pass through unmoved.
    """
    number = strip_ws("permit_number")
    lost = table.where(F.col("record_id").isNull())
    taken = table.where(F.col("record_id").isNotNull())
    candidates = (
        updates.where(F.col("record_id").isNotNull())
        .select(number.alias("__number"), "record_id")
        .join(lost.select(number.alias("__number")).distinct(), on="__number", how="left_semi")
        .join(taken.select("record_id").distinct(), on="record_id", how="left_anti")
    )
    found = (
        candidates.groupBy("__number")
        .agg(F.min("record_id").alias("__found"), F.max("record_id").alias("__last"))
        .where(F.col("__found") == F.col("__last"))
    )
    recovered = lost.withColumn("__number", number).join(found, on="__number", how="left").withColumn("record_id", F.col("__found"))
    return taken.unionByName(recovered.select(*table.columns))


def recover_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return recover_ids(permits(spark, data_dir), read_table(spark, data_dir, "status_updates"))


def repair_and_clean(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The permit table repaired and then cleaned with the shipped rules, published in ``folder`` with its audit.

    Record ids come back from the feed, values take one spelling, and
    descriptions are filled from their codes, each step over all rows that the
    step before left.  Cleaning then drops fewer rows and guesses fewer values.
    """
    folder, rules = folder or scratch_path(spark, "repaired"), rule_set(spark, data_dir)
    table = stored(recover_record_ids(spark, data_dir), "recovered")
    table = stored(merge_variants(table, categorical_texts(table, rules)), "spelled")
    publish_run(clean_table(fill_from_codes(table, DESCRIBED), rules, materialize="checkpoint"), folder)
    return read_published(spark, folder)[0]


def match_orphan_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record that each orphaned feed update belongs to, where its permit number names only one."""
    orphans = orphan_status_updates(spark, data_dir).select("update_id", strip_ws("permit_number").alias("permit_number"))
    records = (
        permits(spark, data_dir)
        .select(strip_ws("permit_number").alias("permit_number"), "record_id")
        .where(F.col("record_id").isNotNull())
        .groupBy("permit_number")
        .agg(F.count_distinct("record_id").alias("found"), F.min("record_id").alias("record_id"))
    )
    return orphans.join(records, on="permit_number", how="left").select(
        "update_id",
        "permit_number",
        F.coalesce("found", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("found") == 1, F.col("record_id")).alias("matched_record_id"),
    )


def refresh_permit_register(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The permit table with new extracts and the status feed merged in, cleaned with the shipped rules.

    The register is published as the next version of the table at ``path``,
    which readers see only once it is complete; its audit is written beside it.
    """
    path = path or scratch_path(spark, "register")
    merged = merge_status(upsert_extracts_into_permits(spark, data_dir), status_updates(spark, data_dir))
    result = clean_table(merged.drop("status_from"), rule_set(spark, data_dir), materialize="checkpoint")
    register = publish(result.table, path)
    write_report(spark, result.audit, f"{path}-audit")
    return register


def _places(location: Column, zipcode: Column) -> Column:
    """Areas that hold a permit, from the narrowest to the widest: cells of 0.003 and 0.01 degrees, and its zip code."""
    spot = F.transform(F.regexp_extract_all(location, F.lit(r"-?[0-9]+(?:\.[0-9]+)?"), 0), lambda x: x.cast("double"))
    found = F.size(spot) == 2

    def cell(degrees: float) -> Column:
        return F.when(found, F.concat_ws("/", F.transform(spot, lambda x: F.round(x / degrees).cast("long").cast("string"))))

    keys = [cell(0.003), cell(0.01), zipcode.cast("string")]
    return F.filter(
        F.array(*[F.struct(F.lit(i).alias("level"), key.alias("area")) for i, key in enumerate(keys)]),
        lambda place: place["area"].isNotNull(),
    )


def impute_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighborhood of records that have none: the commonest one in the narrowest known area around them.

    Records whose id is divisible by 10 are left out when areas are learned
    and are returned with their own neighborhood, to measure quality.
    """
    records = checkpoint(
        permits(spark, data_dir)
        .where(F.col("record_id").isNotNull())
        .groupBy("record_id")
        .agg(
            F.min("neighborhoods_analysis_boundaries").alias("neighborhood"),
            F.min("location").alias("location"),
            F.min("zipcode").alias("zipcode"),
        )
        .select("record_id", "neighborhood", _places(F.col("location"), F.col("zipcode")).alias("places"))
    )
    held_out = F.col("neighborhood").isNotNull() & (F.col("record_id") % 10 == 0)
    known = records.where(F.col("neighborhood").isNotNull() & ~held_out)
    keys = ["level", "area"]
    votes = known.select("neighborhood", F.inline("places")).groupBy(*keys, "neighborhood").agg(F.count("*").alias("occurrences"))
    areas = stored(commonest(votes, keys, "neighborhood"), "areas")
    overall = known.groupBy("neighborhood").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "neighborhood").first()
    scope = records.where(F.col("neighborhood").isNull() | held_out).withColumn("held_out", held_out)
    nearest = (
        scope.select("record_id", F.inline("places"))
        .join(areas, on=keys)
        .groupBy("record_id")
        .agg(F.min_by("commonest", "level").alias("nearest"))
    )
    return scope.join(nearest, on="record_id", how="left").select(
        "record_id",
        F.coalesce("nearest", F.lit(overall["neighborhood"] if overall else None)).alias("predicted_neighborhood"),
        "held_out",
        F.col("neighborhood").alias("true_neighborhood"),
    )
