"""Jobs over the raw permit table and its cleaning rules.

Each function takes a Spark session and the folder holding the tables
(``permits``, ``cleaning_rules``, ...) and returns a DataFrame; jobs that
write output put it in a fresh folder under ``spark.checkpoint.dir`` and
return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import date_layout, parse_date, read_dates
from ..functions.text import normalize_label, strip_ws
from ..operators import dedupe, profile
from ..operators.columns import drop_columns, drop_null_rows, sort_columns
from ..operators.components import connected_components, star_edges
from ..operators.nulls import handle_nulls, impute_constant, impute_median, impute_mode
from ..operators.sampling import sample_per_group
from ..operators.stats import approx_quantiles, exact_quantiles
from ..operators.versions import latest_record_versions
from ..plans.audit import CleaningAudit
from ..plans.clean import CleanResult, clean_table, count_changes
from ..rules import ACTIONS, RuleSet
from ..session import checkpoint, scratch_path
from ..sources.csv import read_csv, report_rows, write_csv, write_report, write_report_file
from ..sources.tables import read_table

SHIPPED = "shipped"


def permits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "permits")


def rules_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cleaning_rules")


def rule_set(spark: SparkSession, data_dir: str, name: str = SHIPPED) -> RuleSet:
    return RuleSet.from_table(rules_table(spark, data_dir), name)


def cleaned(spark: SparkSession, data_dir: str, name: str = SHIPPED) -> CleanResult:
    """One cleaning run; its intermediate is checkpointed, since jobs return lazy tables."""
    return clean_table(permits(spark, data_dir), rule_set(spark, data_dir, name), materialize="checkpoint")


def counted(spark: SparkSession, data_dir: str, dates: bool = False) -> CleaningAudit:
    """The counts of the shipped cleaning's audit, without running it."""
    return count_changes(permits(spark, data_dir), rule_set(spark, data_dir), dates)


# -- the cleaning run and its audit ----------------------------------------------------------


def clean_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The permit table cleaned with the shipped rule set."""
    return cleaned(spark, data_dir).table


def clean_permits_minimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The permit table cleaned with the 'minimal' rule set (columns under two fill rules)."""
    return cleaned(spark, data_dir, "minimal").table


def dedupe_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned permits with rows that became equal during cleaning collapsed to one."""
    return dedupe.dedupe_rows(cleaned(spark, data_dir).table)


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-part audit of a shipped cleaning run as (section, item, metric, value) rows."""
    return cleaned(spark, data_dir).audit.summary_df(spark)


def audit_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return counted(spark, data_dir).dimensions_df(spark)


def audit_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies and distinct rows of the raw permit table."""
    return dedupe.duplicate_counts(permits(spark, data_dir))


def audit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return counted(spark, data_dir, dates=True).dates_df(spark)


def audit_null_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return counted(spark, data_dir).null_drops_df(spark)


def audit_imputations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(spark, data_dir).audit.imputations_df(spark)


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input rows - duplicates - NULL drops = output rows, checked on the shipped run."""
    return counted(spark, data_dir).reconciliation_df(spark)


def null_profile_after_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL (and NaN) cells left in each column of the cleaned table."""
    return profile.null_profile(cleaned(spark, data_dir).table).select(
        "column_name", F.col("missing").alias("nulls")
    )


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the shipped cleaning removes for NULL required columns, with the reason; written as a
    quarantine table and read back."""
    result = cleaned(spark, data_dir)
    path = scratch_path(spark, "quarantine-rejected")
    result.quarantine.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_clean_parquet(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Cleaned permits written as Parquet partitioned by filing year; a rerun replaces the folder."""
    path = path or scratch_path(spark, "clean-parquet")
    table = cleaned(spark, data_dir).table.withColumn("filed_year", F.year("filed_date"))
    (
        # A year's rows are brought together, but a year too large for one task is split.
        table.hint("rebalance", "filed_year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("filed_year")
        .parquet(path)
    )
    return spark.read.schema(table.schema).parquet(path)


def report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned data, then the audit as JSON, and return the saved audit flattened."""
    result = cleaned(spark, data_dir)
    base = scratch_path(spark, "report")
    result.table.write.mode("overwrite").parquet(f"{base}/data")
    write_report(spark, result.audit, f"{base}/report")
    return report_rows(spark, f"{base}/report")


def cleaning_report_file(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Save the audit of the shipped cleaning as a readable JSON file at ``path``, and return the file's lines."""
    path = path or scratch_path(spark, "report") + ".json"
    write_report_file(spark, cleaned(spark, data_dir).audit, path)
    lines = spark.read.text(path, wholetext=True).select(F.posexplode(F.split("value", "\n")).alias("at", "line"))
    return lines.select((F.col("at") + 1).alias("line_no"), "line")


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the permit table as CSV and read it back with its own types."""
    table = permits(spark, data_dir)
    path = scratch_path(spark, "csv-sink")
    write_csv(table, path)
    back = read_csv(spark, path, schema=table.schema)
    return back.select(
        *[
            F.when(F.col(f.name) == "", F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in table.schema.fields
        ]
    )


# -- single steps with the shipped rules ---------------------------------------------------------


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipped 'parse_date' columns read as dates; everything else unchanged."""
    return read_dates(permits(spark, data_dir), rule_set(spark, data_dir).columns("parse_date"))


def drop_rule_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_columns(permits(spark, data_dir), rule_set(spark, data_dir).columns("drop_column"))[0]


def sort_permit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return sort_columns(permits(spark, data_dir))


def drop_rows_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_null_rows(permits(spark, data_dir), rule_set(spark, data_dir).columns("require"))


def fill_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_constant(permits(spark, data_dir), rule_set(spark, data_dir).constants())


def fill_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_median(permits(spark, data_dir), rule_set(spark, data_dir).columns("fill_median"))


def fill_medians_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_median(permits(spark, data_dir), rule_set(spark, data_dir).columns("fill_median"), exact=True)


def fill_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_mode(permits(spark, data_dir), rule_set(spark, data_dir).columns("fill_mode"))


def handle_permit_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required-column row drops and constant/median/mode fills on the raw table."""
    rules = rule_set(spark, data_dir)
    table = permits(spark, data_dir)
    out, _ = handle_nulls(
        table,
        rules.columns("require"),
        rules.constants(),
        rules.columns("fill_median"),
        rules.columns("fill_mode"),
    )
    return out


def dedupe_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.dedupe_rows(permits(spark, data_dir))


def duplicate_row_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.duplicate_row_groups(permits(spark, data_dir))


def conflicting_record_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.conflicting_versions(permits(spark, data_dir), "record_id", "current_status")


def normalized_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.normalized_duplicates(permits(spark, data_dir), ["record_id", "permit_number"])


def preview_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.preview_rows(permits(spark, data_dir), "record_id", 5)


# -- rule checks -----------------------------------------------------------------------------


def _schema_table(spark: SparkSession, table: DataFrame) -> DataFrame:
    rows = [(f.name, f.dataType.simpleString()) for f in table.schema.fields]
    return spark.createDataFrame(rows, "column_name string, data_type string")


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """(rule_set, column_name) for every rule column the permit table lacks."""
    cols = _schema_table(spark, permits(spark, data_dir))
    return (
        rules_table(spark, data_dir)
        .select("rule_set", "column_name")
        .distinct()
        .join(F.broadcast(cols), on="column_name", how="left_anti")
        .select("rule_set", "column_name")
    )


_INT_RANGE = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}
_DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def validate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every problem of every rule entry against the permit table's columns and types."""
    cols = _schema_table(spark, permits(spark, data_dir))
    r = rules_table(spark, data_dir).join(F.broadcast(cols), on="column_name", how="left")
    exists = F.col("data_type").isNotNull()
    value = F.col("fill_value")
    fits = (
        F.when(F.col("data_type") == "string", F.lit(True))
        .when(F.col("data_type") == "int", value.rlike(r"^[+-]?[0-9]+$") & value.try_cast("int").isNotNull())
        .when(F.col("data_type") == "bigint", value.rlike(r"^[+-]?[0-9]+$") & value.try_cast("bigint").isNotNull())
        .when(F.col("data_type").isin("double", "float"), value.rlike(_DECIMAL_NUMBER))
        .otherwise(value.try_cast("string").isNotNull())
    )
    is_const = F.col("action") == "fill_constant"
    problems = F.array(
        F.when(~exists, F.lit("missing_column")),
        F.when(~F.col("action").isin(*ACTIONS), F.lit("unknown_action")),
        F.when(is_const & value.isNull(), F.lit("missing_fill_value")),
        F.when(is_const & value.isNotNull() & exists & ~fits, F.lit("bad_fill_value")),
        F.when((F.col("action") == "fill_median") & (F.col("data_type") == "string"), F.lit("median_not_numeric")),
    )
    return (
        r.select("rule_set", F.col("rule_id").cast("int").alias("rule_id"), "column_name", F.explode(problems).alias("problem"))
        .where(F.col("problem").isNotNull())
    )


# -- profiles ------------------------------------------------------------------------------


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_profile(permits(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_profile(permits(spark, data_dir))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_frequencies(permits(spark, data_dir), rule_set(spark, data_dir).columns("fill_mode"))


def top_values_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_values(permits(spark, data_dir), rule_set(spark, data_dir).columns("fill_mode"), 3)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_distinct_profile(permits(spark, data_dir))


KEY_COLUMNS = ["block", "lot", "street_name", "zipcode", "permit_type_definition", "existing_use"]


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of key columns above 1% of rows, with approximate counts."""
    return profile.frequent_values(permits(spark, data_dir), KEY_COLUMNS, support=0.01)


def date_format_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shipped date column: how many values each layout reads (0: none)."""
    table = permits(spark, data_dir)
    cols = rule_set(spark, data_dir).columns("parse_date")
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), date_layout(F.col(c)).alias("layout")) for c in cols])
    )
    return (
        table.select(pairs.alias("p"))
        .select("p.*")
        .where(F.col("layout").isNotNull())
        .groupBy("column_name", "layout")
        .agg(F.count(F.lit(1)).alias("values"))
        .select("column_name", F.col("layout").cast("int"), F.col("values").cast("long"))
    )


def date_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date texts no layout reads, per record and column; written as a quarantine table."""
    table = permits(spark, data_dir)
    cols = rule_set(spark, data_dir).columns("parse_date")
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in cols])
    )
    failures = (
        table.select("record_id", pairs.alias("p"))
        .select("record_id", "p.*")
        .where(F.col("raw_value").isNotNull() & parse_date(F.col("raw_value")).isNull())
        .groupBy("record_id", "column_name", "raw_value")
        .agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
    )
    path = scratch_path(spark, "date-failures")
    failures.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# -- analytics over one version per record ----------------------------------------------------------


def latest_versions(
    spark: SparkSession, data_dir: str, columns: list[str] | None = None, read_as_dates: list[str] | None = None
) -> DataFrame:
    """One row per record: the version with the latest status date (optionally only some columns)."""
    return latest_record_versions(permits(spark, data_dir), columns=columns, read_as_dates=read_as_dates)


def permits_by_month_type(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = latest_versions(spark, data_dir, ["filed_date", "permit_type"], read_as_dates=["filed_date"])
    filed = F.col("filed_date")
    return (
        latest.select(F.trunc(filed, "month").alias("filed_month"), "permit_type")
        .where(F.col("filed_month").isNotNull())
        .groupBy("filed_month", "permit_type")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def processing_days_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from filing to issue per permit type: exact median and 90th percentile, and the mean."""
    latest = latest_versions(
        spark, data_dir, ["filed_date", "issued_date", "permit_type"], read_as_dates=["filed_date", "issued_date"]
    )
    days = latest.select("permit_type", F.datediff("issued_date", "filed_date").alias("days")).where(F.col("days") >= 0)
    q = exact_quantiles(days, "days", [0.5, 0.9], groups=["permit_type"])
    mean = days.groupBy("permit_type").agg(F.avg("days").alias("mean_days"))
    return q.join(mean, on="permit_type", how="left").select(
        "permit_type",
        F.col("n").cast("long").alias("records"),
        F.col("q0").cast("int").alias("median_days"),
        F.col("q1").cast("int").alias("p90_days"),
        F.col("mean_days").cast("double"),
    )


def cost_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = latest_versions(spark, data_dir, ["neighborhoods_analysis_boundaries", "estimated_cost", "revised_cost"])
    hood = strip_ws(F.col("neighborhoods_analysis_boundaries"))
    return (
        latest.select(
            F.when(hood.isNull() | (hood == ""), F.lit("Unknown")).otherwise(hood).alias("neighborhood"),
            "estimated_cost",
            "revised_cost",
        )
        .groupBy("neighborhood")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count("estimated_cost").alias("records_with_cost"),
            F.coalesce(F.sum("estimated_cost"), F.lit(0.0)).alias("total_estimated_cost"),
            F.coalesce(F.sum("revised_cost"), F.lit(0.0)).alias("total_revised_cost"),
        )
    )


def approx_cost_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = latest_versions(spark, data_dir, ["permit_type", "estimated_cost"]).where(F.col("estimated_cost").isNotNull())
    q = approx_quantiles(latest, "estimated_cost", [0.25, 0.5, 0.75, 0.95], groups=["permit_type"])
    counts = latest.groupBy("permit_type").agg(F.count(F.lit(1)).alias("records"))
    return counts.join(q.drop("n"), on="permit_type", how="left").select(
        "permit_type",
        F.col("records").cast("long"),
        F.col("q0").alias("p25"),
        F.col("q1").alias("p50"),
        F.col("q2").alias("p75"),
        F.col("q3").alias("p95"),
    )


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = latest_versions(spark, data_dir, ["current_status"])
    counts = latest.groupBy(normalize_label(F.col("current_status")).alias("status")).agg(
        F.count(F.lit(1)).alias("records")
    )
    # One row per status: a small table, so a global window over it is cheap.
    return counts.withColumn("share", F.col("records") / F.sum("records").over(Window.partitionBy()))


def units_added_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = latest_versions(spark, data_dir, ["supervisor_district", "existing_units", "proposed_units"]).where(
        F.col("existing_units").isNotNull() & F.col("proposed_units").isNotNull()
    )
    return latest.groupBy("supervisor_district").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("proposed_units").cast("long") - F.col("existing_units").cast("long")).alias("net_units"),
        F.count_if(F.col("proposed_units") > F.col("existing_units")).alias("records_adding"),
        F.count_if(F.col("proposed_units") < F.col("existing_units")).alias("records_removing"),
    )


def cost_outliers_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose cost is more than 10 median absolute deviations from their type's median."""
    latest = latest_versions(spark, data_dir, ["permit_type", "estimated_cost"]).where(F.col("estimated_cost").isNotNull())
    base = latest.select("record_id", "permit_type", "estimated_cost")
    med = exact_quantiles(base, "estimated_cost", [0.5], groups=["permit_type"]).select(
        "permit_type", F.col("q0").alias("type_median")
    )
    dev = base.join(med, on="permit_type").withColumn("dev", F.abs(F.col("estimated_cost") - F.col("type_median")))
    mad = exact_quantiles(dev, "dev", [0.5], groups=["permit_type"]).select("permit_type", F.col("q0").alias("type_mad"))
    return (
        dev.join(mad, on="permit_type")
        .where((F.col("type_mad") > 0) & (F.col("dev") > 10 * F.col("type_mad")))
        .select("record_id", "permit_type", "estimated_cost", "type_median", "type_mad")
    )


def top_parcels_by_permits(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The parcels with the most distinct permits; ties at the cut all included."""
    # One row per parcel, kept so the cut and the final selection read it once.
    parcels = checkpoint(
        permits(spark, data_dir)
        .groupBy("block", "lot")
        .agg(
            F.count_distinct(strip_ws(F.col("permit_number"))).alias("permits"),
            F.count_distinct("record_id").alias("records"),
        )
    )
    top = parcels.orderBy(F.col("permits").desc()).limit(k)
    cut = top.agg(F.min("permits").alias("cut")).collect()[0]["cut"]
    if cut is None:
        return parcels.limit(0).withColumn("rank", F.lit(1))
    chosen = parcels.where(F.col("permits") >= cut)
    # At most k distinct permit counts reach the cut: a proven-small table.
    levels = chosen.groupBy("permits").agg(F.count(F.lit(1)).alias("n"))
    levels = levels.withColumn(
        "rank",
        (F.lit(1) + F.coalesce(F.sum("n").over(Window.orderBy(F.col("permits").desc()).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).cast(
            "int"
        ),
    )
    return chosen.join(F.broadcast(levels.select("permits", "rank")), on="permits").select(
        "block", "lot", F.col("permits").cast("long"), F.col("records").cast("long"), "rank"
    )


def permit_project_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records linked by a shared permit number or a same-day filing on one parcel, as components."""
    table = permits(spark, data_dir).where(F.col("record_id").isNotNull())
    by_permit = table.select(F.col("record_id").alias("node"), strip_ws(F.col("permit_number")).alias("key"))
    filed = read_dates(table.select("record_id", "block", "lot", "filed_date"), ["filed_date"])
    # NULL if a part is; the date is named once, as Spark repeats what it takes to read it at every mention.
    parcel = F.concat(F.struct("block", "lot").cast("string"), F.lit(" "), F.col("filed_date").cast("string"))
    by_parcel = filed.where("block is not null and lot is not null").select(F.col("record_id").alias("node"), parcel.alias("key"))
    edges = star_edges(by_permit.withColumn("key", F.concat(F.lit("p:"), "key")), "node", "key").unionByName(
        star_edges(by_parcel.withColumn("key", F.concat(F.lit("f:"), "key")), "node", "key")
    )
    comp = connected_components(table.select(F.col("record_id").alias("node")), edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, on="component").select(
        F.col("node").alias("record_id"), F.col("component").alias("group_id"), F.col("group_size").cast("long")
    )


def review_sample_by_type(spark: SparkSession, data_dir: str, k: int = 50, seed: int | None = None) -> DataFrame:
    """Up to ``k`` distinct rows per permit type, drawn uniformly at random."""
    return sample_per_group(dedupe.dedupe_rows(permits(spark, data_dir)), "permit_type", k, seed)
