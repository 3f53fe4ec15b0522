"""File-to-file cleaning job: read a CSV, clean it with a rule set, write the CSV and the audit.

Run as a program::

    python -m scour.plans.etl --input raw.csv --output cleaned/ --report report/ \\
        --rules-table cleaning_rules.parquet --rule-set shipped [--schema-from table.parquet]

or with ``--rules-yaml config.yml`` for the rules of a job configuration
file.  A configuration that also names its paths needs nothing else; column
types are then inferred::

    python -m scour.plans.etl --config config.yml [--format csv]

Any
failure exits with a non-zero status.  The cleaned data is written before
the report, so a report on disk always describes data that was written;
both outputs are replaced on every run, which makes reruns idempotent.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.columns import standardize_names
from ..rules import RuleError, RuleSet, config_problems, read_document
from ..sources.csv import read_csv, write_csv, write_report
from ..sources.inference import as_numbers, infer_types
from .clean import CleanResult, clean_table, resolve_rule_columns


def run_etl(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    report_path: str,
    rules: RuleSet,
    schema: T.StructType | None = None,
    exact_median: bool = False,
) -> CleanResult:
    """Read ``input_path``, clean it, write the cleaned CSV folder and then the JSON audit."""
    raw = read_csv(spark, input_path, schema=schema)
    resolve_rule_columns(raw, rules)
    result = clean_table(raw, rules, exact_median=exact_median)
    write_csv(result.table, output_path)
    write_report(spark, result.audit, report_path)
    return result


def run_configured(spark: SparkSession, config: dict, output_format: str = "parquet") -> CleanResult:
    """Clean the CSV at ``data_path`` into ``processed_data_path``, as one configuration document says.

    No types are declared: a column is numeric if all its values are.  The
    output is replaced, then the audit is written to a folder beside it whose
    name ends in ``-audit``.
    """
    problems = [] if "cleaning_config" in config else ["missing key 'cleaning_config'"]
    for key in ("data_path", "processed_data_path"):
        if not isinstance(config.get(key), str) or not config[key].strip():
            problems.append(f"{key} must name a path")
    if output_format not in ("parquet", "csv"):
        problems.append(f"unknown output format {output_format!r}")
    problems += config_problems(config) if "cleaning_config" in config else []
    if problems:
        raise RuleError("; ".join(problems))
    rules = RuleSet.from_config(config)
    raw = read_csv(spark, config["data_path"])
    rules = rules.renamed(resolve_rule_columns(raw, rules))
    table, _ = standardize_names(raw)
    # A column without values could hold anything, so one that gets a median may as well be numeric.
    typed = as_numbers(table, infer_types(table), numeric_if_empty=rules.columns("fill_median"))
    result = clean_table(typed, rules)
    output = config["processed_data_path"].rstrip("/")
    if output_format == "csv":
        write_csv(result.table, output)
    else:
        result.table.write.mode("overwrite").parquet(output)
    write_report(spark, result.audit, f"{output}-audit")
    return result


def read_cleaned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A cleaned CSV folder read back with the cleaned table's types."""
    return read_csv(spark, path, schema=schema)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Clean a CSV file with a rule set and write the audit.")
    parser.add_argument("--config", help="configuration document that names the rules and both paths")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="output format with --config")
    parser.add_argument("--input")
    parser.add_argument("--output")
    parser.add_argument("--report")
    parser.add_argument("--rules-table")
    parser.add_argument("--rule-set", default="shipped")
    parser.add_argument("--rules-yaml")
    parser.add_argument("--schema-from", help="Parquet table whose schema types the input columns")
    parser.add_argument("--exact-median", action="store_true")
    args = parser.parse_args(argv)
    if not args.config and not (args.input and args.output and args.report and (args.rules_yaml or args.rules_table)):
        parser.error("give --config, or --input, --output, --report and --rules-table or --rules-yaml")
    spark = SparkSession.builder.appName("scour-etl").getOrCreate()
    try:
        if args.config:
            result = run_configured(spark, read_document(args.config), args.format)
            print(result.audit.to_json())
            return 0
        if args.rules_yaml:
            rules = RuleSet.from_yaml(args.rules_yaml)
        else:
            rules = RuleSet.from_table(spark.read.parquet(args.rules_table), args.rule_set)
        schema = spark.read.parquet(args.schema_from).schema if args.schema_from else None
        result = run_etl(spark, args.input, args.output, args.report, rules, schema, args.exact_median)
        print(result.audit.to_json())
        return 0
    except Exception as exc:
        print(f"cleaning job failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
