"""The cleaning audit: what a cleaning run changed, as small DataFrames or one JSON record.

Every number is produced by the aggregates of the run that made it; an
audit object belongs to exactly one run and is never added to.
"""

from __future__ import annotations

import datetime as _dt
import json
import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.nulls import Imputation, format_value

SECTIONS = ("data_dimensions", "column_dropping", "null_handling", "duplicate_handling", "date_conversion")

SUMMARY_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in ("section", "item", "metric", "value")]
)


@dataclass
class CleaningAudit:
    initial_rows: int = 0
    final_rows: int = 0
    initial_columns: int = 0
    final_columns: int = 0
    columns_dropped: list[str] = field(default_factory=list)
    rows_dropped_by_null: dict[str, int] = field(default_factory=dict)
    imputations: list[Imputation] = field(default_factory=list)
    duplicates_removed: int = 0
    unique_rows_kept: int = 0
    date_details: dict[str, tuple[int, int]] = field(default_factory=dict)

    # -- derived figures ------------------------------------------------------------
    @property
    def rows_dropped(self) -> int:
        return self.initial_rows - self.final_rows

    @property
    def total_columns_dropped(self) -> int:
        return len(self.columns_dropped)

    @property
    def total_rows_dropped_by_null(self) -> int:
        return sum(self.rows_dropped_by_null.values())

    @property
    def total_imputations(self) -> int:
        return sum(i.nulls_found for i in self.imputations)

    @property
    def retention_rate(self) -> float:
        return self.final_rows / self.initial_rows * 100 if self.initial_rows else 0.0

    @property
    def balanced(self) -> bool:
        return self.initial_rows - self.duplicates_removed - self.total_rows_dropped_by_null == self.final_rows

    # -- nested summary ---------------------------------------------------------------
    def summary(self) -> dict:
        """The five-section summary as a nested mapping (JSON-ready)."""
        return {
            "data_dimensions": {
                "initial_rows": self.initial_rows,
                "final_rows": self.final_rows,
                "initial_columns": self.initial_columns,
                "final_columns": self.final_columns,
            },
            "column_dropping": {
                "columns_dropped": list(self.columns_dropped),
                "total_columns_dropped": self.total_columns_dropped,
            },
            "null_handling": {
                "rows_dropped_by_null": dict(self.rows_dropped_by_null),
                "imputation_summary": {
                    i.column: {
                        "method": i.method,
                        "imputation_value": _json_value(i.value),
                        "nulls_found": i.nulls_found,
                    }
                    for i in self.imputations
                },
                "total_rows_dropped": self.total_rows_dropped_by_null,
                "total_imputations": self.total_imputations,
            },
            "duplicate_handling": {
                "duplicates_removed": self.duplicates_removed,
                "unique_rows_kept": self.unique_rows_kept,
            },
            "date_conversion": {
                "columns_converted": list(self.date_details),
                "details": {c: {"successes": s, "errors": e} for c, (s, e) in self.date_details.items()},
            },
        }

    def to_json(self) -> str:
        """One JSON record, non-ASCII text unescaped."""
        return json.dumps(self.summary(), ensure_ascii=False)

    def to_readable_json(self) -> str:
        """The summary as indented JSON, non-ASCII text unescaped, numbers without exponents."""
        return _indented(self.summary())

    def summary_rows(self) -> list[tuple[str, str, str, str]]:
        return flatten_summary(self.summary())

    # -- DataFrames -------------------------------------------------------------------
    def dimensions_df(self, spark: SparkSession) -> DataFrame:
        schema = (
            "initial_rows bigint, final_rows bigint, initial_columns int, final_columns int, "
            "rows_dropped bigint, columns_dropped int, retention_rate double"
        )
        row = (
            self.initial_rows,
            self.final_rows,
            self.initial_columns,
            self.final_columns,
            self.rows_dropped,
            self.initial_columns - self.final_columns,
            float(self.retention_rate),
        )
        return spark.createDataFrame([row], schema)

    def duplicates_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.duplicates_removed, self.unique_rows_kept)], "duplicates_removed bigint, unique_rows_kept bigint"
        )

    def dates_df(self, spark: SparkSession) -> DataFrame:
        rows = [(c, s, e) for c, (s, e) in self.date_details.items()]
        return spark.createDataFrame(rows, "column_name string, successes bigint, errors bigint")

    def null_drops_df(self, spark: SparkSession) -> DataFrame:
        rows = [(c, n) for c, n in self.rows_dropped_by_null.items()]
        return spark.createDataFrame(rows, "column_name string, rows_dropped bigint")

    def imputations_df(self, spark: SparkSession) -> DataFrame:
        rows = [(i.column, i.method, format_value(i.value), i.nulls_found) for i in self.imputations]
        return spark.createDataFrame(rows, "column_name string, method string, imputation_value string, nulls_found bigint")

    def reconciliation_df(self, spark: SparkSession) -> DataFrame:
        row = (
            self.initial_rows,
            self.duplicates_removed,
            self.total_rows_dropped_by_null,
            self.final_rows,
            self.balanced,
        )
        return spark.createDataFrame(
            [row],
            "initial_rows bigint, duplicates_removed bigint, rows_dropped_for_nulls bigint, final_rows bigint, balanced boolean",
        )

    def summary_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.summary_rows(), SUMMARY_SCHEMA)


def _json_value(v):
    if isinstance(v, (_dt.date, _dt.datetime)):
        return v.isoformat()
    return v


def _indented(value, indent: str = "") -> str:
    inner = indent + "    "
    if value and isinstance(value, dict):
        members = [f"{json.dumps(key, ensure_ascii=False)}: {_indented(v, inner)}" for key, v in value.items()]
        return "{\n" + ",\n".join(inner + m for m in members) + f"\n{indent}}}"
    if value and isinstance(value, list):
        return "[\n" + ",\n".join(inner + _indented(v, inner) for v in value) + f"\n{indent}]"
    if isinstance(value, float) and math.isfinite(value):
        return format_value(value)
    return json.dumps(str(value) if isinstance(value, float) else value, ensure_ascii=False)


def _text(v) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    return format_value(v)


def flatten_summary(summary: dict) -> list[tuple[str, str, str, str]]:
    """(section, item, metric, value) rows of a nested summary; values as plain text."""
    rows: list[tuple[str, str, str, str]] = []
    dims = summary["data_dimensions"]
    for k in ("initial_rows", "final_rows", "initial_columns", "final_columns"):
        rows.append(("data_dimensions", "", k, _text(dims[k])))
    drop = summary["column_dropping"]
    for c in drop["columns_dropped"]:
        rows.append(("column_dropping", c, "dropped", "true"))
    rows.append(("column_dropping", "", "total_columns_dropped", _text(drop["total_columns_dropped"])))
    nulls = summary["null_handling"]
    for c, n in nulls["rows_dropped_by_null"].items():
        rows.append(("null_handling", c, "rows_dropped_by_null", _text(n)))
    for c, d in nulls["imputation_summary"].items():
        rows.append(("null_handling", c, "method", d["method"]))
        rows.append(("null_handling", c, "imputation_value", _text(d["imputation_value"])))
        rows.append(("null_handling", c, "nulls_found", _text(d["nulls_found"])))
    rows.append(("null_handling", "", "total_rows_dropped", _text(nulls["total_rows_dropped"])))
    rows.append(("null_handling", "", "total_imputations", _text(nulls["total_imputations"])))
    dup = summary["duplicate_handling"]
    rows.append(("duplicate_handling", "", "duplicates_removed", _text(dup["duplicates_removed"])))
    rows.append(("duplicate_handling", "", "unique_rows_kept", _text(dup["unique_rows_kept"])))
    for c, d in summary["date_conversion"]["details"].items():
        rows.append(("date_conversion", c, "successes", _text(d["successes"])))
        rows.append(("date_conversion", c, "errors", _text(d["errors"])))
    return rows
