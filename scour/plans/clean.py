"""The cleaning plan: one rule set applied to one table, with its audit.

The plan has three stages however many rules there are:

1. **Prepare** - rename by position, group identical rows (one full-row
   shuffle; partial aggregation collapses repeated rows on the map side, so
   a row repeated millions of times never lands whole on one reducer), drop
   columns, read dates beside a "was set" flag, and tag each row with the
   first required column it lacks.  This table is persisted once.
2. **Measure** - one global aggregate for the row, date and NULL-drop
   counts, one for the NULL counts and medians of the rows that survive,
   and one unpivoted count for the modes.  All results are a few numbers
   per column and are brought to the driver as literals.
3. **Apply** - one filter and one projection that fills, removes helper
   columns and orders the rest.

Step order matters and follows the rules' semantics: duplicates are removed
on raw values first; dates are read before NULL handling (a bad date in a
required column removes the row); statistics are taken after both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import read_dates, to_date_column
from ..operators.columns import MissingColumnsError, first_null_column, sort_columns, standardize_names
from ..operators.nulls import FillValues, apply_fills, plan_fills
from ..rules import RuleError, RuleSet
from ..session import checkpoint
from .audit import CleaningAudit

COPIES = "__scour_copies"
REASON = "__scour_reason"
RAW_SET = "__scour_raw_set_"


@dataclass
class CleanResult:
    """The cleaned table, its audit and the quarantined rows of one run."""

    table: DataFrame
    audit: CleaningAudit
    quarantine: DataFrame
    prepared: DataFrame

    def release(self) -> None:
        """Free the persisted intermediate table."""
        self.prepared.unpersist()


def resolve_rule_columns(df: DataFrame, rules: RuleSet) -> dict[str, str]:
    """Map each rule column to the table's standardized name, failing on any that is absent.

    A rule may name a column by its raw header (matched exactly, case
    included) or by its standardized name.
    """
    unknown = rules.unknown_actions()
    _, mapping = standardize_names(df.limit(0))
    std_names = set(mapping.values())
    resolved, missing = {}, []
    for c in rules.all_columns():
        if c in mapping:
            resolved[c] = mapping[c]
        elif c in std_names:
            resolved[c] = c
        else:
            missing.append(c)
    if missing:
        err = MissingColumnsError(missing)
        if unknown:
            err.args = (f"{err.args[0]}; unknown rule actions: {', '.join(unknown)}",)
        raise err
    if unknown:
        raise RuleError("unknown rule actions: " + ", ".join(unknown))
    return resolved


def _check_dedupable(df: DataFrame) -> None:
    def bad(dt: T.DataType) -> bool:
        if isinstance(dt, T.MapType) or dt.typeName() == "variant":
            return True
        if isinstance(dt, T.StructType):
            return any(bad(f.dataType) for f in dt.fields)
        if isinstance(dt, T.ArrayType):
            return bad(dt.elementType)
        return False

    offenders = [f.name for f in df.schema.fields if bad(f.dataType)]
    if offenders:
        raise RuleError("rows cannot be compared for duplicates because of map or variant columns: " + ", ".join(offenders))


@dataclass
class _Prepared:
    """The first stage of a run: distinct rows with dates read and the reason why a row is rejected."""

    table: DataFrame
    initial_columns: int
    keep: list[str]
    dropped: list[str]
    dates: list[str]
    required: list[str]

    def count(self, dates: bool = True) -> CleaningAudit:
        """The audit without imputations, from one aggregate."""
        measures = [F.sum(COPIES).alias("initial_rows"), F.count(F.lit(1)).alias("unique_rows")]
        measures.append(F.count_if(F.col(REASON).isNull()).alias("final_rows"))
        for i, c in enumerate(self.dates if dates else []):
            measures.append(F.count(c).alias(f"ok{i}"))
            measures.append(F.count_if(F.col(f"{RAW_SET}{i}") & F.col(c).isNull()).alias(f"bad{i}"))
        for i, c in enumerate(self.required):
            measures.append(F.count_if(F.col(REASON) == c).alias(f"drop{i}"))
        m = self.table.agg(*measures).collect()[0]
        initial_rows, unique_rows = int(m["initial_rows"] or 0), int(m["unique_rows"])
        return CleaningAudit(
            initial_rows=initial_rows,
            final_rows=int(m["final_rows"]),
            initial_columns=self.initial_columns,
            final_columns=len(self.keep),
            columns_dropped=self.dropped,
            rows_dropped_by_null={c: int(m[f"drop{i}"]) for i, c in enumerate(self.required) if m[f"drop{i}"]},
            duplicates_removed=initial_rows - unique_rows,
            unique_rows_kept=unique_rows,
            date_details={c: (int(m[f"ok{i}"]), int(m[f"bad{i}"])) for i, c in enumerate(self.dates if dates else [])},
        )


def _prepare(df: DataFrame, rules: RuleSet) -> _Prepared:
    """The plan of the first stage for ``rules``, which name standardized columns."""
    renamed, _ = standardize_names(df)
    _check_dedupable(renamed)
    distinct = renamed.groupBy(*renamed.columns).agg(F.count(F.lit(1)).alias(COPIES))
    drop_cols = [c for c in rules.columns("drop_column") if c in distinct.columns]
    keep = [c for c in renamed.columns if c not in set(drop_cols)]
    types = {f.name: f.dataType for f in renamed.schema.fields}
    date_cols = [c for c in rules.columns("parse_date") if c in keep]
    required = [c for c in rules.columns("require") if c in keep]
    flags = [F.col(c).isNotNull().alias(f"{RAW_SET}{i}") for i, c in enumerate(date_cols)]
    text_dates = [c for c in date_cols if isinstance(types[c], T.StringType)]
    other = {c: to_date_column(F.col(c), types[c]).alias(c) for c in date_cols if c not in text_dates}
    narrowed = distinct.select(*[other.get(c, F.col(c)) for c in keep], *flags, COPIES)
    staged = read_dates(narrowed, text_dates)
    prepared = staged.withColumn(REASON, first_null_column(required))
    return _Prepared(prepared, len(df.columns), keep, drop_cols, date_cols, required)


def count_changes(df: DataFrame, rules: RuleSet, dates: bool = True) -> CleaningAudit:
    """What cleaning ``df`` with ``rules`` would change, without imputations and without cleaning it.

    One aggregate over the distinct rows: nothing is stored and no fill value
    is looked for.  Without ``dates``, only required dates are read.
    """
    return _prepare(df, rules.renamed(resolve_rule_columns(df, rules))).count(dates)


def clean_table(
    df: DataFrame,
    rules: RuleSet,
    exact_median: bool = False,
    storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
    materialize: str = "persist",
    fill_values: FillValues | None = None,
) -> CleanResult:
    """Apply ``rules`` to ``df``: rename, deduplicate, drop, read dates, drop and fill NULLs.

    Returns the cleaned table (columns in code-point order), the audit and the
    rows removed for NULL required columns.  The prepared intermediate is
    either persisted (``materialize="persist"``; call ``release()`` when done)
    or written once to the shared checkpoint folder (``"checkpoint"``), which
    suits callers that hand the lazy table on and cannot release it.
    ``fill_values`` finds medians and modes in place of the table itself.
    """
    std_rules = rules.renamed(resolve_rule_columns(df, rules))
    stage = _prepare(df, std_rules)
    prepared, keep = stage.table, stage.keep
    if materialize == "checkpoint":
        prepared = checkpoint(prepared)
    elif materialize == "persist":
        prepared = prepared.persist(storage_level)
    else:
        raise ValueError(f"materialize must be 'persist' or 'checkpoint', not {materialize!r}")
    stage.table = prepared
    audit = stage.count()

    kept = prepared.filter(F.col(REASON).isNull()).select(*keep)
    fills, audit.imputations = plan_fills(
        kept,
        std_rules.constants(),
        std_rules.columns("fill_median"),
        std_rules.columns("fill_mode"),
        exact_median=exact_median,
        fill_values=fill_values,
    )
    table = sort_columns(apply_fills(kept, fills))

    if stage.required:
        rejected = prepared.filter(F.col(REASON).isNotNull())
        quarantine = rejected.select(*sorted(keep), F.col(REASON).alias("rejected_reason"))
    else:
        quarantine = prepared.limit(0).select(*sorted(keep), F.lit(None).cast("string").alias("rejected_reason"))

    return CleanResult(table=table, audit=audit, quarantine=quarantine, prepared=prepared)

