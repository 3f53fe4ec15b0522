"""Declarative cleaning rule sets.

A rule set says which columns to drop, which to read as dates, which must
not be NULL and how to fill NULLs (a constant, the median or the mode).  It
can come from a rules table (one row per entry, applied in ``position``
order) or from a nested mapping shaped like a YAML job configuration.
Rule sets are small and do not grow with the data, so they live on the
driver as plain Python objects.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTIONS = ("drop_column", "parse_date", "require", "fill_constant", "fill_median", "fill_mode")

_DOCUMENT_KEYS = ("data_path", "processed_data_path", "cleaning_config")
_CLEANING_KEYS = ("cols_to_drop", "date_cols", "null_handling_config")
_NULL_KEYS = ("drop_rows_if_null", "impute_with_category", "impute_with_median", "impute_with_mode")


class RuleError(ValueError):
    """A rule set that cannot be applied; the message lists every problem."""


def read_document(path: str) -> dict:
    """A YAML (or JSON) configuration document."""
    try:
        import yaml
    except ImportError as exc:
        raise RuleError("reading YAML rule files needs PyYAML") from exc
    try:
        with open(path, encoding="utf-8") as fh:
            doc = yaml.safe_load(fh)
    except FileNotFoundError as exc:
        raise RuleError(f"rule file not found: {path}") from exc
    except yaml.YAMLError as exc:
        raise RuleError(f"malformed rule file {path}: {exc}") from exc
    if not isinstance(doc, dict):
        raise RuleError(f"rule file {path} does not hold a mapping")
    return doc


def config_problems(config: dict) -> list[str]:
    """Everything that is wrong with a cleaning job configuration, or with its ``cleaning_config`` alone."""
    problems = []
    cfg = config
    if "cleaning_config" in config:
        problems += [f"unknown key {k!r}" for k in config if k not in _DOCUMENT_KEYS]
        cfg = config["cleaning_config"]
    if not isinstance(cfg, dict):
        return [*problems, "cleaning_config must be a mapping"]
    problems += [f"unknown key {k!r}" for k in cfg if k not in _CLEANING_KEYS]
    problems += [f"missing key {k!r}" for k in _CLEANING_KEYS if k not in cfg]
    nulls = cfg.get("null_handling_config") or {}
    if not isinstance(nulls, dict):
        return [*problems, "null_handling_config must be a mapping"]
    problems += [f"unknown key null_handling_config.{k}" for k in nulls if k not in _NULL_KEYS]
    if not isinstance(nulls.get("impute_with_category", {}), dict):
        problems.append("impute_with_category must be a mapping")
    lists = {k: cfg[k] for k in ("cols_to_drop", "date_cols") if k in cfg}
    lists |= {k: v for k, v in nulls.items() if k in _NULL_KEYS and k != "impute_with_category"}
    for key, names in lists.items():
        if not isinstance(names, list) or not all(isinstance(name, str) for name in names):
            problems.append(f"{key} must be a list of column names")
    return problems


@dataclass(frozen=True)
class Rule:
    action: str
    column: str
    value: str | None = None


@dataclass
class RuleSet:
    """An ordered list of rule entries."""

    rules: list[Rule] = field(default_factory=list)
    name: str = "rules"

    # -- construction -------------------------------------------------------------
    @classmethod
    def from_table(cls, rules: DataFrame, rule_set: str) -> "RuleSet":
        """Entries of ``rule_set`` from a rules table (rule_set, position, action, column_name, fill_value)."""
        rows = (
            rules.filter(F.col("rule_set") == rule_set)
            .select("position", "action", "column_name", "fill_value")
            .orderBy("position")
            .collect()
        )
        if not rows:
            raise RuleError(f"rule set {rule_set!r} has no entries")
        return cls([Rule(r["action"], r["column_name"], r["fill_value"]) for r in rows], rule_set)

    @classmethod
    def from_config(cls, config: dict) -> "RuleSet":
        """Entries from a mapping with the keys of a cleaning job configuration.

        Accepts either the ``cleaning_config`` mapping itself or a document that
        holds it.  Unknown keys and wrong types are rejected at every level,
        all in one error.
        """
        problems = config_problems(config)
        if problems:
            raise RuleError("; ".join(problems))
        cfg = config.get("cleaning_config", config)
        nulls = cfg["null_handling_config"] or {}
        rules = [Rule("drop_column", c) for c in cfg.get("cols_to_drop", [])]
        rules += [Rule("parse_date", c) for c in cfg.get("date_cols", [])]
        rules += [Rule("require", c) for c in nulls.get("drop_rows_if_null", [])]
        rules += [Rule("fill_constant", c, str(v)) for c, v in nulls.get("impute_with_category", {}).items()]
        rules += [Rule("fill_median", c) for c in nulls.get("impute_with_median", [])]
        rules += [Rule("fill_mode", c) for c in nulls.get("impute_with_mode", [])]
        return cls(rules, "config")

    @classmethod
    def from_yaml(cls, path: str) -> "RuleSet":
        return cls.from_config(read_document(path))

    # -- views ----------------------------------------------------------------------
    def columns(self, action: str) -> list[str]:
        """Columns of one action, in rule order, each once."""
        seen: list[str] = []
        for r in self.rules:
            if r.action == action and r.column not in seen:
                seen.append(r.column)
        return seen

    def constants(self) -> dict[str, str | None]:
        out: dict[str, str | None] = {}
        for r in self.rules:
            if r.action == "fill_constant" and r.column not in out:
                out[r.column] = r.value
        return out

    def all_columns(self) -> list[str]:
        seen: list[str] = []
        for r in self.rules:
            if r.column not in seen:
                seen.append(r.column)
        return seen

    def renamed(self, mapping: dict[str, str]) -> "RuleSet":
        """The same entries with column names translated (values are never touched)."""
        return RuleSet([Rule(r.action, mapping.get(r.column, r.column), r.value) for r in self.rules], self.name)

    def unknown_actions(self) -> list[str]:
        return sorted({r.action for r in self.rules if r.action not in ACTIONS})
