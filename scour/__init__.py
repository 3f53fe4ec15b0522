"""scour: rule-driven cleaning and auditing of large tables on Apache Spark.

Given a table and a declarative rule set, scour standardizes column names,
removes duplicate rows, drops unwanted columns, reads dates written in mixed
layouts, drops or fills missing values, and reports what it changed.  Every
step is a DataFrame transformation built from Spark's own expressions.
"""

from .plans.clean import CleanResult, clean_table
from .rules import Rule, RuleError, RuleSet

__all__ = ["CleanResult", "Rule", "RuleError", "RuleSet", "clean_table"]
