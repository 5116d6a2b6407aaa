"""tablecheck: business-rule checks over large tables, written for Spark.

Rules are Spark ``Column`` expressions. A suite of rules is evaluated in one
pass over a table and gives DataFrames: the failures, the rows annotated with
their errors, counts per error, a verdict and the findings that belong to the
table rather than to a row.  Ready-made suites cover sport events, players, a
trial balance, payroll and vendor payments.
"""

from tablecheck.operators.validation import ValidationResult, assess, combine, validate
from tablecheck.rules import Rule, Suite, forbid, require

__all__ = ["Rule", "Suite", "ValidationResult", "assess", "combine", "forbid", "require",
           "validate"]
