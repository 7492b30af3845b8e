"""Validation of bronze rows against data quality rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farelake.functions.counts import percent
from farelake.functions.quoting import string_literal_sql
from farelake.operators.frames import explode_rows
from farelake.operators.rules import QualityRules, Rule


class RuleViolationError(ValueError):
    """Raised when rows violate a rule whose action is 'fail'."""


def check_expectations(bronze: DataFrame, expectations: Sequence[Rule]) -> DataFrame:
    """Return one row per expectation, with violations counted independently in a single scan."""
    report_rows = explode_rows(
        {
            "expectation": string_literal_sql(rule.name),
            "action": string_literal_sql(rule.action),
            "checked_rows": "count(*)",
            "violations": f"count_if({rule.violation})",
        }
        for rule in expectations
    )
    return bronze.agg(report_rows).withColumns(
        {
            "violation_pct": percent("violations", "checked_rows"),
            "passed": expr("violations = 0"),
        }
    )


def describe_failures(results: DataFrame) -> str:
    """Format the violated 'fail' rules from `check_expectations` as a message, empty if none."""
    failures = results.filter("action = 'fail' AND NOT passed").collect()
    return "; ".join(
        f"{row.violations} rows violate {row.expectation}" for row in failures
    )


def require_no_failures(bronze: DataFrame, rules: QualityRules) -> None:
    """Raise if any row violates a 'fail' rule. Skips the scan if there are no such rules."""
    if not rules.failing:
        return
    if message := describe_failures(check_expectations(bronze, rules.failing)):
        raise RuleViolationError(message)
