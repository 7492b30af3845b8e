"""Load, clean, correct and analyse taxi trip records with Spark."""

from farelake.lake import Lake, Summary
from farelake.operators.cleaning import clean_trips
from farelake.operators.expectations import RuleViolationError
from farelake.operators.rules import QualityRules, Rule
from farelake.periods import Period, TimeRange

__all__ = [
    "Lake",
    "Period",
    "QualityRules",
    "Rule",
    "RuleViolationError",
    "Summary",
    "TimeRange",
    "clean_trips",
]
