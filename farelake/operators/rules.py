"""Declarative data quality rules."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Literal, get_args

from pyspark.sql import Column
from pyspark.sql.functions import expr

from farelake.functions.clock import within_sql
from farelake.functions.quoting import string_literal_sql
from farelake.periods import DEFAULT_WINDOW, TimeRange
from farelake.schema import DROPOFF, PICKUP

Action = Literal["warn", "drop", "fail"]


@dataclass(frozen=True)
class Rule:
    """A data quality expectation for every bronze row.

    `violation` is a SQL predicate on bronze columns; a null result is not a violation.
    Depending on `action`, a violating row is only counted (warn), is excluded from the consumption
    table (drop), or fails any job that would publish it (fail). Dropped rows are labeled with
    `reason`, falling back to `name`.
    """

    name: str
    violation: str
    action: Action = "drop"
    reason: str | None = None

    def __post_init__(self) -> None:
        if self.action not in get_args(Action):
            raise ValueError(
                f"Rule {self.name}: the action must be one of {get_args(Action)}"
            )

    @property
    def label(self) -> str:
        return self.reason or self.name


@dataclass(frozen=True)
class QualityRules:
    """The three built-in timestamp rules that every trip must pass, followed by any extra rules.

    Negative amounts are valid: they are refunds, and dropping them would inflate averages.
    """

    window: TimeRange = DEFAULT_WINDOW
    extra: tuple[Rule, ...] = ()

    @property
    def all(self) -> tuple[Rule, ...]:
        in_window = within_sql(PICKUP, self.window)
        return (
            Rule(
                "times_present",
                f"{PICKUP} IS NULL OR {DROPOFF} IS NULL",
                reason="null_time",
            ),
            Rule(
                "duration_not_negative",
                f"{DROPOFF} < {PICKUP}",
                reason="negative_duration",
            ),
            Rule("pickup_in_window", f"NOT {in_window}", reason="outside_window"),
            *self.extra,
        )

    @property
    def dropping(self) -> list[Rule]:
        return [rule for rule in self.all if rule.action == "drop"]

    @property
    def failing(self) -> list[Rule]:
        return [rule for rule in self.all if rule.action == "fail"]

    @property
    def labels(self) -> list[str]:
        """The possible values of `reason`, in rule order."""
        return list(dict.fromkeys(rule.label for rule in self.dropping))

    def plus(self, *rules: Rule) -> QualityRules:
        return replace(
            self, extra=self.extra + tuple(r for r in rules if r not in self.all)
        )

    def passes(self) -> Column:
        """Return a predicate that is true for rows that violate no drop rule.

        The timestamp rules reduce to simple comparisons, which allows predicate pushdown.
        """
        predicates = [within_sql(PICKUP, self.window), f"{DROPOFF} >= {PICKUP}"]
        predicates += [
            f"({rule.violation}) IS NOT TRUE"
            for rule in self.extra
            if rule.action == "drop"
        ]
        return expr(" AND ".join(predicates))

    def reason(self) -> Column:
        """Return the label of the first drop rule the row violates, or null if the row passes."""
        cases = [
            f"WHEN {rule.violation} THEN {string_literal_sql(rule.label)}"
            for rule in self.dropping
        ]
        return expr(f"CASE {' '.join(cases)} END")


DEFAULT_RULES = QualityRules()
