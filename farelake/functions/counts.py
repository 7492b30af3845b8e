"""Counting expressions that return 0 on empty input instead of null or an error."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def total(value: str, where: str = "TRUE") -> Column:
    """Sum an integer expression over the rows that match `where`."""
    return expr(f"coalesce(sum(IF({where}, {value}, NULL)), 0L)")


def count_where(condition: str) -> Column:
    """Count the rows that match the condition."""
    return expr(f"count_if({condition})")


def percent(numerator: str, denominator: str) -> Column:
    return expr(f"coalesce(try_divide(100D * ({numerator}), {denominator}), 0D)")
