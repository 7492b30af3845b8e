"""Order-independent sums and means of monetary amounts.

Amounts are stored as doubles, so the last digits of a naive sum vary with partitioning and can push
a mean across a rounding boundary. Integer-valued doubles sum exactly (up to 9e15) and much faster
than decimals, so each amount is split into whole cents and whole millionths of a cent before
summing.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Slightly above 0.5, because ties such as 1.005 fall just below the midpoint in floating point.
_HALF_CENT = "0.5000001D"


def cents_sql(amount: str) -> str:
    """Return SQL that converts an amount to whole cents, rounding half away from zero.

    Null and non-finite amounts become 0. The result is a double, so amounts of any magnitude can be
    compared.
    """
    half_up = f"({amount} * 100D + signum({amount}) * {_HALF_CENT})"
    return f"""CASE WHEN abs({amount}) < 1E13 THEN DOUBLE(BIGINT({half_up}))
        WHEN abs({amount}) < DOUBLE('Infinity') THEN rint({amount} * 100D) ELSE 0D END"""


def cents(amount: str) -> Column:
    return expr(cents_sql(amount))


def cents_to_bigint_sql(whole_cents: str) -> str:
    """Return SQL that casts cents to BIGINT and raises on overflow, regardless of ANSI mode."""
    overflow_error = (
        f"raise_error(concat({whole_cents}, ' cents do not fit the result'))"
    )
    return f"IF(abs({whole_cents}) < {2**63}D, BIGINT({whole_cents}), {overflow_error})"


def partial_sums(amount: str) -> list[Column]:
    """Return partial aggregates that can be stored and later combined by `merged_mean`."""
    whole_cents, millionths = _partial_sums_sql(amount)
    aggregates = {
        "amounts": f"count({amount})",
        "whole_cents": whole_cents,
        "cent_millionths": millionths,
    }
    return [expr(sql).alias(name) for name, sql in aggregates.items()]


def merged_mean() -> Column:
    """Aggregate `partial_sums` results into the `rounded_mean` of the underlying amounts."""
    total_cents = "sum(whole_cents) + sum(cent_millionths) / 1E6"
    return expr(f"round(try_divide({total_cents}, sum(amounts))) / 100")


def _partial_sums_sql(amount: str) -> tuple[str, str]:
    whole_cents = f"rint({amount} * 100D)"
    return (
        f"sum({whole_cents})",
        f"sum(nanvl(rint(({amount} * 100D - {whole_cents}) * 1E6), 0D))",
    )


def _sum_in_cents_sql(amount: str) -> str:
    whole_cents, millionths = _partial_sums_sql(amount)
    return f"({whole_cents} + {millionths} / 1E6)"


def rounded_sum_sql(amount: str) -> str:
    """Return SQL for the sum, rounded half away from zero to 2 decimals (null if no values)."""
    return f"round({_sum_in_cents_sql(amount)}) / 100"


def rounded_sum(amount: str) -> Column:
    return expr(rounded_sum_sql(amount))


def rounded_mean_sql(amount: str) -> str:
    """Return SQL for the mean, rounded half away from zero to 2 decimals (null if no values)."""
    return f"round(try_divide({_sum_in_cents_sql(amount)}, count({amount}))) / 100"


def rounded_mean(amount: str) -> Column:
    return expr(rounded_mean_sql(amount))
