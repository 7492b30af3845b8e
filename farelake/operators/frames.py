"""DataFrame reshaping helpers shared across operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.quoting import string_literal_sql
from farelake.periods import Period


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a single-row DataFrame for selecting literals.

    Unlike `createDataFrame`, this needs no Python worker.
    """
    return spark.range(1, numPartitions=1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def explode_rows(row_exprs: Iterable[Mapping[str, str]]) -> Column:
    """Build a generator that expands each input row into one row per {column: SQL expression}."""
    structs = [
        "struct(" + ", ".join(f"{expr} AS {name}" for name, expr in row.items()) + ")"
        for row in row_exprs
    ]
    return F.expr(f"inline(array({', '.join(structs)}))")


def unpivot_numeric(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot numeric columns into `keys`, column_name and value (double), dropping null values."""
    unpivot_expr = explode_rows(
        {"column_name": string_literal_sql(name), "value": f"DOUBLE({name})"}
        for name in columns
    )
    return df.select(*keys, unpivot_expr).filter("value IS NOT NULL")


def collect_periods(df: DataFrame, period_cols: tuple[str, str]) -> list[Period]:
    """Collect the sorted distinct periods from a year and a month column. Triggers a Spark job."""
    return sorted(Period(*row) for row in df.select(*period_cols).distinct().collect())
