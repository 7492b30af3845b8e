"""Schema checks on raw sources, before any columns are cast or filled in."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructField

from farelake.functions.casts import safe_cast_sql
from farelake.functions.quoting import quoted, string_literal_sql
from farelake.operators.conform import fields_by_name, missing_columns
from farelake.operators.frames import explode_rows, union_all
from farelake.schema import REQUIRED_COLUMNS, TRIP_COLUMNS


def schema_drift(
    sources: Mapping[str, DataFrame], canonical_schema: Mapping[str, str] = TRIP_COLUMNS
) -> DataFrame:
    """Report each source column's original name, actual vs. canonical type, and non-null count."""

    def build_report_row(name: str, field: StructField | None) -> dict[str, str]:
        source_type = field and field.dataType.simpleString()
        return {
            "column_name": string_literal_sql(name),
            "source_name": string_literal_sql(field and field.name),
            "source_type": string_literal_sql(source_type),
            "canonical_type": string_literal_sql(canonical_schema.get(name)),
            "status": string_literal_sql(
                _drift_status(source_type, canonical_schema.get(name))
            ),
            "non_null_rows": f"count({quoted(field.name)})" if field else "0L",
        }

    reports = []
    for source, df in sources.items():
        fields = fields_by_name(df)
        report_rows = [
            build_report_row(name, fields.get(name))
            for name in {**canonical_schema, **fields}
        ]
        reports.append(_build_source_report(source, df, report_rows))
    return union_all(reports)


def cast_failures(
    sources: Mapping[str, DataFrame], canonical_schema: Mapping[str, str] = TRIP_COLUMNS
) -> DataFrame:
    """Report the values that become null when cast, for each canonical column in each source."""
    partial_reports = []
    for source, df in sources.items():
        fields = {
            name: f
            for name, f in fields_by_name(df).items()
            if name in canonical_schema
        }
        non_null_counts = [
            {
                "column_name": string_literal_sql(name),
                "filled": f"count({quoted(field.name)})",
            }
            for name, field in fields.items()
        ]
        cast_checks = [
            {
                "column_name": string_literal_sql(name),
                "failure": f"IF({cast_sql} IS NULL, STRING({quoted(field.name)}), NULL)",
            }
            for name, field in fields.items()
            if (cast_sql := safe_cast_sql(field, canonical_schema[name]))
            != quoted(field.name)
        ]
        if non_null_counts:
            partial_reports.append(
                _build_source_report(source, df, non_null_counts).selectExpr(
                    "*", "STRING(NULL) AS failure"
                )
            )
        if cast_checks:
            cast_results = df.select(
                lit(source).alias("source"), explode_rows(cast_checks)
            )
            partial_reports.append(
                cast_results.filter("failure IS NOT NULL").withColumn("filled", lit(0))
            )
    return (
        union_all(partial_reports)
        .groupBy("source", "column_name")
        .agg(
            F.sum("filled").alias("non_null_rows"),
            count("failure").alias("failed_rows"),
            F.min("failure").alias("smallest_failure"),
        )
    )


def required_column_report(
    sources: Mapping[str, DataFrame], required_cols: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Report required columns' presence and null counts, and whether each source is accepted."""

    def build_report_row(
        name: str, field: StructField | None, is_accepted: bool
    ) -> dict[str, str]:
        return {
            "required_column": string_literal_sql(name),
            "present": str(field is not None),
            "null_rows": (
                f"count_if({quoted(field.name)} IS NULL)" if field else "BIGINT(NULL)"
            ),
            "source_accepted": str(is_accepted),
        }

    reports = []
    for source, df in sources.items():
        fields, is_accepted = fields_by_name(df), not missing_columns(df, required_cols)
        report_rows = [
            build_report_row(name, fields.get(name.lower()), is_accepted)
            for name in required_cols
        ]
        reports.append(_build_source_report(source, df, report_rows))
    return union_all(reports)


def _drift_status(source_type: str | None, canonical_type: str | None) -> str:
    if source_type is None:
        return "missing"
    if canonical_type is None:
        return "unknown"
    return "same_type" if source_type == canonical_type else "retyped"


def _build_source_report(
    source: str, df: DataFrame, report_rows: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Aggregate an entire source into report rows defined by SQL literals or aggregates."""
    return df.agg(explode_rows(report_rows)).select(lit(source).alias("source"), "*")
