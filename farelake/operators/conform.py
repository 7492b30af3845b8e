"""Conform a source to a target schema, regardless of its column casing, order and types."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from farelake.functions.casts import safe_cast_sql, is_lossy_cast_sql
from farelake.functions.quoting import quoted
from farelake.schema import (
    DROPOFF,
    FLEET_TIME_COLUMNS,
    PICKUP,
    REQUIRED_COLUMNS,
    UNMETERED_FLEETS,
)


class UnfitSourceError(ValueError):
    """Raised when a source's missing columns or incompatible values would cause silent data loss."""


def fields_by_name(df: DataFrame) -> dict[str, StructField]:
    """Return the schema fields keyed by lowercase column name."""
    fields = {}
    for field in df.schema:
        if duplicate := fields.get(field.name.lower()):
            raise ValueError(
                f"The columns {duplicate.name} and {field.name} differ only in case"
            )
        fields[field.name.lower()] = field
    return fields


def conform(
    df: DataFrame, columns: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select and cast `columns` ({name: type}), matched case-insensitively, followed by `keep`.

    Missing columns and values that cannot be cast become null. Other columns are dropped.
    """
    fields = fields_by_name(df)
    cast_exprs = [
        f"{safe_cast_sql(fields.get(name.lower()), data_type)} AS {quoted(name)}"
        for name, data_type in columns.items()
    ]
    return df.selectExpr(*cast_exprs, *map(quoted, keep))


def with_canonical_times(df: DataFrame, fleet: str) -> DataFrame:
    """Rename a fleet's pickup and dropoff columns to their canonical bronze names."""
    fields = fields_by_name(df)
    renames = zip(FLEET_TIME_COLUMNS[fleet], (PICKUP, DROPOFF))
    return df.withColumnsRenamed(
        {fields[old].name: new for old, new in renames if old in fields}
    )


def missing_columns(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> list[str]:
    fields = fields_by_name(df)
    return [name for name in required if name.lower() not in fields]


def require_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> None:
    """Raise if a required column is missing. Call before `conform`, which fills it with nulls."""
    if missing := missing_columns(df, required):
        raise UnfitSourceError(
            f"The source lacks required columns: {', '.join(missing)}"
        )


def require_source_columns(scans: Iterable[DataFrame], fleet: str) -> None:
    """Raise if a column required for this fleet is missing from every source file.

    Bronze fills missing columns with nulls, so a later check could not detect this.
    """
    meter_cols = [name for name in REQUIRED_COLUMNS if name not in (PICKUP, DROPOFF)]
    missing = [
        *([] if fleet in UNMETERED_FLEETS else meter_cols),
        *FLEET_TIME_COLUMNS[fleet],
    ]
    for scan in scans:
        missing = missing_columns(scan, missing)
    if missing:
        raise UnfitSourceError(
            f"No landed file has the required columns {', '.join(missing)}"
        )


def require_lossless_casts(df: DataFrame, columns: Mapping[str, str]) -> None:
    """Raise if `conform` would change a value. Data is scanned only if a column's type differs."""
    for name, field in fields_by_name(df).items():
        if (
            name in columns
            and not df.filter(is_lossy_cast_sql(field, columns[name])).isEmpty()
        ):
            raise UnfitSourceError(
                f"The column {name} is stored as {columns[name]}, "
                f"which cannot hold the {field.dataType.simpleString()} values now delivered"
            )
