"""Safe casts that return null for invalid values instead of failing or corrupting data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from farelake.functions.quoting import quoted

# Stricter than Spark's cast, which also accepts NaN, Infinity, hex and suffixed numbers like 1d.
_DECIMAL_PATTERN = r"^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)? *\z"

# Ordered from narrowest to widest.
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_NUMERIC_TYPES = (*_INTEGER_TYPES, "float", "double")
_TIME_TYPES = (TimestampNTZType, TimestampType, DateType)


def safe_cast_sql(field: StructField | None, target_type: str) -> str:
    """Return SQL that casts a source column to the target type, regardless of ANSI mode.

    Fractions are truncated toward zero for integer types. Missing columns, overflows, strings that
    are not valid decimal numbers and values of incompatible types all produce null.
    """
    if field is None or not _is_castable(field.dataType, target_type):
        return f"CAST(NULL AS {target_type})"
    value = quoted(field.name)
    if field.dataType.simpleString() == target_type:
        return value
    if isinstance(field.dataType, StringType) and target_type in _NUMERIC_TYPES:
        value = _parse_number_sql(value, exact=target_type in _INTEGER_TYPES)
    return f"TRY_CAST({value} AS {target_type})"


def is_lossy_cast_sql(field: StructField, target_type: str) -> str:
    """Return a SQL predicate matching values that `safe_cast_sql` would set to null or alter."""
    value = quoted(field.name)
    if target_type in ("string", field.dataType.simpleString()):
        return "FALSE"
    if not _is_castable(field.dataType, target_type):
        return f"{value} IS NOT NULL"
    round_trip = f"TRY_CAST({safe_cast_sql(field, target_type)} AS {field.dataType.simpleString()})"
    return f"NOT {round_trip} <=> {value}"


def wider_type(left: str, right: str) -> str:
    """Return a common type: the wider integer, double for other numeric mixes, otherwise string."""
    if left == right:
        return left
    if {left, right} <= {*_INTEGER_TYPES}:
        return max(left, right, key=_INTEGER_TYPES.index)
    return "double" if {left, right} <= {*_NUMERIC_TYPES} else "string"


def _parse_number_sql(text: str, exact: bool) -> str:
    """Return SQL that parses a string as a finite number.

    With `exact`, parse as a decimal, which requires guarding against extreme exponents.
    """
    as_double = f"TRY_CAST({text} AS DOUBLE)"
    cases = f"WHEN abs({as_double}) < DOUBLE('Infinity') THEN {as_double}"
    if exact:
        as_decimal = f"TRY_CAST({text} AS DECIMAL(38, 18))"
        cases = f"WHEN abs({as_double}) < 0.5 THEN 0 WHEN abs({as_double}) < 1E19 THEN {as_decimal}"
    return f"IF({text} RLIKE r'{_DECIMAL_PATTERN}', CASE {cases} END, NULL)"


def _is_castable(source_type: DataType, target_type: str) -> bool:
    if isinstance(source_type, StringType) or target_type in (
        "string",
        source_type.simpleString(),
    ):
        return True
    if target_type.startswith(("timestamp", "date")):
        return isinstance(source_type, _TIME_TYPES)
    return isinstance(source_type, (NumericType, BooleanType))
