"""Quoting and escaping for SQL identifiers and string literals."""


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_literal_sql(value: str | None) -> str:
    """Return an escaped SQL string literal, or a string-typed NULL for None."""
    if value is None:
        return "STRING(NULL)"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
