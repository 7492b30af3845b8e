"""DuckDB SQL fragments shared by the `_SQL` constants in this package."""

from collections.abc import Iterable

from farelake.periods import Period
from farelake.queries.inputs import PUBLISHED_PERIODS, published_table_name
from farelake.schema import SILVER_COLUMNS, TRIP_COLUMNS

SILVER_COLUMN_LIST = ", ".join(SILVER_COLUMNS)
TRIP_COLUMN_LIST = ", ".join(TRIP_COLUMNS)

SILVER_PROJECTION = """
    vendorid AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
    TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count, total_amount, trip_distance,
    pulocationid AS PULocationID, dolocationid AS DOLocationID,
    TRY_CAST(payment_type AS INTEGER) AS payment_type"""

PICKUP_PARTS = """
    year(tpep_pickup_datetime)::INTEGER AS pickup_year,
    month(tpep_pickup_datetime)::INTEGER AS pickup_month,
    hour(tpep_pickup_datetime)::INTEGER AS pickup_hour"""

REJECTION_REASON = """CASE
    WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'null_time'
    WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'negative_duration'
    WHEN tpep_pickup_datetime < TIMESTAMP '2023-01-01'
      OR tpep_pickup_datetime >= TIMESTAMP '2023-06-01' THEN 'outside_window' END"""
IS_VALID = f"({REJECTION_REASON}) IS NULL"

AMOUNT_CENTS = "coalesce(round(total_amount::DECIMAL(28, 8) * 100)::BIGINT, 0)"
AMOUNT_SUM = "round(sum(total_amount::DECIMAL(28, 8)), 2)::DOUBLE"
CALENDAR_DAYS = "(SELECT DATE '2023-01-01' + range::INTEGER AS day FROM range(151))"


def rounded_mean(column: str) -> str:
    """Build SQL for the mean, rounded half away from zero to 2 decimals using integer math."""
    scaled_sum = f"sum(({column}::DECIMAL(28, 8) * 100000000)::HUGEINT)"
    divisor = f"(nullif(count({column}), 0) * 1000000)"
    return f"(sign({scaled_sum}) * ((2 * abs({scaled_sum}) + {divisor}) // (2 * {divisor})))::DOUBLE / 100"


def clean_trips_sql(bronze: str = "yellow_trips") -> str:
    """Build a subquery selecting valid, deduplicated trips from a bronze table or subquery."""
    return f"(SELECT DISTINCT {SILVER_PROJECTION}, {PICKUP_PARTS} FROM {bronze} WHERE {IS_VALID})"


def funnel(bronze: str) -> str:
    """Build a query counting the rows each cleaning stage removes from a table or subquery."""
    return f"""
WITH trips AS (SELECT {REJECTION_REASON} AS reason FROM (SELECT DISTINCT {SILVER_PROJECTION} FROM {bronze})),
counts AS (
    SELECT (SELECT count(*) FROM {bronze}) AS loaded, count(*) AS once,
           once - count(*) FILTER (reason = 'null_time') AS timed,
           timed - count(*) FILTER (reason = 'negative_duration') AS forward,
           count(*) FILTER (reason IS NULL) AS kept
    FROM trips),
stages AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS stage_no,
           unnest(['duplicate', 'null_time', 'negative_duration', 'outside_window', 'total']) stage,
           unnest([loaded, once, timed, forward, loaded]) AS rows_in,
           unnest([once, timed, forward, kept, kept]) AS rows_out, loaded
    FROM counts)
SELECT stage_no, stage, rows_in, rows_in - rows_out AS rows_removed, rows_out,
       IF(loaded = 0, 0, 100 * rows_removed / loaded) AS removed_pct
FROM stages
"""


def canonical_cast_sql(column: str, dtype: str) -> str:
    """Build SQL casting a column to its canonical type; numeric casts accept only decimal text."""
    if dtype in ("string", "timestamp_ntz"):
        return column
    pattern = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"
    return f"IF(regexp_full_match({column}::VARCHAR, {pattern}), TRY_CAST({column} AS {dtype}), NULL)"


def landed(periods: Iterable[Period] = PUBLISHED_PERIODS) -> str:
    """Build a subquery of published rows in the canonical schema, plus their year and month."""
    projection = ", ".join(
        f"{canonical_cast_sql(name, dtype)} AS {name}"
        for name, dtype in TRIP_COLUMNS.items()
    )
    empty_select = (
        "SELECT "
        + ", ".join(f"NULL AS {name}" for name in TRIP_COLUMNS)
        + " WHERE FALSE"
    )
    monthly_queries = [
        f"""SELECT {projection}, {period.year} AS year, {period.month} AS month
            FROM (FROM {published_table_name(period)} UNION ALL BY NAME {empty_select})"""
        for period in periods
    ]
    return f"({' UNION ALL '.join(monthly_queries)})"


def same(columns: Iterable[str], left: str, right: str) -> str:
    """Build a null-safe equality join condition on the given columns."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in columns
    )


CLEAN_TRIPS = clean_trips_sql()
