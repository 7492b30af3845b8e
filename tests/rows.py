"""Test data builders. All trips, file names and invalid values are synthetic."""

import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farelake import Period, clean_trips
from farelake.schema import (
    BRONZE_COLUMNS,
    DROPOFF,
    INGESTED_AT,
    PICKUP,
    SOURCE_FILE,
    TRIP_COLUMNS,
)

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
JANUARY, FEBRUARY, MARCH, APRIL, MAY = (Period(2023, month) for month in range(1, 6))


def at(text: str | None) -> datetime | None:
    """Parse an ISO date with an optional time. The year defaults to 2023 for MM-DD input."""
    return text and datetime.fromisoformat(text if text[4:5] == "-" else f"2023-{text}")


def row(
    pickup: str | None = "01-10 08:00",
    minutes: float | None = 10,
    file: str = "a.parquet",
    loaded: str = "06-01 04:00",
    **overrides: object,
) -> dict[str, object]:
    """Build a bronze row with valid defaults. The file's `month` defaults to the pickup month."""
    start = at(pickup)
    end = (
        None if minutes is None else (start or at("01-10")) + timedelta(minutes=minutes)
    )
    defaults = {
        "vendorid": 1,
        PICKUP: start,
        DROPOFF: end,
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "pulocationid": 10,
        "dolocationid": 20,
        "payment_type": 1,
        "fare_amount": 10.0,
        "total_amount": 10.0,
        "year": 2023,
        "month": start.month if start else 1,
        SOURCE_FILE: file,
        INGESTED_AT: at(loaded),
    }
    assert overrides.keys() <= BRONZE_COLUMNS.keys()
    return defaults | overrides


def make_arrow_table(
    rows: Iterable[Mapping], columns: Mapping[str, str] = BRONZE_COLUMNS
) -> pa.Table:
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(list(rows), schema)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], columns: Mapping[str, str]
) -> DataFrame:
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
    return spark.createDataFrame(make_arrow_table(rows, columns), schema)


def make_df_from_tuples(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as "id int, name string"."""
    columns = dict(column.rsplit(" ", 1) for column in schema.split(", "))
    return make_df(
        spark, [dict(zip(columns, values, strict=True)) for values in rows], columns
    )


def make_bronze_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, rows, BRONZE_COLUMNS)


def make_trips_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return clean_trips(make_bronze_df(spark, *rows))


def write_file(path: Path, table: pa.Table) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)
    return path


def write_landing_file(
    landing_path: str, period: Period, *rows: Mapping, name: str = "trips.parquet"
) -> Path:
    """Write a Parquet file with the canonical schema to a landing zone."""
    return write_file(
        Path(landing_path, period.folder, name), make_arrow_table(rows, TRIP_COLUMNS)
    )


def generate_edge_case_rows(
    count: int, seed: int, files: Iterable[str], loads: Iterable[str]
) -> list[dict]:
    """Generate rows from a few extreme values so ties, duplicates and edge cases are common."""
    choice = random.Random(seed).choice
    files, loads = list(files), list(loads)
    base_times = [
        "01-01",
        "01-31 23:59",
        "02-25 17:59",
        "03-12 01:59",
        "03-12 02:30",
        "03-13 05:59",
    ]
    base_times += [
        "05-17 23:59",
        "05-20 12:00",
        "05-31 23:59",
        "0999-07-01",
        "2022-12-31 23:59",
        None,
    ]
    rows = []
    for _ in range(count):
        base_time = choice(base_times)
        pickup = base_time and str(
            at(base_time) + timedelta(seconds=choice([0, 0, 59.5, 60, 120.000001]))
        )
        new_record = row(
            pickup,
            minutes=choice([0, 1, 1, 1, 90.25, 1440, 1440.5, 300_000, -1, None]),
            vendorid=choice([1, 1, 2, None]),
            passenger_count=choice([1.0, 1.4, 2.0, -1.9, 0.0, -0.0, 3e10, 2e9, None]),
            trip_distance=choice([0.0, -0.0, 2.0, 2.0, 500.0, 500.01, None]),
            pulocationid=choice([57, 57, 57, 242, -3, None]),
            dolocationid=choice([1, 1, 999, None]),
            payment_type=choice([1, 1, 2, 2**53, 2**53 + 1, None]),
            tip_amount=choice([0.0, 1.0, None]),
            store_and_fwd_flag=choice(["N", "n", " N", "", None]),
            total_amount=choice(
                [10.0, 10.0, 10.0, -10.0, 1.005, -1.005, 0.0, 11.0, 9e6, None]
            ),
        )
        overrides = choice(
            [{}, {"tip_amount": 2.0}, {"total_amount": -10.0}, {"total_amount": 10.0}]
        )
        record = (
            choice(rows) | overrides
            if rows and choice([True, False, False])
            else new_record
        )
        lineage = {SOURCE_FILE: choice(files), INGESTED_AT: at(choice(loads))}
        rows.append(record | lineage | {"month": choice([1, 2, 3, 5])})
    return rows


def write_edge_case_dataset(output_dir: Path, source_dir: Path) -> Path:
    """Copy a dataset, replacing bronze rows and reissues with `generate_edge_case_rows` output."""
    for table_path in source_dir.glob("*.parquet"):
        write_file(output_dir / table_path.name, pq.read_table(table_path))
    load_times = [str(at("01-20") + timedelta(days=6 * i)) for i in range(24)]
    files = ["a", "B", "é", "\uffff", "\U0001f695", "it's a file", "only loaded"]
    bronze = generate_edge_case_rows(1500, seed=1, files=files, loads=load_times)
    reissues = generate_edge_case_rows(
        500, seed=2, files=[*files[:4], "only reissued"], loads=load_times[2::7]
    )
    write_file(output_dir / "yellow_trips.parquet", make_arrow_table(bronze))
    reingested = [record | {INGESTED_AT: at(load_times[-1])} for record in bronze[:300]]
    reingested = [record for record in reingested if record[SOURCE_FILE] in files[:2]]
    write_file(
        output_dir / "yellow_reissues.parquet", make_arrow_table(reissues + reingested)
    )
    return output_dir


def write_empty_dataset(output_dir: Path, source_dir: Path) -> Path:
    """Write an empty copy of each table in a dataset, preserving its schema."""
    for table_path in source_dir.glob("*.parquet"):
        write_file(output_dir / table_path.name, pq.read_table(table_path).slice(0, 0))
    return output_dir
