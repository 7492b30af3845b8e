"""Ingest every landing zone row into bronze, with a common schema and lineage columns."""

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, lit

from farelake.functions.casts import wider_type
from farelake.functions.clock import timestamp
from farelake.lake import Lake
from farelake.operators.changes import plan_file_replacement
from farelake.operators.conform import (
    conform,
    missing_columns,
    require_source_columns,
    require_lossless_casts,
    with_canonical_times,
)
from farelake.operators.frames import union_all
from farelake.periods import Period
from farelake.schema import (
    FILE_PERIOD,
    INGESTED_AT,
    LINEAGE_COLUMNS,
    SOURCE_FILE,
    TRIP_COLUMNS,
)
from farelake.sources.landing import period_of

log = logging.getLogger(__name__)


def build_bronze(lake: Lake, for_publishing: bool = False) -> int:
    """Overwrite bronze with all landed files, and return the number of rows read.

    With `for_publishing`, the files must first pass `require_source_columns`.
    """
    scans = lake.landing.scan()
    if for_publishing:
        require_source_columns(scans, lake.fleet)
    rows, observation = _observe_row_count(bronze_rows(scans, lake.fleet))
    lake.bronze.overwrite(rows)
    return _report_rows_read(lake, observation)


def load_periods(
    lake: Lake,
    periods: Collection[Period],
    evolve_schema: bool = False,
    for_publishing: bool = False,
) -> int:
    """Load periods into bronze, overwriting their partitions, and return the number of rows read.

    With `evolve_schema`, new columns are added to the table instead of dropped, using a type wide
    enough for all files in this load. Other periods' files are never rewritten, so a later load
    fails if one of its values does not fit an added column's type.
    """
    scans = lake.landing.scan(periods)
    columns = get_bronze_columns(lake)
    if for_publishing:
        require_source_columns(scans, lake.fleet)
    if evolve_schema:
        columns = _merge_schemas(
            columns, (with_canonical_times(scan, lake.fleet) for scan in scans)
        )
    rows, observation = _observe_row_count(bronze_rows(scans, lake.fleet, columns))
    if evolve_schema and lake.bronze.exists():
        existing_cols = lake.bronze.read().columns
        lake.bronze.add_columns(
            [field for field in rows.schema if field.name not in existing_cols]
        )
    lake.bronze.replace_partitions(rows, periods)
    return _report_rows_read(lake, observation)


def load_files(lake: Lake, paths: Sequence[str]) -> None:
    """Load individual landed files into bronze, ignoring paths outside the period directories."""
    if paths := [path for path in paths if period_of(path)]:
        rows = bronze_rows(
            lake.landing.scan_files(paths), lake.fleet, get_bronze_columns(lake)
        )
        store_files(lake, rows, set(map(period_of, paths)))


def store_files(lake: Lake, rows: DataFrame, periods: Collection[Period]) -> None:
    """Write the rows of complete source files from the given periods to bronze.

    New files are appended. If bronze already has rows from any of the files, for example after an
    interrupted run, those rows are replaced instead.
    """
    lake.bronze.recover()
    existing_periods = set(periods).intersection(lake.bronze.partitions())
    plan = plan_file_replacement(rows)
    if (
        existing_periods
        and not plan.withdrawn.join(
            lake.bronze.read(existing_periods), "semi"
        ).isEmpty()
    ):
        lake.bronze.rewrite_partitions(periods, plan.apply)
    else:
        lake.bronze.append(rows)


def bronze_rows(
    scans: Iterable[DataFrame], fleet: str, columns: Mapping[str, str] = TRIP_COLUMNS
) -> DataFrame:
    """Conform landing zone scans and add the current ingestion timestamp, without a shuffle."""
    scans = [with_canonical_times(scan, fleet) for scan in scans]
    for scan in scans:
        if missing := missing_columns(scan):
            log.warning(
                "Some landed files lack %s; their rows get nulls", ", ".join(missing)
            )
        require_lossless_casts(
            scan, {name: columns[name] for name in columns.keys() - TRIP_COLUMNS}
        )
    conformed = union_all(
        conform(scan, columns, [*FILE_PERIOD, SOURCE_FILE]) for scan in scans
    )
    return conformed.withColumn(INGESTED_AT, timestamp(ingestion_time()))


def to_bronze_rows(
    source_df: DataFrame, fleet: str, period: Period, name: str
) -> DataFrame:
    """Convert data from outside the landing zone to bronze rows, with `name` as the source path."""
    require_source_columns([source_df], fleet)
    lineage = zip((*FILE_PERIOD, SOURCE_FILE), map(lit, (*period, name)))
    return bronze_rows([source_df.withColumns(dict(lineage))], fleet)


def ingestion_time() -> datetime:
    """Return the current time in UTC, so ingestion timestamps stay ordered across DST changes."""
    return datetime.now(UTC).replace(tzinfo=None)


def get_bronze_columns(lake: Lake) -> dict[str, str]:
    """Return the canonical columns, followed by any added to bronze through schema evolution."""
    lake.bronze.recover()
    return _merge_schemas(
        TRIP_COLUMNS, [lake.bronze.read()] if lake.bronze.exists() else []
    )


def _merge_schemas(
    columns: Mapping[str, str], sources: Iterable[DataFrame]
) -> dict[str, str]:
    added_cols: dict[str, str] = {}
    for name, dtype in (
        (name.lower(), dtype) for rows in sources for name, dtype in rows.dtypes
    ):
        if name not in LINEAGE_COLUMNS and name not in columns:
            added_cols[name] = wider_type(added_cols.get(name, dtype), dtype)
    return {**columns, **added_cols}


def _observe_row_count(rows: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return rows.observe(observation, count("*").alias("rows")), observation


def _report_rows_read(lake: Lake, observation: Observation) -> int:
    rows_read = observation.get["rows"]
    log.info(
        "Loaded %d rows from %s into %s",
        rows_read,
        lake.landing_path,
        lake.bronze_table,
    )
    return rows_read
