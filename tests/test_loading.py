from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest

from farelake import Period, QualityRules, TimeRange
from farelake.plans import load
from farelake.plans.bronze import build_bronze, ingestion_time, load_periods
from farelake.plans.restate import refresh_republished, roll_back_loads
from farelake.plans.silver import BuildReport, add_trips, build_silver
from farelake.queries.loading import BRONZE_WITHOUT_ORIGIN_SQL, bronze_ingest
from farelake.schema import (
    BRONZE_COLUMNS,
    INGESTED_AT,
    PICKUP,
    SOURCE_FILE,
    TRIP_COLUMNS,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.lakes import (
    assert_silver_matches_bronze,
    sorted_column_values,
    get_file_mtimes,
    populate_lake,
    stop_at,
)
from tests.plans import measured
from tests.rows import (
    FEBRUARY,
    JANUARY,
    MARCH,
    make_arrow_table,
    at,
    make_bronze_df,
    write_landing_file,
    row,
    write_file,
)


def write_table_to_landing(lake, relative_path: str, **columns: list) -> None:
    write_file(Path(lake.landing_path, relative_path), pa.table(columns))


def write_quarter_to_landing(lake) -> None:
    """Write three monthly files with late-arriving rows, duplicates and one invalid row."""
    write_landing_file(
        lake.landing_path, JANUARY, row("01-05"), row("01-06"), row("01-06", minutes=-5)
    )
    write_landing_file(
        lake.landing_path, FEBRUARY, row("02-05"), row("01-06"), row("01-31")
    )
    write_landing_file(
        lake.landing_path, MARCH, row("03-05"), row("02-05"), row("02-28")
    )


def test_bronze_ingest_conforms_schema_and_adds_lineage_columns(spark, ordinary_folder):
    started_at = ingestion_time()
    bronze_df = bronze_ingest(spark, ordinary_folder)
    assert bronze_df.dtypes == list(BRONZE_COLUMNS.items())
    conformed_df = bronze_df.drop(SOURCE_FILE, INGESTED_AT)
    assert_matches_sql(conformed_df, ordinary_folder, BRONZE_WITHOUT_ORIGIN_SQL)
    lineage = bronze_df.select("month", SOURCE_FILE, INGESTED_AT).distinct().collect()
    assert all(
        f"/month={month:02d}/landing_2023_{month:02d}" in path
        for month, path, _ in lineage
    )
    (loaded_at,) = {timestamp for *_, timestamp in lineage}
    assert started_at <= loaded_at <= ingestion_time()


def test_build_bronze_handles_conflicting_schemas_within_month(lake):
    write_table_to_landing(
        lake,
        "year=2023/month=01/a.parquet",
        VendorID=[1, 2**40],
        Airport_fee=[1.5, None],
    )
    write_table_to_landing(
        lake,
        "year=2023/month=01/b [2].parquet",
        VENDORID=[" 3 ", "N/A"],
        year=[1999, 1999],
    )
    write_table_to_landing(
        lake, "year=2023/month=01/c.parquet", VendorID=[4], Airport_fee=[2.5]
    )
    write_table_to_landing(lake, "year=2023/month=1/d.parquet", vendorid=[5.0])
    sources = lake.landing.sources()
    assert list(sources) == ["2023-01", "2023-01 (2)", "2023-01 (3)"]
    assert sources["2023-01 (3)"].columns == ["vendorid"]
    assert build_bronze(lake) == 6
    assert_same_rows(
        lake.bronze.read([JANUARY]).select("vendorid", "airport_fee").collect(),
        [(1, 1.5), (None, None), (3, None), (None, None), (4, 2.5), (5, None)],
    )


def test_build_bronze_matches_column_names_case_insensitively(lake):
    write_table_to_landing(lake, "year=2023/month=01/a.parquet", Airport_fee=[1.5])
    write_table_to_landing(
        lake, "year=2023/month=01/b.parquet", airport_fee=[2.5], extra=[1.0]
    )
    build_bronze(lake)
    assert sorted_column_values(lake.bronze.read(), "airport_fee") == [1.5, 2.5]


def test_build_bronze_ignores_invalid_paths(lake):
    write_table_to_landing(lake, "year=2023/month=01/a.parquet", vendorid=[1])
    for invalid_path in [
        "01/a.parquet.tmp",
        "01/.b.parquet",
        "01/old/a.parquet",
        "unknown/a.parquet",
    ]:
        write_table_to_landing(lake, f"year=2023/month={invalid_path}", vendorid=[2])
    build_bronze(lake)
    assert sorted_column_values(lake.bronze.read(), "vendorid") == [1]


def test_empty_landing_zone_fails_without_modifying_tables(lake):
    populate_lake(lake, row())
    mtimes_before = get_file_mtimes(lake.bronze) | get_file_mtimes(lake.silver)
    with pytest.raises(FileNotFoundError, match="No parquet file"):
        load.load_everything(lake)
    assert get_file_mtimes(lake.bronze) | get_file_mtimes(lake.silver) == mtimes_before


@pytest.mark.parametrize("storage_format", ["parquet", "csv"])
def test_full_load_reports_counts_and_is_idempotent(lake, storage_format):
    lake = replace(lake, storage_format=storage_format)
    write_quarter_to_landing(lake)
    for _ in range(2):
        assert str(load.load_everything(lake)) == "9 rows read, 6 kept, 33.33% removed"
    assert (
        lake.bronze.partitions()
        == lake.silver.partitions()
        == [JANUARY, FEBRUARY, MARCH]
    )
    assert lake.spark.sql(f"SELECT * FROM {lake.silver_table}").count() == 6
    assert load.load_newest_period(lake) == []


@pytest.mark.parametrize(("fleet", "prefix"), [("green", "lpep_"), ("fhv", "")])
def test_load_uses_fleet_specific_timestamp_columns(lake, fleet, prefix):
    lake = replace(lake, fleet=fleet)
    timestamps = {
        f"{prefix}pickup_datetime": [at("01-05")],
        f"{prefix}dropOff_datetime": [at("01-06")],
    }
    meter_columns = (
        ["VendorID", "passenger_count", "total_amount"] if fleet == "green" else []
    )
    null_columns = dict.fromkeys(meter_columns, pa.nulls(1, pa.int32()))
    write_table_to_landing(
        lake,
        f"{JANUARY.folder}/a.parquet",
        PUlocationID=[7],
        SR_Flag=[1],
        **timestamps,
        **null_columns,
    )
    load.load_everything(lake)
    assert lake.trips().collect() == [
        (None, at("01-05"), at("01-06"), None, None, None, 7, None, None, 2023, 1, 0)
    ]
    load_periods(lake, [JANUARY], evolve_schema=True)
    assert lake.bronze_rows().columns == [*BRONZE_COLUMNS, "sr_flag"]
    with pytest.raises(ValueError, match="yellow, green, fhv"):
        replace(lake, fleet="blue")


def test_build_silver_writes_one_file_per_month_for_long_window(settings, lake):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    window = TimeRange.months(Period(2022, 1), JANUARY)
    lake = replace(lake, rules=QualityRules(window))
    rows = [
        row(f"{month}-{day}", month=1)
        for month in window.periods
        for day in range(10, 20)
    ]
    lake.bronze.overwrite(make_bronze_df(lake.spark, *rows, rows[0], row(None)))
    assert build_silver(lake) == BuildReport(132, 130)
    assert len(get_file_mtimes(lake.silver)) == len(window.periods)
    assert_silver_matches_bronze(lake)


def test_removed_pct_is_zero_for_empty_input(spark, lake):
    lake.bronze.overwrite(make_bronze_df(spark))
    report = build_silver(lake)
    assert (report, report.removed_pct) == (BuildReport(0, 0), 0)


def test_build_silver_rejects_bronze_missing_required_columns(spark, lake):
    lake.bronze.overwrite(make_bronze_df(spark, row()).drop("vendorid", "total_amount"))
    with pytest.raises(ValueError, match="VendorID, total_amount"):
        build_silver(lake)
    assert not lake.silver.exists()


@pytest.mark.parametrize(
    "job",
    [
        load.load_everything,
        load.load_newest_period,
        partial(refresh_republished, period=JANUARY),
    ],
)
def test_load_rejects_files_missing_pickup_column(lake, job):
    populate_lake(lake, row())
    mtimes_before = get_file_mtimes(lake.bronze) | get_file_mtimes(lake.silver)
    invalid_table = make_arrow_table([row()], TRIP_COLUMNS).drop(PICKUP)
    write_file(Path(lake.landing_path, JANUARY.folder, "a.parquet"), invalid_table)
    with pytest.raises(ValueError, match=f"required columns {PICKUP}$"):
        job(lake)
    assert get_file_mtimes(lake.bronze) | get_file_mtimes(lake.silver) == mtimes_before


def test_reload_overwrites_only_requested_period(spark, lake):
    lake.bronze.overwrite(
        make_bronze_df(spark, row("01-05"), row("02-05"), row("02-06"))
    )
    january_mtimes = get_file_mtimes(lake.bronze, JANUARY)
    write_landing_file(lake.landing_path, FEBRUARY, row("01-20", total_amount=7.0))
    assert [load_periods(lake, [FEBRUARY]) for _ in range(2)] == [1, 1]
    assert sorted_column_values(lake.bronze.read([FEBRUARY])) == [7.0]
    assert get_file_mtimes(lake.bronze, JANUARY) == january_mtimes
    with pytest.raises(FileNotFoundError, match="2023-01"):
        load_periods(lake, [JANUARY])


def test_schema_evolution_is_opt_in_and_added_columns_persist(lake):
    write_table_to_landing(
        lake, f"{JANUARY.folder}/a.parquet", vendorid=[1], unwanted=[1]
    )
    write_table_to_landing(
        lake, f"{FEBRUARY.folder}/a.parquet", vendorid=[2], **{"Dispatch Note": ["é"]}
    )
    write_table_to_landing(
        lake, f"{MARCH.folder}/a.parquet", vendorid=[3], **{"DISPATCH NOTE": [7]}
    )
    load_periods(lake, [JANUARY])
    january_mtimes = get_file_mtimes(lake.bronze, JANUARY)
    load_periods(lake, [FEBRUARY], evolve_schema=True)
    load_periods(lake, [MARCH])
    assert lake.bronze_rows().columns == [*BRONZE_COLUMNS, "dispatch note"]
    assert sorted_column_values(lake.bronze.read(), "dispatch note") == [None, "7", "é"]
    assert get_file_mtimes(lake.bronze, JANUARY) == january_mtimes


def test_schema_evolution_widens_type_or_rejects_lossy_cast(lake):
    for period, fee in [(JANUARY, 1), (FEBRUARY, 0.75), (MARCH, 2.0)]:
        write_table_to_landing(lake, f"{period.folder}/a.parquet", Fee=[fee])
    load_periods(lake, [JANUARY], evolve_schema=True)
    load_periods(lake, [MARCH])
    with pytest.raises(ValueError, match="fee is stored as bigint"):
        load_periods(lake, [FEBRUARY], evolve_schema=True)
    assert sorted_column_values(lake.bronze.read(), "fee") == [1, 2]

    single_load_lake = replace(lake, bronze_table=f"{lake.bronze_table}_together")
    load_periods(single_load_lake, [JANUARY, FEBRUARY], evolve_schema=True)
    assert sorted_column_values(single_load_lake.bronze.read(), "fee") == [0.75, 1]


def test_loads_persist_metrics_used_by_alerts(lake):
    months = TimeRange.months(Period(2022, 10), MARCH).periods
    lake = replace(lake, rules=QualityRules(TimeRange.months(months[0], MARCH)))
    write_landing_file(
        lake.landing_path, months[0], row("2022-10-05"), row("2022-10-05")
    )
    load.load_everything(lake)
    for month in months[1:]:
        write_landing_file(
            lake.landing_path, month, row(f"{month}-05"), row("2022-10-05")
        )
    write_landing_file(
        lake.landing_path, MARCH, row("03-05"), row(None), name="bad.parquet"
    )
    load.backfill(lake, months[:-1])
    load.load_newest_period(lake)
    alerts_df = load.load_alerts(lake)
    assert all("load_metrics" in path for path in alerts_df.inputFiles())
    alert_rows = (
        alerts_df.orderBy("loaded_at")
        .select("rows_in", "trips_added", "alert")
        .collect()
    )
    assert alert_rows == [*[(2, 1, False)] * 5, (4, 1, True)]


def test_incremental_load_metrics_need_no_extra_scan_or_copy(spark, lake, tmp_path):
    row_count = 1000
    write_landing_file(
        lake.landing_path,
        JANUARY,
        *[row(trip_distance=float(n)) for n in range(row_count)],
    )
    baseline_lake = replace(
        lake, bronze_table=f"{lake.bronze_table}2", silver_table=f"{lake.silver_table}2"
    )
    with measured(spark, tmp_path) as baseline_metrics:
        load_periods(baseline_lake, [JANUARY])
        add_trips(baseline_lake, baseline_lake.bronze.read())
    with measured(spark, tmp_path) as metrics:
        load.load_newest_period(lake)
    assert (
        metrics.read - baseline_metrics.read < 10
        and metrics.written < 2 * row_count + 10
    )


def test_incremental_load_warns_about_skipped_earlier_months(lake, caplog):
    write_quarter_to_landing(lake)
    assert load.load_newest_period(lake) == [MARCH]
    assert "left to a backfill: 2023-01, 2023-02" in caplog.text


def test_incremental_load_reads_only_latest_month_without_rewriting_files(lake):
    january_file = write_landing_file(
        lake.landing_path, JANUARY, row("01-05"), row("01-06")
    )
    load.load_everything(lake)
    mtimes_before = get_file_mtimes(lake.bronze) | get_file_mtimes(lake.silver)
    january_file.write_text("Corrupted on purpose: reading this file would fail.")
    write_landing_file(
        lake.landing_path, FEBRUARY, row("02-05"), row("01-06"), row("01-31")
    )
    assert load.load_newest_period(lake) == [FEBRUARY]
    assert load.load_newest_period(lake) == []
    assert lake.trips().count() == 4
    assert (
        mtimes_before.items()
        <= (get_file_mtimes(lake.bronze) | get_file_mtimes(lake.silver)).items()
    )


def test_backfill_reloads_rolled_back_period(lake):
    write_landing_file(lake.landing_path, JANUARY, row("01-05"))
    load.load_everything(lake)
    write_landing_file(lake.landing_path, FEBRUARY, row("02-05"), row("01-31"))
    rollback_cutoff = ingestion_time()
    load.load_newest_period(lake)
    assert roll_back_loads(lake, rollback_cutoff) == [JANUARY, FEBRUARY]
    assert lake.trips().count() == 1
    assert load.load_metrics(lake).partitions() == [JANUARY]
    assert load.backfill(lake, [JANUARY, FEBRUARY]) == [FEBRUARY]


@pytest.mark.parametrize("last_step", ["load_periods", "add_trips", "_log_run"])
def test_backfill_resumes_after_interruption(lake, last_step):
    write_quarter_to_landing(lake)
    quarter = [MARCH, JANUARY, FEBRUARY]
    with stop_at(load, last_step, call=2, after=True):
        load.backfill(lake, quarter)
    assert load.backfill(lake, quarter) == [FEBRUARY, MARCH]
    assert_silver_matches_bronze(lake)
    expected = [(2023, 1, 1, 3, 3), (2023, 2, 2, 3, 2), (2023, 3, 2, 3, 1)]
    assert_same_rows(load.load_status(lake).collect(), expected)
    metrics_df = (
        load.load_metrics(lake).read().select("month", "rows_in", "trips_added")
    )
    assert_same_rows(metrics_df.collect(), [(1, 3, 2), (2, 3, 2), (3, 3, 2)])
