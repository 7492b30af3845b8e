from uuid import uuid4

import pytest

from farelake.cli import main, get_builtin_queries
from farelake.plans.summaries import MONTHLY_REPORT
from farelake.streaming import monitor
from tests.lakes import sorted_column_values, populate_lake
from tests.rows import (
    FEBRUARY,
    make_arrow_table,
    make_bronze_df,
    write_landing_file,
    row,
    make_df_from_tuples,
    write_file,
)


@pytest.fixture
def run(lake, capsys):
    """Provide a function that runs a CLI command against the test lake and returns its stdout."""

    def run_command(*args: str) -> str:
        table_args = ["--bronze", lake.bronze_table, "--silver", lake.silver_table]
        main(["--landing", lake.landing_path, *table_args, *args])
        return capsys.readouterr().out.strip()

    return run_command


def remove_spaces(text: str) -> str:
    return text.replace(" ", "")


def test_lands_loads_and_reports_on_dataset(run, tmp_path):
    cheap_trip = row("05-06 14:00", total_amount=5.0, passenger_count=2.0)
    write_file(
        tmp_path / "2023_05.parquet",
        make_arrow_table([row("05-05 14:30"), cheap_trip, row(None)]),
    )
    assert (
        run("land", f"{tmp_path}/{{year}}_{{month:02d}}.parquet", "2023-05")
        == "Landed 2023-05"
    )
    assert run("load") == "3 rows read, 2 kept, 33.33% removed"
    assert run("increment") == run("backfill") == "Loaded nothing"
    assert run("reload", "2023-05") == "3 rows read"
    assert "|2023|5|2|7.5|" in remove_spaces(run("report", "monthly"))
    assert "|14|2|1.5|" in remove_spaces(run("report", "hourly"))
    assert "|14|" not in remove_spaces(run("report", "hourly", "--month", "2023-04"))
    assert "|volume|all|removed_rows|1.0|" in remove_spaces(run("report", "profile"))
    extract = run("extract", "2023-05-06", "2023-05-06 14:01")
    assert "2023-05-06 14:00" in extract and "2023-05-05" not in extract
    assert "1 kept" in run(
        "--drop", "cheap", "total_amount < 6", "silver", "--quarantine"
    )


def test_correction_and_maintenance_commands_update_loaded_data(run, lake, tmp_path):
    def write_correction(amount: float) -> str:
        rows = [row("03-05", total_amount=amount)]
        return str(write_file(tmp_path / f"{amount}.parquet", make_arrow_table(rows)))

    write_landing_file(lake.landing_path, FEBRUARY, row("02-05", total_amount=1.0))
    run("watch", str(tmp_path / "progress"))
    assert run("reprocess", "2023-02") == "Rebuilt 2023-02"
    write_landing_file(
        str(tmp_path / "again"), FEBRUARY, row("02-05", total_amount=2.0)
    )
    assert (
        run("--landing", str(tmp_path / "again"), "republish", "2023-02")
        == "Rebuilt 2023-02"
    )
    assert run("reissue", write_correction(3.0)) == "Rebuilt 2023-03"
    assert run("merge", write_correction(4.0)) == "Rewrote 2023-03"
    assert run("tidy") == run("undo", "2999-01-01") == "Rebuilt nothing"
    assert run("compact") == "Compacted nothing"
    assert run("cluster", "2023-03") == "Clustered 2023-03"
    assert sorted_column_values(lake.trips()) == [2.0, 4.0]
    assert run("--window", "2023-03", "2023-03", "align") == "Added or dropped 2023-02"


def test_check_reports_violations_and_fails_if_nothing_is_published(run, lake):
    populate_lake(lake, row(total_amount=-1.0))
    rule = ("charged", "total_amount < 0")
    assert "|charged|warn|1|1|100.0|false|" in remove_spaces(
        run("--warn", *rule, "check")
    )
    with pytest.raises(SystemExit, match="Nothing was published"):
        run("--fail", *rule, "check")


def test_missing_input_exits_with_clear_error(run):
    with pytest.raises(SystemExit, match="No parquet file"):
        run("load")
    with pytest.raises(SystemExit, match="not been built"):
        run("report", "monthly")


def test_reports_use_zone_lookup_and_all_fleets_table(spark, run, lake):
    populate_lake(lake, row(pulocationid=10))
    zones_view = f"zones_{uuid4().hex}"
    make_df_from_tuples(
        spark, "locationid bigint, district string", (10, "Harbour")
    ).createTempView(zones_view)
    assert "|2|2023|1|Harbour|NULL|1|1000|" in remove_spaces(
        run("--zones", zones_view, "report", "revenue")
    )
    assert run("fleets").endswith(".all_fleets")
    assert "|2023|1|10|1|0|0|100.0|" in remove_spaces(run("report", "fleet-shares"))


def test_follow_streams_bronze_rows_to_summary_and_quarantine(run, lake, tmp_path):
    input_dir = str(
        write_file(
            tmp_path / "in" / "a.parquet", make_arrow_table([row(), row(None)])
        ).parent
    )
    run("--summary", "monthly", "follow", "trips", input_dir, str(tmp_path / "trips"))
    run("follow", "rejects", input_dir, str(tmp_path / "rejects"))
    assert lake.summary_table(MONTHLY_REPORT).read().collect() == [(1, 10.0, 2023, 1)]
    assert sorted_column_values(monitor.batch_quarantine(lake).read(), "reason") == [
        "null_time"
    ]


def test_lists_all_builtin_queries_with_descriptions(run):
    descriptions = dict(line.split(": ", 1) for line in run("list").splitlines())
    assert descriptions.keys() == get_builtin_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_builtin_query_writes_full_result(spark, run, ordinary_folder, tmp_path):
    run(
        "run",
        "weekday_hour_demand",
        ordinary_folder,
        "--output",
        str(tmp_path / "result"),
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 168
    with pytest.raises(SystemExit):
        run("run", "read_bronze", ordinary_folder)


def test_builtin_job_cleans_up_temporary_tables(spark, run, lake, awkward_folder):
    lake.bronze.overwrite(make_bronze_df(spark, row()))
    namespaces_before = set(spark.sql("SHOW NAMESPACES").collect())
    assert "qtd_corridas" in run("run", "monthly_average_total", awkward_folder)
    assert set(spark.sql("SHOW NAMESPACES").collect()) <= namespaces_before
    assert lake.bronze.read().count() == 1
