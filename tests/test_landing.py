from dataclasses import replace
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from farelake.operators import listing
from farelake.sources import landing
from farelake.sources.storage import Location
from tests.comparison import assert_same_rows
from tests.lakes import sorted_column_values, stop_at
from tests.rows import (
    FEBRUARY,
    JANUARY,
    MARCH,
    at,
    write_landing_file,
    row,
    make_df_from_tuples,
    write_file,
)

FILE_LISTING_SCHEMA = "path string, size_bytes bigint, modified_at timestamp_ntz"


@pytest.fixture
def published(tmp_path) -> str:
    """Write January as one file and February as a two-file folder; return the path template."""
    folder = tmp_path / "published [new] é"
    write_file(
        folder / "2023-01.parquet", pa.table({"A": [1, 2, 2], "b": ["x", None, ""]})
    )
    write_file(folder / "2023-02.parquet" / "one.parquet", pa.table({"a": [1.5]}))
    write_file(
        folder / "2023-02.parquet" / "100% (two).parquet", pa.table({"a": [2.5]})
    )
    (folder / "2023-02.parquet" / "_SUCCESS").touch()
    return f"{folder}/{{year}}-{{month:02d}}.parquet"


@pytest.fixture
def mount(spark, tmp_path) -> str:
    """Return the URI of a ViewFS mount defined only in the session's Hadoop configuration."""
    name = f"mount{uuid4().hex}"
    folder = tmp_path / "mounted"
    folder.mkdir()
    link_key = f"fs.viewfs.mounttable.{name}.link./data"
    spark._jsc.hadoopConfiguration().set(link_key, folder.as_uri())
    return f"viewfs://{name}/data"


def contents(folder: Path | str) -> dict[str, bytes]:
    paths = Path(folder).rglob("*.parquet")
    return {path.name: path.read_bytes() for path in paths if path.is_file()}


def test_land_copies_files_unchanged_to_partition_folders(lake, published):
    assert lake.landing.land(published, [FEBRUARY, JANUARY]) == [JANUARY, FEBRUARY]
    assert contents(lake.landing_path) == contents(Path(published).parent)
    assert [path.name for path in Path(lake.landing_path).iterdir()] == ["year=2023"]
    assert_same_rows(
        lake.landing.contents([JANUARY, FEBRUARY]).collect(),
        [(2023, 1, "year=2023/month=01", 3, 2), (2023, 2, "year=2023/month=02", 2, 1)],
    )


def test_land_skips_already_landed_months(lake, published):
    existing_file = write_landing_file(lake.landing_path, JANUARY, row())
    assert lake.landing.land(published, [JANUARY, FEBRUARY]) == [FEBRUARY]
    assert list(existing_file.parent.iterdir()) == [existing_file]
    assert lake.landing.land(published, [JANUARY, FEBRUARY]) == []


def test_success_marker_alone_does_not_mark_month_as_landed(lake, published):
    marker = Path(lake.landing_path, JANUARY.folder, "_SUCCESS")
    marker.parent.mkdir(parents=True)
    marker.touch()
    assert lake.landing.land(published, [JANUARY]) == [JANUARY]
    assert {path.name for path in marker.parent.iterdir()} == {
        "_SUCCESS",
        "2023-01.parquet",
    }


def test_missing_source_fails_before_any_month_lands(lake, published):
    with pytest.raises(FileNotFoundError, match="2023-03"):
        lake.landing.land(published, [JANUARY, MARCH])
    assert lake.landing.periods() == []


def test_interrupted_copy_does_not_mark_month_as_landed(lake, published):
    with stop_at(landing, "_move_folder", call=2):
        lake.landing.land(published, [JANUARY, FEBRUARY])
    assert lake.landing.periods() == [JANUARY]
    assert lake.landing.land(published, [JANUARY, FEBRUARY]) == [FEBRUARY]


def test_land_completes_partial_move_on_retry(lake, published):
    folder = Path(lake.landing_path, FEBRUARY.folder)
    folder.mkdir(parents=True)
    with stop_at(Location, "move_to", call=3):
        lake.landing.land(published, [FEBRUARY])
    assert len(list(folder.glob("*.parquet"))) == 1
    assert lake.landing.periods() == []
    lake.landing.land(published, [FEBRUARY])
    (df,) = lake.landing.scan()
    assert sorted_column_values(df, "a") == [1.5, 2.5]


@pytest.mark.parametrize(
    ("subfolder", "columns"), [("day {}", ["a"]), ("day={}", ["a", "day"])]
)
def test_land_handles_duplicate_file_names_across_subfolders(
    lake, tmp_path, subfolder, columns
):
    for day in (1, 2, 3):
        write_file(
            tmp_path / "1" / subfolder.format(day) / "part.parquet",
            pa.table({"a": [day]}),
        )
    lake.landing.land(f"{tmp_path}/{{month}}", [JANUARY])
    (df,) = lake.landing.scan()
    assert [sorted_column_values(df, name) for name in columns] == [[1, 2, 3]] * len(
        columns
    )


def test_land_rejects_copy_with_missing_file(lake, published, monkeypatch):
    monkeypatch.setattr(
        landing, "_target", lambda _, folder: lit(f"{folder.path}/a.parquet")
    )
    with pytest.raises(OSError, match="differ from those published"):
        lake.landing.land(published, [FEBRUARY])
    assert lake.landing.periods() == []


def test_landing_path_supports_special_characters(lake, published, tmp_path):
    landing_zone = replace(
        lake, landing_path=str(tmp_path / "zone {a} [1] 100% é")
    ).landing
    landing_zone.land(published, [FEBRUARY])
    (df,) = landing_zone.scan()
    assert sorted_column_values(df, "a") == [1.5, 2.5]


def test_land_preserves_rows_and_types_on_hadoop_only_filesystem(
    lake, published, mount
):
    conflicting_file = Path(published).parent / "2023-02.parquet" / "three.parquet"
    write_file(conflicting_file, pa.table({"a": ["N/A"]}))
    landing_zone = replace(lake, landing_path=f"{mount}/landing").landing
    assert landing_zone.land(published, [JANUARY, FEBRUARY]) == [JANUARY, FEBRUARY]
    assert {
        df.dtypes[0]: sorted_column_values(df, "a") for df in landing_zone.scan()
    } == {
        ("A", "bigint"): [1, 2, 2],
        ("a", "double"): [1.5, 2.5],
        ("a", "string"): ["N/A"],
    }


def test_months_with_same_schema_share_one_scan(lake):
    for period in (JANUARY, FEBRUARY):
        for name in ("a.parquet", "b.parquet"):
            write_landing_file(lake.landing_path, period, row(), name=name)
    write_file(
        Path(lake.landing_path, MARCH.folder, "a.parquet"), pa.table({"VendorID": [1]})
    )
    assert [len(df.inputFiles()) for df in lake.landing.scan()] == [4, 1]


def test_discover_files_requires_exact_path_pattern(spark):
    valid_paths = [
        "landing/a b/year=2023/month=1/é .parquet",
        "landing/a/year=0001/month=12/x.parquet",
    ]
    invalid_paths = [
        "landing/a/year=2023/month=13/x.parquet",
        "landing/a/year=2023/month=00/x.parquet",
        "landing/a/year=23/month=01/x.parquet",
        "landing/a/Year=2023/month=01/x.parquet",
        "landing/a/year=2023/month=01/.parquet",
        "landing/a/year=2023/month=01/x.parquet\n",
        "landing/a/year=2023/month=01/tmp/x.parquet",
        "landing//year=2023/month=01/x.parquet",
        "/landing/a/year=2023/month=01/x.parquet",
        "landing",
    ]
    files_df = make_df_from_tuples(
        spark,
        FILE_LISTING_SCHEMA,
        *[(path, 0, at("01-01")) for path in valid_paths + invalid_paths],
    )
    assert_same_rows(
        listing.discover_files(files_df).drop("path").collect(),
        [("a b", 2023, 1, "é .parquet", 0), ("a", 1, 12, "x.parquet", 0)],
    )
    with pytest.raises(FileNotFoundError):
        listing.discover_files(files_df.filter(files_df.path.isin(invalid_paths)))


def test_file_version_is_pending_until_first_successful_load(spark):
    def make_version(name: str, size: int = 1) -> tuple:
        return f"landing/a/year=2023/month=01/{name}.parquet", size, at("01-01")

    files_df = make_df_from_tuples(
        spark,
        FILE_LISTING_SCHEMA,
        *map(make_version, ["new", "retry", "changed", "loaded"]),
    )
    attempts_df = make_df_from_tuples(
        spark,
        f"{FILE_LISTING_SCHEMA}, status string",
        (*make_version("retry"), "failed"),
        (*make_version("retry"), "Succeeded"),
        (*make_version("changed", size=2), "succeeded"),
        (*make_version("changed"), "running"),
        (*make_version("loaded"), "succeeded"),
        (*make_version("loaded"), "failed"),
        (*make_version("unlisted"), "failed"),
    )
    assert_same_rows(
        listing.find_pending_files(files_df, attempts_df).collect(),
        [
            (*make_version(name), name, n)
            for name, n in [("new", 0), ("retry", 2), ("changed", 1)]
        ],
    )


def test_period_coverage_reports_gaps_between_first_and_last_month(spark):
    sizes = {"2022/month=12": 5, "2023/month=02": 0, "2023/month=2": 0}
    files = [
        (f"landing/a/year={month}/x.parquet", n, at("01-01"))
        for month, n in sizes.items()
    ]
    assert_same_rows(
        listing.period_coverage(
            make_df_from_tuples(spark, FILE_LISTING_SCHEMA, *files)
        ).collect(),
        [
            ("a", 2022, 12, 1, 0, 5, "present"),
            ("a", 2023, 1, 0, 0, 0, "missing"),
            ("a", 2023, 2, 2, 2, 0, "empty"),
        ],
    )
