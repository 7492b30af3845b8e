import pytest

from farelake import TimeRange
from farelake.plans.formats import write_format_copies, verify_format_copies
from farelake.plans.silver import add_trips, read_pickup_range
from farelake.queries.inputs import read_trips
from tests.comparison import assert_same_rows
from tests.plans import count_files_read, measured
from tests.rows import FEBRUARY, JANUARY, at, row, make_trips_df


@pytest.fixture
def stored_trips(spark, lake, ordinary_folder) -> list:
    """Write January to March to silver, six files per month, and return the stored rows."""
    first_quarter_df = read_trips(spark, ordinary_folder).filter("pickup_month <= 3")
    lake.silver.overwrite(first_quarter_df.repartition(6))
    return lake.trips().collect()


def test_adjacent_ranges_prune_partitions_without_gaps_or_overlap(lake, stored_trips):
    boundary = min(
        trip.tpep_pickup_datetime for trip in stored_trips if trip.pickup_month == 3
    )
    earlier_df = read_pickup_range(lake, TimeRange(at("01-01"), boundary))
    later_df = read_pickup_range(lake, TimeRange(boundary, at("06-01")))
    assert_same_rows(earlier_df.collect() + later_df.collect(), stored_trips)
    assert count_files_read(later_df) == 6


def test_verify_format_copies_detects_mismatched_rows(spark, lake):
    trips_df = make_trips_df(spark, row("01-05"), row("01-06"), row("02-05"))
    copies = write_format_copies(lake, trips_df, ["orc", "json"])
    modified_df = make_trips_df(spark, row("01-05"), row("01-06", total_amount=10.01))
    copies["json"].replace_partitions(modified_df, [JANUARY, FEBRUARY])
    report_df = verify_format_copies(trips_df, copies).select(
        "storage_format", "pickup_month", "differing_rows"
    )
    expected = [("orc", 1, 0), ("orc", 2, 0), ("json", 1, 2), ("json", 2, 1)]
    assert_same_rows(report_df.collect(), expected)


def test_verify_format_copies_detects_value_shifted_to_adjacent_column(spark, lake):
    shifted_df = make_trips_df(spark, row(pulocationid=None, dolocationid=7))
    copies = write_format_copies(lake, shifted_df, ["parquet"])
    original_df = make_trips_df(spark, row(pulocationid=7, dolocationid=None))
    (report_row,) = verify_format_copies(original_df, copies).collect()
    assert (report_row.trips, report_row.differing_rows) == (1, 2)


@pytest.mark.parametrize("storage_format", ["json", "csv"])
def test_text_copy_is_under_twice_parquet_size(spark, lake, tmp_path, storage_format):
    rows = [row(minutes=i, total_amount=i / 100) for i in range(3000)]
    trips_df = make_trips_df(spark, *rows).coalesce(1)
    with measured(spark, tmp_path) as parquet_metrics:
        write_format_copies(lake, trips_df, ["parquet"])
    with measured(spark, tmp_path) as text_metrics:
        copies = write_format_copies(lake, trips_df, [storage_format])
    assert text_metrics.bytes_written < 2 * parquet_metrics.bytes_written
    (report_row,) = verify_format_copies(trips_df, copies).collect()
    assert (report_row.trips, report_row.differing_rows) == (3000, 0)
