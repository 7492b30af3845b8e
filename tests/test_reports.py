"""Test reports on stored tables against reference SQL and with non-default settings."""

from dataclasses import replace
from datetime import date
from uuid import uuid4

import pytest

from farelake import Lake, Period, QualityRules, TimeRange
from farelake.plans.fleets import build_fleets
from farelake.plans.load import load_everything
from farelake.plans.reports import (
    MONTH_REPORTS,
    TABLE_REPORTS,
    demand_outlook,
    monthly_report,
)
from farelake.plans.summaries import ROUTE_SKETCHES
from farelake.queries import audits, distributions, lineage, profiles, quality, reports
from farelake.queries.inputs import build_lake, read_zones
from tests.comparison import assert_matches_sql
from tests.lakes import sorted_column_values
from tests.rows import make_bronze_df, write_landing_file, row, make_df_from_tuples

DECEMBER = Period(2024, 12)
JANUARY = Period(2025, 1)

SQL_BY_REPORT = {
    "funnel": quality.QUALITY_FUNNEL_SQL,
    "discards": quality.DISCARD_RATE_ALERT_SQL,
    "late-rows": quality.LATE_ROWS_BY_FILE_MONTH_SQL,
    "vendors": quality.VENDOR_QUALITY_SCORECARD_SQL,
    "unlisted-zones": quality.UNLISTED_ZONE_IDS_SQL,
    "columns": profiles.BRONZE_COLUMN_PROFILE_SQL,
    "lineage": lineage.ROW_LINEAGE_SQL,
    "files": lineage.FILE_CONTRIBUTION_SQL,
    "reloads": lineage.RELOADED_SOURCE_FILES_SQL,
    "duplicates": lineage.DUPLICATE_TRIP_AUDIT_SQL,
    "reconciliation": lineage.LAYER_RECONCILIATION_SQL,
    "completeness": lineage.MONTH_COMPLETENESS_SQL,
    "refund-effect": reports.REFUND_EFFECT_ON_AVERAGE_SQL,
    "refunds": audits.REFUND_MATCHING_SQL,
    "near-duplicates": audits.NEAR_DUPLICATE_TRIPS_SQL,
    "overcharges": audits.ROUTE_AMOUNT_OUTLIERS_SQL,
    "outages": audits.VENDOR_REPORTING_GAPS_SQL,
    "revenue": reports.REVENUE_BY_DISTRICT_AND_PAYMENT_SQL,
    "top-routes": reports.TOP_ROUTES_PER_MONTH_SQL,
    "weekly-pattern": reports.WEEKDAY_HOUR_DEMAND_SQL,
    "zone-trend": reports.DAILY_ZONE_TREND_SQL,
    "peaks": reports.PEAK_CONCURRENT_TRIPS_SQL,
    "percentiles": distributions.ZONE_AMOUNT_PERCENTILES_SQL,
    "shift": distributions.MONTHLY_DISTRIBUTION_SHIFT_SQL,
}


@pytest.fixture(scope="module")
def awkward_lake(spark, awkward_folder) -> Lake:
    lake = replace(
        build_lake(spark, awkward_folder), zones_table=f"zones_{uuid4().hex}"
    )
    read_zones(spark, awkward_folder).createTempView(lake.zones_table)
    return lake


@pytest.fixture(scope="module")
def new_year(spark, tmp_path_factory) -> Lake:
    """Build a December-January lake with one trip per day and one of each data quality issue."""
    database = f"lake_{uuid4().hex}"
    lake = Lake(
        spark,
        str(tmp_path_factory.mktemp("landing")),
        f"{database}.bronze",
        f"{database}.trips",
        rules=QualityRules(TimeRange.months(DECEMBER, JANUARY)),
        summaries=(ROUTE_SKETCHES,),
        zones_table=f"{database}_zones",
    )
    for month in (DECEMBER, JANUARY):
        write_landing_file(
            lake.landing_path,
            month,
            *[row(f"{month}-{day:02d}") for day in range(1, 32)],
        )
    null_zone_rows = [
        row(f"2024-12-01 00:00:0{second}", pulocationid=None) for second in (0, 0, 5)
    ]
    outlier_rows = [row("2024-12-02", total_amount=amount) for amount in (-10.0, 500.0)]
    write_landing_file(
        lake.landing_path,
        DECEMBER,
        *null_zone_rows,
        *outlier_rows,
        name="defects.parquet",
    )
    load_everything(lake)
    reloaded_rows = [
        row("2025-01-01", loaded=day) for day in ("2025-02-01", "2025-02-02")
    ]
    lake.bronze.append(make_bronze_df(spark, *reloaded_rows))
    build_fleets(lake, {"yellow": lake.bronze.read()})
    zones_df = make_df_from_tuples(
        spark, "locationid bigint, district string, zone_name string", (10, "A", "a")
    )
    zones_df.createTempView(lake.zones_table)
    return lake


@pytest.mark.parametrize("name", SQL_BY_REPORT)
def test_table_report_matches_reference_sql(awkward_lake, awkward_folder, name):
    assert_matches_sql(
        TABLE_REPORTS[name](awkward_lake), awkward_folder, SQL_BY_REPORT[name]
    )


@pytest.mark.parametrize("name", TABLE_REPORTS)
def test_table_report_returns_rows(new_year, name):
    assert TABLE_REPORTS[name](new_year).collect()


@pytest.mark.parametrize("name", MONTH_REPORTS)
def test_month_report_returns_rows(new_year, name):
    assert MONTH_REPORTS[name](new_year, JANUARY).collect()


def test_reports_use_configured_time_window(new_year):
    assert (
        sorted_column_values(TABLE_REPORTS["funnel"](new_year), "rows_out") == [66] * 5
    )
    days = sorted_column_values(TABLE_REPORTS["peaks"](new_year), "service_date")
    assert (days[0], days[-1], len(days)) == (date(2024, 12, 1), date(2025, 1, 31), 62)


def test_demand_outlook_forecasts_two_weeks_after_month_end(new_year):
    forecast_df = demand_outlook(new_year, JANUARY)
    assert sorted_column_values(forecast_df, "pickup_date") == [
        date(2025, 2, day) for day in range(1, 15)
    ]
    assert sorted_column_values(forecast_df, "forecast_trips") == pytest.approx(
        [1.0] * 14, abs=0.2
    )


def test_report_raises_when_table_is_missing(new_year):
    with pytest.raises(LookupError, match="not been built"):
        monthly_report(
            replace(new_year, silver_table=f"{new_year.silver_table}_absent")
        )
