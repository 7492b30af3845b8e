"""Read-only reports over a lake's stored tables."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from farelake.functions.money import rounded_mean_sql
from farelake.lake import Lake
from farelake.models.anomalies import score_trips
from farelake.models.clusters import cluster_zones
from farelake.models.fares import predict_totals
from farelake.models.forecast import forecast_zone_trips
from farelake.models.passengers import impute_passenger_counts
from farelake.operators import (
    audits,
    demand,
    distributions,
    drift,
    estimates,
    fleets,
    lineage,
    monitoring,
    profile,
    revenue,
)
from farelake.periods import Period, TimeRange
from farelake.plans.fleets import fleet_table
from farelake.plans.load import load_alerts, load_status
from farelake.plans.silver import freshness
from farelake.plans.summaries import ROUTE_SKETCHES

FORECAST_HORIZON = timedelta(weeks=2)

MONTHLY_REPORT_QUERY = f"""
SELECT pickup_year AS ano, pickup_month AS mes, count(*) AS qtd_corridas,
       {rounded_mean_sql("total_amount")} AS media_total_amount
FROM {{table}}
GROUP BY ALL
ORDER BY ano, mes
"""

HOURLY_REPORT_QUERY = f"""
SELECT pickup_hour AS hora_do_dia, count(*) AS qtd_corridas,
       {rounded_mean_sql("passenger_count")} AS media_passenger_count
FROM {{table}}
WHERE pickup_year = {{year:d}} AND pickup_month = {{month:d}}
GROUP BY ALL
ORDER BY hora_do_dia
"""


def monthly_report(lake: Lake) -> DataFrame:
    """Return the trip count and mean total amount, including refunds, per pickup year and month."""
    return _run_query(lake, MONTHLY_REPORT_QUERY)


def hourly_report(lake: Lake, month: Period) -> DataFrame:
    """Return the trip count and mean passenger count per hour of day. Reads one partition."""
    return _run_query(lake, HOURLY_REPORT_QUERY, year=month.year, month=month.month)


def profile_report(lake: Lake) -> DataFrame:
    """Profile the silver table: volume, months, statistics, null rates and payment types."""
    return profile.consumption_profile(lake.bronze.read(), lake.silver.read())


def discard_report(lake: Lake) -> DataFrame:
    """Return the discard rate per load date, with alerts for deviations from historical rates."""
    return monitoring.discard_alerts(
        monitoring.discard_rates(lake.bronze.read(), lake.rules)
    )


def overcharge_report(lake: Lake) -> DataFrame:
    """Return trips whose total amount is a high outlier for their route."""
    return audits.find_overcharged_trips(
        lake.trips(), audits.route_quartiles(lake.trips())
    )


def distinct_routes_report(lake: Lake) -> DataFrame:
    """Estimate distinct routes per month and overall using only the stored `ROUTE_SKETCHES`."""
    return estimates.distinct_routes(lake.summary_table(ROUTE_SKETCHES).read())


def demand_outlook(lake: Lake, month: Period) -> DataFrame:
    """Forecast daily trips per pickup zone for the two weeks after `month`."""
    forecast_start = month.following.start
    time_range = TimeRange(lake.rules.window.start, forecast_start + FORECAST_HORIZON)
    return forecast_zone_trips(lake.trips(), forecast_start.date(), time_range)


def fleet_hourly_report(lake: Lake, month: Period) -> DataFrame:
    """Like `hourly_report`, but aggregated across all fleets."""
    return fleets.pooled_hourly_passengers(fleet_table(lake).read(), month)


def _run_query(lake: Lake, sql: str, **parameters: int) -> DataFrame:
    lake.silver.require()
    return lake.spark.sql(sql.format(table=lake.silver.name, **parameters))


# Full-table reports, keyed by CLI name.
TABLE_REPORTS: dict[str, Callable[[Lake], DataFrame]] = {
    "profile": profile_report,
    "monthly": monthly_report,
    "load-status": load_status,
    "load-alerts": load_alerts,
    "freshness": freshness,
    "drift": lambda lake: drift.schema_drift(lake.landing.sources()),
    "lost-values": lambda lake: drift.cast_failures(lake.landing.sources()),
    "required-columns": lambda lake: drift.required_column_report(
        lake.landing.sources()
    ),
    "funnel": lambda lake: monitoring.removal_funnel(lake.bronze.read(), lake.rules),
    "discards": discard_report,
    "late-rows": lambda lake: monitoring.pickup_lag_distribution(lake.bronze.read()),
    "vendors": lambda lake: monitoring.vendor_scorecard(
        lake.bronze.read(), lake.zones()
    ),
    "unlisted-zones": lambda lake: monitoring.unlisted_zones(
        lake.bronze.read(), lake.zones()
    ),
    "columns": lambda lake: profile.column_profile(lake.bronze.read()),
    "lineage": lambda lake: lineage.trip_lineage(lake.bronze.read(), lake.rules),
    "files": lambda lake: lineage.reconcile_files(lake.bronze.read(), lake.rules),
    "reloads": lambda lake: lineage.reloaded_files(lake.bronze.read()),
    "duplicates": lambda lake: lineage.duplicate_groups(lake.bronze.read()),
    "reconciliation": lambda lake: lineage.reconcile_layers(
        lake.bronze.read(), lake.rules
    ),
    "completeness": lambda lake: lineage.month_completeness(
        lake.bronze.read(), lake.rules
    ),
    "refund-effect": lambda lake: revenue.refund_effect(lake.trips()),
    "refunds": lambda lake: audits.match_refunds(lake.trips()),
    "near-duplicates": lambda lake: audits.near_duplicates(lake.trips()),
    "overcharges": overcharge_report,
    "outages": lambda lake: audits.find_longest_pickup_gaps(lake.trips()),
    "anomalies": lambda lake: score_trips(lake.trips()),
    "revenue": lambda lake: revenue.revenue_rollup(lake.trips(), lake.zones()),
    "top-routes": lambda lake: revenue.busiest_routes(lake.trips(), lake.zones()),
    "weekly-pattern": lambda lake: demand.weekly_pattern(
        lake.trips(), lake.rules.window
    ),
    "zone-trend": lambda lake: demand.zone_trend(lake.trips(), lake.rules.window),
    "peaks": lambda lake: demand.daily_peak_concurrency(
        lake.trips(), lake.rules.window
    ),
    "zone-clusters": lambda lake: cluster_zones(lake.trips()),
    "fleet-shares": lambda lake: fleets.zone_shares(fleet_table(lake).read()),
    "percentiles": lambda lake: distributions.amount_percentiles(lake.trips()),
    "shift": lambda lake: distributions.monthly_shift(lake.trips()),
    "distances": lambda lake: distributions.clipped_distance_stats(lake.trips()),
    "quantiles": lambda lake: estimates.monthly_quantiles(lake.trips()),
    "distinct-routes": distinct_routes_report,
    "frequent-routes": lambda lake: estimates.frequent_routes(lake.trips()),
    "preview": lambda lake: estimates.estimate_monthly_summary(lake.trips()),
}

# Reports for a single month.
MONTH_REPORTS: dict[str, Callable[[Lake, Period], DataFrame]] = {
    "hourly": hourly_report,
    "fleet-hourly": fleet_hourly_report,
    "expected-amounts": lambda lake, month: predict_totals(lake.trips(), month),
    "filled-passengers": lambda lake, month: impute_passenger_counts(
        lake.trips(), month
    ),
    "outlook": demand_outlook,
}
