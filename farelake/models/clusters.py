"""Clustering of pickup zones by hourly demand, e.g. into commuter, nightlife and airport zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, posexplode

from farelake.sources.scratch import materialize

HOURS = range(24)
Centres = tuple[tuple[float, ...], ...]


def build_hourly_profiles(trips: DataFrame, min_trips: int = 24) -> DataFrame:
    """Compute `profile`, the share of trips per pickup hour, for zones with at least `min_trips`."""
    shares = ", ".join(
        f"sum(IF(pickup_hour = {hour}, count, 0)) / sum(count)" for hour in HOURS
    )
    return (
        trips.filter("PULocationID IS NOT NULL")
        .groupBy("PULocationID", "pickup_hour")
        .count()
        .groupBy("PULocationID")
        .agg(F.sum("count").alias("trips"), expr(f"array({shares}) AS profile"))
        .filter(col("trips") >= min_trips)
    )


def cluster_zones(trips: DataFrame, k: int = 4, min_trips: int = 24) -> DataFrame:
    """Run k-means on the zones' hourly profiles, numbering clusters in order of smallest zone ID.

    Unlike MLlib's k-means, this initializes deterministically, leaves no cluster empty, and runs
    until assignments converge. Results are reproducible and each zone is nearest to its own centre.
    """
    profiles = materialize(build_hourly_profiles(trips, min_trips))
    centres = _add_missing_centres(profiles, (), k)
    visited = set()
    while centres not in visited:
        visited.add(centres)
        centres = _add_missing_centres(profiles, _cluster_means(profiles, centres), k)
    return _assign_clusters(profiles, centres).selectExpr(
        "PULocationID",
        "trips",
        "cluster_no",
        "sqrt(squared_distance) AS centre_distance",
    )


def _assign_clusters(profiles: DataFrame, centres: Centres) -> DataFrame:
    """Assign each profile to its nearest centre, adding `cluster_no` and `squared_distance`."""
    centres_sql = ", ".join(
        f"array({', '.join(f'{x:.17e}' for x in centre)})" for centre in centres
    )
    sum_squares = "aggregate(zip_with(profile, c, (p, q) -> (p - q) * (p - q)), 0D, (s, d) -> s + d)"
    distances = f"transform(CAST(array({centres_sql}) AS ARRAY<ARRAY<DOUBLE>>), c -> {sum_squares})"
    return profiles.withColumn("distances", expr(distances)).selectExpr(
        *profiles.columns,
        "array_min(distances) AS squared_distance",
        "INT(array_position(distances, array_min(distances))) AS cluster_no",
    )


def _add_missing_centres(profiles: DataFrame, centres: Centres, k: int) -> Centres:
    """Fill up to `k` centres, each at the zone with the largest trip-weighted squared distance."""
    while len(centres) < k:
        worst_fit_zone = (
            _assign_clusters(profiles, centres)
            .withColumn("misfit", expr("trips * coalesce(squared_distance, 1D)"))
            .filter("misfit > 0")
            .orderBy(desc("misfit"), "PULocationID")
            .first()
        )
        if worst_fit_zone is None:
            break
        centres += (tuple(worst_fit_zone.profile),)
    return centres


def _cluster_means(profiles: DataFrame, centres: Centres) -> Centres:
    """Return each non-empty cluster's mean profile. Decimals make it independent of row order."""
    means = (
        _assign_clusters(profiles, centres)
        .select(
            "cluster_no", "PULocationID", posexplode("profile").alias("hour", "share")
        )
        .groupBy("cluster_no", "hour")
        .agg(F.min("PULocationID"), expr("DOUBLE(avg(CAST(share AS DECIMAL(26, 25))))"))
    )
    centres_by_min_zone = {}
    for _, hour, min_zone_id, share in means.collect():
        centres_by_min_zone.setdefault(min_zone_id, [0.0] * len(HOURS))[hour] = share
    return tuple(tuple(centre) for _, centre in sorted(centres_by_min_zone.items()))
