"""Traffic queries: zones, routes, trip timing and speeds."""

from pyspark.sql import DataFrame, SparkSession

from tripcarbon.models import zone_walk
from tripcarbon.operators import distributions, pooling, speeds, timeline, zones
from tripcarbon.queries.scope import DEFAULT_SCOPE, Scope, Trips


def zone_co2_ranking(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Rank each fleet's pickup zones by CO2, with zone names.

    Shows where emissions originate. Trips whose zone is null or missing from the lookup table are kept, so
    the totals reconcile.
    """
    trips = Trips(spark, tables, scope)
    return zones.rank_zones(trips.reported_with_zones(), trips.inputs.zones())


def borough_flow_matrix(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate yearly trips, miles and CO2 for each origin-destination pair of boroughs.

    Both fleets are combined, and pairs are directed. Zones without a known borough map to ``Unknown``.
    """
    trips = Trips(spark, tables, scope)
    return zones.compute_borough_flows(
        trips.reported_with_zones(), trips.inputs.zones()
    )


def top_routes_per_zone(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the top three destinations by CO2 for each pickup zone.

    These are candidates for shuttles or better transit. Both fleets are combined, and trips must have both zones.
    """
    return zones.get_top_routes(Trips(spark, tables, scope).reported_with_zones())


def ride_pooling_savings(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Estimate the CO2 saved if solo riders with the same route and pickup window shared cabs in pairs.

    Windows are clock-aligned 15-minute intervals. Trips are paired in descending order of CO2 and each pair
    saves its lower-emission trip, which maximizes the savings from pairing.
    """
    return pooling.estimate_pooling_savings(
        Trips(spark, tables, scope).reported_with_zones()
    )


def zone_flow_rank(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Rank zones by their long-run share of cabs, to identify candidate charging sites.

    Runs PageRank on the zone graph with one edge per trip. The shares sum to one.
    """
    return zone_walk.compute_zone_pagerank(
        Trips(spark, tables, scope).clean_with_zones()
    )


def longest_pickup_gaps(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each fleet's 100 longest gaps between pickups, which can indicate missing files or outages.

    Gaps are measured in whole seconds and can span days and files. Ties are broken in favor of the earlier
    gap.
    """
    return timeline.find_longest_gaps(Trips(spark, tables, scope).valid(), scope.years)


def peak_concurrent_trips(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the daily peak number of concurrent trips, a lower bound on fleet size.

    A trip that ends exactly when another starts does not overlap it. Trips from the previous day are
    counted until they end.
    """
    return timeline.compute_peak_concurrency(
        Trips(spark, tables, scope).clean(), scope.years
    )


def speed_outlier_trips(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find clean trips that are high-speed outliers for their hour of the day.

    The cleaning rules check distance and duration separately, so fifty miles in one minute passes. The
    outlier threshold is three interquartile ranges above the third quartile.
    """
    return speeds.find_speed_outliers(Trips(spark, tables, scope).clean())


def clipped_hourly_speed(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the typical speed for each hour of the day, using sigma clipping to remove outliers.

    Speeds more than three standard deviations from the mean are removed iteratively, because a few
    extreme outliers can mask moderate ones.
    """
    return speeds.sigma_clip_speeds(Trips(spark, tables, scope).clean())


def distance_drift_by_year(
    spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Measure drift in the trip distance distribution between consecutive source years.

    Distance drives CO2, and a jump means that either travel patterns or the meters changed. ``ks_distance`` is
    the Kolmogorov-Smirnov statistic: the maximum difference between the two cumulative distributions.
    """
    return distributions.compute_distance_drift(Trips(spark, tables, scope).clean())
