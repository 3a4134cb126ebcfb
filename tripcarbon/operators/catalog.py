"""Parse and audit the publisher's catalog of monthly files, including reissued months."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    nanvl,
    regexp_extract,
    struct,
    when,
)

from tripcarbon.domain import (
    FLEET_MONTH_KEY,
    FLEETS,
    REPORT_YEARS,
    TRIP_VALUE_COLUMNS,
    Years,
)
from tripcarbon.functions.labels import MONTHLY_FILE_PATTERN
from tripcarbon.operators.grids import densify, year_axis, integer_axis
from tripcarbon.operators.lookup import join_lookup

FIRST_EDITION = 1


def parse_monthly_listings(catalog: DataFrame) -> DataFrame:
    """Filter to entries matching the monthly file name pattern and extract their fleet, year and month."""
    fleet, year, month = (
        regexp_extract("file_name", MONTHLY_FILE_PATTERN, group) for group in (1, 2, 3)
    )
    return catalog.filter(col("file_name").rlike(MONTHLY_FILE_PATTERN)).withColumns(
        {
            "fleet": fleet,
            "source_year": year.try_cast("int"),
            "source_month": month.try_cast("int"),
        }
    )


def audit_catalog(
    raw: DataFrame, catalog: DataFrame, years: Years = REPORT_YEARS
) -> DataFrame:
    """Compare catalog listings with raw row counts for every expected fleet and month."""
    listing_stats = (
        parse_monthly_listings(catalog)
        .groupBy(FLEET_MONTH_KEY)
        .agg(
            count("*").alias("listings"),
            F.max("edition").alias("latest_edition"),
            F.max("published_at").alias("last_published_at"),
        )
    )
    raw_counts = raw.groupBy(FLEET_MONTH_KEY).agg(count("*").alias("raw_rows"))
    axes = {
        "fleet": lit(FLEETS),
        "source_year": year_axis(years),
        "source_month": integer_axis(1, 12),
    }
    is_listed = col("listings") > 0
    has_rows = col("raw_rows") > 0
    status = (
        when(is_listed & has_rows, "ok")
        .when(is_listed, "empty")
        .when(has_rows, "unlisted")
    )
    audit = densify(
        listing_stats.join(raw_counts, FLEET_MONTH_KEY, "full"),
        axes,
        listings=0,
        raw_rows=0,
    )
    return audit.withColumn("status", status.otherwise("missing"))


def get_latest_editions(listings: DataFrame) -> DataFrame:
    """Return the latest ``edition`` per fleet and month, breaking ties by highest ``file_id``."""
    latest = F.max(struct("edition", "file_id")).alias("newest")
    return (
        listings.groupBy(FLEET_MONTH_KEY)
        .agg(latest)
        .select(*FLEET_MONTH_KEY, "newest.*")
    )


def get_latest_reissues(catalog: DataFrame) -> DataFrame:
    """Return the latest ``edition`` and ``file_id`` for each reissued month."""
    return get_latest_editions(
        parse_monthly_listings(catalog).filter(col("edition") > FIRST_EDITION)
    )


def get_reissued_rows(reissued: DataFrame, latest_reissues: DataFrame) -> DataFrame:
    """Return the rows of the latest reissues, tagged with the fleet and month they replace."""
    return join_lookup(
        reissued,
        latest_reissues.select("file_id", *FLEET_MONTH_KEY),
        ["file_id"],
        "inner",
    ).drop("file_id")


def diff_reissues(raw: DataFrame, catalog: DataFrame, reissued: DataFrame) -> DataFrame:
    """Return records whose occurrence count differs between a month's first edition and its latest reissue."""
    latest_reissues = get_latest_reissues(catalog)
    record_key = [*FLEET_MONTH_KEY, *TRIP_VALUE_COLUMNS]
    before = join_lookup(raw, latest_reissues, FLEET_MONTH_KEY, "left_semi").select(
        *record_key, lit(False).alias("is_new")
    )
    after = get_reissued_rows(reissued, latest_reissues).select(
        *record_key, lit(True).alias("is_new")
    )
    return (
        before.unionByName(after)
        .withColumns(
            {
                name: nanvl(name, lit(None))
                for name in ("passenger_count", "trip_distance")
            }
        )
        .groupBy(record_key)
        .agg(
            count_if(~col("is_new")).alias("copies_before"),
            count_if("is_new").alias("copies_after"),
        )
        .filter(col("copies_before") != col("copies_after"))
    )
