"""Named streaming jobs, each connecting an input directory to its warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit, raise_error
from pyspark.sql.streaming import StreamingQuery

from tripcarbon.domain import DEFAULT_LIMITS, FLEETS, REPORT_YEARS, Limits, Years
from tripcarbon.sources import schemas
from tripcarbon.sources.filesystem import FileSystem
from tripcarbon.sources.fleets import combine_fleets
from tripcarbon.sources.inputs import InputTables
from tripcarbon.sources.monthly_files import parse_period_from_path
from tripcarbon.sources.warehouse import Warehouse
from tripcarbon.streaming import demand, emissions, intake, monitoring
from tripcarbon.streaming.runner import read_parquet_stream

# Each job is named after its output table.
JOB_NAMES = [
    "enriched_trips",
    "monthly_totals",
    "record_trips",
    "breach_counts",
    "daily_totals",
    "borough_windows",
    "zone_spells",
    "accepted_lines",
]


def read_input_stream(spark: SparkSession, job: str, input_dir: str) -> DataFrame:
    """Read a job's input stream: text lines from ``input_dir/text``, or raw trips from one directory per fleet."""
    if not FileSystem(spark, input_dir).exists(input_dir):
        raise FileNotFoundError(f"There is no inbox {input_dir}")
    if job == "accepted_lines":
        return read_parquet_stream(spark, f"{input_dir}/text", schemas.TEXT_TRIPS)
    streams = {
        fleet: read_parquet_stream(
            spark, f"{input_dir}/{fleet}", schemas.FLEET_TABLE[fleet]
        )
        for fleet in FLEETS
    }
    return combine_fleets({fleet: _with_period(df) for fleet, df in streams.items()})


def _with_period(rows: DataFrame) -> DataFrame:
    """Rows without a source year and month take those in the name of their file."""
    error = raise_error(
        concat(lit("No source year and month for the rows of "), "_metadata.file_path")
    )
    return rows.withColumns(
        {
            name: coalesce(name, parsed, error)
            for name, parsed in parse_period_from_path().items()
        }
    )


def start_job(
    job: str,
    rows: DataFrame,
    warehouse: Warehouse,
    lookups: InputTables,
    years: Years = REPORT_YEARS,
    limits: Limits = DEFAULT_LIMITS,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start a job's streaming queries on ``rows``, reading factors and zones from ``lookups``."""
    table = warehouse.table(job)
    match job:
        case "enriched_trips":
            return [
                emissions.start_enrichment_stream(
                    rows, lookups.factors(), table, limits, interval
                )
            ]
        case "monthly_totals":
            counted_trips = warehouse.table("counted_trips")
            return [
                emissions.start_monthly_totals_stream(
                    rows,
                    lookups.factors(),
                    table,
                    counted_trips,
                    years,
                    limits,
                    interval,
                )
            ]
        case "record_trips":
            return [
                emissions.start_largest_trips_stream(
                    rows, lookups.factors(), table, years, limits, interval
                )
            ]
        case "breach_counts":
            return [
                monitoring.start_breach_counts_stream(rows, table, limits, interval)
            ]
        case "daily_totals":
            return [
                monitoring.start_daily_totals_stream(rows, table, limits, interval),
                monitoring.start_untimely_rows_stream(
                    rows, warehouse.table("untimely_rows"), interval
                ),
            ]
        case "borough_windows":
            return [
                demand.start_borough_windows_stream(
                    rows, lookups.zones(), table, years, limits, interval
                )
            ]
        case "zone_spells":
            return [
                demand.start_demand_sessions_stream(
                    rows, table, years, limits, interval
                )
            ]
        case "accepted_lines":
            return [
                intake.start_text_ingestion_stream(
                    rows, table, warehouse.table("dead_letters"), limits, interval
                )
            ]
    raise ValueError(f"Unknown streaming job {job!r}; choose from {JOB_NAMES}")
