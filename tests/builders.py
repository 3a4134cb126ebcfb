"""Builders for small test inputs. All trips, zones and emission factors are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripcarbon.domain import FLEETS
from tripcarbon.operators.cleaning import clean_with_details
from tripcarbon.operators.enrichment import enrich, reported
from tripcarbon.sources import schemas
from tripcarbon.sources.fleets import combine_fleets

EMISSION_FACTORS = [
    {
        "vehicle_type": "yellow_taxi",
        "co2_grams_per_mile": 400,
        "vehicle_year_avg": 2018,
    },
    {"vehicle_type": "green_taxi", "co2_grams_per_mile": 250, "vehicle_year_avg": 2019},
]

_LOOKUP_SCHEMAS = {
    "vehicle_emissions": schemas.FACTORS,
    "emission_revisions": schemas.REVISIONS,
    "taxi_zones": schemas.ZONES,
    "trip_files": schemas.CATALOG,
    "reissued_trips": schemas.REISSUED_TRIPS,
    "text_trips": schemas.TEXT_TRIPS,
}


def trip(
    pickup="2024-01-07 08:00:00",
    seconds=600,
    miles=2.0,
    passengers=1,
    fleet="yellow",
    **other,
) -> dict:
    """Build a valid raw trip. The source year and month come from ``pickup`` unless overridden in ``other``."""
    pickup = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    dropoff = other.pop(
        "dropoff",
        None if None in (pickup, seconds) else pickup + timedelta(seconds=seconds),
    )
    return {
        "fleet": fleet,
        "source_year": pickup.year if pickup else 2024,
        "source_month": pickup.month if pickup else 1,
        "tpep_pickup_datetime": pickup,
        "lpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": dropoff,
        "lpep_dropoff_datetime": dropoff,
        "passenger_count": passengers,
        "trip_distance": miles,
        "pu_location_id": 1,
        "do_location_id": 2,
        **other,
    }


def make_text_line(line_id, batch_id=1, **overrides) -> dict:
    return {
        "line_id": line_id,
        "batch_id": batch_id,
        "taxi_color": "yellow_taxi",
        "pickup_datetime": "2024-01-07 08:00:00",
        "dropoff_datetime": "2024-01-07 08:10:00",
        "passenger_count": "1",
        "trip_distance": "2.5",
        **overrides,
    }


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_fleet_table(trips: list[dict], fleet: str) -> pa.Table:
    return make_arrow_table(
        [row for row in trips if row["fleet"] == fleet], schemas.FLEET_TABLE[fleet]
    )


def raw_trips(spark: SparkSession, trips: list[dict]) -> DataFrame:
    return combine_fleets(
        {
            f: spark.createDataFrame(make_fleet_table(trips, f), schemas.FLEET_TABLE[f])
            for f in FLEETS
        }
    )


def make_factors_df(
    spark: SparkSession, rows: list[dict] = EMISSION_FACTORS
) -> DataFrame:
    return make_df(spark, rows, schemas.FACTORS)


def make_reported_trips(spark: SparkSession, trips: list[dict]) -> DataFrame:
    return reported(
        enrich(clean_with_details(raw_trips(spark, trips)), make_factors_df(spark))
    )


def write_tables(
    output_dir: Path, trips: list[dict], **lookup_tables: list[dict]
) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except emission factors, which have defaults."""
    output_dir.mkdir(exist_ok=True)
    for fleet in FLEETS:
        pq.write_table(
            make_fleet_table(trips, fleet), output_dir / f"{fleet}_tripdata.parquet"
        )
    lookup_tables = {"vehicle_emissions": EMISSION_FACTORS, **lookup_tables}
    for name, schema in _LOOKUP_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(lookup_tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_tuples(df, column)]


def get_scanned_files(df: DataFrame) -> set[str]:
    """Return the files that the physical plan scans after partition pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [leaves.apply(i).inputRDD().filePartitions() for i in range(leaves.size())]
    return {
        file.urlEncodedPath()
        for scan in scans
        for i in range(scan.size())
        for file in scan.apply(i).files()
    }
