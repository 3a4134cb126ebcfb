"""The declared schemas of all inputs."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INT = IntegerType()
_BIGINT = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()


def _schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_SHARED_TRIP_COLUMNS = {
    "vendor_id": _BIGINT,
    "passenger_count": _DOUBLE,
    "trip_distance": _DOUBLE,
    "rate_code": _INT,
    "store_and_fwd_flag": _TEXT,
    "pu_location_id": _BIGINT,
    "do_location_id": _BIGINT,
    "payment_type": _INT,
    "fare_amount": _DOUBLE,
    "extra": _DOUBLE,
    "transit_tax": _DOUBLE,
    "tip_amount": _DOUBLE,
    "tolls_amount": _DOUBLE,
    "improvement_surcharge": _DOUBLE,
    "total_amount": _DOUBLE,
    "congestion_surcharge": _DOUBLE,
}

MONTHLY_FILE = {
    "yellow": _schema(
        tpep_pickup_datetime=_TIMESTAMP,
        tpep_dropoff_datetime=_TIMESTAMP,
        **_SHARED_TRIP_COLUMNS,
        airport_fee=_DOUBLE,
    ),
    "green": _schema(
        lpep_pickup_datetime=_TIMESTAMP,
        lpep_dropoff_datetime=_TIMESTAMP,
        **_SHARED_TRIP_COLUMNS,
        ehail_fee=_DOUBLE,
        trip_type=_INT,
    ),
}

# Maps alternative column names in the monthly files (lowercased) to their declared names.
COLUMN_ALIASES = {"ratecodeid": "rate_code", "mta_tax": "transit_tax"}

# A fleet's table is the union of its monthly files, with each row tagged with its source year and month.
FLEET_TABLE = {
    fleet: StructType([*schema, *_schema(source_year=_INT, source_month=_INT)])
    for fleet, schema in MONTHLY_FILE.items()
}

FACTORS = _schema(
    vehicle_type=_TEXT,
    fuel_type=_TEXT,
    mpg_city=_BIGINT,
    mpg_highway=_BIGINT,
    co2_grams_per_mile=_BIGINT,
    vehicle_year_avg=_BIGINT,
)

REVISIONS = StructType([*_schema(revision_id=_BIGINT, effective_from=_DATE), *FACTORS])

ZONES = _schema(location_id=_BIGINT, borough=_TEXT, zone_name=_TEXT, service_zone=_TEXT)

CATALOG = _schema(
    file_id=_BIGINT,
    file_name=_TEXT,
    edition=_INT,
    published_at=_TIMESTAMP,
    remark=_TEXT,
)

REISSUED_TRIPS = _schema(
    file_id=_BIGINT,
    vendor_id=_BIGINT,
    pickup_datetime=_TIMESTAMP,
    dropoff_datetime=_TIMESTAMP,
    passenger_count=_DOUBLE,
    trip_distance=_DOUBLE,
    pu_location_id=_BIGINT,
    do_location_id=_BIGINT,
    fare_amount=_DOUBLE,
    total_amount=_DOUBLE,
)

TEXT_TRIPS = _schema(
    line_id=_BIGINT,
    batch_id=_BIGINT,
    taxi_color=_TEXT,
    pickup_datetime=_TEXT,
    dropoff_datetime=_TEXT,
    passenger_count=_TEXT,
    trip_distance=_TEXT,
    remark=_TEXT,
)
