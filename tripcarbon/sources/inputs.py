"""Readers for a folder of input tables, each stored as a Parquet file or folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripcarbon.domain import FLEETS
from tripcarbon.sources import schemas
from tripcarbon.sources.fleets import combine_fleets


@dataclass(frozen=True)
class InputTables:
    """Reads input tables with explicit schemas, so that building a plan does not open any files."""

    spark: SparkSession
    folder: str

    def raw_trips(self) -> DataFrame:
        """Read all rows of both fleets, with a ``fleet`` column and standardized timestamp column names."""
        return combine_fleets({fleet: self.fleet_table(fleet) for fleet in FLEETS})

    def fleet_table(self, fleet: str) -> DataFrame:
        """Read all rows of one fleet's monthly files, keeping the source column names."""
        return self._read(f"{fleet}_tripdata", schemas.FLEET_TABLE[fleet])

    def fleet_tables_as_stored(self) -> dict[str, DataFrame]:
        """Read each fleet's table with its schema inferred from the files."""
        return {
            fleet: self.spark.read.parquet(self._path(f"{fleet}_tripdata"))
            for fleet in FLEETS
        }

    def factors(self) -> DataFrame:
        """Read the manually maintained emission factors, including duplicate rows."""
        return self._read("vehicle_emissions", schemas.FACTORS)

    def revisions(self) -> DataFrame:
        """Read the effective-dated revisions to the emission factors."""
        return self._read("emission_revisions", schemas.REVISIONS)

    def zones(self) -> DataFrame:
        """Read the lookup table of zone names and boroughs."""
        return self._read("taxi_zones", schemas.ZONES)

    def catalog(self) -> DataFrame:
        """Read the publisher's catalog of files and their editions."""
        return self._read("trip_files", schemas.CATALOG)

    def reissued_trips(self) -> DataFrame:
        """Read the rows of all republished files, with ``file_id`` and standardized timestamp column names."""
        column_mapping = {
            "pickup_datetime": "pickup_ts",
            "dropoff_datetime": "dropoff_ts",
        }
        return self._read("reissued_trips", schemas.REISSUED_TRIPS).withColumnsRenamed(
            column_mapping
        )

    def text_trips(self) -> DataFrame:
        """Read the lines uploaded by garages, with all trip values as unparsed strings."""
        return self._read("text_trips", schemas.TEXT_TRIPS)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
