"""Warehouse tables and their partition layouts."""

from pyspark.sql import DataFrame, SparkSession

from tripcarbon.domain import FLEET_MONTH_KEY, FLEET_YEAR_KEY, Limits, Years
from tripcarbon.functions.clock import is_pickup_in_years
from tripcarbon.sources.scratch import create_scratch_folder
from tripcarbon.sources.table import StoredTable

# Tables not listed here are stored as unpartitioned Parquet.
LAYOUTS = {
    # A month's rows arrive together, so only a month that spans many tasks produces this many files.
    "raw_trips": {"partition_by": FLEET_MONTH_KEY, "writers_per_partition": 32},
    "clean_trips": {"partition_by": FLEET_YEAR_KEY},
    "counted_trips": {"partition_by": FLEET_YEAR_KEY},
    "quarantine": {"partition_by": FLEET_YEAR_KEY},
    # Source year matches pickup year for nearly every trip. The rest span decades, so they share one partition
    # per source year: partitioning by pickup year would make every task write a small file to each partition.
    "enriched_trips": {"partition_by": ["vehicle_type", "source_year", "is_stray"]},
    "zone_spells": {"partition_by": ["trip_year"]},
}


class Warehouse:
    """A set of tables, each in its own directory under ``root``. Tables shared between jobs are attributes."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw_trips = self.table("raw_trips")
        self.raw_factors = self.table("raw_factors")
        self.clean_trips = self.table("clean_trips")
        self.cleaned_years = self.table("cleaned_years")
        self.factors = self.table("factors")
        self.enriched_trips = self.table("enriched_trips")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse on shared storage for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark))

    def table(self, name: str) -> StoredTable:
        """Return the named table, which may not exist yet."""
        return StoredTable(self.spark, f"{self.root}/{name}", **LAYOUTS.get(name, {}))

    def enriched_in(self, years: Years) -> DataFrame:
        """Read enriched trips picked up in ``years``, scanning only those years and the ``is_stray`` partitions."""
        return self.enriched_trips.read(
            [*years.as_partitions(), {"is_stray": True}]
        ).filter(is_pickup_in_years(years))

    def cleaning_limits(self) -> set[Limits]:
        """Return the distinct limits used to clean the stored fleet-years."""
        return {
            Limits(row.max_miles, row.max_seconds)
            for row in self.cleaned_years.read().collect()
        }

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with ``df`` and return the stored data."""
        table = self.table(name)
        table.overwrite(df)
        return table.read()
