"""Scope configuration and trip data access for named queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripcarbon.domain import DEFAULT_LIMITS, REPORT_YEARS, Limits, Years
from tripcarbon.operators import cleaning, enrichment
from tripcarbon.sources.inputs import InputTables
from tripcarbon.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Scope:
    """The report years and cleaning limits of a query.

    If a ``warehouse`` path is set, trips and factors are read from its stored tables, which
    avoids cleaning the input tables again for every query.
    """

    years: Years = REPORT_YEARS
    limits: Limits = DEFAULT_LIMITS
    warehouse: str | None = None

    def limits_in(self, spark: SparkSession) -> Limits:
        """The limits that apply: those that a warehouse was cleaned with. Asking it for others is an error."""
        if self.warehouse is None:
            return self.limits
        stored_limits = Warehouse(spark, self.warehouse).cleaning_limits() or {
            self.limits
        }
        if len(stored_limits) > 1 or self.limits not in {
            DEFAULT_LIMITS,
            *stored_limits,
        }:
            raise ValueError(
                f"The warehouse was cleaned with {stored_limits}, not just with {self.limits}"
            )
        return stored_limits.pop()


DEFAULT_SCOPE = Scope()


class Trips:
    """Provides a scope's trips at each pipeline stage as lazy DataFrames."""

    def __init__(
        self, spark: SparkSession, tables: str, scope: Scope = DEFAULT_SCOPE
    ) -> None:
        self.inputs = InputTables(spark, tables)
        self.stored = Warehouse(spark, scope.warehouse) if scope.warehouse else None
        self._scope = scope

    def factors(self) -> DataFrame:
        """Return the emission factors for these trips."""
        return self.stored.factors.read() if self.stored else self.inputs.factors()

    def raw(self) -> DataFrame:
        """Return all raw rows of both fleets."""
        return self.stored.raw_trips.read() if self.stored else self.inputs.raw_trips()

    def valid(self) -> DataFrame:
        """Return valid trips, possibly with duplicates, for queries that can skip the deduplication shuffle."""
        return (
            self.clean()
            if self.stored
            else cleaning.filter_valid_trips(self.raw(), self._scope.limits)
        )

    def clean(self) -> DataFrame:
        """Return the deduplicated, valid trips."""
        return (
            self.stored.clean_trips.read()
            if self.stored
            else cleaning.clean(self.raw(), self._scope.limits)
        )

    def clean_with_zones(self) -> DataFrame:
        """Return the clean trips with pickup and dropoff zone IDs, which are only available in the raw trips."""
        return cleaning.clean_with_details(
            self.raw(), limits=self._scope.limits_in(self.inputs.spark)
        )

    def enriched(self) -> DataFrame:
        """Return the clean trips with CO2, speed and calendar features."""
        return (
            self.stored.enriched_trips.read()
            if self.stored
            else enrichment.enrich(self.clean(), self.factors())
        )

    def reported(self) -> DataFrame:
        """Return the enriched trips in the report years that have a non-null CO2 value."""
        years = self._scope.years
        return enrichment.reported(
            self.stored.enriched_in(years) if self.stored else self.enriched(), years
        )

    def reported_with_zones(self) -> DataFrame:
        """Return the reported trips with pickup and dropoff zone IDs."""
        return self.as_reported(self.clean_with_zones())

    def as_reported(self, trips_df: DataFrame) -> DataFrame:
        """Enrich any subset of valid trips and filter to those included in reports."""
        return enrichment.reported(
            enrichment.enrich(trips_df, self.factors()), self._scope.years
        )
