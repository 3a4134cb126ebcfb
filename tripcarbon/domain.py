"""Domain definitions shared by all jobs: fleets, keys, year ranges and cleaning limits."""

from collections.abc import Iterator
from dataclasses import dataclass

VEHICLE_TYPE_BY_FLEET = {"yellow": "yellow_taxi", "green": "green_taxi"}
FLEETS = list(VEHICLE_TYPE_BY_FLEET)
VEHICLE_TYPES = list(VEHICLE_TYPE_BY_FLEET.values())

# Source year and month come from the row's source file and may differ from its pickup date.
FLEET_YEAR_KEY = ["fleet", "source_year"]
FLEET_MONTH_KEY = [*FLEET_YEAR_KEY, "source_month"]

# Trips have no ID, so these columns form the deduplication key within a fleet and source year.
TRIP_VALUE_COLUMNS = ["pickup_ts", "dropoff_ts", "passenger_count", "trip_distance"]
TRIP_KEY = [*FLEET_YEAR_KEY, *TRIP_VALUE_COLUMNS]
ROUTE_KEY = ["pu_location_id", "do_location_id"]

PICKUP_YEAR_KEY = ["vehicle_type", "trip_year"]
PICKUP_MONTH_KEY = [*PICKUP_YEAR_KEY, "month_of_year"]

ENRICHED_COLUMNS = [
    "pickup_ts",
    "dropoff_ts",
    "trip_distance_mi",
    "passenger_count",
    "trip_year",
    "hour_of_day",
    "day_of_week",
    "week_of_year",
    "month_of_year",
    "avg_mph",
    "trip_co2_kgs",
    "vehicle_type",
]


@dataclass(frozen=True)
class Years:
    """An inclusive range of calendar years."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"The first year, {self.first}, is after the last, {self.last}"
            )

    @classmethod
    def parse(cls, text: str) -> "Years":
        """Parse a single year (``2024``) or a range (``2015-2024``)."""
        first, _, last = text.partition("-")
        return cls(int(first), int(last or first))

    def __iter__(self) -> Iterator[int]:
        return iter(range(self.first, self.last + 1))

    def __str__(self) -> str:
        return (
            str(self.first) if self.first == self.last else f"{self.first}-{self.last}"
        )

    def as_partitions(self) -> list[dict[str, int]]:
        """Return a ``source_year`` partition spec for each year in the range."""
        return [{"source_year": year} for year in self]


@dataclass(frozen=True)
class Limits:
    """The maximum distance and duration of a valid trip."""

    max_miles: float = 100.0
    max_seconds: int = 86_400

    def __post_init__(self) -> None:
        if not (self.max_miles > 0 and self.max_seconds > 0):
            raise ValueError(f"Cleaning limits must be positive, got {self}")


REPORT_YEARS = Years(2015, 2024)
LAST_YEAR = Years(REPORT_YEARS.last, REPORT_YEARS.last)
DEFAULT_LIMITS = Limits()
