"""Streaming ingestion of trips from text lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tripcarbon.domain import DEFAULT_LIMITS, Limits
from tripcarbon.operators.text_trips import ACCEPTED, classify_lines, select_typed_trips
from tripcarbon.sources.table import StoredTable
from tripcarbon.streaming.runner import reused, start


def start_text_ingestion_stream(
    lines: DataFrame,
    trips: StoredTable,
    dead_letters: StoredTable,
    limits: Limits = DEFAULT_LIMITS,
    interval: str | None = None,
) -> StreamingQuery:
    """Append parsed valid lines to ``trips``, and raw invalid lines with their rejection reason to ``dead_letters``.

    Each table tracks its last committed batch, so a failure between the two writes creates no duplicates.
    """

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with reused(batch_df) as cached_df:
            if not dead_letters.holds_batch(batch_id):
                dead_letters.append(_get_rejected_lines(cached_df), batch_id=batch_id)
            trips.append(_get_accepted_trips(cached_df), batch_id=batch_id)

    classified_lines = classify_lines(lines, limits)
    trips.create(_get_accepted_trips(classified_lines).schema)
    dead_letters.create(_get_rejected_lines(classified_lines).schema)
    return start(classified_lines, trips, route_batch, interval=interval)


def get_line_outcomes(trips: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Return the ingestion outcome of every line in ``trips`` and ``dead_letters``."""
    accepted = trips.select("line_id", lit(ACCEPTED).alias("outcome"))
    return accepted.unionByName(dead_letters.select("line_id", "outcome"))


def _get_accepted_trips(classified_lines: DataFrame) -> DataFrame:
    return select_typed_trips(classified_lines.filter(col("outcome") == ACCEPTED))


def _get_rejected_lines(classified_lines: DataFrame) -> DataFrame:
    return classified_lines.filter(col("outcome") != ACCEPTED).select(
        "line.*", "outcome"
    )
