"""Ingest text uploads, accepting or rejecting each batch as a whole."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tripcarbon.operators.text_trips import get_accepted_trips, validate_uploads
from tripcarbon.sources.warehouse import Warehouse


def load_valid_uploads(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Write typed rows to ``uploaded_trips`` for the uploads in which every value casts successfully.

    Returns each upload's validation result and stored line count.
    """
    validation_results = warehouse.publish("upload_verdicts", validate_uploads(lines))
    trips = warehouse.publish(
        "uploaded_trips", get_accepted_trips(lines, validation_results)
    )
    stored_counts = trips.groupBy("batch_id").agg(count("*").alias("stored_lines"))
    return validation_results.join(stored_counts, "batch_id", "left").fillna(
        {"stored_lines": 0}
    )
