"""Jobs that load raw trips and emission factors into a warehouse."""

import itertools
import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    current_timestamp,
    lit,
)
from pyspark.sql.types import StructType

from tripcarbon.domain import FLEET_MONTH_KEY, REPORT_YEARS, Years
from tripcarbon.functions.casts import finite_or_null
from tripcarbon.functions.clock import is_source_year_in
from tripcarbon.operators import changes
from tripcarbon.operators.summaries import factor_profile, raw_summary
from tripcarbon.plans.reissues import reset_editions
from tripcarbon.sources import monthly_files
from tripcarbon.sources.factor_file import read_factor_file
from tripcarbon.sources.inputs import InputTables
from tripcarbon.sources.literals import create_literal_df
from tripcarbon.sources.task_size import bounded_tasks
from tripcarbon.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_DELIVERY_DDL = "fleet string, source_year int, source_month int"


def load_factor_file(warehouse: Warehouse, path: str) -> DataFrame:
    """Overwrite the raw factor table from a CSV file, and return the loaded rows."""
    warehouse.raw_factors.overwrite(read_factor_file(warehouse.spark, path))
    return warehouse.raw_factors.read()


def load_monthly_files(
    warehouse: Warehouse, input_dir: str, factor_file: str, years: Years = REPORT_YEARS
) -> DataFrame:
    """Load the monthly files for ``years`` and the factor CSV, summarise both, and return the load manifest."""
    load_factor_file(warehouse, factor_file)
    manifest = load_trip_files(warehouse, input_dir, years)
    write_summaries(warehouse, years)
    return manifest


def load_trip_files(
    warehouse: Warehouse, input_dir: str, years: Years = REPORT_YEARS
) -> DataFrame:
    """Overwrite the raw trips for ``years`` from their monthly files, and return the load manifest.

    The manifest has one row per expected file, with its status: loaded, missing or unreadable.
    A bad file never affects other files, and reruns are idempotent.
    """
    store_files(warehouse, monthly_files.find_files(warehouse.spark, input_dir, years))
    return warehouse.table("load_manifest").read().filter(is_source_year_in(years))


def store_files(
    warehouse: Warehouse,
    files: list[monthly_files.MonthlyFile],
    *,
    keep_unreadable: bool = False,
) -> list[monthly_files.Delivery]:
    """Overwrite each file's month partition, update the manifest, and return the replaced months.

    With ``keep_unreadable``, a month whose file is unreadable keeps its existing data. Storage errors
    propagate and leave all months unchanged.
    """
    spark = warehouse.spark

    def overwrite_months(
        files: list[monthly_files.MonthlyFile],
    ) -> list[monthly_files.Delivery]:
        months = [
            (f.fleet, f.year, f.month)
            for f in files
            if not (keep_unreadable and f.status == "unreadable")
        ]
        if months:
            warehouse.raw_trips.replace(
                monthly_files.read_files(spark, files),
                _to_partitions(months),
                clustered=True,
            )
            reset_editions(warehouse, is_in_months(months))
        return months

    try:
        replaced_months = overwrite_months(files)
    except Exception as error:
        # Corrupt files with a valid footer are rare, so only validate files individually after a read fails.
        if not monthly_files.is_bad_file_error(error):
            raise
        files = monthly_files.validate_file_contents(spark, files)
        replaced_months = overwrite_months(files)

    file_metadata = [
        (f.fleet, f.year, f.month, f.name, f.status, f.timestamp_prefix, f.lacks)
        for f in files
    ]
    monthly_stats = (
        warehouse.raw_trips.read(
            [{"source_year": year} for year in {file.year for file in files}]
        )
        .groupBy(FLEET_MONTH_KEY)
        .agg(
            count("*").alias("row_count"),
            F.sum(finite_or_null(col("passenger_count"))).alias("passenger_total"),
        )
    )
    ddl = f"{_DELIVERY_DDL}, file_name string, status string, timestamp_prefix string, lacks string"
    entries = create_literal_df(spark, file_metadata, ddl).join(
        monthly_stats, FLEET_MONTH_KEY, "left"
    )
    warehouse.table("load_manifest").upsert(
        entries.fillna(0, ["row_count", "passenger_total"]), FLEET_MONTH_KEY
    )
    return replaced_months


def is_in_months(months: Iterable[monthly_files.Delivery]) -> Column:
    """Return a predicate matching rows in any of the given fleet-months."""
    return concat_ws("/", *FLEET_MONTH_KEY).isin(
        ["/".join(map(str, month)) for month in months]
    )


def _to_partitions(months: Iterable[monthly_files.Delivery]) -> list[dict[str, object]]:
    return [dict(zip(FLEET_MONTH_KEY, month, strict=True)) for month in months]


def load_tables(
    warehouse: Warehouse, inputs: InputTables, years: Years = REPORT_YEARS
) -> None:
    """Overwrite the raw tables with a full load of the input tables, and write summaries for ``years``."""
    warehouse.raw_factors.overwrite(inputs.factors())
    reset_editions(warehouse, lit(True))
    raw = inputs.raw_trips()
    with bounded_tasks(raw):
        warehouse.raw_trips.overwrite(raw)
    write_summaries(warehouse, years)


def write_summaries(warehouse: Warehouse, years: Years = REPORT_YEARS) -> None:
    """Write raw trip statistics for ``years`` to ``raw_summary``, and factor statistics to ``factor_profile``."""
    warehouse.publish("raw_summary", raw_summary(warehouse.raw_trips.read(), years))
    warehouse.publish("factor_profile", factor_profile(warehouse.raw_factors.read()))


def load_deliveries(
    warehouse: Warehouse, raw: DataFrame, years_per_commit: int = 1
) -> DataFrame:
    """Incrementally load the fleet-months in ``raw`` that no previous run has completed.

    ``load_record`` is the checkpoint table, mapping each completed delivery to the run that loaded it.
    A delivery is checkpointed only after its rows are published, and loading it overwrites its month, so
    an interruption never loses or duplicates rows. At most ``years_per_commit`` years are reprocessed.
    Returns the checkpoint records, with each delivery's row count in the raw table.
    """
    spark = warehouse.spark
    checkpoint_table = warehouse.table("load_record")
    checkpoint_ddl = f"{_DELIVERY_DDL}, loaded_in_run int"
    checkpoint_table.create(StructType.fromDDL(checkpoint_ddl))
    warehouse.raw_trips.create(raw.schema)

    # Safe to collect: both sets have one entry per fleet and calendar month.
    completed = {
        tuple(row) for row in checkpoint_table.read().select(FLEET_MONTH_KEY).collect()
    }
    pending = {
        tuple(row) for row in raw.select(FLEET_MONTH_KEY).distinct().collect()
    } - completed
    run_id = _begin_run(warehouse, len(pending))
    log.info(
        "Run %d has %d deliveries to load; %d are finished",
        run_id,
        len(pending),
        len(completed),
    )

    for years in itertools.batched(
        sorted({year for _, year, _ in pending}), years_per_commit
    ):
        deliveries = [key for key in pending if key[1] in years]
        entries = create_literal_df(
            spark, [(*key, run_id) for key in deliveries], checkpoint_ddl
        )
        batch_df = raw.filter(col("source_year").isin(*years)).join(
            broadcast(entries), FLEET_MONTH_KEY, "left_semi"
        )
        warehouse.raw_trips.replace(batch_df, _to_partitions(deliveries))
        checkpoint_table.upsert(entries, FLEET_MONTH_KEY)
    return changes.reconcile_deliveries(
        warehouse.raw_trips.read(), checkpoint_table.read()
    )


def _begin_run(warehouse: Warehouse, pending_count: int) -> int:
    """Register a run in ``load_runs`` and return its ID, so it is counted even if it completes no deliveries."""
    runs_table = warehouse.table("load_runs")
    run_id = runs_table.read().count() + 1 if runs_table.exists() else 1
    entry = create_literal_df(
        warehouse.spark, [(run_id, pending_count)], "run int, pending_deliveries int"
    )
    runs_table.append(entry.withColumn("started_at", current_timestamp()))
    return run_id
