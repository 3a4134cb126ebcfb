"""Run the load, clean, enrich and report stages in order, resuming after an interruption."""

import logging
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tripcarbon.domain import DEFAULT_LIMITS, REPORT_YEARS, Limits, Years
from tripcarbon.functions.labels import fleet_to_vehicle_type
from tripcarbon.operators.enrichment import is_reported
from tripcarbon.plans import clean, enrich, load, report
from tripcarbon.sources.inputs import InputTables
from tripcarbon.sources.literals import create_literal_df
from tripcarbon.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunSettings:
    """Pipeline settings. The ``source`` folder holds monthly files if ``factor_file`` is set, else input tables."""

    source: str
    factor_file: str | None = None
    years: Years = REPORT_YEARS
    limits: Limits = DEFAULT_LIMITS


def _load(warehouse: Warehouse, settings: RunSettings) -> None:
    if settings.factor_file:
        load.load_monthly_files(
            warehouse, settings.source, settings.factor_file, settings.years
        )
    else:
        load.load_tables(
            warehouse, InputTables(warehouse.spark, settings.source), settings.years
        )


def _clean(warehouse: Warehouse, settings: RunSettings) -> None:
    raw = warehouse.raw_trips.read()
    factors = warehouse.raw_factors.read()
    clean.build_clean_tables(warehouse, raw, factors, settings.years, settings.limits)


def _enrich(warehouse: Warehouse, settings: RunSettings) -> None:
    enrich.build_enriched(warehouse)


def _report(warehouse: Warehouse, settings: RunSettings) -> None:
    report.write_report(warehouse, settings.years)


STAGES = {"load": _load, "clean": _clean, "enrich": _enrich, "report": _report}


def run_all(warehouse: Warehouse, settings: RunSettings) -> list[str]:
    """Run the stages that have not finished with these settings, and return their names."""
    pending_stages = list(STAGES)[len(get_finished_stages(warehouse, settings)) :]
    for stage in pending_stages:
        run_stage(warehouse, settings, stage)
    return pending_stages


def run_stage(warehouse: Warehouse, settings: RunSettings, stage: str) -> None:
    """Run or rerun one stage and invalidate downstream stages. Upstream stages must have finished."""
    upstream_stages = list(STAGES)[: list(STAGES).index(stage)]
    recorded_entries = _read_stage_entries(warehouse)
    if not _build_stage_entries(upstream_stages, settings) <= recorded_entries:
        raise RuntimeError(
            f"The stages {upstream_stages} must finish with these settings before {stage}"
        )
    if recorded_entries != _build_stage_entries(upstream_stages, settings):
        _write_stage_entries(warehouse, _build_stage_entries(upstream_stages, settings))
    log.info("Starting the %s stage", stage)
    STAGES[stage](warehouse, settings)
    _write_stage_entries(
        warehouse, _build_stage_entries([*upstream_stages, stage], settings)
    )


def get_finished_stages(warehouse: Warehouse, settings: RunSettings) -> list[str]:
    """Return the stages whose stored output is complete and was produced with these settings."""
    recorded_entries = _read_stage_entries(warehouse)
    return [
        stage
        for stage in STAGES
        if _build_stage_entries([stage], settings) <= recorded_entries
    ]


def _build_stage_entries(
    stages: list[str], settings: RunSettings
) -> set[tuple[str, str]]:
    """Pair each stage with the settings that affect its output. Changing limits does not require a reload."""
    load_settings = replace(settings, limits=DEFAULT_LIMITS)
    return {
        (stage, repr(load_settings if stage == "load" else settings))
        for stage in stages
    }


def _read_stage_entries(warehouse: Warehouse) -> set[tuple[str, str]]:
    progress_table = warehouse.table("finished_stages")
    return (
        {tuple(row) for row in progress_table.read().collect()}
        if progress_table.exists()
        else set()
    )


def _write_stage_entries(warehouse: Warehouse, entries: set[tuple[str, str]]) -> None:
    warehouse.publish(
        "finished_stages",
        create_literal_df(warehouse.spark, entries, "stage string, settings string"),
    )


def reconcile(warehouse: Warehouse, years: Years = REPORT_YEARS) -> DataFrame:
    """Return each fleet's row count per stage and its reported CO2, computed from the stored tables."""
    vehicle_type = fleet_to_vehicle_type(col("fleet")).alias("vehicle_type")
    row_count = count("*")
    stage_metrics = [
        warehouse.raw_trips.read()
        .groupBy(vehicle_type)
        .agg(row_count.alias("raw_rows")),
        warehouse.clean_trips.read()
        .groupBy(vehicle_type)
        .agg(row_count.alias("clean_rows")),
        warehouse.enriched_trips.read()
        .groupBy("vehicle_type")
        .agg(
            row_count.alias("enriched_rows"),
            count_if(is_reported(years)).alias("reported_rows"),
        ),
        warehouse.table("monthly_series")
        .read()
        .select("vehicle_type", "total_co2_kgs"),
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), stage_metrics
    )
    return (
        combined.groupBy("vehicle_type")
        .agg(*(F.sum(name).alias(name) for name in combined.columns[1:]))
        .fillna(0)
    )
