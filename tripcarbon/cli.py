"""Carbon accounting for taxi trips: load, clean, enrich and report, in batch or streaming mode."""

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tripcarbon.domain import DEFAULT_LIMITS, REPORT_YEARS, Limits, Years
from tripcarbon.operators.quality import is_failure
from tripcarbon.plans import (
    clean,
    enrich,
    load,
    refresh,
    reissues,
    repair,
    report,
    stages,
    uploads,
)
from tripcarbon.queries import get_all_queries
from tripcarbon.queries.scope import Scope
from tripcarbon.session import build_session
from tripcarbon.sources.inputs import InputTables
from tripcarbon.sources.table import WHOLE_TABLE
from tripcarbon.sources.warehouse import Warehouse
from tripcarbon.streaming import jobs
from tripcarbon.streaming.runner import await_all_queries

Arguments = argparse.Namespace


def _run_pipeline(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Load, clean, enrich and report, skipping completed stages."""
    settings = stages.RunSettings(
        args.source, args.factor_file, args.years, _get_limits(args)
    )
    if args.stage:
        stages.run_stage(warehouse, settings, args.stage)
        return warehouse.table("finished_stages").read()
    stages.run_all(warehouse, settings)
    return _select_labels(warehouse.table("findings").read())


def _refresh(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Ingest the monthly files and factors that changed since the last refresh, and print the findings."""
    refresh.refresh(
        warehouse, args.source, args.factor_file, args.years, _get_limits(args)
    )
    return _select_labels(warehouse.table("findings").read())


def _load(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Load a folder of monthly files and the emission factor CSV."""
    return load.load_monthly_files(
        warehouse, args.source, args.factor_file, args.years
    ).orderBy("file_name")


def _load_factors(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Overwrite the emission factors from a CSV file."""
    clean.store_factors(warehouse, load.load_factor_file(warehouse, args.factor_file))
    return warehouse.factors.read()


def _load_pending_months(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Load the months of the input trip tables that are not yet fully loaded."""
    return load.load_deliveries(
        warehouse, InputTables(warehouse.spark, args.tables).raw_trips()
    )


def _reissue(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Overwrite raw monthly partitions with their latest editions."""
    inputs = InputTables(warehouse.spark, args.tables)
    return reissues.apply_reissues(
        warehouse, inputs.catalog(), inputs.reissued_trips()
    ).filter("edition > 1")


def _validate_uploads(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Load the text uploads that have no parse errors, and list the rejected uploads."""
    return uploads.load_valid_uploads(
        warehouse, InputTables(warehouse.spark, args.tables).text_trips()
    ).filter("NOT accepted")


def _clean(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Clean the selected source years of the raw table, and list any failed quality checks."""
    raw_df = warehouse.raw_trips.read()
    factors_df = warehouse.raw_factors.read()
    return clean.rebuild_clean_years(
        warehouse, raw_df, factors_df, args.years, _get_limits(args)
    ).filter(is_failure())


def _append(warehouse: Warehouse, args: Arguments) -> None:
    """Append new trips from one month of raw data to the clean table."""
    month_df = warehouse.raw_trips.read(
        [{"source_year": args.year, "source_month": args.month}]
    )
    clean.append_delivery(warehouse, month_df, _get_limits(args))


def _quarantine(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Quarantine the raw rows rejected by cleaning, and count them by reason."""
    return (
        clean.quarantine(warehouse, warehouse.raw_trips.read(), _get_limits(args))
        .groupBy("reason")
        .count()
    )


def _verify(warehouse: Warehouse, args: Arguments) -> None:
    """Run quality checks on the clean tables, and exit with status 1 if any fail."""
    failures_df = clean.verify_tables(warehouse, args.years, _get_limits(args)).filter(
        is_failure()
    )
    if not failures_df.isEmpty():
        failures_df.show(args.rows, truncate=False)
        raise SystemExit(1)


def _repair(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Rebuild corrupt or missing clean tables from the raw tables."""
    return repair.repair_tables(
        warehouse, warehouse.raw_trips.read(), warehouse.raw_factors.read(), args.years
    )


def _enrich(warehouse: Warehouse, args: Arguments) -> None:
    """Rebuild the enriched table, building the clean tables first if they do not exist."""
    if warehouse.clean_trips.exists():
        enrich.build_enriched(warehouse)
    else:
        enrich.build_from_raw(
            warehouse, warehouse.raw_trips.read(), warehouse.raw_factors.read()
        )


def _backfill(warehouse: Warehouse, args: Arguments) -> None:
    """Rebuild the enriched table for the selected source years only."""
    enrich.build_enriched(warehouse, args.years)


def _restate(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Merge revised factors and recompute the stored CO2."""
    return enrich.restate(
        warehouse,
        InputTables(warehouse.spark, args.tables).revisions(),
        args.as_of,
        args.years,
    )


def _report(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Write and print the findings for a range of years."""
    return _select_labels(report.write_report(warehouse, args.years))


def _report_year(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Write and print the single-year findings."""
    return _select_labels(report.write_single_year_report(warehouse, args.year))


def _export(warehouse: Warehouse, args: Arguments) -> None:
    """Export the enriched table as CSV, and print the output path."""
    output_path = args.to or f"{warehouse.root}/enriched_csv"
    enrich.export_csv(warehouse.enriched_trips.read(), output_path)
    print(output_path)


def _stream(warehouse: Warehouse, args: Arguments) -> None:
    """Run a streaming job on the files in the inbox folder."""
    stream_df = jobs.read_input_stream(warehouse.spark, args.job, args.inbox)
    lookup_tables = InputTables(warehouse.spark, args.tables)
    await_all_queries(
        jobs.start_job(
            args.job,
            stream_df,
            warehouse,
            lookup_tables,
            args.years,
            _get_limits(args),
            args.every,
        )
    )


def _query(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Run a named query, and save the result as query_<name>."""
    scope = Scope(
        args.years, _get_limits(args), warehouse.root if args.stored else None
    )
    result_df = get_all_queries()[args.query](warehouse.spark, args.tables, scope)
    return warehouse.publish(f"query_{args.query}", result_df)


def _show(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Print a stored table."""
    return warehouse.table(args.table).read()


def _compact(warehouse: Warehouse, args: Arguments) -> None:
    """Compact the small files left by repeated appends, for a whole table or selected source years."""
    table = warehouse.table(args.table)
    partitions = args.source_years.as_partitions() if args.source_years else WHOLE_TABLE
    table.replace(
        table.read(partitions).hint("rebalance", *table.partition_by),
        partitions,
        clustered=True,
    )


def _get_limits(args: Arguments) -> Limits:
    return Limits(args.max_miles, args.max_seconds)


def _select_labels(findings_df: DataFrame) -> DataFrame:
    return findings_df.orderBy("vehicle_type", "question", "extreme").select("label")


_ARGUMENT_SPECS = {
    "warehouse": {"help": "folder or URI of the stored tables"},
    "source": {
        "help": "folder of monthly files or, without a factor file, of input tables"
    },
    "factor_file": {"help": "CSV file of emission factors"},
    "tables": {"help": "folder of input tables"},
    "inbox": {
        "help": "folder with the subfolders yellow, green and text, in which Parquet files arrive"
    },
    "job": {"choices": jobs.JOB_NAMES},
    "query": {
        "choices": get_all_queries(),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "table": {"help": "name of a stored table"},
    "year": {"type": int},
    "month": {"type": int},
    "as_of": {
        "type": date.fromisoformat,
        "help": "day on which the revisions must be in force",
    },
    "--factor-file": {"help": "CSV file of emission factors"},
    "--years": {
        "type": Years.parse,
        "default": REPORT_YEARS,
        "help": "a year or a range (default: %(default)s)",
    },
    "--source-years": {
        "type": Years.parse,
        "help": "a year or a range (default: the whole table)",
    },
    "--max-miles": {
        "type": float,
        "default": DEFAULT_LIMITS.max_miles,
        "help": "default: %(default)s",
    },
    "--max-seconds": {
        "type": int,
        "default": DEFAULT_LIMITS.max_seconds,
        "help": "default: %(default)s",
    },
    "--stage": {
        "choices": stages.STAGES,
        "help": "run only this stage, even if it has finished",
    },
    "--every": {
        "help": "keep running at an interval such as '5 minutes' instead of stopping when done"
    },
    "--to": {"help": "folder of the export (default: enriched_csv in the warehouse)"},
    "--stored": {
        "action": "store_true",
        "help": "take trips and factors from the warehouse instead of the tables",
    },
    "--rows": {
        "type": int,
        "default": 50,
        "help": "how many rows to print (default: %(default)s)",
    },
}
_LIMIT_OPTIONS = ["--max-miles", "--max-seconds"]
_COMMANDS = {
    "run": (
        _run_pipeline,
        ["source", "--factor-file", "--years", *_LIMIT_OPTIONS, "--stage"],
    ),
    "refresh": (_refresh, ["source", "factor_file", "--years", *_LIMIT_OPTIONS]),
    "load": (_load, ["source", "factor_file", "--years"]),
    "load-factors": (_load_factors, ["factor_file"]),
    "load-deliveries": (_load_pending_months, ["tables"]),
    "reissue": (_reissue, ["tables"]),
    "gate-uploads": (_validate_uploads, ["tables"]),
    "clean": (_clean, ["--years", *_LIMIT_OPTIONS]),
    "append": (_append, ["year", "month", *_LIMIT_OPTIONS]),
    "quarantine": (_quarantine, _LIMIT_OPTIONS),
    "verify": (_verify, ["--years", *_LIMIT_OPTIONS]),
    "repair": (_repair, ["--years"]),
    "enrich": (_enrich, []),
    "backfill": (_backfill, ["--years"]),
    "restate": (_restate, ["tables", "as_of", "--years"]),
    "report": (_report, ["--years"]),
    "report-year": (_report_year, ["year"]),
    "export": (_export, ["--to"]),
    "stream": (
        _stream,
        ["job", "inbox", "tables", "--years", *_LIMIT_OPTIONS, "--every"],
    ),
    "query": (_query, ["query", "tables", "--years", *_LIMIT_OPTIONS, "--stored"]),
    "show": (_show, ["table"]),
    "compact": (_compact, ["table", "--source-years"]),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per ``_COMMANDS`` entry, using handler docstrings as help text."""
    parser = argparse.ArgumentParser(prog="tripcarbon", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for arg_name in ["warehouse", *arg_names, "--rows"]:
            subparser.add_argument(arg_name, **_ARGUMENT_SPECS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print any resulting rows, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripcarbon").setLevel(logging.INFO)
    try:
        result_df = args.action(Warehouse(build_session(), args.warehouse), args)
    except FileNotFoundError as exc:
        print(f"tripcarbon: {exc}", file=sys.stderr)
        return 2
    if result_df is not None:
        result_df.show(args.rows, truncate=False)
    return 0
