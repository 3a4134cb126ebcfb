"""Discover and read the publisher's monthly Parquet files, handling schema drift across years."""

import itertools
import logging
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nanvl,
    rint,
    substring,
    substring_index,
)
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tripcarbon.domain import FLEETS, Years
from tripcarbon.functions.casts import strict_cast
from tripcarbon.functions.clock import from_epoch_nanos
from tripcarbon.functions.labels import MONTHLY_FILE_NAME
from tripcarbon.sources import schemas
from tripcarbon.sources.filesystem import FileSystem
from tripcarbon.sources.fleets import TIMESTAMP_PAIRS, combine_fleets
from tripcarbon.sources.literals import create_literal_df

log = logging.getLogger(__name__)

_CONCURRENT_PROBES = 16

# Spark error conditions that indicate a bad file. Any other failure, such as a lost cluster, aborts the load.
_FILE_ERRORS = ("FAILED_READ_FILE", "UNABLE_TO_INFER_SCHEMA")
_SCHEMA_ERRORS = ("PARQUET_TYPE", "COLUMN_ALREADY_EXISTS", "CANNOT_MERGE")
_VALUE_ERRORS = ("USER_RAISED_EXCEPTION", "DATATYPE_MISMATCH")
# Spark also reports these as failed reads, but they indicate a storage failure rather than a bad file.
_STORAGE_ERROR_PATTERN = re.compile(
    r"FILE_NOT_EXIST|Input/output error|java\.net\.\w+Exception|hadoop\.(fs|hdfs|ipc|security)\.[\w.]*Exception"
    r"|(FileNotFound|AccessDenied|InterruptedIO)Exception"
)

# Key of a monthly file: (fleet, source year, source month).
Delivery = tuple[str, int, int]


@dataclass(frozen=True)
class MonthlyFile:
    """An expected monthly file. ``schema`` is set only if the file exists and is readable."""

    folder: str
    fleet: str
    year: int
    month: int
    present: bool = False
    schema: StructType | None = None
    timestamp_prefix: str | None = None
    lacks: str | None = None

    @property
    def name(self) -> str:
        return MONTHLY_FILE_NAME.format(
            fleet=self.fleet, year=self.year, month=self.month
        )

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    @property
    def status(self) -> str:
        """The file's status in the load manifest."""
        if not self.present:
            return "missing"
        return "unreadable" if self.schema is None else "loaded"


def is_bad_file_error(error: Exception) -> bool:
    """Return whether a Spark job failed because of a file's contents."""
    if not isinstance(error, (PySparkException, Py4JJavaError)):
        return False
    message = str(error)
    is_file_error = any(
        condition in message
        for condition in _FILE_ERRORS + _SCHEMA_ERRORS + _VALUE_ERRORS
    )
    return is_file_error and not _STORAGE_ERROR_PATTERN.search(message)


def parse_period_from_path() -> dict[str, Column]:
    """Parse ``source_year`` and ``source_month`` from the name of a row's monthly file or folder of part files."""
    period = substring_index("_metadata.file_path", "_tripdata_", -1)
    return {
        "source_year": substring(period, 1, 4).try_cast("int"),
        "source_month": substring(period, 6, 2).try_cast("int"),
    }


def find_files(
    spark: SparkSession,
    folder: str,
    years: Years,
    include: Collection[Delivery] | None = None,
) -> list[MonthlyFile]:
    """List the folder once and read the footers of the expected files found, optionally limited to ``include``.

    A file must have a distance column and a complete timestamp pair, under either fleet's column names. Usable
    files of a fleet-year share one merged schema, and therefore one scan, unless their types conflict.
    """
    fs = FileSystem(spark, folder)
    if not fs.exists(folder):
        raise FileNotFoundError(f"There is no source folder {folder}")
    existing_names = set(fs.names(folder))
    file_keys = (
        key
        for key in itertools.product(FLEETS, years, range(1, 13))
        if include is None or key in include
    )
    expected_files = [MonthlyFile(folder, *file_key) for file_key in file_keys]

    def infer_merged_schema(files: Sequence[MonthlyFile]) -> StructType:
        return _to_timestamp_ntz(
            spark.read.parquet(*(file.path for file in files), mergeSchema=True).schema
        )

    skipped_files = [file for file in expected_files if file.name not in existing_names]
    file_groups = defaultdict(list)
    single_file_groups = [
        [replace(file, present=True)]
        for file in expected_files
        if file.name in existing_names
    ]
    for file in map(
        _resolve_key_columns, _probe_schemas(single_file_groups, infer_merged_schema)
    ):
        (
            skipped_files
            if file.schema is None
            else file_groups[file.fleet, file.year, file.timestamp_prefix]
        ).append(file)
    return skipped_files + _probe_schemas(
        list(file_groups.values()), infer_merged_schema
    )


def _resolve_key_columns(file: MonthlyFile) -> MonthlyFile:
    """Resolve a file's timestamp pair. Skip files missing the pair or the distance, as deduplication needs both."""
    if file.schema is None:
        return file
    columns = set(map(_normalize_column_name, file.schema.names))
    prefixes = [
        pair[0].partition("_")[0]
        for pair in TIMESTAMP_PAIRS
        if columns.issuperset(map(_normalize_column_name, pair))
    ]
    required = {
        "a timestamp pair": prefixes,
        "trip_distance": _normalize_column_name("trip_distance") in columns,
    }
    if missing := " and ".join(name for name, found in required.items() if not found):
        log.warning("Skipping %s, which lacks %s", file.path, missing)
        return replace(file, schema=None, lacks=missing)
    return replace(file, timestamp_prefix=prefixes[0])


def validate_file_contents(
    spark: SparkSession, files: Sequence[MonthlyFile]
) -> list[MonthlyFile]:
    """Fully scan each file to detect corruption and invalid values that its footer does not reveal."""

    def scan_file(file_group: Sequence[MonthlyFile]) -> StructType:
        (file,) = file_group
        schema = _to_timestamp_ntz(
            spark.read.parquet(file.path, mergeSchema=True).schema
        )
        _read_layout(spark, [replace(file, schema=schema)]).write.format("noop").mode(
            "append"
        ).save()
        return schema

    skipped_files = [file for file in files if file.schema is None]
    return skipped_files + _probe_schemas(
        [[file] for file in files if file.schema is not None], scan_file
    )


def read_files(spark: SparkSession, files: Sequence[MonthlyFile]) -> DataFrame:
    """Read all readable files as raw trips, with one scan per fleet and distinct schema."""
    files_by_schema = defaultdict(list)
    for file in files:
        if file.schema is not None:
            columns = frozenset(field.simpleString() for field in file.schema)
            files_by_schema[file.fleet, file.timestamp_prefix, columns].append(file)
    dfs_by_fleet = {
        fleet: [create_literal_df(spark, [], schemas.FLEET_TABLE[fleet].toDDL())]
        for fleet in FLEETS
    }
    for (fleet, *_), file_group in files_by_schema.items():
        dfs_by_fleet[fleet].append(_read_layout(spark, file_group))
    return combine_fleets(
        {fleet: reduce(DataFrame.unionByName, dfs_by_fleet[fleet]) for fleet in FLEETS}
    )


def _probe_schemas(
    file_groups: Sequence[Sequence[MonthlyFile]],
    infer_schema: Callable[[Sequence[MonthlyFile]], StructType],
) -> list[MonthlyFile]:
    """Infer each group's common schema and set it on its files. A failed group is retried file by file."""

    def probe_group(files: Sequence[MonthlyFile]) -> list[MonthlyFile]:
        try:
            schema = infer_schema(files)
        except Exception as error:
            if not is_bad_file_error(error):
                raise
            if len(files) > 1:
                return _probe_schemas([[file] for file in files], infer_schema)
            log.warning("Skipping %s, which cannot be read", files[0].path)
            return [replace(files[0], schema=None, timestamp_prefix=None)]
        return [replace(file, schema=schema) for file in files]

    with ThreadPoolExecutor(_CONCURRENT_PROBES) as pool:
        return [file for files in pool.map(probe_group, file_groups) for file in files]


def _to_timestamp_ntz(schema: StructType) -> StructType:
    """Convert timestamp fields to ``TimestampNTZType``, so that the session time zone cannot shift their values."""
    type_mapping = {TimestampType(): TimestampNTZType()}
    return StructType(
        [StructField(f.name, type_mapping.get(f.dataType, f.dataType)) for f in schema]
    )


def _read_layout(spark: SparkSession, files: Sequence[MonthlyFile]) -> DataFrame:
    """Scan files that share a fleet and schema, and conform them to the declared schema by column name."""
    first_file = files[0]
    # A schema merged from several files can contain the same column under different names.
    fields_by_name = defaultdict(list)
    for field in first_file.schema:
        fields_by_name[_normalize_column_name(field.name)].append(field)
    columns = []
    for target in schemas.MONTHLY_FILE[first_file.fleet]:
        name = re.sub("^[tl]pep", first_file.timestamp_prefix, target.name)
        cast_exprs = [
            _cast_to_declared_type(source, target.dataType)
            for source in fields_by_name.pop(_normalize_column_name(name), [])
        ]
        columns.append(
            coalesce(*cast_exprs, lit(None).cast(target.dataType)).alias(target.name)
        )
    if extra_columns := [
        field.name for fields in fields_by_name.values() for field in fields
    ]:
        log.warning(
            "Ignoring the undeclared columns %s of files like %s",
            extra_columns,
            first_file.name,
        )
    df = spark.read.schema(first_file.schema).parquet(*(file.path for file in files))
    return df.select(
        *columns,
        *(value.alias(name) for name, value in parse_period_from_path().items()),
    )


def _normalize_column_name(name: str) -> str:
    """Normalize a column name's case, aliases and underscores, so that PULocationID matches pu_location_id."""
    return schemas.COLUMN_ALIASES.get(name.lower(), name.lower()).replace("_", "")


def _cast_to_declared_type(source_field: StructField, target_type: DataType) -> Column:
    """Cast a source column to its declared type. A value that cannot be cast fails the read."""
    column = col(source_field.name)
    if source_field.dataType == target_type:
        return column
    if (source_field.dataType, target_type) == (LongType(), TimestampNTZType()):
        # With nanosAsLong enabled, Spark reads nanosecond timestamps as longs.
        return from_epoch_nanos(column)
    if isinstance(source_field.dataType, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        column = nanvl(rint(column), lit(None))
    return strict_cast(column, target_type, source_field.name)
