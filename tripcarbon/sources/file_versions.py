"""Sizes and modification times of input files, used for change detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, unix_millis

from tripcarbon.domain import Years
from tripcarbon.functions.clock import is_source_year_in
from tripcarbon.functions.labels import MONTHLY_PATH_PATTERN


def file_versions(spark: SparkSession, path: str) -> DataFrame:
    """Return one row of metadata for each file at or under ``path``, without opening any files."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.select(
        "path",
        col("length").alias("bytes"),
        unix_millis("modificationTime").alias("modified"),
    )


def list_monthly_file_versions(
    spark: SparkSession, folder: str, years: Years
) -> DataFrame:
    """Return metadata for the monthly files of ``years``, with fleet, year and month parsed from the file names."""
    fleet, year, month = (
        regexp_extract("path", MONTHLY_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    path_columns = {
        "fleet": fleet,
        "source_year": year.try_cast("int"),
        "source_month": month.try_cast("int"),
    }
    return (
        file_versions(spark, folder)
        .withColumns(path_columns)
        .filter(is_source_year_in(years))
    )
