"""Reader for the manually maintained emission factors CSV file."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif, trim
from pyspark.sql.types import LongType

from tripcarbon.functions.casts import strict_cast
from tripcarbon.sources import schemas


def read_factor_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the six factor columns by header name, ignoring case and column order, and keep every row.

    Strings are preserved verbatim. An unquoted empty field is null, while a quoted one is an empty
    string. A missing column or a failed numeric cast raises an error.
    """
    raw_df = spark.read.csv(
        path,
        header=True,
        encoding="UTF-8",
        escape='"',
        multiLine=True,
        # With the default nullValue (the empty string), Spark also reads quoted empty strings as null.
        nullValue=uuid.uuid4().hex,
    )
    raw_df = raw_df.toDF(*(name.strip().lower() for name in raw_df.columns))
    missing_columns = [
        name for name in schemas.FACTORS.names if name not in raw_df.columns
    ]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {missing_columns}")
    numeric_columns = [
        field.name for field in schemas.FACTORS if field.dataType == LongType()
    ]
    cast_exprs = {
        name: strict_cast(nullif(trim(name), lit("")), LongType(), name)
        for name in numeric_columns
    }
    return raw_df.withColumns(cast_exprs).select(schemas.FACTORS.names)
