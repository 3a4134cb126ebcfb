"""Column expressions shared by multiple operators."""

import json
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    from_json,
    inline,
    lit,
    octet_length,
    struct,
    transform,
    translate,
)


def with_struct_fields(rows: DataFrame, struct_column: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating the struct once per row however often they are referenced."""
    fields = inline(array(struct_column))
    return rows.drop(*rows.select(fields).columns).select("*", fields)


def pack_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``temp_columns``."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items()),
    )


def unpack_columns(rows: DataFrame, **output_columns: Column) -> DataFrame:
    """Reverse ``pack_columns``, adding ``output_columns`` and dropping the temporary columns."""
    row = col("row")
    for name, column in output_columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it inside a loop."""
    return transform(array(value), func)[0]


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array from one JSON string, since ``lit`` would make a JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def text_or_empty(column_name: str = "text") -> Column:
    return coalesce(col(column_name).cast("string"), lit(""))


def stored_size_bytes() -> Column:
    """Return the size of a document's text in UTF-8 bytes, plus one for the trailing separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def assign_cv_fold(id_column: str = "doc_id", num_folds: int = 5) -> Column:
    """Assign a cross-validation fold from the CRC32 of the document ID, so other tools can reproduce it."""
    return crc32(col(id_column).cast("string").cast("binary")) % num_folds
