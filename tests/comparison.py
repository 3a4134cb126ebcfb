"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripcarbon.queries import with_shared_relations


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def relation(name: str, data_dir: str | Path) -> pd.DataFrame:
    """Query DuckDB for the raw, clean or reported trips, or any subquery over them."""
    return run_sql(with_shared_relations(f"SELECT * FROM {name}"), data_dir).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a tolerance, as summation order varies."""
    actual, expected = (
        _sort_table(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=field.name,
            )
        else:
            assert left.equals(right), field.name


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that floating-point error cannot misalign rows."""
    exact_columns = {
        f.name: table[f.name] for f in table.schema if not pa.types.is_floating(f.type)
    }
    float_columns = {
        name: pc.round(table[name], 7)
        for name in table.column_names
        if name not in exact_columns
    }
    sort_keys = pa.table({**exact_columns, **float_columns})
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
