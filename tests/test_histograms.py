"""Validate percentiles computed by histogram refinement against NumPy."""

import math

import numpy as np
import pytest
from pytest import approx

from tests.builders import collect_sorted_tuples
from tripcarbon.operators import histograms
from tripcarbon.sources.literals import create_literal_df

PERCENTILES = {"least": 0, "p25": 25, "p50": 50, "p99": 99, "most": 100}


@pytest.mark.parametrize("parts", [16, 10_000])
def test_percentiles_are_exact_for_skewed_and_clustered_values(
    spark, monkeypatch, parts
):
    monkeypatch.setattr(histograms, "_PARTS", parts)
    rng = np.random.default_rng(0)
    groups = {
        "both signs and zero": [*rng.normal(size=200), 0.0, -0.0, 5e-324, -1e300],
        "inside one band": 7 + rng.uniform(0, 1e-9, 1_000),
        "mostly one value": [2.5] * 700 + [*rng.uniform(2.49, 2.51, 300)],
        "neighbouring doubles": [1.0] * 50 + [math.nextafter(1.0, 2)] * 50,
        "one value": [3.0],
    }
    ignored_rows = [("one value", None), ("one value", math.nan), ("no value", None)]
    rows = [
        (name, float(value)) for name, values in groups.items() for value in values
    ] + ignored_rows

    result = histograms.compute_exact_percentiles(
        create_literal_df(spark, rows, "name string, x double"),
        ["name"],
        "x",
        PERCENTILES,
    )

    for row, (name, values) in zip(
        collect_sorted_tuples(result), groups.items(), strict=True
    ):
        assert row[:2] == (name, len(values))
        assert row[2:] == approx(
            np.percentile(values, list(PERCENTILES.values())), rel=1e-14, abs=0
        )
        assert (row[2], row[-1]) == (min(values), max(values))
