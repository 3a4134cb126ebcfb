"""Jointly fit hour, weekday and month effects on trip CO2."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tripcarbon.operators.enrichment import aggregate_co2, mean_co2

_EFFECT_COLUMNS = ["hour_of_day", "day_of_week", "month_of_year"]


def fit_additive_model(trips: DataFrame) -> DataFrame:
    """Return the observed and fitted mean CO2 for each (hour, weekday, month) cell with reported trips.

    Least squares over trips is equivalent to least squares over these cells, weighted by trip count. Spark
    aggregates the trips into cells, and each fleet's cells (at most 2,016) are fitted in a single task.
    """
    keys = ["vehicle_type", *_EFFECT_COLUMNS]
    cells_df = aggregate_co2(trips, *keys).select(*keys, "trip_count", mean_co2())

    def fit_fleet(fleet_pdf: pd.DataFrame) -> pd.DataFrame:
        design = pd.get_dummies(
            fleet_pdf[_EFFECT_COLUMNS], columns=_EFFECT_COLUMNS
        ).to_numpy(dtype=float)
        sqrt_weights = np.sqrt(fleet_pdf["trip_count"].to_numpy(dtype=float))
        effects = np.linalg.lstsq(
            design * sqrt_weights[:, None],
            fleet_pdf["mean_co2_kgs"].to_numpy() * sqrt_weights,
        )[0]
        return fleet_pdf.assign(fitted_co2_kgs=design @ effects)

    return cells_df.groupBy("vehicle_type").applyInPandas(
        fit_fleet, f"{cells_df.schema.toDDL()}, fitted_co2_kgs double"
    )
