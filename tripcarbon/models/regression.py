"""Weighted linear regression on pre-aggregated cells of similar trips."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import RFormula
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, lit, try_multiply, when

# The meter's resolution. Without this floor, an outlier such as 1e-300 would dominate a log-scale fit.
MIN_MILES = 0.01

# Just enough regularization to keep the normal equations solvable when terms are collinear.
_RIDGE = 1e-5
_BINS_PER_LOG_UNIT = 20


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def log_bin(log_value: Column | str) -> Column:
    """Return the bin index of a log value. Each bin spans about five percent on the original scale."""
    return floor(try_multiply(log_value, lit(_BINS_PER_LOG_UNIT)))


def fit_formula(cells_df: DataFrame, formula: str) -> PipelineModel | None:
    """Fit an R-style formula to cells weighted by their ``trips`` column. Return None for empty input.

    Fitting reads its input several times, so ``cells_df`` should be materialized.
    """
    if cells_df.isEmpty():
        return None
    features = RFormula(
        formula=formula, handleInvalid="keep", stringIndexerOrderType="alphabetAsc"
    )
    regression = LinearRegression(weightCol="trips", regParam=_RIDGE, solver="normal")
    return Pipeline(stages=[features, regression]).fit(cells_df)


def with_prediction(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the model's ``prediction`` column, which is null if ``model`` is None."""
    return (
        model.transform(df)
        if model
        else df.withColumn("prediction", lit(None).cast("double"))
    )
