"""Detect sustained level shifts (changepoints) in each fleet's daily CO2."""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import month, year

from tripcarbon.domain import PICKUP_MONTH_KEY, REPORT_YEARS, Years
from tripcarbon.operators.inventory import get_delivered_months
from tripcarbon.operators.series import daily_totals
from tripcarbon.tasks import runs_in_tasks

_RESULT_DDL = (
    "vehicle_type string, shift_date date, level_before_kgs double, level_after_kgs double,"
    " change_ratio double, days_before int, days_after int, z_score double"
)


def detect_level_shifts(
    trips: DataFrame,
    raw: DataFrame,
    years: Years = REPORT_YEARS,
    min_days: int = 56,
    min_change: float = 0.1,
) -> DataFrame:
    """Return one row per relative shift of at least ``min_change`` between segments of at least ``min_days`` days.

    ``shift_date`` is the first day of the new level. Levels are seasonally adjusted kilograms per day,
    and ``z_score`` is the change in standard errors. Months with no source file in ``raw`` are excluded
    so they are not mistaken for a drop. Spark aggregates the reported trips to one value per fleet and
    day, so the size is bounded by the date range, and each fleet's series is segmented in a single task.
    """
    daily_df = (
        daily_totals(trips, years)
        .withColumns(
            {"trip_year": year("pickup_date"), "month_of_year": month("pickup_date")}
        )
        .join(get_delivered_months(raw), PICKUP_MONTH_KEY, "left_semi")
        .select("vehicle_type", "pickup_date", "total_co2_kgs")
    )

    def detect_fleet_shifts(key: tuple[str], fleet_pdf: pd.DataFrame) -> pd.DataFrame:
        co2 = pd.Series(
            fleet_pdf["total_co2_kgs"].to_numpy(),
            pd.DatetimeIndex(fleet_pdf["pickup_date"]),
        ).sort_index()
        return pd.DataFrame(
            [(*key, *shift) for shift in _fit_level_shifts(co2, min_days, min_change)]
        )

    return daily_df.groupBy("vehicle_type").applyInPandas(
        detect_fleet_shifts, _RESULT_DDL
    )


@runs_in_tasks
def _fit_level_shifts(
    co2: pd.Series, min_days: int, min_change: float
) -> Iterator[tuple]:
    """Alternately fit seasonality and levels until the changepoints repeat, since each biases the other's estimate."""
    level = co2.rolling(365, center=True, min_periods=1).mean()
    history: list[list[int]] = []
    while not history or history[-1] not in history[:-1]:
        adjusted = (co2 / _estimate_seasonality(co2, level)).to_numpy()
        # The square root stabilizes the variance across high- and low-volume periods.
        stabilized = np.sqrt(np.abs(adjusted))
        noise_std = max(float(np.std(np.diff(stabilized))) / math.sqrt(2), 1e-9)
        boundaries = _prune_changepoints(
            adjusted, _find_changepoints(stabilized / noise_std, min_days), min_change
        )
        history.append(boundaries)
        segments = [slice(*bounds) for bounds in itertools.pairwise(boundaries)]
        level = pd.Series(
            np.repeat(
                [adjusted[segment].mean() for segment in segments], np.diff(boundaries)
            ),
            co2.index,
        )
    for before, after in itertools.pairwise(segments):
        old = float(adjusted[before].mean())
        new = float(adjusted[after].mean())
        sizes = before.stop - before.start, after.stop - after.start
        z_score = (stabilized[after].mean() - stabilized[before].mean()) / (
            noise_std * math.sqrt(sum(1 / n for n in sizes))
        )
        yield co2.index[after.start].date(), old, new, (
            new / old if old else None
        ), *sizes, float(z_score)


def _estimate_seasonality(co2: pd.Series, level: pd.Series) -> np.ndarray:
    """Return each day's seasonal factor for its month and weekday. Monthly factors are medians across years."""
    dates = co2.index
    ratio = co2 / level.where(level != 0)
    monthly = ratio.groupby([dates.month, dates.year]).mean().groupby(level=0).median()
    factors = (
        monthly.loc[dates.month].to_numpy()
        * ratio.groupby(dates.weekday).transform("mean").to_numpy()
    )
    factors = np.where(factors > 0, factors, 1.0)
    return factors / factors.mean()


def _find_changepoints(values: np.ndarray, min_days: int) -> list[int]:
    """Return the segment boundaries that minimize squared error plus a per-changepoint penalty. Assumes unit variance."""
    size = len(values)
    penalty = 4 * math.log(size)
    prefix_sums = np.concatenate([[0.0], np.cumsum(values - values.mean())])
    cost = np.full(size + 1, np.inf)
    backpointers = np.zeros(size + 1, dtype=int)
    cost[0] = 0.0
    for end in range(min_days, size + 1):
        starts = np.arange(end - min_days + 1)
        candidate_costs = (
            cost[starts]
            - (prefix_sums[end] - prefix_sums[starts]) ** 2 / (end - starts)
            + penalty
        )
        backpointers[end], cost[end] = candidate_costs.argmin(), candidate_costs.min()
    boundaries = [size]
    while boundaries[0] > 0:
        boundaries.insert(0, int(backpointers[boundaries[0]]))
    return boundaries


def _prune_changepoints(
    values: np.ndarray, boundaries: list[int], min_change: float
) -> list[int]:
    """Drop shifts below ``min_change``, smallest first. With enough trips, even a tiny one is statistically significant."""
    boundaries = list(boundaries)
    while len(boundaries) > 2:
        levels = np.abs(
            [values[start:end].mean() for start, end in itertools.pairwise(boundaries)]
        )
        relative_changes = np.abs(np.diff(levels)) / np.maximum(
            levels[:-1], np.finfo(float).eps
        )
        if relative_changes.min() >= min_change:
            break
        del boundaries[relative_changes.argmin() + 1]
    return boundaries
