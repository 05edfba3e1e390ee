"""Exponential smoothing forecasts for many sparse daily series, tuned by backtesting."""

import math
from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, transform, when

# Ordered simplest first: a later candidate is chosen only if its error is clearly lower.
_HALF_LIVES_IN_DAYS = (28, 56, math.inf, 14, 7, 3)
_WEEKDAY_STRENGTHS = (0, 0.5, 1)
_IMPROVEMENT_RATIO = 0.97
# History starts on the first day with this fraction of typical volume, which skips outlier dates.
_MIN_ACTIVE_FRACTION = 0.05


def forecast_daily(demand: DataFrame, key: str, horizon: int) -> DataFrame:
    """Return a ``forecasts`` array of daily ``units`` per ``key`` for ``0 <= day < horizon``.

    ``demand`` has one row per key and day with non-zero units; only days before 0 are read. Each
    key's level is an exponentially weighted mean, and weekly seasonality is shared by all keys. The
    half-life and seasonality strength are chosen by backtesting on the last ``horizon`` days.
    Zero-demand days are never materialized, and keys with no history are omitted.
    """
    history = demand.where("day < 0")
    # Safe to collect: one row per calendar day.
    totals = dict(history.groupBy("day").sum("units").collect())
    typical = sum(total**2 for total in totals.values()) / max(sum(totals.values()), 1)
    start = min(
        (day for day in totals if totals[day] >= _MIN_ACTIVE_FRACTION * typical),
        default=-1,
    )

    half_life = _HALF_LIVES_IN_DAYS[0]
    strength = _WEEKDAY_STRENGTHS[0]
    if start < -horizon:
        half_life, strength = _tune_by_backtest(history, key, totals, start, horizon)
    factors = _weekday_factors(totals, start, range(horizon), strength)
    levels = history.groupBy(key).agg(
        _weighted_daily_mean(start, 0, half_life).alias("level")
    )
    forecasts = transform(lit(factors), lambda factor: factor * col("level"))
    return levels.select(key, forecasts.alias("forecasts"))


def _weighted_daily_mean(start: int, end: int, half_life: float) -> Column:
    """Aggregate the exponentially weighted mean of daily units for ``start <= day < end``."""
    decay = 0.5 ** (1 / half_life)
    total_weight = (
        (1 - decay ** (end - start)) / (1 - decay) if decay < 1 else end - start
    )
    weighted = col("units") * F.pow(lit(decay), end - 1 - col("day"))
    return F.sum(when(col("day") < end, weighted).otherwise(0)) / total_weight


def _weekday_factors(
    totals: dict[int, int], start: int, days: range, strength: float
) -> list[float]:
    """Return the seasonal factor for each of ``days``, estimated from the preceding full weeks."""
    weeks = (days.start - start) // 7
    history = [totals.get(day, 0) for day in range(days.start - 7 * weeks, days.start)]
    by_weekday = np.reshape(history, (weeks, 7)).sum(0) + 1
    return (
        1 + strength * (np.resize(by_weekday, len(days)) / by_weekday.mean() - 1)
    ).tolist()


def _tune_by_backtest(
    history: DataFrame, key: str, totals: dict[int, int], start: int, horizon: int
) -> Sequence[float]:
    """Return the best half-life and strength, evaluating all candidates in one aggregation."""
    holdout_days = range(-horizon, 0)
    factors = [
        _weekday_factors(totals, start, holdout_days, s) for s in _WEEKDAY_STRENGTHS
    ]
    actual = when(col("day") >= -horizon, col("units").cast("double")).otherwise(0)
    day_idx = greatest(col("day") + horizon, lit(0))
    per_key = history.groupBy(key).agg(
        array(
            *(_weighted_daily_mean(start, -horizon, h) for h in _HALF_LIVES_IN_DAYS)
        ).alias("levels"),
        array(*(F.sum(actual * lit(f)[day_idx]) for f in factors)).alias("products"),
        F.sum(actual**2).alias("squares"),
    )

    def squared_error(half_life_idx: int, strength_idx: int) -> Column:
        level = col("levels")[half_life_idx]
        sum_sq = sum(f**2 for f in factors[strength_idx])
        cross_term = 2 * level * col("products")[strength_idx]
        return F.sum(level**2 * sum_sq - cross_term + col("squares"))

    index_pairs = list(
        product(range(len(_HALF_LIVES_IN_DAYS)), range(len(_WEEKDAY_STRENGTHS)))
    )
    errors = per_key.agg(*(squared_error(*pair) for pair in index_pairs)).first()
    candidates = product(_HALF_LIVES_IN_DAYS, _WEEKDAY_STRENGTHS)
    error_threshold = max(min(errors), 0) / _IMPROVEMENT_RATIO
    return next(
        params for params, error in zip(candidates, errors) if error <= error_threshold
    )
