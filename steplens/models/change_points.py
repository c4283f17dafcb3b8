"""Detect change points: the hours at which a step's typical duration shifted persistently, e.g. after a release.

Spark aggregates the runs to one exact median per step and hour, under 9,000 points per step per year. Each time series
is then processed in its own task:

1. Remove hour-of-day seasonality, separately for weekdays and weekends.
2. Aggregate each day to its median level.
3. Flag a day as a candidate if the median of the week starting on it differs from that of the previous week by more
   than the day-to-day noise, and a rank test on the hours of the two weeks confirms it. Outlier days (incidents) are
   excluded from the test, and the medians are robust to them.
4. Refine the best candidate in each neighbourhood to the hour that best separates the two levels.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from steplens.analysis.trends import hourly_medians
from steplens.chain import Chain
from steplens.functions.clock import DAY_MS, HOUR_MS

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COLUMNS = {
    "step_code": "string",
    "change_ms": "bigint",
    "before_ms": "double",
    "after_ms": "double",
    "ratio": "double",
    "score": "double",
}
_WINDOW_DAYS = 7
_MIN_DAYS = 5

# Multiples of the day-to-day noise: the minimum shift to test, and the deviation that marks a day as an incident.
_SHIFT_NOISE_FACTOR = 1.5
_INCIDENT_NOISE_FACTOR = 3.0


def detect_change_points(
    matrix: DataFrame, chain: Chain, min_ratio: float = 1.2, min_score: float = 4.0
) -> DataFrame:
    """Return one row per change point: its hour, the typical duration before and after, their ratio and a score.

    The level must change by a factor of at least ``min_ratio``, up or down, and the rank test's z-score must be at
    least ``min_score``.
    """

    def detect_for_step(hours: pd.DataFrame) -> pd.DataFrame:
        shifts = _detect_level_shifts(
            _remove_daily_seasonality(hours), np.log(min_ratio), min_score
        )
        return pd.DataFrame(
            [(hours["step_code"].iloc[0], *shift) for shift in shifts],
            columns=list(_COLUMNS),
        )

    schema = ", ".join(f"{name} {data_type}" for name, data_type in _COLUMNS.items())
    return (
        hourly_medians(matrix, chain)
        .groupBy("step_code")
        .applyInPandas(detect_for_step, schema)
    )


def _weighted_median(hours: pd.DataFrame) -> float:
    """Return the median level, weighting each hour by its run count."""
    sorted_hours = hours.sort_values("level")
    weights = sorted_hours["runs"].to_numpy()
    return float(
        np.interp(
            weights.sum() / 2,
            weights.cumsum() - weights / 2,
            sorted_hours["level"].to_numpy(),
        )
    )


def _weighted_median_by(hours: pd.DataFrame, key: str) -> pd.Series:
    return hours.groupby(key)[["level", "runs"]].apply(_weighted_median)


def _remove_daily_seasonality(hours: pd.DataFrame) -> pd.DataFrame:
    day = hours["hour_ms"] // DAY_MS
    # Epoch day 0 (1970-01-01) was a Thursday.
    is_weekend = (day + 3) % 7 >= 5
    slot = is_weekend * 24 + hours["hour_ms"] // HOUR_MS % 24 // 3
    hours = hours.assign(
        day=day, slot=slot, level=np.log(hours["median_ms"])
    ).sort_values("hour_ms")
    # Detrend with a centred weekly median so that a level shift is not mistaken for seasonality.
    trend = (
        _weighted_median_by(hours, "day")
        .rolling(_WINDOW_DAYS, center=True, min_periods=1)
        .median()
    )
    seasonality = _weighted_median_by(
        hours.assign(level=hours["level"] - hours["day"].map(trend)), "slot"
    )
    return hours.assign(level=hours["level"] - hours["slot"].map(seasonality))


def _sum_absolute_deviations(levels: pd.Series) -> float:
    return float((levels - levels.median()).abs().sum())


def _exclude_outlier_days(
    hours: pd.DataFrame, week_levels: pd.Series, tolerance: float
) -> pd.DataFrame:
    """Return the hours of days close to the weekly median. At least half of the days are always retained."""
    deviation = (week_levels - week_levels.median()).abs()
    return hours[
        hours["day"].isin(
            week_levels.index[deviation <= max(tolerance, deviation.median())]
        )
    ]


def _rank_z_score(left: pd.DataFrame, right: pd.DataFrame) -> float:
    """Return the absolute z-score of the difference in mean rank between two sets of hours, weighted by run count."""
    pooled = pd.concat([left, right])
    ranks = pooled["level"].rank().to_numpy()
    weights = pooled["runs"].to_numpy()
    split = len(left)
    variance_per_run = np.mean(
        weights * (ranks - np.average(ranks, weights=weights)) ** 2
    )
    rank_diff = np.average(ranks[split:], weights=weights[split:]) - np.average(
        ranks[:split], weights=weights[:split]
    )
    return float(
        abs(rank_diff)
        / np.sqrt(
            variance_per_run * (1 / weights[:split].sum() + 1 / weights[split:].sum())
        )
    )


def _detect_level_shifts(
    hours: pd.DataFrame, min_shift: float, min_score: float
) -> list[tuple]:
    daily = _weighted_median_by(hours, "day")
    days = daily.index.to_numpy()
    if len(days) < 2 * _MIN_DAYS:
        return []
    # For Gaussian noise, the median absolute day-to-day change is 0.954 standard deviations.
    noise = np.median(np.abs(np.diff(daily))) / 0.954

    candidates = []
    for split in range(_MIN_DAYS, len(days) - _MIN_DAYS + 1):
        left, right = (
            daily.iloc[max(0, split - _WINDOW_DAYS) : split],
            daily.iloc[split : split + _WINDOW_DAYS],
        )
        before, after = left.median(), right.median()
        if abs(after - before) < max(min_shift, _SHIFT_NOISE_FACTOR * noise):
            continue
        score = _rank_z_score(
            *(
                _exclude_outlier_days(hours, week, _INCIDENT_NOISE_FACTOR * noise)
                for week in (left, right)
            )
        )
        if score >= min_score:
            gain = (
                _sum_absolute_deviations(pd.concat([left, right]))
                - _sum_absolute_deviations(left)
                - _sum_absolute_deviations(right)
            )
            candidates.append((gain, split, before, after, score))

    splits, shifts = [], []
    for _, split, before, after, score in sorted(candidates, reverse=True):
        # Suppress duplicate detections: a shift also appears in the windows of neighbouring days.
        if not any(
            abs(split - other) < _WINDOW_DAYS and increased == (after > before)
            for other, increased in splits
        ):
            splits.append((split, after > before))
            nearby = hours[hours["day"].between(days[split - 2], days[split + 1])]
            shifts.append(
                (
                    _find_change_hour(nearby, before, after),
                    *np.exp([before, after, after - before]),
                    score,
                )
            )
    return sorted(shifts)


def _find_change_hour(hours: pd.DataFrame, before: float, after: float) -> int:
    """Return the hour at which switching from the old level to the new one minimizes the weighted absolute error."""
    error_diff = hours["runs"] * (
        (hours["level"] - before).abs() - (hours["level"] - after).abs()
    )
    return int(hours["hour_ms"].iloc[np.argmin(error_diff.cumsum() - error_diff)])
