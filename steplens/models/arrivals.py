"""Seasonal forecast of hourly run arrivals at each step."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steplens.chain import Chain
from steplens.functions.clock import HOUR_MS, WEEK_MS, epoch_ms, period_start
from steplens.operators.matrix import compute_long_durations


def forecast_weekly_arrivals(
    matrix: DataFrame, chain: Chain, cutoff: datetime, training_weeks: int = 3
) -> DataFrame:
    """Return ``step_code, hour_ms, actual, forecast`` for each step and each of the 168 hours starting at ``cutoff``.

    Load varies by weekday and hour, so the forecast is the mean for the same hour of the week over the
    ``training_weeks`` before the cutoff, counting empty hours as zero. ``actual`` is the observed arrival count.
    """
    cutoff_ms = epoch_ms(cutoff)
    forecast_hour = cutoff_ms + period_start(
        F.pmod(F.col("from_ms") - cutoff_ms, F.lit(WEEK_MS)), HOUR_MS
    )
    arrivals = (
        compute_long_durations(matrix, chain, keep_missing=True)
        .filter(
            F.col("from_ms").between(
                cutoff_ms - training_weeks * WEEK_MS, cutoff_ms + WEEK_MS - 1
            )
        )
        .select(
            "step_code",
            forecast_hour.alias("hour_ms"),
            (F.col("from_ms") < cutoff_ms).alias("past"),
        )
    )
    time_spine = matrix.sparkSession.range(
        cutoff_ms, cutoff_ms + WEEK_MS, HOUR_MS, numPartitions=1
    ).select(
        F.explode(F.lit([step.code for step in chain])).alias("step_code"),
        F.col("id").alias("hour_ms"),
    )
    return (
        arrivals.unionByName(time_spine, allowMissingColumns=True)
        .groupBy("step_code", "hour_ms")
        .agg(
            F.expr("count_if(NOT past) AS actual"),
            F.expr(f"count_if(past) / {training_weeks} AS forecast"),
        )
    )
