"""Queries that fit models to the event feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from steplens.models import outcomes, profiles
from steplens.models.arrivals import forecast_weekly_arrivals
from steplens.models.change_points import detect_change_points
from steplens.models.process_model import process_model
from steplens.plans.inputs import DEFAULT_CUTOFF, load_identified_runs
from steplens.sources.dataset import read_events


def predict_remaining_time(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the remaining time for each run after the cutoff, as of the end of its pre-processing."""
    return outcomes.remaining_time(*load_identified_runs(spark, data_dir), cutoff)


def predict_unfinished_runs(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the non-completion risk for each run after the cutoff, as of the end of its pre-processing."""
    return outcomes.unfinished_risk(*load_identified_runs(spark, data_dir), cutoff)


def forecast_hourly_arrivals(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast one week of hourly arrivals per step from the three weeks before the cutoff."""
    return forecast_weekly_arrivals(*load_identified_runs(spark, data_dir), cutoff)


def cluster_run_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group complete runs into four clusters by how their time is distributed across steps."""
    return profiles.cluster_profiles(*load_identified_runs(spark, data_dir))


def score_unusual_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each complete run from its step durations."""
    return profiles.compute_anomaly_scores(*load_identified_runs(spark, data_dir))


def step_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the hours that mark a sustained shift in a step's typical duration."""
    return detect_change_points(*load_identified_runs(spark, data_dir))


def discover_process_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a process model from the feed, including the main path, optional steps, branches and retry loops."""
    return process_model(read_events(spark, data_dir))
