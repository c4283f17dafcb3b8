"""Predict, at a milestone in a run, how much longer it will take and whether it will finish at all.

The models are trained on runs that reached the milestone before a cutoff, and later runs are scored. The features are
the log durations of the steps before the milestone, so no future data leaks into a run's prediction.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steplens.chain import REMAINING_SPAN, Chain, Span
from steplens.functions.clock import epoch_ms
from steplens.sources.workspace import checkpoint

# Clamping log predictions to this magnitude keeps exp() positive and finite in double precision.
_MAX_LOG = 700.0


def remaining_time(
    matrix: DataFrame, chain: Chain, cutoff: datetime, span: Span = REMAINING_SPAN
) -> DataFrame:
    """Return ``run_id, actual_ms, predicted_ms`` from a linear regression on the log of the remaining time.

    The result is empty if the training set has no finished runs.
    """
    train_df, test_df = _split_train_test(matrix, chain, cutoff, span)
    train_df = train_df.filter("actual_ms IS NOT NULL").withColumn(
        "label", F.ln("actual_ms")
    )
    if train_df.isEmpty():
        return test_df.selectExpr("run_id", "actual_ms", "0D AS predicted_ms").limit(0)
    model = LinearRegression(solver="normal").fit(train_df)
    return model.transform(test_df).selectExpr(
        "run_id",
        "actual_ms",
        f"exp(greatest(least(prediction, {_MAX_LOG}), -{_MAX_LOG})) AS predicted_ms",
    )


def unfinished_risk(
    matrix: DataFrame, chain: Chain, cutoff: datetime, span: Span = REMAINING_SPAN
) -> DataFrame:
    """Return ``run_id, unfinished, risk`` from a logistic regression; empty unless training data has both classes."""
    train_df, test_df = _split_train_test(matrix, chain, cutoff, span)
    if train_df.select("unfinished").distinct().count() < 2:
        return test_df.selectExpr("run_id", "unfinished", "0D AS risk").limit(0)
    model = LogisticRegression().fit(
        train_df.withColumn("label", F.col("unfinished").cast("double"))
    )
    return model.transform(test_df).select(
        "run_id", "unfinished", vector_to_array("probability")[1].alias("risk")
    )


def _split_train_test(
    matrix: DataFrame, chain: Chain, cutoff: datetime, span: Span
) -> tuple[DataFrame, DataFrame]:
    """Split the runs into those that reached the start of ``span`` before the cutoff (train) and since (test)."""
    feature_steps = chain.steps_before(span.start)
    milestone_col = feature_steps[-1].to_column
    finish_col = chain.steps_before(span.end)[-1].to_column
    features_sql = ", ".join(
        f"log1p(greatest({step.duration}, 0))" for step in feature_steps
    )
    examples = checkpoint(
        matrix.filter(f"{milestone_col} IS NOT NULL").selectExpr(
            "run_id",
            f"array({features_sql}) AS features",
            f"if({finish_col} > {milestone_col}, {finish_col} - {milestone_col}, NULL) AS actual_ms",
            f"{finish_col} IS NULL AS unfinished",
            f"{milestone_col} < {epoch_ms(cutoff)} AS trains",
        )
    ).withColumn("features", array_to_vector("features"))
    return examples.filter("trains"), examples.filter("NOT trains")
