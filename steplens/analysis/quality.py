"""Data quality checks for the event feed: duplicates, missing values, late events, clock skew and spelling variants."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from steplens.functions.clock import HOUR_MS, MINUTE_MS, arrived_late, utc_date
from steplens.operators.events import filter_complete_events
from steplens.operators.running import preceding_max
from steplens.operators.sequences import scan_runs


def feed_quality(events: DataFrame, late_ms: int = HOUR_MS) -> DataFrame:
    """Count distinct events, duplicates, null values, late events and out-of-order events per received date."""
    dated_events = events.withColumn(
        "received_date", utc_date(F.unix_millis("received_at"))
    )
    delivery_counts = dated_events.groupBy("received_date").agg(
        F.expr("count(*) AS deliveries")
    )
    flagged_events = dated_events.select(
        "seq",
        "run_id",
        "ts_ms",
        "received_date",
        F.isnull("state").alias("stateless"),
        arrived_late(late_ms).alias("late"),
    )
    checks = {
        "null_run_ids": "run_id IS NULL",
        "null_states": "stateless",
        "null_times": "ts_ms IS NULL",
        "late_events": "late",
        "out_of_order": "run_id IS NOT NULL AND ts_ms < latest_ms",
    }
    return (
        scan_runs(flagged_events, {"latest_ms": preceding_max("ts_ms")})
        .groupBy("received_date")
        .agg(
            F.expr("count(*) AS events"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in checks.items()
            ),
        )
        .join(delivery_counts, "received_date")
        .selectExpr("received_date", "events", "deliveries - events AS copies", *checks)
    )


def detect_clock_skew(events: DataFrame, tolerance_ms: int = MINUTE_MS) -> DataFrame:
    """Find runs with an event time more than ``tolerance_ms`` after its arrival time. Their durations are unreliable.

    This only detects clocks that run ahead. A clock that runs behind is indistinguishable from late delivery.
    """
    return (
        filter_complete_events(events)
        .withColumn("ahead_ms", F.col("ts_ms") - F.unix_millis("received_at"))
        .filter(F.col("ahead_ms") > tolerance_ms)
        .groupBy("run_id")
        .agg(
            F.expr("count(DISTINCT seq) AS events"),
            F.expr("min_by(state, seq) AS first_state"),
            F.expr("max(ahead_ms) AS ahead_ms"),
        )
    )


def find_spelling_variants(events: DataFrame) -> DataFrame:
    """Find run ids and states that differ from a more frequent value only in case, surrounding spaces or Unicode form.

    All other analyses compare strings exactly, so each variant splits a run or excludes an event from its step.
    """
    counts = (
        events.selectExpr(
            "stack(2, 'run_id', run_id, 'state', state) AS (column_name, spelling)"
        )
        .filter("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(F.expr("count(*) AS deliveries"))
    )
    variant_window = Window.partitionBy("column_name", "folded").orderBy(
        F.desc("deliveries"), "spelling"
    )
    return (
        counts.withColumn("folded", _normalise_text(F.trim("spelling")))
        .withColumn("usual_spelling", F.first("spelling").over(variant_window))
        .filter("spelling != usual_spelling")
        .drop("folded")
    )


def _normalise_text(text: Column) -> Column:
    """Case-fold text and normalise it to Unicode NFC. Only the few non-ASCII values are sent to the Python UDF.

    Spark's collations are too permissive: they also ignore differences in script, digit system and control characters.
    """

    def normalise_batch(texts: pa.Array) -> pa.Array:
        decomposed = (
            text and unicodedata.normalize("NFD", text)
            for text in texts.to_numpy(zero_copy_only=False)
        )
        return pa.array(
            [
                text and unicodedata.normalize("NFC", text.casefold())
                for text in decomposed
            ],
            pa.string(),
        )

    non_ascii_text = F.when(
        F.length(text) < F.octet_length(text), F.make_valid_utf8(text)
    )
    return F.coalesce(
        F.arrow_udf(normalise_batch, "string")(non_ascii_text), F.lower(text)
    )
