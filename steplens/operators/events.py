"""Convert documents and feeds to flat events: ``run_id, state, ts_ms`` and their ordering columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEED_ORDER = ("seq",)


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Explode ``stats`` into one row per element, with its 0-based position, the document id and its own id."""
    exploded_df = documents.selectExpr(
        "source_file", "id AS doc_id", "posexplode(stats) AS (pos, event)"
    )
    return exploded_df.selectExpr(
        "source_file",
        "CAST(pos AS BIGINT) AS pos",
        "doc_id",
        "event.id AS run_id",
        "event.state AS state",
        "event.utctimestamp AS ts_ms",
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def split_by_time(df: DataFrame, timestamp_col: str, n_splits: int) -> list[DataFrame]:
    """Split rows by a non-null ``timestamp_col`` into ``n_splits`` ranges of similar row count. Ties stay together."""
    quantiles = [i / n_splits for i in range(1, n_splits)]
    (boundaries,) = df.select(
        F.percentile_approx(F.unix_micros(timestamp_col), quantiles, 100)
    ).first()
    splits = []
    for boundary in boundaries or []:
        in_split = F.col(timestamp_col) <= F.timestamp_micros(F.lit(boundary))
        splits.append(df.filter(in_split))
        df = df.filter(~in_split)
    return splits + [df] * (n_splits - len(splits))


def filter_complete_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null run id, state and timestamp. Duplicates are not removed."""
    return events.filter(
        "run_id IS NOT NULL AND state IS NOT NULL AND ts_ms IS NOT NULL"
    )


def filter_by_states(events: DataFrame, states: Sequence[str]) -> DataFrame:
    return events.filter(F.col("state").isin(list(states)))


def state_number(states: Sequence[str]) -> Column:
    """Return the 1-based position of the event's state in ``states``, or 0 if it is not listed."""
    return F.array_position(F.lit(list(states)), F.col("state")).cast("int")
