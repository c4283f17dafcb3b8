"""Incrementally maintained tables derived from the event feed: the state matrix and daily step statistics."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steplens.analysis.sketches import daily_latency_sketches
from steplens.analysis.trends import daily_summary, dated_durations
from steplens.chain import Chain
from steplens.operators.joins import join_null_safe, prefilter_by_join_keys
from steplens.operators.matrix import position_column, state_matrix
from steplens.sources.store import Store, Table
from steplens.sources.workspace import materialize

MATRIX = "state_matrix"
MAX_DATES = 10_000
_DAILY_MATRIX = "daily_stats_matrix"

DAILY_STATS = Table(
    "daily_step_stats",
    "start_date date, step_code string, runs bigint, min bigint, max bigint, mean double,"
    " percentile10 double, percentile50 double, percentile90 double",
    date_column="start_date",
)
# Run count per duration. Retractions are written as negative counts.
DAILY_DURATIONS = Table(
    "daily_durations",
    "start_date date, step_code string, duration_ms bigint, runs bigint",
    key=("start_date", "step_code", "duration_ms"),
    date_column="start_date",
    merge=("sum(runs) AS runs",),
)
LATENCY_SUMMARIES = Table(
    "latency_summaries", "step_code string, start_date date, buckets map<int, bigint>"
)


class MatrixChange(NamedTuple):
    """Before and after images of the matrix rows changed by a merge. New runs have no row in ``before``."""

    before: DataFrame
    after: DataFrame

    def signed(self) -> DataFrame:
        """Union both images, with ``runs`` set to 1 for added rows and -1 for retracted rows."""
        return self.after.withColumn("runs", F.lit(1)).unionByName(
            self.before.withColumn("runs", F.lit(-1))
        )


def _matrix_table(chain: Chain, table_name: str) -> Table:
    """Define the matrix table. Each timestamp is stored with its event's ``seq`` to order events across batches."""
    columns_ddl = ", ".join(
        f"{time_col} bigint, {position_column(time_col)} bigint"
        for time_col in chain.time_columns
    )
    return Table(table_name, f"run_id string, {columns_ddl}", key=("run_id",))


def read_matrix(store: Store, chain: Chain, table_name: str = MATRIX) -> DataFrame:
    """Read the stored state matrix without its internal sequence columns."""
    return store.read(_matrix_table(chain, table_name)).select(
        "run_id", *chain.time_columns
    )


def merge_matrix(
    store: Store, events_df: DataFrame, chain: Chain, table_name: str = MATRIX
) -> MatrixChange:
    """Merge a batch of events into the matrix, writing only the runs that are new or changed.

    A timestamp is replaced only by one with a lower ``seq``, so batches can be split, reordered or replayed safely.
    A job that consumes the returned changes needs its own ``table_name``, or it would miss other jobs' merges.
    """
    table = _matrix_table(chain, table_name)
    store.pin("chain", repr(chain))
    target_df = store.read(table)
    existing_df = prefilter_by_join_keys(target_df, events_df, ["run_id"])
    if existing_df is not target_df:
        # The small filtered result is used twice, so materialize it to avoid a second table scan.
        existing_df = materialize(existing_df)
    batch_df = state_matrix(events_df, chain.time_columns, with_positions=True)
    existing_struct_df = existing_df.select(
        "run_id", F.struct(*existing_df.columns[1:]).alias("stored")
    )

    merge_exprs = []
    upsert_conditions = ["stored IS NULL"]
    for time_col in chain.time_columns:
        seq_col = position_column(time_col)
        is_earlier = f"({seq_col} < stored.{seq_col} OR ({seq_col} IS NOT NULL AND stored.{seq_col} IS NULL))"
        merge_exprs += [
            f"if({is_earlier}, {time_col}, stored.{time_col}) AS {time_col}",
            f"least({seq_col}, stored.{seq_col}) AS {seq_col}",
        ]
        upsert_conditions.append(is_earlier)
    changed_df = join_null_safe(
        batch_df, existing_struct_df, ["run_id"], "left"
    ).filter(" OR ".join(upsert_conditions))
    after_df = store.upsert(
        table, changed_df.selectExpr("run_id", *merge_exprs)
    ).select("run_id", *chain.time_columns)
    before_df = join_null_safe(
        existing_df, after_df.select("run_id"), ["run_id"], "left_semi"
    ).select(*after_df.columns)
    return MatrixChange(before_df, after_df)


def refresh_daily_stats(store: Store, events_df: DataFrame, chain: Chain) -> list[str]:
    """Merge new or late events, recompute statistics for the affected dates and return those dates.

    A late event can move a duration to another date, so both the old and new dates are affected. Only those date
    partitions are read. Dates are handled as strings, because a bad timestamp can have a year outside Python's date
    range. A batch that affects more than :data:`MAX_DATES` dates is an error, as each becomes a partition directory.
    """
    deltas_df = dated_durations(
        merge_matrix(store, events_df, chain, _DAILY_MATRIX).signed(), chain
    )
    net_deltas_df = deltas_df.groupBy(*DAILY_DURATIONS.key).agg(
        F.expr("sum(runs) AS runs")
    )
    net_deltas_df = materialize(
        net_deltas_df.filter("runs != 0 AND start_date IS NOT NULL")
    )
    dates = sorted(
        day
        for (day,) in net_deltas_df.selectExpr("string(start_date)")
        .distinct()
        .take(MAX_DATES + 1)
    )
    if len(dates) > MAX_DATES:
        raise ValueError(
            f"The events touch more than {MAX_DATES} dates; check the unit of their times"
        )
    if dates:
        store.upsert(DAILY_DURATIONS, net_deltas_df)
        partition_filter = F.col("start_date").isin(
            [F.lit(day).cast("date") for day in dates]
        )
        durations_df = (
            store.read(DAILY_DURATIONS).filter(partition_filter).filter("runs > 0")
        )
        store.replace_dates(
            DAILY_STATS, daily_summary(durations_df, weight="runs"), dates
        )
    return dates


def write_latency_summaries(
    store: Store, matrix_df: DataFrame, chain: Chain
) -> DataFrame:
    """Write one compact, mergeable latency sketch per step and date."""
    return store.replace(LATENCY_SUMMARIES, daily_latency_sketches(matrix_df, chain))
