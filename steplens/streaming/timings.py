"""Streaming duration metrics. Late events can correct previously reported durations, so results support retractions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steplens.chain import DEFAULT_CHAIN, PROCESSING_SPAN, Chain, Span
from steplens.jobs.step_tables import merge_matrix, read_matrix
from steplens.operators.events import (
    filter_complete_events,
    filter_by_states,
    union_batches,
)
from steplens.operators.joins import lookup, prefilter_by_join_keys
from steplens.operators.matrix import elapsed_times, compute_long_durations
from steplens.operators.ranking import SLOWEST, TOP_K, get_top_k_rows
from steplens.operators.sequences import span_pairs
from steplens.sources.store import Store, Table
from steplens.sources.workspace import materialize
from steplens.streaming.job import (
    StreamJob,
    get_run_ids_and_range_filters,
    deduplicate_new_events,
)


@dataclass(frozen=True)
class StepStats(StreamJob):
    """Maintain the count, min, max and mean duration per step from each batch's additions and retractions."""

    MATRIX = "step_figures_matrix"
    FIGURES = Table(
        "step_figures",
        "step_code string, runs bigint, min bigint, max bigint, total_ms decimal(38)",
    )

    chain: Chain = DEFAULT_CHAIN

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_by_states(
            filter_complete_events(stream), self.chain.states
        ).select("seq", "run_id", "state", "ts_ms")

    def apply(self, store: Store, batch: DataFrame) -> None:
        change = merge_matrix(store, batch, self.chain, self.MATRIX)
        deltas = union_batches(
            self._durations(change.after, 1), self._durations(change.before, -1)
        )
        net_deltas = deltas.groupBy("step_code", "duration_ms").agg(
            F.expr("sum(runs) AS runs")
        )
        stats = store.replace(
            self.FIGURES, self._adjusted(store.read(self.FIGURES), net_deltas)
        )
        # A full recompute is only needed when a step's current min or max is retracted.
        if not stats.filter("min IS NULL OR max IS NULL").isEmpty():
            all_durations = self._durations(
                read_matrix(store, self.chain, self.MATRIX), 1
            )
            store.replace(self.FIGURES, self._adjusted(stats.limit(0), all_durations))

    def result(self, store: Store) -> DataFrame:
        mean_expr = "CAST(total_ms AS DOUBLE) / runs AS mean"
        return store.read(self.FIGURES).selectExpr(
            "step_code", "runs", "min", "max", mean_expr
        )

    def _durations(self, matrix: DataFrame, sign: int) -> DataFrame:
        return compute_long_durations(matrix, self.chain).selectExpr(
            "step_code", "duration_ms", f"{sign}L AS runs"
        )

    @staticmethod
    def _adjusted(stats: DataFrame, durations: DataFrame) -> DataFrame:
        """Merge durations with signed counts into the statistics. A retracted min or max becomes null."""
        deltas = durations.selectExpr(
            "step_code",
            "runs",
            "if(runs > 0, duration_ms, NULL) AS min",
            "if(runs > 0, duration_ms, NULL) AS max",
            "CAST(duration_ms * runs AS DECIMAL(38)) AS total_ms",
            "if(runs < 0, duration_ms, NULL) AS withdrawn",
        )
        return (
            union_batches(stats, deltas)
            .groupBy("step_code")
            .agg(
                F.expr("sum(runs) AS runs"),
                F.expr("nullif(min(min), min(withdrawn)) AS min"),
                F.expr("nullif(max(max), max(withdrawn)) AS max"),
                F.expr("sum(total_ms) AS total_ms"),
            )
            .filter("runs > 0")
        )


@dataclass(frozen=True)
class SpanTotals(StreamJob):
    """Maintain each run's total processing time across retries.

    Each total is stored with the run's latest start and maximum ``seq``, so a batch only adds its own pairs. A late
    start or end event can invalidate earlier pairs; only the affected runs are recomputed from the stored events.
    """

    MARKS = Table("span_marks", "seq bigint, run_id string, state string, ts_ms bigint")
    TOTALS = Table(
        "span_totals",
        "run_id string, pairs bigint, processing_ms bigint, last_seq bigint, start_seq bigint, start_ms bigint",
        key=("run_id",),
    )

    span: Span = PROCESSING_SPAN

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_complete_events(stream).select("seq", "run_id", "state", "ts_ms")

    def apply(self, store: Store, batch: DataFrame) -> None:
        run_ids, (seq_range_filter,) = get_run_ids_and_range_filters(batch, "seq")
        history = store.read(self.MARKS)
        span_events = filter_by_states(batch, [self.span.start, self.span.end])
        new_events = store.append(
            self.MARKS,
            deduplicate_new_events(span_events, history.filter(seq_range_filter)),
        )

        affected_runs = (
            union_batches(run_ids, new_events)
            .groupBy("run_id")
            .agg(F.expr("min(seq) AS first_new"))
        )
        prev_totals = materialize(
            affected_runs.join(
                prefilter_by_join_keys(store.read(self.TOTALS), run_ids, ["run_id"]),
                "run_id",
            )
        )
        is_late = F.expr("coalesce(first_new < last_seq, false)")
        in_order_runs = prev_totals.filter(~is_late)
        late_runs = prev_totals.filter(is_late).select("run_id")

        last_starts = in_order_runs.selectExpr(
            "start_seq AS seq", "run_id", "start_ms AS ts_ms"
        ).dropna()
        span_events = union_batches(
            new_events, last_starts.withColumn("state", F.lit(self.span.start))
        )
        if not late_runs.isEmpty():
            candidates = prefilter_by_join_keys(history, late_runs, ["run_id"])
            # Materialize because pairing reads its input up to three times and would rescan the full history each time.
            replayed_events = materialize(
                lookup(
                    candidates, late_runs, ["run_id"], spread_by="seq", how="left_semi"
                )
            )
            span_events = union_batches(span_events, replayed_events)
        partial_totals = union_batches(
            run_ids,
            # Reset the sums of recomputed runs. Their stored latest start and maximum seq remain valid.
            prev_totals.withColumns(
                {
                    name: F.when(~is_late, F.col(name))
                    for name in ("pairs", "processing_ms")
                }
            ),
            span_pairs(span_events, self.span).selectExpr(
                "run_id", "1L AS pairs", "span_ms AS processing_ms"
            ),
            new_events.selectExpr(
                "run_id", "seq AS last_seq", "ts_ms AS start_ms", "state"
            ).withColumn(
                "start_seq",
                F.when(F.col("state") == self.span.start, F.col("last_seq")),
            ),
        )
        totals = partial_totals.groupBy("run_id").agg(
            F.expr("zeroifnull(sum(pairs)) AS pairs"),
            F.expr("zeroifnull(sum(processing_ms)) AS processing_ms"),
            F.expr("max(last_seq) AS last_seq"),
            F.expr("max(start_seq) AS start_seq"),
            F.expr("max_by(start_ms, start_seq) AS start_ms"),
        )
        store.upsert(self.TOTALS, totals)

    def result(self, store: Store) -> DataFrame:
        return store.read(self.TOTALS).select("run_id", "pairs", "processing_ms")


@dataclass(frozen=True)
class TopRuns(StreamJob):
    """Maintain the top-k slowest and fastest runs by elapsed time.

    The state store holds each run's first and last event and emits only the runs updated by a batch.
    """

    ELAPSED = Table(
        "elapsed_times", "run_id string, elapsed_ms bigint", key=("run_id",)
    )
    BOARD = Table(
        "top_runs", "direction string, place bigint, run_id string, elapsed_ms bigint"
    )

    k: int = TOP_K

    def prepare(self, stream: DataFrame) -> DataFrame:
        return elapsed_times(stream)

    def apply(self, store: Store, batch: DataFrame) -> None:
        updates = store.upsert(self.ELAPSED, batch)
        top_runs = store.read(self.BOARD)
        may_lose_rank = F.expr(
            f"if(direction = '{SLOWEST}', elapsed_ms < shown_ms, elapsed_ms > shown_ms)"
        )
        prev_top_runs = F.broadcast(
            top_runs.withColumnRenamed("elapsed_ms", "shown_ms")
        )
        updated_top_runs = (
            updates.join(prev_top_runs, "run_id")
            .withColumn("fell_back", may_lose_rank)
            .collect()
        )
        # A run outside this batch can only enter the top k if a ranked run's elapsed time became less extreme.
        if any(run.fell_back for run in updated_top_runs):
            candidates = store.read(self.ELAPSED)
        else:
            unchanged_top_runs = top_runs.filter(
                ~F.col("run_id").isin([run.run_id for run in updated_top_runs])
            )
            candidates = updates.unionByName(
                unchanged_top_runs.select(*updates.columns).distinct()
            )
        store.replace(
            self.BOARD, get_top_k_rows(candidates, "elapsed_ms", ["run_id"], k=self.k)
        )

    def result(self, store: Store) -> DataFrame:
        return store.read(self.BOARD)
