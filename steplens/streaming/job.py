"""Base class and helpers for streaming jobs that read a landing folder and commit each micro-batch exactly once.

No job uses a watermark. Events can arrive days late and must still be counted, so history is retained in compact form
on shared storage instead of being dropped.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from steplens.operators.joins import build_range_filters
from steplens.sources.filesystem import Location, escape_glob_path
from steplens.sources.store import Store
from steplens.sources.workspace import materialize, scratch_scope

BATCH_BYTES = 16 * 2**30

# Keep per-run state on disk in RocksDB with changelog checkpointing, unless the session overrides these settings.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for jobs that update a store's tables from a stream. Subclasses are dataclasses holding settings."""

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, whose new or updated output rows form each micro-batch."""

    @abstractmethod
    def apply(self, store: Store, batch_df: DataFrame) -> None:
        """Stage one micro-batch's table changes. Must be idempotent: redelivered rows must not change the result."""

    @abstractmethod
    def result(self, store: Store) -> DataFrame:
        """Return the job's live table."""

    def start(
        self, stream_df: DataFrame, path: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job with the given trigger ``interval``, or by default process only available data.

        Each micro-batch is committed atomically, and :meth:`apply` ignores rows it has already seen. A micro-batch
        that Spark replays after a restart therefore takes effect exactly once.
        """
        spark = stream_df.sparkSession
        job_name = type(self).__name__

        def commit_batch(batch_df: DataFrame, _: int) -> None:
            with Store(spark, path) as store, scratch_scope(spark):
                store.pin(job_name, repr(self))
                self.apply(store, batch_df)

        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(commit_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with _default_settings(spark, _STATE_SETTINGS):
            return writer.option(
                "checkpointLocation", f"{path}/_streams/{job_name}"
            ).start()

    def run(self, stream_df: DataFrame, path: str) -> DataFrame:
        """Process all available input, stop, and return the live table."""
        self.start(stream_df, path).awaitTermination()
        return self.result(Store(stream_df.sparkSession, path))


def watch_table(
    spark: SparkSession, path: str, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a Parquet file or a landing folder of Parquet files as a stream, regardless of file age.

    Each micro-batch reads whole files up to ``batch_bytes``, and at least one file, whatever the size of the backlog.
    """
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    location = Location(spark, path)
    if location.exists() and not location.is_folder():
        # The file stream source requires a folder or a glob, so wrap the file name in braces to make it a glob.
        parent, file_name = escape_glob_path(location.absolute()).rsplit("/", 1)
        return reader.parquet(f"{parent}/{{{file_name}}}")
    return reader.parquet(escape_glob_path(path))


def get_run_ids_and_range_filters(
    batch_df: DataFrame, *columns: str
) -> tuple[DataFrame, list[Column]]:
    """Return the batch's distinct run IDs and :func:`build_range_filters` predicates for ``columns`` in a single pass.

    Every action on a micro-batch rereads its files, and Spark cannot apply predicate pushdown or column pruning to it.
    """
    min_max_exprs = [
        F.expr(f"{agg}({name}) AS {agg}_{name}")
        for agg in ("min", "max")
        for name in columns
    ]
    run_bounds_df = materialize(batch_df.groupBy("run_id").agg(*min_max_exprs))
    stacked_bounds_df = run_bounds_df.select(
        F.stack(F.lit(2), *run_bounds_df.columns[1:]).alias(*columns)
    )
    return run_bounds_df.select("run_id"), build_range_filters(
        stacked_bounds_df, *columns
    )


def deduplicate_new_events(batch_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    return batch_df.dropDuplicates(["seq"]).join(seen_df, "seq", "left_anti")


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for unset config keys while a query starts, then unset them. The query keeps its own copy."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
