"""Store intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from steplens.session import session_setting
from steplens.sources.filesystem import TemporaryFolder, escape_glob_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_workspaces: WeakKeyDictionary[SparkContext, dict[str, str]] = WeakKeyDictionary()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return a folder accessible to all executors. A checkpoint directory is required except in local mode."""
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured_dir:
        return configured_dir
    if context_checkpoint_dir := spark.sparkContext.getCheckpointDir():
        return context_checkpoint_dir
    master = spark.sparkContext.master
    if re.fullmatch(r"local(\[.*])?", master):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor of {master} can reach"
    )


def _get_workspace(spark: SparkSession) -> str:
    """Get or create this application's workspace inside the shared folder."""
    shared_dir = shared_folder(spark)
    workspaces = _workspaces.setdefault(spark.sparkContext, {})
    if shared_dir not in workspaces:
        workspaces[shared_dir] = TemporaryFolder(spark, shared_dir, "steplens").path
    return workspaces[shared_dir]


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path that is cleaned up when the current :func:`scratch_scope` ends, or else when Spark exits."""
    return f"{_scope.get() or _get_workspace(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables written within the block on exit, to bound the storage used by long-running jobs."""
    folder = TemporaryFolder(spark, _get_workspace(spark), "scope")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to reliable storage to avoid recomputation in plans that read them more than once."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{_get_workspace(spark)}/checkpoints")
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read them back.

    This costs more up front than :func:`checkpoint` but suits large results and iterative jobs: readers get column
    pruning, and the planner sees the actual size instead of an estimate that compounds with every iteration. The
    upstream shuffle files are never needed again, so Spark is configured to clean them up immediately.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    with session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob_path(path))
