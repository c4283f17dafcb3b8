"""Read a flat folder of run files as rows of ``(file_name, modified_at, content)``."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steplens.operators.skew import estimate_size_bytes, get_salt_bucket_count
from steplens.sources.dataset import create_literal_df
from steplens.sources.filesystem import Location, escape_glob_path

ALL_FILES_GLOB = "*"
JSON_FILES_GLOB = "*.json"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_TASK_BYTES = 32 * 2**20
_OPTIONS = {
    # This is the only way to disable partition discovery, which ignores all top-level files if any subfolder is
    # named "key=value". Files in subfolders are filtered out before they are opened.
    "recursiveFileLookup": "true",
    # Skip the per-file checksum lookup on local disks, which is slow and fails on names containing a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def require_folder(spark: SparkSession, folder: str) -> Location:
    location = Location(spark, folder)
    if not location.is_folder():
        raise FileNotFoundError(f"No such folder: {folder}")
    return location


def read_folder(
    spark: SparkSession,
    folder: str,
    pattern: str = ALL_FILES_GLOB,
    *,
    with_empty: bool = False,
) -> DataFrame:
    """Read the top-level files matching the glob ``pattern`` on the executors, returning one row per file.

    Files whose names start with ``_`` or a dot are ignored. Spark's scans also skip zero-byte files; set
    ``with_empty`` to include them for jobs that must account for every file.
    """
    location = require_folder(spark, folder)
    scan = _scan(location, pattern)
    # Coalesce to avoid tiny tasks: Spark packs only a few dozen files into a task, however small they are.
    num_partitions = max(
        get_salt_bucket_count(spark), estimate_size_bytes(scan) // _TASK_BYTES
    )
    files = _select_top_level_files(scan, location).coalesce(num_partitions)
    return files.unionByName(_find_empty_files(scan, location)) if with_empty else files


def read_empty_files(
    spark: SparkSession, folder: str, pattern: str = ALL_FILES_GLOB
) -> DataFrame:
    """Return only the zero-byte files, with the same schema as :func:`read_folder`."""
    location = require_folder(spark, folder)
    return _find_empty_files(_scan(location, pattern), location)


def watch_folder(
    spark: SparkSession, folder: str, batch_bytes: int, pattern: str = ALL_FILES_GLOB
) -> DataFrame:
    """Stream files like :func:`read_folder`. Files are picked up regardless of their modification time."""
    location = require_folder(spark, folder)
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(
        maxBytesPerTrigger=batch_bytes,
        maxFileAge="36500d",
        pathGlobFilter=pattern,
        **_OPTIONS,
    )
    return _select_top_level_files(reader.load(escape_glob_path(folder)), location)


def _scan(folder: Location, pattern: str) -> DataFrame:
    reader = folder.spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, **_OPTIONS
    )
    return reader.load(escape_glob_path(folder.path))


def _is_direct_child(uri: Column, folder: Location) -> Column:
    """Check whether ``uri`` is directly in ``folder`` by comparing path depths, which URI encoding does not affect."""
    depth = sum(bool(segment) for segment in folder.absolute().split("/"))
    return F.regexp_count(uri, F.lit("[^/]+")) == depth + 1


def _select_top_level_files(scan: DataFrame, folder: Location) -> DataFrame:
    return scan.filter(_is_direct_child(F.col("_metadata.file_path"), folder)).select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string"),
    )


def _file_name_from_uri(uri: Column) -> Column:
    # Escape plus signs first: they are literal in a path, but url_decode would turn them into spaces.
    return F.url_decode(
        F.replace(F.substring_index(uri, "/", -1), F.lit("+"), F.lit("%2B"))
    )


def _find_empty_files(scan: DataFrame, folder: Location) -> DataFrame:
    """Find files that the scan lists but returns no row for, and whose file status confirms a size of zero.

    No files are opened. Spark's existing file listing is reused, and only the few candidate names are collected.
    """
    spark = scan.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    listed_files = DataFrame(uri_dataset.toDF(), spark).filter(
        _is_direct_child(F.col("value"), folder)
    )
    skipped_files = listed_files.select(
        _file_name_from_uri(F.col("value")).alias("file_name")
    )
    skipped_files = skipped_files.join(
        _select_top_level_files(scan, folder), "file_name", "left_anti"
    )

    statuses = {
        name: (folder / name).status() for (name,) in skipped_files.toLocalIterator()
    }
    empty_file_mtimes = {
        name: modified_ms
        for name, (length, modified_ms) in statuses.items()
        if length == 0
    }
    mtimes = pa.array(empty_file_mtimes.values(), pa.int64())
    return create_literal_df(
        spark,
        file_name=pa.array(list(empty_file_mtimes), pa.string()),
        modified_ms=mtimes,
    ).select(
        "file_name",
        F.timestamp_millis("modified_ms").alias("modified_at"),
        F.lit("").alias("content"),
    )
