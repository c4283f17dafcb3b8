"""Dataset readers. A dataset is a folder with one ``<name>.parquet`` file or subfolder per input table."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from steplens.chain import MAX_STEPS, Chain
from steplens.sources.filesystem import Location, escape_glob_path

STATS_TYPE = "array<struct<id string, state string, utctimestamp bigint>>"

# Explicit schemas avoid a schema inference job on every query and are required for streaming reads.
SCHEMAS = {
    "state_events": "seq bigint, run_id string, state string, ts_ms bigint, received_at timestamp",
    "run_files": "file_name string, modified_at timestamp, content string",
    "run_docs": f"source_file string, id string, stats {STATS_TYPE}",
    "declared_steps": "step_code string, from_state string, to_state string",
    "employees": "employee_id string, employee_name string, division_id string, manager_id string, salary int",
    "employee_inserts": (
        "insert_no bigint, employee_id bigint, employee_name string, division_id string, manager_id bigint, salary int"
    ),
    "divisions": "division_id string, division_name string, division_region string",
}

_ROW_GROUP_BYTES = 128 * 2**20


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the schema of the input table ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(escape_glob_path(path))


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, table_name), table_name)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw event feed, including duplicates and nulls."""
    return read_table(spark, data_dir, "state_events")


def estimate_min_scan_tasks(spark: SparkSession, path: str) -> int:
    """Estimate a Parquet table's minimum scan parallelism: one task per file or per default-size row group."""
    file_count, size_bytes = Location(spark, path).size()
    return max(file_count, size_bytes // _ROW_GROUP_BYTES)


def read_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw run files. Parsing costs far more than reading, so repartition small tables to use all cores."""
    files = read_table(spark, data_dir, "run_files")
    parallelism = spark.sparkContext.defaultParallelism
    if estimate_min_scan_tasks(spark, table_path(data_dir, "run_files")) < parallelism:
        return files.repartition(parallelism, "file_name")
    return files


def read_chain(spark: SparkSession, data_dir: str) -> Chain:
    """Read the configured chain. A table exceeding ``MAX_STEPS`` rows is rejected without collecting it in full."""
    return Chain(read_table(spark, data_dir, "declared_steps").take(MAX_STEPS + 1))


def create_literal_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a small DataFrame of config values via Arrow, so reading it requires no Python workers."""
    return spark.createDataFrame(
        pa.table({name: pa.array(values) for name, values in columns.items()})
    )
