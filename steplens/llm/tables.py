"""Schemas and readers for the corpus tables in a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from steplens.sources.dataset import estimate_min_scan_tasks, table_path
from steplens.sources.filesystem import escape_glob_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
DOCUMENT_COLUMNS = tuple(field.split()[0] for field in SCHEMAS["documents"].split(", "))


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        escape_glob_path(table_path(data_dir, table_name))
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents. Processing costs far more than reading, so repartition if the scan has too few tasks."""
    docs = read_corpus_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if estimate_min_scan_tasks(spark, table_path(data_dir, "documents")) < parallelism:
        return docs.repartition(parallelism, "doc_id")
    return docs
