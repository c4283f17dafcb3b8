"""Version-based upserts for the documents and staff tables.

A row replaces the stored one only if its version is greater, so upserts are idempotent and order-independent.
``action`` records how a row relates to the initial load: ``kept``, ``updated`` or ``inserted``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steplens.functions.documents import is_complete
from steplens.sources.dataset import SCHEMAS
from steplens.sources.json_documents import get_accepted_documents, validate_files
from steplens.sources.store import Store, Table

DOCUMENTS = Table("documents", f"{SCHEMAS['run_docs']}, action string", key=("id",))


def get_latest_rows(df: DataFrame, key_col: str, version_col: str) -> DataFrame:
    """Return the row with the highest version per key. Map-side partial aggregation avoids skew from hot keys."""
    value_cols = [name for name in df.columns if name != key_col]
    return (
        df.groupBy(key_col)
        .agg(F.max_by(F.struct(*value_cols), version_col).alias("latest"))
        .select(key_col, "latest.*")
    )


def upsert_latest(
    store: Store, table: Table, source_df: DataFrame, version_col: str
) -> None:
    """Upsert the source rows that are newer than the stored ones. A null stored version is treated as the oldest."""
    (key_col,) = table.key
    target_df = store.read(table).selectExpr(
        key_col, f"{version_col} AS stored_version", "action AS stored_action"
    )
    upserts_df = (
        get_latest_rows(source_df, key_col, version_col)
        .join(target_df, key_col, "left")
        .filter(f"stored_version IS NULL OR {version_col} > stored_version")
    )
    store.upsert(
        table,
        upserts_df.withColumn(
            "action", F.expr("if(stored_action != 'inserted', 'updated', 'inserted')")
        ),
    )


def init_documents_table(store: Store, archive_df: DataFrame) -> None:
    """Initialise the documents table with the latest complete archived document for each id."""
    latest_df = get_latest_rows(archive_df.filter(is_complete()), "id", "source_file")
    store.replace(DOCUMENTS, latest_df.withColumn("action", F.lit("kept")))


def merge_documents(store: Store, files: DataFrame) -> None:
    """Upsert documents from run files, using the file name as the version. Rejected files are skipped."""
    upsert_latest(
        store, DOCUMENTS, get_accepted_documents(validate_files(files)), "source_file"
    )
