"""Document-level analyses of runs. Input rows have the columns ``source_file, id, stats``.

An id can appear in multiple files: duplicates, earlier snapshots and reruns. The file that sorts last by name is
treated as the latest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steplens.chain import PROCESSING_SPAN, Span
from steplens.functions.documents import elapsed_ms, paired_span_ms, route
from steplens.functions.text import (
    ELAPSED_LINE_TEMPLATE,
    SPAN_LINE_TEMPLATE,
    format_report_line,
)
from steplens.operators.components import find_connected_components
from steplens.operators.joins import lookup
from steplens.operators.ranking import DIRECTIONS, TOP_K, get_top_k_rows
from steplens.sources.workspace import checkpoint


def run_duration_totals(
    documents: DataFrame, span: Span = PROCESSING_SPAN
) -> DataFrame:
    """Aggregate complete documents by id: the latest file's processing time across retries, and total elapsed time."""
    durations = documents.withColumns(
        {"span_ms": paired_span_ms(span), "gap_ms": elapsed_ms()}
    )
    return durations.groupBy(F.col("id").alias("run_id")).agg(
        F.expr("count(*) AS documents"),
        F.expr("max_by(span_ms, source_file) AS processing_ms"),
        F.expr("sum(gap_ms) AS elapsed_ms"),
    )


def top_runs_by_processing_time(
    documents: DataFrame,
    directions: Sequence[str] = DIRECTIONS,
    k: int = TOP_K,
    span: Span = PROCESSING_SPAN,
) -> DataFrame:
    """Return the ``k`` slowest or fastest runs by :func:`run_duration_totals` processing time, with report lines."""
    totals = run_duration_totals(documents, span).select("run_id", "processing_ms")
    top_runs = get_top_k_rows(totals, "processing_ms", ["run_id"], directions, k)
    return top_runs.select(
        "*", format_report_line(SPAN_LINE_TEMPLATE, "run_id", "processing_ms")
    )


def top_runs_by_elapsed_time(
    documents: DataFrame, directions: Sequence[str] = DIRECTIONS, k: int = TOP_K
) -> DataFrame:
    """Return the ``k`` slowest or fastest runs by :func:`run_duration_totals` elapsed time, with report lines."""
    totals = run_duration_totals(documents).select("run_id", "elapsed_ms")
    return get_top_k_rows(totals, "elapsed_ms", ["run_id"], directions, k).select(
        "*", format_report_line(ELAPSED_LINE_TEMPLATE, "run_id")
    )


def process_variants(documents: DataFrame) -> DataFrame:
    """Group complete documents by exact state sequence and return each variant's share, mean elapsed time and rank."""
    routes = checkpoint(
        documents.filter("size(stats) > 0")
        .groupBy(route().alias("route"))
        .agg(
            F.expr("count(*) AS documents"),
            F.avg(F.zeroifnull(elapsed_ms())).alias("mean_elapsed_ms"),
        )
    )
    # N documents have fewer than sqrt(2N) distinct route frequencies, so an unpartitioned window can rank them.
    cumulative_routes = F.sum("count").over(Window.orderBy(F.desc("documents")))
    frequencies = routes.groupBy("documents").count()
    ranks = frequencies.select(
        "documents",
        (cumulative_routes - F.col("count") + 1).alias("rank"),
        F.sum(F.col("documents") * F.col("count"))
        .over(Window.partitionBy())
        .alias("total"),
    )
    return lookup(routes, ranks, ["documents"], spread_by="route").selectExpr(
        "route",
        "documents",
        "documents / total AS document_share",
        "mean_elapsed_ms",
        "rank",
    )


def find_id_mismatches(documents: DataFrame) -> DataFrame:
    """Find documents with events whose id is null or differs from the document id."""
    event_ids = documents.selectExpr(
        "source_file",
        "id AS doc_id",
        "array_compact(stats).id AS ids",
        "filter(stats.id, other -> other IS NOT NULL AND NOT other <=> id) AS others",
    )
    return event_ids.selectExpr(
        "source_file",
        "doc_id",
        "CAST(array_size(ids) AS BIGINT) AS events",
        "CAST(array_size(ids) - array_size(array_compact(ids)) AS BIGINT) AS anonymous_events",
        "CAST(array_size(others) AS BIGINT) AS foreign_events",
        "CAST(array_size(array_distinct(others)) AS BIGINT) AS foreign_ids",
        "get(others, 0) AS first_foreign_id",
    ).filter("anonymous_events > 0 OR foreign_events > 0")


def find_superseded_documents(documents: DataFrame) -> DataFrame:
    """Find complete documents superseded by a later file with the same id, and compare their event histories.

    ``relation`` is ``copy`` if the history equals the latest one, ``snapshot`` if it is a prefix of it, ``longer`` if
    it extends it, and ``different`` otherwise.
    """
    histories = documents.selectExpr(
        "source_file", "id", "arrays_zip(stats.state, stats.utctimestamp) AS history"
    )
    latest_histories = (
        histories.groupBy("id")
        .agg(
            F.expr("max(source_file) AS current_file"),
            F.expr("max_by(history, source_file) AS current"),
            F.expr("count(*) AS files"),
        )
        .filter("files > 1")
    )
    return (
        lookup(
            histories, latest_histories, ["id"], spread_by="source_file", how="inner"
        )
        .filter("source_file != current_file")
        .selectExpr(
            "source_file",
            "id",
            "current_file",
            """CASE WHEN history = current THEN 'copy'
                    WHEN history = slice(current, 1, size(history)) THEN 'snapshot'
                    WHEN current = slice(history, 1, size(current)) THEN 'longer'
                    ELSE 'different' END AS relation""",
        )
    )


def connected_run_components(documents: DataFrame) -> DataFrame:
    """Return each run id with its connected component's smallest id and size. Ids that share a document are linked."""
    ids = F.expr(
        "array_compact(array_distinct(array_append(coalesce(stats.id, array()), id)))"
    )
    ids_per_document = documents.select(ids.alias("ids"))
    # Linking each id to the document's smallest id gives the same components as linking every pair.
    multi_id_documents = ids_per_document.filter("size(ids) > 1").selectExpr(
        "ids", "array_min(ids) AS a"
    )
    edges = multi_id_documents.selectExpr("a", "explode(ids) AS b")
    members = find_connected_components(edges).selectExpr(
        "node AS run_id", "root AS group_id"
    )
    sizes = members.groupBy("group_id").agg(F.expr("count(*) + 1 AS group_size"))
    components = lookup(members, sizes, ["group_id"], spread_by="run_id").unionByName(
        sizes.withColumn("run_id", F.col("group_id"))
    )
    return (
        ids_per_document.selectExpr("explode(ids) AS run_id")
        .distinct()
        .join(components, "run_id", "left")
        .selectExpr(
            "run_id",
            "coalesce(group_id, run_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
