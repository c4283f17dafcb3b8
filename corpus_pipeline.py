"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source weighting.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory with the labels and the benchmark.
A stage reads only the columns of the ``documents`` table and ignores any others. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steplens.llm.decontamination import drop_contaminated, with_distinctive_lines
from steplens.llm.documents import WORD_PATTERN
from steplens.llm.line_dedup import remove_repeated_lines
from steplens.llm.quality_classifier import score_quality
from steplens.llm.queries import standard_mix, fit_default_quality_model
from steplens.llm.simhash_dedup import drop_near_duplicates
from steplens.llm.source_mixing import explode_copies
from steplens.llm.tables import DOCUMENT_COLUMNS, read_corpus_table, read_documents
from steplens.sources.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text."""
    scored = score_quality(
        docs.select(*DOCUMENT_COLUMNS), fit_default_quality_model(spark, sf_dir)
    )
    return scored.filter(F.col("predicted") == 1).select(*DOCUMENT_COLUMNS)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows and update ``n_chars``. Drop a document if this removes all its words."""
    is_unchanged = F.col("n_removed_lines") == 0
    return (
        remove_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
        .filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))
        .withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
        .select(*DOCUMENT_COLUMNS)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null text are kept.

    Line deduplication may have removed part of a quoted item, so a long line unique to that item counts as a match.
    """
    benchmark = with_distinctive_lines(read_corpus_table(spark, sf_dir, "benchmark"))
    return drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix, with one row per sampled ``copy`` of a document. Null is treated as a separate source."""
    return explode_copies(standard_mix(docs.select(*DOCUMENT_COLUMNS))).select(
        *DOCUMENT_COLUMNS, "copy"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", dedup_lines),
    ("simhash_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written to the shared folder and read again by the next."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
