"""Queries that run the corpus operators with production settings on the full tables in a dataset directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steplens.llm.decontamination import find_leaks
from steplens.llm.documents import text_or_empty
from steplens.llm.language_id import fit_language_model, identify_languages
from steplens.llm.line_dedup import remove_repeated_lines
from steplens.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from steplens.llm.quality_rules import LINE_RULES, apply_quality_rules
from steplens.llm.secret_scan import PATTERNS, TAGGED, find_secrets, fit_secret_tagger
from steplens.llm.simhash_dedup import near_duplicate_groups
from steplens.llm.source_mixing import plan_mix, cyclic_weights
from steplens.llm.substring_dedup import remove_repeated_substrings
from steplens.llm.tables import read_corpus_table, read_documents
from steplens.llm.url_filter import ALLOW, BLOCK, build_url_index, classify_urls
from steplens.sources.dataset import create_literal_df

# Each rule is a (verdict, host, path) tuple.
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_default_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the dataset's labels, excluding the holdout split."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    return fit_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights 5, 2, 1, a 150% word budget and at most two copies per document."""
    return plan_mix(docs, cyclic_weights((5, 2, 1)), volume=1.5, max_copies=2)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per pattern, a digest of the pattern spans, and all detected spans.

    Pattern spans cover the full match, so an assignment's span starts at the key name.
    """
    tagger = fit_secret_tagger(read_corpus_table(spark, data_dir, "documents"))

    def to_match_span(secret: Column) -> Column:
        rank = F.array_position(F.lit([*PATTERNS, TAGGED]), secret["kind"])
        fields = {
            "start": secret["match_start"],
            "rank": rank,
            "kind": secret["kind"],
            "end": secret["end"],
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("matches", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    secrets_df = find_secrets(read_documents(spark, data_dir), tagger)
    return secrets_df.withColumn(
        "matches", F.sort_array(F.transform("secrets", to_match_span))
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("matches")).alias("spans"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    model = fit_language_model(
        read_corpus_table(spark, data_dir, "documents").filter(~held_out())
    )
    predictions_df = identify_languages(read_documents(spark, data_dir), model)
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and most similar item."""
    leaks_df = find_leaks(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    max_similarity = F.array_max("leaks.similarity")
    return leaks_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("bigint").alias("n_items"),
        F.get(F.filter("leaks", lambda leak: leak["similarity"] == max_similarity), 0)[
            "item_id"
        ].alias("item_id"),
        max_similarity.alias("similarity"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and return each document's text and line counts."""
    return remove_repeated_lines(read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed_lines", "text"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label at a threshold of 0.3."""
    scored_df = score_quality(
        read_documents(spark, data_dir), fit_default_quality_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest match in :data:`URL_RULES` and verdict (``allow`` by default)."""
    verdicts, hosts, paths = zip(*URL_RULES)
    index = build_url_index(
        create_literal_df(spark, verdict=verdicts, host=hosts, path=paths)
    )
    classified_df = classify_urls(read_corpus_table(spark, data_dir, "pages"), index)
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words :func:`standard_mix` takes from each document, with its source's size and target."""
    plan_df = standard_mix(read_documents(spark, data_dir))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "rate", "copies"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, filter flags, lines removed per rule and fraction of text removed."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    quality_df = apply_quality_rules(read_documents(spark, data_dir))
    return quality_df.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        *(f"n_{r}_lines" for r in LINE_RULES),
        "lost_share",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word sequences and return each document's word counts and a digest of the remaining words."""
    normalised_text = F.trim(
        F.regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduped_df = remove_repeated_substrings(read_documents(spark, data_dir))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )
