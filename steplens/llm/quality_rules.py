"""Rule-based quality filtering: remove failing lines, then flag documents by the fraction of text removed."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steplens.llm.arrays import coverage_mask, find_duplicates, mix64, rolling_hashes
from steplens.llm.batches import with_arrow_columns
from steplens.llm.documents import (
    WHITESPACE,
    WORD_PATTERN,
    bind,
    text_or_empty,
    unique_column_name,
    with_column_no_pushdown,
)
from steplens.llm.words import Words

# A predicate on a trimmed line that is true if the line should be removed.
LineRule = Callable[[Column], Column]

# Link and button labels. These match only when the line contains no other words.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "home",
    "log in",
    "main menu",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
    "skip to main content",
)
# Phrases found in legal, cookie and browser notices and in placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_COMPLETE_SENTENCES_PATTERN = r"""(?s)^.*(?:[.!?…؟।]["'”’»)]*(?=\s|$)|[。！？])"""
_SYMBOL_RUN_PATTERN = r"[!?#*$%&<>=~^]{2,}"
_MENU_SEPARATOR_PATTERN = r"\s[|»›>•·]\s"
_CHARACTERS_PER_SYMBOL_RUN = 25
_CHARACTERS_PER_MENU_ITEM = 30
_MAX_BOILERPLATE_CHARACTERS = 300


def fails_punctuation(line: Column) -> Column:
    """Check whether the line is mostly an unterminated sentence or has too many symbol runs (``!!``, ``###``)."""
    is_incomplete = 2 * F.length(
        F.regexp_extract(line, _COMPLETE_SENTENCES_PATTERN, 0)
    ) < F.length(line)
    return is_incomplete | (
        (F.regexp_count(line, F.lit(_SYMBOL_RUN_PATTERN)) - 1)
        > F.length(line) / _CHARACTERS_PER_SYMBOL_RUN
    )


def is_navigation(line: Column) -> Column:
    """Check whether the line is a menu or breadcrumb of three or more short items, or a standalone link label."""
    item_count = F.regexp_count(line, F.lit(_MENU_SEPARATOR_PATTERN)) + 1
    is_menu = item_count >= F.greatest(
        F.length(line) / _CHARACTERS_PER_MENU_ITEM, F.lit(3)
    )
    return is_menu | line.rlike(
        rf"(?i)^\P{{L}}*+(?:{'|'.join(NAVIGATION_LABELS)})\P{{L}}*+$"
    )


def is_boilerplate(line: Column) -> Column:
    """Check whether the line is a boilerplate notice. Long paragraphs that mention one are treated as prose."""
    return (F.length(line) <= _MAX_BOILERPLATE_CHARACTERS) & line.rlike(
        f"(?i){'|'.join(BOILERPLATE_PHRASES)}"
    )


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": fails_punctuation,
}


def clean_lines(
    docs: DataFrame, rules: Mapping[str, LineRule] = LINE_RULES, max_loss: float = 0.4
) -> DataFrame:
    """Remove failing lines from ``text`` and add ``n_<rule>_lines`` for each rule, ``lost_share`` and ``kept``.

    A line is counted under the first rule it fails. Blank lines are always retained. ``lost_share`` is the fraction of
    characters removed, ignoring each line's leading and trailing whitespace. ``kept`` is true if ``lost_share`` is at
    most ``max_loss`` and some content remains. Null and blank texts are left unchanged, with ``kept`` set to false.
    """

    def classify_line(line: Column) -> Column:
        def apply_rules(trimmed: Column) -> Column:
            failed_rule = F.coalesce(
                *(F.when(rule(trimmed), name) for name, rule in rules.items()),
                F.lit(""),
            )
            failed_rule = F.when(trimmed != "", failed_rule).otherwise("")
            return F.struct(
                line.alias("line"),
                F.length(trimmed).alias("size"),
                failed_rule.alias("failed"),
            )

        return bind(F.btrim(line, F.lit(WHITESPACE)), apply_rules)

    def filter_by_failed_rule(rule: str) -> Column:
        return F.filter(lines_col, lambda line: line["failed"] == rule)

    def count_chars(lines: Column) -> Column:
        return F.aggregate(lines["size"], F.lit(0), lambda acc, size: acc + size)

    lines_col = unique_column_name(docs)
    docs = with_column_no_pushdown(
        docs, lines_col, F.transform(F.split(text_or_empty(), "\n"), classify_line)
    )
    total_chars = count_chars(F.col(lines_col))
    remaining_chars = count_chars(filter_by_failed_rule(""))
    removed_fraction = F.zeroifnull(
        F.try_divide(total_chars - remaining_chars, total_chars)
    )
    return docs.withColumns(
        {
            "text": F.when(
                F.isnotnull("text"),
                F.array_join(filter_by_failed_rule("")["line"], "\n"),
            ),
            **{
                f"n_{rule}_lines": F.size(filter_by_failed_rule(rule)).cast("bigint")
                for rule in rules
            },
            "lost_share": removed_fraction,
            "kept": (remaining_chars > 0) & (removed_fraction <= max_loss),
        }
    ).drop(lines_col)


def add_text_metrics(
    docs: DataFrame,
    ngram_size: int = 8,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add document-level metrics and a ``base_failed`` flag for texts that are too short or too repetitive.

    The metrics are ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (characters in ``#*$%&|<>``);
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line); and ``n_repeat_words`` (words covered by n-grams
    of ``ngram_size`` words that repeat within the text, including the first occurrence). All are 0 for a null text.
    """

    def compute_word_metrics(texts: pa.Array) -> tuple[np.ndarray, ...]:
        words = Words.split(texts)
        starts = np.flatnonzero(words.starts_window(ngram_size))
        doc_ngram_hashes = mix64(words.places()[0].astype(np.uint64)) ^ rolling_hashes(
            words.hashes(), ngram_size
        )
        repeat_starts = starts[find_duplicates(doc_ngram_hashes[starts])[0]]
        repeat_mask = coverage_mask(
            len(words.ids), repeat_starts, repeat_starts + ngram_size
        )
        return words.counts(), words.sums(words.lengths()), words.sums(repeat_mask)

    text = text_or_empty()
    metrics_df = with_arrow_columns(
        docs,
        "n_words bigint, word_chars bigint, n_repeat_words bigint",
        compute_word_metrics,
        text,
    )
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return metrics_df.withColumns(
        {
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint"),
            "n_dup_lines": bind(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ).cast("bigint"),
            "base_failed": (F.col("n_words") < min_words) | is_repetitive,
        }
    )


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Apply :func:`add_text_metrics`, then :func:`clean_lines`; ``kept`` is true if a document passes both."""
    return clean_lines(add_text_metrics(docs)).withColumn(
        "kept", F.col("kept") & ~F.col("base_failed")
    )
