"""Deduplicate sequences of lines across the corpus, using only built-in DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steplens.llm.documents import (
    WHITESPACE,
    join_by_document_key,
    bind,
    document_key_columns,
    unique_column_name,
)
from steplens.operators.joins import lookup
from steplens.sources.workspace import materialize

_DIGEST_COLUMNS = ["high", "low"]


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove duplicate line windows from ``text`` and add the ``n_lines`` and ``n_removed_lines`` columns.

    A window is ``window`` consecutive non-blank lines, compared after trimming whitespace. The first occurrence by
    ``doc_id`` and line number is kept, except for lines it shares with an overlapping duplicate window. Blank lines
    are removed only inside a removed window. Duplicates are detected on the input, and the output is not rechecked.

    A null text stays null and has zero lines; a text with all its lines removed becomes empty. Rows with a null id
    are ordered last. Rows with the same id and text are treated as one document and get the same result.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one line, not {window}")
    temp_col = unique_column_name(docs)
    lines = F.split("text", "\n")
    removed_indices = F.col(temp_col)["lines"]
    cleaned = bind(lines, lambda all_lines: _remove_lines(all_lines, removed_indices))
    return (
        join_by_document_key(docs, _find_duplicate_lines(docs, window), temp_col)
        .withColumns(
            {
                "text": F.when(removed_indices.isNull(), F.col("text")).otherwise(
                    cleaned
                ),
                "n_lines": F.zeroifnull(F.array_size(lines)).cast("bigint"),
                "n_removed_lines": F.zeroifnull(F.array_size(removed_indices)).cast(
                    "bigint"
                ),
            }
        )
        .drop(temp_col)
    )


def _find_duplicate_lines(docs: DataFrame, window: int) -> DataFrame:
    """Return ``id, check, lines`` per document with duplicate windows, listing the distinct line indices they cover."""
    hashed = docs.select(*document_key_columns(), "text").select(
        "id",
        "check",
        F.inline(
            bind(_non_blank_lines(), lambda lines: _hash_line_windows(lines, window))
        ),
    )
    windows = materialize(hashed)
    position = F.struct("id", "check", "first_line")
    stats = windows.groupBy(*_DIGEST_COLUMNS).agg(
        F.min(position).alias("earliest"), F.count("*").alias("occurrences")
    )
    duplicates = materialize(stats.filter("occurrences > 1").drop("occurrences"))
    return (
        lookup(
            windows.withColumn("place", position),
            duplicates,
            _DIGEST_COLUMNS,
            spread_by="place",
            how="inner",
        )
        .filter("place != earliest")
        .select(
            "id",
            "check",
            F.explode(F.sequence("first_line", "last_line")).alias("line"),
        )
        .groupBy("id", "check")
        .agg(F.collect_set("line").alias("lines"))
    )


def _non_blank_lines() -> Column:
    indexed_lines = F.transform(
        F.split("text", "\n"),
        lambda line, index: F.struct(
            index.alias("number"), F.btrim(line, F.lit(WHITESPACE)).alias("body")
        ),
    )
    return F.filter(indexed_lines, lambda line: line["body"] != "")


def _hash_line_windows(lines: Column, window: int) -> Column:
    """Return each window's first and last line index and a 128-bit hash, which makes chance collisions negligible."""

    def hash_window(start: Column) -> Column:
        line_texts = [lines[start + offset]["body"] for offset in range(window)]
        return F.struct(
            lines[start]["number"].alias("first_line"),
            lines[start + window - 1]["number"].alias("last_line"),
            *(
                F.xxhash64(F.lit(digest_col), *line_texts).alias(digest_col)
                for digest_col in _DIGEST_COLUMNS
            ),
        )

    last_start = F.array_size(lines) - window
    return F.when(
        last_start >= 0, F.transform(F.sequence(F.lit(0), last_start), hash_window)
    )


def _remove_lines(lines: Column, removed_indices: Column) -> Column:
    retained_indices = F.sort_array(
        F.array_except(F.sequence(F.lit(0), F.array_size(lines) - 1), removed_indices)
    )
    return F.array_join(F.transform(retained_indices, lambda index: lines[index]), "\n")
