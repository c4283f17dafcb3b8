"""Column expressions and joins shared by the corpus operators. None of them uses Python UDFs."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``, avoiding per-element evaluation in array functions."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, *reserved: str) -> str:
    """Return a temporary column name that is not in ``df`` or ``reserved``, compared case-insensitively."""
    used_names = {name.lower() for name in (*df.columns, *reserved)}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in used_names
    )


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator to block predicate pushdown, which would evaluate it again for a filter."""
    return df.withColumn(name, F.explode(F.array(value)))


def document_key_columns() -> tuple[Column, Column]:
    """Return the composite key ``id, check``, which identifies documents even if ``doc_id`` is null or duplicated.

    ``id`` is ``doc_id``, falling back to a value derived from the text that is at least 2**62, so it sorts after
    typical ids. ``check`` is a hash of the text. Neither is ever null.
    """
    fallback_id = F.shiftrightunsigned(F.xxhash64("text"), 2) + 2**62
    return F.coalesce(F.col("doc_id").cast("bigint"), fallback_id).alias("id"), F.hash(
        "text"
    ).alias("check")


def join_by_document_key(
    docs: DataFrame, annotations_df: DataFrame, name: str
) -> DataFrame:
    """Left join ``annotations_df`` on :func:`document_key_columns` as the struct column ``name``, null if unmatched."""
    key, checksum = document_key_columns()
    packed = annotations_df.select(F.struct("*").alias(name))
    return docs.join(
        packed, (key == F.col(name)["id"]) & (checksum == F.col(name)["check"]), "left"
    )
