"""Remove all occurrences of long duplicate word sequences, using difference-cover anchors to find them.

A difference cover is a set of residues modulo a period such that any two positions can be shifted onto it by the same
offset of less than one period. Two equal windows therefore contain an equal, aligned *anchor*: a window shorter by
``period - 1`` words that starts on the cover in both. Only anchors are hashed for the whole corpus. Duplicate anchors
are extended to the full windows around them, which are also compared by hash, so no step generates candidate pairs.

Both comparisons find the *unique* sequences and treat all others as duplicates. This is a plain aggregation with a
map-side combine, so even a passage that appears in a third of all documents does not create a hot key.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steplens.llm.arrays import coverage_mask, find_duplicates, rolling_hashes
from steplens.llm.batches import with_arrow_columns, slice_batch
from steplens.llm.documents import (
    join_by_document_key,
    document_key_columns,
    text_or_empty,
    unique_column_name,
)
from steplens.llm.words import Words
from steplens.sources.workspace import materialize

_OCCURRENCES_SCHEMA = (
    "id bigint, check int, start int, high bigint, low int, once boolean"
)
_RESULT_SCHEMA = (
    "n_words bigint, n_removed bigint, removed array<struct<start int, end int>>"
)
_WORD_AND_SPACE = re.compile(r"\S+\s*", re.ASCII)

# Each sequence's starting word index, and the upper 64 and lower 32 bits of its hash.
Sequences = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class DifferenceCover:
    """Anchor positions modulo ``period``. The default (5 of 21) is perfect: each nonzero difference occurs once."""

    period: int = 21
    residues: tuple[int, ...] = (0, 1, 4, 14, 16)

    def __post_init__(self) -> None:
        differences = {
            (a - b) % self.period for a in self.residues for b in self.residues
        }
        if len(differences) != self.period or not all(
            0 <= residue < self.period for residue in self.residues
        ):
            raise ValueError(
                f"{self.residues} is not a difference cover modulo {self.period}"
            )


def remove_repeated_substrings(
    docs: DataFrame, window: int = 35, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including the first, and duplicates within a document count. Words are compared
    exactly, ignoring the whitespace between them, and are removed along with their trailing whitespace. Adds
    ``n_words``, ``n_removed`` and ``removed``, the merged half-open ranges of removed word positions.

    A null text has no words and stays null. Duplicate rows count as separate occurrences, with or without an id.
    """
    if window < cover.period:
        raise ValueError(
            f"A window of {window} words is shorter than the cover's period of {cover.period}"
        )
    anchors_col = unique_column_name(docs)
    windows_col = unique_column_name(docs, anchors_col)
    deduped_col = unique_column_name(docs, anchors_col, windows_col)
    columns = *document_key_columns(), text_or_empty().alias("text")
    unique_anchors = F.col(anchors_col)["starts"]
    unique_windows = F.col(windows_col)["starts"]

    anchor_starts = materialize(
        _find_unique_sequence_starts(
            docs.select(*columns), partial(_hash_anchors, window, cover)
        )
    )
    docs = join_by_document_key(docs, anchor_starts, anchors_col)
    with_anchors = docs.select(*columns, unique_anchors.alias("lone_anchors"))
    docs = join_by_document_key(
        docs,
        _find_unique_sequence_starts(
            with_anchors, partial(_hash_extensions, window, cover)
        ),
        windows_col,
    )
    schema = f"{deduped_col} string, {_RESULT_SCHEMA}"
    deduped = with_arrow_columns(
        docs,
        schema,
        partial(_remove_duplicate_spans, window, cover),
        text_or_empty(),
        unique_anchors,
        unique_windows,
    )
    return deduped.withColumn("text", F.coalesce(deduped_col, "text")).drop(
        anchors_col, windows_col, deduped_col
    )


def _anchor_mask(window: int, cover: DifferenceCover, words: Words) -> np.ndarray:
    """Return a mask of the words that start an anchor. Texts shorter than ``window`` words have no anchors."""
    text_idx, position = words.places()
    on_cover = np.isin(np.arange(cover.period), cover.residues)[position % cover.period]
    return (
        on_cover
        & words.starts_window(window - cover.period + 1)
        & (words.counts() >= window)[text_idx]
    )


def _extension_mask(
    window: int, cover: DifferenceCover, words: Words, lone_anchors: pa.Array
) -> np.ndarray:
    """Return a mask of the words that start a window containing a duplicate anchor."""
    is_duplicate = _anchor_mask(window, cover, words)
    is_duplicate[_global_word_indices(words, lone_anchors)] = False
    starts = np.flatnonzero(is_duplicate)
    return coverage_mask(
        len(is_duplicate), np.maximum(starts - cover.period + 1, 0), starts + 1
    ) & words.starts_window(window)


def _global_word_indices(words: Words, starts: pa.Array) -> np.ndarray:
    """Convert per-text lists of word positions to batch-wide word indices, treating null lists as empty."""
    return (
        np.repeat(words.bounds[:-1], starts.value_lengths().fill_null(0).to_numpy())
        + starts.flatten().to_numpy()
    )


def _hash_anchors(
    window: int, cover: DifferenceCover, words: Words, batch: pa.RecordBatch
) -> Sequences:
    """Hash each anchor. A collision only causes extra work, so 64 bits are enough."""
    indices = np.flatnonzero(_anchor_mask(window, cover, words))
    return (
        indices,
        rolling_hashes(words.hashes(), window - cover.period + 1)[indices],
        np.zeros(len(indices), np.uint32),
    )


def _hash_extensions(
    window: int, cover: DifferenceCover, words: Words, batch: pa.RecordBatch
) -> Sequences:
    indices = np.flatnonzero(
        _extension_mask(window, cover, words, batch["lone_anchors"])
    )
    high, low = (rolling_hashes(words.hashes(seed), window)[indices] for seed in (0, 1))
    return indices, high, low.astype(np.uint32)


def _find_unique_sequence_starts(
    texts: DataFrame, hash_fn: Callable[[Words, pa.RecordBatch], Sequences]
) -> DataFrame:
    """Return ``id, check, starts``: per document, the start positions of sequences that ``hash_fn`` emits only once."""

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            input_batch[rows]
            for input_batch in batches
            for rows in slice_batch(input_batch["text"])
        ):
            words = Words.split(batch["text"])
            indices, high, low = hash_fn(words, batch)
            is_duplicate, is_redundant = find_duplicates(high, low)
            text_idx, start = (values[indices] for values in words.places())
            yield pa.record_batch(
                {
                    "id": batch["id"].take(text_idx),
                    "check": batch["check"].take(text_idx),
                    "start": start.astype(np.int32),
                    "high": high.view(np.int64),
                    "low": low.view(np.int32),
                    "once": ~is_duplicate,
                }
            ).filter(~is_redundant)

    # Only uniqueness matters, so duplicates in a batch count as 2. The location is only read for unique sequences.
    by_hash = texts.mapInArrow(emit_occurrences, _OCCURRENCES_SCHEMA).groupBy(
        "high", "low"
    )
    location_aggs = (F.max(name).alias(name) for name in ("id", "check", "start"))
    unique_seqs = by_hash.agg(
        F.expr("sum(if(once, 1, 2)) AS occurrences"), *location_aggs
    ).filter("occurrences = 1")
    # A document's sequences are spread across all tasks, so partial aggregation before this shuffle would not help.
    return (
        unique_seqs.repartition("id", "check")
        .groupBy("id", "check")
        .agg(F.collect_list("start").alias("starts"))
    )


def _remove_duplicate_spans(
    window: int,
    cover: DifferenceCover,
    texts: pa.Array,
    lone_anchors: pa.Array,
    lone_windows: pa.Array,
) -> tuple:
    """Return the deduplicated texts (null if unchanged), total and removed word counts, and removed ranges."""
    words = Words.split(texts)
    is_duplicate = _extension_mask(window, cover, words, lone_anchors)
    is_duplicate[_global_word_indices(words, lone_windows)] = False
    starts = np.flatnonzero(is_duplicate)
    removal_mask = coverage_mask(len(is_duplicate), starts, starts + window)
    n_removed = words.sums(removal_mask)

    deduped_texts = [None] * len(texts)
    removed_ranges = [[]] * len(texts)
    for row in np.flatnonzero(n_removed):
        text = texts[row].as_py()
        is_removed = removal_mask[words.bounds[row] : words.bounds[row + 1]]
        leading_whitespace = text[: _WORD_AND_SPACE.search(text).start()]
        deduped_texts[row] = leading_whitespace + "".join(
            compress(_WORD_AND_SPACE.findall(text), (~is_removed).tolist())
        )
        boundaries = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        removed_ranges[row] = list(zip(boundaries[::2], boundaries[1::2]))
    return deduped_texts, words.counts(), n_removed, removed_ranges
