"""Detect credentials in text with three regex patterns, plus a conditional random field (CRF) for those they miss.

The tagger is trained on passages from the corpus itself, so it learns the corpus's ordinary vocabulary as non-secret.
Existing secrets in those passages are labelled by the patterns, then synthetic credentials and hard negatives are
injected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steplens.llm.batches import with_arrow_columns, slice_batch
from steplens.llm.crf import BEGIN, INSIDE, OUTSIDE, ChainCrf
from steplens.llm.documents import text_or_empty
from steplens.llm.fitting import sample_distinct
from steplens.llm.secret_examples import Span, inject_snippet
from steplens.llm.secret_features import FEATURE_BITS, Tokens, file_type_flags


@dataclass(frozen=True)
class Pattern:
    """A regex whose last group (or full match, if it has no groups) is a secret if at least ``min_length`` long."""

    expression: str
    min_length: int

    def find(self, text: str) -> list[tuple[int, int, int]]:
        """Return ``(secret start, secret end, match start)`` for the leftmost, non-overlapping matches.

        Matches whose secret is too short are dropped but still consume their text.
        """
        matches = re.finditer(self.expression, text, re.ASCII)
        spans = ((*match.span(match.re.groups), match.start()) for match in matches)
        return [
            (start, end, match_start)
            for start, end, match_start in spans
            if end - start >= self.min_length
        ]


PATTERNS = {
    "assign": Pattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": Pattern(r"AKIA[A-Z0-9]+", 16),
    "hex": Pattern(r"[0-9a-f]{32,}", 32),
}
TAGGED = "tagged"

_PASSAGE_CHARACTERS = 200
_CHUNK_CHARACTERS = 2**14
_REGULARISATION_STRENGTH = 0.3


def fit_secret_tagger(
    docs: DataFrame, passages: int = 1500, steps: int = 60
) -> ChainCrf:
    """Fit the tagger on ``passages`` examples, built from short passages of at most that many distinct sampled texts.

    Each passage is taken around the first pattern match, or at a pseudorandom offset if there is none. Passages are
    reused if the corpus is small. If it is empty, only synthetic data is used.
    """
    first_match = F.regexp_instr(
        "text", F.lit("|".join(f"(?:{p.expression})" for p in PATTERNS.values()))
    )
    random_start = (
        F.pmod(
            F.hash("text"), F.greatest(F.length("text") - _PASSAGE_CHARACTERS, F.lit(1))
        )
        + 1
    )
    start = F.when(
        first_match > 0, F.greatest(first_match - _PASSAGE_CHARACTERS // 4, F.lit(1))
    ).otherwise(random_start)
    sample_df = sample_distinct(docs.select(text_or_empty().alias("text")), passages)
    sample_df = sample_df.select(
        F.substr("text", start, F.lit(_PASSAGE_CHARACTERS)).alias("passage")
    )
    texts = [
        row.passage for row in sample_df.orderBy(F.xxhash64("passage")).take(passages)
    ]

    labelled = [
        (
            text,
            [
                match[:2]
                for pattern in PATTERNS.values()
                for match in pattern.find(text)
            ],
        )
        for text in texts or [""]
    ]
    return fit_on_examples(
        [
            inject_snippet(*labelled[seed % len(labelled)], seed)
            for seed in range(passages)
        ],
        steps,
    )


def fit_on_examples(
    examples: Sequence[tuple[str, Sequence[Span]]], steps: int = 60
) -> ChainCrf:
    """Fit the tagger on texts labelled with secret spans, given as end-exclusive code point offsets."""
    texts = pa.array([text for text, _ in examples], pa.string())
    tokens = Tokens.cut(texts)
    (_, starts), (_, ends) = tokens.code_points(tokens.starts), tokens.code_points(
        tokens.ends
    )
    tags = np.full(len(starts), OUTSIDE)
    for (_, spans), first, last in zip(
        examples, tokens.words.bounds, tokens.words.bounds[1:]
    ):
        for start, end in sorted(spans, reverse=True):
            overlapping = first + np.flatnonzero(
                (starts[first:last] < end) & (ends[first:last] > start)
            )
            tags[overlapping] = np.where(tokens.opens_line[overlapping], BEGIN, INSIDE)
            tags[overlapping[:1]] = BEGIN
    features = tokens.features(file_type_flags(texts))
    return ChainCrf.fit(
        features,
        tokens.chain_lengths(),
        tags,
        2**FEATURE_BITS,
        _REGULARISATION_STRENGTH,
        steps,
    )


def find_secrets(docs: DataFrame, tagger: ChainCrf) -> DataFrame:
    """Add ``secrets``: each secret's ``kind``, ``start`` and exclusive ``end``, as code point offsets in the full text.

    All :data:`PATTERNS` matches are included, even where different kinds overlap. The tagger adds spans of kind
    ``tagged`` unless pattern matches fully cover them. Spans are sorted by start, then in pattern order with ``tagged``
    last. Null and empty texts get an empty array. ``match_start`` is the start of the full match: the key name for an
    assignment, where only the value is the secret, and ``start`` for all other kinds.
    """
    schema = "secrets array<struct<kind string, start int, end int, match_start int>>"
    return with_arrow_columns(docs, schema, partial(_scan, tagger), text_or_empty())


def _scan(tagger: ChainCrf, texts: pa.Array) -> list[list]:
    spans_by_row = [[] for _ in range(len(texts))]
    match_masks = [
        np.zeros(length, bool) for length in pc.utf8_length(texts).to_pylist()
    ]
    for kind, pattern in PATTERNS.items():
        for row in np.flatnonzero(pc.match_substring_regex(texts, pattern.expression)):
            for start, end, match_start in pattern.find(texts[row].as_py()):
                spans_by_row[row].append((kind, start, end, match_start))
                match_masks[row][start:end] = True
    for row, start, end in _predict_spans(tagger, texts):
        if not match_masks[row][start:end].all():
            spans_by_row[row].append((TAGGED, start, end, start))
    return [[sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]]


def _predict_spans(tagger: ChainCrf, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
    """Yield ``(text index, start, end)`` for each span of a ``BEGIN`` token and its following ``INSIDE`` tokens."""
    indexed_chunks = [
        (row, *chunk)
        for row, text in enumerate(texts.to_pylist())
        for chunk in _chunk_text(text)
    ]
    rows, offsets, chunks = zip(*indexed_chunks)
    chunks = pa.array(chunks, pa.string())
    file_types = file_type_flags(texts).take(rows)
    for batch_slice in slice_batch(chunks):
        tokens = Tokens.cut(chunks[batch_slice])
        tags = tagger.decode(
            tokens.features(file_types[batch_slice]), tokens.chain_lengths()
        )
        chunk_indices, starts = tokens.code_points(tokens.starts[tags == BEGIN])
        _, ends = tokens.code_points(
            tokens.ends[(tags != OUTSIDE) & (np.roll(tags, -1) != INSIDE)]
        )
        for chunk_idx, start, end in zip(
            chunk_indices + batch_slice.start, starts.tolist(), ends.tolist()
        ):
            yield rows[chunk_idx], offsets[chunk_idx] + start, offsets[chunk_idx] + end


def _chunk_text(text: str) -> Iterator[tuple[int, str]]:
    """Split a text into ``(offset, chunk)`` pairs to bound the tagger's memory usage.

    Splitting between lines does not affect predictions. An overlong line becomes several CRF sequences, split at a
    sentence boundary if possible and otherwise at a word boundary.
    """
    start = 0
    while len(text) > (limit := start + _CHUNK_CHARACTERS):
        end = next(
            (
                pos + 1
                for sep in ("\n", ". ", " ", ",")
                if (pos := text.rfind(sep, start, limit)) >= 0
            ),
            limit,
        )
        yield start, text[start:end]
        start = end
    yield start, text[start:]
