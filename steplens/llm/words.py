"""Tokenize batches of texts into dictionary-encoded words, so expensive operations run once per distinct word."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from steplens.llm.arrays import lengths_to_offsets


@dataclass(frozen=True)
class Words:
    """A tokenized batch in which text ``t`` consists of the words ``vocabulary[ids[bounds[t]:bounds[t + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Words:
        """Split each text on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets).respelled(
            encoded.dictionary
        )

    def respelled(self, vocabulary: pa.Array) -> Words:
        """Replace each distinct word with the corresponding entry in ``vocabulary``, dropping any that become empty."""
        is_nonempty = (pc.binary_length(vocabulary).to_numpy() > 0).take(self.ids)
        if is_nonempty.all():
            return Words(vocabulary, self.ids, self.bounds)
        return Words(
            vocabulary,
            self.ids[is_nonempty],
            lengths_to_offsets(is_nonempty)[self.bounds],
        )

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's text index and its position within that text."""
        text_idx = np.repeat(np.arange(len(self.bounds) - 1), self.counts())
        return text_idx, np.arange(len(self.ids)) - self.bounds[text_idx]

    def starts_window(self, window_size: int) -> np.ndarray:
        """Return a mask of the words that start a full window of ``window_size`` words within their text."""
        return (
            np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.ids))
            >= window_size
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes, repeat(seed)),
            np.uint64,
            len(vocab_bytes),
        )
        return hashes.take(self.ids)

    def lengths(self) -> np.ndarray:
        """Return the length of each word in code points."""
        return pc.utf8_length(self.vocabulary).to_numpy().take(self.ids)

    def matches(self, pattern: str) -> np.ndarray:
        """Return a mask of the words that contain a match for the RE2 ``pattern``."""
        return (
            pc.match_substring_regex(self.vocabulary, pattern)
            .to_numpy(zero_copy_only=False)
            .take(self.ids)
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean ``values`` within each text."""
        return np.diff(lengths_to_offsets(values)[self.bounds])
