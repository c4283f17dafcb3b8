"""Tokenise texts for the secret tagger and extract token shape, context and file type features."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from steplens.llm.arrays import lengths_to_offsets
from steplens.llm.words import Words

FEATURE_BITS = 19

# RE2 patterns for token shape features.
SHAPE_PATTERNS = {
    "lower case": r"[a-z]",
    "upper case inside": r".[A-Z]",
    "digit": r"[0-9]",
    "joiner": r"[_-]",
    "base64 sign": r"[+/]",
    "beyond ASCII": r"[^\x00-\x7F]",
    "hexadecimal": r"^[0-9a-fA-F-]{7,}$",
    "digits among letters": r"([0-9][A-Za-z].*){2}",
    "restless case": r"[a-z][A-Z]{2,}[a-z][A-Z0-9]|([a-z][A-Z][a-z]?[A-Z0-9].*){2}",
}
# Keywords that typically precede a credential.
SECRET_KEYWORD_PATTERN = (
    r"(?i)pass(word|wd|phrase|$)|pwd|secret|token|key$|auth$|credential|bearer"
)

_SPACE, _WORD, _MARK = range(3)
_BYTE_CLASSES = np.full(256, _MARK, np.uint8)
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASSES[
    [*f"{string.ascii_letters}{string.digits}_+/-".encode(), *range(128, 256)]
] = _WORD
_LENGTH_BIN_EDGES = np.array([2, 4, 8, 12, 16, 20, 28, 40, 64])
# Bitmask for the last two SHAPE_PATTERNS, which indicate a random-looking token.
_RANDOMNESS = np.uint64(0b11)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def file_type_flags(texts: pa.Array) -> np.ndarray:
    """Return a bitmask per text: high assignment density (1), short lines (2), contains a PEM-style block (4)."""
    length = pc.binary_length(texts).to_numpy()
    assignments, newlines, pem_headers = (
        pc.count_substring_regex(texts, pattern).to_numpy()
        for pattern in ("[=:]", "\n", "-----BEGIN")
    )
    return (
        (assignments > length / 150)
        + 2 * (newlines + 1 > length / 60)
        + 4 * (pem_headers > 0)
    )


@dataclass(frozen=True)
class Tokens:
    """Tokenised texts. A token is a run of letters, digits and ``_+/-``, or any other single non-space character.

    Each line is one CRF sequence. ``starts`` and ``ends`` are byte offsets into ``data``, which holds the concatenated
    texts with boundaries at ``text_bounds``.
    """

    words: Words
    starts: np.ndarray
    ends: np.ndarray
    opens_line: np.ndarray
    data: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def cut(cls, texts: pa.Array) -> Tokens:
        buffers = [text + b"\n" for text in texts.cast(pa.large_binary()).to_pylist()]
        data = np.frombuffer(b"".join(buffers), np.uint8)
        text_bounds = lengths_to_offsets([len(text) for text in buffers])
        byte_classes = _BYTE_CLASSES.take(data)
        edges = np.flatnonzero(
            (np.diff(byte_classes, prepend=np.uint8(_MARK)) != 0)
            | (byte_classes == _MARK)
        )
        offsets = np.append(edges, len(data))
        segments = pa.Array.from_buffers(
            pa.large_string(),
            len(edges),
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        is_token = byte_classes[edges] != _SPACE
        encoded = segments.filter(is_token).dictionary_encode()
        starts = edges[is_token]

        is_line_start = np.zeros(len(starts) + 1, bool)
        is_line_start[
            np.searchsorted(starts, np.append(0, np.flatnonzero(data == ord("\n"))))
        ] = True
        words = Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, text_bounds),
        )
        return cls(
            words, starts, offsets[1:][is_token], is_line_start[:-1], data, text_bounds
        )

    def chain_lengths(self) -> np.ndarray:
        return np.diff(np.flatnonzero(self.opens_line), append=len(self.starts))

    def code_points(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert byte offsets to ``(text index, code point offset within that text)``."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_idx = np.searchsorted(self.text_bounds, offsets, side="right") - 1
        char_pos, text_start = (
            pos - np.searchsorted(continuations, pos)
            for pos in (offsets, self.text_bounds[text_idx])
        )
        return text_idx, char_pos - text_start

    def features(self, file_types: np.ndarray) -> np.ndarray:
        """Return one row of hashed features per template, given each text's :func:`file_type_flags`."""
        words = self.words
        token_idx = np.arange(len(self.starts))
        word_hash = words.respelled(pc.ascii_lower(words.vocabulary)).hashes()
        first_byte = self.data[self.starts]
        lengths = self.ends - self.starts
        is_punct = _BYTE_CLASSES[first_byte] == _MARK
        is_assign = (first_byte == ord("=")) | (first_byte == ord(":"))
        shape_bits = self._shapes().take(words.ids)
        shape = np.where(is_punct, word_hash, shape_bits)
        no_space_before = self.starts == np.roll(self.ends, 1)
        is_line_end = np.roll(self.opens_line, -1)

        def lag(values: np.ndarray) -> np.ndarray:
            return np.roll(values, 1) * ~self.opens_line

        def lead(values: np.ndarray) -> np.ndarray:
            return np.roll(values, -1) * ~is_line_end

        def last_true_index(mask: np.ndarray) -> np.ndarray:
            return np.maximum.accumulate(token_idx * mask)

        # Find the nearest preceding word on the same line and check for a "=" or ":" in between.
        prev_word_end = last_true_index(lag(~is_punct))
        has_prev_word = prev_word_end > last_true_index(self.opens_line)
        prev_word_hash = word_hash[prev_word_end - 1] * has_prev_word
        context = has_prev_word * (
            words.matches(SECRET_KEYWORD_PATTERN)[prev_word_end - 1]
            + 2 * (last_true_index(lag(is_assign)) > prev_word_end)
        )
        # A value assigned to a secret keyword may contain punctuation, so flag all tokens up to the next whitespace.
        in_secret_value = last_true_index((context == 3) & ~is_punct) >= np.maximum(
            last_true_index(~no_space_before), 1
        )
        prefix = sum(
            self.data.take(self.starts + n, mode="clip").astype(np.int64) << 8 * n
            for n in range(3)
        )
        file_type = np.repeat(file_types, words.counts())

        templates = [
            (shape,),
            (shape_bits & _RANDOMNESS, lengths >= 20),
            (word_hash,),
            (prefix * (lengths >= 16),),
            (shape, no_space_before, lag(shape)),
            (shape, lead(no_space_before), lead(shape)),
            (lag(word_hash), no_space_before, is_punct),
            (lead(word_hash), lead(no_space_before), is_punct),
            (prev_word_hash, is_punct),
            (context, is_punct, lengths >= 8),
            (context, shape),
            (in_secret_value, is_punct, lead(no_space_before), lead(is_punct)),
            (file_type, shape),
            (self.opens_line, is_line_end, shape),
        ]
        return np.array(
            [
                _hash_features(template_id, parts)
                for template_id, parts in enumerate(templates, start=1)
            ]
        )

    def _shapes(self) -> np.ndarray:
        """Pack each distinct token's length bin and shape flags into one integer."""
        vocabulary = self.words.vocabulary
        shapes = np.searchsorted(
            _LENGTH_BIN_EDGES, pc.utf8_length(vocabulary).to_numpy(), side="right"
        )
        for pattern in SHAPE_PATTERNS.values():
            shapes = 2 * shapes + pc.match_substring_regex(
                vocabulary, pattern
            ).to_numpy(zero_copy_only=False)
        return shapes.astype(np.uint64)


def _hash_features(template_id: int, parts: tuple[np.ndarray, ...]) -> np.ndarray:
    hashes = np.full(
        len(parts[0]), template_id * int(_HASH_MULTIPLIER) % 2**64, np.uint64
    )
    for part in parts:
        hashes ^= part.astype(np.uint64, copy=False)
        hashes *= _HASH_MULTIPLIER
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
