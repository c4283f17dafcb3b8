"""Identify languages by kernel ridge regression with a blended-spectrum presence kernel.

The kernel of two texts is the number of distinct character n-grams they share, up to a maximum length, divided by the
geometric mean of their distinct n-gram counts. A Nystroem approximation restricts the regression to kernels against
a small set of landmark strings, so fitting and scoring reduce to matrix products over batches of documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steplens.llm.arrays import lengths_to_offsets, expand_ranges
from steplens.llm.batches import with_arrow_columns, slice_batch
from steplens.llm.documents import text_or_empty
from steplens.llm.fitting import sample_distinct
from steplens.sources.workspace import materialize

UNDETERMINED = "und"
MAX_LANDMARKS = 1024

_MIN_LANDMARKS_PER_LANGUAGE = 4
_LANDMARK_CHARACTERS = 1500
_FIT_TASKS = 12
_CHARACTERS_PER_BATCH = 2**20
_ROWS_PER_BATCH = 512
_COLUMNS_PER_BATCH = 8192
_NGRAM_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def ngram_spectra(texts: pa.Array, max_n: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes, after lowercasing and delimiting letter runs with a space."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
    )
    cleaned = pc.replace_substring_regex(padded, r"[^\pL\pM]{2,}|[^\pL\pM ]", " ")
    return [_ngram_spectrum(text, max_n) for text in cleaned.to_pylist()]


def _ngram_spectrum(text: str, max_n: int) -> np.ndarray:
    unique_hashes = np.zeros(0, np.uint64)
    for start in range(0, len(text), _CHARACTERS_PER_BATCH):
        chunk = text[start : start + _CHARACTERS_PER_BATCH + max_n - 1]
        ngrams = [np.frombuffer(chunk.encode("utf-32-le"), "<u4").astype(np.uint64)]
        for length in range(1, max_n):
            ngrams.append(ngrams[-1][:-1] * _NGRAM_HASH_BASE + ngrams[0][length:])
        sorted_hashes = np.sort(np.concatenate([unique_hashes, *ngrams]))
        unique_hashes = sorted_hashes[
            np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
        ]
    return unique_hashes


class Landmarks:
    """Reference strings that every text is compared with, stored as an inverted index from n-gram to landmarks."""

    def __init__(self, texts: Sequence[str], max_n: int) -> None:
        spectra = ngram_spectra(pa.array(texts, pa.string()), max_n)
        self.longest = max_n
        self.sizes = np.array([len(spectrum) for spectrum in spectra])
        self.grams, counts = np.unique(np.concatenate(spectra), return_counts=True)
        self.holders = np.repeat(np.arange(len(spectra), dtype=np.int16), self.sizes)[
            np.argsort(np.concatenate(spectra))
        ]
        self.bounds = lengths_to_offsets(counts)

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the normalised kernel matrix between ``texts`` and the landmarks."""
        blocks = [
            texts[start : start + _ROWS_PER_BATCH]
            for start in range(0, len(texts), _ROWS_PER_BATCH)
        ]
        return np.vstack(
            [self._block(ngram_spectra(block, self.longest)) for block in blocks]
        )

    def _block(self, spectra: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(spectrum) for spectrum in spectra])
        ngrams = np.concatenate(spectra)
        ngram_ids = np.searchsorted(self.grams, ngrams).clip(max=len(self.grams) - 1)
        in_vocabulary = self.grams[ngram_ids] == ngrams
        rows = np.repeat(np.arange(len(spectra)), sizes)[in_vocabulary]
        ngram_ids = ngram_ids[in_vocabulary]
        is_present = np.bincount(ngram_ids, minlength=len(self.grams)) > 0
        present_ids = np.flatnonzero(is_present)
        columns = np.cumsum(is_present)[ngram_ids] - 1

        shared_counts = np.zeros((len(spectra), len(self.sizes)))
        for start in range(0, len(present_ids), _COLUMNS_PER_BATCH):
            block = present_ids[start : start + _COLUMNS_PER_BATCH]
            in_block = np.flatnonzero(
                (columns >= start) & (columns < start + len(block))
            )
            left = _presence_matrix(
                (len(spectra), len(block)), rows[in_block], columns[in_block] - start
            )
            ngram_idx, posting_idx = expand_ranges(
                self.bounds[block], self.bounds[block + 1]
            )
            shared_counts += left @ _presence_matrix(
                (len(block), len(self.sizes)), ngram_idx, self.holders[posting_idx]
            )
        return shared_counts / np.sqrt(np.outer(sizes, self.sizes))


def _presence_matrix(
    shape: tuple[int, int], rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    matrix = np.zeros(shape, np.float32)
    matrix[rows, columns] = 1
    return matrix


@dataclass(frozen=True)
class LanguageModel:
    """One-vs-rest language classifier, with one regression per language on the landmark kernel features."""

    languages: tuple[str, ...]
    landmarks: Landmarks
    coefficients: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        scores = self.landmarks.kernel(texts) @ self.coefficients
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        languages = np.where(
            has_letter,
            np.array(self.languages, object)[scores.argmax(axis=1)],
            UNDETERMINED,
        )
        return languages, np.where(
            has_letter, scores.max(axis=1).clip(0, 1).round(6), 0.0
        )


def fit_language_model(
    docs: DataFrame,
    texts_per_language: int = 4000,
    landmarks_per_language: int = 48,
    max_n: int = 4,
    ridge: float = 1e-3,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns of ``docs``, skipping rows with no language or no letters.

    The regression is fitted on a sample of about ``texts_per_language`` distinct full texts per language, with
    ``ridge`` as the penalty per text. Landmarks are passages from ``landmarks_per_language`` of these texts, or fewer
    if :data:`MAX_LANDMARKS` would be exceeded. With no training data, the model always predicts ``und``.
    """
    labelled = docs.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    labelled = labelled.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    max_languages = MAX_LANDMARKS // _MIN_LANDMARKS_PER_LANGUAGE
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"A model can tell at most {max_languages} languages apart")
    if not languages:
        return LanguageModel((UNDETERMINED,), Landmarks([""], max_n), np.zeros((1, 1)))

    sample = materialize(
        sample_distinct(labelled, texts_per_language, by="lang").repartition(_FIT_TASKS)
    )
    passages = _sample_landmark_passages(
        sample, min(landmarks_per_language, MAX_LANDMARKS // len(languages))
    )
    landmarks = Landmarks(passages, max_n)
    gram_matrix, moments = np.hsplit(
        _normal_equations(sample, landmarks, languages), [len(passages)]
    )
    penalty = (
        ridge
        * sample.count()
        * (landmarks.kernel(pa.array(passages)) + 1e-6 * np.eye(len(passages)))
    )
    return LanguageModel(
        tuple(languages), landmarks, np.linalg.solve(gram_matrix + penalty, moments)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the highest-scoring language for the full text, and its regression ``score``.

    The score is clipped to [0, 1], and ties go to the language that sorts first. Null texts and texts with no letters
    get ``und`` and a score of 0.
    """
    return with_arrow_columns(
        docs, "lang_pred string, score double", model.predict, text_or_empty()
    )


def _sample_landmark_passages(sample: DataFrame, per_language: int) -> list[str]:
    """Sample passages at pseudo-random offsets. Any string can be a landmark, and short ones bound the model size."""
    num_starts = F.greatest(F.length("text") - _LANDMARK_CHARACTERS + 1, F.lit(1))
    passage = F.substr(
        "text", F.pmod(F.hash("text"), num_starts) + 1, F.lit(_LANDMARK_CHARACTERS)
    )
    sampled = (
        sample_distinct(sample, 3 * per_language, by="lang")
        .select("lang", F.xxhash64("text"), passage)
        .collect()
    )
    return [
        row[2]
        for _, rows in groupby(sorted(sampled), key=itemgetter(0))
        for row in islice(rows, per_language)
    ]


def _normal_equations(
    sample: DataFrame, landmarks: Landmarks, languages: list[str]
) -> np.ndarray:
    """Compute ``[K'K | K'Y]`` for kernel matrix ``K`` and one-vs-rest targets ``Y``, summed across partitions."""
    shape = len(landmarks.sizes), len(landmarks.sizes) + len(languages)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in (
            input_batch[chunk]
            for input_batch in batches
            for chunk in slice_batch(input_batch["text"])
        ):
            kernel = landmarks.kernel(batch["text"])
            targets = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            ]
            total += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = (
        sample.coalesce(_FIT_TASKS)
        .mapInArrow(aggregate_partition, "total binary")
        .collect()
    )
    return sum(np.frombuffer(row.total).reshape(shape) for row in partial_sums)
