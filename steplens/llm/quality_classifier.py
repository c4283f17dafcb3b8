"""Score document quality with attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, labelled only at the bag level. Passages are represented by language-independent
style features and encoded by one hidden layer. Gated attention learns which passages determine the label, and the
document score is computed from the attention-weighted mean of the passage encodings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steplens.llm.arrays import (
    lengths_to_offsets,
    find_duplicates,
    mix64,
    rolling_hashes,
)
from steplens.llm.batches import with_arrow_columns
from steplens.llm.documents import text_or_empty
from steplens.llm.fitting import bounded_sample, minimise_adam
from steplens.llm.words import Words
from steplens.sources.workspace import materialize

# RE2 patterns for word-level features. Each feature is the fraction of a passage's words that match.
WORD_FEATURE_PATTERNS = {
    "letters only": r"^[\pL\pM]+$",
    "short": r"^\pL{1,3}$",
    "very long": r"^.{20}",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "shouted": r"\p{Lu}{2}",
    "with a digit": r"\pN",
    "ends a sentence": r"[.!?]$",
    "ends a clause": r"[,;:]$",
    "with a symbol": r"[\pS#%&*@\\/_]",
    "with a run of marks": r"[\pP\pS]{2}",
    "marks only": r"^[\pP\pS]+$",
}
NUM_FEATURES = len(WORD_FEATURE_PATTERNS) + 5

_HIDDEN_UNITS = 16
_ATTENTION_UNITS = 8
_WEIGHT_DECAY = 1e-4
_MIN_FEATURE_SCALE = 0.1


def extract_passage_features(
    words: Words, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage feature matrix and the number of passages per text.

    Each text is split into the fewest near-equal passages of at most ``passage_words`` words. The features are the
    :data:`WORD_FEATURE_PATTERNS` match rates, word length, three repetition measures and passage length.
    """
    word_counts = words.counts()
    passage_counts = -(-word_counts // passage_words)
    text_idx, position = words.places()
    passage_idx = (
        lengths_to_offsets(passage_counts)[text_idx]
        + position * passage_counts[text_idx] // word_counts[text_idx]
    )
    sizes = np.bincount(passage_idx)

    hashes = words.hashes()
    word_features = [
        *(words.matches(pattern) for pattern in WORD_FEATURE_PATTERNS.values()),
        np.log(words.lengths(), dtype=np.float32),
        (np.diff(words.ids, prepend=-1) == 0) & (position > 0),
        find_duplicates(hashes ^ mix64(passage_idx.astype(np.uint64)))[1],
        _repeated_phrase_mask(words, hashes ^ mix64(text_idx.astype(np.uint64))),
    ]
    passage_starts = lengths_to_offsets(sizes)[:-1]
    means = [
        np.add.reduceat(values, passage_starts, dtype=np.float32) / sizes
        for values in word_features
    ]
    return (
        np.column_stack([*means, sizes / passage_words]).astype(np.float32),
        passage_counts,
    )


def _repeated_phrase_mask(
    words: Words, hashes: np.ndarray, ngram_size: int = 4
) -> np.ndarray:
    is_repeated = np.zeros(len(hashes), bool)
    is_ngram_start = words.starts_window(ngram_size)
    is_repeated[is_ngram_start] = find_duplicates(
        rolling_hashes(hashes, ngram_size)[is_ngram_start]
    )[0]
    return is_repeated


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class GatedAttention:
    """Gated attention network. Bags are concatenated in ``features``; all ``bag_sizes`` must be positive."""

    def __init__(
        self, num_features: int, seed: int = 0, dtype: type = np.float32
    ) -> None:
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(dtype)

        self.encoder = init_weights(num_features, _HIDDEN_UNITS)
        self.offset = np.zeros(_HIDDEN_UNITS, dtype)
        self.content = init_weights(_HIDDEN_UNITS, _ATTENTION_UNITS)
        self.gate = init_weights(_HIDDEN_UNITS, _ATTENTION_UNITS)
        self.relevance = init_weights(_ATTENTION_UNITS)
        self.head = np.zeros(_HIDDEN_UNITS, dtype)
        self.bias = np.zeros(1, dtype)

    def parameters(self) -> list[np.ndarray]:
        return [
            self.encoder,
            self.offset,
            self.content,
            self.gate,
            self.relevance,
            self.head,
            self.bias,
        ]

    def predict(
        self, features: np.ndarray, bag_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and each passage's attention weight."""
        return self._forward(features, bag_sizes)[:2]

    def gradients(
        self, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradient of the mean log loss with respect to each of the :meth:`parameters`."""
        probs, weights, hidden, content, gate, pooled = self._forward(
            features, bag_sizes
        )
        d_logits = (probs - labels) / len(bag_sizes)
        d_passage = weights * np.repeat(d_logits, bag_sizes)
        d_relevance = d_passage * (
            hidden @ self.head - np.repeat(pooled @ self.head, bag_sizes)
        )
        d_gated = np.outer(d_relevance, self.relevance) * gate
        d_content = d_gated * (1 - content**2)
        d_gate = d_gated * content * (1 - gate)
        d_hidden = (
            np.outer(d_passage, self.head)
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        ) * (1 - hidden**2)
        return [
            features.T @ d_hidden,
            d_hidden.sum(axis=0),
            hidden.T @ d_content,
            hidden.T @ d_gate,
            d_relevance @ (content * gate),
            d_logits @ pooled,
            d_logits.sum(keepdims=True),
        ]

    def _forward(
        self, features: np.ndarray, bag_sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        bag_starts = lengths_to_offsets(bag_sizes)[:-1]
        hidden = np.tanh(features @ self.encoder + self.offset)
        content = np.tanh(hidden @ self.content)
        gate = _sigmoid(hidden @ self.gate)
        relevance = (content * gate) @ self.relevance
        weights = np.exp(
            relevance - np.repeat(np.maximum.reduceat(relevance, bag_starts), bag_sizes)
        )
        weights /= np.repeat(np.add.reduceat(weights, bag_starts), bag_sizes)
        pooled = np.add.reduceat(weights[:, None] * hidden, bag_starts)
        return (
            _sigmoid(pooled @ self.head + self.bias),
            weights,
            hidden,
            content,
            gate,
            pooled,
        )


@dataclass(frozen=True)
class QualityModel:
    passage_words: int
    centre: np.ndarray
    spread: np.ndarray
    network: GatedAttention

    def score(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        features, passage_counts = extract_passage_features(
            Words.split(texts), self.passage_words
        )
        scores = np.zeros(len(texts))
        non_empty = passage_counts > 0
        standardised = (features.astype(np.float64) - self.centre) / self.spread
        scores[non_empty], weights = self.network.predict(
            standardised, passage_counts[non_empty]
        )
        return scores.round(9), pa.ListArray.from_arrays(
            lengths_to_offsets(passage_counts).astype(np.int32), weights
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_passages: int = 100_000,
    passage_words: int = 64,
    steps: int = 200,
) -> QualityModel:
    """Fit the classifier on the ``docs`` labelled 0 or 1 in ``labels`` (``doc_id, quality``).

    Spark extracts passage features for a sample of at most ``max_documents`` labelled documents. Whole documents are
    then collected to the driver for training, up to ``max_passages`` passages in total. Rows are deduplicated, and a
    document with both labels is used once per label. Without training data, every text containing a word scores 0.5.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("float")
    )
    sampled_labels = bounded_sample(
        materialize(valid_labels.join(docs, "doc_id", "left_semi")), max_documents
    )

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        features, passage_counts = extract_passage_features(
            Words.split(texts), passage_words
        )
        return [
            pa.ListArray.from_arrays(
                lengths_to_offsets(passage_counts * NUM_FEATURES).astype(np.int32),
                features.ravel(),
            )
        ]

    labelled_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    features_df = with_arrow_columns(
        labelled_df, "features array<float>", extract_features, text_or_empty()
    )
    bags = _collect_bags(
        features_df.select("doc_id", "quality", "features"), max_passages
    )

    network = GatedAttention(NUM_FEATURES)
    if not bags.num_rows:
        return QualityModel(
            passage_words, np.zeros(NUM_FEATURES), np.ones(NUM_FEATURES), network
        )
    features = (
        bags["features"].combine_chunks().flatten().to_numpy().reshape(-1, NUM_FEATURES)
    )
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), _MIN_FEATURE_SCALE)
    training_data = (
        (features - mean) / scale,
        bags["passages"].to_numpy(),
        bags["quality"].to_numpy(),
    )

    def compute_gradients() -> list[np.ndarray]:
        grads = network.gradients(*training_data)
        return [
            grad + _WEIGHT_DECAY * param
            for grad, param in zip(grads, network.parameters())
        ]

    minimise_adam(network.parameters(), compute_gradients, steps, rate=0.05)
    return QualityModel(passage_words, mean, scale, network)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (probability of label 1), ``predicted`` (1 if ``score >= threshold``) and passage ``attention``.

    All passages are used, so long texts are not truncated. Null texts and texts without words score 0.
    """
    scored_df = with_arrow_columns(
        docs, "score double, attention array<double>", model.score, text_or_empty()
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _collect_bags(features_df: DataFrame, max_passages: int) -> pa.Table:
    """Collect distinct, non-empty bags in deterministic hash order, up to ``max_passages`` passages in total."""
    passage_count = F.expr(f"size(features) DIV {NUM_FEATURES}")
    bags = materialize(
        features_df.withColumns(
            {"draw": F.xxhash64(*features_df.columns), "passages": passage_count}
        )
        .filter(F.col("passages").between(1, max_passages))
        .dropDuplicates(["draw"])
    )
    bag_sizes = (
        bags.select("draw", "passages").orderBy("draw").limit(max_passages).toArrow()
    )
    sample_keys = bag_sizes["draw"].to_numpy()[
        np.cumsum(bag_sizes["passages"].to_numpy()) <= max_passages
    ]
    return (
        bags.filter(
            F.col("draw") <= int(sample_keys[-1]) if len(sample_keys) else F.lit(False)
        )
        .toArrow()
        .sort_by("draw")
    )
