"""Detect benchmark contamination using sliding-window SimHash, multi-index hashing and exact verification.

For each distinct item length, a SimHash fingerprint is computed for every window of that many shingles. Item
fingerprints are indexed by four 16-bit blocks with a Hamming ball around each, which guarantees that every window
within the radius of an item of the same size is a candidate. Candidates are verified by weighted Jaccard similarity.
Documents are scanned once without a shuffle, unless the benchmark is large enough to need multiple shards.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steplens.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    chunk_slices,
    rolling_hashes,
)
from steplens.llm.batches import with_arrow_columns
from steplens.llm.documents import (
    join_by_document_key,
    document_key_columns,
    text_or_empty,
    unique_column_name,
)
from steplens.llm.hamming import BITS, hamming_ball, plan_segments
from steplens.llm.words import Words
from steplens.operators.events import union_batches
from steplens.operators.joins import lookup
from steplens.sources.dataset import create_literal_df
from steplens.sources.workspace import materialize

SHARD_BYTES = 64 * 2**20

_LEAKS_SCHEMA = "array<struct<item_id bigint, similarity double, start int, end int>>"
_NUM_BLOCKS = 4
_BLOCK_BITS = BITS // _NUM_BLOCKS
_BLOCK_VALUES = 2**_BLOCK_BITS
# Each table entry packs a 4-bit gap (minimum Hamming distance) per block. A fingerprint looks up four entries. The mask
# selects the matching block's gap from each, 12 bits apart, and one multiplication sums them into the top 12 bits.
_GAP_SHIFTS = np.array([[12], [8], [4], [0]], np.uint16)
_GAP_MASK = np.uint64(0x000F_00F0_0F00_F000)
_GAP_SUM_MULTIPLIER = np.uint64(0x0010_0100_1001 << 4)
_GAP_SUM_SHIFT = 52
# Large enough to amortise loading each window size's gap table into the CPU cache.
_WINDOW_BATCH_SIZE = 2**16
_MATCH_BATCH_SIZE = 2**16
_POSTING_LISTS_PER_ITEM = 2**9
_GROWTH_PER_SIZE = 8
_WEIGHT_SCALE = 2**40
_BYTES_PER_ITEM = 400
_BYTES_PER_SHINGLE = 16
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}][^\x20\x09-\x0D]*"
_NON_WORD_CHARS = regex.compile(r"[^\p{L}\p{M}\p{N}\n]")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    radius: int = 13,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add a ``leaks`` column listing the ``benchmark`` items (``item_id, text``) found in each text, sorted by id.

    An item matches if a window of the same word count (or the whole text, if shorter) has a fingerprint within
    ``radius`` bits of the item's and a similarity of at least ``min_similarity``. The most similar matching window is
    reported, with ties going to the earliest, as ``start`` and ``end`` (exclusive) offsets into the normalised words.
    Normalisation case-folds words, keeps only letters and digits, and drops words left empty. Similarity is the
    weighted Jaccard index of the two shingle multisets. An item's shingle that occurs in ``n`` distinct items has
    weight ``1 / (1 + ln n)``, which down-weights shared instructions. All other shingles have weight 1.

    Null texts and items shorter than one shingle never match. Duplicate items are reported once per id, and a null id
    is reported as null. The benchmark is indexed in shards of about ``shard_bytes``, one at a time, and each shard
    requires a scan of the documents. A shard holds up to 15,000 items of 40 words at the default radius.
    """
    shards = _shard_items(
        _weighted_items(benchmark, shingle_words), radius, shard_bytes
    )

    def search_shard(shard: DataFrame) -> DataFrame:
        index = _BenchmarkIndex(
            map(_BenchmarkItem.of, shard.toArrow().to_pylist()),
            shingle_words,
            min_similarity,
            radius,
        )
        return with_arrow_columns(
            docs, f"leaks {_LEAKS_SCHEMA}", index.search, text_or_empty()
        )

    if len(shards) == 1:
        return search_shard(shards[0]).withColumn("leaks", F.sort_array("leaks"))
    shard_leaks = [
        materialize(
            search_shard(shard)
            .filter(F.size("leaks") > 0)
            .select(*document_key_columns(), "leaks")
        )
        for shard in shards
    ]
    merged = (
        union_batches(*shard_leaks)
        .groupBy("id", "check")
        .agg(F.flatten(F.collect_set("leaks")).alias("leaks"))
    )
    temp_col = unique_column_name(docs)
    leaks = F.coalesce(F.sort_array(F.col(temp_col)["leaks"]), F.array())
    return (
        join_by_document_key(docs, merged, temp_col)
        .withColumn("leaks", leaks)
        .drop(temp_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return the rows of ``docs`` that have no leaks, unchanged. ``options`` are passed to :func:`find_leaks`."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return (
        find_leaks(packed, benchmark, **options)
        .filter(F.size("leaks") == 0)
        .select("row.*")
    )


def with_distinctive_lines(benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Return ``item_id, text`` for every item, plus a row for each line that uniquely identifies its item.

    Use this when documents may have had lines removed, or may quote a question without its answer. A line must have at
    least ``min_words`` normalised words and occur in only one distinct item, which excludes shared instructions. Case,
    whitespace and punctuation are ignored. Null texts become empty strings, and duplicate items keep all their ids.
    """

    def hash_normalised(column: str) -> Column:
        return F.xxhash64(
            F.regexp_replace(F.lower(column), f"{_NON_WORD_CHARS.pattern}|\n", "")
        )

    items = benchmark.select("item_id", text_or_empty().alias("text"))
    lines = (
        items.withColumn("content", hash_normalised("text"))
        .select("item_id", "content", F.explode(F.split("text", "\n")).alias("line"))
        .filter(F.regexp_count("line", F.lit(_WORD_PATTERN)) >= min_words)
        .withColumn("spelling", hash_normalised("line"))
    )
    line_stats = lines.groupBy("spelling").agg(
        F.min("content").alias("first"), F.max("content").alias("last")
    )
    distinctive = lookup(
        lines,
        line_stats.filter("first = last"),
        ["spelling"],
        spread_by="content",
        how="left_semi",
    )
    return items.unionByName(
        distinctive.filter("spelling != content").selectExpr("item_id", "line AS text")
    )


def window_fingerprints(
    shingles: np.ndarray, sizes: Iterable[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each size with the SimHash of its windows at every position where the largest size fits.

    Tied votes give a 0 bit. Densely spaced sizes are computed incrementally, and sparse ones from prefix sums.
    """
    sizes = sorted(sizes)
    num_windows = len(shingles) - sizes[-1] + 1
    num_dense = max(
        (
            rank
            for rank, size in enumerate(sizes, start=1)
            if size <= _GROWTH_PER_SIZE * rank
        ),
        default=0,
    )
    if num_dense:
        yield from _incremental_fingerprints(
            shingles, set(sizes[:num_dense]), num_windows
        )
    if num_dense < len(sizes):
        bits = np.unpackbits(np.append(np.uint64(0), shingles).view(np.uint8)).reshape(
            -1, BITS
        )
        votes = np.cumsum(bits, axis=0, dtype=np.int32)
        for size in sizes[num_dense:]:
            yield size, np.packbits(
                votes[size : size + num_windows] - votes[:num_windows] > size // 2
            ).view(np.uint64)


def _incremental_fingerprints(
    shingles: np.ndarray, sizes: set[int], count: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Extend the first ``count`` windows one shingle at a time, yielding their fingerprints at each of ``sizes``.

    A window's 64 vote counters are bit-sliced: plane ``p`` holds bit ``p`` of every counter, so extending all windows
    by one shingle takes a few XOR and AND passes. Each counter stores ``votes - size // 2 - 1`` biased by the value of
    its top bit, so the top plane is the majority vote. A plane is added only when the counters could overflow.
    """
    planes = [np.zeros(count, np.uint64)]
    inverted = ~shingles
    for size in range(1, max(sizes) + 1):
        if (size // 2 + 1).bit_length() == len(planes):
            planes.insert(-1, ~planes[-1])
        if size % 2:
            carry = shingles[size - 1 : size - 1 + count]
            for plane in planes[:-1]:
                overflow = plane & carry
                plane ^= carry
                carry = overflow
        else:
            carry = inverted[size - 1 : size - 1 + count]
            for plane in planes[:-1]:
                plane ^= carry
                carry = plane & carry
        planes[-1] = planes[-1] ^ carry
        if size in sizes:
            yield size, planes[-1]


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of all texts and the offsets that delimit each text."""
    words = Words.split(texts)
    words = words.respelled(_normalise_vocabulary(words.vocabulary))
    hashes = rolling_hashes(words.hashes(), shingle_words)[
        words.starts_window(shingle_words)
    ]
    return hashes, lengths_to_offsets(np.maximum(words.counts() - shingle_words + 1, 0))


def _normalise_vocabulary(vocabulary: pa.Array) -> pa.Array:
    """Case-fold the words and keep only their letters and digits. Each distinct character is checked once."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(vocabulary)], vocabulary.cast(pa.string())),
        "\n",
    )
    codepoints = np.frombuffer(joined[0].as_py().casefold().encode("utf-32-le"), "<u4")
    allowed = np.bincount(codepoints) > 0
    allowed[
        [
            codepoint
            for codepoint in np.flatnonzero(allowed)
            if _NON_WORD_CHARS.match(chr(codepoint))
        ]
    ] = False
    return pc.split_pattern(
        pa.array([codepoints[allowed.take(codepoints)].tobytes().decode("utf-32-le")]),
        "\n",
    ).flatten()


def _weighted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``item_id, shingles, weights`` for each distinct item with a shingle. Both arrays are in text order."""

    def compute_shingles(texts: pa.Array) -> list[pa.Array]:
        hashes, offsets = shingle_hashes(texts, shingle_words)
        return [
            pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))
        ]

    item_shingles = materialize(
        with_arrow_columns(
            benchmark, "shingles array<bigint>", compute_shingles, text_or_empty()
        )
        .select(
            F.col("item_id").cast("bigint"),
            F.xxhash64("shingles").alias("content"),
            "shingles",
        )
        .select(
            "item_id", "content", F.posexplode("shingles").alias("position", "shingle")
        )
    )
    weights = item_shingles.groupBy("shingle").agg(
        (1 / (1 + F.ln(F.count_distinct("content")))).alias("weight")
    )
    return materialize(
        lookup(item_shingles, weights, ["shingle"], spread_by="content", how="inner")
        .groupBy("item_id", "content")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("position", "shingle", "weight"))
            ).alias("parts")
        )
        .selectExpr("item_id", "parts.shingle AS shingles", "parts.weight AS weights")
    )


def _shard_items(items: DataFrame, radius: int, shard_bytes: int) -> list[DataFrame]:
    """Range-partition the items by size into shards whose indexes take about ``shard_bytes`` each.

    Each size in a shard costs one fingerprint per window, so items of the same size are split only at shard boundaries.
    """
    counts = dict(sorted(items.groupBy(F.size("shingles")).count().collect()))
    index_bytes = [
        _BlockIndex.footprint(size, count, radius) for size, count in counts.items()
    ]
    if sum(index_bytes) <= shard_bytes:
        return [items]
    byte_ranges = create_literal_df(
        items.sparkSession,
        size=list(counts),
        start=lengths_to_offsets(index_bytes)[:-1].tolist(),
        width=index_bytes,
    )
    joined = items.join(byte_ranges, F.size("shingles") == F.col("size"))
    shard = F.expr(
        f"(start + pmod(xxhash64(item_id, shingles), width)) DIV {shard_bytes}"
    )
    return [
        joined.filter(shard == shard_id)
        for (shard_id,) in sorted(joined.select(shard).distinct().collect())
    ]


def _simhash(shingles: np.ndarray) -> np.uint64:
    votes = np.unpackbits(shingles.view(np.uint8)).reshape(-1, BITS).sum(axis=0)
    return np.packbits(2 * votes > len(shingles)).view(np.uint64)[0]


@dataclass(frozen=True)
class _BenchmarkItem:
    item_id: int | None
    shingles: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, row: dict) -> _BenchmarkItem:
        return cls(
            row["item_id"],
            np.array(row["shingles"], np.int64).view(np.uint64),
            np.array(row["weights"]),
        )


class _SlidingJaccard:
    """Incremental weighted Jaccard similarity between an item and a window sliding forward over one text.

    Each shingle is added and removed at most once, even if candidates overlap. Integer weights keep the sums exact.
    """

    def __init__(self, item: _BenchmarkItem, text: np.ndarray) -> None:
        shingles = item.shingles.tolist()
        weights = (item.weights * _WEIGHT_SCALE).astype(np.int64).tolist()
        self.text = text
        self.weights = dict(zip(shingles, weights))
        self.unmatched = Counter(shingles)
        self.shared = 0
        self.either = sum(weights)
        self.start = 0
        self.end = 0

    def similarity(self, start: int, end: int) -> float:
        for shingle in self.text[self.start : min(start, self.end)].tolist():
            self.unmatched[shingle] += 1
            self._count(shingle, -1)
        for shingle in self.text[max(start, self.end) : end].tolist():
            self._count(shingle, 1)
            self.unmatched[shingle] -= 1
        self.start, self.end = start, end
        return self.shared / self.either

    def _count(self, shingle: int, sign: int) -> None:
        weight = sign * self.weights.get(shingle, _WEIGHT_SCALE)
        if self.unmatched[shingle] > 0:
            self.shared += weight
        else:
            self.either += weight


class _BlockIndex:
    """Inverted index of same-size items, keyed by every block value within that block's search radius of an item.

    ``postings`` holds the concatenated posting lists and ``directory`` holds their offsets. To save memory, indexes
    with few items key on a block's leading bits only. A prefix never differs by more bits than the full block, so no
    neighbour is missed.

    ``gaps`` holds the Hamming distance to the nearest item for each block and value. The sum over blocks is a lower
    bound on a window's distance to any item. With few items, it prunes nearly all windows before postings are read.
    """

    def __init__(self, items: list[_BenchmarkItem], radius: int) -> None:
        self.items = items
        self.radius = radius
        self.key_bits = _key_bits(len(items))
        self.fingerprints = np.array([_simhash(item.shingles) for item in items])

        lengths = np.zeros((_NUM_BLOCKS, 2**self.key_bits), np.int64)
        postings = []
        for block, masks in enumerate(_hamming_ball_masks(self.key_bits, radius)):
            keys = (
                _leading_bits(self.fingerprints, self.key_bits)[:, [block]] ^ masks
            ).ravel()
            lengths[block] = np.bincount(keys, minlength=2**self.key_bits)
            postings.append(
                (np.argsort(keys, kind="stable") // len(masks)).astype(
                    np.min_scalar_type(len(items))
                )
            )
        self.directory = lengths_to_offsets(lengths.ravel()).astype(np.uint32)
        self.postings = np.concatenate(postings)

        gaps = np.full(_NUM_BLOCKS * _BLOCK_VALUES, 15, np.uint16)
        gaps[_block_keys(self.fingerprints, _BLOCK_BITS)] = 0
        for bit in range(_BLOCK_BITS):
            gaps = np.minimum(gaps, gaps.reshape(-1, 2, 2**bit)[:, ::-1].ravel() + 1)
        self.gaps = np.bitwise_or.reduce(gaps.reshape(_NUM_BLOCKS, -1) << _GAP_SHIFTS)

    @staticmethod
    def footprint(size: int, num_items: int, radius: int) -> int:
        """Estimate the bytes needed to index ``num_items`` items of ``size`` shingles, including the items."""
        key_bits = _key_bits(num_items)
        posting_bytes = (
            sum(map(len, _hamming_ball_masks(key_bits, radius)))
            * np.min_scalar_type(num_items).itemsize
        )
        directory_bytes = 4 * _NUM_BLOCKS * 2**key_bits
        gap_bytes = 2 * _BLOCK_VALUES
        return (
            num_items * (posting_bytes + size * _BYTES_PER_SHINGLE + _BYTES_PER_ITEM)
            + directory_bytes
            + gap_bytes
        )

    def near(self, fingerprints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of ``(window, item)`` index pairs within the radius, once per matching block."""
        lower_bound = self.gaps.take(fingerprints.view(np.uint16), mode="wrap").view(
            np.uint64
        )
        lower_bound &= _GAP_MASK
        lower_bound *= _GAP_SUM_MULTIPLIER
        candidates = np.flatnonzero(
            lower_bound < np.uint64(self.radius + 1 << _GAP_SUM_SHIFT)
        )
        if not len(candidates):
            return
        keys = _block_keys(fingerprints[candidates], self.key_bits).ravel()
        probes = np.repeat(fingerprints[candidates], _NUM_BLOCKS)
        starts, ends = (
            self.directory.take(indices).astype(np.int64)
            for indices in (keys, keys + 1)
        )
        for chunk in chunk_slices(ends - starts, _MATCH_BATCH_SIZE):
            probe_idx, posting_idx = expand_ranges(starts[chunk], ends[chunk])
            item_idx = self.postings.take(posting_idx)
            distance = np.bitwise_count(
                probes[chunk].take(probe_idx) ^ self.fingerprints.take(item_idx)
            )
            if len(matches := np.flatnonzero(distance <= self.radius)):
                yield candidates[
                    (chunk.start + probe_idx[matches]) // _NUM_BLOCKS
                ], item_idx[matches]


def _key_bits(num_items: int) -> int:
    return min((num_items * _POSTING_LISTS_PER_ITEM).bit_length(), _BLOCK_BITS)


@cache
def _hamming_ball_masks(key_bits: int, radius: int) -> list[np.ndarray]:
    return [
        np.array(hamming_ball(key_bits, block.radius), np.uint16)
        for block in plan_segments(_NUM_BLOCKS, radius)
    ]


def _leading_bits(fingerprints: np.ndarray, key_bits: int) -> np.ndarray:
    """Return the leading ``key_bits`` bits of each block, with one row per fingerprint."""
    return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS) >> (
        _BLOCK_BITS - key_bits
    )


def _block_keys(fingerprints: np.ndarray, key_bits: int) -> np.ndarray:
    """Return :func:`_leading_bits` prefixed with the block index, so each block has its own key range."""
    return _leading_bits(fingerprints, key_bits) + (np.arange(_NUM_BLOCKS) << key_bits)


class _BenchmarkIndex:
    """Search index for one benchmark shard, sent to the executors."""

    def __init__(
        self,
        items: Iterable[_BenchmarkItem],
        shingle_words: int,
        min_similarity: float,
        radius: int,
    ) -> None:
        self.shingle_words = shingle_words
        self.min_similarity = min_similarity
        items_by_size = defaultdict(list)
        for item in items:
            items_by_size[len(item.shingles)].append(item)
        self.indexes = {
            size: _BlockIndex(group, radius) for size, group in items_by_size.items()
        }

    def search(self, texts: pa.Array) -> list[list]:
        shingles, offsets = shingle_hashes(texts, self.shingle_words)
        leaks = [[] for _ in range(len(texts))]
        for (row, size, item_idx), starts in self._candidates(
            shingles, offsets
        ).items():
            item = self.indexes[size].items[item_idx]
            text = shingles[offsets[row] : offsets[row + 1]]
            jaccard, width = _SlidingJaccard(item, text), min(size, len(text))
            scored = (
                (jaccard.similarity(start, start + width), start)
                for start in sorted(starts)
            )
            similarity, start = max(scored, key=itemgetter(0))
            if similarity >= self.min_similarity:
                leaks[row].append(
                    (
                        item.item_id,
                        similarity,
                        start,
                        start + width + self.shingle_words - 1,
                    )
                )
        return [leaks]

    def _candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int, int], set[int]]:
        """Map each ``(row, size, item)`` to the start positions in that text of windows within the item's radius."""
        candidates = defaultdict(set)
        for size, starts, items in chain(
            self._near_windows(shingles, offsets), self._near_texts(shingles, offsets)
        ):
            rows = np.searchsorted(offsets, starts, side="right") - 1
            for row, item, start in zip(
                rows.tolist(), items.tolist(), (starts - offsets[rows]).tolist()
            ):
                candidates[row, size, item].add(start)
        return candidates

    def _near_windows(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Match sliding windows over the concatenated texts, discarding matches that cross a text boundary."""
        max_length = np.diff(offsets).max()
        sizes = [size for size in self.indexes if size <= max_length]
        if not sizes:
            return
        padding = max(sizes) - 1
        padded = np.concatenate([shingles, np.zeros(padding, np.uint64)])
        for batch_start in range(0, len(shingles), _WINDOW_BATCH_SIZE):
            batch = padded[batch_start : batch_start + _WINDOW_BATCH_SIZE + padding]
            for size, fingerprints in window_fingerprints(batch, sizes):
                for windows, items in self.indexes[size].near(fingerprints):
                    starts = batch_start + windows
                    in_bounds = (
                        starts + size
                        <= offsets[np.searchsorted(offsets, starts, side="right")]
                    )
                    yield size, starts[in_bounds], items[in_bounds]

    def _near_texts(self, shingles: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Match each whole text against the items that are longer than it."""
        lengths = np.diff(offsets)
        short_rows = np.flatnonzero(
            (lengths > 0) & (lengths < max(self.indexes, default=0))
        )
        fingerprints = np.array(
            [_simhash(shingles[offsets[row] : offsets[row + 1]]) for row in short_rows],
            np.uint64,
        )
        for size, index in self.indexes.items():
            is_shorter = lengths[short_rows] < size
            for texts, items in index.near(fingerprints[is_shorter]):
                yield size, offsets[short_rows[is_shorter][texts]], items
