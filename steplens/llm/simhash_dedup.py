"""Group near-duplicate documents by SimHash fingerprint, using multi-index hashing to find matches.

Fingerprints are deduplicated first. Each segment's hash table is partitioned into *cells* by its leading bits. A
fingerprint probes the cells within its Hamming ball, enumerates the remaining bit flips in each, looks up candidates
and verifies their full Hamming distance. Skewed cells are split into tiles of bounded size, and each tile returns a
spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steplens.llm.arrays import expand_ranges
from steplens.llm.batches import with_arrow_columns
from steplens.llm.documents import document_key_columns, text_or_empty
from steplens.llm.hamming import BITS, Segment, hamming_ball, plan_segments
from steplens.operators.components import find_connected_components
from steplens.operators.joins import lookup
from steplens.operators.skew import get_salt_bucket_count
from steplens.sources.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_ROWS = 50_000

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16
_CANDIDATE_BATCH_SIZE = 2**19
_INITIAL_CANDIDATE_LIMIT = 16
# Above this many fingerprints, 21-bit segments collide so often that two segments with larger Hamming balls cost less.
_THREE_SEGMENT_MAX_ROWS = 2**27
_CELL_KEYS = ["segment", "cell"]
_TILE_KEYS = [*_CELL_KEYS, "table_piece", "probe_piece"]


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``, the 64-bit SimHash of ``text`` as a signed integer.

    A-Z are lowercased, and each shingle of ``shingle_words`` space-joined words is hashed with XXH64 and seed 42.
    A shorter text forms one shingle. A bit is set if it is set in more than half of the hashes, counting duplicates,
    so ties give 0. A null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return [np.array([_simhash(text, shingle_words) for text in encoded], np.int64)]

    return with_arrow_columns(
        docs, "fingerprint bigint", compute_fingerprints, text_or_empty()
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row of ``docs``, including duplicate rows.

    Fingerprints are connected when they differ in at most ``max_distance`` bits. ``component_id`` is the smallest
    ``doc_id`` in the row's connected component. It is null only if no document in the component has an id.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return members.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, choosing the smallest id, nulls last."""
    members = _assign_duplicate_groups(docs, shingle_words, max_distance)
    canonical_keys = (
        members.filter("id = leader.id AND check = leader.check")
        .select("id", "check")
        .distinct()
    )
    distinct_docs = docs.select(
        *document_key_columns(), F.struct("*").alias("row")
    ).dropDuplicates(["id", "check"])
    return distinct_docs.join(canonical_keys, ["id", "check"], "left_semi").select(
        "row.*"
    )


def build_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segment_count: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges ``a, b`` over distinct fingerprints, with the same connectivity as all pairs within ``max_distance``.

    ``segment_count`` (2 or 3) and ``tile_rows`` only control partitioning and do not affect the connected components.
    """
    if segment_count not in (None, 2, 3):
        raise ValueError(
            f"Fingerprints are cut into 2 or 3 segments, not {segment_count}"
        )
    num_rows = fingerprints.count()
    segments = plan_segments(
        segment_count or (3 if num_rows <= _THREE_SEGMENT_MAX_ROWS else 2), max_distance
    )
    target_cells = max(
        get_salt_bucket_count(fingerprints.sparkSession), 8 * num_rows // tile_rows
    )
    cell_bits = min(
        target_cells.bit_length(), *(segment.width - 1 for segment in segments)
    )

    probes = _generate_probes(fingerprints, segments, cell_bits)
    split_counts = probes.groupBy(*_CELL_KEYS).agg(
        F.greatest(F.ceil(F.count_if("at_home") / tile_rows), F.lit(1)).alias(
            "table_pieces"
        ),
        F.ceil(F.count("*") / tile_rows).alias("probe_pieces"),
    )
    hot_cells = materialize(split_counts.filter("probe_pieces > 1"))
    probes = lookup(probes, hot_cells, _CELL_KEYS, spread_by="fingerprint").fillna(
        1, ["table_pieces", "probe_pieces"]
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = F.pmod(F.xxhash64("fingerprint"), F.col(f"{side}_pieces")).alias(
            f"{side}_piece"
        )
        other_salts = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_side}_pieces") - 1)
        ).alias(f"{other_side}_piece")
        return df.select(*_CELL_KEYS, salt, other_salts, "fingerprint", "reach")

    table_entries = assign_tiles(probes.filter("at_home"), "table", "probe").withColumn(
        "reach", F.lit(-1)
    )
    tiles = table_entries.unionByName(assign_tiles(probes, "probe", "table")).groupBy(
        *_TILE_KEYS
    )
    build_forest = partial(_tile_spanning_forest, segments, cell_bits, max_distance)
    return tiles.applyInArrow(lambda tile: build_forest(tile), "a bigint, b bigint")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    bit_votes = np.zeros(BITS, np.int64)
    while batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, BITS)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "big", signed=True)


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's document key and fingerprint, with the key of its group's canonical document as ``leader``."""
    hashed = materialize(
        add_fingerprints(docs, shingle_words).select(
            *document_key_columns(), "doc_id", "fingerprint"
        )
    )
    min_doc_key = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "id", "check", "doc_id")
    ).alias("first")
    deduped = materialize(hashed.groupBy("fingerprint").agg(min_doc_key))
    components = find_connected_components(
        build_hamming_edges(deduped.select("fingerprint"), max_distance)
    )

    labeled = deduped.join(components, F.col("fingerprint") == F.col("node"), "left")
    labeled = materialize(
        labeled.select(
            "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
        )
    )
    canonical = materialize(labeled.groupBy("root").agg(F.min("first").alias("leader")))
    mapping = lookup(
        labeled, canonical, ["root"], spread_by="fingerprint", how="inner"
    ).select("fingerprint", "leader")
    return lookup(hashed, mapping, ["fingerprint"], spread_by="id", how="inner")


def _generate_probes(
    fingerprints: DataFrame, searched: list[Segment], cell_bits: int
) -> DataFrame:
    """Return the cells each fingerprint probes, with the remaining search radius in bits as ``reach``.

    Hamming distance is symmetric, so a pair spanning two cells is only compared in the lower-numbered cell.
    """
    probe_structs = ", ".join(
        f"named_struct('segment', {segment_idx}, 'shift', {segment.shift + segment.width - cell_bits}, "
        f"'flip', {mask}, 'reach', {segment.radius - mask.bit_count()})"
        for segment_idx, segment in enumerate(searched)
        for mask in hamming_ball(cell_bits, segment.radius)
    )
    base_cell = (
        f"CAST(shiftrightunsigned(fingerprint, shift) & {2**cell_bits - 1} AS INT)"
    )
    return (
        fingerprints.selectExpr("fingerprint", f"inline(array({probe_structs}))")
        .filter(f"({base_cell} ^ flip) <= {base_cell}")
        .selectExpr(
            "segment",
            f"{base_cell} ^ flip AS cell",
            "fingerprint",
            "reach",
            "flip = 0 AS at_home",
        )
    )


def _tile_spanning_forest(
    searched: list[Segment], cell_bits: int, max_distance: int, tile: pa.Table
) -> pa.Table:
    """Build a spanning forest of the matches between a tile's probes and its table entries (``reach < 0``)."""
    segment = searched[tile["segment"][0].as_py()]
    key_bits = segment.width - cell_bits
    nodes, node_ids = np.unique(tile["fingerprint"].to_numpy(), return_inverse=True)
    keys = (nodes >> segment.shift) & (2**key_bits - 1)
    radii = tile["reach"].to_numpy()

    forest = _SpanningForest(nodes, keys, node_ids[radii < 0], max_distance)
    pending = {
        mask: node_ids[radii >= mask.bit_count()]
        for mask in hamming_ball(key_bits, radii.max())
    }
    # In a hot bucket, a few matches are enough to merge a probe into the large tree, whose entries are then skipped.
    # Repeat with a growing candidate limit until each probe has checked all candidates outside its own tree.
    limit = _INITIAL_CANDIDATE_LIMIT
    while pending:
        pending = {
            mask: remaining
            for mask, ids in pending.items()
            if len(remaining := forest.probe(ids, mask, limit))
        }
        limit *= _INITIAL_CANDIDATE_LIMIT
    non_roots = np.flatnonzero(forest.roots != np.arange(len(nodes)))
    return pa.table({"a": nodes[non_roots], "b": nodes[forest.roots[non_roots]]})


class _SpanningForest:
    """Union-find forest with table entries sorted by key and root, so a probe can skip its own tree without a scan."""

    def __init__(
        self,
        nodes: np.ndarray,
        keys: np.ndarray,
        entries: np.ndarray,
        max_distance: int,
    ) -> None:
        self.nodes = nodes.view(np.uint64)
        self.keys = keys
        self.entries = entries
        self.max_distance = max_distance
        self.roots = np.arange(len(nodes))
        self._sort()

    def _sort(self) -> None:
        sort_keys = self.keys[self.entries] * len(self.keys) + self.roots[self.entries]
        order = np.argsort(sort_keys)
        self.slots, self.entries = sort_keys[order], self.entries[order]

    def probe(self, probe_ids: np.ndarray, flip_mask: int, limit: int) -> np.ndarray:
        """Verify up to ``limit`` candidates for each probe's flipped key, and return the probes that have more."""
        pending = [probe_ids[:0]]
        batch_size = max(_CANDIDATE_BATCH_SIZE // limit, 1)
        for batch in (
            probe_ids[i : i + batch_size] for i in range(0, len(probe_ids), batch_size)
        ):
            bucket_key = (self.keys[batch] ^ flip_mask) * len(self.keys)
            tree_key = bucket_key + self.roots[batch]
            search_keys = [
                bucket_key,
                tree_key,
                tree_key + 1,
                bucket_key + len(self.keys),
                bucket_key + batch,
            ]
            start, tree_start, tree_end, end, nearest = np.searchsorted(
                self.slots, search_keys
            )
            num_skipped = tree_end - tree_start
            num_candidates = end - start - num_skipped
            pending.append(batch[num_candidates > limit])

            # Numerically close fingerprints share their leading bits, so check the candidates nearest the probe first.
            offset = nearest - start - num_skipped * (nearest >= tree_end) - limit // 2
            probe_idx, candidate_idx = expand_ranges(
                offset, offset + np.minimum(num_candidates, limit)
            )
            slot = start[probe_idx] + candidate_idx % num_candidates[probe_idx]
            src = batch[probe_idx]
            dst = self.entries[
                slot + num_skipped[probe_idx] * (slot >= tree_start[probe_idx])
            ]
            is_match = (
                np.bitwise_count(self.nodes[src] ^ self.nodes[dst]) <= self.max_distance
            )
            if is_match.any():
                self._connect(src[is_match], dst[is_match])
        return np.concatenate(pending)

    def _connect(self, a: np.ndarray, b: np.ndarray) -> None:
        while (roots_differ := self.roots[a] != self.roots[b]).any():
            a = self.roots[a[roots_differ]]
            b = self.roots[b[roots_differ]]
            np.minimum.at(self.roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents
        self._sort()
