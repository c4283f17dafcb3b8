"""Allow or block URLs by host and path rules, stored as memory-mapped sorted arrays of 64-bit digests.

Executors write the index shards to the shared directory, and Spark distributes the files to every executor's local
disk. All tasks on a machine share the mapped memory, so millions of rules need no heap space and no shuffle of the
web pages. To rule out hash collisions, each digest match is verified by comparing the stored rule to the lookup key.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steplens.llm.arrays import expand_ranges
from steplens.llm.batches import with_arrow_columns
from steplens.llm.documents import bind, unique_column_name, with_column_no_pushdown
from steplens.sources.filesystem import Location
from steplens.sources.workspace import materialize, new_scratch_path

ALLOW, BLOCK = "allow", "block"
SHARD_BYTES = 64 * 2**20
MAX_INDEX_BYTES = 16 * 2**30

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_BYTES_PER_RULE = 13


@dataclass(frozen=True)
class UrlIndex:
    """The names of the index files on the executors, and the metadata needed to build a URL's lookup keys."""

    files: tuple[str, ...]
    shards: int
    max_labels: int
    path_lengths: tuple[int, ...]
    digest: Callable[[Column], Column]


def build_url_index(
    rules: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    digest: Callable[[Column], Column] = F.xxhash64,
) -> UrlIndex:
    """Build an index from ``verdict, host, path`` rules, where the verdict is ``allow`` or ``block``.

    A null or empty path matches the whole host; other paths get a leading slash if it is missing. Rules without a host
    or a valid verdict are ignored. If duplicate rules conflict, ``block`` takes precedence. Raises ``ValueError`` if
    the index would exceed :data:`MAX_INDEX_BYTES`, since every executor has to store a copy.
    """
    spark = rules.sparkSession
    path = F.regexp_replace(F.coalesce(F.col("path"), F.lit("")), "^(?=[^/])", "/")
    deduped_rules = materialize(
        rules.filter(F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != ""))
        .groupBy(_lower_ascii(F.col("host")).alias("host"), path.alias("path"))
        .agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))
    ).withColumn("rule", F.concat("host", "path"))
    index_bytes, max_labels, path_lengths = deduped_rules.agg(
        F.zeroifnull(F.sum(F.octet_length("rule") + _BYTES_PER_RULE)),
        F.max(F.size(F.split("host", r"\."))),
        F.collect_set(F.length("path")),
    ).first()
    if index_bytes > MAX_INDEX_BYTES:
        raise ValueError(
            f"The rules take {index_bytes} bytes, more than the {MAX_INDEX_BYTES} that an index may have"
        )

    num_shards = 1 + index_bytes // shard_bytes
    index_dir = Location(spark, new_scratch_path(spark, "url-index"))
    hashed_rules = deduped_rules.select(
        digest(F.col("rule")).alias("digest"), "rule", "blocks"
    )
    by_shard = hashed_rules.withColumn(
        "shard", F.pmod("digest", F.lit(num_shards))
    ).groupBy("shard")
    # The text writer outputs each value's bytes unchanged, so each serialized shard becomes one file.
    serialized = by_shard.applyInArrow(_serialize_shard, "content binary").select(
        F.col("content").cast("string")
    )
    serialized.write.options(maxRecordsPerFile=1, compression="none").text(
        index_dir.path
    )

    files = tuple(
        name
        for name in index_dir.names()
        if name.startswith("part-") and (index_dir / name).size()[1]
    )
    for name in files:
        spark.sparkContext.addFile(quote((index_dir / name).absolute(), safe=":/@"))
    return UrlIndex(
        files, num_shards, max_labels or 1, tuple(sorted(path_lengths)), digest
    )


def classify_urls(pages: DataFrame, index: UrlIndex, default: str = ALLOW) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule``, if any, and the ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased; the path follows, up to
    a ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``. A rule matches its host and all subdomains
    when its path is a prefix of the URL's. The longest rule takes precedence, with ties broken by the longer host. If
    no rule matches, ``rule`` is null and the verdict is ``default``.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH, group), F.lit(""))
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _lower_ascii(host), "path": path})
    keys_col = unique_column_name(parsed)
    with_keys = with_column_no_pushdown(
        parsed,
        keys_col,
        bind(F.struct("host", "path"), partial(_build_lookup_keys, index)),
    )
    probe = partial(_probe_index, index.files, index.shards)
    classified = with_arrow_columns(
        with_keys, "rule string, verdict string", probe, F.col("path"), F.col(keys_col)
    )
    return classified.withColumn("verdict", F.coalesce("verdict", F.lit(default))).drop(
        keys_col
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_lookup_keys(index: UrlIndex, url: Column) -> Column:
    """Build all candidate keys (host suffix plus path prefix) with their digests, highest precedence first."""
    path_lengths = F.filter(
        F.lit(list(index.path_lengths)).cast("array<int>"),
        lambda n: n <= F.length(url["path"]),
    )

    def build_suffix_keys(num_labels: Column) -> Column:
        host_suffix = F.call_function(
            "substring_index", url["host"], F.lit("."), -num_labels
        )

        def build_key(path_length: Column) -> Column:
            rule = F.concat(host_suffix, F.left(url["path"], path_length))
            precedence = F.length(rule).alias("length"), num_labels.alias("labels")
            return F.struct(
                *precedence, rule.alias("rule"), index.digest(rule).alias("digest")
            )

        return F.transform(path_lengths, build_key)

    max_labels = F.least(F.size(F.split(url["host"], r"\.")), F.lit(index.max_labels))
    return F.sort_array(
        F.flatten(F.transform(F.sequence(F.lit(1), max_labels), build_suffix_keys)),
        asc=False,
    )


def _serialize_shard(rules: pa.Table) -> pa.Table:
    """Serialize one shard, sorted by digest, as an uncompressed Arrow IPC stream for zero-copy reads."""
    metadata = {"shard": str(rules["shard"][0].as_py())}
    table = (
        rules.drop_columns("shard")
        .sort_by("digest")
        .combine_chunks()
        .replace_schema_metadata(metadata)
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return pa.table({"content": [sink.getvalue().to_pybytes()]})


def _probe_index(
    files: tuple[str, ...], shards: int, paths: pa.Array, keys: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Look up each URL's keys in the index, and return the first matching rule and its verdict."""
    flat_keys = keys.flatten()
    digests = flat_keys.field("digest").to_numpy()
    key_strings = flat_keys.field("rule")
    is_rule, is_blocked = np.zeros((2, len(flat_keys)), bool)
    shard_ids = digests % shards
    for name in files:
        with pa.memory_map(SparkFiles.get(name)) as mapped_file:
            shard = pa.ipc.open_stream(mapped_file).read_next_batch()
            key_idx = np.flatnonzero(shard_ids == int(shard.schema.metadata[b"shard"]))
            shard_digests = shard["digest"].to_numpy()
            hits, slots = expand_ranges(
                *(
                    np.searchsorted(shard_digests, digests[key_idx], side)
                    for side in ("left", "right")
                )
            )
            is_match = pc.equal(
                key_strings.take(key_idx[hits]), shard["rule"].take(slots)
            ).to_numpy(zero_copy_only=False)
            is_rule[key_idx[hits[is_match]]] = True
            is_blocked[key_idx[hits[is_match]]] = (
                shard["blocks"].take(slots[is_match]).to_numpy(zero_copy_only=False)
            )

    matched_keys = np.flatnonzero(is_rule)
    key_to_url = np.repeat(np.arange(len(keys)), keys.value_lengths().to_numpy())
    matched_urls, first_match = np.unique(key_to_url[matched_keys], return_index=True)
    rules, verdicts = np.full((2, len(paths)), None, object)
    rules[matched_urls] = key_strings.take(matched_keys[first_match]).to_numpy(
        zero_copy_only=False
    )
    verdicts[matched_urls] = np.where(
        is_blocked[matched_keys[first_match]], BLOCK, ALLOW
    )
    return rules, verdicts
