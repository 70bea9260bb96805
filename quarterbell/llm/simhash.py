"""Near-duplicate detection using SimHash and multi-index hashing.

Two fingerprints within Hamming distance ``d`` differ by at most ``d // m`` bits in one of their
``m`` segments. Each segment value is therefore probed along with the small Hamming ball around
it, and candidates are verified on all 64 bits. Long segments keep the buckets sparse for
up to billions of documents. See Norouzi et al., "Fast Search in Hamming Space with
Multi-Index Hashing" (2012). All matching pairs are found, but only enough edges are retained to
preserve the connected components.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbell.llm import batches
from quarterbell.operators.graphs import find_connected_components
from quarterbell.operators.skew import broadcast_by_row_count
from quarterbell.runtime import checkpoint_without_stats, get_shuffle_partitions

FINGERPRINT_BITS = 64

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_MAX_PAIRS_VERIFIED_IN_JOIN = 256
_MAX_BUFFERED_EDGES = 1_000_000


class SimHashConfig(NamedTuple):
    """SimHash settings. ``n_segments`` (2, 4 or 8) and ``block_size`` affect only performance."""

    shingle_words: int = 3
    max_distance: int = 3
    n_segments: int = 2
    block_size: int = 256


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id), where component_id is the component's minimum id.

    A text shorter than the shingle size forms a single shingle. A text with no words has fingerprint
    0, which is matched like any other. A bit set in exactly half of the shingle hashes resolves to 0.
    """
    return _with_component_ids(batches.select_id_and_text(docs), config)


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the full row with the minimum id (nulls first) from each near-duplicate group.

    Only the keys of rows to drop are joined to the documents, using a broadcast join if they are few.
    """
    text = batches.sanitize_text()
    key = F.struct("doc_id", F.xxhash64(text).alias("text_hash"))
    components = _with_component_ids(
        docs.select(key.alias("doc_id"), text.alias("text")), config
    )
    is_canonical = (F.col("doc_id") == F.col("component_id")).alias("stays")
    key_counts = components.groupBy(F.col("doc_id").alias("key"), is_canonical).count()
    duplicate_keys = checkpoint_without_stats(
        key_counts.filter("not stays or count > 1")
    )
    n_duplicate_keys, n_canonical_keys = duplicate_keys.agg(
        F.count("*"), F.count_if("stays")
    ).first()
    keyed_docs = docs.select(key.alias("key"), F.struct("*").alias("row"))
    deduped = keyed_docs.join(
        broadcast_by_row_count(duplicate_keys, n_duplicate_keys), "key", "left_anti"
    )
    if n_canonical_keys:
        canonical_keys = broadcast_by_row_count(
            duplicate_keys.filter("stays"), n_canonical_keys
        )
        deduped = deduped.union(
            keyed_docs.join(canonical_keys, "key", "left_semi").dropDuplicates(["key"])
        )
    return deduped.select("row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (src, dst) over distinct ``fingerprints``, with the same connectivity as all matches."""
    if config.n_segments not in (2, 4, 8):
        raise ValueError("n_segments must be 2, 4 or 8")
    segment_bits = FINGERPRINT_BITS // config.n_segments
    max_distance = config.max_distance
    index = checkpoint_without_stats(
        _build_segment_index(fingerprints, segment_bits, config.block_size)
    )
    flip_masks = F.lit(_hamming_ball(segment_bits, max_distance // config.n_segments))
    probes = index.select(
        F.struct("bucket", "block").alias("origin"),
        F.col("members").alias("probes"),
        F.explode(flip_masks).alias("flips"),
    ).withColumn("bucket", F.col("origin.bucket").bitwiseXOR(F.col("flips")))
    # Compare each pair of blocks only once: the higher (bucket, block) probes the lower.
    candidates = probes.filter("bucket <= origin.bucket").join(index, "bucket")
    candidates = candidates.filter("bucket < origin.bucket or block <= origin.block")
    # Filter out false positives. Large block pairs are repartitioned before verification, so that no
    # single task verifies an entire bucket.
    is_large = F.size("probes") * F.size("members") > _MAX_PAIRS_VERIFIED_IN_JOIN
    has_match = F.exists(
        "probes",
        lambda probe: F.exists(
            "members",
            lambda member: F.bit_count(probe.bitwiseXOR(member)).between(
                1, max_distance
            ),
        ),
    )
    candidates = candidates.filter(is_large | has_match).select("probes", "members")
    candidates = candidates.repartition(
        get_shuffle_partitions(index.sparkSession), "probes", "members"
    )
    return candidates.mapInArrow(
        lambda batch_iter: _verify_candidate_pairs(batch_iter, max_distance),
        "src long, dst long",
    )


def _with_component_ids(texts: DataFrame, config: SimHashConfig) -> DataFrame:
    """Assign component ids. Fingerprints are deduplicated first, so exact duplicates add no search cost."""

    def fingerprint_batch(batch: pa.Array) -> batches.Columns:
        encoded = batch.cast(pa.large_binary()).to_pylist()
        fingerprints = [
            _compute_fingerprint(text, config.shingle_words) for text in encoded
        ]
        return {"fingerprint": np.array(fingerprints, np.int64)}

    fingerprints = batches.map_values(
        texts, "text", fingerprint_batch, "fingerprint long"
    )
    fingerprints, min_doc_id = checkpoint_without_stats(fingerprints), F.min(
        "doc_id"
    ).alias("least")
    deduped = checkpoint_without_stats(
        fingerprints.groupBy("fingerprint").agg(min_doc_id)
    )
    edges = checkpoint_without_stats(build_fingerprint_edges(deduped, config))
    roots = find_connected_components(edges).toDF("fingerprint", "root")
    with_roots = deduped.join(roots, "fingerprint", "left")
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    component_ids = with_roots.groupBy("root").agg(F.min("least").alias("component_id"))
    # Checkpoint so that AQE can split skewed keys, which it does for joins of two materialized tables.
    components = checkpoint_without_stats(
        with_roots.join(checkpoint_without_stats(component_ids), "root")
    )
    return fingerprints.join(components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _build_segment_index(
    fingerprints: DataFrame, segment_bits: int, block_size: int
) -> DataFrame:
    """Return (bucket, block, members): fingerprints bucketed by segment and value, in bounded blocks."""
    buckets = (
        F.shiftrightunsigned("fingerprint", segment * segment_bits).bitwiseAND(
            (1 << segment_bits) - 1
        )
        + (segment << segment_bits)
        for segment in range(FINGERPRINT_BITS // segment_bits)
    )
    entries = fingerprints.select(
        "fingerprint", F.explode(F.array(*buckets)).alias("bucket")
    )
    hot_buckets = entries.groupBy("bucket").count().filter(F.col("count") > block_size)
    n_blocks = F.coalesce(F.ceil(F.col("count") / block_size), F.lit(1))
    block = F.pmod(F.xxhash64("fingerprint"), n_blocks).alias("block")
    blocks = entries.join(
        checkpoint_without_stats(hot_buckets), "bucket", "left"
    ).groupBy("bucket", block)
    return blocks.agg(F.collect_list("fingerprint").alias("members"))


def _hamming_ball(n_bits: int, radius: int) -> list[int]:
    bit_sets = (
        bits
        for distance in range(radius + 1)
        for bits in combinations(range(n_bits), distance)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_sets]


def _verify_candidate_pairs(
    batch_iter: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Find the matches in each pair of blocks, and reduce the edges to one star graph per component."""
    edges, n_buffered = [], 0
    for batch in batch_iter:
        for probes, members in zip(batch["probes"], batch["members"]):
            probes = probes.values.to_numpy()
            members = members.values.to_numpy()
            distances = np.bitwise_count((probes[:, None] ^ members).view(np.uint64))
            probe_indices, member_indices = np.nonzero(distances <= max_distance)
            edges.append(np.stack([probes[probe_indices], members[member_indices]]))
            if (
                n_buffered := n_buffered + len(probe_indices) + 1
            ) >= _MAX_BUFFERED_EDGES:
                yield _to_star_edges(np.hstack(edges))
                edges, n_buffered = [], 0
    if edges:
        yield _to_star_edges(np.hstack(edges))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Connect each node in ``edges`` directly to the minimum node of its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while ((endpoint_roots := roots[endpoints])[0] != endpoint_roots[1]).any():
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"src": nodes[is_leaf], "dst": nodes[roots[is_leaf]]})
