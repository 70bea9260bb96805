import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from quarterbell.llm import queries
from quarterbell.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    lower_ascii,
    prose,
    table_rows,
    split_words,
)


def fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_component_roots(adjacency):
    """Return the lowest index in each node's connected component, given an adjacency matrix."""
    roots = np.arange(len(adjacency))
    while (
        (new_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) != roots
    ).any():
        roots = new_roots
    return roots.tolist()


def build_adjacency_matrix(fingerprints, max_distance=3):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def test_job_matches_brute_force(spark, data_dir, tmp_path):
    texts = [doc["text"] for doc in table_rows(data_dir, "documents")]
    texts += [
        text + " and more" * n_times for text in texts[:100] for n_times in (1, 2)
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = list(map(fingerprint, texts))
    groups = find_component_roots(build_adjacency_matrix(fingerprints))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in enumerate(groups)
    ]
    assert (
        list(map(tuple, collect_sorted(queries.simhash_groups(spark, str(tmp_path)))))
        == expected
    )
    assert len(set(groups)) < len(set(fingerprints))


def test_edge_cases_match_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, "TWO words", "a b c d", prose(1, 70_000)]
    fingerprints = list(map(fingerprint, texts))
    rows = collect_sorted(find_near_duplicate_groups(documents(spark, texts)))
    assert [row.fingerprint % 2**64 for row in rows] == fingerprints
    assert [row.component_id for row in rows] == find_component_roots(
        build_adjacency_matrix(fingerprints)
    )


@pytest.mark.parametrize(
    "nearness",
    [
        SimHashConfig(),
        SimHashConfig(block_size=20),
        SimHashConfig(max_distance=5, n_segments=4),
    ],
)
def test_skewed_buckets_preserve_connected_components(spark, as_on_a_cluster, nearness):
    rng = random.Random(3)
    fingerprints = [rng.getrandbits(64) for _ in range(60)] + [0, 2**64 - 1]
    for _ in range(900):
        flipped_bits = rng.sample(range(64), rng.randint(1, nearness.max_distance + 1))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints += [
        fingerprints[0] ^ rng.getrandbits(20) ^ rng.getrandbits(1) << 63
        for _ in range(700)
    ]
    fingerprints = np.unique(np.array(fingerprints, np.uint64))
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": fingerprints.view(np.int64)})
    )
    edges = np.array(
        build_fingerprint_edges(fingerprints_df, nearness).collect(), np.int64
    ).view(np.uint64)
    adjacency = np.zeros((len(fingerprints), len(fingerprints)), bool)
    adjacency[*np.searchsorted(fingerprints, edges.T)] = True
    expected = find_component_roots(
        build_adjacency_matrix(fingerprints, nearness.max_distance)
    )
    assert find_component_roots(adjacency | adjacency.T) == expected


def test_deduplication_keeps_one_complete_row_per_group(spark, as_on_a_cluster):
    long_text = prose(1, 3000)
    texts = [
        long_text,
        f"{long_text} more",
        long_text.upper(),
        prose(2),
        prose(2),
        None,
        "",
        prose(3),
        prose(4),
    ]
    ids = [7, 5, 9, 2, 2, 4, 3, None, 9]
    texts, ids = texts + [prose(5)] * 30, ids + list(range(100, 130))
    docs = documents(spark, texts, ids, key=ids, row=texts, component_id=[0] * len(ids))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(ids[n], texts[n], ids[n], texts[n], 0) for n in (1, 3, 6, 7, 8, 9)]
    assert sorted(map(tuple, deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )
