import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quarterbell.llm import queries
from quarterbell.llm.sharding import (
    SlotMapStore,
    document_record_spec,
    rebalance,
    write_shards,
)
from tests.llm.texts import collect_sorted, documents, table_rows


@pytest.fixture
def store(spark, tmp_path):
    return SlotMapStore(spark, str(tmp_path / "maps"))


@pytest.fixture
def docs(spark):
    return spark.range(20_000).selectExpr(
        "id as doc_id", "repeat(id, id % 9 + 1) as text"
    )


def collect_shard_assignments(docs, slot_map):
    spec = document_record_spec()
    return collect_sorted(
        docs.select("doc_id", slot_map.shard_of(spec).alias("shard"), spec.size)
    )


def compute_shard_skew(rows):
    shard_sizes = Counter()
    for _, shard, size in rows:
        shard_sizes[shard] += size
    return max(shard_sizes.values()) / min(shard_sizes.values()) - 1


def test_job_balances_bytes_and_assigns_contiguous_slots_per_shard(spark, data_dir):
    rows = collect_sorted(queries.document_shards(spark, data_dir))
    texts = [doc["text"].encode() for doc in table_rows(data_dir, "documents")]
    assert [(r.size, r.text_crc32) for r in rows] == [
        (len(t) + 1, zlib.crc32(t)) for t in texts
    ]
    assert compute_shard_skew((row.doc_id, row.shard, row.size) for row in rows) < 0.01
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(slots_by_shard) == list(range(8))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(text, row.shard) for text, row in zip(texts, rows)}) == len(set(texts))


def test_adding_shard_moves_few_rows_and_retains_previous_version(docs, store):
    old_map = rebalance(docs, document_record_spec(), store, 8)
    assert rebalance(docs, document_record_spec(), store, 8) == old_map
    new_map = rebalance(docs, document_record_spec(), store, 9)
    assert (
        store.versions() == [1, 2]
        and store.load(1) == old_map
        and store.latest() == new_map
    )
    before = collect_shard_assignments(docs, old_map)
    after = collect_shard_assignments(docs, new_map)
    moved = [new.shard for old, new in zip(before, after) if old.shard != new.shard]
    assert set(moved) == {8} and len(moved) < 0.12 * len(after)
    assert compute_shard_skew(after) < 0.011


def test_removing_last_shard_moves_only_its_slots(docs, store):
    old_map, new_map = (
        rebalance(docs, document_record_spec(), store, n_shards) for n_shards in (8, 7)
    )
    assert {old for old, new in zip(old_map.shards, new_map.shards) if old != new} == {
        7
    }
    assert max(new_map.shards) == 6


def test_hot_key_is_split_across_shards(docs, store):
    docs = docs.withColumn(
        "text", F.expr("if(doc_id % 3 = 0, repeat('copy', 20), text)")
    )
    slot_map = rebalance(docs, document_record_spec(), store, 8)
    assert (
        len(slot_map.split_slots) == 1
        and compute_shard_skew(collect_shard_assignments(docs, slot_map)) < 0.011
    )


def test_empty_input_distributes_slots_evenly(spark, store):
    slot_map = rebalance(documents(spark, []), document_record_spec(), store, 8)
    assert set(Counter(slot_map.shards).values()) == {512}
    with pytest.raises(FileExistsError):
        store.save(slot_map)
    with pytest.raises(ValueError):
        rebalance(documents(spark, []), document_record_spec(), store, 0)


def test_write_shards_preserves_all_rows(spark, store, tmp_path):
    docs = documents(
        spark, [None, "", "a", "a", "b"], [1, None, 3, 3, 4], shard=list("vwxyz")
    )
    slot_map = rebalance(docs, document_record_spec(), store, 2)
    written_df = spark.read.parquet(
        write_shards(docs, document_record_spec(), slot_map, str(tmp_path))
    )
    expected_df = docs.withColumn("shard", slot_map.shard_of(document_record_spec()))
    assert Counter(written_df.collect()) == Counter(expected_df.collect())
