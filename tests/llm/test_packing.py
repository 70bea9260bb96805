import heapq
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from quarterbell.llm import queries
from quarterbell.llm.corpus import PACKING_TOKENIZER_FILE, SEQUENCE_LENGTH
from quarterbell.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    plan_packs,
)
from quarterbell.llm.word_tokenizer import WordTokenizer
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, table_rows


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{PACKING_TOKENIZER_FILE}"
    )


def encode_reference_ids(tokenizer, text):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


def validate_and_assemble_tokens(rows, key_col, offset_col):
    """Return the token count per key, asserting that its chunks have no gaps or overlaps."""
    totals = Counter()
    for row in sorted(rows, key=lambda row: row[offset_col]):
        assert row[offset_col] == totals[row[key_col]]
        totals[row[key_col]] += row.length
    return totals


def test_job_packs_every_token_once_with_minimal_padding(spark, data_dir, library):
    ids = {
        doc["doc_id"]: encode_reference_ids(library, doc["text"])
        for doc in table_rows(data_dir, "documents")
    }
    rows = queries.packed_documents(spark, data_dir).collect()
    assert validate_and_assemble_tokens(rows, "doc_id", "start") == {
        doc_id: len(tokens) for doc_id, tokens in ids.items()
    }
    for row in rows:
        chunk = ids[row.doc_id][row.start : row.start + row.length]
        assert (row.ids_crc32, row.doc_tokens) == (
            zlib.crc32(chunk),
            len(ids[row.doc_id]),
        )
    sequence_lengths = validate_and_assemble_tokens(rows, "sequence_id", "offset")
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 4096
    )
    assert sequence_lengths.total() / (4096 * len(sequence_lengths)) > 0.99


def test_assembled_sequences_round_trip_edge_case_documents(spark, library):
    texts = [*EDGE_CASE_TEXTS, *[prose(1, 9)] * 50]
    chunks_df = chunk_documents(
        documents(spark, texts), WordTokenizer(library.to_str(), 2), 100
    )
    packed_df = pack_chunks(chunks_df, 100)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 100, 7).collect()
    }
    restored = defaultdict(list)
    for row in packed_df.orderBy("start").collect():
        ids = np.frombuffer(sequences[row.sequence_id].ids, "<u4")
        restored[row.doc_id].extend(ids[row.offset : row.offset + row.length])
    assert restored == {
        n: encode_reference_ids(library, text).tolist() for n, text in enumerate(texts)
    }
    for row in sequences.values():
        n_padding = 0 if row.n_tokens.bit_count() == 1 else 100 - sum(row.lengths)
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * n_padding


def test_saved_packing_stage_preserves_all_tokens(spark, library, data_dir, output_dir):
    texts = [None, prose(0, 6000), *map(prose, range(1, 10))]
    corpus_pipeline.pack(spark, documents(spark, texts), data_dir).write.parquet(
        output_dir
    )
    packed_df = spark.read.parquet(output_dir)
    sequences = assemble_sequences(packed_df, SEQUENCE_LENGTH).collect()
    ids = {row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequences}
    restored = defaultdict(list)
    for row in packed_df.orderBy("start").collect():
        assert row.ids_crc32 == zlib.crc32(row.ids)
        restored[row.doc_id].extend(
            ids[row.sequence_id][row.offset : row.offset + row.length]
        )
    assert restored == {
        n: encode_reference_ids(library, text).tolist() for n, text in enumerate(texts)
    }


def test_handles_length_skew_duplicate_keys_and_column_name_collisions(
    spark, as_on_a_cluster
):
    columns = [
        "nullif(id % 900, 0) as doc_id",
        "0 as start",
        "3 as length",
        "id as rank",
    ]
    chunks_df = spark.range(1000).selectExpr(*columns, "'old' as offset", "id as piece")
    rows = pack_chunks(chunks_df, 10).collect()
    assert (
        sorted(validate_and_assemble_tokens(rows, "sequence_id", "offset").values())
        == [3] + [9] * 333
    )
    assert sorted(row.rank for row in rows) == list(range(1000))
    with pytest.raises(ValueError):
        pack_chunks(chunks_df, 2)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_plan_matches_worst_fit_decreasing(histogram):
    packs = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        fits = packs and packs[0] + length <= 24
        heapq.heappush(packs, length + (heapq.heappop(packs) if fits else 0))
    patterns = plan_packs(histogram, 24)
    packed_counts = Counter()
    assert sorted(p.n_tokens for p in patterns for _ in range(p.count)) == sorted(packs)
    for pattern in patterns:
        assert pattern.n_tokens == sum(
            length * repeats for length, repeats in pattern.runs
        )
        packed_counts.update(
            {length: repeats * pattern.count for length, repeats in pattern.runs}
        )
    assert packed_counts == histogram


def test_plan_size_is_bounded_for_a_trillion_chunks():
    histogram = {length: 10**11 // (length + 20) for length in range(1, 4097)}
    assert len(plan_packs(histogram, 4096)) <= 2 * 4096


def test_rejects_tokenizer_that_preserves_whitespace():
    byte_level = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer(byte_level.to_str(), 2)
