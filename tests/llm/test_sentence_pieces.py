import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from quarterbell.llm import queries
from quarterbell.llm.corpus import SENTENCEPIECE_MODEL_FILE
from quarterbell.llm.piece_model import BYTE, NORMAL, PieceModel
from quarterbell.llm.prefix_table import PrefixTable
from quarterbell.llm.sentence_pieces import (
    decode_documents,
    encode_documents,
    round_trip,
)
from tests.llm.texts import EDGE_CASE_TEXTS, collect_sorted, documents, table_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{SENTENCEPIECE_MODEL_FILE}"
    )


@pytest.fixture(scope="module")
def model(library):
    return PieceModel.parse(library.serialized_model_proto())


def ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def test_job_digests_match_sentencepiece(spark, data_dir, library):
    rows = collect_sorted(queries.sentence_piece_digests(spark, data_dir))
    for row, doc in zip(rows, table_rows(data_dir, "documents"), strict=True):
        ids = library.encode(doc["text"], add_bos=True, add_eos=True)
        contents = ids_to_bytes(ids), library.decode(ids).encode()
        digests = [hashlib.sha256(content).hexdigest() for content in contents]
        assert tuple(row) == (doc["doc_id"], len(ids), *digests)


def test_edge_cases_and_random_piece_sequences_match_sentencepiece(
    spark, library, model
):
    rng = random.Random(1)
    pieces = [*model.texts, *[" ", "\n", "🙂", "▁", "=", "-"] * 1000]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" " * n + "x" for n in range(40)),
        *("=" * n for n in range(40)),
    ]
    texts += ["".join(rng.choices(pieces, k=30)) for _ in range(3000)]
    for row, text in zip(
        collect_sorted(round_trip(documents(spark, texts), model)), texts, strict=True
    ):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert (row.ids, row.decoded) == (ids_to_bytes(ids), library.decode(ids)), text


def test_bos_and_eos_can_be_omitted(spark, library, model):
    rows = collect_sorted(
        encode_documents(documents(spark, [None, "two words"]), model, add_ends=False)
    )
    assert [row.ids for row in rows] == [b"", ids_to_bytes(library.encode("two words"))]


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library, model):
    rng = random.Random(2)
    ids = [0, 1, 2, *library.encode("  a the"), library.piece_to_id("▁")]
    ids += [model.byte_ids()[byte] for byte in " é€🙂".encode()]
    cases = [rng.choices(ids, k=rng.randrange(6)) for _ in range(3000)]
    rows = [(doc_id, ids_to_bytes(case)) for doc_id, case in enumerate(cases)] + [
        (len(cases), None)
    ]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id long, ids binary"), model
    )
    for row, case in zip(collect_sorted(decoded_df), [*cases, []], strict=True):
        assert row.text == (library.decode(case) if case else ""), case


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=4), st.integers(0, 3), min_size=1
    ),
    st.text("abcd", max_size=30),
)
def test_prefix_table_matches_naive_bpe_with_tied_scores(scores, word):
    pieces = [f"<0x{byte:02X}>" for byte in range(256)] + list(scores)
    piece_types = [BYTE] * 256 + [NORMAL] * len(scores)
    model = PieceModel(
        pieces, [0] * 256 + list(scores.values()), piece_types, 0, 0, False, ""
    )
    parts = list(word)
    while merge_positions := [
        n for n in range(len(parts) - 1) if parts[n] + parts[n + 1] in scores
    ]:
        best = max(merge_positions, key=lambda n: scores[parts[n] + parts[n + 1]])
        parts[best : best + 2] = [parts[best] + parts[best + 1]]
    expected = [pieces.index(part) if part in scores else ord(part) for part in parts]
    assert PrefixTable(model).encode(word) == ids_to_bytes(expected)


def test_rejects_non_bpe_model(library):
    # Append a synthetic trainer spec that overrides the model type with "unigram".
    with pytest.raises(ValueError, match="merge type"):
        PieceModel.parse(library.serialized_model_proto() + bytes([0x12, 2, 0x18, 1]))
