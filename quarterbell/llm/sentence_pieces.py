"""SentencePiece encoding and decoding of documents, matching the reference library's output.

``ids`` columns are binary, with four little-endian bytes per token id. No shuffle is required.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbell.llm import batches
from quarterbell.llm.piece_model import CONTROL, NORMAL, SPACE_MARK, UNKNOWN, PieceModel
from quarterbell.llm.prefix_table import PrefixTable
from quarterbell.llm.words import TOKEN_ID_DTYPE, WordIdCache, Words

_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_documents(
    docs: DataFrame, model: PieceModel, add_ends: bool = True
) -> DataFrame:
    """Return (doc_id, ids). Empty or null text yields no ids, except BOS and EOS if ``add_ends``."""
    encode = _Encoder(model, add_ends)
    return batches.map_values(
        batches.select_id_and_text(docs),
        "text",
        lambda texts: {"ids": encode(texts)},
        "ids binary",
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode (doc_id, ids) into (doc_id, text). Null ids decode to an empty string.

    Control tokens produce no text, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    decode = _Decoder(model)
    encoded = encoded.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids"))
    return batches.map_values(
        encoded, "ids", lambda ids: {"text": decode(ids)}, "text string"
    )


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode with BOS and EOS tokens and decode in a single pass, returning (doc_id, ids, decoded)."""
    encode = _Encoder(model, add_ends=True)
    decode = _Decoder(model)

    def encode_and_decode(texts: pa.Array) -> batches.Columns:
        ids = encode(texts)
        return {"ids": ids, "decoded": decode(ids)}

    schema = "ids binary, decoded string"
    return batches.map_values(
        batches.select_id_and_text(docs), "text", encode_and_decode, schema
    )


class _Encoder:
    """Splits texts before each run of spaces and encodes word by word, since no piece spans words."""

    def __init__(self, model: PieceModel, add_ends: bool):
        self._ids = WordIdCache(PrefixTable(model).encode)
        self._lead = " " if model.adds_leading_space else ""
        self._ends = ([model.begin_id], [model.end_id]) if add_ends else ([], [])

    def __call__(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        prefix = pc.if_else(pc.equal(texts, ""), "", self._lead)
        data, offsets = batches.to_byte_buffer(
            pc.binary_join_element_wise(prefix, texts, "")
        )
        is_space = np.concatenate([[False], data == ord(" "), [False]])
        is_boundary = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = batches.from_byte_buffer(data, word_offsets).view(pa.string())
        return self._ids.of_texts(
            Words.of(words, np.searchsorted(word_offsets, offsets)), *self._ends
        )


class _Decoder:
    """Maps token ids to bytes with a lookup table whose second half holds start-of-text variants."""

    def __init__(self, model: PieceModel):
        kinds = np.array(model.kinds)
        byte_ids = model.byte_ids()
        special_texts = {CONTROL: "", UNKNOWN: model.unknown_text}
        pieces = [
            special_texts.get(kind, text).encode()
            for text, kind in zip(model.texts, model.kinds)
        ]
        for byte, token_id in byte_ids.items():
            pieces[token_id] = bytes([byte])
        leading_pieces = [
            (
                piece.removeprefix(b" ")
                if kind == NORMAL and model.adds_leading_space
                else piece
            )
            for piece, kind in zip(pieces, model.kinds)
        ]
        self._bytes = pa.array(pieces + leading_pieces, pa.large_binary())
        self._is_control = kinds == CONTROL
        self._continues = np.isin(
            range(len(kinds)), [byte_ids[byte] for byte in range(0x80, 0xC0)]
        )
        self._invalid_id = byte_ids[0xFF]

    def __call__(self, encoded: pa.Array) -> pa.Array:
        data, offsets = batches.to_byte_buffer(encoded)
        ids = data.view(TOKEN_ID_DTYPE).astype(np.int64)
        offsets = offsets // TOKEN_ID_DTYPE.itemsize
        is_control = self._is_control[ids]
        # A control token inside a byte-fallback sequence invalidates the UTF-8 character.
        ids[1:][is_control[:-1] & self._continues[ids[1:]]] = self._invalid_id
        non_control_indices = np.append(np.flatnonzero(~is_control), len(ids))
        first_indices = non_control_indices[
            np.searchsorted(non_control_indices, offsets[:-1])
        ]
        ids[first_indices[first_indices < offsets[1:]]] += len(self._is_control)
        data, byte_offsets = batches.to_byte_buffer(self._bytes.take(ids))
        texts = batches.from_byte_buffer(data, byte_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array([_ESCAPED_BYTE_PATTERN.sub("�", text) for text in escaped])
