"""Parse the vocabulary and settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO

# Piece types, numbered as in the SentencePiece file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
SPACE_MARK = "▁"

# Protobuf field numbers for the model, piece, trainer spec and normaliser spec messages.
_PIECE = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID, _END_ID, _UNKNOWN_TEXT = 41, 42, 44
_CHARACTER_MAP = 2
_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
_BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class PieceModel:
    """The ``texts`` (with plain spaces), ``scores`` and ``kinds`` of all pieces, indexed by id."""

    texts: list[str]
    scores: list[float]
    kinds: list[int]
    begin_id: int
    end_id: int
    adds_leading_space: bool
    unknown_text: str

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a lossless BPE model: one with byte fallback and no normalisation.

        Raises ValueError for any other model, since it would produce incorrect token ids.
        """
        fields = list(_fields(content))
        pieces = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer, normaliser, denormaliser = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALISER, _DENORMALISER)
        )
        model = cls(
            [piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces],
            [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces],
            [piece.get(_KIND, NORMAL) for piece in pieces],
            trainer.get(_BEGIN_ID, 1),
            trainer.get(_END_ID, 2),
            bool(normaliser.get(_LEADING_SPACE, True)),
            trainer.get(_UNKNOWN_TEXT, " ⁇ ".encode()).decode(),
        )
        error_conditions = {
            "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "maps characters": normaliser.get(_CHARACTER_MAP)
            or denormaliser.get(_CHARACTER_MAP),
            "removes spaces": normaliser.get(_SQUEEZE_SPACES, True),
            "does not mark spaces": not normaliser.get(_MARK_SPACES, True),
            "ends words with the space": trainer.get(_SPACE_AS_SUFFIX),
            "has user-defined or unused pieces": {USER_DEFINED, UNUSED}
            & set(model.kinds),
            "has pieces that span words": any(
                " " in text.lstrip(" ") for text in model.texts
            ),
            "lacks a begin or an end id": max(model.begin_id, model.end_id)
            >= len(pieces),
        }
        if errors := [
            message for message, failed in error_conditions.items() if failed
        ]:
            raise ValueError(f"the SentencePiece model {' and '.join(errors)}")
        return model

    def byte_ids(self) -> dict[int, int]:
        """Map each byte value to its token id. Byte pieces are named like ``<0x0A>``."""
        pieces = enumerate(zip(self.texts, self.kinds))
        return {
            int(text[1:-1], 16): piece_id
            for piece_id, (text, kind) in pieces
            if kind == BYTE
        }


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field of a serialized protobuf message."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
            )


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while (byte := stream.read(1)[0]) >= 0x80:
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
    return value | byte << shift
