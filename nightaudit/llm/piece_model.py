"""Load the vocabulary, model type and normalisation settings from a SentencePiece model file."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# Protobuf field numbers and enum values for model settings that the sentencepiece package does not expose.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _USER_DEFINED, _UNUSED = 3, 4, 5
_MODEL_TYPE = 3
_UNIGRAM = 1
_BPE = 2
_SPACE_AS_SUFFIX = 24
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model.

    ``pieces`` holds the (text, id, score) of each normal piece, and ``surfaces`` holds the bytes that each id decodes
    to. Both use plain spaces in place of the model file's U+2581.
    """

    content: bytes
    pieces: list[tuple[str, int, float]]
    surfaces: list[bytes]
    merges_pairs: bool
    adds_space: bool
    rewrites_text: bool
    unknown_id: int
    byte_ids: list[int]

    @classmethod
    def load(cls, path: str | Path | None = None) -> PieceModel:
        """Load a unigram or BPE model, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

        Only the process that submits the job needs access to the file.
        """
        content = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        processor = SentencePieceProcessor(model_proto=content)
        model_fields = dict(_iter_protobuf_fields(content))
        trainer, normalizer = (
            dict(_iter_protobuf_fields(model_fields.get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        piece_types = {
            dict(_iter_protobuf_fields(value)).get(_PIECE_TYPE)
            for field_number, value in _iter_protobuf_fields(content)
            if field_number == _PIECE
        }
        if trainer.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE):
            raise ValueError("Only unigram and BPE models are supported")
        if piece_types & {_USER_DEFINED, _UNUSED} or trainer.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                "Models with user-defined pieces, unused pieces or spaces as suffixes are not supported"
            )

        pieces, surfaces, byte_ids = [], [], {}
        for piece_id in range(len(processor)):
            text = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes([int(text[1:-1], 16)]))
                byte_ids[surfaces[-1]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(text.encode())
                pieces.append((text, piece_id, processor.get_score(piece_id)))
        return cls(
            content,
            pieces,
            surfaces,
            merges_pairs=trainer.get(_MODEL_TYPE) == _BPE,
            adds_space=bool(normalizer.get(_ADD_DUMMY_PREFIX, True)),
            rewrites_text=bool(
                normalizer.get(_CHARACTER_MAP)
                or normalizer.get(_REMOVE_EXTRA_SPACES, True)
            ),
            unknown_id=processor.unk_id(),
            byte_ids=[byte_ids[value] for value in sorted(byte_ids)],
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else byte - 0x80 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
