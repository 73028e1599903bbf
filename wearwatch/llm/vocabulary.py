"""Locate tokenizer files and pre-tokenize texts at boundaries that no SentencePiece piece can span."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from wearwatch.llm.batches import sizes_to_offsets

_SPACE_MARK = "▁"


def resolve_tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the URI of a local tokenizer file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return f"file://{Path(directory or os.environ['TOKENIZER_DIR'], name).absolute()}"


class PieceVocabulary:
    """The ``ids`` and ``scores`` of a SentencePiece model's non-special pieces, with space markers as plain spaces."""

    def __init__(self, model_proto: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model_proto)
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = (
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        )
        self.ids = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in normal_ids
        }
        self.scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in self.ids.items()
        }
        self.byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self.has_bytes = processor.is_byte(self.byte_ids[0])
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for piece_bytes in map(str.encode, self.ids):
            for left, right in zip(piece_bytes, piece_bytes[1:]):
                self._may_cut[left, right] = False

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise and split the texts, returning a flat array of pre-tokens and each text's offsets into it.

        Texts are split between characters whose adjacent byte pair occurs in no piece: before most spaces and around
        digits and punctuation. Tokenizing the pre-tokens separately gives the same result as tokenizing the full text.
        """
        normalised = [
            self.library.normalize(text).replace(_SPACE_MARK, " ").encode()
            for text in texts.to_pylist()
        ]
        text_offsets = sizes_to_offsets([len(text) for text in normalised])
        data = np.frombuffer(b"".join(normalised), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        token_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        tokens = pa.StringArray.from_buffers(
            len(token_offsets) - 1, pa.py_buffer(token_offsets), pa.py_buffer(data)
        )
        return tokens, np.searchsorted(token_offsets, text_offsets)
