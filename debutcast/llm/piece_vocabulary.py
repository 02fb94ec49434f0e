"""SentencePiece vocabulary loading and BPE compatibility checks for adjacent pieces."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

from debutcast.llm.batches import code_points, segment_ids, concat_ranges

SPACE_MARK = "▁"

# Reserved symbol ids for word separators and out-of-vocabulary characters. Other characters get higher ids.
SEPARATOR, UNKNOWN = 0, 1

# Sentinel for the predecessor of a word's first piece.
NO_PIECE = -1

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _MODEL_TYPE, _ADD_DUMMY_PREFIX = 3, 3, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2


class PieceVocabulary:
    """Vocabulary of a unigram or BPE model without user-defined pieces.

    The ``sentencepiece`` library is used only to list pieces and normalize text. ``spellings`` holds the
    symbol ids of each piece in ``matchable``, and ``lengths`` holds the character count for each piece id.
    """

    def __init__(self, model_proto: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        fields = list(_fields(model_proto))
        ids = list(range(len(self.library)))
        trainer, normalizer = (
            dict(_fields(dict(fields).get(number, b"")))
            for number in (_TRAINER, _NORMALIZER)
        )
        piece_types = np.array(
            [
                dict(_fields(piece)).get(_PIECE_TYPE, _NORMAL)
                for number, piece in fields
                if number == _PIECES
            ]
        )
        if (
            trainer.get(_MODEL_TYPE, _UNIGRAM) > _BPE
            or not np.isin(piece_types, [_NORMAL, _UNKNOWN, _CONTROL, _BYTE]).all()
        ):
            raise ValueError(
                "only unigram and BPE models without user-defined or unused pieces are supported"
            )
        self.is_bpe = trainer.get(_MODEL_TYPE) == _BPE
        self.adds_space = bool(normalizer.get(_ADD_DUMMY_PREFIX, True))
        self.pieces, self.scores = self.library.id_to_piece(ids), np.array(
            self.library.get_score(ids)
        )
        self.unknown_id = self.library.unk_id()
        self.byte_ids = np.flatnonzero(piece_types == _BYTE)
        self.matchable = np.flatnonzero(piece_types == _NORMAL)
        self.scores[self.unknown_id] = self.scores[self.matchable].min() - 10

        texts = [self.pieces[piece_id] for piece_id in self.matchable]
        codes, offsets = code_points(pa.array(texts))
        sizes = np.diff(offsets)
        self.symbol_of = np.full(sys.maxunicode + 1, UNKNOWN, np.uint32)
        self.symbol_of[codes[offsets[:-1][sizes == 1]]] = (
            UNKNOWN + 1 + np.arange(np.count_nonzero(sizes == 1))
        )
        if (self.symbol_of[codes] == UNKNOWN).any():
            raise ValueError("every character of a piece must be a piece itself")
        self.spellings = np.zeros((len(texts), sizes.max()), np.uint32)
        self.spellings[segment_ids(sizes), concat_ranges(0, sizes)] = self.symbol_of[
            codes
        ]
        self.lengths = np.ones(len(ids), np.int32)
        self.lengths[self.matchable] = sizes
        self.spans_words = any(SPACE_MARK in text.lstrip(SPACE_MARK) for text in texts)

        surfaces = {
            piece_id: text.replace(SPACE_MARK, " ").encode()
            for piece_id, text in zip(self.matchable.tolist(), texts)
        }
        surfaces |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        surfaces[self.unknown_id] = self.library.decode([self.unknown_id]).encode()
        self.surfaces = pa.array([surfaces.get(piece_id, b"") for piece_id in ids])
        self.opens_word = np.array(
            [piece.startswith(SPACE_MARK) for piece in self.pieces]
        )

        self._merge_scores = dict(zip(texts, self.scores[self.matchable].tolist()))
        self._histories: dict[int, list[tuple[float, str, str]]] = {}

    def may_follow(self, left_id: int, right_id: int) -> bool:
        """Return whether BPE encodes the concatenation of two pieces as exactly those two pieces.

        A piece sequence is the BPE encoding of its text if and only if this holds for every adjacent pair
        (Berglund and van der Merwe, 2023). The check fails if, while both pieces are being built, a merge
        across their boundary takes priority. The highest score has priority, with ties going to the leftmost.
        """
        if right_id == self.unknown_id:
            return True
        right_history = self._history(right_id)
        if right_history[-1][1] != self.pieces[right_id]:
            return False
        if left_id in (NO_PIECE, self.unknown_id):
            return True
        left_history = self._history(left_id)
        left_step = 0
        right_step = 0
        while True:
            (left_score, _, suffix), (right_score, prefix, _) = (
                left_history[left_step],
                right_history[right_step],
            )
            boundary_score = self._merge_scores.get(suffix + prefix, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_step += 1
            else:
                right_step += 1

    def _history(self, piece_id: int) -> list[tuple[float, str, str]]:
        """Return a piece's cached BPE merge history as (next merge score, first part, last part) per step."""
        if piece_id not in self._histories:
            parts, history = list(self.pieces[piece_id]), []
            while True:
                scores = [
                    self._merge_scores.get(left + right, -math.inf)
                    for left, right in pairwise(parts)
                ]
                best_score = max(scores, default=-math.inf)
                history.append((best_score, parts[0], parts[-1]))
                if best_score == -math.inf:
                    break
                merge_idx = scores.index(best_score)
                parts[merge_idx : merge_idx + 2] = [
                    parts[merge_idx] + parts[merge_idx + 1]
                ]
            self._histories[piece_id] = history
        return self._histories[piece_id]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a serialized protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            value, shift, offset = (
                value | (message[offset] & 0x7F) << shift,
                shift + 7,
                offset + 1,
            )
            if message[offset - 1] < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + size]
            offset += size
