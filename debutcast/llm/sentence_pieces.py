"""SentencePiece encoding and decoding of Spark columns, producing the same ids as the reference library."""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, coalesce, col

from debutcast.llm.batches import (
    binary_array,
    code_points,
    flat_bytes,
    list_array,
    dictionary_encode,
    sizes_to_offsets,
    apply_kernel,
    value_sizes,
    struct_array,
)
from debutcast.llm.documents import text_or_empty
from debutcast.llm.piece_lattice import Segmenter
from debutcast.llm.piece_vocabulary import SPACE_MARK, PieceVocabulary
from debutcast.llm.shared_model import BroadcastModel
from debutcast.llm.subwords import read_vocabulary

# Bytes of text indexed per batch. Words repeated within a batch are indexed only once.
INDEX_BATCH_BYTES = 2 << 20

_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")


class SentencePieces:
    """Column functions for the SentencePiece model at ``path``. Rows are processed independently, with no shuffle."""

    def __init__(self, spark: SparkSession, path: str):
        self._vocabulary = BroadcastModel(
            spark, PieceVocabulary(read_vocabulary(spark, path))
        )

    def encode(self, column: str = "text") -> Column:
        """Encode text as token ids. Null or empty text yields no ids, and unknown characters use byte fallback."""
        broadcast = self._vocabulary
        return apply_kernel(
            lambda: Codec(broadcast.load()).encode,
            "array<int>",
            text_or_empty(column),
            INDEX_BATCH_BYTES,
        )

    def decode(self, column: str = "ids") -> Column:
        """Decode an array of token ids to text. A null array decodes to an empty string.

        Control ids are dropped, null and out-of-range ids decode as the unknown piece, and each
        invalid UTF-8 byte becomes U+FFFD.
        """
        broadcast = self._vocabulary
        ids = coalesce(col(column), array())
        return apply_kernel(lambda: Codec(broadcast.load()).decode, "string", ids)

    def round_trip(self, column: str = "text") -> Column:
        """Encode and decode text in one pass, returning a struct of the ``ids`` and the ``decoded`` text."""
        broadcast = self._vocabulary
        schema = "ids array<int>, decoded string"
        return apply_kernel(
            lambda: Codec(broadcast.load()).round_trip,
            schema,
            text_or_empty(column),
            INDEX_BATCH_BYTES,
        )


class Codec:
    """Executor-side implementation of ``SentencePieces``, operating on Arrow arrays."""

    def __init__(self, vocabulary: PieceVocabulary):
        self._vocabulary = vocabulary
        self._segmenter = Segmenter(vocabulary)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        data, offsets = flat_bytes(
            pa.array(self._vocabulary.library.normalize(texts.to_pylist()), pa.string())
        )
        if not len(data):
            return list_array(np.empty(0, np.int32), offsets)
        word_offsets = self._word_bounds(data, offsets)
        distinct_words, word_indices = dictionary_encode(
            binary_array(data, word_offsets)
        )
        ids = self._encode_words(distinct_words.cast(pa.string())).take(word_indices)
        return list_array(
            ids.flatten(),
            sizes_to_offsets(value_sizes(ids))[np.searchsorted(word_offsets, offsets)],
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        vocabulary = self._vocabulary
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(vocabulary.pieces)), ids, vocabulary.unknown_id
        )
        data, byte_offsets = flat_bytes(vocabulary.surfaces.take(ids))
        offsets = sizes_to_offsets(value_sizes(id_lists))
        is_visible = byte_offsets[1:] > byte_offsets[:-1]
        # A UTF-8 sequence cannot span a control id, so decode the parts between control ids separately.
        split_points = np.union1d(offsets, np.flatnonzero(~is_visible))
        parts = [
            _decode_utf8(part)
            for part in binary_array(data, byte_offsets[split_points]).to_pylist()
        ]

        first_visible = (
            np.searchsorted(byte_offsets, byte_offsets[offsets[:-1]], side="right") - 1
        )
        added_spaces = (
            np.append(vocabulary.opens_word[ids], False)[first_visible]
            & vocabulary.adds_space
        ).tolist()
        bounds = pairwise(np.searchsorted(split_points, offsets).tolist())
        return pa.array(
            [
                "".join(parts[start:stop])[skip:]
                for (start, stop), skip in zip(bounds, added_spaces)
            ],
            pa.string(),
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ``ids`` and the text ``decoded`` from them."""
        ids = self.encode(texts)
        return struct_array(ids=ids, decoded=self.decode(ids))

    def _word_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the text boundaries and, unless pieces can span words, the start of each run of space marks."""
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        mark = SPACE_MARK.encode()
        if not self._vocabulary.spans_words:
            mark_offsets = np.flatnonzero(
                (data[:-2] == mark[0]) & (data[1:-1] == mark[1]) & (data[2:] == mark[2])
            )
            is_boundary[mark_offsets] = True
            is_boundary[mark_offsets + len(mark)] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        vocabulary, (codes, offsets) = self._vocabulary, code_points(words)
        pieces, starts = self._segmenter.segment(vocabulary.symbol_of[codes], offsets)
        is_unknown = pieces == vocabulary.unknown_id
        piece_offsets = np.searchsorted(starts, offsets)
        counts = np.ones(len(pieces), np.int64)
        if len(vocabulary.byte_ids):
            data, byte_offsets = flat_bytes(
                pa.array(map(chr, codes[starts[is_unknown]].tolist()), pa.string())
            )
            counts[is_unknown] = np.diff(byte_offsets)
            ids = np.repeat(pieces, counts)
            ids[ids == vocabulary.unknown_id] = vocabulary.byte_ids[data]
        else:
            # Collapse consecutive unknown characters into a single unknown piece.
            counts[1:][is_unknown[1:] & is_unknown[:-1]] = 0
            counts[piece_offsets[:-1]] = 1
            ids = np.repeat(pieces, counts)
        return list_array(ids.astype(np.int32), sizes_to_offsets(counts)[piece_offsets])


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _UNDECODED_BYTE.sub("\ufffd", content.decode(errors="surrogateescape"))
