"""Subword tokenization with a public byte-level BPE vocabulary, encoding each distinct word once per batch."""

from __future__ import annotations

import binascii
import json
import os
from collections.abc import Callable
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from debutcast.llm.batches import (
    binary_array,
    flat_bytes,
    is_first_of_run,
    list_array,
    dictionary_encode,
    sizes_to_offsets,
)

# Pre-tokenization pattern that GPT-2-style byte-level tokenizers apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Larger batches have a higher share of repeated words, which are encoded only once.
ENCODE_BATCH_BYTES = 8 << 20

# Distinct words are concatenated into about this many bytes per tokenizer call; a longer word gets its own call.
BYTES_PER_CALL = 1 << 12

# Possible UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to the local ``TOKENIZER_DIR``."""
    if directory:
        return f"{directory}/{name}"
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"name the folder of {name}, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file from a local path or any URI that Spark can read."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


class _Backend(NamedTuple):
    """A tokenizer's ``encode`` function, the byte length of each token, and the lead bytes of its special tokens."""

    encode: Callable[[str], list[int]]
    widths: np.ndarray
    special_leads: bytes


class SubwordTokenizer:
    """A ``tokenizers`` JSON file or a ``tiktoken`` rank file, broadcast so executors do not need a local copy."""

    def __init__(self, spark: SparkSession, path: str):
        content = read_vocabulary(spark, path)
        self._is_json = path.endswith(".json")
        self.size = (
            _validate_and_get_vocab_size(json.loads(content))
            if self._is_json
            else len(content.splitlines())
        )
        self._content = spark.sparkContext.broadcast(content)

    def encoder(self, end_id: int) -> Encoder:
        """Create an encoder for use within a single task."""
        return Encoder(
            (_load_json_backend if self._is_json else _load_tiktoken_backend)(
                self._content.value
            ),
            end_id,
        )


class Encoder:
    """Encodes each text as a list of token ids followed by ``end_id``.

    No token crosses the boundary just before a space that is followed by a visible character. Texts
    are split into words at these boundaries, where the words can be rejoined in any order.
    """

    def __init__(self, backend: _Backend, end_id: int):
        self._backend, self._end_id = backend, end_id
        self._is_visible = np.arange(256) > ord(" ")
        self._is_visible[list(_MULTIBYTE_SPACE_LEAD_BYTES + backend.special_leads)] = (
            False
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = flat_bytes(texts)
        is_word_start = self._begins_word(data, offsets)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        distinct_words, word_indices = dictionary_encode(
            binary_array(data, word_offsets)
        )
        ids = self.encode_each(distinct_words).take(word_indices)
        token_offsets = ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        terminated_ids = np.insert(
            ids.flatten().to_numpy(), token_offsets[1:], self._end_id
        )
        return list_array(terminated_ids, token_offsets + np.arange(len(token_offsets)))

    def encode_each(self, words: pa.Array) -> pa.Array:
        """Encode each word as a list of token ids, independently of the other words."""
        data, offsets = flat_bytes(words)
        is_long = np.append(np.diff(offsets) > BYTES_PER_CALL, False)
        chunk_offsets = offsets[
            ~self._begins_word(data, offsets)[offsets]
            | is_first_of_run(offsets // BYTES_PER_CALL)
            | is_long
        ]
        chunks = (
            chunk.decode() for chunk in binary_array(data, chunk_offsets).to_pylist()
        )
        ids = np.fromiter(
            chain.from_iterable(map(self._backend.encode, chunks)), np.uint32
        )
        return list_array(
            ids, np.searchsorted(sizes_to_offsets(self._backend.widths[ids]), offsets)
        )

    def _begins_word(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_word_start = np.zeros(len(data) + 1, dtype=bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_word_start[spaces] = self._is_visible[data[spaces + 1]]
        is_word_start[offsets[1:] - 1] = False
        return is_word_start


def _validate_and_get_vocab_size(config: dict) -> int:
    """Return the vocabulary size, raising ``ValueError`` unless the tokenizer splits text like ``SPLIT_PATTERN``."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_standard_byte_level = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    consumes_whitespace = any(
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in added_tokens
    )
    if (
        not is_standard_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or consumes_whitespace
    ):
        raise ValueError(
            "the tokenizer must be a byte-level BPE that leaves the text as it is"
        )
    return 1 + max(
        [*config["model"]["vocab"].values(), *(token["id"] for token in added_tokens)]
    )


def _load_json_backend(content: bytes) -> _Backend:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special_tokens = {
        token_id: token.content.encode()
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    # Each character of a non-special token represents one byte.
    id_to_token = {
        token_id: token for token, token_id in tokenizer.get_vocab().items()
    } | special_tokens
    widths = np.array(
        [len(id_to_token.get(token_id, "")) for token_id in range(max(id_to_token) + 1)]
    )

    def encode(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    return _Backend(
        encode, widths, bytes(token[0] for token in special_tokens.values())
    )


def _load_tiktoken_backend(content: bytes) -> _Backend:
    import tiktoken

    fields = content.split()
    ranks = dict(
        zip(map(binascii.a2b_base64, fields[::2]), map(int, fields[1::2]), strict=True)
    )
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(text: str) -> list[int]:
        """Encode the text in chunks, because tiktoken's regex engine overflows on very long words."""
        ids = []
        for start in range(0, len(text), 2 * BYTES_PER_CALL):
            ids += encoding.encode_ordinary(text[start : start + 2 * BYTES_PER_CALL])
        return ids

    return _Backend(
        encode, np.array([len(token) for token in sorted(ranks, key=ranks.get)]), b""
    )
