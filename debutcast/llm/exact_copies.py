"""Exact deduplication of texts by chunk signature, the ordered list of a text's chunk ids.

Content-defined chunking gives shared passages the same chunks regardless of their offset.
Chunks are shuffled once and compared byte by byte with all other chunks that have the same
hash. After that, each text is represented only by its short list of chunk ids.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    monotonically_increasing_id,
    posexplode,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    xxhash64,
)

from debutcast.llm.batches import (
    binary_array,
    flat_bytes,
    list_array,
    apply_kernel,
    struct_array,
)
from debutcast.llm.documents import document_key, filter_by_verdicts, text_or_empty
from debutcast.llm.rolling import window_hashes
from debutcast.operators.joins import lookup, with_group_aggregates
from debutcast.session import materialize, materialize_result

# Rolling hash window: the number of preceding bytes that determine whether a position is a candidate boundary.
CONTEXT_BYTES = 16

# Chunk texts in batches small enough to fit in the CPU cache.
CHUNKING_BATCH_BYTES = 1 << 17


def find_exact_duplicates(
    docs_df: DataFrame, chunk_bytes: int = 1024, hash_bits: int = 64
) -> DataFrame:
    """Return ``doc_id``, ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space. Null
    is treated as empty. Exactly one row per group is ``kept``: one with the smallest ``doc_id``, nulls
    last. ``chunk_bytes`` is the target chunk size. Neither it nor ``hash_bits`` affects the
    result, because hash collisions are resolved by comparing chunk bytes.
    """

    def group_duplicates() -> DataFrame:
        chunked_df = docs_df.select(
            "doc_id",
            document_key().alias("key"),
            monotonically_increasing_id().alias("row"),
            chunked(text_or_empty(), chunk_bytes).alias("chunked"),
        )
        chunked_df = materialize(
            chunked_df.select("doc_id", "key", "row", "chunked.*"), "zstd"
        )
        signatures_df = materialize(
            chunked_df.drop("chunks").join(
                build_chunk_signatures(chunked_df, hash_bits), "row"
            )
        )
        canonical_row = F.min(
            struct(col("doc_id").isNull(), "doc_id", "key", "row")
        ).alias("first")
        return with_group_aggregates(
            signatures_df, "recipe", canonical_row, count("*").alias("group_size")
        ).select(
            "doc_id",
            "key",
            col("first.doc_id").alias("keep_id"),
            "group_size",
            (col("row") == col("first.row")).alias("kept"),
            "text_sha256",
        )

    return materialize_result(docs_df.sparkSession, group_duplicates)


def remove_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Deduplicate ``docs_df``, retaining the rows that ``find_exact_duplicates`` marks as ``kept``."""
    return filter_by_verdicts(docs_df, find_exact_duplicates(docs_df))


def chunked(text: Column, chunk_bytes: int) -> Column:
    """Collapse whitespace in ``text`` and return a struct of its ``chunks`` and ``text_sha256``.

    Chunk sizes range from a quarter to four times ``chunk_bytes``, though the last chunk may be
    shorter. An empty text produces one empty chunk.
    """
    if chunk_bytes < 4 * CONTEXT_BYTES:
        raise ValueError(f"chunk_bytes must be at least {4 * CONTEXT_BYTES}")

    def chunk_texts(texts: pa.Array) -> pa.Array:
        data, offsets = _collapse_whitespace(*flat_bytes(texts))
        cut_points = (
            np.flatnonzero(
                window_hashes(data, CONTEXT_BYTES) < np.uint64(2**64 // chunk_bytes)
            )
            + CONTEXT_BYTES
        )
        cut_points = np.append(cut_points, len(data) + chunk_bytes)
        chunk_offsets = [0]
        list_offsets = [0]
        digests = []
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            digests.append(hashlib.sha256(data[start:stop]).hexdigest())
            while True:
                start = min(
                    cut_points[cut_points.searchsorted(start + chunk_bytes // 4)],
                    start + 4 * chunk_bytes,
                    stop,
                )
                chunk_offsets.append(start)
                if start == stop:
                    break
            list_offsets.append(len(chunk_offsets) - 1)
        chunks = list_array(
            binary_array(data, np.array(chunk_offsets)), np.array(list_offsets)
        )
        return struct_array(text_sha256=pa.array(digests), chunks=chunks)

    return apply_kernel(
        lambda: chunk_texts,
        "text_sha256 string, chunks array<binary>",
        text,
        CHUNKING_BATCH_BYTES,
    )


def build_chunk_signatures(chunked_df: DataFrame, hash_bits: int = 64) -> DataFrame:
    """Build a signature (``recipe``) per ``row`` of materialized ``chunks``, equal only for byte-identical rows.

    A chunk's id is its hash plus its index among the distinct chunks with that hash.
    """
    chunks_df = chunked_df.select(
        "row", posexplode("chunks").alias("position", "chunk")
    )
    chunks_df = chunks_df.withColumn(
        "hash", shiftrightunsigned(xxhash64("chunk"), 64 - hash_bits)
    )
    collisions_df = (
        chunks_df.groupBy("hash")
        .agg(collect_set("chunk").alias("variants"))
        .filter(size("variants") > 1)
        .select("hash", posexplode(sort_array("variants")).alias("variant", "chunk"))
    )
    chunk_ids_df = lookup(
        chunks_df, materialize(collisions_df), ["hash", "chunk"], "left"
    ).fillna({"variant": 0})
    sorted_chunks = sort_array(
        collect_list(struct("position", struct("hash", "variant").alias("identifier")))
    )
    return chunk_ids_df.groupBy("row").agg(sorted_chunks["identifier"].alias("recipe"))


def _collapse_whitespace(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    is_repeated_space = np.zeros(len(data) + 1, dtype=bool)
    is_repeated_space[1:-1] = is_space[1:] & is_space[:-1]
    is_repeated_space[offsets] = False
    collapsed = np.where(is_space, np.uint8(ord(" ")), data)[~is_repeated_space[:-1]]
    return collapsed, offsets - np.searchsorted(
        np.flatnonzero(is_repeated_space), offsets
    )
