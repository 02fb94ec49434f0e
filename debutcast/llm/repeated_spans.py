"""Exact substring deduplication using suffix arrays (Lee et al., 2022).

A *window* is ``min_bytes`` consecutive bytes of a text. Its *anchor* is its minimizer, the smallest
hash of the n-grams it contains, so identical windows have the same anchor. Texts are split into
*passages*, runs of windows with the same anchor, which are partitioned by anchor. This splits the
corpus's suffix array into independent shards of bounded size, each built by ``collection_bwt``. A window
is repeated if its suffix shares a prefix of at least ``min_bytes`` with an adjacent suffix in the array.
Hashes only select and route candidates, so collisions cannot produce false matches.

Four optimizations keep shards small without missing any matches:

* Passages whose anchor occurs only once cannot match and are dropped.
* Identical passages, whose suffixes would all be adjacent, are deduplicated first and marked fully repeated.
* Passages with a skewed anchor are repartitioned using longer n-grams, up to whole windows.
* Leading and trailing windows containing an n-gram unique within the shard are trimmed before indexing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from debutcast.llm.batches import (
    BATCH_BYTES,
    binary_array,
    flat_bytes,
    is_first_of_run,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    slice_by_size,
    value_sizes,
    struct_array,
    rebatch_by_key,
)
from debutcast.llm.collection_bwt import MAX_STRING_LENGTH, SequentialStore, build_index
from debutcast.llm.documents import document_key, text_or_empty, unique_column_name
from debutcast.llm.rolling import window_hashes, window_minima
from debutcast.llm.task_files import qualify_uri
from debutcast.operators.joins import lookup
from debutcast.session import (
    materialize,
    materialize_result,
    create_scratch_dir,
    get_shuffle_partitions,
)

# Number of windows per batch when computing anchors; small enough to fit in the CPU cache.
HASH_BATCH_WINDOWS = 1 << 15


@dataclass(frozen=True)
class SpanSettings:
    """Span detection settings. ``min_bytes`` is the minimum match length; the rest affect only performance.

    Anchor groups are batched into indexes of about ``collection_bytes``. Each index is read and written in
    blocks of ``block_entries``. Anchors with more than ``crowded_passages`` distinct passages are treated
    as skewed and repartitioned.
    """

    min_bytes: int = 200
    collection_bytes: int = 1 << 17
    block_entries: int = 1 << 18
    crowded_passages: int = 8192

    def __post_init__(self) -> None:
        if not 1 <= self.min_bytes <= MAX_STRING_LENGTH // 2:
            raise ValueError(
                f"min_bytes must lie between 1 and {MAX_STRING_LENGTH // 2}"
            )

    def anchor_widths(self) -> list[int]:
        """Return the n-gram width used to compute anchors at each partitioning level."""
        return sorted(
            {max(1, self.min_bytes * quarters // 4) for quarters in (1, 3, 4)}
        )


def repeated_spans(
    docs: DataFrame, settings: SpanSettings = SpanSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, maximal repeated UTF-8 byte ``spans`` and the ``kept`` bytes for each row.

    A byte is removed if it is part of a ``min_bytes`` substring that also occurs elsewhere, in the same
    text or another. All occurrences are removed, so duplicate rows of at least ``min_bytes`` end up empty.
    Null text is treated as empty. Null or duplicate ids do not affect the result.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    joined, result_col = _with_span_removal(texts, settings, whole_characters=False)
    return joined.select(
        "doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        f"{result_col}.*",
    )


def remove_repeated_spans(
    docs: DataFrame, settings: SpanSettings = SpanSettings()
) -> DataFrame:
    """Remove ``repeated_spans`` from ``text`` and drop documents whose text is removed entirely.

    Characters partially covered by a span are also removed. Texts without repeats, including nulls, are unchanged.
    """
    joined, result_col = _with_span_removal(docs, settings, whole_characters=True)
    is_unchanged = size(f"{result_col}.spans") == 0
    remaining = col(f"{result_col}.kept")
    deduplicated = joined.withColumn(
        "text", when(is_unchanged, col("text")).otherwise(remaining.cast("string"))
    )
    return deduplicated.filter(is_unchanged | (length(remaining) > 0)).drop(result_col)


def _with_span_removal(
    docs: DataFrame, settings: SpanSettings, whole_characters: bool
) -> tuple[DataFrame, str]:
    """Add a struct column of ``spans`` and ``kept``; return the DataFrame and the new column's name."""

    def compute_spans() -> DataFrame:
        texts = docs.select(
            document_key().alias("key"), text_or_empty().cast("binary").alias("bytes")
        )
        spans = _find_spans(texts, settings.anchor_widths(), settings)
        return spans.groupBy("key").agg(
            sort_array(collect_set(struct("start", "stop")))
        )

    join_key = unique_column_name(docs, "key")
    result_col = unique_column_name(docs, "cut")
    doc_spans = materialize_result(docs.sparkSession, compute_spans).toDF(
        join_key, result_col
    )
    joined = (
        docs.withColumn(join_key, document_key())
        .join(doc_spans, join_key, "left")
        .drop(join_key)
    )
    return (
        joined.withColumn(
            result_col,
            _remove_spans(
                text_or_empty().cast("binary"), col(result_col), whole_characters
            ),
        ),
        result_col,
    )


def _find_spans(
    texts: DataFrame, widths: Sequence[int], settings: SpanSettings
) -> DataFrame:
    """Return spans (``key``, ``start``, ``stop``) that together cover all repeated windows in the texts."""
    occurrences = materialize(
        _find_candidate_passages(texts, widths[0], settings.min_bytes), "zstd"
    )
    distinct = occurrences.groupBy("anchor", "bytes").agg(count("*").alias("copies"))
    distinct = materialize(distinct, "zstd").withColumn("passage", _passage_id())
    is_skewed = (count("*") > settings.crowded_passages) & lit(len(widths) > 1)
    anchor_stats = distinct.groupBy("anchor").agg(
        F.min("copies").alias("fewest"), is_skewed.alias("is_crowded")
    )
    unresolved = materialize(anchor_stats.filter(col("fewest") == 1))
    skewed_anchors = unresolved.filter("is_crowded")

    spans = _find_passage_spans(
        distinct.join(unresolved.filter(~col("is_crowded")), "anchor", "left_semi"),
        settings,
    )
    spans = spans.union(
        distinct.filter(col("copies") > 1).select("passage", lit(0), length("bytes"))
    )
    if not skewed_anchors.isEmpty():
        skewed_passages = distinct.join(skewed_anchors, "anchor", "left_semi").select(
            col("passage").alias("key"), "bytes"
        )
        spans = spans.union(
            _find_spans(
                materialize(skewed_passages.hint("rebalance"), "zstd"),
                widths[1:],
                settings,
            )
        )
    joined = lookup(
        occurrences.select("key", "shift", _passage_id().alias("passage")),
        materialize(spans),
        "passage",
    )
    return joined.select(
        "key",
        *((col("shift") + col(bound)).alias(bound) for bound in ("start", "stop")),
    )


def _passage_id() -> Column:
    return unhex(sha2("bytes", 256))


def _find_candidate_passages(texts: DataFrame, width: int, min_bytes: int) -> DataFrame:
    """Return the ``bytes``, text ``key`` and offset (``shift``) of passages whose ``anchor`` occurs more than once."""
    key_ddl = f"key {texts.schema['key'].dataType.simpleString()}"

    def locate_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(value_sizes(batch["bytes"]), BATCH_BYTES):
                rows, columns = _extract_anchored_passages(
                    *flat_bytes(batch["bytes"][chunk]), width, min_bytes
                )
                yield pa.record_batch(
                    {"key": batch["key"][chunk].take(rows), **columns}
                )

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(value_sizes(batch["bytes"]), BATCH_BYTES):
                text_bytes, rows = batch["bytes"][chunk].to_pylist(), segment_ids(
                    value_sizes(batch["wanted"][chunk])
                )
                starts, stops, anchors = batch["wanted"][chunk].flatten().flatten()
                bounds = zip(
                    rows.tolist(), starts.to_numpy().tolist(), stops.to_numpy().tolist()
                )
                passages = pa.array(
                    [text_bytes[row][start:stop] for row, start, stop in bounds],
                    batch["bytes"].type,
                )
                keys = batch["key"][chunk].take(rows)
                yield pa.record_batch(
                    {"key": keys, "shift": starts, "anchor": anchors, "bytes": passages}
                )

    texts = texts.filter(length("bytes") >= min_bytes)
    locations = materialize(
        texts.mapInArrow(
            locate_passages,
            f"{key_ddl}, anchor bigint, start int, stop int, recurs boolean",
        )
    )
    anchor_counts = locations.groupBy("anchor").agg(
        F.sum(1 + col("recurs").cast("int")).alias("sightings")
    )
    repeated_anchors = materialize(
        anchor_counts.filter(col("sightings") > 1).select("anchor")
    )
    candidates = (
        locations.join(repeated_anchors, "anchor", "left_semi")
        .groupBy("key")
        .agg(sort_array(collect_set(struct("start", "stop", "anchor"))).alias("wanted"))
    )
    with_candidates = lookup(texts, materialize(candidates), "key")
    return with_candidates.mapInArrow(
        extract_passages, f"{key_ddl}, shift int, anchor bigint, bytes binary"
    )


def _extract_anchored_passages(
    data: np.ndarray, offsets: np.ndarray, width: int, min_bytes: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Split texts into passages; return each one's row index, anchor, bounds and whether the anchor ``recurs``."""
    ngrams_per_window = min_bytes - width + 1
    n_windows = len(data) - min_bytes + 1
    anchors = np.empty(n_windows, np.uint64)
    starts_with_anchor = np.empty(n_windows, dtype=bool)
    for start in range(0, n_windows, HASH_BATCH_WINDOWS):
        hashes = window_hashes(
            data[start : start + HASH_BATCH_WINDOWS + min_bytes - 1], width
        )
        minima = anchors[start : start + HASH_BATCH_WINDOWS] = window_minima(
            hashes, ngrams_per_window
        )
        starts_with_anchor[start : start + HASH_BATCH_WINDOWS] = (
            hashes[: len(minima)] == minima
        )

    ends = offsets[1:] - min_bytes + 1
    is_boundary = np.append(is_first_of_run(anchors), True)
    is_boundary[offsets[:-1]] = is_boundary[ends] = True
    # If the anchor slides out of the window and the minimum is unchanged, it must occur again in the window.
    recurs = starts_with_anchor & ~is_boundary[1:]
    # Such runs are unbounded, so split them at the normal maximum passage length.
    bounds = np.flatnonzero(is_boundary)
    passage_counts = -(-np.diff(bounds) // ngrams_per_window)
    starts = (
        np.repeat(bounds[:-1], passage_counts)
        + concat_ranges(0, passage_counts) * ngrams_per_window
    )
    stops = np.append(starts[1:], n_windows)
    recurs = np.logical_or.reduceat(recurs, starts)

    rows = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts < ends[rows]
    columns = {
        "anchor": anchors[starts].view(np.int64),
        "start": (starts - offsets[rows]).astype(np.int32),
        "stop": (stops + min_bytes - 1 - offsets[rows]).astype(np.int32),
        "recurs": recurs,
    }
    return rows[in_bounds], {
        name: values[in_bounds] for name, values in columns.items()
    }


def _find_passage_spans(passages: DataFrame, settings: SpanSettings) -> DataFrame:
    """Return ``passage``, ``start`` and ``stop`` for each run of repeated windows."""
    spark = passages.sparkSession
    scratch_dir = qualify_uri(spark, create_scratch_dir(spark))
    width = settings.anchor_widths()[0]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "anchor"):
            shards = _batch_by_anchor(batch, settings.collection_bytes)
            trimmed = pa.concat_batches(
                [_trim_passages(shard, width, settings.min_bytes) for shard in shards]
            )
            for collection in _batch_by_anchor(trimmed, settings.collection_bytes):
                with closing(
                    SequentialStore(scratch_dir, settings.block_entries)
                ) as store:
                    yield _find_collection_spans(collection, store, settings.min_bytes)

    partitioned = passages.repartition(
        get_shuffle_partitions(spark), "anchor"
    ).sortWithinPartitions("anchor")
    return partitioned.mapInArrow(
        search_partition, "passage binary, start int, stop int"
    )


def _batch_by_anchor(
    passages: pa.RecordBatch, collection_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Batch passages by size without splitting an anchor group. The input must be sorted by anchor."""
    group_offsets = np.append(
        np.flatnonzero(is_first_of_run(passages["anchor"].to_numpy())), len(passages)
    )
    for groups in slice_by_size(
        np.diff(sizes_to_offsets(value_sizes(passages["bytes"]))[group_offsets]),
        collection_bytes,
    ):
        yield passages[group_offsets[groups.start] : group_offsets[groups.stop]]


def _trim_passages(
    passages: pa.RecordBatch, width: int, min_bytes: int
) -> pa.RecordBatch:
    """Trim each passage to the range from its first to last candidate window, storing the offset in ``shift``.

    A window is a candidate if the hashes of all its ``width``-byte n-grams repeat; the index verifies
    actual matches. Passages with no candidate windows are dropped.
    """
    data, offsets = flat_bytes(passages["bytes"])
    hashes = window_hashes(data, width)
    order = np.argsort(hashes)
    is_repeated = np.empty(len(hashes), dtype=bool)
    is_first = is_first_of_run(hashes[order])
    is_repeated[order] = ~(is_first & np.append(is_first[1:], True))
    windows = np.flatnonzero(window_minima(is_repeated, min_bytes - width + 1))

    first = np.searchsorted(windows, offsets[:-1])
    last = np.searchsorted(windows, offsets[1:] - min_bytes + 1) - 1
    rows = np.flatnonzero(first <= last)
    starts = windows[first[rows]]
    sizes = windows[last[rows]] + min_bytes - starts
    key_cols = {name: passages[name].take(rows) for name in ("anchor", "passage")}
    trimmed_bytes = binary_array(
        data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
    )
    return pa.record_batch(
        {**key_cols, "shift": starts - offsets[rows], "bytes": trimmed_bytes}
    )


def _find_collection_spans(
    collection: pa.RecordBatch, store: SequentialStore, min_bytes: int
) -> pa.RecordBatch:
    data, offsets = flat_bytes(collection["bytes"])
    build_index(data, offsets, store)

    is_repeated = np.zeros(len(data) + 1, dtype=bool)
    prev_suffix = 0
    for block in store.blocks():
        matches = np.flatnonzero(block["common"] >= min_bytes)
        is_repeated[block["suffix"][matches]] = is_repeated[
            np.append(prev_suffix, block["suffix"])[matches]
        ] = True
        prev_suffix = block["suffix"][-1]

    extends_run = np.append(False, is_repeated[1:] & is_repeated[:-1])
    extends_run[offsets] = False
    starts = np.flatnonzero(is_repeated & ~extends_run)
    stops = np.flatnonzero(is_repeated[:-1] & ~extends_run[1:]) + 1
    rows = np.searchsorted(offsets, starts, side="right") - 1
    base_offsets = offsets[rows] - collection["shift"].to_numpy()[rows]
    bounds = {
        "start": starts - base_offsets,
        "stop": stops + min_bytes - 1 - base_offsets,
    }
    return pa.record_batch(
        {
            "passage": collection["passage"].take(rows),
            **{name: pos.astype(np.int32) for name, pos in bounds.items()},
        }
    )


def _remove_spans(text: Column, sorted_spans: Column, whole_characters: bool) -> Column:
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))

    @arrow_udf("spans array<struct<start: int, stop: int>>, kept binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        starts, stops = (bound.to_numpy() for bound in spans.flatten().flatten())
        offsets = sizes_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
        merged = [
            _merge_spans(starts[lo:hi], stops[lo:hi]) for lo, hi in pairwise(offsets)
        ]
        remaining = (
            _bytes_outside_spans(text.as_py(), row_spans, whole_characters)
            for text, row_spans in zip(texts, merged)
        )
        return struct_array(
            spans=pa.array(merged, spans_type), kept=pa.array(remaining, pa.binary())
        )

    return remove_spans_udf.asNondeterministic()(text, sorted_spans)


def _merge_spans(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start offset."""
    if not len(starts):
        return []
    max_stops = np.maximum.accumulate(stops)
    has_gap = starts[1:] > max_stops[:-1]
    return list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            max_stops[np.append(has_gap, True)].tolist(),
        )
    )


def _bytes_outside_spans(
    text: bytes, spans: list[tuple[int, int]], whole_characters: bool
) -> bytes:
    parts = [
        text[start:stop]
        for (_, start), (stop, _) in pairwise([(0, 0), *spans, (len(text), 0)])
    ]
    if whole_characters and spans:
        parts = [part.decode(errors="ignore").encode() for part in parts]
    return b"".join(parts)
