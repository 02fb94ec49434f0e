"""A unigram model that serves as a baseline for language model scores."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    when,
)

from debutcast.functions.measures import or_zero, total
from debutcast.llm.batches import (
    binary_array,
    flat_bytes,
    list_array,
    apply_kernel,
    slice_by_size,
    value_sizes,
    struct_array,
)
from debutcast.llm.documents import document_key, text_or_empty
from debutcast.operators.joins import lookup
from debutcast.operators.ordering import filter_most_frequent
from debutcast.session import materialize, materialize_result

# Pseudocount for additive smoothing.
SMOOTHING = 0.5

# Frequent words are skewed join keys, so they are broadcast, subject to these limits on number and length.
COMMON_WORDS, COMMON_WORD_BYTES = 1 << 19, 32

# Per-text token count, count and log-probability gain of common words, and rare words still to be looked up.
TOKEN_STATS_TYPE = (
    "struct<n_tokens: bigint, known: bigint, gain: double, rare: array<string>>"
)

# Larger batches have a higher share of repeated words.
COUNT_BATCH_BYTES = 4 << 20

# The end token is counted as the empty string, which cannot collide with a real word.
_END_TOKEN = ""


class LowercaseWords(NamedTuple):
    """The ASCII-lowercased, dictionary-encoded words of a batch of texts.

    ``distinct`` is the dictionary, ``number`` is each word's index into it, and ``offsets`` marks text boundaries.
    ``common`` has one row per distinct word: the model's values for a common word, and nulls for a rare one.
    """

    distinct: pa.Array
    number: np.ndarray
    offsets: np.ndarray
    common: pa.Table

    @classmethod
    def of(cls, texts: pa.Array, common: pa.Table) -> LowercaseWords:
        """Tokenize a batch of texts and look up its words in the ``common`` table of a ``UnigramModel``."""
        segments, offsets = _split_space_prefixed(texts)
        word_positions = np.flatnonzero(pc.binary_length(segments).to_numpy() > 1)
        encoded = pc.dictionary_encode(segments)
        distinct = _strip_leading_space(encoded.dictionary)
        word_indices = encoded.indices.to_numpy().take(word_positions)
        # Probe with the common table so the hash table is built only from this batch's words.
        match_indices = (
            pc.index_in(common["word"].cast(pa.string()), distinct)
            .fill_null(len(distinct))
            .to_numpy()
        )
        row_indices = np.full(len(distinct) + 1, -1)
        row_indices[match_indices] = np.arange(len(match_indices))
        word_stats = common.drop_columns("word").take(
            pa.array(row_indices, mask=row_indices < 0)[:-1]
        )
        return cls(
            distinct, word_indices, np.searchsorted(word_positions, offsets), word_stats
        )

    def tally(self) -> pa.Array:
        """Compute each text's token statistics as a ``TOKEN_STATS_TYPE`` struct."""
        counts = self.common["count"].fill_null(0).to_numpy()
        words_per_text = np.diff(self.offsets)
        gains = np.log10(1 + counts / SMOOTHING).take(self.number)
        gain_per_text = np.zeros(len(words_per_text))
        gain_per_text[words_per_text > 0] = np.add.reduceat(
            gains, self.offsets[:-1][words_per_text > 0]
        )
        rare_positions = np.flatnonzero(gains == 0)
        rare_offsets = np.searchsorted(rare_positions, self.offsets)
        return struct_array(
            n_tokens=words_per_text + 1,
            known=words_per_text - np.diff(rare_offsets),
            gain=gain_per_text,
            rare=list_array(
                self.distinct.take(self.number[rare_positions]), rare_offsets
            ),
        )


class UnigramModel:
    """Smoothed token counts from ``training_docs``, with one extra entry shared by all out-of-vocabulary words.

    Up to ``max_common_words`` counts are broadcast and the rest are joined, so the vocabulary can be any size.
    The broadcast table, ``common``, also includes the ``per_word`` columns, which are derived from ``word``.
    """

    def __init__(
        self,
        training_docs: DataFrame,
        max_common_words: int = COMMON_WORDS,
        per_word: Sequence[Column] = (),
    ):
        self._counts = counts = materialize(count_words(training_docs))
        end_token_count = total(when(col("word") == _END_TOKEN, col("count")))
        self._tokens, self._distinct, self._documents = counts.agg(
            total("count"), count("*"), end_token_count
        ).first()
        common = filter_most_frequent(
            counts.filter(octet_length("word") <= COMMON_WORD_BYTES),
            "count",
            max_common_words,
        )
        self.common = training_docs.sparkSession.sparkContext.broadcast(
            common.select("*", *per_word).toArrow().combine_chunks()
        )

    def scores(self, stats_df: DataFrame) -> DataFrame:
        """Replace materialized ``TOKEN_STATS_TYPE`` fields and a unique ``row`` with the ``word_scores`` metrics."""
        rare_stats = (
            lookup(
                stats_df.select("row", explode("rare").alias("word")),
                self._counts,
                "word",
            )
            .groupBy("row")
            .agg(
                count("*").alias("rare_known"),
                F.sum(log10(1 + col("count") / SMOOTHING)).alias("rare_gain"),
            )
        )
        # Score every token as unknown first, then add the log-probability gain of each known token.
        unknown_log_prob = math.log10(
            SMOOTHING / (self._tokens + SMOOTHING * (self._distinct + 1))
        )
        gain = (
            col("gain")
            + or_zero("rare_gain")
            + math.log10(1 + self._documents / SMOOTHING)
        )
        return stats_df.join(rare_stats, "row", "left").select(
            *stats_df.drop("row", "n_tokens", "known", "gain", "rare").columns,
            "n_tokens",
            (col("known") + or_zero("rare_known") + int(self._documents > 0)).alias(
                "n_known"
            ),
            lit(self._tokens).cast("bigint").alias("train_tokens"),
            (col("n_tokens") * unknown_log_prob + gain).alias("base_score"),
        )


def word_scores(
    docs: DataFrame, is_training: Column, max_common_words: int = COMMON_WORDS
) -> DataFrame:
    """Score each row, returning ``doc_id``, ``key``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    Tokens are the ASCII-lowercased words plus one end token; null text has only the end token. The
    score is their log10 probability under a ``UnigramModel`` trained on the rows matching ``is_training``.
    """

    def compute_scores() -> DataFrame:
        model = UnigramModel(docs.filter(is_training), max_common_words)
        common = model.common
        row_id = monotonically_increasing_id().alias("row")
        stats_col = apply_kernel(
            lambda: lambda texts: LowercaseWords.of(texts, common.value).tally(),
            TOKEN_STATS_TYPE,
            text_or_empty(),
            COUNT_BATCH_BYTES,
        )
        stats_df = docs.select(
            "doc_id", document_key().alias("key"), row_id, stats_col.alias("tally")
        )
        return model.scores(
            materialize(stats_df.select("doc_id", "key", "row", "tally.*"))
        )

    return materialize_result(docs.sparkSession, compute_scores)


def count_words(docs: DataFrame) -> DataFrame:
    """Return the ``count`` of each ASCII-lowercased ``word``. The empty word holds the document count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = [
                pa.table(
                    {"values": [f" {_END_TOKEN}".encode()], "counts": [len(batch)]}
                )
            ]
            for chunk in slice_by_size(value_sizes(batch["text"]), COUNT_BATCH_BYTES):
                chunk_counts = pa.table(
                    pc.value_counts(_split_space_prefixed(batch["text"][chunk])[0])
                )
                tables.append(
                    chunk_counts.filter(pc.not_equal(chunk_counts["values"], b" "))
                )
            totals = (
                pa.concat_tables(tables)
                .group_by("values", use_threads=False)
                .aggregate([("counts", "sum")])
            )
            yield from pa.table(
                {
                    "word": _strip_leading_space(totals["values"]),
                    "count": totals["counts_sum"],
                }
            ).to_batches()

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "word string, count bigint"
    )
    # Counts are already aggregated per batch, so map-side aggregation before the shuffle would save little.
    return (
        partial_counts.repartition("word")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _split_space_prefixed(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ASCII-lowercased texts into segments, each consisting of a space and an optional word.

    Returns the segments and each text's offset into them. Keeping the whitespace lets the segments
    be offsets into one buffer, so no word is copied individually.
    """
    data, offsets = flat_bytes(
        pc.ascii_lower(pc.binary_join_element_wise("", texts.cast(pa.string()), " "))
    )
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    split_points = np.append(np.flatnonzero(is_space), len(data))
    return binary_array(
        np.maximum(data, is_space.view(np.uint8) * ord(" ")), split_points
    ), np.searchsorted(split_points, offsets)


def _strip_leading_space(segments: pa.Array) -> pa.Array:
    return pc.binary_replace_slice(segments, 0, 1, b"").cast(pa.string(), safe=False)
