"""Training the attention model on every token of a corpus, and scoring every document with it.

Training is local gradient descent with averaging (McDonald, Hall and Mann, 2010). The documents are
dealt into a few phases. In each, many replicas start from the same weights, learn from their own
documents, and are averaged. A replica is a plain task, so one that is lost is simply run again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from debutcast.functions.measures import is_true
from debutcast.llm.attention import AttentionModel, Windows
from debutcast.llm.batches import (
    BATCH_BYTES,
    Kernel,
    binary_array,
    flat_bytes,
    list_array,
    apply_kernel,
    slice_by_size,
    value_sizes,
    struct_array,
)
from debutcast.llm.documents import document_key, text_or_empty
from debutcast.llm.optimizer import Adam
from debutcast.llm.shared_model import BroadcastModel
from debutcast.llm.subwords import ENCODE_BATCH_BYTES, Encoder, SubwordTokenizer
from debutcast.llm.word_model import TOKEN_STATS_TYPE, LowercaseWords, UnigramModel
from debutcast.session import prefer_shuffled_hash_join, materialize, materialize_result

# The share of the documents and the learning rate of each phase. The first is short, since
# replicas can only be averaged well once they have learned the same features.
TRAINING_PHASES = ((0.125, 0.01), (0.375, 0.006), (0.5, 0.002))

# A phase of n times these tokens has the root of n replicas, so both they and their steps grow with the corpus.
REPLICA_TOKENS = 1 << 17

# Batches have up to this many windows, and fewer where a replica would otherwise take under so many steps.
BATCH_WINDOWS, FEWEST_STEPS = 256, 128

# The windows that are scored at a time.
SCORING_BATCH_WINDOWS = 1024

# Replicas are averaged in slices of this many weights.
WEIGHTS_PER_SLICE = 1024


@dataclass(frozen=True)
class ModelSettings:
    """The network's ``width`` and ``context``, and how often it sees each training token.

    When scoring, each token past a document's first window has at least ``overlap`` tokens before it.
    """

    width: int = 16
    context: int = 32
    overlap: int = 8
    epochs: int = 1

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.context:
            raise ValueError("the overlap must be shorter than the context")


def attention_scores(
    docs: DataFrame,
    is_training: Column,
    subwords: SubwordTokenizer,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Per row: the ``word_scores``, ``n_subwords``, and ``score``: the log10 probability of the subwords and end token.

    The model learns from all rows where ``is_training`` holds, repeats included; without any it gives
    all ids the same probability. It reads a text as its words with A to Z in lower case, each after one
    space. A null or blank text is the end token alone.
    """

    def score() -> DataFrame:
        baseline = UnigramModel(
            docs.filter(is_training), per_word=[_word_ids(subwords)]
        )
        id_count = subwords.size + 1
        encoded = materialize(_encoded(docs, is_training, subwords, baseline))
        model = train(encoded.filter("learned"), id_count, settings)
        tokens = (
            (length("ids") / _id_dtype(id_count).itemsize)
            .cast("bigint")
            .alias("n_subwords")
        )
        scored = encoded.select(
            "*", tokens, log10_probability(encoded, model, settings)
        )
        return baseline.scores(scored.drop("learned", "ids"))

    with prefer_shuffled_hash_join(docs.sparkSession):
        return materialize_result(docs.sparkSession, score)


def train(encoded: DataFrame, id_count: int, settings: ModelSettings) -> AttentionModel:
    """Learn from stored rows of ``key`` and ``ids``. The model's size is bounded by the vocabulary's."""
    counts = _count_ids(encoded, id_count)
    model = AttentionModel.untrained(counts, settings.width, settings.context)
    opening = 0.0
    draw = pmod(xxhash64("key"), lit(2**20)) / 2**20
    for share, rate in TRAINING_PHASES:
        phase = encoded.filter((draw >= opening) & (draw < opening + share))
        model = _train_phase(model, phase, share * counts.sum(), rate, settings)
        opening = opening + share
    return model


def log10_probability(
    encoded: DataFrame, model: AttentionModel, settings: ModelSettings
) -> Column:
    """``score``: the log10 probability of the column ``ids``, in which each token counts once."""
    shared = BroadcastModel(encoded.sparkSession, model)

    def make_kernel() -> Kernel:
        network = shared.load()

        def kernel(ids: pa.Array) -> pa.Array:
            tokens, lengths = _entries(network, ids)
            windows = Windows.over(lengths, settings.context, settings.overlap)
            # Windows that begin with an overlap share their batches, in which it then costs no predictions.
            order = np.argsort(windows.first, kind="stable")
            sums = [
                network.log_probabilities(
                    *windows.batch(tokens, chosen, settings.context)
                ).sum(axis=1)
                for chosen in np.array_split(
                    order, math.ceil(len(order) / SCORING_BATCH_WINDOWS)
                )
            ]
            return pa.array(
                np.bincount(windows.row[order], np.concatenate(sums)) / math.log(10)
            )

        return kernel

    return apply_kernel(make_kernel, "double", col("ids")).alias("score")


def _word_ids(subwords: SubwordTokenizer) -> Column:
    """The subword ``ids`` of the column ``word``."""
    id_type = _id_dtype(subwords.size + 1)

    def make_kernel() -> Kernel:
        return partial(
            _encode_and_pack_words, subwords.encoder(end_id=subwords.size), id_type
        )

    return apply_kernel(make_kernel, "binary", col("word")).alias("ids")


def _encode_and_pack_words(
    encoder: Encoder, id_type: np.dtype, words: pa.Array
) -> pa.Array:
    """The packed ids of each word after one space."""
    ids = encoder.encode_each(
        pc.binary_join_element_wise("", words.cast(pa.string()), " ")
    )
    return binary_array(
        ids.flatten().to_numpy().astype(id_type), ids.offsets.to_numpy()
    )


def _encoded(
    docs: DataFrame,
    is_training: Column,
    subwords: SubwordTokenizer,
    baseline: UnigramModel,
) -> DataFrame:
    """What both models need of each text, from one reading: the baseline's tally, and the packed subword ``ids``.

    They close with the end token, which is the first id past the vocabulary. The baseline's common words
    bring their ids along, so only rare words go through the tokenizer.
    """
    common = baseline.common
    id_type = _id_dtype(subwords.size + 1)

    def make_kernel() -> Kernel:
        encoder = subwords.encoder(end_id=subwords.size)
        end = pa.array([id_type.type(subwords.size).tobytes()])

        def kernel(texts: pa.Array) -> pa.Array:
            lowered = LowercaseWords.of(texts, common.value)
            known = lowered.common["ids"].cast(pa.binary())
            offsets = lowered.offsets
            is_rare = known.is_null().combine_chunks()
            rare = _encode_and_pack_words(
                encoder, id_type, lowered.distinct.filter(is_rare)
            )
            spelled = pa.concat_arrays(
                [pc.replace_with_mask(known.combine_chunks(), is_rare, rare), end]
            )
            data, bounds = flat_bytes(
                spelled.take(np.insert(lowered.number, offsets[1:], len(known)))
            )
            packed = binary_array(data, bounds[offsets + np.arange(len(offsets))])
            return struct_array(ids=packed, tally=lowered.tally())

        return kernel

    rows = docs.select(
        "doc_id",
        document_key().alias("key"),
        monotonically_increasing_id().alias("row"),
        is_true(is_training).alias("learned"),
        apply_kernel(
            make_kernel,
            f"ids binary, tally {TOKEN_STATS_TYPE}",
            text_or_empty(),
            ENCODE_BATCH_BYTES,
        ).alias("read"),
    )
    return rows.select("doc_id", "key", "row", "learned", "read.ids", "read.tally.*")


def _train_phase(
    model: AttentionModel,
    encoded: DataFrame,
    tokens: float,
    rate: float,
    settings: ModelSettings,
) -> AttentionModel:
    replicas = max(1, math.ceil(math.sqrt(tokens / REPLICA_TOKENS)))
    batch_windows = int(
        np.clip(
            settings.epochs * tokens / replicas / settings.context / FEWEST_STEPS,
            8,
            BATCH_WINDOWS,
        )
    )
    shared = BroadcastModel(encoded.sparkSession, model)

    def replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.load()
        random = np.random.default_rng(0)
        learned = 0
        adam = Adam(network.weights)
        for ids in (
            batch["ids"][run]
            for batch in batches
            for run in slice_by_size(value_sizes(batch["ids"]), 4 * BATCH_BYTES)
        ):
            entries, lengths = _entries(network, ids)
            windows = Windows.over(lengths, settings.context, overlap=0)
            order = np.concatenate(
                [random.permutation(len(windows.row)) for _ in range(settings.epochs)]
            )
            for chosen in np.array_split(order, math.ceil(len(order) / batch_windows)):
                network.log_probabilities(
                    *windows.batch(entries, chosen, settings.context), adam.gradient
                )
                adam.step(rate)
                network.limit_logits()
            learned += len(entries)
        if learned:
            flat = network.weights.flat
            starts = np.arange(0, len(flat), WEIGHTS_PER_SLICE)
            values = list_array(flat, np.append(starts, len(flat)))
            yield pa.record_batch(
                {
                    "start": starts,
                    "tokens": np.full(len(starts), learned),
                    "values": values,
                }
            )

    def average(slices: pa.Table) -> pa.Table:
        values = (
            pc.list_flatten(slices["values"]).to_numpy().reshape(slices.num_rows, -1)
        )
        mean = np.average(values, axis=0, weights=slices["tokens"].to_numpy()).astype(
            np.float32
        )
        return pa.table({"start": slices["start"][:1], "values": [mean]})

    dealt = (
        encoded.repartition(replicas, "key")
        .sortWithinPartitions(xxhash64("key"))
        .select("ids")
    )
    slices = dealt.mapInArrow(
        replica, "start bigint, tokens bigint, values array<float>"
    )
    means = (
        slices.groupBy("start")
        .applyInArrow(average, "start bigint, values array<float>")
        .toArrow()
    )
    shared.release()
    if not means.num_rows:
        return model
    flat = pc.list_flatten(means.sort_by("start")["values"]).to_numpy().copy()
    return replace(model, weights=model.weights.holding(flat))


def _count_ids(encoded: DataFrame, id_count: int) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(id_count, np.int64)
        for ids in (
            batch["ids"][run]
            for batch in batches
            for run in slice_by_size(value_sizes(batch["ids"]), BATCH_BYTES)
        ):
            sums += np.bincount(
                flat_bytes(ids)[0].view(_id_dtype(id_count)), minlength=id_count
            )
        yield pa.record_batch({"id": np.flatnonzero(sums), "tokens": sums[sums > 0]})

    found = (
        encoded.select("ids")
        .mapInArrow(count, "id bigint, tokens bigint")
        .groupBy("id")
        .sum("tokens")
        .toArrow()
    )
    counts = np.zeros(id_count, np.int64)
    counts[found[0].to_numpy()] = found[1].to_numpy()
    return counts


def _entries(model: AttentionModel, ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The model's entries for some documents' packed ids, and the documents' lengths."""
    (data, offsets), kind = flat_bytes(ids), _id_dtype(len(model.classes.entry_of))
    return (
        model.classes.entry_of.astype(np.intp).take(data.view(kind)),
        np.diff(offsets) // kind.itemsize,
    )


def _id_dtype(id_count: int) -> np.dtype:
    return np.min_scalar_type(id_count - 1)
