from __future__ import annotations

import copy
import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from debutcast.llm import language_model
from debutcast.llm.attention import AttentionModel, Windows
from debutcast.llm.language_model import attention_scores
from debutcast.llm.subwords import Encoder, SubwordTokenizer, tokenizer_path
from debutcast.llm.word_model import UnigramModel, count_words, word_scores
from tests.llm.corpus import (
    as_multiset,
    documents,
    nulls_last,
    edge_case_rows,
    generate_text,
    split_into_words,
)

CONTEXT = 6


@pytest.fixture(scope="module")
def subwords(spark):
    return SubwordTokenizer(spark, tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture
def model():
    """Return a model with random float64 weights and 12 token IDs, three of which are unseen."""
    untrained = AttentionModel.untrained(
        np.array([50, 0, 9, 30, 0, 4, 4, 1, 0, 17, 2, 80]), width=5, context=CONTEXT
    )
    return replace(
        untrained,
        weights=untrained.weights.holding(
            np.random.default_rng(0).normal(0, 0.5, len(untrained.weights.flat))
        ),
    )


def test_next_token_probabilities_sum_to_one(model):
    inputs = np.tile([3, 1, 4, 1, 5, 9], (12, 1))
    targets = np.tile(model.classes.entry_of[:, None], CONTEXT)
    probabilities = np.exp(
        model.log_probabilities(inputs, targets, np.ones_like(inputs, dtype=bool))
    )
    assert probabilities.sum(axis=0) == pytest.approx(np.ones(CONTEXT), 1e-5)


def test_attention_is_causal(model):
    inputs = np.array([[3, 1, 4, 1, 5, 9], [3, 1, 4, 2, 5, 9]])
    first, second = model.log_probabilities(
        inputs, np.zeros_like(inputs), np.ones_like(inputs, dtype=bool)
    )
    assert np.isclose(first, second).tolist() == [True] * 3 + [False] * 3


def reference_log_probability(model, prefix, target):
    """Compute the log probability of vocabulary entry ``target`` given ``prefix``, without batching or masking."""
    weights, classes = model.weights, model.classes
    embeddings = weights["embedding"][prefix]
    attention = np.exp(
        embeddings @ (embeddings[-1] @ weights["query"])
        + weights["recency"][: len(prefix)][::-1]
    )
    hidden = np.tanh(
        embeddings[-1] @ weights["own"]
        + attention / attention.sum() @ embeddings @ weights["attended"]
    )
    target_class = classes.class_of[target]
    class_scores = classes.class_frequency * np.exp(weights["to_class"] @ hidden)
    entry_scores = (
        classes.frequency
        * np.exp(weights["to_entry"] @ hidden)
        * (classes.class_of == target_class)
    )
    probability = (
        class_scores[target_class]
        / class_scores.sum()
        * entry_scores[target]
        / entry_scores.sum()
    )
    return math.log(probability) + classes.log_share[target]


@pytest.mark.parametrize("overlap", [0, 2])
def test_batched_scores_match_per_token_reference(model, overlap):
    inputs, targets = np.random.default_rng(2).integers(2, 10, (2, 150, CONTEXT))
    scores = model.log_probabilities(
        inputs, targets, np.tile(np.arange(CONTEXT) >= overlap, (150, 1))
    )
    for (window, pos), score in np.ndenumerate(scores):
        expected = (
            reference_log_probability(
                model, inputs[window, : pos + 1], targets[window, pos]
            )
            if pos >= overlap
            else 0
        )
        assert score == pytest.approx(expected, 1e-6)


def test_scores_are_finite_with_large_attention_logits(model):
    float32_model = replace(
        model, weights=model.weights.holding(model.weights.flat.astype(np.float32))
    )
    float32_model.weights["query"][:] *= 1e4
    inputs = np.random.default_rng(3).integers(0, 10, (7, CONTEXT))
    assert np.isfinite(
        float32_model.log_probabilities(
            inputs, inputs, np.ones_like(inputs, dtype=bool)
        )
    ).all()


@pytest.mark.parametrize("overlap", [0, 2])
def test_gradient_matches_finite_differences(model, overlap, monkeypatch):
    monkeypatch.setattr("debutcast.llm.attention.WINDOWS_AT_ONCE", 3)
    rng = np.random.default_rng(1)
    batch = (
        rng.integers(0, 10, (7, CONTEXT)),
        rng.integers(0, 10, (7, CONTEXT)),
        rng.random((7, CONTEXT)) < 0.8,
    )
    batch[2][:, :overlap] = False
    flat_weights = model.weights.flat
    gradient = model.weights.holding(np.zeros_like(model.weights.flat))
    base_log_likelihood = model.log_probabilities(*batch, gradient).sum()
    for i in range(len(flat_weights)):
        flat_weights[i] += 1e-6
        numerical_gradient = (
            (base_log_likelihood - model.log_probabilities(*batch).sum())
            / 1e-6
            / batch[2].sum()
        )
        flat_weights[i] -= 1e-6
        assert gradient.flat[i] == pytest.approx(numerical_gradient, abs=1e-5)


@pytest.mark.parametrize("overlap", [0, 2, 5])
def test_overlapping_windows_count_each_token_once(overlap):
    lengths = np.arange(1, 30)
    windows = Windows.over(lengths, CONTEXT, overlap)
    _, targets, loss_mask = windows.batch(
        np.arange(lengths.sum()), slice(None), CONTEXT
    )
    assert targets[loss_mask].tolist() == list(range(lengths.sum()))
    assert np.bincount(windows.row, loss_mask.sum(axis=1)).tolist() == lengths.tolist()


@pytest.mark.parametrize("common_words", [1 << 19, 20, 0])
def test_word_scores_match_reference(spark, common_words):
    rows = [
        *((seed, generate_text(seed, 30) + " " + "long" * 20) for seed in range(20)),
        (21, "NAÏVE İk"),
        *edge_case_rows(),
    ]
    train_counts = Counter(
        token
        for doc_id, text in rows
        if doc_id and doc_id % 3
        for token in [*split_into_words(text, lower=True), None]
    )
    expected = []
    for doc_id, text in rows:
        counts = [
            train_counts[token] for token in [*split_into_words(text, lower=True), None]
        ]
        score = sum(
            math.log10(
                (count + 0.5) / (train_counts.total() + 0.5 * (len(train_counts) + 1))
            )
            for count in counts
        )
        expected.append(
            (
                *nulls_last(doc_id),
                len(counts),
                np.count_nonzero(counts),
                train_counts.total(),
                score,
            )
        )
    actual = (
        word_scores(documents(spark, rows), col("doc_id") % 3 != 0, common_words)
        .drop("key")
        .collect()
    )
    assert np.array(
        sorted((*nulls_last(row[0]), *row[1:]) for row in actual)
    ) == pytest.approx(np.array(sorted(expected)), 1e-9)


def test_averaged_replicas_learn_pattern_that_requires_attention(
    spark, subwords, monkeypatch
):
    monkeypatch.setattr(language_model, "REPLICA_TOKENS", 1 << 14)
    rng = random.Random(0)
    animals = ["cat", "dog", "fish", "bird", "horse", "cow"]

    def make_text(repeat_animal):
        pairs = (
            (animal, animal if repeat_animal else rng.choice(animals))
            for animal in rng.choices(animals, k=40)
        )
        return " ".join(f"the {first} is a {second} ." for first, second in pairs)

    rows = [
        *((doc_id, make_text(True)) for doc_id in range(600)),
        (-1, make_text(True)),
        (-2, make_text(False)),
    ]
    scores_df = attention_scores(documents(spark, rows), col("doc_id") >= 0, subwords)
    held_out_scores = dict(
        scores_df.filter("key.id < 0").select("key.id", "score").collect()
    )
    assert held_out_scores[-1] > -1.5 * 40 * math.log10(6) and held_out_scores[
        -2
    ] < -2 * 40 * math.log10(6)


def test_returns_finite_score_for_every_edge_case_row(spark, subwords):
    rows = [
        (1, "Same  Words"),
        (2, "\nsame words "),
        (3, "\u00a0" * 1_200_000),
        *edge_case_rows(),
    ]
    scores = attention_scores(documents(spark, rows), col("doc_id") > 904, subwords)
    scores = scores.select("key.id", "n_subwords", "score").collect()
    by_id = {row[0]: row[1:] for row in scores}
    assert len(scores) == len(rows) and all(-math.inf < row.score < 0 for row in scores)
    assert (
        by_id[1] == pytest.approx(by_id[2])
        and by_id[900] == pytest.approx(by_id[902])
        and by_id[900][0] == 1
    )


def test_baseline_columns_match_word_scores(spark, subwords):
    docs_df = documents(spark, edge_case_rows())
    is_training = col("doc_id") > 905
    baseline_df = word_scores(docs_df, is_training)
    assert as_multiset(
        attention_scores(docs_df, is_training, subwords).select(baseline_df.columns)
    ) == as_multiset(baseline_df)


def test_token_distribution_is_uniform_without_training_rows(spark, subwords):
    docs_df = documents(spark, [(1, "a b")])
    assert attention_scores(
        docs_df, lit(False), subwords
    ).first().score == pytest.approx(-3 * math.log10(subwords.size + 1))
    assert word_scores(docs_df, lit(False)).first()[2:] == (3, 0, 0, 0.0)


def test_common_word_is_tokenized_once(spark, subwords, monkeypatch):
    encode_count = spark.sparkContext.accumulator(0)
    original_tokenizer = copy.copy(subwords)

    def make_counting_encoder(end_id):
        backend = original_tokenizer.encoder(end_id)._backend

        def encode(text):
            encode_count.add(text.count("zebra"))
            return backend.encode(text)

        return Encoder(backend._replace(encode=encode), end_id)

    monkeypatch.setattr(subwords, "encoder", make_counting_encoder)
    docs_df = documents(
        spark, [(doc_id, f"A zebra has {doc_id} stripes") for doc_id in range(12)]
    ).repartition(4)
    assert attention_scores(docs_df, col("doc_id") < 8, subwords).count() == 12
    assert encode_count.value == 1


@pytest.mark.parametrize("common_words", [1 << 19, 20, 0])
def test_common_and_rare_word_ids_match_full_text_encoding(
    spark, subwords, common_words
):
    texts = [
        generate_text(1, 40),
        None,
        generate_text(2, 40) + " " + "long" * 20,
        " \t",
        "NAÏVE\x0b\x1c \u00a0x  it's\r\n",
        "",
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    is_training = col("doc_id") > 0
    baseline = UnigramModel(
        docs_df.filter(is_training), common_words, [language_model._word_ids(subwords)]
    )
    actual = (
        language_model._encoded(docs_df, is_training, subwords, baseline)
        .select("doc_id", "ids")
        .collect()
    )
    normalized_texts = pa.array(
        [
            "".join(f" {word}" for word in split_into_words(text, lower=True))
            for text in texts
        ]
    )
    expected = subwords.encoder(subwords.size)(normalized_texts).to_pylist()
    assert [
        np.frombuffer(token_ids, np.uint16).tolist() for _, token_ids in sorted(actual)
    ] == expected


def test_words_are_split_only_on_ascii_whitespace(spark):
    text = "x".join(map(chr, range(256)))
    counts = count_words(documents(spark, [(1, text), (2, None), (3, "  ")])).collect()
    assert dict(counts) == {**Counter(split_into_words(text, lower=True)), "": 3}


@pytest.mark.parametrize("target", ["baseline(SSE SSE2)", "AVX512_SKX"])
def test_scores_and_gradients_are_independent_of_cpu_target_and_block_size(
    target, monkeypatch
):
    monkeypatch.setattr(
        "debutcast.llm.attention.opt_func_info",
        lambda _: {"exp2": {"ff": {"current": target}}},
    )
    monkeypatch.setattr("debutcast.llm.attention.LOGITS_PER_PRODUCT", 20)
    rng = np.random.default_rng(4)
    untrained = AttentionModel.untrained(np.arange(1, 11), width=4, context=CONTEXT)
    model = replace(
        untrained,
        weights=untrained.weights.holding(
            rng.normal(0, 0.5, len(untrained.weights.flat))
        ),
    )
    (inputs, targets), loss_mask = rng.integers(0, 10, (2, 7, CONTEXT)), np.ones(
        (7, CONTEXT), dtype=bool
    )
    flat_weights = model.weights.flat
    gradient = model.weights.holding(np.zeros_like(model.weights.flat))
    scores = model.log_probabilities(inputs, targets, loss_mask, gradient)
    for (window, pos), score in np.ndenumerate(scores):
        assert score == pytest.approx(
            reference_log_probability(
                model, inputs[window, : pos + 1], targets[window, pos]
            ),
            1e-6,
        )
    flat_weights += (perturbation := rng.normal(0, 1e-7, len(flat_weights)))
    loss_delta = (scores - model.log_probabilities(inputs, targets, loss_mask)).mean()
    assert loss_delta == pytest.approx(gradient.flat @ perturbation, 1e-4)
