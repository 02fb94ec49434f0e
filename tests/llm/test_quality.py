from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, array_contains, col

from debutcast.llm.quality import (
    BAD,
    RULES,
    LabelModel,
    QualityRule,
    filter_by_quality,
    score_quality,
    vote,
)
from tests.llm.corpus import (
    as_multiset,
    documents,
    edge_case_rows,
    generate_text,
    split_into_words,
)

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_quality_metrics(text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


@pytest.fixture(scope="module")
def labelled(spark, large_dir):
    return spark.read.parquet(f"{large_dir}/documents.parquet").join(
        spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id"
    )


def test_quality_metrics_match_reference(spark):
    rows = [
        (1, "a a a a"),
        (2, "a b c"),
        (3, "a b c x a b\nc A b c"),
        (4, "l\nl\nl\r\n \n \nl"),
        (5, "#1 <é>|$"),
        *edge_case_rows(),
    ]
    scores_df = score_quality(documents(spark, rows))
    assert as_multiset(
        scores_df.select("doc_id", *BASE_METRICS, "base_failed")
    ) == as_multiset((row[0], *reference_quality_metrics(row[1])) for row in rows)
    assert scores_df.filter(
        "kept AND base_failed OR quality NOT BETWEEN 0 AND 1"
    ).isEmpty()


def test_label_model_recovers_rule_accuracies_from_votes(spark):
    rng = np.random.default_rng(0)
    true_accuracies = {"a": 0.97, "b": 0.9, "c": 0.85, "d": 0.75, "e": 0.55}
    true_labels = np.where(rng.random(20_000) < 0.7, 1, -1)
    votes = {
        name: true_labels
        * np.where(rng.random(20_000) < accuracy, 1, -1)
        * (rng.random(20_000) < 0.8)
        for name, accuracy in true_accuracies.items()
    }
    model = LabelModel.fit(
        spark.createDataFrame(pa.table(votes)),
        [QualityRule(name, f"{name} < 0", f"{name} > 0") for name in true_accuracies],
    )
    assert model.accuracies() == pytest.approx(true_accuracies, abs=0.07)
    assert sorted(true_accuracies, key=model.accuracies().get, reverse=True) == list(
        true_accuracies
    )


def test_predictions_agree_with_held_out_labels(labelled):
    scores_df = (
        score_quality(labelled)
        .filter("NOT base_failed")
        .join(labelled.selectExpr("doc_id", "quality = 1 AS good"), "doc_id")
    )
    confusion_matrix = as_multiset(scores_df.select("good", "kept"))
    assert confusion_matrix[True, False] <= 0.002 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.02 * confusion_matrix[False, False]
    assert not scores_df.filter(
        col("kept") & array_contains(array(*map(vote, RULES)), BAD)
    ).isEmpty()


def test_label_model_rejects_nothing_in_clean_corpus(labelled):
    assert (
        score_quality(labelled.filter("quality = 1"))
        .filter("NOT base_failed AND NOT kept")
        .isEmpty()
    )


def test_filter_keeps_good_documents_and_preserves_columns(spark):
    # The first text is deliberately corrupted for the test.
    docs_df = documents(
        spark, [(1, generate_text(1, 200).replace(" ", "### ")), *edge_case_rows()]
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert as_multiset(filtered_df.select("doc_id")) == as_multiset(
        zip([905, 906, 906, 907, 907, None, None, -5])
    )


def test_empty_input_returns_no_rows(spark):
    assert score_quality(documents(spark, [])).isEmpty()
