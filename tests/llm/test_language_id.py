from __future__ import annotations

import sys
from collections import Counter

import numpy as np
import pytest

from debutcast.llm.kneser_ney import UNIFORM_PROBABILITY, KneserNey
from debutcast.llm.language_id import LanguageIdentifier, LanguageSettings
from tests.llm.corpus import (
    SYLLABLES,
    as_multiset,
    documents,
    edge_case_rows,
    generate_text,
)

SCHEMA = "doc_id bigint, text string, lang string"

# Synthetic test languages, each defined by its syllables.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": ("ka", "lu", "mir", "en", "tos", "pe", "dar", "vil"),
    "cc": ("да", "ко", "ми", "рус", "ть"),
}


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (seed, generate_text(seed, 20 + seed % 90, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for seed in range(400)
    ]
    return LanguageIdentifier.fit(
        documents(
            spark,
            [*rows, (None, None, "dd"), (1, "123", "ee"), (2, "words", None)],
            SCHEMA,
        )
    )


def reference_kneser_ney_probability(counts, ngram):
    """Compute the interpolated Kneser-Ney probability from its recursive definition."""
    if not ngram:
        return UNIFORM_PROBABILITY
    lower_order_prob = reference_kneser_ney_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    successor_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    smoothed_count = (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    )
    return (
        smoothed_count / sum(successor_counts) if successor_counts else lower_order_prob
    )


def test_kneser_ney_probabilities_match_reference_and_sum_to_one():
    def to_code_points(ngrams):
        return np.array([[ord(char) for char in ngram] for ngram in ngrams], np.uint32)

    text = generate_text(0, 300)
    counts = Counter(text[i : i + 3] for i in range(len(text) - 2))
    model = KneserNey.from_counts(to_code_points(counts), np.array([*counts.values()]))
    ngrams = [*list(counts)[:50], "kaz", "zka", "zzk", "東京都"]
    assert model.probabilities(to_code_points(ngrams)) == pytest.approx(
        [reference_kneser_ney_probability(counts, ngram) for ngram in ngrams], 1e-5
    )

    all_continuations = np.tile(to_code_points(["ka_"]), (sys.maxunicode + 1, 1))
    all_continuations[:, -1] = np.arange(sys.maxunicode + 1)
    assert model.probabilities(all_continuations).sum() == pytest.approx(1, 1e-5)


def test_identifies_unseen_texts_with_low_rejection_rate(spark, identifier):
    languages = list(LANGUAGES)
    rows = [
        (seed, generate_text(seed, 10 + seed % 90, LANGUAGES[languages[seed % 3]]))
        for seed in range(1000, 1600)
    ]
    predictions = identifier.identify(documents(spark, rows)).collect()
    assert identifier.languages == languages
    assert all(row.closest == languages[row.doc_id % 3] for row in predictions)
    assert sum(row.language == "und" for row in predictions) <= 0.03 * len(rows)


def test_unknown_language_is_rejected_and_ambiguous_word_has_low_confidence(
    spark, identifier
):
    rows = [
        (1, "This sentence is written in none of the languages that were learned."),
        (2, "ka"),
    ]
    unknown, ambiguous = sorted(identifier.identify(documents(spark, rows)).collect())
    assert unknown.closest in LANGUAGES and (unknown.language, unknown.score) == (
        "und",
        0,
    )
    assert 0.4 < ambiguous.score < 0.9


def test_returns_prediction_for_every_edge_case_row(spark, identifier):
    rows = [(1, "12 + 3 = 15 \U0001f600"), *edge_case_rows()]
    predictions_df = identifier.identify(documents(spark, rows))
    expected = (
        (doc_id, not any(map(str.isalpha, text or "")), True) for doc_id, text in rows
    )
    assert as_multiset(
        predictions_df.selectExpr("doc_id", "closest = 'und'", "score BETWEEN 0 AND 1")
    ) == as_multiset(expected)


def test_small_sample_covers_all_languages_and_ties_resolve_to_first(spark):
    docs_df = documents(
        spark,
        [
            (1, generate_text(1, 5000), "bb"),
            (2, generate_text(1, 5000), "aa"),
            (3, "да", "cc"),
        ],
        SCHEMA,
    )
    identifier = LanguageIdentifier.fit(docs_df, LanguageSettings(training_chars=10))
    assert as_multiset(
        identifier.identify(docs_df).select("doc_id", "language")
    ) == as_multiset([(1, "aa"), (2, "aa"), (3, "cc")])


def test_language_is_undetermined_without_training_labels(spark):
    identifier = LanguageIdentifier.fit(documents(spark, [], SCHEMA))
    assert as_multiset(
        identifier.identify(documents(spark, [(1, "text")]))
    ) == as_multiset([(1, "und", None, 0.0, "und")])
    assert identifier.identify(documents(spark, [])).isEmpty()
