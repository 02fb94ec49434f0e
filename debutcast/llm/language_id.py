"""Language identification by lowest cross-entropy under per-language character n-gram models.

Every fifth labelled document is held out for calibration. The held-out set determines how a
cross-entropy margin maps to confidence, and the maximum cross-entropy expected of a text that
really is in the language. Texts above that threshold are rejected as matching no known language.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    length,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    row_number,
    substring,
    xxhash64,
)

from debutcast.functions.vectors import to_list_array
from debutcast.llm.batches import (
    BATCH_BYTES,
    binary_array,
    code_points,
    flat_bytes,
    dictionary_encode,
    sizes_to_offsets,
    apply_kernel,
    concat_ranges,
    slice_by_size,
    value_sizes,
    struct_array,
)
from debutcast.llm.documents import text_or_empty
from debutcast.llm.kneser_ney import KneserNey, hash_ngrams
from debutcast.llm.shared_model import BroadcastModel
from debutcast.session import materialize, scratch_scope

UNDETERMINED = "und"

# Sanity limit: a column with more distinct labels than this cannot be a language column.
MAX_LANGUAGES = 1024

# Every Nth labelled document is held out for calibration.
CALIBRATION_PERIOD = 5

# Cross-entropy variance falls with text length up to about this length, where topic outweighs sampling noise.
ENTROPY_SATURATION_CHARS = 500

# Short texts are the most ambiguous, so confidence is also calibrated on prefixes of these lengths.
SNIPPET_CHARS = (4, 12, 40)

_SPACE, _BEFORE_TEXT = ord(" "), 0


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings: the character n-gram ``order`` and the target ``rejection_rate`` for known-language texts.

    Models train on a sample of whole documents, with the ``training_chars`` budget split equally across languages.
    Each language exceeds its quota by at most one document, which bounds the data collected and broadcast.
    """

    order: int = 4
    training_chars: int = 8_000_000
    rejection_rate: float = 0.01


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one model per language, plus calibration parameters.

    Log likelihoods are scaled by ``sharpness`` (an inverse temperature). A text is rejected if its cross-entropy
    exceeds its closest language's median (``usual``) by more than ``tolerance``, after length normalization.
    """

    order: int
    languages: list[str]
    models: list[KneserNey]
    usual: np.ndarray
    tolerance: float = math.inf
    sharpness: float = 1.0

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, settings: LanguageSettings = LanguageSettings()
    ) -> LanguageIdentifier:
        """Train on the ``text`` and ``lang`` columns, dropping duplicates and rows with no label or no letters."""
        with scratch_scope(labelled_df.sparkSession):
            sample_df = materialize(
                _sample_per_language(labelled_df, settings.training_chars)
            )
            is_held_out = col("place") % CALIBRATION_PERIOD == 0
            counts = _count_ngrams(
                sample_df.filter(~is_held_out), settings.order
            ).toArrow()
            languages = sorted(pc.unique(counts["lang"]).to_pylist())
            models = []
            for language in languages:
                lang_counts = counts.filter(pc.field("lang") == language)
                ngrams = (
                    flat_bytes(lang_counts["gram"].combine_chunks())[0]
                    .view(np.uint32)
                    .reshape(-1, settings.order)
                )
                models.append(
                    KneserNey.from_counts(ngrams, lang_counts["count"].to_numpy())
                )
            identifier = cls(
                settings.order, languages, models, np.zeros(len(languages))
            )
            return identifier._calibrated(
                sample_df.filter(is_held_out), settings.rejection_rate
            )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``closest`` language, its ``bits_per_char``, ``score`` and ``language``.

        The score is the probability that the closest language is correct. Rejected texts get score 0
        and language ``UNDETERMINED``. The same applies to null texts, texts without letters, and all
        texts if no models were trained; in those cases ``closest`` is also ``UNDETERMINED``. Ties go
        to the language that sorts first.
        """
        broadcast_model = BroadcastModel(docs.sparkSession, self)
        schema = "closest string, bits_per_char double, score double, language string"
        prediction = apply_kernel(
            lambda: broadcast_model.load()._verdicts, schema, text_or_empty()
        )
        return docs.select("doc_id", prediction.alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's bits per character under each model, and each text's character count."""
        ngrams, indices, lengths = _extract_distinct_ngrams(texts, self.order)
        starts = sizes_to_offsets(lengths)[:-1]
        bits = [
            np.add.reduceat(-np.log2(model.probabilities(ngrams))[indices], starts)
            for model in self.models
        ]
        return np.stack(bits, axis=1) / lengths[:, None], lengths

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        is_scorable = np.asarray(pc.match_substring_regex(texts, r"\pL")) & bool(
            self.models
        )
        entropies = np.zeros((len(texts), 1))
        lengths = np.ones(len(texts))
        if self.models:
            entropies, lengths = self.cross_entropies(texts)
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        is_accepted = is_scorable & (
            _normalized_excess_entropy(
                min_entropy, np.append(self.usual, 0)[best_idx], lengths
            )
            <= self.tolerance
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return struct_array(
            closest=labels.take(np.where(is_scorable, best_idx, len(self.languages))),
            bits_per_char=pa.array(min_entropy, mask=~is_scorable),
            score=np.exp(_log_posterior(entropies, lengths, self.sharpness).max(axis=1))
            * is_accepted,
            language=labels.take(np.where(is_accepted, best_idx, len(self.languages))),
        )

    def _calibrated(
        self, held_out_df: DataFrame, rejection_rate: float
    ) -> LanguageIdentifier:
        broadcast_model = BroadcastModel(held_out_df.sparkSession, self)

        def compute_entropies(texts: pa.Array) -> pa.Array:
            entropies, lengths = broadcast_model.load().cross_entropies(texts)
            return struct_array(entropies=to_list_array(entropies), chars=lengths)

        text_variants = array(
            "text", *(substring("text", 1, size) for size in SNIPPET_CHARS)
        )
        samples = held_out_df.select(
            "lang", posexplode(text_variants).alias("piece", "text")
        )
        stats = apply_kernel(
            lambda: compute_entropies,
            "entropies array<double>, chars bigint",
            col("text"),
        )
        samples = (
            samples.select("lang", "piece", stats.alias("found"))
            .select("lang", "piece", "found.*")
            .toArrow()
        )
        if not samples.num_rows:
            return self
        entropies = (
            pc.list_flatten(samples["entropies"])
            .to_numpy()
            .reshape(samples.num_rows, -1)
        )
        lengths, label_ids = (
            samples["chars"].to_numpy(),
            pc.index_in(samples["lang"], pa.array(self.languages)).to_numpy(),
        )
        true_label_idx = np.arange(len(label_ids)), label_ids
        sharpness = max(
            np.geomspace(0.01, 1, 25),
            key=lambda scale: _log_posterior(entropies, lengths, scale)[
                true_label_idx
            ].sum(),
        )

        is_full_text = samples["piece"].to_numpy() == 0
        label_entropies, label_ids, lengths = (
            entropies[true_label_idx][is_full_text],
            label_ids[is_full_text],
            lengths[is_full_text],
        )
        # A language with no calibration documents never rejects a text.
        medians = np.array(
            [
                np.median(label_entropies[label_ids == i]) if i in label_ids else np.inf
                for i in range(len(self.languages))
            ]
        )
        # Use the conformal quantile, which is infinite if there are too few documents to guarantee the rate.
        sorted_excess = np.append(
            np.sort(
                _normalized_excess_entropy(label_entropies, medians[label_ids], lengths)
            ),
            np.inf,
        )
        tolerance = sorted_excess[
            math.ceil(len(sorted_excess) * (1 - rejection_rate)) - 1
        ]
        return replace(
            self, usual=medians, tolerance=float(tolerance), sharpness=float(sharpness)
        )


def _normalized_excess_entropy(
    entropy: np.ndarray, median_entropy: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return (entropy - median_entropy) / np.sqrt(
        1 / lengths + 1 / ENTROPY_SATURATION_CHARS
    )


def _log_posterior(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    logits = (
        (entropies.min(axis=1, keepdims=True) - entropies)
        * lengths[:, None]
        * sharpness
        * math.log(2)
    )
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _sample_per_language(labelled_df: DataFrame, training_chars: int) -> DataFrame:
    """Sample distinct texts per language, returning ``lang``, ``text`` and a pseudo-random rank in ``place``."""
    texts_df = labelled_df.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    )
    texts_df = texts_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    sample_key = pmod(xxhash64("text"), lit(2**52)) / 2**52
    lang_stats = (
        texts_df.groupBy("lang")
        .agg(F.sum(length("text")), F.min(sample_key))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    char_quota = training_chars / max(len(lang_stats), 1)

    # Pre-sample about twice each language's quota to keep window partitions small. Its first text is always included.
    thresholds = {
        language: max(2 * char_quota / total_chars, min_key)
        for language, total_chars, min_key in lang_stats
    }
    threshold_map = map_from_arrays(
        lit(list(thresholds)).cast("array<string>"),
        lit([*thresholds.values()]).cast("array<double>"),
    )
    lang_window = Window.partitionBy("lang").orderBy(sample_key, "text")
    sample_df = texts_df.filter(sample_key <= threshold_map[col("lang")]).distinct()
    preceding_chars = F.sum(length("text")).over(lang_window) - length("text")
    ranked_df = sample_df.select(
        "*",
        row_number().over(lang_window).alias("place"),
        preceding_chars.alias("before"),
    )
    return ranked_df.filter(col("before") < char_quota).drop("before")


def _count_ngrams(labelled_df: DataFrame, order: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[span]
            for batch in batches
            for span in slice_by_size(value_sizes(batch["text"]), BATCH_BYTES)
        ):
            for language in pc.unique(chunk["lang"]):
                ngrams, indices, _ = _extract_distinct_ngrams(
                    chunk["text"].filter(pc.equal(chunk["lang"], language)), order
                )
                packed = binary_array(
                    ngrams.ravel(), np.arange(len(ngrams) + 1) * order
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": packed,
                        "count": np.bincount(indices),
                    }
                )

    partial_counts_df = labelled_df.select("lang", "text").mapInArrow(
        count_partition, "lang string, gram binary, count bigint"
    )
    return partial_counts_df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _extract_distinct_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, the index of the n-gram ending at each character, and each text's character count.

    Texts are first normalized to lowercase runs of letters, each followed by a space.
    """
    codes, offsets = code_points(pc.utf8_lower(texts))
    distinct_codes = np.flatnonzero(np.bincount(codes))
    char_map = np.full(codes.max(initial=0) + 1, _SPACE, np.uint32)
    letters = [
        code
        for code in distinct_codes.tolist()
        if unicodedata.category(chr(code))[0] in "LM"
    ]
    char_map[letters] = letters
    codes = np.insert(char_map[codes], offsets[1:], _SPACE)
    offsets = offsets + np.arange(len(offsets))

    is_letter = codes != _SPACE
    keep_mask = is_letter | np.append(False, is_letter[:-1])
    # Keep one space for texts without letters, so that no text is empty.
    keep_mask[offsets[1:] - 1] |= ~np.logical_or.reduceat(is_letter, offsets[:-1])
    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    starts = sizes_to_offsets(lengths)[:-1]
    windows = sliding_window_view(
        np.insert(codes[keep_mask], np.repeat(starts, order - 1), _BEFORE_TEXT), order
    )
    positions = concat_ranges(starts + np.arange(len(texts)) * (order - 1), lengths)

    distinct_hashes, indices = dictionary_encode(hash_ngrams(windows)[positions])
    representative_positions = np.empty(len(distinct_hashes), np.int64)
    representative_positions[indices] = positions
    return windows[representative_positions], indices, lengths
