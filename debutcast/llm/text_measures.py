"""Text quality metrics for any language with whitespace-separated words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from debutcast.llm.batches import (
    Words,
    flat_bytes,
    dictionary_encode,
    sizes_to_offsets,
    segment_ids,
    apply_kernel,
    value_sizes,
    split_words,
    struct_array,
)

SYMBOLS = b"#*$%&|<>"

# Letters, optionally joined by hyphens or apostrophes, with optional leading and trailing prose punctuation.
PLAIN_WORD_PATTERN = (
    r"""^[("'“‘«¿¡]?[\pL\pM]+([-'’][\pL\pM]+)*[)"'”’»]?[.,;:!?]?[)"'”’»]?$"""
)
SENTENCE_END_PATTERN = r"""[\pL\pM\pN)"'”’»][.!?][)"'”’»]?$"""

# In most languages, function words are no longer than this.
SHORT_WORD_CHARS = 3

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_plain_words",
    "n_short_words",
    "n_capital_words",
    "n_sentences",
)


def measures(text: Column) -> Column:
    """Compute the ``MEASURES`` of each text as a struct.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts those in ``SYMBOLS``. Blank
    lines are ignored, and ``n_dup_lines`` counts lines that duplicate an earlier one. ``n_repeat_words``
    counts words covered by a word trigram that occurs more than once in the text.
    """
    return apply_kernel(
        lambda: _compute_measures,
        ", ".join(f"{name} bigint" for name in MEASURES),
        text,
    )


def _compute_measures(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    vocab, word_ids = dictionary_encode(words.values)
    row_word_keys, row_word_ids = dictionary_encode(words.row * len(vocab) + word_ids)

    def sum_per_text(word_weights: pa.Array | np.ndarray) -> np.ndarray:
        return np.bincount(
            words.row, np.asarray(word_weights, np.float64)[word_ids], len(texts)
        )

    data, offsets = flat_bytes(vocab)
    lengths = np.asarray(pc.utf8_length(vocab))
    is_plain = np.asarray(pc.match_substring_regex(vocab, PLAIN_WORD_PATTERN))
    line_counts, distinct_line_counts = _count_lines(texts)
    counts = {
        "n_words": words.per_text,
        "word_chars": sum_per_text(lengths),
        "n_symbols": sum_per_text(
            np.diff(sizes_to_offsets(np.isin(data, list(SYMBOLS)))[offsets])
        ),
        "n_dup_lines": line_counts - distinct_line_counts,
        "n_repeat_words": _repeated_words(words, word_ids, row_word_ids),
        "n_lines": line_counts,
        "n_distinct_words": np.bincount(
            row_word_keys.to_numpy() // max(len(vocab), 1), minlength=len(texts)
        ),
        "n_plain_words": sum_per_text(is_plain),
        "n_short_words": sum_per_text(is_plain & (lengths <= SHORT_WORD_CHARS)),
        "n_capital_words": sum_per_text(
            np.asarray(pc.utf8_is_upper(vocab)) & (lengths > 1)
        ),
        "n_sentences": sum_per_text(
            pc.match_substring_regex(vocab, SENTENCE_END_PATTERN)
        ),
    }
    return struct_array(**{name: counts[name].astype(np.int64) for name in MEASURES})


def _repeated_words(
    words: Words, word_ids: np.ndarray, row_word_ids: np.ndarray
) -> np.ndarray:
    """Count the words in each text that are covered by a repeated trigram.

    Trigram ids are collision-free: each combines a (row, word) id with the id of the following bigram.
    """
    _, bigram_ids = dictionary_encode(word_ids[:-1] * len(word_ids) + word_ids[1:])
    starts = np.flatnonzero(words.row[:-2] == words.row[2:])
    _, trigram_ids = dictionary_encode(
        row_word_ids[starts] * len(word_ids) + bigram_ids[starts + 1]
    )
    is_covered = np.zeros(len(word_ids), dtype=bool)
    is_covered[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return np.bincount(words.row[is_covered], minlength=len(words.per_text))


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = np.asarray(
        pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    )
    row_ids = segment_ids(value_sizes(lines))[has_word]
    _, line_ids = dictionary_encode(lines.flatten().filter(has_word))
    distinct_line_rows = np.unique(line_ids * len(texts) + row_ids) % len(texts)
    return np.bincount(row_ids, minlength=len(texts)), np.bincount(
        distinct_line_rows, minlength=len(texts)
    )
