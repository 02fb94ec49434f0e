"""Helpers for building small synthetic test corpora, including edge-case rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tus",
    "pa",
    "dor",
    "vel",
    "shi",
    "no",
    "qué",
    "ün",
)

# Names that collide with the operators' internal columns.
CLASHING_NAMES = (
    "key",
    "Cut",
    "kept",
    "row",
    "place",
    "fingerprint",
    "length",
    "bytes",
    "measures",
    "n_words",
    "a.b",
)

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_text(
    seed: int, num_words: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    """Generate deterministic sentences and paragraphs of synthetic words."""
    rng, parts = random.Random(seed), []
    while num_words > 0:
        sentence = [
            "".join(rng.choices(syllables, k=rng.randint(1, 3)))
            for _ in range(min(num_words, rng.randint(4, 14)))
        ]
        parts.append(" ".join(sentence).capitalize() + "." + rng.choice("   \n"))
        num_words -= len(sentence)
    return "".join(parts).rstrip()


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, null and duplicate IDs, and duplicate rows."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        (903, "x"),
        (904, "naïve 東京 \U0001f600 a\u00a0b \u2003c \x00 İK"),
        (905, generate_text(905, 30_000)),
        (906, generate_text(906, 80)),
        (906, generate_text(906, 80)),
        (907, generate_text(907, 70)),
        (907, generate_text(908, 70)),
        (None, generate_text(909, 70)),
        (None, generate_text(907, 70)),
        (None, None),
        (-5, generate_text(910, 60)),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``, with extra columns to expose name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def split_into_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER) if lower else text or ""
    )


def as_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def nulls_last(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0
