"""Tokenization and Jaccard similarity for product descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    rlike,
    size,
)


def tokens(text: Column | str) -> Column:
    """Lowercase the text and extract its ``[a-z0-9]+`` tokens in order. Null text yields an empty array."""
    return regexp_extract_all(coalesce(lower(text), lit("")), lit("[a-z0-9]+"), 0)


def has_tokens(text: Column | str) -> Column:
    """Return whether the text contains any token, or null for null text."""
    # The dotted capital I and the kelvin sign are the only non-ASCII characters that lowercase into a-z.
    return rlike(text, lit("[a-zA-Z0-9\u0130\u212a]"))


def token_set(text: Column | str) -> Column:
    """Return the distinct tokens in the text."""
    return array_distinct(tokens(text))


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two arrays of distinct tokens, or 0 if either is empty."""
    intersection_size = size(array_intersect(left, right))
    return intersection_size / greatest(
        size(left) + size(right) - intersection_size, lit(1)
    )
