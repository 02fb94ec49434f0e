"""Aggregate and ratio helpers shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def total(value: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null values, or 0 if there are none."""
    return or_zero(F.sum(value))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate function: return the weighted mean of the non-null values, or null if there are none."""
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def safe_divide(value: Column, divisor: Column) -> Column:
    """Return ``value / divisor`` if the divisor is positive, otherwise null."""
    return value / when(divisor > 0, divisor)
