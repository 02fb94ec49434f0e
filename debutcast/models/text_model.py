"""A latent semantic model of product descriptions.

Each term gets a dense vector from the leading directions of the catalog's term matrix, so
terms that occur in the same kinds of description point the same way. A text's vector is the
weighted sum of its terms' vectors. The directions come from randomised subspace iteration
(Halko, Martinsson and Tropp, 2011): each pass reads the catalog once and shuffles only one
partial sum per term and batch. The model is a table with a row for every term, however rare.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, when

from debutcast.functions.term_counts import TermCounts
from debutcast.functions.text import has_tokens
from debutcast.functions.vectors import (
    to_list_array,
    to_matrix,
    normalize_rows,
    vector_sum,
)
from debutcast.operators.term_vectors import Vocabulary, known_terms, term_statistics
from debutcast.session import materialize

DIMENSIONS = 64

# A term's vector takes more room than its statistics, so only this share as many are broadcast: 34 MB at 64 dimensions.
BROADCAST_FRACTION = 1 / 4


@dataclass(frozen=True)
class TextModel:
    """A vocabulary that has each term's ``idf`` and ``vector``."""

    vocabulary: Vocabulary
    dimensions: int

    @classmethod
    def fit(
        cls, products: DataFrame, dimensions: int = DIMENSIONS, passes: int = 1
    ) -> TextModel:
        """Learn from the products' ``description``, for this application only."""
        return cls.from_rows(
            materialize(fit_term_vectors(products, dimensions, passes)), dimensions
        )

    @classmethod
    def from_rows(cls, terms: DataFrame, dimensions: int = DIMENSIONS) -> TextModel:
        """The model of a stored table from ``learn_terms``."""
        return cls(
            Vocabulary.of(
                terms, ("document_frequency", "idf", "vector"), BROADCAST_FRACTION
            ),
            dimensions,
        )

    def embed(self, products: DataFrame) -> DataFrame:
        """Replace ``description`` with ``embedding``.

        It has length 1, is all zeros if no term is known, and is null without terms.
        """
        common = self.vocabulary.common
        dimensions = self.dimensions

        def embedded(batch: pa.RecordBatch, rare: pa.Table) -> pa.Table:
            found, row, term, weight = _weighted_entries(
                *known_terms(batch["description"], rare, common.value)
            )
            axes = to_matrix(found["vector"], dimensions).T
            sums = [
                np.bincount(row, weight * axis[term], batch.num_rows) for axis in axes
            ]
            return pa.table(batch).append_column(
                "embedding", to_list_array(normalize_rows(np.stack(sums, axis=1)))
            )

        texts = products.drop("embedding")
        schema = texts.withColumn("embedding", lit(None).cast("array<double>")).schema
        vector = when(has_tokens("description"), col("embedding"))
        return (
            self.vocabulary.map_texts(texts, embedded, schema)
            .withColumn("embedding", vector)
            .drop("description")
        )


def fit_term_vectors(
    products: DataFrame, dimensions: int = DIMENSIONS, passes: int = 1
) -> DataFrame:
    """Per term of the products' descriptions: its ``document_frequency``, ``idf`` and ``vector``.

    One pass keeps most of what tells single products apart. More passes blur that in
    favour of the broad themes that let different wordings meet.
    """
    if passes > 1:
        vocabulary = TextModel.fit(products, dimensions, passes - 1).vocabulary
    else:
        vocabulary = Vocabulary.of(
            materialize(term_statistics(products)), ("document_frequency", "idf")
        )
    return _orthonormalize(
        materialize(_multiply_by_cooccurrence(vocabulary, products, dimensions)),
        dimensions,
    )


def _multiply_by_cooccurrence(
    vocabulary: Vocabulary, products: DataFrame, dimensions: int
) -> DataFrame:
    """Multiply the terms' vectors, pseudo-random ones if they have none yet, by their co-occurrence matrix."""
    common = vocabulary.common

    def partial_sums(batch: pa.RecordBatch, rare: pa.Table) -> pa.Table:
        found, row, term, weight = _weighted_entries(
            *known_terms(batch["description"], rare, common.value)
        )
        vectors = _get_or_init_vectors(found, dimensions)
        sums = [
            np.bincount(term, weight * np.bincount(row, weight * axis[term])[row])
            for axis in vectors.T
        ]
        summed = to_list_array(np.stack(sums, axis=1, dtype=np.float64))
        return found.select(["term", "document_frequency", "idf"]).append_column(
            "vector", summed
        )

    schema = "term string, document_frequency bigint, idf double, vector array<double>"
    return (
        vocabulary.map_texts(products.select("description"), partial_sums, schema)
        .groupBy("term", "document_frequency", "idf")
        .agg(vector_sum("vector", dimensions).alias("vector"))
    )


def _get_or_init_vectors(terms: pa.Table, dimensions: int) -> np.ndarray:
    if "vector" in terms.column_names:
        return to_matrix(terms["vector"], dimensions)
    seeds = hash_array(terms["term"].to_numpy(), categorize=False)[:, None] + np.arange(
        dimensions, dtype=np.uint64
    )
    return hash_array(seeds.ravel()).view(np.int64).reshape(seeds.shape) / 2**63


def _orthonormalize(terms: DataFrame, dimensions: int) -> DataFrame:
    """Mix the dimensions of stored vectors so that they are orthonormal over all terms."""

    def partial_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (to_matrix(batch["vector"], dimensions) for batch in batches)
        product = sum(
            (matrix.T @ matrix for matrix in matrices),
            np.zeros((dimensions, dimensions)),
        )
        yield pa.record_batch(
            {"cell": np.arange(product.size), "product": product.ravel()}
        )

    cells = terms.select("vector").mapInArrow(
        partial_products, "cell bigint, product double"
    )
    cell, product = (
        column.to_numpy()
        for column in cells.groupBy("cell").sum("product").toArrow().columns
    )
    strengths, mixes = np.linalg.eigh(
        np.bincount(cell, product, dimensions**2).reshape(dimensions, dimensions)
    )
    # A tiny catalog spans fewer directions than the model has; the others stay zero.
    mixes /= np.sqrt(np.where(strengths > 1e-12 * strengths[-1], strengths, np.inf))

    @arrow_udf("array<double>")
    def mixed(vectors: pa.Array) -> pa.Array:
        return to_list_array(to_matrix(vectors, dimensions) @ mixes)

    return terms.withColumn("vector", mixed("vector"))


def _weighted_entries(
    counted: TermCounts, found: pa.Table
) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """The known terms, and the row, term number and weight of each of their entries; a row's weights have length 1."""
    is_known = pc.is_valid(found["term"]).to_numpy()
    found = found.filter(is_known)
    kept = is_known[counted.term]
    row = counted.row[kept]
    term = np.cumsum(is_known)[counted.term[kept]] - 1
    # One over the root of its frequency gives every term the same pull on the directions.
    # Under plain idf, the boilerplate words of a large catalog would take them all.
    weight = (1 + np.log(counted.count[kept])) * np.exp(found["idf"].to_numpy() / 2)[
        term
    ]
    return found, row, term, weight / np.sqrt(np.bincount(row, weight * weight))[row]
