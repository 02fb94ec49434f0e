"""A persistent vector index of catalog descriptions, updated incrementally from edits and queried with raw text."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from debutcast.functions.key_filter import bloom_semi_join
from debutcast.functions.text import has_tokens
from debutcast.models.text_model import TextModel, fit_term_vectors
from debutcast.operators.analog_search import COSINE_DECIMALS, to_match_schema
from debutcast.operators.changes import merge_edits
from debutcast.operators.joins import lookup
from debutcast.operators.matches import MATCH_ID_COL, QUERY_ID_COL
from debutcast.operators.vector_index import (
    VectorIndex,
    load_centroids,
    nearest,
    placed,
    save_centroids,
)
from debutcast.session import materialize
from debutcast.sources.warehouse import Warehouse


class DescriptionIndex:
    """Vector index stored in the tables ``NAME_model``, ``NAME_cells``, ``NAME_entries`` and ``NAME_applied_edits``.

    The model and cell centroids are fixed when the index is created. Each entry therefore depends only
    on its own description, and an incremental sync equals a full rebuild with the same model.
    """

    def __init__(self, warehouse: Warehouse, name: str = "description_index"):
        self._terms = warehouse.table(f"{name}_model")
        self._cells = warehouse.table(f"{name}_cells")
        self._entries = warehouse.table(f"{name}_entries", ["product_id"])
        self._applied = warehouse.table(f"{name}_applied_edits", ["product_id"])

    def exists(self) -> bool:
        """Return whether the index has been created, based on the entries table, which is written last."""
        return self._entries.exists()

    def create(self, catalog: DataFrame) -> None:
        """Fit the model on a catalog and index the products whose descriptions contain tokens."""
        if self.exists():
            raise FileExistsError(f"there is an index at {self._entries.path} already")
        self._terms.overwrite(fit_term_vectors(catalog))
        vectors = materialize(
            self._encoded(catalog.select("product_id", "title", "description")), "zstd"
        )
        index = VectorIndex.build(
            vectors.withColumnRenamed("product_id", "candidate_id")
        )
        save_centroids(self._cells, index.centres)
        self._entries.overwrite(
            index.members.withColumnRenamed("candidate_id", "product_id")
        )

    def sync(self, edits: DataFrame) -> None:
        """Merge catalog edits idempotently and in any order, encoding only new or changed descriptions."""

        def to_entries(upserts: DataFrame) -> DataFrame:
            products = upserts.select("product_id", "title", "description")
            join_keys = ["product_id", "description"]
            existing_entries = materialize(
                bloom_semi_join(self.entries(), products.select("product_id")).drop(
                    "title"
                )
            )
            # Running encoding and cell assignment in one stage would keep two Python workers alive per task.
            encoded = materialize(
                self._encoded(products.join(existing_entries, join_keys, "left_anti"))
            )
            return products.join(existing_entries, join_keys).unionByName(
                placed(encoded, load_centroids(self._cells))
            )

        merge_edits(self._entries, self._applied, edits, to_entries)

    def entries(self) -> DataFrame:
        """Return each product's ``title``, ``description`` and ``vector``, with its ``cell`` and ``angle`` in the index."""
        return self._entries.read()

    def search(self, texts: DataFrame, matches: int = 3) -> DataFrame:
        """Return the nearest entries to each ``query_id``'s ``description``; text with no in-vocabulary terms has no matches."""
        queries = materialize(
            self._encoded(texts.select("query_id", "description")).drop("description")
        )
        queries = queries.filter(_is_nonzero_vector())
        entries = (
            self.entries()
            .filter(_is_nonzero_vector())
            .withColumnRenamed("product_id", "candidate_id")
        )
        members = entries.drop("title", "description")
        neighbours = nearest(
            queries,
            members.select("candidate_id", "vector"),
            matches,
            decimals=COSINE_DECIMALS,
            index=lambda: VectorIndex(members, load_centroids(self._cells)),
        )
        products = entries.select(
            col("candidate_id").alias(MATCH_ID_COL),
            "title",
            "description",
            col("vector").alias("matched_embedding"),
        )
        match_pairs = materialize(to_match_schema(neighbours))
        matched_products = bloom_semi_join(products, match_pairs.select(MATCH_ID_COL))
        enriched_matches = lookup(
            lookup(match_pairs, matched_products, MATCH_ID_COL),
            queries.toDF(QUERY_ID_COL, "query_embedding"),
            QUERY_ID_COL,
        )
        return enriched_matches.select(
            QUERY_ID_COL,
            "match_rank",
            MATCH_ID_COL,
            "title",
            "description",
            "match_score",
            "query_embedding",
            "matched_embedding",
        )

    @cached_property
    def model(self) -> TextModel:
        """The text model, loaded from its table."""
        return TextModel.from_rows(self._terms.read())

    def _encoded(self, products: DataFrame) -> DataFrame:
        embedded = self.model.embed(
            products.filter(has_tokens("description")).withColumn(
                "text", col("description")
            )
        )
        vector = col("embedding").cast("array<float>").alias("vector")
        return embedded.withColumnRenamed("text", "description").select(
            *products.columns, vector
        )


def _is_nonzero_vector() -> Column:
    return F.exists("vector", lambda x: x != 0)
