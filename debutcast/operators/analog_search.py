"""Embedding-based analog search: unconstrained, constrained by hints, or by cluster."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    lower,
    size,
    struct,
    transform,
    trim,
)

from debutcast.functions.hints import parse_hints
from debutcast.functions.key_filter import bloom_semi_join
from debutcast.functions.measures import is_true, or_zero
from debutcast.functions.vectors import cosine, is_valid_vector
from debutcast.operators.copies import limit_materialized_duplicates
from debutcast.operators.joins import lookup
from debutcast.operators.matches import MATCH_ID_COL, QUERY_ID_COL, with_blend_ratio
from debutcast.operators.vector_index import (
    VectorIndex,
    count_closer,
    compute_unit_centroids,
    nearest,
)
from debutcast.session import materialize, run_concurrently
from debutcast.sources.schemas import EMBEDDING_DIMENSIONS
from debutcast.sources.warehouse import Warehouse

SUBCATEGORY = ("category", "subcategory")

# Catalog columns that hints can reference, and the bonus added to the cosine similarity per matched soft hint.
HINT_COLUMNS = (
    "brand",
    "category",
    "fit",
    "gender",
    "price_tier",
    "season",
    "subcategory",
)
SOFT_HINT_BONUS = 0.05

# Cosine similarities that agree to this many decimal places are treated as ties.
COSINE_DECIMALS = 9


def select_valid_vectors(
    embeddings: DataFrame, dimensions: int = EMBEDDING_DIMENSIONS
) -> DataFrame:
    """Select ``product_id`` and ``vector`` for valid, non-zero embeddings."""
    return embeddings.filter(is_valid_vector("embedding", dimensions)).select(
        "product_id", col("embedding").alias("vector")
    )


def prepare_queries(
    new_products: DataFrame, vectors: DataFrame, *columns: Column | str
) -> DataFrame:
    """Inner-join new products to their vectors and materialize them as search queries."""
    products = new_products.select(col("new_product_id").alias("query_id"), *columns)
    return materialize(
        products.join(vectors.withColumnRenamed("product_id", "query_id"), "query_id")
    )


def candidate_vectors(
    catalog: DataFrame, vectors: DataFrame, *columns: Column | str
) -> DataFrame:
    """Inner-join catalog products to their vectors, keyed by ``candidate_id``."""
    products = catalog.select(col("product_id").alias("candidate_id"), *columns)
    return products.join(
        vectors.withColumnRenamed("product_id", "candidate_id"), "candidate_id"
    )


def prepare_candidates(
    catalog: DataFrame, vectors: DataFrame, *columns: Column | str
) -> DataFrame:
    """Materialize ``candidate_vectors`` for a search."""
    return materialize(candidate_vectors(catalog, vectors, *columns))


def to_match_schema(neighbors: DataFrame, *columns: Column) -> DataFrame:
    """Rename search result columns to the match table schema."""
    aliases = {
        "query_id": QUERY_ID_COL,
        "candidate_id": MATCH_ID_COL,
        "rank": "match_rank",
        "score": "match_score",
    }
    return neighbors.select(
        *(col(name).alias(alias) for name, alias in aliases.items()), *columns
    )


def stored_catalog_index(
    inputs: Warehouse,
    outputs: Warehouse,
    k: int,
    dimensions: int,
    cells: int | None = None,
    within: Sequence[str] = (),
) -> VectorIndex:
    """Return the ``catalog_index`` for exact or approximate top-``k`` search, refreshing it if its inputs changed.

    Searches grouped by ``within`` use a separate index whose name is suffixed with those columns.
    """
    return make_catalog_indexer(inputs, outputs, k, dimensions, cells, within)(None)


def make_catalog_indexer(
    inputs: Warehouse,
    outputs: Warehouse,
    k: int,
    dimensions: int,
    cells: int | None = None,
    within: Sequence[str] = (),
) -> Callable[[DataFrame | None], VectorIndex]:
    """Return a function that loads or builds the ``stored_catalog_index``, reusing materialized candidates if given.

    Create it before reading the inputs, so that data arriving in between is not marked as indexed.
    """
    index_name = "_".join(["catalog_index", *within])
    config_fingerprint = inputs.fingerprint([], dimensions, k, cells)
    source_fingerprint = f"{config_fingerprint}_{inputs.fingerprint(['product_catalog', 'product_embeddings'])}"

    def load_or_build_index(candidates: DataFrame | None) -> VectorIndex:
        if index := VectorIndex.load(outputs, index_name, source_fingerprint):
            return index
        if candidates is None:
            vectors = select_valid_vectors(
                inputs.read("product_embeddings"), dimensions
            )
            candidates = prepare_candidates(
                inputs.read("product_catalog"), vectors, *within
            )
        pruned_candidates = limit_materialized_duplicates(
            candidates, k, "vector", *within
        )
        stale_index = VectorIndex.load(outputs, index_name, config_fingerprint)
        index = (
            stale_index.synced(pruned_candidates, cells)
            if stale_index
            else VectorIndex.build(pruned_candidates, cells)
        )
        return index.save(outputs, index_name, source_fingerprint)

    return load_or_build_index


def find_nearest_products(
    new_products: DataFrame,
    catalog: DataFrame,
    vectors: DataFrame,
    k: int,
    recall: float = 1.0,
    indexer: Callable[[DataFrame], VectorIndex] | None = None,
    queries: DataFrame | None = None,
) -> DataFrame:
    """Find each new product's top ``k`` catalog products by cosine similarity, at the target ``recall``.

    ``indexer`` supplies a persisted index of the candidates if one is needed. Pass ``queries`` to
    reuse new products already materialized by ``prepare_queries``.
    """
    if queries is None:
        queries, candidates = run_concurrently(
            vectors.sparkSession,
            lambda: prepare_queries(new_products, vectors),
            lambda: prepare_candidates(catalog, vectors),
        )
    else:
        candidates = prepare_candidates(catalog, vectors)
    index = partial(indexer, candidates) if indexer else None
    return to_match_schema(nearest(queries, candidates, k, recall=recall, index=index))


def find_nearest_in_subcategory(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    recall: float = 1.0,
    index: Callable[[], VectorIndex] | None = None,
) -> DataFrame:
    """Find each query's top ``k`` candidates in its subcategory, keep positive similarities and add blend ratios."""
    matches = to_match_schema(
        nearest(queries, candidates, k, SUBCATEGORY, recall=recall, index=index)
    ).drop("match_rank")
    return with_blend_ratio(
        materialize(matches.filter(col("match_score") > 0)), "match_score"
    )


def find_nearest_with_hints(
    new_products: DataFrame,
    catalog: DataFrame,
    vectors: DataFrame,
    k: int,
    recall: float = 1.0,
) -> DataFrame:
    """Find each new product's top ``k`` catalog products among those that satisfy all its hard hints.

    Hard hints on category and subcategory become a join key: each catalog product is exploded
    into its own value and an empty-string wildcard, which matches queries with no hard hint on
    that column. The remaining hints are evaluated during block scoring.
    """
    hints = F.filter(
        parse_hints("analog_constraint_hints"),
        lambda hint: hint["hint_key"].isin(*HINT_COLUMNS),
    )

    def extract_attributes(predicate: Callable[[Column], Column]) -> Column:
        attributes = transform(
            F.filter("hints", predicate),
            lambda hint: _normalized_attribute(hint["hint_key"], hint["hint_value"]),
        )
        return array_distinct(attributes)

    def build_join_key(name: str) -> Column:
        required = extract_attributes(
            lambda hint: (hint["hint_kind"] == "hard") & (hint["hint_key"] == name)
        )
        return coalesce(get(required, 0), lit("")).alias(name)

    query_cols = [
        *map(build_join_key, SUBCATEGORY),
        extract_attributes(lambda hint: hint["hint_kind"] == "hard").alias("musts"),
        extract_attributes(lambda hint: hint["hint_kind"] == "soft").alias("wishes"),
    ]
    candidate_attributes = array(
        *(_normalized_attribute(lit(name), col(name)) for name in HINT_COLUMNS)
    )
    queries, candidates = run_concurrently(
        vectors.sparkSession,
        lambda: prepare_queries(
            new_products.withColumn("hints", coalesce(hints, array())),
            vectors,
            *query_cols,
        ),
        lambda: prepare_candidates(
            catalog, vectors, candidate_attributes.alias("traits")
        ),
    )
    for name in SUBCATEGORY:
        attribute = col("traits")[HINT_COLUMNS.index(name)]
        candidates = candidates.withColumn(name, explode(array(attribute, lit(""))))
    queries = queries.withColumn("top_bonus", SOFT_HINT_BONUS * size("wishes"))
    neighbors = nearest(
        queries, candidates, k, SUBCATEGORY, _build_hint_bonus_fn, recall=recall
    )
    return to_match_schema(
        neighbors,
        F.round(col("bonus") / SOFT_HINT_BONUS).cast("int").alias("soft_hits"),
    )


def find_nearest_cluster(
    new_products: DataFrame,
    catalog: DataFrame,
    vectors: DataFrame,
    dimensions: int = EMBEDDING_DIMENSIONS,
    recall: float = 1.0,
) -> DataFrame:
    """Find the like-cluster with the nearest centroid for each new product, at the target ``recall``."""
    members = catalog.select(
        "product_id", col("like_cluster").alias("candidate_id")
    ).dropna()
    queries, centroids = run_concurrently(
        vectors.sparkSession,
        lambda: prepare_queries(new_products, vectors, "intended_like_cluster"),
        lambda: materialize(
            compute_unit_centroids(
                members.join(vectors, "product_id"), "candidate_id", dimensions
            )
        ),
    )
    return (
        nearest(
            queries.drop("intended_like_cluster"),
            centroids,
            1,
            decimals=COSINE_DECIMALS,
            recall=recall,
        )
        .join(queries.drop("vector"), "query_id")
        .select(
            "query_id",
            "candidate_id",
            "score",
            is_true(col("candidate_id") == col("intended_like_cluster")),
        )
        .toDF("new_product_id", "suggested_cluster", "cluster_score", "as_intended")
    )


def compute_exact_match_ranks(
    matches: DataFrame, catalog: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Compute each match's exact rank in the full catalog by counting closer products.

    Scoring the matches themselves needs only the vectors they reference; the rest are filtered out during the scan.
    """
    candidates = prepare_candidates(catalog, vectors)
    matched_vectors = bloom_semi_join(
        candidates.toDF(MATCH_ID_COL, "matched_vector"), matches.select(MATCH_ID_COL)
    )
    query_vectors = bloom_semi_join(
        vectors.toDF(QUERY_ID_COL, "vector"), matches.select(QUERY_ID_COL)
    )
    pairs = lookup(
        matches.select(QUERY_ID_COL, MATCH_ID_COL).distinct(),
        matched_vectors,
        MATCH_ID_COL,
    )
    pairs = materialize(
        lookup(pairs, query_vectors, QUERY_ID_COL).select(
            struct(QUERY_ID_COL, MATCH_ID_COL).alias("query_id"),
            "vector",
            cosine("vector", "matched_vector").alias("cosine"),
        )
    )
    threshold = (col("cosine") + 10.0**-COSINE_DECIMALS).alias("floor")
    closer_counts = count_closer(
        pairs.select("query_id", "vector", threshold), candidates
    )
    return pairs.join(closer_counts, "query_id", "left").select(
        "query_id.*", "cosine", (or_zero("closer") + 1).alias("true_rank")
    )


def _normalized_attribute(column: Column, value: Column) -> Column:
    """Format ``column=value`` with the value trimmed and lowercased; null if the value is null."""
    return concat(column, lit("="), lower(trim(value)))


def _build_hint_bonus_fn(
    queries: pa.Table, candidates: pa.Table
) -> Callable[[slice], np.ndarray]:
    hard_hints = queries["musts"].combine_chunks()
    soft_hints = queries["wishes"].combine_chunks()
    vocabulary = pc.unique(
        pa.concat_arrays([hard_hints.flatten(), soft_hints.flatten()])
    )
    flat_codes = (
        pc.index_in(pc.list_flatten(candidates["traits"]), vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    candidate_codes = np.ascontiguousarray(
        flat_codes.reshape(candidates.num_rows, -1).T
    )

    def count_matches(hints: pa.Array) -> np.ndarray:
        """Count the matched hints for each query-candidate pair."""
        counts = np.zeros((len(hints), candidates.num_rows), dtype=np.uint8)
        query_indices = pc.list_parent_indices(hints).to_numpy()
        hint_codes = pc.index_in(hints.flatten(), vocabulary).to_numpy()
        for code in np.unique(hint_codes):
            counts[query_indices[hint_codes == code]] += (candidate_codes == code).any(
                axis=0
            )
        return counts

    def compute_bonus(chunk: slice) -> np.ndarray:
        bonus = SOFT_HINT_BONUS * count_matches(soft_hints[chunk])
        bonus[
            count_matches(hard_hints[chunk])
            < pc.list_value_length(hard_hints[chunk]).to_numpy()[:, None]
        ] = -np.inf
        return bonus

    return compute_bonus
