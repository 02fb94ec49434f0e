"""Jobs that match new products to analog products and analyze the matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from debutcast.functions.hints import parse_hints
from debutcast.operators import analog_search
from debutcast.operators.matches import (
    MATCH_ID_COL,
    QUERY_ID_COL,
    SIMILARITY_COL,
    build_blend_lookup,
    check_match_categories,
    compute_match_coverage,
    find_product_families,
    compute_analog_reuse,
    with_blend_ratios,
)
from debutcast.operators.vector_index import TUNING_QUERIES
from debutcast.session import run_concurrently
from debutcast.sources.schemas import EMBEDDING_DIMENSIONS
from debutcast.sources.warehouse import Warehouse


def create_blend_ratios(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    matches: int = 3,
    recall: float = 1.0,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Match each new product to its nearest catalog products and weight them by description similarity.

    Overwrites ``lookup_blend_ratios`` with the result and ``new_products`` with the unmodified input.
    The search is exact by default; a ``recall`` below 1 trades accuracy for speed. If the search needs
    an index, it builds and persists ``catalog_index`` or reuses the existing one.
    """
    inputs = Warehouse(spark, data_dir)
    outputs = Warehouse(spark, out_dir)
    indexer = analog_search.make_catalog_indexer(inputs, outputs, matches, dimensions)
    new_products, catalog, vectors = _read_products_and_vectors(inputs, dimensions)

    def write_ratios() -> DataFrame:
        neighbors = analog_search.find_nearest_products(
            new_products, catalog, vectors, matches, recall, indexer
        )
        return outputs.write(
            "lookup_blend_ratios", build_blend_lookup(neighbors, new_products, catalog)
        )

    ratios, _ = run_concurrently(
        spark, write_ratios, lambda: outputs.write("new_products", new_products)
    )
    return ratios


def nearest_analogs_approximate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    matches: int = 3,
    recall: float = 0.98,
    dimensions: int = EMBEDDING_DIMENSIONS,
    cells: int | None = None,
    tuning_queries: int = TUNING_QUERIES,
) -> DataFrame:
    """Find each new product's approximate nearest neighbors in the catalog index.

    The search is tuned to the target ``recall``, measured on a sample of ``tuning_queries`` products.
    The index has at most ``cells`` cells (default: the square root of the catalog size). It is persisted as
    ``catalog_index`` and reused; when the catalog or embeddings change, only the changed vectors are reindexed.
    """
    inputs = Warehouse(spark, data_dir)
    outputs = Warehouse(spark, out_dir)
    new_products, _, vectors = _read_products_and_vectors(inputs, dimensions)
    index, queries = run_concurrently(
        spark,
        lambda: analog_search.stored_catalog_index(
            inputs, outputs, matches, dimensions, cells
        ),
        lambda: analog_search.prepare_queries(new_products, vectors),
    )
    neighbors = index.approximate_nearest(
        queries, matches, recall, tuning_queries=tuning_queries
    )
    return analog_search.to_match_schema(neighbors).select(
        QUERY_ID_COL, "match_rank", MATCH_ID_COL, "match_score"
    )


def parse_constraint_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each new product's hints as hard, soft or invalid, numbered in their original order."""
    return (
        Warehouse(spark, data_dir)
        .read("new_products")
        .select(
            "new_product_id",
            posexplode(parse_hints("analog_constraint_hints")).alias(
                "position", "hint"
            ),
        )
        .select("new_product_id", (col("position") + 1).alias("hint_no"), "hint.*")
    )


def nearest_analogs_with_hints(
    spark: SparkSession,
    data_dir: str,
    *,
    matches: int = 3,
    recall: float = 1.0,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Find each new product's best analogs, treating hard hints as filters and soft hints as preferences.

    The search is exact by default; a ``recall`` below 1 trades accuracy for speed.
    """
    new_products, catalog, vectors = _read_products_and_vectors(
        Warehouse(spark, data_dir), dimensions
    )
    return analog_search.find_nearest_with_hints(
        new_products, catalog, vectors, matches, recall
    )


def suggest_like_cluster(
    spark: SparkSession,
    data_dir: str,
    *,
    recall: float = 1.0,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Suggest the nearest like-cluster for each new product and flag whether it matches the planner's choice.

    The search is exact by default; a ``recall`` below 1 trades accuracy for speed.
    """
    new_products, catalog, vectors = _read_products_and_vectors(
        Warehouse(spark, data_dir), dimensions
    )
    return analog_search.find_nearest_cluster(
        new_products, catalog, vectors, dimensions, recall
    )


def blend_ratios_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the input similarity scores to blend ratios, per new product and across all matches."""
    return with_blend_ratios(
        Warehouse(spark, data_dir)
        .read("analog_matches")
        .select(QUERY_ID_COL, MATCH_ID_COL, SIMILARITY_COL)
    )


def match_category_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that at least one of a product's matches shares its subcategory, and report whether all do."""
    inputs = Warehouse(spark, data_dir)
    return check_match_categories(
        inputs.read("analog_matches"),
        inputs.read("new_products"),
        inputs.read("product_catalog"),
    )


def match_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many matches and how much weight each signature loses to missing data."""
    inputs = Warehouse(spark, data_dir)
    return compute_match_coverage(
        inputs.read("new_products"),
        inputs.read("analog_matches"),
        inputs.read("scale_features"),
        inputs.read("monthly_actuals"),
    )


def match_rank_audit(
    spark: SparkSession, data_dir: str, *, dimensions: int = EMBEDDING_DIMENSIONS
) -> DataFrame:
    """Compute each input match's exact rank among all catalog products, using the stored embeddings."""
    inputs = Warehouse(spark, data_dir)
    vectors = analog_search.select_valid_vectors(
        inputs.read("product_embeddings"), dimensions
    )
    ranks = analog_search.compute_exact_match_ranks(
        inputs.read("analog_matches"), inputs.read("product_catalog"), vectors
    )
    return ranks.withColumn("in_top_three", col("true_rank") <= 3)


def analog_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank analogs by how many forecasts depend on them, since errors in heavily reused analogs propagate furthest."""
    inputs = Warehouse(spark, data_dir)
    return compute_analog_reuse(
        inputs.read("analog_matches"), inputs.read("product_catalog")
    )


def analog_families(
    spark: SparkSession, data_dir: str, *, min_similarity: float = 0.75
) -> DataFrame:
    """Group products connected by shared analogs, since their forecast errors are correlated."""
    return find_product_families(
        Warehouse(spark, data_dir).read("analog_matches"), min_similarity
    )


def _read_products_and_vectors(
    inputs: Warehouse, dimensions: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    vectors = analog_search.select_valid_vectors(
        inputs.read("product_embeddings"), dimensions
    )
    return inputs.read("new_products"), inputs.read("product_catalog"), vectors
