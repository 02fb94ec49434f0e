"""Matches between new products and their analogs: blend ratios, checks and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, struct, try_divide, when

from debutcast.functions.key_filter import bloom_semi_join
from debutcast.functions.measures import or_zero, total
from debutcast.functions.text import jaccard, token_set
from debutcast.operators.components import connected_components
from debutcast.operators.joins import lookup, with_group_aggregates
from debutcast.operators.ordering import with_descending_rank
from debutcast.session import materialize
from debutcast.sources.schemas import LABEL

QUERY_ID_COL = "query_product_id"
MATCH_ID_COL = "matched_product_id"
SIMILARITY_COL = "ai_similarity"


def filter_positive_matches(matches: DataFrame) -> DataFrame:
    """Return the distinct matches with positive similarity."""
    return (
        matches.filter(col(SIMILARITY_COL) > 0)
        .select(QUERY_ID_COL, MATCH_ID_COL, SIMILARITY_COL)
        .distinct()
    )


def get_matched_item_ids(matches: DataFrame) -> DataFrame:
    """Return the distinct ``item_id`` values of matched products with positive similarity."""
    return (
        matches.filter(col(SIMILARITY_COL) > 0)
        .select(col(MATCH_ID_COL).alias("item_id"))
        .distinct()
    )


def analogs(matches: DataFrame, items: DataFrame) -> DataFrame:
    """Inner join matches with positive similarity to ``items`` on the matched product ID."""
    return lookup(
        filter_positive_matches(matches).withColumnRenamed(MATCH_ID_COL, "item_id"),
        items,
        "item_id",
    )


def with_similarity(
    matches: DataFrame, new_products: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Add ``ai_similarity``, the Jaccard similarity of the two descriptions' tokens, to each match."""
    similarity = jaccard(token_set("description"), token_set("query_description"))
    return _with_descriptions(materialize(matches), new_products, catalog).select(
        *matches.columns, similarity.alias(SIMILARITY_COL)
    )


def build_blend_lookup(
    matches: DataFrame, new_products: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Enrich matches with descriptions, ``ai_similarity`` and blend ratios, without materializing any text."""
    scored_matches = materialize(
        with_similarity(
            matches.select(QUERY_ID_COL, MATCH_ID_COL, "match_score"),
            new_products,
            catalog,
        )
    )
    enriched_matches = _with_descriptions(scored_matches, new_products, catalog)
    return with_blend_ratios(
        enriched_matches.select(
            QUERY_ID_COL,
            MATCH_ID_COL,
            "title",
            "description",
            "query_description",
            *scored_matches.columns[2:],
        ),
        scored_matches,
    )


def find_products_to_rematch(
    matches: DataFrame, edits: DataFrame, candidates: DataFrame, count: int
) -> DataFrame:
    """Find products whose top ``count`` matches may change, given their best edited matches as ``candidates``."""
    edited_matches = lookup(
        matches,
        edits.select(col("product_id").alias(MATCH_ID_COL)),
        MATCH_ID_COL,
        "left_semi",
    )
    # The tolerance includes candidates that tie within floating-point error.
    score_threshold = (
        when(F.count("*") >= count, F.min("match_score") - 1e-9)
        .otherwise(float("-inf"))
        .alias("bar")
    )
    qualifying_candidates = candidates.join(
        matches.groupBy(QUERY_ID_COL).agg(score_threshold), QUERY_ID_COL
    ).filter(col("match_score") >= col("bar"))
    return (
        edited_matches.select(QUERY_ID_COL)
        .union(qualifying_candidates.select(QUERY_ID_COL))
        .distinct()
    )


def with_blend_ratio(
    matches: DataFrame, score: str = SIMILARITY_COL, scores: DataFrame | None = None
) -> DataFrame:
    """Add ``blend_ratio``: the match's score as a percentage of its new product's total score.

    ``scores`` optionally provides the same matches in a form that is cheaper to aggregate.
    """
    score_sums = (
        (matches if scores is None else scores)
        .groupBy(QUERY_ID_COL)
        .agg(F.sum(score).alias("_score_sum"))
    )
    ratio = try_divide(100 * col(score), "_score_sum")
    return lookup(matches, score_sums, QUERY_ID_COL).select(
        *matches.columns, ratio.alias("blend_ratio")
    )


def with_blend_ratios(matches: DataFrame, scores: DataFrame | None = None) -> DataFrame:
    """Add ``blend_ratio`` and ``blend_ratio_global``, the match's fraction of the overall score total."""
    global_score_sum = (
        (matches if scores is None else scores).agg(F.sum(SIMILARITY_COL)).scalar()
    )
    return with_blend_ratio(matches, scores=scores).withColumn(
        "blend_ratio_global", try_divide(SIMILARITY_COL, global_score_sum)
    )


def check_match_categories(
    matches: DataFrame, new_products: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Check whether any, and whether all, of each matched new product's catalog matches share its subcategory."""
    query_categories = new_products.select(
        col("new_product_id").alias(QUERY_ID_COL), "category", "subcategory"
    )
    match_categories = catalog.select(
        col("product_id").alias(MATCH_ID_COL),
        struct("category", "subcategory").alias("found"),
    )
    pairs = matches.select(QUERY_ID_COL, MATCH_ID_COL).distinct()
    is_same_subcategory = (col("found.category") == col("category")) & (
        col("found.subcategory") == col("subcategory")
    )
    return (
        lookup(
            lookup(pairs, match_categories, MATCH_ID_COL, "left"),
            query_categories,
            QUERY_ID_COL,
            "left",
        )
        .groupBy(QUERY_ID_COL)
        .agg(
            F.count("found").alias("catalog_matches"),
            count_if(is_same_subcategory).alias("agreeing_matches"),
        )
        .withColumn("passed", col("agreeing_matches") > 0)
        .withColumn(
            "all_agree",
            col("passed") & (col("agreeing_matches") == col("catalog_matches")),
        )
    )


def compute_match_coverage(
    new_products: DataFrame,
    matches: DataFrame,
    features: DataFrame,
    monthly_actuals: DataFrame,
) -> DataFrame:
    """Compute the count and weight share of each new product's matches that are usable in a signature."""
    has_valid_features = col("launch_abs_week").isNotNull() & (or_zero(LABEL) > 0)
    items_with_actuals = (
        monthly_actuals.select("item_id").distinct().withColumn("sold", lit(True))
    )
    item_flags = features.select("item_id", has_valid_features.alias("planned")).join(
        items_with_actuals, "item_id", "full"
    )
    pairs = matches.select(
        col(QUERY_ID_COL).alias("new_product_id"),
        col(MATCH_ID_COL).alias("item_id"),
        SIMILARITY_COL,
    ).distinct()

    is_usable = col("planned") & col("sold")
    count_exprs = {
        "match_count": F.count("*"),
        "without_features": count_if(col("planned").isNull()),
        "without_actuals": count_if(col("sold").isNull()),
        "usable_matches": count_if(is_usable),
    }
    usable_weight_share = try_divide(
        total(when(is_usable, col(SIMILARITY_COL))), F.sum(SIMILARITY_COL)
    )
    coverage = (
        lookup(pairs, item_flags, "item_id", "left")
        .groupBy("new_product_id")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            usable_weight_share.alias("usable_weight_share"),
        )
    )
    return (
        new_products.select("new_product_id")
        .join(coverage, "new_product_id", "left")
        .fillna(0, list(count_exprs))
    )


def compute_analog_reuse(matches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the new products that use each analog, sum its blend weights, and rank analogs by that count."""
    usage = (
        with_blend_ratio(filter_positive_matches(matches))
        .groupBy(MATCH_ID_COL)
        .agg(
            F.count("*").alias("product_count"),
            F.sum(col("blend_ratio") / 100).alias("total_weight"),
        )
    )
    usage_with_titles = usage.join(
        catalog.select(col("product_id").alias(MATCH_ID_COL), "title"),
        MATCH_ID_COL,
        "left",
    )
    report = usage_with_titles.select(
        MATCH_ID_COL, "title", "product_count", "total_weight"
    )
    return with_descending_rank(report, "product_count", "reuse_rank")


def find_product_families(matches: DataFrame, min_similarity: float) -> DataFrame:
    """Find connected components of matches at or above ``min_similarity``, identified by their smallest product ID."""
    edges = matches.filter(col(SIMILARITY_COL) >= min_similarity).select(
        QUERY_ID_COL, MATCH_ID_COL
    )
    endpoints = edges.unpivot([], [QUERY_ID_COL, MATCH_ID_COL], "side", "node")
    nodes = endpoints.groupBy("node").agg(
        bool_or(col("side") == QUERY_ID_COL).alias("is_new")
    )
    return with_group_aggregates(
        materialize(nodes.join(connected_components(edges), "node")),
        "component",
        F.min("node").alias("family_id"),
        F.count("*").alias("family_size"),
        count_if("is_new").alias("new_product_count"),
    ).select(
        col("node").alias("product_id"), "family_id", "family_size", "new_product_count"
    )


def _with_descriptions(
    matches: DataFrame, new_products: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Add both descriptions to materialized matches. Unmatched catalog products are filtered out during the scan."""
    queries = new_products.select(
        col("new_product_id").alias(QUERY_ID_COL),
        col("description").alias("query_description"),
    )
    products = catalog.select(
        col("product_id").alias(MATCH_ID_COL), "title", "description"
    )
    return lookup(
        lookup(
            matches,
            bloom_semi_join(products, matches.select(MATCH_ID_COL)),
            MATCH_ID_COL,
        ),
        queries,
        QUERY_ID_COL,
    )
