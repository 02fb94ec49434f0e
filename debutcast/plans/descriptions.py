"""Jobs that vectorize product descriptions and compute their similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trim, when

from debutcast.functions.text import has_tokens
from debutcast.functions.vectors import cosine
from debutcast.models.encoders import EMBEDDING_MODEL, load_encoder
from debutcast.models.text_model import TextModel, fit_term_vectors
from debutcast.operators.analog_search import to_match_schema
from debutcast.operators.changes import split_into_time_batches
from debutcast.operators.description_index import DescriptionIndex
from debutcast.operators.joins import lookup
from debutcast.operators.matches import MATCH_ID_COL, QUERY_ID_COL, SIMILARITY_COL
from debutcast.operators.term_vectors import Vocabulary, term_statistics
from debutcast.operators.text_overlap import MISS_RATE, jaccard_similarity_join
from debutcast.operators.text_search import find_nearest_texts
from debutcast.session import scratch_scope
from debutcast.sources.schemas import EMBEDDING_DIMENSIONS
from debutcast.sources.warehouse import Warehouse


def catalog_term_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the TF-IDF vector of every catalog description to ``catalog_term_vectors``.

    Also writes ``term_statistics``, so that new text can be weighted in the same way.
    """
    outputs = Warehouse(spark, out_dir)
    catalog = Warehouse(spark, data_dir).read_spread("product_catalog")
    vocabulary = Vocabulary.of(
        outputs.write("term_statistics", term_statistics(catalog))
    )
    return outputs.write("catalog_term_vectors", vocabulary.term_weights(catalog))


def learn_description_embeddings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a 64-dimensional text model on the catalog, and embed catalog and new product descriptions.

    Writes the model to ``text_model`` and the vectors to ``description_embeddings``.
    """
    inputs = Warehouse(spark, data_dir)
    outputs = Warehouse(spark, out_dir)
    new_products, catalog = _read_queries_and_candidates(inputs)
    model = TextModel.from_rows(outputs.write("text_model", fit_term_vectors(catalog)))
    products = catalog.select(lit("product_catalog"), "*").union(
        new_products.select(lit("new_products"), "*")
    )
    vectors = model.embed(products.toDF("source_table", "product_id", "description"))
    return outputs.write("description_embeddings", vectors)


def embed_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    encoder_dir: str | None = None,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Write an embedding for every product with a description to ``product_embeddings``, for similarity search.

    Without ``encoder_dir``, a model with the given ``dimensions`` is fitted on the catalog and saved alongside
    the vectors. Pass that directory as ``encoder_dir`` later to embed new products in the same vector space. The
    directory may also hold a pretrained language model; pass its embedding dimension to the search jobs.
    """
    inputs = Warehouse(spark, data_dir)
    outputs = Warehouse(spark, out_dir)
    new_products, catalog = (
        df.toDF("product_id", "description")
        for df in _read_queries_and_candidates(inputs)
    )
    if not encoder_dir:
        outputs.write(EMBEDDING_MODEL, fit_term_vectors(catalog, dimensions))
    # A product that has launched may be in both tables; the catalog has its final description.
    products = catalog.union(
        new_products.join(catalog, "product_id", "left_anti")
    ).filter(trim("description") != "")
    vectors = load_encoder(spark, encoder_dir or outputs.root, dimensions).embed(
        products
    )
    return outputs.write(
        "product_embeddings",
        vectors.withColumn("embedding", col("embedding").cast("array<float>")),
    )


def sync_vector_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 2
) -> DataFrame:
    """Sync the stored ``description_index`` with the catalog edits, encoding only new or changed text.

    The first run indexes the unedited catalog. The edits are merged in ``batches`` equal intervals of arrival
    time. Returns the index, with ``sync_state`` giving each entry's status relative to ``product_catalog``.
    """
    inputs = Warehouse(spark, data_dir)
    index = DescriptionIndex(Warehouse(spark, out_dir))
    with scratch_scope(spark):
        if not index.exists():
            index.create(inputs.read_spread("product_catalog"))
        for batch in split_into_time_batches(
            inputs.read("catalog_edits"), "received_at", batches
        ):
            index.sync(batch)

    indexable_products = inputs.read("product_catalog").filter(
        has_tokens("description")
    )
    original = col("original")
    state = (
        when(original.isNull(), "added")
        .when(original != col("description"), "refreshed")
        .otherwise("kept")
    )
    return (
        index.entries()
        .join(
            indexable_products.select(
                "product_id", col("description").alias("original")
            ),
            "product_id",
            "left",
        )
        .select(
            "product_id",
            "title",
            "description",
            state.alias("sync_state"),
            col("vector").alias("embedding"),
        )
    )


def search_stored_index(
    spark: SparkSession,
    data_dir: str,
    *,
    index_dir: str | None = None,
    matches: int = 3,
) -> DataFrame:
    """Search the stored ``description_index`` with each new product's text, encoded by the index's saved model.

    ``index_dir`` is the output directory of ``sync_vector_index``. If omitted, that job first builds a new index.
    """
    index_warehouse = Warehouse(spark, index_dir)
    if not index_dir:
        sync_vector_index(spark, data_dir, index_warehouse.root)
    new_products = Warehouse(spark, data_dir).read_spread("new_products")
    return DescriptionIndex(index_warehouse).search(
        new_products.withColumnRenamed("new_product_id", "query_id"), matches
    )


def nearest_analogs_by_text(
    spark: SparkSession, data_dir: str, *, matches: int = 3
) -> DataFrame:
    """Find each new product's nearest catalog products by TF-IDF cosine similarity of the descriptions."""
    return to_match_schema(
        find_nearest_texts(
            *_read_queries_and_candidates(Warehouse(spark, data_dir)), matches
        )
    )


def similar_descriptions_approximate(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.6,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Match new products to catalog products with a token Jaccard similarity of at least ``threshold``.

    The join is approximate: ``miss_rate`` is the false negative rate at the threshold, regardless of table size.
    """
    queries, candidates = _read_queries_and_candidates(Warehouse(spark, data_dir))
    return jaccard_similarity_join(queries, candidates, threshold, miss_rate).toDF(
        QUERY_ID_COL, MATCH_ID_COL, SIMILARITY_COL
    )


def semantic_pair_similarity(
    spark: SparkSession, data_dir: str, *, encoder_dir: str | None = None
) -> DataFrame:
    """Score each distinct match by the semantic similarity of its two descriptions, from 0 to 1.

    Uses the pretrained language model in ``encoder_dir``, or falls back to a latent semantic model
    fitted on the catalog, which treats terms describing the same kinds of product as similar but
    ignores out-of-vocabulary terms. The ``model`` column records which was used. Each description
    is encoded once, however many matches it appears in. The score is null if either product is
    unknown or its description cannot be embedded.
    """
    inputs = Warehouse(spark, data_dir)
    catalog = inputs.read_spread("product_catalog")
    model = (
        load_encoder(spark, encoder_dir)
        if encoder_dir
        else TextModel.fit(catalog, passes=2)
    )
    pairs = scored = (
        inputs.read("analog_matches").select(QUERY_ID_COL, MATCH_ID_COL).distinct()
    )
    for id_col, products in zip(
        (QUERY_ID_COL, MATCH_ID_COL), _read_queries_and_candidates(inputs)
    ):
        matched = products.toDF(id_col, "description").join(
            pairs.select(id_col).distinct(), id_col, "left_semi"
        )
        scored = lookup(
            scored,
            model.embed(matched).toDF(id_col, f"{id_col}_vector"),
            id_col,
            "left",
        )
    score = col("semantic_similarity")
    scored = scored.select(
        QUERY_ID_COL,
        MATCH_ID_COL,
        cosine(f"{QUERY_ID_COL}_vector", f"{MATCH_ID_COL}_vector").alias(
            "semantic_similarity"
        ),
    )
    clamped = when(score < 0, 0.0).when(score > 1, 1.0).otherwise(score)
    model_type = (
        "catalog_latent_semantic"
        if isinstance(model, TextModel)
        else "pretrained_encoder"
    )
    return scored.withColumns(
        {"semantic_similarity": clamped, "model": lit(model_type)}
    )


def _read_queries_and_candidates(inputs: Warehouse) -> tuple[DataFrame, DataFrame]:
    return (
        inputs.read_spread("new_products").select(
            col("new_product_id").alias("query_id"), "description"
        ),
        inputs.read_spread("product_catalog").select(
            col("product_id").alias("candidate_id"), "description"
        ),
    )
