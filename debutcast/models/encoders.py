"""Load the encoder used to embed product descriptions."""

from __future__ import annotations

from pyspark.sql import SparkSession

from debutcast.models.sentence_encoder import SentenceEncoder
from debutcast.models.text_model import TextModel
from debutcast.sources.schemas import EMBEDDING_DIMENSIONS
from debutcast.sources.warehouse import Warehouse

# Table that stores the model fitted for ``product_embeddings``.
EMBEDDING_MODEL = "product_embeddings_model"


def load_encoder(
    spark: SparkSession, model_dir: str, dimensions: int = EMBEDDING_DIMENSIONS
) -> SentenceEncoder | TextModel:
    """Load the fitted text model from ``model_dir``, falling back to the pretrained encoder in that directory."""
    model_table = Warehouse(spark, model_dir).table(EMBEDDING_MODEL)
    return (
        TextModel.from_rows(model_table.read(), dimensions)
        if model_table.exists()
        else SentenceEncoder(str(model_dir))
    )
