"""Extract the main text of web pages, removing boilerplate such as menus, adverts and comments."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from debutcast.llm.batches import apply_kernel
from debutcast.llm.block_labeller import BlockLabeller
from debutcast.llm.documents import bounded_sample, text_or_empty
from debutcast.llm.html_blocks import extract_blocks
from debutcast.llm.page_examples import (
    LabelledPage,
    SyntheticPageGenerator,
    self_labelled,
)
from debutcast.llm.shared_model import BroadcastModel


@dataclass(frozen=True)
class LabellerSettings:
    """Settings to train on up to ``sample_pages`` pages (max ``sample_bytes``) and ``composed_pages`` synthetic ones."""

    sample_pages: int = 256
    sample_bytes: int = 256 << 10
    composed_pages: int = 2048
    epochs: int = 4


def fit_labeller(
    pages: DataFrame,
    settings: LabellerSettings = LabellerSettings(),
    labelled_pages: Sequence[LabelledPage] = (),
) -> BlockLabeller:
    """Train on a bounded sample of pages, synthetic pages built from its text, and any hand-labelled pages."""
    html_df = pages.select(text_or_empty("html").alias("html"))
    sample_df = bounded_sample(
        html_df, settings.sample_pages, octet_length("html") <= settings.sample_bytes
    )
    parsed_pages = [extract_blocks(row.html) for row in sample_df.collect()]
    generator = SyntheticPageGenerator(
        [
            word
            for blocks in parsed_pages
            for block in blocks
            if not block.linked
            for word in block.text.split()
        ]
    )
    synthetic_pages = [generator.page() for _ in range(settings.composed_pages)]
    return BlockLabeller.fit(
        [
            *filter(
                None,
                [*labelled_pages, *map(self_labelled, parsed_pages), *synthetic_pages],
            )
        ],
        settings.epochs,
    )


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and ``text`` (article blocks in page order, separated by blank lines).

    The text is empty if the HTML is null or has no article. Pages are never truncated, malformed
    markup is parsed as far as a browser would parse it, and each row is processed independently.
    """
    broadcast_model = BroadcastModel(pages.sparkSession, labeller)
    text = apply_kernel(
        lambda: partial(extract, broadcast_model.load()),
        "string",
        text_or_empty("html"),
    )
    return pages.select("page_id", "url", text.alias("text"))


def extract(labeller: BlockLabeller, html: pa.Array) -> pa.Array:
    """Return the main text of each page."""
    pages = [extract_blocks(page) for page in html.to_pylist()]
    labels = iter(labeller.label(pages).tolist())
    article_blocks = (
        compress(blocks, list(islice(labels, len(blocks)))) for blocks in pages
    )
    return pa.array(
        ["\n\n".join(block.text for block in blocks) for blocks in article_blocks],
        pa.string(),
    )
