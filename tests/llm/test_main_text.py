from __future__ import annotations

import html
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from debutcast.llm.html_blocks import extract_blocks
from debutcast.llm.main_text import (
    LabellerSettings,
    extract,
    fit_labeller,
    extract_main_text,
)
from debutcast.llm.page_examples import SyntheticPageGenerator
from tests.llm.corpus import as_multiset, documents, generate_text

SCHEMA = "page_id bigint, url string, html string"

# The article, page layouts and reader comments are synthetic test data.
STORY = [
    "Ferry service returns",
    "The harbour ferry will run again from March, after two winters in which islanders had to rely on a small launch.",
    "Fares stay the same.",
    "Engineers replaced both engines & the ramp, and the operator says that crossings will now take twenty minutes.",
]
BODY = f"<h1>{STORY[0]}</h1>" + "".join(
    f"<p>{html.escape(text)}</p>" for text in STORY[1:]
)
LINKS = "<ul><li><a href=/>Home</a><li><a href=/n>Local news</a><li><a href=/s>Sport</a></ul>"
READER_COMMENT = "<p>I took that boat every day for years and I am very glad to hear that it is finally coming back.</p>"
LAYOUTS = {
    "tags": f"""<header><h1>Island Post</h1><nav>{LINKS}</nav></header><main><article>{BODY}
        <aside>Half price on all garden furniture, this week only.</aside>
        <footer>Filed under transport</footer></article>
        <section id=comments><article>{READER_COMMENT}</article></section></main><form><label>Email</label></form>
        <footer><p>Island Post is published by a small cooperative.</p></footer>""",
    "names": f"""<body class="has-sidebar"><div class="cookieBanner">This site stores small files on your device.</div>
        <div id=topmenu class=menu>{LINKS}</div><div class="wrap with-sidebar"><div class="entry-content">{BODY}
        <div class="ad-slot">Learn a language in three weeks.</div></div><div class="comment-list">{READER_COMMENT}</div>
        <div class=sidebar><h3>Weather</h3><p>Rain in the morning, clearing later.</p></div></div>""",
    "unmarked": f"""<div class=x1>{LINKS}</div><div class=x2>{BODY}</div>
        <div class=x3><h3>12 comments</h3>{READER_COMMENT}</div>
        <div class=x4>&copy; 2031 Island Post. All rights reserved.</div>""",
    "bare": BODY,
}


@pytest.fixture(scope="module")
def pages(spark, large_dir):
    return spark.read.parquet(f"{large_dir}/pages.parquet")


@pytest.fixture(scope="module")
def labeller(pages):
    return fit_labeller(pages)


@pytest.mark.parametrize(
    "markup, texts",
    [
        ("<p>a &amp;\n b&nbsp;&#99;<br>d<b>e</b><p>f", ["a & b c de", "f"]),
        (
            '<title>t</title><script>var t="</p>";</script><style>p{}</style><!-- c -->a<div hidden>b</div>',
            ["a"],
        ),
        (
            "<ul><li>a<li>b</ul></span></div>1 < 2<![odd]> <![if x]>c",
            ["a", "b", "1 < 2 c"],
        ),
        ("<div>" * 5000 + "deep &#" + "9" * 5000 + ";", ["deep \ufffd"]),
        (
            "<ul><li hidden>a<li>b</ul><p style='display: none'>c<p>d<svg><text>e</text></svg>f",
            ["b", "df"],
        ),
        (" \n", []),
    ],
    ids=["references", "unseen", "broken", "extreme", "hidden", "blank"],
)
def test_extract_blocks_returns_visible_text(markup, texts):
    assert [block.text for block in extract_blocks(markup)] == texts


def test_unclosed_tags_do_not_leak_into_later_paths():
    ad, article, footer = extract_blocks(
        "<article><p class=ad><b>x<p>y</article><footer>z"
    )
    assert ("ad" in ad.path, article.path, footer.path) == (
        True,
        {"<article", "<p"},
        {"<footer"},
    )


def test_gradient_matches_finite_differences(labeller):
    generator = SyntheticPageGenerator([], seed=5)
    rng = np.random.default_rng(0)
    examples = [generator.page() for _ in range(4)]
    weights = labeller.weights.holding(rng.normal(0, 0.3, len(labeller.weights.flat)))
    model = replace(labeller, weights=weights)
    gradient = weights.holding(np.zeros_like(weights.flat))
    features = model.features([[block for block, _ in page] for page in examples])
    labels = np.array([label for page in examples for _, label in page])
    model.logits(features, labels, gradient)
    for name in weights.layout:
        perturbation = rng.normal(0, 1e-6, weights[name].shape)
        losses = []
        for step in (1, -2):
            weights[name][:] += step * perturbation
            losses.append(
                np.logaddexp(0, np.where(labels, -1, 1) * model.logits(features)).mean()
            )
        predicted_delta = (gradient[name] * perturbation).sum()
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            predicted_delta, rel=1e-2, abs=1e-14
        ), name


def test_extracts_exact_article_text_beyond_training_sample(pages, labeller):
    def extract_article_text(markup):
        parts = re.split(
            r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", part)).split())
                    for part in parts
                ),
            )
        )

    assert as_multiset(extract_main_text(pages, labeller)) == as_multiset(
        (row.page_id, row.url, extract_article_text(row.html))
        for row in pages.collect()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(labeller, layout):
    assert extract(labeller, pa.array([LAYOUTS[layout]])).to_pylist() == [
        "\n\n".join(STORY)
    ]


def test_block_label_depends_on_surrounding_blocks(labeller):
    in_article, in_comments = extract(
        labeller, pa.array([f"<div>{BODY}{READER_COMMENT}</div>", LAYOUTS["unmarked"]])
    ).to_pylist()
    assert "that boat" in in_article and "that boat" not in in_comments


def test_returns_text_for_every_edge_case_page(spark, labeller):
    paragraphs = [generate_text(seed, 12).replace("\n", " ") for seed in range(15_000)]
    long_page = "<article><p>" + "<p>".join(paragraphs)
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", BODY),
        (2, "u", BODY),
        (3, "u", f"<nav>{LINKS}"),
        (4, "u", long_page),
    ]
    expected_texts = [
        "",
        "",
        "\n\n".join(STORY),
        "\n\n".join(STORY),
        "",
        "\n\n".join(paragraphs),
    ]
    result_df = extract_main_text(
        documents(spark, rows, SCHEMA).withColumnRenamed("key", "text"), labeller
    )
    assert as_multiset(result_df) == as_multiset(
        (*row[:2], text) for row, text in zip(rows, expected_texts)
    )


def test_empty_input_returns_no_rows(spark):
    pages_df = documents(spark, [], SCHEMA)
    assert extract_main_text(
        pages_df, fit_labeller(pages_df, LabellerSettings(composed_pages=32))
    ).isEmpty()
