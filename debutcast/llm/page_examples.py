"""Generate training data for the block labeller without manual annotation.

Pages whose markup identifies the article are weakly labelled from that markup. Their text is also
used to fill synthetic layouts, many without such markup, whose labels are known by construction.
These teach the labeller to use links, wording and neighbouring blocks as signals too.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from debutcast.llm.html_blocks import Block, path_tokens

LabelledPage = list[tuple[Block, bool]]


class Region(NamedTuple):
    """A page region with its semantic HTML ``tag``, common class ``names`` and typical ``phrases``."""

    tag: str
    names: str
    phrases: str = ""


# Common markup conventions for the article and each type of boilerplate.
ARTICLE = Region("article", "article content post entry story main text body prose")
HEADER = Region(
    "header",
    "header masthead banner topbar branding logo",
    "Skip to content|Sign in|Log in|Search",
)
MENU = Region(
    "nav",
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar",
    "Home|About|Contact|Next",
)
NOTICE = Region(
    "dialog",
    "cookie cookies consent gdpr notice alert modal popup overlay dialog paywall disclaimer",
    "We use cookies to improve your experience.|Accept all|"
    "By continuing to use this site you accept our cookie policy.",
)
ADVERT = Region(
    "aside",
    "ad ads advert advertisement adsbygoogle sponsor sponsored promo",
    "Advertisement|Sponsored|Buy now",
)
SIDEBAR = Region(
    "aside",
    "sidebar side aside widget related recommended popular trending teaser complementary rail",
    "Related articles|Most read|You may also like|Read more",
)
SHARING = Region(
    "footer",
    "share sharing social tags byline meta",
    "Share this:|Share on Facebook|Tags:|Posted by",
)
FORM = Region(
    "form",
    "newsletter subscribe signup login search form",
    "Subscribe to our newsletter|Your email address|Submit",
)
COMMENTS = Region(
    "aside",
    "comment comments discussion replies reply responses respond disqus",
    "Comments|12 comments|Reply|Leave a reply|says:|wrote:|2 days ago",
)
FOOTER = Region(
    "footer",
    "footer foot contentinfo copyright colophon legal",
    "© 2024 All rights reserved.|Copyright ©|Privacy policy|Terms of use",
)
BOILERPLATE_REGIONS = (
    HEADER,
    MENU,
    NOTICE,
    ADVERT,
    SIDEBAR,
    SHARING,
    FORM,
    COMMENTS,
    FOOTER,
)

# Layout-only class names, and fallback text for synthetic pages when the corpus provides none.
LAYOUT_CLASS_NAMES = "wrapper container inner row col grid box block page site area section item list content main text body"
FILLER_TEXT = "the council met on a wet morning to discuss plans for the old bridge and heard from those who use it."

_ARTICLE_PATH_TOKENS = {"<article", "<main"}
_BOILERPLATE_PATH_TOKENS = set().union(
    *(path_tokens(region.tag, region.names) for region in BOILERPLATE_REGIONS)
)


def self_labelled(blocks: Sequence[Block]) -> LabelledPage | None:
    """Label a page's blocks from its markup, or return None if the markup identifies no article."""

    def is_article(block: Block) -> bool:
        allowed_tokens = {"<header", "header"} if block.tag == "h1" else set()
        return (
            bool(block.path & _ARTICLE_PATH_TOKENS)
            and block.path & _BOILERPLATE_PATH_TOKENS <= allowed_tokens
            and block.linked < 0.8
        )

    labels = [is_article(block) for block in blocks]
    return list(zip(blocks, labels)) if any(labels) else None


class SyntheticPageGenerator:
    """Generates labelled pages with random layouts, using text spans sampled from ``words``."""

    def __init__(self, words: Sequence[str], seed: int = 0):
        self._words = [*words, *FILLER_TEXT.split() * 20]
        self._random = random.Random(seed)
        self._style = "tags"

    def page(self) -> LabelledPage:
        """Generate a page whose regions are marked by semantic ``tags``, by class ``names``, or not at all."""
        choice, chance = self._random.choice, self._chance
        self._style = choice(["tags", "names", "unmarked"])
        root_path = self._wrapped(frozenset({"<form"} if chance(0.05) else ()))
        main_path = self._wrapped(
            root_path | {"<main"}
            if self._style == "tags" and chance(0.5)
            else root_path
        )
        boilerplate_prob = choice([0.0, 0.3, 0.6, 0.6, 0.9])

        def sample_boilerplate(path: frozenset[str], *regions: Region) -> LabelledPage:
            return [
                (block, False)
                for region in regions
                if chance(boilerplate_prob)
                for block in self._surrounding(path, region)
            ]

        page = sample_boilerplate(
            root_path, NOTICE, HEADER, MENU, ADVERT
        ) + sample_boilerplate(
            choice([root_path, main_path]), choice([SIDEBAR, MENU, FORM])
        )
        if not page or chance(0.95):
            page += self._article(main_path, boilerplate_prob)
        page += sample_boilerplate(
            choice([root_path, main_path]), SHARING, COMMENTS, SIDEBAR, FORM, ADVERT
        )
        return page + sample_boilerplate(root_path, FOOTER, NOTICE)

    def _article(
        self, parent_path: frozenset[str], boilerplate_prob: float
    ) -> Iterator[tuple[Block, bool]]:
        choice, chance = self._random.choice, self._chance
        path = self._entered(parent_path, ARTICLE) if chance(0.85) else parent_path
        body_path = self._wrapped(path)
        max_words = choice([8, 25, 60, 120])
        if chance(0.8):
            heading_path = (
                path | {choice(["<header", "header"])}
                if path & _ARTICLE_PATH_TOKENS and chance(0.4)
                else path
            )
            yield self._block(heading_path, "h1", self._prose(2, 12)), True
        for _ in range(choice([1, 1, 2, 3, 5, 8, 14])):
            if chance(0.15):
                yield self._block(
                    body_path, choice(["h2", "h3", "h4"]), self._prose(1, 8)
                ), True
            tag = choice(["p"] * 6 + ["div", "blockquote", "pre", "td", "body"])
            link_density = choice([0, 0, 0, 0.05, 0.3])
            yield self._block(
                body_path, tag, self._prose(1, max_words), link_density
            ), True
            # Mix in boilerplate phrases so that wording does not override explicit article markup.
            if path & _ARTICLE_PATH_TOKENS and chance(0.25):
                yield self._block(
                    body_path,
                    "p",
                    choice(choice(BOILERPLATE_REGIONS).phrases.split("|")),
                ), True
            if chance(0.15):
                parent_tag, tag = choice(
                    [
                        ("ul", "li"),
                        ("ol", "li"),
                        ("table", "td"),
                        ("dl", "dd"),
                        ("figure", "figcaption"),
                    ]
                )
                for _ in range(self._random.randint(1, 4)):
                    yield self._block(
                        body_path | {f"<{parent_tag}"}, tag, self._prose(1, 14)
                    ), True
            if self._style != "unmarked" and chance(boilerplate_prob / 4):
                yield from (
                    (block, False)
                    for block in self._surrounding(
                        body_path, choice(BOILERPLATE_REGIONS[1:])
                    )
                )

    def _surrounding(
        self, parent_path: frozenset[str], region: Region
    ) -> Iterator[Block]:
        choice, chance = self._random.choice, self._chance
        path = self._wrapped(self._entered(parent_path, region))
        phrases = region.phrases.split("|")
        # Without markup, links and wording are the only signals that identify a region.
        phrase_prob = 1.0 if self._style == "unmarked" else 0.4
        if region is not MENU:
            if region in (COMMENTS, SIDEBAR) and self._style == "tags" and chance(0.3):
                path |= {"<article"}
            for i in range(self._random.randint(1, 4 if region is COMMENTS else 2)):
                phrase_tag = choice(
                    ["label", "button"]
                    if region is FORM
                    else ["div", "p", "h2", "h3", "h4", "button"]
                )
                if chance(0.4 if i else phrase_prob):
                    yield self._block(
                        path,
                        phrase_tag,
                        f"{choice(phrases)} {self._prose(0, 3)}".strip(),
                    )
                if region is HEADER:
                    yield self._block(
                        path,
                        choice(["h1", "div", "p"]),
                        self._prose(1, 6),
                        choice([0, 1]),
                    )
                elif region is COMMENTS or phrase_prob < 1:
                    yield self._block(
                        path,
                        choice(["p", "p", "div", "li"]),
                        self._prose(1, choice([10, 30, 90])),
                    )
        if region is MENU or (
            region in (HEADER, SIDEBAR, SHARING, FOOTER) and chance(0.6)
        ):
            parent_tag, tag = choice(
                [
                    ("ul", "li"),
                    ("ul", "li"),
                    ("div", "div"),
                    ("div", "p"),
                    ("table", "td"),
                ]
            )
            for _ in range(self._random.randint(1, 6)):
                text = (
                    choice(phrases) if chance(0.2) else self._prose(1, choice([2, 9]))
                )
                yield self._block(
                    path | {f"<{parent_tag}"},
                    tag,
                    text,
                    choice([1, 1, 1, 0.8] if chance(phrase_prob + 0.5) else [0]),
                )

    def _entered(self, path: frozenset[str], region: Region) -> frozenset[str]:
        choice = self._random.choice
        if self._style == "unmarked":
            return path | {"<div"}
        if self._style == "tags" and self._chance(0.6):
            return path | path_tokens(
                region.tag, choice(region.names.split()) if self._chance(0.3) else ""
            )
        return path | path_tokens(
            choice(["div", "div", "section"]), choice(region.names.split())
        )

    def _wrapped(self, path: frozenset[str]) -> frozenset[str]:
        while self._chance(0.35):
            class_name = (
                ""
                if self._style == "unmarked"
                else self._random.choice(LAYOUT_CLASS_NAMES.split())
            )
            path |= path_tokens(
                self._random.choice(["div", "div", "div", "section", "table"]),
                class_name,
            )
        return path

    def _block(
        self, path: frozenset[str], tag: str, text: str, link_density: float = 0.0
    ) -> Block:
        style_tokens = (
            {self._random.choice(["<b", "<em", "<span"])}
            if self._chance(0.1)
            else set()
        )
        inline_tokens = {"<a"} if link_density == 1 else style_tokens
        return Block(
            text, link_density, tag, path | inline_tokens | ({f"<{tag}"} - {"<body"})
        )

    def _prose(self, min_words: int, max_words: int) -> str:
        num_words = self._random.randint(min_words, max_words)
        start = self._random.randrange(len(self._words) - num_words)
        return " ".join(self._words[start : start + num_words])

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
