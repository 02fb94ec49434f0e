"""Parse an HTML page into a sequence of visible text blocks, each with its ancestor tag path."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Standard HTML elements that are inline, void (no content), or whose content is not rendered as text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr picture q rp rt "
    "ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio canvas datalist iframe noscript object script select style svg template textarea title video".split()
)

# Form controls get their own blocks but do not implicitly close a paragraph.
CONTROL_TAGS = frozenset(["button", "input", "label"])

# Elements, besides paragraphs, that each start tag implicitly closes when their end tags are omitted.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Elements nested beyond the browser depth limit add no path tokens. Their text is still extracted.
MAX_PATH_DEPTH = 512

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes describe an element's state or topic rather than its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(has|with|no|is|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#([0-9]{100,});?")


class Block(NamedTuple):
    """A block's ``text``, link density (``linked``), enclosing ``tag`` and ancestor ``path`` tokens."""

    text: str
    linked: float
    tag: str
    path: frozenset[str]


class _Element(NamedTuple):
    tag: str
    block_tag: str
    path: frozenset[str]
    is_hidden: bool
    is_link: bool


def extract_blocks(html: str) -> list[Block]:
    """Extract blocks in document order, decoding character references and collapsing whitespace. Accepts any string."""
    parser = _BlockParser()
    parser.feed(
        _OVERLONG_CHARREF_PATTERN.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:8]};", html.removeprefix("\ufeff")
        )
    )
    parser.close()
    parser.end_block()
    return parser.blocks


def path_tokens(tag: str, attr_text: str = "") -> set[str]:
    """Return an element's path tokens: ``<tag`` plus each word of its class, id and role."""
    return {
        f"<{tag}",
        *(
            word.lower()
            for word in _NAME_WORD_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", attr_text)
            )
        ),
    }


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("", "body", frozenset(), False, False)]
        self._open_tags: Counter[str] = Counter()
        self._paths: dict[tuple[frozenset[str], str, str], frozenset[str]] = {}
        self._parts: list[str] = []
        self._linked_chars = 0
        # Depth and parent element of the block's shallowest text node. That element encloses the whole block.
        self._holder: tuple[int, _Element] | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if (
            tag not in INLINE_TAGS
            and tag not in HIDDEN_TAGS
            and tag not in CONTROL_TAGS
        ):
            while (
                innermost := self._open[-1].block_tag
            ) == "p" or innermost in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(innermost)
        if self._breaks_text(tag):
            self.end_block()
        if tag in VOID_TAGS:
            self._parts.append(" " if tag == "br" else "")
            return

        parent = self._open[-1]
        attributes = dict(attrs)
        attr_text = ""
        is_hidden = parent.is_hidden or tag in HIDDEN_TAGS
        if attributes:
            attr_text = " ".join(
                attributes.get(name) or ""
                for name in ("class", "id", "role", "itemprop")
            )
            is_hidden = (
                is_hidden
                or "hidden" in attributes
                or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
            )
        cache_key = parent.path, tag, attr_text
        if cache_key not in self._paths:
            self._paths[cache_key] = (
                parent.path | path_tokens(tag, attr_text)
                if len(self._open) < MAX_PATH_DEPTH
                else parent.path
            )
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        block_tag = parent.block_tag if tag in INLINE_TAGS else tag
        self._open.append(
            _Element(tag, block_tag, self._paths[cache_key], is_hidden, is_link)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while True:
                closed_tag = self._open.pop().tag
                self._open_tags[closed_tag] -= 1
                if closed_tag == tag:
                    break
        if self._breaks_text(tag):
            self.end_block()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.is_hidden:
            return
        self._parts.append(data)
        if element.is_link:
            self._linked_chars += len(data.strip())
        if (
            data
            and not data.isspace()
            and (self._holder is None or len(self._open) < self._holder[0])
        ):
            self._holder = len(self._open), element

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse any section starting with ``<![`` as a comment, as browsers do."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush any buffered text into a new block."""
        if self._holder:
            text = " ".join("".join(self._parts).split())
            element = self._holder[1]
            self.blocks.append(
                Block(
                    text,
                    min(self._linked_chars / len(text), 1.0),
                    element.block_tag,
                    element.path,
                )
            )
        self._parts, self._linked_chars, self._holder = [], 0, None

    def _breaks_text(self, tag: str) -> bool:
        return (
            tag not in INLINE_TAGS
            and tag not in HIDDEN_TAGS
            and not self._open[-1].is_hidden
        )
