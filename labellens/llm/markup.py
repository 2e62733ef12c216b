"""Parse HTML into a flat sequence of tag and text tokens, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# Token kinds other than tag names: body text, link text, and a placeholder for removed boilerplate.
TEXT, LINK_TEXT, FURNITURE = "#text", "#link", "#furniture"

# HTML elements grouped by how they are handled.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q "
    "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr button svg".split()
)
PROSE_TAGS = frozenset(
    "blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td "
    "th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_RENDERED_TAGS = (
    "iframe",
    "noscript",
    "script",
    "style",
    "template",
    "textarea",
    "title",
)
_SIBLING_CLOSED_TAGS = frozenset(("dd", "dt", "li", "td", "th", "tr"))

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply share sidebar signup social sponsor sponsored subscribe widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        |[!?][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?|\Z", re.IGNORECASE)
    for name in _NON_RENDERED_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S+")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Token(NamedTuple):
    """A tag or text node, with its starting character offset in the page."""

    kind: str
    position: int
    text: str = ""
    words: int = 0


@dataclass(frozen=True)
class ParsedPage:
    """A tokenised page, split into candidate content and boilerplate.

    Attributes:
        tokens: the candidate content tokens.
        furniture: the tokens of elements marked as boilerplate, such as menus and adverts.
        declared: the character range inside the page's article or main element, if any.
    """

    tokens: list[Token]
    furniture: list[Token]
    declared: range | None


@dataclass
class _Element:
    name: str
    role: str
    first: int
    last: int = -1


def _classify_element(name: str, attributes: str, in_article: bool) -> str:
    """Classify a start tag as ``furniture`` (boilerplate), ``article``, ``main`` or ``""``."""
    hints = {name} & _BOILERPLATE_TAGS
    if attributes and name not in ("html", "body", "main"):
        attr_values = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        identifiers = " ".join(
            attr_values.get(key, "") for key in ("class", "id", "role")
        )
        parts = _NAME_PART_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", identifiers))
        hints |= _BOILERPLATE_KEYWORDS & {part.lower() for part in parts}
        if "hidden" in attr_values or "display:none" in attr_values.get(
            "style", ""
        ).replace(" ", ""):
            return "furniture"
        if attr_values.get("role") == "main":
            return "main"
    # A header inside an article contains the headline, so it is not boilerplate.
    if hints - {"header"} if in_article else hints:
        return "furniture"
    return name if name in ("article", "main") else ""


class _PageParser:
    """Collects a page's tokens and the token range of each element that has a role."""

    def __init__(self, html: str) -> None:
        self.tokens: list[Token] = []
        self.elements: list[_Element] = []
        self._open: list[_Element] = []
        self._depth: Counter[str] = Counter()
        position = 0
        while tag := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : tag.start()], position)
            position, name = tag.end(), (tag[2] or "").lower()
            if name in _END_TAG_PATTERNS:
                if not tag[1] and not tag[3].endswith("/"):
                    position = _END_TAG_PATTERNS[name].search(html, position).end()
            elif tag[1]:
                self.tokens.append(Token(name, tag.start()))
                self._close(name)
            elif name:
                self._start(name, tag[3], tag.start())
        self._add_text(html[position:], position)
        self.tokens.append(Token("html", len(html)))
        while self._open:
            self._close(self._open[-1].name)

    def _add_text(self, raw_text: str, position: int) -> None:
        if text := unescape(raw_text):
            kind = LINK_TEXT if self._depth["a"] else TEXT
            self.tokens.append(Token(kind, position, text, len(text.split())))

    def _start(self, name: str, attributes: str, position: int) -> None:
        if name not in INLINE_TAGS and name not in _VOID_TAGS:
            self._close("p")
        if name in _SIBLING_CLOSED_TAGS and self._open and self._open[-1].name == name:
            self._close(name)
        if name not in _VOID_TAGS and not attributes.endswith(('"/', "'/", " /")):
            role = _classify_element(name, attributes, self._depth["article"] > 0)
            self._open.append(_Element(name, role, len(self.tokens)))
            self._depth[name] += 1
            if role:
                self.elements.append(self._open[-1])
        self.tokens.append(Token(name, position))

    def _close(self, name: str) -> None:
        depth = self._depth[name]
        while depth and self._depth[name] == depth:
            element = self._open.pop()
            element.last = len(self.tokens) - 1
            self._depth[element.name] -= 1


def parse_page(html: str) -> ParsedPage:
    """Tokenise a page, decoding HTML entities and dropping scripts, styles and comments.

    Each boilerplate element is replaced by one placeholder token. An element that contains the
    headline and most of the page's words is kept as a wrapper, regardless of its class or id.
    """
    parser = _PageParser(html)
    tokens = parser.tokens
    cumulative_words = [0, *accumulate(token.words for token in tokens)]
    cumulative_headlines = [
        0,
        *accumulate(token.kind in ("h1", "main") for token in tokens),
    ]
    content_tokens = []
    boilerplate_tokens = []
    articles = []
    cursor = 0
    for element in parser.elements:
        start, end = element.first, element.last + 1
        word_count = cumulative_words[end] - cumulative_words[start]
        if start < cursor or not word_count:
            continue
        is_wrapper = (
            cumulative_headlines[end] > cumulative_headlines[start]
            and 2 * word_count > cumulative_words[-1]
        )
        if element.role != "furniture":
            inner_span = range(tokens[start].position + 1, tokens[end - 1].position)
            articles.append((element.role == "article", word_count, inner_span))
        elif element.name == "header" or not is_wrapper:
            kind = "span" if element.name in INLINE_TAGS else FURNITURE
            content_tokens += [
                *tokens[cursor:start],
                Token(kind, tokens[start].position),
            ]
            boilerplate_tokens += tokens[start:end]
            cursor = end
    article_span = (
        max(articles, key=lambda article: article[:2])[2] if articles else None
    )
    return ParsedPage(
        content_tokens + tokens[cursor:], boilerplate_tokens, article_span
    )


def render_plain_text(tokens: list[Token]) -> str:
    """Render one line per block of text, with whitespace collapsed. A ``<br>`` ends a block."""
    lines: list[list[str]] = [[]]
    for token in tokens:
        if token.text:
            lines[-1].append(token.text)
        elif token.kind not in INLINE_TAGS:
            lines.append([])
    return "\n".join(
        filter(None, (" ".join("".join(line).split()) for line in lines if line))
    )
