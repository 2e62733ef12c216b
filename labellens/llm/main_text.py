"""Extract a web page's main text as its maximum-scoring subsequence (Pasternack and Roth, 2009).

Words have positive scores and tags negative ones, so the highest-scoring contiguous token span is
the region with the most prose. Each token feature is weighted by how often it falls inside the
content of labelled pages. Training uses one map-side aggregation; extraction needs no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from labellens.llm.exchange import Batches, map_blocks
from labellens.llm.markup import (
    FURNITURE,
    INLINE_TAGS,
    LINK_TEXT,
    PROSE_TAGS,
    TEXT,
    Token,
    render_plain_text,
    parse_page,
)

# A token's position relative to the article element, if the page has one. Fitted weights treat
# tokens outside the element as UNDECLARED, so they can extend or replace the article's span.
UNDECLARED = "undeclared"
INSIDE = "inside"
OUTSIDE = "outside"

# Tags that are neither inline nor prose tags share one weight, which bounds the model size.
LAYOUT_KIND = "#layout"

# Prior probabilities that a token is content, and the strength of the prior in tokens.
_PRIOR_BY_ZONE = {INSIDE: 0.999, OUTSIDE: 0.001}
_PRIOR_BY_KIND = {
    **dict.fromkeys(INLINE_TAGS | PROSE_TAGS, 0.95),
    **{TEXT: 0.9, LINK_TEXT: 0.2, "a": 0.7, FURNITURE: 0.3, LAYOUT_KIND: 0.3},
}
_PRIOR_PSEUDOCOUNT = 20


class TokenFeature(NamedTuple):
    """The attributes that determine a token's weight.

    ``by_prose`` distinguishes lists and links in body text from those in menus.
    """

    zone: str
    kind: str
    by_prose: bool


@dataclass(frozen=True)
class TokenWeights:
    """Token scoring model. Without counts it uses only the priors, which rely on the markup.

    Attributes:
        counts: the content token count and total token count for each feature.
        tag_cost: the penalty, in content words, for a tag that never appears in content.
    """

    counts: dict[TokenFeature, tuple[int, int]] = field(default_factory=dict)
    tag_cost: float = 6.0

    def weight(self, feature: TokenFeature) -> float:
        """Return the score of one word (positive) or one tag (negative)."""
        content_count, total_count = self.counts.get(feature, (0, 0))
        prior = _PRIOR_BY_ZONE.get(feature.zone) or _PRIOR_BY_KIND[feature.kind]
        content_prob = (content_count + prior * _PRIOR_PSEUDOCOUNT) / (
            total_count + _PRIOR_PSEUDOCOUNT
        )
        return (
            content_prob
            if feature.kind in (TEXT, LINK_TEXT)
            else self.tag_cost * (content_prob - 1)
        )


def _extract_features(
    tokens: list[Token], article_span: range | None, outside_zone: str = UNDECLARED
) -> Iterator[tuple[int, TokenFeature, int]]:
    """Yield the index, feature and word count (1 for a tag) of each non-blank token."""
    non_blank = [
        (index, token)
        for index, token in enumerate(tokens)
        if token.words or not token.text
    ]
    is_prose = [False, False, *(token.kind == TEXT for _, token in non_blank)]
    for centre, (index, token) in enumerate(non_blank, 2):
        if article_span is None:
            zone = UNDECLARED
        else:
            zone = INSIDE if token.position in article_span else outside_zone
        kind = token.kind if token.kind in _PRIOR_BY_KIND else LAYOUT_KIND
        yield index, TokenFeature(
            zone, kind, any(is_prose[centre - 2 : centre + 3])
        ), token.words or 1


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first slice with the maximum sum, or an empty slice if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, index + 1)
            best_sum = running_sum
    return best_slice


def extract_page_text(html: str | None, weights: TokenWeights) -> str:
    """Return the text of a page's highest-scoring token span."""
    page = parse_page(html or "")
    outside_zone = UNDECLARED if weights.counts else OUTSIDE
    features = list(_extract_features(page.tokens, page.declared, outside_zone))
    best_span = features[
        find_max_subarray(
            size * weights.weight(feature) for _, feature, size in features
        )
    ]
    return (
        render_plain_text(page.tokens[best_span[0][0] : best_span[-1][0] + 1])
        if best_span
        else ""
    )


def label_by_markup(pages: DataFrame, max_pages: int = 10_000) -> DataFrame:
    """Derive weak labels for `fit_weights` from markup when no manual labels are available.

    Samples about ``max_pages`` pages by a hash of ``page_id`` and keeps those with content in an
    ``<article>`` or ``<main>`` element.
    """

    def label_block(block: pa.RecordBatch) -> Batches:
        rows = [
            {
                "html": html,
                "content_start": article_span.start,
                "content_end": article_span.stop,
            }
            for html in block["html"].drop_null().to_pylist()
            if (article_span := parse_page(html).declared)
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    is_sampled = pmod(xxhash64("page_id"), lit(max(pages.count(), 1))) < max_pages
    schema = "html string, content_start long, content_end long"
    return map_blocks(
        pages.filter(is_sampled).select("html"), label_block, schema, "html"
    )


def fit_weights(labelled_pages: DataFrame) -> TokenWeights:
    """Fit token weights from ``html`` labelled with ``content_start`` and ``content_end``.

    Both are zero-based character offsets, and the end is exclusive. Every page, including its
    boilerplate, also contributes to the weights for pages without an article element. Rows with a
    null in any of these columns are ignored.
    """

    def count_features(block: pa.RecordBatch) -> Batches:
        total_counts: Counter[TokenFeature] = Counter()
        content_counts: Counter[TokenFeature] = Counter()
        for html, start, end in zip(*block.to_pydict().values()):
            page = parse_page(html)
            for article_span in {page.declared, None}:
                for index, feature, size in _extract_features(
                    page.tokens, article_span
                ):
                    total_counts[feature] += size
                    content_counts[feature] += size * (
                        start <= page.tokens[index].position < end
                    )
            for _, feature, size in _extract_features(page.furniture, None):
                total_counts[feature] += size
        rows = [
            (*feature, content_counts[feature], count)
            for feature, count in total_counts.items()
        ]
        yield pa.record_batch(
            list(zip(*rows)), [*TokenFeature._fields, "content", "seen"]
        )

    valid_pages = labelled_pages.select("html", "content_start", "content_end").dropna()
    schema = "zone string, kind string, by_prose boolean, content long, seen long"
    counts = (
        map_blocks(valid_pages, count_features, schema, "html")
        .groupBy(*TokenFeature._fields)
        .sum()
        .collect()
    )
    return TokenWeights(
        {
            TokenFeature(*feature): (content, total)
            for *feature, content, total in counts
        }
    )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Replace each row's ``html`` with its main ``text``: one line per block, in page order.

    Returns one row per input row, including duplicates. Pages that are null, empty or have no
    content give an empty string. Ties go to the earliest span. Other columns pass through, but an
    existing ``text`` column is overwritten.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py(), weights) for html in html_batch],
            pa.string(),
        )

    return pages.withColumn("text", extract("html")).drop("html")
