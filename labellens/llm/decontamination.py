"""Detect benchmark contamination, including items with substituted numbers, names or units.

Texts are normalised to templates: "Mia buys 12 kg of rice" becomes "NAME buys NUMBER UNIT of rice".
Template windows are joined on their hash, and the slots of windows that align with the same item
are then compared. A re-parameterised question substitutes values consistently, whereas an
unrelated text with the same template does not.

Documents are read once and never shuffled. A Bloom filter built from the benchmark windows drops
nearly all document windows, so few non-matching rows reach the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr

from labellens.llm.arrays import (
    list_array,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    record_batch,
)
from labellens.llm.exchange import Batches, map_blocks
from labellens.llm.frames import deduplicate_texts_by_id
from labellens.llm.summaries import BloomFilter
from labellens.llm.words import plain_words, windows
from labellens.operators.relational import broadcast_join_if_small
from labellens.runtime import checkpointed
from labellens.sources.workspace import workspace

LITERAL, NUMBER, NAME, UNIT = range(4)

# English words for numbers and for units of length, area, volume, mass, time, money and data.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen"""
_UNIT_WORDS = """mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres
    kilometer kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles mph
    acre acres hectare hectares ml l liter liters litre litres cup cups pint pints quart quarts
    gallon gallons mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton
    tons second seconds minute minutes hour hours day days week weeks month months year years cent
    cents dollar dollars euro euros yen percent degree degrees kb mb gb tb"""

# Common English sentence starters, listed so that they are not classified as names when capitalised.
_OPENING_WORDS = """a after all an and are as at before but by calculate can did do does each every
    find for from given he her his how i if in is it its let of on she so suppose that the their
    then there these they this to was we what when where which while who why with you"""


def _build_word_kind_lookup() -> pd.Series:
    words_by_kind = {NUMBER: _NUMBER_WORDS, UNIT: _UNIT_WORDS, LITERAL: _OPENING_WORDS}
    words = plain_words(pa.array(words_by_kind.values()))
    return pd.Series(np.repeat(list(words_by_kind), words.counts), words.hashes)


_WORD_KIND_LOOKUP = _build_word_kind_lookup()


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for template matching.

    Attributes:
        window: the number of tokens per window.
        min_window: the minimum item length in tokens. Items shorter than ``window`` are matched
            as a single window.
        min_literals: the minimum number of literal words for a template window to match on its
            own. An item with no such window must match on its entire template.
    """

    window: int = 10
    min_window: int = 6
    min_literals: int = 5


@dataclass(frozen=True)
class Templates:
    """A batch of tokenised texts: token kinds, token hashes and each text's start offset."""

    kinds: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Templates:
        """Tokenise texts and classify tokens. A name is an unlisted word with one leading capital.

        Adjacent numbers merge into one token, so 7, 1,250.5 and twenty-one fill the same slot.
        """
        words = plain_words(texts)
        first_chars = words.units[words.starts]
        lookup_indices = _WORD_KIND_LOOKUP.index.get_indexer(words.hashes)
        kinds = (words.is_upper(0) & ~words.is_upper(1)) * np.int8(NAME)
        kinds[(first_chars >= ord("0")) & (first_chars <= ord("9"))] = NUMBER
        kinds[lookup_indices >= 0] = _WORD_KIND_LOOKUP.to_numpy()[
            lookup_indices[lookup_indices >= 0]
        ]
        is_continuation = np.zeros(len(kinds) + 1, bool)
        is_continuation[1:-1] = (kinds[1:] == NUMBER) & (kinds[:-1] == NUMBER)
        is_continuation[words.offsets] = False
        token_starts = np.flatnonzero(~is_continuation[:-1])
        token_hashes = np.add.reduceat(words.hashes, token_starts)
        return cls(
            kinds[token_starts],
            token_hashes,
            np.searchsorted(token_starts, words.offsets),
        )

    def is_worded(self) -> np.ndarray:
        """Return a mask of texts with two or more distinct literals, to exclude lists of numbers."""
        is_literal = self.kinds == LITERAL
        row_ids = sizes_to_group_ids(np.diff(self.offsets))[is_literal]
        literal_hashes = self.values[is_literal]
        differs_from_previous = (row_ids[1:] == row_ids[:-1]) & (
            literal_hashes[1:] != literal_hashes[:-1]
        )
        return (
            np.bincount(
                row_ids[1:][differs_from_previous], minlength=len(self.offsets) - 1
            )
            > 0
        )

    def windows(
        self,
        ids: pa.Array,
        width: int,
        min_literals: int,
        bloom_filter: BloomFilter | None = None,
    ) -> Batches:
        """Yield each window verbatim and, if it has placeholders, also as a template.

        With ``bloom_filter``, the texts are documents and only windows that pass the filter are
        emitted. Without it, they are benchmark items, and ``needed`` is the number of an item's
        windows that must align in a document.
        """
        token_counts = np.diff(self.offsets)
        is_slot = (self.kinds == NAME) | (self.kinds == UNIT)
        literal_offsets = sizes_to_offsets(self.kinds == LITERAL)
        slot_offsets = sizes_to_offsets(is_slot)
        template_tokens = np.where(self.kinds == LITERAL, self.values, self.kinds)
        for verbatim, tokens in ((True, self.values), (False, template_tokens)):
            keys, row_ids, starts = windows(tokens, self.offsets, width)
            selected = (
                bloom_filter.passes(keys) if bloom_filter else np.arange(len(keys))
            )
            needs_full_match = np.zeros(len(token_counts), bool)
            if not verbatim:
                n_literals = (
                    literal_offsets[starts[selected] + width]
                    - literal_offsets[starts[selected]]
                )
                is_eligible = n_literals < width
                if not bloom_filter:
                    has_min_literals = n_literals >= min_literals
                    needs_full_match = self.is_worded()
                    needs_full_match[row_ids[has_min_literals]] = False
                    is_eligible &= has_min_literals | needs_full_match[row_ids]
                selected = selected[is_eligible]
            keys = keys[selected]
            row_ids = row_ids[selected]
            starts = starts[selected]
            n_slots = slot_offsets[starts + width] - slot_offsets[starts]
            slots = self.values[is_slot][concat_ranges(slot_offsets[starts], n_slots)]
            yield record_batch(
                id=ids.take(row_ids),
                key=keys,
                position=starts - self.offsets[row_ids],
                slots=list_array(sizes_to_offsets(n_slots), slots),
                verbatim=np.full(len(keys), verbatim),
                width=np.full(len(keys), width),
                n_tokens=token_counts[row_ids],
                needed=np.where(needs_full_match, token_counts - width + 1, 1)[row_ids],
            )


def _extract_windows(
    texts_df: DataFrame,
    widths: Sequence[int],
    min_literals: int,
    bloom_filter: BloomFilter | None = None,
) -> DataFrame:
    def extract_block_windows(block: pa.RecordBatch) -> Batches:
        templates = Templates.of(block["text"])
        for width in widths:
            yield from templates.windows(block["id"], width, min_literals, bloom_filter)

    schema = """id long, key long, position long, slots array<long>, verbatim boolean, width long,
        n_tokens long, needed long"""
    return map_blocks(texts_df.toDF("id", "text"), extract_block_windows, schema)


def _find_consistent_matches(window_matches_df: DataFrame) -> DataFrame:
    """Group matches by document, item and offset, and keep verbatim or consistent alignments."""
    offset = expr("position - item_position")
    alignments_df = window_matches_df.groupBy(
        col("id").alias("doc_id"), "item_id", offset
    ).agg(
        expr("array_size(collect_set(position)) AS n_windows"),
        expr("bool_or(verbatim) AS verbatim"),
        expr("min(needed) AS needed"),
        expr(
            "array_distinct(flatten(collect_list(arrays_zip(item_slots, slots)))) AS renamings"
        ),
    )
    distinct_counts = (
        f"array_size(array_distinct(renamings.{side}))"
        for side in ("item_slots", "slots")
    )
    is_one_to_one = f"least({', '.join(distinct_counts)}) = array_size(renamings)"
    valid_df = alignments_df.where(
        f"verbatim OR (n_windows >= needed AND {is_one_to_one})"
    )
    return valid_df.groupBy("doc_id", "item_id").agg(
        F.sum("n_windows").alias("n_windows"), bool_or("verbatim").alias("verbatim")
    )


def find_benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Return ``(doc_id, item_id, n_windows, verbatim)`` for each item found in a document.

    Case and punctuation are ignored. An item matches if any window matches exactly, as flagged by
    ``verbatim``, or if template windows match and their names and units map one to one across all
    of them. Numbers are unconstrained, since equal values need not refer to the same quantity. If
    no window of an item has ``min_literals`` literal words, all its windows must match. If it also
    has fewer than two distinct literal words, it can only match verbatim.

    Null and empty texts never match, nor do items with a null id or fewer than ``min_window``
    tokens. Duplicate items count once. Documents with a null id are dropped, duplicate ids keep
    the maximum text value, and other columns are ignored.

    Args:
        benchmark_df: benchmark items with an integer ``item_id`` and a ``text`` column.
    """
    items_df = (
        benchmark_df.selectExpr("bigint(item_id)", "string(text)").dropna().distinct()
    )
    with workspace(docs_df.sparkSession) as ws:
        all_widths = range(settings.min_window, settings.window + 1)
        item_windows_df = _extract_windows(items_df, all_widths, settings.min_literals)
        item_windows_df = ws.store(
            item_windows_df.where(f"width = least(n_tokens, {settings.window})")
        )
        widths = [
            row.width for row in item_windows_df.select("width").distinct().collect()
        ]
        bloom_filter = BloomFilter.of(item_windows_df, "key")
        doc_windows_df = _extract_windows(
            deduplicate_texts_by_id(docs_df),
            widths,
            settings.min_literals,
            bloom_filter,
        )
        doc_windows_df = ws.store(
            doc_windows_df.select("id", "key", "position", "slots", "verbatim")
        )
        lookup_df = item_windows_df.selectExpr(
            "key",
            "id AS item_id",
            "position AS item_position",
            "slots AS item_slots",
            "needed",
        )
        return checkpointed(
            _find_consistent_matches(
                broadcast_join_if_small(doc_windows_df, lookup_df, ["key"])
            )
        )


def flag_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, and matched item and window counts for each document.

    ``reparameterised`` flags documents in which an item matched only by template. Matching follows
    `find_benchmark_matches`; with an empty benchmark, no document is contaminated.
    """
    match_stats = find_benchmark_matches(docs_df, benchmark_df, settings).groupBy(
        "doc_id"
    )
    match_stats = match_stats.agg(
        count("*").alias("n_items"),
        F.sum("n_windows").alias("n_windows"),
        expr("NOT bool_and(verbatim) AS reparameterised"),
    )
    doc_ids_df = docs_df.selectExpr("bigint(doc_id) AS doc_id").dropna().distinct()
    flags_df = doc_ids_df.join(match_stats, "doc_id", "left").fillna(0).fillna(False)
    return flags_df.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "* EXCEPT (doc_id)"
    )
