"""Tokenise a block of texts into flat arrays of word offsets and hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from labellens.llm.arrays import sizes_to_offsets, sizes_to_group_ids, concat_ranges
from labellens.llm.hashing import combine_hashes, hash_slices, hash_windows

# SQL regex that matches the same words as `spaced_words`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sentinel hashes for the start-of-text and end-of-text tokens.
TEXT_START, TEXT_END = 1, 2


def _fold_case(character: str) -> int:
    return ord(character.lower()[0]) if character.isalnum() else 0


# Maps each UTF-16 code unit to its lower case, or to 0 if it is not alphanumeric.
_CASE_FOLD_TABLE = np.array([_fold_case(chr(unit)) for unit in range(2**16)], np.uint16)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, concatenated into flat arrays.

    Attributes:
        units: The texts' code units, with one space after each text.
        starts, ends: The start and end offsets of each word in ``units``.
        hashes: The hash of each word.
        offsets: The index of each text's first word, followed by the total word count.
    """

    units: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def is_upper(self, position: int) -> np.ndarray:
        """Return whether each word from `plain_words` has an upper-case letter at ``position``."""
        units = self.units.take(self.starts + position, mode="clip")
        return (self.starts + position < self.ends) & (_CASE_FOLD_TABLE[units] != units)


def _build_words(
    units: np.ndarray, hash_input: np.ndarray, word_mask: np.ndarray, bounds: np.ndarray
) -> Words:
    edges = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = edges[0::2].copy()
    ends = edges[1::2].copy()
    unit_bytes = hash_input.itemsize
    hashes = hash_slices(
        hash_input.view(np.uint8), starts * unit_bytes, ends * unit_bytes
    )
    return Words(units, starts, ends, hashes, np.searchsorted(starts, bounds))


def spaced_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split UTF-8 texts on ASCII whitespace. ``lower`` lower-cases A to Z only."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    _, offsets, data = (pc.ascii_lower(padded) if lower else padded).buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1)
    units = np.frombuffer(data, np.uint8, bounds[-1])
    return _build_words(
        units, units, (units != 0x20) & ((units < 0x09) | (units > 0x0D)), bounds
    )


def plain_words(texts: pa.Array) -> Words:
    """Split texts into alphanumeric words, encoded as UTF-16, with case-insensitive hashes.

    Punctuation, emoji and all characters outside the Basic Multilingual Plane act as delimiters.
    """
    encoded = [f"{text or ''} ".encode("utf-16-le") for text in texts.to_pylist()]
    units = np.frombuffer(b"".join(encoded), np.uint16)
    folded = _CASE_FOLD_TABLE.take(units)
    return _build_words(
        units,
        folded,
        folded != 0,
        sizes_to_offsets([len(text) // 2 for text in encoded]),
    )


def windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, text index and start index of each ``width``-token window within a text."""
    window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
    starts = concat_ranges(offsets[:-1], window_counts)
    return (
        hash_windows(hashes, width)[starts],
        sizes_to_group_ids(window_counts),
        starts,
    )


@dataclass(frozen=True)
class Sentences:
    """Language model targets (each text's words and its end token) with their contexts.

    Attributes:
        stream: All tokens, with each text left-padded with start tokens to the context length.
        places: The positions of the target tokens in ``stream``.
        counts: The number of target tokens in each text.
    """

    stream: np.ndarray
    places: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, words: Words, context_size: int) -> Sentences:
        """Pad each text with ``context_size`` start tokens and one end token."""
        bounds = sizes_to_offsets(words.counts + context_size + 1)
        stream = np.full(bounds[-1], TEXT_START, np.int64)
        stream[concat_ranges(bounds[:-1] + context_size, words.counts)] = words.hashes
        stream[bounds[1:] - 1] = TEXT_END
        return cls(
            stream,
            concat_ranges(bounds[:-1] + context_size, words.counts + 1),
            words.counts + 1,
        )

    def tokens(self, back: int = 0) -> np.ndarray:
        """Return the token ``back`` positions before each target token."""
        return self.stream[self.places - back]

    def grams(self, length: int, back: int = 0) -> np.ndarray:
        """Return the key of the n-gram ending ``back`` positions before each target token."""
        size = len(self.stream) - length + 1
        keys = hash_ngrams(
            [self.stream[offset : offset + size] for offset in range(length)]
        )
        return keys[self.places - (back + length - 1)]


def hash_ngrams(tokens: list[np.ndarray]) -> np.ndarray:
    """Combine token hashes, ordered from first to last, into n-gram keys."""
    keys = tokens[0]
    for next_tokens in tokens[1:]:
        keys = combine_hashes(keys, next_tokens)
    return keys
