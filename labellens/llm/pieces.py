"""SentencePiece encoding using a streaming Viterbi search, and lossless decoding.

A unigram model selects the segmentation with the highest total score. A BPE model applies its
merges, which yields the unique segmentation in which every adjacent pair of pieces is unchanged
when encoded on its own (Berglund and van der Merwe, 2023). One search therefore handles both, using
scores for unigram and transition constraints for BPE. In both cases the ids match SentencePiece's.

Encoding and decoding are narrow transformations: the vocabulary is shipped in the task closure and
no text is shuffled.
"""

from __future__ import annotations

import gc
import struct
from collections import deque
from collections.abc import Callable, Hashable, Iterable, Iterator, MutableSequence
from dataclasses import dataclass
from itertools import batched, pairwise
from math import inf
from sys import intern
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from labellens.llm.arrays import (
    BLOCK_BYTES,
    blocks,
    list_array,
    sizes_to_offsets,
    record_batch,
    split_batch,
)
from labellens.llm.exchange import Batches, release_memory

SPACE_MARK = "▁"

# An out-of-vocabulary character scores this much less than the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

# These limits keep each task's caches below 100 MB.
_WORD_CACHE_SIZE = 100_000
_MAX_CACHED_WORD_LENGTH = 32
_STEP_CACHE_SIZE = 2**16
_PAIR_CACHE_SIZE = 2**18

# Indices into the list that represents a path: its score, length in characters, last piece,
# backpointer, and the longest suffix of the text so far that is a proper prefix of a piece.
_SCORE, _END, _PIECE, _BEFORE, _UNFINISHED = range(5)


@dataclass(frozen=True)
class Vocabulary:
    """The vocabulary of a SentencePiece model.

    Attributes:
        pieces: the id and score of each piece, keyed by its text with plain spaces.
        byte_ids: the ids of the 256 bytes, or empty if the model has no byte fallback.
        unknown_id: the id for characters that cannot otherwise be encoded.
        spellings: the bytes that each id decodes to.
        leading_space: whether a space is prepended to each text (SentencePiece's dummy prefix).
        by_merges: whether the scores are BPE merge priorities instead of log probabilities.
    """

    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    unknown_id: int
    spellings: tuple[bytes, ...]
    leading_space: bool
    by_merges: bool = False


def load_vocabulary(path: str) -> Vocabulary:
    """Load the vocabulary from a ``.model`` file on the driver.

    Encoding does not normalise text, and a literal "▁" is encoded as bytes, so that decoding is
    lossless.
    """
    model = SentencePieceProcessor(model_file=path)
    piece_bytes, byte_ids, scores = [], [], {}
    for piece_id in range(len(model)):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            byte_ids.append(piece_id)
            piece_bytes.append(bytes([int(piece[1:-1], 16)]))
        elif model.is_control(piece_id) or model.is_unused(piece_id):
            piece_bytes.append(b"")
        elif model.is_unknown(piece_id):
            piece_bytes.append("\N{REPLACEMENT CHARACTER}".encode())
        else:
            scores[piece_id] = model.get_score(piece_id)
            piece_bytes.append(piece.replace(SPACE_MARK, " ").encode())
    is_bpe = all(score.is_integer() for score in scores.values())
    # Multiples of 2 ** -20 sum exactly, so a word's best path is independent of the preceding text.
    pieces = {
        piece_bytes[i].decode(): (i, round(score * 2**20) / 2**20)
        for i, score in scores.items()
    }
    leading_space = model.normalize("a").startswith(SPACE_MARK)
    return Vocabulary(
        pieces,
        tuple(byte_ids),
        model.unk_id(),
        tuple(piece_bytes),
        leading_space,
        is_bpe,
    )


class _BoundedCache(dict):
    """Memoises a single-argument function, clearing the cache when it reaches ``max_size``."""

    __slots__ = ("_function", "_limit")

    def __init__(self, function: Callable, max_size: int) -> None:
        self._function, self._limit = function, max_size

    def __missing__(self, key: Hashable) -> Any:
        if len(self) == self._limit:
            self.clear()
        self[key] = result = self._function(key)
        return result


def _longest_common_prefix(paths: list[list]) -> list:
    """Return the longest path that is a prefix of all ``paths``."""
    common = paths[0]
    for path in paths[1:]:
        while path is not common:
            if path[_END] > common[_END]:
                path = path[_BEFORE]
            else:
                common = common[_BEFORE]
    return common


def _make_bpe_pair_validator(
    vocabulary: Vocabulary,
) -> Callable[[tuple[str, str]], bool]:
    """Build a predicate for whether BPE encodes two concatenated pieces as exactly that pair."""
    get_priority = {piece: score for piece, (_, score) in vocabulary.pieces.items()}.get

    def trace_merges(piece: str) -> list[tuple[str, str, float]]:
        """Return the first symbol, last symbol and next merge priority at each merge step."""
        symbols, steps = list(piece), []
        while True:
            priorities = [
                get_priority(left + right, -inf) for left, right in pairwise(symbols)
            ]
            steps.append(
                (symbols[0], symbols[-1], max_priority := max(priorities, default=-inf))
            )
            if max_priority == -inf:
                return steps
            index = priorities.index(max_priority)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    merge_cache = _BoundedCache(trace_merges, _STEP_CACHE_SIZE)

    def is_valid_pair(pair: tuple[str, str]) -> bool:
        left_piece, right_piece = pair
        right_steps = merge_cache[right_piece]
        if not left_piece or right_steps[-1][0] != right_piece:
            return right_steps[-1][0] == right_piece
        left_steps = merge_cache[left_piece]
        left_index = 0
        right_index = 0
        while True:
            (_, left, left_priority), (right, _, right_priority) = (
                left_steps[left_index],
                right_steps[right_index],
            )
            # Merges with equal priority are applied left to right.
            if left_priority < get_priority(left + right, -inf) >= right_priority:
                return False
            if right_priority > left_priority:
                right_index += 1
            elif left_priority > -inf:
                left_index += 1
            else:
                return True

    return is_valid_pair


class StreamingViterbi:
    """Finds the best segmentation of a character stream without buffering the whole stream."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        pieces = vocabulary.pieces
        self._vocabulary = vocabulary
        self._longest = max(map(len, pieces))
        self._beginnings = {
            piece[:end] for piece in pieces for end in range(len(piece))
        }
        self._packed_ids = _BoundedCache(self._pack, _STEP_CACHE_SIZE)
        self._scores = {
            piece: 0.0 if vocabulary.by_merges else pieces[piece][1] for piece in pieces
        }
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        is_valid_pair = (
            _make_bpe_pair_validator(vocabulary)
            if vocabulary.by_merges
            else lambda pair: True
        )
        self._allowed = _BoundedCache(is_valid_pair, _PAIR_CACHE_SIZE)
        self._steps = _BoundedCache(self._pieces_ending, _STEP_CACHE_SIZE)

    def _pieces_ending(self, text: str) -> tuple[str, list[tuple[int, float, str]]]:
        """Return the longest partial piece match and all full matches at the end of ``text``."""
        suffixes = [intern(text[start:]) for start in range(len(text) + 1)]
        matches = [
            (-len(suffix), self._scores.get(suffix, self._unknown_score), suffix)
            for suffix in suffixes
            if suffix in self._scores or len(suffix) == 1
        ]
        return (
            next(suffix for suffix in suffixes if suffix in self._beginnings),
            matches,
        )

    def _pack(self, piece: str) -> bytes:
        vocabulary = self._vocabulary
        if piece in vocabulary.pieces:
            return struct.pack("i", vocabulary.pieces[piece][0])
        if vocabulary.byte_ids:
            return b"".join(
                struct.pack("i", vocabulary.byte_ids[byte]) for byte in piece.encode()
            )
        return struct.pack("i", vocabulary.unknown_id)

    def _ids(self, path: list) -> bytes:
        """Return a path's ids since the last commit, packed as 32-bit integers."""
        ids, packed_ids = [], self._packed_ids
        while predecessor := path[_BEFORE]:
            ids.append(packed_ids[path[_PIECE]])
            path = predecessor
        return b"".join(ids[::-1])

    def _extend(self, window: MutableSequence[list], characters: Iterable[str]) -> None:
        """Append the best path ending at each new character. Ties go to the longer last piece."""
        _, position, _, _, partial_match = window[-1]
        steps, allowed = self._steps, self._allowed
        for character in characters:
            partial_match, matches = steps[partial_match + character]
            best_score, position = -inf, position + 1
            for offset, score, piece in matches:
                path = window[offset]
                if (total := path[_SCORE] + score) > best_score and allowed[
                    path[_PIECE], piece
                ]:
                    best_score = total
                    best_piece = piece
                    predecessor = path
            window.append(
                [best_score, position, best_piece, predecessor, partial_match]
            )

    def stream(self, characters: Iterable[str]) -> Iterator[bytes]:
        """Yield packed ids as soon as no later character can change them.

        The window holds the best path to each position within the maximum piece length. A path
        survives while the characters after it can still be extended to a piece, and the common
        prefix of all surviving paths is committed.
        """
        window = deque([[0.0, 0, "", None, ""]], self._longest)
        next_check = 0
        for chunk in batched(characters, self._longest):
            self._extend(window, chunk)
            _, position, _, _, partial_match = window[-1]
            # A short chunk is the last one, and all remaining ids are flushed after the loop.
            if position >= next_check and len(chunk) == self._longest:
                committed = _longest_common_prefix(
                    list(window)[-1 - len(partial_match) :]
                )
                yield self._ids(committed)
                committed[_BEFORE] = None
                # Back off exponentially while paths do not converge, to keep the work linear.
                next_check = 2 * position - committed[_END]
        yield self._ids(window[-1])


def _build_boundary_table(vocabulary: Vocabulary) -> np.ndarray:
    """Build a lookup table of safe split boundaries, indexed by ``256 * byte + next_byte``.

    A split is safe if the second byte starts a character and no piece contains the byte pair.
    """
    is_boundary = np.ones((256, 256), bool)
    is_boundary[:, 0x80:0xC0] = False
    for pair in {
        pair for piece in vocabulary.pieces for pair in pairwise(piece.encode())
    }:
        is_boundary[pair] = False
    return is_boundary.ravel()


class _BlockEncoder:
    """Encodes blocks of texts, caching the ids of short words.

    A word is the text between two safe split boundaries, which every path must pass through. Most
    models have one before a space, and also around punctuation, digits and line breaks.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._viterbi = StreamingViterbi(vocabulary)
        self._prefix = " " * vocabulary.leading_space
        self._is_seam = _build_boundary_table(vocabulary)
        self._remembered: dict[str, bytes] = {}

    def _search(self, words: np.ndarray) -> pa.ListArray:
        cache, viterbi = self._remembered, self._viterbi
        packed_ids = [
            cache.get(word) or b"".join(viterbi.stream(word)) for word in words
        ]
        # Frequent words appear early, so stop adding entries once the cache is full.
        if len(cache) < _WORD_CACHE_SIZE:
            cache.update(
                entry
                for entry in zip(words, packed_ids)
                if len(entry[0]) <= _MAX_CACHED_WORD_LENGTH
            )
        sizes = np.fromiter(map(len, packed_ids), np.int64) // 4
        return list_array(
            sizes_to_offsets(sizes), np.frombuffer(b"".join(packed_ids), np.int32)
        )

    def ids(self, texts: pa.Array) -> pa.ListArray:
        prefixed = pc.replace_substring_regex(
            texts, "(?s)^.", rf"{self._prefix}\0", max_replacements=1
        )
        _, offsets_buffer, data_buffer = prefixed.buffers()
        text_offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1)
        text_bytes = np.frombuffer(data_buffer, np.uint8, text_offsets[-1]).astype(
            np.uint16
        )
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        is_boundary[1:-1] = self._is_seam[256 * text_bytes[:-1] + text_bytes[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
        )
        words = segments.dictionary_encode()
        ids = self._search(words.dictionary.to_numpy(zero_copy_only=False)).take(
            words.indices
        )
        id_offsets = ids.offsets.take(np.searchsorted(word_offsets, text_offsets))
        return pa.ListArray.from_arrays(id_offsets, ids.values, mask=texts.is_null())


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    piece_bytes = pa.array(vocabulary.spellings, pa.binary())
    unknown_id = vocabulary.unknown_id
    prefix = " " * vocabulary.leading_space

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(piece_bytes)), flat_ids, unknown_id
        )
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        text_bytes = pc.binary_join(
            list_array(offsets, piece_bytes.take(valid_ids)), b""
        ).to_pylist()
        texts = [
            data.decode(errors="replace").removeprefix(prefix) for data in text_bytes
        ]
        return pa.array(texts, pa.string(), mask=id_lists.is_null())

    return decode_ids


def encode(docs: DataFrame, vocabulary: Vocabulary, verify: bool = False) -> DataFrame:
    """Tokenise each text without truncation, returning ``doc_id``, ``ids`` and ``n_ids``.

    Returns one row per input row, including duplicates and rows with a null id. A null text gives
    null ids and an empty text an empty array; ``n_ids`` is 0 for both. Other columns are ignored.

    Args:
        verify: also decode the ids and add ``round_trip``, true if the result matches the text.
    """

    def encode_blocks(batches: Batches) -> Batches:
        encoder = _BlockEncoder(vocabulary)
        decode_ids = _make_decoder(vocabulary)
        for block in blocks(batches):
            ids = encoder.ids(block["text"])
            n_ids = ids.value_lengths().fill_null(0).cast(pa.int64())
            encoded = record_batch(doc_id=block["doc_id"], ids=ids, n_ids=n_ids)
            if verify:
                round_trip_ok = pc.equal(decode_ids(ids), block["text"]).fill_null(True)
                encoded = encoded.append_column("round_trip", round_trip_ok)
            yield encoded
        del encoder
        gc.collect()
        release_memory()

    schema = "doc_id long, ids array<int>, n_ids long" + (
        ", round_trip boolean" if verify else ""
    )
    return docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        encode_blocks, schema
    )


def decode(encoded_docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the output of `encode` to ``doc_id`` and ``text``. Lossless with byte fallback.

    A null ``ids`` array gives a null text, control ids are dropped, and unknown ids and invalid
    UTF-8 become U+FFFD.
    """
    decode_ids = _make_decoder(vocabulary)

    def decode_blocks(batches: Batches) -> Batches:
        for batch in batches:
            byte_sizes = 4 * batch["ids"].value_lengths().fill_null(0).to_numpy()
            for block in split_batch(batch, byte_sizes, BLOCK_BYTES):
                yield record_batch(
                    doc_id=block["doc_id"], text=decode_ids(block["ids"])
                )

    projected = encoded_docs.selectExpr("bigint(doc_id) AS doc_id", "ids")
    return projected.mapInArrow(decode_blocks, "doc_id long, text string")
