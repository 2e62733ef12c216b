"""Test the streaming Viterbi tokenizer against a non-streaming reference and with round trips."""

from __future__ import annotations

import os
from dataclasses import replace
from itertools import cycle, islice, pairwise
from math import log
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from labellens.llm.pieces import (
    StreamingViterbi,
    Vocabulary,
    _BlockEncoder,
    decode,
    encode,
)
from labellens.llm.queries import PIECE_MODEL, load_default_vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, add_dirty_data
from tests.support import assert_same_rows, make_df, load_rows


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


def make_vocabulary(scores):
    pieces = {
        piece: (token_id, float(score))
        for token_id, (piece, score) in enumerate(scores.items(), 1)
    }
    return Vocabulary(
        pieces, (), 0, (b"?", *map(str.encode, scores)), leading_space=False
    )


def encode_streaming(vocabulary, text):
    return np.frombuffer(
        b"".join(StreamingViterbi(vocabulary).stream(text)), np.int32
    ).tolist()


def encode_reference_viterbi(vocabulary, text):
    best = [(0.0, [])]
    for end in range(1, len(text) + 1):
        candidates = [
            (best[start], vocabulary.pieces.get(text[start:end]))
            for start in range(end)
        ]
        paths = [
            (score + piece[1], [*ids, piece[0]])
            for (score, ids), piece in candidates
            if piece
        ]
        best.append(max(paths, key=lambda path: path[0]))
    return best[-1][1]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(st.text("ab ", min_size=1, max_size=5), st.integers(-9, -1)),
    st.text("ab ", max_size=80),
)
def test_streaming_viterbi_matches_reference(scores, text):
    toy_vocab = make_vocabulary({"a": -5, "b": -5, " ": -5} | scores)
    assert encode_streaming(toy_vocab, text) == encode_reference_viterbi(
        toy_vocab, text
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-4, -1)),
    st.text("ab", max_size=60),
)
def test_constrained_search_matches_bpe_including_tied_priorities(priorities, text):
    toy_vocab = replace(make_vocabulary({"a": 0, "b": 0} | priorities), by_merges=True)
    symbols = list(text)
    while merges := [
        (-priorities[a + b], i)
        for i, (a, b) in enumerate(pairwise(symbols))
        if a + b in priorities
    ]:
        i = min(merges)[1]
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    assert encode_streaming(toy_vocab, text) == [
        toy_vocab.pieces[symbol][0] for symbol in symbols
    ]


def test_token_ids_match_sentencepiece(spark, vocabulary, small_dir):
    reference = SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL}"
    )
    texts = [row["text"] for row in load_rows(small_dir, "documents")]
    texts += [
        row["comment_text"] or "" for row in load_rows(small_dir, "labelled_comments")
    ]
    texts += [
        f"{char * length}x{' ' * length}" for char in " =a漢😀" for length in range(70)
    ]
    actual = sorted(encode(make_documents(spark, texts), vocabulary).collect())
    assert [row.ids for row in actual] == reference.encode(texts, num_threads=1)


def test_path_score_matches_reference_unigram_tokenizer(vocabulary, tiny_dir):
    scores = {
        piece: -round(64 * log(rank)) / 64
        for rank, piece in enumerate(vocabulary.pieces, 9)
    }
    reference = Tokenizer(models.Unigram(list(scores.items())))
    scores_by_id = [0, *scores.values()]
    text = " ".join(
        " ".join(row["text"].split()) for row in load_rows(tiny_dir, "documents")[:20]
    )
    expected = sum(scores[piece] for piece in reference.encode(text).tokens)
    assert (
        sum(
            scores_by_id[token_id]
            for token_id in encode_streaming(make_vocabulary(scores), text)
        )
        == expected
    )


def test_ids_are_emitted_with_short_lookahead_on_unbounded_stream(vocabulary):
    consumed = []
    characters = (
        consumed.append(character) or character
        for character in cycle("therearenospaceshere")
    )
    ids = np.frombuffer(
        b"".join(islice(StreamingViterbi(vocabulary).stream(characters), 200)), np.int32
    )
    decoded = b"".join(vocabulary.spellings[token_id] for token_id in ids).decode()
    assert "".join(consumed).startswith(decoded)
    assert len(consumed) - 32 < len(decoded)


def test_non_converging_paths_are_resolved_at_end_of_input():
    toy_vocab = make_vocabulary(
        {"a": -9, "b": -9, "ab": -1, "ba": -1, "bc": -1, "c": -99}
    )
    assert encode_streaming(toy_vocab, "ab" * 20_000) == [3] * 20_000
    assert encode_streaming(toy_vocab, "ab" * 20_000 + "c") == [1, *[4] * 19_999, 5]


def test_encode_decode_round_trip_is_lossless(spark, vocabulary):
    rng = Random(1)
    noise = "".join(
        chr(rng.choice([32, 10, rng.randrange(0xD800)])) for _ in range(3000)
    )
    docs = add_dirty_data(
        make_documents(
            spark, [*EDGE_CASE_TEXTS, " ", "  two  spaces  ", "<s> <0x41> <unk>", noise]
        )
    )
    assert_same_rows(
        decode(encode(docs, vocabulary), vocabulary),
        docs.select("doc_id", "text").collect(),
    )


def test_per_word_encoding_matches_single_stream(spark, vocabulary):
    text = "Hello  wörld,\n this is" + " " * 40 + "1234 🦜 "
    multiword_vocab = replace(
        vocabulary, pieces=vocabulary.pieces | {" this is": (1, -1.0)}
    )
    for vocab in (vocabulary, multiword_vocab):
        ids = encode_streaming(vocab, " " + text)
        expected = [(0, ids, len(ids)), (1, [], 0), (2, None, 0)]
        assert_same_rows(
            encode(make_documents(spark, [text, "", None]), vocab), expected
        )
    assert 1 in ids


def test_word_encodings_are_cached(vocabulary, monkeypatch):
    expected = encode_streaming(vocabulary, " to be or not to be")
    cache_misses, stream = [], StreamingViterbi.stream
    monkeypatch.setattr(
        StreamingViterbi,
        "stream",
        lambda self, word: cache_misses.append(word) or stream(self, word),
    )
    encoder = _BlockEncoder(vocabulary)
    for _ in range(2):
        assert encoder.ids(pa.array(["to be or not to be"])).to_pylist() == [expected]
    assert cache_misses == [" to", " be", " or", " not"]


def test_cached_words_are_reused_next_to_punctuation_and_line_breaks(
    vocabulary, monkeypatch
):
    text = "red, green. red\ngreen red; green7 naïve,"
    expected = encode_streaming(vocabulary, f" {text}")
    encoder = _BlockEncoder(vocabulary)
    encoder.ids(pa.array(["naïve green red", "x\ngreen"]))
    cache_misses, stream = [], StreamingViterbi.stream
    monkeypatch.setattr(
        StreamingViterbi,
        "stream",
        lambda self, word: cache_misses.append(word) or stream(self, word),
    )
    assert encoder.ids(pa.array([text])).to_pylist() == [expected]
    assert cache_misses == [",", ".", ";", "7"]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(st.text("aé漢 ", min_size=2, max_size=4), st.integers(-9, -1)),
    st.lists(st.text("aé漢 ©", max_size=40), min_size=1, max_size=3),
    st.booleans(),
)
def test_splitting_at_safe_boundaries_preserves_token_ids(scores, texts, by_merges):
    toy_vocab = replace(
        make_vocabulary(dict.fromkeys("aé漢 ", -5) | scores), by_merges=by_merges
    )
    expected = [encode_streaming(toy_vocab, text) for text in texts]
    assert _BlockEncoder(toy_vocab).ids(pa.array(texts)).to_pylist() == expected


def test_decode_skips_control_tokens_and_replaces_invalid_ids(spark, vocabulary):
    hello_id = vocabulary.pieces[" Hello"][0]
    lead_byte_id = vocabulary.byte_ids[0xC3]
    encoded_df = make_df(
        spark,
        [(0, [1, hello_id, 2]), (1, [-1, None, 10**6, lead_byte_id])],
        "doc_id long, ids array<int>",
    )
    assert_same_rows(
        decode(encoded_df, vocabulary),
        [(0, "Hello"), (1, "\N{REPLACEMENT CHARACTER}" * 4)],
    )
