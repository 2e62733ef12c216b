"""Encode texts as fixed-length sequences of subword ids."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer, models

from labellens.functions.expressions import columns
from labellens.spec import LabelSpec

# Special tokens for padding, unknown words, and the start and end of a sequence.
PAD = "[PAD]"
UNKNOWN = "[UNK]"
START = "[CLS]"
END = "[SEP]"

MAX_LENGTH = 128
MAX_WORD_LENGTH = 100

# Characters treated as standalone tokens: punctuation, ASCII symbols and CJK ideographs.
_SINGLE_CHAR_TOKEN_PATTERN = r"[\p{P}[:punct:]\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]"


@dataclass(frozen=True, eq=False)
class SubwordEncoder:
    """An encoder backed by an uncased WordPiece vocabulary.

    Attributes:
        tokens: Subword tokens; the ``##`` prefix marks a word continuation.
        token_ids: The corresponding ids, in ascending order. They need not be consecutive.
        max_length: The length of every encoded sequence, including the start and end tokens.
    """

    tokens: Sequence[str]
    token_ids: np.ndarray
    max_length: int = MAX_LENGTH

    def __post_init__(self) -> None:
        if missing_tokens := [
            token for token in (PAD, UNKNOWN, START, END) if token not in self.tokens
        ]:
            raise ValueError(f"The vocabulary lacks {', '.join(missing_tokens)}")

    @property
    def pad_id(self) -> int:
        """The token id used to pad sequences to ``max_length``."""
        return int(self.token_ids[self.tokens.index(PAD)])

    def load(self) -> Callable[[pa.Array], pa.ListArray]:
        """Build a tokenizer that maps cleaned texts to unpadded indices into ``tokens``.

        Call once per task. Words never span spaces, so each distinct space-delimited chunk is
        pre-tokenized, and each distinct word tokenized, once per batch, saving most of the work.
        """
        token_to_index = {token: index for index, token in enumerate(self.tokens)}
        tokenizer = Tokenizer(
            models.WordPiece(
                token_to_index,
                unk_token=UNKNOWN,
                max_input_chars_per_word=MAX_WORD_LENGTH,
            )
        )

        def tokenize_words(words: pa.Array) -> pa.ListArray:
            encoding = tokenizer.encode(words.to_pylist(), is_pretokenized=True)
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            return _make_list_array(offsets, np.array(encoding.ids, np.int32))

        def encode(texts: pa.Array) -> pa.ListArray:
            chunks = pc.split_pattern(texts, " ")
            sequences = _flat_map(
                chunks,
                lambda distinct_chunks: _flat_map(
                    _pretokenize(distinct_chunks), tokenize_words
                ),
            )
            truncated = pc.list_slice(sequences, 0, self.max_length - 2)
            return _add_boundary_tokens(
                truncated, token_to_index[START], token_to_index[END]
            )

        return encode

    def padded(self, sequences: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Pad encoded sequences and return the ``input_ids`` and ``attention_mask`` matrices."""
        mask = (
            np.arange(self.max_length) < sequences.value_lengths().to_numpy()[:, None]
        )
        input_ids = np.full(mask.shape, self.pad_id, np.int64)
        input_ids[mask] = self.token_ids[sequences.flatten().to_numpy()]
        return input_ids, mask.astype(np.int32)


def _make_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _pretokenize(texts: pa.Array) -> pa.ListArray:
    """Split texts into lowercase words (possibly empty) without control characters or accents."""
    printable = pc.replace_substring_regex(texts, r"[\p{Cc}\p{Cf}]", "")
    decomposed = pc.utf8_normalize(pc.utf8_lower(printable), "NFD")
    unaccented = pc.replace_substring_regex(decomposed, r"\p{Mn}", "")
    return pc.split_pattern(
        pc.replace_substring_regex(unaccented, _SINGLE_CHAR_TOKEN_PATTERN, r" \0 "), " "
    )


def _flat_map(
    lists: pa.ListArray, expand: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Flat-map ``expand`` over each list, expanding each distinct element only once."""
    dict_encoded = lists.flatten().dictionary_encode()
    expanded = expand(dict_encoded.dictionary).take(dict_encoded.indices)
    return _make_list_array(expanded.offsets.to_numpy()[lists.offsets], expanded.values)


def _add_boundary_tokens(
    sequences: pa.ListArray, start_token: int, end_token: int
) -> pa.ListArray:
    """Prepend ``start_token`` and append ``end_token`` to each sequence."""
    offsets = sequences.offsets.to_numpy()
    boundaries = np.column_stack([offsets[:-1], offsets[1:]]).ravel()
    values = np.insert(
        sequences.values.to_numpy(),
        boundaries,
        np.tile([start_token, end_token], len(sequences)),
    )
    return _make_list_array(offsets + 2 * np.arange(len(offsets)), values)


def with_token_indices(examples_df: DataFrame, encoder: SubwordEncoder) -> DataFrame:
    """Replace the cleaned ``comment_text`` with ``places``, its unpadded vocabulary indices."""
    return _encode_text_column(
        examples_df, encoder, np.arange(len(encoder.tokens)), "places"
    )


def _encode_text_column(
    examples_df: DataFrame,
    encoder: SubwordEncoder,
    index_to_id: np.ndarray,
    output_col: str,
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder.load()
        for sequences in map(encode, batches):
            yield _make_list_array(
                sequences.offsets.to_numpy(), index_to_id[sequences.values.to_numpy()]
            )

    encoded_col = arrow_udf(encode_batches, "array<bigint>")("comment_text")
    return examples_df.withColumn(output_col, encoded_col).drop("comment_text")


def encode_text(examples_df: DataFrame, encoder: SubwordEncoder) -> DataFrame:
    """Replace the cleaned ``comment_text`` with ``input_ids`` and ``attention_mask``."""
    pad_length = f"{encoder.max_length} - size(_ids)"
    padded_cols = columns(
        input_ids=f"concat(_ids, array_repeat({encoder.pad_id}L, {pad_length}))",
        attention_mask=f"concat(array_repeat(1, size(_ids)), array_repeat(0, {pad_length}))",
    )
    unpadded_df = _encode_text_column(examples_df, encoder, encoder.token_ids, "_ids")
    return unpadded_df.select("*", *padded_cols).drop("_ids")


def with_label_vector(examples_df: DataFrame, spec: LabelSpec) -> DataFrame:
    """Replace the ``true_<label>`` columns with ``labels``, the float vector used for training."""
    label_cols = spec.per_label("true")
    label_vector = columns(
        labels=f"cast(array({', '.join(label_cols)}) AS array<float>)"
    )
    return examples_df.select("*", *label_vector).drop(*label_cols)
