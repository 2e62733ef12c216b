"""Feature vectors for the linear models: TF-IDF or precomputed embeddings.

Vectors are built in small batches from a vocabulary of bounded size. This avoids a join on terms,
which would shuffle every word of the corpus twice, with the most frequent words as hot keys.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from labellens.functions.numeric import is_finite_vector
from labellens.functions.sparse import SparseRows, in_short_spans, to_matrix
from labellens.operators.descent import FeatureOverlaps
from labellens.operators.relational import join_skewed
from labellens.operators.vocabulary import TermSettings, with_words


class Featuriser(Protocol):
    """Interface for converting each row to a feature vector of length ``width``."""

    column: str
    width: int

    def prepare(self, examples: DataFrame) -> DataFrame:
        """Add the input ``column`` that the vectors are built from."""

    def vectors(self, values: pa.Array) -> SparseRows:
        """Vectorise one batch of ``column`` values."""

    def overlaps(self) -> FeatureOverlaps:
        """Return the features that co-occur by construction."""


@dataclass(frozen=True, eq=False)
class Tfidf:
    """TF-IDF featuriser: term counts times inverse document frequency, L2-normalised."""

    terms: pa.Array
    idf: np.ndarray
    settings: TermSettings = TermSettings()
    column: ClassVar[str] = "words"

    @classmethod
    def from_vocabulary(
        cls, vocabulary: DataFrame, settings: TermSettings = TermSettings()
    ) -> Tfidf:
        """Collect a fitted vocabulary (at most ``settings.max_features`` rows) to the driver."""
        table = (
            vocabulary.select("term", "term_index", "idf")
            .toArrow()
            .sort_by("term_index")
        )
        return cls(table["term"].combine_chunks(), table["idf"].to_numpy(), settings)

    @property
    def width(self) -> int:
        """The vocabulary size."""
        return len(self.terms)

    def prepare(self, examples: DataFrame) -> DataFrame:
        """Tokenise ``comment_text`` into a ``words`` column."""
        return with_words(examples, self.settings)

    def _occurrences(self, texts: pa.Array, ngram_size: int) -> np.ndarray:
        """Return ``row * width + term index`` for each in-vocabulary n-gram of the given size."""
        words = texts.flatten()
        word_rows = np.repeat(np.arange(len(texts)), texts.value_lengths().to_numpy())
        end_rows = word_rows[ngram_size - 1 :]
        shifted = [words[offset:][: len(end_rows)] for offset in range(ngram_size)]
        ngrams = pc.binary_join_element_wise(*shifted, pa.scalar(" ", words.type))
        term_indices = pc.index_in(ngrams, self.terms).fill_null(-1).to_numpy()
        is_same_row = end_rows == word_rows[: len(end_rows)]
        return (end_rows * self.width + term_indices)[is_same_row & (term_indices >= 0)]

    def vectors(self, values: pa.Array) -> SparseRows:
        """Compute TF-IDF vectors, ignoring out-of-vocabulary terms.

        A text with no in-vocabulary terms produces an empty row.
        """
        occurrences = [
            self._occurrences(values, length) for length in self.settings.term_lengths
        ]
        flat_indices, counts = np.unique(
            np.concatenate(occurrences), return_counts=True
        )
        row_indices, term_indices = np.divmod(flat_indices, self.width)
        lengths = np.bincount(row_indices, minlength=len(values))
        rows = SparseRows(
            lengths, term_indices, counts * self.idf[term_indices], self.width
        )
        rows.values /= rows.per_entry(np.sqrt(rows.row_sums(rows.values**2)))
        return rows

    def overlaps(self) -> FeatureOverlaps:
        """Match each unigram to the bigrams it starts or those it ends, whichever cover it more.

        Bigrams with the unigram in the same position never share an occurrence of it.
        """
        bigrams = np.flatnonzero(pc.count_substring(self.terms, " ").to_numpy() == 1)
        bigram_words = pc.split_pattern(self.terms.take(bigrams), " ").flatten()
        unigrams = pc.index_in(bigram_words, self.terms).fill_null(-1).to_numpy()
        in_vocab = np.flatnonzero(unigrams >= 0)
        unigrams = unigrams[in_vocab].astype(np.intp)
        bigrams = bigrams[in_vocab // 2]
        positions = in_vocab % 2
        coverage = np.zeros((self.width, 2))
        np.add.at(coverage, (unigrams, positions), np.exp(-self.idf[bigrams]))
        is_selected = positions == coverage.argmax(axis=1)[unigrams]
        unigrams = unigrams[is_selected]
        bigrams = bigrams[is_selected]
        return FeatureOverlaps(
            unigrams, bigrams, self.idf[unigrams] / self.idf[bigrams]
        )


@dataclass(frozen=True)
class Embedding:
    """Featuriser that uses precomputed dense vectors unchanged."""

    width: int
    column: str = "embedding"

    def attach(self, examples: DataFrame, embeddings: DataFrame) -> DataFrame:
        """Join embeddings on ``id``, dropping examples without a finite vector of length ``width``.

        Embeddings are deduplicated to the minimum vector per id to avoid join fan-out.
        """
        valid_by_id = embeddings.filter(
            is_finite_vector(self.column, self.width)
        ).groupBy("id")
        return join_skewed(
            examples, valid_by_id.agg(F.min(self.column).alias(self.column)), ["id"]
        )

    def prepare(self, examples: DataFrame) -> DataFrame:
        """Return ``examples`` unchanged, as the embeddings are already attached."""
        return examples

    def vectors(self, values: pa.Array) -> SparseRows:
        """Convert dense vectors to ``SparseRows`` with an entry for every feature."""
        indices = np.tile(np.arange(self.width), len(values))
        entries = to_matrix(values, self.width).ravel()
        return SparseRows(
            np.full(len(values), self.width), indices, entries, self.width
        )

    def overlaps(self) -> FeatureOverlaps:
        """Return no overlaps, as none are known for embeddings."""
        return FeatureOverlaps()


def tfidf_transform(examples: DataFrame, tfidf: Tfidf) -> DataFrame:
    """Add ``weights``: the ``(term, weight)`` entries of each row's L2-normalised TF-IDF vector."""

    @in_short_spans
    def compute_weights(words: pa.Array) -> pa.Array:
        rows = tfidf.vectors(words)
        fields = [tfidf.terms.take(rows.indices), pa.array(rows.values)]
        entries = pa.StructArray.from_arrays(fields, ["term", "weight"])
        return pa.ListArray.from_arrays(rows.offsets.astype(np.int32), entries)

    weights_udf = arrow_udf(
        compute_weights, "array<struct<term: string, weight: double>>"
    )
    return tfidf.prepare(examples).select(
        *examples.columns, weights_udf(Tfidf.column).alias("weights")
    )


def with_entry_counts(
    examples: DataFrame, featurisers: Mapping[str, Tfidf]
) -> DataFrame:
    """Add ``entry_counts``: the number of distinct terms in the row from each named vocabulary.

    The featurisers must use the same tokenisation, since each text is tokenised only once.
    """

    @in_short_spans
    def count_entries(words: pa.Array) -> pa.Array:
        counts = [
            pa.array(tfidf.vectors(words).lengths) for tfidf in featurisers.values()
        ]
        return pa.StructArray.from_arrays(counts, list(featurisers))

    counts_udf = arrow_udf(
        count_entries, ", ".join(f"{name} bigint" for name in featurisers)
    )
    prepared = next(iter(featurisers.values())).prepare(examples)
    return prepared.select(
        *examples.columns, counts_udf(Tfidf.column).alias("entry_counts")
    )
