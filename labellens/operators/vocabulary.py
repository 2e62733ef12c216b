"""Tokenize texts into n-grams and fit TF-IDF vocabularies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import desc, posexplode_outer, row_number

from labellens.functions.expressions import any_of, columns, literal
from labellens.functions.text import ngrams, words
from labellens.operators.relational import top_n_rows
from labellens.runtime import checkpointed


@dataclass(frozen=True)
class TermSettings:
    """Settings for tokenization and vocabulary selection.

    Attributes:
        ngram_range: Minimum and maximum n-gram length, in words.
        lowercase: Whether to lowercase the text.
        min_df: Minimum number of documents a term must occur in.
        max_df: Maximum fraction of documents a term may occur in.
        max_features: Maximum vocabulary size; the most frequent eligible terms are kept. This
            bounds the model size, and therefore the amount of data sent to the executors.
    """

    ngram_range: tuple[int, int] = (1, 2)
    lowercase: bool = True
    min_df: int = 3
    max_df: float = 0.95
    max_features: int = 50_000

    def __post_init__(self) -> None:
        if not 1 <= self.ngram_range[0] <= self.ngram_range[1]:
            raise ValueError(f"Not a range of word counts: {self.ngram_range}")

    @property
    def term_lengths(self) -> range:
        """The n-gram lengths to generate."""
        return range(self.ngram_range[0], self.ngram_range[1] + 1)


def with_words(
    examples: DataFrame, settings: TermSettings = TermSettings()
) -> DataFrame:
    """Tokenize ``comment_text`` into a ``words`` column, preserving word order."""
    return examples.select(
        "*", *columns(words=words("comment_text", settings.lowercase))
    )


def with_terms(
    examples: DataFrame, settings: TermSettings = TermSettings()
) -> DataFrame:
    """Add the n-grams of ``comment_text`` as ``terms``, ordered by word count, then position."""
    terms = f"concat({', '.join(ngrams('words', n) for n in settings.term_lengths)})"
    return with_words(examples, settings).select(
        *examples.columns, *columns(terms=terms)
    )


def _term_counts(
    examples: DataFrame, subsets: Mapping[str, str], settings: TermSettings
) -> DataFrame:
    """Compute document frequency (``df_<subset>``) and term frequency (``tf_<subset>``) per term.

    The empty term is a sentinel that holds the document count.

    Sorting each document's term array identifies the first occurrence of each term. Both counts
    then come from one map-side aggregation, which avoids shuffling (document, term) pairs.
    """
    subset_flags = {f"in_{name}": condition for name, condition in subsets.items()}
    documents = with_terms(examples.filter(any_of(subsets.values())), settings).select(
        columns(**subset_flags, sorted_terms="sort_array(array_append(terms, ''))")
    )
    # An outer explode stops Spark from adding a non-empty filter that would re-tokenize each text.
    occurrences = documents.select(
        "*", posexplode_outer("sorted_terms").alias("place", "term")
    )
    is_first = "NOT (get(sorted_terms, place - 1) <=> term)"
    count_exprs = {}
    for name in subsets:
        count_exprs[f"df_{name}"] = f"count_if(in_{name} AND {is_first})"
        count_exprs[f"tf_{name}"] = f"count_if(in_{name})"
    return occurrences.groupBy("term").agg(*columns(**count_exprs))


def _term_frequency_histogram(terms: DataFrame) -> list[Row]:
    """Collect a ``tf`` histogram with eight buckets per doubling, plus one for the empty term."""
    bucket_keys = columns(is_empty="term = ''", magnitude="floor(log2(tf) * 8)")
    bucket_stats = columns(
        size="count_if(term != '')",
        least_tf="min(tf)",
        least_df="min(df)",
        most_df="max(df)",
    )
    return terms.groupBy(bucket_keys).agg(*bucket_stats).collect()


def _find_tf_cutoff(buckets: Sequence[Row], df_limit: float, terms_needed: int) -> int:
    """Return a ``tf`` cutoff met by at least ``terms_needed`` eligible terms, or 0 as a fallback.

    Terms below the cutoff cannot enter the vocabulary, so they can be pruned before ranking.
    """
    for row in sorted(buckets, key=lambda row: -row.least_tf):
        terms_needed -= row.size if row.most_df <= df_limit else 0
        if terms_needed <= 0:
            return row.least_tf
    return 0


def _select_top_terms(
    counts: DataFrame, subset: str, settings: TermSettings
) -> DataFrame:
    """Select the most frequent terms within the document frequency limits.

    A histogram-based cutoff prunes rare terms first, so few extra terms are ranked.
    """
    subset_counts = counts.select(
        "term", *columns(df=f"df_{subset}", tf=f"tf_{subset}")
    )
    frequent = subset_counts.filter(f"df >= {max(settings.min_df, 1)}")
    buckets = _term_frequency_histogram(frequent)
    document_count = max((row.most_df for row in buckets), default=0)
    df_limit = float(settings.max_df * document_count)
    if not any(row.size and row.least_df <= df_limit for row in buckets):
        raise ValueError(f"The vocabulary of the {subset} rows is empty")
    tf_cutoff = _find_tf_cutoff(buckets, df_limit, settings.max_features)
    eligible = frequent.filter(
        f"term != '' AND df <= {literal(df_limit)} AND tf >= {tf_cutoff}"
    )
    return top_n_rows(eligible, [desc("tf"), "term"], settings.max_features).select(
        "term",
        (row_number().over(Window.orderBy("term")) - 1).alias("term_index"),
        "df",
        "tf",
        *columns(idf=f"ln({document_count + 1} / (df + 1)) + 1"),
    )


def fit_vocabularies(
    examples: DataFrame,
    subsets: Mapping[str, str],
    settings: TermSettings = TermSettings(),
) -> dict[str, DataFrame]:
    """Fit a vocabulary ``(term, term_index, df, tf, idf)`` per subset, in one pass and shuffle.

    Args:
        subsets: Mapping of subset name to the SQL predicate that selects its rows.

    Raises:
        ValueError: If any subset has no terms within the frequency limits.
    """
    min_df_filter = any_of(
        ["term = ''", *(f"df_{name} >= {settings.min_df}" for name in subsets)]
    )
    counts = checkpointed(
        _term_counts(examples, subsets, settings).filter(min_df_filter)
    )
    return {name: _select_top_terms(counts, name, settings) for name in subsets}


def fit_vocabulary(
    examples: DataFrame, settings: TermSettings = TermSettings()
) -> DataFrame:
    """Fit a single vocabulary on all input rows; see ``fit_vocabularies``."""
    return fit_vocabularies(examples, {"training": "true"}, settings)["training"]
