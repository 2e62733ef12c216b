"""Small synthetic corpora and pure-Python reference implementations shared across tests."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "count key shard start end size label score kept doc words removed root ids bin".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÄÖ ü x 漢字 😀 ▁ \x00",
    "x" * 100_000,
]


def words_of(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters only."""
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def generate_zipf_words(
    rng: Random, length: int, vocab_size: int = 5000, prefix: str = "w"
) -> list[str]:
    """Generate words whose frequencies roughly follow Zipf's law."""
    return [f"{prefix}{int(vocab_size ** rng.random())}" for _ in range(length)]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of texts with sequential ids starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id long, text string").repartition(3)


def add_dirty_data(docs_df: DataFrame) -> DataFrame:
    """Add duplicate rows, rows with null ids or null texts, and columns with conflicting names."""
    null_text_df = docs_df.withColumn("text", lit(None))
    null_id_df = docs_df.withColumn("doc_id", lit(None))
    dirty_df = (
        docs_df.union(docs_df.filter("doc_id % 2 = 0"))
        .union(null_text_df)
        .union(null_id_df)
        .coalesce(3)
    )
    return dirty_df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> Mapping[int, int]:
    """Map each id to the minimum id in its connected component."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
