"""SQL expressions for text normalisation, length statistics and tokenization."""

from __future__ import annotations

from labellens.functions.expressions import literal

# Unicode White_Space, plus the four information separators U+001C to U+001F.
WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]"

# A word is a run of two or more letters, numbers or underscores. The leading a-z is redundant,
# but acts as a fast path that skips the much slower Unicode lookup for most characters.
WORD_PATTERN = r"[a-z\p{L}\p{N}_]{2,}"

# Matches any whitespace run except a single space, the most common case, which needs no rewrite.
_IRREGULAR_WHITESPACE_PATTERN = rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}+|(?<! ))"


def clean_text(text: str) -> str:
    """Collapse and trim whitespace. Preserve case and punctuation, since they signal abuse."""
    return (
        f"trim(regexp_replace({text}, {literal(_IRREGULAR_WHITESPACE_PATTERN)}, ' '))"
    )


def word_count(cleaned_text: str) -> str:
    """Count the space-separated words in cleaned text."""
    space_count = (
        f"octet_length({cleaned_text}) - octet_length(replace({cleaned_text}, ' ', ''))"
    )
    return f"if({cleaned_text} = '', 0, {space_count} + 1)"


def text_length_exprs(cleaned_text: str) -> dict[str, str]:
    """Return code point and word count expressions for cleaned text, keyed by column name."""
    return {
        "text_length": f"length({cleaned_text})",
        "word_count": word_count(cleaned_text),
    }


def digest(text: str) -> str:
    """Hash text to a collision-resistant 32-byte key to avoid shuffling the full text."""
    return f"unhex(sha2({text}, 256))"


def words(text: str, lowercase: bool = True) -> str:
    """Tokenize text into an array of words, preserving their order."""
    return f"regexp_extract_all({f'lower({text})' if lowercase else text}, {literal(WORD_PATTERN)}, 0)"


def ngrams(words_col: str, n: int) -> str:
    """Build space-joined n-grams from an array column of words."""
    if n == 1:
        return words_col
    first_words = f"slice({words_col}, 1, greatest(size({words_col}) - {n - 1}, 0))"
    next_words = "".join(f", ' ', {words_col}[i + {offset}]" for offset in range(1, n))
    return f"transform({first_words}, (word, i) -> concat(word{next_words}))"
