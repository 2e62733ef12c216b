"""SQL expressions for ratios, classification metrics, probabilities and split hashes."""

from __future__ import annotations

from labellens.functions.expressions import all_of, literal

HASH_BITS = 32

_DECIMAL_PATTERN = r"\A\s*([+-]?)(\d+(?:\.\d*)?|\.\d+)(?:[eE]([+-]?\d+))?\s*\z"


def divide_or_null(part: str, total: str) -> str:
    """Compute ``part / total``, or null if the denominator is zero."""
    return f"try_divide({part}, {total})"


def divide_or_zero(part: str, total: str) -> str:
    """Compute ``part / total``, or zero if the denominator is zero."""
    return f"coalesce({divide_or_null(part, total)}, 0D)"


def f1(
    tp: str = "true_positive", fp: str = "false_positive", fn: str = "false_negative"
) -> str:
    """Compute F1 with a single division of exact counts, so equal fractions compare equal."""
    return divide_or_zero(f"2 * ({tp})", f"2 * ({tp}) + ({fp}) + ({fn})")


def precision_recall_f1(
    tp: str = "true_positive",
    fp: str = "false_positive",
    fn: str = "false_negative",
    prefix: str = "",
) -> dict[str, str]:
    """Return precision, recall and F1 expressions by column name. Undefined metrics are zero."""
    return {
        f"{prefix}precision": divide_or_zero(tp, f"({tp}) + ({fp})"),
        f"{prefix}recall": divide_or_zero(tp, f"({tp}) + ({fn})"),
        f"{prefix}f1": f1(tp, fp, fn),
    }


def sigmoid(logit: str) -> str:
    """Convert a logit to a probability. Extreme logits saturate to exactly 0 or 1."""
    return f"(1D / (1D + exp(-double({logit}))))"


def is_finite_vector(vector: str, size: int) -> str:
    """Check that an array has exactly ``size`` values, all finite and non-null. Never yields null."""
    # Spark sorts NaN above infinity, so the upper bound rules out both.
    checks = [
        f"size({vector}) = {size}",
        f"array_max({vector}) < double('Infinity')",
        f"array_min({vector}) > double('-Infinity')",
        f"NOT exists({vector}, value -> value IS NULL)",
    ]
    return f"coalesce({all_of(checks)}, false)"


def parse_binary_label(text: str) -> str:
    """Parse a decimal string exactly equal to 0 or 1 (e.g. ``-0``, ``0.10e1``), otherwise null.

    Compares digits directly, because casting to double would round 0.99999999999999999 to 1 and
    underflow 1e-400 to 0.
    """
    sign, mantissa, exponent = (
        f"regexp_extract({text}, {literal(_DECIMAL_PATTERN)}, {n})" for n in (1, 2, 3)
    )
    digits = f"replace({mantissa}, '.')"
    required_exponent = f"instr({digits}, '1') + 1 - instr({mantissa} || '.', '.')"
    parsed_exponent = f"if({exponent} = '', 0, try_cast({exponent} AS bigint))"
    is_one = f"{sign} != '-' AND {required_exponent} = {parsed_exponent}"
    return (
        f"CASE WHEN {text} IN ('0', '1') THEN int({text}) "
        f"WHEN {text} RLIKE {literal(_DECIMAL_PATTERN)} THEN "
        f"CASE replace({digits}, '0') WHEN '' THEN 0 WHEN '1' THEN if({is_one}, 1, NULL) END END"
    )


def split_hash(key: str, salt: str, seed: int) -> str:
    """Compute a uniform, deterministic 32-bit hash of the salted key, reproducible in any engine."""
    salted_key = f"concat({literal(f'{seed}:{salt}:')}, string({key}))"
    return f"bigint(conv(substr(md5({salted_key}), 1, {HASH_BITS // 4}), 16, 10))"
