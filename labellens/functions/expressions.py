"""Helpers for building one Spark SQL expression per label.

Expressions are unrolled over the labels instead of looping over arrays, which keeps them inside
whole-stage code generation and lets Spark prune the columns of unused labels.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def literal(value: str | bool | int | float) -> str:
    """Format a Python value as a SQL literal. Floats become doubles, never decimals."""
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(value)


def format_literals(values: Iterable[str | bool | int | float]) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def quote_columns(names: Iterable[str]) -> str:
    """Return comma-separated column names, backtick-quoted in case any is a SQL keyword."""
    return ", ".join(f"`{name}`" for name in names)


def total(terms: Iterable[str]) -> str:
    """Build an expression that sums the given terms."""
    return f"({' + '.join(terms)})"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``AND``."""
    return f"({' AND '.join(f'({condition})' for condition in conditions)})"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``OR``."""
    return f"({' OR '.join(conditions)})"


def record(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to SQL expressions."""
    return f"struct({', '.join(f'{sql} AS `{name}`' for name, sql in fields.items())})"


def columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select``, ``groupBy`` or ``agg``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def explode_records(records: Iterable[Mapping[str, str]]) -> Column:
    """Explode each input row into one row per record, without a shuffle."""
    return expr(f"inline(array({', '.join(map(record, records))}))")
