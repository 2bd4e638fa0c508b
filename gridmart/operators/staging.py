"""Staging operators: clean delivered text, infer and cast types, and apply row rules.

All are narrow transformations (no shuffle) except ``infer_types``, which is one
global aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.functions.values import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    NULL_TOKENS,
    null_if_token,
    parse_number,
    parse_whole_number,
)


def null_tokens(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace the missing-value texts in ``columns`` (default: every string column) by NULL.

    Column names and order are kept; one ``select``, so the scan stays pruned.
    """
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if f.dataType.simpleString() == "string"
    }
    return df.select(*[
        null_if_token(F.col(c), tokens).alias(c) if c in targets else F.col(c) for c in df.columns
    ])


def infer_types(df: DataFrame) -> DataFrame:
    """Infer each column's narrowest type from every row: ``bigint``, ``double`` or ``string``.

    Expects NULL tokens already removed. One pass: a global aggregate counting, per
    column, the non-null values and those that fail the integer and decimal forms.
    Returns ``column_name, inferred_type, non_null_values`` in column order.
    """
    aggs = []
    for i, c in enumerate(df.columns):
        v = F.col(c).cast("string")
        is_int = v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull()
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.count_if(v.isNotNull() & ~is_int).alias(f"i{i}"),
            F.count_if(v.isNotNull() & ~v.rlike(DECIMAL_PATTERN)).alias(f"d{i}"),
        ]
    counts = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i).alias("position"),
            F.col(f"n{i}").alias("non_null_values"),
            F.col(f"i{i}").alias("not_integer"),
            F.col(f"d{i}").alias("not_decimal"),
        )
        for i, c in enumerate(df.columns)
    ])
    long = counts.select(F.inline(rows))
    kind = (
        F.when(F.col("non_null_values") == 0, "string")
        .when(F.col("not_integer") == 0, "bigint")
        .when(F.col("not_decimal") == 0, "double")
        .otherwise("string")
    )
    return long.select("column_name", kind.alias("inferred_type"), "non_null_values")


def cast_columns(df: DataFrame, spec: Sequence[tuple[str, str, str]], tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Select, rename and safely cast columns; a value that does not parse becomes NULL.

    ``spec`` lists ``(source column, output name, type)`` with type ``string``,
    ``int`` (number rounded half away from zero), ``double``, or ``keep`` (copied as is). Missing-value texts
    are NULL in every column. A source column absent from ``df`` gives NULL.
    """
    present = set(df.columns)
    out = []
    for source, name, kind in spec:
        c = F.col(source) if source in present else F.lit(None).cast("string")
        if kind == "keep":
            e = c
        elif kind == "string":
            e = null_if_token(c, tokens)
        elif kind == "int":
            e = parse_whole_number(c, tokens)
        elif kind == "double":
            e = parse_number(c, tokens)
        else:
            raise ValueError(f"unsupported type {kind!r}")
        out.append(e.alias(name))
    return df.select(*out)


def require_fields(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where every column in ``columns`` is not NULL (pushed to the scan when possible)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def code_has_length(column: str, n: int = 3):
    """Predicate: ``column`` is present and exactly ``n`` characters long."""
    return F.col(column).isNotNull() & (F.length(F.col(column)) == n)


def filter_code_length(df: DataFrame, column: str, n: int = 3) -> DataFrame:
    """Keep rows whose code is present and exactly ``n`` characters long; nothing else is checked."""
    return df.where(code_has_length(column, n))
