"""Data-quality audits that replace database constraints and reconcile totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.functions.values import round_half_away


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_counts(tables: Mapping[str, DataFrame], name: str = "object_name", count: str = "row_count") -> DataFrame:
    """One row per table: its name and row count (repeated rows count each time)."""
    return _union([
        df.agg(F.count(F.lit(1)).cast("bigint").alias(count)).select(F.lit(n).alias(name), count)
        for n, df in tables.items()
    ])


def null_key_counts(df: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    """One row counting NULLs per key column; every count is NULL on an empty table.

    ``keys`` maps output column name to key column.
    """
    return df.agg(*[
        F.sum(F.col(k).isNull().cast("bigint")).alias(out) for out, k in keys.items()
    ])


def orphan_counts(df: DataFrame, relationships: Sequence[tuple[str, str, DataFrame, str, bool]],
                  name: str = "relationship_name", count: str = "orphan_rows") -> DataFrame:
    """Rows whose foreign key finds no dimension row, per relationship; a NULL key is an orphan.

    ``relationships`` holds ``(name, foreign key, dimension, dimension key, broadcast)``.
    Every relationship gets a row, with 0 when nothing is orphaned.
    """
    frames = []
    for rel, fk, dim, key, small in relationships:
        keys = dim.select(F.col(key).alias("_dim_key")).distinct()
        keys = F.broadcast(keys) if small else keys
        orphans = df.select(fk).join(keys, F.col(fk) == F.col("_dim_key"), "left_anti")
        frames.append(orphans.agg(F.count(F.lit(1)).cast("bigint").alias(count))
                      .select(F.lit(rel).alias(name), count))
    return _union(frames)


def control_totals(fact: DataFrame, dim: DataFrame, key: str, by: Sequence[str], measure: str,
                   out: str, digits: int = 4) -> DataFrame:
    """Sum of ``measure`` per dimension attributes, rounded half away from zero to ``digits``.

    The dimension is a small code list and is broadcast.
    """
    return (
        fact.join(F.broadcast(dim), key)
        .groupBy(*by)
        .agg(round_half_away(F.sum(measure), digits).alias(out))
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str], count: str = "rows", last_values: Sequence = ()) -> DataFrame:
    """Keys occurring more than once, with their count (NULL equals NULL).

    Name ``last_values`` where the last key takes no others: rows that differ in it
    alone are then shuffled as one.
    """
    if not last_values:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count)).where(F.col(count) > 1)
    *group, last = keys
    counts = df.groupBy(*group).agg(*[F.count_if(F.col(last).eqNullSafe(F.lit(v))).alias(f"_n{i}") for i, v in enumerate(last_values)])
    rows = F.array(*[F.struct(F.lit(v).cast(df.schema[last].dataType).alias(last), F.col(f"_n{i}").alias(count)) for i, v in enumerate(last_values)])
    return counts.select(*group, F.inline(rows)).where(F.col(count) > 1)


def not_null_violations(tables: Mapping[str, tuple[DataFrame, Sequence[str]]], table: str = "table_name",
                        column: str = "column_name", count: str = "null_count") -> DataFrame:
    """NULL count for each required column of each table; 0, never NULL, on empty tables."""
    frames = []
    for name, (df, cols) in tables.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols])
        rows = F.array(*[F.struct(F.lit(c).alias(column), F.col(c).alias(count)) for c in cols])
        frames.append(counts.select(F.inline(rows)).select(F.lit(name).alias(table), column, count))
    return _union(frames)


def assert_clean(df: DataFrame, what: str) -> None:
    """Raise ``ValueError`` naming ``what`` when ``df`` has any row (a failed audit)."""
    bad = df.limit(5).collect()
    if bad:
        raise ValueError(f"check failed: {what}: {[r.asDict() for r in bad]}")


def row_digest(columns: Sequence[str]) -> Column:
    """Two 64-bit hashes of a row; which columns are NULL counts as well."""
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return F.struct(F.xxhash64(nulls, *columns).alias("a"), F.xxhash64(F.lit(1), nulls, *columns).alias("b"))


def bag_difference(before: DataFrame, after: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: ``rows_before, rows_after, rows_added, rows_removed`` between two bags of rows, NULLs equal.

    Only digests of the rows are shuffled, and repeated rows are counted before.
    """
    side = lambda df, b: df.select(row_digest(columns).alias("row"), F.lit(b).alias("b"), F.lit(1 - b).alias("a"))
    each = side(before, 1).unionByName(side(after, 0)).groupBy("row").agg(F.sum("b").alias("b"), F.sum("a").alias("a"))
    total = lambda c, name: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name)
    return each.agg(total("b", "rows_before"), total("a", "rows_after"),
                    total(F.greatest(F.col("a") - F.col("b"), F.lit(0)), "rows_added"), total(F.greatest(F.col("b") - F.col("a"), F.lit(0)), "rows_removed"))
