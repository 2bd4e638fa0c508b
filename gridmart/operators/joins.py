"""Joins of the star schema: point-in-time lookup, star join and latest-period slice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def point_in_time_join(df: DataFrame, dim: DataFrame, keys: Sequence[str], at: str,
                       start: str = "start_year", end: str = "end_year",
                       take: Sequence[str] = ("key",), how: str = "inner") -> DataFrame:
    """Attach the dimension version valid at ``at`` (``start <= at <= end``) for the same entity.

    The entity keys are equality conditions, so Spark plans a hash or sort-merge
    join with the range test as a residual filter, never a nested loop. The fan-out
    is bounded by the versions of one entity. The dimension is left to adaptive
    execution, which broadcasts it only when its measured size is small enough.
    """
    d = dim.select(*[F.col(k).alias(f"_d_{k}") for k in keys], F.col(start).alias("_d_start"),
                   F.col(end).alias("_d_end"), *[F.col(t) for t in take])
    cond = [F.col(k) == F.col(f"_d_{k}") for k in keys]
    cond.append(F.col(at).between(F.col("_d_start"), F.col("_d_end")))
    joined = df.join(d, on=cond, how=how)
    return joined.drop(*[f"_d_{k}" for k in keys], "_d_start", "_d_end")


def latest_period_value(df: DataFrame, period: str | Column) -> Column:
    """Scalar subquery: the greatest ``period`` over all rows of ``df``, evaluated once."""
    p = F.col(period) if isinstance(period, str) else period
    return df.select(F.max(p)).scalar()


def latest_period(df: DataFrame, period: str, source: DataFrame | None = None,
                  source_period: str | Column | None = None) -> DataFrame:
    """Keep the rows of the latest period, taken over ``source`` (default ``df``) before any filter.

    The maximum is an uncorrelated scalar subquery, so the filter can still reach
    the scan (and prune partitions when the table is partitioned by the period).
    """
    src = df if source is None else source
    latest = latest_period_value(src, source_period if source_period is not None else period)
    return df.where(F.col(period) == latest)


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str, bool]], columns: Sequence[str] | None = None) -> DataFrame:
    """Inner equi-join of the fact to each dimension on its key.

    ``dims`` holds ``(dimension, key, broadcast)``. Broadcast only dimensions whose
    size is bounded by construction (a calendar, a fixed code list); leave the
    others to adaptive execution, which broadcasts them after measuring them.
    """
    out = fact
    for dim, key, small in dims:
        out = out.join(F.broadcast(dim) if small else dim, on=key, how="inner")
    return out.select(*columns) if columns else out
