"""Type-2 dimension history from periodic snapshots (gaps and islands).

Every window here is partitioned by the entity key and ordered by period, and all
of them share one specification, so Spark plans a single hash exchange for the
change flags, the running version number and the collapse into validity ranges.
A window partition is one entity's history, bounded by the number of periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _entity_window(keys: Sequence[str], order: str):
    return Window.partitionBy(*keys).orderBy(F.col(order).asc())


def change_flags(df: DataFrame, keys: Sequence[str], order: str, tracked: Sequence[str],
                 flag: str = "new_version_flag") -> DataFrame:
    """Add ``flag``: 1 on an entity's first row or when a tracked attribute differs from the row before.

    Gaps in ``order`` do not matter; NULL compares equal to NULL.
    """
    w = _entity_window(keys, order)
    current = F.struct(*[F.col(c) for c in tracked])
    previous = F.lag(current).over(w)
    changed = previous.isNull() | ~current.eqNullSafe(previous)
    return df.withColumn(flag, changed.cast("int"))


def version_numbers(df: DataFrame, keys: Sequence[str], order: str, flag: str = "new_version_flag",
                    version: str = "version_number") -> DataFrame:
    """Add ``version``: running sum of ``flag`` in period order, so each unchanged run shares a number."""
    w = _entity_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(version, F.sum(F.col(flag)).over(w).cast("int"))


def validity_ranges(df: DataFrame, keys: Sequence[str], order: str, tracked: Sequence[str],
                    version: str = "version_number", start: str = "start_year",
                    end: str = "end_year") -> DataFrame:
    """Collapse each numbered run into one row with its first and last period, both inclusive.

    Grouping on the entity key plus the run's attributes reuses the window's hash
    partitioning on the entity key, so no further exchange is planned.
    """
    return (
        df.groupBy(*keys, version, *tracked)
        .agg(F.min(order).alias(start), F.max(order).alias(end))
        .select(*keys, *tracked, start, end)
    )


def flag_current(df: DataFrame, keys: Sequence[str], start: str = "start_year", end: str = "end_year",
                 name: str = "is_current") -> DataFrame:
    """Mark each entity's newest version (greatest end, then greatest start), whatever year it ends."""
    w = Window.partitionBy(*keys).orderBy(F.col(end).desc(), F.col(start).desc())
    return df.withColumn(name, F.row_number().over(w) == 1)


def surrogate_keys(df: DataFrame, order_by: Sequence[str], name: str = "key",
                   partitions: int | None = None) -> DataFrame:
    """Add a dense ``bigint`` key 1..N following the total order ``order_by`` (ascending, NULLs first).

    A global ``row_number`` would move every row into one task. Instead rows are
    range-partitioned on the order, the placement is frozen with a reliable
    checkpoint (range bounds are sampled and may differ between evaluations), each
    partition is counted, and a partition's first key is the running total of the
    partitions before it. Only the per-partition counts (one row per partition)
    are ordered globally. The keys are independent of the input's partitioning as
    long as ``order_by`` is a total order of the rows.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in order_by]
    ranged = (
        df.repartitionByRange(n, *order)
        .withColumn("_range_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_range_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_range_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_range_part").orderBy(*order)
    return (
        ranged.withColumn("_local", F.row_number().over(local))
        .join(F.broadcast(offsets), "_range_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_range_part", "_local", "_offset")
    )


def scd2_dimension(df: DataFrame, keys: Sequence[str], order: str, tracked: Sequence[str],
                   key_name: str = "key", start: str = "start_year", end: str = "end_year",
                   current: str = "is_current") -> DataFrame:
    """Whole type-2 dimension from snapshots: one row per version with key, range and current flag.

    Only a change of a tracked attribute opens a version; a return to earlier
    values opens another one; gaps open nothing. Keys are dense, 1..N in the order
    of ``keys``, then start, then end.
    """
    flagged = change_flags(df.select(*keys, order, *tracked), keys, order, tracked, "_flag")
    numbered = version_numbers(flagged, keys, order, "_flag", "_version")
    ranges = validity_ranges(numbered, keys, order, tracked, "_version", start, end)
    with_current = flag_current(ranges, keys, start, end, current)
    keyed = surrogate_keys(with_current, [*keys, start, end], key_name)
    return keyed.select(key_name, *keys, *tracked, start, end, current)
