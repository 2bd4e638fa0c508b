"""Generic analytical operators: grouped sums, top-k, shares, cohorts and dense grids.

Aggregations rely on Spark's partial (map-side) aggregation, so a hot group is
pre-aggregated in every task before the shuffle. Top-k per group is written as
``row_number() <= k``, which Spark plans with a group limit before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.functions.values import percent, round_half_away


def grouped_sum(df: DataFrame, by: Sequence[str], measure: str, out: str) -> DataFrame:
    """Sum of ``measure`` per group of ``by``."""
    return df.groupBy(*by).agg(F.sum(measure).alias(out))


def grouped_sum_by_category(df: DataFrame, by: Sequence[str], category: str, values: Sequence[str], measure: str, out: str,
                            together: Sequence[str] = ()) -> DataFrame:
    """``grouped_sum`` per group of ``by`` and ``category``, a text among the few ``values``.

    A group is shuffled as one row with a sum for each category, not as a row for each.
    ``measure`` holds no NULL. Result rows may be laid ``together`` by some of ``by``.
    """
    sums = df.groupBy(*by).agg(*[F.sum(F.when(F.col(category) == v, F.col(measure))).alias(f"_sum{i}") for i, v in enumerate(values)])
    sums = sums.hint("rebalance", *together) if together else sums
    rows = F.array(*[F.struct(F.lit(v).alias(category), F.col(f"_sum{i}").alias(out)) for i, v in enumerate(values)])
    return sums.select(*by, F.inline(rows)).where(F.col(out).isNotNull())


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in a total ``order`` (planned as a distributed take-ordered)."""
    return df.orderBy(*order).limit(n)


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in a total ``order``, numbered 1..n without gaps."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def part_of_total(df: DataFrame, by: Sequence[str], measure: str, part: Column, part_name: str,
                  total_name: str, pct_name: str, digits: int | None = 2,
                  positive_total: bool = True) -> DataFrame:
    """Per group: the sum of ``measure`` over rows where ``part`` holds (0 if none), the total, and the percentage.

    Groups whose total is not positive are dropped when ``positive_total``. The
    percentage is rounded half away from zero to ``digits`` decimals unless None.
    """
    m = F.col(measure)
    agg = df.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(part, m)), F.lit(0.0)).alias(part_name),
        F.sum(m).alias(total_name),
    )
    if positive_total:
        agg = agg.where(F.col(total_name) > 0)
    pct = percent(F.col(part_name), F.col(total_name))
    if digits is not None:
        pct = round_half_away(pct, digits)
    return agg.withColumn(pct_name, pct)


def _entity_period_hits(df: DataFrame, entity: str, period: str, value: str, threshold: float) -> DataFrame:
    """One row per entity and period with observations: whether any value reaches the threshold."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(entity, period)
        .agg(F.max((F.col(value) >= F.lit(threshold)).cast("int")).alias("_hit"))
    )


def _cohort_members(hits: DataFrame, entity: str, period: str, cohort: str) -> DataFrame:
    return (
        hits.where(F.col("_hit") == 1)
        .groupBy(entity)
        .agg(F.min(period).alias(cohort))
    )


def threshold_cohorts(df: DataFrame, entity: str, period: str, value: str, threshold: float,
                      cohort: str = "cohort_year", size: str = "cohort_size") -> DataFrame:
    """Cohorts of entities by the first period their value reached ``threshold``, with their sizes."""
    members = _cohort_members(_entity_period_hits(df, entity, period, value, threshold), entity, period, cohort)
    # One row per member entity, so a plain count is the number of distinct members.
    return members.groupBy(cohort).agg(F.count(F.lit(1)).alias(size))


def cohort_retention(df: DataFrame, entity: str, period: str, value: str, threshold: float,
                     cohort: str = "cohort_year", offset: str = "years_since_threshold",
                     size: str = "cohort_size", retained: str = "retained_countries",
                     pct: str = "retention_pct") -> DataFrame:
    """Per cohort and periods elapsed: size, members at or above the threshold, and percentage.

    Not survival: a member can drop out and return. Members without data in a
    period count as lost (the denominator is the cohort size). An offset appears
    only when some member has an observation then. Each entity's first period at
    the threshold comes from a window over its own periods (bounded by the
    calendar), not from a self-join over all pairs. Every member reaches the
    threshold in its cohort period, so the cohort size is the count at offset 0.
    """
    hits = _entity_period_hits(df, entity, period, value, threshold)
    first = F.min(F.when(F.col("_hit") == 1, F.col(period))).over(Window.partitionBy(entity))
    per_offset = (
        hits.withColumn(cohort, first)
        .where(F.col(cohort).isNotNull() & (F.col(period) >= F.col(cohort)))
        .groupBy(cohort, (F.col(period) - F.col(cohort)).cast("int").alias(offset))
        .agg(F.sum("_hit").alias(retained))
    )
    # One row per cohort and offset: a window per cohort over these few rows.
    cohort_size = F.max(F.when(F.col(offset) == 0, F.col(retained))).over(Window.partitionBy(cohort))
    return per_offset.select(
        F.col(cohort).cast("int").alias(cohort), offset, cohort_size.cast("bigint").alias(size),
        F.col(retained).cast("bigint").alias(retained),
        round_half_away(percent(F.col(retained), cohort_size), 2).alias(pct),
    )


def trailing_matrix(df: DataFrame, row: str, period: str, value: str, n: int) -> DataFrame:
    """Dense ``period x row`` grid of the last ``n`` periods, missing cells filled with 0.

    The window ends at the greatest period present. The axes are the periods and
    row labels present inside the window, so the grid has at most ``n`` times the
    number of row labels cells; it is built from two bounded axis arrays.
    """
    top = df.select(F.max(period)).scalar()
    inside = df.where(F.col(period) >= top - F.lit(n - 1))
    axes = inside.agg(F.collect_set(period).alias("_periods"), F.collect_set(row).alias("_rows"))
    grid = axes.select(F.explode("_periods").alias(period), "_rows").select(
        period, F.explode("_rows").alias(row))
    return (
        grid.join(inside, [period, row], "left")
        .select(period, row, F.coalesce(F.col(value), F.lit(0.0)).alias(value))
    )


def fill_gaps(df: DataFrame, group: Sequence[str], period: str, value: str, estimated: str) -> DataFrame:
    """One row for every whole ``period`` from a group's first to its last, with ``estimated`` true for added ones.

    Added values lie on the straight line between the nearest periods before and
    after. A group holds each period once and is as long as its history.
    """
    w = Window.partitionBy(*group).orderBy(period)
    after, then = F.lead(period).over(w), F.lead(value).over(w)
    rows = df.select(*group, F.col(period).alias("_from"), F.col(value).alias("_value"), after.alias("_to"), then.alias("_then"))
    rows = rows.withColumn(period, F.explode(F.sequence(F.col("_from"), F.coalesce(F.col("_to") - 1, F.col("_from")))))
    between = (F.col(period) - F.col("_from")) / (F.col("_to") - F.col("_from"))
    added = F.col(period) > F.col("_from")
    return rows.select(*group, period, F.when(added, F.col("_value") + (F.col("_then") - F.col("_value")) * between).otherwise(F.col("_value")).alias(value),
                       added.alias(estimated))


def rank_all(df: DataFrame, by: str, rank: str = "rank") -> DataFrame:
    """Rank all rows by ``by``, the greatest first: one plus the number of rows with a greater value.

    Rows are dealt by ranges of the value, so equal ones meet, and each range is
    ranked by itself, after the rows of the ranges before it. The ranges are kept in
    a reliable checkpoint, as their bounds are sampled.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(by).desc()).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    starts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    own = F.rank().over(Window.partitionBy("_range").orderBy(F.col(by).desc()))
    return (ranged.withColumn("_rank", own).join(F.broadcast(starts), "_range")
            .withColumn(rank, (F.col("_before") + F.col("_rank")).cast("bigint")).drop("_range", "_rank", "_before"))


def with_neighbours(df: DataFrame, entity: Sequence[str], order: str, values: Sequence[str], previous: str, following: str) -> DataFrame:
    """Add each of ``values`` at its nearest earlier and later ``order`` of the entity, null where there is none.

    The new columns are named by the value with ``previous`` or ``following`` before
    it. A null is no value; of several values at one ``order`` the greatest stands for
    it. Both windows start at an end of the history, so each row is added to a running
    maximum once, and all values share one shuffle.
    """
    span = (Window.unboundedPreceding, -1)
    up = Window.partitionBy(*entity).orderBy(order).rangeBetween(*span)
    down = Window.partitionBy(*entity).orderBy(F.col(order).desc()).rangeBetween(*span)
    nearest = lambda v, place, w: F.max(F.when(F.col(v).isNotNull(), F.struct(place.alias("at"), F.col(v).alias("value")))).over(w)["value"]
    return df.withColumns({f"{previous}{v}": nearest(v, F.col(order), up) for v in values}
                          | {f"{following}{v}": nearest(v, -F.col(order), down) for v in values})
