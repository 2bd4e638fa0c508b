"""What the headline figures were as known at the end of each month, while revisions came in.

A country-year's figures hold from the month in which they became known until a
later-published revision arrives. Each change of hands is one signed difference,
so all months follow from one pass over the feed and a running total, not from
one merged panel a month.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmart.functions.values import percent
from gridmart.operators.staging import cast_columns, code_has_length
from gridmart.plans import energy_spec as spec
from gridmart.plans import revisions as R
from gridmart.plans import warehouse as W

KEY = list(R.KEY)
FIGURES = ("fact_rows", "total_twh", "renewable_twh")


def _figures() -> list:
    """Of one panel row: its fact rows, their generation, and the renewable part of it."""
    reported = [gen for *_, gen, _ in spec.SOURCES]
    renewable = [gen for _, _, _, group, _, _, gen, _ in spec.SOURCES if group == spec.RENEWABLE_GROUP]
    add = lambda columns: reduce(lambda a, b: a + b, columns)
    total = lambda names: add([F.coalesce(F.col(c), F.lit(0.0)) for c in names])
    return [add([F.col(c).isNotNull().cast("bigint") for c in reported]).alias("fact_rows"), total(reported).alias("total_twh"), total(renewable).alias("renewable_twh")]


def figure_changes(panel: DataFrame, updates: DataFrame) -> DataFrame:
    """``(country_name, year, month, fact_rows, total_twh, renewable_twh)``: signed changes; the panel's own have no month."""
    is_country = code_has_length("iso_code", 3)
    start = panel.where(is_country).select(*KEY, *_figures()).groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in FIGURES])
    typed = cast_columns(updates, [*W.STANDARD_SPEC, *[(c, c, "keep") for c in ("update_id", "published_at", "received_at")]])
    revised = typed.where(is_country & F.col("country_name").isNotNull() & F.col("year").isNotNull())
    revised = revised.select(*KEY, F.trunc("received_at", "month").alias("month"), F.struct("published_at", "update_id", *_figures()).alias("revision"))
    # One row for each month in which a country-year was revised; what is known is the latest publication so far.
    monthly = revised.groupBy(*KEY, "month").agg(F.max("revision").alias("revision"))
    history = Window.partitionBy(*KEY).orderBy("month")
    monthly = monthly.withColumn("known", F.max("revision").over(history)).withColumn("before", F.lag("known").over(history))
    first = start.select(*KEY, F.struct(*FIGURES).alias("start"))
    monthly = monthly.join(first, KEY, "left")
    change = [(F.col(f"known.{c}") - F.coalesce(F.when(F.col("before").isNotNull(), F.col(f"before.{c}")).otherwise(F.col(f"start.{c}")), F.lit(0))).alias(c) for c in FIGURES]
    return (start.select("country_name", "year", F.lit(None).cast("date").alias("month"), *FIGURES)
            .unionByName(monthly.select("country_name", "year", "month", *change)))


def headline_history(panel: DataFrame, updates: DataFrame) -> DataFrame:
    """The headline figures of the latest year known at the end of every month with arrivals."""
    changes = figure_changes(panel, updates).groupBy("country_name", "year", "month").agg(*[F.sum(c).alias(c) for c in FIGURES])
    # A country counts in a year while it has fact rows there.
    history = Window.partitionBy("country_name", "year").orderBy(F.col("month").asc_nulls_first())
    counts = (F.sum("fact_rows").over(history) > 0).cast("bigint")
    changes = changes.withColumn("counts", counts).withColumn("countries", F.col("counts") - F.coalesce(F.lag("counts").over(history), F.lit(0)))
    sums = ("countries", *FIGURES)
    yearly = changes.groupBy("year", "month").agg(*[F.sum(c).alias(c) for c in sums])
    # From here on there is a row for each year and month at most.
    months = updates.select(F.trunc("received_at", "month").alias("month")).distinct()
    every = F.array_sort(F.collect_set("month"))
    grid = yearly.select("year").distinct().join(F.broadcast(months.agg(every.alias("months"))), F.lit(True)).select("year", F.explode("months").alias("month"))
    upto = Window.partitionBy("year").orderBy(F.col("month").asc_nulls_first())
    known = (grid.withColumn("asked", F.lit(True)).join(yearly, ["year", "month"], "full")
             .select("year", "month", "asked", *[F.sum(F.coalesce(c, F.lit(0))).over(upto).alias(c) for c in sums]))
    latest = known.where("asked").groupBy("month").agg(F.max(F.when(F.col("fact_rows") > 0, F.struct("year", *sums))).alias("k"))
    total = F.col("k.total_twh")
    return months.join(latest, "month", "left").select(
        F.col("month").alias("known_month"), "k.year", F.coalesce("k.countries", F.lit(0)).cast("bigint").alias("countries"), total.alias("total_twh"),
        percent(F.col("k.renewable_twh"), F.when(total != 0, total)).alias("renewable_share"))


def headline_kpis_by_vintage(spark: SparkSession, input_dir: str) -> DataFrame:
    """The dashboard's headline figures as known at the end of each month of the revision feed."""
    return headline_history(W.standardize(W.read_panel(spark, input_dir)), R.read_updates(spark, input_dir))
