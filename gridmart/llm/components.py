"""Connected components of a link table as Spark joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmart.sources import store


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it back, which cuts its lineage and gives it a known size."""
    path = store.new_run_dir(df.sparkSession, purpose)
    # A row may hold megabytes, and by default a hundred rows are gathered before the first check of a page's size.
    df.write.option("parquet.page.size.row.check.min", 1).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every linked node; the component is its least node.

    Alternates two steps until nothing changes: nodes hand their larger
    neighbours, then their smaller ones, to the least node around them. Each
    step keeps the components and at most doubles the distance a label travels.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u != v").distinct()
    edges = materialize(edges, "links")
    seen = None
    while True:
        both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        node = Window.partitionBy("u")
        large = (both.withColumn("m", F.least("u", F.min("v").over(node))).filter("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        small = (large.withColumn("m", F.min("v").over(node))
                 .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.*").filter("u != v").distinct())
        edges = materialize(small, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        seen = state
