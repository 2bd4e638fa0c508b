"""Contiguous shards of nearly equal bytes from global prefix sums.

Rows stand in id order (null ids first; rows that share an id by checksum, then
size). Each partition of that order adds up its bytes, the running total of the
partitions before it gives every row its place in the corpus, and a row goes to
the shard in which its first byte falls. Sizes so differ from the target by less
than the longest text. Texts count their UTF-8 bytes plus one for a separator,
so null and empty texts count one. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmart.llm.components import materialize


def balanced_shards(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, size, text_crc32, first_byte, shard, slot)`` for every row; slots count from 0 in each shard."""
    text = F.col(text_col).cast("string").cast("binary")
    sizes = materialize(docs.select(F.col(id_col).cast("long").alias("doc_id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
                                    F.coalesce(F.crc32(text), F.lit(0)).alias("text_crc32")), "sizes")
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["doc_id", "text_crc32", "size"]
    placed = materialize(sizes.repartitionByRange(n, *order).withColumn("part", F.spark_partition_id()), "ranges")

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    parts = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    starts = parts.select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("byte_start"),
                          F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("row_start"), F.sum("bytes").over(Window.partitionBy()).alias("total"))
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (placed.withColumn("upto", F.sum("size").over(within)).withColumn("row", F.row_number().over(Window.partitionBy("part").orderBy(*order)))
            .join(F.broadcast(starts), "part")
            .withColumn("first_byte", F.col("byte_start") + F.col("upto") - F.col("size")).withColumn("row", F.col("row_start") + F.col("row") - 1)
            .withColumn("shard", F.floor(F.col("first_byte").cast("decimal(38,0)") * n_shards / F.col("total")).cast("int")))
    rows = materialize(rows.select("doc_id", "size", "text_crc32", "first_byte", "shard", "row"), "places")
    firsts = rows.groupBy("shard").agg(F.min("row").alias("shard_row"))
    return (rows.join(F.broadcast(firsts), "shard")
            .select("doc_id", "size", "text_crc32", "first_byte", "shard", (F.col("row") - F.col("shard_row")).alias("slot")))


def sharded_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's place in sixteen shards of nearly equal bytes."""
    shards = balanced_shards(spark.read.parquet(f"{input_dir}/documents.parquet"), 16)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
