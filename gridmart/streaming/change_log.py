"""A streaming audit trail: what each arriving message did to the record it revises."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmart.operators.upsert import key_match


class ChangeLog:
    """Logs every message once, with its outcome and its key's figure before and after it.

    ``prepare`` turns raw messages into rows of ``id``, the keys, ``figure``, and
    ``rank``, by which the winner of a key is the greatest. Messages count in order of
    ``arrived``, then ``id``. Outcomes: ``unusable`` (a key in ``required`` is null),
    ``superseded`` (an earlier arrival ranks higher), ``added`` (the key is new), else
    ``revised``.

    The log is its own memory: a micro-batch reads the earlier entries of the keys it
    brings, and writes a folder of its own, which a replay after a stop replaces.
    Copies of a message that was logged before are left out.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], required: Sequence[str], prepare: Callable[[DataFrame], DataFrame]):
        self.spark, self.root, self.keys, self.required, self.prepare = spark, root.rstrip("/"), list(keys), list(required), prepare

    def start_from(self, figures: DataFrame, feed: DataFrame) -> None:
        """Store the figure of every key before the first message, and an empty log; ``feed`` has the messages' columns."""
        figures.select(*self.keys, "figure").write.mode("overwrite").parquet(f"{self.root}/start")
        self._write(self.prepare(feed.limit(0)).withColumns({"outcome": F.lit(""), "figure_before": F.col("figure"), "figure_after": F.col("figure")}), -1)

    def _write(self, entries: DataFrame, batch_id: int) -> None:
        entries.write.mode("overwrite").parquet(f"{self.root}/log/_batch={batch_id}")

    def entries(self, before: int | None = None) -> DataFrame:
        """The log, or what batches before the given one wrote."""
        log = self.spark.read.schema(self.spark.read.parquet(f"{self.root}/log/_batch=-1").schema.add("_batch", "long")).parquet(f"{self.root}/log")
        return (log if before is None else log.where(F.col("_batch") < before)).drop("_batch")

    def record(self, batch: DataFrame, batch_id: int) -> None:
        """Log one micro-batch."""
        earlier = self.entries(batch_id)
        new = self.prepare(batch).dropDuplicates(["id"]).join(earlier.select("id"), "id", "left_anti")
        usable = F.lit(True)
        for key in self.required:
            usable = usable & F.col(key).isNotNull()
        fields = [*self.keys, "id", "arrived", "rank", "figure"]
        fresh = new.where(usable).select(*fields, F.lit(True).alias("fresh"))
        past = earlier.where(usable).select(*fields, F.lit(False).alias("fresh"))
        start = self.spark.read.parquet(f"{self.root}/start")
        # A starting figure comes before all messages and ranks below them, as nulls do.
        types = dict(fresh.dtypes)
        start = start.select(*self.keys, *[F.lit(None).cast(types[c]).alias(c) for c in ("id", "arrived", "rank")], "figure", F.lit(False).alias("fresh"))
        known = past.unionByName(start)
        touched = fresh.select(*self.keys).distinct()
        known = known.join(touched, key_match(known, touched, self.keys), "left_semi")
        order = Window.partitionBy(*self.keys).orderBy(F.col("arrived").asc_nulls_first(), F.col("id").asc_nulls_first())
        best = F.max(F.struct("rank", "figure")).over(order.rowsBetween(Window.unboundedPreceding, -1))
        judged = fresh.unionByName(known).withColumn("best", best).where("fresh")
        beaten = F.coalesce(F.col("best.rank") > F.col("rank"), F.lit(False))
        logged = judged.select(
            *fields, F.when(beaten, "superseded").when(F.col("best").isNull(), "added").otherwise("revised").alias("outcome"),
            F.col("best.figure").alias("figure_before"), F.when(beaten, F.col("best.figure")).otherwise(F.col("figure")).alias("figure_after"))
        nothing = F.lit(None).cast("double")
        unusable = new.where(~usable).select(*fields, F.lit("unusable").alias("outcome"), nothing.alias("figure_before"), nothing.alias("figure_after"))
        self._write(logged.unionByName(unusable), batch_id)

    def run(self, source: DataFrame) -> None:
        """Log every available message, then stop; a later run resumes from the checkpoint."""
        (source.writeStream.foreachBatch(self.record).option("checkpointLocation", f"{self.root}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())
