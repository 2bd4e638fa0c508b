"""Structured Streaming jobs over the revision feed.

Both jobs keep their progress in a checkpoint below their root, so a restarted
job resumes without losing or re-applying messages. Each micro-batch writes to
folders of its own and reads only what earlier batches wrote. A stop at any point
so leaves all earlier state whole, and a replayed batch gives the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gridmart.functions.times import instant_to_ntz, ntz_to_instant
from gridmart.operators.upsert import in_columns, key_match, latest_per_key, replace_by_key

# Key buckets of a new stream; a micro-batch rewrites only the buckets its messages touch.
BUCKETS = 16


def stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet messages at ``path`` (a folder of arriving files, or one file)."""
    pattern = path.rstrip("/")
    pattern = pattern[:-1] + "[" + pattern[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


@dataclass(frozen=True)
class UpsertRules:
    """What an upsert stream needs to know about its records.

    ``prepare`` turns raw messages into typed rows holding ``keys``, ``values`` and
    ``order``; the winner per key has the greatest ``order``; ``columns`` are the
    stored state's columns; ``empty_feed`` builds an empty message batch.
    ``derived`` names tables kept current from the merged state: each builder maps
    merged rows of some buckets (with their ``_bucket``) to derived rows of the
    same buckets, so a micro-batch rebuilds only what it touched.
    """

    keys: Sequence[str]
    order: Sequence[str]
    values: Sequence[str]
    columns: Sequence[str]
    prepare: Callable[[DataFrame], DataFrame]
    empty_feed: Callable[[SparkSession], DataFrame]
    derived: Sequence[tuple[str, Callable[[DataFrame], DataFrame]]] = ()


class PanelUpsertStream:
    """Streaming upsert of revisions into the panel, keeping the merged panel current.

    Tables below ``root``: ``winners`` (the current winning revision per key),
    ``merged`` (the current panel, starting as the given panel) and the derived
    tables. All are split by a hash bucket of the key. A micro-batch writes a new
    version of the buckets its revisions touch, then lists them in ``versions``,
    which makes them current in all tables at once. ``buckets`` is fixed when the
    stream starts: choose it for the size the panel will reach, around a million
    rows each.

    Replaced versions stay in storage. A folder ``_batch=N/_bucket=K`` may be
    removed once ``versions`` lists bucket K for a later batch that has ended.
    """

    #: The batch number of the starting state.
    START = -1

    def __init__(self, spark: SparkSession, root: str, rules: UpsertRules, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rules = rules
        self.buckets = buckets

    def _winners_of(self, rows: DataFrame) -> DataFrame:
        r = self.rules
        return latest_per_key(rows, r.keys, r.order, r.values, extra=["_bucket"])

    def _bucket(self):
        return F.pmod(F.xxhash64(*self.rules.keys), F.lit(self.buckets)).cast("int")

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Store one batch's version of the buckets in ``df``, each as few files; only this batch's folder is replaced."""
        (df.hint("rebalance", "_bucket").write.mode("overwrite").partitionBy("_bucket")
         .parquet(f"{self._path(name)}/_batch={batch_id}"))

    def _write_in_place(self, df: DataFrame, name: str, batch_id: int) -> None:
        """As ``_write`` for large tables: rows are written where they are, without a shuffle or a sort.

        A task keeps a file open for each bucket instead.
        """
        conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
        before = conf.get(setting)
        conf.set(setting, self.buckets + 1)
        try:
            df.write.mode("overwrite").partitionBy("_bucket").parquet(f"{self._path(name)}/_batch={batch_id}")
        finally:
            conf.set(setting, before)

    def _write_derived(self, batch_id: int) -> None:
        """Store the derived tables' version of the buckets that a batch wrote to the merged table."""
        merged = self.spark.read.schema(self._merged_schema).parquet(f"{self._path('merged')}/_batch={batch_id}")
        for name, build in self.rules.derived:
            self._write_in_place(build(merged), name, batch_id)

    def _publish(self, buckets: DataFrame, batch_id: int) -> None:
        buckets.select("_bucket").write.mode("overwrite").parquet(f"{self._path('versions')}/_batch={batch_id}")

    def _read(self, name: str, schema: StructType, before: int | None = None) -> DataFrame:
        """Every bucket of a state table in its current version, or in that before a batch."""
        versions = self.spark.read.schema("_bucket int, _batch bigint").parquet(self._path("versions"))
        if before is not None:
            versions = versions.where(F.col("_batch") < before)
        # One row for each bucket, so broadcasting them is safe.
        current = F.broadcast(versions.groupBy("_bucket").agg(F.max("_batch").alias("_batch")))
        table = self.spark.read.schema(StructType([*schema.fields, StructField("_batch", LongType())])).parquet(self._path(name))
        return table.join(current, ["_bucket", "_batch"], "left_semi").select(*schema.names)

    def open(self) -> "PanelUpsertStream":
        """Reattach to state stored under ``root`` by an earlier run (after a stop or restart)."""
        self.buckets = self.spark.read.parquet(self._path("settings")).first()["buckets"]
        self._winner_schema = self._no_winners().schema
        self._merged_schema = self.spark.read.parquet(self._path("merged")).drop("_batch").schema
        return self

    def _no_winners(self) -> DataFrame:
        feed = self.rules.prepare(self.rules.empty_feed(self.spark)).withColumn("_bucket", self._bucket())
        return self._winners_of(feed)

    def start_from(self, panel: DataFrame) -> None:
        """Store the starting panel (typed) as the initial merged state."""
        self.spark.range(1).select(F.lit(self.buckets).alias("buckets")).write.mode("overwrite") \
            .parquet(self._path("settings"))
        empty = self._no_winners()
        merged = in_columns(panel, self.rules.columns, empty).withColumn("_bucket", self._bucket())
        self._write_in_place(merged, "merged", self.START)
        self._write(empty, "winners", self.START)
        self._publish(self.spark.range(self.buckets).select(F.col("id").cast("int").alias("_bucket")), self.START)
        self.open()
        self._write_derived(self.START)

    def derived(self, name: str) -> DataFrame:
        """A derived table as currently maintained."""
        build = dict(self.rules.derived)[name]
        merged = self._read("merged", self._merged_schema)
        return self._read(name, build(merged).schema).drop("_bucket")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch of messages into the winners and merged tables.

        For the keys in the batch, the new winner is the later of the stored winner
        and the batch's own; in the touched buckets of the merged table, every row
        of those keys (a starting row or an earlier winner) gives way to it.
        Replaying a batch recomputes the same buckets from the same earlier versions.
        """
        r = self.rules
        fresh = self._winners_of(r.prepare(batch).withColumn("_bucket", self._bucket())).checkpoint(eager=True)
        # Touched buckets: at most the bucket count, so broadcasting them is safe.
        touched = F.broadcast(fresh.select("_bucket").distinct())
        old = self._read("winners", self._winner_schema, batch_id).join(touched, "_bucket", "left_semi")
        winners = self._winners_of(old.select(*fresh.columns).unionByName(fresh)).checkpoint(eager=True)
        changed = winners.join(fresh.select(*r.keys), key_match(winners, fresh, r.keys), "left_semi")
        current = self._read("merged", self._merged_schema, batch_id).join(touched, "_bucket", "left_semi")
        merged = replace_by_key(current.drop("_bucket"), changed.drop("_bucket"), r.keys, r.columns) \
            .withColumn("_bucket", self._bucket())
        self._write(winners, "winners", batch_id)
        self._write_in_place(merged, "merged", batch_id)
        self._write_derived(batch_id)
        self._publish(touched, batch_id)

    def run(self, source: DataFrame, trigger_once: bool = True, timeout: float | None = None) -> None:
        """Process every available message, then stop; progress is kept in the checkpoint."""
        writer = (source.writeStream.foreachBatch(self.apply_batch)
                  .option("checkpointLocation", self._path("checkpoint")))
        writer = writer.trigger(availableNow=True) if trigger_once else writer
        query = writer.start()
        query.awaitTermination(timeout)

    def merged(self) -> DataFrame:
        """The current merged state, in the rules' columns."""
        return self._read("merged", self._merged_schema).select(*self.rules.columns)


class HourlyRevisionCounts:
    """Distinct revisions and entity-years per publication hour, as a watermarked streaming aggregation.

    Event time is the publication time; lateness up to ``lateness`` is accepted, so
    messages arriving weeks late still count. A redelivered message is dropped by
    deduplication within the watermark. The aggregation runs in update mode: each
    micro-batch stores the changed (hour, entity-year) counts, and the latest count
    of each holds.
    """

    KEY = ["window_start", "country", "iso_code", "year"]

    def __init__(self, spark: SparkSession, root: str, lateness: str = "21 days"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lateness = lateness
        self.schema = ("window_start timestamp_ntz, country string, iso_code string, year string, n bigint, "
                       "_batch bigint")

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def aggregate(self, source: DataFrame) -> DataFrame:
        return (
            source.withColumn("_event", ntz_to_instant(F.col("published_at")))
            .withWatermark("_event", self.lateness)
            .dropDuplicatesWithinWatermark(["update_id"])
            .groupBy(F.window("_event", "1 hour").alias("_w"), "country", "iso_code", "year")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(instant_to_ntz(F.col("_w.start")).alias("window_start"), "country", "iso_code", "year", "n")
        )

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self._path('counts')}/_batch={batch_id}")

    def run(self, source: DataFrame, timeout: float | None = None) -> None:
        """Count every available message, then stop; a later run resumes from the checkpoint."""
        none = self.spark.createDataFrame([], self.schema).drop("_batch")
        self._store(none, -1)  # so that there is a table to read before any message
        query = (self.aggregate(source).writeStream.outputMode("update").foreachBatch(self._store)
                 .option("checkpointLocation", self._path("checkpoint")).trigger(availableNow=True).start())
        query.awaitTermination(timeout)

    def result(self) -> DataFrame:
        counts = (self.spark.read.schema(self.schema).parquet(self._path("counts"))
                  .groupBy(*self.KEY).agg(F.max_by("n", "_batch").alias("n")))
        return counts.groupBy("window_start").agg(
            F.sum("n").cast("bigint").alias("messages"), F.count(F.lit(1)).cast("bigint").alias("entity_years"))
