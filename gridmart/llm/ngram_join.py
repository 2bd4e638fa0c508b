"""Self-join of documents on the Jaccard similarity of their word n-grams, with adaptive multi-match prefixes.

All n-grams follow one order: those rare in the corpus first, then the frequent
ones by frequency. Two similar documents must share n-grams among the first few
of each. The costlier a document's prefix would be, judged by how many
documents hold its frequent n-grams, the longer it grows, and the more shared
n-grams a pair needs before it is compared in full.

A prefix n-gram's documents are not paired with each other: each is first
compared with two neighbours, and only pairs still in different groups go on.
Large groups of copies so cost a number of comparisons in proportion to their size.

Rows without words have an empty set and link with nothing. Rows that share an
id count as one document, linked if any of their texts are. A null id links
with nothing. Only the id and the text are read; other columns don't matter.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmart.llm import arrow_words
from gridmart.llm.components import components, materialize
from gridmart.llm.worker_memory import lean

#: Bits of the parity sketch, and of the folded one that prefix lists carry.
SKETCH_BITS, FOLDED_BITS = 2048, 512
#: Bytes of text to hash, and to count n-grams of, at a time; both bound a worker's memory.
HASHED_BYTES, COUNTED_BYTES = 1 << 20, 8 << 20
_FACTORS = arrow_words.mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Each text's distinct word n-grams as sorted hashes; fewer words than ``n`` make one n-gram."""
    words, rows = arrow_words.batch_words(texts, arrow_words.WHITE_SPACE)
    grams = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n if len(grams) else 0):
        grams += words[k:k + len(grams)] * _FACTORS[k]
    grams = arrow_words.mix(grams)
    out = []
    for a, z in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if z - a >= n:
            out.append(np.unique(grams[a:z - n + 1]))
        else:
            short = words[a:z]
            out.append(arrow_words.mix((short * _FACTORS[:z - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(z - a))[:z - a])
    return out


def frequent_ngrams(docs: DataFrame, n: int, least_docs: int, most_kept: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams held by at least ``least_docs`` documents, the most frequent ``most_kept`` of them, with their counts.

    Every n-gram of every document is counted. Tasks send packed runs of hashes.
    """
    spark = docs.sparkSession
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Text of b bytes has up to about b / 5 n-grams of 8 bytes: 16 MB of text make about 25 MB.
    bits = max(4, int(text_bytes / (16 << 20)).bit_length() + 1)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in arrow_words.text_slices(batch.column(0), COUNTED_BYTES):
                found = [s for part in arrow_words.text_slices(texts, HASHED_BYTES) for s in ngram_sets(part, n)]
                grams, counts = np.unique(np.concatenate(found), return_counts=True)
                cuts = np.append(np.searchsorted(grams, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)), len(grams))
                some = np.flatnonzero(cuts[:-1] < cuts[1:])
                many = counts > 1
                spans = [slice(cuts[b], cuts[b + 1]) for b in some]
                yield pa.RecordBatch.from_arrays([
                    pa.array(some, pa.int32()), pa.array([grams[s][~many[s]].tobytes() for s in spans], pa.binary()),
                    pa.array([grams[s][many[s]].tobytes() for s in spans], pa.binary()),
                    pa.array([counts[s][many[s]].astype(np.int64).tobytes() for s in spans], pa.binary())], names=["range", "once", "more", "counts"])

    def total(group: pa.Table) -> pa.Table:
        once, more, counts = (np.frombuffer(b"".join(group.column(c).to_pylist()), t) for c, t in (("once", np.uint64), ("more", np.uint64), ("counts", np.int64)))
        grams = np.concatenate([once, more])
        order = np.argsort(grams)
        grams, weights = grams[order], np.concatenate([np.ones(len(once), np.int64), counts])[order]
        first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.zeros(0, np.int64)
        sums = np.add.reduceat(weights, first) if len(first) else weights
        kept = sums >= least_docs
        return pa.table({"gram": grams[first][kept].view(np.int64), "docs": sums[kept]})

    counted = (docs.select("text").mapInArrow(lean(runs), "range int, once binary, more binary, counts binary")
               .groupBy("range").applyInArrow(total, "gram long, docs long"))
    top = counted.orderBy(F.desc("docs"), "gram").limit(most_kept).toArrow()
    grams, counts = top.column("gram").to_numpy().view(np.uint64), top.column("docs").to_numpy()
    order = np.argsort(grams)
    return grams[order], counts[order]


def _prefix_table(docs: DataFrame, n: int, percent: int, frequent) -> DataFrame:
    """For each document its set size, the set's fingerprint, a parity sketch, its prefix and the matches it asks for."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = frequent.value
        for batch in batches:
            at = 0
            for texts in arrow_words.text_slices(batch.column(1), HASHED_BYTES):
                rows = []
                for s in ngram_sets(texts, n):
                    size = len(s)
                    if not size:
                        rows.append((0, 0, 0, [], 0, []))
                        continue
                    place = np.minimum(np.searchsorted(known, s), len(known) - 1) if len(known) else np.zeros(size, np.int64)
                    held = np.where(known[place] == s, counts[place], 0) if len(known) else np.zeros(size, np.int64)
                    order = np.argsort(held, kind="stable") if held.any() else np.arange(size)
                    base = size + (-percent * size) // 100 + 1
                    cost = int(held[order[:base]].sum())
                    matches = min(1 + cost.bit_length() // 4, size - base + 1)
                    parity = np.packbits((np.bincount((s & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1).astype(np.uint8))
                    rows.append((size, int(s.sum(dtype=np.uint64).view(np.int64)), int(arrow_words.mix(s).sum(dtype=np.uint64).view(np.int64)),
                                 parity.view(np.int64), matches, s[order[:base + matches - 1]].view(np.int64)))
                size, f1, f2, sketch, matches, prefix = zip(*rows)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(texts)), pa.array(size, pa.int32()), pa.array(f1, pa.int64()), pa.array(f2, pa.int64()),
                    pa.array(sketch, pa.list_(pa.int64())), pa.array(matches, pa.int32()), pa.array(prefix, pa.list_(pa.int64()))],
                    names=["doc", "n", "f1", "f2", "sketch", "matches", "prefix"])
                at += len(texts)

    return docs.select("doc", "text").mapInArrow(
        lean(prefixes), "doc long, n int, f1 long, f2 long, sketch array<long>, matches int, prefix array<long>")


def _may_link(percent: int):
    """Exact test on sizes and parity sketches: odd counts that differ are n-grams that one set lacks."""
    apart = F.aggregate(F.zip_with("a_sketch", "b_sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    total = F.col("a_n") + F.col("b_n")
    return (F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * percent) & (apart * (100 + percent) <= total * (100 - percent))


def _sides(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("doc").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in columns]), side)
    return pairs


def _verified(pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs whose whole n-gram sets are similar enough; only their texts are read again."""
    pairs = materialize(pairs.select("a", "b").distinct(), "pairs")
    wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), "paired")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in arrow_words.text_slices(batch.column(1), HASHED_BYTES):
                found = [s.view(np.int64) for s in ngram_sets(texts, n)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(found, pa.list_(pa.int64()))], names=["doc", "grams"])
                at += len(texts)

    table = materialize(docs.join(wanted, "doc", "left_semi").select("doc", "text").mapInArrow(lean(sets), "doc long, grams array<long>"), "sets")
    shared = F.size(F.array_intersect("a_grams", "b_grams"))
    return (_sides(pairs, table, "grams").withColumn("shared", shared)
            .filter(F.col("shared") * 100 >= (F.size("a_grams") + F.size("b_grams") - F.col("shared")) * percent).select("a", "b"))


def _pairs_between_groups(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs of one prefix n-gram's documents that are in different groups and may link, with their shared n-grams counted."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if kept is None else pa.concat_tables([kept, pa.Table.from_batches([batch])])
            grams = table.column("gram").to_numpy()
            whole = int(np.searchsorted(grams, grams[-1])) if len(grams) else 0  # the last n-gram may go on in the next batch
            kept = table.slice(whole)
            yield from compare(table.slice(0, whole))
        if kept is not None:
            yield from compare(kept)

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        gram, doc, n, group = (table.column(c).to_numpy() for c in ("gram", "doc", "n", "component"))
        sketch = table.column("sketch").combine_chunks().flatten().to_numpy().reshape(len(gram), -1).view(np.uint64) if len(gram) else None
        left, step, found = np.arange(len(gram)), 0, []
        while len(left):
            step += 1
            left = left[left + step < len(gram)]
            right = left + step
            near = (gram[left] == gram[right]) & (n[right].astype(np.int64) * percent <= n[left].astype(np.int64) * 100)
            left, right = left[near], right[near]
            i = np.flatnonzero(group[left] != group[right])
            a, b = left[i], right[i]
            apart = np.bitwise_count(sketch[a] ^ sketch[b]).sum(1, dtype=np.int64)
            i = apart * (100 + percent) <= (n[a].astype(np.int64) + n[b]) * (100 - percent)
            found.append(np.stack([np.minimum(doc[a[i]], doc[b[i]]), np.maximum(doc[a[i]], doc[b[i]])], 1))
        if found and len(every := np.concatenate(found)):
            pair, count = np.unique(every, axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair[:, 0]), pa.array(pair[:, 1]), pa.array(count, pa.int64())], names=["a", "b", "shared"])

    ordered = lists.repartition("gram").sortWithinPartitions("gram", "n", "doc")
    return ordered.select("gram", "doc", "n", "component", "sketch").mapInArrow(lean(pairs), "a long, b long, shared long")


def similarity_groups(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
                      frequent_from: int = 16, most_frequent: int = 2_000_000) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row.

    Documents link when their sets' Jaccard similarity is at least ``percent``
    percent; a component is all documents reachable by links, named by its least
    id. ``most_frequent`` bounds the n-grams whose frequency orders prefixes; it
    affects only speed.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    frequent = spark.sparkContext.broadcast(frequent_ngrams(docs, n, frequent_from, most_frequent))
    table = materialize(_prefix_table(docs, n, percent, frequent), "prefixes")
    frequent.destroy()  # the stored prefixes are all that needed it

    filled = table.filter("n > 0 and doc is not null")
    classes = materialize(filled.groupBy("f1", "f2", "n").agg(F.min("doc").alias("first")), "classes")
    copies = filled.select("doc", "f1", "f2", "n").join(classes, ["f1", "f2", "n"]).select("doc", "first")
    firsts = classes.select(F.col("first").alias("doc"), "f1", "f2", "n")
    distinct = materialize(filled.select("doc", "f1", "f2", "n", "sketch", "matches").join(firsts, ["doc", "f1", "f2", "n"], "left_semi")
                           .select("doc", "n", "matches", "sketch"), "distinct")

    postings = filled.select("doc", "f1", "f2", "n", "prefix").join(firsts, ["doc", "f1", "f2", "n"], "left_semi").select(
        "doc", "n", F.explode("prefix").alias("gram"))
    holders = Window.partitionBy("gram")
    lists = materialize(postings.withColumn("holders", F.count("*").over(holders)).filter("holders > 1").drop("holders"), "lists")

    by_size = holders.orderBy("n", "doc")
    near = (lists.withColumn("least", F.min("doc").over(holders)).withColumn("before", F.lag("doc").over(by_size))
            .select(F.explode(F.array("least", "before")).alias("other"), "doc").filter("other != doc")
            .select(F.least("other", "doc").alias("a"), F.greatest("other", "doc").alias("b")).distinct())
    links = _verified(_sides(near, distinct, "n", "sketch").filter(_may_link(percent)), docs, n, percent)
    links = materialize(links, "near-links")
    groups = materialize(components(links, "a", "b"), "groups")

    grouped = lists.join(groups.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    mixed = (grouped.groupBy("gram").agg(F.min("component").alias("least"), F.max("component").alias("most"))
             .filter("least != most").select("gram"))
    folds = F.transform(F.sequence(F.lit(0), F.lit(FOLDED_BITS // 64 - 1)), lambda i: functools.reduce(
        lambda x, y: x.bitwiseXOR(y), [F.get("sketch", i + k) for k in range(0, SKETCH_BITS // 64, FOLDED_BITS // 64)]))
    between = _pairs_between_groups(grouped.join(mixed, "gram", "left_semi").join(distinct.select("doc", folds.alias("sketch")), "doc"), percent)
    between = materialize(between.groupBy("a", "b").agg(F.sum("shared").alias("shared")), "between")
    enough = _sides(between, distinct, "matches", "n", "sketch").filter((F.col("shared") >= F.least("a_matches", "b_matches")) & _may_link(percent))
    links = links.union(_verified(enough, docs, n, percent)).union(copies.filter("doc != first").select("doc", "first"))

    final = components(links, "a", "b").withColumnRenamed("node", "doc")
    return (table.select("doc", "n").join(final, "doc", "left")
            .select(F.col("doc").alias("doc_id"), F.col("n").cast("long").alias("n_shingles"),
                    F.coalesce("component", "doc").alias("component_id")))


def near_copy_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85 percent alike."""
    return similarity_groups(spark.read.parquet(f"{input_dir}/documents.parquet"), n=4, percent=85)
