"""Benchmark decontamination with a distributed positional inverted index.

The index holds blocks of documents. Each block stores its terms in order of
their hash and, for every term, the ascending positions where it stands. Test
phrases are looked up block by block: the positions of a phrase's rarest term
propose places, and the lists of its other terms, shifted by their offset, keep
or drop them, rarest first. With a slack, terms may stand that many words off,
which finds near matches as well.

Words are runs of letters, digits and characters beyond ASCII, in either case.
A test item's windows are all its runs of 13 words, or the whole item if it has
fewer; items without words, null ones included, match nothing. Null and empty
documents have no words. Documents should have distinct ids; rows that share
one count as one document with all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmart.llm import arrow_words
from gridmart.llm.components import materialize
from gridmart.llm.worker_memory import lean

INDEX_SCHEMA = "doc_ids array<long>, rows array<int>, terms binary, starts binary, positions binary"
MATCH_SCHEMA = "doc_id long, doc_row int, item_id string, first_word int, end_word int"
#: Bytes of text in a block, unless one document is longer: what a worker handles at a time. A block's lists so stay
#: under half a megabyte, from which on the JVM's collector gives each value regions of its own.
BLOCK_BYTES = 1 << 19
#: Test windows that are looked up together; more are taken in turn.
WINDOW_BLOCK = 200_000
#: Bytes of test items whose windows one task makes at a time.
ITEM_BYTES = 1 << 18


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each block of documents; a document never spans two."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in arrow_words.text_slices(batch.column(1), BLOCK_BYTES):
                words, rows = arrow_words.batch_words(texts, arrow_words.NOT_ALNUM)
                order = np.argsort(words, kind="stable")
                terms, starts = np.unique(words[order], return_index=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array([batch.column(0).slice(at, len(texts)).to_pylist()], pa.list_(pa.int64())), pa.array([rows], pa.list_(pa.int32())),
                    *(pa.array([x.tobytes()], pa.binary()) for x in (terms, np.append(starts, len(words)).astype(np.int32), order.astype(np.int32)))],
                    names=["doc_ids", "rows", "terms", "starts", "positions"])
                at += len(texts)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(lean(build), INDEX_SCHEMA)


def _packed_windows(items: DataFrame, width: int, most: int) -> DataFrame:
    """The word windows of test items, up to ``most`` in a row: the items' ids, each window's item, its term hashes.

    Hashes are 0 beyond the end of an item with fewer than ``width`` words.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in arrow_words.text_slices(batch.column(1), ITEM_BYTES):
                words, rows = arrow_words.batch_words(texts, arrow_words.NOT_ALNUM)
                ids, at = batch.column(0).slice(at, len(texts)), at + len(texts)
                size = np.diff(rows)
                count = np.where(size > 0, np.maximum(size - width + 1, 1), 0)
                item = np.repeat(np.arange(len(size)), count)
                first = np.arange(len(item)) - (np.cumsum(count) - count - rows[:-1])[item]
                for k in range(0, len(item), most):
                    mine, place = item[k:k + most], first[k:k + most, None] + np.arange(width)
                    terms = np.where(place < rows[1:][mine][:, None], words[np.minimum(place, len(words) - 1)], np.uint64(0))
                    used, mine = np.unique(mine, return_inverse=True)
                    yield pa.RecordBatch.from_arrays([pa.array([ids.take(pa.array(used)).to_pylist()], pa.list_(pa.string())), pa.array([mine.astype(np.int32).tobytes()], pa.binary()),
                                                      pa.array([terms.tobytes()], pa.binary())], names=["items", "item", "terms"])

    return items.mapInArrow(lean(build), "items array<string>, item binary, terms binary")


class Windows:
    """Some rows of packed windows as one: term hashes, and the items they come from."""

    def __init__(self, packed: list, width: int):
        shift = np.cumsum([0] + [len(p["items"]) for p in packed])
        self.items = np.array([i for p in packed for i in p["items"]], object)
        self.item = np.concatenate([np.frombuffer(p["item"], np.int32) + k for p, k in zip(packed, shift)])
        self.terms = np.concatenate([np.frombuffer(p["terms"], np.uint64) for p in packed]).reshape(-1, width)
        self.size = (self.terms != 0).sum(1)


def _lookup(windows: Windows, slack: int, terms: np.ndarray, starts: np.ndarray, positions: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows and the positions in one block where they begin."""
    none = np.zeros(0, np.int64)
    if not len(terms) or not len(windows.terms):
        return none, none
    place = np.minimum(np.searchsorted(terms, windows.terms), len(terms) - 1)
    real = windows.terms != 0
    live = np.flatnonzero(((terms[place] == windows.terms) | ~real).all(1))
    place, real = place[live], real[live]
    count = np.where(real, starts[place + 1] - starts[place], np.iinfo(np.int32).max)
    rarest = np.argsort(count, axis=1, kind="stable")
    first = rarest[:, 0] if len(live) else none
    mine = np.arange(len(live))
    size = count[mine, first]
    begin = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
    window = np.repeat(mine, size)
    anchor = positions[np.repeat(starts[place[mine, first]] - begin[:-1], size) + np.arange(begin[-1])].astype(np.int64)
    at = anchor - first[window]
    # Term and position as one sorted key, so that a look-up is a binary search in one list.
    keys = (np.repeat(np.arange(len(terms)), np.diff(starts)) << 32) | positions
    for r in range(1, windows.terms.shape[1]):
        offset = rarest[window, r]
        asked = real[window, offset]
        wanted = (place[window, offset] << 32) | np.maximum(at + offset - slack, 0)
        near = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        keep = ~asked | ((keys[near] >= wanted) & (keys[near] <= wanted + 2 * slack) & (at + offset >= 0))
        window, at = window[keep], at[keep]
    last = at + windows.size[live[window]] - 1
    inside = (at >= 0) & (last < rows[-1])
    window, at, last = window[inside], at[inside], last[inside]
    same = np.searchsorted(rows, at, side="right") == np.searchsorted(rows, last, side="right")
    return live[window[same]], at[same]


def _matches(index: DataFrame, shared, slack: int) -> DataFrame:
    """Maximal runs of matched words per document and item."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        for batch in batches:
            for b in range(len(batch)):
                ids, rows = batch.column(0)[b].values, batch.column(1)[b].values.to_numpy().astype(np.int64)
                terms, starts, positions = (np.frombuffer(batch.column(c)[b].as_py(), t) for c, t in ((2, np.uint64), (3, np.int32), (4, np.int32)))
                window, at = _lookup(windows, slack, terms, starts, positions, rows)
                item, end = windows.item[window], at + windows.size[window]
                doc = np.searchsorted(rows, at, side="right") - 1
                order = np.lexsort((at, item, doc))
                item, at, end, doc = item[order], at[order], end[order], doc[order]
                # Windows of one item have one length unless it is a single short one, so ends ascend with starts.
                new = np.ones(len(at), bool)
                new[1:] = (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (at[1:] > end[:-1])
                head = np.flatnonzero(new)
                tail = np.append(head[1:], len(at))[:len(head)] - 1
                base = rows[doc[head]]
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(doc[head])), pa.array(doc[head].astype(np.int32)), pa.array(windows.items[item[head]].tolist(), pa.string()),
                    pa.array((at[head] - base).astype(np.int32)), pa.array((end[tail] - base).astype(np.int32))],
                    names=["doc_id", "doc_row", "item_id", "first_word", "end_word"])

    return index.select("doc_ids", "rows", "terms", "starts", "positions").mapInArrow(lean(search), MATCH_SCHEMA)


def find_phrases(index: DataFrame, items: DataFrame, width: int = 13, slack: int = 0, id_col: str = "item_id", text_col: str = "text",
                 window_block: int = WINDOW_BLOCK) -> DataFrame:
    """``(doc_id, item_id, first_word, end_word)``: where documents hold windows of the items.

    ``slack`` 0 asks for exact phrases; above it, each word may stand that far
    from its place. Tasks make the windows; a bounded number is looked up at a
    time and let go once its matches are stored, so any number of items fits.
    """
    spark = index.sparkSession
    found, block, size = spark.createDataFrame([], MATCH_SCHEMA), [], 0

    def search(block: list) -> DataFrame:
        shared = spark.sparkContext.broadcast(Windows(block, width))
        part = materialize(_matches(index, shared, slack), "phrase-matches")
        shared.destroy()
        return found.union(part)

    rows = items.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text")).filter("text is not null and item is not null")
    for packed in materialize(_packed_windows(rows, width, window_block), "windows").toLocalIterator():
        new = len(packed["item"]) // 4
        if block and size + new > window_block:
            found, block, size = search(block), [], 0
        block.append(packed)
        size += new
    return search(block) if block else found


def contamination(docs: DataFrame, items: DataFrame, width: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document: its words, those inside matched windows, and the matched items.

    A document is contaminated when at least a twentieth of its words are hit.
    """
    index = materialize(build_index(docs, id_col, text_col), "phrase-index")
    found = find_phrases(index, items, width).drop("doc_row")
    in_order = Window.partitionBy("doc_id").orderBy("first_word", "end_word")
    reached = F.coalesce(F.max("end_word").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hits = (found.withColumn("new", F.greatest(F.lit(0), F.col("end_word") - F.greatest("first_word", reached)))
            .groupBy("doc_id").agg(F.sum("new").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items")))
    sizes = (index.select(F.posexplode("doc_ids").alias("k", "doc_id"), "rows")
             .select("doc_id", (F.get("rows", F.col("k") + 1) - F.get("rows", F.col("k"))).cast("long").alias("n_words")))
    joined = sizes.join(hits, "doc_id", "left").withColumn("n_hit", F.coalesce("n_hit", F.lit(0)).cast("long"))
    return joined.select("doc_id", "n_words", "n_hit", F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                         ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def contaminated_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """How much of every document repeats the benchmark's items."""
    found = contamination(spark.read.parquet(f"{input_dir}/documents.parquet"), spark.read.parquet(f"{input_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
