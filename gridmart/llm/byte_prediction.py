"""Language-model scores of texts by partial matching of byte contexts.

A text is coded as its lower-case words, each closed by a space, and an end. The
model predicts every byte from the bytes before it. It uses the longest context
seen in training; a byte that is new there costs an escape to the context one
byte shorter, in which the bytes already ruled out are excluded. The longest
contexts count how often a byte followed them, shorter ones in how many longer
contexts it did, as if learned one byte after the other.

All the contexts with one pair of last bytes lie in one partition, so every
distinct prediction of the corpus is worked out once, next to its shorter
contexts. Texts then add up predictions: those used most, of a bounded number,
from a broadcast table, the others through a join.

Beside it stands a baseline of single words: the word's training count, smoothed
by a half. Null and empty texts hold the end alone. Rows with a null id count as
training rows. Empty tables give no rows; without training rows all bytes are
equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.llm import arrow_words
from gridmart.llm.components import materialize
from gridmart.llm.sorted_tables import HashedTable, Tally, locate
from gridmart.llm.worker_memory import lean

#: Bytes of the longest context, 6 at most: a context and its next byte form one key.
CONTEXT_BYTES = 6
#: Predictions and words in the broadcast table at most, 16 bytes each.
MOST_SHARED = 1 << 21
#: Bytes of text to code at a time; their keys and counts take some sixty times as much.
SLICE_BYTES = 1 << 20
#: A byte that UTF-8 never uses stands before and after every text.
_EDGE = 0xFF
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Keys of words have this bit, keys of contexts don't.
_WORD = np.uint64(1 << 63)
_COUNTS = "is_word boolean, bucket int, keys binary, counts binary"
_MERGED = "is_word boolean, keys binary, counts binary, trained long, distinct_trained long, low binary"
_VALUES = "keys binary, used binary, logs binary, known binary, levels array<long>"


def coded_text(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all predictions in a slice, their number in each row, and the same for its words with the end."""
    raw, rows = arrow_words.utf8(texts)
    starts, ends, first = arrow_words.word_spans(raw, rows, arrow_words.WHITE_SPACE)
    size = ends - starts + 1
    upto = np.concatenate([[0], np.cumsum(size)])
    length = upto[first[1:]] - upto[first[:-1]] + 1
    begin = np.cumsum(length + order) - length
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    spaces = upto[1:] - 1 + row + order * (row + 1)
    letter = np.ones(int(length.sum()) + order * len(texts), bool)
    letter[spaces] = False
    letter[begin + length - 1] = False
    coded = np.ones(len(letter), bool)
    for k in range(1, order + 1):
        coded[begin - k] = False
    letter &= coded
    line = np.full(len(letter), _EDGE, np.uint8)
    line[spaces] = 0x20
    line[letter] = _LOWER[raw[~arrow_words.WHITE_SPACE[raw]]]
    keys = line[order:].astype(np.uint64)
    for k in range(1, order + 1):
        keys |= line[order - k:len(line) - k].astype(np.uint64) << np.uint64(8 * (order + 1 - k))
    words = np.full(len(starts) + len(texts), _WORD)
    words[np.arange(len(starts)) + row] = arrow_words.SpanHasher(raw)(starts, ends) | _WORD
    return keys[coded[order:]], length, words, np.diff(first) + 1


def _bucket(keys: np.ndarray, is_word: bool, order: int, n: int) -> np.ndarray:
    """Where a key is merged: words anywhere, contexts by their last two bytes."""
    return (arrow_words.mix(keys if is_word else keys >> np.uint64(8 * (order - 1))) % np.uint64(n)).astype(np.int64)


def _count(docs: DataFrame, order: int) -> DataFrame:
    """How often each prediction and word occurs in training and in all texts, in blocks for each bucket."""
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = {False: Tally(2), True: Tally(2)}
        for batch in batches:
            learns, at = batch.column(0).to_numpy(zero_copy_only=False), 0
            for texts in arrow_words.text_slices(batch.column(1), SLICE_BYTES):
                keys, length, words, n_words = coded_text(texts, order)
                mine = learns[at:at + len(texts)]
                for is_word, found, each in ((False, keys, length), (True, words, n_words)):
                    some = np.repeat(mine, each)
                    for part, trained in ((found[some], 1), (found[~some], 0)):
                        distinct, times = np.unique(part, return_counts=True)
                        tallies[is_word].add(distinct, np.stack([times * trained, times], 1))
                at += len(texts)
        for is_word, tally in tallies.items():
            keys, counts = tally.merged()
            bucket = _bucket(keys, is_word, order, n)
            by = np.argsort(bucket, kind="stable")
            cut = np.searchsorted(bucket[by], np.arange(n + 1))
            for b in np.flatnonzero(np.diff(cut)):
                own = by[cut[b]:cut[b + 1]]
                yield pa.RecordBatch.from_arrays([pa.array([is_word]), pa.array([b], pa.int32()), pa.array([keys[own].tobytes()]), pa.array([counts[own].tobytes()])],
                                                 names=["is_word", "bucket", "keys", "counts"])

    return docs.mapInArrow(lean(count), _COUNTS).repartition(n, "bucket")


def _arrays(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.frombuffer(batch.column(c)[row].as_py(), t) for c, t in (("keys", np.uint64), ("counts", np.int64)))
    return keys, counts.reshape(-1, 2)


def _merge(counted: DataFrame, order: int) -> DataFrame:
    """One row for each kind and partition, with its sums and the trained bytes after each pair of bytes."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = {False: Tally(2), True: Tally(2)}
        for batch in batches:
            for row, is_word in enumerate(batch.column("is_word").to_pylist()):
                tallies[is_word].add(*_arrays(batch, row))
        for is_word, tally in tallies.items():
            keys, counts = tally.merged()
            learned = keys[counts[:, 0] > 0]
            low = np.zeros(0, np.uint64) if is_word else np.unique(learned >> np.uint64(8 * (order - 1)) << np.uint64(8) | learned & np.uint64(255))
            if len(keys):
                yield pa.RecordBatch.from_arrays([pa.array([is_word]), pa.array([keys.tobytes()]), pa.array([counts.tobytes()]), pa.array([int(counts[:, 0].sum())]),
                                                  pa.array([len(learned)]), pa.array([low.astype(np.uint32).tobytes()])],
                                                 names=["is_word", "keys", "counts", "trained", "distinct_trained", "low"])

    return counted.mapInArrow(lean(merge), _MERGED)


def _shorter(pairs: np.ndarray) -> np.ndarray:
    """Contexts with a next byte, without the byte farthest from it."""
    return pairs >> np.uint64(16) << np.uint64(8) | pairs & np.uint64(255)


def log_predictions(keys: np.ndarray, trained: np.ndarray, order: int, triples: np.ndarray) -> np.ndarray:
    """The log10 probability of each key's last byte after its context.

    ``keys`` hold all contexts with some pairs of last bytes; ``triples`` are the
    trained pairs of bytes with their next byte in the whole corpus.
    """
    levels = {order: (keys[trained > 0], trained[trained > 0])}
    for k in range(order - 1, -1, -1):
        longer = triples if k == 1 else levels[k + 1][0]
        levels[k] = np.unique(_shorter(longer), return_counts=True)
    heads = {}
    for k, (pairs, n) in levels.items():
        context = pairs >> np.uint64(8)
        first = np.flatnonzero(np.append(True, context[1:] != context[:-1])) if len(pairs) else np.zeros(0, np.int64)
        heads[k] = context[first], first, np.diff(np.append(first, len(pairs)))

    def sums(values, first):
        return np.add.reduceat(values, first).astype(float) if len(first) else np.zeros(0)

    logs, is_open = np.zeros(len(keys)), np.ones(len(keys), bool)
    ruled_out, n_ruled_out = np.zeros(len(keys)), np.zeros(len(keys), np.int64)
    for k in range(order, -1, -1):
        pairs, n = levels[k]
        contexts, first, distinct = heads[k]
        asked = keys >> np.uint64(8 * (order - k + 1)) << np.uint64(8) | keys & np.uint64(255)
        at, seen = locate(pairs, asked)
        node, known = locate(contexts, asked >> np.uint64(8))
        some = np.flatnonzero(is_open & known)
        left = sums(n, first)[node[some]] - ruled_out[some]
        new = distinct[node[some]] - n_ruled_out[some]
        hit = seen[some]
        logs[some[hit]] += np.log10((n[at[some[hit]]] - 0.5) / left[hit])
        escape = ~hit & (new > 0)
        logs[some[escape]] += np.log10(0.5 * new[escape] / left[escape])
        is_open &= ~seen
        n_ruled_out = np.where(known, distinct[node] if len(distinct) else 0, 0)
        if k:
            of = sums(levels[k - 1][1][locate(levels[k - 1][0], _shorter(pairs))[0]] if len(pairs) else pairs, first)
            ruled_out = np.where(known, of[node] if len(of) else 0, 0)
    logs[is_open] -= np.log10(256 - n_ruled_out[is_open])
    return logs


def _predict(merged: DataFrame, order: int, triples: np.ndarray, n_trained: int, n_distinct: int) -> DataFrame:
    """The log10 probability of every distinct prediction and word."""
    shared = merged.sparkSession.sparkContext.broadcast(triples)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, is_word in enumerate(batch.column("is_word").to_pylist()):
                keys, counts = _arrays(batch, row)
                if is_word:
                    logs = np.log10((counts[:, 0] + 0.5) / (n_trained + 0.5 * (n_distinct + 1)))
                else:
                    logs = log_predictions(keys, counts[:, 0], order, shared.value)
                known = (counts[:, 0] > 0) & is_word
                levels = np.bincount(np.log2(counts[:, 1]).astype(int), minlength=64)[::-1].cumsum()[::-1]
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()]) for x in (keys, np.ascontiguousarray(counts[:, 1]), logs, known.astype(np.int8))] + [pa.array([levels])],
                                                 names=["keys", "used", "logs", "known", "levels"])

    return merged.select("is_word", "keys", "counts").mapInArrow(lean(predict), _VALUES)


def _select(values: DataFrame, least: int, shared: bool) -> DataFrame:
    """Keys used ``least`` times or more, or the others, as ``(key, log, known)``."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                keys, used, logs, known = (np.frombuffer(batch.column(c)[row].as_py(), t) for c, t in enumerate((np.int64, np.int64, np.float64, np.int8)))
                some = (used >= least) == shared
                yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (keys, logs, known)], names=["key", "log", "known"])

    return values.select("keys", "used", "logs", "known").mapInArrow(lean(select), "key long, log double, known tinyint")


def score_texts(docs: DataFrame, learns: Column, order: int = CONTEXT_BYTES, most_shared: int = MOST_SHARED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, learns, n_tokens, n_known, train_tokens, base_score, score)`` for every row.

    The model learns from the rows that ``learns`` marks. Scores are log10
    probabilities: ``base_score`` of the single words, ``score`` of the bytes.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(learns, F.lit(True)).alias("learns"), F.col(text_col).cast("string").alias("text"), F.col(id_col).cast("long").alias("doc_id"))
    merged = materialize(_merge(_count(rows.select("learns", "text"), order), order), "context-counts")
    total = merged.filter("is_word").agg(F.sum("trained").alias("n"), F.sum("distinct_trained").alias("v")).first()
    n_trained, n_distinct = total["n"] or 0, total["v"] or 0
    # At most one entry for each of the 2 ** 24 triples of bytes, whatever the corpus.
    low = [np.frombuffer(r["low"], np.uint32) for r in merged.filter("not is_word").select("low").toLocalIterator()]
    triples = np.sort(np.concatenate(low)).astype(np.uint64) if low else np.zeros(0, np.uint64)
    values = materialize(_predict(merged, order, triples, n_trained, n_distinct), "predictions")
    levels = values.select(F.posexplode("levels").alias("level", "n")).groupBy("level").agg(F.sum("n").alias("n"))
    least = 1 << levels.filter(F.col("n") <= most_shared).agg(F.coalesce(F.min("level"), F.lit(0))).first()[0]
    shared = spark.sparkContext.broadcast([c.to_numpy() for c in _select(values, least, True).toArrow().columns])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, logs, known = shared.value
        table = HashedTable(keys.view(np.uint64), logs, known)
        for batch in batches:
            at = 0
            for texts in arrow_words.text_slices(batch.column(1), SLICE_BYTES):
                coded = coded_text(texts, order)
                out, rare = [], []
                for keys, each in (coded[:2], coded[2:]):
                    slot, found = table.find(keys)
                    first = np.concatenate([[0], np.cumsum(each)[:-1]])
                    out += [np.add.reduceat(np.where(found, table.values[0][slot], 0.0), first), np.add.reduceat((table.values[1][slot] * found).astype(np.int64), first)]
                    rare.append((np.repeat(np.arange(len(texts)), each)[~found], keys[~found]))
                of, keys = (np.concatenate(x) for x in zip(*rare))
                by = np.argsort(of, kind="stable")
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(of[by], np.arange(len(texts) + 1)), pa.int32()), pa.array(keys[by].view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), batch.column(2).slice(at, len(texts)), pa.array(coded[3]), pa.array(out[3]), pa.array(out[2]), pa.array(out[0]), lists],
                                                 names=["learns", "doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])
                at += len(texts)

    parts = rows.mapInArrow(lean(score), "learns boolean, doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>")
    parts = materialize(parts.withColumn("row", F.monotonically_increasing_id()), "partial-scores")
    shared.destroy()
    is_word = F.col("key") < 0
    rest = (parts.select("row", F.explode("rare").alias("key")).join(_select(values, least, False), "key").groupBy("row")
            .agg(F.sum("known").alias("more_known"), F.sum(F.when(is_word, F.col("log"))).alias("more_base"), F.sum(F.when(~is_word, F.col("log"))).alias("more")))
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return parts.join(rest, "row", "left").select(
        "doc_id", "learns", "n_tokens", plus("n_known", "more_known").cast("long").alias("n_known"), F.lit(n_trained).cast("long").alias("train_tokens"),
        plus("base_score", "more_base").alias("base_score"), plus("score", "more").alias("score"))


def scored_corpus(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's score by a model of those that aren't held out, a fifth of them."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_texts(docs, ~held_out).withColumn("held_out", ~F.col("learns")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
