"""Language identification by unigram models over the pieces of a fixed public vocabulary.

A word's probability in a language is the sum over all ways to cut it into
pieces, found by a forward pass over its bytes; no single segmentation is
chosen. Piece probabilities come from expected counts over every training
text. Words are runs of letters; a text's languages compare by the sum over all
its words. Each distinct word is worked out once per batch.

A null text and one without letters are undetermined (``und``, score 0).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.llm import arrow_words
from gridmart.llm.sentencepiece_ids import BYTE, MARKER, NORMAL, Model, model_path
from gridmart.llm.toxicity_grammar import held_out
from gridmart.llm.worker_memory import give_back, kept_alone, lean

UNDETERMINED = "und"
#: Bytes of text to read at a time: words repeat within a slice, while its arrays bound a worker's memory.
SLICE_BYTES = 2 << 20
#: Words of up to this many bytes, with their start marker, get a lattice; longer ones are summed up byte by byte.
MOST_BYTES = 32
#: Long words to sum up at a time.
LONG_AT_ONCE = 1024
#: Below this, a sum of products may have lost some to rounding towards zero, and is worked out in logarithms.
LEAST_PRODUCT = 1e-280
#: Pieces that words can hold: other ASCII signs than letters end a word.
IN_WORDS = re.compile(rb" ?[a-z\x80-\xff]*")
_SLOTS = 1 << 20


class Pieces:
    """The vocabulary's pieces by hash: lower-cased, with the word-start marker as a leading space."""

    def __init__(self, path: str):
        model = Model(path)
        texts = [p.replace(MARKER, " ").lower().encode() for p in model.pieces]
        first = {}
        for i, (t, kind) in enumerate(zip(texts, model.types)):
            if kind == NORMAL and IN_WORDS.fullmatch(t):
                first.setdefault(t, i)
        self.longest = max(map(len, first), default=1)
        self.bytes = np.zeros(256, np.int64)
        for i, kind in enumerate(model.types):
            if kind == BYTE:
                self.bytes[int(model.pieces[i][3:5], 16)] = i
        self.size = len(texts)
        # The vocabulary lists pieces by frequency, which gives a first guess of their probabilities.
        self.prior = 1.0 / (np.arange(self.size) + 50.0)
        self.prior /= self.prior.sum()
        hashes, ids = arrow_words.hash_words([t.decode() for t in first]), np.array(list(first.values()))
        slots = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        self.keys, self.ids = np.zeros(_SLOTS, np.uint64), np.zeros(_SLOTS, np.int32)
        self.keys[slots], self.ids[slots] = hashes, ids
        lost = self.keys[slots] != hashes  # two pieces in one slot
        order = np.argsort(hashes[lost])
        self.rest, self.rest_ids = hashes[lost][order], ids[lost][order]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece ids, or -1."""
        slot = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        out = np.where(self.keys[slot] == hashes, self.ids[slot], -1)
        if len(self.rest):
            at = np.minimum(np.searchsorted(self.rest, hashes), len(self.rest) - 1)
            out = np.where(self.rest[at] == hashes, self.rest_ids[at], out)
        return out


@kept_alone
def pieces_of(path: str) -> Pieces:
    return Pieces(path)


def lower(letters: np.ndarray) -> np.ndarray:
    return np.where((letters >= 65) & (letters <= 90), letters + 32, letters)


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """The distinct words of a slice, each with a leading space as its start marker.

    Returns the bytes of words up to ``MOST_BYTES``, one per row and zero-padded
    (longer ones have an empty row); all lengths; each word's row there; row offsets;
    and the longer words in row order.
    """
    raw, rows = arrow_words.utf8(texts)
    starts, ends, first = arrow_words.word_spans(raw, rows, arrow_words.NOT_LETTER)
    _, sample, which = np.unique(arrow_words.SpanHasher(raw)(starts, ends), return_index=True, return_inverse=True)
    size = (ends - starts)[sample] + 1
    long = [b" " + lower(raw[starts[i]:ends[i]]).tobytes() for i in sample[size > MOST_BYTES]]
    table = np.zeros((len(sample), MOST_BYTES), np.uint8)
    table[:, 0] = 0x20
    for k in range(1, min(int(size.max()), MOST_BYTES) if len(size) else 0):
        live = np.flatnonzero((size > k) & (size <= MOST_BYTES))
        table[live, k] = lower(raw[starts[sample[live]] + k - 1])
    return table, size, which, first, long


def long_log_probability(pieces: Pieces, words: list[bytes], p: np.ndarray) -> np.ndarray:
    """The log of each long word's probability, per column of ``p``.

    The forward sums run over all words at once, byte by byte, and only those within
    the longest piece's reach are kept, so a word may have any length.
    """
    out = np.zeros((len(words), p.shape[1]))
    logs, reach = np.log(p), pieces.longest
    by_length = sorted(range(len(words)), key=lambda i: -len(words[i]))
    for at in range(0, len(words), LONG_AT_ONCE):
        own = by_length[at:at + LONG_AT_ONCE]
        size = np.array([len(words[i]) for i in own])
        raw, base = np.frombuffer(b"".join(words[i] for i in own), np.uint8), np.cumsum(size) - size
        hashed = arrow_words.SpanHasher(raw)
        sums = np.full((reach, len(own), p.shape[1]), -np.inf)
        sums[0] = 0.0
        for end in range(1, int(size[0]) + 1):
            live = int(np.count_nonzero(size >= end))
            starts = end - np.arange(1, min(end, reach) + 1)
            spans = (base[:live] + starts[:, None]).ravel()
            found = pieces.find(hashed(spans, np.tile(base[:live] + end, len(starts)))).reshape(len(starts), live)
            found[0] = np.where(found[0] < 0, pieces.bytes[raw[base[:live] + end - 1]], found[0])
            length, word = np.nonzero(found >= 0)
            ways = np.full((len(starts), live, p.shape[1]), -np.inf)
            ways[length, word] = sums[starts[length] % reach, word] + logs[found[length, word]]
            most = ways.max(0)
            sums[end % reach, :live] = most + np.log(np.exp(ways - most).sum(0))
            done = np.flatnonzero(size[:live] == end)
            out[np.array(own)[done]] = sums[end % reach, done]
    return out


def parts_of(words: list[bytes]) -> list[bytes]:
    """Long words cut into parts of whole characters that fit a lattice; only the first has the start marker."""
    parts = []
    for word in words:
        at = 0
        while at < len(word):
            end = at + MOST_BYTES
            while at + MOST_BYTES - 3 <= end < len(word) and word[end] & 0xC0 == 0x80:
                end -= 1
            parts.append(word[at:end])
            at = end
    return parts


class Lattice:
    """For words of one length, the piece that covers each byte range."""

    def __init__(self, pieces: Pieces, table: np.ndarray, size: int):
        words = len(table)
        raw = np.ascontiguousarray(table[:, :size]).reshape(-1)
        hashed = arrow_words.SpanHasher(raw)
        base = np.arange(words, dtype=np.int64) * size
        self.size, self.arcs = size, {}
        for end in range(1, size + 1):
            for start in range(max(0, end - pieces.longest), end):
                found = pieces.find(hashed(base + start, base + end))
                if start == end - 1:
                    found = np.where(found < 0, pieces.bytes[table[:, start]], found)
                some = np.flatnonzero(found >= 0)
                if len(some):
                    self.arcs[start, end] = some, found[some]

    def forward(self, p: np.ndarray, words: int) -> np.ndarray:
        """``a[end]``: the probability of all ways to write each word's first ``end`` bytes, per column of ``p``."""
        a = np.zeros((self.size + 1, words, p.shape[1]))
        a[0] = 1.0
        for (start, end), (some, piece) in self.arcs.items():
            a[end, some] += a[start, some] * p[piece]
        return a

    def log_probability(self, p: np.ndarray, words: int) -> np.ndarray:
        """The log of each word's probability, per column of ``p``."""
        whole = self.forward(p, words)[-1]
        tiny = whole.min(1) < LEAST_PRODUCT
        logs = np.log(np.maximum(whole, LEAST_PRODUCT))
        if tiny.any():
            place = np.cumsum(tiny) - 1
            a = np.full((self.size + 1, np.count_nonzero(tiny), p.shape[1]), -np.inf)
            a[0] = 0.0
            for (start, end), (some, piece) in self.arcs.items():
                low = tiny[some]
                at = place[some[low]]
                a[end, at] = np.logaddexp(a[end, at], a[start, at] + np.log(p[piece[low]]))
            logs[tiny] = a[-1]
        return logs

    def expected(self, p: np.ndarray, weights: np.ndarray, counts: np.ndarray) -> None:
        """Add to ``counts`` (piece, language) how often each piece is expected in words of these weights."""
        words = len(weights)
        a = self.forward(p[:, None], words)[:, :, 0]
        b = np.zeros((self.size + 1, words))
        b[self.size] = 1.0 / a[self.size]
        used = []
        for (start, end), (some, piece) in sorted(self.arcs.items(), key=lambda x: -x[0][1]):
            share = p[piece] * b[end, some]
            b[start, some] += share
            used.append((piece, some, share * a[start, some]))
        piece, some, share = (np.concatenate(x) for x in zip(*used))
        for k in range(weights.shape[1]):
            counts[:, k] += np.bincount(piece, share * weights[some, k], minlength=len(counts))


def learn(docs: DataFrame, model_file: str, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages and, for each piece and language, the log probability, from every row with a language.

    Long words are counted in parts. Tasks send expected counts per piece and language, so what is gathered is
    bounded by the vocabulary. Without such rows there are no languages.
    """
    docs = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).filter("lang is not null and text is not null")
    shares = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    langs = sorted(shares)
    if not langs:
        return [], np.zeros((0, 0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(model_file)
        counts = np.zeros((pieces.size, len(langs)))
        for batch in batches:
            lang, at = np.array([langs.index(x) for x in batch.column(0).to_pylist()]), 0
            for texts in arrow_words.text_slices(batch.column(1), SLICE_BYTES):
                table, size, which, first, long = distinct_words(texts)
                of = np.repeat(lang[at:at + len(texts)], np.diff(first))
                weights = np.bincount(which * len(langs) + of, minlength=len(size) * len(langs)).reshape(-1, len(langs)).astype(float)
                if long:
                    parts = [parts_of([word]) for word in long]
                    weights = np.concatenate([weights, np.repeat(weights[size > MOST_BYTES], [len(x) for x in parts], 0)])
                    parts = [part for x in parts for part in x]
                    table = np.concatenate([table, np.frombuffer(b"".join(x.ljust(MOST_BYTES, b"\0") for x in parts), np.uint8).reshape(-1, MOST_BYTES)])
                    size = np.concatenate([size, [len(x) for x in parts]])
                for n in np.unique(size[size <= MOST_BYTES]):
                    own = np.flatnonzero(size == n)
                    Lattice(pieces, table[own], int(n)).expected(pieces.prior, weights[own], counts)
                at += len(texts)
        piece, k = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(piece, pa.int32()), pa.array(k, pa.int32()), pa.array(counts[piece, k])], names=["piece", "lang", "n"])

    found = docs.mapInArrow(lean(count), "piece int, lang int, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n")).toArrow()
    pieces = pieces_of(model_file)
    counts = np.zeros((pieces.size, len(langs)))
    counts[found.column("piece").to_numpy(), found.column("lang").to_numpy()] = found.column("n").to_numpy()
    pooled = counts.sum(1, keepdims=True) + pieces.prior[:, None]
    return langs, (counts + 200 * pooled / pooled.sum()) / (counts.sum(0) + 200)


def language(text: str | Column, spark: SparkSession, langs: list[str], probabilities: np.ndarray, model_file: str) -> Column:
    """Each text's likeliest language and its posterior probability, as a column of structs ``lang, score``."""
    shared = spark.sparkContext.broadcast(probabilities)

    @F.arrow_udf("struct<lang:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        best, score = [], []
        for part in arrow_words.text_slices(texts, SLICE_BYTES) if langs else ():
            table, size, which, first, long = distinct_words(part)
            logs = np.zeros((len(size), len(langs)))
            if long:
                logs[size > MOST_BYTES] = long_log_probability(pieces_of(model_file), long, shared.value)
            for n in np.unique(size[size <= MOST_BYTES]):
                own = np.flatnonzero(size == n)
                logs[own] = Lattice(pieces_of(model_file), table[own], int(n)).log_probability(shared.value, len(own))
            total = np.zeros((len(part), len(langs)))
            some = np.flatnonzero(np.diff(first))
            if len(some):
                total[some] = np.add.reduceat(logs[which], first[some], 0)
            total = np.exp(total - total.max(1, keepdims=True))
            best.append(total.argmax(1))
            score.append(total.max(1) / total.sum(1))
        give_back()
        names = pa.array(langs or [UNDETERMINED], pa.string()).take(pa.array(np.concatenate(best) if best else np.zeros(len(texts), int)))
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate(score) if score else np.zeros(len(texts)))], names=["lang", "score"])

    spoken = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).rlike(r"\p{L}")
    return F.when(spoken, identify(text)).otherwise(F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")))


def identified_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's language, learned from documents that aren't held out."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    langs, probabilities = learn(docs.filter(~held_out()), model_path())
    found = language("text", spark, langs, probabilities, model_path())
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
