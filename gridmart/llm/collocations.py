"""Collocations: the phrases of each language whose words keep company far more than chance.

A phrase that occurs ``a`` times scores ``1000 * a * n / (l * r)`` for a cut into
parts that occur ``l`` and ``r`` times among ``n`` words; its weakest cut counts.
Phrases grow word by word from their beginnings, and a beginning bounds the score
of all that grows from it: the rest occurs at least as often as the whole, so the
score is at most ``1000 * n`` over the count of the first word. The most promising
beginnings grow first. Those that can't reach the last score still wanted in
their language, ties included, never grow, which spares the most frequent words.

Each pass over the corpus counts what the beginnings chosen for it are followed by,
and other parts whose counts are missing. A phrase that is always preceded or
always followed by the same word is part of a longer one that occurs as often;
it is dropped.

Null texts are empty; null languages count as ``und``. Words are told apart by
64-bit hashes, ASCII letters alike in either case. Empty tables give no rows.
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

#: White space and marks that end words, and those of them that also end phrases.
_MARKS = [(ord(c), ord(c)) for c in ".,;:!?"]
ENDS = arrow_words.byte_set((0x0A, 0x0D), *_MARKS)
BETWEEN = arrow_words.byte_set((0x20, 0x20), (0x09, 0x0D), *_MARKS)
#: The share of a language's words that the most promising first words may make up before others grow.
FIRST_SHARE = 0.25
#: The size of the filter of wanted phrases that tasks get, whatever their number: 8 MB.
FILTER_BITS = 26
#: Phrases that a task keeps before it hands them on.
MOST_KEPT = 1 << 20
#: What the filter says of a phrase: count what follows it, count itself, or go on to longer ones; and that a word is frequent.
GROW, COUNT, WALK, FREQUENT = range(1, 5)
_PRIME = 0x9E3779B97F4A7C15
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def _language(lang: str | None) -> np.uint64:
    return arrow_words.hash_words([f"{lang} "])[0]


def _longer(phrase, word):
    """The hash of a phrase with one more word; a language's hash is that of its empty phrase."""
    return arrow_words.mix(phrase * np.uint64(_PRIME) + word)


def _bits(hashes: np.ndarray, kind: int) -> np.ndarray:
    return arrow_words.mix(hashes + np.uint64(kind * _PRIME % (1 << 64))) >> np.uint64(64 - FILTER_BITS)


class Wanted:
    """A filter that knows every wanted phrase, and takes few others for one."""

    def __init__(self, table: np.ndarray):
        self.table = table

    def has(self, hashes: np.ndarray, kind: int) -> np.ndarray:
        at = _bits(hashes, kind)
        return self.table[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1) == 1


def wanted_filter(wanted: DataFrame) -> Wanted:
    """The filter of ``(lang, words, kind)``; what is gathered is bounded by its size."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lang, words, kind in zip(*(c.to_pylist() for c in batch.columns)):
                if kind == FREQUENT:
                    found.append(_bits(np.array(words).astype(np.uint64), FREQUENT))
                    continue
                path = [np.array([_language(lang)])]
                for word in words:
                    path.append(_longer(path[-1], np.array([word]).astype(np.uint64)))
                found += [_bits(np.concatenate(path), WALK), _bits(path[-1], kind)]
            at = np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).astype(np.int32)), pa.array((np.uint64(1) << (at & np.uint64(63))).view(np.int64))], names=["slot", "bits"])

    rows = wanted.select("lang", "words", "kind").mapInArrow(lean(fill), "slot int, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[rows.column("slot").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return Wanted(table)


def code_words(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The corpus as numbered words: in each row one language, its distinct words, and their numbers with a 0 after each piece."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, at = batch.column(0).dictionary_encode(), 0
            for texts in arrow_words.text_slices(batch.column(1)):
                raw, rows = arrow_words.utf8(texts)
                starts, ends, first = arrow_words.word_spans(raw, rows, BETWEEN)
                words = arrow_words.SpanHasher(raw)(starts, ends)
                row = np.repeat(np.arange(len(texts)), np.diff(first))
                piece = np.cumsum(ENDS[raw])[starts] + row
                lang = langs.indices.to_numpy()[at:at + len(texts)][row]
                for k in np.unique(lang):
                    own = lang == k
                    distinct, number = np.unique(words[own], return_inverse=True)
                    last = np.flatnonzero(np.diff(piece[own])) + 1
                    line = np.append(np.insert(number.astype(np.int32) + 1, last, 0), np.int32(0)).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([pa.array([langs.dictionary[int(k)].as_py()]), pa.array([len(number)]), pa.array([distinct.tobytes()]), pa.array([line.tobytes()])],
                                                     names=["lang", "n", "words", "line"])
                at += len(texts)

    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(lean(code), "lang string, n long, words binary, line binary")


class _Phrases:
    """Counts of phrases of one length, each with the word before and after it, or 0 where these differ."""

    def __init__(self):
        self.parts, self.rows = [], 0

    def add(self, *part: np.ndarray) -> None:
        self.parts.append(part)
        self.rows += len(part[0])

    def merge(self) -> tuple[np.ndarray, ...]:
        """``(hash, words, n, before, after)``, each phrase once."""
        keys, words, n, before, after = (np.concatenate(x) for x in zip(*self.parts))
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        same = []
        for side in (before[order], after[order]):
            low = np.minimum.reduceat(side, first)
            same.append(np.where(low == np.maximum.reduceat(side, first), low, np.uint64(0)))
        self.parts = [(keys[first], words[order[first]], np.add.reduceat(n[order], first), *same)]
        self.rows = len(first)
        return self.parts[0]


def count_wanted(coded: DataFrame, wanted: Wanted, least: int, longest: int) -> DataFrame:
    """``(lang, words, n, part)`` of the wanted phrases that occur ``least`` times or more; ``part``: a longer one occurs as often."""
    spark = coded.sparkSession
    shared = spark.sparkContext.broadcast(wanted.table)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def hand_on(lang: str, size: int, phrases: _Phrases) -> Iterator[pa.RecordBatch]:
        columns = phrases.merge()
        bucket = (columns[0] % np.uint64(parts)).astype(np.int64)
        by = np.argsort(bucket, kind="stable")
        cut = np.searchsorted(bucket[by], np.arange(parts + 1))
        for b in np.flatnonzero(np.diff(cut)):
            own = by[cut[b]:cut[b + 1]]
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([size], pa.int32()), pa.array([b], pa.int32()), *(pa.array([c[own].tobytes()]) for c in columns)],
                                             names=["lang", "size", "bucket", "keys", "words", "n", "before", "after"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        want, found = Wanted(shared.value), {}
        for batch in batches:
            for r, lang in enumerate(batch.column(0).to_pylist()):
                root = np.array([_language(lang)])
                if not want.has(root, WALK)[0]:
                    continue
                distinct = np.append(np.uint64(0), np.frombuffer(batch.column(1)[r].as_py(), np.uint64))
                line = np.frombuffer(batch.column(2)[r].as_py(), np.int32)
                frequent = want.has(distinct, FREQUENT)
                at, phrase = np.flatnonzero(line), None
                for size in range(1, longest + 1):
                    number = line[at + size - 1]
                    if size == 1:
                        known = _longer(root, distinct)
                        grows, longer = want.has(root, GROW)[0], known[number]
                        counts = np.full(len(at), True) if grows else want.has(known, COUNT)[number]
                        walks = want.has(known, WALK)[number]
                    else:
                        inside = number > 0
                        at, phrase, number = at[inside], phrase[inside], number[inside]
                        longer = _longer(phrase, distinct[number])
                        counts = frequent[number] & want.has(phrase, GROW) | want.has(longer, COUNT)
                        walks = want.has(longer, WALK)
                    own = at[counts]
                    if len(own):
                        before = distinct[np.where(own > 0, line[own - 1], 0)]
                        phrases = found.setdefault((lang, size), _Phrases())
                        phrases.add(longer[counts], distinct[line[own[:, None] + np.arange(size)]], np.ones(len(own), np.int64), before, distinct[line[own + size]])
                        phrases.merge()
                        if phrases.rows > MOST_KEPT:
                            yield from hand_on(lang, size, found.pop((lang, size)))
                    at, phrase = at[walks], longer[walks]
        for (lang, size), phrases in found.items():
            yield from hand_on(lang, size, phrases)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for batch in batches:
            for r, key in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                keys, words, n, before, after = (np.frombuffer(batch.column(c)[r].as_py(), np.int64 if c == 5 else np.uint64) for c in range(3, 8))
                phrases = found.setdefault(key, _Phrases())
                phrases.add(keys, words.reshape(-1, key[1]), n, before, after)
                if phrases.rows > MOST_KEPT:
                    phrases.merge()
        for (lang, size), phrases in found.items():
            _, words, n, before, after = phrases.merge()
            own = n >= least
            lists = pa.ListArray.from_arrays(pa.array(np.arange(own.sum() + 1) * size, pa.int32()), pa.array(words[own].ravel().view(np.int64)))
            part = ((before[own] != 0) | (after[own] != 0)) & (size < longest)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(lists), pa.string()), lists, pa.array(n[own]), pa.array(part)], names=["lang", "words", "n", "part"])

    blocks = coded.select("lang", "words", "line").mapInArrow(lean(count), "lang string, size int, bucket int, keys binary, words binary, n binary, before binary, after binary")
    rows = materialize(blocks.repartition(parts, "bucket").mapInArrow(lean(add_up), "lang string, words array<long>, n long, part boolean"), "phrases")
    shared.destroy()
    return rows


def _score(a: str, n: str, parts: str) -> F.Column:
    """``1000 * a * n / parts`` rounded down; the products may exceed 64 bits."""
    big = lambda c: f"cast({c} as decimal(19,0))"
    return F.expr(f"cast(1000 * {big(a)} * {big(n)} as decimal(38,0)) div ({parts})")


def _scored(phrases: DataFrame, sizes: DataFrame) -> DataFrame:
    """Each whole phrase at its weakest known cut, with a bound of its score and the parts whose counts are missing.

    Phrases whose first words have not grown are left out: their beginnings aren't all counted.
    """
    counts = phrases.select("lang", "words", "n")
    cuts = (phrases.filter("size(words) > 1 and not part").select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
            .withColumn("first", F.slice("words", F.lit(1), F.col("cut"))).withColumn("rest", F.slice("words", F.col("cut") + 1, F.size("words"))))
    cuts = (cuts.join(counts.select("lang", F.col("words").alias("first"), F.col("n").alias("l")), ["lang", "first"], "left")
            .join(counts.select("lang", F.col("words").alias("rest"), F.col("n").alias("r")), ["lang", "rest"], "left")
            .join(sizes, "lang"))
    # A part with a missing count occurs as often as the whole, at least.
    cuts = cuts.withColumn("score", _score("a", "n", "cast(l as decimal(19,0)) * cast(coalesce(r, a) as decimal(19,0))"))
    weakest = F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    return (cuts.groupBy("lang", "words", "a", "n").agg(weakest, F.count_if(F.col("l").isNull()).alias("unknown"), F.array_compact(F.collect_list(F.when(F.col("r").isNull(), F.col("rest")))).alias("missing"))
            .filter("unknown = 0").select("lang", "words", "a", "n", "weakest.*", "missing"))


def _first_words(phrases: DataFrame, sizes: DataFrame) -> DataFrame:
    """Frequent words with the bound of what grows from them, and whether they are among the most promising.

    Counts fall into eighths of a power of two, so that few rows are put in order for each language.
    """
    words = (phrases.filter("size(words) = 1").join(sizes, "lang").withColumn("bound", _score("1", "n", "cast(a as decimal(19,0))"))
             .withColumn("level", F.floor(F.log2("a") * 8)))
    upto = F.sum("all").over(Window.partitionBy("lang").orderBy("level"))
    levels = words.groupBy("lang", "level", "n").agg(F.sum("a").alias("all")).withColumn("early", upto <= FIRST_SHARE * F.col("n"))
    return words.join(levels.select("lang", "level", "early"), ["lang", "level"]).select("lang", F.col("words")[0].alias("first_word"), "bound", "early")


def settled_phrases(coded: DataFrame, least: int, longest: int, top: int) -> DataFrame:
    """All phrases that may be among the ``top`` of their language, ties included, with exact scores."""
    sizes = materialize(coded.groupBy("lang").agg(F.sum("n").alias("n")), "language-sizes")
    root = sizes.select("lang", F.array().cast("array<long>").alias("words"), F.lit(GROW).alias("kind"))
    phrases = count_wanted(coded, wanted_filter(root), least, longest)
    words = materialize(_first_words(phrases.withColumnRenamed("n", "a"), sizes), "first-words")
    frequent = words.select("lang", F.array("first_word").alias("words"), F.lit(FREQUENT).alias("kind"))
    grown, early = None, True
    while True:
        scored = materialize(_scored(phrases, sizes), "scores")
        order = Window.partitionBy("lang").orderBy(F.desc("score"))
        last = (scored.filter("size(missing) = 0").withColumn("place", F.row_number().over(order)).filter(F.col("place") <= top)
                .groupBy("lang").agg(F.when(F.count("*") == top, F.min("score")).alias("last")))
        last = sizes.select("lang").join(last, "lang", "left").select("lang", F.coalesce("last", F.lit(0)).alias("last"))
        missing = scored.join(last, "lang").filter("score >= last").select("lang", F.explode("missing").alias("words"), F.lit(COUNT).alias("kind")).distinct()
        grows = (phrases.filter(F.size("words") < longest).withColumn("first_word", F.col("words")[0]).join(words, ["lang", "first_word"]).join(last, "lang")
                 .filter("bound >= last").select("lang", "words", "early", F.lit(GROW).alias("kind")))
        if grown is not None:
            grows = grows.join(grown, ["lang", "words"], "left_anti")
        wanted = materialize(missing.withColumn("early", F.lit(True)).unionByName(grows), "wanted")
        # The others grow once the most promising beginnings have shown which scores count.
        early = early and not wanted.filter("early").isEmpty()
        chosen = wanted.filter("early") if early else wanted
        if chosen.isEmpty():
            return scored.join(last, "lang").filter("score >= last and size(missing) = 0")
        now = chosen.filter(F.col("kind") == GROW).select("lang", "words")
        grown = now if grown is None else grown.union(now)
        found = count_wanted(coded, wanted_filter(chosen.drop("early").unionByName(frequent)), least, longest)
        phrases = materialize(phrases.union(found).dropDuplicates(["lang", "words"]), "all-phrases")


def spell_words(docs: DataFrame, words: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, spelled)``: the lower-case text behind each hash in the column ``word``."""
    asked = words.select(F.lit("").alias("lang"), F.array("word").alias("words"), F.lit(FREQUENT).alias("kind"))
    shared = docs.sparkSession.sparkContext.broadcast(wanted_filter(asked).table)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        want, done = Wanted(shared.value), np.zeros(0, np.uint64)
        for batch in batches:
            for texts in arrow_words.text_slices(batch.column(0)):
                raw, rows = arrow_words.utf8(texts)
                starts, ends, _ = arrow_words.word_spans(raw, rows, BETWEEN)
                distinct, first = np.unique(arrow_words.SpanHasher(raw)(starts, ends), return_index=True)
                new = want.has(distinct, FREQUENT) & ~np.isin(distinct, done)
                done = np.append(done, distinct[new])
                spelled = [raw[starts[i]:ends[i]].tobytes().translate(_LOWER).decode() for i in first[new]]
                yield pa.RecordBatch.from_arrays([pa.array(distinct[new].view(np.int64)), pa.array(spelled, pa.string())], names=["word", "spelled"])

    found = docs.select(F.col(text_col).cast("string")).mapInArrow(lean(spell), "word long, spelled string")
    return found.groupBy("word").agg(F.min("spelled").alias("spelled")).join(words, "word", "left_semi")


def mine_collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    Phrases have 2 to ``longest`` words and occur ``least`` times or more. Equal
    scores rank by count, then by the phrase's bytes.
    """
    found = settled_phrases(materialize(code_words(docs, lang_col, text_col), "coded-words"), least, longest, top)
    # Only phrases that tie for the last place are spelled beyond those wanted.
    place = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a")))
    found = materialize(found.withColumn("place", place).filter(F.col("place") <= top).drop("place"), "top-phrases")
    spelled = spell_words(docs, found.select(F.explode("words").alias("word")).distinct(), text_col)
    keys = ["lang", "words", "a", "l", "r", "n", "score"]
    texts = (found.select(*keys, F.posexplode("words").alias("at", "word")).join(spelled, "word").groupBy(*keys)
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "spelled"))), lambda w: w["spelled"]), " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (texts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def corpus_collocations(spark: SparkSession, input_dir: str) -> DataFrame:
    """The first 2000 collocations of each language in the documents."""
    return mine_collocations(spark.read.parquet(f"{input_dir}/documents.parquet"))
