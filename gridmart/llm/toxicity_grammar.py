"""Toxicity from a weighted finite-state grammar over the clauses of a text.

Words fall into classes: insults, threats, targets (the person addressed),
persons as objects, negations and verbs of reported speech. One small transducer
for each kind of evidence reads a clause's classes from both ends; their
composition scores the whole clause. An insult counts for more beside a target,
and for less when negated before it or reported on either side. A threat counts
little unless it is aimed at a person. A text's score comes from the sum over its
clauses, turned into a probability by a fit on labelled texts.

Insults are learned: words and word beginnings that labelled toxic texts hold
far more often than others. The fit uses a bounded sample of labelled rows
(``most_labelled`` of either label, spread by a hash of the id); every text is
scored whole. Null and empty texts hold no clause and get the base score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.llm import arrow_words
from gridmart.llm.components import materialize
from gridmart.llm.worker_memory import give_back

CLASSES = OTHER, INSULT, THREAT, TARGET, OBJECT, NEGATION, REPORT = range(7)
#: Words of the closed classes in English, French, German and Spanish.
CLOSED_CLASSES = {
    THREAT: "kill hurt destroy murder tuer frapper töten schlagen matar golpear",
    TARGET: "you your you're u tu toi vous votre du dir ihr sie usted ustedes vosotros",
    OBJECT: "him them te dich euch os",
    NEGATION: "not no never isn't aren't pas jamais aucun nicht kein keine nie nunca jamás",
    REPORT: "said says wrote writes called quoted dit écrit sagte schrieb dijo escribió",
}
#: Words within which a negation, a report or a target bears on an insult, and a person on a threat.
REACH, THREAT_REACH = 3, 2
PREFIX_BYTES = (5, 7)
#: Bytes of text to score at a time, which bounds a worker's memory.
SCORED_BYTES = 1 << 20
#: What makes a feature an insult: a gain over chance, and how much likelier toxic texts hold it.
CHANCE_GAIN, LEAST_ODDS = 14.0, 40.0
_CLAUSE_END = np.zeros(256, bool)
_CLAUSE_END[[ord(c) for c in ".!?;\n"]] = True


class Transducer:
    """Reads a clause from both ends; a word's weight follows from its class and the states on its two sides.

    ``before[state, class]`` is the next state from the left, ``after[state, class]``
    from the right, both from 0 on; ``weights[left state, class, right state]`` is
    what a word gives.
    """

    def __init__(self, before: np.ndarray, after: np.ndarray, weights: np.ndarray):
        self.before, self.after, self.weights = before, after, weights

    def compose(self, other: Transducer) -> Transducer:
        """Reads a clause once for both; what they give a word multiplies."""
        both = lambda a, b: (a[:, None] * len(b) + b[None]).reshape(-1, len(CLASSES))
        before, after = both(self.before, other.before), both(self.after, other.after)
        weights = np.einsum("icj,kcl->ikcjl", self.weights, other.weights)
        return Transducer(before, after, weights.reshape(len(before), len(CLASSES), len(after)))


def _since(triggers: tuple[int, ...], reach: int) -> np.ndarray:
    """Moves of a counter that is above 0 for ``reach`` words after a word of the ``triggers`` classes."""
    moves = np.repeat(np.maximum(np.arange((reach if triggers else 0) + 1) - 1, 0)[:, None], len(CLASSES), axis=1)
    moves[:, list(triggers)] = reach
    return moves


def _beside(bearing: int, before: tuple[int, ...], after: tuple[int, ...], factor: float, reach: int = REACH) -> Transducer:
    """Multiplies what ``bearing`` words give by ``factor`` near a class of ``before`` on their left or ``after`` on their right."""
    left, right = _since(before, reach), _since(after, reach)
    weights = np.ones((len(left), len(CLASSES), len(right)))
    weights[1:, bearing], weights[:, bearing, 1:] = factor, factor
    return Transducer(left, right, weights)


def grammar() -> Transducer:
    """The composed grammar: evidence of insults and threats, changed by targets, negations and reports around it."""
    evidence = np.zeros((1, len(CLASSES), 1))
    evidence[0, [INSULT, THREAT], 0] = 1.0, 0.05
    persons = (TARGET, OBJECT)
    return reduce(Transducer.compose, [
        Transducer(_since((), 0), _since((), 0), evidence),
        _beside(INSULT, persons, persons, 1.5),
        _beside(INSULT, (NEGATION,), (), 0.3),
        _beside(INSULT, (REPORT,), (REPORT,), 0.5),
        # Who stands before a threat may be the one who acts, unless the form is an object's.
        _beside(THREAT, (OBJECT,), persons, 15.0, THREAT_REACH),
        _beside(THREAT, (NEGATION,), (), 0.3),
    ])


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
    """Bytes of the texts, row offsets in the words, each word's feature hashes (whole, then beginnings), word starts."""
    raw, rows = arrow_words.utf8(texts)
    starts, ends, first = arrow_words.word_spans(raw, rows, arrow_words.NOT_LETTER)
    hashed = arrow_words.SpanHasher(raw)
    features = [hashed(starts, ends)] + [arrow_words.mix(hashed(starts, np.minimum(starts + k, ends)) + np.uint64(k)) for k in PREFIX_BYTES]
    return raw, first, features, starts


class Lexicon:
    """Weights of insult features by hash, and the closed classes."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, slope: float = 1.0, base: float = -3.0):
        order = np.argsort(features)
        self.features, self.weights, self.slope, self.base = features[order], weights[order], slope, base
        # Texts are cut at a straight apostrophe, which leaves "isn" of "isn't", but not at a curved one.
        words = [(form, k) for k, v in CLOSED_CLASSES.items() for w in v.split() for form in {w.split("'")[0], w.replace("'", "\u2019")}]
        hashes = arrow_words.hash_words([w for w, _ in words])
        order = np.argsort(hashes)
        self.closed, self.classes = hashes[order], np.array([k for _, k in words])[order]
        self.grammar = grammar()

    @staticmethod
    def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(known):
            return np.zeros(len(wanted), int), np.zeros(len(wanted), bool)
        at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        return at, known[at] == wanted

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """The sum over each text's clauses of what the grammar gives them."""
        raw, first, features, starts = _letters(texts)
        distinct = np.unique(features[0])
        at = np.searchsorted(distinct, features[0])
        sample = np.zeros(len(distinct), np.int64)
        sample[at] = np.arange(len(at))
        weight = np.zeros(len(distinct))
        for f in features:
            place, found = self._find(self.features, f[sample])
            weight = np.maximum(weight, np.where(found, self.weights[place] if len(self.weights) else 0.0, 0.0))
        place, found = self._find(self.closed, distinct)
        kind = np.where(found, self.classes[place], OTHER)
        kind[weight > 0] = INSULT
        kind, weight = kind[at], np.where(kind == THREAT, 1.0, weight)[at]

        # Only clauses with an insult or a threat can score; they are read word by word, all at once.
        row = np.searchsorted(first, np.arange(len(starts)), side="right") - 1
        ends = np.cumsum(_CLAUSE_END[raw])
        clause = ends[starts] + row if len(starts) else starts
        new = np.flatnonzero(np.concatenate([[True], clause[1:] != clause[:-1]])) if len(starts) else starts
        if not len(new):
            return np.zeros(len(texts))
        telling = np.add.reduceat((kind == INSULT) | (kind == THREAT), new) > 0
        start, stop = new[telling], np.append(new[1:], len(starts))[telling]
        left = self._states(self.grammar.before, kind, start, stop - start, 1)
        right = self._states(self.grammar.after, kind, stop - 1, stop - start, -1)
        word = np.flatnonzero((kind == INSULT) | (kind == THREAT))
        return np.bincount(row[word], self.grammar.weights[left[word], kind[word], right[word]] * weight[word], minlength=len(texts))

    @staticmethod
    def _states(moves: np.ndarray, kind: np.ndarray, at: np.ndarray, size: np.ndarray, step: int) -> np.ndarray:
        """The state before each word of the clauses that begin ``at`` and are read in steps of 1 or -1."""
        out, state, done = np.zeros(len(kind), np.int32), np.zeros(len(at), np.int64), 0
        while len(at):
            out[at] = state
            state = moves[state, kind[at]]
            done += 1
            live = size > done
            at, state, size = at[live] + step, state[live], size[live]
        return out

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.base + self.slope * np.log1p(evidence), -30, 30)))


def learn(docs: DataFrame, labels: DataFrame, most_labelled: int = 8_000, least_docs: int = 3) -> Lexicon:
    """Insults and the score's fit from ``labels`` (``doc_id``, ``toxic``); at most ``most_labelled`` rows of either label are read.

    Without both labels every score is the base score.
    """
    labels = labels.select(F.col("doc_id").alias("doc"), F.col("toxic").cast("int").alias("toxic")).filter("doc is not null and toxic in (0, 1)")
    totals = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return Lexicon(np.zeros(0, np.uint64), np.zeros(0))
    chosen = [labels.filter(F.col("toxic") == y).orderBy(F.xxhash64("doc"), "doc").limit(most_labelled) for y in (0, 1)]
    sample = materialize(docs.select(F.col("doc_id").alias("doc"), F.col("text").cast("string").alias("text"))
                         .join(F.broadcast(chosen[0].union(chosen[1])), "doc").select("toxic", "text"), "labelled")
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return Lexicon(np.zeros(0, np.uint64), np.zeros(0))

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {0: [], 1: []}
        for batch in batches:
            toxic, at = batch.column(0).to_numpy(), 0
            for texts in arrow_words.text_slices(batch.column(1), SCORED_BYTES):
                _, first, features, _ = _letters(texts)
                for i, (a, z) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    found[int(toxic[at + i])].append(np.unique(np.concatenate([f[a:z] for f in features])))
                at += len(texts)
        for y, sets in found.items():
            if sets:
                feature, count = np.unique(np.concatenate(sets), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(feature.view(np.int64)), pa.array(np.full(len(feature), y, np.int32)), pa.array(count)], names=["feature", "toxic", "docs"])

    counts = sample.mapInArrow(held, "feature long, toxic int, docs long").groupBy("feature").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("docs")).otherwise(0)).alias("toxic"), F.sum(F.when(F.col("toxic") == 0, F.col("docs")).otherwise(0)).alias("clean"))
    # How much likelier the feature is in a toxic text, as a cautious estimate.
    odds = F.log((F.col("toxic") - F.sqrt("toxic") * 0.5) / size[1]) - F.log((F.col("clean") + 0.5 + F.sqrt("clean")) / size[0])
    # A sample has around a million features; at this log-likelihood gain less than one would pass by chance.
    share = size[1] / (size[0] + size[1])
    gain = F.col("toxic") * F.log(F.col("toxic") / ((F.col("toxic") + F.col("clean")) * share))
    telling = (counts.filter((F.col("toxic") >= least_docs) & (gain >= CHANCE_GAIN)).withColumn("weight", odds)
               .filter(F.col("weight") > np.log(LEAST_ODDS)).select("feature", "weight").toArrow())
    lexicon = Lexicon(telling.column("feature").to_numpy().view(np.uint64), telling.column("weight").to_numpy())

    # One-variable logistic fit on a histogram of the sample's evidence, weighted back to all labels.
    raw = sample.select("toxic", F.round(F.log1p(evidence_column("text", docs.sparkSession, lexicon)) * 20).alias("bin")).groupBy("toxic", "bin").count().toPandas()
    x, y = raw["bin"].to_numpy() / 20, raw["toxic"].to_numpy()
    w = raw["count"].to_numpy() * np.where(y == 1, totals[1] / size[1], totals[0] / size[0])
    a, b = -3.0, 1.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a + b * x, -30, 30)))
        v = w * p * (1 - p)
        gradient = np.array([(w * (y - p)).sum(), (w * (y - p) * x).sum() - 0.5 * b])
        hessian = np.array([[v.sum() + 1e-6, (v * x).sum()], [(v * x).sum(), (v * x * x).sum() + 0.5]])
        step = np.clip(np.linalg.solve(hessian, gradient), -2, 2)
        a, b = a + step[0], b + step[1]
    lexicon.base, lexicon.slope = float(a), float(max(b, 0.0))
    return lexicon


def evidence_column(text: str | Column, spark: SparkSession, lexicon: Lexicon) -> Column:
    shared = spark.sparkContext.broadcast(lexicon)

    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        found = [shared.value.evidence(part) for part in arrow_words.text_slices(texts, SCORED_BYTES)]
        give_back()
        return pa.array(np.concatenate([np.zeros(0), *found]))

    return evidence(text)


def toxicity(text: str | Column, spark: SparkSession, lexicon: Lexicon) -> Column:
    """Each text's probability of being toxic, as a column."""
    x = F.log1p(evidence_column(text, spark, lexicon)) * lexicon.slope + lexicon.base
    return 1 / (1 + F.exp(-x))


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of the documents that no fit reads, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def scored_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of documents that aren't held out."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    labels = spark.read.parquet(f"{input_dir}/labels.parquet").filter(~held_out())
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity("text", spark, learn(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
