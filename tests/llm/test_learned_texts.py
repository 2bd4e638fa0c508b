"""Collocations, byte-context scores and conversation repair against plain versions, on small made-up rows with odd ones."""

import heapq
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridmart.llm import byte_prediction, collocations, conversation_repair

LOWER = {c: c + 32 for c in range(65, 91)}


def some_texts(seed=5, n=40):
    """Random words with sayings among them, in two languages and none, and odd rows."""
    rng = random.Random(seed)
    sayings = ["once upon a time", "New York", "in spite of", "à la carte", "salt and pepper and salt"]
    rows = []
    for i in range(n):
        words = [rng.choice(sayings) if rng.random() < 0.3 else rng.choice("a b the of in and time York salt".split()) for _ in range(rng.randrange(1, 60))]
        text = "".join(w + rng.choice([" ", " ", " ", "\t", ", ", ".\n"]) for w in words)
        rows.append((i, text, ["en", "fr", None][i % 3], 1))
    return rows + [(n, None, "en", 2), (n + 1, "", None, None), (None, " \n.", "fr", 3), (n + 2, "the " * 500, "en", 4), (n + 2, "the " * 500, "en", 4)]


def texts_table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n int")


def plain_collocations(rows, least, longest, top):
    counts, n = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + longest, len(words)) + 1))
    out = {}
    for lang, f in counts.items():
        phrases = [p for p, a in f.items() if len(p) > 1 and a >= least]
        parts = {p[i:j] for p in phrases for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p] >= f[p[i:j]]}
        best = []
        for p in set(phrases) - parts:
            score, cut = min((1000 * f[p] * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out |= {(lang, i + 1): (p.decode(), -a, left, right, n[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(best)[:top])}
    return out


@pytest.mark.parametrize("least,longest,top", [(3, 4, 10), (2, 3, 1000)])
def test_collocations_equal_plain_counts(spark, least, longest, top):
    rows = some_texts()
    found = collocations.mine_collocations(texts_table(spark, rows), least, longest, top).collect()
    assert {(r["lang"], r["rank"]): tuple(r)[2:] for r in found} == plain_collocations(rows, least, longest, top)


def test_no_texts_have_no_collocations(spark):
    assert collocations.mine_collocations(texts_table(spark, some_texts()).filter("false"), 2).count() == 0


def coded(text, order):
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(LOWER))
    return b"\xff" * order + "".join(w + " " for w in words).encode() + b"\xff", words + [None]


def plain_byte_model(texts, order):
    """``log10 P(byte | context)`` with one dictionary for each context length."""
    seen = [defaultdict(Counter) for _ in range(order + 1)]
    for line, _ in (coded(t, order) for t in texts):
        for i in range(order, len(line)):
            for k in range(order, -1, -1):
                known = seen[k][line[i - k:i]]
                known[line[i]] += 1
                if known[line[i]] > 1:
                    break

    def log_p(context, byte):
        out, excluded = 0.0, set()
        for k in range(order, -1, -1):
            known = seen[k].get(context[order - k:])
            if known is None:
                continue
            left = {b: c for b, c in known.items() if b not in excluded}
            if byte in left:
                return out + math.log10((left[byte] - 0.5) / sum(left.values()))
            if left:
                out += math.log10(0.5 * len(left) / sum(left.values()))
            excluded |= set(known)
        return out - math.log10(256 - len(excluded))

    return log_p


@pytest.mark.parametrize("most_shared", [1 << 21, 40])
def test_byte_scores_equal_a_plain_model(spark, most_shared):
    rows, order = some_texts(), 3
    learns = lambda i: i is None or i % 4 != 1
    found = byte_prediction.score_texts(texts_table(spark, rows), F.col("doc_id") % 4 != 1, order, most_shared).collect()
    texts = [t for i, t, _, _ in rows if learns(i)]
    log_p, words = plain_byte_model(texts, order), Counter(w for t in texts for w in coded(t, order)[1])
    n = sum(words.values())
    expected = []
    for i, text, _, _ in rows:
        line, tokens = coded(text, order)
        base = sum(math.log10((words[w] + 0.5) / (n + 0.5 * (len(words) + 1))) for w in tokens)
        expected.append((-1 if i is None else i, learns(i), len(tokens), sum(words[w] > 0 for w in tokens), n, base, sum(log_p(line[j - order:j], line[j]) for j in range(order, len(line)))))
    got = sorted((-1 if r["doc_id"] is None else r["doc_id"], *tuple(r)[1:]) for r in found)
    for a, b in zip(got, sorted(expected), strict=True):
        assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:], rel=1e-9)


def test_predictions_after_a_context_add_up_to_one():
    text = np.frombuffer(coded("the cat and the hat and that cat", 2)[0], np.uint8).astype(np.uint64)
    trained = text[1:-1] << np.uint64(16) | text[:-2] << np.uint64(8) | text[2:]
    keys, counts = np.unique(trained, return_counts=True)
    every = np.arange(256, dtype=np.uint64)
    for context in (b"th", b"xh", b"qq"):
        asked = np.uint64(context[1] << 16 | context[0] << 8) | every
        both = np.union1d(keys, asked)
        n = np.zeros(len(both), np.int64)
        n[np.searchsorted(both, keys)] = counts
        logs = byte_prediction.log_predictions(both, n, 2, keys)
        assert (10 ** logs[np.isin(both, asked)]).sum() == pytest.approx(1)


def test_scores_without_texts_or_training_rows(spark):
    docs = texts_table(spark, [(1, "Ab", None, None)])
    assert byte_prediction.score_texts(docs.filter("false"), F.lit(True)).count() == 0
    row = byte_prediction.score_texts(docs, F.lit(False)).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (2, 0, 0) and row["score"] == pytest.approx(-4 * math.log10(256))


def plain_repair(turns):
    """Shortest path over ``(cost, initials)``."""
    moves, heap, done = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}), [(0, "", 0, 0, [])], set()
    while True:
        cost, audit, at, state, out = heapq.heappop(heap)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in (0, 3):
            return cost, audit, out
        role = {2: "assistant"}.get(state, "user")
        heapq.heappush(heap, (cost + 2, audit + "I", at, moves[state][role[0]], out + [(role, "")]))
        if at < len(turns):
            own, text, fault = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, state, out))
            if fault not in ("blank", "duplicate"):
                more = cost + (fault == "truncated")
                heapq.heappush(heap, (more + 2, audit + "R", at + 1, moves[state][role[0]], out + [(role, text)]))
                if own[:1] in moves[state]:
                    heapq.heappush(heap, (more, audit + "K", at + 1, moves[state][own[0]], out + [(own, text)]))


def test_repair_equals_shortest_paths(spark):
    # Made-up conversations, most of them out of order.
    rng, rows = random.Random(8), []
    for conv in range(150):
        for turn in range(rng.randrange(1, 14)):
            number = None if rng.random() < 0.05 else turn + (turn > 5)
            rows += [(conv, number, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice(["Yes.", "No", "Why? ", " ", None, f"Well {turn}!", f"so {turn}"]), 0)] * rng.choice([1, 1, 1, 2])
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    ids = spark.range(-1, 150).withColumnRenamed("id", "conv_id")
    found = {r["conv_id"]: r for r in conversation_repair.repair_conversations(table, ids).collect()}
    assert len(found) == 151 and tuple(found[-1]) == (-1, 0, 0, 0, 0, 0, 0, "", [])
    for conv in range(150):
        own = sorted(((t is not None, t or 0, r or " ", " " if x is None else x) for c, t, r, x, _ in rows if c == conv))
        turns, seen = [], set()
        for _, _, role, text in own:
            last = text.strip(" \t\n\r\v\f")[-1:]
            turns.append((role, text, "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None))
            seen.add((role, text))
        cost, audit, repaired = plain_repair(turns)
        numbers = [t for some, t, _, _ in own if some]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        faults = [sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")]
        assert tuple(found[conv])[1:8] == (gaps, *faults, illegal, cost, audit) and [tuple(t) for t in found[conv]["repaired"]] == repaired


def test_equal_edits_are_chosen_by_what_follows():
    # Both answers may open here, but only after a user's turn may the next one stay.
    either = conversation_repair.Dialogue(moves=({"a": 1, "u": 2}, {"a": 3}, {"u": 3}, {}), ends=(3,))
    costs, edits = conversation_repair.least_edits([["t", "u"], ["t", "a"], []], either)
    assert costs == [2, 2, 4] and ["".join(e[0] for e in own) for own in edits] == ["RK", "RK", "II"]
    assert [edits[0][0][1], edits[1][0][1]] == ["user", "assistant"]


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_repair.repair_conversations(table, table).count() == 0
