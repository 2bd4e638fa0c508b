"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up rows with odd ones."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from gridmart.llm import (arrow_words, byte_shards, ngram_join, packed_ids, permutation_index, phrase_index, piece_language,
                          preference_chat, revisits, sentencepiece_ids, toxicity_grammar)
from gridmart.llm.chunk_encoder import ChunkEncoder
from gridmart.sources import store

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names the tokenizer files")

#: Texts that break careless splitting: white space, marks, apostrophes, other scripts, special tokens, long runs.
ODD = ["", " ", "  a", "a  b ", "a" + " " * 17 + "b", "\n\nx\t y", "<s>hi</s>", "<0x0A>", "日本語 テスト 🙂", "é́ é", "don't 'tis 's ''s !'s x's 'the",
       "<|endoftext|> a<|startoftext|>b", "<|ENDOFTEXT|>", "123 4a5 a5b", "a—! b c d", "K K;;b", "A\x1cb\x85c",
       "İstanbul Straße", "***a### b&&&", "\x00\x01", "word " * 3000]
WORDS = "the of and to was it he that with from then over under river stone light green paper house cloud".split()


def docs_of(spark, texts, first=0):
    """Rows with the texts, a null one, and columns whose names operators may use themselves."""
    rows = [(first + i, t, "x", 1, 2) for i, t in enumerate(texts)] + [(first + len(texts), None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n int, part int")


def empty(df):
    return df.filter("false")


def lower_words(text, pattern):
    return re.findall(pattern, (text or "").translate({c: c + 32 for c in range(65, 91)}))


def near_copies(n=60, seed=3):
    """Random texts, each with copies in which a few words differ."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n // 6):
        base = [rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(rng.randrange(5, 120))]
        for k in range(6):
            copy = list(base)
            for _ in range(k // 2 * rng.randrange(3)):
                copy[rng.randrange(len(copy))] = "new" + str(rng.randrange(999))
            texts.append(" ".join(copy))
    return texts + ["", "  ", "one two", "One TWO", "one"]


@pytest.mark.parametrize("n,percent", [(4, 85), (5, 80)])
def test_similarity_groups_equal_brute_force(spark, n, percent):
    texts = near_copies()
    docs = docs_of(spark, texts)
    words = [lower_words(t, r"[^\x20\x09-\x0D]+") for t in [*texts, None]]
    sets = [{tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set() for w in words]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similarity_groups(docs, n, percent, frequent_from=4).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert ngram_join.similarity_groups(empty(docs)).count() == 0


def test_phrases_equal_brute_force(spark):
    rng = random.Random(5)
    text = lambda k: " ".join(rng.choice(WORDS) for _ in range(k))
    items = [text(30), text(13), text(5), "", text(14)]
    texts = [text(40) + " " + items[0][:90] + "! " + text(20), items[1].upper(), items[2], text(50) + ", " + items[2] + " " + items[2], items[4] + text(400), "", "?"]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(9, None)], "item_id long, text string")
    windows = {}
    for i, t in enumerate(items):
        w = lower_words(t, r"[a-z0-9]+")
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k:k + 13]), set()).add(str(i))
    expected = {}
    for d, t in enumerate([*texts, None]):
        w, hit, held = lower_words(t, r"[a-z0-9]+"), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    held |= ids
        expected[d] = (len(w), len(hit), sorted(held), bool(hit) and 20 * len(hit) >= len(w))
    found = phrase_index.contamination(docs_of(spark, texts), benchmark)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found.collect()} == expected
    assert phrase_index.contamination(empty(docs_of(spark, texts)), benchmark).count() == 0
    assert {r.n_hit for r in phrase_index.contamination(docs_of(spark, texts), empty(benchmark)).collect()} == {0}


def test_proximity_finds_phrases_with_a_word_put_in(spark):
    phrase = "river stone light green paper house"
    docs = docs_of(spark, ["river stone light big green paper house", "river paper"])
    index = phrase_index.build_index(docs)
    item = spark.createDataFrame([(1, phrase)], "item_id long, text string")
    assert phrase_index.find_phrases(index, item).count() == 0
    assert {r.doc_id for r in phrase_index.find_phrases(index, item, slack=1).collect()} == {0}


def test_phrases_are_found_in_any_number_of_lookups(spark):
    rng = random.Random(6)
    items = [(f"q{i}", " ".join(rng.choice(WORDS) for _ in range(k))) for i, k in enumerate([30, 2, 13, 0, 16])] + [("none", None), (None, "river")]
    docs = docs_of(spark, [items[0][1] + " x " + items[2][1], items[4][1] + " " + items[1][1], "x"])
    index = phrase_index.materialize(phrase_index.build_index(docs), "phrase-index")
    asked = spark.createDataFrame(items, "item_id string, text string")

    def hit(most):
        rows = phrase_index.find_phrases(index, asked, window_block=most).collect()
        return {(r.doc_id, r.item_id, w) for r in rows for w in range(r.first_word, r.end_word)}

    assert hit(7) == hit(200_000) >= {(0, "q0", w) for w in range(30)} | {(0, "q2", w) for w in range(31, 44)} | {(1, "q4", w) for w in range(16)}


@needs_tokenizers
def test_sentencepiece_ids_equal_the_library_and_decode_back(spark):
    import sentencepiece

    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    reference = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(11)
    noise = ["".join(rng.choice("aeinorst  \t\n.,'$$--__00112TheÀéß日本🙂") for _ in range(rng.randrange(200))) for _ in range(500)]
    docs = docs_of(spark, ODD + noise + near_copies())
    coded = docs.select("doc_id", "text", sentencepiece_ids.encode_column("text", path).alias("ids"))
    for row in coded.withColumn("back", sentencepiece_ids.decode_column("ids", path)).collect():
        assert list(row.ids) == reference.encode(row.text or ""), row.text
        assert row.back == (row.text or "")


@needs_tokenizers
def test_packed_ids_equal_whole_text_encoding(spark):
    from tokenizers import Tokenizer

    file = f"{TOKENIZERS}/word_bpe_49k.json"
    tokenizer, path, start = Tokenizer.from_file(file), store.new_run_dir(spark, "packed"), 0
    packed_ids.write_packed(docs_of(spark, ODD), path, file, end_id=2, vocabulary_size=49_408, block_tokens=50)
    found = {r.doc_id: tuple(r)[1:] for r in packed_ids.packed_documents(spark, path).collect()}
    for i, text in enumerate([*ODD, None]):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert found[i] == (start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)


@pytest.mark.parametrize("width", [1, 7, 13, 16, 17, 31, 32])
def test_any_range_of_packed_ids_unpacks(width):
    ids = np.random.default_rng(width).integers(0, 2 ** width, 1000).astype(np.uint32)
    packed = packed_ids.pack(ids, width)
    assert len(packed) == -(-1000 * width // 8)
    assert (packed_ids.unpack(packed, width, 0, 1000) == ids).all() and (packed_ids.unpack(packed, width, 333, 777) == ids[333:777]).all()


def test_shards_are_contiguous_and_balanced(spark):
    texts = ["é" * (i % 50) for i in range(400)]
    rows = sorted(byte_shards.balanced_shards(docs_of(spark, texts), 8).collect(), key=lambda r: r.doc_id)
    assert [r.size for r in rows] == [len(t.encode()) + 1 for t in texts] + [1]
    assert [r.first_byte for r in rows] == np.cumsum([0] + [r.size for r in rows[:-1]]).tolist()
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    for s in range(8):
        own = [r for r in rows if r.shard == s]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - sum(r.size for r in rows) / 8) <= 100
    assert byte_shards.balanced_shards(empty(docs_of(spark, texts)), 8).count() == 0


def test_neighbours_reach_recall_and_skip_unusable_vectors(spark):
    x = np.random.default_rng(1).normal(size=(600, 16))
    rows = [(i, v) for i, v in enumerate(x.tolist())] + [(700, None), (720, [0.0] * 16), (740, [float("nan")] * 16), (760, [None] * 16), (780, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = permutation_index.nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=10).collect()
    hits = 0
    for q in range(0, 600, 20):
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        score = x @ x[q]
        assert [r["rank"] for r in own] == list(range(1, 11)) and all(abs(score[r.vec_id] - r.score) < 1e-12 for r in own)
        score[q] = -np.inf
        hits += len({r.vec_id for r in own} & set(np.argsort(-score)[:10].tolist()))
    assert len(found) == 300 and hits >= 0.9 * 300
    assert permutation_index.nearest(empty(vectors), vectors).count() == 0


def test_many_equal_vectors_hide_no_neighbours(spark):
    x = np.random.default_rng(5).normal(size=(1500, 16))
    x[np.arange(1500) % 5 < 3] = x[0]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>").repartition(3)
    found = {}
    for r in permutation_index.nearest(vectors, vectors.filter("vec_id % 7 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = []
    for q in range(0, 1500, 7):
        score = np.round(x @ x[q], 9)
        score[q] = -np.inf
        hits.append(len(set(found[q]) & set(np.lexsort((np.arange(1500), -score))[:10].tolist())))
    assert {len(v) for v in found.values()} == {10} and np.mean(hits) >= 9 and min(hits) >= 5
    assert found[0] == [1, 2, 5, 6, 7, 10, 11, 12, 15, 16] and found[7] == [0, 1, 2, 5, 6, 10, 11, 12, 15, 16]


def test_grammar_weighs_targets_negation_and_reports():
    # Invented sentences; "moron" stands for any learned insult.
    lexicon = toxicity_grammar.Lexicon(arrow_words.hash_words(["moron"]), np.array([4.0]))
    plain, aimed, denied, reported, far, none, _ = lexicon.evidence(
        next(arrow_words.text_slices(pa.array(["a Moron here", "you moron", "not a moron", "he said moron", "not here. moron", "nice", None]))))
    assert denied < reported < plain < aimed and far == plain and none == 0


def test_grammar_reads_both_sides_of_insults_and_threats():
    # Invented sentences; "moron" stands for any learned insult.
    lexicon = toxicity_grammar.Lexicon(arrow_words.hash_words(["moron"]), np.array([4.0]))
    texts = ["he is a moron", "he is a moron, she said", "moron, that's you", "i will kill you", "ich werde dich töten",
             "i will kill the engine", "you kill the engine", "i will never kill you", "a moron. she said", "you, kill. him"]
    plain, reported, aimed, threat, german, engine, order, denied, apart, stopped = lexicon.evidence(
        next(arrow_words.text_slices(pa.array(texts))))
    assert reported < plain < aimed and plain == apart
    assert threat == german > denied > engine == order == stopped > 0


def test_composed_grammar_equals_its_parts():
    rng = random.Random(8)
    parts = [toxicity_grammar._beside(1, (3, 4), (3,), 1.5), toxicity_grammar._beside(1, (5,), (), 0.3), toxicity_grammar._beside(2, (4,), (3, 4), 9.0, 2)]
    whole = parts[0].compose(parts[1]).compose(parts[2])

    def read(machine, clause):
        left, right, state = [], [], 0
        for c in clause:
            left.append(state)
            state = machine.before[state, c]
        state = 0
        for c in reversed(clause):
            right.insert(0, state)
            state = machine.after[state, c]
        return np.array([machine.weights[a, c, b] for a, c, b in zip(left, clause, right)])

    for _ in range(200):
        clause = [rng.randrange(7) for _ in range(rng.randrange(1, 12))]
        assert np.allclose(read(whole, clause), np.prod([read(p, clause) for p in parts], axis=0))


def test_contractions_deny_an_insult():
    # Invented sentences; "moron" stands for any learned insult.
    lexicon = toxicity_grammar.Lexicon(arrow_words.hash_words(["moron"]), np.array([4.0]))
    plain, denied, *others = lexicon.evidence(next(arrow_words.text_slices(pa.array(
        ["he is a moron", "he is not a moron", "he isn't a moron", "they aren't a moron", "he isn\u2019t a moron"]))))
    assert denied < plain and np.allclose(others, denied)


def test_toxicity_and_language_on_held_out_texts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity_grammar.scored_documents(spark, folder).join(labels, "doc_id").filter("held_out").collect()
    assert sum(r.predicted for r in rows if r.toxic == 0) <= 0.05 * len(rows)
    assert sum(r.predicted for r in rows if r.toxic) >= 0.5 * sum(r.toxic for r in rows)
    docs = docs_of(spark, ["", "x"])
    assert docs.select(toxicity_grammar.toxicity("text", spark, toxicity_grammar.learn(docs, empty(labels)))).count() == 3


@needs_tokenizers
def test_language_of_held_out_texts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = piece_language.identified_documents(spark, folder).join(truth, "doc_id").filter("held_out and lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    model = sentencepiece_ids.model_path()
    odd = docs_of(spark, [*ODD, "123 ...", "x" * 5000])
    found = odd.select("text", piece_language.language("text", spark, ["aa", "bb"], np.full((32_000, 2), 1 / 32_000), model).alias("f")).collect()
    assert {r.f.lang for r in found if r.text in (None, "", " ", "123 ...")} == {"und"} and all(0 <= r.f.score <= 1 for r in found)


@needs_tokenizers
def test_unseen_scripts_leave_other_texts_their_language(spark, monkeypatch):
    # Invented texts; `large` stands for what a large corpus teaches, where unseen pieces are very improbable.
    model = sentencepiece_ids.model_path()
    taught = [("the river and the green stone house " * 40, "en"), ("der Fluss und das kleine grüne Haus " * 40, "de")]
    langs, learned = piece_language.learn(spark.createDataFrame(taught, "text string, lang string"), model)
    large = np.where(learned > 1e-3, learned, learned * 1e-9)
    texts = ["the green house", "ሀለሐመሠረሰሸቀበ", "", "the river", "αβγδεζηθικλμνξοπρστυφ" * 3, "das kleine Haus", "ሀለሐመሠረሰሸቀበ the river and the green stone house"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    for p in (learned, large):
        found = [r.f for r in docs.select("doc_id", piece_language.language("text", spark, langs, p, model).alias("f")).orderBy("doc_id").collect()]
        assert all(0 <= f.score <= 1 for f in found)
        assert [found[i].lang for i in (0, 2, 3, 5)] == ["en", "und", "en", "de"] and min(found[i].score for i in (0, 3, 5)) > 0.9
    pieces = piece_language.pieces_of(model)
    table, size, *_ = piece_language.distinct_words(next(arrow_words.text_slices(pa.array(["river", "stone", "fluss"]))))
    lattice = piece_language.Lattice(pieces, table, int(size[0]))
    plain = lattice.log_probability(learned, 3)
    monkeypatch.setattr(piece_language, "LEAST_PRODUCT", 2.0)
    assert np.allclose(lattice.log_probability(learned, 3), plain, rtol=1e-12)


@needs_tokenizers
def test_long_pieces_cover_words_too():
    pieces = piece_language.pieces_of(sentencepiece_ids.model_path())
    table, size, *_ = piece_language.distinct_words(next(arrow_words.text_slices(pa.array(["government"]))))
    assert (0, len(" government")) in piece_language.Lattice(pieces, table, int(size[0])).arcs


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [(1, "http://www.Example.org:80/a/#x", "2024-01-01 00:00:00", False, {"ETag": '"1"', "Content-Type": "text/html"}),
            (2, "https://example.org/a?utm_source=q", "2024-03-01 00:00:00", False, {"ETag": '"2"', "Age": "5", "Content-Type": "text/html"}),
            (3, "https://example.org/a", "2024-06-01 00:00:00", True, {"etag": 'W/"2"', "age": "9", "Content-Type": "text/plain"}),
            (4, "https://example.org/a", "2024-02-01 00:00:00", True, {"etag": '"2"'}), (5, "https://example.org/a", "2024-01-01 00:00:00", True, {}),
            (6, "https://example.org/a", "2024-03-01 00:00:01", True, None), (7, None, "2024-03-01 00:00:01", True, None), (8, "https://example.org/a", None, True, None)]
    captures = spark.createDataFrame(rows, "record_id long, url string, captured_at string, is_revisit boolean, headers map<string,string>")
    found = {r.record_id: r for r in revisits.resolve_revisits(captures).collect()}
    assert {k: (r.outcome, r.response_id) for k, r in found.items()} == {
        3: ("resolved", 2), 4: ("changed", 1), 5: ("unresolved", None), 6: ("unvalidated", 2), 7: ("unresolved", None), 8: ("unresolved", None)}
    assert found[3].headers == {"etag": 'W/"2"', "age": "9", "content-type": "text/html"}
    assert revisits.resolve_revisits(empty(captures)).count() == 0


def test_preferences_share_their_opening_turns_once(spark):
    # Invented chat turns.
    same = [(0, "user", "hi"), (1, "assistant", "hello <|im_end|>"), (2, "user", None)]
    rows = [(1, side, *t) for side in (True, False) for t in same] + [(1, True, 3, "assistant", "good"), (1, False, 3, "assistant", "bad"), (1, False, 4, "user", "?")]
    rows += [(2, side, *t) for side in (True, False) for t in same] * 2 + [(3, True, 0, "assistant", "only"), (None, True, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "pair_id long, chosen boolean, turn long, role string, text string")
    found = {r.pair_id: r for r in preference_chat.format_preferences(turns).collect()}
    one = found[1]
    assert one.shared_turns == 3 and one.prompt.count("<|im_start|>") == 3 == one.prompt.count("<|im_end|>")
    assert [one.chosen[m.start:m.end] for m in one.chosen_mask] == ["good<|im_end|>"]
    assert [one.rejected[m.start:m.end] for m in one.rejected_mask] == ["bad<|im_end|>"] and one.rejected.endswith("?<|im_end|>\n")
    assert (found[2].chosen, found[2].rejected, found[2].shared_turns) == ("", "", 3)
    assert found[3].rejected == "" and found[3].chosen and set(found) == {1, 2, 3}


def test_every_frequent_ngram_is_counted(spark):
    texts = [" ".join(f"w{i}" for i in range(40))] * 3 + ["other words stand here alone"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    grams, counts = ngram_join.frequent_ngrams(docs, 4, 2, 1000)
    assert np.array_equal(grams, ngram_join.ngram_sets(pa.array(texts[:1], pa.large_string()), 4)[0]) and set(counts) == {3}


def test_documents_are_encoded_once(spark, data_root, capsys):
    sentencepiece_ids.tokenized_documents(spark, f"{data_root}/sf0.001").explain()
    # One step encodes and another decodes; a single one would hold the encoder twice.
    assert capsys.readouterr().out.count("ArrowEvalPython") == 2


def test_token_ids_of_many_distinct_words_are_made_once():
    encoded = []

    def encode(chunks):
        encoded.extend(chunks)
        return [[len(c)] for c in chunks]

    encoder = ChunkEncoder(packed_ids.cut_at_white_space_and_letters, encode, packed_ids.MOST_KEPT)
    texts = [pa.array([" ".join(map(str, numbers))], pa.large_string()) for numbers in (range(75_000), range(75_000, 150_000))]
    for text in texts * 2:
        ids, rows = encoder(text)
        assert rows.tolist() == [0, len(ids)]
    assert len(encoded) == len(set(encoded))
