"""Words of any length get the probability of all their segmentations."""

import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from gridmart.llm import arrow_words, piece_language, sentencepiece_ids

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names the folder of tokenizer files")


@pytest.fixture(scope="module")
def pieces():
    return piece_language.pieces_of(sentencepiece_ids.model_path())


def plain_log_probability(pieces, word: bytes, p) -> float:
    """The sum over all segmentations by the plain recursion; scaled at each step so that it never vanishes."""
    hashed = arrow_words.SpanHasher(np.frombuffer(word, np.uint8))
    ids = lambda a, z: int(pieces.find(hashed(np.array([a]), np.array([z])))[0])
    sums = [0.0]
    for end in range(1, len(word) + 1):
        ways = []
        for start in range(max(0, end - pieces.longest), end):
            found = ids(start, end)
            if found < 0 and start == end - 1:
                found = int(pieces.bytes[word[start]])
            if found >= 0:
                ways.append(sums[start] + math.log(p[found]))
        most = max(ways)
        sums.append(most + math.log(sum(math.exp(w - most) for w in ways)))
    return sums[-1]


def test_words_of_any_length_equal_a_plain_sum(pieces):
    rng = random.Random(8)
    words = ["government", "Donau" * 8, "".join(rng.choice("etaoinshr") for _ in range(400)), "これは日本語の長い文章です", "a" * 30, "b" * 31, "c" * 32, "d" * 33]
    p = np.random.default_rng(1).dirichlet(np.ones(pieces.size), 2).T + 1e-12
    table, size, which, first, long = piece_language.distinct_words(next(arrow_words.text_slices(pa.array([" ".join(words)]))))
    logs = np.zeros((len(size), 2))
    logs[size > piece_language.MOST_BYTES] = piece_language.long_log_probability(pieces, long, p)
    for n in np.unique(size[size <= piece_language.MOST_BYTES]):
        own = np.flatnonzero(size == n)
        logs[own] = piece_language.Lattice(pieces, table[own], int(n)).log_probability(p, len(own))
    assert len(which) == len(words) and len(long) == 5
    for word, row in zip(words, which):
        assert logs[row] == pytest.approx([plain_log_probability(pieces, b" " + word.lower().encode(), p[:, k]) for k in range(2)]), word


def test_parts_of_long_words_keep_characters_whole():
    word = " これは日本語の長い文章です".encode() * 3
    parts = piece_language.parts_of([word])
    assert b"".join(parts) == word and all(len(x) <= piece_language.MOST_BYTES and x.decode() for x in parts)


def test_a_language_without_spaces_is_learned(spark):
    # Made-up corpus: long runs of letters beside ordinary prose.
    texts = [("これは日本語の長い文章です" * 4, "ja"), ("这是一个没有空格的很长的中文句子" * 4, "zh"), ("the river runs past the old stone house", "en")]
    docs = spark.createDataFrame([t for t in texts for _ in range(5)], "text string, lang string")
    model = sentencepiece_ids.model_path()
    langs, p = piece_language.learn(docs, model)
    asked = spark.createDataFrame([("日本語の文章は長いです" * 30,), ("中文句子很长没有空格" * 30,), ("old house by the river",), (None,), ("12",)], "text string")
    found = [(r["f"]["lang"], r["f"]["score"]) for r in asked.select(piece_language.language("text", spark, langs, p, model).alias("f")).collect()]
    assert [lang for lang, _ in found] == ["ja", "zh", "en", "und", "und"] and all(0 <= score <= 1 for _, score in found)
