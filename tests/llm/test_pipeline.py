"""The corpus pipeline and its filtering stages, on small made-up documents."""

import os
import random

import pytest

import corpus_pipeline

WORDS = "the of and to was it he that with from then over under river stone light green paper house cloud".split()
COLUMNS = "doc_id long, text string, lang string, source string"


def made_text(seed, size=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(size))


@pytest.fixture(scope="module")
def items(spark, tmp_path_factory):
    """A folder with a benchmark of one made-up item."""
    folder = str(tmp_path_factory.mktemp("items"))
    spark.createDataFrame([("q1", made_text(99, 20))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_distinct_text_stays_once_where_ids_repeat(spark, items):
    a, b, c = map(made_text, (1, 2, 3))
    rows = [(1, a), (1, b), (1, a), (None, c), (None, c), (None, None), (2, a + " end"), (3, "")]
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in rows], COLUMNS)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, items)
    assert kept.columns == docs.columns
    texts = sorted((r.text or "").removesuffix(" end") for r in kept.collect())
    assert texts == sorted([a, b, c, "", ""])


def test_rows_are_judged_by_their_own_text(spark, items):
    leak, clean = made_text(99, 20), made_text(4)
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in [(1, leak), (1, clean), (None, leak), (None, clean), (5, None)]], COLUMNS)
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, items).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, clean), (1, clean), (5, "")]


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names the tokenizer files")
def test_no_documents_give_no_rows(spark, items):
    spark.createDataFrame([], COLUMNS).write.mode("overwrite").parquet(f"{items}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.mode("overwrite").parquet(f"{items}/labels.parquet")
    assert corpus_pipeline.run(spark, items).count() == 0
