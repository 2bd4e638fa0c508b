"""Clean a corpus for training: drop toxic and unidentified texts, near copies and test-set leaks, then tokenize it.

Each stage takes ``(spark, docs, input_dir)`` and returns the documents it keeps;
the last adds their token ids. ``run`` writes every stage's result to shared
storage and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.llm import ngram_join, phrase_index, piece_language, sentencepiece_ids, toxicity_grammar
from gridmart.llm.components import materialize

#: A text is toxic from this score on.
TOXIC_FROM = 0.3
#: A text's language must be this probable.
LEAST_LANGUAGE_SCORE = 0.5


def _bound_batches(spark: SparkSession) -> None:
    """Send whole texts to Python workers in batches of bounded size, not just of a bounded number of rows."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def drop_toxic(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Keep documents that the labelled toxic texts don't resemble."""
    _bound_batches(spark)
    lexicon = toxicity_grammar.learn(docs, spark.read.parquet(f"{input_dir}/labels.parquet"))
    return docs.filter(toxicity_grammar.toxicity("text", spark, lexicon) < TOXIC_FROM)


def keep_identified_language(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Keep documents in one of the languages that the corpus names."""
    _bound_batches(spark)
    model = sentencepiece_ids.model_path()
    langs, probabilities = piece_language.learn(docs, model)
    found = piece_language.language("text", spark, langs, probabilities, model)
    return docs.filter((found["lang"] != piece_language.UNDETERMINED) & (found["score"] >= LEAST_LANGUAGE_SCORE))


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key that no two rows share, and its column's name.

    That is their id, unless ids repeat or are missing; then a number is stored with every row.
    """
    key = "row_key"
    while key in docs.columns:
        key = f"_{key}"
    rows, missing = docs.groupBy("doc_id").count().agg(F.max("count"), F.count_if(F.col("doc_id").isNull())).first()
    if missing or (rows or 0) > 1:
        return materialize(docs.withColumn(key, F.monotonically_increasing_id()), "keyed"), key
    return docs.withColumn(key, F.col("doc_id")), key


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles, 80 percent alike.

    It is the one of the least id, or any where ids repeat or are missing. Texts without words all stay.
    """
    columns = docs.columns
    docs, key = _keyed(docs)
    groups = ngram_join.similarity_groups(docs, n=5, percent=80, id_col=key)
    copies = materialize(groups.filter("doc_id != component_id").select(F.col("doc_id").alias(key)), "copies")
    return docs.join(copies, key, "left_anti").select(*columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Keep documents of which less than a twentieth repeats test items, each row judged by its own text."""
    columns = docs.columns
    docs, key = _keyed(docs)
    found = phrase_index.contamination(docs, spark.read.parquet(f"{input_dir}/benchmark.parquet"), id_col=key)
    leaks = materialize(found.filter("contaminated").select(F.col("doc_id").alias(key)), "leaks")
    return docs.join(leaks, key, "left_anti").select(*columns)


def tokenize(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Every document with its SentencePiece ids."""
    _bound_batches(spark)
    ids = sentencepiece_ids.encode_column("text", sentencepiece_ids.model_path())
    return docs.select("doc_id", "lang", "source", ids.alias("token_ids")).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_identified_language),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", tokenize),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """All stages in turn over ``documents``."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, input_dir), f"stage-{name.replace(' ', '-')}")
    return docs
