"""Approximate nearest neighbours by largest inner product, from a permutation index.

A vector is represented by its nearest pivots in order of nearness. The index
posts each vector, with its place in that order, in the inverted file of every
one of these pivots. A query ranks the vectors that share pivots with it by the
footrule distance of the two orders, and only the best are compared exactly.

Equal vectors are indexed once, with their smallest ids: a result of ``k`` never
needs more of them, and a large group of copies takes neither pivots nor the
places of others among the best. The pivots are a bounded sample of the distinct
vectors (``n_pivots``), spread by a hash; every vector is indexed. Vectors that are null, zero, of another
length than most or with a null or non-finite component take no part. Ties in
score go to the smaller id. Queries are read in blocks of bounded size, each
held against the whole index; the index partitions return their best for each
query, and these are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmart.llm.components import materialize

QUERY_BLOCK = 20_000
INDEX_BLOCK = 10_000
INDEX_SCHEMA = "ids array<long>, copies array<int>, vectors binary, posted binary, ranks binary, starts array<int>"


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` of the vectors that take part."""
    v = F.col(vector_col).cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("vector")).filter(
        F.col("id").isNotNull() & v.isNotNull() & fine & F.exists(v, lambda x: x != 0))


def distinct_vectors(vectors: DataFrame, most: int) -> DataFrame:
    """``(ids, vector)``: each distinct vector once, with the ``most`` smallest of its ids."""
    order = Window.partitionBy("vector").orderBy("id")
    return vectors.withColumn("place", F.dense_rank().over(order)).filter(F.col("place") <= most).groupBy("vector").agg(
        F.sort_array(F.collect_set("id")).alias("ids")).select("ids", "vector")


def sample_pivots(vectors: DataFrame, n_pivots: int) -> DataFrame:
    """Up to ``n_pivots`` distinct vectors, those of the least hashes."""
    hashed = vectors.select(F.xxhash64("vector").alias("hash"), "vector")
    least = hashed.select("hash").distinct().orderBy("hash").limit(n_pivots).agg(F.max("hash")).first()[0]
    return hashed.filter(F.col("hash") <= least).groupBy("hash").agg(F.min("vector").alias("vector")).orderBy("hash")


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def _orders(vectors: np.ndarray, pivots: np.ndarray, n_near: int) -> np.ndarray:
    """Each vector's nearest pivots, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :n_near]


def build_index(vectors: DataFrame, dim: int, pivots: np.ndarray, n_near: int) -> DataFrame:
    """Blocks of distinct vectors with the inverted file of each pivot: the vectors posted there and their ranks."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(1), dim)
            copies = np.concatenate([[0], np.cumsum(pc.list_value_length(batch.column(0)).to_numpy())])
            order = _orders(x, pivots, n_near)
            by_pivot = np.argsort(order, axis=None, kind="stable")
            starts = np.searchsorted(order.reshape(-1)[by_pivot], np.arange(len(pivots) + 1))
            yield pa.RecordBatch.from_arrays([
                pa.array([batch.column(0).flatten().to_numpy()], pa.list_(pa.int64())), pa.array([copies], pa.list_(pa.int32())),
                pa.array([x.tobytes()], pa.binary()),
                pa.array([(by_pivot // n_near).astype(np.int32).tobytes()], pa.binary()),
                pa.array([(by_pivot % n_near).astype(np.int16).tobytes()], pa.binary()), pa.array([starts], pa.list_(pa.int32()))],
                names=["ids", "copies", "vectors", "posted", "ranks", "starts"])

    return vectors.select("ids", "vector").mapInArrow(build, INDEX_SCHEMA)


def _search_block(index: DataFrame, queries, dim: int, pivots: np.ndarray, n_near: int, k: int, share: float) -> DataFrame:
    """For each query and index block, the block's best ``k`` vectors."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, q = queries.value
        orders = _orders(q, pivots, n_near)
        for batch in batches:
            for b in range(len(batch)):
                ids = batch.column(0)[b].values.to_numpy()
                copies = batch.column(1)[b].values.to_numpy()
                x = np.frombuffer(batch.column(2)[b].as_py()).reshape(-1, dim)
                posted, ranks = np.frombuffer(batch.column(3)[b].as_py(), np.int32), np.frombuffer(batch.column(4)[b].as_py(), np.int16)
                starts = batch.column(5)[b].values.to_numpy()
                least = ids[copies[:-1]]
                most = min(len(x), k + 1 + int(share * len(x)))
                found, scores = [], []
                for i in range(len(q)):
                    # A pivot missing from either order counts as ranked last, so only shared pivots bring a pair nearer.
                    spans = [slice(starts[p], starts[p + 1]) for p in orders[i]]
                    gain = np.concatenate([n_near - np.maximum(ranks[s], r) for r, s in enumerate(spans)])
                    nearness = np.bincount(np.concatenate([posted[s] for s in spans]), gain, len(x))
                    near = np.argpartition(-nearness, most - 1)[:most]
                    score = x[near] @ q[i]
                    # One more than k, as the query itself is among them.
                    if len(near) > k + 1:
                        near, score = near[top := np.flatnonzero(score >= np.partition(score, -k - 1)[-k - 1] - 1e-9)], score[top]
                    best = np.lexsort((least[near], -score))[:k + 1]
                    near, score = near[best], np.repeat(score[best], copies[near[best] + 1] - copies[near[best]])
                    hits = np.concatenate([ids[copies[j]:copies[j + 1]] for j in near])
                    other = np.flatnonzero(hits != query_ids[i])
                    best = other[np.lexsort((hits[other], -score[other]))[:k]]
                    found.append(hits[best])
                    scores.append(score[best])
                yield pa.RecordBatch.from_arrays([pa.array(query_ids), pa.array(found, pa.list_(pa.int64())), pa.array(scores, pa.list_(pa.float64()))], names=["query_id", "ids", "scores"])

    return index.mapInArrow(search, "query_id long, ids array<long>, scores array<double>")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            n_pivots: int = 256, n_near: int = 32, share: float = 0.3) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` nearest vectors but itself, ranks from 1.

    ``share`` is the part of each index block that is compared exactly; more
    finds more of the true neighbours and costs more.
    """
    spark = vectors.sparkSession
    vectors, queries = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)
    size = vectors.groupBy(F.size("vector").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    if size is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dim = size["dim"]
    vectors, queries = vectors.filter(F.size("vector") == dim), queries.filter(F.size("vector") == dim)
    sample = sample_pivots(vectors, n_pivots).toArrow()
    pivots = _matrix(sample.column("vector").combine_chunks(), dim)
    pivots = pivots / np.linalg.norm(pivots, axis=1, keepdims=True)
    n_near = min(n_near, len(pivots))
    # Every block returns its best for each query, so blocks follow the cores and vectors at hand, not the shuffle's partitions.
    distinct = distinct_vectors(vectors, k + 1).coalesce(max(spark.sparkContext.defaultParallelism, size["count"] // INDEX_BLOCK))
    index = materialize(build_index(distinct, dim, pivots, n_near), "permutation-index")

    blocks = queries.count() // QUERY_BLOCK + 1
    found = None
    for b in range(blocks):
        block = queries.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).toArrow() if blocks > 1 else queries.toArrow()
        shared = spark.sparkContext.broadcast((block.column("id").to_numpy(), _matrix(block.column("vector").combine_chunks(), dim)))
        part = _search_block(index, shared, dim, pivots, n_near, k, share)
        found = part if found is None else found.union(part)
    # The products of the blocked search may differ in the last bits; ranks follow the score as summed in order.
    best = found.select("query_id", F.explode(F.arrays_zip("ids", "scores")).alias("hit")).select(
        "query_id", F.col("hit.ids").alias("vec_id"), F.col("hit.scores").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding."""
    vectors = spark.read.parquet(f"{input_dir}/embeddings.parquet")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"))
