"""Groups of similar rows by k-means, with equal rows weighed once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Several starts, since k-means may end in a poor arrangement; the tightest one counts.
STARTS = 5


def group_alike(df: DataFrame, features: Sequence[str], groups: int, name: str = "group") -> DataFrame:
    """Add ``name``, 0 to ``groups`` - 1: rows of near features share a number, equal ones always.

    Groups are those of the smallest squared distances to their centres among
    several runs, each started from centres spread over the rows. With as few
    distinct rows as groups, or fewer, each is a group of its own.
    """
    rows = df.checkpoint(eager=True)
    distinct = rows.groupBy(*features).agg(F.count(F.lit(1)).cast("double").alias("_weight")).checkpoint(eager=True)
    few = distinct.select(*features).limit(groups + 1).collect()
    if len(few) <= groups:
        own = F.lit(None).cast("int")
        for i, values in enumerate(few):
            same = F.lit(True)
            for c in features:
                same &= F.col(c) == values[c]
            own = F.when(same, F.lit(i)).otherwise(own)
        return rows.withColumn(name, own)
    vectors = VectorAssembler(inputCols=list(features), outputCol="_vector")
    data, best = vectors.transform(distinct), None
    for seed in range(STARTS):
        model = KMeans(k=groups, featuresCol="_vector", predictionCol=name, weightCol="_weight", seed=seed, initSteps=5, maxIter=100, tol=1e-9).fit(data)
        full = len(model.clusterCenters()) == groups and min(model.summary.clusterSizes) > 0
        if best is None or (full, -model.summary.trainingCost) > (best[0], -best[1]):
            best = full, model.summary.trainingCost, model
    return best[2].transform(vectors.transform(rows)).drop("_vector")
