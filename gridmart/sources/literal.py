"""Small literal tables (code lists, classifications) built in the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_table(spark: SparkSession, rows: Sequence[Sequence[object]], columns: Sequence[str],
                  types: Sequence[str] | None = None) -> DataFrame:
    """A table of literal ``rows`` with ``columns`` (optionally cast to ``types``).

    Built as ``inline(array(struct(...)))`` over one row, so no Python worker is
    involved; small by construction, so joins may broadcast it.
    """
    structs = F.array(*[F.struct(*[F.lit(v).alias(c) for v, c in zip(row, columns)]) for row in rows])
    df = spark.range(1).select(F.inline(structs))
    if types:
        df = df.select(*[F.col(c).cast(t).alias(c) for c, t in zip(columns, types)])
    return df
