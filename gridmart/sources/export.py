"""CSV export of results, with read-back verification under the known schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.sources import store


_FORMAT = {"header": True, "escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv_file(spark: SparkSession, path: str, schema) -> DataFrame:
    """An exported file with the known schema; a record that doesn't fit it is an error."""
    return spark.read.schema(schema).options(**_FORMAT).option("mode", "FAILFAST").csv(path)


def export_csv_file(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as one headered, standard-quoted CSV file at ``path`` and read it back with ``df``'s schema.

    One task streams the rows, so export stored or small results. Spark writes part
    files into a folder; the only one is renamed, on whatever file system holds it.
    White space around values is kept: names such as ``'Loka '`` come back unchanged.
    """
    spark, parts = df.sparkSession, f"{path}.parts"
    df.coalesce(1).write.options(**_FORMAT).option("nullValue", "").option("emptyValue", '""').csv(parts)
    fs, folder = store.file_of(spark, parts)
    part = next((s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")), None)
    target = store.file_of(spark, path)[1]
    if part is None:  # no partition, so not even a header was written
        header = fs.create(target)
        header.write(bytearray((",".join(df.columns) + "\n").encode()))
        header.close()
    elif not fs.rename(part, target):
        raise OSError(f"cannot write {path}")
    fs.delete(folder, True)  # the folder that this call has made
    return read_csv_file(spark, path, df.schema)


def compare_bags(name: str, expected: DataFrame, actual: DataFrame) -> tuple[str, int, bool]:
    """Row count of ``actual`` and whether it equals ``expected`` as a bag of rows.

    One distributed pass: rows of both sides are counted per distinct row with
    opposite signs; the bags are equal when every count cancels.
    """
    cols = expected.columns
    both = (expected.select(*cols, F.lit(1).alias("_side"))
            .unionByName(actual.select(*cols, F.lit(-1).alias("_side"))))
    per_row = both.groupBy(*cols).agg(F.sum("_side").alias("_net"),
                                      F.count_if(F.col("_side") < 0).alias("_actual"))
    totals = per_row.agg(F.sum("_actual").alias("n"), F.count_if(F.col("_net") != 0).alias("bad")).first()
    return name, int(totals["n"] or 0), totals["bad"] == 0


def check_table(spark: SparkSession, checks: list[tuple[str, int, bool]]) -> DataFrame:
    """One row per exported result: ``result_name, row_count, matches``."""
    return spark.createDataFrame(checks, "result_name string, row_count bigint, matches boolean")
