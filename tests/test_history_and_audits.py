"""Country history invariants, audits that fire on broken data, and plan shapes."""

import pytest
from pyspark.sql import functions as F

from gridmart.operators import history as H
from gridmart.operators import quality as Q
from gridmart.plans import analyses as AN
from gridmart.plans import queries as QS
from gridmart.plans.warehouse import warehouse_for


@pytest.fixture(scope="module")
def wh(spark, small_dir):
    return warehouse_for(spark, small_dir)


def test_versions_never_overlap_and_cover_every_metrics_year(wh):
    dim = wh.dim_country()
    pairs = dim.alias("a").join(dim.alias("b"), (F.col("a.country_name") == F.col("b.country_name"))
                                & (F.col("a.iso_code") == F.col("b.iso_code"))
                                & (F.col("a.country_key") < F.col("b.country_key"))
                                & (F.col("a.start_year") <= F.col("b.end_year"))
                                & (F.col("b.start_year") <= F.col("a.end_year")))
    assert pairs.count() == 0
    covered = wh.metrics().join(dim, ["country_name", "iso_code"]).where(
        F.col("year").between(F.col("start_year"), F.col("end_year")))
    assert covered.count() == wh.metrics().count()


def test_one_current_version_per_entity(wh):
    per_entity = wh.dim_country().groupBy("country_name", "iso_code").agg(F.sum(F.col("is_current").cast("int")).alias("n"))
    assert per_entity.where("n != 1").count() == 0


def test_keys_are_dense_and_independent_of_partitioning(spark, wh):
    ranges = wh.dim_country().drop("country_key", "is_current")
    order = ["country_name", "iso_code", "start_year", "end_year"]
    a = H.surrogate_keys(ranges.repartition(7), order, "k", partitions=5)
    b = H.surrogate_keys(ranges.orderBy(F.rand(3)).coalesce(1), order, "k", partitions=3)
    rows_a = sorted((r.k, r.country_name, r.iso_code, r.start_year) for r in a.collect())
    rows_b = sorted((r.k, r.country_name, r.iso_code, r.start_year) for r in b.collect())
    assert rows_a == rows_b
    assert [r[0] for r in rows_a] == list(range(1, len(rows_a) + 1))


def test_each_observation_with_generation_reaches_the_fact_once(wh):
    assert wh.observations().where("electricity_twh IS NOT NULL").count() == wh.fact().count()


def test_audits_are_clean_on_good_data_and_fire_on_broken_data(spark, wh):
    fact = wh.fact()
    clean = QS.Q.null_key_counts(fact, {"d": "date_key", "c": "country_key"}).first()
    assert (clean.d, clean.c) == (0, 0)
    broken = fact.withColumn("country_key", F.when(F.col("source_key") == 1, None).otherwise(F.col("country_key")))
    fired = Q.null_key_counts(broken, {"c": "country_key"}).first().c
    assert fired == fact.where("source_key = 1").count() > 0
    empty = Q.null_key_counts(fact.limit(0), {"c": "country_key"}).first().c
    assert empty is None
    dims = wh.dim_country().where("country_key % 2 = 0")
    orphans = Q.orphan_counts(fact, [("c", "country_key", dims, "country_key", False)]).first().orphan_rows
    assert orphans > 0
    dup = Q.duplicate_keys(fact.unionByName(fact.limit(1)), ["date_key", "country_key", "source_key"])
    assert dup.count() == 1
    nulls = Q.not_null_violations({"t": (broken, ["country_key", "date_key"])})
    assert {r.column_name: r.null_count for r in nulls.collect()} == {"country_key": fired, "date_key": 0}


def test_rollup_and_star_agree(spark, small_dir):
    rec = QS.rollup_star_reconciliation(spark, small_dir)
    rel = F.abs(F.col("star_twh") - F.col("rollup_twh")) > 1e-9 * F.greatest(F.abs("star_twh"), F.lit(1.0))
    assert rec.where(F.col("star_twh").isNull() | F.col("rollup_twh").isNull() | rel).count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["latest_group_breakdown", "point_in_time_country", "solar_cohort_retention",
                                  "renewable_share_kpi", "top_renewable_by_year", "share_heatmap_matrix"])
def test_plans_stay_in_the_jvm_without_nested_loops(spark, small_dir, name):
    plan = _plan(getattr(QS, name)(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, f"{name} plans {bad}"


def test_latest_slice_prunes_fact_partitions(spark, small_dir):
    plan = QS.latest_group_breakdown(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
    assert "PartitionFilters: [isnotnull(date_key" in plan and "scalar-subquery" in plan


def test_narrow_queries_read_only_the_columns_they_need(spark, small_dir):
    plan = QS.latest_group_breakdown(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<country_key:bigint,source_key:int,electricity_twh:double>" in plan
    assert "created_at" not in plan and "population:" not in plan


def test_the_rollup_shuffles_one_row_for_all_groups_of_a_country(spark):
    rows = [(2020, "Alba", "Renewable", 1.0), (2020, "Alba", "Renewable", 2.0), (2020, "Alba", "Fossil", 4.0), (2021, None, "Low Carbon", 0.0)]
    star = spark.createDataFrame(rows, "year int, country_name string, source_group string, electricity_twh double")
    rollup = AN.annual_rollup(star)
    assert sorted(map(tuple, rollup.collect()), key=str) == sorted(map(tuple, AN.group_breakdown(star).collect()), key=str)
    assert not [line for line in _plan(rollup).split("\n") if "Exchange" in line and "source_group" in line]


def test_repeated_keys_with_a_last_key_of_few_values(spark):
    rows = [(1, 1, 1), (1, 1, 2), (1, 1, 2), (1, 2, None), (1, 2, None), (None, 1, 1), (None, 1, 1), (2, 1, 1)]
    df = spark.createDataFrame(rows, "d int, c int, s int")
    plain, few = Q.duplicate_keys(df, ["d", "c", "s"]), Q.duplicate_keys(df, ["d", "c", "s"], last_values=[None, 1, 2])
    order = lambda r: str(tuple(r))
    assert few.columns == plain.columns and sorted(few.collect(), key=order) == sorted(plain.collect(), key=order)
    assert len(few.collect()) == 3
