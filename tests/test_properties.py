"""Property tests against brute-force models: type-2 history, approximate KPIs, round trips."""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridmart.operators import history as H
from gridmart.plans import queries as QS
from gridmart.plans.warehouse import warehouse_for
from gridmart.sources import export, store

from helpers import assert_same_bag


def brute_force_versions(rows):
    """Plain-Python type-2 history: sort each entity by year, open a version on any band change."""
    by_entity = {}
    for name, code, year, band in rows:
        by_entity.setdefault((name, code), []).append((year, band))
    versions = []
    for (name, code), hist in by_entity.items():
        hist.sort()
        runs = []
        for year, band in hist:
            if runs and runs[-1][0] == band:
                runs[-1][2] = year
            else:
                runs.append([band, year, year])
        last = max(range(len(runs)), key=lambda i: (runs[i][2], runs[i][1]))
        versions += [(name, code, b, s, e, i == last) for i, (b, s, e) in enumerate(runs)]
    versions.sort(key=lambda v: (v[0], v[1], v[3], v[4]))
    return [(i + 1, *v) for i, v in enumerate(versions)]


histories = st.lists(
    st.tuples(st.sampled_from(["A", "B", "Bé", "b"]), st.sampled_from(["X", "Y"]),
              st.integers(1990, 2010), st.sampled_from(["low", "mid", "high", "Unknown"])),
    min_size=1, max_size=40,
).map(lambda rows: list({(n, c, y): (n, c, y, b) for n, c, y, b in rows}.values()))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=histories, parts=st.integers(1, 6))
def test_type2_history_matches_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, "country_name string, iso_code string, year int, band string").repartition(parts)
    dim = H.scd2_dimension(df, ["country_name", "iso_code"], "year", ["band"], key_name="k")
    got = sorted(tuple(r) for r in dim.select("k", "country_name", "iso_code", "band", "start_year", "end_year",
                                              "is_current").collect())
    assert got == brute_force_versions(rows)


@pytest.fixture(scope="module")
def wh(spark, small_dir):
    return warehouse_for(spark, small_dir)


def test_approximate_headline_is_within_its_bound(spark, small_dir):
    exact = QS.headline_kpis(spark, small_dir).first()
    approx = QS.approx_headline_kpis(spark, small_dir).first()
    assert approx.year == exact.year
    assert abs(approx.countries - exact.countries) <= 0.05 * exact.countries
    assert math.isclose(approx.total_twh, exact.total_twh, rel_tol=1e-9)
    assert math.isclose(approx.renewable_share, exact.renewable_share, rel_tol=1e-9)


def test_approximate_quantiles_hold_their_rank_bound(spark, small_dir):
    kpi = QS.renewable_share_kpi(spark, small_dir).collect()
    per_year = {}
    for r in kpi:
        per_year.setdefault(r.year, []).append(r.renewable_share_pct)
    for r in QS.approx_renewable_share_quantiles(spark, small_dir).collect():
        values = sorted(per_year[r.year])
        n = len(values)
        assert r.countries == n
        for q, v in ((0.5, r.median_share), (0.9, r.p90_share)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - target) <= max(1, 0.01 * n) for k in ranks), (r.year, q, v)


def test_csv_export_reads_back_whole(spark, small_dir, scratch):
    result = QS.renewable_share_kpi(spark, small_dir)
    back = export.export_csv_file(result, f"{scratch}/analytics_renewable_share_kpi.csv")
    name, n, same = export.compare_bags("kpi", result, back)
    assert same and n == result.count()


def test_replace_table_leaves_only_the_new_rows(spark, scratch):
    a = spark.range(10).withColumnRenamed("id", "v")
    b = spark.range(3).withColumnRenamed("id", "v")
    store.replace_table(a, scratch, "stg", "t")
    again = store.replace_table(b, scratch, "stg", "t")
    assert sorted(r.v for r in again.collect()) == [0, 1, 2]
    itself = store.replace_table(again.where("v > 0"), scratch, "stg", "t")
    assert sorted(r.v for r in itself.collect()) == [1, 2]


def test_rebuild_gives_identical_tables_and_keys(spark, small_dir, wh, scratch):
    from gridmart.plans import warehouse as W
    other = W.EnergyWarehouse(spark, scratch, wh.params).build(W.read_panel(spark, small_dir))
    for layer, name in wh.TABLES:
        assert_same_bag([tuple(r) for r in other.table(layer, name).collect()],
                        [tuple(r) for r in wh.table(layer, name).collect()], f"{layer}.{name}")


def test_staging_census_laws(spark, small_dir):
    c = {r.step_name: r.row_count for r in QS.staging_drop_census(spark, small_dir).collect()}
    assert c["read"] == c["no_country"] + c["bad_year"] + c["standardized"]
    assert c["standardized"] == c["not_country_code"] + c["country_rows"]


def test_source_coverage_laws(spark, small_dir, wh):
    cov = QS.source_coverage_audit(spark, small_dir).collect()
    rows = QS.country_rows(spark, small_dir).count()
    obs = {r.source_code: r["count"] for r in wh.observations().groupBy("source_code").count().collect()}
    for r in cov:
        assert r.both + r.generation_only + r.share_only + r.neither == rows
        assert r.both + r.generation_only + r.share_only == obs.get(r.source_code, 0)


def test_inferred_types(spark, small_dir):
    types = {r.column_name: r.inferred_type for r in QS.infer_column_types(spark, small_dir).collect()}
    assert len(types) == 25 and types["country"] == "string" and types["notes"] == "string"
    assert set(types.values()) <= {"bigint", "double", "string"}
    demand = spark.createDataFrame([("1",), ("-2",), (None,)], "a string")
    from gridmart.operators.staging import infer_types
    assert infer_types(demand).first().inferred_type == "bigint"
    assert infer_types(spark.createDataFrame([("1.5e3",), ("2",)], "a string")).first().inferred_type == "double"
    assert infer_types(spark.createDataFrame([(" 1",)], "a string")).first().inferred_type == "string"
    assert infer_types(spark.createDataFrame([(None,)], "a string")).first().inferred_type == "string"


def test_partitioned_full_refresh_drops_vanished_partitions(spark, scratch):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        store.replace_table(spark.range(6).selectExpr("id", "id % 3 AS p"), scratch, "dw", "t", ["p"])
        again = store.replace_table(spark.range(2).selectExpr("id", "id % 3 AS p"), scratch, "dw", "t", ["p"])
        assert sorted(tuple(r) for r in again.collect()) == [(0, 0), (1, 1)]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_cluster_settings_scale_with_input():
    from gridmart.plans.cluster import recommended_conf
    small = recommended_conf(10 * 1024**3, 100)
    large = recommended_conf(100 * 1024**4, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (128 * 1024**2)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


field_text = st.text(alphabet=st.sampled_from(list('ab ,"é1.')), max_size=8)


number_text = st.one_of(
    st.from_regex(r"\A[ \t]?[+-]?[0-9]{1,6}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})?[ \t]?\Z"),
    st.sampled_from(["1,234.5", "n/a", "NA", "NaN", "nan", "", " ", "1e", "--1", "1.2.3", "inf", "0x10", "1d"]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(number_text, min_size=1, max_size=30))
def test_number_parsing_matches_the_plain_number_rule(spark, values):
    import re

    from gridmart.functions.values import NUMBER_PATTERN, parse_number

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.d for r in df.select("i", parse_number(F.col("v")).alias("d")).collect()}
    for i, v in enumerate(values):
        expected = float(v.strip()) if re.match(NUMBER_PATTERN, v) and v not in ("", "NA", "NaN", "nan") else None
        assert got[i] == expected, (v, got[i])


def test_bag_comparison_sees_multiplicity_and_values(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "k int, v string")
    assert export.compare_bags("same", a, a.orderBy("k"))[1:] == (3, True)
    assert export.compare_bags("fewer", a, a.dropDuplicates())[1:] == (2, False)
    other = spark.createDataFrame([(1, "x"), (2, None), (2, None)], "k int, v string")
    assert export.compare_bags("swapped", a, other)[1:] == (3, False)


def test_retention_starts_at_one_hundred_percent(spark, small_dir):
    rows = QS.solar_cohort_retention(spark, small_dir).where("years_since_threshold = 0").collect()
    assert rows and all(r.retention_pct == 100.0 and r.retained_countries == r.cohort_size for r in rows)


def test_staged_generation_reconciles_with_the_fact(spark, small_dir):
    for r in QS.source_totals_reconciliation(spark, small_dir).collect():
        if r.staged_twh is None:
            assert r.fact_twh is None
        else:
            assert math.isclose(r.staged_twh, r.fact_twh, rel_tol=1e-9, abs_tol=1e-9), r


def test_low_carbon_never_below_renewable_without_negative_nuclear(spark, small_dir):
    low = QS.low_carbon_share_kpi(spark, small_dir).select("year", "country_name", "low_carbon_twh")
    ren = QS.renewable_share_kpi(spark, small_dir).select("year", "country_name", "renewable_twh")
    negative = (QS.star_join(spark, small_dir).where("source_code = 'nuclear' AND electricity_twh < 0")
                .select("year", "country_name").distinct())
    joined = low.join(ren, ["year", "country_name"])
    assert joined.count() == ren.count()
    below = joined.where(F.col("low_carbon_twh") < F.col("renewable_twh") - 1e-9).select("year", "country_name")
    assert below.subtract(negative).count() == 0


def test_top_renewable_by_year_agrees_with_the_latest_top(spark, small_dir):
    latest = [(r.country_name, r.renewable_twh) for r in QS.top_renewable_countries(spark, small_dir).collect()]
    year = QS.headline_kpis(spark, small_dir).first().year
    by_year = [(r.country_name, r.renewable_twh) for r in
               QS.top_renewable_by_year(spark, small_dir).where(F.col("year") == year).orderBy("rank").collect()]
    assert by_year == latest


def test_more_laws(spark, small_dir, wh):
    cov = {r.source_code: r for r in QS.source_coverage_audit(spark, small_dir).collect()}
    fact = {r.source_code: r["count"] for r in
            wh.fact().join(wh.dim_source(), "source_key").groupBy("source_code").count().collect()}
    for code, r in cov.items():
        assert r.both + r.generation_only == fact.get(code, 0)
    assert QS.point_in_time_country(spark, small_dir).count() == wh.observations().count()
    tokens = QS.null_tokens(spark, small_dir)
    hit = F.lit(False)
    for c in tokens.columns:
        hit = hit | F.col(c).isin("", "NA", "NaN", "nan")
    assert tokens.where(hit).count() == 0
    trend = QS.country_source_trend(spark, small_dir).where(
        (F.col("country_name") == "Loka") & F.col("source_name").isin("Solar", "Wind", "Hydro")).drop("country_name")
    assert_same_bag([tuple(r) for r in trend.collect()],
                    [tuple(r) for r in QS.entity_source_trend(spark, small_dir).collect()], "trend")
