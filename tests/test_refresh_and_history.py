"""Jobs that fold revisions and deliveries into the warehouse, and analyses of its history, on small made-up tables."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gridmart.operators import analytics as A
from gridmart.operators.clusters import group_alike
from gridmart.operators.quality import bag_difference
from gridmart.plans import analyses as AN
from gridmart.plans import energy_spec as spec
from gridmart.plans import queries
from gridmart.plans import warehouse as W

from helpers import assert_same_bag

GENERATION = [gen for *_, gen, _ in spec.SOURCES]


def _write(spark, folder, panel=(), updates=(), files=()):
    """Made-up tables; rows are dictionaries of the columns that are set."""
    def table(rows, columns, name):
        spark.createDataFrame([tuple(r.get(c.split()[0]) for c in columns) for r in rows], ", ".join(columns)).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    table(panel, [f"{c} string" for c in spec.PANEL_COLUMNS], "energy_panel")
    table(updates, ["update_id bigint", "received_at timestamp_ntz", "published_at timestamp_ntz"] + [f"{c} string" for c in spec.USED_COLUMNS], "panel_updates")
    lines = [{"file_name": f, "line_no": i + 1, "line": x} for f, text in files for i, x in enumerate(text)]
    table(lines, ["file_name string", "line_no bigint", "line string"], "panel_csv_lines")


def _row(name, year, solar="1", **more):
    return {"country": name, "iso_code": name[:3].upper(), "year": str(year), "population": "5", "gdp": "9", "solar_electricity": solar, **more}


def _revision(n, received, published, row):
    return {"update_id": n, "received_at": received, "published_at": published, **row}


def _headline(rows):
    """The headline figures of standardized panel rows, counted plainly."""
    facts = [(r["year"], r["country_name"], group, r[gen]) for r in rows if r["iso_code"] and len(r["iso_code"]) == 3
             for _, _, _, group, _, _, gen, _ in spec.SOURCES if r[gen] is not None]
    if not facts:
        return None, 0, None, None
    year = max(f[0] for f in facts)
    last = [f for f in facts if f[0] == year]
    total, renewable = sum(f[3] for f in last), sum(f[3] for f in last if f[2] == "Renewable")
    return year, len({f[1] for f in last}), total, 100 * renewable / total if total else None


def test_gaps_lie_on_a_line_between_reported_years(spark):
    rows = [("Alba", "Solar", 2015, 2.0), ("Alba", "Solar", 2018, 8.0), ("Alba", "Solar", 2019, 0.0), ("Alba", "Wind", 2017, 1.0), ("Brin", "Solar", 2016, 5.0)]
    found = AN.gap_filled_series(spark.createDataFrame(rows, "country_name string, source_name string, year int, electricity_twh double"))
    assert sorted(tuple(r) for r in found.collect()) == sorted([(*r, False) for r in rows] + [("Alba", "Solar", 2016, 4.0, True), ("Alba", "Solar", 2017, 6.0, True)])
    assert dict(found.dtypes)["year"] == "int"


def test_growth_counts_sources_reported_in_both_years(spark):
    rows = [("Alba", 2015, "solar", 1.0), ("Alba", 2020, "solar", 4.0), ("Alba", 2020, "wind", 9.0), ("Brin", 2015, "solar", 2.0), ("Brin", 2020, "solar", 5.0),
            ("Cora", 2015, "hydro", 7.0), ("Cora", 2020, "hydro", 0.0), ("Dune", 2016, "hydro", 7.0), ("Dune", 2020, "hydro", 9.0), ("Eyre", 2015, "coal", 1.0), ("Eyre", 2020, "coal", 9.0),
            ("Alba", 2015, "solar", 0.5), ("Fell", 2015, "wind", 0.0), ("Fell", 2020, "wind", 2.5)]
    star = spark.createDataFrame(rows, "country_name string, year int, source_code string, electricity_twh double").withColumn(
        "source_group", F.when(F.col("source_code") == "coal", "Fossil").otherwise("Renewable"))
    years = spark.createDataFrame([(20150101,), (20200101,)], "date_key int")
    found = sorted(tuple(r) for r in AN.generation_growth(star, years, 5).collect())
    assert found == [(1, "Brin", 2015, 2020, 2.0, 5.0, 3.0), (2, "Alba", 2015, 2020, 1.5, 4.0, 2.5), (2, "Fell", 2015, 2020, 0.0, 2.5, 2.5), (4, "Cora", 2015, 2020, 7.0, 0.0, -7.0)]


def test_ranks_across_partitions_share_ties(spark):
    values = [random.Random(1).randrange(50) for _ in range(600)]
    found = A.rank_all(spark.createDataFrame([(v,) for v in values], "v int").repartition(7), "v").collect()
    assert sorted((r["v"], r["rank"]) for r in found) == sorted((v, 1 + sum(w > v for w in values)) for v in values)


def test_groups_of_similar_rows(spark):
    rng = random.Random(2)
    centres = [(x, y) for x in (0, 10, 20) for y in (0, 10)]
    points = [(i, x + rng.random(), y + rng.random()) for i, (x, y) in enumerate(centres * 20)] + [(120 + k, 0.5, 0.5) for k in range(200)]
    found = group_alike(spark.createDataFrame(points, "i int, x double, y double"), ["x", "y"], 6, "g").collect()
    groups = defaultdict(set)
    for r in found:
        groups[r["x"] // 10, r["y"] // 10].add(r["g"])
    assert len(groups) == 6 and all(len(g) == 1 for g in groups.values()) and set().union(*groups.values()) == set(range(6))


@pytest.mark.parametrize("n", [0, 1, 6])
def test_few_distinct_rows_are_groups_of_their_own(spark, n):
    found = group_alike(spark.createDataFrame([(i % n, float(i % n)) for i in range(2 * n)], "i int, x double"), ["x"], 6, "g").collect()
    assert len({(r["i"], r["g"]) for r in found}) == n == len({r["g"] for r in found})


def test_bag_difference_tells_nulls_and_copies_apart(spark):
    table = lambda rows: spark.createDataFrame(rows, "a string, b string")
    found = bag_difference(table([("x", None), ("x", None), ("y", "z")]), table([("x", None), (None, "x"), ("y", "z"), ("y", "z")]), ["a", "b"])
    assert tuple(found.first()) == (3, 4, 2, 1)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_year_or_one_country_is_found_without_the_whole_fact(spark, small_dir):
    wh = queries.warehouse_for(spark, small_dir)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        one = wh.star_of(spec.DEFAULTS.focus_country)
        assert "Exchange hashpartitioning" not in _plan(one) and "In(country_key" in _plan(one).replace(" ", "")
        assert_same_bag([tuple(r) for r in one.collect()], [tuple(r) for r in wh.star().where(F.col("country_name") == spec.DEFAULTS.focus_country).collect()])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # The stored counts alone say which year is the latest.
    counts = {r["date_key"]: r["rows"] for r in wh.fact_years().collect()}
    assert counts == {r["date_key"]: r["count"] for r in wh.fact().groupBy("date_key").count().collect()}
    earlier = sorted(counts)[-3]
    found = AN.latest_fact(wh.fact(), wh.fact_years().where(F.col("date_key") <= earlier))
    assert {r["date_key"] for r in found.collect()} == {earlier} and found.count() == counts[earlier]


def test_results_by_country_share_one_join_of_the_star(spark, scratch):
    _write(spark, scratch, [_row("Alba", 2020), _row("Alba", 2021, "4", coal_electricity="2"), _row("Brin", 2021)])
    wh = W.warehouse_for(spark, scratch)
    alone = AN.renewable_share_kpi(wh.star()).collect()
    with wh.sharing_joins():
        assert wh.star().count() == 4
        kpi = AN.renewable_share_kpi(wh.star())
        own_steps = kpi._jdf.queryExecution().executedPlan().toString().split("InMemoryTableScan")
        assert len(own_steps) > 1 and "Exchange" not in own_steps[0]
        assert sorted(kpi.collect()) == sorted(alone)
        checks = AN.share_generation_consistency(wh.star())
        moved = checks._jdf.queryExecution().executedPlan().toString().split("InMemoryTableScan")[0]
        assert moved.count("Exchange") == 1  # the counts of each source, no rows
        shared = wh.star()
    assert not shared.storageLevel.useDisk and sorted(AN.renewable_share_kpi(wh.star()).collect()) == sorted(alone)
