"""Concentration, share drivers, outlook, suspect figures, conformed names and the revision log, on small made-up tables."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gridmart.plans import analyses as AN
from gridmart.plans import energy_spec as spec
from gridmart.plans import jobs, queries
from gridmart.plans import warehouse as W
from gridmart.sources import store

from helpers import assert_same_bag
from test_refresh_and_history import _row, _write

STAR = "year int, country_name string, source_code string, source_name string, electricity_twh double"


def test_concentration_of_generation(spark):
    rows = [(2020, "Alba", "solar", 2.0), (2020, "Alba", "solar", 1.0), (2020, "Alba", "coal", 1.0), (2021, "Alba", "wind", 5.0),
            (2020, "Brin", "gas", -1.0), (2020, "Brin", "oil", 4.0), (2020, "Cora", "gas", 0.0)] + [(2020, "Dune", c, 3.0) for c in AN.SOURCE_CODES]
    star = spark.createDataFrame([(y, c, s, s, x) for y, c, s, x in rows], STAR)
    found = {(r["year"], r["country_name"]): (r["total_twh"], r["concentration"]) for r in AN.mix_concentration(star).collect()}
    assert found == {(2020, "Alba"): (4.0, 0.625), (2021, "Alba"): (5.0, 1.0), (2020, "Brin"): (3.0, None), (2020, "Dune"): (27.0, pytest.approx(1 / 9))}


def test_share_drivers_equal_plain_sums_over_countries(spark):
    rng = random.Random(3)
    kpi = {(y, c): (t := rng.uniform(1, 50), rng.uniform(0, t)) for y in (2010, 2011, 2012, 2014, 2015) for c in "ABCDEFG" if rng.random() < 0.7 and (y, c) != (2014, "A")}
    kpi |= {(2020, "A"): (4.0, 1.0), (2021, "B"): (4.0, 2.0)}
    found = {r["year"]: tuple(r)[1:] for r in AN.share_drivers(
        spark.createDataFrame([(y, c, t, r) for (y, c), (t, r) in kpi.items()], "year int, country_name string, total_modeled_twh double, renewable_twh double")).collect()}
    years = {y for y, _ in kpi}
    assert set(found) == {y for y in years if y - 1 in years}
    share = lambda y: 100 * sum(r for (k, _), (_, r) in kpi.items() if k == y) / sum(t for (k, _), (t, _) in kpi.items() if k == y)
    for year, values in found.items():
        common = [c for c in "ABCDEFG" if (year, c) in kpi and (year - 1, c) in kpi]
        t0, t1 = (sum(kpi[y, c][0] for c in common) for y in (year - 1, year))
        mix = weight = 0.0
        for c in common:
            (a0, b0), (a1, b1) = kpi[year - 1, c], kpi[year, c]
            mix += 100 * (a0 / t0 + a1 / t1) / 2 * (b1 / a1 - b0 / a0)
            weight += 100 * (b0 / a0 + b1 / a1) / 2 * (a1 / t1 - a0 / t0)
        change = share(year) - share(year - 1)
        assert values == pytest.approx((share(year), change, mix, weight, change - mix - weight), abs=2e-6), year
    assert found[2021] == (50.0, 25.0, 0.0, 0.0, 25.0)


def test_outlook_covers_most_figures_and_never_looks_ahead(spark, small_dir):
    wh = queries.warehouse_for(spark, small_dir)
    trend = {(r["country_name"], r["source_name"], r["year"]): r["electricity_twh"] for r in queries.country_source_trend(spark, small_dir).collect()}
    latest = max(y for *_, y in trend)
    found = {(r["country_name"], r["source_name"], r["year"]): tuple(r)[3:] for r in queries.generation_outlook(spark, small_dir).collect()}
    assert set(found) == {(c, s, y + 1) for c, s, y in trend if y in (latest - 1, latest)}
    assert all(low <= expected <= high for expected, low, high in found.values())
    tested = {k: v for k, v in found.items() if k[2] == latest and k in trend}
    assert 0.7 <= sum(low <= trend[k] <= high for k, (_, low, high) in tested.items()) / len(tested) <= 0.9

    def median_error(expect):
        off, total = defaultdict(float), defaultdict(float)
        for k in tested:
            off[k[0]] += abs(expect(k) - trend[k])
            total[k[0]] += trend[k]
        errors = sorted(off[c] / total[c] for c in off if total[c] > 0)
        return errors[len(errors) // 2]

    assert median_error(lambda k: found[k][0]) <= 1.1 * median_error(lambda k: trend[k[0], k[1], latest - 1])
    doubled = wh.star().withColumn("electricity_twh", F.when(F.col("year") == latest, 2 * F.col("electricity_twh") + 1).otherwise(F.col("electricity_twh")))
    again = {tuple(r)[:3]: tuple(r)[3:] for r in AN.generation_outlook(doubled, wh.fact_years(), 5).select("country_name", "source_name", "year", "expected_twh", "low_twh", "high_twh").where(F.col("year") == latest).collect()}
    assert again == {k: pytest.approx(v) for k, v in found.items() if k[2] == latest}


def test_suspect_figures_against_neighbouring_years(spark, scratch):
    solar = {2000: ["1"], 2002: ["10", "10.0", "1.5"], 2003: ["1"], 2004: ["0"], 2005: ["70"], 2006: ["7"], 2007: ["-3"], 2009: ["80"], 2010: ["8"], 2011: ["90"]}
    _write(spark, scratch, [_row("Alba", y, x) for y, values in solar.items() for x in values] + [_row("Brin", 2002, "500"), _row("Brin", 2003, "NA", gdp="-1")])
    found = sorted(tuple(r)[2:] for r in queries.suspect_figures(spark, scratch).collect())
    assert found == [(2002, "solar_electricity", 10.0, 1.0, 1.0, "high"), (2003, "gdp", -1.0, 9.0, None, "negative"),
                     (2007, "solar_electricity", -3.0, 7.0, 80.0, "negative"), (2010, "solar_electricity", 8.0, 80.0, 90.0, "low")]


def test_suspect_figures_shuffle_country_rows_once(spark, scratch, capsys):
    _write(spark, scratch, [_row("Alba", 2000), _row("Alba", 2001)])
    queries.suspect_figures(spark, scratch).explain()
    by_country = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(country_name" in line and "measure" not in line]
    assert len(by_country) == 1


def test_country_rows_find_their_version_before_they_become_fact_rows(spark, small_dir, capsys):
    wh = W.warehouse_for(spark, small_dir)
    fact = W.load_fact(wh.country_rows(), wh.dim_country(), wh.dim_source(), spec.DEFAULTS.loaded_at)
    fact.explain()
    plan = capsys.readouterr().out
    assert plan.index("Generate") < plan.rindex("Join")  # a plan shows its last step first
    assert_same_bag(fact.select(*W.FACT_COLUMNS).collect(), wh.fact().collect())


def test_many_country_versions_are_hashed_and_the_fact_is_not_sorted(spark, small_dir, monkeypatch, capsys):
    root = W.warehouse_for(spark, small_dir).root
    few = W.EnergyWarehouse(spark, root).star().collect()
    monkeypatch.setattr(W, "MANY_VERSIONS", 1)
    star = W.EnergyWarehouse(spark, root).star()
    star.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort [" not in plan
    assert_same_bag(star.collect(), few)


def test_report_reads_the_stored_warehouse(spark, scratch):
    _write(spark, scratch, [_row(spec.DEFAULTS.focus_country, y, str(y - 2000), iso_code="AAA", solar_share_elec="4") for y in (2020, 2021)])
    jobs.build_energy_warehouse(spark, scratch)
    folder = store.home(spark, "warehouse", scratch)
    first = store.latest_version(spark, folder)
    rows = sorted(tuple(r) for r in queries.report_from_stored_warehouse(spark, scratch).collect())
    name = spec.DEFAULTS.focus_country
    assert [r for r in rows if r[0] != "heatmap"] == [("bar", 2021, name, 21.0), ("line", 2020, "Solar", 20.0), ("line", 2021, "Solar", 21.0)]
    assert ("heatmap", 2021, "Solar", 4.0) in rows and store.latest_version(spark, folder) == first


def _plain_log(panel, updates):
    """The log of standardized revisions, worked out one message at a time."""
    total = lambda rows: sum(x for x in known) if (known := [r[g] for r in rows for g in [gen for *_, gen, _ in spec.SOURCES] if r[g] is not None]) else None
    state, log = {}, {}
    for r in panel:
        state.setdefault((r["country_name"], r["iso_code"], r["year"]), (None, []))[1].append(r)
    for u in sorted(updates, key=lambda u: (u["received_at"], u["update_id"])):
        if u["update_id"] in log:
            continue
        key, rank = (u["country_name"], u["iso_code"], u["year"]), (u["published_at"], u["update_id"])
        if key[0] is None or key[2] is None:
            log[u["update_id"]] = (*key, "unusable", None, None)
            continue
        best, rows = state.get(key, (None, None))
        before = total(rows) if rows else None
        if best is not None and best > rank:
            log[u["update_id"]] = (*key, "superseded", before, before)
        else:
            log[u["update_id"]] = (*key, "revised" if rows else "added", before, total([u]))
            state[key] = rank, [u]
    return [(k, *v) for k, v in log.items()]


def test_the_outlook_joins_the_star_once(spark, scratch):
    _write(spark, scratch, [_row("Alba", y, str(y - 2000)) for y in range(2015, 2022)])
    plan = queries.generation_outlook(spark, scratch)._jdf.queryExecution().optimizedPlan().toString()
    assert "electricity_share_pct" not in plan and "country_key" not in plan
