"""Whole batch jobs: build and publish the warehouse, refresh a table, export results, dashboard data.

A build audits before it publishes: the metrics grain and the fact grain must
not repeat and required star columns must hold no NULL. When a check fails the
job raises ``PublishCheckFailed`` and writes no star, analysis or audit table.
Every write is a full refresh of deterministic content, so a rerun, or a restart
after a stop part-way, stores identical tables with identical keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.operators import quality as Q
from gridmart.plans import analyses as AN
from gridmart.plans import deliveries as DL
from gridmart.plans import queries as QS
from gridmart.plans import warehouse as W
from gridmart.plans.energy_spec import DEFAULTS as P
from gridmart.plans.energy_spec import SOURCES, RunParameters
from gridmart.sources import export, store


class PublishCheckFailed(ValueError):
    """A pre-publication audit found repeated grain keys or NULL required columns."""


def publish_checks(metrics: DataFrame, observations: DataFrame, tables: dict[str, DataFrame]) -> None:
    """Raise ``PublishCheckFailed`` naming the first failed check."""
    checks = [
        ("metrics grain (country_name, iso_code, year) repeats",
         Q.duplicate_keys(metrics, ["country_name", "iso_code", "year"])),
        ("fact grain (date_key, country_key, source_key) repeats",
         Q.duplicate_keys(tables["dw.fact_energy_generation"], ["date_key", "country_key", "source_key"],
                          last_values=[None, *[key for key, *_ in SOURCES]])),
        ("required star column holds NULL",
         Q.not_null_violations({n: (tables[n], cols) for n, cols in QS.REQUIRED_COLUMNS.items()})
         .where(F.col("null_count") > 0)),
    ]
    for name, bad in checks:
        try:
            Q.assert_clean(bad, name)
        except ValueError as err:
            raise PublishCheckFailed(str(err)) from None


def _latest(wh: W.EnergyWarehouse) -> DataFrame:
    return wh.shared("latest", lambda: AN.latest_fact(wh.fact(), wh.fact_years()))


def _focus_share(wh: W.EnergyWarehouse) -> DataFrame:
    return AN.focus_latest_share(AN.renewable_share_kpi(wh.star_of(P.focus_country)), wh.fact_years(), P.focus_country)


# Analyses and audits a build stores in the ``analytics`` layer, each from the stored warehouse.
RESULTS: dict[str, Callable[[W.EnergyWarehouse], DataFrame]] = {
    "entity_source_trend": lambda wh: AN.entity_source_trend(wh.star_of(P.focus_country), P.focus_country, P.trend_sources),
    "top_renewable_countries": lambda wh: AN.top_renewable_countries(_latest(wh), P.top_n),
    "latest_group_breakdown": lambda wh: AN.group_breakdown(_latest(wh)),
    "solar_cohort_retention": lambda wh: AN.solar_retention(wh.star(), P.cohort_threshold),
    "renewable_share_kpi": lambda wh: AN.renewable_share_kpi(wh.star()),
    "row_census": lambda wh: Q.row_counts({f"{l}.{n}": wh.table(l, n) for l, n in wh.TABLES}),
    "null_fact_keys": lambda wh: Q.null_key_counts(wh.fact(), {
        "null_date_key": "date_key", "null_country_key": "country_key", "null_source_key": "source_key"}),
    "orphan_fact_rows": lambda wh: Q.orphan_counts(wh.fact(), [
        ("fact_to_dim_date", "date_key", wh.dim_date(), "date_key", True),
        ("fact_to_dim_country", "country_key", wh.dim_country(), "country_key", False),
        ("fact_to_dim_energy_source", "source_key", wh.dim_source(), "source_key", True)]),
    "source_control_totals": lambda wh: Q.control_totals(
        wh.fact(), wh.dim_source(), "source_key", ["source_name", "source_group"], "electricity_twh",
        "total_electricity_twh", 4),
    "latest_breakdown_from_rollup": QS.rollup_latest,
}

# The results that are exported as files; a build stores those below as well.
EXPORTED = tuple(RESULTS)
RESULTS |= {
    "country_source_trend": lambda wh: AN.country_source_trend(wh.star()),
    "solar_threshold_cohorts": lambda wh: AN.solar_cohorts(wh.star(), P.cohort_threshold),
    "average_source_share": lambda wh: AN.average_source_share(wh.star_of(P.focus_country), P.focus_country),
    "share_heatmap_matrix": lambda wh: AN.share_heatmap(wh.star_of(P.focus_country), P.focus_country, P.heatmap_years),
    "headline_kpis": lambda wh: AN.headline_kpis(_latest(wh)),
    "focus_latest_share": _focus_share,
    "decade_group_summary": lambda wh: AN.decade_group_summary(
        wh.star().join(F.broadcast(wh.dim_date().select("year", "decade")), "year")),
    "population_band_breakdown": lambda wh: AN.population_band_breakdown(_latest(wh)),
    "gdp_band_renewable_share": lambda wh: AN.gdp_band_renewable_share(wh.star()),
    "low_carbon_share_kpi": lambda wh: AN.low_carbon_share_kpi(wh.star()),
    "country_latest_year": lambda wh: AN.country_latest_year(wh.star(), wh.fact_years()),
    "top_renewable_by_year": lambda wh: AN.top_renewable_by_year(wh.star(), P.top_n),
    "country_version_changes": lambda wh: AN.country_version_changes(wh.dim_country()),
    "yearly_coverage": lambda wh: AN.yearly_coverage(wh.dim_date(), wh.metrics(), wh.star()),
    "share_generation_consistency": lambda wh: AN.share_generation_consistency(wh.star()),
    "rollup_star_reconciliation": lambda wh: AN.rollup_reconciliation(AN.group_breakdown(_latest(wh)), QS.rollup_latest(wh)),
    "required_null_counts": lambda wh: Q.not_null_violations({n: (wh.table(*n.split(".")), cols) for n, cols in QS.REQUIRED_COLUMNS.items()}),
    "gap_filled_source_series": lambda wh: AN.gap_filled_series(AN.country_source_trend(wh.star())),
    "generation_growth_leaders": lambda wh: AN.generation_growth(wh.star(), wh.fact_years(), P.growth_years),
    "source_mix_concentration": lambda wh: AN.mix_concentration(wh.star()),
    "renewable_share_drivers": lambda wh: AN.share_drivers(AN.renewable_share_kpi(wh.star())),
    "generation_outlook": lambda wh: AN.generation_outlook(wh.star(), wh.fact_years(), P.outlook_history),
}

# Datasets the dashboard reads: chart series and the KPI inputs.
DASHBOARD = {
    "chart_focus_trend": lambda wh: AN.entity_source_trend(wh.star_of(P.focus_country), P.focus_country, P.trend_sources),
    "chart_top_renewable": lambda wh: AN.top_renewable_countries(_latest(wh), P.top_n),
    "chart_focus_shares": lambda wh: AN.average_source_share(wh.star_of(P.focus_country), P.focus_country),
    "chart_focus_heatmap": lambda wh: AN.share_heatmap(wh.star_of(P.focus_country), P.focus_country, P.heatmap_years),
    "kpi_headline": lambda wh: AN.headline_kpis(_latest(wh)),
    "kpi_focus_share": lambda wh: _focus_share(wh),
}


def store_results(wh: W.EnergyWarehouse, results: dict, layer: str = "analytics") -> dict[str, DataFrame]:
    """Compute and store each result under ``layer``; returns the stored tables."""
    QS.stored_rollup(wh)
    return {name: store.replace_table(make(wh), wh.root, layer, name) for name, make in results.items()}


def census(wh: W.EnergyWarehouse) -> DataFrame:
    return Q.row_counts({f"{layer}.{name}": wh.table(layer, name) for layer, name in wh.TABLES})


def build_warehouse(spark: SparkSession, raw: DataFrame | None, root: str, params: RunParameters = P,
                    rows: Callable[[DataFrame], DataFrame] = W.standardize) -> W.EnergyWarehouse:
    """Stage (unless already staged under ``root``), model, audit and store results, then publish all of it at once.

    ``rows`` makes the staged rows from the raw ones.
    """
    wh = W.EnergyWarehouse(spark, root, params)
    wh.build(raw, publish_checks, rows)
    with wh.sharing_joins():
        store_results(wh, RESULTS)
    store.publish(spark, root)
    return wh


def build_energy_warehouse(spark: SparkSession, input_dir: str, params: RunParameters = P) -> DataFrame:
    """Bulk panel to stored star, analyses, audits and rollup; returns the row census."""
    root = store.new_version(store.home(spark, "warehouse", input_dir), W.build_stamp(spark, input_dir, params))
    return census(build_warehouse(spark, W.read_panel(spark, input_dir), root, params))


def build_warehouse_from_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """CSV deliveries to stored star, analyses and audits; raises when a grain repeats.

    Everything goes to a new version, published only if every check passes; until
    then readers see the tables of the last good build.
    """
    root = store.new_version(store.home(spark, "warehouse-csv", input_dir))
    DL.stage_deliveries(spark, DL.read_lines(spark, input_dir), root)
    return census(build_warehouse(spark, None, root))


def replace_stored_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store the standardized panel as ``stg.energy_standardized``, replacing any earlier content."""
    std = W.standardize(W.read_panel(spark, input_dir))
    return store.replace_table(std, store.home(spark, "tables", input_dir), "stg", "energy_standardized")


def export_analysis_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export each analysis and audit as ``analytics_<result>.csv`` and verify the read-back.

    Results are computed and stored once; the export is made from, and compared
    with, the stored rows. ``exported_files`` names the folder of the newest
    complete export.
    """
    wh = QS.warehouse_for(spark, input_dir, P)
    out_dir = store.new_version(store.home(spark, "exports", input_dir))
    checks = []
    for name, result in store_results(wh, {n: RESULTS[n] for n in EXPORTED}).items():
        back = export.export_csv_file(result, f"{out_dir}/analytics_{name}.csv")
        checks.append(export.compare_bags(name, result, back))
    store.publish(spark, out_dir)
    return export.check_table(spark, checks)


def exported_files(spark: SparkSession, input_dir: str) -> str | None:
    """The folder of the newest complete export of ``input_dir``'s results, if any."""
    return store.latest_version(spark, store.home(spark, "exports", input_dir))


def dashboard_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store the dashboard's chart and KPI datasets; return its one-row headline."""
    wh = QS.warehouse_for(spark, input_dir, P)
    stored = store_results(wh, DASHBOARD, layer="dashboard")
    return AN.dashboard_kpis(stored["kpi_headline"], stored["kpi_focus_share"])
