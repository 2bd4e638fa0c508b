"""Each query against its reference SQL, run by DuckDB over the same tables."""

import duckdb
import pytest

from gridmart.plans import queries as Q
from gridmart.plans import reference_sql as R

from helpers import assert_same_bag

CASES = {
    "cast_panel_columns": R.CAST_PANEL, "standardize_panel": R.STANDARDIZED_PANEL, "country_rows": R.COUNTRY_ROWS,
    "country_year_metrics": R.COUNTRY_YEAR_METRICS, "source_observations": R.SOURCE_OBSERVATIONS,
    "date_dimension": R.DATE_DIMENSION, "country_dimension_scd2": R.COUNTRY_DIMENSION, "star_join": R.STAR_ROWS,
    "latest_year_rows": R.LATEST_YEAR_ROWS, "entity_source_trend": R.FOCUS_SOURCE_TREND,
    "top_renewable_countries": R.TOP_RENEWABLE_COUNTRIES, "latest_group_breakdown": R.LATEST_GROUP_BREAKDOWN,
    "solar_threshold_cohorts": R.SOLAR_THRESHOLD_COHORTS, "solar_cohort_retention": R.SOLAR_COHORT_RETENTION,
    "renewable_share_kpi": R.RENEWABLE_SHARE_KPI, "gdp_band_renewable_share": R.GDP_BAND_RENEWABLE_SHARE,
    "average_source_share": R.FOCUS_AVERAGE_SHARE, "share_heatmap_matrix": R.FOCUS_SHARE_HEATMAP,
    "headline_kpis": R.HEADLINE_KPIS, "country_source_trend": R.COUNTRY_SOURCE_TREND,
    "decade_group_summary": R.DECADE_GROUP_SUMMARY, "population_band_breakdown": R.POPULATION_BAND_BREAKDOWN,
    "country_latest_year": R.COUNTRY_LATEST_YEAR, "top_renewable_by_year": R.TOP_RENEWABLE_BY_YEAR,
    "annual_group_rollup": R.ANNUAL_GROUP_ROLLUP, "latest_breakdown_from_rollup": R.LATEST_GROUP_BREAKDOWN,
    "source_control_totals": R.SOURCE_CONTROL_TOTALS, "row_census": R.ROW_CENSUS,
    "country_version_changes": R.COUNTRY_VERSION_CHANGES, "yearly_coverage": R.YEARLY_COVERAGE,
    "share_generation_consistency": R.SHARE_GENERATION_CONSISTENCY, "staging_drop_census": R.STAGING_DROP_CENSUS,
    "excluded_entities": R.EXCLUDED_ENTITIES, "name_variant_conflicts": R.NAME_VARIANT_CONFLICTS,
    "duplicate_panel_rows": R.DUPLICATE_PANEL_ROWS, "source_totals_reconciliation": R.SOURCE_TOTALS_RECONCILIATION,
    "population_band": R.POPULATION_BAND, "gdp_per_capita": R.GDP_PER_CAPITA,
    "gdp_per_capita_band": R.GDP_PER_CAPITA_BAND, "band_change_flags": R.BAND_CHANGE_FLAGS,
    "version_numbers": R.VERSION_NUMBERS, "validity_ranges": R.VALIDITY_RANGES,
    "country_surrogate_keys": R.COUNTRY_SURROGATE_KEYS, "current_versions": R.CURRENT_VERSIONS,
    "point_in_time_country": R.POINT_IN_TIME_COUNTRY, "load_generation_fact": R.GENERATION_FACT,
    "null_fact_keys": R.NULL_FACT_KEYS, "infer_column_types": R.INFERRED_COLUMN_TYPES,
    "share_total_outliers": R.SHARE_TOTAL_OUTLIERS, "band_transitions": R.BAND_TRANSITIONS,
    "focus_latest_share": R.FOCUS_LATEST_SHARE, "null_tokens": R.NULL_TOKENS,
    "source_coverage_audit": R.SOURCE_COVERAGE_AUDIT, "orphan_fact_rows": R.ORPHAN_FACT_ROWS,
    "required_null_counts": R.REQUIRED_NULL_COUNTS, "rollup_star_reconciliation": R.ROLLUP_STAR_RECONCILIATION,
}

JOB_CASES = {
    "dashboard_kpis": R.DASHBOARD_KPIS, "build_energy_warehouse": R.ROW_CENSUS,
    "replace_stored_table": R.STANDARDIZED_PANEL, "export_analysis_csv": R.EXPORTED_RESULT_CHECKS,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    import os
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    con = duckdb.connect()
    con.execute("SET enable_progress_bar = false")
    for t in ("energy_panel", "panel_csv_lines", "panel_updates"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, tables, name):
    folder, con = tables
    ours = getattr(Q, name)(spark, folder).collect()
    expected = con.execute(CASES[name]).fetchall()
    assert_same_bag([tuple(r) for r in ours], expected, name)


@pytest.mark.parametrize("name", sorted(JOB_CASES))
def test_job_matches_reference_sql(spark, tables, name):
    from gridmart.plans import jobs
    folder, con = tables
    if name == "build_energy_warehouse" and con.execute(R.GRAIN_REPEATS).fetchall()[0][0] > 0:
        with pytest.raises(jobs.PublishCheckFailed):
            jobs.build_energy_warehouse(spark, folder)
        return
    ours = getattr(jobs, name)(spark, folder).collect()
    expected = con.execute(JOB_CASES[name]).fetchall()
    assert_same_bag([tuple(r) for r in ours], expected, name)
