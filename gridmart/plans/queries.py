"""Entry points of the electricity warehouse: one function per query, each ``(spark, input_dir)``.

``input_dir`` holds the delivered tables (``energy_panel``, ``panel_csv_lines``,
``panel_updates``) as Parquet. Star-based queries read the stored warehouse of
that input, built once per session by ``warehouse_for``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.operators import history as H
from gridmart.operators import quality as Q
from gridmart.operators.joins import latest_period
from gridmart.operators.staging import infer_types
from gridmart.operators.staging import null_tokens as null_tokens_op
from gridmart.plans import analyses as AN
from gridmart.plans import energy_spec as spec
from gridmart.plans import warehouse as W
from gridmart.plans.warehouse import warehouse_for
from gridmart.sources import store

P = spec.DEFAULTS


def _wh(spark: SparkSession, input_dir: str) -> W.EnergyWarehouse:
    return warehouse_for(spark, input_dir, P)


def _latest(wh: W.EnergyWarehouse) -> DataFrame:
    return AN.latest_star(wh.fact(), wh.dim_date(), wh.dim_country(), wh.dim_source(), wh.fact_years())


# ---------------------------------------------------------------- staging

def null_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """The bulk panel with the missing-value texts turned into NULL."""
    return null_tokens_op(W.read_panel(spark, input_dir))


def infer_column_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each panel column's narrowest type (bigint, double, string), inferred from every row."""
    return infer_types(null_tokens(spark, input_dir))


def cast_panel_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 23 used panel columns, renamed and safely cast."""
    return W.cast_panel(W.read_panel(spark, input_dir))


def standardize_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cast panel rows that have a country and a parseable year."""
    return W.standardize(W.read_panel(spark, input_dir))


def country_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Standardized rows of real countries (code of exactly three characters)."""
    return W.country_rows(standardize_panel(spark, input_dir))


def population_band(spark: SparkSession, input_dir: str) -> DataFrame:
    return country_rows(spark, input_dir).select(
        "country_name", "iso_code", "year", "population", W.population_band_col().alias("population_band"))


def gdp_per_capita(spark: SparkSession, input_dir: str) -> DataFrame:
    return country_rows(spark, input_dir).select(
        "country_name", "iso_code", "year", "population", "gdp", W.gdp_per_capita_col().alias("gdp_per_capita"))


def gdp_per_capita_band(spark: SparkSession, input_dir: str) -> DataFrame:
    return country_rows(spark, input_dir).select(
        "country_name", "iso_code", "year", "population", "gdp",
        W.gdp_per_capita_band_col().alias("gdp_per_capita_band"))


def country_year_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    return _wh(spark, input_dir).metrics()


def source_observations(spark: SparkSession, input_dir: str) -> DataFrame:
    return _wh(spark, input_dir).observations()


def staging_drop_census(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows removed by each staging and country rule, in one pass over the cast panel."""
    cast = W.cast_panel(W.read_panel(spark, input_dir))
    has_country = F.col("country_name").isNotNull()
    standardized = has_country & F.col("year").isNotNull()
    country = standardized & F.col("iso_code").isNotNull() & (F.length("iso_code") == 3)
    counts = cast.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(~has_country).alias("no_country"),
        F.count_if(has_country & F.col("year").isNull()).alias("bad_year"),
        F.count_if(standardized).alias("standardized"),
        F.count_if(standardized & ~country).alias("not_country_code"),
        F.count_if(country).alias("country_rows"),
    )
    metrics = _wh(spark, input_dir).metrics().agg(F.count(F.lit(1)).alias("metrics"))
    steps = ["read", "no_country", "bad_year", "standardized", "not_country_code", "country_rows"]
    rows = F.array(*[F.struct(F.lit(s).alias("step_name"), F.col(s).cast("bigint").alias("row_count"))
                     for s in steps])
    return counts.select(F.inline(rows)).unionByName(
        metrics.select(F.lit("metrics").alias("step_name"), F.col("metrics").cast("bigint").alias("row_count")))


def excluded_entities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Standardized names removed by the country-code rule, with their rows, codes and years."""
    std = standardize_panel(spark, input_dir)
    gone = std.where(F.col("iso_code").isNull() | (F.length("iso_code") != 3))
    return gone.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("iso_code").alias("codes"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))


def name_variant_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Folded names (trimmed, lower-cased) carried by more than one exact name."""
    rows = country_rows(spark, input_dir)
    folded = F.lower(F.regexp_replace("country_name", r"^\s+|\s+$", ""))
    return (rows.groupBy(folded.alias("folded_name"))
            .agg(F.count_distinct("country_name").alias("variants"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("variants") >= 2))


def duplicate_panel_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bulk panel rows delivered more than once, identical in all 25 columns."""
    panel = W.read_panel(spark, input_dir)
    return (panel.groupBy(*panel.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1).select("country", "iso_code", "year", "copies"))


def source_coverage_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per source: country rows with generation and share, only one of them, or neither."""
    rows = country_rows(spark, input_dir)
    aggs, structs = [], []
    for _, code, _, _, _, _, gen, share in spec.SOURCES:
        g, s = F.col(gen).isNotNull(), F.col(share).isNotNull()
        names = [f"{code}_both", f"{code}_gen", f"{code}_share", f"{code}_none"]
        aggs += [F.count_if(g & s).alias(names[0]), F.count_if(g & ~s).alias(names[1]),
                 F.count_if(~g & s).alias(names[2]), F.count_if(~g & ~s).alias(names[3])]
        structs.append(F.struct(F.lit(code).alias("source_code"),
                                *[F.col(n).cast("bigint").alias(a) for n, a in
                                  zip(names, ["both", "generation_only", "share_only", "neither"])]))
    return rows.agg(*aggs).select(F.inline(F.array(*structs)))


# ---------------------------------------------------------------- country history

def date_dimension(spark: SparkSession, input_dir: str) -> DataFrame:
    return _wh(spark, input_dir).dim_date()


def band_change_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    m = _wh(spark, input_dir).metrics().select("country_name", "iso_code", "year", *spec.BAND_COLUMNS)
    return H.change_flags(m, list(spec.ENTITY_KEYS), "year", list(spec.BAND_COLUMNS))


def version_numbers(spark: SparkSession, input_dir: str) -> DataFrame:
    return H.version_numbers(band_change_flags(spark, input_dir), list(spec.ENTITY_KEYS), "year")


def validity_ranges(spark: SparkSession, input_dir: str) -> DataFrame:
    return H.validity_ranges(version_numbers(spark, input_dir), list(spec.ENTITY_KEYS), "year",
                             list(spec.BAND_COLUMNS))


def country_surrogate_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    ranges = validity_ranges(spark, input_dir)
    keyed = H.surrogate_keys(ranges, [*spec.ENTITY_KEYS, "start_year", "end_year"], "country_key")
    return keyed.select("country_key", *spec.ENTITY_KEYS, *spec.BAND_COLUMNS, "start_year", "end_year")


def current_versions(spark: SparkSession, input_dir: str) -> DataFrame:
    return H.flag_current(validity_ranges(spark, input_dir), list(spec.ENTITY_KEYS))


def country_dimension_scd2(spark: SparkSession, input_dir: str) -> DataFrame:
    return _wh(spark, input_dir).dim_country()


def point_in_time_country(spark: SparkSession, input_dir: str) -> DataFrame:
    wh = _wh(spark, input_dir)
    return W.point_in_time_country(wh.observations(), wh.dim_country()).select(
        "country_name", "iso_code", "year", "source_code", "country_key")


def load_generation_fact(spark: SparkSession, input_dir: str) -> DataFrame:
    return _wh(spark, input_dir).fact()


def star_join(spark: SparkSession, input_dir: str) -> DataFrame:
    return _wh(spark, input_dir).star()


def latest_year_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    return _latest(_wh(spark, input_dir))


def country_version_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    return AN.country_version_changes(_wh(spark, input_dir).dim_country())


# ---------------------------------------------------------------- analyses

def entity_source_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    return AN.entity_source_trend(_wh(spark, input_dir).star_of(P.focus_country), P.focus_country, P.trend_sources)


def country_source_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    return AN.country_source_trend(_wh(spark, input_dir).star())


def top_renewable_countries(spark: SparkSession, input_dir: str) -> DataFrame:
    return AN.top_renewable_countries(_latest(_wh(spark, input_dir)), P.top_n)


def top_renewable_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    return AN.top_renewable_by_year(_wh(spark, input_dir).star(), P.top_n)


def latest_group_breakdown(spark: SparkSession, input_dir: str) -> DataFrame:
    return AN.group_breakdown(_latest(_wh(spark, input_dir)))


def solar_threshold_cohorts(spark: SparkSession, input_dir: str) -> DataFrame:
    return AN.solar_cohorts(_wh(spark, input_dir).star(), P.cohort_threshold)


def solar_cohort_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    return AN.solar_retention(_wh(spark, input_dir).star(), P.cohort_threshold)


def renewable_share_kpi(spark: SparkSession, input_dir: str) -> DataFrame:
    return AN.renewable_share_kpi(_wh(spark, input_dir).star())


def low_carbon_share_kpi(spark: SparkSession, input_dir: str) -> DataFrame:
    return AN.low_carbon_share_kpi(_wh(spark, input_dir).star())


def gdp_band_renewable_share(spark: SparkSession, input_dir: str) -> DataFrame:
    return AN.gdp_band_renewable_share(_wh(spark, input_dir).star())


def average_source_share(spark: SparkSession, input_dir: str) -> DataFrame:
    return AN.average_source_share(_wh(spark, input_dir).star_of(P.focus_country), P.focus_country)


def share_heatmap_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    return AN.share_heatmap(_wh(spark, input_dir).star_of(P.focus_country), P.focus_country, P.heatmap_years)


def headline_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    return AN.headline_kpis(_latest(_wh(spark, input_dir)))


def approx_headline_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    return AN.headline_kpis(_latest(_wh(spark, input_dir)), approximate=True)


def focus_latest_share(spark: SparkSession, input_dir: str) -> DataFrame:
    wh = _wh(spark, input_dir)
    return AN.focus_latest_share(AN.renewable_share_kpi(wh.star_of(P.focus_country)), wh.fact_years(), P.focus_country)


def dashboard_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    return AN.dashboard_kpis(headline_kpis(spark, input_dir), focus_latest_share(spark, input_dir))


def approx_renewable_share_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    return AN.renewable_share_quantiles(renewable_share_kpi(spark, input_dir))


def decade_group_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    wh = _wh(spark, input_dir)
    star = wh.star().join(F.broadcast(wh.dim_date().select("year", "decade")), "year")
    return AN.decade_group_summary(star)


def population_band_breakdown(spark: SparkSession, input_dir: str) -> DataFrame:
    return AN.population_band_breakdown(_latest(_wh(spark, input_dir)))


def country_latest_year(spark: SparkSession, input_dir: str) -> DataFrame:
    wh = _wh(spark, input_dir)
    return AN.country_latest_year(wh.star(), wh.fact_years())


def yearly_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    wh = _wh(spark, input_dir)
    return AN.yearly_coverage(wh.dim_date(), wh.metrics(), wh.star())


def share_generation_consistency(spark: SparkSession, input_dir: str) -> DataFrame:
    return AN.share_generation_consistency(_wh(spark, input_dir).star())


def share_total_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Country-years whose reported shares do not add up to about 100 percent."""
    return AN.share_total_outliers(_wh(spark, input_dir).observations())


def band_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Band moves between consecutive country versions, per decade."""
    return AN.band_transitions(_wh(spark, input_dir).dim_country())


def gap_filled_source_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Gap-free yearly generation per country and source, missing years estimated from their neighbours."""
    return AN.gap_filled_series(country_source_trend(spark, input_dir))


def generation_growth_leaders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Countries ranked by the growth of their renewable generation over five years."""
    wh = _wh(spark, input_dir)
    return AN.generation_growth(wh.star(), wh.fact_years(), P.growth_years)


def country_mix_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Countries in groups of similar generation mix in the latest year."""
    return AN.country_mix_groups(_latest(_wh(spark, input_dir)), P.mix_groups)


def source_mix_concentration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per year and country, how concentrated generation is on few sources."""
    return AN.mix_concentration(_wh(spark, input_dir).star())


def renewable_share_drivers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per year, what moved the overall renewable share: countries' mixes, their weights, or who reported."""
    return AN.share_drivers(renewable_share_kpi(spark, input_dir))


def generation_outlook(spark: SparkSession, input_dir: str) -> DataFrame:
    """Expected generation per country and source for the coming year, with a range, and for the latest as a test."""
    wh = _wh(spark, input_dir)
    return AN.generation_outlook(wh.star(), wh.fact_years(), P.outlook_history)


def suspect_figures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Delivered figures to query: negative, or a digit out of line with the years around them."""
    return AN.suspect_figures(country_rows(spark, input_dir))


def report_from_stored_warehouse(spark: SparkSession, input_dir: str) -> DataFrame:
    """The report's three charts as one table, read from the stored warehouse.

    A warehouse that an earlier session published is opened, not rebuilt, as long as the panel is the same.
    """
    charts = {
        "line": (entity_source_trend, "source_name", "electricity_twh"),
        "bar": (top_renewable_countries, "country_name", "renewable_twh"),
        "heatmap": (share_heatmap_matrix, "source_name", "electricity_share_pct"),
    }
    rows = [make(spark, input_dir).select(F.lit(chart).alias("chart"), F.col("year").cast("int").alias("year"), F.col(label).alias("label"), F.col(value).alias("value"))
            for chart, (make, label, value) in charts.items()]
    return reduce(DataFrame.unionByName, rows)


# ---------------------------------------------------------------- rollup

ROLLUP = ("dw", "fact_energy_generation_annual_grouped")


def stored_rollup(wh: W.EnergyWarehouse) -> DataFrame:
    """The stored pre-aggregate by year, country name and source group, built on first use."""
    if ROLLUP not in wh._frames and not store.has_table(wh.spark, wh.root, *ROLLUP):
        store.replace_table(AN.annual_rollup(wh.star()), wh.root, *ROLLUP, partition_by=["year"], placed=True)
    return wh.table(*ROLLUP).select("year", "country_name", "source_group", "electricity_twh")


def rollup_latest(wh: W.EnergyWarehouse) -> DataFrame:
    """The rollup's rows of the fact's latest year."""
    years = wh.fact_years()
    return latest_period(stored_rollup(wh), "year", years, AN.fact_year(years))


def annual_group_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    return stored_rollup(_wh(spark, input_dir))


def latest_breakdown_from_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """The latest-year breakdown read from the stored rollup, with no dimension joins."""
    return rollup_latest(_wh(spark, input_dir))


def rollup_star_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    return AN.rollup_reconciliation(latest_group_breakdown(spark, input_dir),
                                    latest_breakdown_from_rollup(spark, input_dir))


# ---------------------------------------------------------------- audits

def row_census(spark: SparkSession, input_dir: str) -> DataFrame:
    wh = _wh(spark, input_dir)
    return Q.row_counts({f"{layer}.{name}": wh.table(layer, name) for layer, name in wh.TABLES})


def null_fact_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    return Q.null_key_counts(_wh(spark, input_dir).fact(), {
        "null_date_key": "date_key", "null_country_key": "country_key", "null_source_key": "source_key"})


def orphan_fact_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    wh = _wh(spark, input_dir)
    return Q.orphan_counts(wh.fact(), [
        ("fact_to_dim_date", "date_key", wh.dim_date(), "date_key", True),
        ("fact_to_dim_country", "country_key", wh.dim_country(), "country_key", False),
        ("fact_to_dim_energy_source", "source_key", wh.dim_source(), "source_key", True),
    ])


def source_control_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    wh = _wh(spark, input_dir)
    return Q.control_totals(wh.fact(), wh.dim_source(), "source_key", ["source_name", "source_group"],
                            "electricity_twh", "total_electricity_twh", 4)


REQUIRED_COLUMNS = {
    "dw.dim_date": W.DATE_COLUMNS,
    "dw.dim_country": W.COUNTRY_COLUMNS,
    "dw.dim_energy_source": ("source_key", "source_code", "source_name", "source_group",
                             "is_renewable", "is_low_carbon"),
    "dw.fact_energy_generation": ("date_key", "country_key", "source_key", "created_at"),
}


def required_null_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    wh = _wh(spark, input_dir)
    tables = {"dw.dim_date": wh.dim_date(), "dw.dim_country": wh.dim_country(),
              "dw.dim_energy_source": wh.dim_source(), "dw.fact_energy_generation": wh.fact()}
    return Q.not_null_violations({n: (tables[n], cols) for n, cols in REQUIRED_COLUMNS.items()})


def source_totals_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per source: generation summed over staged country rows and over the loaded fact."""
    wh = _wh(spark, input_dir)
    rows = W.country_rows(wh.standardized())
    staged = rows.agg(*[F.sum(gen).alias(code) for _, code, _, _, _, _, gen, _ in spec.SOURCES])
    staged = staged.select(F.inline(F.array(*[
        F.struct(F.lit(code).alias("source_code"), F.col(code).alias("staged_twh"))
        for _, code, *_ in spec.SOURCES])))
    fact = (wh.fact().groupBy("source_key").agg(F.sum("electricity_twh").alias("fact_twh"))
            .join(F.broadcast(wh.dim_source().select("source_key", "source_code")), "source_key"))
    return (wh.dim_source().select("source_code").join(staged, "source_code", "left")
            .join(fact.select("source_code", "fact_twh"), "source_code", "left"))
