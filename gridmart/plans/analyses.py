"""Analyses of the electricity star: trends, rankings, breakdowns, cohorts, shares and KPIs.

Each function takes the star (``join_star`` columns) or stored tables and returns
a DataFrame. Countries are grouped by ``country_name`` alone, which merges the
versions and codes of one name. "Latest year" is the greatest year over all fact
rows, taken before any filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmart.functions.values import round_half_away
from gridmart.operators import analytics as A
from gridmart.operators.clusters import group_alike
from gridmart.operators.joins import latest_period
from gridmart.plans import energy_spec as spec
from gridmart.plans.warehouse import join_star

def is_renewable():
    return F.col("source_group") == F.lit(spec.RENEWABLE_GROUP)


def fact_year(fact: DataFrame):
    """The year of a fact row, from its date key (``year * 10000 + 101``)."""
    return (F.col("date_key") / 10000).cast("int")


def latest_fact(fact: DataFrame, years: DataFrame | None = None) -> DataFrame:
    """Fact rows of the greatest date key; a partition filter when the fact is partitioned by it.

    ``years`` may hold the fact's date keys, so that the fact isn't read to find it.
    """
    return latest_period(fact, "date_key", years)


def latest_star(fact: DataFrame, dim_date: DataFrame, dim_country: DataFrame, dim_source: DataFrame,
                years: DataFrame | None = None) -> DataFrame:
    """Star rows of the fact's latest year, filtered on the fact before the joins."""
    return join_star(latest_fact(fact, years), dim_date, dim_country, dim_source)


def entity_source_trend(star: DataFrame, entity: str, sources) -> DataFrame:
    rows = star.where((F.col("country_name") == entity) & F.col("source_name").isin(*sources))
    return A.grouped_sum(rows, ["year", "source_name"], "electricity_twh", "electricity_twh")


def country_source_trend(star: DataFrame) -> DataFrame:
    return A.grouped_sum(star, ["country_name", "year", "source_name"], "electricity_twh", "electricity_twh")


def renewable_by_country(star: DataFrame, by=("year", "country_name")) -> DataFrame:
    return A.grouped_sum(star.where(is_renewable()), list(by), "electricity_twh", "renewable_twh")


def top_renewable_countries(latest: DataFrame, n: int) -> DataFrame:
    ranked = A.top_n(renewable_by_country(latest), [F.col("renewable_twh").desc(), F.col("country_name").asc()], n)
    return ranked.select("year", "country_name", "renewable_twh")


def top_renewable_by_year(star: DataFrame, n: int) -> DataFrame:
    ranked = A.top_n_per_group(renewable_by_country(star), ["year"],
                               [F.col("renewable_twh").desc(), F.col("country_name").asc()], n)
    return ranked.select("year", F.col("rank").cast("int"), "country_name", "renewable_twh")


def group_breakdown(star: DataFrame) -> DataFrame:
    """Generation per year, country name and source group (the rollup's grain)."""
    return A.grouped_sum(star, ["year", "country_name", "source_group"], "electricity_twh", "electricity_twh")


def annual_rollup(star: DataFrame) -> DataFrame:
    """``group_breakdown`` of all years, its rows laid together by year."""
    return A.grouped_sum_by_category(star, ["year", "country_name"], "source_group", spec.SOURCE_GROUPS, "electricity_twh", "electricity_twh", together=["year"])


def solar_rows(star: DataFrame) -> DataFrame:
    return star.where((F.col("source_code") == "solar") & F.col("electricity_share_pct").isNotNull())


def solar_cohorts(star: DataFrame, threshold: float) -> DataFrame:
    return A.threshold_cohorts(solar_rows(star), "country_name", "year", "electricity_share_pct", threshold) \
        .select(F.col("cohort_year").cast("int"), F.col("cohort_size").cast("bigint"))


def solar_retention(star: DataFrame, threshold: float) -> DataFrame:
    return A.cohort_retention(solar_rows(star), "country_name", "year", "electricity_share_pct", threshold)


def renewable_share_kpi(star: DataFrame) -> DataFrame:
    return A.part_of_total(star, ["year", "country_name"], "electricity_twh", is_renewable(),
                           "renewable_twh", "total_modeled_twh", "renewable_share_pct")


def low_carbon_share_kpi(star: DataFrame) -> DataFrame:
    return A.part_of_total(star, ["year", "country_name"], "electricity_twh", F.col("is_low_carbon"),
                           "low_carbon_twh", "total_modeled_twh", "low_carbon_share_pct")


def gdp_band_renewable_share(star: DataFrame) -> DataFrame:
    return A.part_of_total(star, ["year", "gdp_per_capita_band"], "electricity_twh", is_renewable(),
                           "renewable_twh", "total_twh", "renewable_share_pct")


def average_source_share(star: DataFrame, entity: str) -> DataFrame:
    rows = star.where((F.col("country_name") == entity) & F.col("electricity_share_pct").isNotNull())
    return rows.groupBy("year", "source_name").agg(F.avg("electricity_share_pct").alias("electricity_share_pct"))


def share_heatmap(star: DataFrame, entity: str, years: int) -> DataFrame:
    return A.trailing_matrix(average_source_share(star, entity), "source_name", "year",
                             "electricity_share_pct", years)


def headline_kpis(latest: DataFrame, approximate: bool = False) -> DataFrame:
    """One row for the fact's latest year; on an empty fact the year is NULL and countries 0."""
    countries = (F.approx_count_distinct("country_name", 0.01) if approximate
                 else F.count_distinct("country_name"))
    total = F.sum("electricity_twh")
    renewable = F.sum(F.when(is_renewable(), F.col("electricity_twh")).otherwise(F.lit(0.0)))
    return latest.agg(
        F.max("year").alias("year"),
        countries.cast("bigint").alias("countries"),
        total.alias("total_twh"),
        F.try_divide(F.lit(100.0) * renewable, F.when(total != 0, total)).alias("renewable_share"),
    )


def latest_fact_year(fact: DataFrame):
    """Scalar subquery: the fact's latest year (NULL on an empty fact)."""
    return fact.select(F.max(fact_year(fact))).scalar()


def focus_latest_share(kpi: DataFrame, fact: DataFrame, entity: str) -> DataFrame:
    rows = kpi.where((F.col("country_name") == entity) & (F.col("year") == latest_fact_year(fact)))
    return rows.select("year", "country_name", "renewable_share_pct")


def dashboard_kpis(headline: DataFrame, focus: DataFrame) -> DataFrame:
    focus_value = focus.select(F.max("renewable_share_pct")).scalar()
    return headline.select(
        F.col("year").alias("latest_year"), "countries", "total_twh", "renewable_share",
        focus_value.alias("focus_renewable_share_pct"),
    )


def renewable_share_quantiles(kpi: DataFrame) -> DataFrame:
    q = F.percentile_approx("renewable_share_pct", [0.5, 0.9], 10000)
    return kpi.groupBy("year").agg(F.count(F.lit(1)).alias("countries"), q.alias("_q")).select(
        "year", "countries", F.col("_q")[0].alias("median_share"), F.col("_q")[1].alias("p90_share"))


def decade_group_summary(star_with_decade: DataFrame) -> DataFrame:
    return star_with_decade.groupBy("decade", "source_group").agg(
        F.sum("electricity_twh").alias("electricity_twh"),
        F.count_distinct("country_name").alias("countries"),
    )


def population_band_breakdown(latest: DataFrame) -> DataFrame:
    return latest.groupBy("year", "population_band", "source_group").agg(
        F.sum("electricity_twh").alias("electricity_twh"),
        F.count_distinct("country_name").alias("countries"),
    )


def country_latest_year(star: DataFrame, fact: DataFrame) -> DataFrame:
    per_year = A.grouped_sum(star, ["country_name", "year"], "electricity_twh", "electricity_twh")
    last = per_year.groupBy("country_name").agg(
        F.max_by(F.struct("year", "electricity_twh"), "year").alias("_last"))
    return last.select(
        "country_name", F.col("_last.year").alias("last_year"), F.col("_last.electricity_twh").alias("electricity_twh"),
        (latest_fact_year(fact) - F.col("_last.year")).cast("int").alias("years_behind"),
    )


def country_version_changes(dim_country: DataFrame) -> DataFrame:
    current = F.max_by(F.struct("population_band", "gdp_per_capita_band"), F.col("is_current").cast("int"))
    return dim_country.groupBy("country_name", "iso_code").agg(
        F.count(F.lit(1)).alias("versions"), F.min("start_year").alias("first_year"),
        F.max("end_year").alias("last_year"), current.alias("_cur"),
    ).select("country_name", "iso_code", "versions", "first_year", "last_year",
             F.col("_cur.population_band").alias("population_band"),
             F.col("_cur.gdp_per_capita_band").alias("gdp_per_capita_band"))


def yearly_coverage(dim_date: DataFrame, metrics: DataFrame, star: DataFrame) -> DataFrame:
    m = metrics.groupBy("year").agg(F.count_distinct("country_name", "iso_code").alias("metrics_entities"))
    f = star.groupBy("year").agg(F.count_distinct("country_name", "iso_code").alias("fact_entities"),
                                 F.count(F.lit(1)).alias("fact_rows"))
    # The calendar, the metrics years and the fact years are one row per year each.
    return (dim_date.select("year").join(F.broadcast(m), "year", "left").join(F.broadcast(f), "year", "left")
            .select("year", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                              for c in ("metrics_entities", "fact_entities", "fact_rows")]))


def share_generation_consistency(star: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Per source: star rows with a reported share, and those more than ``tolerance`` points off the implied share."""
    # One entity-year holds at most one row per source, so the window partitions are tiny.
    entity_year = Window.partitionBy("country_name", "iso_code", "year")
    checked = (star.withColumn("_total", F.sum("electricity_twh").over(entity_year))
               .where(F.col("electricity_share_pct").isNotNull() & (F.col("_total") > 0)))
    implied = F.lit(100.0) * F.col("electricity_twh") / F.col("_total")
    return checked.groupBy("source_code").agg(
        F.count(F.lit(1)).alias("checked_rows"),
        F.count_if(F.abs(F.col("electricity_share_pct") - implied) > tolerance).alias("inconsistent_rows"),
    )


def gap_filled_series(trend: DataFrame) -> DataFrame:
    """The yearly trend of every country and source with the years between reported ones on a straight line."""
    return A.fill_gaps(trend, ["country_name", "source_name"], "year", "electricity_twh", "is_estimated")


def generation_growth(star: DataFrame, years: DataFrame, span: int) -> DataFrame:
    """Countries ranked by the growth of their renewable generation over the ``span`` years up to the latest.

    A source counts only with rows in both years, so that a missing figure is no
    growth or decline. ``years`` holds the fact's date keys.
    """
    latest = latest_fact_year(years)
    per_source = (star.where(is_renewable() & ((F.col("year") == latest) | (F.col("year") == latest - span)))
                  .groupBy("country_name", "source_code", "year").agg(F.sum("electricity_twh").alias("twh"))
                  .groupBy("country_name", "source_code").agg(
                      F.min_by("twh", "year").alias("base_twh"), F.max_by("twh", "year").alias("latest_twh"),
                      F.min("year").alias("base_year"), F.max("year").alias("latest_year")))
    growth = per_source.where(F.col("base_year") < F.col("latest_year")).groupBy("country_name", "base_year", "latest_year").agg(
        F.sum("base_twh").alias("base_twh"), F.sum("latest_twh").alias("latest_twh"))
    growth = growth.withColumn("growth_twh", round_half_away(F.col("latest_twh") - F.col("base_twh"), 6))
    return A.rank_all(growth, "growth_twh", "growth_rank").select(
        "growth_rank", "country_name", "base_year", "latest_year", "base_twh", "latest_twh", "growth_twh")


SOURCE_CODES = [code for _, code, *_ in spec.SOURCES]


def source_sums() -> list:
    """Generation of each of the nine sources as an aggregate named by its code; 0 without rows."""
    return [F.coalesce(F.sum(F.when(F.col("source_code") == c, F.col("electricity_twh"))), F.lit(0.0)).alias(c) for c in SOURCE_CODES]


def source_mixes(latest: DataFrame) -> DataFrame:
    """Each country's shares of the nine sources; countries without generation or with a negative source are left out."""
    codes = SOURCE_CODES
    sums = latest.groupBy("country_name").agg(*source_sums())
    total = sum((F.col(c) for c in codes), F.lit(0.0))
    sound = sums.where((total > 0) & (F.least(*codes) >= 0))
    return sound.select("country_name", *[(F.col(c) / total).alias(c) for c in codes])


def country_mix_groups(latest: DataFrame, groups: int) -> DataFrame:
    """Countries sorted into groups of similar generation mix."""
    mixes = source_mixes(latest)
    return group_alike(mixes, mixes.columns[1:], groups, "mix_group").select("country_name", "mix_group")


def mix_concentration(star: DataFrame) -> DataFrame:
    """Per year and country with generation, the sum of its sources' squared shares: 1 if one source makes all, 1/9 if all make the same.

    It is null where a source's figure is negative, as the mix then has no shares.
    """
    sums = star.groupBy("year", "country_name").agg(F.sum("electricity_twh").alias("total_twh"), *source_sums())
    squares = sum((F.pow(F.col(c) / F.col("total_twh"), 2) for c in SOURCE_CODES), F.lit(0.0))
    return sums.where("total_twh > 0").select(
        "year", "country_name", "total_twh", F.when(F.least(*SOURCE_CODES) >= 0, squares).alias("concentration"))


def share_drivers(kpi: DataFrame) -> DataFrame:
    """Why the renewable share of all countries together moved from one year to the next, in percentage points.

    ``mix_pp``: countries that reported in both years changed their own shares.
    ``weight_pp``: generation moved between them. ``reporting_pp``: the rest, from
    countries that reported in one of the years only. Every row counts for its own
    year and as the year before of the next, so years meet in one grouping by country.
    """
    figures = F.struct(F.col("total_modeled_twh").alias("t"), F.col("renewable_twh").alias("r"))
    nothing = F.lit(None).cast("struct<t:double,r:double>")
    sides = F.array(F.struct(F.col("year"), nothing.alias("before"), figures.alias("now")),
                    F.struct((F.col("year") + 1).alias("year"), figures.alias("before"), nothing.alias("now")))
    pairs = kpi.select("country_name", F.inline(sides)).groupBy("year", "country_name").agg(
        F.max("before").alias("before"), F.max("now").alias("now"))
    t0, t1 = F.col("before.t"), F.col("now.t")
    r0, r1 = F.col("before.r") / t0, F.col("now.r") / t1
    both = t0.isNotNull() & t1.isNotNull()
    sums = pairs.groupBy("year").agg(
        F.sum(t0).alias("t0"), F.sum(t1).alias("t1"), F.sum("before.r").alias("r0"), F.sum("now.r").alias("r1"),
        F.sum(F.when(both, t0)).alias("common0"), F.sum(F.when(both, t1)).alias("common1"),
        F.sum(t0 * (r1 - r0)).alias("moved0"), F.sum(t1 * (r1 - r0)).alias("moved1"),
        F.sum(t0 * (r1 + r0)).alias("level0"), F.sum(t1 * (r1 + r0)).alias("level1"))
    # The common countries' weights are t0/common0 and t1/common1, so each sum over countries needs only its own divisor.
    share = 100 * F.col("r1") / F.col("t1")
    parts = sums.where("t0 is not null and t1 is not null").select(
        "year", share.alias("share_pct"), (share - 100 * F.col("r0") / F.col("t0")).alias("change_pp"),
        F.coalesce(50 * (F.col("moved0") / F.col("common0") + F.col("moved1") / F.col("common1")), F.lit(0.0)).alias("mix_pp"),
        F.coalesce(50 * (F.col("level1") / F.col("common1") - F.col("level0") / F.col("common0")), F.lit(0.0)).alias("weight_pp"))
    parts = parts.withColumn("reporting_pp", F.col("change_pp") - F.col("mix_pp") - F.col("weight_pp"))
    return parts.select("year", *[round_half_away(F.col(c), 6).alias(c) for c in parts.columns[1:]])


def generation_outlook(star: DataFrame, years: DataFrame, history: int) -> DataFrame:
    """Expected generation per country and source for the year after the fact's latest, and for the latest as a test.

    A series is expected at the mean of the two years before (one, if only that is
    reported), times the median ratio at which its source's figures then came in over
    the ``history`` years before the target. The tenth and ninetieth percentiles of
    those ratios give the range. So each row rests on earlier years alone. Negative
    means count as 0. ``years`` holds the fact's date keys.
    """
    latest = latest_fact_year(years)
    trend = country_source_trend(star.where(F.col("year") >= latest - history - 2))
    series = Window.partitionBy("country_name", "source_name").orderBy("year")
    twh, year = F.col("electricity_twh"), F.col("year")
    earlier = F.when(F.lag("year").over(series) == year - 1, F.lag(twh).over(series))
    known = trend.select(
        "country_name", "source_name", (year + 1).alias("year"),
        F.greatest((twh + F.coalesce(earlier, twh)) / 2, F.lit(0.0)).alias("base"),
        F.when(F.lead("year").over(series) == year + 1, F.lead(twh).over(series)).alias("came"))
    known = known.checkpoint(eager=True)  # both the ratios and the rows are made from it
    targets = F.array(latest, latest + 1)
    past = known.where("base > 0 and came is not null").select(
        "source_name", year.alias("seen"), (F.col("came") / F.col("base")).alias("ratio"), F.explode(targets).alias("year"))
    ratios = past.where((F.col("seen") < year) & (F.col("seen") >= year - history)).groupBy("source_name", "year").agg(
        F.percentile_approx("ratio", [0.1, 0.5, 0.9], 10000).alias("q"))
    # One row per source and target year.
    rows = known.where(year >= latest).join(F.broadcast(ratios), ["source_name", "year"], "left")
    times = lambda k: F.col("base") * F.greatest(F.coalesce(F.col("q")[k], F.lit(1.0)), F.lit(0.0))
    return rows.select("country_name", "source_name", year.cast("int").alias("year"),
                       times(1).alias("expected_twh"), times(0).alias("low_twh"), times(2).alias("high_twh"))


SUSPECT_MEASURES = ("population", "gdp", *[gen for *_, gen, _ in spec.SOURCES])


def suspect_figures(countries: DataFrame, factor: float = 10.0) -> DataFrame:
    """Delivered figures that are negative, or ``factor`` times above or below both neighbouring years of their country."""
    figures = countries.select(*spec.ENTITY_KEYS, "year", *SUSPECT_MEASURES)
    near = A.with_neighbours(figures, spec.ENTITY_KEYS, "year", SUSPECT_MEASURES, "previous_", "next_")
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"), F.col(f"previous_{m}").alias("previous_value"),
                               F.col(f"next_{m}").alias("next_value")) for m in SUSPECT_MEASURES])
    near = near.select(*spec.ENTITY_KEYS, "year", F.inline(cells))
    value, before, after = F.col("value"), F.col("previous_value"), F.col("next_value")
    reason = (F.when(value < 0, "negative")
              .when((F.least(before, after) > 0) & before.isNotNull() & after.isNotNull() & (value >= factor * F.greatest(before, after)), "high")
              .when((value > 0) & before.isNotNull() & after.isNotNull() & (factor * value <= F.least(before, after)), "low"))
    return near.withColumn("reason", reason).where("reason is not null").select(
        *spec.ENTITY_KEYS, "year", "measure", "value", "previous_value", "next_value", "reason").distinct()


def rollup_reconciliation(star_breakdown: DataFrame, rollup_breakdown: DataFrame) -> DataFrame:
    s = star_breakdown.select("country_name", "source_group", F.col("electricity_twh").alias("star_twh"))
    r = rollup_breakdown.select("country_name", "source_group", F.col("electricity_twh").alias("rollup_twh"))
    return s.join(r, ["country_name", "source_group"], "full_outer")



def share_total_outliers(observations: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Country-years whose reported source shares add up to more than ``tolerance`` points off 100.

    Only country-years with at least one reported share are checked; repeated panel
    rows repeat their shares and so show up here too.
    """
    per_year = observations.groupBy("country_name", "iso_code", "year").agg(
        F.count("electricity_share_pct").alias("shares_reported"),
        F.sum("electricity_share_pct").alias("share_total"))
    return per_year.where((F.col("shares_reported") > 0)
                          & (F.abs(F.col("share_total") - F.lit(100.0)) > F.lit(tolerance)))


def band_transitions(dim_country: DataFrame) -> DataFrame:
    """Moves between bands from one country version to the next, per decade of the new version.

    One row per decade, band kind (population or GDP per head), band left and band
    entered, with the number of such moves. Versions of an entity are ordered by
    start year; the window partitions are one entity's versions.
    """
    w = Window.partitionBy("country_name", "iso_code").orderBy("start_year")
    kinds = []
    for kind, col in (("population", "population_band"), ("gdp_per_capita", "gdp_per_capita_band")):
        moved = (dim_country.select("start_year", F.col(col).alias("to_band"),
                                    F.lag(col).over(w).alias("from_band"))
                 .where(F.col("from_band").isNotNull() & (F.col("from_band") != F.col("to_band")))
                 .select((F.floor(F.col("start_year") / 10) * 10).cast("int").alias("decade"),
                         F.lit(kind).alias("band_kind"), "from_band", "to_band"))
        kinds.append(moved)
    return (kinds[0].unionByName(kinds[1])
            .groupBy("decade", "band_kind", "from_band", "to_band")
            .agg(F.count(F.lit(1)).alias("transitions")))
