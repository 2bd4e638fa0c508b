"""Reference SQL (DuckDB dialect) restating what the warehouse queries return.

Each constant is a complete query over the delivered tables registered as views
under their own names (``energy_panel``). They are written independently of the
Spark code, as plain SQL over CTEs, and serve as a cross-check in tests: the same
rules expressed a second way. Surrogate keys are compared through natural keys.
"""

from __future__ import annotations

_NUM = r"""CASE WHEN regexp_full_match({c}, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
  THEN TRY_CAST(regexp_replace({c}, '^\s+|\s+$', '', 'g') AS DOUBLE) END"""

_MEASURES = (
    "population", "gdp",
    "biofuel_electricity", "biofuel_share_elec", "coal_electricity", "coal_share_elec",
    "gas_electricity", "gas_share_elec", "hydro_electricity", "hydro_share_elec",
    "nuclear_electricity", "nuclear_share_elec", "oil_electricity", "oil_share_elec",
    "other_renewable_electricity", "other_renewables_share_elec", "solar_electricity", "solar_share_elec",
    "wind_electricity", "wind_share_elec",
)

# Source classification: key, code, name, group, renewable, low carbon, generation and share columns.
_SOURCES = (
    (1, "solar", "Solar", "Renewable", "true", "true", "solar_electricity", "solar_share_elec"),
    (2, "wind", "Wind", "Renewable", "true", "true", "wind_electricity", "wind_share_elec"),
    (3, "hydro", "Hydro", "Renewable", "true", "true", "hydro_electricity", "hydro_share_elec"),
    (4, "biofuel", "Biofuel", "Renewable", "true", "true", "biofuel_electricity", "biofuel_share_elec"),
    (5, "other_renewable", "Other renewable", "Renewable", "true", "true", "other_renewable_electricity",
     "other_renewables_share_elec"),
    (6, "coal", "Coal", "Fossil", "false", "false", "coal_electricity", "coal_share_elec"),
    (7, "gas", "Gas", "Fossil", "false", "false", "gas_electricity", "gas_share_elec"),
    (8, "oil", "Oil", "Fossil", "false", "false", "oil_electricity", "oil_share_elec"),
    (9, "nuclear", "Nuclear", "Low Carbon", "false", "true", "nuclear_electricity", "nuclear_share_elec"),
)


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ('', 'NA', 'NaN', 'nan') THEN NULL ELSE {c} END"


_CAST_SELECT = ",\n    ".join(
    [f"{_tok('country')} AS country_name", f"{_tok('iso_code')} AS iso_code",
     f"TRY_CAST(round({_NUM.format(c='year')}) AS INTEGER) AS year"]
    + [f"{_NUM.format(c=m)} AS {m}" for m in _MEASURES]
)

_SOURCE_VALUES = ", ".join(
    f"({k}, '{code}', '{name}', '{group}', {ren}, {low})" for k, code, name, group, ren, low, _, _ in _SOURCES
)

_UNPIVOT = "\n  UNION ALL\n  ".join(
    f"SELECT country_name, iso_code, year, '{code}' AS source_code, '{name}' AS source_name, "
    f"{gen} AS electricity_twh, {share} AS electricity_share_pct, population, gdp FROM country_rows "
    f"WHERE {gen} IS NOT NULL OR {share} IS NOT NULL"
    for _, code, name, _, _, _, gen, share in _SOURCES
)

# Staging: cast panel, standardized rows and country rows.
STAGING_CTES = f"""
cast_panel AS (
  SELECT
    {_CAST_SELECT}
  FROM energy_panel
),
standardized AS (SELECT * FROM cast_panel WHERE country_name IS NOT NULL AND year IS NOT NULL),
country_rows AS (SELECT * FROM standardized WHERE iso_code IS NOT NULL AND length(iso_code) = 3)"""

# The whole star: metrics, observations, calendar, country history, fact and star rows.
STAR_CTES = STAGING_CTES + f""",
metrics AS (
  SELECT country_name, iso_code, year, population, gdp,
    CASE WHEN population IS NULL OR population <= 0 THEN 'Unknown'
         WHEN population <= 1000000 THEN 'Até 1 milhão'
         WHEN population <= 10000000 THEN '1 a 10 milhões'
         WHEN population <= 100000000 THEN '10 a 100 milhões'
         ELSE 'Acima de 100 milhões' END AS population_band,
    CASE WHEN NOT (gdp > 0 AND population > 0) OR gdp IS NULL OR population IS NULL THEN 'Unknown'
         WHEN gdp / population < 5000 THEN 'Baixo'
         WHEN gdp / population < 20000 THEN 'Médio'
         ELSE 'Alto' END AS gdp_per_capita_band,
    CASE WHEN gdp > 0 AND population > 0 THEN gdp / population END AS gdp_per_capita
  FROM (SELECT DISTINCT country_name, iso_code, year, population, gdp FROM country_rows)
),
observations AS (
  {_UNPIVOT}
),
sources(source_key, source_code, source_name, source_group, is_renewable, is_low_carbon) AS (
  VALUES {_SOURCE_VALUES}
),
dates AS (
  SELECT CAST(y * 10000 + 101 AS INTEGER) AS date_key, CAST(y AS INTEGER) AS year,
         CAST(floor(y / 10) * 10 AS INTEGER) AS decade, make_date(CAST(y AS INTEGER), 1, 1) AS year_start_date,
         y = 2026 AS is_current_year, y = hi AS is_latest_dataset_year
  FROM (SELECT min(year) AS lo, max(year) AS hi FROM metrics) b,
       LATERAL (SELECT unnest(generate_series(b.lo, greatest(b.hi, 2026))) AS y) g
  WHERE b.lo IS NOT NULL
),
flags AS (
  SELECT *, CASE WHEN lag(population_band) OVER w IS NULL
                   OR lag(population_band) OVER w <> population_band
                   OR lag(gdp_per_capita_band) OVER w <> gdp_per_capita_band THEN 1 ELSE 0 END AS f
  FROM metrics WINDOW w AS (PARTITION BY country_name, iso_code ORDER BY year)
),
runs AS (
  SELECT *, sum(f) OVER (PARTITION BY country_name, iso_code ORDER BY year
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
  FROM flags
),
ranges AS (
  SELECT country_name, iso_code, population_band, gdp_per_capita_band, min(year) AS start_year,
         max(year) AS end_year
  FROM runs GROUP BY country_name, iso_code, v, population_band, gdp_per_capita_band
),
dim_country AS (
  SELECT CAST(row_number() OVER (ORDER BY country_name, iso_code, start_year, end_year) AS BIGINT) AS country_key,
         country_name, iso_code, population_band, gdp_per_capita_band, start_year, end_year,
         row_number() OVER (PARTITION BY country_name, iso_code ORDER BY end_year DESC, start_year DESC) = 1
           AS is_current
  FROM ranges
),
fact AS (
  SELECT CAST(o.year * 10000 + 101 AS INTEGER) AS date_key, d.country_key, s.source_key,
         o.electricity_twh, o.electricity_share_pct, o.population, o.gdp,
         o.country_name, o.iso_code, o.year, o.source_code
  FROM observations o
  JOIN dim_country d ON o.country_name = d.country_name AND o.iso_code = d.iso_code
                    AND o.year BETWEEN d.start_year AND d.end_year
  JOIN sources s ON s.source_code = o.source_code
  WHERE o.electricity_twh IS NOT NULL
),
star AS (
  SELECT t.year, c.country_name, c.iso_code, c.population_band, c.gdp_per_capita_band,
         s.source_code, s.source_name, s.source_group, s.is_renewable, s.is_low_carbon,
         f.electricity_twh, f.electricity_share_pct
  FROM fact f JOIN dates t ON f.date_key = t.date_key
              JOIN dim_country c ON f.country_key = c.country_key
              JOIN sources s ON f.source_key = s.source_key
),
latest AS (SELECT * FROM star WHERE year = (SELECT max(year) FROM fact))"""


def _q(ctes: str, body: str) -> str:
    return f"WITH {ctes.strip()}\n{body.strip()}\n"


CAST_PANEL = _q(STAGING_CTES, "SELECT * FROM cast_panel")
STANDARDIZED_PANEL = _q(STAGING_CTES, "SELECT * FROM standardized")
COUNTRY_ROWS = _q(STAGING_CTES, "SELECT * FROM country_rows")
COUNTRY_YEAR_METRICS = _q(STAR_CTES, "SELECT * FROM metrics")
SOURCE_OBSERVATIONS = _q(STAR_CTES, "SELECT * FROM observations")
DATE_DIMENSION = _q(STAR_CTES, "SELECT * FROM dates")
COUNTRY_DIMENSION = _q(STAR_CTES, "SELECT * FROM dim_country")
STAR_ROWS = _q(STAR_CTES, "SELECT * FROM star")
LATEST_YEAR_ROWS = _q(STAR_CTES, "SELECT * FROM latest")
GENERATION_FACT_BY_NATURAL_KEY = _q(STAR_CTES, """
SELECT country_name, iso_code, year, source_code, electricity_twh, electricity_share_pct, population, gdp
FROM fact""")

FOCUS_SOURCE_TREND = _q(STAR_CTES, """
SELECT year, source_name, sum(electricity_twh) AS electricity_twh FROM star
WHERE country_name = 'Loka' AND source_name IN ('Solar', 'Wind', 'Hydro')
GROUP BY year, source_name""")

TOP_RENEWABLE_COUNTRIES = _q(STAR_CTES, """
SELECT year, country_name, sum(electricity_twh) AS renewable_twh FROM latest
WHERE source_group = 'Renewable' GROUP BY year, country_name
ORDER BY renewable_twh DESC, country_name LIMIT 10""")

LATEST_GROUP_BREAKDOWN = _q(STAR_CTES, """
SELECT year, country_name, source_group, sum(electricity_twh) AS electricity_twh FROM latest
GROUP BY year, country_name, source_group""")

SOLAR_COHORTS_CTES = STAR_CTES + """,
solar AS (SELECT country_name, year, max(CASE WHEN electricity_share_pct >= 1 THEN 1 ELSE 0 END) AS hit
          FROM star WHERE source_code = 'solar' AND electricity_share_pct IS NOT NULL
          GROUP BY country_name, year),
members AS (SELECT country_name, min(year) AS cohort_year FROM solar WHERE hit = 1 GROUP BY country_name),
sizes AS (SELECT cohort_year, count(*) AS cohort_size FROM members GROUP BY cohort_year)"""

SOLAR_THRESHOLD_COHORTS = _q(SOLAR_COHORTS_CTES, """
SELECT CAST(cohort_year AS INTEGER) AS cohort_year, CAST(cohort_size AS BIGINT) AS cohort_size FROM sizes""")

SOLAR_COHORT_RETENTION = _q(SOLAR_COHORTS_CTES, """
SELECT CAST(m.cohort_year AS INTEGER) AS cohort_year, CAST(s.year - m.cohort_year AS INTEGER) AS years_since_threshold,
       CAST(z.cohort_size AS BIGINT) AS cohort_size, CAST(sum(s.hit) AS BIGINT) AS retained_countries,
       round(100.0 * sum(s.hit) / z.cohort_size, 2) AS retention_pct
FROM solar s JOIN members m ON s.country_name = m.country_name AND s.year >= m.cohort_year
JOIN sizes z ON z.cohort_year = m.cohort_year
GROUP BY m.cohort_year, s.year - m.cohort_year, z.cohort_size""")

RENEWABLE_SHARE_KPI = _q(STAR_CTES, """
SELECT year, country_name,
       coalesce(sum(CASE WHEN source_group = 'Renewable' THEN electricity_twh END), 0.0) AS renewable_twh,
       sum(electricity_twh) AS total_modeled_twh,
       round(100.0 * coalesce(sum(CASE WHEN source_group = 'Renewable' THEN electricity_twh END), 0.0)
             / sum(electricity_twh), 2) AS renewable_share_pct
FROM star GROUP BY year, country_name HAVING sum(electricity_twh) > 0""")

LOW_CARBON_SHARE_KPI = _q(STAR_CTES, """
SELECT year, country_name,
       coalesce(sum(CASE WHEN is_low_carbon THEN electricity_twh END), 0.0) AS low_carbon_twh,
       sum(electricity_twh) AS total_modeled_twh,
       round(100.0 * coalesce(sum(CASE WHEN is_low_carbon THEN electricity_twh END), 0.0)
             / sum(electricity_twh), 2) AS low_carbon_share_pct
FROM star GROUP BY year, country_name HAVING sum(electricity_twh) > 0""")

GDP_BAND_RENEWABLE_SHARE = _q(STAR_CTES, """
SELECT year, gdp_per_capita_band,
       coalesce(sum(CASE WHEN source_group = 'Renewable' THEN electricity_twh END), 0.0) AS renewable_twh,
       sum(electricity_twh) AS total_twh,
       round(100.0 * coalesce(sum(CASE WHEN source_group = 'Renewable' THEN electricity_twh END), 0.0)
             / sum(electricity_twh), 2) AS renewable_share_pct
FROM star GROUP BY year, gdp_per_capita_band HAVING sum(electricity_twh) > 0""")

FOCUS_AVERAGE_SHARE = _q(STAR_CTES, """
SELECT year, source_name, avg(electricity_share_pct) AS electricity_share_pct FROM star
WHERE country_name = 'Loka' AND electricity_share_pct IS NOT NULL GROUP BY year, source_name""")

FOCUS_SHARE_HEATMAP = _q(STAR_CTES + """,
avg_share AS (SELECT year, source_name, avg(electricity_share_pct) AS v FROM star
              WHERE country_name = 'Loka' AND electricity_share_pct IS NOT NULL GROUP BY year, source_name),
inside AS (SELECT * FROM avg_share WHERE year >= (SELECT max(year) FROM avg_share) - 29)""", """
SELECT y.year, s.source_name, coalesce(i.v, 0.0) AS electricity_share_pct
FROM (SELECT DISTINCT year FROM inside) y CROSS JOIN (SELECT DISTINCT source_name FROM inside) s
LEFT JOIN inside i ON i.year = y.year AND i.source_name = s.source_name""")

HEADLINE_KPIS = _q(STAR_CTES, """
SELECT (SELECT max(year) FROM fact) AS year, count(DISTINCT country_name) AS countries,
       sum(electricity_twh) AS total_twh,
       100.0 * sum(CASE WHEN source_group = 'Renewable' THEN electricity_twh ELSE 0.0 END)
         / nullif(sum(electricity_twh), 0) AS renewable_share
FROM latest""")

COUNTRY_SOURCE_TREND = _q(STAR_CTES, """
SELECT country_name, year, source_name, sum(electricity_twh) AS electricity_twh FROM star
GROUP BY country_name, year, source_name""")

DECADE_GROUP_SUMMARY = _q(STAR_CTES, """
SELECT d.decade, s.source_group, sum(s.electricity_twh) AS electricity_twh,
       count(DISTINCT s.country_name) AS countries
FROM star s JOIN dates d ON d.year = s.year GROUP BY d.decade, s.source_group""")

POPULATION_BAND_BREAKDOWN = _q(STAR_CTES, """
SELECT year, population_band, source_group, sum(electricity_twh) AS electricity_twh,
       count(DISTINCT country_name) AS countries
FROM latest GROUP BY year, population_band, source_group""")

COUNTRY_LATEST_YEAR = _q(STAR_CTES + """,
per_year AS (SELECT country_name, year, sum(electricity_twh) AS t FROM star GROUP BY country_name, year),
last AS (SELECT country_name, max(year) AS last_year FROM per_year GROUP BY country_name)""", """
SELECT l.country_name, l.last_year, p.t AS electricity_twh,
       CAST((SELECT max(year) FROM fact) - l.last_year AS INTEGER) AS years_behind
FROM last l JOIN per_year p ON p.country_name = l.country_name AND p.year = l.last_year""")

TOP_RENEWABLE_BY_YEAR = _q(STAR_CTES + """,
r AS (SELECT year, country_name, sum(electricity_twh) AS renewable_twh FROM star
      WHERE source_group = 'Renewable' GROUP BY year, country_name)""", """
SELECT year, CAST(rn AS INTEGER) AS rank, country_name, renewable_twh FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY renewable_twh DESC, country_name) AS rn FROM r)
WHERE rn <= 10""")

ANNUAL_GROUP_ROLLUP = _q(STAR_CTES, """
SELECT year, country_name, source_group, sum(electricity_twh) AS electricity_twh FROM star
GROUP BY year, country_name, source_group""")

SOURCE_CONTROL_TOTALS = _q(STAR_CTES, """
SELECT s.source_name, s.source_group, round(sum(f.electricity_twh), 4) AS total_electricity_twh
FROM fact f JOIN sources s ON s.source_key = f.source_key GROUP BY s.source_name, s.source_group""")

ROW_CENSUS = _q(STAR_CTES, """
SELECT 'stg.energy_raw' AS object_name, count(*) AS row_count FROM energy_panel
UNION ALL SELECT 'stg.energy_standardized', count(*) FROM standardized
UNION ALL SELECT 'oltp.country_year_metrics', count(*) FROM metrics
UNION ALL SELECT 'oltp.energy_source_observations', count(*) FROM observations
UNION ALL SELECT 'dw.dim_date', count(*) FROM dates
UNION ALL SELECT 'dw.dim_country', count(*) FROM dim_country
UNION ALL SELECT 'dw.dim_energy_source', count(*) FROM sources
UNION ALL SELECT 'dw.fact_energy_generation', count(*) FROM fact""")

COUNTRY_VERSION_CHANGES = _q(STAR_CTES, """
SELECT country_name, iso_code, count(*) AS versions, min(start_year) AS first_year, max(end_year) AS last_year,
       max(CASE WHEN is_current THEN population_band END) AS population_band,
       max(CASE WHEN is_current THEN gdp_per_capita_band END) AS gdp_per_capita_band
FROM dim_country GROUP BY country_name, iso_code""")

YEARLY_COVERAGE = _q(STAR_CTES, """
SELECT d.year,
  CAST(coalesce((SELECT count(DISTINCT (m.country_name, m.iso_code)) FROM metrics m WHERE m.year = d.year), 0) AS BIGINT)
    AS metrics_entities,
  CAST(coalesce((SELECT count(DISTINCT (f.country_name, f.iso_code)) FROM fact f WHERE f.year = d.year), 0) AS BIGINT)
    AS fact_entities,
  CAST(coalesce((SELECT count(*) FROM fact f WHERE f.year = d.year), 0) AS BIGINT) AS fact_rows
FROM dates d""")

SHARE_GENERATION_CONSISTENCY = _q(STAR_CTES + """,
totals AS (SELECT country_name, iso_code, year, sum(electricity_twh) AS t FROM fact GROUP BY 1, 2, 3)""", """
SELECT f.source_code, count(*) AS checked_rows,
       count(*) FILTER (WHERE abs(f.electricity_share_pct - 100.0 * f.electricity_twh / t.t) > 1) AS inconsistent_rows
FROM fact f JOIN totals t USING (country_name, iso_code, year)
WHERE f.electricity_share_pct IS NOT NULL AND t.t > 0 GROUP BY f.source_code""")

STAGING_DROP_CENSUS = _q(STAR_CTES, """
SELECT 'read' AS step_name, count(*) AS row_count FROM cast_panel
UNION ALL SELECT 'no_country', count(*) FROM cast_panel WHERE country_name IS NULL
UNION ALL SELECT 'bad_year', count(*) FROM cast_panel WHERE country_name IS NOT NULL AND year IS NULL
UNION ALL SELECT 'standardized', count(*) FROM standardized
UNION ALL SELECT 'not_country_code', count(*) FROM standardized WHERE iso_code IS NULL OR length(iso_code) <> 3
UNION ALL SELECT 'country_rows', count(*) FROM country_rows
UNION ALL SELECT 'metrics', count(*) FROM metrics""")

EXCLUDED_ENTITIES = _q(STAGING_CTES, """
SELECT country_name, count(*) AS rows, count(DISTINCT iso_code) AS codes, min(year) AS first_year,
       max(year) AS last_year
FROM standardized WHERE iso_code IS NULL OR length(iso_code) <> 3 GROUP BY country_name""")

NAME_VARIANT_CONFLICTS = _q(STAGING_CTES, r"""
SELECT lower(regexp_replace(country_name, '^\s+|\s+$', '', 'g')) AS folded_name,
       count(DISTINCT country_name) AS variants, count(*) AS rows
FROM country_rows GROUP BY 1 HAVING count(DISTINCT country_name) >= 2""")

_PANEL_COLUMNS = ("country", "iso_code", "year") + _MEASURES[:2] + _MEASURES[2:] + ("demand_twh_est", "notes")

DUPLICATE_PANEL_ROWS = f"""
SELECT country, iso_code, year, count(*) AS copies FROM energy_panel
GROUP BY {", ".join(_PANEL_COLUMNS)} HAVING count(*) > 1
"""

SOURCE_TOTALS_RECONCILIATION = _q(STAR_CTES, """
SELECT s.source_code,
  (SELECT sum(o.electricity_twh) FROM observations o WHERE o.source_code = s.source_code) AS staged_twh,
  (SELECT sum(f.electricity_twh) FROM fact f WHERE f.source_key = s.source_key) AS fact_twh
FROM sources s""")

POPULATION_BAND = _q(STAR_CTES, """
SELECT c.country_name, c.iso_code, c.year, c.population,
  CASE WHEN c.population IS NULL OR c.population <= 0 THEN 'Unknown'
       WHEN c.population <= 1000000 THEN 'Até 1 milhão' WHEN c.population <= 10000000 THEN '1 a 10 milhões'
       WHEN c.population <= 100000000 THEN '10 a 100 milhões' ELSE 'Acima de 100 milhões' END AS population_band
FROM country_rows c""")

GDP_PER_CAPITA = _q(STAGING_CTES, """
SELECT country_name, iso_code, year, population, gdp,
       CASE WHEN gdp > 0 AND population > 0 THEN gdp / population END AS gdp_per_capita
FROM country_rows""")

GDP_PER_CAPITA_BAND = _q(STAGING_CTES, """
SELECT country_name, iso_code, year, population, gdp,
  CASE WHEN gdp IS NULL OR population IS NULL OR gdp <= 0 OR population <= 0 THEN 'Unknown'
       WHEN gdp / population < 5000 THEN 'Baixo' WHEN gdp / population < 20000 THEN 'Médio' ELSE 'Alto' END
    AS gdp_per_capita_band
FROM country_rows""")

BAND_CHANGE_FLAGS = _q(STAR_CTES, """
SELECT country_name, iso_code, year, population_band, gdp_per_capita_band, CAST(f AS INTEGER) AS new_version_flag
FROM flags""")

VERSION_NUMBERS = _q(STAR_CTES, """
SELECT country_name, iso_code, year, population_band, gdp_per_capita_band, CAST(f AS INTEGER) AS new_version_flag,
       CAST(v AS INTEGER) AS version_number
FROM runs""")

VALIDITY_RANGES = _q(STAR_CTES, "SELECT * FROM ranges")

COUNTRY_SURROGATE_KEYS = _q(STAR_CTES, """
SELECT country_key, country_name, iso_code, population_band, gdp_per_capita_band, start_year, end_year
FROM dim_country""")

CURRENT_VERSIONS = _q(STAR_CTES, """
SELECT country_name, iso_code, population_band, gdp_per_capita_band, start_year, end_year, is_current
FROM dim_country""")

POINT_IN_TIME_COUNTRY = _q(STAR_CTES, """
SELECT o.country_name, o.iso_code, o.year, o.source_code, d.country_key
FROM observations o JOIN dim_country d ON o.country_name = d.country_name AND o.iso_code = d.iso_code
 AND o.year BETWEEN d.start_year AND d.end_year""")

GENERATION_FACT = _q(STAR_CTES, """
SELECT date_key, country_key, CAST(source_key AS INTEGER) AS source_key, electricity_twh, electricity_share_pct,
       population, gdp, TIMESTAMP '2026-06-30 00:00:00' AS created_at
FROM fact""")

NULL_FACT_KEYS = _q(STAR_CTES, """
SELECT sum(CASE WHEN date_key IS NULL THEN 1 ELSE 0 END) AS null_date_key,
       sum(CASE WHEN country_key IS NULL THEN 1 ELSE 0 END) AS null_country_key,
       sum(CASE WHEN source_key IS NULL THEN 1 ELSE 0 END) AS null_source_key
FROM fact""")

DUPLICATE_UPDATE_MESSAGES = """
SELECT update_id, count(*) AS copies FROM panel_updates GROUP BY update_id HAVING count(*) > 1
"""

UPDATE_LATENESS_PROFILE = """
SELECT CAST(received_at AS DATE) AS received_date, count(DISTINCT update_id) AS messages,
       count(DISTINCT CASE WHEN received_at - published_at > INTERVAL 24 HOUR THEN update_id END) AS late_messages,
       CAST(floor(max(epoch_us(received_at) - epoch_us(published_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM panel_updates GROUP BY 1
"""

MERGED_PANEL = f"""
WITH {STAGING_CTES.strip()},
upd AS (
  SELECT update_id, published_at,
    {_CAST_SELECT}
  FROM (SELECT DISTINCT * FROM panel_updates)
),
upd_std AS (SELECT * FROM upd WHERE country_name IS NOT NULL AND year IS NOT NULL),
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY country_name, iso_code, year
                                 ORDER BY published_at DESC, update_id DESC) AS rn FROM upd_std) WHERE rn = 1
)
SELECT s.*, CAST(NULL AS BIGINT) AS update_id FROM standardized s
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.country_name = s.country_name
                  AND w.iso_code IS NOT DISTINCT FROM s.iso_code AND w.year = s.year)
UNION ALL
SELECT * EXCLUDE (published_at, update_id), update_id FROM winners
"""

# CSV deliveries: records split by standard quoting, aligned to their file's header by name.
_CSV_CTES = r"""
parsed AS (
  SELECT file_name, line_no, line,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                        lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                  THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS vals
  FROM panel_csv_lines
),
headers AS (SELECT file_name, vals AS header FROM parsed WHERE line_no = 1),
records AS (
  SELECT p.file_name, p.line_no, p.line, p.vals, h.header, len(p.vals) AS found, len(h.header) AS expected
  FROM parsed p JOIN headers h USING (file_name) WHERE p.line_no > 1
)"""


def _csv_field(name: str) -> str:
    return (f"nullif(CASE WHEN list_position(header, '{name}') IS NOT NULL "
            f"THEN vals[list_position(header, '{name}')] END, '') AS {name}")


READ_CSV_RECORDS = f"""
WITH {_CSV_CTES.strip()}
SELECT file_name, line_no, CAST(found AS INTEGER) AS field_count, {_csv_field('country')}, {_csv_field('iso_code')},
       {_csv_field('year')}
FROM records WHERE found = expected
"""

MALFORMED_CSV_RECORDS = f"""
WITH {_CSV_CTES.strip()}
SELECT file_name, line_no, CAST(expected AS INTEGER) AS expected_fields, CAST(found AS INTEGER) AS found_fields, line
FROM records WHERE found <> expected
"""

_PANEL_USED = _PANEL_COLUMNS[:23]

ALIGNED_CSV_RECORDS = f"""
WITH {_CSV_CTES.strip()}
SELECT file_name, line_no, {", ".join(_csv_field(c) for c in _PANEL_USED)}
FROM records WHERE found = expected
"""

CSV_LAYOUT_CENSUS = f"""
WITH {_CSV_CTES.strip()},
counts AS (SELECT file_name, count(*) AS n FROM panel_csv_lines WHERE line_no > 1 GROUP BY file_name)
SELECT h.file_name, CAST(len(h.header) AS INTEGER) AS header_fields, coalesce(c.n, 0) AS data_records,
       array_to_string(list_filter([{", ".join(f"'{c}'" for c in _PANEL_USED)}],
                                   lambda x: NOT list_contains(h.header, x)), ',') AS missing_columns,
       array_to_string(list_filter(h.header, lambda x: NOT list_contains([{", ".join(f"'{c}'" for c in _PANEL_USED)}], x)),
                       ',') AS extra_columns
FROM headers h LEFT JOIN counts c USING (file_name)
"""

_NULLED = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i} AS pos, CASE WHEN {c} IN ('', 'NA', 'NaN', 'nan') THEN NULL ELSE {c} END AS v "
    f"FROM energy_panel" for i, c in enumerate(_PANEL_COLUMNS)
)

INFERRED_COLUMN_TYPES = rf"""
WITH vals AS ({_NULLED})
SELECT column_name,
  CASE WHEN count(v) = 0 THEN 'string'
       WHEN count(v) FILTER (WHERE NOT (regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL)) = 0
         THEN 'bigint'
       WHEN count(v) FILTER (WHERE NOT regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0
         THEN 'double'
       ELSE 'string' END AS inferred_type,
  count(v) AS non_null_values
FROM vals GROUP BY column_name, pos
"""

SHARE_TOTAL_OUTLIERS = _q(STAR_CTES, """
SELECT country_name, iso_code, year, count(electricity_share_pct) AS shares_reported,
       sum(electricity_share_pct) AS share_total
FROM observations GROUP BY country_name, iso_code, year
HAVING count(electricity_share_pct) > 0 AND abs(sum(electricity_share_pct) - 100.0) > 1.0""")

BAND_TRANSITIONS = _q(STAR_CTES + """,
moves AS (
  SELECT start_year, 'population' AS band_kind, population_band AS to_band,
         lag(population_band) OVER (PARTITION BY country_name, iso_code ORDER BY start_year) AS from_band
  FROM dim_country
  UNION ALL
  SELECT start_year, 'gdp_per_capita', gdp_per_capita_band,
         lag(gdp_per_capita_band) OVER (PARTITION BY country_name, iso_code ORDER BY start_year)
  FROM dim_country
)""", """
SELECT CAST(floor(start_year / 10) * 10 AS INTEGER) AS decade, band_kind, from_band, to_band, count(*) AS transitions
FROM moves WHERE from_band IS NOT NULL AND from_band <> to_band GROUP BY 1, 2, 3, 4""")

# The warehouse rules over the merged panel (revisions applied) instead of the bulk panel.
_MERGED_BODY = MERGED_PANEL.strip()[len("WITH "):]
_MERGED_CTES = _MERGED_BODY[:_MERGED_BODY.index("\nSELECT s.*")]
_MERGED_SELECT = _MERGED_BODY[_MERGED_BODY.index("\nSELECT s.*"):]
_STAR_AFTER_STAGING = STAR_CTES[len(STAGING_CTES):].replace("FROM country_rows", "FROM merged_country_rows")
MERGED_STAR_CTES = (
    _MERGED_CTES + ",\nmerged AS (" + _MERGED_SELECT + "\n),\n"
    + "merged_country_rows AS (SELECT * EXCLUDE (update_id) FROM merged "
    + "WHERE iso_code IS NOT NULL AND length(iso_code) = 3)" + _STAR_AFTER_STAGING
)

COUNTRY_DIMENSION_AFTER_UPDATES = _q(MERGED_STAR_CTES, "SELECT * FROM dim_country")
MERGED_FACT_BY_NATURAL_KEY = _q(MERGED_STAR_CTES, """
SELECT country_name, iso_code, year, source_code, electricity_twh, electricity_share_pct, population, gdp
FROM fact""")
MERGED_LATEST_GROUP_BREAKDOWN = _q(MERGED_STAR_CTES, """
SELECT year, country_name, source_group, sum(electricity_twh) AS electricity_twh FROM latest
GROUP BY year, country_name, source_group""")

FOCUS_LATEST_SHARE = _q(STAR_CTES + """,
kpi AS (
  SELECT year, country_name,
         round(100.0 * coalesce(sum(CASE WHEN source_group = 'Renewable' THEN electricity_twh END), 0.0)
               / sum(electricity_twh), 2) AS renewable_share_pct
  FROM star GROUP BY year, country_name HAVING sum(electricity_twh) > 0
)""", """
SELECT year, country_name, renewable_share_pct FROM kpi
WHERE country_name = 'Loka' AND year = (SELECT max(year) FROM fact)""")

DASHBOARD_KPIS = _q(STAR_CTES + """,
kpi AS (
  SELECT year, country_name,
         round(100.0 * coalesce(sum(CASE WHEN source_group = 'Renewable' THEN electricity_twh END), 0.0)
               / sum(electricity_twh), 2) AS renewable_share_pct
  FROM star GROUP BY year, country_name HAVING sum(electricity_twh) > 0
),
head AS (
  SELECT (SELECT max(year) FROM fact) AS latest_year, count(DISTINCT country_name) AS countries,
         sum(electricity_twh) AS total_twh,
         100.0 * sum(CASE WHEN source_group = 'Renewable' THEN electricity_twh ELSE 0.0 END)
           / nullif(sum(electricity_twh), 0) AS renewable_share
  FROM latest
)""", """
SELECT h.*, (SELECT renewable_share_pct FROM kpi WHERE country_name = 'Loka'
             AND year = (SELECT max(year) FROM fact)) AS focus_renewable_share_pct
FROM head h""")

NULL_TOKENS = "SELECT " + ", ".join(
    f"CASE WHEN {c} IN ('', 'NA', 'NaN', 'nan') THEN NULL ELSE {c} END AS {c}" for c in _PANEL_COLUMNS
) + " FROM energy_panel"

SOURCE_COVERAGE_AUDIT = _q(STAGING_CTES, " UNION ALL ".join(
    f"SELECT '{code}' AS source_code, "
    f"count(*) FILTER (WHERE {gen} IS NOT NULL AND {share} IS NOT NULL) AS both, "
    f"count(*) FILTER (WHERE {gen} IS NOT NULL AND {share} IS NULL) AS generation_only, "
    f"count(*) FILTER (WHERE {gen} IS NULL AND {share} IS NOT NULL) AS share_only, "
    f"count(*) FILTER (WHERE {gen} IS NULL AND {share} IS NULL) AS neither FROM country_rows"
    for _, code, _, _, _, _, gen, share in _SOURCES))

ORPHAN_FACT_ROWS = _q(STAR_CTES, """
SELECT 'fact_to_dim_date' AS relationship_name,
       count(*) FILTER (WHERE date_key IS NULL OR date_key NOT IN (SELECT date_key FROM dates)) AS orphan_rows FROM fact
UNION ALL SELECT 'fact_to_dim_country',
       count(*) FILTER (WHERE country_key IS NULL OR country_key NOT IN (SELECT country_key FROM dim_country)) FROM fact
UNION ALL SELECT 'fact_to_dim_energy_source',
       count(*) FILTER (WHERE source_key IS NULL OR source_key NOT IN (SELECT source_key FROM sources)) FROM fact""")

_REQUIRED = (
    ("dw.dim_date", "dates", ("date_key", "year", "decade", "year_start_date", "is_current_year",
                              "is_latest_dataset_year")),
    ("dw.dim_country", "dim_country", ("country_key", "country_name", "iso_code", "population_band",
                                       "gdp_per_capita_band", "start_year", "end_year", "is_current")),
    ("dw.dim_energy_source", "sources", ("source_key", "source_code", "source_name", "source_group",
                                         "is_renewable", "is_low_carbon")),
    ("dw.fact_energy_generation", "fact", ("date_key", "country_key", "source_key")),
)

REQUIRED_NULL_COUNTS = _q(STAR_CTES, " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {v}"
     for t, v, cols in _REQUIRED for c in cols]
    + ["SELECT 'dw.fact_energy_generation', 'created_at', 0 FROM (SELECT 1)"]))

ROLLUP_STAR_RECONCILIATION = _q(STAR_CTES + """,
b AS (SELECT country_name, source_group, sum(electricity_twh) AS t FROM latest GROUP BY 1, 2)""", """
SELECT country_name, source_group, t AS star_twh, t AS rollup_twh FROM b""")

HOURLY_UPDATE_COUNTS = """
SELECT date_trunc('hour', published_at) AS window_start, count(DISTINCT update_id) AS messages,
       count(DISTINCT (coalesce(country, chr(0)), coalesce(iso_code, chr(0)), coalesce(year, chr(0))))
         AS entity_years
FROM panel_updates GROUP BY 1
"""

STAGED_CSV_DELIVERIES = f"""
WITH {_CSV_CTES.strip()},
aligned AS (SELECT {", ".join(_csv_field(c) for c in _PANEL_USED)} FROM records WHERE found = expected),
cast_rows AS (SELECT {_CAST_SELECT} FROM aligned)
SELECT * FROM cast_rows WHERE country_name IS NOT NULL AND year IS NOT NULL
"""

DUPLICATE_GRAIN_KEYS = f"""
WITH {_CSV_CTES.strip()},
aligned AS (SELECT {", ".join(_csv_field(c) for c in _PANEL_USED)} FROM records WHERE found = expected),
cast_rows AS (SELECT {_CAST_SELECT} FROM aligned),
country_rows AS (SELECT * FROM cast_rows WHERE country_name IS NOT NULL AND year IS NOT NULL
                 AND iso_code IS NOT NULL AND length(iso_code) = 3),
obs AS ({" UNION ALL ".join(f"SELECT country_name, iso_code, year, '{code}' AS source_code FROM country_rows WHERE {gen} IS NOT NULL" for _, code, _, _, _, _, gen, _ in _SOURCES)})
SELECT country_name, iso_code, year, source_code, count(*) AS rows FROM obs GROUP BY ALL HAVING count(*) > 1
"""

GRAIN_REPEATS = _q(STAR_CTES, """
SELECT (SELECT count(*) FROM (SELECT 1 FROM metrics GROUP BY country_name, iso_code, year HAVING count(*) > 1))
     + (SELECT count(*) FROM (SELECT 1 FROM observations WHERE electricity_twh IS NOT NULL
                              GROUP BY country_name, iso_code, year, source_code HAVING count(*) > 1)) AS repeats""")

_EXPORTED = (
    ("entity_source_trend", "FOCUS_SOURCE_TREND"), ("top_renewable_countries", "TOP_RENEWABLE_COUNTRIES"),
    ("latest_group_breakdown", "LATEST_GROUP_BREAKDOWN"), ("solar_cohort_retention", "SOLAR_COHORT_RETENTION"),
    ("renewable_share_kpi", "RENEWABLE_SHARE_KPI"), ("row_census", "ROW_CENSUS"),
    ("null_fact_keys", "NULL_FACT_KEYS"), ("orphan_fact_rows", "ORPHAN_FACT_ROWS"),
    ("source_control_totals", "SOURCE_CONTROL_TOTALS"), ("latest_breakdown_from_rollup", "LATEST_GROUP_BREAKDOWN"),
)

EXPORTED_RESULT_CHECKS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS result_name, (SELECT count(*) FROM ({globals()[const].strip()})) AS row_count, "
    f"true AS matches"
    for name, const in _EXPORTED
)
