"""The electricity warehouse: staging, country history, fact load and the stored star.

Each step is a ``DataFrame -> DataFrame`` function built from the generic
operators and the energy preset. ``EnergyWarehouse`` stores the layers as Parquet
under one root so every analysis reads the same stored star instead of
recomputing the country history.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart import __version__
from gridmart.functions.bands import band, ratio_band
from gridmart.functions.values import guarded_ratio
from gridmart.operators.history import scd2_dimension
from gridmart.operators.joins import point_in_time_join, star_join
from gridmart.operators.reshape import unpivot_measures
from gridmart.operators.staging import cast_columns, code_has_length, require_fields
from gridmart.plans import energy_spec as spec
from gridmart.sources import store
from gridmart.sources.literal import literal_table

# (source column, output name, type) of the staged panel.
STANDARD_SPEC = (
    [("country", "country_name", "string"), ("iso_code", "iso_code", "string"), ("year", "year", "int")]
    + [(c, c, "double") for c in spec.USED_COLUMNS[3:]]
)
STANDARD_COLUMNS = tuple(name for _, name, _ in STANDARD_SPEC)

METRIC_COLUMNS = ("country_name", "iso_code", "year", "population", "gdp",
                  "population_band", "gdp_per_capita_band", "gdp_per_capita")
OBSERVATION_COLUMNS = ("country_name", "iso_code", "year", "source_code", "source_name",
                       "electricity_twh", "electricity_share_pct", "population", "gdp")
DATE_COLUMNS = ("date_key", "year", "decade", "year_start_date", "is_current_year", "is_latest_dataset_year")
COUNTRY_COLUMNS = ("country_key", "country_name", "iso_code", "population_band", "gdp_per_capita_band",
                   "start_year", "end_year", "is_current")
FACT_COLUMNS = ("date_key", "country_key", "source_key", "electricity_twh", "electricity_share_pct",
                "population", "gdp", "created_at")
#: Country rows that one task turns into fact rows and sorts: some 100 MB of memory.
FACT_TASK_ROWS = 100_000
#: Country versions from which on joins hash them, part by part, rather than sort all the rows they meet.
MANY_VERSIONS = 1_000_000
#: Star rows that one task holds while several results share them.
SHARED_TASK_ROWS = 1_000_000
STAR_COLUMNS = ("year", "country_name", "iso_code", "population_band", "gdp_per_capita_band",
                "source_code", "source_name", "source_group", "is_renewable", "is_low_carbon",
                "electricity_twh", "electricity_share_pct")


# ---------------------------------------------------------------- staging

def panel_path(input_dir: str) -> str:
    return f"{input_dir.rstrip('/')}/energy_panel.parquet"


def read_panel(spark: SparkSession, input_dir: str, tasks: int | None = None) -> DataFrame:
    """The delivered bulk panel (all columns text), dealt over ``tasks`` if its files don't split well."""
    panel = spark.read.parquet(panel_path(input_dir))
    return panel.repartition(tasks) if tasks else panel


def cast_panel(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select, rename and safely cast the 23 used columns; missing-value texts become NULL. ``keep`` columns come first, as they are."""
    return cast_columns(raw, [*[(c, c, "keep") for c in keep], *STANDARD_SPEC])


def standardize(raw: DataFrame) -> DataFrame:
    """Staging table: cast rows that have a country and a parseable year."""
    return require_fields(cast_panel(raw), ["country_name", "year"])


def country_rows(standardized: DataFrame) -> DataFrame:
    """Real countries: code present and exactly three characters."""
    return standardized.where(code_has_length("iso_code", 3))


def population_band_col():
    return band(F.col("population"), spec.POPULATION_EDGES, spec.POPULATION_LABELS,
                closed="right", unknown=spec.UNKNOWN_BAND)


def gdp_per_capita_col():
    return guarded_ratio(F.col("gdp"), F.col("population"))


def gdp_per_capita_band_col():
    return ratio_band(F.col("gdp"), F.col("population"), spec.GDP_PER_CAPITA_EDGES, spec.GDP_PER_CAPITA_LABELS,
                      closed="left", unknown=spec.UNKNOWN_BAND)


def country_year_metrics(countries: DataFrame) -> DataFrame:
    """Distinct country-year rows with both bands and GDP per head."""
    base = countries.select("country_name", "iso_code", "year", "population", "gdp").distinct()
    return base.select(
        "country_name", "iso_code", "year", "population", "gdp",
        population_band_col().alias("population_band"),
        gdp_per_capita_band_col().alias("gdp_per_capita_band"),
        gdp_per_capita_col().alias("gdp_per_capita"),
    )


def source_categories():
    return [
        {"source_code": code, "source_name": name, "electricity_twh": gen, "electricity_share_pct": share}
        for _, code, name, _, _, _, gen, share in spec.SOURCES
    ]


def source_observations(countries: DataFrame) -> DataFrame:
    """One row per country row and source with generation or share present (zero is a value)."""
    return unpivot_measures(
        countries, ["country_name", "iso_code", "year"], source_categories(),
        ["electricity_twh", "electricity_share_pct"], tail=["population", "gdp"],
    ).select(*OBSERVATION_COLUMNS)


# ---------------------------------------------------------------- dimensions

def source_dimension(spark: SparkSession) -> DataFrame:
    """The nine-row energy source classification, built as literals in the JVM."""
    names = ["source_key", "source_code", "source_name", "source_group", "is_renewable", "is_low_carbon"]
    types = ["int", "string", "string", "string", "boolean", "boolean"]
    return literal_table(spark, [s[:6] for s in spec.SOURCES], names, types)


def date_dimension(metrics: DataFrame, as_of: dt.date) -> DataFrame:
    """Gap-free years from the first metrics year to the later of the last one and the run year."""
    bounds = metrics.agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    years = bounds.select(
        F.explode(F.sequence(F.col("lo"), F.greatest(F.col("hi"), F.lit(as_of.year)))).alias("year"),
        F.col("hi"),
    )
    return years.select(
        (F.col("year") * 10000 + 101).cast("int").alias("date_key"),
        F.col("year").cast("int").alias("year"),
        (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade"),
        F.make_date(F.col("year"), F.lit(1), F.lit(1)).alias("year_start_date"),
        (F.col("year") == as_of.year).alias("is_current_year"),
        (F.col("year") == F.col("hi")).alias("is_latest_dataset_year"),
    )


def country_dimension(metrics: DataFrame) -> DataFrame:
    """Type-2 country dimension: a version per run of unchanged population and GDP-per-head bands."""
    return scd2_dimension(metrics, list(spec.ENTITY_KEYS), "year", list(spec.BAND_COLUMNS),
                          key_name="country_key").select(*COUNTRY_COLUMNS)


# ---------------------------------------------------------------- fact and star

def timestamp_ntz(value: dt.datetime):
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def point_in_time_country(observations: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Each observation with the key of its entity's version valid in its year."""
    return point_in_time_join(observations, dim_country, list(spec.ENTITY_KEYS), "year",
                              take=["country_key"])


def load_fact(countries: DataFrame, dim_country: DataFrame, dim_source: DataFrame,
              loaded_at: dt.datetime) -> DataFrame:
    """Fact rows: the sources' generation of country rows, natural keys swapped for surrogate keys.

    A country row finds its version, and its place among the dates and versions,
    before it becomes up to nine fact rows. So the fact itself is never shuffled,
    and a task holds about ``FACT_TASK_ROWS`` country rows, however many there are.
    """
    tasks = max(countries.sparkSession.sparkContext.defaultParallelism, -(-countries.count() // FACT_TASK_ROWS))
    keyed = point_in_time_country(countries, dim_country).withColumn("date_key", (F.col("year") * 10000 + 101).cast("int"))
    placed = keyed.repartitionByRange(tasks, "date_key", "country_key")
    rows = unpivot_measures(placed, ["date_key", "country_key"], source_categories(), ["electricity_twh", "electricity_share_pct"],
                            keep_if_any=["electricity_twh"], tail=["population", "gdp"])
    rows = rows.join(F.broadcast(dim_source.select("source_code", "source_key")), "source_code")
    return rows.select(
        "date_key",
        F.col("country_key").cast("bigint"),
        F.col("source_key").cast("int"),
        "electricity_twh", "electricity_share_pct", "population", "gdp",
        timestamp_ntz(loaded_at).alias("created_at"),
    )


def country_join(dim_country: DataFrame) -> tuple[DataFrame, str, bool]:
    """How the star takes up country versions; they grow with the data and are left to adaptive execution."""
    return dim_country.select("country_key", "country_name", "iso_code", "population_band", "gdp_per_capita_band"), "country_key", False


def small_joins(dim_date: DataFrame, dim_source: DataFrame) -> list[tuple[DataFrame, str, bool]]:
    """How the star takes up the calendar and the source list, which are bounded by construction and broadcast."""
    return [(dim_date.select("date_key", "year"), "date_key", True), (dim_source, "source_key", True)]


def join_star(fact: DataFrame, dim_date: DataFrame, dim_country: DataFrame, dim_source: DataFrame) -> DataFrame:
    """Every fact row with its year, country version and source attributes (inner joins)."""
    return star_join(fact, [*small_joins(dim_date, dim_source), country_join(dim_country)], STAR_COLUMNS)


# ---------------------------------------------------------------- stored warehouse

@dataclass
class EnergyWarehouse:
    """Stored layers of one warehouse build under ``root``.

    ``stg``: raw and standardized panel; ``oltp``: metrics and observations;
    ``dw``: date, country and source dimensions and the fact (partitioned by date key).
    """

    spark: SparkSession
    root: str
    params: spec.RunParameters = spec.DEFAULTS

    TABLES = (
        ("stg", "energy_raw"), ("stg", "energy_standardized"),
        ("oltp", "country_year_metrics"), ("oltp", "energy_source_observations"),
        ("dw", "dim_date"), ("dw", "dim_country"), ("dw", "dim_energy_source"),
        ("dw", "fact_energy_generation"),
    )

    def __post_init__(self):
        self._frames: dict[tuple[str, ...], DataFrame] = {}
        self._shared: dict[str, DataFrame] | None = None

    def table(self, layer: str, name: str) -> DataFrame:
        """A stored table; the DataFrame is kept so its file listing is done once."""
        key = (layer, name)
        if key not in self._frames:
            self._frames[key] = store.read_table(self.spark, self.root, layer, name)
        return self._frames[key]

    def forget(self) -> None:
        """Drop remembered DataFrames after a table was replaced."""
        self._frames.clear()

    # Stored layers -------------------------------------------------------
    def raw(self):
        return self.table("stg", "energy_raw")

    def standardized(self):
        return self.table("stg", "energy_standardized")

    def metrics(self):
        return self.table("oltp", "country_year_metrics")

    def observations(self):
        return self.table("oltp", "energy_source_observations")

    def dim_date(self):
        return self.table("dw", "dim_date")

    def dim_country(self):
        """The country versions; beyond what is broadcast, joins hash them instead of sorting the fact."""
        key = ("dw", "dim_country", "joined")
        if key not in self._frames:
            versions = self.table("dw", "dim_country")
            self._frames[key] = versions.hint("shuffle_hash") if versions.count() >= MANY_VERSIONS else versions
        return self._frames[key]

    def dim_source(self):
        return self.table("dw", "dim_energy_source")

    def fact(self):
        return self.table("dw", "fact_energy_generation").select(*FACT_COLUMNS)

    def fact_years(self) -> DataFrame:
        """The fact's rows per ``date_key``: one row a year, so its latest year is found without opening the fact."""
        return self.table("dw", "fact_year_counts")

    def star(self) -> DataFrame:
        return self.shared("star", self.fact)

    @contextmanager
    def sharing_joins(self) -> Iterator[None]:
        """While open, results made from the same joined rows share one copy of them; see ``shared``."""
        self._shared = kept = {}
        try:
            yield
        finally:
            self._shared = None
            for rows in kept.values():
                rows.unpersist()

    def shared(self, name: str, fact: Callable[[], DataFrame]) -> DataFrame:
        """The star of the ``fact`` rows, which under ``sharing_joins`` is joined once and kept on the executors' disks.

        Its rows lie together by country name, so once they are kept, results grouped by
        country and more need no shuffle of their own. Years and sources are attached
        when the rows have been moved.
        """
        kept = self._shared
        if kept is None:
            return join_star(fact(), self.dim_date(), self.dim_country(), self.dim_source())
        if name not in kept:
            rows = self.fact_years().agg(F.sum("rows")).first()[0] or 0
            tasks = max(self.spark.sparkContext.defaultParallelism, -(-rows // SHARED_TASK_ROWS))
            figures = fact().select("date_key", "country_key", "source_key", "electricity_twh", "electricity_share_pct")
            placed = star_join(figures, [country_join(self.dim_country())]).drop("country_key").repartition(tasks, "country_name")
            kept[name] = star_join(placed, small_joins(self.dim_date(), self.dim_source()), STAR_COLUMNS).persist(StorageLevel.DISK_ONLY)
        return kept[name]

    def star_of(self, country_name: str) -> DataFrame:
        """The star rows of one country name.

        Its few keys are found first, so that the scan skips the rest of the fact,
        which is sorted by them, and nothing is shuffled.
        """
        versions = self.dim_country().where(F.col("country_name") == country_name)
        keys = [r["country_key"] for r in versions.select("country_key").collect()]
        return join_star(self.fact().where(F.col("country_key").isin(keys)), self.dim_date(), F.broadcast(versions), self.dim_source())

    def country_rows(self) -> DataFrame:
        return country_rows(self.standardized())

    # Build ---------------------------------------------------------------
    def stage(self, raw: DataFrame, rows: Callable[[DataFrame], DataFrame] = standardize) -> None:
        """Store the raw layer and, made from it by ``rows``, the standardized one."""
        raw = store.replace_table(raw, self.root, "stg", "energy_raw")
        store.replace_table(rows(raw), self.root, "stg", "energy_standardized")
        self.forget()

    def normalize(self) -> None:
        """Store metrics and observations, both derived from the stored standardized layer."""
        countries = country_rows(self.standardized())
        store.replace_table(country_year_metrics(countries), self.root, "oltp", "country_year_metrics")
        store.replace_table(source_observations(countries), self.root, "oltp", "energy_source_observations")
        self.forget()

    def model(self, check=None) -> None:
        """Store the dimensions and the fact; ``check`` may then veto the build.

        ``check(metrics, observations, tables)`` sees the stored tables and raises
        to stop. The fact reads the stored country dimension, whose keys come from a
        range placement that is fixed once.
        """
        metrics = self.metrics()
        dim_source = store.replace_table(source_dimension(self.spark), self.root, "dw", "dim_energy_source")
        store.replace_table(date_dimension(metrics, self.params.as_of), self.root, "dw", "dim_date")
        store.replace_table(country_dimension(metrics), self.root, "dw", "dim_country")
        self.forget()
        fact = load_fact(self.country_rows(), self.dim_country(), dim_source, self.params.loaded_at)
        fact = store.replace_table(fact, self.root, "dw", "fact_energy_generation", ["date_key"], ["country_key"], placed=True)
        store.replace_table(fact.groupBy("date_key").agg(F.count(F.lit(1)).alias("rows")).coalesce(1), self.root, "dw", "fact_year_counts")
        self.forget()
        if check is not None:
            check(metrics, self.observations(), {f"dw.{name}": self.table("dw", name) for layer, name in self.TABLES if layer == "dw"})

    def build(self, raw: DataFrame | None = None, check=None, rows: Callable[[DataFrame], DataFrame] = standardize) -> "EnergyWarehouse":
        """Stage ``raw`` (or reuse the stored staging layer when None), normalize and model."""
        self.forget()
        if raw is not None:
            self.stage(raw, rows)
        self.normalize()
        self.model(check)
        self.forget()
        return self


_OPEN: dict[tuple[str, str], EnergyWarehouse] = {}
_LOCK = threading.Lock()


def build_stamp(spark: SparkSession, input_dir: str, params: spec.RunParameters) -> str:
    """What a stored build depends on: the panel as it is now, the run's parameters and the library's version."""
    return store.input_stamp(spark, panel_path(input_dir), params, __version__)


def open_warehouse(spark: SparkSession, root: str, params: spec.RunParameters = spec.DEFAULTS) -> EnergyWarehouse:
    """A published build; this session's file listings of it are kept."""
    return _OPEN.setdefault((spark.sparkContext.applicationId, root), EnergyWarehouse(spark, root, params))


def warehouse_for(spark: SparkSession, input_dir: str, params: spec.RunParameters = spec.DEFAULTS) -> EnergyWarehouse:
    """The stored warehouse of ``input_dir``'s bulk panel.

    A build that any session published is reused; only a changed panel, other
    parameters or another version of the library start a new one.
    """
    folder, stamp = store.home(spark, "warehouse", input_dir), build_stamp(spark, input_dir, params)
    with _LOCK:
        root = store.latest_version(spark, folder, stamp)
        if root is None:
            root = store.new_version(folder, stamp)
            EnergyWarehouse(spark, root, params).build(read_panel(spark, input_dir))
            store.publish(spark, root)
        return open_warehouse(spark, root, params)
