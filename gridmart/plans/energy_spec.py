"""The electricity warehouse preset: column names, sources, bands and defaults.

Generic operators take column names; this module is the one place that knows the
energy panel's layout and the warehouse's labels.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# The delivered bulk panel's 25 text columns, in delivery order.
PANEL_COLUMNS = (
    "country", "iso_code", "year", "population", "gdp",
    "biofuel_electricity", "biofuel_share_elec",
    "coal_electricity", "coal_share_elec",
    "gas_electricity", "gas_share_elec",
    "hydro_electricity", "hydro_share_elec",
    "nuclear_electricity", "nuclear_share_elec",
    "oil_electricity", "oil_share_elec",
    "other_renewable_electricity", "other_renewables_share_elec",
    "solar_electricity", "solar_share_elec",
    "wind_electricity", "wind_share_elec",
    "demand_twh_est", "notes",
)

# The 23 columns the warehouse uses (delivery columns minus demand and notes).
USED_COLUMNS = PANEL_COLUMNS[:23]

# Energy sources: key, code, display name, group, renewable, low carbon,
# generation column (TWh), reported share column (%). The other-renewables pair is
# irregular (singular generation, plural share), so pairs are listed, not derived.
SOURCES = (
    (1, "solar", "Solar", "Renewable", True, True, "solar_electricity", "solar_share_elec"),
    (2, "wind", "Wind", "Renewable", True, True, "wind_electricity", "wind_share_elec"),
    (3, "hydro", "Hydro", "Renewable", True, True, "hydro_electricity", "hydro_share_elec"),
    (4, "biofuel", "Biofuel", "Renewable", True, True, "biofuel_electricity", "biofuel_share_elec"),
    (5, "other_renewable", "Other renewable", "Renewable", True, True,
     "other_renewable_electricity", "other_renewables_share_elec"),
    (6, "coal", "Coal", "Fossil", False, False, "coal_electricity", "coal_share_elec"),
    (7, "gas", "Gas", "Fossil", False, False, "gas_electricity", "gas_share_elec"),
    (8, "oil", "Oil", "Fossil", False, False, "oil_electricity", "oil_share_elec"),
    (9, "nuclear", "Nuclear", "Low Carbon", False, True, "nuclear_electricity", "nuclear_share_elec"),
)

SOURCE_GROUPS = tuple(dict.fromkeys(group for _, _, _, group, *_ in SOURCES))

# Population bands; each band includes its upper edge.
POPULATION_EDGES = (1_000_000.0, 10_000_000.0, 100_000_000.0)
POPULATION_LABELS = ("Até 1 milhão", "1 a 10 milhões", "10 a 100 milhões", "Acima de 100 milhões")
# GDP-per-head bands; each band excludes its upper edge.
GDP_PER_CAPITA_EDGES = (5_000.0, 20_000.0)
GDP_PER_CAPITA_LABELS = ("Baixo", "Médio", "Alto")
UNKNOWN_BAND = "Unknown"

RENEWABLE_GROUP = "Renewable"
ENTITY_KEYS = ("country_name", "iso_code")
BAND_COLUMNS = ("population_band", "gdp_per_capita_band")


@dataclass(frozen=True)
class RunParameters:
    """Parameters of one warehouse run. The clock never leaks in: both are explicit."""

    as_of: dt.date = dt.date(2026, 6, 30)
    loaded_at: dt.datetime = dt.datetime(2026, 6, 30, 0, 0, 0)
    focus_country: str = "Loka"
    trend_sources: tuple[str, ...] = ("Solar", "Wind", "Hydro")
    cohort_threshold: float = 1.0
    heatmap_years: int = 30
    top_n: int = 10
    growth_years: int = 5
    mix_groups: int = 6
    outlook_history: int = 5


DEFAULTS = RunParameters()
