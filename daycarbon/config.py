"""Constants of the regional energy and emissions model.

Every operator takes these as arguments with the defaults below, so that another region, another
inventory coding or another set of thresholds can be used without touching the code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

# Departments of the region (area_id div 1000).
REGION_DEPARTMENTS: tuple[int, ...] = (4, 5, 6, 13, 83, 84)

# Inventory accounting format in use (scope2_flag value).
SCOPE2_FLAG = 1

# Inventory codes.
SECTOR_RESIDENTIAL = 3
SECTOR_TERTIARY = 4
ENERGY_ELECTRICITY = 8
POLLUTANT_ENERGY = 131  # pseudo-pollutant holding final energy in MWh ("conso")
POLLUTANT_GHG = 128  # total greenhouse gas
USAGE_HEATING = 0
USAGE_HOT_WATER = 1
USAGE_COOLING = 21
USAGE_SPECIFIC_ELECTRICITY = 34

# Pollutants reported by the daily job and the method-1 variants.
REPORTED_POLLUTANTS: tuple[int, ...] = (
    3, 4, 11, 16, 36, 38, 48, 65, 108, 111, 121, 122, 123, 124, 128, 131, 187,
)

# Degree-day thresholds in degrees Celsius: heating strictly below, cooling strictly above.
HEATING_THRESHOLD = 17.0
COOLING_THRESHOLD = 21.0

# Hot-water demand moves by at most this fraction with the temperature anomaly.
HOT_WATER_SWING = 0.28

# Share of usage 34 (specific electricity) that is in fact cooling.
COOLING_SHARE_OF_USAGE_34 = 0.07937

# Averaging window of the inventory: the last four years, as a fixed day count.
INVENTORY_YEARS = 4
INVENTORY_WINDOW_DAYS = 1461

# Floor of the per-area typical cooling degree days.
AREA_CDD_FLOOR = 0.3

# Season lengths used by the seasonal allocation, as the integer quotients 365 div 153 and
# 365 div 51 of the original model.
HEATING_SEASON_FACTOR = 2
COOLING_SEASON_FACTOR = 7

# Population weights: census version and "latest year of the table" snapshot.
POPULATION_VERSION = 16

# Export relabelling of usages: usages shown as "Autre" and the short hot-water label.
OTHER_USAGES: tuple[int, ...] = (34, 35, 3)
OTHER_USAGE_LABEL = "Autre"
HOT_WATER_LABEL = "Eau chaude"

# Window of the continuous series around a run's date: months of observed and days of forecast weather.
SERIES_MONTHS_BACK = 6
SERIES_DAYS_AHEAD = 3

# French weekday names, Sunday first (Spark's dayofweek is 1 for Sunday).
WEEKDAY_NAMES_FR: tuple[str, ...] = (
    "Dimanche", "Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi",
)

# Zones of the metered load feed: label substring (case-sensitive, tried in order) -> zone id.
ZONE_LABEL_PATTERNS: tuple[tuple[str, int], ...] = (
    ("Azur", 6100),
    ("Calanques", 13000),
    ("Rade Varoise", 83100),
)

# Quarter-hour slots per day of the load feed.
SLOTS_PER_DAY = 96

# Rebalancing margins (electric, non-electric) of the method-1 variants.
MARGINS_ZONE = {"metered": (0.1, 0.1), "history": (0.01, 0.1), "estimated": (0.01, 0.1)}
MARGINS_ZONE_METERED = MARGINS_ZONE["metered"]
MARGINS_AREA_ESTIMATED = (0.01, 0.01)

# Demand curve names in the curve table.
CURVE_RESIDENTIAL = "residential"
CURVE_RESIDENTIAL_TERTIARY = "residential_tertiary"
CURVE_ALL_SECTORS = "all_sectors"


@dataclass(frozen=True)
class RunDates:
    """Dates that the original jobs took from the clock; explicit here so runs are repeatable."""

    as_of: date = date(2024, 1, 1)
    load_cutoff: str = "2024-01-01 00:00:00"
    compare_day: date = date(2022, 11, 1)
    compare_year: int = 2022
    load_year: int = 2023
    inventory_year: int = 2022
    recent_days: int = 15
    recent_delay: int = 1
    extra: dict = field(default_factory=dict)


DEFAULT_DATES = RunDates()
