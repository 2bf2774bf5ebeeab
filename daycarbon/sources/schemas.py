"""Declared schemas of the raw inputs.

Reads always use these, so a drifted file fails at the scan instead of producing wrong columns,
and only the declared columns are ever read.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SECTOR_LABELS = _schema(("sector_id", LongType()), ("sector_name", StringType()))
USAGE_LABELS = _schema(("usage_id", LongType()), ("usage_name", StringType()))
ENERGY_LABELS = _schema(("energy_id", LongType()), ("energy_name", StringType()))
POLLUTANT_LABELS = _schema(("pollutant_id", LongType()), ("pollutant_name", StringType()))

DEMAND_CURVES = _schema(
    ("curve_name", StringType()),
    ("weekday", IntegerType()),
    ("lo", DoubleType()),
    ("hi", DoubleType()),
    ("cold", ArrayType(DoubleType())),
    ("middle", ArrayType(DoubleType())),
    ("hot", ArrayType(DoubleType())),
)

MUNICIPALITIES = _schema(
    ("area_id", LongType()),
    ("ref_year", IntegerType()),
    ("area_name", StringType()),
    ("group_code", StringType()),
    ("group_name", StringType()),
)

POPULATION_COUNTS = _schema(
    ("area_id", LongType()),
    ("year", IntegerType()),
    ("version_id", IntegerType()),
    ("population", LongType()),
)

ZONE_MEMBERSHIP = _schema(("area_id", LongType()), ("zone_id", LongType()))

EMISSION_INVENTORY = _schema(
    ("area_id", LongType()),
    ("year", IntegerType()),
    ("sector_id", LongType()),
    ("usage_id", LongType()),
    ("energy_id", LongType()),
    ("pollutant_id", LongType()),
    ("unit_id", IntegerType()),
    ("scope2_flag", IntegerType()),
    ("value", DoubleType()),
)

STATION_READINGS = _schema(
    ("area_id", LongType()),
    ("ts", TimestampNTZType()),
    ("temperature", DoubleType()),
)

FORECAST_READINGS = _schema(
    ("area_id", LongType()),
    ("ts", TimestampNTZType()),
    ("temperature", DoubleType()),
    ("horizon", IntegerType()),
)

LOAD_RECORDS = _schema(
    ("fetched_at", TimestampNTZType()),
    ("date_text", StringType()),
    ("time_text", StringType()),
    ("slot_text", StringType()),
    ("zone_label", StringType()),
    ("group_code", StringType()),
    ("load_mw", DoubleType()),
    ("nature", StringType()),
    ("production_mw", DoubleType()),
    ("exchange_mw", DoubleType()),
)

# A landed page of the load feed: the records sit in a `results` array.
LOAD_PAGE = StructType([StructField("results", ArrayType(LOAD_RECORDS), True)])

# A page in the feed's own format, as its service answers. All values are read as text, so that a number in
# quotes does not void the page.
FEED_FIELDS = ("code_insee_epci", "libelle_metropole", "date", "heures", "date_heure", "consommation")
LOAD_PAGES = _schema(("page_id", LongType()), ("fetched_at", TimestampNTZType()), ("body", StringType()))

TABLE_SCHEMAS: dict[str, StructType] = {
    "sector_labels": SECTOR_LABELS,
    "usage_labels": USAGE_LABELS,
    "energy_labels": ENERGY_LABELS,
    "pollutant_labels": POLLUTANT_LABELS,
    "demand_curves": DEMAND_CURVES,
    "municipalities": MUNICIPALITIES,
    "population_counts": POPULATION_COUNTS,
    "zone_membership": ZONE_MEMBERSHIP,
    "emission_inventory": EMISSION_INVENTORY,
    "station_readings": STATION_READINGS,
    "forecast_readings": FORECAST_READINGS,
    "load_records": LOAD_RECORDS,
    "load_pages": LOAD_PAGES,
}
