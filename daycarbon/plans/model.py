"""Every derived table of the model, built lazily from the raw inputs of one data folder.

Each property is a DataFrame built once and shared by the tables that depend on it, so one plan
reuses the same sub-plans (and Spark reuses their exchanges) instead of recomputing them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycarbon import config
from daycarbon.config import DEFAULT_DATES, RunDates
from daycarbon.operators import demand as D
from daycarbon.operators import emissions as E
from daycarbon.operators import inventory as I
from daycarbon.operators import load as L
from daycarbon.operators import rebalance as R
from daycarbon.operators import validation as V
from daycarbon.operators import weather as W
from daycarbon.sources.tables import Tables


class Model:
    def __init__(self, tables: Tables, dates: RunDates = DEFAULT_DATES):
        self.t = tables
        self.dates = dates

    # --- inventory coefficients ----------------------------------------------------------------

    @cached_property
    def latest(self) -> int:
        return I.latest_year(self.t.inventory)

    @cached_property
    def annual_totals(self) -> DataFrame:
        t = self.t
        return I.inventory_totals(t.inventory, t.sector_labels, t.usage_labels, t.energy_labels,
                                  t.pollutant_labels)

    @cached_property
    def consumption_shares(self) -> DataFrame:
        return I.consumption_shares(self.t.inventory, self.latest)

    @cached_property
    def department_shares(self) -> DataFrame:
        return I.department_shares(self.t.inventory, self.latest)

    @cached_property
    def mix_ratios(self) -> DataFrame:
        return I.mix_ratios(self.t.inventory, self.latest, self.t.usage_labels, self.t.energy_labels)

    @cached_property
    def zone_mix_ratios(self) -> DataFrame:
        return I.zone_mix_ratios(self.t.inventory, self.latest, self.t.zone_membership)

    @cached_property
    def usage_ratios(self) -> DataFrame:
        return I.usage_ratios(self.t.inventory, self.latest, self.t.usage_labels, self.t.energy_labels)

    @cached_property
    def fixed_daily(self) -> DataFrame:
        return I.fixed_daily_consumption(self.t.inventory, self.latest, self.t.usage_labels,
                                         self.t.energy_labels)

    @cached_property
    def inventory_base_load(self) -> DataFrame:
        return I.inventory_base_load(self.t.inventory, self.latest)

    @cached_property
    def emission_factors(self) -> DataFrame:
        return I.emission_factors(self.t.inventory, self.latest, self.t.pollutant_labels)

    @cached_property
    def residential_factors(self) -> DataFrame:
        return I.residential_factors(self.t.inventory, self.latest, self.t.pollutant_labels)

    @cached_property
    def zone_emission_factors(self) -> DataFrame:
        return I.zone_emission_factors(self.emission_factors, self.t.zone_membership)

    @cached_property
    def cooling_carve(self) -> DataFrame:
        return I.cooling_carve(self.t.inventory)

    # --- weather -----------------------------------------------------------------------------

    @cached_property
    def freshest_forecast(self) -> DataFrame:
        return W.freshest_forecast(self.t.forecast_readings)

    @cached_property
    def forecast_daily(self) -> DataFrame:
        return W.daily_forecast_weather(self.t.forecast_readings)

    @cached_property
    def reading_sums(self) -> DataFrame:
        """Area-day sums of raw readings: the daily weather and the long-run means of the model's
        plans are all ratios of these, so one shuffle of the raw readings feeds them."""
        return W.daily_reading_sums(self.t.station_readings)

    @cached_property
    def observed_daily(self) -> DataFrame:
        return W.daily_weather_from_sums(self.reading_sums)

    @cached_property
    def merged_weather(self) -> DataFrame:
        return W.merge_weather(self.observed_daily, self.forecast_daily)

    @cached_property
    def mean_temperature(self) -> DataFrame:
        # Standalone form: its time range reaches the Parquet scan.
        return W.mean_temperature_as_of(self.t.station_readings, self.dates.as_of)

    @cached_property
    def mean_temperature_shared(self) -> DataFrame:
        # Form for plans that also need the daily weather: built from the shared sums.
        return W.mean_temperature_from_sums_as_of(self.reading_sums, self.dates.as_of)

    @cached_property
    def zone_observed_weather(self) -> DataFrame:
        return W.zone_weather(self.observed_daily, self.t.zone_membership, self.t.population_counts)

    @cached_property
    def zone_forecast_weather(self) -> DataFrame:
        return W.zone_weather(self.forecast_daily, self.t.zone_membership, self.t.population_counts)

    @cached_property
    def area_baselines(self) -> DataFrame:
        return W.area_degree_day_baselines(self.t.station_readings, self.latest)

    @cached_property
    def area_baselines_approx(self) -> DataFrame:
        return W.area_degree_day_baselines(self.t.station_readings, self.latest, exact=False)

    @cached_property
    def zone_baselines(self) -> DataFrame:
        return W.zone_degree_day_baselines(self.t.station_readings, self.t.zone_membership,
                                           self.dates.as_of)

    @cached_property
    def area_versions(self) -> DataFrame:
        return W.latest_area_version(self.t.municipalities)

    # --- demand and its decomposition (daily job) ----------------------------------------------

    @cached_property
    def estimate_demand(self) -> DataFrame:
        return D.estimate_demand(self.forecast_daily, self.consumption_shares, self.t.demand_curves)

    @cached_property
    def historical_demand(self) -> DataFrame:
        return D.estimate_demand(self.observed_daily, self.consumption_shares, self.t.demand_curves)

    @cached_property
    def all_sector_shares(self) -> DataFrame:
        return I.consumption_shares(self.t.inventory, self.latest, sectors=None, n_years=1)

    @cached_property
    def demand_by_weekday(self) -> DataFrame:
        return D.estimate_demand_by_weekday(self.forecast_daily, self.all_sector_shares,
                                            self.t.demand_curves)

    @cached_property
    def zone_demand(self) -> DataFrame:
        # Areas without a population weight still add their demand and share; they only drop
        # out of the weighted temperature (NULL weight terms are skipped by the sums).
        members = I.distinct_members(self.t.zone_membership)
        weights = W.population_weights(self.t.population_counts)
        sums = (self.demand_by_weekday.join(members, "area_id")
                .join(weights, "area_id", "left")
                .groupBy("zone_id", "date")
                .agg(F.sum("demand_mwh").alias("demand_mwh"), F.sum("share").alias("share"),
                     F.sum(F.col("temperature") * F.col("weight")).alias("tw"),
                     F.sum("weight").alias("w")))
        return sums.select("zone_id", "date", "demand_mwh", "share",
                           F.try_divide(F.col("tw"), F.col("w").cast("double")).alias("temperature"))

    @cached_property
    def estimated_base_load(self) -> DataFrame:
        return D.estimated_base_load(self.historical_demand)

    @cached_property
    def hot_water_demand(self) -> DataFrame:
        return D.hot_water_demand(self.estimate_demand, self.fixed_daily, self.mean_temperature_shared)

    @cached_property
    def decomposed(self) -> DataFrame:
        base = D.base_from_minimum(self.estimated_base_load, self.fixed_daily)
        return D.decompose_demand(self.hot_water_demand, base)

    @cached_property
    def allocation_profile(self) -> DataFrame:
        return D.allocation_profile(self.usage_ratios, self.fixed_daily, self.t.usage_labels)

    @cached_property
    def daily_consumption(self) -> DataFrame:
        return D.allocate_consumption(self.decomposed, self.allocation_profile)

    @cached_property
    def emissions(self) -> DataFrame:
        return E.emissions_from_profile(self.decomposed, self.allocation_profile, self.residential_factors)

    @cached_property
    def export(self) -> DataFrame:
        t = self.t
        return E.export_emissions(self.emissions, self.area_versions, t.usage_labels,
                                  t.energy_labels, t.pollutant_labels)

    @cached_property
    def export_keys(self) -> DataFrame:
        """The export's labelled keys without its days, for the dictionaries."""
        t = self.t
        keys = E.emission_keys(self.decomposed, self.allocation_profile, self.residential_factors)
        return E.label_emissions(keys, self.area_versions, t.usage_labels, t.energy_labels, t.pollutant_labels)

    # --- back-cast ---------------------------------------------------------------------------

    @cached_property
    def decomposed_clamped(self) -> DataFrame:
        first, last = I.year_window(self.latest, config.INVENTORY_YEARS)
        # Picked by raw timestamp, so that the scan skips the other years.
        sums = W.daily_reading_sums(W.readings_between(self.t.station_readings, first, last))
        days = D.estimate_demand(W.daily_weather_from_sums(sums), self.consumption_shares, self.t.demand_curves)
        mild = (days.filter(F.col("temperature").between(config.HEATING_THRESHOLD,
                                                         config.COOLING_THRESHOLD))
                .select("area_id").distinct())
        mean_t = W.mean_temperature_from_sums(sums, first, last)
        hot_water = D.hot_water_demand(days.join(mild, "area_id", "left_semi"), self.fixed_daily, mean_t)
        return D.decompose_demand(hot_water, self.inventory_base_load, clamp=True)

    @cached_property
    def backcast_consumption(self) -> DataFrame:
        return D.allocate_consumption(self.decomposed_clamped, self.allocation_profile)

    @cached_property
    def backcast_emissions(self) -> DataFrame:
        return (E.emissions_from_profile(self.decomposed_clamped, self.allocation_profile,
                                         self.residential_factors)
                .select("date", "area_id", "pollutant_id", "usage_id", "energy_id",
                        "consumption_mwh", "factor", "emission_kg"))

    @cached_property
    def compare_annual_consumption(self) -> DataFrame:
        return V.compare_annual_consumption(self.backcast_consumption, self.cooling_carve,
                                            self.t.usage_labels, self.t.energy_labels)

    # --- metered load ------------------------------------------------------------------------

    @cached_property
    def clean_load(self) -> DataFrame:
        return L.clean_load(self.t.load_records)

    @cached_property
    def readings(self) -> DataFrame:
        return L.ingest_readings(self.t.load_records)

    @cached_property
    def hourly_load(self) -> DataFrame:
        return L.hourly_load(self.readings)

    @cached_property
    def daily_load(self) -> DataFrame:
        return L.daily_load_from_hourly(self.hourly_load)

    @cached_property
    def curve_samples(self) -> DataFrame:
        """Regional metered daily energy beside the population-weighted regional temperature.

        Only days on which every zone of the feed has a daily total are used.
        """
        zones = self.daily_load.filter(F.col("zone_id").isNotNull())
        n_zones = zones.agg(F.countDistinct("zone_id")).scalar()
        load = (zones.groupBy("date")
                .agg(F.sum(F.col("energy_mwh").cast("double")).alias("demand_mwh"),
                     F.countDistinct("zone_id").alias("n"))
                .filter(F.col("n") == n_zones).drop("n"))
        members = I.distinct_members(self.t.zone_membership).select("area_id").distinct()
        temp = (self.observed_daily.join(members, "area_id")
                .join(W.population_weights(self.t.population_counts), "area_id")
                .groupBy("date")
                .agg(F.try_divide(F.sum(F.col("temperature") * F.col("weight")),
                                  F.sum("weight").cast("double")).alias("temperature")))
        return load.join(temp, "date")

    # --- method 1 and the seasonal method on zones -----------------------------------------------

    def zone_rebalanced(self, weather: DataFrame, margins: tuple[float, float]) -> DataFrame:
        return R.rebalance_ratios(self.zone_mix_ratios.select("zone_id", "usage_id", "energy_id", "ratio"),
                                  weather, self.zone_baselines, "zone_id", margins)

    @cached_property
    def rebalanced_forecast(self) -> DataFrame:
        return self.zone_rebalanced(self.zone_forecast_weather, config.MARGINS_ZONE_METERED)

    @cached_property
    def applied_forecast(self) -> DataFrame:
        return R.apply_ratios(self.rebalanced_forecast, self.daily_load)

    def zone_emissions(self, applied: DataFrame) -> DataFrame:
        return (E.compute_emissions(applied, self.zone_emission_factors, keys=("zone_id",))
                .select("date", "zone_id", "pollutant_id", "usage_id", "energy_id",
                        "consumption_mwh", "factor", "emission_kg"))

    def zone_variant(self, variant: str, keep: Sequence[str] = ()) -> DataFrame:
        """Zone emissions of one variant: metered load under forecast weather ('metered') or under observed
        weather ('history'), or load estimated per weekday ('estimated')."""
        if variant == "estimated":
            weather = W.with_degree_days(self.zone_demand.select("zone_id", "date", "temperature"))
            energy = self.zone_demand.select("date", "zone_id", F.col("demand_mwh").alias("energy_mwh"))
        else:
            weather = self.zone_forecast_weather if variant == "metered" else self.zone_observed_weather
            energy = self.daily_load
        ratios = self.zone_mix_ratios.select("zone_id", "usage_id", "energy_id", "ratio")
        return R.rebalanced_emissions(ratios, weather, self.zone_baselines, energy, self.zone_emission_factors,
                                      "zone_id", config.MARGINS_ZONE[variant], keep=keep)

    @cached_property
    def zone_emissions_metered(self) -> DataFrame:
        return self.zone_variant("metered")

    @cached_property
    def zone_emissions_history(self) -> DataFrame:
        return self.zone_variant("history")

    @cached_property
    def zone_emissions_estimated(self) -> DataFrame:
        return self.zone_variant("estimated")

    @cached_property
    def zone_export(self) -> DataFrame:
        """Labelled emissions of all zone variants; a day may occur in several of them."""
        t = self.t
        variants = [self.zone_variant(name, keep=["temperature"]).withColumn("variant", F.lit(name))
                    for name in config.MARGINS_ZONE]
        return E.export_zone_emissions(reduce(DataFrame.unionByName, variants), L.zone_labels(t.load_records),
                                       t.usage_labels, t.energy_labels, t.pollutant_labels)

    @cached_property
    def split_metered_load(self) -> DataFrame:
        base = I.zone_base_load(self.t.inventory, self.latest, self.t.zone_membership)
        return R.split_metered_load(self.daily_load.filter(F.col("zone_id").isNotNull()), base)

    def allocate_by_season(self, weather: DataFrame) -> DataFrame:
        ratios = self.zone_mix_ratios.select("zone_id", "usage_id", "energy_id", "ratio")
        return R.seasonal_allocation(self.split_metered_load, ratios, weather, self.zone_baselines)

    @cached_property
    def seasonal_allocation(self) -> DataFrame:
        return self.allocate_by_season(self.zone_forecast_weather)

    @cached_property
    def seasonal_history(self) -> DataFrame:
        return self.allocate_by_season(W.zone_mean_weather(self.observed_daily, self.t.zone_membership))

    @cached_property
    def seasonal_zone_emissions(self) -> DataFrame:
        return self.zone_emissions(self.seasonal_allocation)

    @cached_property
    def area_rebalanced_emissions(self) -> DataFrame:
        sectors = (config.SECTOR_RESIDENTIAL, config.SECTOR_TERTIARY)
        shares = I.consumption_shares(self.t.inventory, self.latest, sectors=sectors, n_years=1)
        demand = D.estimate_demand(self.observed_daily, shares, self.t.demand_curves,
                                   config.CURVE_RESIDENTIAL_TERTIARY)
        ratios = I.mix_ratios(self.t.inventory, self.latest, self.t.usage_labels,
                              self.t.energy_labels, sectors=sectors)
        energy = demand.select("date", "area_id", F.col("demand_mwh").alias("energy_mwh"))
        return R.rebalanced_emissions(ratios.select("area_id", "usage_id", "energy_id", "ratio"),
                                      self.observed_daily, self.area_baselines, energy,
                                      self.emission_factors, "area_id", config.MARGINS_AREA_ESTIMATED)
