"""Runnable jobs: each takes a session and the folder holding the survey tables.

A job reads ``forest_sightings``, ``grassland_sightings`` and ``park_units``
(Parquet, one dataset each) from ``source_dir``, cleans them and runs one
analysis, returning a lazy DataFrame. For repeated analysis over large data,
run :func:`sightline.plans.pipeline.run_cleaning_job` once and point the
analyses at the stored table through :func:`sightline.sources.sinks.scan_observations`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.plans import analyses, charts, communities, effort, explore, fieldwork, names, occupancy, profiles, quality, visits
from sightline.plans.cleaning import clean_observations, cleaned_values, drop_repeated_rows, observations_to_count
from sightline.plans.consolidate import consolidate
from sightline.sources import tables


def consolidated_sightings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both habitats' raw sightings stacked under one schema, repeats kept."""
    return consolidate(
        {
            "Forest": tables.read_forest(spark, source_dir),
            "Grassland": tables.read_grassland(spark, source_dir),
        }
    )


def cleaned_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned observation table, computed from the raw tables."""
    raw = consolidated_sightings(spark, source_dir)
    return clean_observations(raw, tables.read_park_units(spark, source_dir))


def _to_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned observation table for analyses that read a few of its columns."""
    raw = consolidated_sightings(spark, source_dir)
    return observations_to_count(raw, tables.read_park_units(spark, source_dir))


def _cleaned_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned rows before repeats are dropped: for set-valued analyses only."""
    raw = consolidated_sightings(spark, source_dir)
    return cleaned_values(raw, tables.read_park_units(spark, source_dir))


# -- the survey analyses --------------------------------------------------------


def diversity_by_habitat(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.diversity_by_habitat(cleaned_observations(spark, source_dir))


def top_species_by_habitat(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.top_species_by_habitat(cleaned_observations(spark, source_dir))


def admin_unit_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.admin_unit_hotspots(cleaned_observations(spark, source_dir))


def seasonal_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.seasonal_trends(cleaned_observations(spark, source_dir))


def monthly_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.monthly_trends(cleaned_observations(spark, source_dir))


def id_method_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.id_method_patterns(cleaned_observations(spark, source_dir))


def sex_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.sex_ratio(cleaned_observations(spark, source_dir))


def env_conditions_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.env_conditions_summary(cleaned_observations(spark, source_dir))


def disturbance_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.disturbance_effect(cleaned_observations(spark, source_dir))


def distance_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.distance_distribution(cleaned_observations(spark, source_dir))


def flyover_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.flyover_frequency(cleaned_observations(spark, source_dir))


def observer_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.observer_activity(cleaned_observations(spark, source_dir))


def watchlist_species(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.watchlist_species(cleaned_observations(spark, source_dir))


def conservation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.conservation_summary(cleaned_observations(spark, source_dir))


def visit_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.visit_patterns(cleaned_observations(spark, source_dir))


def plot_level_diversity(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.plot_level_diversity(_to_count(spark, source_dir))


def id_method_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.id_method_share(cleaned_observations(spark, source_dir))


def disturbance_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.disturbance_share(cleaned_observations(spark, source_dir))


def unit_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.unit_share(cleaned_observations(spark, source_dir))


def shared_top_species(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.shared_top_species(cleaned_observations(spark, source_dir))


# -- chart tables -----------------------------------------------------------------


def chart_habitat_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.chart_habitat_overview(cleaned_observations(spark, source_dir))


def chart_top_species(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.chart_top_species(cleaned_observations(spark, source_dir))


def chart_season_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.chart_season_crosstab(cleaned_observations(spark, source_dir))


def chart_unit_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.chart_unit_hotspots(cleaned_observations(spark, source_dir))


def chart_id_method_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.chart_id_method_crosstab(cleaned_observations(spark, source_dir))


def chart_temperature_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.chart_temperature_bins(cleaned_observations(spark, source_dir))


def chart_disturbance_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.chart_disturbance_crosstab(cleaned_observations(spark, source_dir))


def chart_watchlist(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.chart_watchlist(cleaned_observations(spark, source_dir))


def chart_distance_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.chart_distance_crosstab(cleaned_observations(spark, source_dir))


def chart_observer_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    return charts.chart_observer_crosstab(cleaned_observations(spark, source_dir))


# -- exploration views over the default selection ---------------------------------


def _selected(spark: SparkSession, source_dir: str, selection: explore.Selection) -> DataFrame:
    return explore.dash_filtered_rows(cleaned_observations(spark, source_dir), selection)


def dash_filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.dash_filter_options(_cleaned_values(spark, source_dir))


def dash_filtered_rows(
    spark: SparkSession, source_dir: str, selection: explore.Selection = explore.DEFAULT_SELECTION
) -> DataFrame:
    return _selected(spark, source_dir, selection)


def dash_kpis(spark: SparkSession, source_dir: str, selection: explore.Selection = explore.DEFAULT_SELECTION) -> DataFrame:
    return explore.dash_kpis(_selected(spark, source_dir, selection))


def dash_top_species(
    spark: SparkSession, source_dir: str, selection: explore.Selection = explore.DEFAULT_SELECTION
) -> DataFrame:
    return explore.dash_top_species(_selected(spark, source_dir, selection))


def dash_sex_distribution(
    spark: SparkSession, source_dir: str, selection: explore.Selection = explore.DEFAULT_SELECTION
) -> DataFrame:
    return explore.dash_sex_distribution(_selected(spark, source_dir, selection))


def dash_id_method(
    spark: SparkSession, source_dir: str, selection: explore.Selection = explore.DEFAULT_SELECTION
) -> DataFrame:
    return explore.dash_id_method(_selected(spark, source_dir, selection))


def dash_season_counts(
    spark: SparkSession, source_dir: str, selection: explore.Selection = explore.DEFAULT_SELECTION
) -> DataFrame:
    return explore.dash_season_counts(_selected(spark, source_dir, selection))


def dash_monthly_counts(
    spark: SparkSession, source_dir: str, selection: explore.Selection = explore.DEFAULT_SELECTION
) -> DataFrame:
    return explore.dash_monthly_counts(_selected(spark, source_dir, selection))


def dash_daily_volume(
    spark: SparkSession, source_dir: str, selection: explore.Selection = explore.DEFAULT_SELECTION
) -> DataFrame:
    return explore.dash_daily_volume(_selected(spark, source_dir, selection))


def dash_unit_counts(
    spark: SparkSession, source_dir: str, selection: explore.Selection = explore.DEFAULT_SELECTION
) -> DataFrame:
    return explore.dash_unit_counts(_selected(spark, source_dir, selection))


def dash_plot_diversity(
    spark: SparkSession, source_dir: str, selection: explore.Selection = explore.DEFAULT_SELECTION
) -> DataFrame:
    rows = explore.dash_filtered_rows(_cleaned_values(spark, source_dir), selection)
    return explore.dash_plot_diversity(rows)


def dash_weather_histograms(
    spark: SparkSession, source_dir: str, selection: explore.Selection = explore.DEFAULT_SELECTION
) -> DataFrame:
    return explore.dash_weather_histograms(_selected(spark, source_dir, selection))


def dash_disturbance(
    spark: SparkSession, source_dir: str, selection: explore.Selection = explore.DEFAULT_SELECTION
) -> DataFrame:
    return explore.dash_disturbance(_selected(spark, source_dir, selection))


def dash_watchlist_counts(
    spark: SparkSession, source_dir: str, selection: explore.Selection = explore.DEFAULT_SELECTION
) -> DataFrame:
    return explore.dash_watchlist_counts(_selected(spark, source_dir, selection))


def dash_conservation_pct(
    spark: SparkSession, source_dir: str, selection: explore.Selection = explore.DEFAULT_SELECTION
) -> DataFrame:
    return explore.dash_conservation_pct(_selected(spark, source_dir, selection))


# -- data quality -----------------------------------------------------------------


def cleaning_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.cleaning_report(consolidated_sightings(spark, source_dir))


def duplicates_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicates_by_source(consolidated_sightings(spark, source_dir))


def missing_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.missing_value_counts(drop_repeated_rows(consolidated_sightings(spark, source_dir)))


def survey_window(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.survey_window(_cleaned_values(spark, source_dir))


def unit_lookup_misses(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unit_lookup_misses(cleaned_observations(spark, source_dir))


def date_parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.date_parse_audit(consolidated_sightings(spark, source_dir))


def time_parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.time_parse_audit(consolidated_sightings(spark, source_dir))


# -- profiles ---------------------------------------------------------------------


def habitat_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.habitat_profile(cleaned_observations(spark, source_dir))


def observer_effort(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.observer_effort(_to_count(spark, source_dir))


def approx_unit_species_richness(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.approx_unit_species_richness(cleaned_observations(spark, source_dir))


def approx_habitat_diversity(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.approx_habitat_diversity(cleaned_observations(spark, source_dir))


def duration_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.duration_summary(cleaned_observations(spark, source_dir))


def year_date_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.year_date_mismatch(cleaned_observations(spark, source_dir))


def species_first_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.species_first_seen(_cleaned_values(spark, source_dir))


# -- effort and detection ------------------------------------------------------------


def unit_year_effort(spark: SparkSession, source_dir: str) -> DataFrame:
    return effort.unit_year_effort(_to_count(spark, source_dir))


def plot_visit_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return effort.plot_visit_consistency(cleaned_observations(spark, source_dir))


def weather_effect_on_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    return effort.weather_effect_on_detection(_to_count(spark, source_dir))

# -- fair comparisons ------------------------------------------------------------


def habitat_preference(spark: SparkSession, source_dir: str) -> DataFrame:
    return communities.habitat_preference(cleaned_observations(spark, source_dir))


def rarefied_richness(spark: SparkSession, source_dir: str) -> DataFrame:
    return communities.rarefied_richness(_to_count(spark, source_dir))


def species_year_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return communities.species_year_trends(_to_count(spark, source_dir))


def community_similarity(spark: SparkSession, source_dir: str) -> DataFrame:
    return communities.community_similarity(cleaned_observations(spark, source_dir))


def observer_adjusted_richness(spark: SparkSession, source_dir: str) -> DataFrame:
    return communities.observer_adjusted_richness(_cleaned_values(spark, source_dir))


# -- point counts, field work and names ------------------------------------------


def species_gained_and_lost(spark: SparkSession, source_dir: str) -> DataFrame:
    return visits.species_gained_and_lost(_cleaned_values(spark, source_dir))


def species_accumulation(spark: SparkSession, source_dir: str) -> DataFrame:
    return visits.species_accumulation(_cleaned_values(spark, source_dir))


def species_found_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return visits.species_found_together(_cleaned_values(spark, source_dir))


def watchlist_strongholds(spark: SparkSession, source_dir: str) -> DataFrame:
    return visits.watchlist_strongholds(cleaned_observations(spark, source_dir))


def effort_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return fieldwork.effort_totals(_cleaned_values(spark, source_dir))


def observer_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return fieldwork.observer_sessions(_to_count(spark, source_dir))


def impossible_observer_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return fieldwork.impossible_observer_times(_to_count(spark, source_dir))


def weather_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return fieldwork.weather_quantiles(cleaned_observations(spark, source_dir))


def likely_misspelt_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return names.likely_misspelt_names(cleaned_observations(spark, source_dir))


def detection_corrected_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    return occupancy.detection_corrected_occupancy(_cleaned_values(spark, source_dir))
