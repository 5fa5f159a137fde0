"""Wide per-habitat and per-observer profiles, and approximate richness for very large data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.dates import calendar_day
from sightline.operators.aggregations import distinct_count
from sightline.plans.cleaning import over_cleaned

LT = "Location_Type"

# Relative standard deviation asked of the HyperLogLog++ sketches; a 5%
# tolerance is five standard deviations.
APPROX_RSD = 0.01


def habitat_profile(obs: DataFrame) -> DataFrame:
    """One wide row per habitat: effort, richness, conditions, conservation and survey window."""
    return obs.groupBy(LT).agg(
        F.count(F.lit(1)).alias("observations"),
        distinct_count("Scientific_Name").alias("species"),
        distinct_count("Admin_Unit_Code").alias("units"),
        distinct_count("Observer").alias("observers"),
        distinct_count("Plot_Name").alias("plots"),
        F.avg("Temperature").alias("avg_temp"),
        F.avg("Humidity").alias("avg_humidity"),
        F.count_if(F.col("PIF_Watchlist_Status")).alias("watchlist_obs"),
        F.count_if(F.col("Regional_Stewardship_Status")).alias("stewardship_obs"),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
    ).orderBy(LT)


HABITAT_PROFILE_SQL = over_cleaned("""
SELECT Location_Type, COUNT(*) AS observations, COUNT(DISTINCT Scientific_Name) AS species,
       COUNT(DISTINCT Admin_Unit_Code) AS units, COUNT(DISTINCT Observer) AS observers,
       COUNT(DISTINCT Plot_Name) AS plots, AVG(Temperature) AS avg_temp, AVG(Humidity) AS avg_humidity,
       COUNT(*) FILTER (WHERE PIF_Watchlist_Status) AS watchlist_obs,
       COUNT(*) FILTER (WHERE Regional_Stewardship_Status) AS stewardship_obs,
       MIN(Date) AS first_date, MAX(Date) AS last_date
FROM cleaned_observations GROUP BY Location_Type
""")


def observer_effort(obs: DataFrame) -> DataFrame:
    """Per observer and habitat: rows, species, survey days, plots and units; every observer."""
    return (
        obs.filter(F.col("Observer").isNotNull())
        .groupBy("Observer", LT)
        .agg(
            F.count(F.lit(1)).alias("observations"),
            distinct_count("Scientific_Name").alias("species_seen"),
            F.count_distinct(calendar_day("Date")).alias("survey_days"),
            distinct_count("Plot_Name").alias("plots"),
            distinct_count("Admin_Unit_Code").alias("units"),
        )
        .orderBy(F.col("observations").desc(), "Observer", LT)
    )


OBSERVER_EFFORT_SQL = over_cleaned("""
SELECT Observer, Location_Type, COUNT(*) AS observations,
       COUNT(DISTINCT Scientific_Name) AS species_seen, COUNT(DISTINCT CAST(Date AS DATE)) AS survey_days,
       COUNT(DISTINCT Plot_Name) AS plots, COUNT(DISTINCT Admin_Unit_Code) AS units
FROM cleaned_observations WHERE Observer IS NOT NULL GROUP BY Observer, Location_Type
""")


def approx_unit_species_richness(obs: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Exact rows and estimated distinct species per raw unit code and habitat.

    A HyperLogLog++ sketch per group merges map-side, so no per-group set of
    species names is ever shuffled.
    """
    return (
        obs.groupBy("Admin_Unit_Code", LT)
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.approx_count_distinct("Scientific_Name", rsd).cast("double").alias("species_estimate"),
        )
        .orderBy(F.col("observations").desc(), F.col("Admin_Unit_Code").asc_nulls_last(), LT)
    )


def approx_habitat_diversity(obs: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Exact rows and estimated distinct species, unit codes and observers per habitat."""
    return obs.groupBy(LT).agg(
        F.count(F.lit(1)).alias("total_observations"),
        F.approx_count_distinct("Scientific_Name", rsd).cast("double").alias("species_estimate"),
        F.approx_count_distinct("Admin_Unit_Code", rsd).cast("double").alias("units_estimate"),
        F.approx_count_distinct("Observer", rsd).cast("double").alias("observers_estimate"),
    ).orderBy(LT)


def duration_summary(obs: DataFrame) -> DataFrame:
    """Per habitat: rows with and without a count duration, and the duration's mean and range in minutes."""
    d = F.col("Observation_Duration_Min")
    return obs.groupBy(LT).agg(
        F.count(d).alias("timed_rows"),
        F.count_if(d.isNull()).alias("untimed_rows"),
        F.avg(d).alias("avg_duration"),
        F.min(d).alias("min_duration"),
        F.max(d).alias("max_duration"),
    ).orderBy(LT)


DURATION_SUMMARY_SQL = over_cleaned("""
SELECT Location_Type, COUNT(Observation_Duration_Min) AS timed_rows,
       COUNT(*) FILTER (WHERE Observation_Duration_Min IS NULL) AS untimed_rows,
       AVG(Observation_Duration_Min) AS avg_duration, MIN(Observation_Duration_Min) AS min_duration,
       MAX(Observation_Duration_Min) AS max_duration
FROM cleaned_observations GROUP BY Location_Type
""")


def year_date_mismatch(obs: DataFrame) -> DataFrame:
    """Per habitat and typed survey year: rows, rows whose parsed date falls in another year, rows without a date.

    The typed year and the date are recorded separately; a disagreement marks
    a late or misfiled row worth a look before year-by-year comparisons.
    """
    differs = F.col("Date").isNotNull() & F.col("Year").isNotNull() & (F.year("Date") != F.col("Year"))
    return obs.groupBy(LT, "Year").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_if(differs).alias("date_year_differs"),
        F.count_if(F.col("Date").isNull()).alias("unparsed_dates"),
    ).orderBy(LT, "Year")


YEAR_DATE_MISMATCH_SQL = over_cleaned("""
SELECT Location_Type, Year, COUNT(*) AS observations,
       COUNT(*) FILTER (WHERE Date IS NOT NULL AND Year IS NOT NULL AND year(Date) <> Year) AS date_year_differs,
       COUNT(*) FILTER (WHERE Date IS NULL) AS unparsed_dates
FROM cleaned_observations GROUP BY Location_Type, Year
""")


def species_first_seen(obs: DataFrame) -> DataFrame:
    """Per habitat and species: first and last dated sighting and the number of calendar years seen."""
    dated = obs.filter(F.col("Scientific_Name").isNotNull() & F.col("Date").isNotNull())
    return dated.groupBy(LT, "Scientific_Name").agg(
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
        F.count_distinct(F.year("Date")).alias("years_seen"),
    ).orderBy(LT, "first_date", "Scientific_Name")


SPECIES_FIRST_SEEN_SQL = over_cleaned("""
SELECT Location_Type, Scientific_Name, MIN(Date) AS first_date, MAX(Date) AS last_date,
       COUNT(DISTINCT year(Date)) AS years_seen
FROM cleaned_observations WHERE Scientific_Name IS NOT NULL AND Date IS NOT NULL
GROUP BY Location_Type, Scientific_Name
""")
