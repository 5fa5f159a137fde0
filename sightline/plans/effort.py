"""Survey effort and detection: how counts and species depend on days, visits and weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.dates import calendar_day
from sightline.plans.cleaning import over_cleaned

LT = "Location_Type"


def unit_year_effort(obs: DataFrame) -> DataFrame:
    """Observations, species, survey days, plots and observers per unit code, habitat and typed year."""
    return obs.groupBy("Admin_Unit_Code", LT, "Year").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("Scientific_Name").alias("species"),
        F.count_distinct(calendar_day("Date")).alias("survey_days"),
        F.count_distinct("Plot_Name").alias("plots"),
        F.count_distinct("Observer").alias("observers"),
    )


UNIT_YEAR_EFFORT_SQL = over_cleaned("""
SELECT Admin_Unit_Code, Location_Type, Year, COUNT(*) AS observations, COUNT(DISTINCT Scientific_Name) AS species,
       COUNT(DISTINCT CAST(Date AS DATE)) AS survey_days, COUNT(DISTINCT Plot_Name) AS plots,
       COUNT(DISTINCT Observer) AS observers
FROM cleaned_observations GROUP BY Admin_Unit_Code, Location_Type, Year
""")


def plot_visit_consistency(obs: DataFrame) -> DataFrame:
    """Per plot and habitat: how many of a year's visits recorded each species, over years with several visits."""
    plot = ["Plot_Name", LT]
    visits = obs.dropna(subset=["Plot_Name", "Year", "Visit"]).select(*plot, "Year", "Visit", "Scientific_Name").distinct()
    years = visits.groupBy(*plot, "Year").agg(F.count_distinct("Visit").alias("visits"))
    seen = visits.dropna(subset=["Scientific_Name"]).groupBy(*plot, "Year", "Scientific_Name").agg(F.count(F.lit(1)).alias("seen"))
    cases = years.join(seen, [*plot, "Year"], "left")
    repeated = F.col("visits") > 1
    return cases.groupBy(*plot).agg(
        F.count_distinct(F.when(repeated, F.col("Year"))).alias("repeat_years"),
        F.count(F.when(repeated, F.col("seen"))).alias("species_years"),
        F.count_if(repeated & (F.col("seen") == F.col("visits"))).alias("every_visit_species"),
        F.count_if(repeated & (F.col("seen") == 1)).alias("single_visit_species"),
        F.avg(F.when(repeated, F.col("seen") / F.col("visits"))).alias("mean_detection"),
    )


PLOT_VISIT_CONSISTENCY_SQL = over_cleaned("""
, visits AS (SELECT * FROM cleaned_observations WHERE Plot_Name IS NOT NULL AND Year IS NOT NULL AND Visit IS NOT NULL),
years AS (SELECT Plot_Name, Location_Type, Year, COUNT(DISTINCT Visit) AS n FROM visits GROUP BY ALL),
seen AS (
  SELECT Plot_Name, Location_Type, Year, Scientific_Name, COUNT(DISTINCT Visit) AS k
  FROM visits WHERE Scientific_Name IS NOT NULL GROUP BY ALL
)
SELECT p.Plot_Name, p.Location_Type,
       (SELECT COUNT(*) FROM years y WHERE y.Plot_Name = p.Plot_Name AND y.Location_Type = p.Location_Type AND n > 1) AS repeat_years,
       COUNT(k) AS species_years, COUNT(*) FILTER (WHERE k = n) AS every_visit_species,
       COUNT(*) FILTER (WHERE k = 1) AS single_visit_species, AVG(k / n) AS mean_detection
FROM (SELECT DISTINCT Plot_Name, Location_Type FROM years) p
LEFT JOIN (SELECT * FROM years JOIN seen USING (Plot_Name, Location_Type, Year) WHERE n > 1) c
  ON c.Plot_Name = p.Plot_Name AND c.Location_Type = p.Location_Type
GROUP BY p.Plot_Name, p.Location_Type
""").replace(")\n\n, visits", "), visits")


def weather_effect_on_detection(obs: DataFrame) -> DataFrame:
    """Observations and species per survey day under each sky and each wind label of a habitat."""
    labels = F.array(*[F.struct(F.lit(c).alias("condition"), F.col(c).alias("label")) for c in ("Sky", "Wind")])
    rows = obs.where(F.col("Date").isNotNull()).select(LT, calendar_day("Date").alias("day"), "Scientific_Name", F.explode(labels).alias("weather"))
    daily = rows.select(LT, "weather.*", "day", "Scientific_Name").where("label is not null").groupBy(LT, "condition", "label", "day")
    daily = daily.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("Scientific_Name").alias("species"))
    return daily.groupBy(LT, "condition", "label").agg(
        F.sum("rows").alias("observations"),
        F.count(F.lit(1)).alias("survey_days"),
        F.avg("rows").alias("observations_per_day"),
        F.avg("species").alias("species_per_day"),
    )


WEATHER_EFFECT_ON_DETECTION_SQL = over_cleaned("""
SELECT Location_Type, condition, label, CAST(SUM(n) AS BIGINT) AS observations, COUNT(*) AS survey_days,
       SUM(n) / COUNT(*) AS observations_per_day, AVG(species) AS species_per_day
FROM (
  SELECT Location_Type, condition, label, CAST(Date AS DATE) AS day, COUNT(*) AS n, COUNT(DISTINCT Scientific_Name) AS species
  FROM (
    SELECT Location_Type, 'Sky' AS condition, Sky AS label, Date, Scientific_Name FROM cleaned_observations
    UNION ALL SELECT Location_Type, 'Wind', Wind, Date, Scientific_Name FROM cleaned_observations
  ) WHERE label IS NOT NULL AND Date IS NOT NULL GROUP BY ALL
) GROUP BY Location_Type, condition, label
""")
