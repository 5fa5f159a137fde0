"""The survey analyses over cleaned observations.

Each function takes the cleaned observation table and returns a lazy
DataFrame. ``LT`` below is ``Location_Type``; an observation is always one
cleaned row. Species richness counts distinct ``Scientific_Name``; rankings use
``Common_Name``. Unless a function filters them out, NULL group keys form their
own group. Where a ranking cuts ties, the group keys break them, ascending
with NULL last. Each analysis has a DuckDB reference query beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.measures import round_measure
from sightline.operators.aggregations import count_by, distinct_count, share_within_group
from sightline.operators.ranking import top_k, top_n_per_group
from sightline.plans.cleaning import over_cleaned

LT = "Location_Type"
OBS = "observations"


def _observations() -> F.Column:
    return F.count(F.lit(1)).alias(OBS)


def diversity_by_habitat(obs: DataFrame) -> DataFrame:
    """Per habitat: rows, distinct species, distinct unit codes and distinct observers."""
    return obs.groupBy(LT).agg(
        F.count(F.lit(1)).alias("total_observations"),
        distinct_count("Scientific_Name").alias("unique_species"),
        distinct_count("Admin_Unit_Code").alias("admin_units"),
        distinct_count("Observer").alias("observers"),
    )


DIVERSITY_BY_HABITAT_SQL = over_cleaned("""
SELECT Location_Type, COUNT(*) AS total_observations,
       COUNT(DISTINCT Scientific_Name) AS unique_species,
       COUNT(DISTINCT Admin_Unit_Code) AS admin_units,
       COUNT(DISTINCT Observer) AS observers
FROM cleaned_observations GROUP BY Location_Type
""")


def top_species_by_habitat(obs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most observed common names per habitat; a NULL name is a group."""
    counts = count_by(obs, [LT, "Common_Name"], OBS)
    order = [F.col(OBS).desc(), F.col("Common_Name").asc_nulls_last()]
    return top_n_per_group(counts, [LT], order, n).orderBy(F.col(LT).asc_nulls_last(), *order)


TOP_SPECIES_BY_HABITAT_SQL = over_cleaned("""
SELECT Location_Type, Common_Name, observations FROM (
  SELECT Location_Type, Common_Name, COUNT(*) AS observations,
         row_number() OVER (PARTITION BY Location_Type
                            ORDER BY COUNT(*) DESC, Common_Name ASC NULLS LAST) AS rn
  FROM cleaned_observations GROUP BY Location_Type, Common_Name)
WHERE rn <= 10
""")


def admin_unit_hotspots(obs: DataFrame) -> DataFrame:
    """Rows and species per raw unit code and habitat, with the unit's name; busiest first.

    The name is a function of the code, so grouping by it too changes nothing.
    """
    return (
        obs.groupBy("Admin_Unit_Code", "Admin_Unit_Name", LT)
        .agg(_observations(), distinct_count("Scientific_Name").alias("species_count"))
        .orderBy(F.col(OBS).desc(), F.col("Admin_Unit_Code").asc_nulls_last(), F.col(LT).asc_nulls_last())
    )


ADMIN_UNIT_HOTSPOTS_SQL = over_cleaned("""
SELECT Admin_Unit_Code, Admin_Unit_Name, Location_Type, COUNT(*) AS observations,
       COUNT(DISTINCT Scientific_Name) AS species_count
FROM cleaned_observations GROUP BY Admin_Unit_Code, Admin_Unit_Name, Location_Type
""")


def seasonal_trends(obs: DataFrame) -> DataFrame:
    """Rows per habitat, typed survey year and season; by year, then season alphabetically."""
    return count_by(obs, [LT, "Year", "Season"], OBS).orderBy("Year", "Season", LT)


SEASONAL_TRENDS_SQL = over_cleaned("""
SELECT Location_Type, Year, Season, COUNT(*) AS observations
FROM cleaned_observations GROUP BY Location_Type, Year, Season
""")


def monthly_trends(obs: DataFrame) -> DataFrame:
    """Rows per habitat and calendar month, years pooled; by month."""
    return count_by(obs, [LT, "Month_Name", "Month"], OBS).orderBy("Month", LT)


MONTHLY_TRENDS_SQL = over_cleaned("""
SELECT Location_Type, Month_Name, Month, COUNT(*) AS observations
FROM cleaned_observations GROUP BY Location_Type, Month_Name, Month
""")


def _counts_by_habitat_and(obs: DataFrame, col: str, drop_null: bool) -> DataFrame:
    if drop_null:
        obs = obs.filter(F.col(col).isNotNull())
    return count_by(obs, [LT, col], OBS).orderBy(
        F.col(LT).asc_nulls_last(), F.col(OBS).desc(), F.col(col).asc_nulls_last()
    )


def id_method_patterns(obs: DataFrame) -> DataFrame:
    """Rows per habitat and identification method, blank methods excluded."""
    return _counts_by_habitat_and(obs, "ID_Method", drop_null=True)


ID_METHOD_PATTERNS_SQL = over_cleaned("""
SELECT Location_Type, ID_Method, COUNT(*) AS observations
FROM cleaned_observations WHERE ID_Method IS NOT NULL GROUP BY Location_Type, ID_Method
""")


def sex_ratio(obs: DataFrame) -> DataFrame:
    """Rows per habitat and recorded sex, the not-recorded label included."""
    return _counts_by_habitat_and(obs, "Sex", drop_null=False)


SEX_RATIO_SQL = over_cleaned("""
SELECT Location_Type, Sex, COUNT(*) AS observations
FROM cleaned_observations GROUP BY Location_Type, Sex
""")


def env_conditions_summary(obs: DataFrame) -> DataFrame:
    """Per habitat: mean temperature and humidity, temperature range; one decimal."""
    return obs.groupBy(LT).agg(
        round_measure(F.avg("Temperature")).alias("avg_temp"),
        round_measure(F.avg("Humidity")).alias("avg_humidity"),
        round_measure(F.min("Temperature")).alias("min_temp"),
        round_measure(F.max("Temperature")).alias("max_temp"),
    )


ENV_CONDITIONS_SUMMARY_SQL = over_cleaned("""
SELECT Location_Type, ROUND(AVG(Temperature), 1) AS avg_temp, ROUND(AVG(Humidity), 1) AS avg_humidity,
       ROUND(MIN(Temperature), 1) AS min_temp, ROUND(MAX(Temperature), 1) AS max_temp
FROM cleaned_observations GROUP BY Location_Type
""")


def disturbance_effect(obs: DataFrame) -> DataFrame:
    """Rows per habitat and disturbance level, rows without a level excluded."""
    return _counts_by_habitat_and(obs, "Disturbance", drop_null=True)


DISTURBANCE_EFFECT_SQL = over_cleaned("""
SELECT Location_Type, Disturbance, COUNT(*) AS observations
FROM cleaned_observations WHERE Disturbance IS NOT NULL GROUP BY Location_Type, Disturbance
""")


def distance_distribution(obs: DataFrame) -> DataFrame:
    """Rows per habitat and distance band, unusual labels kept as their own groups."""
    return _counts_by_habitat_and(obs, "Distance", drop_null=False)


DISTANCE_DISTRIBUTION_SQL = over_cleaned("""
SELECT Location_Type, Distance, COUNT(*) AS observations
FROM cleaned_observations GROUP BY Location_Type, Distance
""")


def flyover_frequency(obs: DataFrame) -> DataFrame:
    """Rows per habitat and flyover flag; an unknown flag is its own group."""
    return count_by(obs, [LT, "Flyover_Observed"], OBS)


FLYOVER_FREQUENCY_SQL = over_cleaned("""
SELECT Location_Type, Flyover_Observed, COUNT(*) AS observations
FROM cleaned_observations GROUP BY Location_Type, Flyover_Observed
""")


def observer_activity(obs: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` busiest (observer, habitat) pairs, with the species each saw."""
    grouped = obs.groupBy("Observer", LT).agg(
        _observations(), distinct_count("Scientific_Name").alias("species_seen")
    )
    order = [F.col(OBS).desc(), F.col("Observer").asc_nulls_last(), F.col(LT).asc_nulls_last()]
    return top_k(grouped, order, k)


OBSERVER_ACTIVITY_SQL = over_cleaned("""
SELECT Observer, Location_Type, COUNT(*) AS observations,
       COUNT(DISTINCT Scientific_Name) AS species_seen
FROM cleaned_observations GROUP BY Observer, Location_Type
ORDER BY observations DESC, Observer ASC NULLS LAST, Location_Type ASC NULLS LAST
LIMIT 15
""")


def watchlist_species(obs: DataFrame) -> DataFrame:
    """Rows of watchlist species per habitat and name; most observed first."""
    keys = [LT, "Common_Name", "Scientific_Name"]
    return count_by(obs.filter(F.col("PIF_Watchlist_Status")), keys, OBS).orderBy(
        F.col(OBS).desc(), *[F.col(k).asc_nulls_last() for k in keys]
    )


WATCHLIST_SPECIES_SQL = over_cleaned("""
SELECT Location_Type, Common_Name, Scientific_Name, COUNT(*) AS observations
FROM cleaned_observations WHERE PIF_Watchlist_Status
GROUP BY Location_Type, Common_Name, Scientific_Name
""")


def conservation_summary(obs: DataFrame) -> DataFrame:
    """Per habitat: watchlist rows, stewardship rows and all rows, in the order of the habitats."""
    return obs.groupBy(LT).agg(
        F.count_if(F.col("PIF_Watchlist_Status")).alias("watchlist_obs"),
        F.count_if(F.col("Regional_Stewardship_Status")).alias("stewardship_obs"),
        F.count(F.lit(1)).alias("total_obs"),
    ).orderBy(LT)


CONSERVATION_SUMMARY_SQL = over_cleaned("""
SELECT Location_Type,
       CAST(COALESCE(SUM(CASE WHEN PIF_Watchlist_Status THEN 1 ELSE 0 END), 0) AS BIGINT) AS watchlist_obs,
       CAST(COALESCE(SUM(CASE WHEN Regional_Stewardship_Status THEN 1 ELSE 0 END), 0) AS BIGINT)
         AS stewardship_obs,
       COUNT(*) AS total_obs
FROM cleaned_observations GROUP BY Location_Type
""")


def visit_patterns(obs: DataFrame) -> DataFrame:
    """Rows and species per habitat and visit number."""
    return (
        obs.groupBy(LT, "Visit")
        .agg(_observations(), distinct_count("Scientific_Name").alias("unique_species"))
        .orderBy(LT, "Visit")
    )


VISIT_PATTERNS_SQL = over_cleaned("""
SELECT Location_Type, Visit, COUNT(*) AS observations,
       COUNT(DISTINCT Scientific_Name) AS unique_species
FROM cleaned_observations GROUP BY Location_Type, Visit
""")


def plot_level_diversity(obs: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` (plot, habitat) pairs with the most distinct species."""
    grouped = obs.groupBy("Plot_Name", LT).agg(
        _observations(), distinct_count("Scientific_Name").alias("unique_species")
    )
    order = [F.col("unique_species").desc(), F.col("Plot_Name").asc_nulls_last(), F.col(LT).asc_nulls_last()]
    return top_k(grouped, order, k)


PLOT_LEVEL_DIVERSITY_SQL = over_cleaned("""
SELECT Plot_Name, Location_Type, COUNT(*) AS observations,
       COUNT(DISTINCT Scientific_Name) AS unique_species
FROM cleaned_observations GROUP BY Plot_Name, Location_Type
ORDER BY unique_species DESC, Plot_Name ASC NULLS LAST, Location_Type ASC NULLS LAST
LIMIT 15
""")


# -- shares of a habitat -------------------------------------------------------


def _with_share(rows: DataFrame) -> DataFrame:
    return share_within_group(rows, [LT], OBS).orderBy(
        F.col(LT).asc_nulls_last(), F.col(OBS).desc(), *[F.col(c).asc_nulls_last() for c in rows.columns[1:-1]]
    )


def id_method_share(obs: DataFrame) -> DataFrame:
    """Each method's percentage of its habitat's rows that name a method."""
    return _with_share(id_method_patterns(obs))


def disturbance_share(obs: DataFrame) -> DataFrame:
    """Each level's percentage of its habitat's rows that record a level."""
    return _with_share(disturbance_effect(obs))


def unit_share(obs: DataFrame) -> DataFrame:
    """Each unit code's percentage of all its habitat's rows (NULL codes included)."""
    rows = admin_unit_hotspots(obs).drop("species_count")
    return share_within_group(rows, [LT], OBS).orderBy(
        F.col(LT).asc_nulls_last(), F.col(OBS).desc(), F.col("Admin_Unit_Code").asc_nulls_last()
    )


def _share_sql(inner: str, keys: str) -> str:
    return over_cleaned(f"""
SELECT {keys}, observations,
       100 * CAST(observations AS DOUBLE)
         / CAST(SUM(observations) OVER (PARTITION BY Location_Type) AS DOUBLE) AS pct
FROM ({inner})
""")


ID_METHOD_SHARE_SQL = _share_sql(
    "SELECT Location_Type, ID_Method, COUNT(*) AS observations FROM cleaned_observations "
    "WHERE ID_Method IS NOT NULL GROUP BY Location_Type, ID_Method",
    "Location_Type, ID_Method",
)
DISTURBANCE_SHARE_SQL = _share_sql(
    "SELECT Location_Type, Disturbance, COUNT(*) AS observations FROM cleaned_observations "
    "WHERE Disturbance IS NOT NULL GROUP BY Location_Type, Disturbance",
    "Location_Type, Disturbance",
)
UNIT_SHARE_SQL = _share_sql(
    "SELECT Admin_Unit_Code, Admin_Unit_Name, Location_Type, COUNT(*) AS observations "
    "FROM cleaned_observations GROUP BY Admin_Unit_Code, Admin_Unit_Name, Location_Type",
    "Admin_Unit_Code, Admin_Unit_Name, Location_Type",
)


def shared_top_species(obs: DataFrame, n: int = 10) -> DataFrame:
    """Common names in the top ``n`` of every habitat present in that ranking.

    The ranking holds at most ``n`` rows per habitat, so the window that
    counts the habitats runs over a bounded handful of rows.
    """
    top = top_species_by_habitat(obs, n)
    habitats_present = F.size(F.collect_set(LT).over(Window.partitionBy()))
    per_name = top.withColumn("__all", habitats_present).groupBy("Common_Name", "__all").agg(
        F.count_distinct(LT).alias("__in")
    )
    return (
        per_name.filter(F.col("__in") == F.col("__all"))
        .select("Common_Name")
        .orderBy(F.col("Common_Name").asc_nulls_last())
    )


SHARED_TOP_SPECIES_SQL = over_cleaned("""
, top AS (
  SELECT Location_Type, Common_Name FROM (
    SELECT Location_Type, Common_Name,
           row_number() OVER (PARTITION BY Location_Type
                              ORDER BY COUNT(*) DESC, Common_Name ASC NULLS LAST) AS rn
    FROM cleaned_observations GROUP BY Location_Type, Common_Name)
  WHERE rn <= 10)
SELECT Common_Name FROM top GROUP BY Common_Name
HAVING COUNT(DISTINCT Location_Type) = (SELECT COUNT(DISTINCT Location_Type) FROM top)
""")

# The analyses of the survey's query suite, in suite order.
EDA_QUERIES = {
    "diversity_by_habitat": diversity_by_habitat,
    "top_species_by_habitat": top_species_by_habitat,
    "admin_unit_hotspots": admin_unit_hotspots,
    "seasonal_trends": seasonal_trends,
    "monthly_trends": monthly_trends,
    "id_method_patterns": id_method_patterns,
    "sex_ratio": sex_ratio,
    "env_conditions_summary": env_conditions_summary,
    "disturbance_effect": disturbance_effect,
    "distance_distribution": distance_distribution,
    "flyover_frequency": flyover_frequency,
    "observer_activity": observer_activity,
    "watchlist_species": watchlist_species,
    "conservation_summary": conservation_summary,
    "visit_patterns": visit_patterns,
    "plot_level_diversity": plot_level_diversity,
}
