"""Data-quality views of the cleaning: report figures, repeats, recodes, parse audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.dates import month_name, parse_survey_date, season
from sightline.functions.times import parse_time_of_day
from sightline.operators.sets import short_digest
from sightline.plans.cleaning import (
    CLEANED_OBSERVATIONS_SQL,
    PROVENANCE_COLUMNS,
    date_sql,
    over_cleaned,
    season_sql,
    time_sql,
)
from sightline.plans.consolidate import CONSOLIDATED_SIGHTINGS_SQL
from sightline.schema import HABITATS, HUMIDITY_RANGE, TEMPERATURE_RANGE

LT = "Location_Type"


def repeat_groups(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row (file name ignored) with ``__copies``, its raw count, and the columns that are reported on.

    This is the de-duplication's own aggregate, so raw and distinct counts come
    from one shuffle. A short digest stands for the rest of the row there.
    """
    digest = short_digest(raw.drop(*PROVENANCE_COLUMNS)).alias("__digest")
    return raw.groupBy(digest, LT, "Temperature", "Humidity").agg(F.count(F.lit(1)).alias("__copies"))


def _out_of(col: str, bounds: tuple[float, float]) -> F.Column:
    lo, hi = bounds
    return F.count_if((F.col(col) < F.lit(lo)) | (F.col(col) > F.lit(hi)))


def cleaning_report(
    raw: DataFrame,
    temperature_range: tuple[float, float] = TEMPERATURE_RANGE,
    humidity_range: tuple[float, float] = HUMIDITY_RANGE,
) -> DataFrame:
    """One row: raw rows per habitat and in total, repeats removed, final rows, range counts.

    The range counts are taken after de-duplication; NULL is never out of
    range. Every count is 0, not NULL, on empty input.
    """
    groups = repeat_groups(raw)

    def total(cond: F.Column | None = None) -> F.Column:
        c = F.col("__copies") if cond is None else F.when(cond, F.col("__copies"))
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    report = groups.agg(
        total(F.col(LT) == "Forest").alias("forest_raw_rows"),
        total(F.col(LT) == "Grassland").alias("grassland_raw_rows"),
        total().alias("combined_raw_rows"),
        F.count(F.lit(1)).alias("final_rows"),
        _out_of("Temperature", temperature_range).alias("temp_out_of_range"),
        _out_of("Humidity", humidity_range).alias("humidity_out_of_range"),
    )
    return report.select(
        "forest_raw_rows",
        "grassland_raw_rows",
        "combined_raw_rows",
        (F.col("combined_raw_rows") - F.col("final_rows")).alias("duplicates_removed"),
        "final_rows",
        "temp_out_of_range",
        "humidity_out_of_range",
    )


CLEANING_REPORT_SQL = f"""
WITH consolidated AS ({CONSOLIDATED_SIGHTINGS_SQL}
),
cleaned AS ({CLEANED_OBSERVATIONS_SQL})
SELECT
  (SELECT COUNT(*) FROM consolidated WHERE Location_Type = 'Forest') AS forest_raw_rows,
  (SELECT COUNT(*) FROM consolidated WHERE Location_Type = 'Grassland') AS grassland_raw_rows,
  (SELECT COUNT(*) FROM consolidated) AS combined_raw_rows,
  (SELECT COUNT(*) FROM consolidated) - (SELECT COUNT(*) FROM cleaned) AS duplicates_removed,
  (SELECT COUNT(*) FROM cleaned) AS final_rows,
  (SELECT COUNT(*) FROM cleaned WHERE Temperature < -20 OR Temperature > 120) AS temp_out_of_range,
  (SELECT COUNT(*) FROM cleaned WHERE Humidity < 0 OR Humidity > 100) AS humidity_out_of_range
"""


def duplicates_by_source(raw: DataFrame, habitats: list[str] = HABITATS) -> DataFrame:
    """Per habitat: raw rows, repeated rows removed and cleaned rows; every listed habitat has a row.

    The habitat list is stacked onto the distinct-row groups as uncounted
    marker rows, so a habitat without rows gets zeros from the same aggregate.
    """
    groups = repeat_groups(raw).select(LT, "__copies", F.lit(True).alias("__real"))
    markers = raw.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(h) for h in habitats])).alias(LT),
        F.lit(0).cast("long").alias("__copies"),
        F.lit(False).alias("__real"),
    )
    per = groups.unionByName(markers).groupBy(LT).agg(
        F.sum("__copies").cast("long").alias("raw_rows"), F.count_if(F.col("__real")).alias("cleaned_rows")
    )
    return per.select(
        LT,
        "raw_rows",
        (F.col("raw_rows") - F.col("cleaned_rows")).alias("duplicates_removed"),
        "cleaned_rows",
    ).orderBy(LT)


DUPLICATES_BY_SOURCE_SQL = f"""
WITH consolidated AS ({CONSOLIDATED_SIGHTINGS_SQL}
),
cleaned AS ({CLEANED_OBSERVATIONS_SQL}),
r AS (SELECT Location_Type, COUNT(*) AS raw_rows FROM consolidated GROUP BY Location_Type),
c AS (SELECT Location_Type, COUNT(*) AS cleaned_rows FROM cleaned GROUP BY Location_Type),
h(Location_Type) AS (VALUES ('Forest'), ('Grassland'))
SELECT h.Location_Type, COALESCE(raw_rows, 0) AS raw_rows,
       COALESCE(raw_rows, 0) - COALESCE(cleaned_rows, 0) AS duplicates_removed,
       COALESCE(cleaned_rows, 0) AS cleaned_rows
FROM h LEFT JOIN r USING (Location_Type) LEFT JOIN c USING (Location_Type)
"""


def missing_value_counts(distinct_raw: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per filled column, the de-duplicated rows whose value was NULL before filling.

    Takes the distinct raw rows (before trimming and filling); blank values
    are not NULL and are not counted.
    """
    cols = cols or ["Sex", "Distance"]
    counts = distinct_raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.unpivot([], cols, "column_name", "recoded")


MISSING_VALUE_COUNTS_SQL = f"""
WITH consolidated AS ({CONSOLIDATED_SIGHTINGS_SQL}
),
d AS (SELECT DISTINCT * EXCLUDE (Source_File) FROM consolidated)
SELECT 'Sex' AS column_name, COUNT(*) FILTER (WHERE Sex IS NULL) AS recoded FROM d
UNION ALL
SELECT 'Distance', COUNT(*) FILTER (WHERE Distance IS NULL) FROM d
"""


def survey_window(obs: DataFrame) -> DataFrame:
    """First and last parsed survey date."""
    return obs.agg(F.min("Date").alias("first_date"), F.max("Date").alias("last_date"))


SURVEY_WINDOW_SQL = over_cleaned("""
SELECT MIN(Date) AS first_date, MAX(Date) AS last_date FROM cleaned_observations
""")


def unit_lookup_misses(obs: DataFrame) -> DataFrame:
    """Raw unit codes that found no park unit name, with rows per habitat."""
    misses = obs.filter(F.col("Admin_Unit_Name").isNull())
    return misses.groupBy("Admin_Unit_Code", LT).agg(F.count(F.lit(1)).alias("observations")).orderBy(
        F.col("observations").desc(), F.col("Admin_Unit_Code").asc_nulls_last(), LT
    )


UNIT_LOOKUP_MISSES_SQL = over_cleaned("""
SELECT Admin_Unit_Code, Location_Type, COUNT(*) AS observations
FROM cleaned_observations WHERE Admin_Unit_Name IS NULL GROUP BY Admin_Unit_Code, Location_Type
""")


def date_parse_audit(raw: DataFrame) -> DataFrame:
    """How each distinct raw date text is read, with its raw row count.

    Rows are counted first and each distinct text is parsed once.
    """
    texts = raw.groupBy(F.col("Date").alias("raw_date")).agg(F.count(F.lit(1)).alias("raw_rows"))
    parsed = texts.withColumn("Date", parse_survey_date("raw_date")).withColumn("Month", F.month("Date"))
    return parsed.select(
        "raw_date", "Date", "Month", month_name("Date").alias("Month_Name"), season("Month").alias("Season"),
        "raw_rows",
    ).orderBy(F.col("raw_rows").desc(), F.col("raw_date").asc_nulls_last())


DATE_PARSE_AUDIT_SQL = f"""
WITH consolidated AS ({CONSOLIDATED_SIGHTINGS_SQL}
),
t AS (SELECT Date AS raw_date, COUNT(*) AS raw_rows FROM consolidated GROUP BY Date),
p AS (SELECT raw_date, raw_rows, {date_sql('raw_date')} AS d FROM t)
SELECT raw_date, d AS Date, CAST(month(d) AS INTEGER) AS Month, monthname(d) AS Month_Name,
       {season_sql('month(d)')} AS Season, raw_rows
FROM p
"""


def time_parse_audit(raw: DataFrame) -> DataFrame:
    """How each distinct non-NULL start or end time text is read, with row counts per column."""
    pairs = raw.select("Start_Time", "End_Time").unpivot([], ["Start_Time", "End_Time"], "which", "raw_time")
    counts = pairs.filter(F.col("raw_time").isNotNull()).groupBy("raw_time").agg(
        F.count_if(F.col("which") == "Start_Time").alias("start_rows"),
        F.count_if(F.col("which") == "End_Time").alias("end_rows"),
    )
    return counts.select(
        "raw_time", parse_time_of_day("raw_time").alias("parsed_time"), "start_rows", "end_rows"
    ).orderBy(F.col("raw_time"))


TIME_PARSE_AUDIT_SQL = f"""
WITH consolidated AS ({CONSOLIDATED_SIGHTINGS_SQL}
),
s AS (SELECT Start_Time AS raw_time, COUNT(*) AS n FROM consolidated WHERE Start_Time IS NOT NULL GROUP BY 1),
e AS (SELECT End_Time AS raw_time, COUNT(*) AS n FROM consolidated WHERE End_Time IS NOT NULL GROUP BY 1),
k AS (SELECT raw_time FROM s UNION SELECT raw_time FROM e)
SELECT k.raw_time, {time_sql('k.raw_time')} AS parsed_time,
       COALESCE(s.n, 0) AS start_rows, COALESCE(e.n, 0) AS end_rows
FROM k LEFT JOIN s ON s.raw_time = k.raw_time LEFT JOIN e ON e.raw_time = k.raw_time
"""
