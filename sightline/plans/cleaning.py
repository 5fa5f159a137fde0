"""The cleaning job's core: from consolidated raw sightings to cleaned observations.

Order matters and follows the survey's own cleaning: repeated rows are dropped
first, on the raw values, so rows that differ only in white space both stay;
then unit names are looked up on the raw code, dates and times are parsed,
text is trimmed and missing categories are filled. Only the de-duplication
removes rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.dates import month_name, parse_survey_date, season
from sightline.functions.text import strip_text
from sightline.functions.times import duration_minutes, parse_time_of_day
from sightline.operators.joins import lookup_enrich
from sightline.operators.sets import drop_exact_duplicates, one_of_equal_rows, short_digest
from sightline.plans.consolidate import CONSOLIDATED_SIGHTINGS_SQL
from sightline.schema import (
    CLEAN_COLUMNS,
    FILLED_COLUMNS,
    FLAG_COLUMNS,
    NOT_RECORDED,
    STRIP_CHARACTERS,
    STRIPPED_TEXT_COLUMNS,
)

PROVENANCE_COLUMNS = ["Source_File"]
# Raw columns behind the usual selections, which then run before repeats are dropped.
SELECTED_BY = ["Location_Type", "Admin_Unit_Code", "Date", "Common_Name"]


def drop_repeated_rows(raw: DataFrame, gather_by: Sequence[str] = ()) -> DataFrame:
    """Distinct raw rows, judged on every column but the file they came in."""
    return drop_exact_duplicates(raw, PROVENANCE_COLUMNS, () if gather_by else SELECTED_BY, gather_by)


def add_unit_names(df: DataFrame, park_units: DataFrame) -> DataFrame:
    """``Admin_Unit_Name`` for codes equal to a park unit code exactly, else NULL."""
    return lookup_enrich(df, park_units, "Admin_Unit_Code", "unit_code", "unit_name", "Admin_Unit_Name")


def derive_fields(df: DataFrame) -> DataFrame:
    """Parse dates and times, derive calendar parts and the duration, trim and fill text.

    Two projections: the first parses and trims each raw value once, the
    second derives month, month name, season and duration from the parsed
    values. Missing ``Sex`` and ``Distance`` are filled after trimming, so a
    blank value stays an empty string.
    """
    present = set(df.columns)
    parsed = {
        "Date": parse_survey_date("Date"),
        "Start_Time": parse_time_of_day("Start_Time"),
        "End_Time": parse_time_of_day("End_Time"),
    }
    for c in STRIPPED_TEXT_COLUMNS:
        if c in present:
            parsed[c] = strip_text(c)
    for c in FILLED_COLUMNS:
        if c in present:
            parsed[c] = F.coalesce(parsed.get(c, F.col(c)), F.lit(NOT_RECORDED))
    for c in FLAG_COLUMNS:
        if c in present:
            parsed[c] = F.col(c).cast("boolean")
    first = df.select(*[parsed[c].alias(c) if c in parsed else F.col(c) for c in df.columns])
    month = F.month("Date")
    derived = {
        "Month": month,
        "Month_Name": month_name("Date"),
        "Season": season(month),
        "Observation_Duration_Min": duration_minutes("Start_Time", "End_Time"),
    }
    return first.select(*first.columns, *[e.alias(n) for n, e in derived.items()])


def _cleaned(rows: DataFrame, park_units: DataFrame) -> DataFrame:
    return derive_fields(add_unit_names(rows, park_units)).select(*CLEAN_COLUMNS)


def clean_observations(raw: DataFrame, park_units: DataFrame, gather_by: Sequence[str] = ()) -> DataFrame:
    """Cleaned observations from the consolidated raw table, in the cleaned column order.

    ``gather_by`` names the columns by which the result will be stored in
    folders; cleaning must not change them.
    """
    return _cleaned(drop_repeated_rows(raw, gather_by), park_units)


def observations_to_count(raw: DataFrame, park_units: DataFrame) -> DataFrame:
    """The rows of :func:`clean_observations`, for analyses that read a few columns: only these are shuffled."""
    return _cleaned(one_of_equal_rows(raw, PROVENANCE_COLUMNS), park_units)


def gathered_observations(raw: DataFrame, park_units: DataFrame, prepare: Callable[[DataFrame], DataFrame], by: Sequence[str]) -> DataFrame:
    """The rows of :func:`observations_to_count` after ``prepare``, those equal in ``by`` in one task.

    An analysis that groups by these columns then needs no shuffle of its own.
    Copies of a row are equal in them, so they meet as well. ``prepare`` must work row by row.
    """
    kept = raw.drop(*PROVENANCE_COLUMNS)
    rows = prepare(derive_fields(kept.withColumn("_digest", short_digest(kept))))
    others = [F.first(c).alias(c) for c in rows.columns if c not in [*by, "_digest"]]
    return add_unit_names(rows.repartition(*by).groupBy(*by, "_digest").agg(*others), park_units).select(*CLEAN_COLUMNS)


def cleaned_values(raw: DataFrame, park_units: DataFrame) -> DataFrame:
    """The cleaned rows with repeats still in, for analyses that only read sets of values.

    Dropping repeats removes copies, never values, and every cleaning step is
    row by row. So distinct values, distinct counts, minima and maxima over
    these rows equal those over the cleaned table, without the whole-row
    shuffle; only narrow columns reach the analysis's own aggregate. Anything
    that counts rows must use :func:`clean_observations`.
    """
    return _cleaned(raw.drop(*PROVENANCE_COLUMNS), park_units)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the cleaned observations, over views named
# forest_sightings, grassland_sightings and park_units. Each analysis's
# reference SQL reads it as the CTE ``cleaned_observations``.

_STRIP_SQL = "||".join(f"chr({ord(c)})" for c in STRIP_CHARACTERS)
_DATE_SQL_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
_TIME_SQL_PATTERN = "([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,2}))?"


def strip_sql(col: str) -> str:
    return f"trim({col}, {_STRIP_SQL})"


def date_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{_DATE_SQL_PATTERN}') THEN TRY_CAST({col} AS TIMESTAMP) END"


def time_sql(col: str) -> str:
    def part(i: int) -> str:
        return f"TRY_CAST(NULLIF(regexp_extract({col}, '^{_TIME_SQL_PATTERN}$', {i}), '') AS INTEGER)"

    h, m, s = part(1), part(2), f"COALESCE({part(4)}, 0)"
    return (
        f"CASE WHEN regexp_full_match({col}, '{_TIME_SQL_PATTERN}') AND {h} <= 23 AND {m} <= 59"
        f" AND {s} <= 59 THEN printf('%02d:%02d:%02d', {h}, {m}, {s}) END"
    )


def season_sql(month: str) -> str:
    return (
        f"CASE WHEN {month} IN (12, 1, 2) THEN 'Winter' WHEN {month} IN (3, 4, 5) THEN 'Spring' "
        f"WHEN {month} IN (6, 7, 8) THEN 'Summer' WHEN {month} IS NOT NULL THEN 'Fall' END"
    )


def _minute_sql(t: str) -> str:
    return f"(CAST(substr({t}, 1, 2) AS INTEGER) * 60 + CAST(substr({t}, 4, 2) AS INTEGER))"


_DEDUP_SQL_COLUMNS = """Admin_Unit_Sheet, Admin_Unit_Code, Sub_Unit_Code, Site_Name, Plot_Name,
    Location_Type, Year, Date, Start_Time, End_Time, Observer, Visit, Interval_Length, ID_Method,
    Distance, Flyover_Observed, Sex, Common_Name, Scientific_Name, AcceptedTSN, Taxon_Code, AOU_Code,
    PIF_Watchlist_Status, Regional_Stewardship_Status, Temperature, Humidity, Sky, Wind, Disturbance,
    Previously_Obs, Initial_Three_Min_Cnt"""


def _stripped(col: str) -> str:
    return f"{strip_sql(col)} AS {col}"


CLEANED_OBSERVATIONS_SQL = f"""
WITH consolidated AS ({CONSOLIDATED_SIGHTINGS_SQL}
),
distinct_rows AS (
  SELECT DISTINCT {_DEDUP_SQL_COLUMNS}
  FROM consolidated
),
parsed AS (
  SELECT r.*, u.unit_name AS Admin_Unit_Name,
         {date_sql('r.Date')} AS parsed_date,
         {time_sql('r.Start_Time')} AS start_hms,
         {time_sql('r.End_Time')} AS end_hms
  FROM distinct_rows r LEFT JOIN park_units u ON u.unit_code = r.Admin_Unit_Code
)
SELECT Admin_Unit_Code, {_stripped('Sub_Unit_Code')}, {_stripped('Site_Name')}, Plot_Name,
       Location_Type, Year, parsed_date AS Date, start_hms AS Start_Time, end_hms AS End_Time,
       {_stripped('Observer')}, Visit, {_stripped('Interval_Length')}, {_stripped('ID_Method')},
       COALESCE({strip_sql('Distance')}, '{NOT_RECORDED}') AS Distance, Flyover_Observed,
       COALESCE({strip_sql('Sex')}, '{NOT_RECORDED}') AS Sex,
       {_stripped('Common_Name')}, {_stripped('Scientific_Name')}, AcceptedTSN, Taxon_Code,
       {_stripped('AOU_Code')}, PIF_Watchlist_Status, Regional_Stewardship_Status, Temperature,
       Humidity, {_stripped('Sky')}, {_stripped('Wind')}, {_stripped('Disturbance')},
       Previously_Obs, Initial_Three_Min_Cnt, Admin_Unit_Sheet, Admin_Unit_Name,
       CAST(month(parsed_date) AS INTEGER) AS Month, monthname(parsed_date) AS Month_Name,
       {season_sql('month(parsed_date)')} AS Season,
       CAST(CASE WHEN {_minute_sql('end_hms')} - {_minute_sql('start_hms')} >= 0
                 THEN {_minute_sql('end_hms')} - {_minute_sql('start_hms')} END AS INTEGER)
         AS Observation_Duration_Min
FROM parsed
"""


def over_cleaned(sql: str) -> str:
    """Prefix a query over ``cleaned_observations`` with the cleaning CTE."""
    return f"WITH cleaned_observations AS ({CLEANED_OBSERVATIONS_SQL})\n{sql}"
