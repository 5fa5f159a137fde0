"""What observers did in the field: effort, stretches of work and clashes in their times, and the weather they met."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.dates import calendar_day
from sightline.plans.cleaning import over_cleaned

LT = "Location_Type"
LEVELS = {0: "plot", 1: "unit", 3: "habitat", 7: "all"}
SHARES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def _second(time: str) -> Column:
    """The second of the day of an ``HH:mm:ss`` text."""
    hours, minutes, seconds = (F.substring(time, at, 2).cast("int") for at in (1, 4, 7))
    return hours * 3600 + minutes * 60 + seconds


def _minute(time: str) -> Column:
    return F.substring(time, 1, 2).cast("int") * 60 + F.substring(time, 4, 2).cast("int")


def effort_totals(obs: DataFrame) -> DataFrame:
    """Counts made, minutes spent, survey days and observers per plot, unit, habitat and overall, in one pass."""
    place = [LT, "Admin_Unit_Sheet", "Plot_Name"]
    count = [*place, "Observer", calendar_day("Date").alias("day"), "Start_Time", "End_Time"]
    # The minutes follow from the times, so they don't tell counts apart.
    counts = obs.select(*count, "Observation_Duration_Min").distinct()
    totals = counts.rollup(*place).agg(
        F.grouping_id().alias("grouped"),
        F.count(F.lit(1)).alias("counts"),
        F.coalesce(F.sum("Observation_Duration_Min"), F.lit(0)).cast("long").alias("minutes"),
        F.count_distinct("day").alias("survey_days"),
        F.count_distinct("Observer").alias("observers"),
    )
    level = F.get(F.array(*[F.lit(LEVELS.get(i)) for i in range(8)]), F.col("grouped").cast("int"))
    return totals.select(level.alias("level"), *place, "counts", "minutes", "survey_days", "observers")


_EFFORT_COLUMNS = "COUNT(*) AS counts, COALESCE(SUM(m), 0) AS minutes, COUNT(DISTINCT day) AS survey_days, COUNT(DISTINCT Observer) AS observers"
EFFORT_TOTALS_SQL = over_cleaned(f"""
, c AS (SELECT Location_Type, Admin_Unit_Sheet, Plot_Name, Observer, CAST(Date AS DATE) AS day, Start_Time, End_Time,
               MIN(Observation_Duration_Min) AS m FROM cleaned_observations GROUP BY ALL)
SELECT 'plot' AS level, Location_Type, Admin_Unit_Sheet, Plot_Name, {_EFFORT_COLUMNS} FROM c GROUP BY ALL
UNION ALL SELECT 'unit', Location_Type, Admin_Unit_Sheet, NULL, {_EFFORT_COLUMNS} FROM c GROUP BY ALL
UNION ALL SELECT 'habitat', Location_Type, NULL, NULL, {_EFFORT_COLUMNS} FROM c GROUP BY ALL
UNION ALL SELECT 'all', NULL, NULL, NULL, {_EFFORT_COLUMNS} FROM c
""")


def _timed(obs: DataFrame, *needed: str) -> DataFrame:
    """How often each observer's times at a plot are on rows that name both in order."""
    rows = obs.dropna(subset=["Observer", "Date", "Start_Time", "End_Time", *needed]).where("End_Time >= Start_Time")
    return rows.groupBy("Observer", calendar_day("Date").alias("Date"), LT, "Plot_Name", "Start_Time", "End_Time").agg(F.count(F.lit(1)).alias("observations"))


def observer_sessions(obs: DataFrame, max_gap: int = 30) -> DataFrame:
    """Stretches of an observer's day without a pause of more than ``max_gap`` minutes."""
    times = _timed(obs).withColumns({"start": _second("Start_Time"), "end": _second("End_Time")})
    day = Window.partitionBy("Observer", "Date").orderBy("start", "end", LT, "Plot_Name")
    until = F.max("end").over(day.rowsBetween(Window.unboundedPreceding, -1))
    paused = times.withColumn("paused", F.coalesce(F.col("start") - until > max_gap * 60, F.lit(True)).cast("int"))
    sessions = paused.withColumn("session", F.sum("paused").over(day)).groupBy("Observer", "Date", "session")
    found = sessions.agg(
        F.min("Start_Time").alias("session_start"),
        F.max("End_Time").alias("session_end"),
        F.count_distinct(F.when(F.col("Plot_Name").isNotNull(), F.struct(LT, "Plot_Name"))).alias("plots"),
        F.sum("observations").alias("observations"),
    )
    minutes = (_minute("session_end") - _minute("session_start")).alias("minutes")
    return found.select("Observer", "Date", "session_start", "session_end", minutes, "plots", "observations")


def impossible_observer_times(obs: DataFrame) -> DataFrame:
    """Counts that overlap another one by the same observer at a different plot.

    Counts are never paired. Those that overlap a given one are all that start before
    it ends, less those that have ended by its start. Both numbers are running sums over
    the observer's day, once over all plots and once over the same plot, whose
    difference is the number of clashes.
    """
    count = ["Observer", "Date", LT, "Plot_Name", "Start_Time", "End_Time"]
    counts = _timed(obs, "Plot_Name").withColumns({"start": _second("Start_Time"), "end": _second("End_Time")})
    bounds = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("starts")), F.struct(F.col("end").alias("at"), F.lit(0).alias("starts")))
    events = counts.select("*", F.inline(bounds))
    is_start, at_once = F.col("starts") == 1, (F.col("starts") == 1) & (F.col("start") == F.col("end"))

    def overlapping(*place: str) -> Column:
        """Summed over the two events of a count: how many counts of its observer, day and ``place`` overlap it."""
        day = Window.partitionBy("Observer", "Date", *place).orderBy("at")
        started = F.coalesce(F.sum("starts").over(day.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
        ended = F.sum(1 - F.col("starts")).over(day.rangeBetween(Window.unboundedPreceding, Window.currentRow))
        # A count without length has ended by its own start, though it never started before it.
        momentary = F.sum(at_once.cast("int")).over(day.rangeBetween(Window.currentRow, Window.currentRow))
        return F.when(is_start, F.when(at_once, momentary).otherwise(0) - ended).otherwise(started)

    clashes = events.select(*count, "observations", (overlapping() - overlapping(LT, "Plot_Name")).alias("clashes"))
    return clashes.groupBy(*count, "observations").agg(F.sum("clashes").alias("clashes")).where("clashes > 0").select(*count, "observations", "clashes")


IMPOSSIBLE_OBSERVER_TIMES_SQL = over_cleaned("""
, counts AS (
  SELECT Observer, CAST(Date AS DATE) AS Date, Location_Type, Plot_Name, Start_Time, End_Time, COUNT(*) AS observations
  FROM cleaned_observations WHERE Observer IS NOT NULL AND Date IS NOT NULL AND Plot_Name IS NOT NULL AND End_Time >= Start_Time GROUP BY ALL
)
SELECT a.*, COUNT(*) AS clashes FROM counts a JOIN counts b
  ON a.Observer = b.Observer AND a.Date = b.Date AND (a.Location_Type, a.Plot_Name) <> (b.Location_Type, b.Plot_Name)
 AND a.Start_Time < b.End_Time AND b.Start_Time < a.End_Time
GROUP BY ALL
""")


def weather_quantiles(obs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Quantiles of temperature and humidity per unit and habitat, each off by a rank of one in ``accuracy`` at most.

    Each task summarises its readings in a sketch of bounded size, and only these are merged.
    """
    group = [LT, "Admin_Unit_Sheet", "measure"]
    readings = obs.unpivot([LT, "Admin_Unit_Sheet"], ["Temperature", "Humidity"], "measure", "reading").where("reading is not null")
    found = readings.groupBy(*group).agg(F.count(F.lit(1)).alias("readings"), F.percentile_approx("reading", list(SHARES.values()), accuracy).alias("found"))
    return found.select(*group, "readings", *[F.col("found")[i].alias(name) for i, name in enumerate(SHARES)])
