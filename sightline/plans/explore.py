"""Exploration views: a selection of observations and the panels computed over it.

A :class:`Selection` compiles to one predicate, so the filter reaches the
Parquet scan of a stored cleaned table. For habitats, units and seasons
``None`` means every value the table holds, which as a membership test is the
same as "not NULL"; an empty list selects nothing. An empty species list
filters nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions.dates import calendar_day
from sightline.operators.aggregations import (
    conditional_distinct,
    count_by,
    distinct_count,
    flag_percentages,
    histograms,
)
from sightline.operators.filters import membership
from sightline.operators.ranking import order_by_category, top_k
from sightline.plans.cleaning import over_cleaned
from sightline.schema import DISTURBANCE_ORDER, HISTOGRAM_WIDTHS, SEASON_ORDER

LT = "Location_Type"
FACETS = ["Location_Type", "Admin_Unit_Code", "Season", "Common_Name"]


@dataclass(frozen=True)
class Selection:
    habitats: tuple[str, ...] | None = None
    units: tuple[str, ...] | None = None
    seasons: tuple[str, ...] | None = None
    species: tuple[str, ...] = field(default_factory=tuple)
    watchlist_only: bool = False

    def predicate(self) -> Column:
        cond = membership({LT: self.habitats, "Admin_Unit_Code": self.units, "Season": self.seasons})
        if self.species:
            cond = cond & F.col("Common_Name").isin(list(self.species))
        if self.watchlist_only:
            cond = cond & F.col("PIF_Watchlist_Status")
        return cond


DEFAULT_SELECTION = Selection()


def dash_filter_options(obs: DataFrame) -> DataFrame:
    """``(facet, value)``: the distinct non-NULL values each filter offers, sorted."""
    pairs = obs.select(*FACETS).unpivot([], FACETS, "facet", "value")
    return pairs.filter(F.col("value").isNotNull()).distinct().orderBy("facet", "value")


DASH_FILTER_OPTIONS_SQL = over_cleaned("""
SELECT DISTINCT facet, value FROM (
  SELECT 'Location_Type' AS facet, Location_Type AS value FROM cleaned_observations
  UNION ALL SELECT 'Admin_Unit_Code', Admin_Unit_Code FROM cleaned_observations
  UNION ALL SELECT 'Season', Season FROM cleaned_observations
  UNION ALL SELECT 'Common_Name', Common_Name FROM cleaned_observations)
WHERE value IS NOT NULL
""")


def dash_filtered_rows(obs: DataFrame, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """The selected rows, all columns, repeats kept."""
    return obs.filter(selection.predicate())


_DEFAULT_FILTER_SQL = (
    "Location_Type IS NOT NULL AND Admin_Unit_Code IS NOT NULL AND Season IS NOT NULL"
)


def _over_selected(sql: str) -> str:
    return over_cleaned(
        f", selected AS (SELECT * FROM cleaned_observations WHERE {_DEFAULT_FILTER_SQL})\n{sql}"
    )


DASH_FILTERED_ROWS_SQL = _over_selected("SELECT * FROM selected")


def dash_kpis(rows: DataFrame) -> DataFrame:
    """Exactly one row: rows, species, units and watchlist common names; zeros when empty."""
    return rows.agg(
        F.count(F.lit(1)).alias("total_observations"),
        distinct_count("Scientific_Name").alias("unique_species"),
        distinct_count("Admin_Unit_Code").alias("admin_units"),
        conditional_distinct("Common_Name", F.col("PIF_Watchlist_Status")).alias("watchlist_species"),
    )


DASH_KPIS_SQL = _over_selected("""
SELECT COUNT(*) AS total_observations, COUNT(DISTINCT Scientific_Name) AS unique_species,
       COUNT(DISTINCT Admin_Unit_Code) AS admin_units,
       COUNT(DISTINCT CASE WHEN PIF_Watchlist_Status THEN Common_Name END) AS watchlist_species
FROM selected
""")


def dash_top_species(rows: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most observed common names, habitats pooled; ascending count."""
    counts = count_by(rows.filter(F.col("Common_Name").isNotNull()), ["Common_Name"], "count")
    top = top_k(counts, [F.col("count").desc(), F.col("Common_Name").asc()], k)
    return top.orderBy(F.col("count").asc(), F.col("Common_Name").desc())


DASH_TOP_SPECIES_SQL = _over_selected("""
SELECT Common_Name, COUNT(*) AS count FROM selected WHERE Common_Name IS NOT NULL
GROUP BY Common_Name ORDER BY count DESC, Common_Name ASC LIMIT 15
""")


def _panel(rows: DataFrame, keys: list[str]) -> DataFrame:
    return count_by(rows, keys, "count", keep_null_keys=False)


def _panel_sql(keys: str) -> str:
    cond = " AND ".join(f"{k.strip()} IS NOT NULL" for k in keys.split(","))
    return _over_selected(f"SELECT {keys}, COUNT(*) AS count FROM selected WHERE {cond} GROUP BY {keys}")


def dash_sex_distribution(rows: DataFrame) -> DataFrame:
    return _panel(rows, [LT, "Sex"]).orderBy(LT, "Sex")


DASH_SEX_DISTRIBUTION_SQL = _panel_sql("Location_Type, Sex")


def dash_id_method(rows: DataFrame) -> DataFrame:
    return _panel(rows, [LT, "ID_Method"]).orderBy(LT, "ID_Method")


DASH_ID_METHOD_SQL = _panel_sql("Location_Type, ID_Method")


def dash_season_counts(rows: DataFrame) -> DataFrame:
    """Rows per season and habitat, seasons in calendar order."""
    return order_by_category(_panel(rows, ["Season", LT]), "Season", SEASON_ORDER, F.col(LT))


DASH_SEASON_COUNTS_SQL = _panel_sql("Season, Location_Type")


def dash_monthly_counts(rows: DataFrame) -> DataFrame:
    return _panel(rows, ["Month", LT]).orderBy("Month", LT)


DASH_MONTHLY_COUNTS_SQL = _panel_sql("Month, Location_Type")


def dash_daily_volume(rows: DataFrame) -> DataFrame:
    """Rows per calendar day, habitats pooled; days without rows are absent."""
    days = rows.filter(F.col("Date").isNotNull()).groupBy(calendar_day("Date").alias("Date"))
    return days.agg(F.count(F.lit(1)).alias("count")).orderBy("Date")


DASH_DAILY_VOLUME_SQL = _over_selected("""
SELECT CAST(Date AS DATE) AS Date, COUNT(*) AS count FROM selected WHERE Date IS NOT NULL
GROUP BY CAST(Date AS DATE)
""")


def dash_unit_counts(rows: DataFrame) -> DataFrame:
    """Rows per unit code, name and habitat; codes without a park unit name drop out."""
    return _panel(rows, ["Admin_Unit_Code", "Admin_Unit_Name", LT]).orderBy("Admin_Unit_Code", LT)


DASH_UNIT_COUNTS_SQL = _panel_sql("Admin_Unit_Code, Admin_Unit_Name, Location_Type")


def dash_plot_diversity(rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` (plot, habitat) pairs with the most distinct species."""
    grouped = rows.filter(F.col("Plot_Name").isNotNull()).groupBy("Plot_Name", LT).agg(
        distinct_count("Scientific_Name").alias("unique_species")
    )
    order = [F.col("unique_species").desc(), F.col("Plot_Name").asc(), F.col(LT).asc_nulls_last()]
    return top_k(grouped, order, k)


DASH_PLOT_DIVERSITY_SQL = _over_selected("""
SELECT Plot_Name, Location_Type, COUNT(DISTINCT Scientific_Name) AS unique_species
FROM selected WHERE Plot_Name IS NOT NULL GROUP BY Plot_Name, Location_Type
ORDER BY unique_species DESC, Plot_Name ASC, Location_Type ASC NULLS LAST LIMIT 20
""")


def dash_weather_histograms(rows: DataFrame, widths: dict[str, float] = HISTOGRAM_WIDTHS) -> DataFrame:
    """Equal-width, left-closed bin counts of each measure per habitat, bins aligned on 0."""
    return histograms(rows.filter(F.col(LT).isNotNull()), widths, [LT]).orderBy("measure", LT, "bin_lo")


DASH_WEATHER_HISTOGRAMS_SQL = _over_selected("""
SELECT 'Temperature' AS measure, Location_Type, floor(Temperature / 1.0) * 1.0 AS bin_lo,
       floor(Temperature / 1.0) * 1.0 + 1.0 AS bin_hi, COUNT(*) AS count
FROM selected WHERE Temperature IS NOT NULL AND Location_Type IS NOT NULL GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'Humidity', Location_Type, floor(Humidity / 5.0) * 5.0, floor(Humidity / 5.0) * 5.0 + 5.0, COUNT(*)
FROM selected WHERE Humidity IS NOT NULL AND Location_Type IS NOT NULL GROUP BY 1, 2, 3, 4
""")


def dash_disturbance(rows: DataFrame) -> DataFrame:
    """Rows per disturbance level and habitat, severity order first, then other values."""
    return order_by_category(_panel(rows, ["Disturbance", LT]), "Disturbance", DISTURBANCE_ORDER, F.col(LT))


DASH_DISTURBANCE_SQL = _panel_sql("Disturbance, Location_Type")


def dash_watchlist_counts(rows: DataFrame) -> DataFrame:
    """Watchlist rows per common name and habitat; empty when the selection has none."""
    watch = rows.filter(F.col("PIF_Watchlist_Status"))
    return _panel(watch, ["Common_Name", LT]).orderBy("Common_Name", LT)


DASH_WATCHLIST_COUNTS_SQL = _over_selected("""
SELECT Common_Name, Location_Type, COUNT(*) AS count FROM selected
WHERE PIF_Watchlist_Status AND Common_Name IS NOT NULL AND Location_Type IS NOT NULL
GROUP BY Common_Name, Location_Type
""")


def dash_conservation_pct(rows: DataFrame) -> DataFrame:
    """Per habitat, percent of flagged rows among rows whose flag is known; unrounded."""
    flags = {"PIF_Watchlist_Status": "watchlist_pct", "Regional_Stewardship_Status": "stewardship_pct"}
    pct = flag_percentages(rows.filter(F.col(LT).isNotNull()), [LT], list(flags))
    return pct.select(LT, *[F.col(f"{f}_pct").alias(name) for f, name in flags.items()]).orderBy(LT)


DASH_CONSERVATION_PCT_SQL = _over_selected("""
SELECT Location_Type,
       CASE WHEN COUNT(PIF_Watchlist_Status) > 0 THEN 100 * CAST(COUNT(*) FILTER (WHERE PIF_Watchlist_Status)
            AS DOUBLE) / CAST(COUNT(PIF_Watchlist_Status) AS DOUBLE) END AS watchlist_pct,
       CASE WHEN COUNT(Regional_Stewardship_Status) > 0 THEN 100 * CAST(COUNT(*) FILTER
            (WHERE Regional_Stewardship_Status) AS DOUBLE) / CAST(COUNT(Regional_Stewardship_Status) AS DOUBLE)
            END AS stewardship_pct
FROM selected WHERE Location_Type IS NOT NULL GROUP BY Location_Type
""")

# Panels computed over a selection, by name.
PANELS = {
    "dash_kpis": dash_kpis,
    "dash_top_species": dash_top_species,
    "dash_sex_distribution": dash_sex_distribution,
    "dash_id_method": dash_id_method,
    "dash_season_counts": dash_season_counts,
    "dash_monthly_counts": dash_monthly_counts,
    "dash_daily_volume": dash_daily_volume,
    "dash_unit_counts": dash_unit_counts,
    "dash_plot_diversity": dash_plot_diversity,
    "dash_weather_histograms": dash_weather_histograms,
    "dash_disturbance": dash_disturbance,
    "dash_watchlist_counts": dash_watchlist_counts,
    "dash_conservation_pct": dash_conservation_pct,
}
