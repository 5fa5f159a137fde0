"""Consolidation: stack the per-habitat sighting tables into one raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sightline.operators.sets import union_sources
from sightline.schema import RAW_SCHEMA

# Taxon code column names per habitat, folded into Taxon_Code; the forest name wins.
TAXON_ALIASES = ["NPSTaxonCode", "TaxonCode"]
MEASURES = ["Temperature", "Humidity"]


def standardize_habitat(df: DataFrame, habitat: str) -> DataFrame:
    """One habitat's sightings in the common raw schema, as a single projection.

    The habitat tag overwrites whatever ``Location_Type`` was typed, the taxon
    code columns fold into ``Taxon_Code`` (first non-NULL, forest name first),
    columns the habitat lacks become NULL, and NaN measures become NULL.
    Everything else keeps its raw value. The projection is written as SQL
    expressions so it is built with one call into the JVM.
    """
    present = set(df.columns)
    exprs = []
    for f in RAW_SCHEMA.fields:
        if f.name == "Location_Type":
            e = "'" + habitat.replace("'", "''") + "'"
        elif f.name == "Taxon_Code":
            aliases = [f"`{a}`" for a in TAXON_ALIASES if a in present]
            e = f"coalesce({', '.join(aliases)})" if aliases else "NULL"
        elif f.name in MEASURES and f.name in present:
            e = f"nanvl(`{f.name}`, CAST(NULL AS DOUBLE))"
        elif f.name in present:
            e = f"`{f.name}`"
        else:
            e = "NULL"
        exprs.append(f"CAST({e} AS {f.dataType.simpleString()}) AS `{f.name}`")
    return df.selectExpr(*exprs)


def consolidate(sources: dict[str, DataFrame]) -> DataFrame:
    """Bag union of the standardized habitats; repeated rows are kept."""
    return union_sources([standardize_habitat(df, habitat) for habitat, df in sources.items()])


_CONSOLIDATED_SELECT = """
  SELECT Source_File, Admin_Unit_Sheet, Admin_Unit_Code, Sub_Unit_Code, {site} AS Site_Name,
         Plot_Name, '{habitat}' AS Location_Type, Year, Date, Start_Time, End_Time, Observer,
         Visit, Interval_Length, ID_Method, Distance, Flyover_Observed, Sex, Common_Name,
         Scientific_Name, AcceptedTSN, {taxon} AS Taxon_Code, AOU_Code, PIF_Watchlist_Status,
         Regional_Stewardship_Status,
         CASE WHEN isnan(Temperature) THEN NULL ELSE Temperature END AS Temperature,
         CASE WHEN isnan(Humidity) THEN NULL ELSE Humidity END AS Humidity,
         Sky, Wind, Disturbance, {prev} AS Previously_Obs, Initial_Three_Min_Cnt
  FROM {table}"""

# Reference SQL (DuckDB) for the consolidated raw table, over views named
# forest_sightings and grassland_sightings.
CONSOLIDATED_SIGHTINGS_SQL = (
    _CONSOLIDATED_SELECT.format(
        site="Site_Name", habitat="Forest", taxon="NPSTaxonCode",
        prev="CAST(NULL AS BOOLEAN)", table="forest_sightings",
    )
    + "\n  UNION ALL"
    + _CONSOLIDATED_SELECT.format(
        site="CAST(NULL AS VARCHAR)", habitat="Grassland", taxon="TaxonCode",
        prev="Previously_Obs", table="grassland_sightings",
    )
)
