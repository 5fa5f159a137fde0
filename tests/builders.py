"""Small hand-built survey inputs for edge-case tests.

Every value here is made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.schema import FOREST_SCHEMA, GRASSLAND_SCHEMA, PARK_UNITS_SCHEMA

BASE = {
    "Source_File": "forest_test_00000.xlsx",
    "Admin_Unit_Sheet": "ABCD",
    "Admin_Unit_Code": "ABCD",
    "Sub_Unit_Code": None,
    "Site_Name": "ABCD Site 1",
    "Plot_Name": "ABCD-001",
    "Location_Type": "forest",
    "Year": 2018,
    "Date": "2018-06-01",
    "Start_Time": "07:00:00",
    "End_Time": "07:10:00",
    "Observer": "A. Tester",
    "Visit": 1,
    "Interval_Length": "0-2.5 min",
    "ID_Method": "Singing",
    "Distance": "<= 50 Meters",
    "Flyover_Observed": False,
    "Sex": "Male",
    "Common_Name": "Test Warbler",
    "Scientific_Name": "Testus warbleri",
    "AcceptedTSN": 100,
    "NPSTaxonCode": 200,
    "TaxonCode": 200,
    "AOU_Code": "TEWA",
    "PIF_Watchlist_Status": False,
    "Regional_Stewardship_Status": False,
    "Temperature": 20.0,
    "Humidity": 50.0,
    "Sky": "Clear",
    "Wind": "Calm",
    "Disturbance": "No effect on count",
    "Previously_Obs": False,
    "Initial_Three_Min_Cnt": True,
}


def forest(spark: SparkSession, *overrides: dict) -> DataFrame:
    rows = [tuple({**BASE, **o}.get(f.name) for f in FOREST_SCHEMA.fields) for o in overrides]
    return spark.createDataFrame(rows, FOREST_SCHEMA)


def grassland(spark: SparkSession, *overrides: dict) -> DataFrame:
    base = {**BASE, "Source_File": "grassland_test_00000.xlsx", "Location_Type": "grassland"}
    rows = [tuple({**base, **o}.get(f.name) for f in GRASSLAND_SCHEMA.fields) for o in overrides]
    return spark.createDataFrame(rows, GRASSLAND_SCHEMA)


def park_units(spark: SparkSession, pairs=(("ABCD", "Abcd Test Park"), ("WXYZ", "Wxyz Test Park"))) -> DataFrame:
    return spark.createDataFrame(list(pairs), PARK_UNITS_SCHEMA)
