"""Declared schemas, column lists and the small fixed domains of the survey data.

Everything the cleaning and analysis code needs to know about the shape of the
data lives here, so operators can take these as defaults and callers can
override them.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
B = T.BooleanType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Columns every sighting sheet carries, in sheet order, after the two
# provenance columns (Source_File, Admin_Unit_Sheet).
_SHEET_HEAD = [
    ("Admin_Unit_Code", S),
    ("Sub_Unit_Code", S),
]
_SHEET_BODY = [
    ("Plot_Name", S),
    ("Location_Type", S),
    ("Year", I),
    ("Date", S),
    ("Start_Time", S),
    ("End_Time", S),
    ("Observer", S),
    ("Visit", I),
    ("Interval_Length", S),
    ("ID_Method", S),
    ("Distance", S),
    ("Flyover_Observed", B),
    ("Sex", S),
    ("Common_Name", S),
    ("Scientific_Name", S),
    ("AcceptedTSN", L),
]
_SHEET_TAIL = [
    ("AOU_Code", S),
    ("PIF_Watchlist_Status", B),
    ("Regional_Stewardship_Status", B),
    ("Temperature", D),
    ("Humidity", D),
    ("Sky", S),
    ("Wind", S),
    ("Disturbance", S),
]
_PROVENANCE = [("Source_File", S), ("Admin_Unit_Sheet", S)]

# Raw forest sightings: a site label and the taxon code under NPSTaxonCode.
FOREST_SCHEMA = _struct(
    _PROVENANCE
    + _SHEET_HEAD
    + [("Site_Name", S)]
    + _SHEET_BODY
    + [("NPSTaxonCode", L)]
    + _SHEET_TAIL
    + [("Initial_Three_Min_Cnt", B)]
)

# Raw grassland sightings: no site label, taxon code under TaxonCode, and a
# Previously_Obs flag.
GRASSLAND_SCHEMA = _struct(
    _PROVENANCE
    + _SHEET_HEAD
    + _SHEET_BODY
    + [("TaxonCode", L)]
    + _SHEET_TAIL
    + [("Previously_Obs", B), ("Initial_Three_Min_Cnt", B)]
)

PARK_UNITS_SCHEMA = _struct([("unit_code", S), ("unit_name", S)])

# The consolidated raw table: both habitats stacked under one schema.
RAW_SCHEMA = _struct(
    _PROVENANCE
    + _SHEET_HEAD
    + [("Site_Name", S)]
    + _SHEET_BODY
    + [("Taxon_Code", L)]
    + _SHEET_TAIL
    + [("Previously_Obs", B), ("Initial_Three_Min_Cnt", B)]
)
RAW_COLUMNS = RAW_SCHEMA.fieldNames()

# Columns that decide whether two raw rows are repeats: all but the file name,
# so the same row sent in two workbooks counts once.
DEDUP_COLUMNS = [c for c in RAW_COLUMNS if c != "Source_File"]

# The cleaned observation table.
CLEAN_SCHEMA = _struct(
    [
        ("Admin_Unit_Code", S),
        ("Sub_Unit_Code", S),
        ("Site_Name", S),
        ("Plot_Name", S),
        ("Location_Type", S),
        ("Year", I),
        ("Date", T.TimestampNTZType()),
        ("Start_Time", S),
        ("End_Time", S),
        ("Observer", S),
        ("Visit", I),
        ("Interval_Length", S),
        ("ID_Method", S),
        ("Distance", S),
        ("Flyover_Observed", B),
        ("Sex", S),
        ("Common_Name", S),
        ("Scientific_Name", S),
        ("AcceptedTSN", L),
        ("Taxon_Code", L),
    ]
    + _SHEET_TAIL
    + [
        ("Previously_Obs", B),
        ("Initial_Three_Min_Cnt", B),
        ("Admin_Unit_Sheet", S),
        ("Admin_Unit_Name", S),
        ("Month", I),
        ("Month_Name", S),
        ("Season", S),
        ("Observation_Duration_Min", I),
    ]
)
CLEAN_COLUMNS = CLEAN_SCHEMA.fieldNames()

# Text columns whose surrounding white space is removed during cleaning.
# Admin_Unit_Code and Plot_Name are deliberately left as typed.
STRIPPED_TEXT_COLUMNS = [
    "Observer",
    "ID_Method",
    "Distance",
    "Sex",
    "Common_Name",
    "Scientific_Name",
    "AOU_Code",
    "Sky",
    "Wind",
    "Disturbance",
    "Interval_Length",
    "Sub_Unit_Code",
    "Site_Name",
]

# Categories whose missing values become an explicit label.
FILLED_COLUMNS = ["Sex", "Distance"]
NOT_RECORDED = "Not Recorded"

FLAG_COLUMNS = [
    "Flyover_Observed",
    "PIF_Watchlist_Status",
    "Regional_Stewardship_Status",
    "Initial_Three_Min_Cnt",
]

HABITATS = ["Forest", "Grassland"]

# Ordered domains used by charts and the exploration views.
SEASON_ORDER = ["Spring", "Summer", "Fall", "Winter"]
DISTURBANCE_ORDER = [
    "No effect on count",
    "Slight effect on count",
    "Moderate effect on count",
    "Serious effect on count",
]
DISTANCE_ORDER = ["<= 50 Meters", "50 - 100 Meters", NOT_RECORDED]

# Plausible ranges for the quality report; values outside are counted, not removed.
TEMPERATURE_RANGE = (-20.0, 120.0)
HUMIDITY_RANGE = (0.0, 100.0)

# Right-closed temperature bins of the temperature chart: edges 10, 13, ..., 37.
TEMPERATURE_BIN_EDGES = list(range(10, 40, 3))

# Equal-width histogram bins of the exploration weather view.
HISTOGRAM_WIDTHS = {"Temperature": 1.0, "Humidity": 5.0}

# Characters removed from both ends of text during cleaning: every character
# with the Unicode White_Space property plus the four separators U+001C..U+001F,
# the same set Python's str.strip() removes.
STRIP_CHARACTERS = (
    "\t\n\x0b\x0c\r"
    "\x1c\x1d\x1e\x1f"
    " \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
