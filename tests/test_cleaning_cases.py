"""Cleaning rules on hand-built rows: repeats, lookup, trimming, filling, ranges and schema checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import forest, grassland, park_units
from sightline.plans.cleaning import clean_observations
from sightline.plans.consolidate import consolidate
from sightline.plans import quality
from sightline.schema import CLEAN_COLUMNS, RAW_COLUMNS
from sightline.sources.tables import SchemaMismatch, check_columns
from sightline.schema import FOREST_SCHEMA


def _clean(spark, f_rows=(), g_rows=()):
    parts = {}
    if f_rows:
        parts["Forest"] = forest(spark, *f_rows)
    if g_rows:
        parts["Grassland"] = grassland(spark, *g_rows)
    raw = consolidate(parts)
    return raw, clean_observations(raw, park_units(spark))


def test_consolidation_tags_habitat_and_folds_taxon_codes(spark):
    raw = consolidate({"Forest": forest(spark, {"NPSTaxonCode": 7}), "Grassland": grassland(spark, {"TaxonCode": 9})})
    assert raw.columns == RAW_COLUMNS
    rows = {r.Location_Type: r for r in raw.collect()}
    assert rows["Forest"].Taxon_Code == 7 and rows["Forest"].Previously_Obs is None
    assert rows["Grassland"].Taxon_Code == 9 and rows["Grassland"].Site_Name is None


def test_both_taxon_columns_first_non_null_wins(spark):
    rows = spark.createDataFrame([(1, 2), (None, 2), (None, None)], "NPSTaxonCode long, TaxonCode long")
    assert [r.Taxon_Code for r in consolidate({"Forest": rows}).collect()] == [1, 2, None]


def test_repeats_with_nulls_collapse_but_other_sheets_and_padding_stay(spark):
    raw, obs = _clean(
        spark,
        f_rows=[
            {"Sex": None},
            {"Sex": None, "Source_File": "forest_test_00000_resent.xlsx"},
            {"Sex": None, "Admin_Unit_Sheet": "WXYZ"},
            {"Sex": None, "Sky": " Clear"},
        ],
    )
    assert raw.count() == 4
    assert obs.count() == 3
    assert obs.filter(F.col("Sky") == "Clear").count() == 3


def test_nan_is_missing_and_repeats_compare_after_it(spark):
    _, obs = _clean(spark, f_rows=[{"Temperature": float("nan")}, {"Temperature": None}])
    rows = obs.collect()
    assert len(rows) == 1 and rows[0].Temperature is None


def test_lookup_uses_the_raw_code_exactly(spark):
    _, obs = _clean(spark, f_rows=[{"Admin_Unit_Code": c} for c in ["ABCD", "ABCD ", "abcd", "ZZZZ", None]])
    names = {r.Admin_Unit_Code: r.Admin_Unit_Name for r in obs.collect()}
    assert names == {"ABCD": "Abcd Test Park", "ABCD ": None, "abcd": None, "ZZZZ": None, None: None}


def test_trim_then_fill(spark):
    _, obs = _clean(spark, f_rows=[{"Sex": s, "Visit": i} for i, s in enumerate([None, "  ", "\tMale"])])
    assert [r.Sex for r in obs.orderBy("Visit").collect()] == ["Not Recorded", "", "Male"]


def test_cleaned_columns_and_derived_fields(spark):
    _, obs = _clean(spark, f_rows=[{"Date": "2018-12-31 00:00:00", "Start_Time": "7:05", "End_Time": "07:20:59"}])
    assert obs.columns == CLEAN_COLUMNS
    r = obs.collect()[0]
    assert (r.Month, r.Month_Name, r.Season, r.Year) == (12, "December", "Winter", 2018)
    assert (r.Start_Time, r.End_Time, r.Observation_Duration_Min) == ("07:05:00", "07:20:59", 15)


def test_range_counts_exclude_bounds_null_and_nan(spark):
    temps = [-20.0, 120.0, -20.1, 120.1, None, float("nan")]
    raw, obs = _clean(spark, f_rows=[{"Temperature": t, "Visit": i} for i, t in enumerate(temps)])
    report = quality.cleaning_report(raw).collect()[0]
    assert obs.count() == 6
    assert report.temp_out_of_range == 2 and report.humidity_out_of_range == 0
    assert (report.combined_raw_rows, report.duplicates_removed, report.final_rows) == (6, 0, 6)


def test_report_and_duplicates_by_source(spark):
    raw, _ = _clean(spark, f_rows=[{}], g_rows=[{}, {}, {"Source_File": "other.xlsx"}])
    rep = quality.cleaning_report(raw).collect()[0]
    assert (rep.forest_raw_rows, rep.grassland_raw_rows, rep.duplicates_removed, rep.final_rows) == (1, 3, 2, 2)
    per = {r.Location_Type: tuple(r)[1:] for r in quality.duplicates_by_source(raw).collect()}
    assert per == {"Forest": (1, 0, 1), "Grassland": (3, 2, 1)}


def test_report_is_zero_on_empty_input(spark):
    raw = consolidate({"Forest": forest(spark, {}).limit(0)})
    rep = quality.cleaning_report(raw).collect()[0]
    assert all(v == 0 for v in rep)
    per = {r.Location_Type: tuple(r)[1:] for r in quality.duplicates_by_source(raw).collect()}
    assert per == {"Forest": (0, 0, 0), "Grassland": (0, 0, 0)}


def test_unknown_column_fails(spark):
    with pytest.raises(SchemaMismatch):
        check_columns(FOREST_SCHEMA.fieldNames() + ["Extra"], FOREST_SCHEMA, "forest")
    check_columns(FOREST_SCHEMA.fieldNames()[:-1], FOREST_SCHEMA, "forest")


def test_missing_value_counts_ignore_blanks(spark):
    raw, _ = _clean(spark, f_rows=[{"Sex": None, "Distance": None}, {"Sex": "  ", "Distance": None, "Visit": 2},
                                   {"Sex": None, "Visit": 3}, {"Sex": None, "Visit": 3}])
    from sightline.plans.cleaning import drop_repeated_rows

    got = {r.column_name: r.recoded for r in quality.missing_value_counts(drop_repeated_rows(raw)).collect()}
    assert got == {"Sex": 2, "Distance": 2}


def test_time_audit_counts_both_columns(spark):
    raw, _ = _clean(spark, f_rows=[{"Start_Time": "7:05", "End_Time": "7:05"}, {"Start_Time": "dawn", "End_Time": None}])
    got = {r.raw_time: (r.parsed_time, r.start_rows, r.end_rows) for r in quality.time_parse_audit(raw).collect()}
    assert got == {"7:05": ("07:05:00", 1, 1), "dawn": (None, 1, 0)}
