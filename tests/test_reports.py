"""Hand-checked rows of analyses and reports, order included where one is given."""

from __future__ import annotations

from builders import forest, grassland, park_units
from sightline.plans import analyses, profiles
from sightline.plans.cleaning import clean_observations
from sightline.plans.consolidate import consolidate


def _observations(spark):
    """Five sightings of two species by two observers in forest, one in grassland."""
    rows = [
        {"Plot_Name": "P1", "Common_Name": "Wren", "Scientific_Name": "W", "Observer": "Ann", "PIF_Watchlist_Status": True},
        {"Plot_Name": "P1", "Common_Name": "Wren", "Scientific_Name": "W", "Observer": "Ann", "Date": "2018-06-02", "PIF_Watchlist_Status": True},
        {"Plot_Name": "P1", "Common_Name": "Lark", "Scientific_Name": "L", "Observer": "Ann"},
        {"Plot_Name": "P2", "Common_Name": "Lark", "Scientific_Name": "L", "Observer": "Bo", "AOU_Code": "LARK", "Admin_Unit_Code": "WXYZ"},
        {"Plot_Name": "P2", "Common_Name": "Lark", "Scientific_Name": "L", "Observer": "Bo", "Admin_Unit_Code": "abcd", "Visit": 2},
    ]
    raw = consolidate({"Forest": forest(spark, *rows), "Grassland": grassland(spark, {"Observer": "Cy", "Regional_Stewardship_Status": True})})
    return raw, clean_observations(raw, park_units(spark))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_analyses_give_the_counted_rows_in_order(spark):
    _, obs = _observations(spark)
    assert sorted(_rows(analyses.diversity_by_habitat(obs))) == [("Forest", 5, 2, 3, 2), ("Grassland", 1, 1, 1, 1)]
    assert _rows(analyses.admin_unit_hotspots(obs))[0] == ("ABCD", "Abcd Test Park", "Forest", 3, 2)
    assert _rows(analyses.observer_activity(obs)) == [("Ann", "Forest", 3, 2), ("Bo", "Forest", 2, 1), ("Cy", "Grassland", 1, 1)]
    assert _rows(analyses.conservation_summary(obs)) == [("Forest", 2, 0, 5), ("Grassland", 0, 1, 1)]
    assert _rows(analyses.plot_level_diversity(obs))[0] == ("P1", "Forest", 3, 2)
    assert _rows(profiles.observer_effort(obs))[:2] == [("Ann", "Forest", 3, 2, 2, 1, 1), ("Bo", "Forest", 2, 1, 1, 1, 2)]
