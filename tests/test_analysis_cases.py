"""Analyses on hand-built rows: NULL groups, ties at a cut, domains, ordering and selections."""

from __future__ import annotations

from builders import forest, grassland, park_units
from sightline.plans import analyses, explore
from sightline.plans.cleaning import clean_observations
from sightline.plans.consolidate import consolidate


def _obs(spark, f_rows=(), g_rows=()):
    parts = {}
    if f_rows:
        parts["Forest"] = forest(spark, *f_rows)
    if g_rows:
        parts["Grassland"] = grassland(spark, *g_rows)
    return clean_observations(consolidate(parts), park_units(spark))


def test_selection_defaults_and_empty_lists(spark):
    obs = _obs(spark, f_rows=[{"Visit": 1}, {"Date": "TBD", "Visit": 2}, {"Admin_Unit_Code": None, "Visit": 3}])
    assert explore.dash_filtered_rows(obs).count() == 1
    assert explore.dash_filtered_rows(obs, explore.Selection(habitats=())).count() == 0
    assert explore.dash_filtered_rows(obs, explore.Selection(species=())).count() == 1
    kpis = explore.dash_kpis(explore.dash_filtered_rows(obs, explore.Selection(habitats=()))).collect()
    assert [tuple(r) for r in kpis] == [(0, 0, 0, 0)]


def test_flag_percentage_leaves_unknown_flags_out(spark):
    obs = _obs(spark, f_rows=[{"PIF_Watchlist_Status": v, "Visit": i} for i, v in enumerate([True, False, None])])
    row = explore.dash_conservation_pct(obs).collect()[0]
    assert row.watchlist_pct == 50.0


def test_ordering_of_presented_results(spark):
    rows = [{"Disturbance": d, "Visit": i} for i, d in enumerate(
        ["Serious effect on count", "Zeta", "No effect on count", "Moderate effect on count"])]
    obs = _obs(spark, f_rows=rows)
    assert [r.Disturbance for r in explore.dash_disturbance(obs).collect()] == [
        "No effect on count", "Moderate effect on count", "Serious effect on count", "Zeta"]
    season_rows = [{"Date": d, "Visit": i} for i, d in enumerate(["2018-12-01", "2018-03-01", "2018-10-01"])]
    assert [r.Season for r in explore.dash_season_counts(_obs(spark, f_rows=season_rows)).collect()] == [
        "Spring", "Fall", "Winter"]


def test_shares_sum_to_hundred(spark):
    obs = _obs(spark, f_rows=[{"ID_Method": m, "Visit": i} for i, m in enumerate(["Singing", "Calling", "Singing", None])])
    rows = analyses.id_method_share(obs).collect()
    assert abs(sum(r.pct for r in rows) - 100.0) < 1e-9
    assert [(r.ID_Method, r.observations) for r in rows] == [("Singing", 2), ("Calling", 1)]


def test_shared_top_species(spark):
    obs = _obs(spark, f_rows=[{"Common_Name": "A"}, {"Common_Name": "B", "Visit": 2}],
               g_rows=[{"Common_Name": "A"}, {"Common_Name": "C", "Visit": 2}])
    assert [r.Common_Name for r in analyses.shared_top_species(obs).collect()] == ["A"]
