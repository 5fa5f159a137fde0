"""Stored outputs: the cleaning job's files, the result suites, CSV export and SQL over the table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from builders import forest
from conftest import data_dir
from sightline import jobs
from sightline.plans import analyses, profiles


def test_approximate_richness_within_five_percent(spark):
    obs = jobs.cleaned_observations(spark, data_dir("sf0.01")).cache()
    exact = {(r.Admin_Unit_Code, r.Location_Type): r.species_count for r in analyses.admin_unit_hotspots(obs).collect()}
    for r in profiles.approx_unit_species_richness(obs).collect():
        want = exact[(r.Admin_Unit_Code, r.Location_Type)]
        assert abs(r.species_estimate - want) <= 0.05 * want
    div = {r.Location_Type: r for r in analyses.diversity_by_habitat(obs).collect()}
    for r in profiles.approx_habitat_diversity(obs).collect():
        d = div[r.Location_Type]
        assert r.total_observations == d.total_observations
        for est, want in ((r.species_estimate, d.unique_species), (r.units_estimate, d.admin_units),
                          (r.observers_estimate, d.observers)):
            assert abs(est - want) <= 0.05 * want
    obs.unpersist()


def test_results_do_not_depend_on_partitioning(spark):
    obs = jobs.cleaned_observations(spark, data_dir("odd"))
    a = analyses.admin_unit_hotspots(obs).collect()
    b = analyses.admin_unit_hotspots(obs.repartition(3, F.col("Plot_Name"))).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    assert sum(r.observations for r in a) == obs.count()
