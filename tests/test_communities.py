"""Rarefaction against exact binomials, and workbooks that are listed and sent again."""

from __future__ import annotations

from math import comb

import pytest
from pyspark.sql import functions as F

from builders import forest
from sightline.plans import communities


def test_rarefied_richness_is_the_exact_expectation(spark):
    counts = {"A": {"x": 5, "y": 2, "z": 1}, "B": {"x": 3}, "C": {"x": 9000, "y": 6000, "z": 1}}
    rows = spark.createDataFrame([(u, s, n) for u, own in counts.items() for s, n in own.items()], "Admin_Unit_Sheet string, Scientific_Name string, n int")
    obs = rows.withColumn("i", F.explode(F.sequence(F.lit(1), "n"))).withColumn("Location_Type", F.lit("Forest"))
    for size in (None, 1, 8, 5000, 15001):
        n = size or 3
        for r in communities.rarefied_richness(obs, size).collect():
            own = counts[r.Admin_Unit_Sheet].values()
            total = sum(own)
            expected = sum(1 - comb(total - k, n) / comb(total, n) for k in own) if n <= total else None
            assert (r.observations, r.species, r.sample_size) == (total, len(own), n)
            assert r.expected_species == (None if expected is None else pytest.approx(expected, rel=1e-12))
    near = spark.range(1).select(communities._chance_absent(F.lit(10**8), F.lit(5000), F.lit(6000))).first()[0]
    exact = 1.0
    for i in range(5000):
        exact *= (10**8 - 6000 - i) / (10**8 - i)
    assert near == pytest.approx(exact, rel=1e-7)


def test_rarefied_richness_reads_the_sightings_once(spark):
    rows = [("A", "Forest", "x"), ("A", "Forest", "y"), ("B", "Forest", "x")]
    obs = spark.createDataFrame(rows, "Admin_Unit_Sheet string, Location_Type string, Scientific_Name string")
    found = communities.rarefied_richness(obs.repartition("Scientific_Name"))
    assert sorted((r.Admin_Unit_Sheet, r.sample_size, r.expected_species) for r in found.collect()) == [("A", 1, 1.0), ("B", 1, 1.0)]
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
