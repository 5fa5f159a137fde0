"""Stored results survive odd values, failures and later runs."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from builders import forest, grassland, park_units
from sightline.operators.sets import row_digest
from sightline.plans import incremental
from sightline.plans.consolidate import consolidate
from sightline.sources.tables import SchemaMismatch, read_files, read_declared
from sightline.schema import FOREST_SCHEMA


def _landing(spark, root, name, *rows):
    forest(spark, *rows).coalesce(1).write.parquet(f"{root}/forest/{name}")
    grassland(spark, {"Source_File": f"grassland_{name}.xlsx", "Sky": name}).coalesce(1).write.parquet(f"{root}/grassland/{name}")


def test_an_undeclared_column_in_one_file_is_an_error(spark, tmp_path):
    forest(spark, {}).write.parquet(f"{tmp_path}/t/a")
    forest(spark, {}).withColumn("Extra", F.lit(1)).write.parquet(f"{tmp_path}/t/b")
    with pytest.raises(SchemaMismatch, match="Extra"):
        read_declared(spark, f"{tmp_path}/t", FOREST_SCHEMA)


def test_workbooks_load_once_even_after_a_stop(spark, tmp_path, monkeypatch):
    load = lambda: incremental.append_new_workbooks(spark, f"{tmp_path}/forest", f"{tmp_path}/grassland", park_units(spark), f"{tmp_path}/table").count()
    _landing(spark, tmp_path, "first", {"Plot_Name": "A"})
    assert load() == 2
    _landing(spark, tmp_path, "second", {"Plot_Name": "A", "Source_File": "again.xlsx"}, {"Plot_Name": "B", "Source_File": "again.xlsx"})
    # Stop between storing the rows and writing the ledger.
    with monkeypatch.context() as stopped:
        stopped.setattr(type(park_units(spark)), "coalesce", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped for the test")))
        with pytest.raises(RuntimeError):
            load()
    assert incremental.stored_observations(spark, f"{tmp_path}/table").count() == 2
    assert load() == 4 and load() == 4
    ledger = incremental.loaded_workbooks(spark, f"{tmp_path}/table")
    assert sorted(r.Source_File for r in ledger.collect()) == ["again.xlsx", "forest_test_00000.xlsx", "grassland_first.xlsx", "grassland_second.xlsx"]


def test_loads_know_stored_rows_by_short_digests(spark, tmp_path):
    """Tables that were stored with whole digests, as hex digits, still know their rows."""
    load = lambda table: incremental.append_new_workbooks(spark, f"{tmp_path}/forest", f"{tmp_path}/grassland", park_units(spark), f"{tmp_path}/{table}").count()
    _landing(spark, tmp_path, "first", {"Plot_Name": "A"})
    assert load("table") == 2
    assert {len(r.raw_digest) for r in incremental.stored_observations(spark, f"{tmp_path}/table").collect()} == {16}
    raw = consolidate({"Forest": spark.read.parquet(f"{tmp_path}/forest/*"), "Grassland": spark.read.parquet(f"{tmp_path}/grassland/*")}).drop("Source_File")
    raw.select(row_digest(raw).alias("raw_digest")).write.parquet(f"{tmp_path}/earlier/observations/run=1")
    spark.createDataFrame([("Forest", "earlier.xlsx", "1")], incremental.LEDGER_SCHEMA).write.parquet(f"{tmp_path}/earlier/loaded_workbooks")
    assert load("earlier") == 2


def test_later_loads_read_only_new_files(spark, tmp_path, monkeypatch):
    read = []
    monkeypatch.setattr(incremental, "read_files", lambda session, names, schema: read.extend(names) or read_files(session, names, schema))
    load = lambda: incremental.append_new_workbooks(spark, f"{tmp_path}/forest", f"{tmp_path}/grassland", park_units(spark), f"{tmp_path}/table").count()
    _landing(spark, tmp_path, "first", {"Plot_Name": "A"})
    assert load() == 2 and any("first" in name for name in read)
    read.clear()
    _landing(spark, tmp_path, "odd name [2]", {"Plot_Name": "B", "Source_File": "b.xlsx"})
    assert load() == 4 and read and not any("first" in name for name in read)
