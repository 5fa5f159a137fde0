"""Loading new workbooks into a stored cleaned table, each one once.

A run reads the files that no completed run has read. It stores their rows in a
folder of its own, then notes the files, and at last adds its workbooks to the
ledger, in one small file. Only runs named in the ledger count, so a run that
stopped before that leaves nothing behind that counts, and its files are read by
the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.operators.sets import pack_text, short_digest, unpack_text
from sightline.plans.cleaning import PROVENANCE_COLUMNS, add_unit_names, derive_fields
from sightline.plans.consolidate import consolidate
from sightline.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, FOREST_SCHEMA, GRASSLAND_SCHEMA
from sightline.sources.tables import Landing, read_files
from sightline.sources.versions import stored_or_empty

LEDGER_SCHEMA = T.StructType().add("Location_Type", "string").add("Source_File", "string").add("run", "string")
FILES_SCHEMA = T.StructType().add("file", "string").add("run", "string")
# What a raw row was, to recognise repeats in later workbooks; cleaning can make different raw rows equal.
STORED_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, T.StructField("raw_digest", T.BinaryType()), T.StructField("run", T.StringType())])


def loaded_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """The ledger: every loaded workbook, with its habitat and the run that loaded it."""
    return stored_or_empty(spark, f"{root.rstrip('/')}/loaded_workbooks", LEDGER_SCHEMA)


def read_before(spark: SparkSession, root: str) -> set[str]:
    """The landed files that completed runs have read."""
    files = stored_or_empty(spark, f"{root.rstrip('/')}/read_files", FILES_SCHEMA)
    return {r.file for r in files.join(loaded_workbooks(spark, root).select("run").distinct(), "run", "left_semi").collect()}


def stored_observations(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned rows of all completed runs."""
    rows = stored_or_empty(spark, f"{root.rstrip('/')}/observations", STORED_SCHEMA)
    return rows.join(loaded_workbooks(spark, root).select("run").distinct(), "run", "left_semi")


def _stored_digests(spark: SparkSession, root: str) -> DataFrame:
    """What the stored raw rows were. Earlier tables hold the whole digest as hex digits, of which the first 16 bytes count."""
    digest = F.col("raw_digest")
    short = F.when(F.length(digest) == 64, F.substring(F.unhex(digest.cast("string")), 1, 16)).otherwise(digest)
    return stored_observations(spark, root).select(short.alias("raw_digest"))


def append_new_workbooks(spark: SparkSession, forest: str, grassland: str, park_units: DataFrame, root: str) -> DataFrame:
    """Clean and store the workbooks of two landing folders that no completed run has loaded.

    The folders hold Parquet files of whole workbooks in the raw habitat
    schemas. A file is read once, so it must not change after it has landed; new
    rows come in new files. A row that repeats one of an earlier workbook is dropped, by the
    batch cleaning's rule. Returns the stored table. One run at a time.
    """
    root = root.rstrip("/")
    before, arrived, tables = read_before(spark, root), [], {}
    for habitat, folder, schema in (("Forest", forest, FOREST_SCHEMA), ("Grassland", grassland, GRASSLAND_SCHEMA)):
        landing = Landing(spark, folder, schema)
        landing.checked |= before
        files = landing.check_arrivals(spark)
        tables[habitat] = read_files(spark, files, schema)
        arrived += files
    raw = consolidate(tables)
    new = raw.join(loaded_workbooks(spark, root), ["Location_Type", "Source_File"], "left_anti")
    run = uuid.uuid4().hex
    names = new.select("Location_Type", "Source_File", F.lit(run).alias("run")).distinct().persist()
    if not names.isEmpty():
        plain = new.select(*raw.columns).drop(*PROVENANCE_COLUMNS)
        # One shuffle by the digest serves both comparisons: among the new rows and with the stored ones.
        keyed = pack_text(plain.withColumn("raw_digest", short_digest(plain))).repartition("raw_digest").dropDuplicates(["raw_digest"])
        rows = unpack_text(keyed.join(_stored_digests(spark, root), "raw_digest", "left_anti"), plain.columns)
        cleaned = derive_fields(add_unit_names(rows, park_units)).select(*CLEAN_COLUMNS, "raw_digest")
        cleaned.write.parquet(f"{root}/observations/run={run}")
        spark.createDataFrame([(file, run) for file in arrived], FILES_SCHEMA).write.mode("append").parquet(f"{root}/read_files")
        names.coalesce(1).write.mode("append").parquet(f"{root}/loaded_workbooks")
    names.unpersist()
    return stored_observations(spark, root).select(*CLEAN_COLUMNS)
