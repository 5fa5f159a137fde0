"""Reading the survey tables with their declared schemas."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sightline.schema import FOREST_SCHEMA, GRASSLAND_SCHEMA, PARK_UNITS_SCHEMA

FOREST_TABLE = "forest_sightings"
GRASSLAND_TABLE = "grassland_sightings"
PARK_UNITS_TABLE = "park_units"


class SchemaMismatch(ValueError):
    """An input holds a column the declared schema does not know."""


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def check_columns(found: list[str], schema: T.StructType, what: str) -> None:
    """Fail on any column outside the declared schema.

    Silently dropping an unknown column would change which rows count as
    repeats, so it is an error. Declared columns that are absent are allowed
    and read as NULL.
    """
    extra = [c for c in found if c not in schema.fieldNames()]
    if extra:
        raise SchemaMismatch(f"{what}: columns outside the declared schema: {extra}")


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema, after checking the columns of all its files.

    The check reads only file footers; the data is then scanned with the
    declared schema so no inference pass runs over the rows. A folder without
    files has no rows.
    """
    check_files(spark, [path], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def check_files(spark: SparkSession, paths: list[str], schema: T.StructType) -> None:
    """Fail if any Parquet file under ``paths`` holds a column outside the declared schema."""
    try:
        found = spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true").parquet(*paths)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return
    check_columns(found.columns, schema, ", ".join(paths))


class Landing:
    """A folder where files of one schema arrive, in subfolders or not. It is made if it doesn't exist."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.path, self.schema, self.checked = path, schema, set()
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)

    def check_arrivals(self, spark: SparkSession) -> list[str]:
        """Names of the files that have arrived since the last check. Fails if one holds an undeclared column."""
        arrived = spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(self.path).inputFiles()
        new = sorted(set(arrived) - self.checked)
        if new:
            check_files(spark, [_as_path(name) for name in new], self.schema)
            self.checked.update(new)
        return new


def read_files(spark: SparkSession, names: list[str], schema: T.StructType) -> DataFrame:
    """The rows of files that :class:`Landing` named."""
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*[_as_path(name) for name in names])


def _as_path(name: str) -> str:
    """The names come encoded as addresses; as paths, they must not be taken for patterns."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(name))


def read_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_declared(spark, table_path(source_dir, FOREST_TABLE), FOREST_SCHEMA)


def read_grassland(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_declared(spark, table_path(source_dir, GRASSLAND_TABLE), GRASSLAND_SCHEMA)


def read_park_units(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_declared(spark, table_path(source_dir, PARK_UNITS_TABLE), PARK_UNITS_SCHEMA)
