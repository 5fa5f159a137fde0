"""Results that are replaced as a whole.

Every run writes into a new folder under the caller's root. One small file, written
last, makes it the current version. Until then, and after a run that stopped
part-way, readers find the version before, complete. Earlier versions stay until
someone deletes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSIONS = T.StructType().add("number", "long").add("folder", "string")


def stored_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or no rows where nothing is stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).limit(0)  # Known to be empty before it runs, so joins with it cost nothing.


def _latest(spark: SparkSession, root: str) -> T.Row:
    return stored_or_empty(spark, f"{root}/versions", VERSIONS).agg(F.max(F.struct("number", "folder")).alias("version")).first().version


@contextmanager
def new_version(spark: SparkSession, root: str) -> Iterator[str]:
    """A new folder to write results into, which becomes current at the end of the block. One run at a time."""
    root, folder = root.rstrip("/"), f"version-{uuid.uuid4().hex}"
    yield f"{root}/{folder}"
    before = _latest(spark, root)
    number = before.number + 1 if before else 1
    spark.createDataFrame([(number, folder)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{root}/versions")


def current_version(spark: SparkSession, root: str) -> str:
    """The folder that holds the latest complete results under ``root``."""
    root = root.rstrip("/")
    latest = _latest(spark, root)
    if not latest:
        raise FileNotFoundError(f"{root} holds no complete results")
    return f"{root}/{latest.folder}"
