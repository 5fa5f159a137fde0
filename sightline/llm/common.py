"""Helpers shared by the training-data operators: folds and stored steps."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.session import shared_folder

# Word separators of every operator that counts words: space and the control characters 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"


def held_out(doc_id: Column | str) -> Column:
    """Whether a document belongs to the quarter that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 4 == 2


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared storage and read it back.

    Later steps then read a table that outlives any executor instead of
    recomputing the lineage.
    """
    path = f"{shared_folder(df.sparkSession)}/steps-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hashed_share(df: DataFrame, key: str, by: str, most: int) -> DataFrame:
    """About ``most`` rows of every value of ``by``, or all where there are fewer: the same rows on every run."""
    # Stored, so that the planner knows the size of this table and joins accordingly.
    large = stored(df.groupBy(by).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > most))
    share = F.pmod(F.xxhash64(key), F.lit(1 << 30)) * F.col("_rows") < F.lit(most * (1 << 30))
    return df.join(large, by, "left").where(F.col("_rows").isNull() | share).drop("_rows")
