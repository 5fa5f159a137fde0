"""Which vectors can be compared by cosine, and how many blocks hold them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.common import stored

BLOCK_ROWS = 8192


def comparable_vectors(vectors: DataFrame, *others: str) -> DataFrame:
    """``vec_id``, ``embedding``, its ``size`` and any ``others`` of the rows that have a direction.

    Null vectors, zero vectors and vectors with a null or non-finite component are
    left out: no cosine is defined for them. Nor is there one between vectors of
    different sizes.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(finite & F.exists("embedding", lambda x: x != 0))
    return usable.select("vec_id", "embedding", F.size("embedding").alias("size"), *others)


def block_count(rows: int) -> int:
    return max(1, -(-rows // BLOCK_ROWS))


def with_blocks(usable: DataFrame) -> DataFrame:
    """Add ``blocks``, the number of blocks that hold the vectors of a row's size, and ``block``, its own."""
    # Stored, so that the planner knows the size of this table and joins accordingly.
    sizes = stored(usable.groupBy("size").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks")))
    return usable.join(sizes, "size").withColumn("block", block_of(F.col("blocks")))


def block_of(blocks: Column) -> Column:
    """A row's block: by hash of its id, so blocks are even whatever the vectors hold."""
    return F.pmod(F.xxhash64("vec_id"), blocks).cast("int")


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 1))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, in double precision; equal pairs of rows give equal results wherever they stand."""
    return (a * b).sum(-1) / (np.sqrt((a * a).sum(-1)) * np.sqrt((b * b).sum(-1)))
