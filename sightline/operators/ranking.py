"""Ordering, global top-k and top-n per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, keep_rank: bool = False
) -> DataFrame:
    """The first ``n`` rows of each group under ``order``; ties are cut by the order given.

    Planned as a window group limit, so each group keeps only ``n`` rows per
    task before the final rank.
    """
    rank = "__rank"
    w = Window.partitionBy(*group).orderBy(*order)
    out = df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= n)
    return out if keep_rank else out.drop(rank)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Global top ``k`` rows; planned as a take-ordered with per-task pruning."""
    return df.orderBy(*order).limit(k)


def category_position(col: str, labels: Sequence[str]) -> Column:
    """1-based position of the value in ``labels``; NULL when not listed."""
    pos = F.array_position(F.array(*[F.lit(v) for v in labels]), F.col(col))
    return F.nullif(pos, F.lit(0))


def order_by_category(df: DataFrame, col: str, labels: Sequence[str], *then: Column) -> DataFrame:
    """Listed labels first, in list order, then any other values ascending."""
    return df.orderBy(
        category_position(col, labels).asc_nulls_last(), F.col(col).asc_nulls_last(), *then
    )
