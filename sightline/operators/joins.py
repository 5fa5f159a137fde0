"""Joins: a size-checked dimension lookup and alignment to an ordered domain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

def lookup_enrich(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    dim_key: str,
    dim_value: str,
    out: str,
) -> DataFrame:
    """Left equi-lookup: add ``out`` = ``dim_value`` where ``df.key == dim.dim_key``.

    A miss (or a NULL key) keeps the row with ``out`` NULL. The dimension must
    hold each key once. No broadcast is forced: the planner broadcasts the
    dimension when its estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold`` (a small lookup table always is),
    so the fact side is never shuffled on a possibly skewed key, and falls
    back to a shuffle join, with adaptive skew handling, when it is not.
    """
    probe = "__lookup_key"
    small = dim.select(F.col(dim_key).alias(probe), F.col(dim_value).alias(out))
    return df.join(small, df[key] == small[probe], "left").drop(probe)


def domain_frame(
    spark: SparkSession, col: str, labels: Sequence[str], position: str = "__position"
) -> DataFrame:
    """A small ``(label, position)`` frame listing an ordered category domain, built in the JVM."""
    pairs = F.array(
        *[F.struct(F.lit(v).alias(col), F.lit(i).alias(position)) for i, v in enumerate(labels)]
    )
    return spark.range(1).select(F.inline(pairs))


def align_to_domain(
    df: DataFrame, col: str, labels: Sequence[str], drop_absent: bool
) -> DataFrame:
    """Keep only the listed labels, in list order.

    An absent label gives a row of NULLs in the other columns unless
    ``drop_absent``. Meant for small (aggregated) frames: the domain is
    stacked onto the rows as marker rows, and a marker survives only where
    its label has no real row, so no join is needed.
    """
    position = "__position"
    real = "__real"
    kept = df.filter(F.col(col).isin(list(labels))).withColumn(real, F.lit(True))
    if not drop_absent:
        domain = domain_frame(df.sparkSession, col, labels, position).select(
            F.col(col).cast(df.schema[col].dataType), F.lit(False).alias(real)
        )
        kept = kept.unionByName(domain, allowMissingColumns=True)
        has_rows = F.max(F.col(real).cast("int")).over(Window.partitionBy(col))
        kept = kept.withColumn("__has_rows", has_rows).filter(F.col(real) | (F.col("__has_rows") == 0))
    order = F.array_position(F.array(*[F.lit(v) for v in labels]), F.col(col))
    return kept.orderBy(order).select(*df.columns)
