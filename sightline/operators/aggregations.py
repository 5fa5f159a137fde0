"""Grouped aggregations. All run as partial (map-side) plus final hash aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.binning import equal_width_bin_start
from sightline.functions.measures import percent


def count_by(
    df: DataFrame, keys: Sequence[str], name: str = "count", keep_null_keys: bool = True
) -> DataFrame:
    """Row count per key combination; NULL keys form their own group unless dropped."""
    if not keep_null_keys:
        df = df.dropna(subset=list(keys))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_count(col: str) -> Column:
    """Exact number of distinct non-NULL values."""
    return F.count_distinct(F.col(col))


def conditional_count(cond: Column) -> Column:
    """Rows where the condition is true; 0 (never NULL) when none is."""
    return F.count_if(cond)


def conditional_distinct(col: str, cond: Column) -> Column:
    """Exact number of distinct non-NULL values of ``col`` among rows where ``cond`` is true."""
    return F.count_distinct(F.when(cond, F.col(col)))


def flag_percentages(df: DataFrame, keys: Sequence[str], flags: Sequence[str], suffix: str = "_pct") -> DataFrame:
    """Per group, 100 times the true share of each boolean flag among rows where it is known.

    NULL flags are in neither part; a group with no known value gets NULL.
    """
    return df.groupBy(*keys).agg(
        *[percent(F.count_if(F.col(f)), F.count(F.col(f))).alias(f"{f}{suffix}") for f in flags]
    )


def numeric_summary(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Mean, minimum and maximum of each column, ignoring NULL."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"avg_{c}"), F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.groupBy(*keys).agg(*aggs)


def crosstab(
    df: DataFrame, row: str, column: str, values: Sequence[str], drop_null_rows: bool = True
) -> DataFrame:
    """Count matrix: one row per ``row`` value, one count column per listed ``column`` value.

    A cell with no rows is 0. Written as conditional counts in one aggregate,
    so it needs no extra pass to discover the column values.
    """
    if drop_null_rows:
        df = df.filter(F.col(row).isNotNull())
    return df.groupBy(row).agg(*[F.count_if(F.col(column) == F.lit(v)).alias(v) for v in values])


def crosstab_over_domain(
    df: DataFrame, row: str, labels: Sequence[str], column: str, values: Sequence[str]
) -> DataFrame:
    """Cross-tab with exactly one row per listed label, in list order.

    Cells of a label that has rows count them (0 where only another column
    value has rows); a label with no rows at all is NULL in every cell. The
    domain is stacked onto the data as marker rows that are never counted, so
    one aggregate produces every label without a join.
    """
    real = "__real"
    observed = df.filter(F.col(row).isin(list(labels))).select(
        F.col(row), F.col(column).cast("string").alias(column), F.lit(True).alias(real)
    )
    domain = df.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(v).cast(df.schema[row].dataType) for v in labels])).alias(row),
        F.lit(None).cast("string").alias(column),
        F.lit(False).alias(real),
    )
    counts = observed.unionByName(domain).groupBy(row).agg(
        F.count_if(F.col(real)).alias("__rows"),
        *[F.count_if(F.col(real) & (F.col(column) == F.lit(v))).alias(v) for v in values],
    )
    position = F.array_position(F.array(*[F.lit(v) for v in labels]), F.col(row))
    return counts.orderBy(position).select(
        row, *[F.when(F.col("__rows") > 0, F.col(v)).alias(v) for v in values]
    )


def value_counts(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Frequency of each non-NULL value."""
    return df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))


def histogram(
    df: DataFrame,
    col: str,
    by: Sequence[str],
    width: float,
    origin: float = 0.0,
    name: str = "count",
) -> DataFrame:
    """Equal-width, left-closed bin counts per group; NULL values and empty bins are absent."""
    lo = equal_width_bin_start(F.col(col), width, origin)
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(*by, lo.alias("bin_lo"))
        .agg(F.count(F.lit(1)).alias(name))
        .withColumn("bin_hi", F.col("bin_lo") + F.lit(float(width)))
    )


def histograms(
    df: DataFrame, widths: Mapping[str, float], by: Sequence[str], origin: float = 0.0, name: str = "count"
) -> DataFrame:
    """Equal-width histograms of several columns in one pass: ``(measure, *by, bin_lo, bin_hi, count)``.

    The measures are unpivoted into one value column, so the input is read
    and aggregated once whatever the number of measures.
    """
    measures = list(widths)
    long = df.select(*by, *measures).unpivot(list(by), measures, "measure", "__value")
    width = F.lit(None).cast("double")
    for m in reversed(measures):
        width = F.when(F.col("measure") == F.lit(m), F.lit(float(widths[m]))).otherwise(width)
    lo = (F.floor((F.col("__value") - F.lit(origin)) / width) * width + F.lit(origin)).cast("double")
    return (
        long.filter(F.col("__value").isNotNull())
        .groupBy("measure", *by, lo.alias("bin_lo"))
        .agg(F.count(F.lit(1)).alias(name))
        .withColumn("bin_hi", F.col("bin_lo") + width)
        .select("measure", *by, "bin_lo", "bin_hi", name)
    )


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Sorted distinct non-NULL values of a column."""
    return df.select(col).dropna().distinct().orderBy(col)


def range_violations(df: DataFrame, bounds: Mapping[str, tuple[float, float]]) -> DataFrame:
    """One row counting, per column, values outside the closed range; NULL is never outside."""
    return df.agg(
        *[
            F.count_if((F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi))).alias(c)
            for c, (lo, hi) in bounds.items()
        ]
    )


def share_within_group(
    df: DataFrame, group: Sequence[str], count_col: str, name: str = "pct"
) -> DataFrame:
    """Each row's percentage of its group's total of ``count_col``.

    Meant for already aggregated frames: the window only sees one row per
    category, so partitioning it by a low-cardinality group is cheap.
    """
    total = F.sum(count_col).over(Window.partitionBy(*group))
    return df.withColumn(name, percent(F.col(count_col), total))
