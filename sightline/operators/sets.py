"""Bag union and exact de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_sources(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; columns missing on one side become NULL."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def drop_exact_duplicates(df: DataFrame, ignore: Sequence[str] = (), apart: Sequence[str] = (), gather_by: Sequence[str] = ()) -> DataFrame:
    """Keep one row of each group of rows equal in every column but ``ignore``.

    NULL equals NULL. The ignored columns are dropped, since no single value
    of them would represent the group. Each row is shuffled once, by a hash of
    it, and compared where it arrives. Most rows of a survey are distinct, so
    comparing them before the shuffle would fill a task's memory with its whole
    input and spill it. Copies of one row meet in one task, which keeps a single
    one of them. In a stream the state keeps a digest of every distinct row seen so far.

    Rows move with their text packed, all but the columns named in ``apart``,
    on which later filters can still run before the shuffle. For a partitioned
    write, ``gather_by`` has the same shuffle bring rows that are equal in these
    columns to a few tasks, at most ``GATHERED_TASKS`` for each of their values.
    """
    kept = df.drop(*ignore)
    if kept.isStreaming:
        rows = pack_text(kept.withColumn("_digest", row_digest(kept)), [*apart, "_digest"])
        return unpack_text(rows.dropDuplicates(["_digest"]).drop("_digest"), kept.columns)
    place = F.hash(*kept.columns)
    rows = _signless(kept).withColumn(PLACE, F.pmod(place, F.lit(GATHERED_TASKS)) if gather_by else place)
    measures = [c for c, kind in kept.dtypes if gather_by and kind == "double" and c not in [*apart, *gather_by]]
    rows = pack_text(_cast(rows, measures, "string"), [*apart, *gather_by])
    rows = rows.select(*gather_by, *[c for c in rows.columns if c not in [*gather_by, PLACE]], PLACE)
    dealt = rows.repartition(*gather_by, PLACE)
    found = _distinct_by_sorting(dealt) if gather_by else dealt.distinct()
    return _cast(unpack_text(found.drop(PLACE), kept.columns), measures, "double")


def _distinct_by_sorting(rows: DataFrame) -> DataFrame:
    """The distinct rows of a table with packed text, found by sorting each task's rows by their columns in order.

    ``distinct()`` keeps every row in two hash tables at once, which large tasks spill.
    As the aggregate here carries text, Spark sorts instead, and holds each row once.
    A partitioned write by the first columns needs no further sort.
    """
    if PACKED not in rows.columns:
        return rows.distinct()
    found = rows.groupBy(*rows.columns).agg(F.first(PACKED).alias("_kept"))
    return found.select(*[F.col("_kept").alias(c) if c == PACKED else c for c in rows.columns])


def one_of_equal_rows(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """The same rows as :func:`drop_exact_duplicates`, for callers that go on with a few of the columns.

    Rows meet by a short digest, so columns that nobody reads afterwards are not shuffled.
    They are compared only after the shuffle, as there.
    """
    kept = df.drop(*ignore)
    keyed = _signless(kept).withColumn("_digest", short_digest(kept))
    return keyed.repartition("_digest").groupBy("_digest").agg(*[F.first(c).alias(c) for c in kept.columns]).drop("_digest")


PACKED = "_texts"
PLACE = "_place"
GATHERED_TASKS = 64


def pack_text(df: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    """All text columns but ``apart`` as one, a JSON list: a row then takes about half the room in memory and shuffles."""
    texts = [c for c, kind in df.dtypes if kind == "string" and c not in apart]
    if not texts:
        return df
    return df.select(*[c for c in df.columns if c not in texts], F.to_json(F.array(*texts)).alias(PACKED))


def unpack_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Undo :func:`pack_text` on a table that had ``columns``; columns that were added since stay, at the end."""
    texts = [c for c in columns if c not in df.columns]
    added = [c for c in df.columns if c not in columns and c != PACKED]
    if texts:
        df = df.withColumn(PACKED, F.from_json(PACKED, "array<string>"))
    return df.select(*[F.get(PACKED, F.lit(texts.index(c))).alias(c) if c in texts else c for c in columns], *added)


def _cast(df: DataFrame, columns: Sequence[str], kind: str) -> DataFrame:
    return df.select(*[F.col(c).cast(kind).alias(c) if c in columns else c for c in df.columns])


def _signless(df: DataFrame) -> DataFrame:
    """Negative zeros as zeros, which they equal."""
    return df.select(*[(F.col(c) + F.lit(0.0)).alias(c) if kind == "double" else F.col(c) for c, kind in df.dtypes])


def short_digest(df: DataFrame) -> Column:
    """The first 16 bytes of :func:`row_digest`, enough to tell any number of rows apart."""
    return F.substring(F.unhex(row_digest(df)), 1, 16)


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a whole row: equal for rows that are equal in every column, NULL equalling only NULL.

    The row is written as JSON, which leaves NULL fields out and quotes text,
    so neither column borders nor NULL and the empty string can be confused.
    """
    signless = [(F.col(c) + F.lit(0.0)).alias(c) if kind == "double" else F.col(c) for c, kind in df.dtypes]
    return F.sha2(F.to_json(F.struct(*signless)), 256)


def duplicate_count(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """One row: ``rows``, ``distinct_rows`` and ``duplicates`` (their difference)."""
    grouped = df.drop(*ignore).groupBy(*[c for c in df.columns if c not in ignore]).count()
    return grouped.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("duplicates", F.col("rows") - F.col("distinct_rows"))
