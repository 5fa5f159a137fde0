"""Adding up what a table says of the keys in every row, where keys are many and a few of them are everywhere."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keys that make up at least one in so many are few enough to be known to every task.
FREQUENT = 300_000

# Rows, and for their keys in order: where each row's begin, the keys, and how often each counts.
Keyed = tuple[pa.RecordBatch, np.ndarray, pa.Array, np.ndarray]


def _lone_keys(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A key for each row that no table has: a negative number, or a text that begins with a space."""
    return pa.array(-1 - rows) if pa.types.is_integer(kind) else pa.array([f" {row}" for row in rows], kind)


def _known_sums(keyed: Callable[[Iterator[pa.RecordBatch]], Iterator[Keyed]], known: pa.Table, kept: list[str]) -> Callable:
    names = [name for name in known.column_names if name != "key"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys_known = known["key"].combine_chunks()
        # An unknown key has index -1, which is the zero at the end.
        values = {name: np.append(known[name].to_numpy(), 0).astype(known[name].to_numpy().dtype) for name in names}
        first = TaskContext.get().partitionId() << 33
        for rows, offsets, keys, times in keyed(batches):
            at = pc.index_in(keys, value_set=keys_known).fill_null(-1).to_numpy()
            sums = {name: np.diff(np.append(0, np.cumsum(of[at] * times))[offsets]) for name, of in values.items()}
            numbers = np.arange(first, first := first + rows.num_rows)
            record = pa.StructArray.from_arrays([rows.column(name) for name in kept], kept)
            yield pa.RecordBatch.from_pydict({"row": numbers, "key": _lone_keys(numbers, keys.type), "times": np.zeros(len(numbers), np.int64), "record": record, **sums})
            rare = np.flatnonzero(at < 0)
            none = {name: pa.nulls(len(rare), pa.array(of).type) for name, of in sums.items()}
            held = np.repeat(numbers, np.diff(offsets))[rare]
            yield pa.RecordBatch.from_pydict({"row": held, "key": keys.take(pa.array(rare)), "times": times[rare], "record": pa.nulls(len(rare), record.type), **none})

    return add_up


def looked_up_sums(rows: DataFrame, kept: list[str], keyed: Callable[[Iterator[pa.RecordBatch]], Iterator[Keyed]], table: DataFrame) -> DataFrame:
    """The columns ``kept`` of every row, and the sums of the values that ``table`` has for its keys.

    ``keyed`` finds the keys, integers from 0 on or texts that don't begin with a
    space. ``table`` has a row for each ``key``, with ``held``, how often ``rows``
    have it in all, and the values. Keys that make up at least one in ``FREQUENT``, of
    which there can't be more than ``FREQUENT``, are looked up where the rows are.
    Only the others are shuffled, so no task meets a crowd. ``rows`` must come in
    the same order each time they are read, as those of a stored table do.
    """
    values = [field for field in table.schema if field.name not in ("key", "held")]
    total = table.agg(F.sum("held")).first()[0] or 0
    often = F.col("held") * FREQUENT >= total
    known = table.where(often).drop("held").toArrow()
    record = T.StructField("record", T.StructType([rows.schema[name] for name in kept]))
    schema = T.StructType([T.StructField("row", T.LongType()), table.schema["key"], T.StructField("times", T.LongType()), record, *values])
    found = rows.mapInArrow(_known_sums(keyed, known, kept), schema)
    rare = table.where(~often).select("key", *[F.col(v.name).alias(f"rare_{v.name}") for v in values])
    sums = [F.sum(F.coalesce(F.col(v.name), F.col(f"rare_{v.name}") * F.col("times"))).alias(v.name) for v in values]
    return found.join(rare, "key", "left").groupBy("row").agg(F.any_value("record", F.lit(True)).alias("record"), *sums).select("record.*", *[v.name for v in values])
