"""Near-duplicate documents by SuperMinHash signatures, banding and exact verification.

A document is its set of distinct shingles of a few words. Every shingle draws a
random rank for every signature slot without repeating a rank, so the slots of
one signature are negatively correlated and their mean varies less than with
independent hashes; ranks are drawn in rising order, and a document stops
drawing once no later rank can win a slot.

Documents with equal sets collapse into one class first, so copies cost one
aggregate. Classes that share a band of the signature form coarse groups;
within these, blocks of bounded size are compared by signature and confirmed on
the full sets, emitting a spanning forest rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.arrays import RangeHash, chunks, mix, random_words, word_ranges
from sightline.llm.common import stored
from sightline.llm.components import connected_components

SHINGLE_WORDS = 5
SLOTS = 128
BAND_ROWS = 5
# A pair at the least similarity agrees in 102 of 128 slots on average, with a deviation of 4.5.
LEAST_AGREEING_SLOTS = 82
# A block holds as many shingles, each document counting some more.
BLOCK_SHINGLES = 1_000_000
DOCUMENT_COST = 500

_BYTES = random_words(256, 1)
_BYTES[65:91] = _BYTES[97:123]


def _shingles(data: np.ndarray, offsets: np.ndarray, length: int) -> list[np.ndarray]:
    """Each row's distinct shingles of ``length`` words as sorted 64-bit hashes; a row of fewer words has its whole sequence as one."""
    places = random_words(length, 2) | np.uint64(1)
    starts, ends, first = word_ranges(data, offsets)
    words = RangeHash(data, _BYTES)(starts, ends)
    n = len(words) - length + 1
    runs = mix(sum(words[k : n + k] * places[k] for k in range(length))) if n > 0 else words[:0]
    out = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= length:
            out.append(np.unique(runs[a : b - length + 1]))
        else:
            short = words[a:b] * places[: b - a]
            out.append(mix(short.sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)) if b > a else words[:0])
    return out


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash: slot values are (rank, random), kept as one integer with the rank on top."""
    sizes = np.array([len(s) for s in sets])
    slots = np.full(len(sets) * SLOTS, np.iinfo(np.uint64).max, np.uint64)
    items = np.concatenate(sets) if len(sets) else np.zeros(0, np.uint64)
    row = np.repeat(np.arange(len(sets)), sizes)
    seed = mix(items + np.uint64(7))
    place, stride = seed & np.uint64(SLOTS - 1), (seed >> np.uint64(20)) | np.uint64(1)
    for rank in range(SLOTS):
        value = (np.uint64(rank) << np.uint64(57)) | (mix(items + np.uint64(rank * 1000003 + 11)) >> np.uint64(7))
        np.minimum.at(slots, row * SLOTS + (place & np.uint64(SLOTS - 1)).astype(np.int64), value)
        open_rows = slots.reshape(-1, SLOTS).max(1) >> np.uint64(57) > rank
        going = open_rows[row]
        if not going.any():
            break
        items, row, place, stride = items[going], row[going], place[going] + stride[going], stride[going]
    return slots.reshape(-1, SLOTS)


def _sketch(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    factors = random_words(BAND_ROWS, 3) | np.uint64(1)
    for rows, data, offsets in chunks(batches, "text"):
        sets = _shingles(data, offsets, length)
        slots = _signatures(sets)
        bands = slots[:, : SLOTS // BAND_ROWS * BAND_ROWS].reshape(len(sets), -1, BAND_ROWS)
        bands = mix((bands * factors).sum(2, dtype=np.uint64) + np.arange(bands.shape[1], dtype=np.uint64)).view(np.int64)
        low = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
        high = np.array([mix(s ^ np.uint64(99)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_pydict({
            "doc_id": rows.column("doc_id"),
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_low": pa.array(low),
            "set_high": pa.array(high),
            "bands": pa.array(list(bands), pa.list_(pa.int64())),
            "signature": pa.array([x.tobytes() for x in mix(slots).astype(np.uint8)], pa.binary()),
        })


def _full_sets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in chunks(batches, "text"):
        shingles = pa.array([s.tobytes() for s in _shingles(data, offsets, length)], pa.binary())
        yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("grp"), rows.column("block"), rows.column("signature"), shingles], names=["id", "grp", "block", "signature", "shingles"])


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets share at least 80 percent of their union."""
    if 100 * min(len(a), len(b)) < 80 * max(len(a), len(b)):
        return False
    both = np.sort(np.concatenate([a, b]), kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= 80 * (len(a) + len(b) - shared)


def _forest(pdf: pd.DataFrame) -> pd.DataFrame:
    """Confirmed links that connect the documents of one or two blocks; pairs already connected are not compared."""
    ids = pdf["id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    sets = [np.frombuffer(x, np.uint64) for x in pdf["shingles"].to_numpy()[order]]
    signatures = np.frombuffer(b"".join(pdf["signature"].to_numpy()[order]), np.uint8).reshape(-1, SLOTS)
    block = pdf["block"].to_numpy()[order]
    crossing = len(set(block)) > 1
    parent = list(range(len(ids)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = []
    for i in range(1, len(ids)):
        agreeing = (signatures[:i] == signatures[i]).sum(1)
        if crossing:
            agreeing[block[:i] == block[i]] = 0
        candidates = np.flatnonzero(agreeing >= LEAST_AGREEING_SLOTS)
        for j in candidates[np.argsort(-agreeing[candidates], kind="stable")]:
            a, b = root(i), root(int(j))
            if a != b and _similar(sets[i], sets[j]):
                parent[max(a, b)] = min(a, b)
                links.append((ids[i], ids[j]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _blocks(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cut every coarse group into blocks of similar set sizes, and list the block pairs that can hold a link.

    A group that fits one block is one. A larger one is cut by levels of set
    size, and each level by hash, from totals per level: no task orders a group.
    """
    members = members.withColumn("level", F.floor(F.log("n_shingles") / F.log(F.lit(1.25))))
    levels = members.groupBy("grp", "level").agg(F.sum(F.col("n_shingles") + DOCUMENT_COST).alias("load"))
    whole = F.sum("load").over(Window.partitionBy("grp")) <= BLOCK_SHINGLES
    levels = levels.withColumn("parts", F.when(whole, 0).otherwise(F.ceil(F.col("load") / BLOCK_SHINGLES)))
    levels = levels.withColumn("first", F.sum("parts").over(Window.partitionBy("grp").orderBy("level")) - F.col("parts")).drop("load")
    part = F.when(F.col("parts") > 1, F.pmod(F.xxhash64("id"), "parts")).otherwise(0)
    members = stored(members.join(levels, ["grp", "level"]).withColumn("block", F.col("first") + part).drop("level", "parts", "first"))
    ranges = members.groupBy("grp", "block").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    other = ranges.select("grp", F.col("block").alias("other"), F.col("least").alias("other_least"), F.col("most").alias("other_most"))
    pairs = ranges.join(other, "grp").where("block <= other and 100 * most >= 80 * other_least and 100 * other_most >= 80 * least")
    return members, pairs.select("grp", F.explode(F.array_distinct(F.array("block", "other"))).alias("block"), F.struct("block", "other").alias("pair"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose sets of ``shingle_words``-word shingles overlap by 80 percent or more, directly or through others.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` of the group) and ``kept``.
    Words are separated by ASCII white space and compared without ASCII case.
    Null and blank texts have no shingles and link with nothing. Rows repeated
    under one ``doc_id`` stay repeated and share their group. Rows without a
    ``doc_id`` have no group that could be named: ``kept`` is null for them.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sketches = stored(texts.mapInArrow(partial(_sketch, length=shingle_words), "doc_id long, n_shingles long, set_low long, set_high long, bands array<long>, signature binary"))
    some = sketches.where("n_shingles > 0")
    classes = stored(some.groupBy("set_low", "set_high", "n_shingles").agg(F.min("doc_id").alias("id")))
    heads = some.join(classes.select("id"), some.doc_id == classes.id).select("id", "n_shingles", "signature", "bands").dropDuplicates(["id"])
    heads = stored(heads)

    bands = heads.select("id", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    coarse = bands.join(hubs, "band").where("id <> hub").select("id", "hub")
    groups = connected_components(coarse.select(F.col("id").alias("a"), F.col("hub").alias("b")))
    members = heads.join(groups.withColumnRenamed("component", "grp"), "id").select("id", "grp", "n_shingles", "signature")
    members, pairs = _blocks(members)

    wanted = texts.join(members, texts.doc_id == members.id).select("id", "grp", "block", "signature", "text")
    sets = wanted.mapInArrow(partial(_full_sets, length=shingle_words), "id long, grp long, block long, signature binary, shingles binary")
    links = stored(sets.join(pairs, ["grp", "block"]).groupBy("grp", "pair").applyInPandas(_forest, "a long, b long"))

    found = connected_components(links)
    classes = classes.join(found, "id", "left").select("set_low", "set_high", F.coalesce("component", "id").alias("component_id"))
    joined = sketches.select("doc_id", "n_shingles", "set_low", "set_high").join(classes, ["set_low", "set_high"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
