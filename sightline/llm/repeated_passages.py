"""Removing passages that already occurred, by sorting suffixes.

Sorting every suffix would multiply the corpus by a hundred, so only suffixes at
content-defined anchors are sorted. Every window of ``LEAST`` bytes has one
anchor: the place of the smallest hash among its ``GRAM``-byte substrings. Equal
windows have equal anchors, so a repeated window is found among the suffixes that
start alike. The windows that share an anchor form a segment.

Suffixes are range-partitioned by their leading bytes, with splitters that Spark
samples, and sorted within each bucket. Ranges cut between different leading
bytes, so suffixes that start alike always meet in one bucket. There, a segment
that occurred before is repeated whole; a segment new in itself is compared
window by window with others of the same anchor, which happens only at the edges
of repeated passages.

A passage may occur in a large share of all documents. Tasks that cut the suffixes
recognise repeats among their own rows, which then need no common bucket. Where
many segments share an anchor, their windows are compared one by one, by a join
that Spark can split, instead of in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.arrays import RangeHash, buffers, chunks, mix, random_words
from sightline.llm.common import stored

LEAST = 100
GRAM = 32
# Segments of one anchor that one task compares.
CROWD = 10_000
# Stands for a missing doc_id while places are compared.
NO_ID = -(1 << 63)

_BYTES = random_words(256, 4)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def _later(content: np.ndarray, doc: np.ndarray, version: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether the same content stands at an earlier place among these rows."""
    order = np.lexsort((start, version, doc, content))
    new = np.append(True, content[order[1:]] != content[order[:-1]])[: len(order)]
    head = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = np.zeros(len(order), bool)
    later[order] = (doc[order] != doc[head]) | (version[order] != version[head]) | (start[order] != start[head])
    return later


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per segment: its anchor's leading bytes and hash, its first window, and a hash of all it spans."""
    for rows, data, offsets in chunks(batches, "text"):
        if len(data) < LEAST:
            continue
        hashes = RangeHash(data, _BYTES)
        at = np.arange(len(data) - GRAM + 1)
        grams = hashes(at, at + GRAM)
        bits = np.uint64(len(data).bit_length())
        chosen = _smallest((grams >> bits << bits) | at.astype(np.uint64), LEAST - GRAM + 1)
        anchors = (chosen & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        windows = np.zeros(len(anchors) + 1, np.int8)
        long_enough = np.flatnonzero(np.diff(offsets) >= LEAST)
        windows[offsets[long_enough]] = 1
        windows[offsets[long_enough + 1] - LEAST + 1] -= 1
        inside = np.cumsum(windows[:-1]) > 0
        new = inside.copy()
        new[1:] &= ~inside[:-1] | (anchors[1:] != anchors[:-1])
        new[offsets[long_enough]] = True
        first = np.flatnonzero(new)
        last = np.append(first[1:], 0) - 1
        closed = np.flatnonzero(inside & ~np.append(inside[1:], False))
        ends = closed[np.searchsorted(closed, first)]
        last = np.where((last >= first) & (last < ends), last, ends)
        anchor = anchors[first]
        row = np.searchsorted(offsets, first, "right") - 1
        content, start = hashes(first, last + LEAST), first - offsets[row]
        doc, version = rows.column("doc_id").to_numpy()[row], rows.column("version").to_numpy()[row]
        known = _later(content, doc, version, start)
        # A known repeat gets a place of its own among the suffixes with its leading bytes.
        group = np.where(known, mix(doc.view(np.uint64) ^ mix(version.view(np.uint64) + start.astype(np.uint64))), grams[anchor])
        lead = np.lib.stride_tricks.sliding_window_view(data, 8)[anchor].copy().view(">i8").ravel()
        yield pa.RecordBatch.from_pydict({
            "lead": pa.array(lead.astype(np.int64)),
            "gram": pa.array(group.view(np.int64)),
            "content": pa.array(content.view(np.int64)),
            "doc_id": pa.array(doc),
            "version": pa.array(version),
            "start": pa.array(start.astype(np.int64)),
            "windows": pa.array((last - first + 1).astype(np.int64)),
            "known": pa.array(known),
        })


def _windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every window in a batch of segments: its row, its place there and its hash; and a hash of each row's anchor."""
    data, offsets = buffers(batch.column("passage"))
    counts = np.diff(offsets) - LEAST + 1
    row = np.repeat(np.arange(batch.num_rows), counts)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    anchors = mix(batch.column("lead").to_numpy().view(np.uint64)) + batch.column("gram").to_numpy().view(np.uint64)
    return row, place, mix(RangeHash(data, _BYTES)(offsets[row] + place, offsets[row] + place + LEAST) ^ anchors[row]), anchors


def _each_window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, place, windows, _ = _windows(batch)
        starts = batch.column("start").to_numpy()[row] + place
        document = {name: batch.column(name).take(pa.array(row)) for name in ("doc_id", "version")}
        yield pa.RecordBatch.from_pydict({"window": pa.array(windows.view(np.int64)), **document, "start": pa.array(starts)})


def _seen_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that an earlier row of the same anchor holds; rows arrive sorted by anchor, then place."""
    before, group = np.zeros(0, np.uint64), None
    for batch in batches:
        if not batch.num_rows:
            continue
        row, place, windows, anchors = _windows(batch)
        seen = np.ones(len(windows), bool)
        seen[np.unique(windows, return_index=True)[1]] = False
        if group == anchors[0]:
            seen |= np.isin(windows, before)
        own = windows[anchors[row] == anchors[-1]]
        before = np.unique(np.concatenate([before, own]) if group == anchors[-1] else own)
        group = anchors[-1]
        joined = seen[1:] & seen[:-1] & (row[1:] == row[:-1])
        first = np.flatnonzero(seen & ~np.append(False, joined))
        last = np.flatnonzero(seen & ~np.append(joined, False))
        starts = batch.column("start").to_numpy()[row[first]] + place[first]
        document = {name: batch.column(name).take(pa.array(row[first])) for name in ("doc_id", "version")}
        yield pa.RecordBatch.from_pydict({**document, "start": pa.array(starts), "windows": pa.array(last - first + 1)})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in chunks(batches, "text"):
        kept, spans = [], []
        for i, runs in enumerate(rows.column("runs").to_pylist()):
            text = data[offsets[i] : offsets[i + 1]]
            edges = np.zeros(len(text) + 1, np.int64)
            for run in runs or ():
                edges[run["start"]] += 1
                edges[run["start"] + run["windows"] - 1 + LEAST] -= 1
            gone = np.append(np.cumsum(edges[:-1]) > 0, False)
            turns = np.flatnonzero(np.diff(gone, prepend=False)).tolist()
            spans.append([{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2], strict=True)])
            kept.append(text[~gone[:-1]].tobytes() if turns else text.tobytes())
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(kept, pa.binary()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            names=["doc_id", "kept", "removed"],
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut every byte covered by a 100-byte string that also starts earlier.

    ``docs`` has ``doc_id`` (unique) and ``text``. Earlier means a smaller
    ``doc_id``, or the same document and an earlier start; strings are judged on
    the input, not on what is left. Returns ``doc_id``, ``kept`` (the remaining
    UTF-8 bytes, which may end inside a character) and ``removed`` (byte spans,
    end exclusive). A null text counts as empty. Rows without a ``doc_id`` come
    before all others. Rows that repeat both ``doc_id`` and text count as one
    document; different texts under one ``doc_id`` are ordered by a hash.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.xxhash64(text).alias("version"), text.alias("text"))
    suffixes = texts.mapInArrow(_suffixes, "lead long, gram long, content long, doc_id long, version long, start long, windows long, known boolean")
    alike = Window.partitionBy("lead", "gram")
    same = Window.partitionBy("lead", "gram", "content").orderBy("doc_id", "version", "start")
    ranked = (
        suffixes.repartitionByRange("lead", "gram")
        .withColumn("repeated", F.col("known") | (F.rank().over(same) > 1))
        .withColumn("mixed", F.min("content").over(alike) != F.max("content").over(alike))
        .withColumn("crowded", F.count(F.lit(1)).over(alike) > CROWD)
    )
    marks = stored(ranked.where("repeated or mixed").drop("content", "mixed", "known"))

    passage = F.expr(f"substring(text, cast(start as int) + 1, cast(windows as int) + {LEAST - 1})").alias("passage")
    edges = stored(marks.where("not repeated").join(texts, ["doc_id", "version"]).select("lead", "gram", "doc_id", "version", "start", passage, "crowded"))
    few = edges.where("not crowded").drop("crowded").repartition("lead", "gram")
    few = few.dropDuplicates(["lead", "gram", "doc_id", "version", "start"]).sortWithinPartitions("lead", "gram", "doc_id", "version", "start")
    many = stored(edges.where("crowded").mapInArrow(_each_window, "window long, doc_id long, version long, start long"))
    first = many.groupBy("window").agg(F.min(F.struct("doc_id", "version", "start")).alias("first"))
    later = many.join(first, "window").where(F.struct("doc_id", "version", "start") != F.col("first"))

    runs = marks.where("repeated").select("doc_id", "version", "start", "windows")
    runs = runs.union(few.mapInArrow(_seen_windows, "doc_id long, version long, start long, windows long")).union(later.select("doc_id", "version", "start", F.lit(1).cast("long")))
    runs = runs.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    cut = texts.join(runs, ["doc_id", "version"], "left").mapInArrow(_cut, "doc_id long, kept binary, removed array<struct<start: long, end: long>>")
    return cut.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
