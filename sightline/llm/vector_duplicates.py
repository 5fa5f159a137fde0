"""Near-duplicate vectors by collision-counting projections.

Every vector is projected on many random lines. Two vectors collide on a line
when their projections lie within one window of each other; near vectors
collide on almost all lines, others on about half. Pairs with enough collisions
are verified by their exact cosine. The needed count follows from the recall
wanted for a pair that is just similar enough.
"""

from __future__ import annotations

from math import comb, erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.common import stored
from sightline.llm.components import connected_components
from sightline.llm.vectors import block_count, comparable_vectors, cosines, matrix, with_blocks

LINES = 24
RECALL = 0.998
# Windows and projections are counted in steps of an eighth of a window.
WINDOW_STEPS = 8
QUERY_ROWS = 256
VERIFY_ROWS = 50_000


def needed_collisions(window_deviations: float, lines: int = LINES, recall: float = RECALL) -> int:
    """The largest count that a pair reaches with probability ``recall``.

    The pair's projections differ by a normal variate, and the window spans so
    many of its standard deviations to either side.
    """
    p = erf(window_deviations / sqrt(2))
    reached = 0.0
    for count in range(lines, 0, -1):
        reached += comb(lines, count) * p**count * (1 - p) ** (lines - count)
        if reached >= recall:
            return count
    return 0


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give the two ends of every link the smaller of their labels, and all that shared the larger."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b = a[apart], b[apart]
        onto = np.arange(len(labels))
        np.minimum.at(onto, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (onto[onto] != onto).any():
            onto = onto[onto]
        labels = onto[labels]


def _linked(pdf: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links within one block or between two: each vector's number of them, and the smallest id it is tied to."""
    pdf = pdf.sort_values("vec_id", kind="stable")
    ids, block = pdf["vec_id"].to_numpy(), pdf["block"].to_numpy()
    vectors = matrix(pdf["embedding"])
    units = vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))
    deviation = sqrt(2 - 2 * cosine)
    window = 2 * deviation
    lines = np.random.default_rng(5).standard_normal((vectors.shape[1], LINES))
    positions = units @ lines
    steps = np.round(positions * (WINDOW_STEPS / window)).astype(np.int64).astype(np.uint8)
    needed = needed_collisions(window / deviation)

    # Sorted along the first line, a group of queries meets all but a few in a thousand of its partners in one slice.
    rows = np.flatnonzero(block == block.min())
    rows = rows[np.argsort(positions[rows, 0], kind="stable")]
    other = np.flatnonzero(block == block.max())
    other = other[np.argsort(positions[other, 0], kind="stable")]
    along, columns = positions[other, 0], np.ascontiguousarray(steps[other].T)
    within = block.min() == block.max()
    links, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for start in range(0, len(rows), QUERY_ROWS):
        queries = rows[start : start + QUERY_ROWS]
        low = np.searchsorted(along, positions[queries[0], 0] - 3.5 * deviation, "left")
        high = np.searchsorted(along, positions[queries[-1], 0] + 3.5 * deviation, "right")
        if within:
            low = start
        hits = np.zeros((len(queries), high - low), np.uint8)
        apart = np.empty_like(hits)
        for line in range(LINES):
            np.subtract(steps[queries, line, None] + np.uint8(WINDOW_STEPS), columns[line, None, low:high], out=apart)
            hits += apart <= 2 * WINDOW_STEPS
        found = np.flatnonzero(hits.ravel() >= needed)
        for part in range(0, len(found), VERIFY_ROWS):
            i, j = np.divmod(found[part : part + VERIFY_ROWS], high - low)
            if within:
                i, j = i[start + i < low + j], j[start + i < low + j]
            a, b = queries[i], other[low + j]
            near = cosines(vectors[a], vectors[b]) >= cosine
            a, b = a[near], b[near]
            links += np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
            labels = _merge(labels, a, b)
    tied = links > 0
    return pd.DataFrame({"vec_id": ids[tied], "n_links": links[tied], "hub": ids[labels[tied]]})


def vector_duplicates(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Count every vector's near-duplicates and group those linked directly or through others.

    ``vectors`` has ``vec_id`` (unique) and ``embedding``. Vectors are compared
    with those of their own size. Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id of the group) and ``kept``.
    Vectors without a direction link with nothing. Rows are compared in pairs
    of blocks of bounded size and only totals leave a task, so a large group of
    copies costs no more than other rows; the work grows with the square of
    the number of vectors.
    """
    usable = stored(comparable_vectors(vectors))
    blocks = block_count(usable.count())
    placed = with_blocks(usable).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = placed.select("vec_id", "embedding", "size", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    spread = pairs.repartition(blocks * (blocks + 1) // 2, "size", "first", "second")
    linked = stored(spread.groupBy("size", "first", "second").applyInPandas(lambda pdf: _linked(pdf, cosine), "vec_id long, n_links long, hub long"))
    groups = connected_components(linked.select(F.col("vec_id").alias("a"), F.col("hub").alias("b")))
    counts = linked.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    out = vectors.select("vec_id").join(counts, "vec_id", "left").join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
