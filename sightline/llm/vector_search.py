"""Nearest vectors by multi-index hashing of learned binary codes.

Vectors become binary codes: centred, turned to their principal axes, rotated so
that signs lose least, and cut to signs. A code is split into 16-bit substrings
and each is indexed. Codes within Hamming distance r must agree with the query to
within r // m bits in one of m substrings, so probing the substring indexes finds
all of them; these are reranked by exact cosine.

Rotation and radius are fitted on about ``SAMPLE_ROWS`` vectors of each size. Every
vector is indexed, with those of its own size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.common import hashed_share, stored
from sightline.llm.vectors import block_count, block_of, comparable_vectors, cosines, matrix, with_blocks

SAMPLE_ROWS = 10_000
SAMPLE_QUERIES = 300
ROTATION_ROUNDS = 30
# Share of the sample's true neighbours that must lie within the radius.
RECALL = 0.99
SUBSTRING_BITS = 16


def _codes(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """One row of 16-bit substrings per vector."""
    units = vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))
    bits = np.packbits((units - centre) @ turn > 0, axis=1)
    return np.pad(bits, ((0, 0), (0, bits.shape[1] % 2))).view(np.uint16)


def _distances(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ code).sum(1, dtype=np.int64)


def fit_codes(sample: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Centre, rotation and search radius from a bounded sample."""
    units = sample / np.sqrt((sample * sample).sum(1, keepdims=True))
    centre = units.mean(0)
    _, _, axes = np.linalg.svd((units - centre).T @ (units - centre))
    turned = (units - centre) @ axes.T
    rotation = np.linalg.qr(np.random.default_rng(3).standard_normal((sample.shape[1],) * 2))[0]
    for _ in range(ROTATION_ROUNDS):
        left, _, right = np.linalg.svd(np.where(turned @ rotation > 0, 1.0, -1.0).T @ turned)
        rotation = (left @ right).T
    turn = axes.T @ rotation
    codes = _codes(sample, centre, turn)
    far = []
    for i in range(min(SAMPLE_QUERIES, len(sample))):
        nearness = units @ units[i]
        nearness[i] = -2
        nearest = np.argsort(-nearness)[: min(k, len(sample) - 1)]
        far.extend(_distances(codes[nearest], codes[i]))
    return centre, turn, int(np.quantile(far, RECALL, method="higher")) if far else codes.shape[1] * SUBSTRING_BITS


class _SubstringIndex:
    """For each substring, its values in order and, after one another, the rows that hold each."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.tables = []
        for column in codes.T:
            values, sizes = np.unique(column, return_counts=True)
            self.tables.append((values, np.argsort(column, kind="stable"), np.cumsum(sizes) - sizes, sizes))

    def probe(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows that agree with the code in one substring to within its share of the radius."""
        found = []
        for own, (values, rows, first, sizes) in zip(code, self.tables, strict=True):
            near = np.flatnonzero(np.bitwise_count(values ^ own) <= radius // len(self.tables))
            held = sizes[near]
            found.append(rows[np.repeat(first[near] - np.cumsum(held) + held, held) + np.arange(held.sum())])
        return np.concatenate(found)

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code differs in at most ``radius`` bits, in order."""
        rows = self.probe(code, radius)
        rows = rows[_distances(self.codes[rows], code) <= radius]
        return np.unique(rows)


def _search(pdf: pd.DataFrame, models: dict[int, tuple[np.ndarray, np.ndarray, int]], k: int) -> pd.DataFrame:
    centre, turn, radius = models[pdf["size"].iat[0]]
    queries, rows = pdf[pdf["asks"]], pdf[~pdf["asks"]].sort_values("vec_id", kind="stable")
    ids, vectors = rows["vec_id"].to_numpy(), matrix(rows["embedding"])
    out = []
    if len(rows) and len(queries):
        index = _SubstringIndex(_codes(vectors, centre, turn))
        asked = matrix(queries["embedding"])
        for query, vector, code in zip(queries["vec_id"], asked, _codes(asked, centre, turn), strict=True):
            near = index.within(code, radius)
            near = near[ids[near] != query]
            if len(near) < k:
                near = np.flatnonzero(ids != query)
            scores = cosines(vectors[near], vector)
            best = np.argsort(-scores, kind="stable")[:k]
            out.extend(zip([query] * len(best), ids[near[best]], scores[best], strict=True))
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])


def _each(n: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n - 1))


def nearest_vectors(vectors: DataFrame, asks: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors of largest cosine for every row where ``asks`` holds, itself left out.

    ``vectors`` has ``vec_id`` (unique) and ``embedding``. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; equal scores go by smaller
    ``vec_id``. Rows without a direction neither ask nor answer. Where a block
    of the index holds fewer than ``k`` codes within the radius, the whole
    block is ranked.
    """
    usable = stored(comparable_vectors(vectors.withColumn("asks", F.coalesce(asks, F.lit(False))), "asks"))
    sample = hashed_share(usable, "vec_id", "size", SAMPLE_ROWS).toPandas().sort_values("vec_id", kind="stable")
    models = {size: fit_codes(matrix(own["embedding"]), k) for size, own in sample.groupby("size")}
    blocks, parts = block_count(usable.count()), block_count(usable.where("asks").count())
    placed, part = with_blocks(usable), block_of(F.lit(parts))
    index = placed.withColumn("asks", F.lit(False)).withColumn("part", _each(F.lit(parts)))
    asked = placed.where("asks").withColumn("part", part).withColumn("block", _each(F.col("blocks")))
    tiles = index.unionByName(asked).repartition(blocks * parts, "size", "block", "part").groupBy("size", "block", "part")
    found = tiles.applyInPandas(lambda pdf: _search(pdf, models, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
