"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Each source's documents, in a fixed random order and repeated as often as needed,
form one stream of words, of which the mix takes the first ``goal``. The stream is
cut into blocks. How many blocks of each source every output shard gets is settled
by a tree over the shards: at each node the left half draws its exact number of
blocks from what the node holds, without replacement. The draw is seeded by the
node, so every shard finds its own quotas and places by walking from the root,
without talking to others. Within a shard, rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.common import WORD

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BLOCK_WORDS = 4096
SHARD_BLOCKS = 256
# The draws are exact up to a billion blocks; larger mixes use larger blocks.
MOST_BLOCKS = 500_000_000
# Documents of one source that one task puts in order.
RUN_DOCUMENTS = 20_000


def target_sizes(sizes: list[int]) -> list[float]:
    """Share the total of ``sizes`` by ``WEIGHTS``, repeated in order, where no target exceeds ``MOST_REPEATS`` times its size."""
    weights = [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sizes))]
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        per_weight = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if per_weight * weights[i] > MOST_REPEATS * sizes[i]}
        for i in full or open_:
            targets[i] = float(MOST_REPEATS * sizes[i]) if full else per_weight * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def shard_blocks(shard: int, shards: int, blocks: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How many blocks of each source a shard holds, and the first of them."""
    total, held, first = int(blocks.sum()), blocks.copy(), np.zeros_like(blocks)
    low, high = 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        drawn = total * middle // shards - total * low // shards
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(held, drawn, method="marginals")
        if shard < middle:
            held, high = left, middle
        else:
            held, first, low = held - left, first + left, middle
    return held, first


def _first_words(text: pd.Series, words: pd.Series) -> pd.Series:
    import re

    def cut(text: str | None, n: int) -> str | None:
        last = None if text is None else next(islice(re.finditer(WORD, text), int(n) - 1, None), None)
        return text[: last.end()] if last else None

    return pd.Series([cut(t, n) for t, n in zip(text, words, strict=True)], dtype=object)


def draw_mixture(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The documents that the mix takes, one row for each time it does.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns stay. The
    sources, by code point with null last, weigh 1, 2 and 3 in turn. Adds
    ``size`` (words), ``source_size``, ``target`` (the source's), ``copy`` (from
    0), ``words`` (those taken: all, but for the last document of a source) and
    ``shard``. A document not taken has one row with no ``shard`` and 0 words.
    The same input gives the same mix. A null text has no words and is never taken. Repeated
    rows are documents of their own, and rows without an id are told apart by their texts.

    The driver holds one row per source.
    """
    spark = docs.sparkSession
    names = ("size", "source_size", "target", "copy", "words", "shard")
    sized = docs.drop(*names).withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    sources.sort(key=lambda r: (r.source is None, r.source or ""))
    targets = target_sizes([r.size for r in sources])
    goals = [min(round(t), MOST_REPEATS * r.size) for t, r in zip(targets, sources, strict=True)]
    block_words = max(BLOCK_WORDS, -(-sum(goals) // MOST_BLOCKS))
    blocks = np.array([-(-goal // block_words) for goal in goals], np.int64)
    shards = max(1, -(-int(blocks.sum()) // SHARD_BLOCKS))

    catalogue = spark.createDataFrame(
        [(i, r.source, r.size, t, g, max(1, -(-r.rows // RUN_DOCUMENTS))) for i, (r, t, g) in enumerate(zip(sources, targets, goals, strict=True))],
        "_source int, _name string, source_size long, target double, _goal long, _runs int",
    )
    ordered = sized.withColumn("_order", F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))))
    placed = ordered.join(catalogue, ordered.source.eqNullSafe(catalogue._name)).withColumn("_run", F.pmod("_order", "_runs").cast("int"))
    runs = placed.groupBy("_source", "_run").agg(F.sum("size").alias("_words"))
    runs = runs.withColumn("_before", F.sum("_words").over(Window.partitionBy("_source").orderBy("_run")) - F.col("_words")).drop("_words")
    within = Window.partitionBy("_source", "_run").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    streamed = placed.join(runs, ["_source", "_run"]).withColumn("_start", F.col("_before") + F.sum("size").over(within) - F.col("size"))

    copies = F.when(F.col("size") > 0, F.ceil((F.col("_goal") - F.col("_start")) / F.col("source_size"))).otherwise(0)
    taken = streamed.withColumn("copy", F.explode_outer(F.when(copies > 0, F.sequence(F.lit(0), copies.cast("int") - 1))))
    at = F.col("copy") * F.col("source_size") + F.col("_start")
    taken = taken.withColumn("words", F.when(F.col("copy").isNull(), 0).otherwise(F.least("size", F.col("_goal") - at))).withColumn("_block", F.floor(at / block_words))

    def quotas(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard in frame["id"]:
                held, first = shard_blocks(int(shard), shards, blocks, seed)
                source = np.repeat(np.arange(len(held)), held)
                place = np.arange(len(source)) - np.repeat(np.cumsum(held) - held, held) + first[source]
                yield pd.DataFrame({"_source": source, "_block": place, "shard": np.full(len(source), shard)})

    dealt = spark.range(shards).mapInPandas(quotas, "_source int, _block long, shard long")
    # Only what a shard has drawn is taken.
    words = F.when(F.col("shard").isNotNull(), F.col("words")).otherwise(0).alias("words")
    return taken.join(dealt, ["_source", "_block"], "left").select(*sized.columns, "source_size", "target", "copy", words, "shard")


def mix_documents(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The mixed corpus with the columns of ``docs``: whole shards, shuffled within.

    Documents taken repeatedly are repeated rows; where a source's quota ends
    inside a document, its text is cut after the last word taken.
    """
    cut = F.pandas_udf(_first_words, "string")
    # Other columns travel under numbers, so that they may be called like those that the draw adds.
    own = {name: name if name in ("doc_id", "text", "source", "n_chars") else f"_{i}" for i, name in enumerate(docs.columns)}
    taken = draw_mixture(docs.toDF(*own.values()), seed).where("words > 0")
    partial = F.col("words") < F.col("size")
    text = F.when(partial, cut(F.when(partial, F.col("text")), "words")).otherwise(F.col("text"))
    taken = taken.withColumn("text", text).repartition("shard").sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "shard", "doc_id", "copy"))
    if "n_chars" in docs.columns:
        taken = taken.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return taken.select(*[F.col(held).alias(name) for name, held in own.items()])
