"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts: how often each byte followed the
``CONTEXT`` bytes before it, and every shorter run of them. A byte unseen in a
context costs that context's escape and is coded in the next shorter one. The
language that codes a text in the fewest bits wins.

The trees are counted over about ``SAMPLE_DOCUMENTS`` documents of each language
and frozen after training. They are sparse: only bytes and contexts that occur in
a language take room, so every script keeps its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.arrays import chunks, row_sums
from sightline.llm.common import hashed_share

SAMPLE_DOCUMENTS = 2000
CONTEXT = 3
UNKNOWN = "und"

# Of each order: what was seen after contexts of that many bytes with its probability, and the contexts with their escapes.
Tree = list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Every byte, lowest, below the bytes before it. Line ends stand before each text."""
    grams = data.astype(np.uint32)
    into = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(1, CONTEXT + 1):
        grams |= np.where(into >= back, np.roll(data, back), 10).astype(np.uint32) << np.uint32(8 * back)
    return grams


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in chunks(batches, "text"):
        langs = rows.column("lang").dictionary_encode()
        lang = np.repeat(langs.indices.to_numpy().astype(np.int64), np.diff(offsets))
        keys, n = np.unique(lang << 32 | _grams(data, offsets), return_counts=True)
        yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(keys >> 32)), pa.array(keys & 0xFFFFFFFF), pa.array(n)], names=["lang", "gram", "n"])


def _grow(grams: np.ndarray, n: np.ndarray) -> Tree:
    tree = []
    for order in range(CONTEXT + 1):
        seen, place = np.unique(grams & (1 << 8 * (order + 1)) - 1, return_inverse=True)
        count = np.bincount(place, n)
        contexts, context = np.unique(seen >> 8, return_inverse=True)
        distinct = np.bincount(context)
        total = np.bincount(context, count) + distinct
        tree.append((seen.astype(np.uint32), count / total[context], contexts.astype(np.uint32), distinct / total))
    return tree


def fit_languages(docs: DataFrame) -> dict[str, Tree]:
    """The context tree of every language in ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; rows with a null in one of
    them, and languages that have only empty texts, teach nothing.
    """
    known = docs.select("doc_id", F.col("text").cast("binary").alias("text"), "lang").dropna()
    counted = hashed_share(known, "doc_id", "lang", SAMPLE_DOCUMENTS).select("text", "lang").mapInArrow(_count, "lang string, gram long, n long")
    trained = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    return {lang: _grow(own["gram"].to_numpy(np.int64), own["n"].to_numpy(np.float64)) for lang, own in trained.groupby("lang")}


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def probabilities(tree: Tree, grams: np.ndarray, order: int = CONTEXT) -> np.ndarray:
    """How likely each gram's last byte is after the ``order`` bytes before it."""
    held, probability, contexts, escape = tree[order]
    less = 1 / 256
    if order:
        shorter, place = np.unique(grams & np.uint32((1 << 8 * order) - 1), return_inverse=True)
        less = probabilities(tree, shorter, order - 1)[place]
    context, known = _find(contexts, grams >> np.uint32(8))
    gram, seen = _find(held, grams)
    return np.where(seen, probability[gram], np.where(known, escape[context] * less, less))


def _scorer(model: dict[str, Tree]) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs = np.array(list(model), object)
        for rows, data, offsets in chunks(batches, "text"):
            grams, place = np.unique(_grams(data, offsets), return_inverse=True)
            lengths = np.stack([row_sums(-np.log2(probabilities(tree, grams))[place], offsets) for tree in model.values()], axis=1)
            shares = 1 / np.exp2(np.maximum(lengths.min(1, keepdims=True) - lengths, -1000)).sum(1)
            readable = rows.column("readable").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.where(readable, langs[lengths.argmin(1)], UNKNOWN), pa.string()), pa.array(np.where(readable, shares, 0.0))],
                names=["doc_id", "lang", "score"],
            )

    return score


def identify_languages(docs: DataFrame, model: dict[str, Tree]) -> DataFrame:
    """``doc_id``, ``lang`` and ``score`` of every row of ``docs``.

    ``score`` is the winner's share of the probability of the whole text. A text
    that is null or has no letter, and any text where no language was learned,
    is ``und`` with score 0. Repeated rows are scored each.
    """
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not model:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"), readable.alias("readable"))
    return texts.mapInArrow(_scorer(model), "doc_id long, lang string, score double")
