"""Document quality by a factorisation machine.

A document is a sparse vector of hashed words, weighted by frequency, and of
structure statistics and its declared length, each cut into levels. Next to a
weight for every feature, the machine has a short vector for every feature, and
the product of two features' vectors weighs their interaction. All pairs are
summed in linear time, as half of the square of the sum less the sum of squares.

It learns from about ``SAMPLE_DOCUMENTS`` labelled documents of each class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.llm.arrays import RangeHash, chunks, random_words, row_sums, word_ranges
from sightline.llm.common import hashed_share

SAMPLE_DOCUMENTS = 4000
WORD_FEATURES = 4096
LEVELS = 24
RANK = 6
STEPS = 1200
BATCH = 64

_BYTES = random_words(256, 6)
_CODES = np.arange(256)
# Shares of a text's bytes: capitals, digits, marks inside sentences, other marks, line ends, bytes beyond ASCII.
_KINDS = np.stack([
    (_CODES >= 65) & (_CODES <= 90),
    (_CODES >= 48) & (_CODES <= 57),
    np.isin(_CODES, [*b".,;:'\"-()?"]),
    np.isin(_CODES, [*b"!#$%&*+/<=>@[\\]^_`{|}~"]),
    _CODES == 10,
    _CODES >= 128,
], 1).astype(np.float32)
_STATISTICS = _KINDS.shape[1] + 6
FEATURES = WORD_FEATURES + _STATISTICS * LEVELS


def _statistics(data: np.ndarray, offsets: np.ndarray, words: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """One row of shares between 0 and 1 for each text."""
    size, count = np.maximum(np.diff(offsets), 1), np.maximum(np.diff(first), 1)
    again = np.append(words[1:] == words[:-1], False)
    again[first[1:][first[1:] > 0] - 1] = False
    marked = np.isin(data[ends - 1], [*b"!#$%&*+/<=>@[\\]^_`{|}~"]) if len(ends) else np.zeros(0, bool)
    return np.column_stack([
        row_sums(_KINDS[data], offsets) / size[:, None],
        row_sums(again, first) / count,
        row_sums(marked, first) / count,
        distinct / count,
        np.minimum(row_sums(ends - starts, first) / count / 32, 1),
        np.minimum(np.log2(size) / 32, 1),
    ])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Per chunk: its rows, and row, feature and amount of every entry."""
    for rows, data, offsets in chunks(batches, "text"):
        starts, ends, first = word_ranges(data, offsets)
        words = RangeHash(data, _BYTES)(starts, ends)
        row = np.repeat(np.arange(rows.num_rows), np.diff(first))
        keys, counts = np.unique(row * WORD_FEATURES + (words % np.uint64(WORD_FEATURES)).astype(np.int64), return_counts=True)
        row, feature = np.divmod(keys, WORD_FEATURES)
        amounts = counts / np.sqrt(np.bincount(row, counts.astype(float) ** 2, minlength=rows.num_rows))[row]
        declared = np.log2(np.maximum(rows.column("n_chars").to_numpy(zero_copy_only=False), 0) + 1) / 32
        shares = np.column_stack([_statistics(data, offsets, words, starts, ends, first, np.bincount(row, minlength=rows.num_rows)), np.minimum(declared, 1)])
        levels = np.minimum(np.sqrt(shares) * LEVELS, LEVELS - 1).astype(np.int64)
        places = WORD_FEATURES + np.arange(_STATISTICS) * LEVELS + levels
        yield (
            rows,
            np.concatenate([row, np.repeat(np.arange(rows.num_rows), _STATISTICS)]),
            np.concatenate([feature, places.ravel()]),
            np.concatenate([amounts, np.ones(places.size)]),
        )


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, row, feature, amount in _features(batches):
        order = np.argsort(row, kind="stable")
        offsets = pa.array(np.searchsorted(row[order], np.arange(rows.num_rows + 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x[order].astype(kind))) for x, kind in ((feature, np.int32), (amount, np.float32))]
        yield pa.RecordBatch.from_arrays([rows.column("label"), *lists], names=["label", "features", "amounts"])


def _logits(weights: np.ndarray, row: np.ndarray, feature: np.ndarray, amount: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores before the logistic curve, and each row's sum of feature vectors. The columns of ``weights``: own weight, then vector."""
    parts = weights[feature] * amount[:, None]
    sums = np.stack([np.bincount(row, parts[:, k], minlength=rows) for k in range(RANK + 1)], 1)
    squares = np.bincount(row, (parts[:, 1:] ** 2).sum(1), minlength=rows)
    return sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(1) - squares), sums[:, 1:]


def _declared(docs: DataFrame) -> Column:
    n_chars = [F.col("n_chars")] if "n_chars" in docs.columns else []
    return F.coalesce(*n_chars, F.length("text"), F.lit(0)).cast("long").alias("n_chars")


def _log_odds(labels: DataFrame) -> float:
    """Of good against bad; 0 if either is missing."""
    good, bad = labels.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    return float(np.log(good / bad)) if good and bad else 0.0


def fit_quality(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Train on ``docs`` (``doc_id``, ``text``, optional ``n_chars``) and ``labels`` (``doc_id``, ``label``: 1 good, 0 bad).

    Other labels teach nothing. The sample is drawn from the labels, so it is
    small enough to send to the documents, whose texts stay where they are. It
    can hold another share of good documents than the labels; scores follow the labels.
    """
    known = labels.where("label in (0, 1)").select("doc_id", "label")
    sample = hashed_share(known, "doc_id", "label", SAMPLE_DOCUMENTS)
    shift = _log_odds(known) - _log_odds(sample)
    sample = docs.drop("label").join(F.broadcast(sample), "doc_id")
    texts = sample.select(F.col("text").cast("binary").alias("text"), _declared(sample), F.col("label").cast("long").alias("label"))
    examples = texts.mapInArrow(_examples, "label long, features array<int>, amounts array<float>").toPandas()
    rng = np.random.default_rng(8)
    weights = np.concatenate([np.zeros((FEATURES, 1)), rng.normal(0, 0.05, (FEATURES, RANK))], 1)
    if examples.empty:
        return weights
    labels = examples["label"].to_numpy()
    features, amounts = examples["features"].to_numpy(), examples["amounts"].to_numpy()
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        picked = rng.integers(0, len(labels), BATCH)
        row = np.repeat(np.arange(BATCH), [len(features[i]) for i in picked])
        feature, amount = np.concatenate(features[picked]), np.concatenate(amounts[picked])
        logits, sums = _logits(weights, row, feature, amount, BATCH)
        error = (1 / (1 + np.exp(-logits)) - labels[picked]) / BATCH
        slope = (error[row] * amount)[:, None] * np.column_stack([np.ones(len(row)), sums[row] - weights[feature, 1:] * amount[:, None]])
        gradient = np.stack([np.bincount(feature, slope[:, k], minlength=FEATURES) for k in range(RANK + 1)], 1) + 1e-5 * weights
        mean += 0.1 * (gradient - mean)
        spread += 0.001 * (gradient**2 - spread)
        weights -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    # Every document has exactly one level of the first statistic.
    weights[WORD_FEATURES : WORD_FEATURES + LEVELS, 0] += shift
    return weights


def _scorer(weights: np.ndarray) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, row, feature, amount in _features(batches):
            scores = 1 / (1 + np.exp(-np.clip(_logits(weights, row, feature, amount, rows.num_rows)[0], -50, 50)))
            yield pa.RecordBatch.from_arrays([rows.column("document"), pa.array(scores)], names=["document", "score"])

    return score


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Every row of ``docs`` as a struct ``document``, and its ``score``, the estimated probability of good quality.

    Null and empty texts are scored by their structure alone.
    """
    texts = docs.select(F.struct(*docs.columns).alias("document"), F.col("text").cast("binary").alias("text"), _declared(docs))
    schema = T.StructType([texts.schema["document"], T.StructField("score", T.DoubleType())])
    return texts.mapInArrow(_scorer(weights), schema)
