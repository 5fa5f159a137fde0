"""Packing documents into training sequences with their lexical neighbours.

Documents are cut into windows; what is left of each waits in a pool. The next
left-over seeds a window, and an index scored by BM25 returns its unused
neighbours, which fill the window in order of their scores. The last one is cut to
fit, so only the last sequence of a task is padded.

No task can hold an index of all documents, so related ones are brought together
first. The terms that score highest in a document name its place, and the corpus is
sorted by place: the most common of these terms first, so that documents of one
subject meet under the term that most of them share, and a term with many documents
is divided by the next. Tasks index about ``SHARD_TOKENS`` tokens of that order at a
time and fill windows with documents that share such a term. What finds too few
of them is sorted again, by the rarest of its terms first, and then takes the nearest
there are.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.common import stored

WINDOW = 1024
SHARD_TOKENS = 1_000_000
PLACE_TERMS = 8
# Parts of the corpus are sorted apart from each other, each by a task of its own if there are enough tasks. They hold
# about so many tokens, and more once there are too many parts for a list of their borders.
RANGE_TOKENS, MOST_RANGES = 100_000, 100_000
# BM25's usual constants: how soon repeats of a term stop counting, and how far length counts against a document.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

# Stands after a document's terms where it has fewer than a place has room for.
NO_TERM = 0xFFFFFFFF
PIECE = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

# Possessive runs never backtrack, which makes splitting faster and gives the same words.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


@cache
def load_encoder(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` file; in texts, its added tokens stand for themselves."""
    with open(path, encoding="utf-8") as file:
        held = json.load(file)
    added = {token["content"]: token["id"] for token in held["added_tokens"]}
    # Byte-level vocabularies write printable bytes as themselves and the others, in order, from code point 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in held["model"]["vocab"].items() if token not in added}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def _tokenizes(path: str, end: int, width: str) -> Callable:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(path)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                ids = [np.append(encoder.encode_to_numpy(text or "", allowed_special="all"), end).astype(width).tobytes() for text in rows.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "tokens"])

    return tokenize


def tokenize_documents(docs: DataFrame, tokenizer: str, width: str, end: int = 0) -> DataFrame:
    """``doc_id`` and ``tokens``: ids of the numpy type ``width``, closed by ``end``. A null text counts as empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_tokenizes(tokenizer, end, width), "doc_id long, tokens binary")


def _terms(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A document's distinct ids, and how often it has each."""
    ids = np.sort(ids.astype(np.uint32))
    ends = np.append(np.flatnonzero(ids[1:] != ids[:-1]) + 1, len(ids))
    counts = ends.copy()
    counts[1:] -= ends[:-1]
    return ids[ends - 1], counts


def _document_counts(batches: Iterator[pa.RecordBatch], width: str) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1, np.int64)
    for batch in batches:
        for tokens in batch.column("tokens"):
            held, _ = _terms(np.frombuffer(tokens.as_buffer(), width))
            if held[-1] >= len(counts):
                counts = np.append(counts, np.zeros(int(held[-1]) + 1 - len(counts), np.int64))
            counts[held] += 1
    held = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["token", "documents"])


def _placed(batches: Iterator[pa.RecordBatch], width: str, rarity: np.ndarray, held: np.ndarray, mean: float) -> Iterator[pa.RecordBatch]:
    """Add ``place``: the document's best terms that others hold too, by how common they are, and a number that tells equals apart.

    These numbers spread evenly over their range however few rows there are, so that borders found from a sample divide copies too.
    """
    common = np.empty(len(held), np.int64)
    common[np.argsort(-held, kind="stable")] = np.arange(len(held))
    number = 0
    for batch in batches:
        places, sizes = np.full((batch.num_rows, PLACE_TERMS + 1), NO_TERM, ">u4"), []
        for place, tokens in zip(places, batch.column("tokens"), strict=True):
            ids = np.frombuffer(tokens.as_buffer(), width)
            terms, counts = _terms(ids)
            weight = np.where(held[terms] > 1, _weights(rarity[terms], counts, len(ids) / mean), 0)
            best = np.argsort(-weight, kind="stable")[:PLACE_TERMS]
            best = np.sort(common[terms[best[weight[best] > 0]]])
            place[: len(best)], place[-1] = best, number * 0x9E3779B1 % NO_TERM
            number += 1
            sizes.append(len(ids))
        columns = [batch.column("doc_id"), pa.array(np.zeros(len(sizes), np.int64)), pa.array(sizes, pa.int64()), pa.array([p.tobytes() for p in places], pa.binary()), batch.column("tokens")]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "doc_tokens", "place", "tokens"])


def _in_ranges(batches: Iterator[pa.RecordBatch], placed: Callable, borders: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Add ``part``, the range of places that a document falls in."""
    for batch in placed(batches):
        parts = [bisect_right(borders, place) for place in batch.column("place").to_pylist()]
        yield batch.append_column("part", pa.array(parts, pa.int32()))


def _weights(rarity: np.ndarray, count: np.ndarray, length: np.ndarray | float) -> np.ndarray:
    """BM25 of terms in documents whose ``length`` is relative to the mean."""
    return rarity * count * (SATURATION + 1) / (count + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * length))


class _Index:
    """BM25 between the left-overs of one shard, over all their terms."""

    def __init__(self, documents: list[np.ndarray], rarity: np.ndarray, mean: float):
        terms, counts = zip(*map(_terms, documents), strict=True)
        lengths = np.array([len(d) for d in documents]) / mean
        term, count, row = np.concatenate(terms), np.concatenate(counts), np.repeat(np.arange(len(terms)), [len(t) for t in terms])
        weight = _weights(rarity[term], count, lengths[row])
        # Terms of many documents are columns of a matrix, the others lists of documents.
        sizes = np.bincount(term, minlength=len(rarity))
        often = sizes * 16 > len(documents)
        column, dense = np.cumsum(often) - 1, often[term]
        self.matrix = np.zeros((len(documents), int(often.sum())), np.float32)
        self.matrix[row[dense], column[term[dense]]] = weight[dense]
        order = np.flatnonzero(~dense)[np.argsort(term[~dense], kind="stable")]
        self.rows, self.weights = row[order], weight[order]
        self.sizes = np.where(often, 0, sizes)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.terms = terms

    def scores(self, row: int) -> np.ndarray:
        """How well every document answers this one."""
        own = self.terms[row]
        sizes = self.sizes[own]
        places = np.repeat(self.first[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return self.matrix @ (self.matrix[row] > 0).astype(np.float32) + np.bincount(self.rows[places], self.weights[places], minlength=len(self.terms))


def _pack(batches: Iterator[pa.RecordBatch], width: str, rarity: np.ndarray, mean: float, last: bool) -> Iterator[pa.RecordBatch]:
    """Pieces of full windows and, with their ``tokens``, documents that wait for the last round; that one leaves none."""
    sequence = TaskContext.get().partitionId() << 32 | last << 31
    filled = 0
    rows: list[tuple] = []

    def shard(docs: list[dict]) -> None:
        nonlocal sequence, filled
        index = _Index([doc["tokens"] for doc in docs], rarity, mean)
        places = np.array([np.frombuffer(doc["place"], ">u4")[:PLACE_TERMS] for doc in docs]).astype(np.int64)
        by_term = np.argsort(places, axis=None, kind="stable")
        terms, by_term = places.ravel()[by_term], by_term // PLACE_TERMS
        sizes = np.array([len(doc["tokens"]) for doc in docs])
        left = sizes.copy()

        def put(row: int) -> None:
            """Add as much of a document as the window takes."""
            nonlocal sequence, filled
            doc, done = docs[row], sizes[row] - left[row]
            part = doc["tokens"][done : done + WINDOW - filled]
            rows.append((doc["doc_id"], doc["start"] + int(done), len(part), zlib.crc32(part.astype("<u4").tobytes()), doc["doc_tokens"], sequence, filled, None, None))
            left[row] -= len(part)
            filled += len(part)
            if filled == WINDOW:
                sequence, filled = sequence + 1, 0

        def neighbours(seed: int) -> np.ndarray:
            """Waiting documents, best first, as many as a window can need."""
            waiting = left > 0
            waiting[seed] = False
            if not last:
                own = places[seed][places[seed] < NO_TERM]
                alike = np.zeros(len(docs), bool)
                for start, end in zip(np.searchsorted(terms, own), np.searchsorted(terms, own, "right"), strict=True):
                    alike[by_term[start:end]] = True
                waiting &= alike
            found = np.flatnonzero(waiting)
            if not last and left[seed] + left[found].sum() < WINDOW:
                return found[:0]
            scores = -index.scores(seed)[found]
            if len(found) > WINDOW:
                best = np.argpartition(scores, WINDOW)[:WINDOW]
                found, scores = found[best], scores[best]
            return found[np.argsort(scores, kind="stable")]

        for seed, doc in enumerate(docs):
            while left[seed] >= WINDOW - filled:
                put(seed)
            if not left[seed]:
                continue
            near = neighbours(seed)
            if last or len(near):
                put(seed)
                for row in near:
                    put(row)
                    if not filled:
                        break
        for row in np.flatnonzero(left):
            doc = docs[row]
            done = int(sizes[row] - left[row])
            place = np.frombuffer(doc["place"], ">u4")
            held = place[:PLACE_TERMS][place[:PLACE_TERMS] < NO_TERM]
            place = np.concatenate([held[::-1], place[len(held) :]]).astype(">u4")
            rows.append((doc["doc_id"], doc["start"] + done, None, None, doc["doc_tokens"], None, None, place.tobytes(), doc["tokens"][done:].tobytes()))

    def packed() -> pa.RecordBatch:
        types = [pa.int64()] * 7 + [pa.binary()] * 2
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names=[*PIECE, "place", "tokens"])

    docs, size = [], 0
    for batch in batches:
        for doc in batch.to_pylist():
            docs.append(doc | {"tokens": np.frombuffer(doc["tokens"], width)})
            size += len(docs[-1]["tokens"])
            if size >= SHARD_TOKENS:
                shard(docs)
                yield packed()
                docs, size, rows = [], 0, []
    if docs:
        shard(docs)
        yield packed()


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``WINDOW`` tokens.

    ``docs`` has ``doc_id`` and ``text``; ``tokenizer`` is the path of a
    byte-level BPE file, by default ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names. Every document is closed by id 0.
    Returns a row per piece: ``doc_id``, ``start`` (the document's tokens before
    it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Every token lies in exactly one piece. Empty and
    null texts are one token; rows repeated under one id are packed each.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Ids take two bytes where the vocabulary allows it.
    width = "<u2" if load_encoder(tokenizer).max_token_value < 1 << 16 else "<u4"
    tokens = stored(tokenize_documents(docs, tokenizer, width))
    counts = tokens.mapInArrow(partial(_document_counts, width=width), "token long, documents long").groupBy("token").agg(F.sum("documents").alias("documents")).toPandas()
    held = np.zeros(int(counts["token"].max()) + 1 if len(counts) else 1)
    held[counts["token"]] = counts["documents"]
    total = tokens.agg(F.count(F.lit(1)).alias("documents"), F.avg(F.length("tokens") / np.dtype(width).itemsize).alias("length")).first()
    rarity, mean = np.log1p((total.documents - held + 0.5) / (held + 0.5)), total.length or 1.0

    placed = partial(_placed, width=width, rarity=rarity, held=held, mean=mean)
    columns = "doc_id long, start long, doc_tokens long, place binary, tokens binary"
    # A sample of places divides the corpus into ranges; documents are placed only once.
    ranges = min(int(total.documents * mean / RANGE_TOKENS) + 1, MOST_RANGES)
    share = min(1.0, 5 * ranges / max(total.documents, 1))
    sample = sorted(bytes(r.place) for r in tokens.sample(share, seed=1).mapInArrow(placed, columns).select("place").collect())
    borders = sample[:: -(-len(sample) // ranges) or 1]
    waiting = tokens.mapInArrow(partial(_in_ranges, placed=placed, borders=borders), f"{columns}, part int")
    schema = ", ".join(f"{name} long" for name in PIECE) + ", place binary, tokens binary"
    near, rest = (partial(_pack, width=width, rarity=rarity, mean=mean, last=last) for last in (False, True))
    packed = stored(waiting.repartition("part").drop("part").sortWithinPartitions("place").mapInArrow(near, schema))
    waiting = packed.where("tokens is not null").select("doc_id", "start", "doc_tokens", "place", "tokens")
    others = waiting.repartitionByRange("place").sortWithinPartitions("place").mapInArrow(rest, schema)
    return packed.where("tokens is null").union(others).select(*PIECE)
