"""How two tokenizers cut the same texts, and which of their tokens go together.

The tokens of both are laid over a text's bytes. Where a token of each ends at the
same byte, the text can be cut: between two cuts lies a group of tokens that stand for
the same bytes. Tokens that overlap are linked, and how often a pair is linked in the
whole corpus tells which token of one vocabulary stands for one of the other.

Texts are handled as Arrow columns, a megabyte at a time: lists are flattened, token
ends are running sums of their sizes, common ends come from a hash join, and links
are counted by group. Spark adds up these counts.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.arrays import chunks
from sightline.llm.lookups import Keyed, looked_up_sums
from sightline.llm.packing import load_encoder

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, a array<int>, b array<int>, times array<int>"
NO_IDS = np.zeros(0, np.int32)


class _Vocabulary:
    """A tokenizer's ids for a text that follows a space, and the bytes of each id."""

    def __init__(self, encode: Callable[[str], np.ndarray], tokens: list[bytes]):
        self.encode, self.tokens = encode, pa.array(tokens, pa.binary())
        self.sizes = pc.binary_length(self.tokens)

    def lists(self, ids: list[np.ndarray]) -> pa.ListArray:
        offsets = np.cumsum([0, *map(len, ids)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([NO_IDS, *ids]), pa.int32()))

    def joined(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each text's tokens make up."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.flatten())), b"")


def _byte_level(path: str) -> _Vocabulary:
    encoder = load_encoder(path)
    tokens = [encoder.decode_single_token_bytes(i) for i in range(encoder.n_vocab)]
    return _Vocabulary(lambda text: encoder.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int32), tokens)


def _pieces(path: str) -> _Vocabulary:
    """A vocabulary of pieces, which puts the space before the text itself."""
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    tokens = [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
    return _Vocabulary(lambda text: np.array(pieces.encode(text), np.int32), tokens)


def _written(a: _Vocabulary, b: _Vocabulary) -> pa.Array:
    """Every id as text, followed by what stands after it: inside and at the end of a group's side."""
    return pa.array([f"{i}{after}" for size, ends in ((len(a.tokens), ",|"), (len(b.tokens), ",;")) for after in ends for i in range(size)])


def _counted(values: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(values, minlength=n)


def _align(rows: pa.RecordBatch, a: _Vocabulary, b: _Vocabulary, written: pa.Array) -> dict[str, pa.Array]:
    texts, n = rows.column("text").to_pylist(), rows.num_rows
    ids_a, ids_b = ([v.encode(text) if text else NO_IDS for text in texts] for v in (a, b))
    whole = pa.array([b" " + text.encode() if text else b"" for text in texts], pa.binary())
    fit = pc.and_(pc.equal(a.joined(a.lists(ids_a)), whole), pc.equal(b.joined(b.lists(ids_b)), whole)).to_pylist()
    ids_a, ids_b = ([i if ok else NO_IDS for i, ok in zip(ids, fit, strict=True)] for ids in (ids_a, ids_b))

    lists_a, lists_b = a.lists(ids_a), b.lists(ids_b)
    flat_a, flat_b = lists_a.flatten(), lists_b.flatten()
    text_a, text_b = pc.list_parent_indices(lists_a), pc.list_parent_indices(lists_b)
    # Both sides of a text have the same bytes, so running sums over all texts agree at every text's end.
    ends_a, ends_b = pc.cumulative_sum(a.sizes.take(flat_a).cast(pa.int64())), pc.cumulative_sum(b.sizes.take(flat_b).cast(pa.int64()))
    side_a, side_b = pa.table({"text": text_a, "end": ends_a}), pa.table({"text": text_b, "end": ends_b})
    cuts = side_a.join(side_b, ["text", "end"], join_type="inner", use_threads=False).sort_by("end")

    cut, end_a, end_b = (column.to_numpy() for column in (cuts["end"], ends_a, ends_b))
    group_a, group_b = np.searchsorted(cut, end_a), np.searchsorted(cut, end_b)
    in_a, in_b = _counted(group_a, len(cut)), _counted(group_b, len(cut))
    order = np.empty(len(end_a) + len(end_b), np.int64)
    order[np.arange(len(end_a)) + (np.cumsum(in_b) - in_b)[group_a]] = flat_a.to_numpy() + len(a.tokens) * (cut[group_a] == end_a)
    order[np.arange(len(end_b)) + np.cumsum(in_a)[group_b]] = flat_b.to_numpy() + 2 * len(a.tokens) + len(b.tokens) * (cut[group_b] == end_b)
    sizes_a, sizes_b = np.diff(lists_a.offsets.to_numpy()), np.diff(lists_b.offsets.to_numpy())
    offsets = pa.array(np.cumsum([0, *(sizes_a + sizes_b)]), pa.int32())
    groups = pc.utf8_rtrim(pc.binary_join(pa.ListArray.from_arrays(offsets, written.take(pa.array(order))), ""), ";")

    # Between two ends, of whichever side, lies the overlap of one token of each side.
    overlap = np.sort(np.concatenate([end_a, end_b]), kind="stable")
    overlap = overlap[np.diff(overlap, prepend=-1) > 0]
    links = {"text": text_a.take(at := pa.array(np.searchsorted(end_a, overlap))), "a": flat_a.take(at), "b": flat_b.take(pa.array(np.searchsorted(end_b, overlap)))}
    pairs = pa.table(links).group_by(["text", "a", "b"], use_threads=False).aggregate([([], "count_all")]).sort_by("text").combine_chunks()
    held = pa.array(np.cumsum([0, *_counted(pairs["text"].to_numpy(), n)]), pa.int32())
    listed = lambda name: pa.ListArray.from_arrays(held, pairs[name].cast(pa.int32()).combine_chunks())
    return {
        "n_a": pa.array(sizes_a, pa.int64()),
        "n_b": pa.array(sizes_b, pa.int64()),
        "n_groups": pa.array(_counted(cuts["text"].to_numpy(), n), pa.int64()),
        "n_links": pa.array(_counted(links["text"].to_numpy(), n), pa.int64()),
        "groups": groups,
        "a": listed("a"),
        "b": listed("b"),
        "times": listed("count_all"),
    }


def _aligns(path_a: str, path_b: str) -> Callable:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _byte_level(path_a), _pieces(path_b)
        written = _written(a, b)
        for rows, _, _ in chunks(batches, "text"):
            yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), **_align(rows, a, b, written)})

    return align


def align_tokens(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Every document's tokens by a byte-level BPE (a) and by a vocabulary of pieces (b), aligned.

    ``docs`` has ``doc_id`` and ``text``. The paths are by default those of
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names. Both code the text after a space;
    special tokens' names in texts are plain text. Returns for each row its
    ``doc_id``, counts of tokens, groups and links, ``groups`` (ids in order, as in
    ``1,2|3;4|5,6``), and the linked pairs ``a`` and ``b`` with their ``times``. A
    text that is null or empty, or that the tokens of either side don't give back,
    has no tokens. Repeated rows are rows of their own.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    aligns = _aligns(byte_level or os.path.join(folder, "byte_bpe_50k.json"), pieces or os.path.join(folder, "piece_bpe_32k.model"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(aligns, ALIGNED)


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = pa.table({name: batch.column(name).flatten() for name in ("a", "b", "times")})
        counts = links.group_by(["a", "b"], use_threads=False).aggregate([("times", "sum")])
        yield from counts.select(["a", "b", "times_sum"]).rename_columns(["a", "b", "times"]).to_batches()


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often tokens ``a`` and ``b`` are linked in the corpus (``held``), and whether no other ``a`` is linked with ``b`` more often (``best``)."""
    counts = aligned.select("a", "b", "times").mapInArrow(_pair_counts, "a int, b int, times long").groupBy("a", "b").agg(F.sum("times").alias("held"))
    return counts.withColumn("best", F.col("held") == F.max("held").over(Window.partitionBy("b")))


def _linked_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Keyed]:
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            rows = batch.slice(start, 512)
            a, b, times = (rows.column(name).flatten().to_numpy().astype(np.int64) for name in ("a", "b", "times"))
            offsets = np.append(0, np.cumsum(pc.list_value_length(rows.column("a")).to_numpy()))
            yield rows, offsets, pa.array(a << 32 | b), times


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """The rows of ``aligned``, a stored table, without their pairs, but with how their links agree with the corpus.

    ``n_best`` counts the links that are the corpus's best for their ``b``, and
    ``count_sum`` adds up how often the corpus holds each link's pair.
    """
    key = F.shiftleft(F.col("a").cast("long"), 32).bitwiseOR(F.col("b").cast("long"))
    table = counts.select(key.alias("key"), "held", F.col("best").cast("long").alias("n_best"), F.col("held").alias("count_sum"))
    return looked_up_sums(aligned, [c for c in aligned.columns if c not in ("a", "b", "times")], _linked_pairs, table)
