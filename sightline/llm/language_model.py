"""Scoring texts by prediction by partial matching: how likely a model of the corpus finds them.

A trie holds, for every context of up to ``ORDER`` bytes, how often each byte followed
it in the texts that the model learned from. A byte is coded in its longest known
context. One that never followed there costs an escape and is coded in the next
shorter context, where the bytes already ruled out no longer take part.

Contexts go back to the start of a word. So a word costs the same wherever it
stands, and a text is the sum of its words and its end. The trie is a table that
grows with the corpus: words and contexts are counted, costed and looked up by joins.

A node of the trie, a context and the byte after it, is written as one number: a one,
then its bytes. Without its last byte it is the context.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.arrays import buffers, chunks
from sightline.llm.common import stored
from sightline.llm.lookups import Keyed, looked_up_sums

ORDER = 5
BYTES = 256
# The part that a token never seen has of one seen once.
UNSEEN = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """What the corpus taught, as stored tables.

    ``tokens`` has the ``count`` of every token, ``nodes`` that of every node, and
    ``contexts`` how many bytes followed each context (``total``), how many different
    ones (``distinct``), and how often these followed the next shorter context (``masked``).
    """

    tokens: DataFrame
    nodes: DataFrame
    contexts: DataFrame


def _text_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Keyed]:
    """A text's words, A to Z in lower case, and its end, which is the empty word and stands first."""
    for rows, _, _ in chunks(batches, "text"):
        words = pc.ascii_trim_whitespace(pc.ascii_lower(rows.column("text").fill_null("")))
        spaced = pc.if_else(pc.equal(words, ""), "", pc.binary_join_element_wise("", words, " "))
        lists = pc.ascii_split_whitespace(spaced)
        tokens = lists.flatten()
        yield rows, lists.offsets.to_numpy(), tokens, np.ones(len(tokens), np.int64)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, _, tokens, _ in _text_tokens(batches):
        counts = tokens.value_counts()
        yield pa.RecordBatch.from_arrays(counts.flatten(), names=["token", "count"])


def _token_counts(docs: DataFrame) -> DataFrame:
    return docs.select("text").mapInArrow(_count_tokens, "token string, count long").groupBy("token").agg(F.sum("count").alias("count"))


def _token_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[Keyed]:
    """Every byte of a token, and the space after it, in its longest context; the space before the token belongs to that."""
    for rows, _, _ in chunks(batches, "token"):
        data, offsets = buffers(pc.binary_join_element_wise("", rows.column("token"), "", " "))
        start = np.repeat(offsets[:-1], np.diff(offsets))
        place, node, mark = np.arange(len(data)), data.astype(np.int64), np.full(len(data), BYTES)
        for back in range(1, ORDER + 1):
            reached = np.flatnonzero(place - back >= start)
            node[reached] += data[reached - back].astype(np.int64) << 8 * back
            mark[reached] <<= 8
        coded = place > start
        yield rows, offsets - np.arange(len(offsets)), pa.array((node + mark)[coded]), np.ones(int(coded.sum()), np.int64)


def _count_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, offsets, nodes, _ in _token_nodes(batches):
        times = rows.column("count").take(pa.array(np.repeat(np.arange(rows.num_rows), np.diff(offsets))))
        counts = pa.table({"node": nodes, "times": times}).group_by("node", use_threads=False).aggregate([("times", "sum"), ([], "count_all")])
        yield from counts.select(["node", "times_sum", "count_all"]).rename_columns(["node", "count", "held"]).to_batches()


def _node_counts(tokens: DataFrame) -> DataFrame:
    """Nodes of the tokens' bytes in their longest contexts: ``count`` with the tokens' own, ``held`` without."""
    counts = tokens.select("token", "count").mapInArrow(_count_nodes, "node long, count long, held long")
    return counts.groupBy("node").agg(F.sum("count").alias("count"), F.sum("held").alias("held"))


def _suffix(node: Column, size: int) -> Column:
    """The last ``size`` bytes of a node, null where it has fewer."""
    return F.when(node >= F.lit(1 << 8 * size), node % F.lit(1 << 8 * size) + F.lit(1 << 8 * size))


def _suffixes(node: Column) -> Column:
    """A node in its own context and in every shorter one, the shortest first."""
    return F.array_compact(F.array(*[_suffix(node, size) for size in range(1, ORDER + 2)]))


def _context(node: Column | str) -> Column:
    return F.shiftright(node, 8)


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from every ``text`` of ``docs``; a null one is empty, and repeated rows count each."""
    tokens = stored(_token_counts(docs))
    nodes = _node_counts(tokens).select(F.explode(_suffixes(F.col("node"))).alias("node"), "count")
    nodes = stored(nodes.groupBy("node").agg(F.sum("count").alias("count")))
    shorter = nodes.select(F.col("node").alias("shorter"), F.col("count").alias("masked"))
    followed = nodes.withColumn("shorter", F.get(F.reverse(_suffixes(F.col("node"))), F.lit(1))).join(shorter, "shorter", "left")
    contexts = followed.groupBy(_context("node").alias("context")).agg(
        F.sum("count").alias("total"), F.count(F.lit(1)).alias("distinct"), F.coalesce(F.sum("masked"), F.lit(0)).alias("masked")
    )
    return LanguageModel(tokens, nodes, stored(contexts))


def _code(path: Column) -> Column:
    """The log10 probability of a byte, given its contexts from the longest to the empty one."""
    none = F.lit(0).cast("long")
    start = F.struct(F.lit(0.0).alias("log"), F.lit(False).alias("coded"), none.alias("masked"), none.alias("ruled_out"))

    def step(done: Column, here: Column) -> Column:
        fresh = here["distinct"] - done["ruled_out"]
        weight = here["total"] - done["masked"] + fresh
        found = here["count"].isNotNull()
        part = F.when(found, here["count"] / weight).when(fresh > 0, fresh / weight).otherwise(1.0)
        after = F.struct((done["log"] + F.log10(part)).alias("log"), found.alias("coded"), here["masked"].alias("masked"), here["distinct"].alias("ruled_out"))
        return F.when(done["coded"] | here["total"].isNull(), done).otherwise(after)

    return F.aggregate(path, start, step, lambda done: done["log"] - F.when(done["coded"], 0.0).otherwise(F.log10(BYTES - done["ruled_out"])))


def node_costs(nodes: DataFrame, model: LanguageModel) -> DataFrame:
    """Every ``node`` and ``held`` of ``nodes``, with ``score``: the log10 probability of its last byte after the others."""
    known = lambda rows: rows.join(model.nodes, "node", "left").withColumn("context", _context("node")).join(model.contexts, "context", "left")
    looked_up = stored(known(nodes.select("node", "held")))
    seen = looked_up.where("count is not null").select("node", "held", F.log10(F.col("count") / (F.col("total") + F.col("distinct"))).alias("score"))
    unseen = looked_up.where("count is null").select(F.col("node").alias("whole"), "held", F.explode(_suffixes(F.col("node"))).alias("node"))
    # The longest context has the greatest number.
    paths = known(unseen).groupBy("whole", "held").agg(F.sort_array(F.collect_list(F.struct("node", "count", "total", "distinct", "masked")), asc=False).alias("path"))
    return seen.union(paths.select("whole", "held", _code(F.col("path"))))


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The log10 probability of every text of ``docs`` (``doc_id``, ``text``), a stored table.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (those that the model has seen),
    ``train_tokens`` (all that it has seen), ``base_score`` by the tokens' counts
    alone, and ``score`` by the trie. A null text is empty, and an empty text is its
    end. Repeated rows are scored each.
    """
    seen = model.tokens.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("distinct")).first()
    tokens = stored(_token_counts(docs))
    costs = stored(node_costs(_node_counts(tokens), model).withColumnRenamed("node", "key"))
    spelt = looked_up_sums(tokens, ["token", "count"], _token_nodes, costs).withColumnRenamed("count", "held")
    count = F.coalesce("count", F.lit(0))
    base = F.log10((count + UNSEEN) / (seen.tokens + UNSEEN * (seen.distinct + 1)))
    table = spelt.join(model.tokens, "token", "left").select(
        F.col("token").alias("key"), "held", F.lit(1).cast("long").alias("n_tokens"), (count > 0).cast("long").alias("n_known"), base.alias("base_score"), "score"
    )
    sums = looked_up_sums(docs.select("doc_id", "text"), ["doc_id"], _text_tokens, stored(table))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(seen.tokens).cast("long").alias("train_tokens"), "base_score", "score")
