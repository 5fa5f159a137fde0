"""A manifest that proves which records a dataset holds: a hash tree over each part, and one over the parts.

Every record has a digest. Runs of ``RUN`` neighbours are hashed together, level by
level, until one node is left: the part's root; the roots of all parts give the
dataset's root in the same way. The digests that stand beside a record's way up are
its proof: with them, whoever knows the root can check a single record.

Only every ``STORED_EVERY``th level is stored. The levels between are made again,
block by block, when proofs are taken, and are not kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.llm.common import stored

RUN = 2
STORED_EVERY = 8
BLOCK = RUN**STORED_EVERY

SIBLINGS = T.ArrayType(T.StructType().add("before", "string").add("after", "string"))


@dataclass(frozen=True)
class Manifest:
    """The stored levels of the trees over each part's records, and of the tree over the parts; lowest first."""

    records: list[DataFrame]
    parts: list[DataFrame]


def record_digest(*columns: str | Column) -> Column:
    """SHA-256, in hex, of values with their lengths, so that no two records are written alike; a null is ``-``."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded(leaf: Column | str, siblings: Column | str = "siblings") -> Column:
    """The root to which a record's digest leads along its proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(siblings, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def _placed(nodes: DataFrame) -> DataFrame:
    """Add ``place``, a node's number in its tree by ``key``, and ``size``, the tree's number of nodes."""
    ordered = nodes.repartitionByRange("tree", "key", "digest").sortWithinPartitions("tree", "key", "digest")
    ordered = stored(ordered.withColumn("row", F.monotonically_increasing_id())).withColumn("slice", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    slices = ordered.groupBy("tree", "slice").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("held"))
    before = F.sum("held").over(tree.orderBy("slice")) - F.col("held")
    slices = slices.select("tree", "slice", (before - F.col("first")).alias("shift"), F.sum("held").over(tree).alias("size"))
    return ordered.join(slices, ["tree", "slice"]).select("tree", (F.col("row") + F.col("shift")).alias("place"), "size", "digest", "record")


def _levels(digests: list[str], size: int) -> list[list[str]]:
    """A block of nodes and the levels above it, up to the next stored one or the tree's root."""
    levels = [digests]
    while len(levels) <= STORED_EVERY and size > 1:
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + RUN]).encode()).hexdigest() for i in range(0, len(below), RUN)])
        size = -(-size // RUN)
    return levels


def _in_block(nodes: pa.Table) -> tuple[pa.Table, list[list[str]]]:
    nodes = nodes.sort_by("place")
    return nodes, _levels(nodes["digest"].to_pylist(), nodes["size"][0].as_py())


def _top(nodes: pa.Table) -> pa.Table:
    """The one node of the next stored level that a block leads to."""
    nodes, levels = _in_block(nodes)
    size = -(-nodes["size"][0].as_py() // BLOCK)
    return pa.table({"tree": nodes["tree"][:1], "place": nodes["block"][:1], "size": [size], "digest": levels[-1]})


def _proofs(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Every node of a block with its siblings up to the root; ``above`` has those from the next stored level on."""
    nodes, levels = _in_block(nodes)
    further, siblings = above["siblings"][0].as_py(), []
    for at in range(nodes.num_rows):
        own = []
        for level in levels[:-1]:
            run = at - at % RUN
            own.append({"before": "".join(level[run:at]), "after": "".join(level[at + 1 : run + RUN])})
            at //= RUN
        siblings.append(own + further)
    kept = nodes.drop_columns(["size", "block"])
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return kept.append_column("siblings", pa.array(siblings, kind)).append_column("roots", above["roots"].take(pa.array([0] * len(siblings))))


def _blocks(level: DataFrame) -> DataFrame:
    return level.withColumn("block", F.floor(F.col("place") / BLOCK))


def _grown(leaves: DataFrame) -> list[DataFrame]:
    """The stored levels over ``leaves``; the last one holds each tree's root."""
    levels, size = [leaves], leaves.agg(F.max("size")).first()[0] or 1
    while size > 1 or len(levels) == 1:
        blocks = _blocks(levels[-1].select("tree", "place", "size", "digest"))
        levels.append(stored(blocks.groupBy("tree", "block").applyInArrow(_top, "tree string, place long, size long, digest string")))
        size = -(-size // BLOCK)
    return levels


def _proven(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Nodes of the lowest level with ``siblings`` and ``roots``; ``above`` has them for the highest level."""
    for level in levels[-2::-1]:
        nodes, above = _blocks(level), above.select("tree", F.col("place").alias("block"), "siblings", "roots")
        kept = [field for field in level.schema if field.name != "size"]
        schema = T.StructType([*kept, T.StructField("siblings", SIBLINGS), T.StructField("roots", T.ArrayType(T.StringType()))])
        above = nodes.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(_proofs, schema)
    return above


def build_manifest(records: DataFrame, part: str, key: str, digest: str) -> Manifest:
    """Hash trees over ``records``, one for each value of ``part``, and one over these.

    Records stand in the order of ``key``, those without one first; equal keys in the
    order of their digests, so the order of rows never matters. Repeated rows
    are records of their own. A null ``part`` is a part, the first one. Without
    records there are no trees. All columns are kept for the proofs.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    leaves = stored(records.select(tree.alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"), F.struct("*").alias("record")))
    levels = _grown(stored(_placed(leaves)))
    parts = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.struct(F.col("tree").alias("part")).alias("record"))
    return Manifest(levels, _grown(stored(_placed(parts))))


def prove_records(manifest: Manifest) -> DataFrame:
    """``record``, its ``leaf`` digest, its part's ``subroot``, the dataset's ``root`` and the ``siblings`` between.

    ``siblings`` has an entry for each level, lowest first: the digests that stand
    before and after the node in its run, both empty where the node is alone.
    """
    none = F.array().cast(SIBLINGS).alias("siblings")
    top = manifest.parts[-1].select("tree", "place", none, F.array("digest").alias("roots"))
    parts = _proven(manifest.parts, top)
    roots = F.array_prepend("roots", F.col("digest")).alias("roots")
    records = _proven(manifest.records, parts.select(F.col("record.part").alias("tree"), F.lit(0).cast("long").alias("place"), "siblings", roots))
    return records.select("record", F.col("digest").alias("leaf"), F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "siblings")
