"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents it keeps,
with the columns of ``documents``; the last returns packed pieces. ``source_dir``
holds ``documents`` and ``labels`` as Parquet. Every stage's result is stored, so a
lost executor costs the work of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.common import stored
from sightline.llm.mixing import mix_documents
from sightline.llm.near_duplicates import near_duplicates
from sightline.llm.packing import pack_documents
from sightline.llm.quality import fit_quality, score_quality
from sightline.llm.secret_scan import redact_secrets

LEAST_QUALITY = 0.7


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose estimated quality is high enough."""
    labels = spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.where(F.col("score") >= LEAST_QUALITY).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates.

    A document without an id goes by a hash of its text. Rows that repeat both id and text are one document.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(F.xxhash64("text"), 1))
    kept = near_duplicates(docs.select(key.alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias("_key"))
    found = docs.withColumn("_key", key).join(kept, "_key", "left_semi").withColumn("_text", F.xxhash64("text"))
    return found.dropDuplicates(["_key", "_text"]).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, their secrets replaced."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Sources in their target shares, shuffled."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pieces of training sequences."""
    return pack_documents(docs)


STAGES = [
    ("keep_good_quality", keep_good_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("hide_secrets", hide_secrets),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir))
    return STAGES[-1][1](spark, docs, source_dir)
