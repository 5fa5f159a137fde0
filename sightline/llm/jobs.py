"""Runnable jobs: each takes a session and the folder holding the tables, as Parquet, and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.common import held_out, stored
from sightline.llm.language import fit_languages, identify_languages
from sightline.llm.language_model import fit_language_model, score_texts
from sightline.llm.manifest import build_manifest, folded, prove_records, record_digest
from sightline.llm.mixing import draw_mixture
from sightline.llm.near_duplicates import near_duplicates
from sightline.llm.packing import pack_documents
from sightline.llm.quality import fit_quality, score_quality
from sightline.llm.repeated_passages import remove_repeated_passages
from sightline.llm.secret_scan import find_secrets
from sightline.llm.token_alignment import align_tokens, pair_counts, rate_links
from sightline.llm.vector_duplicates import vector_duplicates
from sightline.llm.vector_search import nearest_vectors


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return nearest_vectors(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What removing repeated 100-byte passages leaves of every document."""
    cut = remove_repeated_passages(_table(spark, source_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    return vector_duplicates(_table(spark, source_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 80 percent of their four-word shingles."""
    return near_duplicates(_table(spark, source_dir, "documents"), shingle_words=4)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the documents is held out from training."""
    docs = _table(spark, source_dir, "documents")
    labels = _table(spark, source_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(docs, labels.where(~held_out("doc_id")))
    scored = score_quality(docs.select("doc_id", "text", "n_chars"), model).select("document.doc_id", "score")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from training."""
    docs = _table(spark, source_dir, "documents")
    found = identify_languages(docs, fit_languages(docs.where(~held_out("doc_id"))))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the basic kinds, and all spans."""
    found = find_secrets(_table(spark, source_dir, "documents"))
    basic = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(written(basic), 256).alias("base_sha256"), written("spans").alias("spans"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(_table(spark, source_dir, "documents"))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes, and the output shards that drew them."""
    drawn = draw_mixture(_table(spark, source_dir, "documents").select("doc_id", "text", "source"))
    return drawn.groupBy("doc_id", "size", "source_size", "target").agg(F.sum("words").alias("taken"), F.sort_array(F.collect_set("shard")).alias("shards"))


def dataset_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's proof that the dataset holds it, tried on records of which one in seven was tampered with."""
    docs = _table(spark, source_dir, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    digest = lambda n_chars: record_digest("doc_id", "source", "lang", n_chars, "text")
    records = docs.select("doc_id", "lang", digest("n_chars").alias("leaf"), F.when(tampered, digest(F.col("n_chars") + 1)).alias("other"))
    proven = prove_records(build_manifest(records, "lang", "doc_id", "leaf"))
    beside = F.array_join(F.transform("siblings", lambda run: F.concat(run["before"], run["after"])), "")
    proven = proven.select(
        "record.doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), folded(F.coalesce("record.other", "leaf")).alias("folded_root")
    )
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely a model of the corpus finds every document; a tenth of the documents is held out from training."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    apart = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = score_texts(docs, fit_language_model(docs.where(~apart)))
    return scored.select("doc_id", apart.alias("held_out"), *scored.columns[1:])


def token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how well their links agree with the corpus."""
    aligned = align_tokens(_table(spark, source_dir, "documents"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = stored(aligned.select("*", digest).drop("groups"))
    counts = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return rate_links(aligned, stored(pair_counts(aligned))).select("doc_id", *counts, "groups_sha256")
