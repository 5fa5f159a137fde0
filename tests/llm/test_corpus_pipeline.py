"""Stages of the corpus pipeline on small made-up documents, odd ones included."""

from __future__ import annotations

import pytest

import corpus_pipeline
from sightline.llm import near_duplicates
from sightline.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string, text_bytes string"
LONG = " ".join(f"word{i}" for i in range(120))
OTHER = " ".join(f"leaf{i}" for i in range(120))


def _docs(spark, rows):
    # Columns named like those that the operators add.
    return spark.createDataFrame([(i, t, None, "web", len(t or ""), "a size", "some bytes") for i, t in rows], SCHEMA)


def test_one_document_of_each_group_stays(spark):
    docs = _docs(spark, [(4, LONG), (2, LONG), (2, LONG), (7, LONG + " more"), (None, LONG), (None, OTHER), (None, OTHER), (9, None), (9, None), (None, None), (5, "")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = [(row.doc_id, row.text) for row in kept.collect()]
    assert len(found) == 5
    assert set(found) == {(2, LONG), (None, OTHER), (9, None), (None, None), (5, "")}


def test_documents_less_alike_in_five_words_stay(spark):
    """One word of 44 differs: 82 percent of the four-word shingles are shared, but only 78 of the five-word ones."""
    words = LONG.split()[:44]
    docs = _docs(spark, [(1, " ".join(words)), (2, " ".join([*words[:20], "leaf", *words[21:]]))])
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").count() == 2


def test_stages_leave_other_columns_alone(spark):
    # A made-up password.
    docs = _docs(spark, [(1, "password = hunter2hunter2 " + LONG), (2, OTHER), (3, None)])
    hidden = corpus_pipeline.hide_secrets(spark, docs, "")
    mixed = corpus_pipeline.mix_sources(spark, hidden, "")
    for out in (hidden, mixed):
        assert out.schema.simpleString() == docs.schema.simpleString()
        rows = out.collect()
        assert {(r["size"], r["text_bytes"]) for r in rows} == {("a size", "some bytes")}
        assert not any("hunter2" in (r.text or "") for r in rows)
        assert all(r.n_chars == len(r.text) for r in rows if r.text)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    """Chains of near copies stay whole when a group is cut by size and by hash."""
    words = LONG.split()
    texts = [" ".join(words[: 60 + i // 2] + [f"end{i % 2}"]) for i in range(100)] + [OTHER, OTHER + " more"]
    docs = _docs(spark, list(enumerate(texts)))
    whole = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 12_000)
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == whole
    assert set(whole.values()) == {0, 100}


@pytest.mark.parametrize("doc_id", [None, 3])
def test_passages_of_documents_with_missing_or_repeated_ids(spark, doc_id):
    docs = _docs(spark, [(doc_id, LONG), (doc_id, LONG), (doc_id, None), (doc_id, "short"), (8, "Before. " + LONG + " After.")])
    found = {(r.doc_id, bytes(r.kept).decode()) for r in remove_repeated_passages(docs).collect()}
    assert found == {(doc_id, LONG), (doc_id, ""), (doc_id, "short"), (8, "Before.  After.")}
