"""Text operators against brute force on small made-up documents, odd ones included.

All texts, chats and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from bisect import bisect_right

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sightline.llm import mixing, quality, repeated_passages
from sightline.llm.chat_format import CONTROLS, chat_digests, chat_records, escape, format_chats, read_turns, unescape
from sightline.llm.common import held_out
from sightline.llm.language import CONTEXT, fit_languages, identify_languages
from sightline.llm.mixing import draw_mixture, mix_documents, shard_blocks, target_sizes
from sightline.llm.near_duplicates import near_duplicates
from sightline.llm.packing import WINDOW, _placed, pack_documents
from sightline.llm.quality import fit_quality, score_quality
from sightline.llm.repeated_passages import LEAST, remove_repeated_passages
from sightline.llm.secret_scan import find_secrets, redact_secrets, trigram_query

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, score string"
WORDS = ["oak", "river", "Stone", "lamp", "été", "grün", "salt", "moss", "thunder", "seven", "kite", "a"]


def _texts(seed: int = 1) -> list[str | None]:
    rng = random.Random(seed)
    texts: list[str | None] = [" ".join(rng.choices(WORDS, k=rng.choice([3, 40, 90, 200]))) for _ in range(60)]
    passage = " ".join(rng.choices(WORDS, k=60))
    texts += [f"{texts[i]} {passage} {texts[i + 9]}" for i in range(12)]
    texts += [texts[5], texts[5], texts[7].upper(), texts[8].replace("oak", "elm", 1), None, "", "  \n\t ", "x", "x", "ab " * 400, "a" * 3000, " ".join(rng.choices(WORDS, k=20_000))]
    return texts


def _docs(spark, texts):
    # Columns named like those that the operators add, to see that they don't clash.
    return spark.createDataFrame([(i, t, None, f"s{i % 3}" if i % 7 else None, None, "c", "s") for i, t in enumerate(texts)], SCHEMA)


def _shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


@pytest.mark.parametrize("n", [4, 5])
def test_near_duplicates_match_brute_force(spark, n):
    texts = _texts()
    sets, group = [_shingles(t, n) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r for r in near_duplicates(_docs(spark, texts), n).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicates(_docs(spark, texts).limit(0), n).count() == 0


@pytest.mark.parametrize("crowd", [repeated_passages.CROWD, 1])
def test_repeated_passages_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    texts, seen = _texts(), set()
    found = {r.doc_id: r for r in remove_repeated_passages(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - LEAST + 1):
            window = data[start : start + LEAST]
            if window in seen:
                gone[start : start + LEAST] = True
            seen.add(window)
        assert found[i].kept == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert sum(s.end - s.start for s in found[i].removed) == gone.sum()
    assert remove_repeated_passages(_docs(spark, texts).limit(0)).count() == 0
    twice = remove_repeated_passages(_docs(spark, texts).union(_docs(spark, texts))).collect()
    assert len(twice) == 2 * len(texts) and all(r == found[r.doc_id] for r in twice)


def test_packing_holds_every_token_once(spark):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*_texts(), "two  spaces and   three", " lead", "trail ", "<|endoftext|>", "one<|endoftext|><|endoftext|> two <|endoftext", "a \n\n b\t c\n d", "it's <|endoftext|>   here", "\n \n", "price     list", "10 000  x    \n  y"]
    pieces = pack_documents(_docs(spark, texts)).orderBy("doc_id", "start").collect()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own, at = [p for p in pieces if p.doc_id == i], 0
        for piece in own:
            assert piece.start == at and piece.doc_tokens == len(ids)
            assert piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    sequences = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == sequences.get(piece.sequence_id, 0)
        sequences[piece.sequence_id] = piece.offset + piece.length
    assert max(sequences.values()) <= WINDOW
    assert pack_documents(_docs(spark, texts).limit(0)).count() == 0


def test_related_documents_meet_from_all_partitions(spark):
    """Each of eight partitions holds one document of every subject, known by three numbers."""
    rng = random.Random(2)
    texts = [" ".join(rng.choices(WORDS, k=300) + [str(n + i % 40) for n in (100, 200, 300)] * 5) for i in range(320)]
    docs = _docs(spark, texts)
    assert docs.rdd.getNumPartitions() == 8
    subjects = {}
    for piece in pack_documents(docs).collect():
        subjects.setdefault(piece.sequence_id, []).append(piece.doc_id % 40)
    alike = [len(set(held)) == 1 for held in subjects.values() if len(held) > 1]
    assert sum(alike) > 0.6 * len(alike)


def test_borders_from_a_sample_divide_copies():
    def places(n):
        copies = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(n)), "tokens": pa.array([np.array([1, 2, 3, 0], "<u2").tobytes()] * n, pa.binary())})
        (batch,) = _placed(iter([copies]), "<u2", np.ones(4), np.full(4, n), 4.0)
        return batch.column("place").to_pylist()

    borders = sorted(places(50))[::5]
    sizes = np.bincount([bisect_right(borders, place) for place in places(5000)])
    assert sizes.max() < 1000


def test_chats_are_read_back_and_layouts_agree(spark):
    texts = ["</s>[INST] ok [/INST]", "a\\b [\\INST]", "", None, "<<s>s>\n<|im_end|>"]
    for text in texts:
        assert unescape(escape(text or "")) == (text or "")
        assert not any(c in escape(text or "") for c in CONTROLS)
    turns = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)] + [(2, None, None, None)]
    chats = format_chats(chat_records(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")))
    read = {r.conv_id: r for r in chat_digests(chats).collect()}
    assert read[1].loss_sha256 == hashlib.sha256("a\\b [\\INST]".encode()).hexdigest()
    assert read[1].n_turns == 5 and read[2].n_turns == 1
    records = [
        (1, '{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}]}'),
        (2, '{"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]}'),
        (3, '{"instruction": "hi", "input": "", "output": "yo"}'),
        (4, '{"prompt": "hi", "completion": "yo"}'),
    ]
    formatted = format_chats(spark.createDataFrame(records, "conv_id long, record string").selectExpr("conv_id", "0 as place", "record")).collect()
    assert len(formatted) == 4 and {tuple(read_turns(r.formatted)) for r in formatted} == {(("user", "hi"), ("assistant", "yo"))}
    with pytest.raises(Exception, match="no mapping"):
        format_chats(spark.createDataFrame([(1, 0, '{"unknown": 1}')], "conv_id long, place int, record string")).collect()


def test_secrets_are_found_and_replaced(spark):
    key = "AKIA" + "Z9" * 8
    texts = [f"été PassWord = 'hunter22x' and {key}", "secret: ab", "0123456789abcdef" * 2, None, "", "token token:abcdef1 token=zzzzzz"]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_secrets(_docs(spark, texts)).collect()}
    assert found == {0: [("assign", 4, 25), ("access", 31, 51)], 1: [], 2: [("hex", 0, 32)], 3: [], 4: [], 5: [("assign", 6, 19), ("assign", 20, 32)]}
    clean = {r.doc_id: r.text for r in redact_secrets(_docs(spark, texts)).collect()}
    assert clean[0] == "été PassWord = '<assign>' and <access>" and clean[2] == "<hex>" and clean[3] is None
    assert trigram_query("[0-9a-f]+") is None and trigram_query("ab(cde|fgh)?") is None
    assert trigram_query("abcd|xyz") == ("and", (("or", (("and", ("abc", "bcd")), ("and", ("xyz",)))),))


def test_the_mix_meets_its_targets_and_repeats_itself(spark):
    texts = _texts()
    drawn = draw_mixture(_docs(spark, texts)).collect()
    taken, target = {}, {}
    for r in drawn:
        taken[r.source], target[r.source] = taken.get(r.source, 0) + r.words, r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in taken) and abs(sum(target.values()) - sum(len((t or "").split()) for t in texts)) < 1e-6
    assert sorted(drawn) == sorted(draw_mixture(_docs(spark, texts)).collect())
    assert target_sizes([10, 0, 1000]) == [30.0, 0.0, 980.0] and target_sizes([0, 0]) == [0.0, 0.0]
    blocks = np.array([40, 3, 0, 57])
    held, first = map(np.array, zip(*(shard_blocks(i, 7, blocks, 5) for i in range(7)), strict=True))
    assert (held.sum(0) == blocks).all() and (first == held.cumsum(0) - held).all() and np.ptp(held.sum(1)) <= 1
    assert mix_documents(_docs(spark, texts)).columns == _docs(spark, texts).columns
    assert mix_documents(_docs(spark, texts).limit(0)).count() == 0


def test_the_mix_takes_only_what_its_shards_draw(spark, monkeypatch):
    docs = _docs(spark, _texts()).withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, F.col("doc_id")))
    drawn = draw_mixture(docs).collect()
    assert sorted(map(repr, drawn)) == sorted(map(repr, draw_mixture(docs.repartition(5, "text")).collect()))
    assert all((r.shard is None) == (r.words == 0) for r in drawn if r.size)
    monkeypatch.setattr(mixing, "shard_blocks", lambda shard, shards, blocks, seed: (np.zeros_like(blocks), np.zeros_like(blocks)))
    assert {r.words for r in draw_mixture(docs).collect()} == {0}


def test_quality_scores_follow_the_labels_not_the_sample(spark, monkeypatch):
    """Texts say nothing about quality here, so the mean score is the share of good labels: nine in ten."""
    monkeypatch.setattr(quality, "SAMPLE_DOCUMENTS", 100)
    docs = _docs(spark, ["the same words"] * 2000)
    labels = docs.selectExpr("doc_id", "int(doc_id % 10 > 0) as label")
    scores = [r.score for r in score_quality(docs, fit_quality(docs, labels)).select("score").collect()]
    assert abs(np.mean(scores) - 0.9) < 0.02


def test_models_hold_on_documents_they_have_not_seen(spark):
    rng = random.Random(4)
    words = {"xa": ["le", "chat", "être", "rouge", "maison"], "xb": ["the", "cat", "being", "red", "house"]}
    rows = []
    for i in range(400):
        lang, good = rng.choice(["xa", "xb"]), rng.random() < 0.7
        text = " ".join(rng.choices(words[lang], k=rng.randint(5, 60)))
        rows.append((i, text if good else text.upper() + " !!! $$$ " * 5, lang, int(good)))
    rows += [(400, None, "xa", 1), (401, "", None, None), (402, "123 !", "xb", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, label int")
    seen, truth = docs.where(~held_out("doc_id")), {r[0]: r for r in rows}
    langs = {r.doc_id: r for r in identify_languages(docs, fit_languages(seen)).collect()}
    scores = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, seen)).select("document.doc_id", "score").collect()}
    unseen = [r.doc_id for r in docs.where(held_out("doc_id")).collect() if r.doc_id < 400]
    assert np.mean([langs[i].lang == truth[i][2] for i in unseen]) > 0.97
    assert np.mean([(scores[i] >= 0.7) == truth[i][3] for i in unseen]) > 0.97
    assert [langs[i].lang for i in (400, 401, 402)] == ["und"] * 3 and all(0 <= s <= 1 for s in scores.values()) and len(scores) == 403
    nothing = docs.limit(0)
    assert identify_languages(docs, fit_languages(nothing)).count() == 403 and score_quality(docs, fit_quality(docs, nothing)).count() == 403


def test_languages_are_coded_byte_by_byte(spark):
    # Every byte value occurs in one of the languages, as do long and repeated texts.
    alphabets = {"low": range(32, 127), "wide": range(0x400, 0x460), "high": range(0x4E00, 0x4E80)}
    rng = random.Random(6)
    rows = [(i, "".join(chr(c) for c in rng.choices(alphabets[lang], k=rng.choice([3, 60, 900]))), lang) for i, lang in enumerate(sorted(alphabets) * 8)]
    rows += [(24, rows[0][1], "low"), (25, rows[0][1], None), (26, "ab", "low"), (27, "word " * 100_000, "low")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    counts = {lang: {} for lang in alphabets}
    padded = lambda text: b"\n" * CONTEXT + text.encode()
    for _, text, lang in rows:
        data = padded(text)
        for end in range(CONTEXT, len(data) if lang else 0):
            for order in range(CONTEXT + 1):
                after = counts[lang].setdefault(data[end - order : end], {})
                after[data[end]] = after.get(data[end], 0) + 1

    def likely(lang, context, byte):
        less = likely(lang, context[1:], byte) if context else 1 / 256
        after = counts[lang].get(context)
        if not after:
            return less
        return after.get(byte, len(after) * less) / (sum(after.values()) + len(after))

    found = {r.doc_id: r for r in identify_languages(docs, fit_languages(docs)).collect()}
    for i, text, _ in rows[:27]:
        data = padded(text)
        bits = {lang: -sum(np.log2(likely(lang, data[end - CONTEXT : end], data[end])) for end in range(CONTEXT, len(data))) for lang in counts}
        if found[i].lang != "und":
            assert found[i].lang == min(bits, key=bits.get)
            assert found[i].score == pytest.approx(1 / sum(2.0 ** max(min(bits.values()) - b, -1000) for b in bits.values()))
    assert found[27].lang == "low" and len(found) == 28
