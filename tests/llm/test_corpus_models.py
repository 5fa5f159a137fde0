"""Token alignment, text likelihoods and dataset manifests against plain versions on small documents.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sightline.llm import lookups, manifest
from sightline.llm.common import stored
from sightline.llm.language_model import ORDER, fit_language_model, node_costs, score_texts
from sightline.llm.manifest import build_manifest, folded, prove_records, record_digest
from sightline.llm.token_alignment import align_tokens, pair_counts, rate_links

WORDS = ["oak", "river", "Stone", "lamp", "été", "grün", "salt", "moss", "thunder", "日本語", "<s>", "<|endoftext|>", "​x"]


def _texts() -> list[str | None]:
    rng = random.Random(5)
    texts: list[str | None] = [" ".join(rng.choices(WORDS, k=rng.choice([1, 7, 60]))) for _ in range(40)]
    odd = [None, "", " ", "  \n\t ", " lead", "tail  ", "a▁b", "a  b  c", "\x00\x01", "𐍈", "x" * 5000, " ".join(rng.choices(WORDS, k=20_000))]
    return texts + odd + [texts[0], texts[1]]


def _docs(spark, texts):
    # The last columns are named like those that the operators add.
    rows = [(i, t, "c", 1.5) for i, t in enumerate(texts)]
    return stored(spark.createDataFrame(rows, "doc_id long, text string, key string, score double"))


@pytest.fixture(params=[lookups.FREQUENT, 20])
def frequent(request, monkeypatch):
    """Also with so few frequent keys that others must be joined."""
    monkeypatch.setattr(lookups, "FREQUENT", request.param)


def _pieces(text: str):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    encoded = tokenizer.encode(f" {text}", add_special_tokens=False)
    model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    a = [(i, bytes(byte[c] for c in tokenizer.id_to_token(i))) for i in encoded.ids]
    name = model.id_to_piece
    b = [(i, bytes([int(name(i)[3:5], 16)]) if model.is_byte(i) else name(i).replace("▁", " ").encode()) for i in model.encode(text)]
    return a, b


def _overlay(text: str | None):
    """Groups as text, and all links, by comparing the byte ranges of every two tokens near each other."""
    a, b = _pieces(text) if text else ([], [])
    if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == f" {text}".encode():
        return "", [], 0, 0
    owner = [[i for i, (_, token) in enumerate(side) for _ in token] for side in (a, b)]
    links = sorted(set(zip(*owner, strict=True)))
    groups, last = [], (None, None)
    for i, j in links:
        if i != last[0] and j != last[1]:
            groups.append(([], []))
        for side, new, at, ids in zip(groups[-1], (i, j), last, (a, b), strict=True):
            side.extend([str(ids[new][0])] if new != at else [])
        last = (i, j)
    return ";".join("|".join(map(",".join, g)) for g in groups), [(a[i][0], b[j][0]) for i, j in links], len(a), len(b)


def test_aligned_tokens_match_overlaid_byte_ranges(spark, frequent):
    texts = [t if t is None or len(t) < 50_000 else t[:30_000] for t in _texts()]
    aligned = stored(align_tokens(_docs(spark, texts)))
    found = {r.doc_id: r for r in rate_links(aligned, stored(pair_counts(aligned))).collect()}
    expected = [_overlay(t) for t in texts]
    counts = Counter(link for _, links, _, _ in expected for link in links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for i, (groups, links, n_a, n_b) in enumerate(expected):
        r = found[i]
        assert (r.groups, r.n_links, r.n_a, r.n_b) == (groups, len(links), n_a, n_b)
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert (r.n_best, r.count_sum) == (sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
    assert found[texts.index("a▁b")].n_a == 0
    empty = stored(align_tokens(_docs(spark, texts[:1]).limit(0)))
    assert rate_links(empty, stored(pair_counts(empty))).count() == 0


def _tokens(text: str | None) -> list[str]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), ""]


def test_likelihoods_match_a_plain_trie(spark, frequent):
    texts = _texts()
    known = Counter(token for i, text in enumerate(texts) if i % 3 for token in _tokens(text))
    follow = defaultdict(Counter)
    for token, n in known.items():
        data = f" {token} ".encode()
        for i in range(1, len(data)):
            for k in range(min(ORDER, i) + 1):
                follow[data[i - k : i]][data[i]] += n

    def spelt(token: str) -> float:
        data, log = f" {token} ".encode(), 0.0
        for i in range(1, len(data)):
            out = set()
            for k in range(min(ORDER, i), -1, -1):
                left = {byte: n for byte, n in follow[data[i - k : i]].items() if byte not in out}
                total = sum(left.values()) + len(left)
                if data[i] in left:
                    log += math.log10(left[data[i]] / total)
                    break
                log += math.log10(len(left) / total) if left else 0
                out |= set(left)
            else:
                log -= math.log10(256 - len(out))
        return log

    docs, seen = _docs(spark, texts), sum(known.values())
    model = fit_language_model(docs.where("doc_id % 3 != 0"))
    for r in score_texts(docs, model).collect():
        tokens = _tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in known for t in tokens), seen)
        assert r.base_score == pytest.approx(sum(math.log10((known[t] + 0.1) / (seen + 0.1 * (len(known) + 1))) for t in tokens))
        assert r.score == pytest.approx(sum(map(spelt, tokens)))
    # After any context, known or not, the bytes' probabilities add up to one.
    contexts = [b"", b" ", b" o", b"oak", b"tone", b"zz", b"moss "[-ORDER:]]
    nodes = [(int.from_bytes(b"\1" + context + bytes([last])), 1) for context in contexts for last in range(256)]
    costs = node_costs(stored(spark.createDataFrame(nodes, "node long, held long")), model)
    sums = costs.groupBy(F.shiftright("node", 8)).agg(F.sum(F.pow(F.lit(10.0), "score")).alias("all")).collect()
    assert [r["all"] for r in sums] == pytest.approx([1.0] * len(contexts))
    untaught = fit_language_model(docs.limit(0))
    assert [r.score for r in score_texts(docs.where("text = ''"), untaught).collect()] == pytest.approx([-math.log10(256)])
    assert score_texts(docs.limit(0), model).count() == 0


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


@pytest.mark.parametrize("every", [1, 3, 8])
def test_proofs_lead_to_the_root_of_a_plain_tree(spark, monkeypatch, every):
    monkeypatch.setattr(manifest, "STORED_EVERY", every)
    monkeypatch.setattr(manifest, "BLOCK", manifest.RUN**every)
    rows = [(i, part, f"{part} {i}", i) for part, n in [(None, 5), ("", 1), ("é", 2), ("f", 37), ("en", 300)] for i in range(n)]
    rows += [(None, "en", None, 1), (7, "en", "en 7", 7), (7, "en", "another", 7)]
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame(rows, "id long, part string, text string, leaf int")

    def written(*values) -> str:
        return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    def root(nodes: list[str]) -> str:
        while len(nodes) > 1:
            nodes = [_hash(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        return nodes[0]

    parts = defaultdict(list)
    for i, part, text, _ in rows:
        parts[part].append((i is not None, i or 0, written(i, text)))
    roots = {part: root([leaf for _, _, leaf in sorted(nodes)]) for part, nodes in parts.items()}
    whole = root([roots[part] for part in sorted(roots, key=lambda p: (p is not None, (p or "").encode()))])
    records = docs.withColumn("digest", record_digest("id", "text"))
    found = prove_records(build_manifest(records, "part", "id", "digest"))
    found = found.select("record.*", F.col("leaf").alias("proven"), "subroot", "root", folded("leaf").alias("up"), folded(F.sha2("leaf", 256)).alias("wrong")).collect()
    assert sorted(map(repr, ((r.id, r.part, r.text, r.leaf) for r in found))) == sorted(map(repr, rows))
    for r in found:
        assert (r.proven, r.subroot, r.root, r.up) == (written(r.id, r.text), roots[r.part], whole, whole) and r.wrong != whole


def test_manifest_of_nothing_has_no_proofs(spark):
    nothing = spark.createDataFrame([], "id long, part string, digest string")
    assert prove_records(build_manifest(nothing, "part", "id", "digest")).count() == 0
