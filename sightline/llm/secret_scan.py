"""Finding secrets by regular expressions, through an inverted index of trigrams.

A text can only match a rule if it holds certain trigrams. Which ones follows from
the rule's expression: literal runs need all their trigrams, alternatives need
those of one branch, optional parts need none. Each task indexes its rows by the
trigrams that some rule needs, intersects and unites their posting lists, and runs
the expression on the rows that remain. A rule that no trigram is certain for
scans every row.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from re import _parser as expressions

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.arrays import chunks


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``secret`` group is shorter than ``least`` characters are dropped."""

    kind: str
    pattern: str
    secret: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    Rule("forge", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("signed", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("private", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
)

# A query is a trigram, None where nothing is certain, or ("and" | "or", queries).
Query = str | tuple | None


def _all(queries: list[Query]) -> Query:
    queries = [q for q in queries if q is not None]
    return ("and", tuple(queries)) if queries else None


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that every match of ``pattern`` holds."""

    def of(parts) -> Query:
        needed, run = [], ""
        for kind, value in [*parts, (None, None)]:
            name = str(kind)
            if name == "LITERAL" and value < 128:
                run += chr(value).lower()
                continue
            needed += [run[i : i + 3] for i in range(len(run) - 2)]
            run = ""
            if name == "SUBPATTERN":
                needed.append(of(value[-1]))
            elif name == "BRANCH":
                branches = [of(branch) for branch in value[1]]
                needed.append(None if None in branches else ("or", tuple(branches)))
            elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT") and value[0] > 0:
                needed.append(of(value[2]))
        return _all(needed)

    return of(expressions.parse(pattern))


def _trigrams_of(query: Query) -> set[str]:
    if query is None:
        return set()
    return {query} if isinstance(query, str) else set().union(*map(_trigrams_of, query[1]))


def _rows_for(query: Query, postings: dict[str, set[int]], every: range) -> set[int] | range:
    if query is None:
        return every
    if isinstance(query, str):
        return postings.get(query, set())
    found = [_rows_for(q, postings, every) for q in query[1]]
    return set.intersection(*found) if query[0] == "and" else set.union(*found)


def _scanner(rules: tuple[Rule, ...]) -> Callable:
    """A function from record batches to each chunk's rows with (start, end, rule number, secret's start and end) lists."""
    queries = [trigram_query(rule.pattern) for rule in rules]
    needed = sorted(set().union(*map(_trigrams_of, queries)))
    patterns = [rule.pattern for rule in rules]
    limits = [(rule.secret, rule.least) for rule in rules]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, dict[int, list[tuple]]]]:
        number = np.zeros(1 << 24, np.uint8 if len(needed) < 255 else np.uint16)
        for i, trigram in enumerate(needed):
            number[int.from_bytes(trigram.encode("latin-1"), "big")] = i + 1
        lower = np.arange(256, dtype=np.uint32)
        lower[65:91] += 32
        compiled = [re.compile(pattern) for pattern in patterns]
        for rows, data, offsets in chunks(batches, "text_bytes"):
            folded = lower[data]
            held = number[folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]] if len(data) > 2 else number[:0]
            places = np.flatnonzero(held)
            holders = np.searchsorted(offsets, places, "right") - 1
            postings: dict[str, set[int]] = {}
            for key in np.unique(holders * (len(needed) + 1) + held[places]).tolist():
                postings.setdefault(needed[key % (len(needed) + 1) - 1], set()).add(key // (len(needed) + 1))
            found: dict[int, list[tuple]] = {}
            texts = rows.column("text_bytes")
            for k, (query, expression, (group, least)) in enumerate(zip(queries, compiled, limits, strict=True)):
                for row in _rows_for(query, postings, range(rows.num_rows)):
                    text = (texts[row].as_py() or b"").decode("utf-8", "replace")
                    for match in expression.finditer(text):
                        if match.end(group) - match.start(group) >= least:
                            found.setdefault(row, []).append((match.start(), match.end(), k, match.start(group), match.end(group)))
            yield rows, found

    return scan


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans``, the secrets of every document.

    A span has ``kind``, ``start`` and ``end`` in code points, end exclusive,
    sorted by start and then by the rules' order. Matches of one rule do not
    overlap; those of different rules may. Null and empty texts have no spans.
    """
    scan, kinds = _scanner(rules), [rule.kind for rule in rules]

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for rows, found in scan(batches):
            lists = [[{"kind": kinds[k], "start": a, "end": b} for a, b, k, *_ in sorted(found.get(i, ()), key=lambda x: (x[0], x[2]))] for i in range(rows.num_rows)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(lists, kind)], names=["doc_id", "spans"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text_bytes"))
    return texts.mapInArrow(spans, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in angle brackets; all else is unchanged.

    A password's name stays, its value goes. Overlapping secrets are replaced
    together, under the kind of the first.
    """
    scan, kinds = _scanner(rules), [rule.kind for rule in rules]

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in scan(batches):
            texts = rows.column("text").to_pylist()
            for i, secrets in found.items():
                parts, done = [], 0
                for _, _, k, start, end in sorted(secrets, key=lambda x: (x[3], x[2])):
                    if start >= done:
                        parts += [texts[i][done:start], f"<{kinds[k]}>"]
                    done = max(done, end)
                texts[i] = "".join(parts) + texts[i][done:]
            yield pa.RecordBatch.from_arrays([rows.column("document"), pa.array(texts, pa.string())], names=["document", "text"])

    whole = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("document"), "text", F.col("text").cast("binary").alias("text_bytes"))
    done = whole.mapInArrow(redact, whole.drop("text_bytes").schema)
    return done.select(*[F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])
