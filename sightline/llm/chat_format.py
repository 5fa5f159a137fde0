"""Chat records of any known layout as one training string each.

A record's layout is recognised by its fingerprint, a hash of the sorted paths of
its fields. The fingerprint selects a declarative mapping: where the turns are, or
which fields are turns of which role. Canonical turns are then written in one
template, with the assistant's words marked for the loss.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A mapping names the list that holds the turns, if any, and then pairs of role and text: each
# is a field's name, or a fixed role after "=". A field that is null or empty gives no turn
# where it is marked optional with "?".
LAYOUTS = (
    ("", (("role", "text"),)),
    ("", (("role", "content"),)),
    ("messages", (("role", "content"),)),
    ("conversation", (("role", "content"),)),
    ("conversations", (("from", "value"),)),
    ("", (("=user", "prompt"), ("=assistant", "completion"))),
    ("", (("=user", "prompt"), ("=assistant", "response"))),
    ("", (("=user", "question"), ("=assistant", "answer"))),
    ("", (("=user", "instruction"), ("=assistant", "output"))),
    ("", (("=user", "instruction"), ("=assistant", "response"))),
    ("", (("=user", "instruction"), ("=user", "input?"), ("=assistant", "output"))),
    ("", (("=system", "system?"), ("=user", "prompt"), ("=assistant", "response"))),
    ("", (("=system", "system?"), ("=user", "instruction"), ("=user", "input?"), ("=assistant", "output"))),
)
# Other names that records give to the three roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

OPEN, CLOSE = "[INST]", "[/INST]"
# Strings that this template or common chat templates give a meaning.
CONTROLS = (OPEN, CLOSE, "<s>", "</s>", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
_ESCAPE = re.compile("|".join(re.escape(c[0]) + r"(?=\\*" + re.escape(c[1:]) + ")" for c in CONTROLS))
_UNESCAPE = re.compile("|".join("(?<=" + re.escape(c[0]) + r")\\(?=\\*" + re.escape(c[1:]) + ")" for c in CONTROLS))
_TURN = re.compile(re.escape(OPEN) + r"([^\n]*)\n(.*?)" + re.escape(CLOSE), re.S)


def escape(text: str) -> str:
    """Put a backslash after the first character of every control string, escaped ones included."""
    return _ESCAPE.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub("", text)


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def field_paths(record: object, above: str = "") -> set[str]:
    """Dotted paths of all fields; elements of a list share the path of the list and ``[]``."""
    if isinstance(record, dict):
        return set().union(*(field_paths(v, f"{above}.{k}" if above else k) for k, v in record.items())) if record else {above}
    if isinstance(record, list):
        return set().union(*(field_paths(v, above + "[]") for v in record)) if record else {above + "[]"}
    return {above}


def _mappings() -> dict[str, tuple]:
    known = {}
    for holder, turns in LAYOUTS:
        names = {name.removesuffix("?") for turn in turns for name in turn if not name.startswith("=")}
        known[fingerprint({f"{holder}[].{name}" for name in names} if holder else names)] = (holder, turns)
        if holder:
            known[fingerprint({f"{holder}[]"})] = (holder, turns)
    return known


def canonical_turns(record: dict, mappings: dict[str, tuple]) -> list[tuple[str, str]]:
    """Role and text of every turn; raises ``ValueError`` for a layout that no mapping knows."""
    paths = field_paths(record)
    mapping = mappings.get(fingerprint(paths))
    if mapping is None:
        raise ValueError(f"no mapping for records with the fields {sorted(paths)}")
    holder, turns = mapping
    found = []
    for part in record[holder] if holder else [record]:
        for role, field in turns:
            text = part.get(field.removesuffix("?"))
            if text or not field.endswith("?"):
                name = role[1:] if role.startswith("=") else part.get(role) or ""
                found.append((ROLES.get(name, name), text or ""))
    return found


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The template's string, and where in it the assistant's texts lie."""
    parts, spans, size = [], [], 0
    for role, text in turns:
        head = OPEN + escape(role).replace("\n", " ") + "\n"
        body = escape(text)
        if role == "assistant":
            spans.append((size + len(head), size + len(head) + len(body)))
        parts += [head, body, CLOSE]
        size += len(head) + len(body) + len(CLOSE)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that a formatted string was made of."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_chats(records: DataFrame) -> DataFrame:
    """One training string for every conversation.

    ``records`` has ``conv_id``, ``place`` and ``record``, a JSON object in one
    of ``LAYOUTS``: a whole conversation, or a part of one. Parts are joined by
    ``place``, nulls first, and then by their content. Returns ``conv_id``,
    ``formatted`` and ``loss_spans`` (start and end of the assistant's texts, in
    code points). A null text counts as empty. Records without a ``conv_id``
    belong to no conversation and are left out. Line ends in a role's name become
    spaces.

    Tasks read sorted rows as a stream and hold one conversation at a time.
    """
    mappings = _mappings()

    def formats(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, turns = None, []
        for frame in frames:
            out = []
            for conv_id, record in zip(frame["conv_id"].tolist(), frame["record"].tolist(), strict=True):
                if conv_id != current:
                    if current is not None:
                        out.append((current, *format_turns(turns)))
                    current, turns = conv_id, []
                turns += canonical_turns(json.loads(record), mappings)
            yield pd.DataFrame(out, columns=["conv_id", "formatted", "loss_spans"])
        if current is not None:
            yield pd.DataFrame([(current, *format_turns(turns))], columns=["conv_id", "formatted", "loss_spans"])

    spans = F.transform("loss_spans", lambda s: F.struct(s[0].alias("start"), s[1].alias("end")))
    rows = records.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "place", "record")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "place", "record")
    return rows.mapInPandas(formats, "conv_id long, formatted string, loss_spans array<array<long>>").withColumn("loss_spans", spans)


def chat_records(turns: DataFrame) -> DataFrame:
    """Rows of ``conv_id``, ``turn``, ``role`` and ``text`` as records for :func:`format_chats`."""
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    return turns.select("conv_id", F.col("turn").alias("place"), record.alias("record"))


def chat_digests(chats: DataFrame) -> DataFrame:
    """What can be read back from formatted chats: digests and lengths of all turns and of the text under the loss."""

    def digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sha = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
        for frame in frames:
            out = []
            for conv_id, formatted, spans in zip(frame["conv_id"], frame["formatted"], frame["loss_spans"], strict=True):
                turns = read_turns(formatted)
                loss = "".join(unescape(formatted[span["start"] : span["end"]]) for span in spans)
                out.append((conv_id, len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)), len(loss), sha(loss), len(formatted)))
            yield pd.DataFrame(out, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return chats.mapInPandas(digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
