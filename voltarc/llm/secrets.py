"""Finds secrets in texts, by fixed patterns and by reading assignments.

The patterns catch well-known forms. Beside them, source and configuration
syntax is read as pairs of a name and a literal. A name that is set to another
name takes over its literal, so that ``a = "..."; db_password = a`` marks the first
literal. A literal counts as a secret when a name that it reaches is sensitive
and it looks random enough.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import table_path

#: Kinds in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "literal")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

#: One type such as ``str``, ``&'static str``, ``Option<String>`` or ``list[str]``.
_TYPE = r"""&?(?:'\w++[ \t]++)?+[A-Za-z_][\w.:]{0,99}+(?:\[[^]\n="]{0,99}+\]|<[^>\n="]{0,99}+>)?+[?!]?+"""
#: A name, set to a literal in quotes or to a bare word. ``key`` (a quoted key in brackets) and ``type``
#: (a type between name and value) occur in source code only, where a bare word is no literal.
_PAIR = re.compile(rf"""(?<![\w.-])(?P<name>[A-Za-z_][\w.-]*+)
    (?:(?P<key>["'][ \t]*+\][ \t]*+=(?![=>~]))
      |[ \t]*+:[ \t]*+(?P<type>{_TYPE}(?:[ \t]*+\|[ \t]*+{_TYPE})*+)(?:[ \t]++=(?![=>~])|=(?=[ \t]*+["']))
      |["']?[ \t]*+(?::=|=>|[:=]))
    [ \t]*+(?:"(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)'|(?P<bare>[\w+/.=-]++))""", re.A | re.X)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
#: How much a word in a name suggests that its value is secret.
_WEIGHTS = {"password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "mnemonic": 1.0, "secret": 1.0, "token": 1.0, "apikey": 1.0, "credential": 0.9,
            "credentials": 0.9, "private": 0.6, "auth": 0.6, "signature": 0.5, "access": 0.4, "api": 0.4, "key": 0.5}

#: Names whose values may be several words, and which a label or message for the reader mentions itself.
_PHRASES = {"passphrase", "password", "passwd", "pwd", "mnemonic"}

Span = tuple[int, int, int, int]  # start, kind, end, start of the secret value


def _score(name: str, value: str) -> float:
    """0 to 1: how sensitive the name is, times how random the value looks."""
    words = [w.lower() for w in _NAME_WORD.findall(name)]
    sensitive = min(1.0, sum(_WEIGHTS.get(w, 0.0) for w in words))
    if not sensitive or len(value) < 8:
        return 0.0
    if re.search(r"\s", value) and (words[-1] not in _PHRASES or _PHRASES & {w.lower() for w in _NAME_WORD.findall(value)}):
        return 0.0
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    return sensitive * min(1.0, entropy / 3)


def _literals(text: str, least: float) -> Iterator[Span]:
    """Literals that are assigned, directly or through other names, to a sensitive name."""
    bound: dict[str, tuple[int, int]] = {}
    found = set()
    for m in _PAIR.finditer(text):
        name, bare = m["name"], m["bare"]
        span = m.span(m.lastgroup)
        if bare in bound:
            span = bound[bare]
        elif bare and (m["key"] or m["type"]) and bare.replace(".", "_").isidentifier():
            bound.pop(name, None)  # a call or an unknown name, not a literal
            continue
        bound[name] = span
        if span not in found and _score(name, text[span[0] : span[1]]) >= least:
            found.add(span)
            yield span[0], 3, span[1], span[0]


def find_spans(text: str, least_score: float = 0.8) -> list[Span]:
    """All secret spans of a text in order; an assigned literal only where no pattern covers it."""
    spans = [(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    spans += [(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    spans += [(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        taken = sorted(spans)
        starts, reach = [s for s, _, _, _ in taken], [0, *accumulate((e for _, _, e, _ in taken), max)]
        # One of the spans that start no later covers the literal if the farthest end among them does.
        spans += [x for x in _literals(text, least_score) if reach[bisect_right(starts, x[0])] < x[2]]
    return sorted(spans)


def scan_secrets(docs: DataFrame, least_score: float = 0.8) -> DataFrame:
    """``doc_id`` and ``found``: the spans of every text as (kind, start, end) in code points, end exclusive.

    A null or empty text has none. Rows stay as they are, repeated ones too.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e, _ in find_spans(x.as_py() or "", least_score)] for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, _FOUND)], ["doc_id", "found"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, found array<struct<kind:string,start:int,end:int>>"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)


_FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def redact(text: str, mask: str = "[removed]", least_score: float = 0.8) -> str:
    """The text with each secret value replaced; names and quotes around it stay."""
    out, at = [], 0
    for start, end in sorted((value, end) for _, _, end, value in find_spans(text, least_score)):
        if end > at:
            out += [text[at:start], mask] if start >= at else []
            at = end
    return "".join(out) + text[at:]


def redact_secrets(docs: DataFrame, mask: str = "[removed]", least_score: float = 0.8) -> DataFrame:
    """The same rows and columns with secret values in ``text`` replaced by ``mask``; null texts stay null."""
    columns = docs.columns

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([x.as_py() if x.as_py() is None else redact(x.as_py(), mask, least_score) for x in batch.column("text")], pa.string())
            yield pa.RecordBatch.from_arrays([texts if c == "text" else batch.column(c) for c in columns], columns)

    return docs.mapInArrow(clean, docs.schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    found = scan_secrets(spark.read.parquet(table_path(folder, "documents")))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))
    by_pattern = F.filter("found", lambda x: x["kind"] != "literal")
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(by_pattern), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
