"""Secrets in texts: known credential forms, and weak parts that only count together.

An access identifier, a secret value and an endpoint are each common in harmless
text. Within one scope, a stretch of text, they complement each other: weak
candidates are reported when at least one part of another role starts within
SCOPE characters of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orderlens.llm.spans import span_report

# Characters between parts that belong to one credential.
SCOPE = 200

KINDS = ("assign", "access", "hex", "login", "value", "endpoint")

_FLAGS = re.ASCII | re.IGNORECASE
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", _FLAGS)
_ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

# Weak parts: the name of an account, a short secret, and where it is used.
_NAMED = re.compile(r"""(?<![A-Za-z0-9])(?:(user(?:name)?|login|client_?id|account|access_?key(?:_?id)?)|(pass(?:word|wd|phrase)?|pwd|pin"""
                    r"""|secret|token|credential))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=@-]{4,})""", _FLAGS)
_ENDPOINT = re.compile(r"""(?:https?|ftps?|ssh|jdbc:[a-z0-9]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+""", _FLAGS)

Span = tuple[int, int, str]


def base_spans(text: str) -> list[Span]:
    """Known credential forms as (start, end, kind)."""
    found = []
    lower = text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    return found + [(*m.span(), "hex") for m in _HEX.finditer(text)]


def linked_parts(text: str, base: list[Span]) -> list[Span]:
    """Weak parts with a part of another role in their scope; known forms count as parts too."""
    parts = [(s, e, "login" if kind == "access" else "value", False) for s, e, kind in base]
    weak = []
    if "=" in text or ":" in text:
        weak += [(*m.span(), "login" if m[1] else "value", True) for m in _NAMED.finditer(text)]
        if "://" in text:
            weak += [(*m.span(), "endpoint", True) for m in _ENDPOINT.finditer(text)]
    if not weak:
        return []
    # Sorted by start, the nearest earlier and later part of another role decide: two passes instead of all pairs.
    parts = sorted(parts + weak)
    linked = [False] * len(parts)
    for order, near in ((range(len(parts)), lambda a, b: a[0] - b[1] <= SCOPE),
                        (range(len(parts) - 1, -1, -1), lambda a, b: b[0] - a[1] <= SCOPE)):
        latest: dict[str, tuple] = {}
        for i in order:
            part = parts[i]
            linked[i] |= any(role != part[2] and near(part, other) for role, other in latest.items())
            known = latest.get(part[2])
            # Going right, the part that ends last is the nearest; going left, the one that starts first.
            if known is None or order.step < 0 or part[1] > known[1]:
                latest[part[2]] = part
    taken = {(s, e) for s, e, _ in base}
    return [(s, e, role) for (s, e, role, is_weak), hit in zip(parts, linked)
            if hit and is_weak and not any((s, e) == t for t in taken)]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document: doc_id and its spans, array of (start, end, kind), in code points with the end exclusive.

    Kinds assign, access and hex stand alone; login, value and endpoint are weak parts
    that complement another part nearby. Null texts are empty. Every row, repeated or not,
    gives one row; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch in batches:
            spans = []
            for text in batch.column(1):
                text = text.as_py() or ""
                base = base_spans(text)
                spans.append([{"start": s, "end": e, "kind": k} for s, e, k in base + linked_parts(text, base)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, spans array<struct<start: bigint, end: bigint, kind: string>>"))


def secret_report(spark, folder: str) -> DataFrame:
    """Secrets of all documents: counts per known form, a digest of those spans, and all spans."""
    return span_report(find_secrets(spark.read.parquet(f"{folder}/documents.parquet")), KINDS[:3], KINDS[3:])
