"""Credentials against plain patterns and plain counts.  All secrets are made up for the tests."""

from __future__ import annotations

import random
import re

from podsift.llm import credentials

PLAIN = {
    "assign": r"""(?:(?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}
SHORTEST = {"assign": 6, "access": 20, "hex": 24}
PIECES = [
    "password", "Token", "API_key", "secret", '"', "'", " ", "  ", ":", "=", "ab", "AKIA", "0123456789abcdef", "é",
    "ABCDEFGH12345678", "x", "\n", "hunter2", "🙂",
]


def certain(text: str | None) -> str:
    spans = [
        (m.start(), n, m.end())
        for n, kind in enumerate(PLAIN)
        for m in re.finditer(PLAIN[kind], text or "")
        if len(m.group(m.lastindex or 0)) >= SHORTEST[kind]
    ]
    return ",".join(f"{list(PLAIN)[n]}:{a}:{b}" for a, n, b in sorted(spans))


def found(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, owner string, value string")
    return credentials.find_credentials(docs)


def test_certain_spans_against_plain_patterns(spark):
    chosen = random.Random(3)
    texts = ["".join(chosen.choices(PIECES, k=chosen.randint(1, 30))) for _ in range(1500)]
    texts += [None, "", "password=token=hunter2x", "a" * 50_000, "token " * 5_000, "ſecret=hunter22", "toKen=hunter22"]
    rows = found(spark, [(i, t, str(i), None, "x") for i, t in enumerate(texts)])
    base = credentials.F.filter("spans", lambda s: s["kind"] < len(credentials.KINDS))
    got = {r.doc_id: r.base for r in rows.select("doc_id", credentials.written(base).alias("base")).collect()}
    assert got == {i: certain(t) for i, t in enumerate(texts)}


def test_owners_tell_live_credentials_from_examples(spark):
    live, example = "ghp-7Hq2Lw9Zx4Tn8Vb3Kd6", "EXAMPLE-7Hq2Lw9Zx4Tn8Vb3"
    rows = [(i, f"use {example} here", f"owner{i % 40}", None, "x") for i in range(200)]
    rows += [(200 + i, f"use {live} here, token={live}", "owner1", None, "x") for i in range(3)]
    rows += [(300, f"{live}", None, None, "x"), (None, f"at {live}", None, None, "x")]
    spans = {}
    for r in found(spark, rows).collect():
        spans.setdefault(r.doc_id, []).extend((s.start, s.kind, s.end, s.owners, s.repositories) for s in r.spans)
    n, end = len(credentials.KINDS), 4 + len(live)
    assert all(spans[i] == [] for i in range(200))
    assert spans[201] == [(4, n, end, 2, 5), (end + 7, 0, end + 13 + len(live), 2, 5)]
    assert spans[300] == [(0, n, len(live), 2, 5)] and spans[None] == [(3, n, 3 + len(live), 2, 5)]


def test_no_rows_give_no_spans(spark):
    assert found(spark, []).count() == 0
