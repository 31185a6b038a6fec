"""Versioned state against a plain replay of the logs, and word errors against the full table of distances.

All logs and texts are made up.
"""

from __future__ import annotations

import random

import numpy as np

from podsift.operators.accuracy import recognition_errors, word_errors
from podsift.operators.catalogue_state import CatalogueState


def test_versions_against_a_replay(spark, tmp_path):
    chosen = random.Random(2)
    ids = [f"e{i}" for i in range(8)]
    state = CatalogueState(spark, str(tmp_path))
    state.start(spark.createDataFrame([(i,) for i in ids], "id string"))
    downloads, transcripts, before = [], [], dict.fromkeys(ids, (False, None))
    for _ in range(4):
        # Runs overlap between batches, so some rows come late.
        more = [(chosen.choice([*ids, "unknown"]), chosen.random() < 0.5, chosen.randint(1, 20)) for _ in range(6)]
        texts = [(chosen.choice(ids), chosen.choice(["a", "b", "null", None, ""]), chosen.randint(0, 1), chosen.randint(1, 20)) for _ in range(6)]
        downloads, transcripts = downloads + more, transcripts + texts
        version = state.fold(
            spark.createDataFrame(more, "id string, downloaded boolean, run_id bigint"),
            spark.createDataFrame(texts, "id string, transcription string, status int, run_id bigint"),
        )
        now = {}
        for i in ids:
            done = max(((r, d) for k, d, r in downloads if k == i), default=(0, False))[1]
            said = [(r, t not in (None, "null"), t if t != "null" else None) for k, t, s, r in transcripts if k == i and s == 0]
            now[i] = done, max(said, key=lambda x: (x[0], x[1], x[2] or ""), default=(0, 0, None))[2]
        assert {r.id: (r.downloaded, r.transcription) for r in state.episodes().collect()} == now
        row = state.summary(version).first()
        assert row.downloaded == sum(d for d, _ in now.values())
        assert row.transcribed == sum(t is not None for _, t in now.values())
        assert row.changed == sum(now[i] != before[i] for i in ids)
        before = now


def distance(a, b) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_word_errors_against_all_distances():
    chosen = np.random.default_rng(3)
    for _ in range(500):
        a, b = (chosen.integers(0, 4, chosen.integers(0, 14)) for _ in range(2))
        assert word_errors(a, b) == distance(a, b)
    long = chosen.integers(0, 1000, 30_000)
    assert word_errors(long, np.delete(long, [5, 900, 20_000])) == 3


def test_error_rates(spark):
    rows = [("a", "One two, three", "one TWO three"), ("b", "a b c d", "a x c"), ("c", "?", "a"), ("d", "a b", None)]
    found = recognition_errors(spark.createDataFrame(rows, "id string, trusted string, recognised string")).collect()
    assert {tuple(r) for r in found} == {("a", 3, 0, 0.0), ("b", 4, 2, 0.5), ("d", 2, 2, 1.0)}
