"""Ordered assembly of recognised pieces; duplicate groups against a brute force."""

from __future__ import annotations

import random

from podsift.operators import assemble, graph


def test_assembly_order_and_markers(spark):
    rows = [("a", 2, "world", True), ("a", 0, "hello", True), ("a", 1, None, False), ("b", 0, " x ", True)]
    texts = spark.createDataFrame(rows, "path string, chunk_no int, text string, ok boolean").repartition(4)
    fixed = {r.path: r.transcriptions for r in assemble.assemble_transcripts(texts).collect()}
    assert fixed == {"a": "hello no_transcription_available world", "b": "x"}
    seg = texts.withColumnRenamed("path", "id")
    decoded = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    got = {r.id: r.transcription for r in assemble.assemble_segments(seg, decoded).collect()}
    assert got == {"a": "hello <inaudible> world", "b": "x", "c": ""}


def brute_force_groups(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            ga, gb = (a[1] or "").strip(), (b[1] or "").strip()
            same_guid = ga != "" and ga == gb
            same_url = a[2] not in (None, "") and a[2] == b[2]
            if same_guid or same_url:
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for r in rows:
        groups.setdefault(find(r[0]), []).append(r[0])
    out = {}
    for members in groups.values():
        if len(members) > 1:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_duplicate_groups_match_brute_force(spark):
    rng = random.Random(7)
    guids = ["g1", " g1 ", "G1", "g2", "", None, "g3"]
    urls = ["u1", "u2", "U1", "", None, "u3", "u4"]
    rows = [(f"id{i:03d}", rng.choice(guids), rng.choice(urls)) for i in range(60)]
    # A chain linked alternately by guid and by URL.
    rows += [("c1", "x1", "y1"), ("c2", "x1", "y2"), ("c3", "x2", "y2"), ("c4", "x2", "y3"), ("c5", "x3", "y3")]
    df = spark.createDataFrame(rows, "id string, guid string, audiourl string")
    got = {r.id: (r.group_id, r.group_size) for r in graph.duplicate_episode_groups(spark, df).collect()}
    assert got == brute_force_groups(rows)
