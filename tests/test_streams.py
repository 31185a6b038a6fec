"""Streams: several micro-batches, a stop and a restart give the batch answer."""

from __future__ import annotations

import datetime as dt
import os

from podsift.operators import search
from podsift.streaming import state
from podsift.tables import SCHEMAS


def land(spark, folder, name, rows, part):
    df = spark.createDataFrame(rows, SCHEMAS[name])
    df.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def test_download_state_across_restart(spark, tmp_path):
    tables = str(tmp_path / "tables")
    parts = [
        [("a", False, "timeout", 1), ("b", True, None, 1)],
        [("a", False, "dns", 2), ("a", False, "404", 2), ("c", False, None, 1)],
    ]
    land(spark, tables, "downloads", parts[0], 0)
    land(spark, tables, "downloads", parts[1], 1)
    st, ck = str(tmp_path / "state"), str(tmp_path / "ck")
    state.download_state_stream(spark, tables, st, ck, max_files_per_trigger=1)
    # Arrives after the stop: a success for "a" in a later run, and a repeat.
    land(spark, tables, "downloads", [("a", True, "", 3), ("b", True, None, 1)], 2)
    got = {r.id: r for r in state.download_state_stream(spark, tables, st, ck, max_files_per_trigger=1).collect()}
    assert (got["a"].downloaded, got["a"].run_id, got["a"].error, got["a"].attempts) == (True, 3, None, 4)
    assert (got["b"].downloaded, got["b"].attempts) == (True, 2)
    assert (got["c"].downloaded, got["c"].error, got["c"].attempts) == (False, None, 1)


def test_postings_replace_revised_text(spark, tmp_path):
    tables = str(tmp_path / "tables")
    land(spark, tables, "transcripts", [("a", "cold case", 0, None, 1), ("b", "x y", 0, None, 1)], 0)
    land(spark, tables, "transcripts", [("a", "warm", 0, None, 2), ("b", None, 1, "boom", 2)], 1)
    land(spark, tables, "transcripts", [("c", "null", 0, None, 1)], 2)
    st, ck = str(tmp_path / "state"), str(tmp_path / "ck")
    got = state.postings_stream(spark, tables, st, ck, max_files_per_trigger=1)
    rows = sorted((r.term, r.id, r.tf, r.dl) for r in got.collect())
    assert rows == [("warm", "a", 1, 1), ("x", "b", 1, 2), ("y", "b", 1, 2)]
    ts = {r.id: r for r in state.transcript_state_stream(spark, tables, str(tmp_path / "s2"), str(tmp_path / "c2"), 1).collect()}
    assert (ts["a"].transcription, ts["a"].run_id, ts["a"].failures) == ("warm", 2, 0)
    assert (ts["b"].transcription, ts["b"].failures) == ("x y", 1)
    assert ts["c"].transcription is None and ts["c"].run_id == 1
    batch = search.term_postings(
        spark.createDataFrame([("a", "warm"), ("b", "x y")], "id string, transcription string")
    )
    assert sorted((r.term, r.id, r.tf, r.dl) for r in batch.collect()) == rows
