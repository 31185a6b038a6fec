"""Transcription jobs on made-up sounds, with a recogniser that says how loud a piece is."""

from __future__ import annotations

import numpy as np
import pytest

from podsift.plans import jobs
from podsift.sources import store
from podsift.tables import SCHEMAS
from tests.test_audio import silence, tone, wav

ROOT = "file:/srv/episode-audio/"
GAP = silence(2000)
TWO = wav(np.concatenate([tone(1000, 8000), GAP, tone(1000, 5000)]))


def loudness_sayer():
    def recognize(pcm):
        peak = np.abs(np.frombuffer(pcm, "<i2")).max()
        if peak in (0, 4000):
            raise ValueError("inaudible")
        return f" p{peak}\n"

    return recognize


def table(spark, name, rows):
    """Rows of a catalogue table from the columns that matter."""
    columns = [f.name for f in spark.createDataFrame([], SCHEMAS[name]).schema]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS[name])


def audio(**contents):
    return [{"path": ROOT + k, "length": len(v), "content": v} for k, v in contents.items()]


EPISODES = [
    {"id": "two", "downloaded": True},
    {"id": "faint", "downloaded": True, "transcription": "null"},
    {"id": "mute", "downloaded": True},
    {"id": "noise", "downloaded": True},
    {"id": "lost", "downloaded": True},
    {"id": "done", "downloaded": True, "transcription": "kept"},
    {"id": "later", "downloaded": False},
]
FAINT = wav(np.concatenate([tone(1000, 7000), GAP, tone(1000, 4000), GAP, tone(1000, 6000)]))
STORED = audio(two=TWO, faint=FAINT, mute=wav(GAP), noise=b"no sound", done=TWO, later=TWO)


def test_files_are_joined_from_their_chunks(spark, tmp_path):
    ws = jobs.Workspace(spark, str(tmp_path))
    files = table(spark, "audio_files", audio(two=TWO, short=wav(tone(300, 900)), noise=b"no sound", empty=wav([])))
    expected = {ROOT + "two": "p8000 " + "no_transcription_available " * 2 + "p5000", ROOT + "short": "p900"}
    got = jobs.transcribe_files_into(files, loudness_sayer, ws, sec=1).collect()
    assert dict(map(tuple, got)) == expected
    assert sorted(ws.read(ws.file_transcripts, jobs.FILE_TRANSCRIPTS).collect()) == sorted(got)


def test_pending_audio_is_loaded_by_key(spark):
    loaded = store.load_audio_by_key(table(spark, "episodes", EPISODES), table(spark, "audio_files", STORED))
    got = {r.id: (r.content, r.error) for r in loaded.collect()}
    assert got == {
        "two": (TWO, None), "faint": (FAINT, None), "mute": (wav(GAP), None), "noise": (b"no sound", None),
        "lost": (None, "missing"),
    }


def test_a_scan_finds_visible_files_at_any_depth(spark):
    files = [{"path": p, "length": n} for p, n in [
        ("file:/a/x.wav", 1), ("file:/a/b/y.wav", 1), ("file:/a/X.WAV", 1), ("file:/a/_x.wav", 1),
        ("file:/a/.x.wav", 1), ("file:/a/empty.wav", 0), ("file:/b/x.wav", 1), ("file:/a/x.wav.txt", 1),
    ]]
    found = store.scan_audio_files(table(spark, "audio_files", files), "file:/a/", "*.wav")
    assert sorted(r.path for r in found.collect()) == ["file:/a/b/y.wav", "file:/a/x.wav"]


def test_the_backlog_is_transcribed_once(spark, tmp_path):
    ws = jobs.Workspace(spark, str(tmp_path))
    index, files = table(spark, "episodes", EPISODES), table(spark, "audio_files", STORED)
    log = table(spark, "transcripts", [{"id": "done", "transcription": "kept", "status": 0, "run_id": 6}])
    got = jobs.transcribe_backlog_into(spark, index, files, loudness_sayer, ws, log).collect()
    assert {r.run_id for r in got} == {7}
    assert {r.id: (r.transcription, r.status) for r in got} == {
        "two": ("p8000 p5000", 0),
        "faint": ("p7000 <inaudible> p6000", 0),
        "mute": ("", 0),
        "noise": (None, 1),
        "lost": (None, 1),
    }
    errors = {r.id: r.error for r in got if r.status}
    assert errors["lost"] == "missing" and errors["noise"]
    written = ws.read(ws.transcripts, jobs.TRANSCRIPT_LOG)
    current = jobs.current_episode_view(index, table(spark, "downloads", []), log.unionByName(written))
    assert {r.id: r.transcription for r in current.collect()} == {
        "two": "p8000 p5000", "faint": "p7000 <inaudible> p6000", "mute": "", "noise": None, "lost": None,
        "done": "kept", "later": None,
    }


def test_current_episodes_take_the_latest_of_each_log(spark):
    episodes = [{"id": i, "title": i, "downloaded": d, "transcription": t} for i, d, t in [
        ("a", False, None), ("b", True, "old"), ("c", None, "null"), ("d", True, "kept")]]
    downloads = [{"id": i, "downloaded": d, "run_id": r} for i, d, r in [
        ("a", False, 1), ("a", True, 2), ("b", True, 1), ("b", False, 3), ("unknown", True, 9)]]
    transcripts = [{"id": i, "transcription": t, "status": s, "run_id": r} for i, t, s, r in [
        ("a", "first", 0, 1), ("a", "second", 0, 4), ("a", None, 1, 5), ("b", None, 0, 2), ("d", None, 1, 8)]]
    current = jobs.current_episode_view(
        table(spark, "episodes", episodes), table(spark, "downloads", downloads), table(spark, "transcripts", transcripts)
    )
    assert sorted((r.id, r.title, r.downloaded, r.transcription) for r in current.collect()) == [
        ("a", "a", True, "second"), ("b", "b", False, None), ("c", "c", None, None), ("d", "d", True, "kept"),
    ]


@pytest.fixture
def catalogue(spark, tmp_path):
    """Three episodes: one stored but not marked, one to download, one whose host is gone."""
    rows = [
        {"id": "stored", "downloaded": False, "audiourl": "x"},
        {"id": "new", "downloaded": False, "audiourl": "host"},
        {"id": "gone", "downloaded": False, "audiourl": "gone"},
    ]
    tables = {
        "episodes": rows, "audio_files": audio(stored=TWO), "downloads": [], "transcripts": [],
        "stored_objects": [{"path": ROOT + "stored", "length": len(TWO)}],
    }
    for name, content in tables.items():
        table(spark, name, content).write.parquet(f"{tmp_path}/tables/{name}.parquet")
    return f"{tmp_path}/tables"


def hosts():
    return lambda url: (200, wav(tone(600, 3000)), None) if url == "host" else (404, b"", None)


def test_catching_up_finishes_what_it_can_and_retries_the_rest(spark, catalogue, tmp_path):
    ws = jobs.Workspace(spark, f"{tmp_path}/work")

    def run():
        done = jobs.catch_up_run(spark, catalogue, ws, loudness_sayer, hosts).collect()
        return sorted((r.log, r.id, r.ok) for r in done)

    assert run() == [
        ("downloads", "gone", False), ("downloads", "new", True), ("downloads", "stored", True),
        ("transcripts", "new", True), ("transcripts", "stored", True),
    ]
    assert run() == [("downloads", "gone", False)]
    texts = {r.id: r.transcription for r in ws.read(ws.transcripts, jobs.TRANSCRIPT_LOG).collect()}
    assert texts == {"new": "p3000", "stored": "p8000 p5000"}
