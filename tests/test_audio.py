"""Audio: decoding, loudness, fixed chunks and the silence split."""

from __future__ import annotations

import struct

import numpy as np
from podsift.operators import audio, codecs


def wav(samples, rate=16000, channels=1):
    data = np.asarray(samples, dtype="<i2").tobytes()
    fmt = struct.pack("<IHHIIHH", 16, 1, channels, rate, rate * 2 * channels, 2 * channels, 16)
    return b"RIFF" + struct.pack("<I", 36 + len(data)) + b"WAVE" + b"fmt " + fmt + b"data" + struct.pack("<I", len(data)) + data


def tone(ms, amp=8000):
    t = np.arange(ms * 16)
    return np.where((t // 20) % 2 == 0, amp, -amp)


def silence(ms):
    return np.zeros(ms * 16, dtype=np.int64)


GOLDEN = np.concatenate([tone(1000), silence(2000), tone(1000), silence(600), tone(1000), silence(300), tone(1000)])


def files(spark, rows):
    return spark.createDataFrame(rows, "path string, content binary")


def test_decoding(spark):
    stereo = np.repeat(np.arange(44100) % 100, 2)
    rows = [
        ("mono", wav(GOLDEN)),
        ("stereo", wav(stereo, 44100, 2)),
        ("noise", bytes(range(256)) * 4),
        ("tagged", b"ID3\x03\x00garbage" * 10),
        ("empty", b""),
    ]
    got = {r.path: r for r in audio.normalize_audio(files(spark, rows)).collect()}
    assert got["mono"].pcm == np.asarray(GOLDEN, dtype="<i2").tobytes()
    assert got["mono"].duration_ms == 6900 and got["mono"].error is None
    assert got["stereo"].duration_ms == 1000 and len(got["stereo"].pcm) == 32000
    for bad in ("noise", "tagged", "empty"):
        assert got[bad].pcm is None and got[bad].duration_ms is None and got[bad].error


def test_loudness_and_silence_split(spark):
    rows = [("golden", wav(GOLDEN)), ("zero", wav(silence(1000))), ("short", wav(tone(300)))]
    measured = audio.measure_audio(files(spark, rows), keep_pcm=True)
    loud = {r.path: r.dbfs for r in audio.audio_loudness(measured).collect()}
    assert abs(loud["golden"] - (-14.615)) < 1e-3
    assert loud["zero"] is None
    segs = sorted((r.path, r.chunk_no, r.start_ms, r.end_ms) for r in audio.silence_segments(measured).collect())
    assert segs == [
        ("golden", 0, 0, 1490),
        ("golden", 1, 2510, 4300),
        ("golden", 2, 4300, 6900),
        ("short", 0, 0, 300),
    ]
    pieces = audio.segment_audio(measured).where("path = 'golden'").collect()
    assert sorted((r.chunk_no, len(r.pcm)) for r in pieces) == [(0, 1490 * 32), (1, 1790 * 32), (2, 2600 * 32)]


def test_fixed_chunks_concatenate_back(spark):
    long = np.tile(np.arange(-500, 500), 1040)[: 65 * 16000]
    decoded = audio.normalize_audio(files(spark, [("a", wav(long)), ("b", wav([]))]))
    chunks = audio.fixed_chunks(decoded, 30).repartition(3).collect()
    a = sorted((r for r in chunks if r.path == "a"), key=lambda r: r.chunk_no)
    assert [len(r.pcm) for r in a] == [960000, 960000, 160000]
    assert [(r.start_ms, r.end_ms) for r in a] == [(0, 30000), (30000, 60000), (60000, 65000)]
    assert b"".join(r.pcm for r in a) == np.asarray(long, dtype="<i2").tobytes()
    assert not [r for r in chunks if r.path == "b"]


def test_wav_widths():
    eight = b"RIFF" + struct.pack("<I", 36 + 4) + b"WAVE" + b"fmt " + struct.pack(
        "<IHHIIHH", 16, 1, 1, 8000, 8000, 1, 8) + b"data" + struct.pack("<I", 4) + bytes([128, 255, 0, 128])
    pcm, duration = codecs.decode_audio(eight)
    assert duration == 0 and pcm == b""


def plain_segments(samples):
    """The silence split as defined, frame by frame."""
    frames = [samples[i:i + 160].astype(np.int64) for i in range(0, len(samples), 160)]
    total = (samples.astype(np.int64) ** 2).sum()
    if total == 0:
        return []
    silent = [False] * len(frames)
    for i in range(len(frames) - 49):
        window = np.concatenate(frames[i:i + 50])
        if (window ** 2).mean() <= total / len(samples) * 10 ** -1.4:
            silent[i:i + 50] = [True] * 50
    duration = len(samples) // 16
    runs = []
    for i, quiet in enumerate(silent):
        if not quiet and (i == 0 or silent[i - 1]):
            runs.append([i * 10, 0])
        if not quiet:
            runs[-1][1] = min(i * 10 + 10, duration)
    out = []
    for i, (s, e) in enumerate(runs):
        start, end = max(s - 500, 0), min(e + 500, duration)
        if i > 0 and runs[i - 1][1] + 500 > s - 500:
            start = (runs[i - 1][1] + s) // 2
        if i + 1 < len(runs) and e + 500 > runs[i + 1][0] - 500:
            end = (e + runs[i + 1][0]) // 2
        out.append((i, start, end))
    return out


def test_split_equals_the_plain_version(spark):
    rng = np.random.default_rng(5)
    sounds = {}
    for n in range(12):
        parts = [rng.normal(0, rng.choice([3, 900, 6000]), rng.integers(1, 30_000)) for _ in range(rng.integers(1, 9))]
        sounds[f"s{n}"] = np.concatenate(parts).astype("<i2")
    sounds |= {"none": np.array([], "<i2"), "zero": np.zeros(20_000, "<i2"), "one": np.array([7], "<i2")}
    measured = audio.measure_audio(files(spark, [(k, wav(v)) for k, v in sounds.items()]))
    got = sorted(tuple(r) for r in audio.silence_segments(measured).collect())
    assert got == sorted((k, *s) for k, v in sounds.items() for s in plain_segments(v))
    loud = {r.path: r.dbfs for r in audio.audio_loudness(measured).collect()}
    assert loud.keys() == sounds.keys() and loud["none"] is None
    for name in ("s0", "s5"):
        assert abs(loud[name] - 10 * np.log10((sounds[name].astype(float) ** 2).mean() / 32768**2)) < 1e-9


def test_silence_split_shuffles_nothing(spark):
    plan = audio.silence_segments(audio.measure_audio(files(spark, [("a", wav(GOLDEN))])))
    assert "hashpartitioning" not in plan._jdf.queryExecution().executedPlan().toString()


def test_blocks_equal_one_piece(monkeypatch):
    rng = np.random.default_rng(6)
    stereo = wav(rng.integers(-9000, 9000, 2 * 44_100), 44_100, 2)
    whole, duration = codecs.decode_audio(stereo)
    assert duration == 1000
    monkeypatch.setattr(codecs, "BLOCK_SAMPLES", 480)
    assert len(list(codecs.audio_blocks(stereo))) == 34
    assert codecs.decode_audio(stereo) == (whole, duration)
