"""Per-file audio decoding: bytes in, mono 16 kHz 16-bit PCM out, a block at a time.

WAV is read with NumPy; MP3 needs an external decoder, which is looked up
lazily and, if absent, makes an MP3 an error row rather than a crash.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

import numpy as np

TARGET_RATE = 16_000
# Samples decoded at a time: a minute, whatever the length of the file.
BLOCK_SAMPLES = 60 * TARGET_RATE

# (pcm bytes, duration in ms) or an exception for an undecodable file.
Decoded = tuple[bytes, int]


class DecodeError(ValueError):
    """The content is not audio that can be decoded."""


def _wav_chunks(data: memoryview):
    if len(data) < 12 or data[:4] != b"RIFF" or data[8:12] != b"WAVE":
        raise DecodeError("not a RIFF/WAVE file")
    pos = 12
    while pos + 8 <= len(data):
        cid = bytes(data[pos:pos + 4])
        size = struct.unpack("<I", data[pos + 4:pos + 8])[0]
        yield cid, data[pos + 8:pos + 8 + size]
        pos += 8 + size + (size & 1)


def _samples(raw: memoryview, fmt: int, width: int, channels: int) -> np.ndarray:
    """Interleaved samples as float64 in 16-bit units, shape (frames, channels)."""
    if fmt == 3 and width in (4, 8):
        x = np.frombuffer(raw, dtype="<f4" if width == 4 else "<f8").astype(np.float64) * 32768.0
    elif fmt == 1 and width == 1:
        x = (np.frombuffer(raw, dtype=np.uint8).astype(np.float64) - 128.0) * 256.0
    elif fmt == 1 and width == 2:
        x = np.frombuffer(raw, dtype="<i2").astype(np.float64)
    elif fmt == 1 and width == 3:
        b = np.frombuffer(raw, dtype=np.uint8).reshape(-1, 3).astype(np.int32)
        v = b[:, 0] | (b[:, 1] << 8) | (b[:, 2] << 16)
        v = np.where(v >= 1 << 23, v - (1 << 24), v)
        x = v.astype(np.float64) / 256.0
    elif fmt == 1 and width == 4:
        x = np.frombuffer(raw, dtype="<i4").astype(np.float64) / 65536.0
    else:
        raise DecodeError(f"unsupported WAV sample format {fmt}/{8 * width} bit")
    return x.reshape(-1, channels)


def _mono_blocks(data: memoryview, fmt: int, width: int, channels: int, rate: int) -> Iterator[np.ndarray]:
    """The mono 16 kHz samples of interleaved sample data, in blocks.

    Mono 16 kHz 16-bit input passes through unchanged.  Otherwise channels
    are averaged and the signal is linearly interpolated onto ``16 *
    duration_ms`` output samples; each block reads only the input around it.
    """
    frame = width * channels
    frames = len(data) // frame
    unchanged = (fmt, width, channels, rate) == (1, 2, 1, TARGET_RATE)
    n_out = frames if rate == TARGET_RATE else 16 * ((1000 * frames) // rate)
    for start in range(0, n_out, BLOCK_SAMPLES):
        end = min(start + BLOCK_SAMPLES, n_out)
        if unchanged:
            yield np.frombuffer(data[2 * start:2 * end], dtype="<i2")
            continue
        positions = np.arange(start, end, dtype=np.float64) * (rate / TARGET_RATE)
        first, last = int(positions[0]), min(int(positions[-1]) + 2, frames)
        mono = _samples(data[first * frame:last * frame], fmt, width, channels).mean(axis=1)
        if rate != TARGET_RATE:
            mono = np.interp(positions, np.arange(first, last, dtype=np.float64), mono)
        yield np.clip(np.rint(mono[:end - start]), -32768, 32767).astype("<i2")


def wav_blocks(data: memoryview) -> Iterator[np.ndarray]:
    fmt = None
    for cid, body in _wav_chunks(data):
        if cid == b"fmt ":
            if len(body) < 16:
                raise DecodeError("short fmt chunk")
            tag, channels, rate, _, _, bits = struct.unpack("<HHIIHH", body[:16])
            if tag == 0xFFFE and len(body) >= 26:
                tag = struct.unpack("<H", body[24:26])[0]
            if channels < 1 or rate < 1 or bits < 8 or bits % 8:
                raise DecodeError("invalid fmt chunk")
            fmt = (tag, bits // 8, channels, rate)
            _samples(body[:0], *fmt[:3])  # an unsupported format is an error even without samples
        elif cid == b"data":
            if fmt is None:
                raise DecodeError("data before fmt")
            yield from _mono_blocks(body, *fmt)
            return
    raise DecodeError("no data chunk")


def _looks_like_mp3(data: memoryview) -> bool:
    if data[:3] == b"ID3":
        return True
    return len(data) >= 2 and data[0] == 0xFF and (data[1] & 0xE0) == 0xE0


def external_mp3_decoder() -> Callable[[bytes], Decoded] | None:
    """An MP3 decoder from an optional library, or None when none is installed."""
    try:
        import av
    except ImportError:
        av = None
    if av is None:
        return None

    def decode(data: bytes) -> Decoded:
        import io

        with av.open(io.BytesIO(data)) as container:
            stream = container.streams.audio[0]
            resampler = av.AudioResampler(format="s16", layout="mono", rate=TARGET_RATE)
            out = bytearray()
            for frame in container.decode(stream):
                for f in resampler.resample(frame):
                    out += bytes(f.planes[0])[: f.samples * 2]
        return bytes(out), (len(out) // 2) // 16

    return decode


def audio_blocks(content, mp3: Callable[[bytes], Decoded] | None = None) -> Iterator[np.ndarray]:
    """Mono 16 kHz samples of any buffer of audio, in blocks of a minute.

    The format is told by content, never by name: WAV, or MP3 through ``mp3``.
    """
    data = memoryview(content or b"")
    if not data:
        raise DecodeError("empty content")
    if data[:4] == b"RIFF":
        yield from wav_blocks(data)
    elif _looks_like_mp3(data):
        if mp3 is None:
            raise DecodeError("MP3 content and no MP3 decoder installed")
        try:
            pcm, _ = mp3(bytes(data))
        except Exception as exc:
            raise DecodeError(f"invalid MP3 stream: {exc}") from exc
        yield from _mono_blocks(memoryview(pcm), 1, 2, 1, TARGET_RATE)
    else:
        raise DecodeError("unknown audio format")


def decode_audio(content, mp3: Callable[[bytes], Decoded] | None = None) -> Decoded:
    """All PCM of one file, and its duration."""
    pcm = b"".join(audio_blocks(content, mp3))
    return pcm, len(pcm) // 2 // 16
