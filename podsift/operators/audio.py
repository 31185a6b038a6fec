"""Audio operators: decode, loudness, fixed chunks and silence splitting.

Python decodes each file once, a minute at a time, and adds up the squares of
its samples.  The running sums at every 10 ms stay in one array beside the file,
so loudness, silences, padding and the cutting of pieces are Spark expressions
over a single row: nothing is shuffled, and no file needs more memory than its
own content and, where it is asked for, its PCM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podsift.operators.codecs import DecodeError, audio_blocks, external_mp3_decoder
from podsift.operators.partitioning import spread

BYTES_PER_MS = 32  # mono 16 kHz 16-bit
FRAME_MS = 10
FRAME_SAMPLES = 160
# Silence split: 500 ms of quiet, 14 dB below the file's loudness, 500 ms padding.
MIN_SILENCE_MS = 500
SILENCE_DB = 14.0
KEEP_SILENCE_MS = 500


def _running_energies(blocks: list[np.ndarray]) -> np.ndarray:
    """Sums of squared samples up to every frame's start, and up to the end."""
    return np.concatenate([[0], *blocks]).cumsum(dtype=np.int64)


def _frame_energies(samples: np.ndarray) -> np.ndarray:
    padded = np.zeros(-(-samples.size // FRAME_SAMPLES) * FRAME_SAMPLES, dtype=np.int64)
    padded[: samples.size] = samples
    frames = padded.reshape(-1, FRAME_SAMPLES)
    return np.einsum("ij,ij->i", frames, frames)


def _decode_batches(
    key: str, mp3: Callable | None, pcm: bool, energies: bool
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = mp3 if mp3 is not None else external_mp3_decoder()
        for batch in batches:
            contents = batch.column("content")
            for i, name in enumerate(batch.column(key).to_pylist()):
                n_samples, sound, squares, error = 0, bytearray(), [], None
                try:
                    for block in audio_blocks(contents[i].as_buffer(), decoder):
                        n_samples += block.size
                        if pcm:
                            sound += block.data
                        if energies:
                            squares.append(_frame_energies(block))
                except DecodeError as exc:
                    error = str(exc) or "undecodable"
                row = {key: pa.array([name], pa.string())}
                if pcm:
                    row["pcm"] = pa.array([None if error else sound], pa.binary())
                row["duration_ms"] = pa.array([None if error else n_samples // 16], pa.int64())
                row["error"] = pa.array([error], pa.string())
                if energies:
                    row["n_samples"] = pa.array([None if error else n_samples], pa.int64())
                    row["energies"] = pa.array([None if error else _running_energies(squares)], pa.list_(pa.int64()))
                # One file per output batch keeps memory to one decoded file.
                yield pa.RecordBatch.from_pydict(row)

    return run


def _decoded(files: DataFrame, key: str, mp3_decoder: Callable | None, pcm: bool, energies: bool) -> DataFrame:
    columns = [f"`{key}` string", *(["pcm binary"] if pcm else []), "duration_ms bigint", "error string"]
    columns += ["n_samples bigint", "energies array<bigint>"] if energies else []
    run = _decode_batches(key, mp3_decoder, pcm, energies)
    return spread(files.select(key, "content")).mapInArrow(run, ", ".join(columns))


def normalize_audio(files: DataFrame, key: str = "path", mp3_decoder: Callable | None = None) -> DataFrame:
    """(key, pcm, duration_ms, error): each file as mono 16 kHz 16-bit PCM.

    Undecodable content (random bytes, a tag followed by garbage, empty
    content) gives an error row; the job does not fail.
    """
    return _decoded(files, key, mp3_decoder, pcm=True, energies=False)


def measure_audio(
    files: DataFrame, key: str = "path", mp3_decoder: Callable | None = None, keep_pcm: bool = False
) -> DataFrame:
    """(key, duration_ms, error, n_samples, energies): what loudness and the silence split need.

    ``energies`` holds the sum of squared samples before each 10 ms frame and,
    last, that of the whole file: 3 MB an hour.  ``keep_pcm`` adds the PCM of
    the same pass, for cutting pieces.
    """
    return _decoded(files, key, mp3_decoder, pcm=keep_pcm, energies=True)


def _dbfs(mean_sq: Column) -> Column:
    return F.when(mean_sq > 0, F.lit(10.0) * F.log10(mean_sq / F.lit(32768.0 ** 2)))


def audio_loudness(measured: DataFrame, key: str = "path") -> DataFrame:
    """(key, dbfs) of every decoded file; empty or all-zero audio gives NULL."""
    mean_sq = F.try_divide(F.element_at("energies", -1).cast("double"), F.col("n_samples"))
    return measured.where(F.col("error").isNull()).select(key, _dbfs(mean_sq).alias("dbfs"))


def fixed_chunks(decoded: DataFrame, sec: int = 30, key: str = "path") -> DataFrame:
    """Consecutive ``sec``-second pieces of each decoded file, the short tail kept.

    (key, chunk_no, start_ms, end_ms, pcm); empty audio gives no rows.  The
    slicing is a JVM expression over the binary value.
    """
    size = sec * 1000 * BYTES_PER_MS
    ok = decoded.where(F.col("error").isNull() & (F.length("pcm") > 0))
    n = F.ceil(F.length("pcm") / F.lit(size)).cast("int")
    pieces = F.transform(
        F.sequence(F.lit(0), n - 1), lambda i: F.substring("pcm", i * size + 1, size)
    )
    exploded = ok.select(key, "duration_ms", F.posexplode(pieces).alias("chunk_no", "piece"))
    start = F.col("chunk_no").cast("long") * (sec * 1000)
    return exploded.select(
        key,
        F.col("chunk_no").cast("int").alias("chunk_no"),
        start.alias("start_ms"),
        F.least(start + sec * 1000, F.col("duration_ms")).alias("end_ms"),
        F.col("piece").alias("pcm"),
    )


def _sounding_runs(measured: DataFrame) -> DataFrame:
    """``measured`` with ``runs``: the (s, e) milliseconds between silences, in time order.

    A window of 50 frames (500 ms) is quiet when its mean square is at most the
    file's mean square times 10^(-1.4) (14 dB down), and makes its frames silent.
    Sound is therefore what lies between the end of one quiet window and the
    start of the next, if that is later.
    """
    window = MIN_SILENCE_MS // FRAME_MS
    ratio = 10.0 ** (-SILENCE_DB / 10.0)
    energies, n_samples = F.col("energies"), F.col("n_samples")
    n_frames = F.size(energies) - 1

    def quiet(first: Column) -> Column:
        energy = F.get(energies, first + window) - F.get(energies, first)
        samples = F.least((first + window) * FRAME_SAMPLES, n_samples) - first * FRAME_SAMPLES
        # Products instead of quotients keep the comparison repeatable.
        return energy.cast("double") * n_samples <= F.lit(ratio) * F.col("total").cast("double") * samples

    starts = F.when(n_frames >= window, F.filter(F.sequence(F.lit(0), n_frames - window), quiet))
    with_quiet = measured.withColumn("total", F.element_at(energies, -1)).withColumn(
        "quiet", F.coalesce(starts, F.array().cast("array<int>"))
    )
    between = F.arrays_zip(
        F.concat(F.array(F.lit(0)), F.transform("quiet", lambda q: q + window)).alias("s"),
        F.concat("quiet", F.array(n_frames)).alias("e"),
    )
    runs = F.transform(
        F.filter(between, lambda gap: gap["e"] > gap["s"]),
        lambda gap: F.struct(
            (gap["s"].cast("long") * FRAME_MS).alias("s"),
            F.least(gap["e"].cast("long") * FRAME_MS, F.col("duration_ms")).alias("e"),
        ),
    )
    return with_quiet.where(F.col("error").isNull() & (F.col("total") > 0)).withColumn("runs", runs)


def with_segments(measured: DataFrame) -> DataFrame:
    """``measured`` with ``segments``, an array of (chunk_no, start_ms, end_ms), for files that have any.

    What lies between silences is padded by 500 ms and clipped to the file;
    neighbours whose padding would overlap meet at the midpoint of their gap.
    Audio under 500 ms has no quiet window, so it is one segment; all-zero or
    empty audio has none.
    """
    pad = KEEP_SILENCE_MS

    def padded(run: Column, i: Column) -> Column:
        # Before the first run there is none to look up.
        before = F.when(i > 0, F.get("runs", i - 1)["e"])
        after = F.get("runs", i + 1)["s"]
        start = F.when(before + pad > run["s"] - pad, F.floor((before + run["s"]) / 2))
        end = F.when(run["e"] + pad > after - pad, F.floor((run["e"] + after) / 2))
        return F.struct(
            i.alias("chunk_no"),
            F.coalesce(start, F.greatest(run["s"] - pad, F.lit(0))).cast("long").alias("start_ms"),
            F.coalesce(end, F.least(run["e"] + pad, F.col("duration_ms"))).cast("long").alias("end_ms"),
        )

    return _sounding_runs(measured).withColumn("segments", F.transform("runs", padded))


def silence_segments(measured: DataFrame, key: str = "path") -> DataFrame:
    """Segments between silences, padded: (key, chunk_no, start_ms, end_ms)."""
    return with_segments(measured).select(key, F.inline("segments"))


def segment_audio(measured: DataFrame, key: str = "path") -> DataFrame:
    """(key, chunk_no, start_ms, end_ms, pcm): each segment's PCM, cut from the file in its own row.

    Needs the PCM that ``measure_audio`` keeps on request.
    """
    length = (F.col("end_ms") - F.col("start_ms")) * BYTES_PER_MS
    pieces = with_segments(measured).select(key, "pcm", F.inline("segments"))
    cut = F.substring("pcm", (F.col("start_ms") * BYTES_PER_MS + 1).cast("int"), length.cast("int"))
    return pieces.select(key, "chunk_no", "start_ms", "end_ms", cut.alias("pcm"))
