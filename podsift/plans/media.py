"""Audio reports over the store table: decode, measure, cut and load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podsift.operators import audio
from podsift.session import ship_package, use_utc
from podsift.sources import store
from podsift.tables import read_table

# The archive of show recordings transcribed by name pattern.
ARCHIVE_ROOT = "file:/srv/episode-audio/archive/"
ARCHIVE_GLOB = "*.wav"
# Files per Arrow batch sent to a Python worker: a batch holds whole files.
AUDIO_BATCH_FILES = 8


def audio_session(spark: SparkSession) -> None:
    """Keep Arrow batches to a few whole files, so a worker holds little audio."""
    use_utc(spark)
    ship_package(spark)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(key, "10000")) > AUDIO_BATCH_FILES:
        spark.conf.set(key, str(AUDIO_BATCH_FILES))


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    audio_session(spark)
    return read_table(spark, tables_dir, "audio_files")


def normalize_audio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored file as mono 16 kHz PCM, or an error row."""
    return audio.normalize_audio(_files(spark, tables_dir))


def audio_loudness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loudness in dBFS of every decodable file."""
    return audio.audio_loudness(audio.measure_audio(_files(spark, tables_dir)))


def fixed_chunks(spark: SparkSession, tables_dir: str, sec: int = 30) -> DataFrame:
    """Every decodable file cut into ``sec``-second chunks."""
    return audio.fixed_chunks(audio.normalize_audio(_files(spark, tables_dir)), sec)


def silence_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable file split on silence."""
    return audio.silence_segments(audio.measure_audio(_files(spark, tables_dir)))


def scan_audio_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive recordings matching the name pattern, at any depth."""
    return store.scan_audio_files(_files(spark, tables_dir), ARCHIVE_ROOT, ARCHIVE_GLOB)


def load_audio_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bytes of every episode waiting for a transcript."""
    audio_session(spark)
    return store.load_audio_by_key(read_table(spark, tables_dir, "episodes"), _files(spark, tables_dir))
