"""Streaming jobs run over a catalogue folder until caught up.

Each job keeps its checkpoint and state in a new folder under the shared
checkpoint folder, runs until every file available now is processed and
returns its state table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from podsift.session import scratch_dir, use_utc
from podsift.streaming import ingest, monitors, state


def _run_once(spark: SparkSession, name: str, job: Callable[..., DataFrame], tables_dir: str) -> DataFrame:
    use_utc(spark)
    base = scratch_dir(spark, name)
    return job(spark, tables_dir, f"{base}/state", f"{base}/checkpoint")


def download_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest download outcome per episode, kept by a stream over the download log."""
    return _run_once(spark, "download-state", state.download_state_stream, tables_dir)


def transcript_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest successful transcript and failure count per episode, kept by a stream."""
    return _run_once(spark, "transcript-state", state.transcript_state_stream, tables_dir)


def postings_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search index kept current by a stream over transcript updates."""
    return _run_once(spark, "postings", state.postings_stream, tables_dir)


def feed_failures_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls and failed polls per feed and hour, kept by a stream over landed polls."""
    return _run_once(spark, "feed-failures", monitors.feed_failures_hourly, tables_dir)


def search_requests_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, empty requests and distinct queries per hour, kept by a stream."""
    return _run_once(spark, "search-requests", monitors.search_requests_hourly, tables_dir)


def ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New episodes appended by continuous ingestion of landed polls."""
    use_utc(spark)
    base = scratch_dir(spark, "ingest")
    return ingest.ingest_stream(
        spark, tables_dir, f"{base}/episodes", f"{base}/rejected", f"{base}/echo", f"{base}/checkpoint"
    )
