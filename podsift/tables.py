"""The catalogue's tables: schemas and readers.

A catalogue is a folder holding one Parquet dataset per table, named
``<table>.parquet``.  Readers pin the schema so that a job never infers it
and column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "feed_urls": "line_no bigint, line string",
    "feed_bodies": "poll_id bigint, feed string, fetched_at timestamp, status int, body string, error string",
    "episodes": (
        "id string, feed string, guid string, title string, link string, author string, "
        "description string, message string, audiourl string, published timestamp, "
        "updated timestamp, fetched_at timestamp, downloaded boolean, transcription string"
    ),
    "stored_objects": "path string, modificationTime timestamp, length bigint",
    "audio_files": "path string, modificationTime timestamp, length bigint, content binary",
    "downloads": "id string, downloaded boolean, error string, run_id bigint",
    "transcripts": "id string, transcription string, status int, error string, run_id bigint",
    "searches": "query_id bigint, q string, asked_at timestamp",
    "app_searches": "request_id bigint, q string, asked_at timestamp",
}

EPISODE_COLUMNS = [
    "id", "feed", "guid", "title", "link", "author", "description", "message",
    "audiourl", "published", "updated", "fetched_at", "downloaded", "transcription",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one catalogue table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
