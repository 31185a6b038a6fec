"""The audio store: listings, pattern scans and keyed reads.

A store is either a real folder, read with Spark's ``binaryFile`` source, or
a table of (path, modificationTime, length, content) rows with the same
columns that source produces.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podsift.functions.state import is_pending_transcription
from podsift.operators.catalog import STORE_ROOT


def list_store(spark: SparkSession, root: str = STORE_ROOT) -> DataFrame:
    """A non-recursive listing of a real store folder, without reading content.

    Dropping ``content`` before any action lets the source skip the bytes.
    """
    return (
        spark.read.format("binaryFile").load(root.rstrip("/") + "/*")
        .select("path", "modificationTime", "length")
    )


def read_audio_files(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """Whole files below ``root``, at any depth, whose names match ``glob``."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(root)
    )


def glob_regex(glob: str) -> str:
    """A file-name glob (``*`` any run, ``?`` one character) as an anchored regex."""
    parts = []
    for ch in glob:
        if ch == "*":
            parts.append(".*")
        elif ch == "?":
            parts.append(".")
        else:
            parts.append(re.escape(ch))
    return "^" + "".join(parts) + "$"


def scan_audio_files(files: DataFrame, root: str, glob: str) -> DataFrame:
    """Rows of a store table as a recursive, pattern-filtered file scan sees them.

    Keeps paths below ``root`` whose name (after the last slash) matches
    ``glob`` case-sensitively, is not hidden (``_`` or ``.``) and whose
    length is positive.
    """
    name = F.substring_index("path", "/", -1)
    return files.where(
        F.col("path").startswith(root)
        & name.rlike(glob_regex(glob))
        & ~name.startswith("_")
        & ~name.startswith(".")
        & (F.col("length") > 0)
    )


def load_audio_by_key(episodes: DataFrame, files: DataFrame, root: str = STORE_ROOT) -> DataFrame:
    """(id, content, error) for every episode waiting for a transcript.

    Only the pending episodes' objects are read: the store is joined on the
    object path built from the id; a missing object gives error ``missing``.
    """
    pending = episodes.where(is_pending_transcription()).select(
        "id", F.concat(F.lit(root), F.col("id")).alias("path")
    )
    found = files.select("path", "content").join(pending, "path").select("id", "content")
    # What is missing shows in the names alone, so the bytes take part in one join only.
    missing = pending.join(files.select("path"), "path", "left_anti").select("id", F.lit(None).cast("binary").alias("content"))
    return found.unionByName(missing).select(
        "id", "content", F.when(F.col("content").isNull(), F.lit("missing")).alias("error")
    )
