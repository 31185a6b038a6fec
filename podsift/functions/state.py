"""The transcription state of an episode row.

A transcript is missing when it is NULL or the legacy string ``"null"``; an
empty string is a finished transcript of silent audio.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def effective_transcript(col: Column | str = "transcription") -> Column:
    """The transcript with the legacy ``"null"`` spelling read as NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(c, F.lit("null"))


def has_transcript(col: Column | str = "transcription") -> Column:
    """True when the episode has a finished transcript, empty included.

    Written as plain comparisons so that a scan can push it down.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != F.lit("null"))


def lacks_transcript(col: Column | str = "transcription") -> Column:
    """True when the transcript is NULL or the legacy string ``"null"``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == F.lit("null"))


def is_pending_transcription(
    downloaded: Column | str = "downloaded", transcription: Column | str = "transcription"
) -> Column:
    """Downloaded and still without a transcript; a NULL flag is not downloaded.

    A NULL flag makes the whole condition NULL, which a filter or a
    conditional count treats as false.
    """
    d = F.col(downloaded) if isinstance(downloaded, str) else downloaded
    return (d == F.lit(True)) & lacks_transcript(transcription)
