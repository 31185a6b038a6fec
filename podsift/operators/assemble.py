"""Putting recognised pieces back together, in order.

Pieces of one file or episode are gathered with their number and sorted, so
the text never depends on how rows were shuffled.  A file's piece list is
bounded by its length, not by the size of the catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIXED_CHUNK_FAILURE = "no_transcription_available"
SEGMENT_FAILURE = "<inaudible>"


def _ordered_text(marker: str) -> Column:
    piece = F.when(F.col("ok"), F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"\s+", " "))).otherwise(
        F.lit(marker)
    )
    pieces = F.array_sort(F.collect_list(F.struct(F.col("chunk_no"), piece.alias("t"))))
    words = F.filter(F.transform(pieces, lambda p: p["t"]), lambda t: t != "")
    return F.array_join(words, " ")


def assemble_transcripts(chunk_texts: DataFrame, key: str = "path") -> DataFrame:
    """(key, transcriptions): chunk texts in chunk order, failures marked."""
    return chunk_texts.groupBy(key).agg(_ordered_text(FIXED_CHUNK_FAILURE).alias("transcriptions"))


def assemble_segments(segment_texts: DataFrame, decoded_keys: DataFrame, key: str = "id") -> DataFrame:
    """(key, transcription) for every decoded key; no segments gives ``""``."""
    text = segment_texts.groupBy(key).agg(_ordered_text(SEGMENT_FAILURE).alias("transcription"))
    return decoded_keys.select(key).distinct().join(text, key, "left").select(
        key, F.coalesce("transcription", F.lit("")).alias("transcription")
    )
