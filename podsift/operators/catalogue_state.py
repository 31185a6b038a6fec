"""What the download and transcription logs add up to, folded in version by version.

A version is made from the one before and the log rows that came since.  Only
episodes whose state changed are written.  Rows may come late: an episode keeps the
outcome of the largest run, whenever its row arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podsift.functions.state import effective_transcript
from podsift.sources.keyed import KeyedTable

STATE = (
    "id string, download struct<run_id:bigint,downloaded:boolean>, "
    "transcript struct<run_id:bigint,text:string>, changed_in bigint"
)


class CatalogueState:
    """The download and transcript state of every episode, in versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, root, STATE)

    def start(self, episodes: DataFrame) -> int:
        """The first version: nothing is downloaded or transcribed."""
        columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in self.table.read().schema[1:]]
        return self.table.upsert(episodes.select("id").distinct().select("id", *columns))

    def fold(self, downloads: DataFrame, transcripts: DataFrame) -> int:
        """Take in new rows of both logs; rows of unknown episodes change nothing."""
        done = downloads.groupBy("id").agg(F.max(F.struct("run_id", "downloaded")).alias("new_download"))
        text = F.struct("run_id", effective_transcript("transcription").alias("text"))
        said = transcripts.where(F.col("status") == 0).groupBy("id").agg(F.max(text).alias("new_transcript"))
        number = self.table.folder.latest() + 1
        news = self.table.read().join(done.join(said, "id", "full"), "id")
        merged = news.select(
            "id",
            "download",
            "transcript",
            "changed_in",
            F.greatest("download", "new_download").alias("next_download"),
            F.greatest("transcript", "new_transcript").alias("next_transcript"),
        )
        was, now = (F.coalesce(F.col(f"{c}.downloaded"), F.lit(False)) for c in ("download", "next_download"))
        same_text = F.col("transcript.text").eqNullSafe(F.col("next_transcript.text"))
        differs = (was != now) | ~same_text
        newer = ~F.col("download").eqNullSafe(F.col("next_download")) | ~F.col("transcript").eqNullSafe(
            F.col("next_transcript")
        )
        return self.table.upsert(
            merged.where(newer).select(
                "id",
                F.col("next_download").alias("download"),
                F.col("next_transcript").alias("transcript"),
                F.when(differs, F.lit(number)).otherwise(F.col("changed_in")).cast("bigint").alias("changed_in"),
            )
        )

    def episodes(self, version: int | None = None) -> DataFrame:
        """(id, downloaded, transcription) as of a version."""
        return self.table.read(version).select(
            "id",
            F.coalesce("download.downloaded", F.lit(False)).alias("downloaded"),
            F.col("transcript.text").alias("transcription"),
        )

    def summary(self, version: int) -> DataFrame:
        """One row: downloaded and transcribed episodes, and how many changed in this version."""
        return self.table.read(version).agg(
            F.count_if(F.coalesce("download.downloaded", F.lit(False))).alias("downloaded"),
            F.count_if(F.col("transcript.text").isNotNull()).alias("transcribed"),
            F.count_if(F.coalesce(F.col("changed_in") == version, F.lit(False))).alias("changed"),
        )
