"""Keyed state kept current as run logs arrive.

Download outcomes and transcript updates are folded into one row per episode
by Structured Streaming aggregations, whose state lives in the checkpoint;
every micro-batch writes the keys it changed as a change set.  The search
index is kept current the same way: a revised transcript replaces all
postings of its episode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podsift.functions.state import effective_transcript
from podsift.operators.search import term_postings
from podsift.streaming.tables import current_state, init_state, read_stream, run_available, write_change_set

DOWNLOAD_STATE = "id string, downloaded boolean, run_id bigint, error string, attempts bigint"
TRANSCRIPT_STATE = "id string, transcription string, run_id bigint, failures bigint"
DOC_VERSIONS = "id string, transcription string, run_id bigint"
POSTINGS = "term string, id string, tf bigint, dl int"


def download_state_updates(downloads: DataFrame) -> DataFrame:
    """Latest run, its outcome (a success wins) and error, and attempts per id.

    The smallest (-run_id, not downloaded, error is NULL, error) picks the
    latest run, a success within it if any, else its smallest error.
    """
    pick = F.min(
        F.struct(
            (-F.col("run_id")).alias("neg_run"),
            (~F.col("downloaded")).alias("failed"),
            F.col("error").isNull().alias("no_error"),
            F.col("error").alias("error"),
        )
    )
    agg = downloads.groupBy("id").agg(pick.alias("p"), F.count(F.lit(1)).alias("attempts"))
    return agg.select(
        "id",
        (~F.col("p.failed")).alias("downloaded"),
        (-F.col("p.neg_run")).alias("run_id"),
        F.when(F.col("p.failed"), F.col("p.error")).alias("error"),
        "attempts",
    )


def transcript_state_updates(transcripts: DataFrame) -> DataFrame:
    """Latest successful text (largest run) and the failure count per id."""
    ok = F.when(F.col("status") == 0, F.struct("run_id", "transcription"))
    agg = transcripts.groupBy("id").agg(
        F.max(ok).alias("last"), F.count_if(F.col("status") == 1).alias("failures")
    )
    return agg.select(
        "id",
        effective_transcript(F.col("last.transcription")).alias("transcription"),
        F.col("last.run_id").alias("run_id"),
        "failures",
    )


def _keyed_state_stream(
    spark: SparkSession, source: DataFrame, state_path: str, checkpoint: str
) -> None:
    writer = source.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_change_set(batch, batch_id, state_path)
    )
    run_available(writer, checkpoint)


def download_state_stream(
    spark: SparkSession, tables_dir: str, state_path: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Fold the download log into the latest outcome per episode; return the state."""
    init_state(spark, state_path, DOWNLOAD_STATE)
    source = download_state_updates(read_stream(spark, tables_dir, "downloads", max_files_per_trigger))
    _keyed_state_stream(spark, source, state_path, checkpoint)
    return current_state(spark, state_path, DOWNLOAD_STATE, ["id"])


def transcript_state_stream(
    spark: SparkSession, tables_dir: str, state_path: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Fold the transcript log into the latest text and failures per episode."""
    init_state(spark, state_path, TRANSCRIPT_STATE)
    source = transcript_state_updates(read_stream(spark, tables_dir, "transcripts", max_files_per_trigger))
    _keyed_state_stream(spark, source, state_path, checkpoint)
    return current_state(spark, state_path, TRANSCRIPT_STATE, ["id"])


def postings_stream(
    spark: SparkSession, tables_dir: str, state_path: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep postings of every episode's current transcript; return the index.

    Each micro-batch writes the new current text of the episodes it changed
    and their postings, tagged with the batch; an episode's postings are
    those of its newest version, so a revision replaces all older ones and a
    text without tokens leaves none.
    """
    init_state(spark, f"{state_path}/versions", DOC_VERSIONS)
    init_state(spark, f"{state_path}/postings", POSTINGS)
    logs = read_stream(spark, tables_dir, "transcripts", max_files_per_trigger)
    ok = F.when(F.col("status") == 0, F.struct("run_id", "transcription"))
    current = logs.groupBy("id").agg(F.max(ok).alias("last")).where(F.col("last").isNotNull()).select(
        "id",
        effective_transcript(F.col("last.transcription")).alias("transcription"),
        F.col("last.run_id").alias("run_id"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_change_set(batch, batch_id, f"{state_path}/versions")
        write_change_set(term_postings(batch), batch_id, f"{state_path}/postings")

    writer = current.writeStream.outputMode("update").foreachBatch(write)
    run_available(writer, checkpoint)
    return postings_view(spark, state_path)


def postings_view(spark: SparkSession, state_path: str) -> DataFrame:
    """The postings of each episode's newest transcript version."""
    versions = spark.read.schema(DOC_VERSIONS + ", batch_id long").parquet(f"{state_path}/versions")
    newest = versions.groupBy("id").agg(F.max("batch_id").alias("batch_id"))
    postings = spark.read.schema(POSTINGS + ", batch_id long").parquet(f"{state_path}/postings")
    return postings.join(newest, ["id", "batch_id"]).select("term", "id", "tf", "dl")
