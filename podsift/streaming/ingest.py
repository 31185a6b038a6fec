"""Continuous ingestion: landed feed polls to new episodes, each kept once.

Feeds replay their back catalogue on every poll, so a watermark on the
publication date would drop real episodes and ``dropDuplicates`` without
one would keep state forever.  Instead every micro-batch anti-joins its
first occurrences against the index and the rows earlier batches appended.
Each batch writes its own folder with ``overwrite`` and ignores its own
earlier attempt when it looks for known ids, so a replay after a failure
writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podsift.operators import catalog, feeds
from podsift.sources.sinks import echo_events
from podsift.streaming.tables import init_state, read_stream, run_available
from podsift.tables import SCHEMAS


def _appended(spark: SparkSession, path: str, before_batch: int) -> DataFrame:
    rows = spark.read.schema(SCHEMAS["episodes"] + ", batch_id long").parquet(path)
    return rows.where(F.col("batch_id") < before_batch).select("id")


def ingest_batch(
    spark: SparkSession,
    polls: DataFrame,
    batch_id: int,
    index: DataFrame,
    out_path: str,
    rejected_path: str,
    echo_path: str,
) -> None:
    """Ingest one micro-batch of landed polls, each body parsed once for all three outputs."""
    parsed = feeds.parsed_polls(polls).persist()
    try:
        items = feeds.items_of(parsed)
        known = index.select("id").unionByName(_appended(spark, out_path, batch_id))
        new = catalog.insert_new_episodes(items, known)
        new.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{out_path}/batch_id={batch_id}"
        )
        rejected = parsed.where(F.col("reason").isNotNull()).drop("items")
        rejected.write.mode("overwrite").parquet(f"{rejected_path}/batch_id={batch_id}")
        echo_events(items, f"{echo_path}/batch_id={batch_id}", mode="overwrite")
    finally:
        parsed.unpersist()


def ingest_stream(
    spark: SparkSession,
    tables_dir: str,
    out_path: str,
    rejected_path: str,
    echo_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run ingestion over all landed polls; return the episodes it appended."""
    from podsift.tables import read_table

    index = read_table(spark, tables_dir, "episodes")
    init_state(spark, out_path, SCHEMAS["episodes"])
    source = read_stream(spark, tables_dir, "feed_bodies", max_files_per_trigger)
    writer = source.writeStream.foreachBatch(
        lambda b, i: ingest_batch(spark, b, i, index, out_path, rejected_path, echo_path)
    )
    run_available(writer, checkpoint)
    return appended_episodes(spark, out_path)


def appended_episodes(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["episodes"] + ", batch_id long").parquet(out_path).drop("batch_id")
