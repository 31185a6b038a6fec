"""Streams over catalogue tables and keyed state tables built from them.

A keyed state table is a folder of change sets, one per micro-batch, each
written whole with ``overwrite`` under ``batch_id=<n>``: a replayed batch
replaces its own change set, so a restart from the checkpoint neither loses
nor repeats rows.  The current state is the newest row of each key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podsift.tables import SCHEMAS, table_path


def read_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A catalogue table as a stream of its files, in arrival order."""
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        # A table stored as one file: stream its folder, filtered to that name.
        folder, file_name = os.path.split(local)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def write_change_set(batch: DataFrame, batch_id: int, state_path: str) -> None:
    """Write one micro-batch's changed rows as its own, replaceable change set."""
    batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
        f"{state_path}/batch_id={batch_id}"
    )


def init_state(spark: SparkSession, state_path: str, schema: str) -> None:
    """Create an empty change set -1, so the state reads before any batch ran."""
    spark.createDataFrame([], schema).withColumn("batch_id", F.lit(-1).cast("long")).write.mode(
        "overwrite"
    ).parquet(f"{state_path}/batch_id=-1")


def current_state(spark: SparkSession, state_path: str, schema: str, keys: list[str]) -> DataFrame:
    """The newest row of every key across all change sets."""
    changes = spark.read.schema(schema + ", batch_id long").parquet(state_path)
    newest = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return (
        changes.withColumn("_n", F.row_number().over(newest))
        .where(F.col("_n") == 1)
        .drop("_n", "batch_id")
    )


def run_available(query_builder, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
