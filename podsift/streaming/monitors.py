"""Hourly monitors fed by streams, counting every row however late it lands.

Both are streaming aggregations in update mode with no watermark: a late
row updates its hour's counts instead of being dropped.  The state is one row
per (feed, hour) or per (hour, normalised query).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podsift.functions.text import normalized_query
from podsift.operators.feeds import fetch_ok
from podsift.streaming.tables import current_state, init_state, read_stream, run_available, write_change_set

FEED_HOURS = "feed string, hour timestamp, polls bigint, failed bigint"
QUERY_HOURS = "hour timestamp, query string, requests bigint"


def feed_failure_counts(polls: DataFrame) -> DataFrame:
    failed = ~fetch_ok(F.col("status"), F.col("body"))
    return polls.groupBy("feed", F.date_trunc("hour", "fetched_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("polls"), F.count_if(F.coalesce(failed, F.lit(True))).alias("failed")
    )


def feed_failures_hourly(
    spark: SparkSession, tables_dir: str, state_path: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Polls and failed polls per feed and UTC hour."""
    init_state(spark, state_path, FEED_HOURS)
    counts = feed_failure_counts(read_stream(spark, tables_dir, "feed_bodies", max_files_per_trigger))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda b, i: write_change_set(b, i, state_path)
    )
    run_available(writer, checkpoint)
    return current_state(spark, state_path, FEED_HOURS, ["feed", "hour"])


def search_requests_hourly(
    spark: SparkSession, tables_dir: str, state_path: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Requests, empty requests and distinct normalised queries per UTC hour.

    The stream keeps a count per (hour, query), the empty query being NULL;
    an hour's figures are sums and counts over its keys.
    """
    init_state(spark, state_path, QUERY_HOURS)
    searches = read_stream(spark, tables_dir, "searches", max_files_per_trigger)
    counts = searches.groupBy(
        F.date_trunc("hour", "asked_at").alias("hour"), normalized_query("q").alias("query")
    ).agg(F.count(F.lit(1)).alias("requests"))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda b, i: write_change_set(b, i, state_path)
    )
    run_available(writer, checkpoint)
    keys = current_state(spark, state_path, QUERY_HOURS, ["hour", "query"])
    return keys.groupBy("hour").agg(
        F.sum("requests").alias("requests"),
        F.coalesce(F.sum(F.when(F.col("query").isNull(), F.col("requests"))), F.lit(0)).cast("long").alias("empty"),
        F.count("query").alias("distinct_queries"),
    )
