"""Partitioning helpers for CPU-heavy row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Deal rows over at least as many tasks as the cluster runs at once.

    Parsing, tokenising and decoding cost CPU per row, but a small table is read in
    few pieces.  An input whose estimated size fills a scan of all cores is left
    alone, so a large table pays no extra shuffle.  The estimate comes from the plan;
    nothing runs for it.
    """
    spark = df.sparkSession
    want = spark.sparkContext.defaultParallelism
    conf = spark._jsparkSession.sessionState().conf()
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return df if size >= want * conf.filesMaxPartitionBytes() else df.repartition(want)


def cluster(df: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Hash-partition by ``keys`` into a fixed number of partitions.

    The count is the largest of the session's shuffle partitions, the default
    parallelism and ``at_least``, and it is kept as given: CPU-heavy work after
    this shuffle is not merged into a few tasks because its bytes are small.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), spark.sparkContext.defaultParallelism, at_least)
    return df.repartition(n, *keys)
