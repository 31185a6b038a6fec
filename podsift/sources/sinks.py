"""Writers: append-only catalogue tables and the debug echo of events.

The catalogue keeps three append-only logs (new episodes, download outcomes,
transcript updates); the current view is a join of the index with the latest
log row per id.  Appends go to new files, so a rerun or a retried task never
rewrites what others read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podsift.session import scratch_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the cluster's shared folder and read again.

    What follows starts from the written table, also when an executor is lost.
    """
    path = scratch_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def append_table(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> None:
    """Append rows to a table folder."""
    df.write.format(fmt).options(**options).mode("append").save(path)


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a snapshot table, replacing an earlier snapshot at the same path."""
    df.write.format(fmt).mode("overwrite").save(path)


def echo_events(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write every row as one JSON line to a second, debug output."""
    df.select(F.to_json(F.struct("*")).alias("value")).write.mode(mode).text(path)
