"""Numbering the rows of large tables without sorting them in one task."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podsift.sources.sinks import stored


def joined(rows: DataFrame, more: DataFrame, *names: str) -> DataFrame:
    """Inner join on ``names``, null being equal to null."""
    keys = {name: f"_same_{name}" for name in names}
    matched = reduce(and_, (F.col(name).eqNullSafe(F.col(same)) for name, same in keys.items()))
    return rows.join(more.withColumnsRenamed(keys), matched).drop(*keys.values())


def numbered(rows: DataFrame, order: list[Column], groups: list[str] | None = None) -> DataFrame:
    """``rows`` with each one's ``position`` in its group, from 0, and the group's ``size``.

    Rows are sorted in ranges, so a large group is dealt over many tasks; where a
    range begins is counted from one row for each range and group.
    """
    groups = groups or []
    ordered = rows.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
    placed = stored(ordered.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("_range", F.shiftright("_at", 33))
    parts = placed.groupBy(*groups, "_range").agg(F.min("_at").alias("first"), F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy(*(groups or [F.lit(0)]))
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        *groups,
        "_range",
        (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("_shift"),
        F.sum("rows").over(whole).alias("size"),
    )
    position = (F.col("_at") + F.col("_shift")).alias("position")
    return joined(placed, parts, *groups, "_range").select(*rows.columns, position, "size")
