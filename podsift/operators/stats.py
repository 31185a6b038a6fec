"""Dashboard and operations figures over the catalogue and its run logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podsift.functions.state import has_transcript
from podsift.functions.urls import url_host
from podsift.operators.catalog import STORE_ROOT, store_listing

# The dashboards' reference date: the end of the catalogue's current year.
AS_OF = dt.datetime(2026, 12, 31, 0, 0, 0)


def _ts(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def years_before(as_of: dt.datetime, years: int) -> dt.datetime:
    """The same wall time ``years`` calendar years earlier (29 Feb -> 28 Feb)."""
    try:
        return as_of.replace(year=as_of.year - years)
    except ValueError:
        return as_of.replace(year=as_of.year - years, day=28)


def in_time_range(col: Column | str, as_of: dt.datetime = AS_OF, years: int = 10) -> Column:
    """``col`` lies in [as_of - years calendar years, as_of], ends included."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(_ts(years_before(as_of, years)), _ts(as_of))


def episode_stats(episodes: DataFrame, as_of: dt.datetime = AS_OF, years: int = 10) -> DataFrame:
    """Episodes, downloaded and transcribed per feed and UTC month of publication."""
    return (
        episodes.where(in_time_range("published", as_of, years))
        .groupBy("feed", F.date_trunc("month", "published").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("episodes"),
            F.count_if(F.col("downloaded")).alias("downloaded"),
            F.count_if(has_transcript()).alias("transcribed"),
        )
    )


def storage_by_feed(objects: DataFrame, episodes: DataFrame, root: str = STORE_ROOT) -> DataFrame:
    """Store usage per feed; objects of no known episode are under feed NULL."""
    listing = store_listing(objects, root)
    return (
        listing.join(episodes.select("id", "feed"), "id", "left")
        .groupBy("feed")
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.sum("length").alias("bytes"),
            F.max("modificationTime").alias("last_modified"),
        )
    )


def inactive_feeds(episodes: DataFrame, as_of: dt.datetime = AS_OF, days: int = 365) -> DataFrame:
    """Feeds with no episode published in the ``days`` before ``as_of``."""
    end = _ts(as_of)
    per_feed = episodes.groupBy("feed").agg(
        F.count(F.lit(1)).alias("episodes"), F.max("published").alias("last_published")
    )
    cutoff = F.unix_micros(end) - F.lit(days * 86_400_000_000)
    idle = (F.unix_micros(end) - F.unix_micros("last_published")).cast("long")
    return per_feed.where(
        F.col("last_published").isNull() | (F.unix_micros("last_published") < cutoff)
    ).select(
        "feed",
        "episodes",
        "last_published",
        (idle / F.lit(86_400_000_000)).cast("long").alias("idle_days"),
    )


def lower_median_by(values: DataFrame, key: str, value: str) -> DataFrame:
    """Exact lower median of ``value`` per ``key``: the element at position
    floor((n-1)/2) of the sorted values.

    Values are first counted per (key, value), so the window that finds the
    position holds distinct values only and spills like any sort.
    """
    counted = values.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wall = Window.partitionBy(key)
    ranked = counted.withColumns({"_cum": F.sum("_c").over(w), "_n": F.sum("_c").over(wall)})
    target = F.floor((F.col("_n") - 1) / 2)
    # The first value whose cumulative count passes the target position.
    hit = ranked.where((F.col("_cum") - F.col("_c") <= target) & (F.col("_cum") > target))
    return hit.select(key, F.col(value).alias("median"))


def discovery_delay(episodes: DataFrame) -> DataFrame:
    """Per feed: how long after publication episodes were first seen."""
    delays = episodes.where(F.col("published").isNotNull()).select(
        "feed",
        ((F.unix_micros("fetched_at") - F.unix_micros("published")) / F.lit(1_000_000)).cast("long").alias("delay"),
    )
    summary = delays.groupBy("feed").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("delay").alias("max_delay_s"),
        (F.count_if(F.col("delay") > 86400) / F.count(F.lit(1))).alias("late_share"),
    )
    median = lower_median_by(delays, "feed", "delay").withColumnRenamed("median", "median_delay_s")
    return summary.join(median, "feed").select("feed", "n", "median_delay_s", "max_delay_s", "late_share")


def download_failures_by_host(downloads: DataFrame, episodes: DataFrame) -> DataFrame:
    """Download attempts, failures, episodes and the commonest error per host."""
    attempts = downloads.join(episodes.select("id", "audiourl"), "id").withColumn("host", url_host("audiourl"))
    totals = attempts.groupBy("host").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~F.col("downloaded")).alias("failures"),
        F.count_distinct("id").alias("episodes"),
    )
    errors = (
        attempts.where(~F.col("downloaded") & F.col("error").isNotNull() & (F.col("error") != ""))
        .groupBy("host", "error")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("host")
        .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("error"))).alias("top"))
        .select("host", F.col("top.error").alias("top_error"))
    )
    return totals.join(errors, totals["host"].eqNullSafe(errors["host"]), "left").select(
        totals["host"], "attempts", "failures", "episodes", "top_error"
    )


def repeated_download_failures(downloads: DataFrame, episodes: DataFrame, min_runs: int = 3) -> DataFrame:
    """Episodes that failed in at least ``min_runs`` runs and never succeeded."""
    per_run = downloads.groupBy("id", "run_id").agg(
        F.bool_or("downloaded").alias("ok"),
        F.min(F.when(~F.col("downloaded"), F.col("error"))).alias("err"),
    )
    per_id = per_run.groupBy("id").agg(
        F.bool_or("ok").alias("ever_ok"),
        F.count(F.lit(1)).alias("failed_runs"),
        F.max(F.struct("run_id", "err")).alias("last"),
    )
    bad = per_id.where(~F.col("ever_ok") & (F.col("failed_runs") >= min_runs)).select(
        "id", "failed_runs", F.col("last.run_id").alias("last_run"), F.col("last.err").alias("last_error")
    )
    return bad.join(episodes.select("id", "audiourl"), "id").select(
        "id", "audiourl", "failed_runs", "last_run", "last_error"
    )


def transcription_run_summary(transcripts: DataFrame, episodes: DataFrame) -> DataFrame:
    """Per run: updates, failures, distinct ids and distinct unknown ids."""
    per_run = transcripts.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("updates"), F.count_if(F.col("status") == 1).alias("failures")
    )
    run_ids = transcripts.select("run_id", "id").distinct()
    known = episodes.select("id").withColumn("_known", F.lit(True))
    ids = (
        run_ids.join(known, "id", "left")
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("ids"),
            F.count_if(F.col("_known").isNull()).alias("unknown_ids"),
        )
    )
    return per_run.join(ids, "run_id").select("run_id", "updates", "failures", "ids", "unknown_ids")


def transcript_coverage_by_month(episodes: DataFrame) -> DataFrame:
    """Per feed and UTC month of publication: episodes, transcribed ones and their share."""
    month = F.date_trunc("month", "published").alias("month")
    counted = episodes.where(F.col("published").isNotNull()).groupBy("feed", month).agg(
        F.count(F.lit(1)).alias("episodes"), F.count_if(has_transcript()).alias("transcribed")
    )
    return counted.withColumn("share", F.col("transcribed") / F.col("episodes"))
