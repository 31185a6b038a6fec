"""Catalogue reports: each function reads a catalogue folder and returns a DataFrame.

A catalogue folder holds one Parquet dataset per table (see ``podsift.tables``).
These jobs only read; the ones that write are in ``podsift.plans.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podsift.operators import catalog, feeds, graph, search, sketches, stats
from podsift.session import use_utc
from podsift.tables import read_table

# The query answered when none is given: the catalogue's most asked search.
DEFAULT_QUERY = "quairkwospean"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


# --- the audio store and the episode index -------------------------------------------------

def list_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored episode audio, as a non-recursive listing of the store sees it."""
    return catalog.store_listing(_t(spark, tables_dir, "stored_objects"))


def pending_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes with an audio URL whose audio is not stored yet."""
    return catalog.pending_downloads(_t(spark, tables_dir, "episodes"), _t(spark, tables_dir, "stored_objects"))


def pending_transcriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloaded episodes still waiting for a transcript."""
    return catalog.pending_transcriptions(_t(spark, tables_dir, "episodes"))


def reconcile_download_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes whose downloaded flag disagrees with the audio store."""
    return catalog.reconcile_download_flags(
        _t(spark, tables_dir, "episodes"), _t(spark, tables_dir, "stored_objects")
    )


def backlog_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: catalogue size and outstanding work."""
    return catalog.backlog_by_feed(_t(spark, tables_dir, "episodes"), _t(spark, tables_dir, "stored_objects"))


def storage_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store usage per feed, orphan objects under feed NULL."""
    return stats.storage_by_feed(_t(spark, tables_dir, "stored_objects"), _t(spark, tables_dir, "episodes"))


def duplicate_episode_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes republished under a new date or guid, grouped by shared guid or audio URL."""
    return graph.duplicate_episode_groups(spark, _t(spark, tables_dir, "episodes"))


# --- dashboards and run logs ---------------------------------------------------------------

def episode_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes, downloaded and transcribed per feed and month, last ten years."""
    return stats.episode_stats(_t(spark, tables_dir, "episodes"))


def inactive_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feeds with no episode in the year before the reference date."""
    return stats.inactive_feeds(_t(spark, tables_dir, "episodes"))


def discovery_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: delay between publication and first sight."""
    return stats.discovery_delay(_t(spark, tables_dir, "episodes"))


def download_failures_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download reliability per audio host."""
    return stats.download_failures_by_host(_t(spark, tables_dir, "downloads"), _t(spark, tables_dir, "episodes"))


def repeated_download_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes whose download failed in three or more runs and never succeeded."""
    return stats.repeated_download_failures(_t(spark, tables_dir, "downloads"), _t(spark, tables_dir, "episodes"))


def transcript_coverage_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and month of publication: the share of episodes with a finished transcript."""
    return stats.transcript_coverage_by_month(_t(spark, tables_dir, "episodes"))


def transcription_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transcription run: updates, failures, ids and unknown ids."""
    return stats.transcription_run_summary(_t(spark, tables_dir, "transcripts"), _t(spark, tables_dir, "episodes"))


# --- feeds ---------------------------------------------------------------------------------

def feed_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned feed list with its polling interval."""
    return feeds.feed_list(_t(spark, tables_dir, "feed_urls"))


def rejected_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls that cannot be used, with the first reason."""
    return feeds.rejected_feeds(_t(spark, tables_dir, "feed_bodies"))


def feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: how its polls went."""
    return feeds.feed_health(_t(spark, tables_dir, "feed_bodies"))


def feed_list_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed feeds never usable and polled feeds missing from the list."""
    return feeds.feed_list_drift(_t(spark, tables_dir, "feed_urls"), _t(spark, tables_dir, "feed_bodies"))


def cross_posted_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes carried by more than one feed."""
    return feeds.cross_posted_episodes(feeds.feed_items(_t(spark, tables_dir, "feed_bodies")))


def edited_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes whose title changed between polls."""
    return feeds.edited_items(feeds.feed_items(_t(spark, tables_dir, "feed_bodies")))


def poll_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted poll: items and never-seen episodes."""
    return feeds.poll_yield(_t(spark, tables_dir, "feed_bodies"), _t(spark, tables_dir, "episodes"))


def approx_unique_items_per_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: item events versus estimated distinct episodes."""
    return feeds.approx_unique_items_per_feed(feeds.feed_items(_t(spark, tables_dir, "feed_bodies")))


def new_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes the feed polls would add to the index, first version winning."""
    items = feeds.feed_items(_t(spark, tables_dir, "feed_bodies"))
    return catalog.insert_new_episodes(items, _t(spark, tables_dir, "episodes"))


# --- search --------------------------------------------------------------------------------

def term_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search index: (term, id, tf, dl)."""
    return search.term_postings(_t(spark, tables_dir, "episodes"))


def term_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document and collection frequency per term, with corpus size and mean length."""
    return search.term_statistics(_t(spark, tables_dir, "episodes"))


def match_transcripts(spark: SparkSession, tables_dir: str, q: str = DEFAULT_QUERY) -> DataFrame:
    """Episodes whose transcript holds a query word."""
    return search.match_transcripts(spark, _t(spark, tables_dir, "episodes"), q)


def bm25_scores(spark: SparkSession, tables_dir: str, q: str = DEFAULT_QUERY) -> DataFrame:
    """BM25 score of every matching episode."""
    return search.bm25_scores(spark, _t(spark, tables_dir, "episodes"), q)


def search_episodes(spark: SparkSession, tables_dir: str, q: str = DEFAULT_QUERY, k: int = 10) -> DataFrame:
    """The ten best episodes for a query, with the fields a result page shows."""
    return search.search_top_k(spark, _t(spark, tables_dir, "episodes"), q, k)


def search_log_top_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top ten hits of every logged search request."""
    return search.search_log_top_hits(_t(spark, tables_dir, "searches"), _t(spark, tables_dir, "episodes"))


def query_log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, times and matching episodes per normalised query."""
    return search.query_log_summary(_t(spark, tables_dir, "searches"), _t(spark, tables_dir, "episodes"))


def approx_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred terms found in the most transcripts."""
    return sketches.approx_top_terms(_t(spark, tables_dir, "episodes"))


def approx_distinct_terms_per_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated vocabulary size per feed."""
    return sketches.approx_distinct_terms_per_feed(_t(spark, tables_dir, "episodes"))


def approx_transcript_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile transcript length per feed."""
    return sketches.approx_transcript_length_quantiles(_t(spark, tables_dir, "episodes"))
