"""Laws that tie jobs together, checked on the sf0.01 catalogue."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from podsift.plans import jobs, reports
from podsift.tables import read_table


def test_poll_yield_adds_up_to_ingest(spark, sf001):
    new = reports.poll_yield(spark, sf001).agg(F.sum("new_ids")).first()[0]
    assert new == jobs.ingest_feeds(spark, sf001).count() == reports.new_episodes(spark, sf001).count()


def test_feed_health_counts_add_up(spark, sf001):
    for r in reports.feed_health(spark, sf001).collect():
        assert r.polls == r.accepted + r.fetch_error + r.unknown_format + r.malformed_xml + r.missing_tag


def test_current_episodes_keeps_rows_and_fields(spark, sf001):
    cur = jobs.current_episodes(spark, sf001)
    base = reports._t(spark, sf001, "episodes")
    assert cur.count() == base.count()
    joined = cur.alias("c").join(base.alias("b"), "id")
    assert joined.where(~F.col("c.title").eqNullSafe(F.col("b.title"))).count() == 0
    assert cur.where(F.col("transcription") == "null").count() == 0


def test_pending_downloads_ignore_the_flag(spark, sf001):
    pending = {r.id for r in reports.pending_downloads(spark, sf001).collect()}
    stored = {r.id for r in reports.list_objects(spark, sf001).collect()}
    assert not pending & stored


def test_ingest_happens_whole_and_once(spark, sf0001, tmp_path, monkeypatch):
    ws = jobs.Workspace(spark, str(tmp_path))
    polls, index = (read_table(spark, sf0001, name) for name in ("feed_bodies", "episodes"))

    def written():
        echoes = [f"{ws.ingested.root}/{folder}/echo" for folder in ws.ingested.published().values()]
        echoed = spark.read.text(echoes).count() if echoes else 0
        return [ws.episodes_added().count(), ws.polls().where("reason IS NOT NULL").count(), echoed]

    with monkeypatch.context() as broken:
        broken.setattr(ws.ingested, "publish", lambda folder: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.ingest_feeds_into(polls, index, ws)
    assert written() == [0, 0, 0]
    half = polls.where("poll_id % 2 = 0")
    added = jobs.ingest_feeds_into(half, index, ws).count() + jobs.ingest_feeds_into(polls, index, ws).count()
    before = written()
    assert before == [added, reports.feeds.rejected_feeds(polls).count(), reports.feeds.feed_item_events(polls).count()]
    assert added == reports.new_episodes(spark, sf0001).count() > 0
    assert jobs.ingest_feeds_into(polls, index, ws).count() == 0
    assert written() == before
