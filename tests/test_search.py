"""Search: BM25 on a hand-checked corpus, laws of the postings."""

from __future__ import annotations

from pyspark.sql import functions as F

from podsift.operators import search

EPISODES = "id string, feed string, title string, published timestamp, audiourl string, transcription string"


def corpus(spark):
    rows = [
        ("1", "f", "t1", None, None, "The cold case went cold"),
        ("2", "f", "t2", None, None, "A cold morning"),
        ("3", "f", "t3", None, None, "Case closed"),
        ("4", "f", "t4", None, None, "Nothing here"),
        ("5", "f", "t5", None, None, None),
        ("6", "f", "t6", None, None, ""),
        ("7", "f", "t7", None, None, "null"),
        ("8", "f", "t8", None, None, "?!"),
    ]
    return spark.createDataFrame(rows, EPISODES)


def test_bm25_scores(spark):
    got = {r.id: r.score for r in search.bm25_scores(spark, corpus(spark), "Cold CASE?").collect()}
    assert got == {"1": 1.347207, "3": 0.802591, "2": 0.693147}
    assert search.bm25_scores(spark, corpus(spark), "?? !!").count() == 0
    matched = {r.id: r.matched for r in search.match_transcripts(spark, corpus(spark), "cold case cold").collect()}
    assert matched == {"1": 2, "2": 1, "3": 1}


def test_words_outside_a_query_are_not_shuffled(spark):
    plan = search.bm25_scores(spark, corpus(spark), "cold case")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_top_k_order_and_fields(spark):
    top = search.search_top_k(spark, corpus(spark), "cold case", k=2).orderBy("rank").collect()
    assert [(r.rank, r.id, r.title) for r in top] == [(1, "1", "t1"), (2, "3", "t3")]


def test_search_log_replays_each_request(spark):
    log = spark.createDataFrame(
        [(1, "cold case"), (2, "COLD  case"), (3, None), (4, "..."), (5, "morning")], "query_id long, q string"
    )
    hits = search.search_log_top_hits(log, corpus(spark), k=10).collect()
    by_q = {}
    for r in hits:
        by_q.setdefault(r.query_id, []).append((r.rank, r.id, r.score))
    assert sorted(by_q[1]) == sorted(by_q[2]) == [(1, "1", 1.347207), (2, "3", 0.802591), (3, "2", 0.693147)]
    assert [x[1] for x in by_q[5]] == ["2"]
    assert 3 not in by_q and 4 not in by_q


def test_postings_laws(spark):
    post = search.term_postings(corpus(spark))
    per_doc = post.groupBy("id").agg(F.sum("tf").alias("s"), F.first("dl").alias("dl")).collect()
    assert all(r.s == r.dl for r in per_doc)
    assert {r.id for r in per_doc} == {"1", "2", "3", "4"}
    stats = search.term_statistics(corpus(spark)).where("term = 'cold'").first()
    assert (stats.df, stats.cf, stats.n_docs, stats.avgdl) == (2, 3, 4, 3.0)
