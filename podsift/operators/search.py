"""Full-text search over transcripts: postings, corpus statistics and BM25.

The corpus is every episode with at least one token in its transcript (the
legacy ``"null"`` spelling counts as no transcript).  A token is a maximal
run of Unicode letters or digits of the lower-cased text.  Queries follow the
same rule; their terms are ORed and a repeated query term counts each time.

A single query's terms are known to every task, so other words never leave it.  The
queries of a log are scored together, a group of transcripts at a time
(``podsift.operators.many_queries``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podsift.functions.state import effective_transcript, has_transcript
from podsift.functions.text import normalized_query, tokens, word_counts
from podsift.operators.many_queries import answers
from podsift.operators.partitioning import cluster, spread
from podsift.sources.sinks import stored

# BM25 parameters (Robertson and Zaragoza, 2009).
K1 = 1.2
B = 0.75
# Scores are rounded before ranking so that ties are broken by id.
SCORE_DECIMALS = 6


def corpus(episodes: DataFrame, cluster_by_id: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, *keep, toks): episodes whose transcript has at least one token.

    With ``cluster_by_id`` the transcripts are hash-partitioned by id before
    tokenising, so later per-document work needs no further shuffle;
    otherwise they are only spread over enough tasks.
    """
    text = effective_transcript("transcription")
    # A cheap existence test filters first, so the full tokenisation runs once
    # per kept row instead of once in the filter and again in the projection.
    docs = episodes.where(has_transcript("transcription") & text.rlike(r"[\p{L}\p{N}]")).select(
        "id", *keep, text.alias("text")
    )
    docs = cluster(docs, "id") if cluster_by_id else spread(docs)
    return docs.select("id", *keep, tokens("text").alias("toks"))


def term_postings(episodes: DataFrame) -> DataFrame:
    """(term, id, tf, dl): each term's count in each transcript, with its length."""
    docs = corpus(episodes)
    exploded = docs.select("id", F.size("toks").alias("dl"), F.explode("toks").alias("term"))
    return exploded.groupBy("term", "id", "dl").agg(F.count(F.lit(1)).alias("tf")).select(
        "term", "id", "tf", "dl"
    )


def corpus_size(episodes: DataFrame, cluster_by_id: bool = False) -> DataFrame:
    """One row: n_docs and avgdl of the corpus."""
    return corpus(episodes, cluster_by_id).agg(
        F.count(F.lit(1)).alias("n_docs"), F.avg(F.size("toks")).alias("avgdl")
    )


def term_statistics(episodes: DataFrame) -> DataFrame:
    """(term, df, cf, n_docs, avgdl): document and collection frequency per term."""
    size = corpus_size(episodes).select(F.struct("n_docs", "avgdl")).scalar()
    per_term = term_postings(episodes).groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").alias("cf")
    )
    return per_term.select(
        "term", "df", "cf", size["n_docs"].alias("n_docs"), size["avgdl"].alias("avgdl")
    )


def query_terms(requests: DataFrame, query_col: str = "query") -> DataFrame:
    """(query, term, qtf) for normalised queries: each distinct query once."""
    return (
        requests.select(query_col)
        .where(F.col(query_col).isNotNull())
        .distinct()
        .select(F.col(query_col).alias("query"), F.explode(F.split(query_col, " ")).alias("term"))
        .groupBy("query", "term")
        .agg(F.count(F.lit(1)).alias("qtf"))
    )


def single_query(spark: SparkSession, q: str | None) -> DataFrame:
    """A one-row request table for a query string, normalised in the JVM."""
    return spark.createDataFrame([(q,)], "q string").select(normalized_query("q").alias("query"))


def single_query_matches(spark: SparkSession, episodes: DataFrame, q: str | None) -> DataFrame:
    """(query, id, term, tf, dl, qtf, df) for every term of ``q`` found in a document.

    One query's terms are few, so every task knows them and other words never leave it.
    """
    qterms = F.broadcast(query_terms(single_query(spark, q)))
    exploded = corpus(episodes).select("id", F.size("toks").alias("dl"), F.explode("toks").alias("term"))
    found = exploded.join(qterms, "term").groupBy("query", "id", "term", "dl", "qtf").agg(F.count(F.lit(1)).alias("tf"))
    df = found.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return found.join(F.broadcast(df), "term")


def bm25_from_matches(matches: DataFrame, episodes: DataFrame) -> DataFrame:
    """(query, id, score): BM25 summed over the matched query terms.

    The corpus statistics are a global aggregate of a plain scan (partial
    counts per task, one row shuffled); they need no clustering.
    """
    size = corpus_size(episodes).select(F.struct("n_docs", "avgdl")).scalar()
    return bm25(matches, size["n_docs"], size["avgdl"])


def inverse_frequency(df: Column, n_docs: Column) -> Column:
    """A term's weight from the number of transcripts that contain it."""
    return F.log(F.lit(1.0) + (n_docs - df + F.lit(0.5)) / (df + F.lit(0.5)))


def saturated(tf: Column, dl: Column, avgdl: Column) -> Column:
    """What ``tf`` occurrences in a transcript of ``dl`` tokens multiply a term's weight by."""
    return tf * F.lit(K1 + 1) / (tf + F.lit(K1) * (F.lit(1 - B) + F.lit(B) * dl / avgdl))


def bm25(matches: DataFrame, n_docs: Column, avgdl: Column) -> DataFrame:
    """(query, id, score) of (query, id, tf, dl, qtf, df) matches in a corpus of known size."""
    part = F.col("qtf") * inverse_frequency(F.col("df"), n_docs) * saturated(F.col("tf"), F.col("dl"), avgdl)
    return matches.groupBy("query", "id").agg(F.round(F.sum(part), SCORE_DECIMALS).alias("score"))


def top_k_per_query(scores: DataFrame, k: int = 10) -> DataFrame:
    """Rank 1..k per query by score descending, then id ascending.

    ``row_number() <= k`` lets Spark keep only the top k per query inside each
    task before the shuffle, so no query's full hit list moves.
    """
    w = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("id"))
    return scores.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def bm25_scores(spark: SparkSession, episodes: DataFrame, q: str | None) -> DataFrame:
    """(id, score) of every corpus episode that contains a term of ``q``."""
    matches = single_query_matches(spark, episodes, q)
    return bm25_from_matches(matches, episodes).select("id", "score")


def match_transcripts(spark: SparkSession, episodes: DataFrame, q: str | None) -> DataFrame:
    """(id, matched): corpus episodes with a term of ``q`` and how many distinct ones."""
    matches = single_query_matches(spark, episodes, q)
    return matches.groupBy("id").agg(F.count(F.lit(1)).alias("matched"))


def search_top_k(spark: SparkSession, episodes: DataFrame, q: str | None, k: int = 10) -> DataFrame:
    """The first page of hits with the fields a result page shows."""
    scores = bm25_scores(spark, episodes, q).withColumn("query", F.lit(0))
    top = top_k_per_query(scores, k).select("rank", "id", "score")
    # At most k rows: a broadcast of a bounded side.
    hits = episodes.select("id", "title", "published", "audiourl", "transcription").join(
        F.broadcast(top), "id"
    )
    return hits.select("rank", "id", "score", "title", "published", "audiourl", "transcription")


def logged_answers(requests: DataFrame, episodes: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """(query, matches) and the ``k`` best (query, rank, id, score) of each distinct ``query`` that matches."""
    qterms = stored(query_terms(requests), "query-terms")
    size = corpus_size(episodes).first()
    docs = corpus(episodes).select("id", F.size("toks").alias("dl"), F.inline(word_counts(F.col("toks"))))
    found = docs.join(qterms.select("term").distinct(), "term", "left_semi")
    gain = saturated(F.col("tf"), F.col("dl"), F.lit(size.avgdl))
    postings = stored(found.select("term", "id", gain.alias("gain")), "query-postings")
    df = postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.col("qtf") * inverse_frequency(F.col("df"), F.lit(size.n_docs))
    return answers(qterms.join(df, "term").select("query", "term", weight.alias("weight")), postings, k, SCORE_DECIMALS)


def search_log_top_hits(searches: DataFrame, episodes: DataFrame, k: int = 10) -> DataFrame:
    """The top ``k`` hits of every logged request, each distinct query scored once."""
    requests = searches.select("query_id", normalized_query("q").alias("query")).where(
        F.col("query").isNotNull()
    )
    _, top = logged_answers(requests, episodes, k)
    return requests.join(top, "query").select("query_id", "rank", "id", "score")


def query_log_summary(searches: DataFrame, episodes: DataFrame) -> DataFrame:
    """Requests, first and last time asked, and matching episodes per query."""
    requests = searches.select("asked_at", normalized_query("q").alias("query")).where(
        F.col("query").isNotNull()
    )
    per_query = requests.groupBy("query").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("asked_at").alias("first_asked"),
        F.max("asked_at").alias("last_asked"),
    )
    hits, _ = logged_answers(requests, episodes, 0)
    return per_query.join(hits, "query", "left").select(
        "query", "requests", "first_asked", "last_asked", F.coalesce("matches", F.lit(0)).cast("long").alias("matches")
    )
