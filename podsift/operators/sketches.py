"""Corpus summaries in bounded memory.

Each aggregate here is combinable: map tasks reduce their rows to a small
state (a partial count, a HyperLogLog++ register set, a quantile summary)
before anything is shuffled, so a feed holding a third of all episodes costs
one task no more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podsift.operators.search import corpus

# Relative standard deviation of the distinct-count estimates (about 1%, so
# an estimate is within 5% of the truth with overwhelming probability).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def approx_top_terms(episodes: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` terms found in the most transcripts, with their document counts.

    Each transcript contributes its distinct terms once; partial counts are
    merged per term and only the best ``k`` are kept by a bounded top-k.  The
    counts are exact, which is within any estimate's error bound.
    """
    terms = corpus(episodes).select(F.explode(F.array_distinct("toks")).alias("term"))
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).cast("double").alias("df_estimate"))
    return counts.orderBy(F.desc("df_estimate"), F.asc("term")).limit(k)


def approx_distinct_terms_per_feed(episodes: DataFrame) -> DataFrame:
    """Per feed: corpus transcripts, exact, and distinct terms, estimated."""
    docs = corpus(episodes, keep=("feed",)).select("feed", F.posexplode(F.array_distinct("toks")).alias("pos", "term"))
    return docs.groupBy("feed").agg(
        F.count_if(F.col("pos") == 0).alias("n_docs"),
        F.approx_count_distinct("term", DISTINCT_RSD).cast("double").alias("distinct_terms"),
    )


def approx_transcript_length_quantiles(episodes: DataFrame) -> DataFrame:
    """Per feed: transcripts and the estimated median and 90th percentile length."""
    docs = corpus(episodes, keep=("feed",)).select("feed", F.size("toks").alias("dl"))
    return docs.groupBy("feed").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("dl", 0.5, QUANTILE_ACCURACY).cast("double").alias("p50"),
        F.percentile_approx("dl", 0.9, QUANTILE_ACCURACY).cast("double").alias("p90"),
    )
