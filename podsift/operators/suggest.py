"""Searched words that no transcript has, and the words that users may have meant.

Two words within two edits have a string in common among those left after deleting
at most two of their first ``PREFIX`` characters.  So both sides are looked up by
these few strings instead of comparing all pairs, and the true distance decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podsift.functions.text import tokens
from podsift.operators.ranking import numbered

PREFIX = 7
SUGGESTIONS = 5


def missed_terms(requests: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(rank, term, requests): terms of ``requests`` (q) that ``vocabulary`` (term) lacks, most asked first."""
    asked = requests.select(F.explode(F.array_distinct(tokens("q"))).alias("term"))
    counted = asked.groupBy("term").agg(F.count(F.lit(1)).alias("requests"))
    missed = counted.join(vocabulary.select("term"), "term", "left_anti")
    ranked = numbered(missed, [F.desc("requests"), F.asc("term")])
    return ranked.select((F.col("position") + 1).cast("int").alias("rank"), "term", "requests")


def allowed_distance(term: Column) -> Column:
    """Edits that a word of this length may be away from what was meant."""
    length = F.length(term)
    return F.when(length <= 2, 0).when(length <= 5, 1).otherwise(2)


def shortened(word: Column) -> Column:
    """The word's prefix and all that is left of it after one or two deletions, each once."""

    def without_one(text: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
        return F.transform(places, lambda at: F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text))))

    prefix = F.substring(word, 1, PREFIX)
    one = F.array_distinct(F.array_append(without_one(prefix), prefix))
    return F.array_distinct(F.concat(one, F.flatten(F.transform(one, without_one))))


def suggest_spellings(missed: DataFrame, vocabulary: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """(term, rank, suggestion, distance, df): the ``k`` closest words of ``vocabulary`` (term, df).

    Closest first, then the one in more transcripts, then in code-point order.
    """
    allowed = allowed_distance(F.col("term"))
    wrong = missed.select("term", allowed.alias("allowed")).where(F.col("allowed") > 0)
    wrong = wrong.withColumn("key", F.explode(shortened(F.col("term"))))
    known = vocabulary.select(F.col("term").alias("suggestion"), "df")
    known = known.withColumn("key", F.explode(shortened(F.col("suggestion"))))
    near = (
        wrong.join(known, "key")
        .where(F.abs(F.length("term") - F.length("suggestion")) <= F.col("allowed"))
        .withColumn("distance", F.levenshtein("term", "suggestion", 2))
        .where(F.col("distance").between(1, F.col("allowed")))
        .select("term", "suggestion", "distance", "df")
        .distinct()
    )
    best = Window.partitionBy("term").orderBy("distance", F.desc("df"), "suggestion")
    ranked = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("term", "rank", "suggestion", "distance", "df")
