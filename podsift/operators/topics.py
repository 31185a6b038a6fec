"""What shows talk about: topics learned from transcripts, and each show's mix of them.

Topics come from latent Dirichlet allocation (Hoffman, Blei and Bach, 2010), which
Spark learns in steps: each step reads a part of the episodes as sparse word counts
and sends back one topics x vocabulary matrix, whatever the number of episodes.
Every transcript is counted, learned from and assigned whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podsift.operators.search import corpus
from podsift.sources.sinks import stored

TOPICS = 10
# The model's words: at most this many, the most frequent first, among those in at
# least two transcripts and at most this share of all.  They bound the model's size.
VOCABULARY = 50_000
WIDESPREAD = 0.4
# Each step scans the word counts and learns from another random share of the episodes.
STEP_SHARE = 0.2
STEPS = 20
# The first steps change the topics most; later ones count for less and less.
FIRST_STEPS, SLOWING = 2.0, 0.6
# One episode in ten is kept from learning, to measure the model.
HELD_OUT_PERCENT = 10
TOP_WORDS = 10
TOPIC_COLUMNS = (
    "feed string, topic int, share double, episodes bigint, words array<string>, held_out_loss double"
)


@dataclass
class Topics:
    """A learned model with what describes it."""

    model: LDAModel
    vocabulary: list[str]
    # Upper bound of the mean negative log likelihood a word of the episodes not learned
    # from: lower is better.  None if no episode was held out.
    held_out_loss: float | None

    def words(self, n: int = TOP_WORDS) -> dict[int, list[str]]:
        """The likeliest words of each topic, likeliest first."""
        described = self.model.describeTopics(n).collect()  # one row a topic
        return {r.topic: [self.vocabulary[i] for i in r.termIndices] for r in described}


def learn_topics(counted: DataFrame, vocabulary: list[str], topics: int = TOPICS, seed: int = 1) -> Topics:
    """Topics of ``counted`` episodes (id, counts)."""
    held_out = F.pmod(F.xxhash64("id"), F.lit(100)) < HELD_OUT_PERCENT
    known, unseen = counted.where(~held_out), counted.where(held_out)
    lda = LDA(
        k=topics, maxIter=STEPS, subsamplingRate=STEP_SHARE, seed=seed, optimizer="online", featuresCol="counts",
        optimizeDocConcentration=True, learningOffset=FIRST_STEPS, learningDecay=SLOWING,
    )
    model = lda.fit(counted if known.isEmpty() else known)
    loss = None if unseen.isEmpty() else model.logPerplexity(unseen)
    return Topics(model, vocabulary, loss)


def word_counts(episodes: DataFrame, vocabulary_size: int = VOCABULARY) -> tuple[DataFrame, list[str]]:
    """(id, feed, n_words, counts) of every transcript, and the vocabulary."""
    texts = stored(corpus(episodes, keep=("feed",)), "topic-words")
    n = texts.count()
    counter = CountVectorizer(
        inputCol="toks", outputCol="counts", vocabSize=vocabulary_size, minDF=2, maxDF=max(2.0, WIDESPREAD * n)
    )
    model = counter.fit(texts)
    counted = model.transform(texts).select("id", "feed", F.size("toks").alias("n_words"), "counts")
    return stored(counted, "topic-counts"), model.vocabulary


def topics_by_feed(counted: DataFrame, topics: Topics) -> DataFrame:
    """(feed, topic, share, episodes, words, held_out_loss): each show's mix, longer episodes counting for more.

    The shares of a show add up to 1.  ``episodes`` counts those in which the topic is the
    largest.  Transcripts without any word of the vocabulary have no topic and aren't counted.
    """
    mixed = topics.model.transform(counted).select(
        "feed", "n_words", vector_to_array("topicDistribution").alias("mix")
    )
    most = F.array_max("mix").alias("most")
    each = mixed.select("feed", "n_words", most, F.posexplode("mix").alias("topic", "part")).where("most > 0")
    shares = each.groupBy("feed", "topic").agg(
        (F.sum(F.col("part") * F.col("n_words")) / F.sum("n_words")).alias("share"),
        F.count_if(F.col("part") == F.col("most")).alias("episodes"),
    )
    words = counted.sparkSession.createDataFrame(list(topics.words().items()), "topic int, words array<string>")
    return shares.join(words, "topic").select(
        "feed", "topic", "share", "episodes", "words", F.lit(topics.held_out_loss).cast("double").alias("held_out_loss")
    )


def transcript_topics(episodes: DataFrame, topics: int = TOPICS) -> DataFrame:
    """Learn topics from all transcripts and give each show its mix; see ``topics_by_feed``.

    No rows if no word is in two transcripts.
    """
    counted, vocabulary = word_counts(episodes)
    if not vocabulary:
        return counted.sparkSession.createDataFrame([], TOPIC_COLUMNS)
    return topics_by_feed(counted, learn_topics(counted, vocabulary, topics))
