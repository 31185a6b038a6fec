"""Mentions of many tracked phrases in one pass over the transcripts.

A transcript is read word by word.  Where two words start a phrase, prefixes of 2, 4,
8 and more words are looked up for as long as some phrase goes on, so overlapping
mentions count and neither a common word nor more phrases make a place slow.  Phrases
come in blocks of ``BLOCK_CHARACTERS``, which bounds what a task holds; more phrases
take more passes.  Only counts leave the tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import compress, count
from sys import intern

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podsift.functions.state import has_transcript
from podsift.functions.text import normalized_query
from podsift.operators.partitioning import spread
from podsift.sources.sinks import stored

BLOCK_CHARACTERS = 20_000_000
MENTIONS = "phrase string, feed string, published timestamp, mentions bigint"


def _in_blocks(phrases: DataFrame, characters: int) -> DataFrame:
    """``phrases`` (phrase) with the ``block`` of about ``characters`` that each belongs to."""
    size = phrases.agg(F.sum(F.length("phrase") + 2)).first()[0] or 0
    return phrases.withColumn("block", F.pmod(F.xxhash64("phrase"), F.lit(-(-size // characters) or 1)))


def phrase_mentions(phrases: DataFrame, episodes: DataFrame, block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """(phrase, feed, published, mentions): one row for each transcript and phrase (normalised) in it."""
    spark = episodes.sparkSession
    # Texts without a word are dropped by a cheap test, so that each text is normalised once.
    texts = episodes.where(has_transcript() & F.col("transcription").rlike(r"[\p{L}\p{N}]"))
    texts = spread(texts.select("feed", "published", "transcription"))
    texts = texts.select("feed", "published", normalized_query("transcription").alias("text"))
    blocks = stored(_in_blocks(phrases.distinct(), block_characters), "phrases")
    found = []
    for (block,) in blocks.select("block").distinct().collect():
        # One block at a time, bounded by its characters.
        tracked = spark.sparkContext.broadcast([r.phrase for r in blocks.where(F.col("block") == block).collect()])
        found.append(texts.mapInArrow(_reader(tracked), MENTIONS))
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], MENTIONS)


class _Phrases:
    """Phrases as words, and for each of their prefixes of 2, 4, 8 ... words the lengths to try there."""

    def __init__(self, phrases: Iterable[str]):
        self.phrases: set[tuple[str, ...]] = set()
        self.lengths: dict[tuple[str, ...], set[int]] = {}
        for phrase in phrases:
            words = tuple(map(intern, phrase.split(" ")))
            self.phrases.add(words)
            size = 2
            while size <= len(words):
                lengths = self.lengths.setdefault(words[:size], set())
                size *= 2
                if len(words) < size:
                    lengths.add(len(words))

    def mentions(self, text: str) -> dict[str, int]:
        """How often each phrase that a text has is in it."""
        words = tuple(text.split(" "))
        found = {word: n for word, n in Counter(words).items() if (word,) in self.phrases}
        for start in compress(count(), map(self.lengths.__contains__, zip(words, words[1:]))):
            size, left = 2, len(words) - start
            while size <= left and (lengths := self.lengths.get(words[start : start + size])) is not None:
                for length in lengths:
                    if length <= left and (phrase := words[start : start + length]) in self.phrases:
                        name = " ".join(phrase)
                        found[name] = found.get(name, 0) + 1
                size *= 2
        return found


def _reader(tracked):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = _Phrases(tracked.value)
        for batch in batches:
            places, names, counts = [], [], []
            for at, text in enumerate(batch.column("text").to_pylist()):
                mentions = phrases.mentions(text)
                places += [at] * len(mentions)
                names += mentions.keys()
                counts += mentions.values()
            at = pa.array(places, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), batch.column("feed").take(at), batch.column("published").take(at), pa.array(counts, pa.int64())],
                ["phrase", "feed", "published", "mentions"],
            )

    return read


def mentions_by_feed(mentions: DataFrame) -> DataFrame:
    """Per phrase and feed: mentions, episodes with one, and the period these were published in."""
    return mentions.groupBy("phrase", "feed").agg(
        F.sum("mentions").alias("mentions"),
        F.count(F.lit(1)).alias("episodes"),
        F.min("published").alias("first_published"),
        F.max("published").alias("last_published"),
    )
