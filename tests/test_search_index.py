"""The stored search index: refreshed equals rebuilt, and searches score as over the texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from podsift.functions.text import word_counts
from podsift.operators import search

WORDS = ["alpha", "beta", "Gamma", "delta", "épsilon", "zeta"]


def episodes(spark, texts):
    rows = [(i, f"feed{len(i) % 2}", f"title {i}", None, None, t) for i, t in texts.items()]
    return spark.createDataFrame(
        rows, "id string, feed string, title string, published timestamp, audiourl string, transcription string"
    )


def made_up_texts(seed: int, n: int = 40) -> dict[str, str | None]:
    chosen = random.Random(seed)
    texts = {f"e{i}": " ".join(chosen.choices(WORDS, k=chosen.randint(0, 9))) for i in range(n)}
    return texts | {"none": None, "legacy": "null", "marks": "?!"}


def same_rows(a, b):
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_words_are_counted_within_their_row(spark):
    rows = spark.createDataFrame([(["b", "a", "b", "é", "b"],), ([],)], "words array<string>")
    counts = [r.counts for r in rows.select(word_counts(F.col("words")).alias("counts")).collect()]
    assert counts == [[("a", 1), ("b", 3), ("é", 1)], []]
