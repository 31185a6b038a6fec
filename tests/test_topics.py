"""Topics planted in made-up transcripts are found again."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from podsift.operators import topics

SCHEMA = "id string, feed string, transcription string"


def planted(n: int) -> list[tuple]:
    """Show f0 speaks of topic 0, f1 of topic 1, f2 of 2, and f3 of 0 and 1 in turn; all share ordinary words."""
    chosen = random.Random(8)
    ordinary = [f"o{i}" for i in range(15)]
    rows = []
    for i in range(n):
        show = i % 4
        topic = show if show < 3 else i // 4 % 2
        words = chosen.choices([f"t{topic}x{j}" for j in range(30)], k=60) + chosen.choices(ordinary, k=15)
        rows.append((f"e{i}", f"f{show}", " ".join(words)))
    return rows


def test_planted_topics_are_found(spark):
    odd = [("none", "f0", None), ("null", "f1", "null"), ("empty", "f9", ""), ("alone", "f9", "unheard")]
    episodes = spark.createDataFrame([*planted(400), *odd], SCHEMA)
    counted, vocabulary = topics.word_counts(episodes)
    assert counted.count() == 401 and not [w for w in vocabulary if w.startswith("o")] and len(vocabulary) == 90
    learned = topics.learn_topics(counted, vocabulary, 3)
    subject = {}
    for topic, words in learned.words().items():
        (subject[topic],) = {w[:2] for w in words}
    assert sorted(subject.values()) == ["t0", "t1", "t2"]
    # Of thirty equally likely words, each costs log(30) = 3.4; without topics it would be log(90) = 4.5.
    assert 3.3 < learned.held_out_loss < 4.0
    mix = defaultdict(dict)
    for r in topics.topics_by_feed(counted, learned).collect():
        mix[r.feed][subject[r.topic]] = (r.share, r.episodes)
    assert mix.keys() == {"f0", "f1", "f2", "f3"}
    for show, topic in [("f0", "t0"), ("f1", "t1"), ("f2", "t2")]:
        assert mix[show][topic][0] > 0.9 and mix[show][topic][1] == 100
    assert mix["f3"]["t0"][1] == mix["f3"]["t1"][1] == 50
    assert all(sum(share for share, _ in m.values()) == pytest.approx(1) for m in mix.values())


def test_nothing_to_learn_from(spark):
    for rows in ([], [("a", "f", "one two")], [("a", "f", "one"), ("b", "f", "two")]):
        assert topics.transcript_topics(spark.createDataFrame(rows, SCHEMA)).collect() == []
