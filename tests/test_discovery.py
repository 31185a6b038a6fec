"""Related episodes, phrase mentions and spelling suggestions against plain versions.  All words are made up."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime

from podsift.operators import phrases, ranking, search, suggest
from podsift.operators.search import F


def topical_texts(n: int) -> dict[str, str]:
    """Texts of twenty topics with words of their own, among words that all share."""
    chosen = random.Random(5)
    common = [f"c{i}" for i in range(40)]
    return {
        f"e{i:03}": " ".join(chosen.choices(common, k=30) + chosen.choices([f"t{i % 20}x{j}" for j in range(9)], k=12))
        for i in range(n)
    }


def test_mentions_against_a_plain_search(spark):
    chosen = random.Random(6)
    texts = [" ".join(chosen.choices(["a", "A!", "b", "bb", "é", "c,"], k=chosen.randint(0, 30))) for _ in range(60)]
    tracked = ["a a", "a", "b", "a b a", "é", "bb c", "c c c", "a a a a", "nowhere"]
    rows = [(f"f{i % 3}", datetime(2026, 1, 1 + i % 5) if i % 4 else None, t) for i, t in enumerate([*texts, None, "null"])]
    episodes = spark.createDataFrame(rows, "feed string, published timestamp, transcription string")
    expected = Counter()
    for feed, published, text in rows:
        words = (text or "").lower().replace("!", "").replace(",", "").split()
        for phrase in tracked:
            parts = phrase.split()
            n = sum(words[i : i + len(parts)] == parts for i in range(len(words)))
            if n and text != "null":
                expected[phrase, feed, "mentions"] += n
                expected[phrase, feed, "episodes"] += 1
    table = spark.createDataFrame([(p,) for p in [*tracked, "a"]], "phrase string")
    for block_characters in (1000, 7):
        found = phrases.mentions_by_feed(phrases.phrase_mentions(table, episodes, block_characters)).collect()
        got = {(r.phrase, r.feed, "mentions"): r.mentions for r in found}
        got |= {(r.phrase, r.feed, "episodes"): r.episodes for r in found}
        assert got == expected
        assert all(r.first_published is None or r.first_published <= r.last_published for r in found)
    assert phrases.phrase_mentions(table.limit(0), episodes).count() == 0


def test_long_and_many_phrases_take_one_pass(spark):
    text = " ".join(random.Random(3).choices("ab", k=60))
    words = text.split()
    tracked = {" ".join(words[i : i + n]) for i in range(0, 60, 3) for n in (1, 2, 3, 4, 5, 7, 8, 9, 16, 31, 60)}
    places = {p: sum(words[i : i + len(p.split())] == p.split() for i in range(60)) for p in tracked}
    assert phrases._Phrases([*tracked, text + " a", "b c"]).mentions(text) == places
    many = spark.range(5000).select(F.concat_ws(" ", F.lit("word " * 200), "id").alias("phrase"))
    assert phrases._in_blocks(many, phrases.BLOCK_CHARACTERS).select("block").distinct().count() == 1


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_suggestions_against_all_pairs(spark):
    chosen = random.Random(7)
    words = sorted({"".join(chosen.choices("abcé", k=chosen.randint(1, 10))) for _ in range(500)})
    known = {w: chosen.randint(1, 3) for w in words[::2]}
    missed = spark.createDataFrame([(w,) for w in words[1::2]], "term string")
    vocabulary = spark.createDataFrame(list(known.items()), "term string, df bigint")
    found = {}
    for r in suggest.suggest_spellings(missed, vocabulary).orderBy("term", "rank").collect():
        found.setdefault(r.term, []).append((r.distance, -r.df, r.suggestion))
    for word in words[1::2]:
        allowed = 0 if len(word) <= 2 else 1 if len(word) <= 5 else 2
        near = sorted((edits(word, w), -df, w) for w, df in known.items())
        assert found.get(word, []) == [n for n in near if n[0] <= allowed][:5], word


def test_rows_are_numbered_in_their_groups(spark):
    rows = [(g, i) for g, n in (("a", 50), (None, 3), ("b", 1)) for i in range(n)]
    table = spark.createDataFrame(rows, "g string, i int").repartition(5)
    found = ranking.numbered(table, [F.desc("i")], ["g"]).collect()
    sizes = Counter(g for g, _ in rows)
    assert {(r.g, r.i): (r.position, r.size) for r in found} == {(g, i): (sizes[g] - 1 - i, sizes[g]) for g, i in rows}
    assert sorted(r.position for r in ranking.numbered(table, [F.col("i")]).collect()) == list(range(54))
