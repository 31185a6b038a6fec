"""Spelling variants against all pairs of small vocabularies.  All words are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from podsift.llm import spelling


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b))) if len(b) == len(a) + 1 else False


def vocabulary(seed: int, n: int) -> dict[str, int]:
    """Words over few letters, so that many are near each other."""
    chosen = random.Random(seed)
    return {"".join(chosen.choices("abé", k=chosen.randint(6, 9))): chosen.choice([4, 5, 5, 25, 125, 700]) for _ in range(n)}


@pytest.mark.parametrize("machine_words", [10_000, 7])
def test_variants_against_all_pairs(spark, machine_words):
    counts = vocabulary(1, 400) | {"abc": 900, "a" * 150: 50, "a" * 151: 5, "a" * 99 + "b": 5, "a" * 100: 30, "ab" * 80: 6}
    counts |= {"ab" * 40 + "c" + "ab" * 40: 7, "ab" * 40 + "d" + "ab" * 40: 70}
    rows = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n bigint"), machine_words=machine_words)
    found = {r.word: r for r in rows.collect()}
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[word] = best if best and words[best] >= 5 * words[word] else None
    assert set(found) == set(words) and rows.count() == len(words)
    for word, row in found.items():
        root = word
        while forms[root]:
            root = forms[root]
        expected = forms[word], root, words[word], len(near[word]), words.get(forms[word])
        assert (row.form, row.root, row.n, row.n_near, row.form_n) == expected, word


def test_the_machine_accepts_each_word_once_and_is_minimal():
    words = sorted({a + b for a in ("un", "re", "in") for b in ("doing", "making", "s", "")} - {""})
    machine = spelling.Acceptor(words)
    assert sorted(machine.common(machine.initial, machine.initial)) == words
    assert len(set(machine.states)) == len(machine.states)
    assert len(machine.states) < len(spelling.Acceptor(["undoing", "unmaking"]).states) + 8


def test_words_are_counted_in_whole_texts(spark):
    texts = ["The thé THE, a1b", None, "", "É é ÷x the"]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    counts = Counter({r.word: r.n for r in spelling.count_words(docs).collect()})
    assert counts == Counter({"the": 3, "thé": 1, "a": 1, "b": 1, "É": 1, "é": 1, "÷x": 1})


def test_no_words_have_no_variants(spark):
    assert spelling.variants(spark.createDataFrame([], "word string, n bigint")).count() == 0
