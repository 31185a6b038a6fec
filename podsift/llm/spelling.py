"""Grouping spelling variants by composition of finite-state machines.

Two words are near if exactly one letter is inserted, deleted or replaced
between them.  Near pairs are what the composition of three machines accepts:
the vocabulary's minimal acceptor, a transducer that makes one edit, and the
acceptor again.  Until the edit both acceptors are in the same state; after it
they read the same rest, so the pairs that an edit in one state makes are the
words that two states have in common.

The composition is divided by what leaves its initial state.  Pairs whose first
letters differ have their edit there: they meet in the word that is left without
that letter, which at most one word for each letter shares.  All other pairs have
the first letter in common, and each letter leads to a machine of its own, which
one task builds and composes.  A machine of over ``MACHINE_WORDS`` words is
divided again at its own initial state.  Words of over ``MACHINE_LETTERS`` letters,
which are debris more often than language, would make deep machines.  They meet in
the hashes of what is left without any one of their letters.

A word's form is its near word of largest count, if that is at least ``DOMINANT``
times the word's own.  Following forms leads to the word's root.

Null texts have no words.  Equal rows count as often as they occur.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podsift.llm.common import text_slices
from podsift.session import ship_package
from podsift.sources.sinks import stored

# Letters of the Latin alphabet with those of Western Europe.
LETTERS = r"[A-Za-zÀ-ÿ]+"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

FEWEST_LETTERS = 6
FEWEST_COUNT = 5
DOMINANT = 5

MACHINE_WORDS = 10_000
MACHINE_LETTERS = 100

PAIRS = "word string, n bigint, near string, near_n bigint"


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs in the texts; only A-Z are lower-cased."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = re.compile(LETTERS).findall
        for whole in batches:
            for batch in text_slices(whole, "text"):
                written = Counter()
                for text in batch.column("text").to_pylist():
                    written.update(words(text or ""))
                counts = Counter()
                for word, n in written.items():
                    counts[word.translate(LOWER)] += n
                columns = [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """The smallest deterministic machine that accepts exactly ``words``, which are sorted and distinct.

    A state is whether a word may end there, and its arcs: letters with the states they lead to.
    """

    def __init__(self, words: list[str]):
        self.words = words
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.shared: dict[tuple[int, int], list[str]] = {}
        self.initial = self._state(0, len(words), 0)

    def _state(self, first: int, end: int, depth: int) -> int:
        """The state that accepts what follows ``depth`` letters of some neighbouring words."""
        final = first < end and len(self.words[first]) == depth
        first += final
        arcs = []
        while first < end:
            letter, last = self.words[first][depth], first + 1
            while last < end and self.words[last][depth] == letter:
                last += 1
            arcs.append((letter, self._state(first, last, depth + 1)))
            first = last
        state = (final, tuple(arcs))
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return self.numbers[state]

    def common(self, a: int, b: int) -> list[str]:
        """What both states accept."""
        pair = (a, b) if a < b else (b, a)
        if pair not in self.shared:
            (a_final, a_arcs), (b_final, b_arcs) = self.states[a], self.states[b]
            found = [""] if a_final and b_final else []
            others = dict(b_arcs)
            for letter, target in a_arcs:
                if letter in others:
                    found += [letter + rest for rest in self.common(target, others[letter])]
            self.shared[pair] = found
        return self.shared[pair]

    def near_pairs(self) -> Iterator[tuple[str, str]]:
        """Every pair of accepted words that are one edit apart, once."""
        waiting = [(self.initial, "")]
        while waiting:
            state, before = waiting.pop()
            arcs = self.states[state][1]
            for n, (letter, target) in enumerate(arcs):
                for other, beside in arcs[n + 1 :]:
                    for rest in self.common(target, beside):
                        yield before + letter + rest, before + other + rest
                for rest in self.common(target, state):
                    # Of several equal letters, the last one counts as deleted.
                    if not rest.startswith(letter):
                        yield before + letter + rest, before + rest
                waiting.append((target, before + letter))


def _both_ways(a: Column, b: Column) -> Column:
    """Rows of ``PAIRS`` for two structs of a word and its count."""

    def row(x: Column, y: Column) -> Column:
        return F.struct(x["word"].alias("word"), x["n"].alias("n"), y["word"].alias("near"), y["n"].alias("near_n"))

    return F.inline(F.array(row(a, b), row(b, a)))


def _edited_first(words: DataFrame, depth: int) -> DataFrame:
    """Near pairs that share ``depth`` letters and differ in the next."""
    letter, following = F.substring("word", depth + 1, 1), F.substring("word", depth + 2, 1)
    without = F.concat(F.substring("word", 1, depth), F.expr(f"substring(word, {depth + 2})"))
    meeting = F.array(
        F.struct(F.col("word").alias("rest"), F.lit(True).alias("whole"), F.lit(True).alias("last")),
        F.struct(without.alias("rest"), F.lit(False).alias("whole"), (letter != following).alias("last")),
    )
    member = F.struct("word", "n", "whole", "last")
    # A letter more or less: at most one word for each letter shares a rest.
    met = (
        words.where(F.length("word") >= depth)
        .select("word", "n", F.inline(meeting))
        .where(F.col("whole") | (F.length("word") > depth))
        .groupBy("rest")
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .where(F.size("members") > 1)
    )
    pairs = met.select(F.explode("members").alias("a"), "members").select("a", F.explode("members").alias("b"))
    replaced = ~F.col("a.whole") & ~F.col("b.whole") & (F.col("a.word") < F.col("b.word"))
    inserted = ~F.col("a.whole") & F.col("a.last") & F.col("b.whole")
    return pairs.where(replaced | inserted).select(_both_ways(F.col("a"), F.col("b")))


def _composed(words: DataFrame) -> DataFrame:
    """Near pairs within each group of words with one ``start``."""
    ship_package(words.sparkSession)

    def compose(table: pa.Table) -> pa.Table:
        counts = dict(zip(table["word"].to_pylist(), table["n"].to_pylist()))
        pairs = list(Acceptor(sorted(counts)).near_pairs())
        pairs += [(b, a) for a, b in pairs]
        columns = [a for a, _ in pairs], [counts[a] for a, _ in pairs], [b for _, b in pairs], [counts[b] for _, b in pairs]
        types = pa.string(), pa.int64(), pa.string(), pa.int64()
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["word", "n", "near", "near_n"])

    return words.groupBy("start").applyInArrow(compose, PAIRS)


@lru_cache(maxsize=1)
def _powers(size: int) -> np.ndarray:
    steps = np.full(size, 0x9E3779B97F4A7C15, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def rest_hashes(word: str) -> np.ndarray:
    """Hashes of the word, first, and of what is left without any one of its letters."""
    codes = np.frombuffer(word.encode("utf-32-le"), dtype="<u4").astype(np.uint64) + np.uint64(1)
    codes *= np.uint64(0xBF58476D1CE4E5B9)
    kept = codes * _powers(1 << len(codes).bit_length())[: len(codes)]
    moved = codes[1:] * _powers(1 << len(codes).bit_length())[: len(codes) - 1]
    nothing = np.zeros(1, dtype=np.uint64)
    before = np.concatenate((nothing, np.cumsum(kept)))
    after = np.concatenate((np.cumsum(moved[::-1])[::-1], nothing))
    return np.concatenate((before[-1:], np.unique(before[:-1] + after)))


def _long_pairs(words: DataFrame) -> DataFrame:
    """Near pairs with a word of over ``MACHINE_LETTERS`` letters."""
    ship_package(words.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, word in zip(batch.column("name").to_pylist(), batch.column("word").to_pylist()):
                hashes = rest_hashes(word).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array([name] * len(hashes))], ["rest", "name"])

    named = stored(words.where(F.length("word") >= MACHINE_LETTERS).withColumn("name", F.xxhash64("word")), "long-words")
    meeting = named.select("name", "word").mapInArrow(run, "rest bigint, name bigint")
    met = meeting.groupBy("rest").agg(F.collect_set("name").alias("names")).where(F.size("names") > 1)
    pairs = met.select(F.explode("names").alias("one"), "names").select("one", F.explode("names").alias("other"))
    pairs = pairs.where("one < other").distinct()
    one, other = (named.select(F.col("name").alias(c), F.struct("word", "n").alias(f"{c}_word")) for c in ("one", "other"))
    a, b = F.col("one_word"), F.col("other_word")
    return (
        pairs.join(one, "one")
        .join(other, "other")
        .where(F.greatest(F.length(a["word"]), F.length(b["word"])) > MACHINE_LETTERS)
        .where(F.levenshtein(a["word"], b["word"], 1) == 1)
        .select(_both_ways(a, b))
    )


def near_pairs(words: DataFrame, machine_words: int = MACHINE_WORDS) -> DataFrame:
    """(word, n, near, near_n) for all distinct ``words`` (word, n) one edit apart, both ways."""
    found = [_long_pairs(words)]
    rest = words.where(F.length("word") <= MACHINE_LETTERS)
    depth = 0
    while True:
        found.append(_edited_first(rest, depth))
        depth += 1
        starts = rest.withColumn("start", F.substring("word", 1, depth))
        sizes = starts.groupBy("start").agg(F.count(F.lit(1)).alias("size"))
        sized = stored(starts.join(sizes, "start"), "spelling")
        found.append(_composed(sized.where(F.col("size") <= machine_words)))
        rest = sized.where(F.col("size") > machine_words).select("word", "n")
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, found)


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) ends; forms must not lead in circles."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = reached.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        )
        stepped = stored(stepped, "spelling-roots")
        if stepped.where("moved").isEmpty():
            return reached
        reached = stepped.select("word", "root")


def variants(
    counts: DataFrame,
    fewest_letters: int = FEWEST_LETTERS,
    fewest_count: int = FEWEST_COUNT,
    dominant: int = DOMINANT,
    machine_words: int = MACHINE_WORDS,
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``counts`` (word, n) that counts.

    A word without a form is its own root.  Of near words with equal counts, the
    first in code-point order is the form.
    """
    words = stored(counts.where((F.length("word") >= fewest_letters) & (F.col("n") >= fewest_count)), "vocabulary")
    near = near_pairs(words, machine_words).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rarer"), "near")).alias("best")
    )
    near = near.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.rarer")).alias("form_n"), "n")
    chosen = F.col("form_n") >= dominant * F.col("n")
    near = near.select("word", "n_near", *(F.when(chosen, F.col(c)).alias(c) for c in ("form", "form_n")))
    near = stored(near, "spelling-forms")
    return (
        words.join(near, "word", "left")
        .join(roots(near.where(F.col("form").isNotNull())), "word", "left")
        .select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n",
        )
    )
