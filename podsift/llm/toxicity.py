"""Severity of toxic language by cumulative-link ordinal regression.

Severity has ordered grades.  One weight per word is shared by all of them, and
a threshold between every two grades says how much a text needs to pass it:
``P(grade > k) = sigmoid(weights . words - threshold[k])``.  The sum of these
chances is the expected severity.  Features are the distinct words of a text,
hashed; a penalty on the weights leaves only words that tell.

The model is fitted on at most ``SAMPLE_DOCUMENTS`` labelled documents.  Labels
that only say toxic or not are graded by how many telling words a toxic text
holds.  Null and empty texts have no words and the lowest chances.  Without
labels of both kinds every severity is 0.
"""

from __future__ import annotations

import re
import zlib
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podsift.llm.common import per_document

BUCKETS = 1 << 20
SAMPLE_DOCUMENTS = 20_000
# Distinct telling words from which a toxic text has grade 2, 3 and so on.
GRADE_WORDS = (2, 4)
# A telling word: in this many labelled texts at least, this share of them toxic.
LEAST_TEXTS = 5
TELLING_SHARE = 0.8
ROUNDS = 200
PENALTY = 1e-3


class OrdinalModel(NamedTuple):
    weights: dict[int, float]
    thresholds: list[float]

    def chances(self, words: set[int]) -> list[float]:
        """P(grade > k) for every k."""
        total = sum(self.weights[w] for w in words & self.weights.keys())
        return [1 / (1 + np.exp(t - total)) for t in self.thresholds]


def word_buckets(text: str | None) -> set[int]:
    words = set(re.findall(r"[^\W\d_]+", (text or "").lower()))
    return {zlib.crc32(word.encode()) % BUCKETS for word in words}


def grades_of(found: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Ordered grades from yes-or-no labels: 0 if not toxic, else 1 or more."""
    texts = np.bincount(np.concatenate(found), minlength=BUCKETS)
    bad = np.bincount(np.concatenate([f for f, t in zip(found, toxic) if t]), minlength=BUCKETS)
    telling = (texts >= LEAST_TEXTS) & (bad >= TELLING_SHARE * texts)
    counts = np.array([telling[f].sum() for f in found])
    return np.where(toxic, 1 + np.searchsorted(GRADE_WORDS, counts, side="right"), 0)


def fit(found: list[np.ndarray], grades: np.ndarray) -> OrdinalModel:
    """Weights and thresholds by proximal gradient steps over all examples.

    The penalty picks the words; their weights are then fitted without it, so
    that a single telling word can weigh enough.
    """
    sizes = np.array([len(f) for f in found])
    rows, words = np.repeat(np.arange(len(found)), sizes), np.concatenate(found)
    # A word in fewer texts than this can't be told from chance.
    common = np.bincount(words, minlength=BUCKETS) >= LEAST_TEXTS
    rows, words = rows[common[words]], words[common[words]]
    names, words = np.unique(words, return_inverse=True)
    above = grades[:, None] > np.arange(grades.max())
    share = above.mean(axis=0).clip(1e-6, 1 - 1e-6)
    thresholds = -np.log(share / (1 - share))
    weights, seen = np.zeros(len(names)), np.full(len(names), 1e-8)
    picked = np.ones(len(names), dtype=bool)
    for turn in range(2 * ROUNDS):
        if turn == ROUNDS:
            picked = weights != 0
        total = np.bincount(rows, weights[words], minlength=len(found))
        wrong = 1 / (1 + np.exp(thresholds - total[:, None])) - above
        slope = np.bincount(words, wrong.sum(axis=1)[rows], minlength=len(names)) / len(found)
        seen += slope**2
        step = picked / np.sqrt(seen)
        weights -= step * slope
        if turn < ROUNDS:
            weights = np.sign(weights) * np.maximum(np.abs(weights) - step * PENALTY, 0)
        thresholds = np.maximum.accumulate(thresholds + 2 * wrong.mean(axis=0))
    kept = np.flatnonzero(weights)
    return OrdinalModel(dict(zip(names[kept].tolist(), weights[kept].tolist())), thresholds.tolist())


def learn(docs: DataFrame, labels: DataFrame) -> OrdinalModel:
    """A model from documents and their ``toxic`` labels (0, 1, or a grade above 1)."""
    marked = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)

    def worker():
        return lambda texts: [(np.array(sorted(word_buckets(t)), dtype=np.int32).tobytes(),) for t in texts]

    sample = per_document(docs.join(chosen, "doc_id"), ["toxic"], "words binary", worker).collect()
    toxic = np.array([row.toxic for row in sample], dtype=np.int64)
    if len(set(toxic.tolist())) < 2:
        return OrdinalModel({}, [])
    found = [np.frombuffer(row.words, dtype=np.int32) for row in sample]
    return fit(found, toxic if toxic.max() > 1 else grades_of(found, toxic > 0))


def severity(docs: DataFrame, model: OrdinalModel, keep: list[str] = ["doc_id"]) -> DataFrame:
    """``keep``, ``grade``, ``expected_severity`` and ``toxic`` of every document.

    ``grade`` is the highest one that is passed with a chance above one half,
    and a text is toxic from grade 1.
    """

    def worker():
        def judge(text):
            chances = model.chances(word_buckets(text))
            grade = sum(c > 0.5 for c in chances)
            return grade, float(sum(chances)), grade > 0

        return lambda texts: [judge(t) for t in texts]

    return per_document(docs, keep, "grade int, expected_severity double, toxic boolean", worker)
