"""How accurate a speech recogniser is: word error rate against trusted transcripts.

The distance is followed along diagonals, the furthest place that each number of
errors reaches, so the time grows with the errors and not with the square of the
length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podsift.functions.text import tokens
from podsift.operators.partitioning import spread


def word_errors(trusted: np.ndarray, recognised: np.ndarray) -> int:
    """Fewest insertions, deletions and replacements of single words between two texts."""
    n, m = len(trusted), len(recognised)
    # Two different ends stop every diagonal.
    a, b = np.append(trusted, -1), np.append(recognised, -2)
    goal = m - n
    reached = np.array([0])  # words of ``trusted`` read, by diagonal from -errors to errors
    errors = 0
    while True:
        diagonals = np.arange(-errors, errors + 1)
        active = np.flatnonzero((reached >= 0) & (reached <= n) & (reached + diagonals >= 0) & (reached + diagonals <= m))
        while len(active):
            at = reached[active]
            active = active[a[at] == b[at + diagonals[active]]]
            reached[active] += 1
        if abs(goal) <= errors and reached[goal + errors] >= n:
            return errors
        # From the same diagonal a replacement, from below an insertion, from above a deletion.
        wider = np.full((3, len(reached) + 2), -1)
        wider[0, 1:-1], wider[1, 2:], wider[2, :-2] = reached + 1, reached, reached + 1
        reached = wider.max(axis=0)
        errors += 1


def recognition_errors(texts: DataFrame) -> DataFrame:
    """(id, words, errors, error_rate) for (id, trusted, recognised) rows whose trusted text has a word."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, trusted, recognised in zip(batch["id"], batch["trusted"], batch["recognised"]):
                numbers, _ = pd.factorize(np.concatenate((trusted, recognised)))
                errors = word_errors(numbers[: len(trusted)], numbers[len(trusted) :])
                rows.append((key, len(trusted), errors, errors / len(trusted)))
            yield pd.DataFrame(rows, columns=["id", "words", "errors", "error_rate"])

    heard = F.coalesce(tokens("recognised"), F.array().cast("array<string>"))
    words = spread(texts).select("id", tokens("trusted").alias("trusted"), heard.alias("recognised"))
    return words.where(F.size("trusted") > 0).mapInPandas(run, "id string, words bigint, errors bigint, error_rate double")
