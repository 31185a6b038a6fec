"""Quality rules from how a public tokenizer copes with a text.

A tokenizer trained on ordinary prose turns ordinary prose into few, varied
tokens.  Markup debris, shouting, loops and mixed-up encodings show in three
measures, which need no model trained on the corpus:

* characters per token,
* the share of tokens that are single fallback bytes, and
* the entropy of the text's tokens in stretches of ``STRETCH`` tokens, as a
  share of the most that such a stretch could have, which doesn't depend on the
  text's length.

What is ordinary differs between languages, so each language has its own band
around its median, and documents without a language use their script's band.
Medians come from all documents.  They are few and are sent to the documents, so one
language may hold most of the corpus; only where over ``FEW_BANDS`` values of ``lang``
occur are the documents' measures, without texts, shuffled to them.

Independent of the bands, a text fails the base rules if it has fewer than
``MIN_WORDS`` words or if more than half of its words lie in three-word windows
that occur again in it.  Null and empty texts have no words and fail.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podsift.llm.common import WORD, per_document, vocabulary
from podsift.session import shared_dir

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW = 3
STRETCH = 128

# How far from its language's median a measure may lie, as a factor.  Entropy is
# only too low, and in short texts it varies more: their factor grows by
# ``ENTROPY_SLACK`` over the number of words.
CHARS_PER_TOKEN_FACTOR = 1.25
ENTROPY_FACTOR = 1.05
ENTROPY_SLACK = 2.0
# How much above the median the share of fallback bytes may lie.
MORE_FALLBACK = 0.05
# A median of few documents is less certain: its band is wider by this share over
# the square root of their number.
FEW_DOCUMENTS_SLACK = 0.25

# Medians sent to every task: at most this many, about 100 bytes each.
FEW_BANDS = 100_000

# Ranges of letters that tell scripts apart; anything else is "other".
SCRIPTS = {
    "latin": "A-Za-zÀ-ɏ",
    "greek": "Ͱ-Ͽ",
    "cyrillic": "Ѐ-ԯ",
    "hebrew": "֐-׿",
    "arabic": "؀-ۿ",
    "indic": "ऀ-෿",
    "cjk": "぀-ヿ㐀-鿿가-힯",
}

MEASURES = (
    "script string, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, chars_per_token double, fallback_share double, token_entropy double"
)


@lru_cache(maxsize=1)
def _model(path: str):
    """One per Python worker, with a flag for each fallback byte."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return model, np.array([model.is_byte(i) for i in range(model.get_piece_size())])


def stretch_entropy(ids: np.ndarray, stretch: int = STRETCH) -> float:
    """Mean entropy of the stretches that cover the tokens, 1 if all differ.

    The last stretch ends with the text and may overlap the one before.
    """
    stretch = min(stretch, len(ids))
    if stretch == 1:
        return 1.0
    whole = ids[: len(ids) // stretch * stretch].reshape(-1, stretch)
    rows = np.sort(np.vstack((whole, ids[-stretch:])) if len(ids) % stretch else whole, axis=1)
    new = np.ones(rows.shape, dtype=bool)
    new[:, 1:] = rows[:, 1:] != rows[:, :-1]
    counts = np.diff(np.append(np.flatnonzero(new), rows.size))
    return float(1 - (counts * np.log2(counts)).sum() / (rows.size * np.log2(stretch)))


def repeated_words(words: list[str], window: int = WINDOW) -> int:
    """How many words lie in a window of words found twice or more."""
    windows = list(zip(*(words[i:] for i in range(window))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = reach = 0
    for start, found in enumerate(windows):
        if counts[found] > 1:
            covered += start + window - max(start, reach)
            reach = start + window
    return covered


def repeated_lines(text: str) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return len(lines) - len(set(lines))


def script_of(text: str) -> str:
    found = {name: len(re.findall(f"[{letters}]", text)) for name, letters in SCRIPTS.items()}
    best = max(found, key=found.get)
    return best if found[best] else "other"


def measure_documents(docs: DataFrame, keep: list[str], model_path: str) -> DataFrame:
    """``keep`` and the measures of every whole text.

    A text without tokens has NULL token measures.
    """

    def worker():
        model, is_byte = _model(model_path)

        def measures(text, ids):
            words = re.findall(WORD, text)
            fertility = (None, None, None)
            if ids:
                ids = np.array(ids)
                fertility = (len(text) / len(ids), float(is_byte[ids].mean()), stretch_entropy(ids))
            return (
                script_of(text),
                len(words),
                sum(map(len, words)),
                len(re.findall(r"[#*$%&|<>]", text)),
                repeated_lines(text),
                repeated_words(words),
                *fertility,
            )

        def batch(texts):
            texts = [t or "" for t in texts]
            return list(map(measures, texts, model.encode(texts, num_threads=1)))

        return batch

    return per_document(docs, keep, MEASURES, worker)


def _usual() -> Column:
    """Whether a document's measures lie in its ``band`` of medians."""
    chars, usual_chars = F.col("chars_per_token"), F.col("band.chars_per_token")
    wider = 1 + FEW_DOCUMENTS_SLACK / F.sqrt("band.documents")
    factor = CHARS_PER_TOKEN_FACTOR * wider
    lowest = F.col("band.token_entropy") / (wider * (ENTROPY_FACTOR + ENTROPY_SLACK / F.col("n_words")))
    return (
        chars.between(usual_chars / factor, usual_chars * factor)
        & (F.col("token_entropy") >= lowest)
        & (F.col("fallback_share") <= F.col("band.fallback_share") + MORE_FALLBACK * wider)
    )


def judge_documents(docs: DataFrame, model_path: str, keep: list[str] = ["doc_id"]) -> DataFrame:
    """``keep``, the measures, ``base_failed`` and ``kept`` for every document."""
    shared_dir(docs.sparkSession)
    measured = measure_documents(docs, list(dict.fromkeys([*keep, "lang"])), model_path).checkpoint()
    measured = measured.withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    )
    sound = measured.where(~F.col("base_failed"))
    medians = F.struct(
        F.count(F.lit(1)).alias("documents"),
        *(F.percentile_approx(n, 0.5).alias(n) for n in ("chars_per_token", "fallback_share", "token_entropy")),
    )
    languages = sound.where(F.col("lang").isNotNull()).groupBy("lang").agg(medians.alias("of_language")).checkpoint()
    scripts = sound.groupBy("script").agg(medians.alias("of_script"))
    if languages.count() <= FEW_BANDS:
        languages = F.broadcast(languages)
    banded = (
        measured.join(languages, "lang", "left")
        .join(F.broadcast(scripts), "script", "left")  # one row for each of SCRIPTS at most, and "other"
        .withColumn("band", F.coalesce("of_language", "of_script"))
    )
    made = [f.split()[0] for f in MEASURES.split(", ")]
    return banded.select(
        *(c for c in keep if c not in made),
        *made,
        "base_failed",
        (~F.col("base_failed") & F.coalesce(_usual(), F.lit(False))).alias("kept"),
    )


def default_model(folder: str | None = None) -> str:
    return vocabulary("piece_bpe_32k.model", folder)
