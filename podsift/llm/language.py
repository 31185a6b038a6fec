"""Language identification by compression.

A compressor that has seen a language writes a text of that language in fewer
bytes.  Every language gets a raw-content dictionary of zstandard made from
some of its labelled texts; a text is compressed with each dictionary in turn,
and the language that gives the smallest result is the answer.  If the second
smallest is hardly larger, the answer isn't reliable.  Only letters count, and
their case doesn't.

Dictionaries come from a bounded sample: at most ``SAMPLE_TEXTS`` texts and
``DICTIONARY_BYTES`` bytes for each language.  Predictions read whole texts, in
blocks, so that a long text doesn't outgrow its dictionary.

A null text, or one without any letter, has no language: ``und``, score 0.  So
has every text if there is no labelled text to learn from.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podsift.llm.common import per_document

UNDETERMINED = "und"
SAMPLE_TEXTS = 200
DICTIONARY_BYTES = 96 * 1024
# Characters that one text may give a dictionary, so that a few long texts don't fill it.
CHARS_PER_TEXT = 2048
BLOCK_BYTES = 8 * 1024
LEVEL = 6
# The second-best result must be larger by this share of the best.
NARROW_MARGIN = 0.01


def has_letter(text: str = "text") -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def letters(text: str) -> bytes:
    """The words of a text in lower case, without digits and punctuation."""
    return re.sub(r"[\W\d_]+", " ", text.lower()).encode()


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """language -> dictionary content, from ``doc_id``, ``text`` and ``lang``.

    The sample is the texts with the smallest hashes of their ids, so it is the
    same on every run and doesn't depend on the order of the rows.
    """
    usable = labelled.where(F.col("lang").isNotNull() & has_letter())
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        usable.select("doc_id", "lang")
        .withColumn("place", F.row_number().over(by_hash))
        .where(F.col("place") <= SAMPLE_TEXTS)
        .select("doc_id", "lang", "place")
    )
    sample = (
        usable.join(chosen, ["doc_id", "lang"])
        .select("lang", "place", F.substring("text", 1, CHARS_PER_TEXT).alias("part"))
        .collect()
    )
    parts: dict[str, list[bytes]] = {}
    for row in sorted(sample, key=lambda r: (r.lang, r.place, r.part)):
        parts.setdefault(row.lang, []).append(letters(row.part))
    return {lang: b" ".join(found)[:DICTIONARY_BYTES] for lang, found in parts.items()}


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], keep: list[str] = ["doc_id"]) -> DataFrame:
    """``keep``, ``lang_pred``, ``score`` and ``reliable`` for every document.

    ``score`` grows from 0 to 1 with the margin between the two smallest
    results; ``reliable`` is false where that margin is narrow.
    """

    def worker():
        import zstandard

        packers = {
            lang: zstandard.ZstdCompressor(
                level=LEVEL,
                dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                write_content_size=False,
                write_dict_id=False,
            )
            for lang, content in sorted(dictionaries.items())
        }
        for packer in packers.values():
            packer.compress(b"")

        def predict(text, lettered):
            if not lettered or not packers:
                return UNDETERMINED, 0.0, False
            data = letters(text)
            blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
            sizes = sorted((sum(len(p.compress(b)) for b in blocks), lang) for lang, p in packers.items())
            best, lang = sizes[0]
            if len(sizes) == 1:
                return lang, 1.0, True
            margin = (sizes[1][0] - best) / best
            return lang, min(1.0, 0.5 + 5 * margin), margin >= NARROW_MARGIN

        return lambda texts, lettered: [predict(*pair) for pair in zip(texts, lettered)]

    marked = docs.withColumn("_lettered", has_letter())
    return per_document(
        marked, keep, "lang_pred string, score double, reliable boolean", worker, ("text", "_lettered")
    )
