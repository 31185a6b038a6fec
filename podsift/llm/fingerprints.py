"""Document fingerprints by one-permutation MinHash, in column expressions only.

A text's word shingles are hashed once and dealt into bins; each bin keeps its
smallest hash.  Empty bins borrow from a filled one chosen by a hash of both
bins' numbers, the same in every document, which keeps the estimate unbiased.
The low bits of all bins, packed into a string of hexadecimal digits, are the
fingerprint.  Two fingerprints' likeness is their share of equal bins,
corrected for the bins that agree by chance.

Texts with fewer words than a shingle are one shingle; null, empty and blank
texts have no shingle and share the fingerprint of zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podsift.operators.ranking import numbered

BINS = 128
LOW_BITS = 8
SHINGLE_WORDS = 5
# Bits of a hash that are kept behind its bin's number.
KEPT_BITS = 48
# Documents that are ordered together when looking for each one's successor.
ORDERED_TOGETHER = 512
# Ranges of ids at most, as all tasks know their limits; 100 TB make ranges of 1 GB.
MOST_RANGES = 100_000


def bin_minima(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Sorted (bin, smallest hash) pairs of the filled bins, packed into longs."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(h) - (shingle_words - 1), F.lit(1)))
        parts = [F.lit(n) for n in range(shingle_words)]
        return F.when(F.size(h) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(starts, lambda i: F.xxhash64(*(F.get(h, i - 1 + n) for n in parts)))
        )

    packed = F.transform(
        _once(hashes, shingles), lambda h: F.shiftrightunsigned(h, 64 - KEPT_BITS - BINS.bit_length() + 1)
    )
    return _once(
        F.sort_array(packed),
        lambda s: F.filter(s, lambda v, i: (i == 0) | (_bin(v) != _bin(F.get(s, i - 1)))),
    )


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed a single time."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _bin(packed: Column) -> Column:
    return F.shiftright(packed, KEPT_BITS)


def low_bits(minima: Column) -> Column:
    """The low bits of every bin, empty ones filled from others."""
    bins = F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long"))

    def lender(b: Column) -> Column:
        """The filled bin that an empty one's hashes put first."""
        turns = F.transform(minima, lambda m: F.struct(F.xxhash64(b, _bin(m)).alias("turn"), m.alias("minimum")))
        return F.array_min(turns)["minimum"]

    filled = F.map_from_arrays(F.transform(minima, _bin), minima)
    return F.when(F.size(minima) == 0, F.transform(bins, lambda b: F.lit(0).cast("long"))).otherwise(
        _once(
            filled,
            lambda found: F.transform(
                bins, lambda b: F.coalesce(F.try_element_at(found, b), lender(b)).bitwiseAND((1 << LOW_BITS) - 1)
            ),
        )
    )


def packed(bits: Column) -> Column:
    digits = LOW_BITS // 4
    return F.lower(F.array_join(F.transform(bits, lambda v: F.lpad(F.hex(v), digits, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles of two texts' low bits, from 0 to 1."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / BINS
    chance = 1 / (1 << LOW_BITS)
    return F.greatest((equal - chance) / (1 - chance), F.lit(0.0))


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "low_bits") -> DataFrame:
    """``docs`` with the low bits of its texts' bins; ``packed`` makes them a string."""
    minima = f"_{name}_minima"
    return docs.withColumn(minima, bin_minima(F.col(text))).withColumn(name, low_bits(F.col(minima))).drop(minima)


def with_next_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_id, next_text): the document with the next larger id.

    The last document's successor is the first.  Ids are cut into ranges of equal
    numbers of documents, each of which is sorted on its own.  The first document of
    a range is also sent to the end of the range before it, so texts are shuffled
    once.  Null texts are empty; null ids come first, and rows with one id are ordered
    by their texts.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    placed = numbered(docs.select("doc_id"), [F.col("doc_id")])
    total = placed.agg(F.max("size")).first()[0] or 0
    together = max(ORDERED_TOGETHER, -(-total // MOST_RANGES))
    cuts = [row.doc_id for row in placed.where(F.col("position") % together == 0).orderBy("position").collect()]
    limits = sorted(set(cuts[1:]) - {None, *cuts[:1]})
    # A constant that Spark works out once; every row looks up a few of its entries.
    known = (F.split(F.lit(",".join(map(str, limits))), ",") if limits else F.array()).cast("array<bigint>")
    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(len(limits).bit_length() or 1))))

    def further(at: Column, step: Column) -> Column:
        return F.when(F.get(known, at + step - 1) <= F.col("doc_id"), at + step).otherwise(at)

    # Halving finds how many limits an id has reached.
    ranged = docs.withColumn("range", F.aggregate(steps, F.lit(0), further))

    def place(number: Column, turn: int) -> Column:
        return F.struct(number.alias("range"), F.lit(turn).alias("turn"))

    opens_range = F.get(known, F.col("range") - 1) == F.col("doc_id")
    opens_table = F.col("doc_id").eqNullSafe(F.lit(cuts[0] if cuts else None))
    places = F.array(
        place(F.col("range"), 0),
        F.when(opens_range, place(F.col("range") - 1, 1)),
        F.when(opens_table, place(F.lit(len(limits)), 2)),
    )
    sent = ranged.select("doc_id", "text", F.inline(F.filter(places, lambda p: p.isNotNull())))
    within = Window.partitionBy("range").orderBy("turn", "doc_id", "text")
    following = sent.withColumn("next_id", F.lead("doc_id").over(within)).withColumn(
        "next_text", F.lead("text").over(within)
    )
    return following.where("turn = 0").select("doc_id", "text", "next_id", "next_text")
