"""SimHash near-duplicates by multi-index hashing.

A document's fingerprint has 64 bits: bit ``b`` is set if more than half of its
word shingles' 64-bit hashes have it set.  Documents whose fingerprints differ
in at most ``max_distance`` bits are linked, and linked documents form groups.

Fingerprints are cut into segments.  If two of them differ in at most four
bits, one of the two 32-bit segments differs in at most two, so the balls of
radius one around both segments meet: every fingerprint enumerates its balls,
equal segment values fetch the candidates, and the whole distance decides.
Equal fingerprints are merged before that, so thousands of copies count once,
and the members of one segment value are linked as a spanning forest rather
than as all pairs.

A null or empty text, or one of white space only, has fingerprint zero and is
linked like any other.  Texts with fewer words than a shingle are one shingle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podsift.llm.common import WORD, per_document, row_key
from podsift.operators.graph import linked_groups
from podsift.session import shared_dir, ship_package

SEED = 42
HALF = (1 << 32) - 1
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint as a signed 64-bit integer."""
    import xxhash

    words = re.findall(WORD.encode(), (text or "").encode().translate(LOWER))
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:last].tolist(), ends[-last:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at : at + HASHES_AT_ONCE]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, key: str = "doc_id") -> DataFrame:
    """(``key``, simhash) of every whole text."""

    def worker():
        return lambda texts: [(simhash(t, shingle_words),) for t in texts]

    return per_document(docs, [key], "simhash bigint", worker)


def _forest(values: np.ndarray, max_distance: int) -> Iterator[tuple[np.uint64, np.uint64]]:
    """Links that connect the distinct ``values`` as all close pairs would."""
    rest = values.view(np.uint64)
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(rest ^ at) <= max_distance
            yield from ((at, other) for other in rest[near])
            reached.extend(rest[near])
            rest = rest[~near]


def close_pairs(distinct: DataFrame, max_distance: int = 4) -> DataFrame:
    """(a, b): links between distinct ``simhash`` values at most that far apart.

    Within one segment value the links are a spanning forest, which connects
    exactly what all its close pairs would connect.
    """
    if not 0 <= max_distance <= 5:
        raise ValueError("two segments with balls of radius one find distances up to five")
    ship_package(distinct.sparkSession)
    balls = F.array(F.lit(0), *(F.lit(1 << bit) for bit in range(32)))
    low, high = F.col("simhash").bitwiseAND(HALF), F.shiftrightunsigned("simhash", 32)
    keyed = distinct.select("simhash", F.explode(balls).alias("flip")).select(
        "simhash",
        F.explode(
            F.array(
                low.bitwiseXOR(F.col("flip")),
                F.shiftleft(F.lit(1).cast("long"), 32).bitwiseOR(high.bitwiseXOR(F.col("flip"))),
            )
        ).alias("segment"),
    )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys = held_values = np.empty(0, dtype=np.int64)
        for batch in _with_end(batches):
            if batch is None:
                keys, values, closed = held_keys, held_values, len(held_keys)
            else:
                keys = np.concatenate((held_keys, batch.column("segment").to_numpy()))
                values = np.concatenate((held_values, batch.column("simhash").to_numpy()))
                closed = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            borders = np.flatnonzero(np.diff(keys[:closed])) + 1
            starts = np.concatenate(([0], borders))
            ends = np.concatenate((borders, [closed]))
            shared = ends - starts > 1
            found = [
                pair
                for start, end in zip(starts[shared], ends[shared])
                for pair in _forest(values[start:end], max_distance)
            ]
            held_keys, held_values = keys[closed:], values[closed:]
            if found:
                a, b = np.array(found, dtype=np.uint64).view(np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (
        keyed.repartition("segment")
        .sortWithinPartitions("segment")
        .mapInArrow(links, "a bigint, b bigint")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _members(prints: DataFrame, key: str, max_distance: int) -> DataFrame:
    """(simhash, first, label): the smallest ``key`` and the group of each distinct ``simhash``."""
    first = prints.groupBy("simhash").agg(F.min(key).alias("first"))
    groups = linked_groups(close_pairs(first.select("simhash"), max_distance))
    return first.join(groups, first["simhash"] == groups["node"], "left").select(
        "simhash", "first", F.coalesce("label", "simhash").alias("label")
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """(doc_id, simhash, component_id): the smallest doc_id each document is linked to.

    ``component_id`` is the document's own id if nothing smaller is linked,
    directly or through others.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    members = _members(prints, "doc_id", max_distance)
    smallest = members.groupBy("label").agg(F.min("first").alias("component_id"))
    components = members.join(smallest, "label").select("simhash", "component_id")
    return prints.join(components, "simhash").select("doc_id", "simhash", "component_id")


def first_of_each_group(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """One row of each group of linked documents: that with the smallest id.

    A row without an id stays only if its whole group has none.  Of equal rows
    one stays.
    """
    shared_dir(docs.sparkSession)
    keyed = docs.withColumn("_row", row_key())
    prints = fingerprints(keyed, shingle_words, "_row").checkpoint()
    chosen = _members(prints, "_row", max_distance).groupBy("label").agg(F.min("first").alias("_row"))
    return keyed.join(chosen.select("_row"), "_row").dropDuplicates(["_row"]).select(*docs.columns)
