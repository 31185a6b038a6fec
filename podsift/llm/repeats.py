"""Removing long passages that occur more than once.

Every byte covered by a ``length``-byte string that also starts anywhere else,
in the same document or another, is marked; strings are judged on the texts as
given, and matches never cross documents.

Suffixes are sorted column by column: texts are laid side by side, one symbol
of each is added per round from the end, and every round updates the order of
the suffixes (the collection's Burrows-Wheeler transform) and the prefixes that
neighbours in that order have in common.  A string repeats if its suffix shares
``length`` symbols with a neighbour.

A round per symbol of the longest text would never end on a large corpus, so
texts are first cut into short stretches that can be laid side by side.  Every
start of a string belongs to one anchor, the smallest hash of the grams inside
the string, which is the same wherever the string occurs; consecutive starts
with one anchor form a stretch.  A stretch whose anchor occurs once repeats
nowhere.  Equal stretches are counted and settled without looking further.
Only different stretches with equal anchors, the edges of repeated passages,
are sorted, aligned at their anchors: a few hundred rounds for any corpus.

The edges of a passage that many documents quote are too many to sort at once.
The range of starts in such a group is halved.  All strings that start in one
half share bytes, more than those of the whole range, and only stretches equal
in these stay together.  Equal halves are counted and settled as before.  In
the end a half has one start, and its strings are equal or apart.

Null and empty texts, and texts shorter than ``length``, lose nothing.  Rows may
lack a ``doc_id`` or share one; equal rows are copies of each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podsift.llm.common import per_document
from podsift.session import shared_dir, ship_package

LENGTH = 400
# Starts that are hashed at once; a longer text takes several turns.
SEGMENT = 1 << 20
# Stretches that are sorted at once; larger groups are split before.
SORTED_ROWS = 16_384

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xBF58476D1CE4E5B9)
NO_SYMBOL = 256


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * MIX
    return h ^ (h >> np.uint64(29))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    padding = np.full(-len(values) % width, ~np.uint64(0))
    blocks = np.concatenate((values, padding)).reshape(-1, width)
    up_to = np.minimum.accumulate(blocks, axis=1).ravel()
    onwards = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(onwards[:n], up_to[width - 1 : width - 1 + n])


def stretches(data: bytes, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(first start, last start, anchor's place, anchor's hash, hash of all its bytes)."""
    gram = length // 2
    size = SEGMENT + length
    powers, inverse = _powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size)
    symbols = np.frombuffer(data, dtype=np.uint8)
    for base in range(0, len(symbols) - length + 1, SEGMENT):
        part = symbols[base : base + SEGMENT + length - 1].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_mixed(part) * powers[: len(part)], out=sums[1:])
        grams = _mixed((sums[gram:] - sums[:-gram]) * inverse[: len(part) - gram + 1])
        ranked = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
        anchors = (_sliding_minimum(ranked, length - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        borders = np.flatnonzero(np.diff(anchors)) + 1
        first = np.concatenate(([0], borders))
        last = np.concatenate((borders, [len(anchors)])) - 1
        whole = _mixed((sums[last + length] - sums[first]) * inverse[first] + (last - first).astype(np.uint64))
        at = anchors[first]
        yield from zip(
            (first + base).tolist(),
            (last + base).tolist(),
            (at + base).tolist(),
            grams[at].view(np.int64).tolist(),
            whole.view(np.int64).tolist(),
        )


def repeated_columns(symbols: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Where a string of ``length`` symbols repeats in another row of its group.

    ``symbols`` has one row per column and one column per aligned stretch, with
    ``NO_SYMBOL`` outside a stretch.  The result is true where a repeated string
    starts.  Rounds go from the last column to the first.
    """
    n = symbols.shape[1]
    order = np.argsort(groups, kind="stable")
    common = np.zeros(n + 1, dtype=np.int32)  # with the suffix before it in the order
    found = np.zeros(symbols.shape, dtype=bool)
    for column in range(len(symbols) - 1, -1, -1):
        added = symbols[column, order]
        keys = groups[order] * (NO_SYMBOL + 1) + added
        moved = np.argsort(keys, kind="stable")
        between = np.minimum.reduceat(common, moved + 1)[:-1]
        keys, added = keys[moved], added[moved]
        same = (keys[1:] == keys[:-1]) & (added[1:] != NO_SYMBOL)
        common[1:n] = np.where(same, between + 1, 0)
        order = order[moved]
        found[column, order] = np.maximum(common[:n], common[1:]) >= length
    return found


def _runs(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last of consecutive numbers."""
    borders = np.flatnonzero(np.diff(starts) > 1)
    return zip(starts[np.concatenate(([0], borders + 1))].tolist(), starts[np.append(borders, -1)].tolist())


STRETCH = "first:bigint,last:bigint,anchor:bigint,anchor_hash:bigint,whole_hash:bigint"


def repeated_starts(docs: DataFrame, length: int = LENGTH, keep: tuple[str, ...] = ()) -> DataFrame:
    """(_row, first, last): runs of starts of strings that occur elsewhere.

    ``docs`` has ``text`` and ``_row``, a binary key; see ``_pieces`` for ``keep``.
    """
    shared_dir(docs.sparkSession)

    def find():
        names = [field.split(":")[0] for field in STRETCH.split(",")]
        return lambda texts: [
            ([dict(zip(names, found)) for found in stretches((t or "").encode(), length)],) for t in texts
        ]

    found = (
        per_document(docs, ["_row"], f"found array<struct<{STRETCH}>>", find)
        .select("_row", F.inline("found"))
    )
    # Most anchors occur once.  Finding them all again costs less than storing them.
    shared = found.groupBy("anchor_hash").agg(F.count(F.lit(1)).alias("places")).where("places > 1")
    found = found.join(shared.select("anchor_hash"), "anchor_hash").checkpoint()
    kinds = found.groupBy("anchor_hash", "whole_hash").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("_row", "first", "last", "anchor")).alias("one"),
    )
    kinds = kinds.checkpoint()
    settled = found.join(kinds.where("copies > 1"), ["anchor_hash", "whole_hash"]).select("_row", "first", "last")
    several = kinds.groupBy("anchor_hash").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    edges = kinds.join(several, "anchor_hash").select("anchor_hash", "kinds", "one.*")
    too_many = F.col("kinds") > SORTED_ROWS
    small = _pieces(docs, edges.where(~too_many), length, keep)
    if several.where(too_many).isEmpty():
        return settled.unionByName(_sorted_edges(small, length))
    halved, rest = split_groups(_pieces(docs, edges.where(too_many), length, keep), length, SORTED_ROWS)
    return settled.unionByName(halved).unionByName(_sorted_edges(small.unionByName(rest), length))


def _pieces(docs: DataFrame, edges: DataFrame, length: int, keep: tuple[str, ...]) -> DataFrame:
    """(_row, anchor_hash, first, before, symbols): the bytes of stretches.

    ``before`` counts the bytes from the first start to the anchor.  ``keep``
    names columns that are read though not needed, so that Spark can use the
    same shuffled texts here and where passages are cut.
    """
    of_document = edges.groupBy("_row").agg(
        F.collect_list(F.struct("first", "last", "anchor", "anchor_hash")).alias("edges")
    )

    def cut():
        def pieces(text, found):
            data = text.encode()
            return [
                {"anchor_hash": e["anchor_hash"], "first": e["first"], "before": e["anchor"] - e["first"],
                 "symbols": data[e["first"] : e["last"] + length]}
                for e in found
            ]

        return lambda texts, found: [(pieces(*pair),) for pair in zip(texts, found)]

    piece = "anchor_hash:bigint,first:bigint,before:bigint,symbols:binary"
    return per_document(
        docs.join(of_document, "_row"), ["_row", *keep], f"pieces array<struct<{piece}>>", cut, ("text", "edges")
    ).select("_row", F.inline("pieces"))


def split_groups(pieces: DataFrame, length: int, most: int) -> tuple[DataFrame, DataFrame]:
    """Repeated starts found by halving, and pieces in groups of at most ``most`` rows.

    Both ``pieces`` and those returned are grouped by ``anchor_hash``.  A start's
    column is its place relative to the anchor, the same in all equal strings.
    """
    reach = length - length // 2
    names = pieces.columns
    column = F.lit(reach) - F.col("before")
    rows = pieces.withColumns({"low": F.lit(0), "high": F.lit(reach)})
    settled, small = [], []
    for _ in range(reach.bit_length()):
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.array(
            F.struct(F.col("low").alias("low"), middle.alias("high")),
            F.struct((middle + 1).alias("low"), F.col("high").alias("high")),
        )
        last = column + F.length("symbols") - length
        skipped, size = F.col("from") - F.col("column"), F.col("to") - F.col("from") + length
        halved = (
            rows.withColumns({"column": column, "last": last, "half": F.explode(halves)})
            .withColumns({"from": F.greatest("column", "half.low"), "to": F.least("last", "half.high")})
            .where(F.col("from") <= F.col("to"))
            .select(
                "_row",
                "anchor_hash",
                (F.col("first") + skipped).alias("first"),
                (F.lit(reach) - F.col("from")).alias("before"),
                F.col("symbols").substr((skipped + 1).cast("int"), size.cast("int")).alias("symbols"),
                "half.low",
                "half.high",
            )
        )
        shared = F.col("symbols").substr(
            (F.col("high") - column + 1).cast("int"), F.col("low") - F.col("high") + length
        )
        hashes = {"anchor_hash": F.xxhash64("anchor_hash", "low", shared), "whole_hash": F.xxhash64("before", "symbols")}
        keyed = halved.withColumns(hashes).checkpoint()
        kinds = (
            keyed.groupBy("anchor_hash", "whole_hash")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("_row", "first")).alias("one"))
            .checkpoint()
        )
        settled.append(
            keyed.join(kinds.where("copies > 1"), ["anchor_hash", "whole_hash"]).select(
                "_row", "first", (F.col("first") + F.length("symbols") - length).alias("last")
            )
        )
        several = kinds.groupBy("anchor_hash").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
        ones = kinds.join(several, "anchor_hash").select("anchor_hash", "whole_hash", "kinds", "one.*")
        different = keyed.join(ones, ["anchor_hash", "whole_hash", "_row", "first"])
        small.append(different.where(F.col("kinds") <= most).select(*names))
        rows = different.where(F.col("kinds") > most).select(*names, "low", "high")
        if several.where(F.col("kinds") > most).isEmpty():
            break
    return reduce(DataFrame.unionByName, settled), reduce(DataFrame.unionByName, small)


def _sorted_edges(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated starts within different stretches that share an anchor."""
    ship_package(pieces.sparkSession)
    reach = length - length // 2
    aligned = pieces.repartition("anchor_hash").sortWithinPartitions("anchor_hash")

    def sort_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches):
            groups = rows.column("anchor_hash").to_numpy()
            groups = np.concatenate(([0], np.cumsum(groups[1:] != groups[:-1])))
            before = rows.column("before").to_numpy()
            symbols = np.full((len(groups), reach + reach + length), NO_SYMBOL, dtype=np.int16)
            for row, (skipped, piece) in enumerate(zip((reach - before).tolist(), rows.column("symbols"))):
                data = np.frombuffer(piece.as_buffer(), dtype=np.uint8)
                symbols[row, skipped : skipped + len(data)] = data
            found = repeated_columns(np.ascontiguousarray(symbols.T), groups, length).T
            keys, first = rows.column("_row").to_pylist(), rows.column("first").to_numpy()
            runs = [
                (keys[row], a, b)
                for row in np.flatnonzero(found.any(axis=1))
                for a, b in _runs(np.flatnonzero(found[row]) - (reach - before[row]) + first[row])
            ]
            if runs:
                types = pa.binary(), pa.int64(), pa.int64()
                columns = [pa.array(list(c), t) for c, t in zip(zip(*runs), types)]
                yield pa.RecordBatch.from_arrays(columns, ["_row", "first", "last"])

    return aligned.mapInArrow(sort_columns, "_row binary, first bigint, last bigint")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by anchor, many at a time but never part of a group."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        hashes = batch.column("anchor_hash").to_numpy()
        if not len(hashes):
            continue
        start = 0
        for border in [*(np.flatnonzero(np.diff(hashes)) + 1).tolist()]:
            if rows + border - start >= SORTED_ROWS:
                yield pa.Table.from_batches([*held, batch.slice(start, border - start)]).combine_chunks()
                held, rows, start = [], 0, border
        held.append(batch.slice(start))
        rows += len(hashes) - start
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _row_key() -> Column:
    """The document's id and a hash of its text: rows with one id and different texts are apart.

    Spark sees that it is never null, so all joins by it can share the shuffled texts.
    """
    text = F.lpad(F.hex(F.xxhash64("text")), 16, "0")
    key = F.unhex(F.concat(F.coalesce(F.lpad(F.hex("doc_id"), 16, "0"), F.lit("")), text))
    return F.coalesce(key, F.lit(bytearray()))


def without_repeats(
    docs: DataFrame, keep: list[str], length: int = LENGTH, whole_characters: bool = False
) -> DataFrame:
    """``keep``, ``n_bytes``, ``removed`` (spans of bytes) and ``kept_bytes``.

    With ``whole_characters``, ``kept_bytes`` also lacks what a cut inside a
    character leaves of it, so that it is valid text.
    """
    keep = list(dict.fromkeys(keep))
    docs = docs.select(*keep, "text").withColumn("_row", _row_key())
    runs = repeated_starts(docs, length, tuple(keep))
    of_document = runs.groupBy("_row").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    with_runs = docs.join(of_document, "_row", "left").select(*keep, "text", "runs")

    def remove():
        def cut(text, runs):
            data = (text or "").encode()
            spans: list[list[int]] = []
            for first, last in sorted((r["first"], r["last"] + length) for r in runs or ()):
                if spans and first <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], last)
                else:
                    spans.append([first, last])
            edges = [0, *(edge for span in spans for edge in span), len(data)]
            pieces = [data[a:b] for a, b in zip(edges[::2], edges[1::2])]
            if whole_characters:
                pieces = [piece.decode(errors="ignore").encode() for piece in pieces]
            kept = b"".join(pieces)
            return len(data), [{"start": a, "end": b} for a, b in spans], kept

        return lambda texts, runs: [cut(*pair) for pair in zip(texts, runs)]

    return per_document(
        with_runs,
        keep,
        "n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept_bytes binary",
        remove,
        ("text", "runs"),
    )
