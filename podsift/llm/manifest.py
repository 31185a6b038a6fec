"""A tamper-evident manifest of a dataset: one hash tree a group, one tree over their roots.

A document's leaf is a digest of all its fields.  Within a group, leaves are
ordered by id; every 16 consecutive nodes become their digest until one node
is left, the group's root.  The groups' roots, in order of the groups' names, form
one more tree, whose root stands for the whole dataset.

Trees are persistent: nothing in them is ever changed.  A document that was
tampered with makes a new version of the tree, which copies only its leaf's
ancestors and shares all other nodes.  The work is done in aligned blocks of
4,096 leaves: a block's task builds its part of the tree once and every
version's ancestors within it.  Blocks' top nodes are the leaves of the next round
of blocks, so that a group of any size takes few rounds; a version goes on above
its block along the siblings that lie on the way to the root.  No task holds more
than one block at a time, however large a group is.

Groups may be null and come first then, as do null ids.  Rows with one id are
ordered by their leaves.  Without rows there are no trees.
"""

from __future__ import annotations

import hashlib
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from podsift.operators.ranking import joined, numbered
from podsift.session import ship_package
from podsift.sources.sinks import stored

DIGITS = 64  # of a digest


class Shape(NamedTuple):
    """Nodes that have one parent, and levels of a block above its lowest nodes."""

    run: int = 16
    levels: int = 3

    @property
    def block(self) -> int:
        return self.run**self.levels


SIBLINGS = "array<struct<before:string,after:string>>"


def leaf_digest(*fields: Column | str) -> Column:
    """Digest of the fields' values, each with its length in front; ``-`` for null."""
    written = []
    for field in fields:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        written.append(F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*written), 256)


def digest(*parts: bytes) -> bytes:
    return hashlib.sha256(b"".join(parts)).hexdigest().encode()


class Block:
    """Neighbouring nodes of a tree and all nodes above them within the block.

    ``size`` is the number of nodes of the whole tree on the level of ``nodes``.
    Each level is one string of digests.
    """

    def __init__(self, nodes: list[bytes], size: int, shape: Shape):
        self.run = shape.run
        self.levels = [b"".join(nodes)]
        while size > 1 and len(self.levels) <= shape.levels:
            below = self.levels[-1]
            step = self.run * DIGITS
            self.levels.append(b"".join(digest(below[at : at + step]) for at in range(0, len(below), step)))
            size = -(-size // self.run)
        self.top = self.levels[-1]

    def siblings(self, at: int) -> list[tuple[bytes, bytes]]:
        """What stands before and after a node and each of its ancestors in their runs."""
        found = []
        for level in self.levels[:-1]:
            at, place = divmod(at, self.run)
            run = level[at * self.run * DIGITS : (at + 1) * self.run * DIGITS]
            found.append((run[: place * DIGITS], run[(place + 1) * DIGITS :]))
        return found


def copied_path(node: bytes, siblings: list[tuple[bytes, bytes]]) -> list[bytes]:
    """A version's own nodes, from its leaf up; all its other nodes are shared."""
    path = [node]
    for before, after in siblings:
        path.append(digest(before, path[-1], after))
    return path


def _kept(rows: DataFrame) -> DataFrame:
    return stored(rows, "manifest")


def _blocks(nodes: DataFrame, shape: Shape):
    return nodes.withColumn("block", F.expr(f"position div {shape.block}")).groupBy("group", "block")


def _block(nodes: pa.Table, shape: Shape) -> tuple[pa.Table, Block]:
    nodes = nodes.sort_by("position")
    return nodes, Block([d.encode() for d in nodes["digest"].to_pylist()], nodes["size"][0].as_py(), shape)


def _rows(schema: StructType, rows: list[tuple]) -> pa.Table:
    columns = zip(*rows) if rows else ((),) * len(schema)
    return pa.table({f.name: pa.array(list(c), to_arrow_type(f.dataType)) for f, c in zip(schema, columns)})


def _schema(group: StructField, results: str) -> StructType:
    return StructType([StructField("group", group.dataType), *StructType.fromDDL(results)])


def _tops(nodes: DataFrame, shape: Shape) -> DataFrame:
    """The top nodes of the blocks of ``nodes``: the nodes of the next round."""
    schema = _schema(nodes.schema["group"], "position bigint, size bigint, digest string")

    def top(key: tuple[pa.Scalar, ...], nodes: pa.Table) -> pa.Table:
        nodes, block = _block(nodes, shape)
        size = -(-nodes["size"][0].as_py() // shape.block)
        return _rows(schema, [(key[0].as_py(), key[1].as_py(), size, block.top.decode())])

    return _kept(_blocks(nodes, shape).applyInArrow(top, schema))


def _ways_up(nodes: DataFrame, shape: Shape) -> DataFrame:
    """(group, position, siblings, root): each node's way to the root of its tree."""
    schema = _schema(nodes.schema["group"], f"block bigint, position bigint, siblings {SIBLINGS}, root string")

    def ways(key: tuple[pa.Scalar, ...], nodes: pa.Table) -> pa.Table:
        nodes, block = _block(nodes, shape)
        rows = []
        for at, position in enumerate(nodes["position"].to_pylist()):
            siblings = [{"before": b.decode(), "after": a.decode()} for b, a in block.siblings(at)]
            rows.append((key[0].as_py(), key[1].as_py(), position, siblings, block.top.decode()))
        return _rows(schema, rows)

    within = _blocks(nodes, shape).applyInArrow(ways, schema)
    if (nodes.agg(F.max("size")).first()[0] or 0) <= shape.block:
        return within.drop("block")
    above = _ways_up(_tops(nodes, shape), shape).select(
        "group", F.col("position").alias("block"), F.col("siblings").alias("higher"), F.col("root").alias("top")
    )
    return joined(within.drop("root"), above, "group", "block").select(
        "group", "position", F.concat("siblings", "higher").alias("siblings"), F.col("top").alias("root")
    )


def versions(leaves: DataFrame, group: str = "source", key: str = "doc_id", shape: Shape = Shape()) -> DataFrame:
    """Every leaf's proof, and the version of the tree that the leaf found now makes.

    ``leaves`` has the columns ``group``, ``key``, ``leaf`` (the digest on record)
    and ``found`` (the digest of what is there now).  Returns ``key``, ``leaf``,
    ``subroot`` (the group's root), ``root``, ``proof_sha256`` (digest of all
    siblings from the leaf to the root) and ``copied``: the version's own nodes,
    from the leaf found to the version's root.  That equals ``root`` if nothing was
    changed.
    """
    ship_package(leaves.sparkSession)
    rows = _kept(leaves.select(F.col(group).alias("group"), F.col(key).alias("key"), "leaf", "found"))
    nodes = _kept(numbered(rows, [F.col("key"), F.col("leaf"), F.col("found")], ["group"]).withColumnRenamed("leaf", "digest"))
    in_group = _kept(_ways_up(_tops(nodes, shape), shape))
    subroots = in_group.where("position = 0").select("group", F.col("root").alias("digest"))
    subroots = subroots.select(F.lit(0).alias("group"), F.struct("group").alias("name"), "digest")
    subroots = _kept(numbered(_kept(subroots), [F.col("name")], ["group"]))
    across = joined(subroots.select("group", "position", "name"), _ways_up(subroots, shape), "group", "position")
    across = across.select("name.group", F.col("siblings").alias("higher"), "root")
    above = joined(in_group.withColumnRenamed("root", "subroot"), across, "group").select(
        "group", "position", F.concat("siblings", "higher").alias("siblings"), "subroot", "root"
    )
    results = "leaf string, subroot string, root string, proof_sha256 string, copied array<string>"
    schema = StructType([StructField(key, nodes.schema["key"].dataType), *StructType.fromDDL(results)])

    def follow(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, block = _block(nodes, shape)
        way = above.to_pylist()[0]
        higher = [(s["before"].encode(), s["after"].encode()) for s in way["siblings"]]
        rows = []
        for at, node in enumerate(nodes.select(["key", "digest", "found"]).to_pylist()):
            siblings = block.siblings(at) + higher
            proof = digest(*chain.from_iterable(siblings)).decode()
            copied = [n.decode() for n in copied_path(node["found"].encode(), siblings)]
            rows.append((node["key"], node["digest"], way["subroot"], way["root"], proof, copied))
        return _rows(schema, rows)

    return _blocks(nodes, shape).cogroup(above.groupBy("group", "position")).applyInArrow(follow, schema)
