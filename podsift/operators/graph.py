"""Connected components, and the duplicate episodes they find.

Components come from star contraction: every node hands its larger neighbours
to the smallest node it knows, then its smaller ones, until each component is
a star around its smallest member.  A chain of n links takes about log n
rounds.  ``min`` is combinable, so a node with very many links is reduced
inside each map task before its shuffle.  Every round is checkpointed to the
shared folder, so a lost executor costs one round at most.

Episodes are linked through key nodes (a trimmed guid, an audio URL) rather
than to each other, so a key shared by a million episodes adds a million
edges, not a million squared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podsift.functions.text import strip_ws
from podsift.session import shared_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, label): the smallest node that each node of ``links`` is linked to.

    ``links`` has two columns of one orderable type.  A link with a NULL end
    is ignored, and so is a link of a node to itself; a node without any other
    link has no row.
    """
    shared_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("big"), F.least(a, b).alias("small"))
    edges = edges.distinct().checkpoint()
    before = None
    while (now := _digest(edges)) != before:
        before = now
        edges = _hand_down(_hand_up(edges)).checkpoint()
    return edges.select(F.col("big").alias("node"), F.col("small").alias("label")).unionByName(
        edges.select(F.col("small").alias("node"), F.col("small").alias("label")).distinct()
    )


def _digest(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    mixed = F.xxhash64("big", "small").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mixed)).first())


def _hand_up(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node it knows."""
    smallest = (
        edges.select(F.col("big").alias("node"), F.col("small").alias("least"))
        .unionByName(edges.select(F.col("small").alias("node"), F.col("small").alias("least")))
        .groupBy("node")
        .agg(F.min("least").alias("least"))
    )
    return (
        edges.join(smallest, edges["small"] == smallest["node"])
        .select("big", F.col("least").alias("small"))
        .distinct()
    )


def _hand_down(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("big").agg(F.min("small").alias("least"))
    others = (
        edges.join(smallest, "big")
        .where(F.col("small") != F.col("least"))
        .select(F.col("small").alias("big"), F.col("least").alias("small"))
    )
    return others.unionByName(smallest.select("big", F.col("least").alias("small"))).distinct()


def episode_links(episodes: DataFrame) -> DataFrame:
    """(id, key): an episode's link keys; NULL and empty values never link."""
    guid = strip_ws("guid")
    by_guid = episodes.select("id", F.concat(F.lit("g:"), guid).alias("key")).where(
        guid.isNotNull() & (guid != "")
    )
    by_url = episodes.select("id", F.concat(F.lit("u:"), F.col("audiourl")).alias("key")).where(
        F.col("audiourl").isNotNull() & (F.col("audiourl") != "")
    )
    return by_guid.unionByName(by_url).distinct()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(id, label) where label is the smallest id of the id's component.

    ``edges`` is (id, key); ids sort before keys, so an id is the label.
    """

    def node(kind: int, name: str):
        return F.struct(F.lit(kind).alias("kind"), F.col(name).alias("name"))

    groups = linked_groups(edges.select(node(0, "id").alias("a"), node(1, "key").alias("b")))
    return groups.where("node.kind = 0").select(
        F.col("node.name").alias("id"), F.col("label.name").alias("label")
    )


def duplicate_episode_groups(spark: SparkSession, episodes: DataFrame) -> DataFrame:
    """(id, group_id, group_size) for episodes in a component of two or more."""
    labels = connected_components(spark, episode_links(episodes))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size")).where(
        F.col("group_size") >= 2
    )
    return labels.join(sizes, "label").select("id", F.col("label").alias("group_id"), "group_size")
