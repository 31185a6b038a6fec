"""The manifest's trees against a plain recursive version.  All documents are made up."""

from __future__ import annotations

import hashlib

import pytest

from podsift.llm import manifest


def plain(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str], run: int) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings from the bottom up, joined."""
    siblings, above = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + run, len(nodes))) for at in range(0, len(nodes), run)]
        for members in runs:
            for i in members:
                for leaf in above[i]:
                    siblings[leaf] += "".join(nodes[j] for j in members if j != i)
        above = [[leaf for i in members for leaf in above[i]] for members in runs]
        nodes = [plain(*(nodes[i] for i in members)) for members in runs]
    return nodes[0], siblings


@pytest.mark.parametrize("shape", [manifest.Shape(), manifest.Shape(2, 2)])
def test_proofs_against_a_plain_tree(spark, shape):
    sizes = {None: 3, "b": 70, "a": 1, "B": 16, "é": 5}
    rows = [(i, s, f"text {i}") for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string").repartition(7)
    leaf = manifest.leaf_digest("doc_id", "source", "text")
    leaves = docs.withColumn("leaf", leaf).withColumn(
        "found", manifest.F.when(manifest.F.col("doc_id") % 5 == 0, manifest.F.md5("leaf")).otherwise(manifest.F.col("leaf"))
    )
    found = {(r.subroot, r.doc_id): r for r in manifest.versions(leaves, shape=shape).collect()}
    assert len(found) == len(rows)
    trees = {}
    for source in sorted(sizes, key=lambda s: (s or "").encode()):
        name = "-" if source is None else f"{len(source.encode())}:{source}"
        texts = [plain(f"{len(str(i))}:{i}", name, f"{len(f'text {i}')}:text {i}") for i in range(sizes[source])]
        trees[source] = (texts, *tree(texts, shape.run))
    root, across = tree([t[1] for t in trees.values()], shape.run)
    for (leaves, subroot, siblings), higher in zip(trees.values(), across):
        for i, own in enumerate(leaves):
            row = found[subroot, i]
            assert (row.leaf, row.root, row.proof_sha256) == (own, root, plain(siblings[i], higher))
            assert (row.copied[-1] == root) == (i % 5 != 0)


def test_versions_share_all_but_the_changed_leafs_ancestors():
    leaves = [plain(str(i)).encode() for i in range(300)]
    block = manifest.Block(leaves, len(leaves), manifest.Shape())
    changed = leaves.copy()
    changed[77] = plain("changed").encode()
    copied = manifest.copied_path(changed[77], block.siblings(77))
    assert copied[-1] == manifest.Block(changed, len(leaves), manifest.Shape()).top and len(copied) == 4


def test_repeated_and_missing_ids_and_no_rows(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'x' AS source")
    leaf = manifest.leaf_digest("doc_id", "text")
    leaves = docs.withColumn("leaf", leaf).withColumn("found", leaf)
    found = manifest.versions(leaves).collect()
    assert len(found) == len(rows) and all(r.copied[-1] == r.root for r in found)
    assert manifest.versions(leaves.limit(0)).count() == 0
