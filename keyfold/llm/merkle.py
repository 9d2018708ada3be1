"""Merkle manifest of a dataset: one hash that stands for every row, and a proof per document.

Each document is a leaf.  The documents of a group (a language, say) form a
tree in the order of their ids, whose inner nodes hash up to eight neighbours.
The groups' roots form one more tree, whose root stands for the whole dataset.
A document's proof is what its path needs besides the leaf itself: the
siblings on every level up to the root.

A tree is cut into superblocks of 4,096 neighbouring nodes.  A first pass
reduces each superblock to its top node.  The tops are again nodes of a tree,
4,096 times smaller, and are treated in the same way until one is left.  On
the way back, each superblock is cogrouped with the one row that it lacks: the
siblings above its top.  With these a task finishes the proofs of its own
leaves alone, and folds each document as received into a root to compare.
Texts are hashed where they are read and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from keyfold.operators.indexing import dense_index
from keyfold.session import ship_package, stored

ARITY = 8  # nodes hashed into one
LEVELS = 4  # tree levels within a superblock
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_hash(values: Sequence[Column]) -> Column:
    """SHA-256 of the values in order: each as its length in bytes, a colon and its text, or ``-`` when null."""
    texts = [v.cast("string") for v in values]
    marked = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*(F.coalesce(m, F.lit("-")) for m in marked)), 256)


class Superblock:
    """Neighbouring nodes, reduced together as long as the tree of ``size`` nodes around them has several left."""

    def __init__(self, hashes: Sequence[str], size: int, levels: int) -> None:
        nodes, self.levels = list(hashes), []  # per level and node: its siblings before and after it, each joined
        while size > 1 and len(self.levels) < levels:
            runs = [nodes[at:at + ARITY] for at in range(0, len(nodes), ARITY)]
            self.levels.append([("".join(run[:k]), "".join(run[k + 1:])) for run in runs for k in range(len(run))])
            nodes = [digest("".join(run)) for run in runs]
            size = -(-size // ARITY)
        self.top, = nodes

    def path(self, place: int) -> list[str]:
        """Siblings before and after the path of the node at ``place``, in turn, level by level."""
        return [side for level, nodes in enumerate(self.levels) for side in nodes[place // ARITY ** level]]


def fold(node: str, path: Sequence[str]) -> str:
    """The root that ``node`` leads to along ``path``."""
    for before, after in zip(path[::2], path[1::2], strict=True):
        node = digest(before + node + after)
    return node


def _by_superblock(nodes: DataFrame, levels: int) -> GroupedData:
    return nodes.withColumn("block", F.floor(F.col("position") / ARITY ** levels)).groupBy("tree", "block")


def _above(nodes: DataFrame, largest: int, levels: int) -> DataFrame:
    """Per superblock of ``nodes``: the path from its top to the root of its tree, and that root (tree, block, path, root)."""
    width = ARITY ** levels

    def reduced(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("position")
        first = frame[["tree", "size", "position"]].head(1)
        size = int(first["size"].iat[0])
        return first.assign(size=-(-size // width), position=first["position"] // width,
                            hash=Superblock(frame["hash"], size, levels).top)

    columns = nodes.select("tree", "size", "position", "hash")
    tops = stored(_by_superblock(columns, levels).applyInPandas(reduced, columns.schema), "merkle")
    if largest > width:
        tops = paths(tops, -(-largest // width), levels)
    else:  # every top is a root
        tops = tops.withColumns({"path": F.array().cast("array<string>"), "root": F.col("hash")})
    return tops.select("tree", F.col("position").alias("block"), "path", "root")


def paths(nodes: DataFrame, largest: int, levels: int) -> DataFrame:
    """Each node's siblings up to the root of its tree, and that root (tree, position, path, root).

    ``nodes`` has tree, size (of the tree), position (from 0) and hash;
    ``largest`` is the greatest size.
    """
    def extended(inner: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        inner = inner.sort_values("position")
        block, rest = Superblock(inner["hash"], int(inner["size"].iat[0]), levels), list(outer["path"].iat[0])
        return inner[["tree", "position"]].assign(path=[block.path(k) + rest for k in range(len(inner))],
                                                  root=outer["root"].iat[0])

    return _by_superblock(nodes, levels).cogroup(_above(nodes, largest, levels).groupBy("tree", "block")).applyInPandas(
        extended, "tree bigint, position bigint, path array<string>, root string")


def verified_manifest(docs: DataFrame, received: Mapping[str, Column] | None = None, key: str = "doc_id",
                      group: str = "lang", columns: Sequence[str] = COLUMNS, levels: int = LEVELS) -> DataFrame:
    """The manifest of ``docs``, and whether each document as received still belongs to it.

    ``received`` gives the received values of columns that may differ from
    those in ``docs``.  Returns per row: ``key``, leaf, subroot (of its group),
    root, proof_sha256 (of its siblings up to the root), folded_root (from the
    received values and the original siblings) and verified.

    Null is a value of its own, also as a group, and differs from an empty
    text.  Rows with the same key stay apart, ordered by their hashes.  Columns
    that are not in ``columns`` don't count.  An empty table has an empty manifest.
    ``levels`` sets how many tree levels one task reduces at once, not the result.
    """
    ship_package(docs.sparkSession)
    arrived = [(received or {}).get(c, F.col(c)) for c in columns]
    hashes = [leaf_hash([F.col(c) for c in columns]).alias("hash"), leaf_hash(arrived).alias("arrived")]
    leaves = stored(docs.select(F.col(key).alias("id"), F.col(group).alias("branch"), *hashes), "merkle")
    ordered, _ = dense_index(leaves, ["branch", "id", "hash", "arrived"])
    branches = stored(ordered.groupBy("branch").agg(F.min("index").alias("start"), F.count("*").alias("size")), "merkle")
    numbered, count = dense_index(branches, ["start"], "tree")
    trees = stored(numbered.withColumnRenamed("branch", "name"), "merkle")
    nodes = (ordered.join(trees, F.col("branch").eqNullSafe(F.col("name")))
             .select("id", "tree", "size", (F.col("index") - F.col("start")).alias("position"), "hash", "arrived"))

    above = _above(nodes, trees.agg(F.max("size")).first()[0] or 0, levels)
    subroots = above.where("block = 0").select(F.lit(0).cast("bigint").alias("tree"), F.lit(count).cast("bigint").alias("size"),
                                               F.col("tree").alias("position"), F.col("root").alias("hash"))
    trunk = paths(subroots, count, levels).withColumnsRenamed({"tree": "0", "position": "tree", "path": "trunk", "root": "whole"})
    outer = above.join(trunk, "tree").select("tree", "block", F.concat("path", "trunk").alias("path"), "root", "whole")

    def proved(inner: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        inner = inner.sort_values("position")
        block, rest = Superblock(inner["hash"], int(inner["size"].iat[0]), levels), list(outer["path"].iat[0])
        found = [block.path(k) + rest for k in range(len(inner))]
        return pd.DataFrame({key: inner["id"], "leaf": inner["hash"],
                             "subroot": outer["root"].iat[0], "root": outer["whole"].iat[0],
                             "proof_sha256": [digest("".join(path)) for path in found],
                             "folded_root": [fold(leaf, path) for leaf, path in zip(inner["arrived"], found, strict=True)]})

    id_type = docs.schema[key].dataType.simpleString()
    proofs = _by_superblock(nodes, levels).cogroup(outer.groupBy("tree", "block")).applyInPandas(
        proved, f"`{key}` {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
