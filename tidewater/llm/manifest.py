"""A tamper-evident manifest of a dataset: a hash tree over its rows, by source.

Every row is a leaf. Three neighbours at a time are hashed into one node until each source
has one; the nodes of all sources are reduced the same way to the root. A row's proof is
the list of its neighbours on the way up, with which anyone can recompute the root from
that one row.

A source of any size is cut into superblocks of ``BLOCK_NODES`` neighbours. Their top nodes
form the next, much smaller layer, and so on up to the root. On the way back each superblock
meets the outer nodes that its proofs need, in one cogroup that reduces the block, joins the
proofs and folds the rows to the root.

A path is a flat list of strings, two per level: the siblings to the left of the node,
concatenated, and those to its right.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.staging import broadcast_if_small, staged

FAN_IN = 3
BLOCK_LEVELS = 8
BLOCK_NODES = FAN_IN ** BLOCK_LEVELS


def hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_hash(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value behind its length in bytes, ``-`` for a null."""
    written = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in written]), 256)


def levels_above(nodes: int) -> int:
    """How often ``nodes`` neighbours are reduced until one is left."""
    levels = 0
    while FAN_IN ** levels < nodes:
        levels += 1
    return levels


def reduce_nodes(nodes: list[str], levels: int) -> list[list[str]]:
    """The given nodes and the ``levels`` levels above them."""
    tree = [nodes]
    for _ in range(levels):
        tree.append([hashed("".join(tree[-1][i:i + FAN_IN])) for i in range(0, len(tree[-1]), FAN_IN)])
    return tree


def path_of(tree: list[list[str]], at: int) -> list[str]:
    """The path of node ``at`` to the top of a reduced tree."""
    path = []
    for nodes in tree[:-1]:
        first = at - at % FAN_IN
        path += ["".join(nodes[first:at]), "".join(nodes[at + 1:first + FAN_IN])]
        at //= FAN_IN
    return path


def fold(node: str, path: Sequence[str]) -> str:
    """The node that ``node`` leads to with the siblings of ``path``."""
    for left, right in zip(path[::2], path[1::2]):
        node = hashed(left + node + right)
    return node


def in_order(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``tree``, ``at`` and ``n``: group number, place in the group, group size.

    Groups are numbered in ascending order (with gaps), nulls first. Rows are sorted across
    the cluster, so a group of any size, and any number of equal rows, is shared by many tasks.
    """
    key = F.coalesce(F.md5(F.col(group).cast("string")), F.lit(""))
    by = [F.col(c).asc_nulls_first() for c in (group, *order)]
    # The last sort key lets equal rows part; which of them comes first makes no difference.
    placed = staged(rows.withColumn("_key", key).withColumn("_row", F.monotonically_increasing_id()).orderBy(*by, "_row")
                    .drop("_row").withColumn("_id", F.monotonically_increasing_id()), "sorted-rows")
    part = F.shiftright("_id", 33)
    whole = Window.partitionBy("_key")
    # One row per group, and one more wherever a group goes on in the next partition.
    pieces = staged(placed.groupBy("_key", part.alias("_part")).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_size")).select(
        "_key", "_part", F.min("_first").over(whole).alias("tree"), F.sum("_size").over(whole).alias("n"),
        (F.sum("_size").over(whole.orderBy("_part")) - F.col("_size") - F.col("_first")).alias("_shift")), "group-pieces")
    return (placed.withColumn("_part", part).join(broadcast_if_small(pieces, 100_000), ["_key", "_part"])
            .withColumn("at", F.col("_id") + F.col("_shift")).drop("_key", "_part", "_id", "_shift"))


def _by_superblock(nodes: DataFrame, packs: int, at: Column | None = None):
    """Group nodes by superblock; small superblocks share one of ``packs`` groups."""
    block = F.floor(F.col("at") / BLOCK_NODES).cast("long") if at is None else at
    return nodes.withColumn("block", block).groupBy(F.pmod(F.xxhash64("tree", "block"), F.lit(packs)))


def _superblocks(nodes: pd.DataFrame) -> Iterator[tuple[int, int, pd.DataFrame, int, list[list[str]]]]:
    """Tree, number, rows in order, size of the whole tree, and reduced tree of each superblock."""
    for (tree, block), rows in nodes.sort_values("at").groupby(["tree", "block"]):
        n = int(rows["n"].iloc[0])
        yield int(tree), int(block), rows, n, reduce_nodes(list(rows["node"]), min(BLOCK_LEVELS, levels_above(n)))


def _top_nodes(nodes: pd.DataFrame) -> pd.DataFrame:
    found = [(tree, block, -(-n // BLOCK_NODES), reduced[-1][0]) for tree, block, _, n, reduced in _superblocks(nodes)]
    return pd.DataFrame(found, columns=["tree", "at", "n", "node"])


def _onward(outer: pd.DataFrame) -> dict[tuple[int, int], list[str]]:
    return {(tree, block): list(path) for tree, block, path in zip(outer["tree"], outer["block"], outer["path"])}


def _longer_paths(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Paths of the nodes of a layer, from those of its superblocks."""
    onward = _onward(outer)
    found = [(tree, at, path_of(reduced, k) + onward[tree, block])
             for tree, block, rows, _, reduced in _superblocks(nodes) for k, at in enumerate(rows["at"])]
    return pd.DataFrame(found, columns=["tree", "at", "path"])


def _proven_rows(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Proof of each row, the node of its source, and the root that its received form leads to."""
    onward = _onward(outer)
    found = []
    for tree, block, rows, n, reduced in _superblocks(nodes):
        beyond, top = onward[tree, block], reduced[-1][0]
        within = 2 * (levels_above(n) - len(reduced) + 1)
        subroot, root = fold(top, beyond[:within]), fold(top, beyond)
        for k, (row, leaf, received) in enumerate(zip(rows["id"], rows["node"], rows["received"])):
            path = path_of(reduced, k) + beyond
            found.append((row, leaf, subroot, hashed("".join(path)), root if received == leaf else fold(received, path)))
    return pd.DataFrame(found, columns=["id", "leaf", "subroot", "proof_sha256", "folded_root"])


def _layers(nodes: DataFrame, packs: int) -> list[DataFrame]:
    """``nodes``, the tops of their superblocks, and so on until every tree has one node."""
    layers = [nodes]
    while (layers[-1].agg(F.max("n")).first()[0] or 0) > 1:
        tops = _by_superblock(layers[-1].select("tree", "at", "n", "node"), packs).applyInPandas(
            _top_nodes, "tree long, at long, n long, node string")
        layers.append(staged(tops, "tree-nodes"))
    return layers


def _down(layers: list[DataFrame], paths: DataFrame, packs: int) -> DataFrame:
    """Carry the paths of the uppermost nodes down through the given layers."""
    for layer in reversed(layers):
        paths = staged(_by_superblock(layer.select("tree", "at", "n", "node"), packs).cogroup(
            _by_superblock(paths, packs, F.col("at"))).applyInPandas(_longer_paths, "tree long, at long, path array<string>"), "tree-paths")
    return paths


def dataset_manifest(rows: DataFrame, fields: Sequence[str], group: str, order: str, received: dict[str, str] | None = None) -> DataFrame:
    """The proof of every row: ``order``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root``, ``verified``.

    Leaves hash ``fields`` and stand in ascending ``order`` within their ``group``. To check
    a copy of the data, ``received`` names the columns that hold fields as they arrived:
    ``folded_root`` is what the received row and the original siblings lead to, and
    ``verified`` tells if that is the root. ``proof_sha256`` hashes all siblings.

    Nulls are values of their own and come first. Rows that repeat an ``order`` follow each
    other by leaf. Other columns are ignored. An empty table gives an empty result.
    """
    arrived = [F.col((received or {}).get(f, f)) for f in fields]
    leaves = staged(rows.select(F.col(order).alias("id"), F.col(group).alias("source"),
                                leaf_hash([F.col(f) for f in fields]).alias("node"), leaf_hash(arrived).alias("received")), "leaves")
    packs = max(1, leaves.count() // BLOCK_NODES)
    leaves = in_order(leaves, "source", ["id", "node"])
    by_source = _layers(leaves, packs)
    # The one node of each source is a leaf of the tree over all sources.
    subroots = staged(in_order(by_source[-1].select(F.col("tree").alias("of"), "node", F.lit("").alias("all")), "all", ["of"]), "subroots")
    over_all = _layers(subroots, packs)
    top = over_all[-1].select("tree", "at", F.array().cast("array<string>").alias("path"))
    paths = _down(over_all[:-1], top, packs)
    paths = subroots.join(paths, "at").select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("at"), "path")
    paths = _down(by_source[1:-1], paths, packs)

    root = over_all[-1].select("node").first()
    kind = rows.schema[order].dataType
    proven = _by_superblock(leaves.select("tree", "at", "n", F.col("id").cast("string").alias("id"), "node", "received"), packs).cogroup(
        _by_superblock(paths, packs, F.col("at"))).applyInPandas(
        _proven_rows, "id string, leaf string, subroot string, proof_sha256 string, folded_root string")
    return proven.select(F.col("id").cast(kind).alias(order), "leaf", "subroot", F.lit(root[0] if root else None).cast("string").alias("root"),
                         "proof_sha256", "folded_root").withColumn("verified", F.col("folded_root") == F.col("root"))
