"""Exact comparison of items that share a bucket, when buckets overlap.

Candidate search for similar items yields buckets, and a pair may meet in many of them.
Here every pair that meets is compared, and a pair that passes is counted once: in the
first of its common buckets. Pairs never become rows. A task returns for each item the
number of its links and the smallest item it is connected to.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.staging import broadcast_if_small, staged

#: Items compared with each other at once; larger buckets are cut into blocks of this size.
BLOCK_ITEMS = 1_000
#: Rows of small buckets that share one task's table; a tenth of it is a table of its own.
PACK_ROWS = 2_000

#: Takes a table of items; returns a function that tells which of some rows match which others.
Comparer = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def _met_before(bucket: int, lists: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether row pairs share a bucket that comes before this one."""
    earlier = [x[:np.searchsorted(x, bucket)] for x in lists]
    flat = np.concatenate(earlier)
    if not len(flat):
        return np.zeros((len(a), len(b)), bool)
    _, column, times = np.unique(flat, return_inverse=True, return_counts=True)
    shared = times > 1  # a bucket of one row alone joins no pair
    row = np.repeat(np.arange(len(lists)), [len(x) for x in earlier])[shared[column]]
    held = np.zeros((len(lists), np.count_nonzero(shared)), np.float32)
    held[row, (np.cumsum(shared) - 1)[column[shared[column]]]] = 1
    return held[a] @ held[b].T > 0


def _smallest_reachable(links: np.ndarray, items_a: np.ndarray, items_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest item that each row (of a and of b) reaches over the links."""
    top = np.iinfo(np.int64).max
    label_a, label_b = items_a.copy(), items_b.copy()
    while True:
        new_a = np.minimum(label_a, np.where(links, label_b[None, :], top).min(1))
        new_b = np.minimum(label_b, np.where(links, new_a[:, None], top).min(0))
        if (new_a == label_a).all() and (new_b == label_b).all():
            return new_a, new_b
        label_a, label_b = new_a, new_b


def links_within_buckets(members: DataFrame, items: DataFrame, comparer: Comparer) -> DataFrame:
    """(``item``, ``n_links``, ``component``) of every item that matches another one.

    ``members`` has distinct (``bucket``, ``item``) rows and ``items`` one row per
    ``item`` with its ``weight`` (how many equal records it stands for) and whatever
    columns the comparer reads. ``n_links`` sums the weights of the matching items.
    A bucket of any size is compared whole: blocks of it meet pair by pair in tasks of
    bounded size.
    """
    members = staged(members, "members")
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    live = staged(members.join(sizes, "bucket"), "shared-buckets")
    small = F.col("n") <= PACK_ROWS // 10
    packs = max(1, live.where(small).count() // PACK_ROWS)
    of_item = live.groupBy("item").agg(F.array_sort(F.collect_set("bucket")).alias("buckets"))
    blocks = F.ceil(F.col("n") / BLOCK_ITEMS).cast("int")
    own = F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")
    placed = (live.withColumn("blocks", blocks).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
              .withColumn("pack", F.xxhash64("bucket", "low", "high"))
              .withColumn("pack", F.when(small, F.pmod("pack", F.lit(packs))).otherwise(F.col("pack")))
              .drop("n", "blocks", "other"))
    rows = placed.join(of_item.join(items, "item"), "item")

    def compare(table: pa.Table) -> pa.Table:
        bucket, low, high, own, item, weight = (
            table[c].to_numpy() for c in ("bucket", "low", "high", "own", "item", "weight"))
        lists = [np.asarray(x, np.int64) for x in table["buckets"].to_pylist()]
        matches = comparer(table)
        order = np.lexsort((high, low, bucket))
        cut = np.flatnonzero(np.diff(bucket[order]) | np.diff(low[order]) | np.diff(high[order])) + 1
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for rows in np.split(order, cut):
            within = low[rows[0]] == high[rows[0]]
            a = np.arange(len(rows)) if within else np.flatnonzero(own[rows] == low[rows])
            b = a if within else np.flatnonzero(own[rows] == high[rows])
            if not len(a) or not len(b):
                continue
            skip = _met_before(bucket[rows[0]], [lists[r] for r in rows], a, b)
            if within:
                np.fill_diagonal(skip, True)
            if skip.all():
                continue
            a, b = rows[a], rows[b]
            links = matches(a, b) & ~skip
            if not links.any():
                continue
            root_a, root_b = _smallest_reachable(links, item[a], item[b])
            found.append((item[a], links @ weight[b], root_a))
            if not within:
                found.append((item[b], links.T @ weight[a], root_b))
        if not found:
            return pa.table({"item": pa.array([], pa.int64()), "n_links": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
        item, n_links, root = (np.concatenate(x) for x in zip(*found))
        some = n_links > 0
        return pa.table({"item": item[some], "n_links": n_links[some].astype(np.int64), "root": root[some]})

    found = staged(rows.groupBy("pack").applyInArrow(compare, "item long, n_links long, root long"), "item-links")
    totals = found.groupBy("item").agg(F.sum("n_links").alias("n_links"))
    parts = connected_components(found.select(F.col("item").alias("a"), F.col("root").alias("b")))
    return totals.join(parts, "item")


def with_first(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` with the links of equal records added, and ``first`` of each component.

    ``classes`` has one row per ``item`` with its smallest ``id`` and its ``weight``;
    ``first`` is the least (``id``, ``item``) that links reach, so it names one item even
    if ids repeat.
    """
    own = F.struct("id", "item")
    linked = staged(classes.join(links, "item"), "linked-items")
    firsts = staged(linked.groupBy("component").agg(F.min(own).alias("least")), "first-items")
    reached = linked.join(broadcast_if_small(firsts), "component").select("item", "n_links", "least")
    return classes.join(reached, "item", "left").select(
        "item", (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("least", own).alias("first"))
