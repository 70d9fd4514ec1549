"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree splits the vectors again and again at the median of a random direction, and a
vector close to the split goes to both sides. Two similar vectors are then very likely to
share a leaf in one of the trees. Vectors of one leaf and one label are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.buckets import links_within_buckets, with_first
from tidewater.llm.staging import staged
from tidewater.sources.tables import read_table

TREES = 8
#: Vectors of each length whose medians place the splits; every vector is then put into the trees.
SAMPLE_ROWS = 20_000
LEAF_ROWS = 250
#: Distance from a split within which a unit vector goes to both sides, times sqrt(dimensions).
SPILL = 0.16


class Tree:
    """One tree: a random direction for each level and a threshold for each inner node."""

    def __init__(self, sample: np.ndarray, total: int, seed: int):
        self.rng = np.random.default_rng(seed)
        self.directions: list[np.ndarray] = []
        self.nodes: list[tuple[float, int, int] | None] = []
        self.spill = SPILL / np.sqrt(max(1, sample.shape[1]))
        self._grow(sample, total / max(1, len(sample)), 0)

    def _direction(self, level: int, size: int) -> np.ndarray:
        while len(self.directions) <= level:
            d = self.rng.normal(size=size)
            self.directions.append(d / np.linalg.norm(d))
        return self.directions[level]

    def _grow(self, sample: np.ndarray, share: float, level: int) -> int:
        at = len(self.nodes)
        self.nodes.append(None)
        if len(sample) * share <= LEAF_ROWS or len(sample) < 40 or level > 40:
            return at
        along = sample @ self._direction(level, sample.shape[1])
        middle = float(np.median(along))
        left, right = along <= middle, along > middle
        if right.any() and left.any():
            self.nodes[at] = (middle, self._grow(sample[left], share, level + 1), self._grow(sample[right], share, level + 1))
        return at

    def leaves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) of every leaf that each vector falls into."""
        rows, leaves = [], []
        todo = [(0, 0, np.arange(len(x)))]
        while todo:
            node, level, own = todo.pop()
            if not len(own):
                continue
            split = self.nodes[node]
            if split is None:
                rows.append(own)
                leaves.append(np.full(len(own), node))
                continue
            along = x[own] @ self.directions[level]
            todo.append((split[1], level + 1, own[along <= split[0] + self.spill]))
            todo.append((split[2], level + 1, own[along > split[0] - self.spill]))
        return np.concatenate([np.zeros(0, np.int64), *rows]), np.concatenate([np.zeros(0, np.int64), *leaves])


def _unit(column: pa.Array) -> np.ndarray:
    """Vectors of an Arrow list column as unit rows in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.93, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label", trees: int = TREES) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id``, ``kept`` and ``first_row``.

    ``n_links`` counts the other vectors of the same label with a cosine of at least
    ``similarity``; the component is the smallest id that links reach. ``kept`` marks the
    rows with that id, and ``first_row`` just one row of each component, also if ids repeat. Equal vectors are compared as one. A vector links with nothing if its id, label, one component or the
    vector itself is null, or if it is zero or not finite. Only vectors of one length are
    compared. An empty table gives an empty result.
    """
    sound = (F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull()
             & F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
             & F.exists("v", lambda c: c != 0))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("v")).select(
        "id", "label", F.when(sound, F.col("v")).alias("v"), F.when(sound, F.xxhash64("label", "v")).alias("item"))
    # Numbered, so that one of several equal rows can be kept.
    rows = staged(rows.withColumn("row", F.monotonically_increasing_id()), "rows")
    classes = staged(rows.where("item is not null").groupBy("item").agg(
        F.min(F.struct(F.col("id").cast("long").alias("id"), "row")).alias("least"), F.count(F.lit(1)).alias("weight"),
        F.any_value("v").alias("v"), F.any_value("label").alias("label"), F.any_value(F.size("v")).alias("length")), "vectors")
    grown: dict[int, list[Tree]] = {}
    draws = 1 << 20
    for length, total in classes.groupBy("length").count().collect():
        drawn = F.pmod(F.xxhash64("item"), F.lit(draws)) < draws * min(1.0, SAMPLE_ROWS / total)
        sample = _unit(classes.where((F.col("length") == length) & drawn).select("v").toArrow()["v"])
        grown[length] = [Tree(sample, total, seed) for seed in range(trees)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).to_numpy()
            for length in np.unique(sizes):
                some = pa.array(np.flatnonzero(sizes == length))
                item = batch.column(0).take(some).to_numpy()
                x = _unit(batch.column(1).take(some))
                for k, tree in enumerate(grown[length]):
                    row, leaf = tree.leaves(x)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(item[row]), pa.array(np.full(len(row), k, np.int32)), pa.array(leaf.astype(np.int32))],
                        ["item", "tree", "leaf"])

    def comparer(table: pa.Table):
        item, first, back = np.unique(table["item"].to_numpy(), return_index=True, return_inverse=True)
        vectors = table["v"].combine_chunks()

        def matches(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return _unit(vectors.take(pa.array(a))) @ _unit(vectors.take(pa.array(b))).T >= similarity
        return matches

    placed = classes.select("item", "v", "length").mapInArrow(place, "item long, tree int, leaf int")
    members = placed.join(classes.select("item", "label", "length"), "item").select(
        F.xxhash64("tree", "leaf", "label", "length").alias("bucket"), "item")
    links = links_within_buckets(members, classes.select("item", "weight", "v"), comparer)
    known = with_first(classes.select("item", F.col("least").alias("id"), "weight"), links).select(
        "item", "n_links", F.col("first.id").alias("least"))
    return rows.select("id", "item", "row").join(known, "item", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("least.id", F.col("id").cast("long")).alias("component_id"),
        F.coalesce(F.col("least.id") == F.col("id"), F.lit(True)).alias("kept"),
        F.coalesce(F.col("row") == F.col("least.row"), F.lit(True)).alias("first_row"))


def embedding_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.93 or more within a label."""
    return near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))
