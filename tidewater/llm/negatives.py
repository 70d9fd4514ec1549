"""Hard negatives for contrastive training, found with an inverted multi-index.

A hard negative resembles an anchor, but has another label and stays clearly behind one of
the anchor's positives. Vectors are cut in two halves, each with a codebook of its own; a
cell holds the vectors that share both codes. A search visits the cells in falling order of
the best score they could hold, and ends as soon as no other cell can change its answer.
The answer is therefore exact, whatever the codebooks look like.

The table is dealt evenly into blocks, each indexed by one task, and anchors come in slabs.
Every slab meets every block, and the best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.staging import staged

CODES = 16
#: Vectors of each length that the codebooks are fitted on; every vector is then indexed.
SAMPLE_ROWS = 20_000
BLOCK_ROWS = 20_000
SLAB_ANCHORS = 5_000
#: Vectors scored at once; the bound is checked in between.
_STRIDE = 512
_FAR = 1 << 62
_NO_ID = (1 << 63) - 1


def whole_numbers(vectors: pa.Array | pa.ChunkedArray, scale: int) -> np.ndarray:
    """Rows of ``floor(scale * x)``, as doubles."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    x = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * x).reshape(len(flat), -1)


def nearest(x: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    return ((codebook ** 2).sum(1) - 2 * x @ codebook.T).argmin(1)


def fit_codebook(x: np.ndarray, seed: int, steps: int = 12) -> np.ndarray:
    """``CODES`` centres of the given half vectors, by k-means."""
    distinct = np.unique(x, axis=0) if x.shape[1] else x[:1]
    centres = np.random.default_rng(seed).permutation(distinct)[:CODES]
    for _ in range(steps):
        own = nearest(x, centres)
        centres = np.stack([x[own == k].mean(0) if (own == k).any() else centres[k] for k in range(len(centres))])
    return centres


class MultiIndex:
    """Vectors in cells of two half codes, with the radius of every code."""

    def __init__(self, x: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray]):
        self.x, self.codebooks, self.half = x, codebooks, codebooks[0].shape[1]
        codes, self.radii = [], []
        for part, centres in zip(self.halves(x), codebooks):
            code = nearest(part, centres)
            radius = np.full(len(centres), -np.inf)  # a code without vectors is never visited
            np.maximum.at(radius, code, np.linalg.norm(part - centres[code], axis=1))
            codes.append(code)
            self.radii.append(radius)
        cell = codes[0] * len(codebooks[1]) + codes[1]
        self.order = np.argsort(cell, kind="stable")
        self.start = np.searchsorted(cell[self.order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))
        self.largest = np.abs(x).max(initial=0)

    def halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x[..., :self.half], x[..., self.half:]

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Vectors of each cell and a bound of their scores, the highest bound first."""
        best, ranked = [], []
        for part, centres, radius in zip(self.halves(query), self.codebooks, self.radii):
            bound = np.where(radius >= 0, centres @ part + np.linalg.norm(part) * np.maximum(radius, 0), -np.inf)
            order = np.argsort(-bound)[:np.count_nonzero(radius >= 0)]
            ranked.append(order)
            best.append(bound[order])
        heap = [(-best[0][0] - best[1][0], 0, 0)] if len(self.x) else []
        while heap:
            bound, i, j = heappop(heap)
            if j + 1 < len(ranked[1]):
                heappush(heap, (-best[0][i] - best[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(ranked[0]):
                heappush(heap, (-best[0][i + 1] - best[1][0], i + 1, 0))
            cell = ranked[0][i] * len(self.codebooks[1]) + ranked[1][j]
            if self.start[cell] < self.start[cell + 1]:
                yield -bound, self.order[self.start[cell]:self.start[cell + 1]]

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact inner products; doubles hold them unless the components are very large."""
        if self.largest * np.abs(query).max(initial=0) * len(query) < 2 ** 53:
            return (self.x[rows] @ query).astype(np.int64)
        return self.x[rows].astype(np.int64) @ query.astype(np.int64)

    def first(self, query: np.ndarray, fits: np.ndarray, rank: np.ndarray, lows: np.ndarray, highs: np.ndarray, most: int
              ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each score window, rows and scores of the first ``most`` that fit and lie in it.

        Higher scores come first, ties by smaller ``rank``.
        """
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in lows]
        needed = lows.astype(np.float64)  # what a score must reach to change each window
        waiting: list[np.ndarray] = []

        def score_waiting() -> None:
            rows = np.concatenate(waiting)
            waiting.clear()
            rows = rows[fits[rows]]
            scores = self.scores(rows, query)
            for w, (low, high) in enumerate(zip(lows, highs)):
                inside = (scores >= max(low, needed[w])) & (scores <= high)
                if not inside.any():
                    continue
                r, s = np.concatenate([found[w][0], rows[inside]]), np.concatenate([found[w][1], scores[inside]])
                top = np.lexsort((rank[r], -s))[:most]
                found[w] = r[top], s[top]
                if len(top) == most:
                    needed[w] = s[top[-1]]

        for bound, rows in self.cells(query):
            if bound + 0.5 + 1e-9 * abs(bound) < needed.min(initial=np.inf):
                break
            waiting.append(rows)
            if sum(map(len, waiting)) >= _STRIDE:
                score_waiting()
        if waiting:
            score_waiting()
        return found


def _searcher(codebooks: dict[int, tuple[np.ndarray, np.ndarray]], scale: int, same_label: bool, most: int
              ) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The cogroup step: one slab of anchors searches one block of vectors."""
    def search(block: pa.Table, anchors: pa.Table) -> pa.Table:
        out: dict[str, list[np.ndarray]] = {c: [np.zeros(0, np.int64)] for c in ("anchor", "window", "row", "id", "score")}
        if len(block) and len(anchors):
            row, rank, label = (block[c].to_numpy() for c in ("row", "id", "label"))
            x = whole_numbers(block["v"], scale)
            index = MultiIndex(x, codebooks[x.shape[1]])
            queries = whole_numbers(anchors["v"], scale)
            for query, own, own_label, lows, highs in zip(
                    queries, anchors["row"].to_pylist(), anchors["label"].to_pylist(), anchors["lows"].to_pylist(), anchors["highs"].to_pylist()):
                fits = (label == own_label) & (row != own) if same_label else label != own_label
                for w, (rows, scores) in enumerate(index.first(query, fits, rank, np.array(lows), np.array(highs), most)):
                    for name, values in zip(out, (np.full(len(rows), own), np.full(len(rows), w), row[rows], rank[rows], scores)):
                        out[name].append(values)
        return pa.table({name: np.concatenate(values) for name, values in out.items()})
    return search


def _best(rows: DataFrame, anchors: DataFrame, blocks: int, search: Callable, most: int) -> DataFrame:
    """The first ``most`` of every anchor and window over all blocks, with their ``place`` from 1."""
    slabs = max(1, -(-anchors.count() // SLAB_ANCHORS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    left = rows.withColumn("block", dealt(blocks)).withColumn("slab", every(slabs))
    right = anchors.withColumn("slab", dealt(slabs)).withColumn("block", every(blocks))
    keys = ["length", "block", "slab"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "anchor long, window long, row long, id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Hard negatives of every anchor: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    A score is the inner product of two vectors whose components were turned into
    ``floor(scale * x)``; it must fit a long. The first ``positives`` other rows of an
    anchor's label are its positives. For each of them come the first ``negatives`` rows of
    other labels whose score lies within ``window`` percent of the positive's score.

    Rows without label or vector (or an empty one), or with a component that is null or not finite, take no
    part. Only vectors of one length are compared. Rows that repeat an id count one by one;
    a missing id comes last in ties. An empty table gives an empty result.
    """
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.xxhash64(F.col(label_col)).alias("label"),
                          F.col(vector_col).alias("v"), F.size(vector_col).alias("length"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
                          F.col(label_col).isNotNull().alias("labelled")).where("labelled AND v IS NOT NULL AND length > 0").where(finite)
    rows = staged(rows.withColumn("row", F.monotonically_increasing_id()).drop("labelled"), "vectors")
    codebooks = {}
    draws = 1 << 20
    sizes = rows.groupBy("length").count().collect()
    for length, total in sizes:
        drawn = F.pmod(F.xxhash64("row"), F.lit(draws)) <= draws * min(1.0, SAMPLE_ROWS / total)
        sample = rows.where((F.col("length") == length) & drawn).select("v").toArrow()["v"]
        x = whole_numbers(sample if len(sample) else rows.where(F.col("length") == length).select("v").limit(1).toArrow()["v"], scale)
        codebooks[length] = fit_codebook(x[:, :length // 2], 0), fit_codebook(x[:, length // 2:], 1)
    blocks = max(1, -(-max((total for _, total in sizes), default=0) // BLOCK_ROWS))

    anchors = staged(rows.where("anchor").select("row", "label", "v", "length"), "anchors")
    pool = rows.select("row", "id", "label", "v", "length")
    anywhere = anchors.withColumn("lows", F.array(F.lit(-_FAR))).withColumn("highs", F.array(F.lit(_FAR)))
    found = _best(pool, anywhere, blocks, _searcher(codebooks, scale, True, positives), positives)
    found = staged(found.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), "place"), "positives")

    # Positives of equal score share a window of scores; below zero there is none.
    low, high = window
    spans = found.where("positive_score >= 0").groupBy("anchor").agg(
        F.array_sort(F.collect_set("positive_score")).alias("scores"))
    asking = anchors.join(spans, anchors.row == spans.anchor).select(
        "row", "label", "v", "length", F.expr(f"transform(scores, s -> ({low} * s + 99) div 100)").alias("lows"),
        F.expr(f"transform(scores, s -> {high} * s div 100)").alias("highs"))
    near = _best(pool, asking, blocks, _searcher(codebooks, scale, False, negatives), negatives).join(spans, "anchor").select(
        "anchor", F.element_at("scores", (F.col("window") + 1).cast("int")).alias("positive_score"),
        F.col("place").alias("rank"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    known = lambda c: F.nullif(F.col(c), F.lit(_NO_ID)).alias(c)
    return (found.join(near, ["anchor", "positive_score"]).join(rows.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
            .select(known("anchor_id"), known("positive_id"), "rank", known("negative_id"), "positive_score", "negative_score"))
