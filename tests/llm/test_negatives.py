"""Hard negatives against a scan of all rows. All vectors are made up for the tests."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, row string"


def by_scan(rows, is_anchor):
    """The same result by comparing every anchor with every row."""
    sound = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), g) for i, v, g in rows
             if v and g is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = Counter()
    for at, (anchor, a, own) in enumerate(sound):
        if not is_anchor(anchor):
            continue
        scored = sorted((-int(a @ v), i, g) for k, (i, v, g) in enumerate(sound) if k != at and len(v) == len(a))
        for p, positive, _ in [x for x in scored if x[2] == own][:5]:
            fit = [(i, -s) for s, i, g in scored if g != own and 30 * -p <= 100 * -s <= 90 * -p]
            for rank, (i, s) in enumerate(fit[:10], 1):
                out[anchor, positive, rank, i, -p, s] += 1
    return out


@pytest.mark.parametrize("block, slab", [(20_000, 5_000), (150, 9)])
def test_negatives_equal_a_scan(spark, monkeypatch, block, slab):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(negatives, "SLAB_ANCHORS", slab)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 10))
    rows = [(i, (centres[i % 12] + rng.normal(size=10)).astype(np.float32).tolist(), int(rng.integers(0, 4))) for i in range(700)]
    rows += [(700 + i, rows[3][1], i % 4) for i in range(60)]  # one vector again and again
    rows += [(800, None, 1), (801, [None] * 10, 1), (810, [float("nan")] * 10, 2), (820, rows[1][1], None), (830, [], 1), (840, [0.0] * 10, 1),
             (850, [1.0], 0), (851, [0.5], 0), (852, [0.4], 1), (900, [3.0, 4.0, 1.0], 1), (901, [3.0, 4.0, 1.5], 1), (902, [2.0, 2.0, 1.0], 2)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    got = negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    want = by_scan(rows, lambda i: i % 10 == 0)
    assert Counter(map(tuple, got)) == want and len({k[0] for k in want}) > 60


def test_cells_come_in_falling_order_and_bound_their_scores():
    rng = np.random.default_rng(9)
    x = rng.normal(size=(3000, 8)) * 100
    index = negatives.MultiIndex(x, (negatives.fit_codebook(x[:, :4], 0), negatives.fit_codebook(x[:, 4:], 1)))
    query, before, seen = x[5], np.inf, []
    for bound, rows in index.cells(query):
        assert bound <= before and (x[rows] @ query).max() <= bound + 1e-6
        before = bound
        seen += rows.tolist()
    assert sorted(seen) == list(range(3000))


def test_large_components_and_missing_ids(spark):
    big = float(2 ** 20)
    rows = [(None, [big, 1.0], 0), (None, [big, 2.0], 0), (1, [big / 2, 1.0], 1), (2, [big, 0.0], 0)]
    got = negatives.hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), F.col("vec_id") == 2).collect()
    s = 1 << 28
    assert sorted((r.positive_id, r.negative_id, r.positive_score, r.negative_score) for r in got) == [(None, 1, s * s, s * s // 2)] * 2


def test_an_empty_table_gives_an_empty_result(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).isEmpty()
