"""The manifest against a plain hash tree, quality counts against plain loops and labels.

All texts are made up for the tests.
"""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidewater.llm import manifest, quality
from tidewater.sources.tables import read_table


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """Root of some nodes and the siblings of each, level by level."""
    proofs, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for k, a in enumerate(at):
            run = a - a % 3
            proofs[k] += "".join(x for i, x in enumerate(nodes[run:run + 3], run) if i != a)
            at[k] = a // 3
        nodes = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK_NODES", 3 ** levels)
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "a", "a", "é", "Z", None, f"s{i % 40}"]), rng.choice(["x\ny", "", None, "long " * 50])) for i in range(300)]
    rows += [(7, "a", "again"), (7, "a", "again"), (None, "a", "no id"), (2 ** 60 + 1, "a", "b\nc"), (2 ** 60, "a", "b")]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5).withColumn("node", F.lit(1))
    documents = documents.withColumn("copy", F.when(F.col("doc_id") % 2 == 0, F.regexp_replace("text", "\n", "")).otherwise(F.col("text")))
    got = manifest.dataset_manifest(documents, ["doc_id", "source", "text"], "source", "doc_id", {"text": "copy"}).collect()

    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(((row[0] is not None, row[0] or 0), leaf_of(row), row))
    sources = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for _, leaf, _ in sorted(groups[s], key=lambda x: x[:2])]) for s in sources}
    root, outer = plain_tree([trees[s][0] for s in sources])
    want = Counter()
    for s, beyond in zip(sources, outer):
        for (_, leaf, row), proof in zip(sorted(groups[s], key=lambda x: x[:2]), trees[s][1]):
            intact = row[0] is None or row[0] % 2 or "\n" not in (row[2] or "")
            want[row[0], leaf, trees[s][0], root, h(proof, beyond), bool(intact)] += 1
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got) == want
    assert all((r.folded_root == root) == r.verified for r in got)


def test_a_received_row_folds_through_its_own_path(spark):
    rows = [(i, "s", f"t{i}") for i in range(7)]
    changed = spark.createDataFrame(rows, "id long, s string, t string").withColumn("u", F.when(F.col("id") == 6, "other").otherwise(F.col("t")))
    got = {r.id: r for r in manifest.dataset_manifest(changed, ["id", "t"], "s", "id", {"t": "u"}).collect()}
    leaves = [leaf_of((i, f"t{i}")) for i in range(6)]
    assert got[6].folded_root == h(h(*leaves[:3]), h(*leaves[3:]), h(leaf_of((6, "other"))))
    assert not got[6].verified and got[5].verified


def counted(text):
    """Counts that the first verdict rests on, by plain loops."""
    words = [w for w in re.split("[ \t\n\v\f\r]+", text or "") if w]
    windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
    hit = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(hit))


def test_quality_counts_equal_plain_loops(spark):
    rng = random.Random(2)
    some = lambda n: "".join(rng.choice(["a", "b ", "é ", "\n", "漢", " ", "a b c\n", "# ", "\t", "\r\n", "🙂"]) for _ in range(n))
    texts = [some(rng.choice([0, 1, 3, 40, 400])) for _ in range(200)] + [None, "", " ", "\n\n", "a b", "x y z x y z", "\x00 \x1f"]
    rows = spark.createDataFrame([(i % 150, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, n_words string").repartition(3)
    got = quality.rate_quality(rows).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert Counter((r.doc_id, *(r[c] for c in names)) for r in got) == Counter((i % 150, *counted(t)) for i, t in enumerate(texts))
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and not (r.base_failed and r.kept)


def test_good_texts_are_told_from_junk_without_labels(spark, sf001):
    rated = quality.document_quality(spark, sf001).where("NOT base_failed").withColumnRenamed("quality", "p")
    known = rated.join(read_table(spark, sf001, "labels"), "doc_id").select("kept", "quality").collect()
    assert {r.quality for r in known} == {0, 1}
    assert sum(r.kept == (r.quality == 1) for r in known) >= 0.97 * len(known)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, source string, text string")
    assert manifest.dataset_manifest(none, ["text"], "source", "doc_id").isEmpty()
    assert quality.rate_quality(none).isEmpty()
