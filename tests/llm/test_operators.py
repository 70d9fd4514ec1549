"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tidewater.llm import bpe, buckets, contamination, language, lines, quotations, repeats, sharding, similarity, toxicity, vectors
from tidewater.llm.flat import flat_texts
from tidewater.sources.tables import read_table

SCHEMA = "doc_id long, text string, key string, n int, item string"


def words(rng, n):
    return " ".join("".join(rng.choice("abdeginorst") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    """Copies, near copies, shared passages, repeats, nulls, empty and very short texts, one long text."""
    rng = random.Random(5)
    base = [words(rng, rng.randint(1, 250)) for _ in range(30)]
    passage = words(rng, 90)
    texts = base + [base[3]] * 5 + [base[7] + " end", base[7].upper()] + [t + "\n" + passage + "\n" + words(rng, 20) for t in base[:6]]
    texts += [None, "", " ", "!?", "a", "É é ß 漢字 🙂", "ab " * 900, words(rng, 20_000), None, ""]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def documents(spark, odd_texts):
    # Extra columns bear names that the operators use inside.
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in odd_texts], SCHEMA).repartition(3)


def item_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_passages_equal_a_scan_of_every_window(spark, documents, odd_texts):
    long_text = dict(odd_texts)[7]
    items = [(1, " ".join(long_text.split()[3:25])), (2, "É é"), (3, None), (4, ""), (1, "unseen words"), (5, "a")]
    got = contamination.benchmark_passages(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    windows = {}
    for item, text in items:
        w = item_words(text)
        for k in range(max(1, len(w) - 9)) if w else []:
            windows.setdefault(tuple(w[k:k + 10]), set()).add(str(item))
    assert len(got) == len(odd_texts)
    for row in got:
        w, hit, found = item_words(dict(odd_texts)[row.doc_id]), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(w[k:k + size])]
        assert (row.n_words, row.n_hit, row["items"]) == (len(w), len(hit), sorted(found))


def test_tokens_equal_the_library(spark, documents, odd_texts):
    folder = os.environ["TOKENIZER_DIR"]
    vocabulary = bpe.read_vocabulary(folder)
    library = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    extra = spark.createDataFrame([(900, "It's <|endoftext|>'re Σας\x85x½"), (901, "aaaaaa''s's")], "doc_id long, text string")
    rows = documents.select("doc_id", "text").union(extra)
    text_of = {r.doc_id: r.text for r in rows.collect()}
    in_steps = bpe.decode_ids(bpe.encode_texts(rows, vocabulary), vocabulary).collect()
    for row in in_steps + bpe.encode_and_decode(rows, vocabulary).collect():
        ids = library.encode(text_of[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)


def peak_bytes(work):
    """What ``work`` returns, and the most memory that Python objects and arrays took meanwhile."""
    tracemalloc.start()
    try:
        return work(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_the_table_of_characters_is_built_in_little_memory():
    kinds, peak = peak_bytes(bpe.character_kinds)
    assert [kinds[ord(c)] for c in " aß½_\U0001d7d8\U00020000"] == [bpe.SPACE, bpe.LETTER, bpe.LETTER, bpe.NUMBER, bpe.OTHER, bpe.NUMBER, bpe.LETTER]
    assert peak < 32 << 20


def test_a_sample_of_labelled_texts_is_held_once(spark):
    rng = random.Random(12)
    rows = spark.createDataFrame([(i, words(rng, 20), "ab"[i % 2]) for i in range(1000)], "doc_id long, text string, lang string")
    (lang, x), peak = peak_bytes(lambda: language._sample(rows, "doc_id", "text", "lang", 1000))
    assert Counter(lang) == {"a": 500, "b": 500} and np.allclose(x.sum(1), language._SCALE)
    assert peak < 1.5 * x.nbytes


def test_repeated_bytes_equal_brute_force(documents, odd_texts):
    size, seen = 60, Counter()
    raw = {i: (t or "").encode() for i, t in odd_texts}
    for b in raw.values():
        seen.update(b[k:k + size] for k in range(len(b) - size + 1))
    for row in repeats.remove_repeats(documents, length=size).collect():
        b = raw[row.doc_id]
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - size + 1):
            if seen[b[k:k + size]] > 1:
                gone[k:k + size] = True
        assert bytes(row.kept) == bytes(np.frombuffer(b, np.uint8)[~gone]), row.doc_id


def test_ranges_of_one_common_hash_are_not_gathered_in_one_task(spark):
    # Rows as few as these would be joined without a shuffle.
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    rows = spark.range(0, 20_000, 1, 8).selectExpr(
        "id as key", "0 as anchor", "0 as low", "0 as high", "if(id % 10 = 0, id div 20, -1) as part",
        "case when id % 10 = 0 then id div 20 when id % 10 < 4 then -1 when id % 10 < 7 then -id end as whole")
    try:
        settled, rest = repeats._judged(rows)
    finally:
        spark.conf.set(name, before)
    assert {r.key for r in settled.collect()} == {i for i in range(20_000) if i % 10 < 4}
    # One row stands for the 6,000 that are equal as a whole.
    assert sorted(r.key for r in rest.collect()) == [1] + [i for i in range(20_000) if i % 10 > 3]
    # One file for each task that wrote rows.
    sizes = [r["count"] for r in settled.groupBy(F.input_file_name()).count().collect()]
    assert max(sizes) < sum(sizes) / 2


def test_similar_texts_equal_all_pairs(documents, odd_texts):
    sets = {}
    for i, t in odd_texts:
        w = re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = {i: [j for j in sets if j != i and s and len(s & sets[j]) >= 0.8 * len(s | sets[j])] for i, s in sets.items()}
    for row in similarity.near_duplicate_texts(documents, missed=1e-6).collect():
        assert row.n_links == len(links[row.doc_id])
        assert row.class_id == min([row.doc_id, *links[row.doc_id]])


def test_pairs_in_large_buckets_are_found_as_often(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_ITEMS", 1)  # every bucket of a pair is large
    rows = []
    for k in range(3000):  # 40 of 50 shingles in common
        shared = " ".join(f"s{k}x{i}" for i in range(44))
        rows += [(2 * k + side, " ".join([shared, *(f"{'ab'[side]}{k}x{i}" for i in range(5))])) for side in (0, 1)]
    got = similarity.near_duplicate_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got.where("n_links = 0").count() / 2 <= 0.003 * 3000


def test_vectors_that_repeat_an_id_are_linked_and_one_is_kept(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [1.0, 0.1], 0), (3, [0.1, 1.0], 0), (4, [-1.0, 0.0], 0), (4, [-1.0, 0.0], 0)]
    got = sorted(map(tuple, vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()))
    assert [r[:4] for r in got] == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 1, 1, False), (4, 1, 4, True), (4, 1, 4, True)]
    # Rows 1 and 1 are of two components; rows 4 and 4 are of one.
    assert [r[4] for r in got] == [True, True, False, False, False, True]


def test_vectors_of_a_rare_length_are_linked(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SAMPLE_ROWS", 20)
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=8).tolist(), 0) for i in range(2000)] + [(2000, [1.0, 0.0], 0), (2001, [1.0, 0.1], 0)]
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(got) == 2002 and got[2001].n_links == 1 and got[2001].component_id == 2000


def test_a_large_bucket_is_compared_whole_in_small_tables(spark, monkeypatch):
    monkeypatch.setattr(buckets, "BLOCK_ITEMS", 20)
    monkeypatch.setattr(buckets, "PACK_ROWS", 40)

    def comparer(table):
        assert len(table) <= 100
        return lambda a, b: np.ones((len(a), len(b)), bool)

    items = spark.range(400).selectExpr("id AS item", "1L AS weight")
    got = buckets.links_within_buckets(items.selectExpr("7L AS bucket", "item"), items, comparer).collect()
    assert len(got) == 400 and {(r.n_links, r.component) for r in got} == {(399, 0)}


def test_later_passages_go_and_the_first_stays(spark):
    a, b, c = ("a " * 30).strip(), ("b " * 30).strip(), ("c " * 60).strip()
    rows = [(1, f"{a}\n{b}\nshort"), (2, f"x\n{a}\n{b}\ny"), (3, f"{a}\nq"), (4, None), (5, ""), (6, f"{c}\n{c}"), (7, c), (None, c)]
    got = {r.doc_id: (r.text, r.removed_lines) for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("x\ny", 2), 3: (rows[2][1], 0), 4: (None, 0), 5: ("", 0), 6: ("", 2), 7: ("", 1), None: (c, 0)}


def test_a_passage_goes_whole_if_its_parts_stand_elsewhere_before(spark):
    h, p, q, long = (" ".join([w] * n) for w, n in (("h", 30), ("p", 30), ("q", 30), ("l", 50)))
    rows = [(1, f"{h}\n{q}"), (2, f"{h}\n{p}"), (3, f"{h}\n{p}"), (4, f"{long}\nx"), (5, f"{long}\ny"), (6, f"{long}\ny"),
            (7, f"v\n{long}"), (8, f"w\n{long}"), (9, f"w\n{long}")]
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == rows[0][1] and got[2].endswith(p) and got[3] == ""
    assert [got[k] for k in range(4, 10)] == [rows[3][1], "y", "", "v", "w", ""]


def test_vectors_link_as_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16))
    x = centres[rng.integers(0, 20, 400)] + 0.35 * rng.normal(size=(400, 16))
    x[50:80] = x[50]
    label = rng.integers(0, 2, 400)
    rows = [(i, v.tolist(), int(g)) for i, (v, g) in enumerate(zip(x, label))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [None] * 16, 1), (903, x[0].tolist(), None), (904, [float("nan")] * 16, 0)]
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(links, False)
    assert sum(got[i].n_links for i in range(400)) >= 0.99 * links.sum()
    assert all(got[i].n_links <= links[i].sum() for i in range(400))
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, _, _ in odd)


@pytest.mark.parametrize("n", [0, 1, 2, 3, 7, 50, 1003])
def test_places_are_a_permutation(spark, n):
    assert sorted(r[0] for r in spark.range(n).select(sharding.permuted(F.col("id"), n)).collect()) == list(range(n))


def test_shards_are_even_and_reproducible(spark):
    rows = spark.range(500).selectExpr("if(id < 200, null, id) AS id", "'same' AS shard")
    first, again = (sorted(map(tuple, sharding.assign_shards(r, 7).drop("row_number").collect()), key=str)
                    for r in (rows, rows.repartition(5)))
    assert first == again and len(first) == 500
    count = Counter(r[1] for r in first)
    assert max(count.values()) - min(count.values()) <= 1
    assert {(r[1], r[2]) for r in first} == {(s, k) for s, n in count.items() for k in range(n)}


def test_quotes_lead_to_their_source(spark):
    rows = [(1, 0, "Hello  there"), (1, 1, "> hello there\nHi"), (1, 2, "> > Hello there\n> Hi\nBye"), (1, 3, "> Hello there\nMe too"),
            (1, 4, None), (2, 1, "> Hello there\nother thread"), (None, 0, "> Hi")]
    got = {(r.conv_id, r.turn): (r.body, r.reply_to, r.thread, r.depth) for r in quotations.reply_ordered(
        spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()}
    assert got == {(1, 0): ("Hello  there", None, 0, 0), (1, 1): ("Hi", 0, 0, 1), (1, 2): ("Bye", 1, 0, 2), (1, 3): ("Me too", 0, 0, 1),
                   (1, 4): ("", None, 4, 0), (2, 1): ("other thread", None, 1, 0), (None, 0): ("", None, 0, 0)}


def test_replies_find_the_latest_message_that_said_it(spark):
    rows = [(1, 0, "ok"), (1, 1, "First.\nok"), (1, 2, "ok"), (1, 3, "> ok\nReply to the second ok"), (1, 4, "> First.\n> ok\nReply to both lines"),
            # Two messages share turn 5 and quote different ones; neither finds the other.
            (1, 5, "> Reply to both lines\nA"), (1, 5, "> First.\nB"), (1, 6, ">A\n> > Reply to both lines\nC"), (1, 7, "> B\nD")]
    got = {r.body.split("\n")[0]: (r.reply_to, r.thread, r.depth, [tuple(q) for q in r.quotes]) for r in quotations.reply_ordered(
        spark.createDataFrame(rows, "conv_id long, turn long, text string").withColumn("row", F.lit("x"))).where("turn > 2").collect()}
    assert got == {"Reply to the second ok": (2, 2, 1, [(1, 2)]), "Reply to both lines": (1, 1, 1, [(1, 1)]),
                   "A": (4, 1, 2, [(1, 4)]), "B": (1, 1, 1, [(1, 1)]), "C": (5, 1, 3, [(1, 5), (2, 4)]), "D": (5, 1, 2, [(1, 5)])}


def test_languages_and_toxicity_hold_on_unseen_rows(spark, sf001):
    docs = read_table(spark, sf001, "documents").select("doc_id", "lang")
    found = language.language_predictions(spark, sf001).where("held_out").join(docs, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    scored = toxicity.toxicity_scores(spark, sf001).where("held_out").join(read_table(spark, sf001, "labels"), "doc_id").toPandas()
    rank = scored.score.rank()
    bad = scored.toxic == 1
    area = (rank[bad].sum() - bad.sum() * (bad.sum() + 1) / 2) / (bad.sum() * (~bad).sum())
    assert area >= 0.85


def test_texts_without_words_have_no_language_and_no_toxicity(spark, documents):
    known = language.fit_languages(documents.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en").otherwise("fr")))
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.predict_languages(documents, known).where(
        "text IS NULL OR text IN ('', ' ', '!?')").collect()}
    assert found and set(found.values()) == {("und", 0.0)}
    assert {r.score for r in toxicity.toxic_spans(documents, None).collect()} == {0.0}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    vocabulary = bpe.read_vocabulary(os.environ["TOKENIZER_DIR"])
    assert contamination.benchmark_passages(none, none.select(F.col("n").alias("item_id"), "text")).isEmpty()
    assert bpe.decode_ids(bpe.encode_texts(none, vocabulary), vocabulary).isEmpty()
    assert repeats.remove_repeats(none).isEmpty() and lines.drop_repeated_lines(none).isEmpty()
    assert similarity.near_duplicate_texts(none).isEmpty() and sharding.assign_shards(none.select("doc_id"), 3).isEmpty()
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).isEmpty()
    assert quotations.reply_ordered(spark.createDataFrame([], "conv_id long, turn long, text string")).isEmpty()
    assert language.fit_languages(none.withColumn("lang", F.lit("en"))) is None


@pytest.mark.parametrize("work", [
    lambda texts: [len(lines.winnowed_lines(run, 50, 25)[0]) for _, run in flat_texts(texts)],
    lambda texts: [len(similarity.shingle_sets(run)[0]) for _, run in flat_texts(texts)],
    lambda texts: [len(batch) for batch in bpe._encoder(bpe.WordBpe(bpe.read_vocabulary(os.environ["TOKENIZER_DIR"])))(
        [pa.record_batch([pa.array(range(len(texts))), texts], ["id", "text"])])],
], ids=["lines", "shingles", "tokens"])
def test_a_batch_of_texts_is_worked_on_in_little_memory(work):
    texts = pa.array([words(random.Random(i), 300) for i in range(1000)])
    fewer = peak_bytes(lambda: work(texts.slice(0, 100)))[1]
    assert peak_bytes(lambda: work(texts))[1] < fewer + (8 << 20)
