"""Near-duplicate texts: Jaccard similarity of five-word shingles by chosen paths.

A text is the set of its shingles. Every run splits the texts again and again: a text goes
on into the buckets of those of its shingles that a random hash samples, about one of
them each time, and the hash depends on the path taken so far. Similar texts sample the
same shingles and stay together; others soon part. Buckets left with few texts are
compared exactly, large ones are split further, and the runs are repeated until a pair at
the threshold is missed with a probability below the given one. Texts of large buckets take
part in more runs, since the further splits part some similar texts too.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.buckets import BLOCK_ITEMS, links_within_buckets, with_first
from tidewater.llm.flat import LOWER, FlatTexts, SpanHash, BYTE_VALUES, flat_texts, mixed, spread
from tidewater.llm.staging import broadcast_if_small, small_batches, staged
from tidewater.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
#: Chance to miss a pair that is just similar enough.
MISSED = 0.001
#: Splits before the first comparison, and the most that a large bucket goes through.
FIRST_SPLITS, MOST_SPLITS = 2, 4
#: Share of the missed pairs that never meet after the first splits; the others part in large buckets.
NEVER_MET = 0.6
#: Shingles that are hashed at once; bounds a task's memory, not the results.
SHINGLES_AT_ONCE = 1 << 16


def runs_needed(missed: float = MISSED, splits: int = FIRST_SPLITS) -> int:
    """Runs after which a pair at the threshold has met with probability 1 - ``missed``.

    Each split leaves such a pair one common sampled shingle on average.
    """
    together = 1.0
    for _ in range(splits):
        together = 1 - exp(-together)
    return ceil(log(missed) / log(1 - together))


def shingle_sets(texts: FlatTexts, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, end to end and sorted, and how many each has.

    Words are runs of letters and digits, A-Z in lower case. A text of fewer words than a
    shingle, but not none, is one shingle; a text without words has none.
    """
    start, end, owner = texts.word_spans()
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    word = mixed(SpanHash(BYTE_VALUES[LOWER[texts.data]])(start, end))
    count = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(count) - count
    text, place = spread(np.where(count >= words, count - words + 1, np.minimum(count, 1)))
    at = first[text] + place
    shingle = mixed(SpanHash(word)(at, np.minimum(at + words, first[text] + count[text])))
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    return shingle[new], np.bincount(text[new], minlength=len(texts))


def split_paths(paths: np.ndarray, owner: np.ndarray, shingles: np.ndarray, counts: np.ndarray,
                similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Follow each path of each text (``owner``) to the buckets of its sampled shingles."""
    first = np.cumsum(counts) - counts
    new_paths, new_owner = [], []
    step = max(1, int(SHINGLES_AT_ONCE / max(1, counts.mean()))) if len(counts) else 1
    for at in range(0, len(paths), step):
        path, text = paths[at:at + step], owner[at:at + step]
        row, place = spread(counts[text])
        drawn = mixed(shingles[first[text][row] + place] ^ path[row])
        limit = np.minimum(1.0, 1.0 / (similarity * np.maximum(1, counts[text]))) * 2.0**64
        taken = drawn < np.minimum(limit, 2.0**64 - 2048).astype(np.uint64)[row]
        new_paths.append(mixed(drawn[taken] + np.uint64(1)))
        new_owner.append(text[row[taken]])
    return np.concatenate([np.zeros(0, np.uint64), *new_paths]), np.concatenate([np.zeros(0, np.int64), *new_owner])


def _buckets(documents: DataFrame, splits: int, similarity: float, runs: range) -> DataFrame:
    """(``bucket``, ``item``) after the first splits of every run."""
    starts = mixed(np.arange(runs.start + 1, runs.stop + 1, dtype=np.uint64))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in flat_texts(batch.column(1)):
                shingles, counts = shingle_sets(texts)
                some = np.flatnonzero(counts)
                paths, owner = np.repeat(starts, len(some)), np.tile(some, len(runs))
                for _ in range(splits):
                    paths, owner = split_paths(paths, owner, shingles, counts, similarity)
                item = batch.column(0).slice(at, len(texts)).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([pa.array(paths.view(np.int64)), item], ["bucket", "item"])

    return documents.select("item", "text").mapInArrow(place, "bucket long, item long").distinct()


def _split_large(members: DataFrame, documents: DataFrame, splits: int, similarity: float) -> DataFrame:
    """Split buckets that are too large for one comparison, some more times."""
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in flat_texts(batch.column(1)):
                shingles, counts = shingle_sets(texts)
                lists = batch.column(2).slice(at, len(texts)).to_pylist()
                owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
                paths = np.array([p for x in lists for p in x], np.int64).view(np.uint64)
                paths, owner = split_paths(paths, owner, shingles, counts, similarity)
                item = batch.column(0).slice(at, len(texts)).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([pa.array(paths.view(np.int64)), item], ["bucket", "item"])

    for _ in range(splits):
        sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK_ITEMS)
        large = staged(sizes, "large-buckets")
        if large.isEmpty():
            break
        paths = members.join(large, "bucket").groupBy("item").agg(F.collect_set("bucket").alias("paths"))
        deeper = documents.join(paths, "item").select("item", "text", "paths").mapInArrow(follow, "bucket long, item long")
        members = staged(members.join(large, "bucket", "left_anti").unionByName(deeper).distinct(), "buckets")
    return members


def _set_comparer(similarity: float):
    """Exact Jaccard similarity of the shingle sets of some rows against others."""
    def comparer(table: pa.Table):
        items, first, back = np.unique(table["item"].to_numpy(), return_index=True, return_inverse=True)
        sets: list[np.ndarray] = []
        for _, texts in flat_texts(table["text"].take(pa.array(first))):
            shingles, counts = shingle_sets(texts)
            sets.extend(np.split(shingles, np.cumsum(counts)[:-1]))
        size = np.array([len(s) for s in sets], np.float64)

        def matches(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            rows = np.unique(np.concatenate([back[a], back[b]]))
            flat = np.concatenate([sets[r] for r in rows])
            owner = np.repeat(np.arange(len(rows)), [len(sets[r]) for r in rows])
            order = np.argsort(flat, kind="stable")
            flat, owner = flat[order], owner[order]
            new = np.ones(len(flat), bool)
            new[1:] = flat[1:] != flat[:-1]
            column = np.cumsum(new) - 1
            common = np.bincount(column)[column] > 1  # shingles of one text alone match nothing
            owner, column = owner[common], column[common]
            place_a, place_b = np.searchsorted(rows, back[a]), np.searchsorted(rows, back[b])
            both = np.zeros((len(a), len(b)), np.float32)
            if len(column):
                column = np.cumsum(np.diff(column, prepend=column[0]) > 0)
                wide = max(256, 1_000_000 // len(rows))
                for at in range(0, int(column[-1]) + 1, wide):
                    lo, hi = np.searchsorted(column, [at, at + wide])
                    held = np.zeros((len(rows), int(column[hi - 1]) - at + 1), np.float32)
                    held[owner[lo:hi], column[lo:hi] - at] = 1
                    both += held[place_a] @ held[place_b].T
            either = size[back[a]][:, None] + size[back[b]][None, :] - both
            return both >= similarity * either - 1e-9
        return matches
    return comparer


def _text_item(id_col: str, text_col: str) -> Column:
    """The key of a text that can have links, else null."""
    worded = F.coalesce(F.col(text_col).rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]"), F.lit(False)) & F.col(id_col).isNotNull()
    return F.when(worded, F.xxhash64(text_col))


def _text_classes(rows: DataFrame, similarity: float, missed: float) -> DataFrame:
    """Per distinct text (``item``): ``n_links``, and ``first``, the least (``id``, ``item``) of its class."""
    texts = rows.where("item is not null").select("item", F.col("id").cast("long").alias("id"), "text")
    classes = staged(texts.groupBy("item").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight")), "texts")
    runs = runs_needed(NEVER_MET * missed, FIRST_SPLITS)
    members = staged(_buckets(texts, FIRST_SPLITS, similarity, range(runs)), "buckets")
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    members = staged(members.join(sizes, "bucket", "left_semi"), "buckets")
    # Of equal texts only the one with the smallest id is sent on.
    wanted = classes.join(members.select("item").distinct(), "item", "left_semi")
    met = staged(texts.join(wanted, ["item", "id"]).dropDuplicates(["item"]).select("item", "text", "weight"), "met-texts")
    large = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK_ITEMS).select("bucket")
    crowded = staged(members.join(large, "bucket", "left_semi").select("item").distinct(), "crowded-texts")
    if not crowded.isEmpty():
        more = range(runs, runs_needed((1 - NEVER_MET) * missed, MOST_SPLITS))
        again = _buckets(met.join(crowded, "item", "left_semi"), FIRST_SPLITS, similarity, more)
        members = staged(members.unionByName(again), "buckets")
    members = _split_large(members, met, MOST_SPLITS - FIRST_SPLITS, similarity)
    links = links_within_buckets(members, met, _set_comparer(similarity))
    return with_first(classes, links)


def near_duplicate_texts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         similarity: float = SIMILARITY, missed: float = MISSED) -> DataFrame:
    """One row per document: its id, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents with a Jaccard similarity of at least
    ``similarity``, and the class is the smallest id that links reach. Equal texts are
    searched as one and link with each other. A text without words, null or not, links
    with nothing. Rows with a null id link with nothing; rows that repeat an id are
    documents of their own that share it. An empty table gives an empty result.
    """
    rows = documents.select(F.col(id_col).alias("id"), _text_item(id_col, text_col).alias("item"), F.col(text_col).alias("text"))
    known = _text_classes(rows, similarity, missed).select("item", "n_links", F.col("first.id").alias("class_id"))
    return rows.select("id", "item").join(known, "item", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", F.col("id").cast("long")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def split_near_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      similarity: float = SIMILARITY, missed: float = MISSED) -> tuple[DataFrame, DataFrame]:
    """The rows that :func:`keep_first_texts` keeps, and the near copies that it drops.

    The copies have a further column ``original_key``, the ``xxhash64`` of the text that is
    kept for them. Rows that repeat both id and text of a kept one are in neither.
    """
    keyed = documents.withColumn("_item", _text_item(id_col, text_col))
    rows = keyed.select(F.col(id_col).alias("id"), F.col("_item").alias("item"), F.col(text_col).alias("text"))
    linked = staged(_text_classes(rows, similarity, missed).where("n_links > 0").select(
        F.col("item").alias("_item"), F.col("first.id").alias("_id"), F.col("first.item").alias("_original")), "near-duplicates")
    linked = broadcast_if_small(linked)
    is_first = (F.col("_item") == F.col("_original")) & (F.col(id_col).cast("long") == F.col("_id"))
    alone = keyed.join(linked, "_item", "left_anti")
    firsts = keyed.join(linked.where("_item = _original"), "_item").where(is_first).dropDuplicates(["_item"])
    copies = keyed.join(linked, "_item").where(~is_first)
    return (alone.select(*documents.columns).unionByName(firsts.select(*documents.columns)),
            copies.select(*documents.columns, F.col("_original").alias("original_key")))


def keep_first_texts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     similarity: float = SIMILARITY, missed: float = MISSED) -> DataFrame:
    """``documents`` with exactly one row of each class of near duplicates: one with its smallest id.

    Rows that link with nothing all stay, also if they share an id with others.
    """
    return split_near_copies(documents, id_col, text_col, similarity, missed)[0]


def text_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class and number of near duplicates of every document."""
    small_batches(spark)
    return near_duplicate_texts(read_table(spark, sf_dir, "documents"))
