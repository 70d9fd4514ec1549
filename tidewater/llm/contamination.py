"""Find passages of benchmark items in documents by a prefix-filtered join.

Items are cut into windows of ten words. A document that holds a window holds each of its
words, so it is enough to look for the one that is rarest in the corpus: only documents
with that word, at a place where the window fits, are candidates. Candidates are then
compared word by word. Everything is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.staging import broadcast_if_small, staged
from tidewater.sources.tables import read_table

WINDOW_WORDS = 10
#: What stands between words: ASCII characters other than letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """Words of a text, A-Z in lower case: letters, digits and all outside ASCII. Null has none."""
    plain = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(plain, BETWEEN_WORDS), "")


def item_windows(items: DataFrame, item_col: str, text_col: str, size: int = WINDOW_WORDS) -> DataFrame:
    """(``item``, ``window``, ``words``): every run of ``size`` words of every item.

    An item with fewer words, but not none, is one window; ``window`` is a hash of its words.
    """
    words = items.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - size + 1))
    return (words.where(F.size("all") > 0).select("item", "all", F.explode(starts).alias("at"))
            .select("item", F.slice("all", F.col("at"), F.lit(size)).alias("words"))
            .select("item", F.xxhash64("words").alias("window"), "words").distinct())


def _rarest_words(documents: DataFrame, windows: DataFrame, text_col: str) -> DataFrame:
    """(``word``, ``offset``, ``length``, ``window``): the rarest word of each window and its place."""
    placed = windows.select("window", "words").distinct().select(
        "window", F.size("words").alias("length"), F.posexplode("words").alias("offset", "word"))
    placed = staged(placed, "window-words")
    vocabulary = broadcast_if_small(staged(placed.select("word").distinct(), "benchmark-words"))
    counts = documents.select(F.explode(words_of(F.col(text_col))).alias("word")).join(vocabulary, "word").groupBy("word").agg(
        F.count(F.lit(1)).alias("n"))
    return placed.join(counts, "word").groupBy("window", "length").agg(
        F.min(F.struct("n", "word", "offset")).alias("least"), F.count(F.lit(1)).alias("seen")).where(
        # A window with a word that no document holds occurs nowhere.
        "seen = length").select("least.word", "least.offset", "length", "window")


def _covered(hits: Column) -> Column:
    """Number of words under sorted, possibly overlapping spans."""
    return F.aggregate(hits, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda s, h: F.struct(
        F.greatest(s["end"], h["start"] + h["length"]).alias("end"),
        (s["n"] + F.greatest(F.lit(0), h["start"] + h["length"] - F.greatest(s["end"], h["start"]))).alias("n")),
        lambda s: s["n"])


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: id, ``text_key``, ``n_words``, ``n_hit``, ``items`` and ``hits``.

    ``text_key`` is a hash of the text, to tell rows without an id apart. ``hits`` lists each benchmark window that occurs (its first word's place and its
    length), ``n_hit`` counts the words under them, and ``items`` has the ids of the items
    they come from, sorted as text. A null or wordless text, of a document or an item, has
    no hits; an item without an id counts as hit but isn't listed. Documents keep their
    rows when ids repeat or are null. Without items nothing is hit.
    """
    key = F.xxhash64(text_col)
    windows = staged(item_windows(benchmark, item_col, item_text_col, size), "windows")
    rarest = broadcast_if_small(staged(_rarest_words(documents, windows, text_col), "rarest-words"))
    places = (documents.select(key.alias("key"), words_of(F.col(text_col)).alias("all"))
              .select("key", F.size("all").alias("n_words"), F.posexplode("all").alias("place", "word")))
    candidates = (places.join(rarest, "word").withColumn("start", F.col("place") - F.col("offset"))
                  .where("start >= 0 and start + length <= n_words").select("key", "start", "length", "window").distinct())
    candidates = staged(candidates, "candidates")
    texts = windows.select("window", "words").distinct()
    per_text = candidates.join(texts, "window").groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("start", "length", "window", "words"))).alias("maybe"))
    if candidates.count() <= 200_000:  # about 100 bytes each
        per_text = F.broadcast(per_text)
    same = F.filter("maybe", lambda c: F.slice("all", c["start"] + 1, c["length"]) == c["words"])
    found = (documents.select(F.col(id_col).alias("id"), key.alias("key"), words_of(F.col(text_col)).alias("all"))
             .join(per_text, "key", "left")
             .select("id", "key", F.size("all").alias("n_words"), F.coalesce(F.transform(
                 same, lambda c: F.struct(c["start"].alias("start"), c["length"].alias("length"), c["window"].alias("window"))),
                 F.array().cast("array<struct<start:int,length:int,window:bigint>>")).alias("hits")))
    found = staged(found, "passages")
    items = (found.where(F.size("hits") > 0).select("key", F.explode("hits.window").alias("window")).distinct()
             .join(windows.select("window", "item"), "window").groupBy("key").agg(
                 F.array_sort(F.collect_set("item")).alias("items")))
    return found.join(items, "key", "left").select(
        F.col("id").alias(id_col), F.col("key").alias("text_key"), F.col("n_words").cast("long").alias("n_words"),
        _covered(F.col("hits")).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.transform("hits", lambda h: F.struct(h["start"].alias("start"), h["length"].alias("length"))).alias("hits"))


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that repeat a benchmark passage, and the items concerned."""
    found = benchmark_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
