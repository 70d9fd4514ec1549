"""Remove long byte strings that occur more than once in a corpus.

Which suffixes share their first bytes is found by bucket-pointer refinement on a sparse
set of suffixes. Every string of the wanted length has one anchor: the place in it whose
short gram has the least hash. Equal strings have equal anchors, so anchors are first put
into buckets by their gram alone. Buckets are then refined by what stands at further
offsets, for ranges of strings around the anchor: a range whose whole span occurs twice is
settled, one whose common part is unique is dropped, and only the rest is refined again,
down to single strings. Bytes in between never leave their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.flat import flat_texts, mixed, span_hash_of_bytes, spread
from tidewater.llm.staging import BROADCAST_ROWS, broadcast_if_small, staged
from tidewater.sources.tables import read_table

LENGTH = 400
GRAM = 50
#: Strings refined together in the middle step, by their offset from the anchor.
RANGE = 19
#: Rows that one hash has at least before it counts as common.
COMMON = 1_000


def _window_minima(order: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` consecutive values."""
    padded = np.full(-(-len(order) // width) * width + width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(order)] = order
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    n = len(order) - width + 1
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def _anchors(documents: DataFrame, length: int, gram: int) -> DataFrame:
    """One row per anchor: its text, place, gram and the strings (first and last start) it stands for."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in flat_texts(batch.column(1)):
                size = np.diff(texts.offsets)
                text, place = spread(np.maximum(0, size - length + 1))
                if not len(text):
                    continue
                hashes = span_hash_of_bytes(texts.data)
                every = np.arange(len(texts.data) - gram + 1)
                grams = hashes(every, every + gram)
                bits = np.uint64(int(len(grams)).bit_length())
                order = ((grams * np.uint64(0xD6E8FEB86659FD93)) >> bits << bits) | every.astype(np.uint64)
                anchor = (_window_minima(order, length - gram + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
                start = texts.offsets[text] + place
                own = anchor[start]
                cut = np.flatnonzero(np.diff(own)) + 1
                first, last = np.append(0, cut), np.append(cut, len(own)) - 1
                low, high, own, text = start[first], start[last], own[first], text[first]
                base = texts.offsets[text]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(texts)).take(pa.array(text)),
                    pa.array((own - base).astype(np.int32)), pa.array((low - base).astype(np.int32)),
                    pa.array((high - base).astype(np.int32)), pa.array(mixed(grams[own]).view(np.int64)),
                    pa.array(mixed(hashes(low, high + length)).view(np.int64))],
                    ["key", "anchor", "low", "high", "part", "whole"])

    return documents.select("key", "text").mapInArrow(
        find, "key long, anchor int, low int, high int, part long, whole long")


def _refined(texts: DataFrame, rows: DataFrame, length: int, step: int, next_step: int) -> DataFrame:
    """Cut the ranges of ``rows`` into ranges of ``next_step`` offsets and hash each again.

    ``part`` is the hash of what all strings of a range have in common, ``whole`` that of
    all bytes they cover; it is null where a text ends before.
    """
    grouped = rows.groupBy("key").agg(F.collect_set(F.struct("anchor", "low", "high")).alias("ranges"))

    def hash_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in flat_texts(batch.column(1)):
                ranges = batch.column(2).slice(at, len(texts))
                text = np.repeat(np.arange(len(texts)), np.diff(ranges.offsets.to_numpy()))
                anchor, low, high = (x.to_numpy().astype(np.int64) for x in ranges.flatten().flatten())
                first, last = (anchor - high) // next_step, (anchor - low) // next_step
                row, place = spread(last - first + 1)
                block, text, anchor, low, high = first[row] + place, text[row], anchor[row], low[row], high[row]
                begin, end = texts.offsets[text], texts.offsets[text + 1]
                near = anchor - block * next_step  # last start of the full range
                far = near - next_step + 1
                hashes = span_hash_of_bytes(texts.data)
                salt = mixed((block + 1).astype(np.uint64))
                part = mixed(hashes(begin + near, begin + far + length) ^ salt)
                fits = (far >= 0) & (begin + near + length <= end)
                whole = mixed(hashes(begin + np.maximum(far, 0), np.minimum(begin + near + length, end)) ^ salt)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(texts)).take(pa.array(text)), pa.array(anchor.astype(np.int32)),
                    pa.array(np.maximum(low, far).astype(np.int32)), pa.array(np.minimum(high, near).astype(np.int32)),
                    pa.array(part.view(np.int64)), pa.array(whole.view(np.int64), mask=~fits)],
                    ["key", "anchor", "low", "high", "part", "whole"])

    return texts.join(grouped, "key").select("key", "text", "ranges").mapInArrow(
        hash_ranges, "key long, anchor int, low int, high int, part long, whole long")


def _flagged(ranges: DataFrame, column: str, flag: str) -> DataFrame:
    """``ranges`` with ``flag``: whether more than one of them has the same hash in ``column``.

    Hashes of very many rows are few, so every task gets a list of them. Their rows, and those
    without a hash, stay where they are; a shuffle would bring all rows of a hash to one task.
    """
    common = max(COMMON, ranges.count() // BROADCAST_ROWS)
    times = ranges.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    often = F.broadcast(times.where(F.col("n") > common).select(column))
    told = (ranges.join(often, column, "left_semi").withColumn(flag, F.lit(True))
            .unionByName(ranges.where(F.col(column).isNull()).withColumn(flag, F.lit(False))))
    seldom = times.where(F.col("n").between(2, common)).select(column, F.lit(True).alias("twice"))
    rest = ranges.where(F.col(column).isNotNull()).join(often, column, "left_anti").join(seldom, column, "left")
    return told.unionByName(rest.withColumn(flag, F.col("twice").isNotNull()).drop("twice"))


def _judged(ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Settled ranges, and those to refine with one witness of each settled one they may match."""
    in_common = staged(_flagged(ranges, "part", "shared").where("shared").drop("shared"), "ranges-in-common")
    flagged = staged(_flagged(in_common, "whole", "sure"), "ranges")
    settled = flagged.where("sure")
    open_ranges = flagged.where("not sure")
    # Ranges that are equal as a whole have their part in common too.
    witnesses = (settled.groupBy("whole", "part").agg(F.min(F.struct("key", "anchor", "low", "high")).alias("r"))
                 .join(open_ranges.select("part").distinct(), "part", "left_semi").select("r.*"))
    return settled.select("key", "low", "high"), open_ranges.select("key", "anchor", "low", "high").union(witnesses)


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """(``key``, ``spans``): the bytes of each text under strings that occur twice.

    ``documents`` has ``key`` and ``text``. Spans are sorted and apart from each other.
    """
    gram = max(1, length // 8)
    settled, rest = _judged(staged(_anchors(documents, length, gram), "anchors"))
    rest = staged(rest, "open-ranges")
    keys = broadcast_if_small(staged(rest.select("key").distinct(), "open-texts"))
    texts = staged(documents.join(keys, "key", "left_semi").dropDuplicates(["key"]), "open-texts")
    found = settled
    for step, next_step in ((length, RANGE), (RANGE, 1)):
        settled, rest = _judged(staged(_refined(texts, rest, length, step, next_step), "ranges"))
        found = found.union(settled)
    spans = found.select("key", F.col("low").alias("start"), (F.col("high") + length).alias("end")).distinct()
    before = Window.partitionBy("key").orderBy("start", "end")
    apart = F.col("start") > F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("apart").over(before))
            .groupBy("key", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")))


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per document: id, ``n_bytes``, ``spans`` removed and the bytes ``kept``.

    A byte goes if any string of ``length`` bytes that covers it also starts at another
    place, in the same text or another one. Texts are compared as UTF-8; null counts as
    empty, and texts shorter than ``length`` stay whole. Rows that repeat an id are
    documents of their own. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("key"))
    spans = staged(repeated_spans(rows.select("key", "text"), length), "spans")
    if spans.count() <= BROADCAST_ROWS // 4:
        spans = F.broadcast(spans)
    # Each byte is one character of Latin-1, so string functions can cut between any two.
    chars = F.decode(F.col("text").cast("binary"), "ISO-8859-1")
    gaps = F.transform("spans", lambda s, k: F.struct(
        F.when(k == 0, 0).otherwise(F.get("spans", k - 1)["end"]).alias("from"), s["start"].alias("to")))
    tail = F.array(F.struct(F.element_at("spans", -1)["end"].alias("from"), F.octet_length("text").alias("to")))
    kept = F.array_join(F.transform(F.concat(gaps, tail), lambda g: F.substring(F.col("chars"), g["from"] + 1, g["to"] - g["from"])), "")
    return (rows.join(spans, "key", "left")
            .withColumn("chars", F.when(F.col("spans").isNotNull(), chars))
            .select(F.col("id").alias(id_col), F.octet_length("text").cast("long").alias("n_bytes"),
                    F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
                    F.when(F.col("spans").isNull(), F.col("text").cast("binary"))
                    .otherwise(F.encode(kept, "ISO-8859-1")).alias("kept")))


def repeated_byte_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document without the 400-byte strings that occur elsewhere too."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + (s["end"] - s["start"]))
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
