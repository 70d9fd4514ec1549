"""Delete passages of whole lines that stand earlier in the corpus.

Lines are hashed, and runs of lines get fingerprints: the shortest stretch of fifty words
from each line on and up to each line, and, by winnowing, the short run with the least hash
inside every stretch. Each later place of a fingerprint is matched with its first place in
the corpus, the match is extended line by line both ways, and the later lines are deleted.
Every line of a repeated passage of fifty words lies in a stretch that the passage holds
whole, so it goes even if parts of the passage stand elsewhere before other lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.flat import FlatTexts, SpanHash, flat_texts, list_column, mixed, span_hash_of_bytes
from tidewater.llm.staging import BROADCAST_ROWS, row_key, staged
from tidewater.sources.tables import read_table

#: Words that a stretch of lines needs to be found wherever it repeats.
STRETCH_WORDS = 50
#: Words that a winnowed run has at least; shorter repeats always stay.
RUN_WORDS = 25


def winnowed_lines(texts: FlatTexts, stretch: int, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and text index of every line, then first line and hash of every fingerprint."""
    data, offsets = texts.data, texts.offsets
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    text = np.searchsorted(offsets, start, side="right") - 1
    # A break at the very end of a text opens an empty last line, which belongs to that text.
    sizes = 1 + np.diff(np.searchsorted(breaks, offsets))
    text = np.repeat(np.arange(len(texts)), sizes)
    end = np.append(start[1:], len(data) + 1) - 1
    end[np.cumsum(sizes) - 1] = offsets[1:]
    line = mixed(span_hash_of_bytes(data)(start, end) + np.uint64(1))
    words, _, _ = texts.word_spans()
    before = np.searchsorted(words, start)
    after = np.searchsorted(words, end)
    last = np.cumsum(sizes)[text] - 1  # last line of the same text
    run_end = np.searchsorted(after, before + run)
    stretch_end = np.searchsorted(after, before + stretch)
    begins = np.flatnonzero(stretch_end <= last)
    # The shortest stretch up to each line, if its text has one.
    from_line = np.searchsorted(before, after - stretch, side="right") - 1
    ends = np.flatnonzero(from_line >= (np.cumsum(sizes) - sizes)[text])
    if not len(begins):
        return line, text, begins, np.zeros(0, np.uint64)
    whole = np.minimum(run_end + 1, len(line))
    runs = mixed(SpanHash(line)(np.arange(len(line)), whole))
    # Runs that end inside the stretch from a line: a range of first lines, at least one.
    to = np.maximum(np.searchsorted(run_end, stretch_end[begins], side="right"), begins + 1)
    bits = np.uint64(int(len(line)).bit_length())
    order = (runs >> bits << bits) | np.arange(len(line), dtype=np.uint64)
    order = np.append(order, np.uint64(np.iinfo(np.uint64).max))
    least = np.minimum.reduceat(order, np.stack([begins, to], 1).ravel())[::2]
    chosen = np.unique((least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64))
    first = np.concatenate([chosen, begins, from_line[ends]])
    behind = np.concatenate([whole[chosen], stretch_end[begins] + 1, ends + 1])
    first, behind = np.divmod(np.unique(first * (len(line) + 1) + behind), len(line) + 1)
    return line, text, first, mixed(SpanHash(line)(first, behind))


def _fingerprints(documents: DataFrame, stretch: int, run: int) -> DataFrame:
    """Per text: the hashes of its lines, and place and hash of its fingerprints."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in flat_texts(batch.column(2)):
                line, text, chosen, runs = winnowed_lines(texts, stretch, run)
                count = np.bincount(text, minlength=len(texts))
                marks = np.bincount(text[chosen], minlength=len(texts))
                first = np.cumsum(count) - count
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(texts)), batch.column(1).slice(at, len(texts)),
                    list_column(line.view(np.int64), count, pa.int64()),
                    list_column((chosen - first[text[chosen]]).astype(np.int32), marks, pa.int32()),
                    list_column(runs.view(np.int64), marks, pa.int64())], ["id", "key", "lines", "places", "runs"])

    kind = documents.schema["id"].dataType.simpleString()
    return documents.select("id", "key", "text").mapInArrow(
        find, f"id {kind}, key long, lines array<long>, places array<int>, runs array<long>")


def _extended(own: np.ndarray, source: np.ndarray, seeds: list[dict]) -> list[tuple[int, int]]:
    """Runs of lines of ``own`` that equal those of ``source`` around each pair of places."""
    reached: dict[int, int] = {}
    found = []
    for seed in sorted(seeds, key=lambda s: (s["place"], s["first"])):
        at, there = seed["place"], seed["first"]
        if at < reached.get(at - there, 0):
            continue
        back = min(at, there)
        same = own[at - back:at][::-1] == source[there - back:there][::-1]
        left = back if same.all() else int(np.argmin(same))
        ahead = min(len(own) - at, len(source) - there)
        same = own[at:at + ahead] == source[there:there + ahead]
        right = ahead if same.all() else int(np.argmin(same))
        reached[at - there] = at + right
        if right:
            found.append((at - left, at + right))
    return found


def repeated_lines(documents: DataFrame, stretch: int = STRETCH_WORDS, run: int = RUN_WORDS) -> DataFrame:
    """(``key``, ``runs``): lines of each text, as (start, end), that repeat earlier ones.

    ``documents`` has ``id``, ``key`` and ``text``; earlier means a smaller id, null first,
    or further up in the same text.
    """
    texts = staged(_fingerprints(documents, stretch, run), "lines")
    places = texts.select("id", "key", F.explode(F.arrays_zip("places", "runs")).alias("p")).select(
        "id", "key", F.col("p.places").alias("place"), F.col("p.runs").alias("run")).distinct()
    first = places.groupBy("run").agg(F.min(F.struct("id", "key", "place")).alias("f"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = (places.join(first, "run").where((F.col("key") != F.col("f.key")) | (F.col("place") != F.col("f.place")))
             .groupBy("key", F.col("f.key").alias("source"))
             .agg(F.collect_set(F.struct("place", F.col("f.place").alias("first"))).alias("seeds")))
    lines = texts.select("key", "lines").dropDuplicates(["key"])
    pairs = (later.join(lines, "key")
             .join(lines.select(F.col("key").alias("source"), F.col("lines").alias("source_lines")), "source")
             .select("key", "lines", "source_lines", "seeds"))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, starts, ends = [], [], []
            columns = [batch.column(k) for k in range(4)]
            for key, own, source, seeds in zip(columns[0].to_pylist(), columns[1], columns[2], columns[3].to_pylist()):
                for a, b in _extended(own.values.to_numpy(), source.values.to_numpy(), seeds):
                    keys.append(key)
                    starts.append(a)
                    ends.append(b)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], ["key", "start", "end"])

    return pairs.mapInArrow(extend, "key long, start int, end int").groupBy("key").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("runs"))


def drop_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        stretch: int = STRETCH_WORDS, run: int = RUN_WORDS) -> DataFrame:
    """``documents`` with repeated lines deleted from the text, and their number in ``removed_lines``.

    Of a passage of ``stretch`` words or more in whole lines that occurs again, the first
    place stays (the smallest id, null first) and later ones go; single lines and short
    runs below ``run`` words always stay. A text of which every line goes becomes empty.
    Null texts stay null, and rows that agree in id and text are one document, so they
    don't repeat each other. A column named ``removed_lines`` is replaced.
    """
    columns = [c for c in documents.columns if c != "removed_lines"]
    keyed = documents.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    runs = staged(repeated_lines(keyed, stretch, run), "repeated-lines")
    if runs.count() <= BROADCAST_ROWS // 4:
        runs = F.broadcast(runs)
    runs = runs.select(F.col("key").alias("_key"), F.col("runs").alias("_runs"))
    kept = F.filter("_lines", lambda _, k: ~F.exists("_runs", lambda r: (r["start"] <= k) & (k < r["end"])))
    return (documents.select(*columns, row_key(id_col, text_col).alias("_key")).join(runs, "_key", "left")
            .withColumn("_lines", F.when(F.col("_runs").isNotNull(), F.split(text_col, "\n")))
            .withColumn("_kept", F.when(F.col("_runs").isNotNull(), kept))
            .select(*[F.when(F.col("_runs").isNull(), F.col(c)).otherwise(F.array_join("_kept", "\n")).alias(c)
                      if c == text_col else F.col(c) for c in columns],
                    F.coalesce(F.size("_lines") - F.size("_kept"), F.lit(0)).alias("removed_lines")))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without the passages that stand in an earlier document."""
    return drop_repeated_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
