"""Reproducible shuffle of a table into shards.

Rows get global row numbers from 0, in an order that only their ids and contents decide.
A Feistel permutation then moves every number to a new place, which fixes shard and slot.
The place of any row number, and the row number at any place, can be computed without the
table. Everything is built-in SQL functions over narrow rows; texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

#: Groups that rows are numbered in; each is sorted by one task.
NUMBERING_GROUPS = 2_048
FEISTEL_STEPS = 8
#: Steps of cycle walking. Fewer than one place in sqrt(n) lies outside the table, so a
#: walk of this length does not happen; if it did, the job would fail, not misplace a row.
WALK_STEPS = 40
#: Equal rows written by one list at a time.
_CHUNK = 10_000


def number_rows(rows: DataFrame, number: str = "row_number") -> DataFrame:
    """``rows`` with a gapless number from 0, the same whatever the partitions.

    Rows are counted per distinct value first, so any number of equal rows is one row in
    the sort; each then takes a run of numbers, which equal rows may share out freely.
    """
    cols = rows.columns
    group = F.pmod(F.xxhash64(*cols), F.lit(NUMBERING_GROUPS))
    distinct = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).withColumn("_group", group)
    # One row per group, at most NUMBERING_GROUPS in all.
    before = (distinct.groupBy("_group").agg(F.sum("_n").alias("_size"))
              .select("_group", (F.sum("_size").over(Window.orderBy("_group")) - F.col("_size")).alias("_before")))
    within = Window.partitionBy("_group").orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    first = (distinct.withColumn("_first", F.sum("_n").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n"))
             .join(F.broadcast(before), "_group")
             .withColumn("_first", F.col("_first") + F.col("_before")))
    return (first.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(_CHUNK).cast("long"))))
            .withColumn("_at", F.explode(F.sequence(F.col("_chunk"), F.least(F.col("_chunk") + _CHUNK, F.col("_n")) - 1)))
            .select(*cols, (F.col("_first") + F.col("_at")).alias(number)))


def permuted(row: Column, rows: int, seed: int = 0) -> Column:
    """New place of a row number among ``rows`` places.

    A place is a cell of a grid of about sqrt(rows) by sqrt(rows). Each step shifts one
    coordinate by a hash of the other, which can be undone, so no two rows share a cell.
    Cells past the end of the table are walked on from until one inside it comes up.
    """
    high = max(1, isqrt(max(rows, 1) - 1) + 1)
    wide = max(1, -(-rows // high))

    def once(place: Column) -> Column:
        cell = F.struct((place % high).alias("a"), F.floor(place / F.lit(high)).cast("long").alias("b"))
        mixed = F.aggregate(
            F.sequence(F.lit(1), F.lit(FEISTEL_STEPS)), cell,
            lambda c, k: F.when(k % 2 == 0, F.struct(
                F.pmod(c["a"] + F.pmod(F.xxhash64(c["b"], k, F.lit(seed)), F.lit(high)), F.lit(high)).alias("a"), c["b"].alias("b")))
            .otherwise(F.struct(
                c["a"].alias("a"), F.pmod(c["b"] + F.pmod(F.xxhash64(c["a"], k, F.lit(seed)), F.lit(wide)), F.lit(wide)).alias("b"))))
        return mixed["b"] * high + mixed["a"]

    start = F.lit(rows).cast("long")
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(WALK_STEPS)), F.struct(row.cast("long").alias("at"), start.alias("to")),
                       lambda s, _: F.when(s["to"] < rows, s).otherwise(
                           F.struct(once(s["at"]).alias("at"), once(s["at"]).alias("to"))))
    return F.when(walk["to"] < rows, walk["to"]).otherwise(F.raise_error(F.lit("cycle walk did not end")).cast("long"))


def assign_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``row_number``, ``shard`` (0 to ``shards`` - 1) and ``slot`` in it.

    Shards differ by one row at most and slots run from 0 without a gap. Pass only the
    columns that tell rows apart: they are sorted. Nulls are values like any other, equal
    rows all get places of their own, and an empty table gives an empty result. Columns
    named like the new ones are replaced.
    """
    rows = rows.drop("row_number", "shard", "slot")
    numbered = number_rows(rows)
    place = permuted(F.col("row_number"), rows.count(), seed)
    return (numbered.withColumn("_place", place)
            .withColumn("shard", (F.col("_place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / F.lit(shards)).cast("long")).drop("_place"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document in 24 shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(rows, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
