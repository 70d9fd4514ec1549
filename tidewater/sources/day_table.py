"""A keyed table kept by day, with an index that tells the day of each key.

An upsert looks its keys up in the index buckets they fall into and rewrites only the days
it touches. It reads neither other days nor other keys, so its cost follows the batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.parted_table import Change, bucket, manifest, read_parts, replace_parts
from tidewater.sources.sinks import is_small, stage
from tidewater.sources.tables import values_table

#: Buckets of the key index. A table keeps the number it was first written with.
INDEX_BUCKETS = 64


def _names(days: Collection[dt.date] | None) -> set[str] | None:
    return None if days is None else {str(day) for day in days}


def read_days(spark: SparkSession, table_path: str, days: Collection[dt.date] | None = None) -> DataFrame | None:
    """The table, or only some of its days; None when nothing was ever written."""
    return read_parts(spark, table_path, "rows", _names(days))


def _of_days(rows: DataFrame, days: Collection[dt.date], date_col: str, in_place: bool = False) -> Change:
    return Change("rows", rows, F.col(date_col).cast("string"), _names(days) or set(), in_place)


def replace_days(rows: DataFrame, days: Collection[dt.date], table_path: str, date_col: str = "date") -> None:
    """Put ``rows`` in place of all stored rows of ``days``, which must hold the same keys as before."""
    replace_parts(rows.sparkSession, table_path, [_of_days(rows, days, date_col)])


def days_of_keys(keys: DataFrame, table_path: str, key: str, buckets: int = INDEX_BUCKETS) -> DataFrame | None:
    """Index rows (the table's keys and their ``day``) whose first key is in ``keys``.

    ``key`` names that column. Only index buckets that such a key can be in are read.
    """
    asked = keys.select(key).distinct()
    found = {r[0] for r in asked.select(bucket(key, buckets)).distinct().collect()}
    index = read_parts(keys.sparkSession, table_path, "index", found)
    return None if index is None else index.join(asked, key, "left_semi")


def upsert_days(batch: DataFrame, table_path: str, keys: Sequence[str], date_col: str = "date",
                buckets: int = INDEX_BUCKETS) -> DataFrame:
    """Upsert ``batch`` by ``keys``, rewriting only the days it touches; return what changed per day.

    An incoming row replaces the stored one of its key, on whatever day that is. The batch
    must hold each key once, without NULL in keys or date.
    """
    spark, keys = batch.sparkSession, list(keys)
    batch = stage(batch)
    own = bucket(keys[0], buckets)
    touched = {r[0] for r in batch.select(own).distinct().collect()}
    placed = batch.select(*keys, F.col(date_col).alias("day"))
    index = read_parts(spark, table_path, "index", touched)
    index = placed.limit(0) if index is None else index
    met = placed.withColumnRenamed("day", "_new").join(index.withColumnRenamed("day", "_old"), keys, "left")
    one, none = F.lit(1), F.lit(0)
    same = F.coalesce((F.col("_old") == F.col("_new")).cast("int"), none)
    counts = ["stored_rows", "inserted", "replaced", "removed"]

    def part(rows: DataFrame, day: str, *values) -> DataFrame:
        return rows.select(F.col(day).alias("date"), *[v.cast("long").alias(c) for v, c in zip(values, counts)])

    stored = [(dt.date.fromisoformat(name), p.rows) for (of, name), p in manifest(spark, table_path).items() if of == "rows" and name]
    stored = values_table(spark, stored, "day date, n long")
    report = stage(
        part(stored, "day", F.col("n"), none, none, none)
        .unionByName(part(met, "_new", none, one - same, same, none))
        .unionByName(part(met.where("_old != _new"), "_old", none, none, none, one))
        .groupBy("date").agg(*[F.sum(c).alias(c) for c in counts])
        .withColumn("final_rows", F.col("stored_rows") + F.col("inserted") - F.col("removed"))
        .withColumn("touched", F.col("inserted") + F.col("replaced") + F.col("removed") > 0))
    days = {r["date"] for r in report.where("touched").select("date").collect()}
    before = read_days(spark, table_path, days)
    if days or before is None:
        left = lambda rows: rows.join(batch.select(*keys), keys, "left_anti")
        rows = batch if before is None else batch.unionByName(left(before).select(*batch.columns))
        replace_parts(spark, table_path, [_of_days(rows, days, date_col),
                                          Change("index", placed.unionByName(left(index)), own, touched)])
    return report


def delete_keys(gone: DataFrame, table_path: str, buckets: int = INDEX_BUCKETS) -> None:
    """Delete all rows whose keys match a row of ``gone``, which has one or more of the key columns.

    ``gone`` is read several times. Only the days and index buckets that hold such rows are rewritten.
    """
    spark, on = gone.sparkSession, gone.columns
    index = read_parts(spark, table_path, "index")
    if index is None:
        return
    by_first_key = bucket(index.columns[0], buckets)
    places = index.join(gone, on, "left_semi").select("day", by_first_key.alias("bucket")).distinct().collect()
    if not places:
        return
    days, touched = {r["day"] for r in places}, {r["bucket"] for r in places}
    small = is_small(gone)
    gone = F.broadcast(gone) if small else gone
    left = lambda rows: rows.join(gone, on, "left_anti").select(*rows.columns)
    rows = left(read_days(spark, table_path, days))
    replace_parts(spark, table_path, [_of_days(rows, days, "date", small),
                                      Change("index", left(read_parts(spark, table_path, "index", touched)), by_first_key, touched, small)])
