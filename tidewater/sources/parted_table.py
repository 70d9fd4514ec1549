"""Tables kept in parts: a write replaces the parts it touches and leaves other files alone.

A part is all rows that share a value, such as a day or a bucket of a key. Several related
tables can live under one path. Each write puts its parts into new folders; a manifest of
one row per part then names them, so all tables of the path change at the same moment.
Readers follow the newest finished manifest: a failed write changes nothing, and rows never
vanish under a reader.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.sinks import _fs, committed_versions, version_path, write_new_version

_NO_PART = ""


@dataclass(frozen=True)
class Part:
    """Where the rows of one part lie, and how many they are."""
    path: str
    rows: int


@dataclass(frozen=True)
class Change:
    """New rows of ``table`` for all of ``parts``; ``part`` tells which part a row is of.

    Rows that were read from the same parts and not shuffled since are ``in_place``: they lie
    together by part already and are written without a shuffle.
    """
    table: str
    rows: DataFrame
    part: Column
    parts: Collection[str]
    in_place: bool = False


def bucket(key: str, buckets: int) -> Column:
    """The bucket of a key column, as a part name. A table keeps its number of buckets for good."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string")


def manifest(spark: SparkSession, path: str, before: int | None = None) -> dict[tuple[str, str], Part]:
    """Every part by (table, part name); with ``before``, as it was ahead of that version."""
    versions = [v for v in committed_versions(spark, f"{path}/manifest") if before is None or v < before]
    if not versions:
        return {}
    rows = spark.read.parquet(version_path(f"{path}/manifest", versions[-1])).collect()
    return {(r["table"], r["part"]): Part(r["path"], r["rows"]) for r in rows}


def read_parts(spark: SparkSession, path: str, table: str, parts: Collection[str] | None = None,
               before: int | None = None) -> DataFrame | None:
    """All of a table, or only some of its parts; None when it was never written."""
    # The nameless part has no rows; it holds the schema when no chosen part exists.
    folders = [p.path for (of, name), p in manifest(spark, path, before).items()
               if of == table and (name == _NO_PART or parts is None or name in parts)]
    return spark.read.parquet(*folders) if folders else None


def _write(spark: SparkSession, path: str, change: Change) -> dict[tuple[str, str], Part]:
    # Rebalancing gathers a part's rows into few files, yet splits a part that is very large.
    folder = f"{path.rstrip('/')}/data/{change.table}-{uuid.uuid4().hex[:12]}"
    rows = change.rows.withColumn("_part", change.part)
    (rows if change.in_place else rows.hint("rebalance", "_part")).write.partitionBy("_part").parquet(folder)
    fs, root, _ = _fs(spark, folder)
    found = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()]
    if not found:
        return {}
    # Counting reads the files' footers only.
    counts = spark.read.schema(change.rows.schema).parquet(folder).groupBy(F.col("_part").cast("string").alias("_part")).count().collect()
    rows = {r["_part"]: r["count"] for r in counts}
    names = [name.partition("=")[2] for name in found]
    return {(change.table, name): Part(f"{folder}/_part={name}", rows[name]) for name in names}


def replace_parts(spark: SparkSession, path: str, changes: Collection[Change], version: int | None = None) -> None:
    """Put the rows of each change in place of all stored rows of its parts, all at once.

    Every row must be of a part that its change names. ``version`` sets the number of the
    manifest, for callers that may repeat a write; what they wrote under it before is void.
    """
    now = manifest(spark, path, version)
    for change in changes:
        if (change.table, _NO_PART) not in now:
            folder = f"{path.rstrip('/')}/data/{change.table}-{uuid.uuid4().hex[:12]}"
            change.rows.limit(0).write.parquet(folder)
            now[change.table, _NO_PART] = Part(folder, 0)
        now = {key: part for key, part in now.items() if key[0] != change.table or key[1] not in change.parts}
        now |= _write(spark, path, change)
    rows = spark.createDataFrame([(*key, part.path, part.rows) for key, part in now.items()],
                                 "table string, part string, path string, rows long").coalesce(1)
    if version is None:
        write_new_version(rows, f"{path}/manifest")
    else:
        rows.write.mode("overwrite").parquet(version_path(f"{path}/manifest", version))
