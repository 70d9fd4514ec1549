"""Writing tables: replace, versioned replace, append, upsert and filtered delete.

Parquet has no ``MERGE``; every rewrite computes the next table and writes it to a
new location, never overwriting a path that the plan being written still reads. A
versioned table is a folder of numbered versions; readers take the newest version
whose write finished (Spark's ``_SUCCESS`` marker), so a failed write leaves the
previous version in force.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def version_path(table_path: str, version: int) -> str:
    return f"{table_path.rstrip('/')}/{_VERSION_PREFIX}{version}"


def committed_versions(spark: SparkSession, table_path: str) -> list[int]:
    """Version numbers of ``table_path`` whose write completed."""
    fs, root, jvm = _fs(spark, table_path)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(_VERSION_PREFIX):
            done = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(done):
                out.append(int(name[len(_VERSION_PREFIX):]))
    return sorted(out)


def current_version_path(spark: SparkSession, table_path: str) -> str | None:
    versions = committed_versions(spark, table_path)
    if not versions:
        return None
    return version_path(table_path, versions[-1])


def read_versioned(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The newest committed version of a versioned table, or None when there is none."""
    path = current_version_path(spark, table_path)
    return spark.read.parquet(path) if path else None


def write_new_version(df: DataFrame, table_path: str) -> str:
    """Write ``df`` as the next version of a versioned table and return its path.

    The new version becomes current only once its write completes, so a reader (or a
    retried job) never sees a half-written table, and the version ``df`` may read from
    is untouched.
    """
    spark = df.sparkSession
    versions = committed_versions(spark, table_path)
    fs, root, jvm = _fs(spark, table_path)
    nxt = (versions[-1] + 1) if versions else 0
    while fs.exists(jvm.org.apache.hadoop.fs.Path(root, f"{_VERSION_PREFIX}{nxt}")):
        nxt += 1
    path = version_path(table_path, nxt)
    df.write.mode("errorifexists").parquet(path)
    return path


def write_replace(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` to ``path``, replacing what was there. ``df`` must not read ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_rows(df: DataFrame, path: str, schema=None) -> str:
    """``INSERT ... SELECT``: append rows, conformed to the table schema when given.

    ``DataFrame.to`` reorders columns by name and fills absent nullable ones.
    """
    out = df.to(schema) if schema is not None else df
    out.write.mode("append").parquet(path)
    return path


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is not true; rows where it is NULL stay."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every batch row plus every target row whose key the batch lacks.

    Keys compare null-safely; the incoming row wins whatever its timestamp. The batch
    must hold each key once.
    """
    cond = None
    for k in keys:
        term = target[k].eqNullSafe(batch[k])
        cond = term if cond is None else (cond & term)
    kept = target.join(batch.select(*keys), cond, "left_anti")
    return batch.unionByName(kept.select(*batch.columns))


def stage(df: DataFrame, eager: bool = True) -> DataFrame:
    """Materialise a reused intermediate result and cut its lineage.

    Uses reliable checkpointing into ``spark.checkpoint.dir``, a shared folder, so the
    result survives the loss of the executor that computed it.
    """
    from tidewater.session import checkpoint_dir
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


#: Rows of a few short columns that may be sent to every executor.
BROADCAST_ROWS = 1_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """Whether a staged side of narrow rows is counted to be small enough for a broadcast."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast for a staged side of narrow rows if it is small.

    The other side, often wide, then need not be shuffled. A larger side is left to the planner.
    """
    return F.broadcast(df) if is_small(df) else df
