"""Small helpers shared by the corpus operators: staged tables, names, broadcast by size."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import new_output_root

#: Rows of (id, long hash) that may be sent to every executor: about 16 MB each time.
BROADCAST_ROWS = 500_000


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Used where a result is read more than once or feeds a loop: the plan starts anew at
    the files, and losing an executor never repeats the work before them.
    """
    path = new_output_root(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast for a staged side of narrow rows that is counted to be small.

    A larger side is left to the planner's shuffled join, with the same result.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def row_key(id_col: str, text_col: str) -> Column:
    """A 64-bit key of a document row; rows that agree in id and text share it."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


#: Texts that Spark hands to Python at once; whole texts are long, and its default of 10,000 fills memory.
TEXTS_PER_BATCH = 500


@contextmanager
def text_batches(spark: SparkSession, rows: int = TEXTS_PER_BATCH) -> Iterator[None]:
    """Hand Python fewer rows at once in jobs that run inside the block; the session's setting returns."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def small_batches(spark: SparkSession) -> None:
    """Set the session's batch size, which counts when a stage's lazy result is written."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))
