"""Compare two builds of a keyed table, column by column, in one join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidewater.sources.tables import values_table


def compare_builds(old: DataFrame, new: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    """How each column differs between two builds, one row per column other than ``keys``.

    ``only_old`` and ``only_new`` count keys that one build lacks. Keys of both fall into
    ``same``, ``changed``, ``filled`` (NULL before) and ``emptied`` (NULL now). Every differing
    value is written under ``out``, with its key, ``kind``, and old and new text. Both builds
    must hold each key once, without NULL in it.
    """
    spark, keys = old.sparkSession, list(keys)
    columns = [c for c in old.columns if c not in keys]
    side = lambda df, name: df.select(*keys, F.struct(*columns).alias(name))
    joined = side(old, "_old").join(side(new, "_new"), keys, "full_outer")
    in_old, in_new = F.col("_old").isNotNull(), F.col("_new").isNotNull()

    def difference(column: str) -> F.Column:
        before, now = F.col("_old")[column], F.col("_new")[column]
        kind = F.when(before.isNull(), "filled").when(now.isNull(), "emptied").otherwise("changed")
        return F.when(~before.eqNullSafe(now), F.struct(
            F.lit(column).alias("column_name"), kind.alias("kind"), before.cast("string").alias("old_value"), now.cast("string").alias("new_value")))

    # The keys are counted while the differences are written, so the builds are joined once.
    counts = Observation()
    differing = (joined.observe(counts, F.count_if(in_old & ~in_new).alias("only_old"), F.count_if(in_new & ~in_old).alias("only_new"),
                                F.count_if(in_old & in_new).alias("both"))
                 .where(in_old & in_new).select(*keys, F.explode(F.array_compact(F.array(*map(difference, columns)))).alias("_d"))
                 .select(*keys, "_d.*"))
    differing.write.parquet(out)
    total = counts.get
    kinds = ["changed", "filled", "emptied"]
    found = spark.read.schema(differing.schema).parquet(out).groupBy("column_name").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in kinds])
    every = values_table(spark, [(c, total["only_old"], total["only_new"], total["both"]) for c in columns],
                         "column_name string, only_old long, only_new long, both long")
    counted = every.join(found, "column_name", "left").na.fill(0, kinds)
    return counted.select("column_name", "only_old", "only_new", (F.col("both") - sum(F.col(k) for k in kinds)).alias("same"), *kinds)
