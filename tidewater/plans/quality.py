"""Taxpayer-number cleaning and typed table arguments.

Cleaning is one projection: trailing spaces go, a lost leading zero is restored, the
value must be 10 or 12 ASCII digits, and the check digits must match. The weighted
sums are unrolled column expressions, so the job is a narrow map with no shuffle and
no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.columns import weighted_checksum
from tidewater.sources.tables import check_schema

# Check-digit weights: the 10th digit of a 10-digit number, and the 11th and 12th
# digits of a 12-digit number, each over the digits before it.
WEIGHTS_10 = (2, 4, 10, 3, 5, 9, 4, 6, 8)
WEIGHTS_12_FIRST = (7, 2, 4, 10, 3, 5, 9, 4, 6, 8)
WEIGHTS_12_SECOND = (3, 7, 2, 4, 10, 3, 5, 9, 4, 6, 8)

STATUSES = ("missing", "bad_length", "non_digit", "bad_checksum", "repaired", "valid")


def _digit(c: Column, pos: int) -> Column:
    return F.substring(c, pos, 1).try_cast("int")


def tax_id_columns(raw: Column) -> tuple[Column, Column]:
    """The cleaned number (NULL unless valid) and the first failing status of a raw text."""
    trimmed = F.rtrim(raw)
    n = F.char_length(trimmed)
    padded_flag = n.isin(9, 11)
    v = F.when(padded_flag, F.concat(F.lit("0"), trimmed)).otherwise(trimmed)
    length = F.char_length(v)
    ok10 = _digit(v, 10) == weighted_checksum(v, WEIGHTS_10)
    ok12 = ((_digit(v, 11) == weighted_checksum(v, WEIGHTS_12_FIRST))
            & (_digit(v, 12) == weighted_checksum(v, WEIGHTS_12_SECOND)))
    checks = F.when(length == 10, ok10).otherwise(ok12)
    status = (F.when(raw.isNull(), F.lit("missing"))
              .when(~length.isin(10, 12), F.lit("bad_length"))
              .when(v.rlike("[^0-9]"), F.lit("non_digit"))
              .when(~checks, F.lit("bad_checksum"))
              .when(padded_flag, F.lit("repaired"))
              .otherwise(F.lit("valid")))
    tax_id = F.when(status.isin("valid", "repaired"), v)
    return tax_id, status


def validate_tax_ids(df: DataFrame, col: str = "raw_tin", keep: tuple[str, ...] = ("taxpayer_id",)) -> DataFrame:
    """Add the cleaned ``tax_id`` (NULL when invalid) and its ``status``."""
    tax_id, status = tax_id_columns(F.col(col))
    return df.select(*keep, col, tax_id.alias("tax_id"), status.alias("status"))


def tax_id_status_counts(validated: DataFrame) -> DataFrame:
    return validated.groupBy("source", "status").agg(F.count(F.lit(1)).alias("taxpayers"))


def shared_tax_ids(validated: DataFrame) -> DataFrame:
    """Cleaned numbers held by two or more taxpayers.

    Distinct holders and sources are reduced per number before they are collected, so
    a list is only ever as long as the result row it becomes.
    """
    ok = validated.where(F.col("tax_id").isNotNull())
    holders = (ok.select("tax_id", "taxpayer_id").distinct()
               .groupBy("tax_id")
               .agg(F.count(F.lit(1)).alias("holders"),
                    F.array_sort(F.collect_list("taxpayer_id")).alias("taxpayer_ids"))
               .where(F.col("holders") >= 2))
    sources = (ok.select("tax_id", "source").distinct()
               .groupBy("tax_id").agg(F.array_sort(F.collect_list("source")).alias("sources")))
    return holders.join(sources, "tax_id").select("tax_id", "holders", "taxpayer_ids", "sources")


ID_TABLE = T.StructType([T.StructField("id", T.IntegerType())])


def count_id_table(ids: DataFrame) -> DataFrame:
    """Count the rows of a read-only table argument of declared type ``(id int)``.

    The argument is checked against the declared schema first; a mismatch raises.
    """
    return check_schema(ids, ID_TABLE).agg(F.count(F.lit(1)).alias("cnt"))


def daily_volume(loads: DataFrame, days_before: int = 7) -> DataFrame:
    """Rows per ``source`` and day of its load time ``at``, and whether a day fell short.

    Days without rows count too. A day is low with less than half the mean of the
    ``days_before`` days before it; the first days have nothing to compare with.
    """
    counts = loads.groupBy("source", F.to_date("at").alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    days = counts.groupBy("source").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    before = Window.partitionBy("source").orderBy("day").rowsBetween(-days_before, -1)
    return (days.join(counts, ["source", "day"], "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
            .withColumn("previous_rows", F.when(F.count(F.lit(1)).over(before) == days_before, F.sum("rows").over(before)))
            .withColumn("low", F.coalesce(2 * days_before * F.col("rows") < F.col("previous_rows"), F.lit(False)))
            .select("source", "day", "rows", "previous_rows", "low"))
