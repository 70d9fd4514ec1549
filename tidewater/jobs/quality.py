"""Taxpayer-number jobs: each takes a session and the folder holding the tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans import quality as qa
from tidewater.sources.tables import read_table


def _validated(spark: SparkSession, root: str) -> DataFrame:
    return qa.validate_tax_ids(read_table(spark, root, "taxpayers"), keep=("taxpayer_id", "source"))


def validate_tax_ids(spark: SparkSession, root: str) -> DataFrame:
    return _validated(spark, root).select("taxpayer_id", "raw_tin", "tax_id", "status")


def tax_id_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return qa.tax_id_status_counts(_validated(spark, root))


def shared_tax_ids(spark: SparkSession, root: str) -> DataFrame:
    return qa.shared_tax_ids(_validated(spark, root))


#: Load time of each incoming table.
LOAD_TIMES = {"raw_hits": "meta_timestamp", "visits": "meta_timestamp", "shop_hits": "meta_timestamp",
              "shop_visits": "meta_timestamp", "change_groups": "changed_at", "taxpayers": "loaded_at"}


def source_volume_watch(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume of all incoming feeds, with the days on which one fell short."""
    loads = [read_table(spark, root, name).select(F.lit(name).alias("source"), F.col(at).alias("at"))
             for name, at in LOAD_TIMES.items()]
    return qa.daily_volume(reduce(DataFrame.unionByName, loads))
