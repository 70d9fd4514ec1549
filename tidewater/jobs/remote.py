"""Typed reads from another database: each takes a session and the folder holding the tables.

A query sent to another database returns columns under whatever names and types that
database chooses. The caller declares the result set it expects, and the columns are
renamed and cast to it by position, so downstream steps see one fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.tables import query_typed, read_table

# The declared result set of the catalog read: six columns by position.
CATALOG_RESULT_SET = ("item_name VARCHAR(1000), alt_name VARCHAR(1000), code VARCHAR(20), "
                      "ext_id VARCHAR(14), resource INT, quantity DECIMAL(10,2)")

# The query the catalog database runs; its column names are its own.
CATALOG_QUERY = "SELECT p_name, p_type, p_brand, p_partkey, p_size, p_retailprice FROM {part}"


def remote_typed_read(spark: SparkSession, root: str) -> DataFrame:
    """The part catalog read through a query, with the declared result set imposed."""
    return query_typed(spark, CATALOG_QUERY, CATALOG_RESULT_SET, part=read_table(spark, root, "part"))
