"""Small hand-built cases for the shared column builders, sources and sinks."""

import hashlib

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.columns import like_any, row_hash, strip_pattern
from tidewater.session import new_output_root
from tidewater.sources.sinks import delete_where, upsert
from tidewater.sources.tables import read_sources, source_name, values_table


def test_like_any_takes_square_brackets_literally(spark):
    df = spark.createDataFrame([("[]",), ("['']",), ("[1, 2]",), ("x",), (None,)], "t string")
    got = [r["m"] for r in df.select(like_any("t", ["[]", "['']"]).alias("m")).collect()]
    assert got == [True, True, False, False, None]
    assert df.select(like_any("t", []).alias("m")).distinct().collect()[0]["m"] is False


def test_strip_pattern_deletes_every_match(spark):
    df = spark.createDataFrame([('"a" "b"',), ("plain",), (None,)], "t string")
    got = [r["s"] for r in df.select(strip_pattern("t", '"').alias("s")).collect()]
    assert got == ["a b", "plain", None]


def test_delete_where_keeps_rows_whose_predicate_is_null(spark):
    df = spark.createDataFrame([(1, 0), (2, 1), (3, None)], "id int, deleted int")
    kept = delete_where(df, F.col("deleted") == 1)
    assert sorted(r["id"] for r in kept.collect()) == [1, 3]


def test_upsert_replaces_by_key_null_safely_and_the_batch_wins(spark):
    target = spark.createDataFrame([(1, "a", "old"), (None, "b", "old"), (3, "c", "old")],
                                   "k1 int, k2 string, v string")
    batch = spark.createDataFrame([(None, "b", "new"), (4, "d", "new")], "k1 int, k2 string, v string")
    got = sorted((r["k1"] or 0, r["k2"], r["v"]) for r in upsert(target, batch, ["k1", "k2"]).collect())
    assert got == [(0, "b", "new"), (1, "a", "old"), (3, "c", "old"), (4, "d", "new")]


def test_sources_carry_their_origin_unchanged(spark):
    path = new_output_root(spark, "sources")
    rows = [("007", "a/b=c", 1), ("2024-01-01", "", 2), ("S ", "é%", 3), ("s", "x" * 60, 4)]
    df = spark.createDataFrame(rows, "server string, db string, n int")
    named = df.withColumns({tag: source_name(F.col(tag)) for tag in ("server", "db")})
    named.where("n < 3").write.partitionBy("server", "db").parquet(path)
    named.where("n >= 3").withColumn("more", F.lit("y")).write.mode("append").partitionBy("server", "db").parquet(path)
    read = read_sources(spark, path, T._parse_datatype_string("n int, more string"), ["server", "db"])
    assert sorted(map(tuple, read.select("server", "db", "n", "more").collect())) == sorted((*r, "y" if r[2] > 2 else None) for r in rows)
    some = read_sources(spark, path, T._parse_datatype_string("n int"), ["server", "db"], ["S ", "007", "none"])
    assert sorted(r["n"] for r in some.collect()) == [1, 3]
    assert "PartitionFilters: [server" in some._jdf.queryExecution().executedPlan().toString()


def test_values_table_and_row_hash_skip_null_parts(spark):
    df = values_table(spark, [("k", None, "2024-12-31"), ("k", "v", "2024-12-31")],
                      "a string, b string, c string")
    got = [r["h"] for r in df.select(row_hash("a", "b", "c").alias("h")).collect()]
    assert got == [hashlib.sha256(b"k|2024-12-31").hexdigest(),
                   hashlib.sha256(b"k|v|2024-12-31").hexdigest()]
