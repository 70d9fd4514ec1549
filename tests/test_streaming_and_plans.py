"""The stream equals the batch mart across batches and a restart; plans stay native."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tidewater.jobs import clickstream, history, incremental, quality, reconcile
from tidewater.plans import clickstream as cs
from tidewater.plans import incremental as inc
from tidewater.sources.parted_table import manifest
from tidewater.sources.sinks import committed_versions
from tidewater.sources.tables import read_table
from tidewater.streaming import hits_mart as stream


def split_into_files(df, folder, parts):
    df.repartition(parts).write.parquet(folder)


def test_stream_in_batches_with_restart_equals_full_load(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="tidewater-stream-")
    raw = read_table(spark, root, "raw_hits")
    visits = read_table(spark, root, "visits")
    # First half of the log arrives, the stream stops, the rest arrives, the stream resumes.
    cut = "meta_timestamp < TIMESTAMP_NTZ '2024-02-10 00:00:00'"
    split_into_files(raw.where(cut), f"{work}/raw/a", 3)
    split_into_files(visits.where(cut), f"{work}/visits/a", 2)
    state, ckpt = f"{work}/state", f"{work}/ckpt"
    q = stream.start_hits_mart_stream(spark, f"{work}/raw", f"{work}/visits", state, ckpt,
                                      max_files_per_trigger=1)
    q.awaitTermination()
    first_versions = len(committed_versions(spark, f"{state}/manifest"))
    assert first_versions >= 2
    split_into_files(raw.where(f"NOT ({cut})"), f"{work}/raw/b", 3)
    split_into_files(visits.where(f"NOT ({cut})"), f"{work}/visits/b", 2)
    q = stream.start_hits_mart_stream(spark, f"{work}/raw", f"{work}/visits", state, ckpt,
                                      max_files_per_trigger=2)
    q.awaitTermination()
    assert len(committed_versions(spark, f"{state}/manifest")) > first_versions
    _, got = rows_of_spark(stream.current_mart(spark, state).select(*cs.MART_COLUMNS))
    _, want = rows_of_spark(cs.full_mart(raw, visits))
    assert got == want


def test_rows_of_one_large_file_are_dealt_out(spark, data_root, monkeypatch):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "raw_hits").coalesce(1).withColumn("_kind", F.lit("hit"))
    visits = spark.createDataFrame([], cs.VISITS_SCHEMA).withColumn("_kind", F.lit("visit"))
    tasks, decode = [], cs.decode_hits

    def counted(rows, **options):
        tasks.append(rows.select(F.spark_partition_id().alias("task")).distinct().count())
        return decode(rows, **options)

    monkeypatch.setattr(stream.cs, "decode_hits", counted)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stream.process_batch(raw.unionByName(visits, allowMissingColumns=True).coalesce(1), 0, tempfile.mkdtemp(prefix="tidewater-dealt-"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert tasks == [4]


def test_replaying_a_batch_is_harmless(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="tidewater-replay-")
    raw = read_table(spark, root, "raw_hits").withColumn("_kind", F.lit("hit"))
    visits = read_table(spark, root, "visits").withColumn("_kind", F.lit("visit"))
    batch = raw.unionByName(visits, allowMissingColumns=True)
    stream.process_batch(batch, 0, work)
    once = rows_of_spark(stream.current_mart(spark, work))[1]
    stream.process_batch(batch, 0, work)
    assert rows_of_spark(stream.current_mart(spark, work))[1] == once


def test_a_small_batch_touches_only_its_own_buckets(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="tidewater-buckets-")
    raw, visits = read_table(spark, root, "raw_hits"), read_table(spark, root, "visits")
    everything = raw.withColumn("_kind", F.lit("hit")).unionByName(visits.withColumn("_kind", F.lit("visit")), allowMissingColumns=True)
    stream.process_batch(everything, 0, work)
    before = manifest(spark, work)
    assert len(before) > 150

    again = cs.valid_raw_rows(raw).limit(1).withColumn("meta_timestamp", F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz")).collect()
    hit = spark.createDataFrame([tuple(r)[2:] for r in again], cs.RAW_HITS_SCHEMA)
    stream.process_batch(hit.withColumn("_kind", F.lit("hit")).unionByName(everything.limit(0), allowMissingColumns=True), 1, work)
    after = manifest(spark, work)
    assert before.keys() == after.keys()
    assert [key[0] for key in after if after[key] != before[key]] == ["mart"]
    _, got = rows_of_spark(stream.current_mart(spark, work))
    _, want = rows_of_spark(cs.full_mart(raw.unionByName(hit), visits))
    assert got == want


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_use_no_python_and_no_cartesian_product(spark, sf001):
    mart = cs.full_mart(read_table(spark, sf001, "raw_hits"), read_table(spark, sf001, "visits"))
    for df in [mart, history.history_intervals(spark, sf001),
               clickstream.top_pages_daily(spark, sf001), history.interval_anomalies(spark, sf001),
               history.allocation_gaps(spark, sf001), clickstream.title_edit_profile(spark, sf001),
               clickstream.busiest_client_daily(spark, sf001), clickstream.visit_length_profile(spark, sf001),
               reconcile.sync_plan(spark, sf001), reconcile.replica_staleness(spark, sf001),
               quality.shared_tax_ids(spark, sf001)]:
        text = plan_text(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text


def test_incremental_bound_reaches_the_scan(spark, sf001):
    raw = read_table(spark, sf001, "raw_hits")
    bound = inc.checkpoint_bound(raw, F.col("meta_timestamp") >= F.lit(dt.datetime(2024, 3, 1)))
    batch = raw.where(F.col("meta_checkpoint") >= F.lit(bound))
    text = batch._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "meta_checkpoint" in text.split("PushedFilters")[1][:300]


def test_windows_are_partitioned(spark, sf001):
    for df in [history.history_intervals(spark, sf001), clickstream.top_pages_daily(spark, sf001),
               history.busiest_entities(spark, sf001)]:
        text = plan_text(df)
        assert "SinglePartition" not in text.split("TakeOrderedAndProject")[0] or "Window" not in text


def test_incremental_run_writes_and_reads_back(spark, sf001):
    out = tempfile.mkdtemp(prefix="tidewater-inc-")
    mart = incremental.hits_mart_incremental(spark, sf001, mart_path=f"{out}/mart")
    assert set(mart.columns) == set(cs.MART_COLUMNS)
    assert mart.count() == mart.select(*cs.HIT_KEY).distinct().count()


def test_replay_leaves_the_mart_of_a_full_load(spark, odd_root):
    out = tempfile.mkdtemp(prefix="tidewater-replay-all-")
    mart = incremental.hits_mart_replay(spark, odd_root, mart_path=f"{out}/mart")
    full = clickstream.hits_mart_full_load(spark, odd_root)
    assert mart.count() == mart.select(*cs.HIT_KEY).distinct().count()
    _, got = rows_of_spark(mart.select(*cs.MART_COLUMNS))
    _, want = rows_of_spark(full.select(*cs.MART_COLUMNS))
    assert got == want
