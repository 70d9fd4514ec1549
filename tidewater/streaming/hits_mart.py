"""Keep the hit mart current as hit and visit rows arrive as streams.

Both inputs are read with ``readStream`` and fixed schemas and unioned into one
stream, so a single ``foreachBatch`` sees hits and visits of a micro-batch together.
Late data is never dropped: there is no watermark. The state is three tables in buckets:

* ``visits`` - the latest row(s) of every visit, by visit id;
* ``links``  - the visits that list each hit now, by watch id;
* ``mart``   - the published mart with the payload of each hit, by watch id.

A micro-batch rewrites only the buckets that its rows fall into: its cost follows the
batch and the size of a bucket, not the size of the mart. All three tables change at the
same moment, as version ``batch_id`` of their manifest, and a batch reads the newest version
below its own. So a replayed batch recomputes the same result, and a restart from the
checkpoint resumes where the last committed batch left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.plans import clickstream as cs
from tidewater.session import checkpoint_dir, new_output_root
from tidewater.sources.parted_table import Change, bucket, read_parts, replace_parts

#: Buckets of each state table. Choose it once per state folder, so that a bucket suits one task.
BUCKETS = 64
_HIT_COLS = [f.name for f in cs.RAW_HITS_SCHEMA.fields]
_VISIT_COLS = [f.name for f in cs.VISITS_SCHEMA.fields]


def process_batch(batch: DataFrame, batch_id: int, state_root: str, feed: str = "visits",
                  process_code: str = "hits_mart", buckets: int = BUCKETS) -> None:
    """Fold one micro-batch of hit and visit rows into the state and mart tables."""
    spark = batch.sparkSession

    def stored(table: str, parts: set[str], like: DataFrame) -> DataFrame:
        found = read_parts(spark, state_root, table, parts, before=batch_id)
        return like.limit(0) if found is None else found.select(*like.columns)

    def buckets_of(rows: DataFrame, key: str) -> set[str]:
        return {r[0] for r in rows.where(F.col(key).isNotNull()).select(bucket(key, buckets)).distinct().collect()}

    kept = []
    try:
        # Decoded once for the length of the batch: its ids pick the buckets before its rows fill them.
        # A landed file may be large and unpacks to many times its size, so its rows are dealt out first.
        incoming = cs.decode_hits(batch.where(F.col("_kind") == "hit").select(*_HIT_COLS).hint("rebalance"), keep_payload=True).persist()
        kept.append(incoming)
        new_visits = batch.where(F.col("_kind") == "visit").select(*_VISIT_COLS).hint("rebalance").persist()
        kept.append(new_visits)

        # Latest row(s) of the visits that share a bucket with a new one.
        visit_parts = buckets_of(new_visits, "visit_id")
        changed = new_visits.select("visit_id").distinct()
        before = stored("visits", visit_parts, new_visits)
        visits = cs.latest_visit_rows(before.unionByName(new_visits)).select(*_VISIT_COLS).persist()
        kept.append(visits)

        # Hits that a changed visit lists now, or listed before, may get another visit.
        new_links = cs.visit_hit_links(visits.join(changed, "visit_id", "left_semi"))
        old_ids = before.join(changed, "visit_id", "left_semi").select(F.explode("watch_ids").alias("watch_id"))
        link_parts = buckets_of(new_links.select("watch_id").unionByName(old_ids), "watch_id")
        mart_parts = link_parts | buckets_of(incoming, "watch_id")
        links = stored("links", mart_parts, new_links).join(changed, "visit_id", "left_anti").unionByName(new_links)

        hits = incoming.drop("meta_checkpoint")
        latest = cs.latest_version(stored("mart", mart_parts, hits).unionByName(hits))
        mart = cs.attach_visits(latest, cs.visit_of_hit(links, feed), process_code, keep=("data",))
        by_watch = bucket("watch_id", buckets)
        replace_parts(spark, state_root, [
            Change("visits", visits, bucket("visit_id", buckets), visit_parts),
            Change("links", links.where(by_watch.isin(link_parts)), by_watch, link_parts),
            Change("mart", mart, by_watch, mart_parts)], version=batch_id)
    finally:
        for df in reversed(kept):
            df.unpersist()


def _file_stream(spark: SparkSession, path: str, schema, opts: dict) -> DataFrame:
    """A Parquet file stream over a folder, or over one file by a name filter on its folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).options(**opts)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    # Landing folders are often split into sub-folders (per day or per load); take them all.
    return reader.option("recursiveFileLookup", "true").parquet(path)


def _tagged_streams(spark: SparkSession, raw_path: str, visits_path: str,
                    max_files_per_trigger: int | None) -> DataFrame:
    opts = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    hits = _file_stream(spark, raw_path, cs.RAW_HITS_SCHEMA, opts).withColumn("_kind", F.lit("hit"))
    visits = _file_stream(spark, visits_path, cs.VISITS_SCHEMA, opts).withColumn("_kind", F.lit("visit"))
    return hits.unionByName(visits, allowMissingColumns=True)


def start_hits_mart_stream(spark: SparkSession, raw_path: str, visits_path: str, state_root: str,
                           checkpoint_location: str, available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream; ``available_now`` processes what is there and stops."""
    writer = (_tagged_streams(spark, raw_path, visits_path, max_files_per_trigger).writeStream
              .foreachBatch(lambda df, bid: process_batch(df, bid, state_root))
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_mart(spark: SparkSession, state_root: str) -> DataFrame | None:
    """The mart after the last finished micro-batch, or None before the first."""
    mart = read_parts(spark, state_root, "mart")
    return None if mart is None else mart.select(*cs.MART_COLUMNS)


def hits_mart_stream(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Run the stream over the hit log and visit feed under ``root`` to completion."""
    checkpoint_dir(spark)
    state_root = state_root or new_output_root(spark, "hits_mart_stream")
    query = start_hits_mart_stream(spark, f"{root.rstrip('/')}/raw_hits.parquet",
                                   f"{root.rstrip('/')}/visits.parquet", state_root,
                                   f"{state_root}/_checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    mart = current_mart(spark, state_root)
    if mart is None:  # nothing ever arrived
        return cs.full_mart(spark.createDataFrame([], cs.RAW_HITS_SCHEMA), spark.createDataFrame([], cs.VISITS_SCHEMA))
    return mart
