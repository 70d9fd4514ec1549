"""Incremental mart jobs: each takes a session and the folder holding the tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans import clickstream as cs
from tidewater.plans import incremental as inc
from tidewater.session import new_output_root
from tidewater.jobs.upkeep import repair_visits
from tidewater.sources.day_table import read_days, upsert_days
from tidewater.sources.parted_table import Change, manifest, read_parts, replace_parts
from tidewater.sources.sinks import stage, write_new_version, write_replace
from tidewater.sources.tables import read_table

CHANGED_SINCE = dt.datetime(2024, 3, 1)
OPTIONS = inc.BatchOptions()


def _raw(spark: SparkSession, root: str) -> DataFrame:
    """The hit log for the jobs that decode it."""
    return read_table(spark, root, "raw_hits")


def _changed(since: dt.datetime):
    return F.col("meta_timestamp") >= F.lit(since)


def incremental_checkpoint_bound(spark: SparkSession, root: str, changed_since: dt.datetime = CHANGED_SINCE) -> DataFrame:
    return inc.bound_report(read_table(spark, root, "raw_hits"), _changed(changed_since))


def backfill_gate(spark: SparkSession, root: str, changed_since: dt.datetime = CHANGED_SINCE) -> DataFrame:
    raw = read_table(spark, root, "raw_hits")
    return inc.gate_report(raw, inc.checkpoint_bound(raw, _changed(changed_since)))


def visits_lookback(spark: SparkSession, root: str, changed_since: dt.datetime = CHANGED_SINCE) -> DataFrame:
    raw = _raw(spark, root)
    bound = inc.checkpoint_bound(raw, _changed(changed_since))
    first_date = (cs.decode_hits(raw.where(F.col("meta_checkpoint") >= F.lit(bound)))
                  .agg(F.min("date")).first()[0])
    return inc.select_visits(read_table(spark, root, "visits"), first_date, _changed(changed_since),
                             OPTIONS.feed, OPTIONS.lookback_days)


def hit_load_days(raw: DataFrame, table_path: str) -> DataFrame:
    """Bring the table of each hit's load day up to date; it has ``watch_id`` and ``load_day``.

    The table is kept by load day, with a row per loaded row. Only days whose number of
    rows changed since the last call are parsed.
    """
    spark = raw.sparkSession
    load_day = F.to_date("meta_timestamp")
    known = {name: part.rows for (_, name), part in manifest(spark, table_path).items()}
    loaded = raw.groupBy(load_day.alias("day")).count().collect()
    new = [r["day"] for r in loaded if known.get(str(r["day"])) != r["count"]]
    if new or not known:
        ids = cs.loaded_watch_ids(raw.where(inc.loaded_on(new))).select("watch_id", load_day.alias("load_day"))
        replace_parts(spark, table_path, [Change("hit_days", ids, F.col("load_day").cast("string"), {str(day) for day in new})])
    return read_parts(spark, table_path, "hit_days")


def late_hit_backfill(spark: SparkSession, root: str, changed_since: dt.datetime = CHANGED_SINCE,
                      days_path: str | None = None) -> DataFrame:
    """The decoded batch of one run plus the older hits re-read for its visits.

    ``days_path`` names the table of load days that runs share (a new one if absent).
    """
    raw = _raw(spark, root)
    visits = read_table(spark, root, "visits")
    bound = inc.checkpoint_bound(raw, _changed(changed_since))
    batch = stage(cs.decode_hits(raw.where(F.col("meta_checkpoint") >= F.lit(bound)), keep_payload=True))
    if not inc.gate_report(raw, bound).first()["gate_open"]:
        return batch.drop("data")
    first_date = batch.agg(F.min("date")).first()[0]
    links = stage(cs.visit_hit_links(inc.select_visits(visits, first_date, _changed(changed_since), OPTIONS.feed)))
    days = hit_load_days(raw, days_path or new_output_root(spark, "hit_days"))
    return batch.unionByName(inc.backfill_hits(raw, batch, links, hit_days=days)).drop("data")


def run_batch(raw: DataFrame, visits: DataFrame, since: dt.datetime, mart_path: str,
              options: inc.BatchOptions = OPTIONS) -> dict:
    """One incremental run over rows changed from ``since``; returns its bounds.

    Upserts into the mart kept by day at ``mart_path``. Stored hits that a changed visit
    lists, or listed before, get the visit that is right now.
    """
    hits, info = inc.incremental_batch(raw, visits, _changed(since), _changed(since), options)
    hits = stage(hits)
    visit_ids = cs.visit_of_hit(cs.visit_hit_links(cs.visits_listing(visits, hits.select("watch_id"))), options.feed)
    upsert_days(cs.attach_visits(hits, visit_ids, options.process_code), mart_path, cs.HIT_KEY)
    changed = visits.where(_changed(since)).select("visit_id").distinct()
    listed = visits.join(changed, "visit_id", "left_semi").select(F.explode("watch_ids").alias("watch_id")).distinct()
    repair_visits(mart_path, visits, options.feed, listed)
    return info


def hits_mart_incremental(spark: SparkSession, root: str, mart_path: str | None = None,
                          changed_since: dt.datetime = CHANGED_SINCE) -> DataFrame:
    """One incremental batch upserted into the mart at ``mart_path`` (a new mart if absent)."""
    mart_path = mart_path or f"{new_output_root(spark, 'hits_mart')}/hits_mart"
    run_batch(_raw(spark, root), read_table(spark, root, "visits"), changed_since, mart_path)
    return read_days(spark, mart_path)


def load_days(raw: DataFrame, visits: DataFrame) -> list[dt.date]:
    """Calendar days on which rows were loaded; one entry per day, not per row."""
    days = (raw.select(F.to_date("meta_timestamp").alias("d"))
            .unionByName(visits.select(F.to_date("meta_timestamp").alias("d")))
            .distinct().orderBy("d"))
    return [r["d"] for r in days.collect()]


def hits_mart_replay(spark: SparkSession, root: str, mart_path: str | None = None) -> DataFrame:
    """Replay the incremental load once per load day, oldest first, and return the final mart.

    Each run sees only rows loaded by the end of its day, and its changed rows are
    that day's loads; a day with only visit loads repairs hits instead of reloading.
    A run's rows depend on the log and the visits only, never on the mart, so the
    upserts of all days are folded into the mart in one pass. Rows that a later day
    replaces are left out ahead of it: the cost follows the log, not the number of days.
    """
    raw = _raw(spark, root)
    visits = read_table(spark, root, "visits")
    days = load_days(raw, visits)
    if not days:
        return cs.full_mart(raw.limit(0), visits.limit(0))
    out = new_output_root(spark, "hits_mart_replay")
    # Payloads are decoded again for the mart: that costs less than to store them decoded.
    hits = cs.decode_hits(raw, OPTIONS.pageview_rule, keep_payload=True).withColumn("load_day", F.to_date("meta_timestamp"))
    keys = hits.select(*inc.REPLAY_KEYS, "date")
    write_replace(keys, f"{out}/keys")
    keys = spark.read.schema(keys.schema).parquet(f"{out}/keys")
    runs = inc.replay_runs(hits, visits, inc.summed_loads(raw, keys), days, OPTIONS, keys)
    # Every run leaves its hits with the visit that is right by then, so the visits of the
    # whole feed decide in the end.
    visit_ids = cs.visit_of_hit(cs.visit_hit_links(visits), OPTIONS.feed)
    path = write_new_version(cs.attach_visits(inc.fold_runs(runs), visit_ids, OPTIONS.process_code), mart_path or f"{out}/hits_mart")
    return spark.read.parquet(path)
