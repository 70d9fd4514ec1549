"""Incremental mart load: bound, decode, look-back visits, late-hit backfill, upsert.

One run handles the raw rows selected by a change predicate:

1. the lowest load checkpoint among changed raw rows bounds the re-read (all rows at
   or after it are decoded, changed or not); with no change everything is re-read;
2. visits of one feed dated from a day before the batch's first hit date, or changed
   themselves, are flattened to (visit, hit) links;
3. when the batch is only part of the log (its earliest load is later than the log's),
   hits that those visits list but the batch lacks are re-read from older rows loaded
   no earlier than the first visit date, and added to the batch;
4. each hit keeps its latest version and is upserted into the mart (the incoming row
   wins). Its visit is the greatest one that lists it among the latest rows of all visits,
   not of the selected ones alone, since an older visit may list it too.

Scale notes: the bounds are one-row aggregates returned as literals, so the re-read
filters reach the Parquet scan. The backfill can be told on which day each hit was loaded;
it then reads and parses only days that hold a missing hit.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tidewater.plans import clickstream as cs
from tidewater.sources.sinks import broadcast_if_small, stage

EPOCH = dt.date(1970, 1, 1)


@dataclass(frozen=True)
class BatchOptions:
    feed: str = "visits"
    process_code: str = "hits_mart"
    lookback_days: int = 1
    pageview_rule: str = "all"
    backfill_pageview_rule: str = "all"


def checkpoint_bound(raw: DataFrame, changed: Column) -> dt.date:
    """Least ``meta_checkpoint`` among changed rows, or 1970-01-01 when none changed."""
    value = raw.where(changed).agg(F.min("meta_checkpoint")).first()[0]
    return value if value is not None else EPOCH


def bound_report(raw: DataFrame, changed: Column) -> DataFrame:
    """One row: the bound, how many rows it re-reads, and how many rows changed."""
    bound = checkpoint_bound(raw, changed)
    return raw.agg(F.lit(bound).alias("bound"),
                   F.count_if(F.col("meta_checkpoint") >= F.lit(bound)).alias("rows_to_read"),
                   F.count_if(changed).alias("changed_rows"))


def gate_report(raw: DataFrame, bound: dt.date) -> DataFrame:
    """One row: earliest load in the batch and in the log, and whether the gate opens.

    The gate opens only when the batch's earliest load is strictly later; it is NULL
    for an empty batch.
    """
    in_batch = F.col("meta_checkpoint") >= F.lit(bound)
    return (raw.agg(F.min(F.when(in_batch, F.col("meta_timestamp"))).alias("batch_min"),
                    F.min("meta_timestamp").alias("source_min"))
            .withColumn("gate_open", F.col("batch_min") > F.col("source_min")))


def select_visits(visits: DataFrame, first_date: dt.date | None, changed: Column,
                  feed: str, lookback_days: int = 1) -> DataFrame:
    """Rows of ``feed`` dated from ``lookback_days`` before ``first_date``, or changed."""
    recent = (F.col("date") >= F.date_sub(F.lit(first_date), lookback_days)) if first_date else F.lit(False)
    return visits.where((F.col("meta_subproc_code") == F.lit(feed)) & (recent | changed))


def loaded_on(days: Iterable[dt.date]) -> Column:
    """True for rows loaded on one of ``days``, as ranges of load time that reach the scan."""
    at, spans = F.col("meta_timestamp"), []
    for day in sorted(set(days)):
        if spans and spans[-1][1] == day:
            spans[-1][1] = day + dt.timedelta(days=1)
        else:
            spans.append([day, day + dt.timedelta(days=1)])
    inside = F.lit(False)
    for first, end in spans:
        low, high = (F.lit(dt.datetime.combine(d, dt.time())) for d in (first, end))
        inside = inside | ((at >= low) & (at < high))
    return inside


def missing_hits(batch_hits: DataFrame, links: DataFrame) -> DataFrame:
    """Ids that the linked visits list but the batch lacks."""
    return links.select("watch_id").distinct().join(batch_hits.select("watch_id").distinct(), "watch_id", "left_anti")


def first_load(links: DataFrame) -> dt.date | None:
    """The first day on which a listed hit can have been loaded: the day of the first visit."""
    return links.agg(F.min("date")).first()[0]


def load_days_of(hit_days: DataFrame, missing: DataFrame, since: dt.date) -> list[dt.date]:
    """Load days from ``since`` on that hold a missing hit.

    ``hit_days`` has a ``watch_id`` and its ``load_day`` per loaded row. The result has one
    entry per day.
    """
    near = hit_days.where(F.col("load_day") >= F.lit(since))
    return [r[0] for r in near.join(missing, "watch_id", "left_semi").select("load_day").distinct().collect()]


def backfill_hits(raw: DataFrame, batch_hits: DataFrame, links: DataFrame,
                  pageview_rule: str = "all", hit_days: DataFrame | None = None) -> DataFrame:
    """Decoded older hits that the linked visits list but the batch lacks.

    Only rows loaded no earlier than the first visit date are considered: a hit cannot
    be loaded before its visit's day. With ``hit_days`` only load days that hold a
    missing hit are read and parsed.
    """
    first_visit = first_load(links)
    if first_visit is None:
        return batch_hits.limit(0)
    missing = missing_hits(batch_hits, links)
    if hit_days is None:
        older = raw.where(F.col("meta_timestamp") >= F.lit(dt.datetime.combine(first_visit, dt.time())))
    else:
        missing = stage(missing)
        older = raw.where(loaded_on(load_days_of(hit_days, missing, first_visit)))
    # Only the id is decoded ahead of the join; the few rows that pass are decoded in full.
    found = cs.valid_raw_rows(older).join(missing, "watch_id", "left_semi")
    return cs.decode_hits(found.select("data", "meta_checkpoint", "meta_timestamp"), pageview_rule, keep_payload=True)


def incremental_batch(raw: DataFrame, visits: DataFrame, raw_changed: Column, visits_changed: Column,
                      options: BatchOptions = BatchOptions()) -> tuple[DataFrame, dict]:
    """Decoded hits of one incremental run, and the bounds it used.

    The result holds the latest version of each hit touched by the run: re-read hits and
    backfilled hits.
    """
    bound = checkpoint_bound(raw, raw_changed)
    # The batch is read by the first-date bound, the backfill and the mart rows; it is
    # decoded once and staged in the shared checkpoint folder.
    batch = stage(cs.decode_hits(raw.where(F.col("meta_checkpoint") >= F.lit(bound)), options.pageview_rule, keep_payload=True))
    first_date = batch.agg(F.min("date")).first()[0]
    gate = gate_report(raw, bound).first()
    hits = batch
    if gate["gate_open"]:
        links = cs.visit_hit_links(select_visits(visits, first_date, visits_changed, options.feed, options.lookback_days))
        hits = batch.unionByName(backfill_hits(raw, batch, links, options.backfill_pageview_rule))
    return cs.latest_version(hits).drop("data"), {"bound": bound, "first_date": first_date, **gate.asDict()}


def summed_loads(raw: DataFrame, hits: DataFrame) -> list[Row]:
    """A log summed up: one row per load day and checkpoint with its first load time and hit date."""
    by = [F.to_date("meta_timestamp").alias("load_day"), "meta_checkpoint"]
    return (raw.groupBy(*by).agg(F.min("meta_timestamp").alias("first_load"))
            .join(hits.groupBy(*by).agg(F.min("date").alias("first_date")), ["load_day", "meta_checkpoint"], "left").collect())


#: What a replay needs to know of a hit row to find the runs that re-read it.
REPLAY_KEYS = [*cs.HIT_KEY, "load_day", "meta_checkpoint", "meta_timestamp"]


@dataclass(frozen=True)
class Run:
    """Bounds of the run that follows the loads of ``day``, as :func:`incremental_batch` finds them.

    The run re-reads rows from checkpoint ``bound`` on, none if the day brought visits alone.
    With ``backfills`` it also re-reads older hits that its visits list.
    """
    day: dt.date
    bound: dt.date | None
    first_date: dt.date | None
    backfills: bool


def run_after(day: dt.date, loads: list[Row]) -> Run:
    """The run that follows the loads of ``day``; ``loads`` is the log's :func:`summed_loads`."""
    so_far = [r for r in loads if r["load_day"] <= day]
    bound = min((r["meta_checkpoint"] for r in so_far if r["load_day"] == day), default=None)
    own = [r for r in so_far if bound is not None and r["meta_checkpoint"] >= bound]
    whole = bool(own) and min(r["first_load"] for r in own) == min(r["first_load"] for r in so_far)
    return Run(day, bound, min((r["first_date"] for r in own if r["first_date"]), default=None), not whole)


def _days_listing(visits: DataFrame, runs: DataFrame, options: BatchOptions) -> DataFrame:
    """(``watch_id``, ``day``): the hits that the visits selected by each backfilling run list."""
    loaded = F.to_date("meta_timestamp")
    recent = F.coalesce(F.col("date") >= F.date_sub("first_date", options.lookback_days), F.lit(False))
    selected = visits.where(F.col("meta_subproc_code") == F.lit(options.feed)).join(
        F.broadcast(runs.where("backfills")), (loaded <= F.col("day")) & (recent | (loaded == F.col("day"))))
    return cs.visit_hit_links(selected, per=("day",)).select("watch_id", "day").distinct()


def backfilled_again(hits: DataFrame, visits: DataFrame, runs: list[Run], options: BatchOptions = BatchOptions()) -> DataFrame:
    """Keys of hits that a backfill brings back to their newest version, with the ``_run`` that does it.

    ``hits`` are the key, load day, load time and checkpoint of decoded rows with the day of the last run (``_run``) that re-reads each by its
    checkpoint. That leaves a hit behind its newest version only if a later run re-read an
    older one alone. A backfill reads all versions, so any later one mends the hit; for
    all other hits a backfill changes nothing, and they are not looked up.
    """
    spark = hits.sparkSession
    newest = F.max(F.struct("meta_timestamp", F.datediff(F.lit(EPOCH), "_run").alias("before")))
    behind = stage(hits.groupBy(*cs.HIT_KEY).agg(F.max("_run").alias("last"), newest.alias("newest"))
                   .where(F.col("newest.before") > F.datediff(F.lit(EPOCH), "last"))
                   .select(*cs.HIT_KEY, "last", F.to_date("newest.meta_timestamp").alias("loaded")))
    ids = behind.select("watch_id").distinct()
    table = spark.createDataFrame([(r.day, r.bound, r.first_date, r.backfills) for r in runs],
                                  "day date, bound date, first_date date, backfills boolean")
    listed = _days_listing(cs.visits_listing(visits, ids), table, options)
    # A run does not look for hits that its batch holds, be it from another client.
    held = (hits.join(ids, "watch_id", "left_semi").select("watch_id", "load_day", "meta_checkpoint").distinct()
            .join(F.broadcast(table), (F.col("load_day") <= F.col("day")) & (F.col("meta_checkpoint") >= F.col("bound"))))
    found = stage(behind.join(listed, "watch_id").where("day > last").join(held.select("watch_id", "day"), ["watch_id", "day"], "left_anti"))
    # Nor for rows loaded before the first of its visits.
    since = []
    for run in (r for r in runs if r.day in {d["day"] for d in found.select("day").distinct().collect()}):
        start = dt.datetime.combine(run.day, dt.time())
        seen = visits.where(F.col("meta_timestamp") < F.lit(start + dt.timedelta(days=1)))
        chosen = select_visits(seen, run.first_date, F.col("meta_timestamp") >= F.lit(start), options.feed, options.lookback_days)
        since.append((run.day, first_load(cs.visit_hit_links(chosen))))
    return stage(found.join(F.broadcast(spark.createDataFrame(since, "day date, since date")), "day").where("loaded >= since")
                 .groupBy(*cs.HIT_KEY).agg(F.max("day").alias("_run")))


def replay_runs(hits: DataFrame, visits: DataFrame, loads: list[Row], days: list[dt.date],
                options: BatchOptions = BatchOptions(), keys: DataFrame | None = None) -> DataFrame:
    """Hits that one run after each of ``days`` would upsert, less those that a later run replaces.

    ``hits`` is the decoded log with its payload and ``load_day``. The result has the day of
    the run in ``_run``. Which runs read a row again follows from its load day and
    checkpoint, so each row is taken once, by the last of them, however often it is re-read.
    ``keys`` are the same rows with ``REPLAY_KEYS`` alone, where they are stored for a quick read.
    """
    runs = [run_after(day, loads) for day in days]
    last = [(r["load_day"], r["meta_checkpoint"],
             max(run.day for run in runs if run.bound and run.day >= r["load_day"] and r["meta_checkpoint"] >= run.bound)) for r in loads]
    last = hits.sparkSession.createDataFrame(last, "load_day date, meta_checkpoint date, _run date")
    by_last_run = lambda rows: rows.join(F.broadcast(last), ["load_day", "meta_checkpoint"]).select(*rows.columns, "_run")
    read = by_last_run(hits)
    mended = backfilled_again(by_last_run((hits if keys is None else keys).select(*REPLAY_KEYS)), visits, runs, options)
    if not mended.isEmpty():
        read = read.unionByName(hits.join(broadcast_if_small(mended), cs.HIT_KEY).select(*read.columns))
    return cs.latest_version(read, per=("_run",)).drop("data", "load_day")


def fold_runs(runs: DataFrame, run_col: str = "_run") -> DataFrame:
    """The hits that upserting each run's rows in ``run_col`` order would leave.

    An upsert replaces a hit's row with the incoming one, so each hit ends with the
    columns of the last run that touched it. That is one aggregate with a partial step,
    in place of one rewrite of the mart per run.
    """
    others = [c for c in cs.DECODED_COLUMNS if c not in cs.HIT_KEY]
    last = F.max_by(F.struct(*others), F.col(run_col))
    return runs.groupBy(*cs.HIT_KEY).agg(last.alias("_last")).select(*cs.HIT_KEY, "_last.*")
