"""Upkeep of stored hit tables: late visits, the erasure of clients, and the daily report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.plans import clickstream as cs
from tidewater.sources.day_table import days_of_keys, delete_keys, read_days, replace_days, upsert_days
from tidewater.sources.parted_table import Change, manifest, read_parts, replace_parts
from tidewater.sources.sinks import is_small, stage


#: Broken payloads that may be sent to every executor, at most about a kilobyte each.
TAINTED_ROWS = 50_000


def repair_visits(mart_path: str, visits: DataFrame, feed: str = "visits",
                  watch_ids: DataFrame | None = None) -> DataFrame:
    """Give stored hits the visit that ``visits`` (the whole feed) now lists them in.

    Returns the hits whose visit changed. Only their days are rewritten, and nothing but
    ``visit_id`` changes. ``watch_ids`` limits the search to hits that may have changed.
    """
    spark = visits.sparkSession
    if watch_ids is None:
        stored = read_days(spark, mart_path)
    else:
        # Only the days that hold such hits are read, and only visits that may claim them.
        watch_ids = stage(watch_ids)
        index = days_of_keys(watch_ids, mart_path, "watch_id")
        held = {r["day"] for r in index.select("day").distinct().collect()}
        stored = read_days(spark, mart_path, held).join(watch_ids, "watch_id", "left_semi")
        visits = cs.visits_listing(visits, watch_ids)
    now = cs.visit_of_hit(cs.visit_hit_links(visits), feed).withColumnRenamed("visit_id", "new_visit_id")
    changed = stage(stored.select(*cs.HIT_KEY, "date", F.col("visit_id").alias("old_visit_id"))
                    .join(now, "watch_id", "left")
                    .where(~F.col("old_visit_id").eqNullSafe(F.col("new_visit_id"))))
    days = {r["date"] for r in changed.select("date").distinct().collect()}
    if days:
        new = changed.select(*cs.HIT_KEY, "new_visit_id", F.lit(True).alias("_changed"))
        rows = read_days(spark, mart_path, days).join(new, cs.HIT_KEY, "left")
        visit = F.when(F.col("_changed"), F.col("new_visit_id")).otherwise(F.col("visit_id"))
        replace_days(rows.withColumn("visit_id", visit).select(*cs.MART_COLUMNS), days, mart_path)
    return changed.select(*cs.HIT_KEY, "old_visit_id", "new_visit_id")


def _load_day() -> F.Column:
    return F.to_date("meta_timestamp").cast("string")


def _store_by_load_day(rows: DataFrame, path: str, table: str) -> None:
    days = {r[0] for r in rows.select(_load_day()).distinct().collect()}
    replace_parts(rows.sparkSession, path, [Change(table, rows, _load_day(), days)])


def store_feed(raw: DataFrame, visits: DataFrame, path: str) -> None:
    """Keep a hit log and its visit feed under ``path`` by load day, and their mart by hit day.

    Each hit row carries its decoded key, which is NULL where the row is not valid.
    """
    broken = cs.quarantined_rows(raw).drop("reason")
    _store_by_load_day(cs.valid_raw_rows(raw).unionByName(broken, allowMissingColumns=True), f"{path}/log", "hits")
    _store_by_load_day(visits, f"{path}/log", "visits")
    upsert_days(cs.full_mart(raw, visits), f"{path}/mart", cs.HIT_KEY)


def words_of_payload(data: F.Column) -> F.Column:
    """Everything in a broken payload that can be an id: quoted texts, and words between marks."""
    quoted = F.regexp_extract_all(data, F.lit(r'"([^"]*)"'), F.lit(1))
    bare = F.regexp_extract_all(data, F.lit(r"[^\s\"',:{}\[\]]+"), F.lit(0))
    return F.array_distinct(F.concat(quoted, bare))


def erase_clients(path: str, clients: DataFrame) -> DataFrame:
    """Erase ``clients`` (``client_id``) from everything that :func:`store_feed` keeps under ``path``.

    A visit loses the ids that only erased clients sent, and goes when none is left.
    Undecodable hit rows go when they hold an erased id. Only days with something to erase
    are rewritten. Earlier versions of those days stay on disk for running readers; remove
    them by the folder's retention. Returns the visit feed.
    """
    spark, log = clients.sparkSession, f"{path}/log"
    clients = stage(clients.select("client_id").distinct())
    # Whole rows then stay where they are while the erased ones are picked out.
    small = is_small(clients)
    clients = F.broadcast(clients) if small else clients
    hits = read_parts(spark, log, "hits")
    sent = stage(hits.join(clients, "client_id", "left_semi").select("watch_id", _load_day().alias("day")).distinct())
    tainted = stage(hits.where("client_id IS NULL").select("data", _load_day().alias("day"), F.explode(words_of_payload(F.col("data"))).alias("client_id"))
                    .join(clients, "client_id", "left_semi").select("data", "day").distinct())
    ids = sent.select("watch_id").distinct()
    kept_by_others = hits.join(ids, "watch_id", "left_semi").join(clients, "client_id", "left_anti").select("watch_id").distinct()
    gone_ids = stage(ids.join(kept_by_others, "watch_id", "left_anti"))

    visits = read_parts(spark, log, "visits")
    listed = visits.select("visit_id", "meta_timestamp", F.explode("watch_ids").alias("watch_id")).join(gone_ids, "watch_id", "left_semi")
    gone = stage(listed.groupBy("visit_id").agg(F.collect_set("watch_id").alias("_ids"), F.collect_set(_load_day()).alias("_days")))
    hit_days = {r["day"] for r in sent.select("day").union(tainted.select("day")).distinct().collect()}
    visit_days = {r[0] for r in gone.select(F.explode("_days")).distinct().collect()}

    # Few rows are broken, and only they can be tainted: they alone are compared by their payload.
    stored = read_parts(spark, log, "hits", hit_days).select(*hits.columns)
    valid = stored.where("client_id IS NOT NULL").join(clients, "client_id", "left_anti").select(*hits.columns)
    few = is_small(tainted, TAINTED_ROWS)
    payloads = F.broadcast(tainted.select("data")) if few else tainted.select("data")
    broken = stored.where("client_id IS NULL").join(payloads, "data", "left_anti").select(*hits.columns)
    left = F.filter("watch_ids", lambda x: x.isNull() | ~F.array_contains(F.col("_ids"), x))
    cleaned = (read_parts(spark, log, "visits", visit_days).join(gone, "visit_id", "left")
               .withColumn("_left", F.when(F.col("_ids").isNull(), F.col("watch_ids")).otherwise(left))
               .where(F.col("_ids").isNull() | (F.size("_left") > 0) | (F.size("watch_ids") == 0) | F.col("watch_ids").isNull())
               .withColumn("watch_ids", F.col("_left")).select(*visits.columns))
    replace_parts(spark, log, [Change("hits", valid.unionByName(broken), _load_day(), hit_days, small and few), Change("visits", cleaned, _load_day(), visit_days)])
    delete_keys(clients, f"{path}/mart")
    return read_parts(spark, log, "visits")


FIGURES = ["pageviews", "clients", "visits"]


def refresh_daily_report(mart: DataFrame, report_path: str) -> DataFrame:
    """Bring the stored traffic report per day and counter up to date with ``mart``.

    Returns old and new figures of every day and counter, 0 where one side has no hits, and
    whether they differ. Only days with a changed figure are rewritten.
    """
    spark = mart.sparkSession
    now = mart.groupBy("date", "counter_id").agg(
        F.count_if(F.col("hit_type") == "pageview").alias("pageviews"), F.count_distinct("client_id").alias("clients"),
        F.count_distinct("visit_id").alias("visits"))
    before = read_parts(spark, report_path, "report")
    before = now.limit(0) if before is None else before
    # Grouping treats a missing counter as a group of its own, which a join would not.
    sides = now.withColumn("_new", F.lit(True)).unionByName(before.select(*now.columns).withColumn("_new", F.lit(False)))
    figure = lambda c, new: F.coalesce(F.max(F.when(F.col("_new") == new, F.col(c))), F.lit(0))
    both = sides.groupBy("date", "counter_id").agg(
        *[figure(c, False).alias(f"old_{c}") for c in FIGURES], *[figure(c, True).alias(c) for c in FIGURES], F.max("_new").alias("_stays"))
    differs = F.lit(False)
    for c in FIGURES:
        differs = differs | (F.col(c) != F.col(f"old_{c}"))
    both = stage(both.withColumn("changed", differs))
    days = {r["date"] for r in both.where("changed").select("date").distinct().collect()}
    if days or not manifest(spark, report_path):
        rows = both.where(F.col("_stays") & F.col("date").isin(days)).select("date", "counter_id", *FIGURES)
        replace_parts(spark, report_path, [Change("report", rows, F.col("date").cast("string"), {str(day) for day in days})])
    return both.drop("_stays")
