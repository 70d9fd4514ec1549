"""Marts kept by hit day: upserts, visits of any age, erased clients. Hits are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tests.test_clickstream_cases import D, T, payload, raw
from tidewater.jobs.incremental import hit_load_days, hits_mart_replay, late_hit_backfill, load_days, run_batch
from tidewater.jobs import upkeep
from tidewater.jobs.upkeep import erase_clients, refresh_daily_report, store_feed
from tidewater.plans import clickstream as cs
from tidewater.plans.compare import compare_builds
from tidewater.plans.incremental import replay_runs, summed_loads
from tidewater.session import new_output_root
from tidewater.sources.day_table import read_days, upsert_days
from tidewater.sources.parted_table import manifest, read_parts

LATER = T + dt.timedelta(days=30)
NEXT_DAY = D + dt.timedelta(days=1)


def visit_rows(spark, *rows):
    return spark.createDataFrame([(v, None if ids is None else [i if i is None else Decimal(i) for i in ids], D, "visits", t)
                                  for v, ids, t in rows], cs.VISITS_SCHEMA)


def test_upsert_rewrites_only_the_days_it_touches(spark):
    table = new_output_root(spark, "days")
    day = {d: {"date": str(d), "dateTime": f"{d} 10:00:00"} for d in (D, NEXT_DAY, D + dt.timedelta(days=2))}
    third = D + dt.timedelta(days=2)
    none = visit_rows(spark)

    def mart(*hits):
        return cs.full_mart(raw(spark, [(payload(w, title=t, **day[d]), T) for w, t, d in hits]), none)

    upsert_days(mart(("1", "a", D), ("2", "b", D), ("3", "c", NEXT_DAY), ("4", "d", third)), table, cs.HIT_KEY)
    files = set(read_days(spark, table, [third]).inputFiles())
    report = upsert_days(mart(("1", "moved", NEXT_DAY), ("3", "edited", NEXT_DAY), ("5", "new", NEXT_DAY)), table, cs.HIT_KEY)
    assert {tuple(r) for r in report.collect()} == {
        (D, 2, 0, 0, 1, 1, True), (NEXT_DAY, 1, 2, 1, 0, 3, True), (third, 1, 0, 0, 0, 1, False)}
    assert set(read_days(spark, table, [third]).inputFiles()) == files
    got = {(int(r["watch_id"]), r["title"], r["date"]) for r in read_days(spark, table).collect()}
    assert got == {(1, "moved", NEXT_DAY), (2, "b", D), (3, "edited", NEXT_DAY), (4, "d", third), (5, "new", NEXT_DAY)}


def test_a_run_attaches_the_right_visit_whatever_its_age(spark):
    hits = raw(spark, [(payload("1"), T), (payload("2"), T), (payload("3"), T), (payload("9"), LATER)])
    # 10 is reloaded while 20 lists the same hit; 30 is reloaded without hit 2.
    before = [(10, [1], T), (20, [1], T), (30, [2, 3], T)]
    visits = visit_rows(spark, *before, (10, [1], LATER), (30, [3], LATER))
    table = new_output_root(spark, "mart")
    upsert_days(cs.full_mart(hits.where("meta_timestamp < '2024-02-01'"), visit_rows(spark, *before)), table, cs.HIT_KEY)
    run_batch(hits, visits, LATER, table)
    _, got = rows_of_spark(read_days(spark, table).select(*cs.MART_COLUMNS))
    _, want = rows_of_spark(cs.full_mart(hits, visits))
    assert got == want
    assert {int(r["watch_id"]): r["visit_id"] for r in read_days(spark, table).collect()} == {1: 20, 2: None, 3: 30, 9: None}


def loads(spark, *rows):
    """Raw rows whose checkpoint is the day they were loaded."""
    return spark.createDataFrame([(data, t.date(), t) for data, t in rows], cs.RAW_HITS_SCHEMA)


def test_backfill_reads_only_days_that_hold_a_missing_hit(spark):
    day = lambda n: T + dt.timedelta(days=n)
    hits = loads(spark, (payload("5"), day(-3)), (payload("1", title="old"), T), (payload("1", title="newer"), day(2)), (payload("2"), day(1)),
                 (payload("3")[:-9], T), (payload("9", date="2024-03-02"), day(60)))
    visits = visit_rows(spark, (10, [1, 9, 5], day(61)), (20, [2], T))
    root = new_output_root(spark, "tables")
    hits.write.parquet(f"{root}/raw_hits.parquet")
    visits.write.parquet(f"{root}/visits.parquet")
    got = late_hit_backfill(spark, root, dt.datetime(2024, 3, 1), f"{root}/days").collect()
    # Hit 5 was loaded before the day of its visit; hit 2 is listed by a visit that did not change.
    assert sorted((int(r["watch_id"]), r["title"]) for r in got) == [(1, "newer"), (1, "old"), (9, None)]

    before = manifest(spark, f"{root}/days")
    assert {name for _, name in before} == {"", *(str(day(n).date()) for n in (-3, 0, 1, 2, 60))}
    more = hits.unionByName(loads(spark, (payload("7"), day(1))))
    days = {(r["watch_id"] and int(r["watch_id"]), r["load_day"]) for r in hit_load_days(more, f"{root}/days").collect()}
    assert (7, day(1).date()) in days and (None, D) in days
    after = manifest(spark, f"{root}/days")
    assert [name for _, name in after if after[_, name] != before[_, name]] == [str(day(1).date())]


def test_replay_of_a_few_days_leaves_the_full_mart(spark):
    day = lambda n: T + dt.timedelta(days=n)
    # Day 1 brings visits alone, day 3 an edited title, day 4 an old hit and a visit that drops one.
    hits = loads(spark, (payload("1"), T), (payload("2", title="a"), T), (payload("2", title="b"), day(3)), (payload("3"), day(4)), (payload("4"), day(2)))
    visits = visit_rows(spark, (10, [1, 2], day(1)), (20, [2, 3], day(3)), (20, [3], day(4)), (5, [4], day(6)))
    root = new_output_root(spark, "tables")
    hits.write.parquet(f"{root}/raw_hits.parquet")
    visits.write.parquet(f"{root}/visits.parquet")
    _, got = rows_of_spark(hits_mart_replay(spark, root).select(*cs.MART_COLUMNS))
    _, want = rows_of_spark(cs.full_mart(hits, visits))
    assert got == want


def test_replay_takes_each_hit_once_however_often_it_is_read_again(spark):
    day = lambda n: T + dt.timedelta(days=n)
    # Every day brings a hit dated on the first day, so its run looks back over all visits.
    hits = loads(spark, *[(payload(str(n)), day(n)) for n in range(6)])
    visits = visit_rows(spark, *[(n, [n], day(n)) for n in range(6)])
    decoded = cs.decode_hits(hits, keep_payload=True).withColumn("load_day", F.to_date("meta_timestamp"))
    runs = replay_runs(decoded, visits, summed_loads(hits, decoded), load_days(hits, visits))
    assert sorted((int(r["watch_id"]), r["_run"]) for r in runs.collect()) == [(n, day(n).date()) for n in range(6)]


def test_replay_keeps_what_the_last_run_read(spark):
    day = lambda n: T + dt.timedelta(days=n)
    at = lambda title, watch, checkpoint, loaded: (payload(watch, title=title), day(checkpoint).date(), day(loaded))
    # The run after day 3 re-reads from checkpoint 2 on: the first versions of hits 1 and 2, not the
    # later ones. The visit of day 4 lists hit 2, whose versions are then all read again.
    hits = spark.createDataFrame([at("x", "9", 0, 0), at("old", "1", 2, 1), at("old", "2", 2, 1), at("new", "1", 1, 2), at("new", "2", 1, 2),
                                  at("y", "8", 2, 3)], cs.RAW_HITS_SCHEMA)
    root = new_output_root(spark, "tables")
    hits.write.parquet(f"{root}/raw_hits.parquet")
    visit_rows(spark, (10, [2], day(4))).write.parquet(f"{root}/visits.parquet")
    got = {int(r["watch_id"]): (r["title"], r["visit_id"]) for r in hits_mart_replay(spark, root).collect()}
    assert got == {9: ("x", None), 1: ("old", None), 2: ("new", 10), 8: ("y", None)}


def test_erased_clients_leave_hits_mart_and_visits(spark):
    odd = "a, b: c"  # an id with blanks and marks
    hits = raw(spark, [(payload("1", client="gone"), T), (payload("2", client="gone"), T), (payload("2", client="kept"), T),
                       (payload("3", client="kept"), T), (payload("4", client="gone")[:-5], T), (payload("5", client=odd)[:-5], T),
                       (payload("4", client="kept")[:-5], T), (payload("6", client="kept"), LATER)])
    visits = visit_rows(spark, (1, [1, 2, None, 2, 8], T), (2, [1, 1], T), (3, [], T), (4, None, T), (5, [3], T), (5, [3], T), (6, [6], LATER))
    out = new_output_root(spark, "erased")
    store_feed(hits, visits, out)
    before = manifest(spark, f"{out}/log")
    left = erase_clients(out, spark.createDataFrame([("gone",), (odd,)], "client_id string"))
    _, got = rows_of_spark(left.select("visit_id", "watch_ids"))
    _, want = rows_of_spark(visit_rows(spark, (1, [2, None, 2, 8], T), (3, [], T), (4, None, T), (5, [3], T), (5, [3], T), (6, [6], T))
                            .select("visit_id", "watch_ids"))
    assert got == want
    rows = [r["data"] for r in read_parts(spark, f"{out}/log", "hits").collect()]
    assert len(rows) == 4 and not [r for r in rows if "gone" in r or odd in r]
    assert {r["client_id"] for r in read_days(spark, f"{out}/mart").collect()} == {"kept"}
    assert {r["client_id"] for r in read_parts(spark, f"{out}/mart", "index").collect()} == {"kept"}
    after = manifest(spark, f"{out}/log")
    late = str(LATER.date())
    assert all(after[table, late] == before[table, late] for table in ("hits", "visits"))


def test_erasure_rewrites_hits_without_a_shuffle(spark, monkeypatch):
    out = new_output_root(spark, "erased")
    store_feed(raw(spark, [(payload("1", client="gone"), T), (payload("2", client="kept"), T)]), visit_rows(spark, (1, [1, 2], T)), out)
    plans, replace = [], upkeep.replace_parts

    def seen(spark, path, changes, version=None):
        plans.extend(c.rows._jdf.queryExecution().executedPlan().toString() for c in changes if c.table == "hits" and c.in_place)
        replace(spark, path, changes, version)

    monkeypatch.setattr(upkeep, "replace_parts", seen)
    erase_clients(out, spark.createDataFrame([("gone",)], "client_id string"))
    assert len(plans) == 1 and "Exchange hashpartitioning" not in plans[0]
    assert [r["client_id"] for r in read_parts(spark, f"{out}/log", "hits").collect()] == ["kept"]


def test_report_refresh_rewrites_only_changed_days(spark):
    none = visit_rows(spark)
    mart = lambda *hits: cs.full_mart(raw(spark, [(payload(w, client=c, isPageView=1, date=str(d)), T) for w, c, d in hits]), none)
    path = new_output_root(spark, "report")
    refresh_daily_report(mart(("1", "a", D), ("2", "a", NEXT_DAY)), path)
    before = manifest(spark, path)
    got = refresh_daily_report(mart(("1", "a", D), ("2", "a", LATER.date()), ("3", "b", LATER.date())), path).collect()
    assert {tuple(r) for r in got} == {(D, "1", 1, 1, 0, 1, 1, 0, False), (NEXT_DAY, "1", 1, 1, 0, 0, 0, 0, True),
                                       (LATER.date(), "1", 0, 0, 0, 2, 2, 0, True)}
    after = manifest(spark, path)
    assert after["report", str(D)] == before["report", str(D)] and ("report", str(NEXT_DAY)) not in after


def test_builds_are_compared_by_column(spark):
    columns = "k long, a string, b array<int>"
    old = spark.createDataFrame([(1, "x", [1]), (2, None, [1, 2]), (3, "z", None), (4, "w", None)], columns)
    new = spark.createDataFrame([(1, "X", [1]), (2, "y", [2, 1]), (3, None, None), (5, "v", None), (6, "u", None)], columns)
    out = new_output_root(spark, "differences")
    got = {tuple(r) for r in compare_builds(old, new, ["k"], out).collect()}
    assert got == {("a", 1, 2, 0, 1, 1, 1), ("b", 1, 2, 2, 1, 0, 0)}
    assert (3, "a", "emptied", "z", None) in {tuple(r) for r in spark.read.parquet(out).collect()}
