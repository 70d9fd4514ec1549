"""Hand-traced change histories, the merge truth table, and sweep-versus-pairs checks."""

import datetime as dt
import itertools
import random

import pytest

from tidewater.functions.columns import row_hash
from tidewater.plans import history as h

ENT = "entity_id long, project_id long, created_at timestamp_ntz, entity_key string, current_raw_key string"
GRP = "change_id long, entity_id long, changed_at timestamp_ntz"
ITM = ("item_id long, change_id long, field_type string, field_name string, old_value string, "
       "old_description string, new_value string, new_description string")
FLD = "field_id long, name string"
VK = "raw_key string, value_id long, value_key string"


def ts(day, hour=9):
    return dt.datetime(2024, 1, day, hour)


def frames(spark, entities, groups, items):
    fields = spark.createDataFrame([(9001, "Allocation"), (9002, "Old allocation"), (9003, "Status")], FLD)
    keys = spark.createDataFrame([("PPM-1", 1, "PPM-1"), ("ppm-1 ", 1, "PPM-1"), ("PPM-2", 2, "PPM-2")], VK)
    return (spark.createDataFrame(entities, ENT), spark.createDataFrame(groups, GRP),
            spark.createDataFrame(items, ITM), fields, keys)


def test_hand_traced_intervals(spark):
    entities = [
        (1, 101, ts(1), "T-1", "PPM-2"),
        (2, 102, ts(1), "T-2", "000"),     # no change: one interval with the zero sentinel
        (3, 205, ts(1), "T-3", "PPM-1"),   # other project: ignored
        (4, 101, ts(1), None, "PPM-1"),    # no canonical key: dropped
    ]
    groups = [(10, 1, ts(2)), (11, 1, ts(2, 15)), (12, 1, ts(5)), (13, 1, ts(7)), (14, 1, ts(9)), (20, 3, ts(2))]
    items = [
        (100, 10, "custom", "allocation  ", None, None, "PPM-2", None),    # replaced later the same day
        (101, 11, "custom", "ALLOCATION", None, None, "ppm-1 ", None),     # day 2's last change
        (102, 12, "custom", "Old allocation", "x", None, "ppm-1 ", None),  # repeat of day 2: dropped
        (103, 13, "custom", "Allocation", "a", None, None, "PPM-2 and prose"),
        (104, 14, "system", "Allocation", "a", None, "PPM-1", None),       # system field: ignored
        (105, 14, "custom", "Status", "a", None, "PPM-1", None),           # other field: ignored
        (106, 14, "custom", "Allocation", "same", None, "same", None),     # no-op change: ignored
        (200, 20, "custom", "Allocation", None, None, "PPM-1", None),
    ]
    out = h.history_intervals(*frames(spark, entities, groups, items), h.TrackedField())
    got = sorted((r["entity_id"], r["value_id"], str(r["date_from"]), str(r["date_to"])) for r in out.collect())
    assert got == [
        (1, 1, "2024-01-02", "2024-01-07"),
        (2, 0, "2024-01-01", "2024-12-31"),
    ]


def test_empty_key_is_zero_and_null_after_empty_is_a_repeat(spark):
    entities = [(1, 101, ts(1), "T-1", "PPM-1")]
    groups = [(10, 1, ts(2)), (11, 1, ts(3)), (12, 1, ts(4)), (13, 1, ts(6))]
    items = [
        (100, 10, "custom", "Allocation", None, None, "PPM-1", None),
        (101, 11, "custom", "Allocation", "PPM-1", None, "", None),      # emptied: the zero sentinel
        (102, 12, "custom", "Allocation", "", None, None, None),          # NULL after '': a repeat
        (103, 13, "custom", "Allocation", None, None, "0 0", None),       # zeros and spaces: sentinel
    ]
    out = h.history_intervals(*frames(spark, entities, groups, items), h.TrackedField())
    got = sorted((r["value_id"], str(r["date_from"]), str(r["date_to"])) for r in out.collect())
    assert got == [(0, "2024-01-03", "2024-01-06"), (0, "2024-01-06", "2024-12-31"),
                   (1, "2024-01-02", "2024-01-03")]


def test_overlap_sweep_matches_pairwise_check(spark):
    rnd = random.Random(7)
    base = dt.date(2024, 1, 1)
    rows = []
    for e in range(30):
        for v in range(rnd.randint(1, 6)):
            start = base + dt.timedelta(days=rnd.randint(0, 40))
            rows.append((e, v, start, start + dt.timedelta(days=rnd.randint(-3, 12))))
    df = spark.createDataFrame(rows, "entity_id long, value_id long, date_from date, date_to date")
    got = {(r["entity_id"], r["value_id"], r["anomaly"]) for r in h.interval_anomalies(df).collect()}
    want = set()
    for e, v, f, t in rows:
        if t < f:
            want.add((e, v, "inverted"))
        elif f < t and any(e2 == e and (v2, f2) != (v, f) and f2 < t2 and max(f, f2) < min(t, t2)
                           for e2, v2, f2, t2 in rows):
            want.add((e, v, "overlap"))
    assert got == want


def test_top_with_ties_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(1, 8)) for i in range(200)]
    df = spark.createDataFrame(rows, "entity_id long, edits long")
    got = {(r["entity_id"], r["rank"]) for r in h.top_with_ties(df, "edits", 20).collect()}
    want = set()
    for i, n in rows:
        greater = sum(1 for _, m in rows if m > n)
        if greater < 20:
            want.add((i, greater + 1))
    assert got == want


KEY = ["entity_id", "value_id", "date_from"]
PAYLOAD = ["entity_key", "value_key", "date_to"]
RUN = dt.datetime(2024, 4, 1)
D0 = dt.date(2024, 1, 1)
OLD = dt.datetime(2024, 2, 15)
SRC = "entity_id long, value_id long, date_from date, entity_key string, value_key string, date_to date"
TGT = SRC + ", row_hash string, flags int, updated_at timestamp_ntz"


def hashed(spark, rows):
    return spark.createDataFrame(rows, SRC).withColumn("row_hash", row_hash(*PAYLOAD))


def test_unrolled_check_digits_accept_exactly_one_suffix():
    from tidewater.plans.quality import WEIGHTS_10

    def check(stem):
        return sum(int(d) * w for d, w in zip(stem, WEIGHTS_10)) % 11 % 10

    for stem in ("".join(p) for p in itertools.islice(itertools.product("0123456789", repeat=9), 0, 5000, 97)):
        valid = [d for d in "0123456789" if int(d) == check(stem)]
        assert len(valid) == 1


def test_allocation_gaps_match_day_by_day_coverage(spark):
    d = dt.date
    rows = [
        (1, 10, d(2024, 1, 1), d(2024, 1, 5)), (1, 11, d(2024, 1, 5), d(2024, 1, 9)),   # touching
        (1, 12, d(2024, 1, 20), d(2024, 2, 1)), (1, 13, d(2024, 1, 25), d(2024, 1, 28)),  # nested
        (1, 14, d(2024, 3, 1), d(2024, 12, 31)),
        (2, 20, d(2024, 6, 1), d(2024, 5, 1)),                                            # inverted
        (2, 21, d(2024, 2, 1), d(2024, 2, 1)),                                            # empty
        (2, 22, d(2024, 2, 10), d(2024, 3, 10)), (2, 23, d(2024, 2, 10), d(2024, 3, 10)),  # repeated span
        (3, 30, d(2024, 12, 1), d(2024, 12, 31)),
    ]
    iv = spark.createDataFrame(rows, "entity_id long, value_id long, date_from date, date_to date")
    got = sorted(tuple(r) for r in h.allocation_gaps(iv).collect())
    # Brute force: walk each day from the entity's first covering interval to year end.
    want = []
    end = d(2024, 12, 31)
    for e in sorted({r[0] for r in rows}):
        spans = [(a, b) for ent, _, a, b in rows if ent == e and a < b]
        day, gap_start = min(a for a, _ in spans), None
        while day < end:
            covered = any(a <= day < b for a, b in spans)
            if not covered and gap_start is None:
                gap_start = day
            if covered and gap_start is not None:
                want.append((e, gap_start, day, (day - gap_start).days))
                gap_start = None
            day += dt.timedelta(days=1)
        if gap_start is not None:
            want.append((e, gap_start, end, (end - gap_start).days))
    assert got == sorted(want)


def test_spells_of_a_value_run_over_midnight(spark):
    at = lambda day, hour=0: dt.datetime(2024, 3, day, hour)
    groups = spark.createDataFrame([(1, 7, at(1, 22)), (2, 7, at(2, 1)), (3, 7, at(4)), (4, 7, at(4, 6)), (5, 7, at(9)), (6, 7, at(10))],
                                   "change_id long, entity_id long, changed_at timestamp_ntz")
    items = spark.createDataFrame([
        (1, 1, "open", None), (2, 2, "open", None),   # the same value again, a day later: one spell
        (3, 3, None, "done"),                         # the description stands in for the value
        (4, 4, "", "x"), (5, 5, None, None),          # empty and NULL are one value
        (6, 6, "late", None),                         # at the end of the report: not counted
    ], "item_id long, change_id long, new_value string, new_description string").selectExpr("*", "'custom' AS field_type", "'Status ' AS field_name")
    hour = 3600
    got = {
        r.value: (r.spells, r.entities, r.open_spells, r.seconds, r.longest_seconds)
        for r in h.field_value_durations(groups, items, at(10)).collect()}
    assert got == {"open": (1, 1, 0, 50 * hour, 50 * hour), "done": (1, 1, 0, 6 * hour, 6 * hour), None: (1, 1, 1, 138 * hour, 138 * hour)}
