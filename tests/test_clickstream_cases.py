"""Hand-built hit rows: decoding, classification, quarantine, latest version, visits."""

import datetime as dt
import hashlib
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tidewater.plans import clickstream as cs
from tidewater.plans import hit_reports as rep
from tidewater.plans import incremental as inc
from tidewater.sources.sinks import upsert

D = dt.date(2024, 1, 9)
T = dt.datetime(2024, 1, 9, 12, 0)


def payload(watch, client="c1", **extra):
    keys = {"watchID": watch, "clientID": client, "counterID": "1", "date": "2024-01-09",
            "dateTime": "2024-01-09 10:00:00", "title": "", "URL": "", "GCLID": "",
            "artificial": 0, "pageCharset": "", "isPageView": 0, "link": 0, "download": 0,
            "notBounce": 0, "httpError": "", "goalsID": "[]", "shareService": "",
            "shareURL": "", "shareTitle": "", "iFrame": 0,
            "parsedParamsKey1": "[]", "parsedParamsKey2": "[]"}
    keys.update(extra)
    return json.dumps({"ym:pv:" + k: v for k, v in keys.items()}, ensure_ascii=False)


def raw(spark, rows):
    return spark.createDataFrame([(d, D, t) for d, t in rows], cs.RAW_HITS_SCHEMA)


def decode_one(spark, **extra):
    return cs.decode_hits(raw(spark, [(payload("1", **extra), T)])).collect()[0]


def test_parameter_lookup_cases(spark):
    cases = [
        ("['x','eventCategory']", "['1','\"shop\"']", "shop"),
        ("['x','eventCategory']", "['','shop']", None),
        ("['eventCategory','eventCategory']", "['a','b']", "a"),
        ("['x','eventCategory']", "['1']", None),
        ("[]", "[]", None),
    ]
    for names, values, want in cases:
        row = decode_one(spark, parsedParamsKey1=names, parsedParamsKey2=values)
        assert row["event_category"] == want, (names, values)


def test_page_path_is_cut_to_150_characters(spark):
    row = decode_one(spark, parsedParamsKey1="['eventPagePath']", parsedParamsKey2="['" + "ж" * 400 + "']")
    assert row["event_page_path"] == "ж" * 150


def test_hit_type_rules_in_order(spark):
    assert decode_one(spark, isPageView=1)["hit_type"] == "pageview"
    assert decode_one(spark, isPageView=1, artificial=1)["hit_type"] == "pageview"
    assert decode_one(spark, link=1)["hit_type"] == "link"
    assert decode_one(spark, link=1, download=1)["hit_type"] == "download"
    assert decode_one(spark, notBounce=1)["hit_type"] == "not_bounce"
    assert decode_one(spark, httpError="1")["hit_type"] == "http_error"
    assert decode_one(spark, httpError="404")["hit_type"] == "other"
    assert decode_one(spark, httpError="abc")["hit_type"] == "other"
    assert decode_one(spark, goalsID="[5, 7]")["hit_type"] == "goal"
    event = decode_one(spark, isPageView=1, parsedParamsKey1="['eventCategory']", parsedParamsKey2="['x']")
    assert event["hit_type"] == "event"


def test_natural_pageview_rule_skips_artificial(spark):
    df = raw(spark, [(payload("1", isPageView=1, artificial=1), T)])
    assert cs.decode_hits(df, "natural").collect()[0]["hit_type"] == "other"


def test_quoted_and_bare_numbers_read_alike(spark):
    a = decode_one(spark, isPageView="1", artificial="0")
    b = decode_one(spark, isPageView=1, artificial=0)
    assert (a["is_page_view"], a["artificial"]) == (b["is_page_view"], b["artificial"]) == (1, 0)
    big = cs.decode_hits(raw(spark, [('{"ym:pv:watchID":9300000000000000018,"ym:pv:clientID":"c",'
                                      '"ym:pv:date":"2024-01-09","ym:pv:dateTime":"2024-01-09 10:00:00"}', T)]))
    assert str(big.collect()[0]["watch_id"]) == "9300000000000000018"


def test_empty_text_becomes_null_and_goals_parse(spark):
    row = decode_one(spark, title="", URL="/p", goalsID="[3, 17]")
    assert row["title"] is None and row["url"] == "/p" and row["goals_id"] == [3, 17]
    for none in ("[]", "[ ]", " [] ", ""):
        row = decode_one(spark, goalsID=none)
        assert row["goals_id"] is None and row["hit_type"] == "other"


def test_quarantine_reasons(spark):
    # Made-up broken payloads for the test: truncated JSON, a wrong-case key, bad values.
    rows = [
        ('{"ym:pv:watchID":"1","ym:pv:clientID"', T),
        ("[1, 2]", T),
        (payload("1").replace("ym:pv:clientID", "ym:pv:ClientID"), T),
        (json.dumps({"ym:pv:watchID": None, "ym:pv:clientID": "c", "ym:pv:date": "2024-01-01",
                     "ym:pv:dateTime": "2024-01-01 00:00:00"}), T),
        (payload("12a"), T),
        (payload("12345678901234567890"), T),
        (payload("1", date="2024-02-30"), T),
        (payload("1", dateTime="2024-01-09T10:00:00"), T),
        (payload("1"), T),
    ]
    got = [r["reason"] for r in cs.check_payloads(raw(spark, rows)).orderBy(F.monotonically_increasing_id()).collect()]
    assert got == ["bad_json", "bad_json", "missing_key", "missing_key", "bad_value", "bad_value",
                   "bad_value", "bad_value", None]


def test_latest_version_prefers_later_load_then_greater_payload(spark):
    rows = [(payload("3", title="old"), T), (payload("3", title="new"), T + dt.timedelta(hours=1)),
            (payload("4", title="a"), T), (payload("4", title="b"), T)]
    latest = cs.latest_version(cs.decode_hits(raw(spark, rows), keep_payload=True))
    titles = {str(r["watch_id"]): r["title"] for r in latest.collect()}
    assert titles == {"3": "new", "4": "b"}


def test_surrogate_key_matches_python_digest(spark):
    rows = raw(spark, [(payload("9300000000000000018", client="1718206453721400001"), T)])
    got = cs.hit_surrogate_ids(cs.decode_hits(rows)).collect()[0]["hit_id"]
    text = "19:9300000000000000018|19:1718206453721400001"
    assert got == int(hashlib.sha256(text.encode()).hexdigest()[:15], 16)


def test_visit_links_take_latest_rows_and_union_ties(spark):
    def w(*xs):
        return [Decimal(x) for x in xs]

    visits = spark.createDataFrame([
        (100, w(1, 2), D, "visits", T),
        (100, w(1, 2, 3), D, "visits", T + dt.timedelta(hours=1)),
        (200, w(4), D, "visits", T), (200, w(5, 5), D, "visits", T),
        (300, [], D, "visits", T), (400, None, D, "visits", T),
    ], cs.VISITS_SCHEMA)
    links = {(r["visit_id"], int(r["watch_id"])) for r in cs.visit_hit_links(visits).collect()}
    assert links == {(100, 1), (100, 2), (100, 3), (200, 4), (200, 5)}
    latest = {r["visit_id"]: r for r in cs.visit_latest_version(visits).collect()}
    assert [int(x) for x in latest[200]["watch_ids"]] == [4, 5]
    assert latest[100]["versions"] == 2 and latest[400]["watch_ids"] is None


def test_mart_takes_greatest_visit_of_the_feed(spark):
    hits = raw(spark, [(payload("1"), T), (payload("2"), T)])
    visits = spark.createDataFrame([
        (10, [Decimal(1)], D, "visits", T), (20, [Decimal(1)], D, "visits", T),
        (30, [Decimal(1), Decimal(2)], D, "visits_alt", T),
    ], cs.VISITS_SCHEMA)
    mart = {int(r["watch_id"]): r["visit_id"] for r in cs.full_mart(hits, visits).collect()}
    assert mart == {1: 20, 2: None}


def test_title_edits_repeats_and_the_day_of_the_latest_version(spark):
    later = T + dt.timedelta(days=2)
    rows = [
        (payload("1", title="a"), T), (payload("1", title="a"), T),          # exact repeat
        (payload("2", title=""), T), (payload("2", title="x"), T),           # NULL title edited
        (payload("3", title="p", date="2024-01-09"), T),
        (payload("3", title="q", date="2024-01-10"), later),                 # latest moves the day
        (payload("4", title="z"), T),
    ]
    got = {r["date"]: tuple(r)[1:] for r in rep.title_edit_profile(
        cs.decode_hits(raw(spark, rows), keep_payload=True)).collect()}
    assert got == {D: (3, 1, 5, 1), dt.date(2024, 1, 10): (1, 1, 2, 0)}


def test_busiest_client_ties_go_to_the_smallest_id(spark):
    rows = [(payload(str(i), client=c), T) for i, c in enumerate(["b", "b", "a", "a", "c"])]
    latest = cs.latest_version(cs.decode_hits(raw(spark, rows), keep_payload=True))
    (row,) = rep.busiest_client_daily(latest).collect()
    assert (row["hits"], row["clients"], row["top_client"], row["top_hits"]) == (5, 3, "a", 2)
    assert abs(row["top_share"] - 0.4) < 1e-12


def test_folding_runs_equals_upserting_them_in_order(spark):
    rows = [(payload(str(i), title=f"t{i}"), T) for i in range(1, 6)]
    base = cs.decode_hits(raw(spark, rows))
    runs = [base, base.where("watch_id >= 2").withColumn("title", F.lit("edited")),
            base.where("watch_id >= 4").withColumn("title", F.lit(None).cast("string"))]
    hits, tagged = runs[0], runs[0].withColumn("_run", F.lit(0))
    for i, batch in enumerate(runs[1:], start=1):
        hits = upsert(hits, batch, cs.HIT_KEY)
        tagged = tagged.unionByName(batch.withColumn("_run", F.lit(i)))
    _, want = rows_of_spark(hits.select(*cs.DECODED_COLUMNS))
    _, got = rows_of_spark(inc.fold_runs(tagged).select(*cs.DECODED_COLUMNS))
    assert got == want


def test_visit_lengths_count_distinct_listed_ids(spark):
    ids = [Decimal(i) for i in range(1, 121)]
    visits = spark.createDataFrame([
        (1, [Decimal(5), Decimal(5), None, Decimal(6)], D, "visits", T),   # repeats and a NULL id
        (2, None, D, "visits", T),                                         # NULL list
        (3, [], D, "visits", T),                                           # empty list
        (4, ids, D, "visits", T),                                          # a crawler-like visit
        (5, [Decimal(7)], D, "visits_alt", T),
    ], cs.VISITS_SCHEMA)
    got = {r["meta_subproc_code"]: tuple(r)[2:] for r in
           rep.visit_length_profile(cs.visit_latest_version(visits)).collect()}
    assert got == {"visits": (4, 2, 122, 120, 0, 1, 0, 0, 1),
                   "visits_alt": (1, 0, 1, 1, 1, 0, 0, 0, 0)}


GOOD_PAYLOAD = ('{"ym:pv:watchID": 12, "ym:pv:clientID": 3, "ym:pv:date": "2024-01-02", '
                '"ym:pv:dateTime": "2024-01-02 10:00:59"}')


@pytest.mark.parametrize("payload, reason", [
    (GOOD_PAYLOAD, None),
    (GOOD_PAYLOAD + " ", None),
    (GOOD_PAYLOAD + " tail", "bad_json"),
    (GOOD_PAYLOAD + "]", "bad_json"),
    (GOOD_PAYLOAD + "] junk", "bad_json"),
    (GOOD_PAYLOAD + "] , [", "bad_json"),
    (GOOD_PAYLOAD + ',{"end of payload":"1"}]', "bad_json"),
    (GOOD_PAYLOAD + ",", "bad_json"),
    (GOOD_PAYLOAD + ", " + GOOD_PAYLOAD, "bad_json"),
    (GOOD_PAYLOAD + GOOD_PAYLOAD, "bad_json"),
    (GOOD_PAYLOAD.replace('"', "'"), "bad_json"),
    (GOOD_PAYLOAD.replace("12,", "NaN,"), "bad_json"),
    (GOOD_PAYLOAD[:-1], "bad_json"),
    ("[]", "bad_json"),
    (None, "bad_json"),
    (GOOD_PAYLOAD.replace("12,", '"12\\n",'), "bad_value"),
    (GOOD_PAYLOAD.replace("10:00:59", "10:00:60"), "bad_value"),
    (GOOD_PAYLOAD.replace("10:00:59", "10:00:59\\n"), "bad_value"),
])
def test_only_one_strict_json_object_is_a_payload(spark, payload, reason):
    """The damaged payloads are made up for this test."""
    raw = spark.createDataFrame([(payload,)], "data string")
    assert [r.reason for r in cs.check_payloads(raw).collect()] == [reason]


def test_a_price_counts_only_with_its_amount(spark):
    rows = [("12.50",), ("12.50\n",), ("1" * 22,), ("x",)]
    latest = spark.createDataFrame(rows, "order_price string").selectExpr("DATE'2024-01-02' AS date", "'eur' AS currency", "order_price")
    (row,) = rep.revenue_by_currency(latest).collect()
    assert (row.orders, str(row.revenue), row.skipped) == (1, "12.50", 3)


def test_payload_keys_of_a_day(spark):
    """Made-up payloads: a repeated key, empty values, another spelling, and text that is no object."""
    raw = spark.createDataFrame([
        ("main", D, '{"ym:pv:title": "", "ym:pv:title": "x", "ym:pv:link": 0}'),
        ("main", D, '{"ym:pv:title": "x", "ym:pv:title": null, "ym:pv:Link": [], "": ""}'),
        ("main", D, '{}'),
        ("main", D, '{"ym:pv:title": "x"} tail'),
        ("shop", D, None),
    ], "feed string, meta_checkpoint date, data string")
    rows = rep.payload_keys_daily(raw).collect()
    assert {r.payloads for r in rows} == {3} and {r.feed for r in rows} == {"main"}
    assert len(rows) == 24 and sum(r.known for r in rows) == 22
    got = {r.key: (r.known, r.present, r.filled) for r in rows if r.present}
    assert got == {"ym:pv:title": (True, 2, 1), "ym:pv:link": (True, 1, 1), "ym:pv:Link": (False, 1, 1), "": (False, 1, 0)}
