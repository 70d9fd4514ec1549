"""Approximate reports stay within their stated error of the exact answers."""

import math
from collections import defaultdict

import pytest

from tidewater.jobs import clickstream


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_client_estimates_are_close_and_small_groups_exact(spark, root):
    exact = {(r["date"], r["counter_id"]): r["clients"]
             for r in clickstream.daily_unique_clients(spark, root).collect()}
    est = {(r["date"], r["counter_id"]): r["clients_est"]
           for r in clickstream.daily_unique_clients_approx(spark, root).collect()}
    assert set(est) == set(exact)
    within_2 = 0
    for key, n in exact.items():
        err = abs(est[key] - n) / n
        assert err <= 0.05, (key, n, est[key])
        within_2 += err <= 0.02
        if n <= 100:
            assert est[key] == n, (key, n, est[key])
    assert within_2 >= 0.95 * len(exact)


def _exact_rank_value(sorted_values, q):
    """Smallest value with at least fraction ``q`` of the values at or below it."""
    need = math.ceil(q * len(sorted_values))
    return sorted_values[max(need, 1) - 1]


def test_delay_quantiles_are_within_one_percent_of_rank(spark, root):
    by_day = defaultdict(list)
    for r in clickstream.load_delay_seconds(spark, root).collect():
        by_day[r["date_time"].date()].append(r["delay_seconds"])
    got = {r["date"]: r for r in clickstream.load_delay_quantiles_approx(spark, root).collect()}
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        row = got[day]
        assert row["n"] == n
        for col, q in (("p50", 0.5), ("p95", 0.95)):
            target = math.ceil(q * n)
            # Ranks a value can take: from first to last position it holds.
            lo = sum(v < row[col] for v in values) + 1
            hi = sum(v <= row[col] for v in values)
            assert lo <= hi, (day, col, row[col])
            slack = 0.01 * n
            assert lo - slack <= target <= hi + slack, (day, col, row[col],
                                                       _exact_rank_value(values, q))


def test_heavy_hitters_are_complete_and_counts_close(spark, root):
    hits = {(r["watch_id"], r["client_id"]) for r in clickstream.hits_decode(spark, root)
            .select("watch_id", "client_id").collect()}
    per_client = defaultdict(int)
    for _, client in hits:
        per_client[client] += 1
    total = len(hits)
    got = {r["client_id"]: r["hits_est"] for r in clickstream.top_clients_approx(spark, root).collect()}
    for client, n in per_client.items():
        if n >= 0.01 * total:
            assert client in got, (client, n)
        if n < 0.005 * total:
            assert client not in got, (client, n)
    for client, est in got.items():
        assert abs(est - per_client[client]) <= 0.001 * total
