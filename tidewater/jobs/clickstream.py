"""Clickstream jobs: each takes a session and the folder holding the tables.

The functions here only read tables and fix parameters; the work lives in
:mod:`tidewater.plans.clickstream` and :mod:`tidewater.plans.hit_reports`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans import clickstream as cs
from tidewater.plans import hit_reports as rep
from tidewater.session import new_output_root
from tidewater.sources.sinks import write_replace
from tidewater.sources.tables import read_table


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_hits")


def _visits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "visits")


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return cs.latest_version(cs.decode_hits(_raw(spark, root), keep_payload=True)).drop("data")


def hits_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every valid raw row decoded and classified; repeats and versions stay."""
    return cs.decode_hits(_raw(spark, root))


def raw_hits_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows that cannot be decoded, with a reason, written to their own table."""
    out = out or new_output_root(spark, "raw_hits_quarantine")
    path = write_replace(cs.quarantined_rows(_raw(spark, root)), f"{out}/raw_hits_quarantine")
    return spark.read.parquet(path)


def hits_latest_version(spark: SparkSession, root: str) -> DataFrame:
    return cs.version_counts(cs.valid_raw_rows(_raw(spark, root)))


def hit_surrogate_ids(spark: SparkSession, root: str) -> DataFrame:
    return cs.hit_surrogate_ids(cs.decode_hits(_raw(spark, root)))


def hit_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Derived ids shared by two or more distinct hits; expected to be empty."""
    ids = cs.hit_surrogate_ids(cs.decode_hits(_raw(spark, root)))
    return (ids.groupBy("hit_id").agg(F.count(F.lit(1)).alias("keys"))
            .where(F.col("keys") >= 2))


def hit_event_params(spark: SparkSession, root: str) -> DataFrame:
    return _latest(spark, root).select(*cs.HIT_KEY, *[c for _, c in cs.EVENT_PARAMS])


def hits_mart_full_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole mart in one run: quarantine bad rows, write the mart, read it back."""
    out = out or new_output_root(spark, "hits_mart")
    raw = _raw(spark, root)
    write_replace(cs.quarantined_rows(raw), f"{out}/raw_hits_quarantine")
    mart = cs.full_mart(raw, _visits(spark, root))
    path = write_replace(mart, f"{out}/hits_mart")
    return spark.read.parquet(path)


def _mart(spark: SparkSession, root: str) -> DataFrame:
    return cs.full_mart(_raw(spark, root), _visits(spark, root))


def visit_latest_version(spark: SparkSession, root: str) -> DataFrame:
    return cs.visit_latest_version(_visits(spark, root))


def visit_hit_links(spark: SparkSession, root: str) -> DataFrame:
    return cs.visit_hit_links(_visits(spark, root))


def visit_hits_missing(spark: SparkSession, root: str) -> DataFrame:
    links = cs.visit_hit_links(_visits(spark, root))
    return rep.visit_hits_missing(links, rep.distinct_watch_ids(cs.decode_hits(_raw(spark, root))))


def visit_hit_coverage(spark: SparkSession, root: str) -> DataFrame:
    visits = _visits(spark, root)
    links = cs.visit_hit_links(visits)
    return rep.visit_hit_coverage(visits, links, rep.distinct_watch_ids(cs.decode_hits(_raw(spark, root))))


def hit_type_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return rep.hit_type_daily_counts(_latest(spark, root))


def daily_unique_clients(spark: SparkSession, root: str) -> DataFrame:
    return rep.daily_unique_clients(cs.decode_hits(_raw(spark, root)))


def daily_unique_clients_approx(spark: SparkSession, root: str) -> DataFrame:
    return rep.daily_unique_clients_approx(cs.decode_hits(_raw(spark, root)))


def artificial_pageviews_daily(spark: SparkSession, root: str) -> DataFrame:
    return rep.artificial_pageviews_daily(_latest(spark, root))


def goal_hits_daily(spark: SparkSession, root: str) -> DataFrame:
    return rep.goal_hits_daily(_latest(spark, root))


def http_error_pages(spark: SparkSession, root: str) -> DataFrame:
    return rep.http_error_pages(_latest(spark, root))


def top_pages_daily(spark: SparkSession, root: str) -> DataFrame:
    return rep.top_pages_daily(_latest(spark, root))


def revenue_by_currency(spark: SparkSession, root: str) -> DataFrame:
    return rep.revenue_by_currency(_latest(spark, root))


def ab_variant_goal_rate(spark: SparkSession, root: str) -> DataFrame:
    return rep.ab_variant_goal_rate(_mart(spark, root))


def visits_per_client_daily(spark: SparkSession, root: str) -> DataFrame:
    return rep.visits_per_client_daily(_mart(spark, root))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    return rep.late_arrival_profile(cs.decode_hits(_raw(spark, root)))


def load_delay_seconds(spark: SparkSession, root: str) -> DataFrame:
    return rep.load_delay_seconds(_latest(spark, root))


def load_delay_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return rep.load_delay_quantiles_approx(_latest(spark, root))


def top_clients_approx(spark: SparkSession, root: str) -> DataFrame:
    """Clients sending at least 1% of all distinct hits.

    Per-client counts are exact (a partial aggregation absorbs the hot client); the
    total is a one-row aggregate over those counts, returned to the driver as a
    literal threshold.
    """
    counts = rep.client_hit_counts(cs.decode_hits(_raw(spark, root)))
    total = counts.agg(F.sum("hits")).first()[0] or 0
    return rep.heavy_hitters(counts, int(total))


def earliest_load_ties(spark: SparkSession, root: str) -> DataFrame:
    return rep.earliest_load_ties(_raw(spark, root))


def title_edit_profile(spark: SparkSession, root: str) -> DataFrame:
    """How many hits were re-sent with an edited title, per day, and what the versions cost."""
    return rep.title_edit_profile(cs.decode_hits(_raw(spark, root), keep_payload=True))


def busiest_client_daily(spark: SparkSession, root: str) -> DataFrame:
    """The busiest client of each day and its share of the day's hits."""
    return rep.busiest_client_daily(_latest(spark, root))


def visit_length_profile(spark: SparkSession, root: str) -> DataFrame:
    """How many hits the visits of each day and feed list, in length bands."""
    return rep.visit_length_profile(cs.visit_latest_version(_visits(spark, root)))
