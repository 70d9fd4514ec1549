"""Jobs on visitor journeys, over one hit feed or both; each takes a session and the table folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans import clickstream as cs
from tidewater.plans import hit_reports as rep
from tidewater.plans import journeys
from tidewater.session import new_output_root
from tidewater.sources.sinks import write_replace
from tidewater.sources.tables import read_table

#: Hit log and visit feed of each hit feed. Ids of one feed never refer to the other.
FEEDS = {"main": ("raw_hits", "visits"), "shop": ("shop_hits", "shop_visits")}

#: Goals by page address, as SQL LIKE patterns.
PAGE_GOALS = {
    "cart": ["%/cart%", "%/корзина%"],
    "sale": ["%/sale%", "%/скидки%"],
    "delivery": ["%/доставка%"],
    "payment": ["https://pay.%"],
}


def feed_tables(spark: SparkSession, root: str, feed: str) -> tuple[DataFrame, DataFrame]:
    """The hit log and the visit feed of ``feed``."""
    hits, visits = FEEDS[feed]
    return read_table(spark, root, hits), read_table(spark, root, visits)


def mart_of_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Mart rows of all feeds, each tagged with its ``feed``."""
    return reduce(DataFrame.unionByName, [
        cs.full_mart(*feed_tables(spark, root, feed)).withColumn("feed", F.lit(feed)) for feed in FEEDS])


def goal_conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How many visits see a page, then send an event, then reach a goal, per day and counter."""
    return journeys.goal_funnel(mart_of_feeds(spark, root))


def session_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Sessions cut from the hits alone, with what the visit feed lists of them."""
    return journeys.client_sessions(mart_of_feeds(spark, root))


def landing_page_performance(spark: SparkSession, root: str) -> DataFrame:
    return journeys.landing_pages(cs.full_mart(*feed_tables(spark, root, "main")))


def retroactive_url_goals(spark: SparkSession, root: str) -> DataFrame:
    """Goals defined by page address, counted over the whole past log."""
    return journeys.page_goals(cs.full_mart(*feed_tables(spark, root, "main")), PAGE_GOALS)


def ad_conversion_export(spark: SparkSession, root: str) -> DataFrame:
    """Orders with the ad click that led to them, for upload to the ad platform."""
    raw = read_table(spark, root, "raw_hits")
    return journeys.orders_with_click(cs.latest_version(cs.decode_hits(raw, keep_payload=True)))


def page_flow(spark: SparkSession, root: str) -> DataFrame:
    """Where visitors go from each page: entries, steps to the next page and exits."""
    return journeys.page_steps(mart_of_feeds(spark, root))


def client_retention_weekly(spark: SparkSession, root: str) -> DataFrame:
    """How many clients come back in each week after their first, per feed."""
    latest = [cs.latest_version(cs.decode_hits(feed_tables(spark, root, feed)[0], keep_payload=True))
              .select(F.lit(feed).alias("feed"), "client_id", "date") for feed in FEEDS]
    return journeys.weekly_retention(reduce(DataFrame.unionByName, latest))


def payload_key_watch(spark: SparkSession, root: str) -> DataFrame:
    """Which keys the payloads of each feed carry per load day, to notice a changed export."""
    raw = [feed_tables(spark, root, feed)[0].withColumn("feed", F.lit(feed)) for feed in FEEDS]
    return rep.payload_keys_daily(reduce(DataFrame.unionByName, raw))


def visit_mart_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The visit mart of both feeds, written under ``out`` in place of an earlier one."""
    out = out or new_output_root(spark, "visit_mart")
    marts = []
    for feed in FEEDS:
        raw, visits = feed_tables(spark, root, feed)
        marts.append(journeys.visit_mart(cs.full_mart(raw, visits), visits).select(F.lit(feed).alias("feed"), "*"))
    return spark.read.parquet(write_replace(reduce(DataFrame.unionByName, marts), f"{out}/visit_mart"))
