"""What visitors do over time: funnels, landing pages, sessions, page goals, ad clicks.

Reports per visit are aggregates with a map-side partial step. Reports that need the
order of a client's hits sort within one client and day, and only one row per day then
crosses midnight, so a crawler that sends a large share of all hits is spread over days.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import like_any, strip_pattern
from tidewater.plans.hit_reports import order_currency, order_price


def page_address(url: Column) -> Column:
    """The address without its query and fragment; otherwise as sent."""
    return strip_pattern(url, r"(?s)[?#].*")


def goal_funnel(mart: DataFrame, feed_col: str = "feed") -> DataFrame:
    """Visits per day and counter, and how far each got: page view, then event, then goal.

    A visit is one feed's ``visit_id`` within one counter, and belongs to the day of its
    first hit. Steps count in the order of their hits' times; equal times are in order.
    """
    visit = [feed_col, "visit_id", "counter_id"]
    kind, at = F.col("hit_type"), F.col("date_time")
    hits = mart.where(F.col("visit_id").isNotNull()).select(*visit, "date", "date_time", "hit_type")
    # An event fits between a page view and a goal when it is no earlier than the first
    # page view and no later than the last goal, so two bounds per visit are enough.
    whole = Window.partitionBy(*visit)
    bounded = (hits.withColumn("_first_view", F.min(F.when(kind == "pageview", at)).over(whole))
               .withColumn("_last_goal", F.max(F.when(kind == "goal", at)).over(whole)))
    event = (kind == "event") & (at >= F.col("_first_view"))
    steps = bounded.groupBy(*visit).agg(
        F.min("date").alias("date"),
        F.max(kind == "pageview").alias("_view"),
        F.max(F.coalesce(event, F.lit(False))).alias("_event"),
        F.max(F.coalesce(event & (at <= F.col("_last_goal")), F.lit(False))).alias("_goal"))
    return steps.groupBy("date", "counter_id").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if("_view").alias("pageview_visits"),
        F.count_if("_event").alias("event_visits"), F.count_if("_goal").alias("goal_visits"))


def landing_pages(mart: DataFrame) -> DataFrame:
    """Per landing page: the visits it starts, those that bounce, those that reach a goal.

    A visit lands on its first page view with an address. It bounces with a single page
    view and no hit that rules a bounce out.
    """
    view = F.col("hit_type") == "pageview"
    landing = F.min(F.when(view & F.col("url").isNotNull(), F.struct("date_time", "watch_id", "client_id", "url")))
    visits = mart.where(F.col("visit_id").isNotNull()).groupBy("visit_id").agg(
        landing.alias("_landing"), F.count_if(view).alias("_views"),
        F.count_if(F.col("not_bounce") == 1).alias("_stayed"), F.count_if(F.col("hit_type") == "goal").alias("_goals"))
    return (visits.where(F.col("_landing").isNotNull())
            .groupBy(page_address(F.col("_landing.url")).alias("page"))
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_if((F.col("_views") == 1) & (F.col("_stayed") == 0)).alias("bounces"),
                 F.count_if(F.col("_goals") > 0).alias("goal_visits")))


def page_goals(mart: DataFrame, goals: Mapping[str, Sequence[str]]) -> DataFrame:
    """Page views, clients and visits per day whose address matches a goal's patterns.

    ``goals`` maps each goal to SQL ``LIKE`` patterns over the whole address. A page view
    counts once for every goal that it reaches.
    """
    views = (mart.where((F.col("hit_type") == "pageview") & F.col("url").isNotNull())
             .select("date", "client_id", "visit_id", page_address(F.col("url")).alias("_page")))
    reached = F.array_compact(F.array(*[F.when(like_any("_page", p), F.lit(g)) for g, p in goals.items()]))
    return (views.select("date", "client_id", "visit_id", F.explode(reached).alias("goal"))
            .groupBy("date", "goal")
            .agg(F.count(F.lit(1)).alias("pageviews"), F.count_distinct("client_id").alias("clients"),
                 F.count_distinct("visit_id").alias("visits")))


def client_sessions(mart: DataFrame, feed_col: str = "feed", pause: str = "INTERVAL 30 MINUTES") -> DataFrame:
    """Sessions of each client, cut where it pauses for longer than ``pause``.

    Runs of hits are found within a client's day. Runs are few, and joining them over
    midnight needs their first and last times only.
    """
    client, pause_ = [feed_col, "client_id"], F.expr(pause)
    in_day = Window.partitionBy(*client, "_day").orderBy("date_time")
    before = F.lag("date_time").over(in_day)
    opens = before.isNull() | (F.col("date_time") > before + pause_)
    runs = (mart.withColumn("_day", F.to_date("date_time")).withColumn("_opens", opens)
            .withColumn("_run", F.max(F.when(F.col("_opens"), F.col("date_time"))).over(in_day))
            .groupBy(*client, "_run", "visit_id")
            .agg(F.max("date_time").alias("_last"), F.count(F.lit(1)).alias("_hits"),
                 F.count_if(F.col("hit_type") == "pageview").alias("_views")))
    over_days = Window.partitionBy(*client).orderBy("_run")
    ended = F.lag("_end").over(over_days)
    joined = (runs.groupBy(*client, "_run").agg(F.max("_last").alias("_end"))
              .withColumn("_new", ended.isNull() | (F.col("_run") > ended + pause_))
              .withColumn("started_at", F.max(F.when(F.col("_new"), F.col("_run"))).over(over_days)))
    return (runs.join(joined.select(*client, "_run", "started_at"), [*client, "_run"])
            .groupBy(*client, "started_at")
            .agg(F.max("_last").alias("ended_at"), F.sum("_hits").alias("hits"), F.sum("_views").alias("pageviews"),
                 F.count_distinct("visit_id").alias("feed_visits"),
                 F.sum(F.when(F.col("visit_id").isNull(), F.col("_hits")).otherwise(0)).alias("unlisted_hits")))


def orders_with_click(latest: DataFrame, within: str = "INTERVAL 720 HOURS") -> DataFrame:
    """Each order with the client's latest ad click at or before it, no older than ``within``."""
    click = F.when(F.col("gclid").isNotNull(), F.struct("date_time", "watch_id", "gclid"))
    rows = (latest.select("client_id", "watch_id", "date_time", F.to_date("date_time").alias("_day"),
                          order_price().alias("price"), order_currency().alias("currency"), click.alias("_click"))
            .where(F.col("price").isNotNull() | F.col("_click").isNotNull()))
    so_far = Window.partitionBy("client_id", "_day").orderBy("date_time")
    orders = rows.withColumn("_today", F.max("_click").over(so_far)).where(F.col("price").isNotNull())
    days_before = Window.partitionBy("client_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy("client_id", "_day").agg(F.max("_click").alias("_best"))
               .select("client_id", "_day", F.max("_best").over(days_before).alias("_earlier")))
    led = F.coalesce("_today", "_earlier")
    return (orders.join(earlier, ["client_id", "_day"]).withColumn("_led", led)
            .where(F.col("_led.date_time") >= F.col("date_time") - F.expr(within))
            .select("watch_id", "client_id", F.col("_led.gclid").alias("gclid"),
                    F.col("_led.date_time").alias("click_time"), F.col("date_time").alias("order_time"),
                    "price", "currency"))


def page_steps(mart: DataFrame, feed_col: str = "feed") -> DataFrame:
    """Steps from page to page within visits: ``from_page`` is NULL on entry, ``to_page`` on exit.

    Page views follow each other by time, then id. ``steps`` counts all steps of a kind and
    ``visits`` the visits that take one.
    """
    views = (mart.where((F.col("hit_type") == "pageview") & F.col("visit_id").isNotNull() & F.col("url").isNotNull())
             .select(feed_col, "visit_id", "date_time", "watch_id", "client_id", page_address(F.col("url")).alias("_page")))
    in_visit = Window.partitionBy(feed_col, "visit_id").orderBy("date_time", "watch_id", "client_id")
    step = lambda a, b: F.struct(a.alias("from_page"), b.alias("to_page"))
    into = step(F.lag("_page").over(in_visit), F.col("_page"))
    taken = views.select(feed_col, "visit_id", into.alias("_into"), F.lead("_page").over(in_visit).isNull().alias("_last"))
    leaving = step(F.col("_into.to_page"), F.lit(None).cast("string"))
    taken = taken.select(feed_col, "visit_id", F.explode(F.when(F.col("_last"), F.array("_into", leaving)).otherwise(F.array("_into"))).alias("_step"))
    kind = [feed_col, "from_page", "to_page"]
    return (taken.select(feed_col, "visit_id", "_step.*").groupBy(*kind, "visit_id").agg(F.count(F.lit(1)).alias("_n"))
            .groupBy(*kind).agg(F.sum("_n").alias("steps"), F.count(F.lit(1)).alias("visits")))


def weekly_retention(hits: DataFrame, feed_col: str = "feed") -> DataFrame:
    """Of the clients first seen in a week, how many come back in each later week.

    Weeks start on Monday. A client counts once a week, so a busy one is a few rows at most.
    """
    weeks = hits.select(feed_col, "client_id", F.trunc("date", "week").alias("_week")).distinct()
    first = F.min("_week").over(Window.partitionBy(feed_col, "client_id"))
    cohorts = (weeks.withColumn("cohort_week", first)
               .groupBy(feed_col, "cohort_week", F.floor(F.date_diff("_week", "cohort_week") / 7).cast("int").alias("week_no"))
               .agg(F.count(F.lit(1)).alias("clients")))
    began = F.max(F.when(F.col("week_no") == 0, F.col("clients"))).over(Window.partitionBy(feed_col, "cohort_week"))
    return cohorts.withColumn("cohort_clients", began)


def visit_mart(mart: DataFrame, visits: DataFrame, code: str = "visits") -> DataFrame:
    """One row per visit whose latest row is of feed ``code``: client, times, pages, goals, orders, ad click.

    First and last hits go by time, then id. A visit without hits stays, with counts of 0.
    """
    latest = F.max("meta_timestamp").over(Window.partitionBy("visit_id"))
    listed = (visits.select("visit_id", "date", "meta_subproc_code", "meta_timestamp", latest.alias("_latest"))
              .where((F.col("meta_timestamp") == F.col("_latest")) & (F.col("meta_subproc_code") == code))
              .groupBy("visit_id").agg(F.min("date").alias("date")))
    view = F.col("hit_type") == "pageview"
    at = lambda value: F.struct("date_time", "watch_id", F.col("client_id").alias("_client"), F.col(value).alias("value"))
    page = F.when(view & F.col("url").isNotNull(), at("url"))
    click = F.when(F.col("gclid").isNotNull(), at("gclid"))
    goals = F.array_sort(F.array_distinct(F.array_compact(F.flatten(F.collect_set("goals_id")))))
    found = mart.where(F.col("visit_id").isNotNull()).groupBy("visit_id").agg(
        F.min(at("client_id"))["value"].alias("client_id"), F.min("date_time").alias("started_at"), F.max("date_time").alias("ended_at"),
        F.count(F.lit(1)).alias("hits"), F.count_if(view).alias("pageviews"), F.count_if(order_price().isNotNull()).alias("orders"),
        F.min(page)["value"].alias("entry_url"), F.max(page)["value"].alias("exit_url"), goals.alias("goals"), F.min(click)["value"].alias("gclid"))
    counts = ["hits", "pageviews", "orders"]
    none = F.array().cast("array<bigint>")
    return (listed.join(found, "visit_id", "left").na.fill(0, counts).withColumn("goals", F.coalesce("goals", none))
            .select("visit_id", "date", "client_id", "started_at", "ended_at", *counts, "entry_url", "exit_url", "goals", "gclid"))
