"""Reports over decoded hits, the mart and the visit feed.

Every report is an aggregation with a map-side partial step, so hot keys (one
crawler client sends about a tenth of all hits) are combined before the shuffle.
Top-k reports rank inside a partition key and let Spark insert a partial
``WindowGroupLimit`` below the exchange, which bounds what a hot day ships.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.columns import seconds_crossed
from tidewater.plans.clickstream import HIT_KEY, KEY_PREFIX, PAYLOAD_KEYS, WATCH_ID_TYPE, parse_payloads


def hit_type_daily_counts(latest: DataFrame) -> DataFrame:
    return (latest.groupBy("date", "counter_id", "hit_type")
            .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("client_id").alias("clients")))


def daily_unique_clients(decoded: DataFrame) -> DataFrame:
    """Exact distinct clients and distinct hits per day and counter."""
    return (decoded.groupBy("date", "counter_id")
            .agg(F.count_distinct("client_id").alias("clients"),
                 F.count_distinct("watch_id", "client_id").alias("hits")))


def daily_unique_clients_approx(decoded: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct clients per day and counter from mergeable HLL sketches.

    Each task builds one small sketch per group and only sketches cross the shuffle,
    so the cost does not grow with the number of hits per group. With ``lg_config_k``
    14 the relative standard error is about 0.8%; small groups stay in the sketch's
    exact list mode.
    """
    return (decoded.groupBy("date", "counter_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("client_id", lg_config_k)).alias("clients_est")))


def artificial_pageviews_daily(latest: DataFrame) -> DataFrame:
    pv = latest.where((F.col("is_page_view") == 1) & F.col("event_category").isNull())
    return (pv.groupBy("date")
            .agg(F.count_if(F.col("artificial") == 0).alias("natural"),
                 F.count_if(F.col("artificial") == 1).alias("artificial"),
                 F.count_if(F.col("artificial").isNull()).alias("unknown")))


def goal_hits_daily(latest: DataFrame) -> DataFrame:
    goals = (latest.select("date", "watch_id", "client_id", F.explode("goals_id").alias("goal_id"))
             .where(F.col("goal_id").isNotNull()))
    return (goals.groupBy("date", "goal_id")
            .agg(F.count_distinct("watch_id", "client_id").alias("hits"),
                 F.count_distinct("client_id").alias("clients")))


def http_error_pages(latest: DataFrame) -> DataFrame:
    return (latest.where(F.col("http_error").isNotNull())
            .groupBy("url", "http_error")
            .agg(F.count(F.lit(1)).alias("hits"), F.max("date_time").alias("last_seen")))


def title_edit_profile(decoded: DataFrame) -> DataFrame:
    """Per hit day: hits, hits re-sent with an edited title, versions and exact repeats.

    ``decoded`` must carry the ``data`` payload. A hit's day is that of its latest
    version (greatest load time, then payload text). A hit is edited when its
    versions carry more than one title, NULL counting as a title of its own. Repeat
    rows are versions whose payload equals an earlier version of the same hit; they
    are what the latest-version step discards for free. Two aggregations: one on the
    hit key, one on the day, both with a partial step.
    """
    per_hit = (decoded.groupBy(*HIT_KEY)
               .agg(F.max_by("date", F.struct("meta_timestamp", "data")).alias("date"),
                    F.count(F.lit(1)).alias("versions"),
                    F.count_distinct("data").alias("payloads"),
                    F.count_distinct(F.coalesce(F.col("title"), F.lit(""))).alias("titles")))
    return (per_hit.groupBy("date")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.count_if(F.col("titles") > 1).alias("edited_hits"),
                 F.sum("versions").alias("versions"),
                 F.sum(F.col("versions") - F.col("payloads")).alias("repeat_rows")))


def busiest_client_daily(latest: DataFrame) -> DataFrame:
    """Per day: hits, clients, and the client sending most hits with its share.

    A crawler shows up as one client holding a large share of a day. Ties go to the
    smallest client id. Counts per (day, client) are combined map-side first, and the
    busiest client is the least ``(-hits, client_id)`` pair, itself a partial
    aggregate, so no day's clients are ever gathered in one task.
    """
    counts = latest.groupBy("date", "client_id").agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.struct((-F.col("n")).alias("neg_hits"), F.col("client_id")))
    return (counts.groupBy("date")
            .agg(F.sum("n").alias("hits"), F.count(F.lit(1)).alias("clients"), top.alias("_top"))
            .select("date", "hits", "clients",
                    F.col("_top.client_id").alias("top_client"),
                    (-F.col("_top.neg_hits")).alias("top_hits"),
                    ((-F.col("_top.neg_hits")) / F.col("hits")).alias("top_share")))


# Bands of distinct listed hits per visit: (lower, upper, column); None is unbounded.
VISIT_LENGTH_BANDS = [(1, 1, "visits_1"), (2, 5, "visits_2_5"), (6, 20, "visits_6_20"),
                      (21, 100, "visits_21_100"), (101, None, "visits_over_100")]


def visit_length_profile(latest_visits: DataFrame) -> DataFrame:
    """Per visit day and feed: visits, listed hits, the longest visit and visits per length band.

    A visit's length is the number of distinct hit ids its latest list names (NULL ids
    dropped; a NULL or empty list is an empty visit). Long visits are what a crawler
    produces, and they decide how far a visit's hits spread once flattened. One
    aggregation with a partial step over the per-visit rows.
    """
    listed = F.filter(F.col("watch_ids"), lambda x: x.isNotNull())
    n = F.coalesce(F.size(F.array_distinct(listed)), F.lit(0))
    bands = []
    for lo, hi, name in VISIT_LENGTH_BANDS:
        cond = F.col("_n") >= lo if hi is None else (F.col("_n") >= lo) & (F.col("_n") <= hi)
        bands.append(F.count_if(cond).alias(name))
    return (latest_visits.withColumn("_n", n)
            .groupBy("date", "meta_subproc_code")
            .agg(F.count(F.lit(1)).alias("visits"), F.count_if(F.col("_n") == 0).alias("empty_visits"),
                 F.sum("_n").alias("hits"), F.max("_n").alias("max_hits"), *bands))


def rank_within(counts: DataFrame, part: str, measure: str, k: int) -> DataFrame:
    """Rows whose ``measure`` ranks in the top ``k`` of their ``part``, ties kept.

    ``rank`` is 1 plus the number of rows of the same part with a strictly greater
    measure. The filter on ``rank`` lets Spark push a partial per-partition limit
    below the shuffle.
    """
    w = Window.partitionBy(part).orderBy(F.col(measure).desc())
    return (counts.withColumn("rank", F.rank().over(w))
            .where(F.col("rank") <= k))


def top_pages_daily(latest: DataFrame, k: int = 10) -> DataFrame:
    views = (latest.where((F.col("hit_type") == "pageview") & F.col("url").isNotNull())
             .groupBy("date", "url").agg(F.count(F.lit(1)).alias("pageviews")))
    return rank_within(views, "date", "pageviews", k).select("date", "url", "pageviews", "rank")


PRICE_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?\z"


def order_price() -> Column:
    """The order price where it is a plain amount that fits, else NULL."""
    price = F.col("order_price")
    return F.when(price.rlike(PRICE_PATTERN), price.try_cast(T.DecimalType(20, 2)))


def order_currency() -> Column:
    """The currency in upper case; a missing one is ``UNKNOWN``."""
    cur = F.upper(F.trim(F.col("currency")))
    return F.when(F.coalesce(cur, F.lit("")) == "", F.lit("UNKNOWN")).otherwise(cur)


def revenue_by_currency(latest: DataFrame) -> DataFrame:
    """Order prices sent as hit parameters, summed exactly per day and currency."""
    priced = latest.where(F.col("order_price").isNotNull())
    price = order_price()
    valid = price.isNotNull()  # a price too large to sum is skipped, not counted without its amount
    return (priced.withColumn("currency", order_currency())
            .groupBy("date", "currency")
            .agg(F.count_if(valid).alias("orders"),
                 F.sum(price).cast(T.DecimalType(20, 2)).alias("revenue"),
                 F.count_if(~valid).alias("skipped")))


def ab_variant_goal_rate(mart: DataFrame) -> DataFrame:
    """Goal reach of visits per A/B variant; a visit without a variant counts as 'none'."""
    in_visit = mart.where(F.col("visit_id").isNotNull())
    per_visit = (in_visit.groupBy("visit_id")
                 .agg(F.max(F.col("hit_type") == "goal").alias("reached"),
                      F.count("ab_variant").alias("_n_variant")))
    variants = (in_visit.where(F.col("ab_variant").isNotNull())
                .select("visit_id", "ab_variant").distinct())
    none = (per_visit.where(F.col("_n_variant") == 0)
            .select("visit_id", F.lit("none").alias("ab_variant")))
    tagged = variants.unionByName(none).join(per_visit.select("visit_id", "reached"), "visit_id")
    return (tagged.groupBy("ab_variant")
            .agg(F.count(F.lit(1)).alias("visits"), F.count_if("reached").alias("goal_visits"))
            .withColumn("rate", (F.col("goal_visits") / F.col("visits")).cast("double")))


def visits_per_client_daily(mart: DataFrame) -> DataFrame:
    return (mart.groupBy("client_id", "date")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.count_distinct("visit_id").alias("visits"),
                 F.count_if(F.col("visit_id").isNull()).alias("orphan_hits")))


def late_arrival_profile(decoded: DataFrame) -> DataFrame:
    days = F.datediff(F.to_date("meta_timestamp"), F.col("date")).cast("int")
    return (decoded.withColumn("days_late", days)
            .groupBy("meta_checkpoint", "days_late")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("watch_id", "client_id").alias("hits")))


def load_delay_seconds(latest: DataFrame) -> DataFrame:
    return latest.select(*HIT_KEY, "date_time", "meta_timestamp",
                         seconds_crossed("date_time", "meta_timestamp").alias("delay_seconds"))


def load_delay_quantiles_approx(latest: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile delay per hit day from Greenwald-Khanna summaries.

    Rank error is at most 1/accuracy of the group size; the summaries merge across
    tasks, so no group is ever gathered in one place.
    """
    d = seconds_crossed("date_time", "meta_timestamp")
    return (latest.withColumn("_d", d).groupBy("date")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("_d", 0.5, accuracy).cast("bigint").alias("p50"),
                 F.percentile_approx("_d", 0.95, accuracy).cast("bigint").alias("p95")))


def client_hit_counts(decoded: DataFrame) -> DataFrame:
    """Distinct hits per client (partial aggregation absorbs a hot client)."""
    return (decoded.select(*HIT_KEY).distinct()
            .groupBy("client_id").agg(F.count(F.lit(1)).alias("hits")))


def heavy_hitters(counts: DataFrame, total: int, share: float = 0.01) -> DataFrame:
    """Clients holding at least ``share`` of ``total`` hits."""
    return (counts.where(F.col("hits") >= F.lit(share) * F.lit(total))
            .select("client_id", F.col("hits").alias("hits_est")))


def earliest_load_ties(raw: DataFrame) -> DataFrame:
    """All raw rows tied for the least load time.

    The least time is a one-row aggregate; it comes back as a literal, so the second
    scan filters at the Parquet reader.
    """
    least = raw.agg(F.min("meta_timestamp")).first()[0]
    if least is None:
        return raw.limit(0)
    return raw.where(F.col("meta_timestamp") == F.lit(least))


def visit_hits_missing(links: DataFrame, valid_watch_ids: DataFrame) -> DataFrame:
    """Listed hit ids that no valid hit carries (anti join, NULL-safe by construction)."""
    return (links.join(valid_watch_ids, "watch_id", "left_anti")
            .select("visit_id", "watch_id", "date"))


def visit_hit_coverage(visits: DataFrame, links: DataFrame, valid_watch_ids: DataFrame) -> DataFrame:
    """Per visit: listed ids, ids present in the hit log, and the difference."""
    present = valid_watch_ids.withColumn("_found", F.lit(True))
    per_visit = (links.join(present, "watch_id", "left")
                 .groupBy("visit_id")
                 .agg(F.count(F.lit(1)).alias("listed"), F.count("_found").alias("found")))
    stats = (visits.groupBy("visit_id")
             .agg(F.count(F.lit(1)).alias("versions"), F.max("meta_timestamp").alias("_ts")))
    w = Window.partitionBy("visit_id")
    day = (visits.withColumn("_max", F.max("meta_timestamp").over(w))
           .where(F.col("meta_timestamp") == F.col("_max"))
           .groupBy("visit_id").agg(F.max("date").alias("date")))
    return (stats.join(day, "visit_id").join(per_visit, "visit_id", "left")
            .select("visit_id", "date",
                    F.coalesce("listed", F.lit(0)).cast("bigint").alias("listed"),
                    F.coalesce("found", F.lit(0)).cast("bigint").alias("found"),
                    (F.coalesce("listed", F.lit(0)) - F.coalesce("found", F.lit(0))).cast("bigint").alias("missing"),
                    "versions"))


def distinct_watch_ids(decoded: DataFrame) -> DataFrame:
    return decoded.select(F.col("watch_id").cast(WATCH_ID_TYPE)).distinct()


def _last_of_each_key(payload: Column) -> Column:
    """Entries of a map whose keys may repeat, as JSON objects allow; the last value counts."""
    keys, entries = F.map_keys(payload), F.map_entries(payload)
    last = F.filter(entries, lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"]))
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(last)


def payload_keys_daily(raw: DataFrame, feed_col: str = "feed") -> DataFrame:
    """How many payloads of each load day carry each top-level key, and carry it filled.

    Every key that the decoder reads has a row, also on a day that lacks it, so a key that
    vanishes shows as 0. Any other key shows on the days that have it. Keys compare exactly.
    """
    day, known = [feed_col, "meta_checkpoint"], [KEY_PREFIX + k for k, _ in PAYLOAD_KEYS]
    payloads = (parse_payloads(raw.select(*day, "data"), T.MapType(T.StringType(), T.StringType()))
                .where(F.col("_p").isNotNull()))
    # The entry without a key stands for the payload itself, so one pass counts both.
    whole = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value")))
    counts = (payloads.select(*day, F.inline(F.concat(whole, _last_of_each_key(F.col("_p")))))
              .groupBy(*day, "key").agg(F.count(F.lit(1)).alias("present"), F.count_if(F.col("value") != "").alias("filled")))
    of_day = F.max(F.when(F.col("key").isNull(), F.col("present"))).over(Window.partitionBy(*day))
    none = F.array(*[F.struct(F.lit(k).alias("key"), F.lit(0).cast("long").alias("present"), F.lit(0).cast("long").alias("filled")) for k in known])
    found = F.array(F.struct("key", "present", "filled"))
    return (counts.withColumn("payloads", of_day)
            .select(*day, "payloads", F.inline(F.when(F.col("key").isNull(), none).otherwise(found)))
            .groupBy(*day, "key", F.col("key").isin(known).alias("known"), "payloads")
            .agg(F.sum("present").alias("present"), F.sum("filled").alias("filled")))
