"""Clickstream mart: decode raw JSON hits, keep their latest version, attach visits.

The raw hit log holds one JSON object per row with 22 keys prefixed ``ym:pv:``. The
payload is parsed exactly once with a fixed all-string schema (never inferred), and
every typed column is a cast of one field, so a bare and a quoted number read alike
and a 19-digit id cannot overflow a long. Rows that cannot be decoded are routed to a
quarantine with a reason instead of failing the load.

Scale notes: decoding is a narrow projection; the only shuffles are the per-hit
deduplication and the per-visit deduplication, and the hit side is clustered by
``watch_id`` so that the deduplication window and the visit join share one exchange.
The visit side is pre-aggregated to one row per ``watch_id`` before it meets the hits,
so a long crawler visit never multiplies hit rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.columns import (date_text, nullif_empty, surrogate_key,
                                         timestamp_ntz_text)

# Payload keys (after the "ym:pv:" prefix) and the column each one becomes, in mart order.
PAYLOAD_KEYS = [
    ("watchID", "watch_id"), ("clientID", "client_id"), ("counterID", "counter_id"),
    ("date", "date"), ("dateTime", "date_time"), ("title", "title"), ("URL", "url"),
    ("GCLID", "gclid"), ("artificial", "artificial"), ("pageCharset", "page_charset"),
    ("isPageView", "is_page_view"), ("link", "link"), ("download", "download"),
    ("notBounce", "not_bounce"), ("httpError", "http_error"), ("goalsID", "goals_id"),
    ("shareService", "share_service"), ("shareURL", "share_url"),
    ("shareTitle", "share_title"), ("iFrame", "i_frame"),
    ("parsedParamsKey1", "param_names"), ("parsedParamsKey2", "param_values"),
]
KEY_PREFIX = "ym:pv:"

# Named event parameters carried in the two parallel arrays, and their columns.
EVENT_PARAMS = [
    ("eventPagePath", "event_page_path"), ("eventCategory", "event_category"),
    ("eventAction", "event_action"), ("eventValue", "event_value"),
    ("eventLabel", "event_label"), ("ABVariant", "ab_variant"),
    ("order_price", "order_price"), ("currency", "currency"), ("dndForm", "dnd_form"),
]
PAGE_PATH_CHARS = 150

FLAG_COLUMNS = ["artificial", "is_page_view", "link", "download", "not_bounce", "i_frame"]
EMPTY_IS_NULL = ["title", "url", "gclid", "page_charset", "http_error",
                 "share_service", "share_url", "share_title"]
REQUIRED_KEYS = ["watchID", "clientID", "date", "dateTime"]

# The eight hit types, in the order the first matching rule wins.
HIT_TYPES = ["event", "pageview", "link", "download", "not_bounce", "http_error", "goal", "other"]

DECODED_COLUMNS = [
    "watch_id", "client_id", "counter_id", "date", "date_time", "title", "url", "gclid",
    "artificial", "page_charset", "is_page_view", "link", "download", "not_bounce",
    "http_error", "goals_id", "share_service", "share_url", "share_title", "i_frame",
    *[c for _, c in EVENT_PARAMS], "hit_type", "meta_timestamp", "meta_checkpoint",
]
MART_COLUMNS = [
    "hit_id", "watch_id", "client_id", "counter_id", "visit_id", "date", "date_time",
    "title", "url", "gclid", "artificial", "page_charset", "is_page_view", "link",
    "download", "not_bounce", "http_error", "goals_id", "share_service", "share_url",
    "share_title", "i_frame", *[c for _, c in EVENT_PARAMS], "hit_type",
    "meta_timestamp", "meta_subproc_code",
]
HIT_KEY = ["watch_id", "client_id"]
WATCH_ID_TYPE = T.DecimalType(19, 0)


RAW_HITS_SCHEMA = T.StructType([
    T.StructField("data", T.StringType()),
    T.StructField("meta_checkpoint", T.DateType()),
    T.StructField("meta_timestamp", T.TimestampNTZType()),
])
VISITS_SCHEMA = T.StructType([
    T.StructField("visit_id", T.LongType()),
    T.StructField("watch_ids", T.ArrayType(WATCH_ID_TYPE)),
    T.StructField("date", T.DateType()),
    T.StructField("meta_subproc_code", T.StringType()),
    T.StructField("meta_timestamp", T.TimestampNTZType()),
])


#: Key of an object that is put behind each payload before it is parsed.
END_KEY = "end of payload"


def payload_schema() -> T.StructType:
    """All 22 keys and the end mark as strings; key matching is case-sensitive."""
    return T.StructType([T.StructField(k, T.StringType()) for k in [*(KEY_PREFIX + k for k, _ in PAYLOAD_KEYS), END_KEY]])


def _end_mark(data: Column) -> Column:
    """A value that no payload can hold as its own end mark."""
    return F.xxhash64(data).cast("string")


def _parsed(data: Column, kind: T.DataType) -> Column:
    """The payload and an end mark as an array; it has just these two if the payload is one object."""
    return F.from_json(F.concat(F.lit("["), data, F.lit(f',{{"{END_KEY}":"'), _end_mark(data), F.lit('"}]')), T.ArrayType(kind),
                       {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def _field(p: Column, key: str) -> Column:
    return p.getField(KEY_PREFIX + key)


def parse_payloads(raw: DataFrame, kind: T.DataType) -> DataFrame:
    """Attach ``_p``, the payload as ``kind`` (a struct or map of strings), NULL unless it is one JSON object."""
    # The parse sits in a one-element generator so that the optimizer cannot copy the
    # parser into every filter and projection that reads a field: each payload is
    # parsed exactly once.
    parsed = raw.select("*", F.explode(F.array(_parsed(F.col("data"), kind))).alias("_all"))
    ended = (F.size("_all") == 2) & (F.get("_all", F.lit(1))[END_KEY] == _end_mark(F.col("data")))
    return parsed.withColumn("_p", F.when(ended, F.get("_all", F.lit(0)))).drop("_all")


def check_payloads(raw: DataFrame) -> DataFrame:
    """Parse every payload once and attach ``_p`` (the struct) and ``reason``.

    ``reason`` is NULL for a decodable row, else the first failing check:
    ``bad_json`` (not one JSON object), ``missing_key`` (a required key absent or
    JSON null), ``bad_value`` (watch id not a whole number of at most 19 digits, or a
    malformed date or date-time).
    """
    p = F.col("_p")
    watch = _field(p, "watchID")
    bad_json = p.isNull()
    missing = None
    for k in REQUIRED_KEYS:
        term = _field(p, k).isNull()
        missing = term if missing is None else (missing | term)
    bad_value = (~watch.rlike(r"^-?[0-9]{1,19}\z")
                 | date_text(_field(p, "date")).isNull()
                 | timestamp_ntz_text(_field(p, "dateTime")).isNull())
    reason = (F.when(bad_json, F.lit("bad_json"))
              .when(missing, F.lit("missing_key"))
              .when(bad_value, F.lit("bad_value")))
    return parse_payloads(raw, payload_schema()).withColumn("reason", reason)


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that fail a check, copied unchanged, with the first failing reason."""
    return (check_payloads(raw).where(F.col("reason").isNotNull())
            .select("data", "meta_checkpoint", "meta_timestamp", "reason"))


def _param_columns(names: Column, values: Column) -> list[Column]:
    """Nine named parameters from two parallel arrays.

    The values array is void when it is empty or its first value is the empty
    string; then every parameter is NULL. Otherwise a parameter takes the value at
    the first position of its name (exact match), double quotes removed.
    """
    void = values.isNull() | (F.size(values) == 0) | F.get(values, 0).eqNullSafe(F.lit(""))
    out = []
    for name, col in EVENT_PARAMS:
        pos = F.array_position(names, F.lit(name))
        v = F.replace(F.get(values, (pos - 1).cast("int")), F.lit('"'), F.lit(""))
        if col == "event_page_path":
            v = F.substring(v, 1, PAGE_PATH_CHARS)
        out.append(F.when(~void, v).alias(col))
    return out


def hit_type(pageview_rule: str = "all") -> Column:
    """First matching rule: event, pageview, link, download, not_bounce, http_error, goal, other.

    ``pageview_rule`` chooses which page views count: ``"all"`` (default),
    ``"natural"`` (only ``artificial = 0``). A NULL comparison falls through.
    """
    is_pv = F.col("is_page_view") == 1
    if pageview_rule == "natural":
        is_pv = is_pv & (F.col("artificial") == 0)
    elif pageview_rule != "all":
        raise ValueError(f"unknown pageview_rule {pageview_rule!r}")
    http_one = F.col("http_error").try_cast("double") == F.lit(1.0)
    return (F.when(F.col("event_category").isNotNull(), F.lit("event"))
            .when(is_pv, F.lit("pageview"))
            .when((F.col("link") == 1) & (F.col("download") == 0), F.lit("link"))
            .when(F.col("download") == 1, F.lit("download"))
            .when(F.col("not_bounce") == 1, F.lit("not_bounce"))
            .when(http_one, F.lit("http_error"))
            .when(F.col("goals_id").isNotNull(), F.lit("goal"))
            .otherwise(F.lit("other")))


def decode_checked(checked: DataFrame, pageview_rule: str = "all",
                   keep_payload: bool = False) -> DataFrame:
    """Typed columns of the valid rows of :func:`check_payloads` output."""
    p = F.col("_p")
    text = {c: _field(p, k) for k, c in PAYLOAD_KEYS}
    goals_text = text["goals_id"]
    names = F.from_json(text["param_names"], T.ArrayType(T.StringType()))
    values = F.from_json(text["param_values"], T.ArrayType(T.StringType()))
    cols = [
        text["watch_id"].cast(WATCH_ID_TYPE).alias("watch_id"),
        text["client_id"].alias("client_id"),
        text["counter_id"].alias("counter_id"),
        date_text(text["date"]).alias("date"),
        timestamp_ntz_text(text["date_time"]).alias("date_time"),
    ]
    for c in ["title", "url", "gclid", "page_charset", "http_error",
              "share_service", "share_url", "share_title"]:
        cols.append(nullif_empty(text[c]).alias(c))
    for c in FLAG_COLUMNS:
        cols.append(text[c].try_cast("int").alias(c))
    # A list without a number, however it is spelled, is no goal.
    cols.append(F.when(goals_text.rlike("[0-9]"),
                       F.from_json(goals_text, T.ArrayType(T.LongType()))).alias("goals_id"))
    cols.extend(_param_columns(names, values))
    cols.extend([F.col("meta_timestamp"), F.col("meta_checkpoint")])
    if keep_payload:
        cols.append(F.col("data"))
    typed = checked.where(F.col("reason").isNull()).select(*cols)
    typed = typed.withColumn("hit_type", hit_type(pageview_rule))
    order = DECODED_COLUMNS + (["data"] if keep_payload else [])
    return typed.select(*order)


def decode_hits(raw: DataFrame, pageview_rule: str = "all", keep_payload: bool = False) -> DataFrame:
    """Decode every valid raw row (repeats and versions stay) into typed columns."""
    return decode_checked(check_payloads(raw), pageview_rule, keep_payload)


def valid_raw_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that pass the checks, with the decoded key (watch_id, client_id)."""
    p = F.col("_p")
    return (check_payloads(raw).where(F.col("reason").isNull())
            .select(_field(p, "watchID").cast(WATCH_ID_TYPE).alias("watch_id"),
                    _field(p, "clientID").alias("client_id"),
                    "data", "meta_checkpoint", "meta_timestamp"))


def loaded_watch_ids(raw: DataFrame) -> DataFrame:
    """The ``watch_id`` and load time of every raw row; the id is NULL where the row is not valid."""
    watch = F.when(F.col("reason").isNull(), _field(F.col("_p"), "watchID").try_cast(WATCH_ID_TYPE))
    return check_payloads(raw).select(watch.alias("watch_id"), "meta_timestamp")


def latest_version(decoded: DataFrame, cluster_by_watch: bool = True, per: tuple[str, ...] = ()) -> DataFrame:
    """One row per (watch_id, client_id): greatest load time, ties by greatest payload text.

    With ``per`` there is one for each value of those columns.

    ``decoded`` must carry the ``data`` payload. With ``cluster_by_watch`` the rows are
    hash-partitioned on ``watch_id`` first; that partitioning satisfies the window and
    any later join on ``watch_id``, so the two share one exchange.
    """
    w = Window.partitionBy(*HIT_KEY, *per).orderBy(F.col("meta_timestamp").desc(), F.col("data").desc())
    src = decoded.repartition("watch_id") if cluster_by_watch else decoded
    return (src.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def version_counts(valid: DataFrame) -> DataFrame:
    """Per hit: the load time and checkpoint of its latest version, and version counts."""
    order = F.struct("meta_timestamp", "data")
    return (valid.groupBy(*HIT_KEY)
            .agg(F.max("meta_timestamp").alias("meta_timestamp"),
                 F.max_by("meta_checkpoint", order).alias("meta_checkpoint"),
                 F.count(F.lit(1)).alias("versions"),
                 F.count_distinct("data").alias("distinct_payloads")))


def latest_visit_rows(visits: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Rows of each visit tied for its greatest load time, with the visit's date and feed.

    With ``per`` they are found for each value of those columns.
    """
    w = Window.partitionBy("visit_id", *per)
    return (visits
            .withColumn("_max_ts", F.max("meta_timestamp").over(w))
            .where(F.col("meta_timestamp") == F.col("_max_ts"))
            .withColumn("date", F.max("date").over(w))
            .withColumn("meta_subproc_code", F.max("meta_subproc_code").over(w))
            .drop("_max_ts"))


def visit_latest_version(visits: DataFrame) -> DataFrame:
    """One row per visit: its last-loaded row, reload count and first load time.

    When several rows tie on the greatest load time their lists are united, sorted and
    made duplicate-free; a single latest row keeps its list as loaded.
    """
    stats = (visits.groupBy("visit_id")
             .agg(F.count(F.lit(1)).alias("versions"),
                  F.min("meta_timestamp").alias("first_loaded")))
    latest = (latest_visit_rows(visits).groupBy("visit_id")
              .agg(F.count(F.lit(1)).alias("_tied"),
                   F.count("watch_ids").alias("_lists"),
                   F.first("watch_ids").alias("_one"),
                   F.array_sort(F.array_distinct(F.flatten(F.collect_list("watch_ids")))).alias("_union"),
                   F.max("date").alias("date"),
                   F.max("meta_subproc_code").alias("meta_subproc_code"),
                   F.max("meta_timestamp").alias("meta_timestamp")))
    watch_ids = (F.when(F.col("_lists") == 0, F.lit(None).cast(T.ArrayType(WATCH_ID_TYPE)))
                 .when(F.col("_tied") == 1, F.col("_one"))
                 .otherwise(F.col("_union")))
    return (latest.join(stats, "visit_id")
            .select("visit_id", watch_ids.alias("watch_ids"), "date", "meta_subproc_code",
                    "meta_timestamp", "first_loaded", "versions"))


def visit_hit_links(visits: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """One row per (visit_id, watch_id) listed by the visit's latest row(s).

    Empty and NULL lists give no rows, NULL elements are dropped, an id listed twice
    gives one row. With ``per`` there are links for each value of those columns.
    """
    return (latest_visit_rows(visits, per)
            .select("visit_id", F.explode("watch_ids").alias("watch_id"), "date", "meta_subproc_code", *per)
            .where(F.col("watch_id").isNotNull())
            .dropDuplicates(["visit_id", "watch_id", *per]))


def visit_of_hit(links: DataFrame, feed: str = "visits") -> DataFrame:
    """For each watch id, the greatest visit id of ``feed`` that lists it.

    An aggregation with a map-side partial step, so one watch id listed by many
    visits never becomes a hot group.
    """
    return (links.where(F.col("meta_subproc_code") == F.lit(feed))
            .groupBy("watch_id").agg(F.max("visit_id").alias("visit_id")))


def visits_listing(visits: DataFrame, watch_ids: DataFrame) -> DataFrame:
    """Every row of the visits that list, or once listed, one of ``watch_ids``."""
    some = (visits.select("visit_id", F.explode("watch_ids").alias("watch_id"))
            .join(watch_ids, "watch_id", "left_semi").select("visit_id").distinct())
    return visits.join(some, "visit_id", "left_semi")


def attach_visits(hits: DataFrame, visit_ids: DataFrame, process_code: str = "hits_mart",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Mart rows: hits left-joined to their visit, with the derived id and lineage code.

    ``keep`` names further columns of the hits to carry along.
    """
    return (hits.join(visit_ids, "watch_id", "left")
            .withColumn("hit_id", surrogate_key("watch_id", "client_id"))
            .withColumn("meta_subproc_code", F.lit(process_code))
            .select(*MART_COLUMNS, *keep))


def full_mart(raw: DataFrame, visits: DataFrame, feed: str = "visits",
              process_code: str = "hits_mart", pageview_rule: str = "all") -> DataFrame:
    """The 34-column mart from the whole hit log and visit feed."""
    hits = latest_version(decode_hits(raw, pageview_rule, keep_payload=True))
    return attach_visits(hits, visit_of_hit(visit_hit_links(visits), feed), process_code)


def hit_surrogate_ids(decoded: DataFrame) -> DataFrame:
    """One row per distinct (watch_id, client_id) with its derived numeric id."""
    return (decoded.select(*HIT_KEY).distinct()
            .withColumn("hit_id", surrogate_key("watch_id", "client_id")))
