"""Change log to validity intervals of one tracked field.

Steps, in the order that determines the result:

1. keep change items of the tracked field (any of its names, ignoring case and
   trailing spaces) whose old and new sides differ;
2. keep each entity's last change of each day;
3. attach the previous day's value and drop repeats (NULL equals the empty string);
4. end each interval at the next kept change by change id, or on 31 December of the
   ``as_of`` year;
5. give entities without a kept change one interval from their creation day;
6. resolve raw keys to work items (keys of zeros and spaces map to a sentinel), drop
   the unresolved, and collapse to one row per (entity, value, start day).

Scale notes: step 2 partitions by (entity, day), so even an entity holding a third of
the log spreads over its days; after it an entity has at most one row per day, which
bounds the later per-entity windows. The lookup of field names is filtered to the
tracked ids of a table whose ids are unique, so it is broadcast with a proven bound.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import nullif_empty, seconds_crossed, year_end

SIDE_CHARS = 32


@dataclass(frozen=True)
class TrackedField:
    """What to track: the projects, the field ids (one field, old names included) and constants."""

    projects: tuple[int, ...] = (101, 102)
    field_ids: tuple[int, ...] = (9001, 9002)
    field_type: str = "custom"
    as_of: dt.date = dt.date(2024, 6, 30)
    zero_id: int = 0
    zero_key: str = "ZERO"
    lead_order: str = "change_id"


def _side(value: str, description: str) -> Column:
    return F.substring(F.coalesce(F.col(value), F.col(description)), 1, SIDE_CHARS)


def _fold(c: Column) -> Column:
    """Case- and trailing-space-insensitive form of a name."""
    return F.lower(F.rtrim(c))


def tracked_field_items(items: DataFrame, field_names: DataFrame, spec: TrackedField = TrackedField()) -> DataFrame:
    """Items of the tracked field that carry a real change.

    A side is the value, else the description, cut to 32 characters. An item is kept
    when either side is NULL or the two differ exactly.
    """
    names = (field_names.where(F.col("field_id").isin(list(spec.field_ids)))
             .select(_fold(F.col("name")).alias("_name")).distinct())
    # field_id is unique, so at most len(field_ids) names survive: a proven bound.
    old_side, new_side = _side("old_value", "old_description"), _side("new_value", "new_description")
    return (items.where(F.col("field_type") == F.lit(spec.field_type))
            .withColumn("_name", _fold(F.col("field_name")))
            .join(F.broadcast(names), "_name", "left_semi")
            .select("item_id", "change_id", "field_name",
                    old_side.alias("old_side"), new_side.alias("new_side"))
            .where(F.col("old_side").isNull() | F.col("new_side").isNull()
                   | (F.col("old_side") != F.col("new_side"))))


def last_change_per_day(tracked: DataFrame, groups: DataFrame) -> DataFrame:
    """Each entity's final tracked change of each day (by time, then item id, descending)."""
    joined = (tracked.join(groups.select("change_id", "entity_id", "changed_at"), "change_id")
              .withColumn("day", F.to_date("changed_at")))
    w = Window.partitionBy("entity_id", "day").orderBy(F.col("changed_at").desc(), F.col("item_id").desc())
    return (joined.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("entity_id", "day", "item_id", "change_id", "changed_at", "new_side"))


def value_transitions(daily: DataFrame) -> DataFrame:
    """Attach the previous day's value and drop repeats; NULL counts as the empty string."""
    w = Window.partitionBy("entity_id").orderBy("day")
    return (daily.withColumn("prev_side", F.lag("new_side").over(w))
            .where(F.coalesce(F.col("new_side"), F.lit("")) != F.coalesce(F.col("prev_side"), F.lit("")))
            .select("entity_id", "day", "change_id", "new_side", "prev_side"))


def change_intervals(transitions: DataFrame, spec: TrackedField = TrackedField()) -> DataFrame:
    """Each kept change opens an interval that ends at the next one, or at year end.

    The next change is found by change id (``lead_order="change_id"``), so ids out of
    time order can give an end before the start; ``lead_order="day"`` orders by day.
    """
    order = "change_id" if spec.lead_order == "change_id" else "day"
    w = Window.partitionBy("entity_id").orderBy(order)
    end = year_end(F.lit(spec.as_of))
    return transitions.select(
        "entity_id", "change_id", F.col("new_side").alias("raw_key"),
        F.col("day").alias("date_from"),
        F.coalesce(F.lead("day").over(w), end).alias("date_to"))


def is_zero_key(c: Column) -> Column:
    """True for a key made only of '0' and spaces, the empty string included; NULL is not."""
    return F.trim(F.replace(c, F.lit("0"), F.lit(""))) == F.lit("")


def resolve_keys(df: DataFrame, key_col: str, value_keys: DataFrame,
                 spec: TrackedField = TrackedField()) -> DataFrame:
    """Attach ``value_id`` and ``value_key`` for a raw key column (NULL when unresolved).

    Zero-like keys take the sentinel. The lookup grows with the data, so it is a
    regular join that the planner may broadcast once statistics show it small.
    """
    lookup = value_keys.select(F.col("raw_key").alias("_rk"), F.col("value_id").alias("_vid"),
                               F.col("value_key").alias("_vkey"))
    zero = is_zero_key(F.col(key_col))
    joined = df.join(lookup, df[key_col] == lookup["_rk"], "left")
    return (joined
            .withColumn("value_id", F.when(zero, F.lit(spec.zero_id).cast("bigint")).otherwise(F.col("_vid")))
            .withColumn("value_key", F.when(zero, F.lit(spec.zero_key)).otherwise(F.col("_vkey")))
            .drop("_rk", "_vid", "_vkey"))


def history_intervals(entities: DataFrame, groups: DataFrame, items: DataFrame,
                      field_names: DataFrame, value_keys: DataFrame,
                      spec: TrackedField = TrackedField()) -> DataFrame:
    """Validity intervals of each tracked entity's value; one row per (entity, value, start)."""
    ents = (entities.where(F.col("project_id").isin(list(spec.projects)))
            .select("entity_id", "entity_key", "created_at", "current_raw_key"))
    tracked_groups = groups.join(ents.select("entity_id"), "entity_id", "left_semi")
    tracked = tracked_field_items(items, field_names, spec)
    intervals = change_intervals(value_transitions(last_change_per_day(tracked, tracked_groups)), spec)
    with_changes = intervals.join(ents.select("entity_id", "entity_key"), "entity_id")
    without = (ents.join(intervals.select("entity_id"), "entity_id", "left_anti")
               .select("entity_id", "entity_key", F.col("current_raw_key").alias("raw_key"),
                       F.to_date("created_at").alias("date_from"),
                       year_end(F.lit(spec.as_of)).alias("date_to")))
    rows = with_changes.select("entity_id", "entity_key", "raw_key", "date_from", "date_to").unionByName(without)
    resolved = resolve_keys(rows, "raw_key", value_keys, spec)
    return (resolved.where(F.col("value_id").isNotNull() & F.col("entity_key").isNotNull())
            .groupBy("entity_id", "entity_key", "value_id", "value_key", "date_from")
            .agg(F.max("date_to").alias("date_to"))
            .select("entity_id", "entity_key", "value_id", "value_key", "date_from", "date_to"))


def value_key_resolution(entities: DataFrame, items: DataFrame, value_keys: DataFrame,
                         spec: TrackedField = TrackedField()) -> DataFrame:
    """Every raw key in use, its resolution and how often it occurs."""
    used = (entities.select(F.col("current_raw_key").alias("raw_key"))
            .unionByName(items.select(F.col("old_value").alias("raw_key")))
            .unionByName(items.select(F.col("new_value").alias("raw_key")))
            .where(F.col("raw_key").isNotNull())
            .groupBy("raw_key").agg(F.count(F.lit(1)).alias("uses")))
    resolved = resolve_keys(used, "raw_key", value_keys, spec)
    status = (F.when(is_zero_key(F.col("raw_key")), F.lit("zero"))
              .when(F.col("value_id").isNotNull(), F.lit("resolved"))
              .otherwise(F.lit("unresolved")))
    return resolved.select("raw_key", "value_id", "value_key", status.alias("status"), "uses")


def allocation_as_of(intervals: DataFrame, on_date: dt.date) -> DataFrame:
    """Intervals covering ``on_date``, bounds half-open."""
    d = F.lit(on_date)
    return intervals.where((F.col("date_from") <= d) & (d < F.col("date_to")))


def allocation_tenure_days(intervals: DataFrame) -> DataFrame:
    return (intervals.where(F.col("date_to") >= F.col("date_from"))
            .groupBy("value_id")
            .agg(F.max("value_key").alias("value_key"),
                 F.count_distinct("entity_id").alias("entities"),
                 F.sum(F.datediff("date_to", "date_from")).cast("bigint").alias("days")))


def interval_anomalies(intervals: DataFrame) -> DataFrame:
    """Inverted intervals, and non-empty intervals sharing a day with another of the entity.

    A sweep over each entity's intervals ordered by start replaces a pairwise
    self-join: an interval overlaps another exactly when an earlier-starting one ends
    after its start, or a later-starting one starts before its end.
    """
    iv = intervals.select("entity_id", "value_id", "date_from", "date_to")
    inverted = iv.where(F.col("date_to") < F.col("date_from")).withColumn("anomaly", F.lit("inverted"))
    nonempty = iv.where(F.col("date_from") < F.col("date_to"))
    w = Window.partitionBy("entity_id").orderBy("date_from", "value_id")
    before = F.max("date_to").over(w.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min("date_from").over(w.rowsBetween(1, Window.unboundedFollowing))
    overlap = (nonempty.withColumn("_before", before).withColumn("_after", after)
               .where((F.col("_before") > F.col("date_from")) | (F.col("_after") < F.col("date_to")))
               .drop("_before", "_after")
               .withColumn("anomaly", F.lit("overlap")))
    return inverted.unionByName(overlap)


def allocation_gaps(intervals: DataFrame, spec: TrackedField = TrackedField()) -> DataFrame:
    """Spans in which an entity has no allocated work item, from its first interval on.

    Only non-empty intervals cover days (inverted ones are anomalies, not coverage),
    and bounds are half-open. Ordered by start, an interval opens a gap when it starts
    after every earlier interval of the entity has ended; the days after the last end,
    up to 31 December of the ``as_of`` year, form a trailing gap. Gaps appear where a
    change to a key that resolves to no work item was dropped. One window partitioned
    by entity, whose intervals are at most one per day.
    """
    iv = (intervals.where(F.col("date_from") < F.col("date_to"))
          .select("entity_id", "date_from", "date_to"))
    w = (Window.partitionBy("entity_id").orderBy("date_from", "date_to")
         .rowsBetween(Window.unboundedPreceding, -1))
    inner = (iv.withColumn("_covered", F.max("date_to").over(w))
             .where(F.col("_covered") < F.col("date_from"))
             .select("entity_id", F.col("_covered").alias("gap_from"), F.col("date_from").alias("gap_to")))
    end = F.lit(dt.date(spec.as_of.year, 12, 31))
    trailing = (iv.groupBy("entity_id").agg(F.max("date_to").alias("gap_from"))
                .where(F.col("gap_from") < end)
                .select("entity_id", "gap_from", end.alias("gap_to")))
    return (inner.unionByName(trailing)
            .withColumn("days", F.datediff("gap_to", "gap_from")))


def current_value_drift(entities: DataFrame, intervals: DataFrame, value_keys: DataFrame,
                        spec: TrackedField = TrackedField()) -> DataFrame:
    """Entities whose recorded current value is not the value of their latest interval."""
    w = Window.partitionBy("entity_id").orderBy(F.col("date_from").desc(), F.col("value_id").desc())
    latest = (intervals.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
              .select("entity_id", F.col("value_id").alias("latest_value_id")))
    ents = entities.where(F.col("project_id").isin(list(spec.projects))).select("entity_id", "current_raw_key")
    current = resolve_keys(ents, "current_raw_key", value_keys, spec)
    return (current.join(latest, "entity_id")
            .where(F.col("value_id").isNull() | (F.col("value_id") != F.col("latest_value_id")))
            .select("entity_id", "current_raw_key", F.col("value_id").alias("current_value_id"),
                    "latest_value_id"))


def change_volume_by_field(items: DataFrame, groups: DataFrame) -> DataFrame:
    return (items.join(groups.select("change_id", "entity_id", "changed_at"), "change_id")
            .withColumn("month", F.trunc(F.to_date("changed_at"), "month"))
            .withColumn("field", _fold(F.col("field_name")))
            .groupBy("month", "field")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.count_distinct("entity_id").alias("entities"),
                 F.count_if(F.col("field_type") == "system").alias("system_items")))


def top_with_ties(counts: DataFrame, measure: str, k: int) -> DataFrame:
    """Rows with fewer than ``k`` rows strictly greater in ``measure``, with their rank.

    Rather than ranking every row in one unpartitioned window, the distinct measure
    values are counted, the ``k`` greatest are kept and ranked, and those at most
    ``k`` entries are broadcast back to the rows.
    """
    # Only the k greatest distinct values can rank within k; a distributed top-k keeps
    # them, so the window below sees at most k rows and the broadcast side is bounded.
    hist = (counts.groupBy(measure).agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.col(measure).desc()).limit(k))
    w = Window.orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (hist.withColumn("rank", (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int"))
              .where(F.col("rank") <= k).select(measure, "rank"))
    return counts.join(F.broadcast(ranked), measure)


def busiest_entities(groups: DataFrame, entities: DataFrame, k: int = 20) -> DataFrame:
    edits = groups.groupBy("entity_id").agg(F.count(F.lit(1)).alias("edits"))
    top = top_with_ties(edits, "edits", k)
    return (top.join(entities.select("entity_id", "project_id"), "entity_id", "left")
            .select("entity_id", "project_id", "edits", "rank"))


def entity_fields_as_of(groups: DataFrame, items: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The value that each field of each entity had at ``as_of``, from the change log alone.

    It is the new side of the last change before that time. A field that only changed
    later had the old side of its first change.
    """
    at = ("changed_at", "item_id")
    rows = (items.join(groups.select("change_id", "entity_id", "changed_at"), "change_id")
            .withColumn("field", _fold(F.col("field_name")))
            .withColumn("_old", F.coalesce("old_value", "old_description"))
            .withColumn("_new", F.coalesce("new_value", "new_description")))
    last = F.max(F.when(F.col("changed_at") < F.lit(as_of), F.struct(*at, F.col("_new").alias("value"))))
    first = F.min(F.struct(*at, F.col("_old").alias("value")))
    return (rows.groupBy("entity_id", "field_type", "field").agg(last.alias("_last"), first.alias("_first"))
            .withColumn("_used", F.coalesce("_last", "_first"))
            .select("entity_id", "field_type", "field", "_used.value", "_used.changed_at",
                    F.col("_last").isNotNull().alias("changed_before")))


def field_value_durations(groups: DataFrame, items: DataFrame, as_of: dt.datetime) -> DataFrame:
    """How long entities stay in each value of each field, up to ``as_of``.

    A spell starts at a field's first change and at each change to another value, and ends
    where the next one starts, or at ``as_of``. An empty value counts as NULL.

    Changes are ordered within a day. Only one row per field and day is then carried over
    midnight, so an entity with a large share of the log is spread over its days.
    """
    field, change = ["entity_id", "field_type", "field"], F.struct("changed_at", "item_id", "value")
    in_day = Window.partitionBy(*field, "_day").orderBy("changed_at", "item_id", "value")
    rows = (items.join(groups.select("change_id", "entity_id", "changed_at").where(F.col("changed_at") < F.lit(as_of)), "change_id")
            .select("entity_id", "field_type", _fold(F.col("field_name")).alias("field"), "changed_at", "item_id",
                    nullif_empty(F.coalesce("new_value", "new_description")).alias("value"))
            .withColumn("_day", F.to_date("changed_at"))
            .withColumn("_before", F.lag(F.struct("value")).over(in_day))
            .withColumn("_changes", F.col("_before").isNotNull() & ~F.col("_before.value").eqNullSafe(F.col("value"))))
    days = rows.groupBy(*field, "_day").agg(F.min(change).alias("_first"), F.max(change).alias("_last"),
                                            F.min(F.when(F.col("_changes"), F.col("changed_at"))).alias("_turn"))
    over_days = Window.partitionBy(*field).orderBy("_day")
    back_over_days = Window.partitionBy(*field).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    held = F.lag("_last").over(over_days)
    days = (days.withColumn("_opens", held.isNull() | ~held["value"].eqNullSafe(F.col("_first.value")))
            .withColumn("_start", F.when(F.col("_opens"), F.col("_first.changed_at")).otherwise(F.col("_turn")))
            .withColumn("_later", F.last("_start", ignorenulls=True).over(back_over_days))
            .select(*field, "_day", "_opens", "_later"))
    spells = (rows.join(days, [*field, "_day"]).where(F.col("_changes") | (F.col("_before").isNull() & F.col("_opens")))
              .withColumn("_end", F.coalesce(F.lead("changed_at").over(in_day), "_later"))
              .withColumn("_seconds", seconds_crossed("changed_at", F.coalesce("_end", F.lit(as_of)))))
    # Entities are counted in two steps, so a common value is never gathered in one task.
    return (spells.groupBy("field_type", "field", "value", "entity_id")
            .agg(F.count(F.lit(1)).alias("spells"), F.count_if(F.col("_end").isNull()).alias("open_spells"),
                 F.sum("_seconds").alias("seconds"), F.max("_seconds").alias("longest_seconds"))
            .groupBy("field_type", "field", "value")
            .agg(F.sum("spells").alias("spells"), F.count("entity_id").alias("entities"), F.sum("open_spells").alias("open_spells"),
                 F.sum("seconds").alias("seconds"), F.max("longest_seconds").alias("longest_seconds")))


def work_item_edits_monthly(entities: DataFrame, groups: DataFrame, intervals: DataFrame,
                            spec: TrackedField = TrackedField()) -> DataFrame:
    """Edits per month, charged to the work item that the edited entity had on that day.

    Edits are counted per entity and day before they meet the intervals. Where intervals
    overlap, the one that starts last is charged; edits without one are kept as NULL.
    """
    chosen = entities.where(F.col("project_id").isin(list(spec.projects))).select("entity_id")
    days = (groups.join(chosen, "entity_id", "left_semi")
            .groupBy("entity_id", F.to_date("changed_at").alias("day")).agg(F.count(F.lit(1)).alias("edits")))
    spans = intervals.select(F.col("entity_id").alias("_entity"), "date_from", "date_to", "value_id", "value_key")
    holds = ((F.col("entity_id") == F.col("_entity"))
             & (F.col("date_from") <= F.col("day")) & (F.col("day") < F.col("date_to")))
    span = F.when(F.col("_entity").isNotNull(), F.struct("date_from", "value_id", "value_key"))
    return (days.join(spans, holds, "left").groupBy("entity_id", "day", "edits").agg(F.max(span).alias("_span"))
            .groupBy(F.trunc("day", "month").alias("month"), F.col("_span.value_id").alias("value_id"),
                     F.col("_span.value_key").alias("value_key"))
            .agg(F.sum("edits").alias("edits"), F.count_distinct("entity_id").alias("entities")))
