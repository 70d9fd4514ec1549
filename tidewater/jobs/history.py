"""Change-history jobs: each takes a session and the folder holding the tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession

from tidewater.functions.columns import row_hash
from tidewater.operators.merge import change_counts, merge_soft_delete
from tidewater.plans import history as h
from tidewater.sources.sinks import read_versioned, stage, write_new_version
from tidewater.sources.tables import read_table, values_table

SPEC = h.TrackedField()
ALLOCATION_DATE = dt.date(2024, 3, 15)
FIELDS_AS_OF = dt.datetime(2024, 2, 1)
DURATIONS_UNTIL = dt.datetime(2024, 4, 1)
INTERVAL_KEY = ["entity_id", "value_id", "date_from"]
INTERVAL_PAYLOAD = ["entity_key", "value_key", "date_to"]


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def intervals_from(spark: SparkSession, root: str, groups: DataFrame | None = None,
                   spec: h.TrackedField = SPEC) -> DataFrame:
    """History intervals over the tables under ``root`` (optionally another change-group set)."""
    return h.history_intervals(
        _t(spark, root, "entities"),
        groups if groups is not None else _t(spark, root, "change_groups"),
        _t(spark, root, "change_items"), _t(spark, root, "field_names"),
        _t(spark, root, "value_keys"), spec)


def history_intervals(spark: SparkSession, root: str) -> DataFrame:
    return intervals_from(spark, root)


def tracked_field_items(spark: SparkSession, root: str) -> DataFrame:
    return h.tracked_field_items(_t(spark, root, "change_items"), _t(spark, root, "field_names"), SPEC)


def last_change_per_day(spark: SparkSession, root: str) -> DataFrame:
    return h.last_change_per_day(tracked_field_items(spark, root), _t(spark, root, "change_groups"))


def value_transitions(spark: SparkSession, root: str) -> DataFrame:
    return h.value_transitions(last_change_per_day(spark, root))


def change_intervals(spark: SparkSession, root: str) -> DataFrame:
    return h.change_intervals(value_transitions(spark, root), SPEC)


def value_key_resolution(spark: SparkSession, root: str) -> DataFrame:
    return h.value_key_resolution(_t(spark, root, "entities"), _t(spark, root, "change_items"),
                                  _t(spark, root, "value_keys"), SPEC)


def allocation_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Spans without an allocated work item in each entity's history."""
    return h.allocation_gaps(history_intervals(spark, root), SPEC)


def allocation_as_of(spark: SparkSession, root: str) -> DataFrame:
    return h.allocation_as_of(intervals_from(spark, root), ALLOCATION_DATE)


def allocation_tenure_days(spark: SparkSession, root: str) -> DataFrame:
    return h.allocation_tenure_days(intervals_from(spark, root))


def interval_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return h.interval_anomalies(intervals_from(spark, root))


def current_value_drift(spark: SparkSession, root: str) -> DataFrame:
    return h.current_value_drift(_t(spark, root, "entities"), intervals_from(spark, root),
                                 _t(spark, root, "value_keys"), SPEC)


def change_volume_by_field(spark: SparkSession, root: str) -> DataFrame:
    return h.change_volume_by_field(_t(spark, root, "change_items"), _t(spark, root, "change_groups"))


def busiest_entities(spark: SparkSession, root: str) -> DataFrame:
    return h.busiest_entities(_t(spark, root, "change_groups"), _t(spark, root, "entities"))


def entity_fields_as_of(spark: SparkSession, root: str) -> DataFrame:
    return h.entity_fields_as_of(_t(spark, root, "change_groups"), _t(spark, root, "change_items"), FIELDS_AS_OF)


def field_value_durations(spark: SparkSession, root: str) -> DataFrame:
    """Time that entities spent in each value of each field, to find where work gets stuck."""
    return h.field_value_durations(_t(spark, root, "change_groups"), _t(spark, root, "change_items"), DURATIONS_UNTIL)


def work_item_edits_monthly(spark: SparkSession, root: str) -> DataFrame:
    return h.work_item_edits_monthly(_t(spark, root, "entities"), _t(spark, root, "change_groups"),
                                     history_intervals(spark, root), SPEC)


def hashed(intervals: DataFrame) -> DataFrame:
    """Intervals with the change-detection hash of their payload."""
    return intervals.withColumn("row_hash", row_hash(*INTERVAL_PAYLOAD))


def sync_intervals(source: DataFrame, table_path: str, run_ts: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Merge freshly built intervals into the stored interval table at ``table_path``.

    Reads the current version, merges (rejecting NULL or repeated source keys), writes
    the result as the next version, and returns the written table (with its
    ``change`` column) and the one-row statistics.
    """
    spark = source.sparkSession
    target = read_versioned(spark, table_path)
    if target is None:
        raise FileNotFoundError(f"no committed version under {table_path}")
    # The source is read by the key check and by the merge; it is built once and
    # staged in the shared checkpoint folder.
    merged = merge_soft_delete(target.drop("change") if "change" in target.columns else target,
                               stage(hashed(source)), INTERVAL_KEY, INTERVAL_PAYLOAD, run_ts)
    # The changes are counted while the table is written; it is not read again for them.
    seen = Observation()
    path = write_new_version(merged.observe(seen, *change_counts()), table_path)
    counts = seen.get
    return spark.read.parquet(path), values_table(spark, [tuple(counts.values())], ", ".join(f"{c} long" for c in counts))
