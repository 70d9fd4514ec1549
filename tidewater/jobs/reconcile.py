"""Reconciliation jobs: each takes a session and the folder holding the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.plans import reconcile as rc
from tidewater.session import new_output_root
from tidewater.sources.sinks import append_rows, write_new_version, write_replace
from tidewater.sources.tables import read_sources, read_table

MASTER = "srv-m01"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def expand_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return rc.expand_subscriptions(_t(spark, root, "subscriptions"), _t(spark, root, "target_groups"), MASTER)


def _quarantine(spark: SparkSession, root: str) -> DataFrame:
    return rc.quarantine_unreachable(expand_subscriptions(spark, root), _t(spark, root, "server_status"))


def quarantine_unreachable(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """Mark tasks whose destination is down and append those to the audit log."""
    q = _quarantine(spark, root)
    log_path = log_path or f"{new_output_root(spark, 'replication_log')}/replication_log"
    append_rows(rc.unreachable_log_rows(q), log_path)
    return q.select("task_id", "target", "kept", "error_text")


def any_unreachable_target(spark: SparkSession, root: str) -> DataFrame:
    return rc.any_unreachable(_quarantine(spark, root))


def master_presence(spark: SparkSession, root: str) -> DataFrame:
    return rc.master_presence(_t(spark, root, "subscriptions"), _t(spark, root, "object_inventory"), MASTER)


def sync_plan(spark: SparkSession, root: str) -> DataFrame:
    kept = _quarantine(spark, root).where("kept")
    return rc.sync_plan(kept, _t(spark, root, "object_inventory"), MASTER)


def replica_staleness(spark: SparkSession, root: str) -> DataFrame:
    """How far each reachable destination lags the master on the objects it holds."""
    kept = _quarantine(spark, root).where("kept")
    return rc.replica_staleness(kept, _t(spark, root, "object_inventory"), MASTER)


def sync_work_list(spark: SparkSession, root: str) -> DataFrame:
    return rc.sync_work_list(sync_plan(spark, root))


def sync_plan_summary(spark: SparkSession, root: str) -> DataFrame:
    return rc.sync_plan_summary(sync_plan(spark, root))


def object_kind_map(spark: SparkSession, root: str) -> DataFrame:
    return rc.object_kind_map(_t(spark, root, "object_inventory"))


def inventory_by_server(spark: SparkSession, root: str) -> DataFrame:
    return rc.inventory_by_server(_t(spark, root, "object_inventory"))


def distinct_inventory_objects(spark: SparkSession, root: str) -> DataFrame:
    return rc.distinct_inventory_objects(_t(spark, root, "object_inventory"))


def unmanaged_replica_objects(spark: SparkSession, root: str) -> DataFrame:
    """Leftovers on replicas to adopt or drop."""
    return rc.unmanaged_replica_objects(_t(spark, root, "subscriptions"), _t(spark, root, "target_groups"),
                                        _t(spark, root, "object_inventory"))


def subscription_config_check(spark: SparkSession, root: str) -> DataFrame:
    return rc.subscription_config_check(_t(spark, root, "subscriptions"), _t(spark, root, "target_groups"))


def inactive_subscription_purge(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Rewrite the subscription table without deleted tasks, as a new table version."""
    table_path = table_path or f"{new_output_root(spark, 'subscriptions')}/subscriptions"
    path = write_new_version(rc.purge_inactive(_t(spark, root, "subscriptions")), table_path)
    return spark.read.parquet(path)


def sync_audit_log(spark: SparkSession, root: str, outcomes: DataFrame, log_path: str | None = None) -> DataFrame:
    """Append the audit rows of one reconciliation run, given the deploy outcomes."""
    q = _quarantine(spark, root)
    plan = rc.sync_plan(q.where("kept"), _t(spark, root, "object_inventory"), MASTER)
    rows = rc.audit_log(q, plan, outcomes)
    log_path = log_path or f"{new_output_root(spark, 'replication_log')}/replication_log"
    append_rows(rows, log_path)
    return spark.read.parquet(log_path)


CATALOG = T.StructType([T.StructField("schema_name", T.StringType()), T.StructField("obj", T.StringType()),
                        T.StructField("obj_type", T.StringType()), T.StructField("modify_date", T.TimestampNTZType())])


def collect_inventory(spark: SparkSession, sources: str, status: DataFrame, out: str) -> DataFrame:
    """Gather the catalogs of all reachable servers into one inventory under ``out``.

    ``sources`` holds a folder per server and database (see :func:`read_sources`). Servers
    without a good probe in ``status`` are not read; they are listed in ``skipped_servers``.
    """
    tags = ["server", "db"]
    # One row per server.
    reachable = {r["target"] for r in status.where("ok").select("target").collect()}
    found = read_sources(spark, sources, T.StructType([]), tags).select("server").distinct()
    write_replace(found.where(~F.col("server").isin(reachable)), f"{out}/skipped_servers")
    inventory = read_sources(spark, sources, CATALOG, tags, reachable)
    return spark.read.parquet(write_replace(inventory.select(*tags, *CATALOG.names), f"{out}/inventory"))
