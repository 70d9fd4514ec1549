"""Session construction and the shared scratch location for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "tidewater", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings these jobs rely on.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at run
    time; skew-join splitting handles hot keys such as a crawler client. Time zone is
    pinned so that date boundaries do not move with the host.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               # The decoded hit rows are wide (a 23-field payload struct next to the
               # typed columns); let whole-stage code generation cover them.
               .config("spark.sql.codegen.maxFields", "400")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


_LOCAL_FOLDERS: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster names this folder; it must be visible to every executor. Only in a
    local run, when it is unset, is a fresh local folder chosen, once per
    application; on a cluster an unset folder is an error, since a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        current = _LOCAL_FOLDERS.get(sc.applicationId)
        if current is None:
            current = tempfile.mkdtemp(prefix="tidewater-ckpt-")
            _LOCAL_FOLDERS[sc.applicationId] = current
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    return current


def new_output_root(spark: SparkSession, label: str) -> str:
    """A fresh folder for the tables one job run writes, under the shared folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/tidewater-out/{label}-{uuid.uuid4().hex[:12]}"
