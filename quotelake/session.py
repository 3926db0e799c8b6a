"""Session helpers: the UTC data model and where jobs keep their files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All times in the lake are UTC; render and truncate them in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def build_session(app_name: str = "quotelake", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Jobs write their zones, checkpoints and lineage cuts below it. A local
    session without the setting gets a fresh temporary folder; a cluster
    session without it is an error, since executors and the driver must see
    the same files.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "quotelake writes its zones and checkpoints below it"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quotelake-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, unique within the shared root."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
