"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "vulnlens") -> SparkSession:
    """A session with the settings the jobs assume (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be given (a folder every executor can
    reach). Only a local-mode session without it gets a fresh folder of its
    own, which is then recorded as the checkpoint folder.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="vulnlens-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where a plan would otherwise be evaluated several times (a table
    joined back to an aggregate of itself): the upstream work runs once and
    the lineage is cut, so a lost executor does not recompute it.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        shared_dir(spark)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, label: str) -> str:
    """The name of a new folder under the shared folder for one run's outputs; its first writer makes it."""
    return f"{shared_dir(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"
