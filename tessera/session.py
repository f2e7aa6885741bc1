"""Session helpers: the shared work folder and a local session for tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None) or None


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, from ``spark.checkpoint.dir``.

    Lineage cuts, job outputs and streaming checkpoints live under it.  On a
    cluster the setting must name shared storage; only a local-mode session
    without the setting gets a private temporary folder.
    """
    path = _configured_checkpoint_dir(spark)
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    path = tempfile.mkdtemp(prefix="tessera-")
    spark.sparkContext.setCheckpointDir(path)
    return _configured_checkpoint_dir(spark).rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``work_path(spark, "quarantine", "digits")``."""
    return "/".join([shared_dir(spark), "tessera", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return work_path(spark, *parts, uuid.uuid4().hex[:12])


def local_session(app: str = "tessera", cores: int | str = "*", partitions: int = 8) -> SparkSession:
    """A local session with the settings the tests and examples use."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("TESSERA_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
