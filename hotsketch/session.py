"""Session settings and the shared work folder.

Jobs that keep state (streaming checkpoints, stored sketches, written result
tables) put it under the folder that the cluster names in
``spark.checkpoint.dir``.  That folder must be on storage every executor can
reach.  Only when it is unset and Spark runs in local mode (one machine) does
``work_dir`` create a fresh local folder and register it as the checkpoint
folder for the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "hotsketch", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for (UTC, adaptive
    execution, Arrow transfer, no web UI)."""
    builder = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


_LOCAL_BASE: dict[int, str] = {}


def _checkpoint_setting(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return value or None


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the shared
    checkpoint folder.  Each call returns a path that did not exist before."""
    base = _checkpoint_setting(spark)
    if base is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder on shared storage "
                "so that checkpoints and written tables survive the loss of an executor"
            )
        base = _LOCAL_BASE.get(id(spark.sparkContext))
        if base is None:
            base = tempfile.mkdtemp(prefix="hotsketch-")
            _LOCAL_BASE[id(spark.sparkContext)] = base
            spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd"))
    return os.path.join(base.rstrip("/"), f"{name}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: the cluster's checkpoint folder,
    or in local mode a fresh one when none is set."""
    if spark.sparkContext.getCheckpointDir() is None:
        base = _checkpoint_setting(spark)
        if base is None:
            work_dir(spark, "checkpoints")
        else:
            spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd"))
