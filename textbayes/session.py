"""Session settings and the shared folder that jobs write to.

Jobs that save tables (stage outputs, exports, streaming progress) write
below the folder the cluster names in ``spark.checkpoint.dir``: a shared,
fault-tolerant file system on a real cluster. Only a local-mode session
without that setting gets a fresh temporary folder, so tests and
single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings this library relies on: adaptive execution re-plans joins and
# coalesces partitions at run time and splits skewed join partitions; UTC
# keeps day and hour buckets independent of the machine's zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "textbayes", **conf: str) -> SparkSession:
    """A session with the recommended settings (and any overrides)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, set up on first use.

    On a cluster ``spark.checkpoint.dir`` must be set; a local-mode session
    without it gets a new temporary folder for this process.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder; jobs save their outputs there"
        )
    folder = tempfile.mkdtemp(prefix="textbayes-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/textbayes/{job}/{uuid.uuid4().hex}"
