"""Session settings and the shared work folder for checkpoints and tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every contrail job relies on.  Adaptive execution re-plans joins and
# coalesces shuffle partitions at runtime and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "contrail",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with contrail's settings.

    On a cluster, pass the master that the cluster manager names and size
    ``shuffle_partitions`` to the data (about one partition per 128-256 MB of
    shuffled data); adaptive execution then coalesces small partitions.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and job tables.

    It is the folder the session names in ``spark.checkpoint.dir``, or else the
    checkpoint folder its context already has.  In local mode without either, a
    new folder is made; a cluster session without the setting is an error,
    because a folder on one machine is not visible to the executors.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        context.setCheckpointDir(root)
        return root.rstrip("/")
    if context.getCheckpointDir():
        return context.getCheckpointDir().rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; "
            "checkpoints and stream state must survive a lost executor")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="contrail-work-"))
    return context.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused path under the work root for one job's output or state."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
