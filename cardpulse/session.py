"""Spark session settings shared by jobs and tests.

The library never creates a machine-local scratch folder on a cluster: the
checkpoint folder comes from ``spark.checkpoint.dir`` of the running session.
Only a local session (a laptop or a test run) may leave it unset and then gets a
fresh private folder under the system temp directory; on a cluster that is an error.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "4g",
}

# Rows that one partition of a model's input may hold before there are more partitions.
FIT_ROWS = 1_000_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cardpulse",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder; only a local session may go without and gets a private one.

    On a cluster, executors cannot see a folder of the driver's machine, so a missing
    setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="cardpulse-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def fit_partitions(spark: SparkSession, rows: int) -> int:
    """In how many partitions to keep ``rows`` that a model passes over again and again.

    Every pass sends statistics from each partition (a forest those of all its open nodes), however
    few rows it has. So the number follows the tasks that can run at a time, two for each, and
    grows only with very many rows.
    """
    return max(2 * spark.sparkContext.defaultParallelism, rows // FIT_ROWS)


def state_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for tables and stream positions that later sessions go on with.

    It lies directly in the configured ``spark.checkpoint.dir``: the folder that Spark itself
    checkpoints to has a random name in each session. Without that setting (local sessions
    only) it lasts as long as the session.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return "/".join([(configured or ensure_checkpoint_dir(spark)).rstrip("/"), *parts])
