"""Session helpers: building a session and locating the shared work folder.

Jobs that write intermediate tables, streaming checkpoints or output tables
put them under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder is shared by all executors (HDFS, S3, a network mount), so state and
output survive the loss of any executor.  On a cluster without the setting,
jobs fail at once; only a session on one machine gets a temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every keyfold job relies on.  UTC makes timestamp rendering and
# day boundaries independent of the machine; AQE lets Spark coalesce small
# shuffle partitions and split skewed ones at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "keyfold",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    A session in local mode runs on one machine, so there, and only there, an
    unset folder is replaced by a fresh temporary one.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and spark.sparkContext.master.startswith("local"):
        import tempfile

        path = tempfile.mkdtemp(prefix="keyfold-")
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; keyfold writes state and tables "
            "under that shared folder. Set it when creating the session, or "
            "call spark.sparkContext.setCheckpointDir(path).")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/keyfold/{job}/{uuid.uuid4().hex}"


def python_workers(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Jobs with pandas state functions run keyfold code in Python workers.  On a
    cluster the package is installed on the executors or shipped with
    ``--py-files``; for a session on one machine, the folder holding the
    package is added to the workers' ``PYTHONPATH`` (it applies to functions
    created after this call).
    """
    import os

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join(paths + [root])
