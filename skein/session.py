"""Session set-up and per-run scratch locations.

Scratch output (exported CSV files, stream checkpoints, appended topic segments)
lives under the folder named by ``spark.checkpoint.dir``: on a cluster that is a
shared file system every executor can reach.  Only a local master may fall back
to a private temporary folder, because there the driver and the executors share
one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    app_name: str = "skein",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    Adaptive execution re-plans shuffles at run time (partition coalescing and
    skew-join splitting); UTC keeps timestamps comparable across readers and
    writers; Arrow speeds up the few Python-side operators.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Read from the session: ``spark.checkpoint.dir`` (fixed when the context
    starts), else the context's checkpoint folder.  When neither is set and the
    master is local, a private temporary folder becomes the context's
    checkpoint folder; on a cluster that is an error, since a machine-local
    folder is not visible to the executors.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a shared folder such as an "
            "HDFS or object-store path before running jobs that write scratch data"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="skein-checkpoints-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing location for one run's intermediate output."""
    return f"{checkpoint_root(spark)}/skein/{label}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
