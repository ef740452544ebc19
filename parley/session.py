"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. AQE re-plans joins and coalesces
# shuffle output at run time; skew-join splitting covers hot join keys
# (for example students with thousands of exam retakes).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Transcript cleaning is CPU-bound per byte, so shuffle output feeding
    # it should not be coalesced into a few large partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(master: str = "local[*]", app_name: str = "parley",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings.

    Cluster jobs normally receive a session from ``spark-submit``; this is
    for scripts and tests.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    if master.startswith("local"):
        # In local mode every task shares the driver heap.
        conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, saved models and written tables.

    It is the session's ``spark.checkpoint.dir``, which on a cluster must
    name storage every executor can reach. Only a local-mode session with
    no such setting gets a private temporary folder, which is then also
    registered as the checkpoint directory.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, ...) that every executor can read and write")
    local = tempfile.mkdtemp(prefix="parley-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the storage that ``path`` names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def fingerprint(*parts: object) -> str:
    """Short stable digest used to name folders derived from inputs."""
    text = "\x1f".join(str(p) for p in parts)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def data_key(data_dir: str) -> str:
    """Folder-name-safe key for an input location."""
    return fingerprint(os.path.abspath(data_dir) if "://" not in data_dir else data_dir)


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the work root for one job run."""
    return f"{work_root(spark)}/parley/runs/{purpose}-{uuid.uuid4().hex[:12]}"


def state_dir(spark: SparkSession, purpose: str, data_dir: str) -> str:
    """A stable folder for state that must survive restarts of a job
    reading ``data_dir`` (stream checkpoints, merged tables, models)."""
    return f"{work_root(spark)}/parley/state/{purpose}-{data_key(data_dir)}"


def materialize(df):
    """Write ``df`` to the reliable checkpoint folder and continue from the
    written copy: used where one intermediate result feeds several
    branches, so the costly text work behind it runs once and lost
    executors do not force a recomputation of its lineage."""
    spark = df.sparkSession
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        # The setting was given after start-up; register it now.
        spark.sparkContext.setCheckpointDir(f"{root}/parley/rdd-checkpoints")
    return df.checkpoint(eager=True)


@contextmanager
def shuffles_freed(spark: SparkSession):
    """Within this block Spark deletes the shuffle files of each query when it
    ends. For results that are written out at once, as by :func:`materialize`:
    running the same DataFrame again would have to shuffle again."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
