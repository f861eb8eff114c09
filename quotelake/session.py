"""Session settings and the shared folder that jobs write their scratch output to."""

from __future__ import annotations

import contextlib
import contextvars
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

# Settings every quotelake session wants: UTC session clock so timestamps print
# the same everywhere, adaptive execution for runtime join and skew decisions.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Let Spark delete checkpoint files of plans that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "quotelake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the lake's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shuffle_tasks(spark: SparkSession) -> int:
    """The session's shuffle partition count, used where a fixed task count matters."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let Spark list a table's folders in as many tasks as it shuffles in, not in a task for each folder.

    A task for each costs far more than the listing where folders are small, and each sends its own metrics to
    the driver. The setting stays, as Spark lists a table's partitions when a query on it is run.
    """
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(shuffle_tasks(spark)))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh folder of its own; a cluster session without one is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running quotelake jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quotelake-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    return f"{_scratch.get() or checkpoint_root(spark) + '/quotelake'}/{label}-{uuid.uuid4().hex[:12]}"


_scratch: contextvars.ContextVar[str | None] = contextvars.ContextVar("scratch", default=None)


@contextlib.contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[None]:
    """Work folders made inside this block lie in one folder, which is deleted when the block ends.

    Frames that read them can't be used afterwards, so write a result elsewhere first.
    """
    folder = new_work_dir(spark, "scratch")
    before = _scratch.set(folder)
    try:
        yield
    finally:
        _scratch.reset(before)
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to the shared folder and return the written table.

    For results that several later steps read: they are computed once, survive lost
    executors, and their size is known when Spark plans the joins.
    """
    path = new_work_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any URI Hadoop can open)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
