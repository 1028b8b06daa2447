"""Session helpers: a tuned local session for tests and timing, and shared scratch paths."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Streaming state (de-duplication keys, windows, per-user state) lives in RocksDB on
# local disk, with changelog checkpoints, rather than in executor memory.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # All stores of an executor share one bounded cache.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
# To count a store's rows, every key is looked up once more when it is written.
COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

# Settings every job relies on: UTC wall clock (event times are UTC epoch values),
# adaptive execution for runtime re-planning of shuffles and skewed joins.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    **STATE_CONF,
    # The progress of a stream then tells how many rows it keeps.
    COUNT_STATE_ROWS: "true",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "streamkit",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster, pass the cluster's master and size ``shuffle_partitions`` so one
    shuffle partition holds roughly 128-256 MB at the target scale.
    """
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, whatever store the session names.

    Typed state works with no other store.  The rows of a store are counted only if the
    session says so.  A stream copies the settings when it starts, so the session has its own
    again afterwards.
    """
    conf = STATE_CONF | {COUNT_STATE_ROWS: spark.conf.get(COUNT_STATE_ROWS, None) or "false"}
    before = {name: spark.conf.get(name, None) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, materialised tables and job outputs.

    Read from the session (``spark.checkpoint.dir``).  Only a local-mode session
    without the setting gets a fresh private folder; a cluster session must name a
    shared folder, because executors may be lost and tasks re-run elsewhere.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="streamkit-")
        sc.setCheckpointDir(root)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python-side code can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_fs(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_dir(path: str) -> str:
    os.makedirs(local_path(path), exist_ok=True)
    return path


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``streamkit`` importable in Python workers (needed by Python-side operators).

    Local mode: the package's parent folder is added to the workers' PYTHONPATH.
    Cluster: the package is zipped once per application on the driver and shipped with
    ``addPyFile``, as ``--py-files`` would (the zip is code, not data; Spark copies it
    to every executor).
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    if sc.master.startswith("local"):
        cur = sc.environment.get("PYTHONPATH", "")
        if parent not in cur.split(os.pathsep):
            sc.environment["PYTHONPATH"] = os.pathsep.join([p for p in (parent, cur) if p])
    else:
        import shutil

        target = tempfile.mkdtemp(prefix="streamkit-pyfiles-")
        archive = shutil.make_archive(os.path.join(target, "streamkit"), "zip", parent, "streamkit")
        sc.addPyFile(archive)
    _SHIPPED.add(key)


def committed(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match ``pattern`` (a glob such as ``.../attempt=*``) and hold a ``_SUCCESS`` file.

    Uses the Hadoop file system of the path, so it works on any storage Spark writes to.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().getParent().toString() for f in found or [])
