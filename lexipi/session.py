"""Session helpers: a configured SparkSession and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A SparkSession with the settings the jobs of this package assume.

    AQE stays on so Spark can coalesce small shuffle partitions and split
    skewed ones at run time; the session time zone is UTC so TIMESTAMP_NTZ
    columns and day boundaries do not shift with the host. ``master`` and
    ``shuffle_partitions`` are set only when given, so on a cluster the
    submitted configuration decides (size the shuffle partitions so each
    holds a few hundred MB at the data's scale; AQE coalesces the rest).
    """
    builder = SparkSession.builder
    if master is not None:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names as its checkpoint directory.

    Jobs that must cut lineage or stage files write below it. On a local
    master an unset directory is replaced by a fresh temporary folder; on a
    cluster an unset directory is an error, because a machine-local folder
    would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="lexipi-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A path that does not exist yet, below the shared checkpoint folder.

    Each call returns a fresh name, so reruns never collide with or remove
    earlier output.
    """
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Operators that run Python inside tasks (hashing of texts, lossy
    counting, stateful streams) refer to functions of this package; the
    package is zipped and added with ``addPyFile`` so executors can import
    it without a separate installation.
    """
    import zipfile

    sc = spark.sparkContext
    key = f"{sc.applicationId} {sc.startTime}"
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="lexipi-pyfiles-"), "lexipi.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal rows evenly into ``partitions``; without a number, leave them as they are.

    For tables stored as one large row group, which a single task would read
    and work on. A shuffle of the raw rows is the price.
    """
    return df if partitions is None else df.repartition(partitions)
