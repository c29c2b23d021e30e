"""Session helpers: shared work folder and sensible defaults."""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster it must be set: jobs that keep state or cut lineage need a
    folder every executor can reach, never a machine-local temporary one. A
    local-mode session (one machine) without the setting gets a fresh folder
    under the system temporary directory.
    """
    path = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{_CHECKPOINT_KEY} is not set; name a shared folder for job state")
        import tempfile

        path = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="feedwright-"))
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the session's checkpoint folder, setting ``default`` only when none is set."""
    path = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = default
        spark.conf.set(_CHECKPOINT_KEY, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job's state."""
    base = checkpoint_dir(spark)
    sep = "" if base.endswith("/") else "/"
    return f"{base}{sep}feedwright/{purpose}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system (works for any scheme)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def mkdirs(spark: SparkSession, path: str) -> None:
    """Create a folder (and its parents) through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(jpath)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def find_files(spark: SparkSession, pattern: str) -> list[tuple[str, float, int]]:
    """Path, time of change (seconds) and size of every file that a glob pattern matches, empty files included."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(jpath)
    return [(f.getPath().toString(), f.getModificationTime() / 1000, f.getLen()) for f in found or () if f.isFile()]


_ARROW_TYPES = {"bigint": pa.int64(), "string": pa.string(), "date": pa.date32(), "boolean": pa.bool_()}


def small_table(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A few rows as a table. Handed over as Arrow columns, they need no Python worker to be read."""
    columns = zip(*rows) if rows else [()] * len(schema)
    arrays = [pa.array(values, _ARROW_TYPES[field.dataType.simpleString()]) for values, field in zip(columns, schema)]
    return spark.createDataFrame(pa.table(arrays, names=schema.names), schema)


def join_path(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def default_session(app: str = "feedwright", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, adaptive execution, no UI)."""
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master or not os.environ.get("SPARK_MASTER"):
        builder = builder.master(master or "local[*]")
    return builder.getOrCreate()
