"""Session settings and shared working folders used by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Event texts without a zone mean UTC, and days and hours are UTC calendar
    units, so every job that parses or buckets time calls this first.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    The folder must be visible to every executor. When the session names none
    (a local test session), a fresh local folder is created and recorded as
    the checkpoint directory so later calls agree on it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.split("[")[0] == "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="viewlytics-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is missing)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used by Python."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def _hadoop_path(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI."""
    hpath, fs = _hadoop_path(spark, path)
    return fs.makeQualified(hpath).toUri().toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Content of a small UTF-8 file."""
    hpath, fs = _hadoop_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file that appears whole or not at all; false if ``path`` is taken."""
    folder, name = path.rsplit("/", 1)
    target, fs = _hadoop_path(spark, path)
    draft, _ = _hadoop_path(spark, f"{folder}/_{uuid.uuid4().hex}-{name}")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    keep = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    try:
        context.rename(fs.makeQualified(draft), fs.makeQualified(target), keep)
    except Py4JJavaError:
        if not fs.exists(target):
            raise
        fs.delete(draft, False)
        return False
    return True


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the calling object wrote itself in this run."""
    hpath, fs = _hadoop_path(spark, path)
    fs.delete(hpath, True)
