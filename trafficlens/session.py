"""Session settings and shared storage locations.

Packet times are wall clock without a zone and are read as UTC, so every job
pins the session time zone to UTC before it builds a plan.

Jobs that write tables (logs, scored tables, verdicts, stream checkpoints)
write below the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting (a laptop or a test) gets a fresh
local folder.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

log = logging.getLogger("trafficlens")

_WORK_KEY = "trafficlens.work.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC so timestamps parse and truncate as UTC, and keep generated code compilable.

    HotSpot never compiles methods above 8,000 bytes; parsing and repairing a packet in one method would exceed that.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", 8000)
    return spark


@contextmanager
def _setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def python_batches(spark: SparkSession, max_bytes: int) -> AbstractContextManager[None]:
    """Jobs run inside this block hand rows to Python functions in batches of about ``max_bytes``, one row at least."""
    return _setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", max_bytes)


def brief_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Jobs run inside this block drop their shuffle files when they end, not when the driver next collects its garbage."""
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    This is the folder in ``spark.checkpoint.dir``, else the one the program
    gave to ``setCheckpointDir``. With neither, a local session creates a
    folder of its own once; a cluster has no folder that all of it can see,
    so there the missing setting is an error.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir", None)
    base = base or spark.conf.get(_WORK_KEY, None) or context.getCheckpointDir()
    if not base:
        if context.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="trafficlens-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", base)
    base = base.rstrip("/")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(base)
    spark.conf.set(_WORK_KEY, base)
    return base


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/trafficlens/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system and path object for ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, hpath = hadoop_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file with its whole content, or return False if it exists.

    The text is written under another name and renamed, which never replaces a
    file: of several runs that write the same path, one succeeds, and no reader
    sees half a file. Stream checkpoints rely on the same rename.
    """
    fs, target = hadoop_path(spark, path)
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    made = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}")
    stream = fs.create(made, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(made, target, gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0))
        return True
    except Py4JJavaError as error:
        fs.delete(made, False)
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files of a folder; empty when it does not exist."""
    fs, hpath = hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, hpath = hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def content_signature(spark: SparkSession, path: str) -> tuple:
    """Total length, file count and modification time of ``path``.

    Used to tell whether a persisted table derived from ``path`` is current:
    an append adds files and bytes, which changes the signature. The summary
    is one call on HDFS and needs no walk over the files here.
    """
    fs, hpath = hadoop_path(spark, path)
    if not fs.exists(hpath):
        return ("missing",)
    summary = fs.getContentSummary(hpath)
    status = fs.getFileStatus(hpath)
    return (summary.getLength(), summary.getFileCount(), status.getModificationTime())
