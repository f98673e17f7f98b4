"""Session-level helpers: the shared work folder and Hadoop file-system access.

Intermediate tables (stored features, bin tables, models, streaming state)
live under the folder named by ``spark.checkpoint.dir``, which on a cluster
points at shared storage.  A folder of our own is only chosen when the
session leaves that setting unset, as in local tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, from ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        path = tempfile.mkdtemp(prefix="riskfold-work-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


_made: set[str] = set()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder below the work folder."""
    path = f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"
    _made.add(path)
    return path


def discard_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`fresh_dir` named in this run and nothing reads any more."""
    if path not in _made:
        raise ValueError(f"{path} was not made by this run")
    fs, jpath = _fs_and_path(spark, path)
    fs.delete(jpath, True)
    _made.remove(path)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst``; atomic on HDFS-like file systems."""
    fs, jsrc = _fs_and_path(spark, src)
    _, jdst = _fs_and_path(spark, dst)
    parent = jdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(jsrc, jdst))


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, length, modification time) of every file below ``path``."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        st = it.next()
        out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return sorted(out)
