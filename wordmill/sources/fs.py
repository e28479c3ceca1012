"""File-system checks and moves through the Hadoop FileSystem the session uses.

Going through Hadoop's FileSystem (rather than ``os``) makes the same code
work for local folders, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches ``pattern``."""
    fs, hpath = _fs_and_path(spark, pattern)
    return bool(fs.globStatus(hpath))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst``; a single rename, atomic on HDFS and local disks."""
    fs, hsrc = _fs_and_path(spark, src)
    _, hdst = _fs_and_path(spark, dst)
    parent = hdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(hsrc, hdst))


def depth(spark: SparkSession, path: str) -> int:
    """Number of components of the absolute form of ``path``, which may be a glob."""
    fs, hpath = _fs_and_path(spark, path)
    return int(fs.makeQualified(hpath).depth())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file (a marker) at ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, True).close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly in folder ``path``; empty if it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder the caller created earlier in the same run (a staging area)."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
