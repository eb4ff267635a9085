"""Small file-system helpers over Hadoop's FileSystem API.

They work on every file system Spark can read (local, HDFS, object stores),
and read only metadata, never table rows.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def count_files(spark: SparkSession, path: str) -> int:
    """Number of files below ``path``, in one call."""
    fs, hpath = _fs_and_path(spark, path)
    return int(fs.getContentSummary(hpath).getFileCount())


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in ``path`` (none if it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile()] if fs.exists(hpath) else []


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file unless it exists; False if it does.  Of several writers at once, one succeeds."""
    fs, hpath = _fs_and_path(spark, path)
    try:
        stream = fs.create(hpath, False)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
            return False
        raise
    stream.write(bytearray(text.encode()))
    stream.close()
    return True


def read_text(spark: SparkSession, path: str) -> str:
    """A small file's text."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
